"""Exact similarity join for MinHash buckets that leader comparison leaves in several components.

Such buckets are typical of pages built from one template: all are similar, but few pairs meet the
threshold.

1. Prune sets that share too few shingles with all other components combined to match any of them.
2. Two matching sets must share one of their few rarest shingles (the prefix filter of Bayardo et
   al., 2007). So each cluster of connected buckets is split into one group per such shingle, unless
   comparing it whole is cheaper, as with a few outliers alongside many near-duplicates.
3. A group with many sets outside its largest component is first split into random subgroups. Where
   matches are dense, this merges most of the group into one component at linear cost.
4. Sets outside a group's largest component are compared with the rest, in tiles of bounded size.

Only ids are assigned to tiles. The full shingle sets are joined in just before the comparison.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenurescope.llm.components import connected_components
from tenurescope.llm.frames import get_shuffle_partitions
from tenurescope.llm.minhash import MinHashConfig
from tenurescope.llm.tiles import by_tile, assign_tiles, split_tile_indices
from tenurescope.llm.words import concat_ranges
from tenurescope.operators.joins import lookup_join
from tenurescope.sources.scratch import materialize

# Fixed weight added to each set's shingle count, which also bounds the number of sets per tile.
_SET_OVERHEAD = 256

# A group member's kind is a bitmask: one bit if it can only match smaller sets in that group, and
# one if it is in the group's largest component. Members that share a bit need not be compared.
_COMPARABLE_KINDS = [
    [other for other in range(4) if not kind & other] for kind in range(4)
]


def find_remaining_edges(
    nodes: DataFrame, settings: MinHashConfig, tile_shingles: int
) -> DataFrame:
    """Return enough edges between components to connect all matching nodes of unresolved buckets.

    Each node has its component (`part`), its `shingles` and `n_shingles`, and the `leaders` and
    `smallest` set size of its unresolved buckets. Each block (one side of a tile) holds at most
    about `tile_shingles` shingles.
    """
    keyed_nodes = materialize(nodes.withColumn("key", F.monotonically_increasing_id()))
    overlap_counts = _cross_component_shingles(keyed_nodes).groupBy("key").count()
    can_match = F.col("count") >= _min_overlap(F.col("smallest"), settings)
    shingle_sets = materialize(
        keyed_nodes.join(overlap_counts, "key").filter(can_match)
    )
    weight = F.col("n_shingles") + _SET_OVERHEAD
    edges = shingle_sets.select("part", "part").limit(0)
    if not (total_weight := shingle_sets.agg(F.sum(weight)).first()[0]):
        return edges

    # Shrink blocks when little data remains, or a single block would skew the load onto one task.
    block_size = min(
        tile_shingles,
        max(total_weight // get_shuffle_partitions(shingle_sets), tile_shingles // 8),
    )
    memberships = materialize(
        _cheapest_seats(shingle_sets.withColumn("share", weight / block_size), settings)
    )
    fragmented = memberships.filter("strays > 2")
    if fragmented.count():
        subgroup_id = F.xxhash64(
            "group", F.pmod(F.xxhash64("group", "key"), F.ceil("size"))
        )
        subgroups = fragmented.withColumn("group", subgroup_id)
        edges = connected_components(
            _find_tile_edges(subgroups, shingle_sets, settings)
        )
        merged = memberships.join(edges.toDF("part", "merged"), "part", "left")
        memberships = merged.withColumn("part", F.coalesce("merged", "part"))
    return edges.union(_find_tile_edges(memberships, shingle_sets, settings))


def _min_overlap(min_other_size: Column, settings: MinHashConfig) -> Column:
    """Return how many shingles a set must share to match a set of at least `min_other_size`."""
    numerator, denominator = settings.ratio

    def ceil_div(dividend: Column, divisor: int) -> Column:
        return F.call_function("div", dividend + (divisor - 1), F.lit(divisor))

    size = F.col("n_shingles")
    return ceil_div(
        numerator
        * (size + F.greatest(min_other_size, ceil_div(numerator * size, denominator))),
        numerator + denominator,
    )


def _cross_component_shingles(shingle_sets: DataFrame) -> DataFrame:
    """Return one row per `key` and shingle that also occurs in another component.

    `holders` is the shingle's document frequency and `token` is a hash of the sets containing it.
    Shingles that occur in the same sets, such as those overlapping one word, get the same token.
    """
    exploded = shingle_sets.select(
        "key", "part", F.explode("shingles").alias("shingle")
    )
    shingle_stats = exploded.groupBy("shingle").agg(
        F.count("*").alias("holders"),
        F.bit_xor(F.xxhash64("key")).alias("token"),
        (F.min("part") != F.max("part")).alias("crosses"),
    )
    return lookup_join(exploded, shingle_stats.filter("crosses"), "shingle")


def _cheapest_seats(shingle_sets: DataFrame, settings: MinHashConfig) -> DataFrame:
    """Assign each `key` to its comparison groups, using the cheaper plan for each bucket cluster.

    Each row has the `group`, its total `size`, and its size outside the largest component
    (`strays`), both measured in blocks. `is_limited` marks a membership whose shingle is too common
    to matter unless the other set is smaller.
    """
    clusters = connected_components(
        shingle_sets.select("part", F.explode("leaders")).distinct()
    )
    rarest_first = F.sort_array(F.collect_list(F.struct("holders", "token"))).token
    ranked_tokens = (
        _cross_component_shingles(shingle_sets)
        .groupBy("key")
        .agg(rarest_first.alias("ranked"))
    )

    def prefix_tokens(size_col: str) -> Column:
        length = F.size("ranked") - _min_overlap(F.col(size_col), settings) + 1
        return F.array_distinct(F.slice("ranked", 1, F.greatest(length, F.lit(0))))

    # The leading null token represents membership of the cluster as a whole.
    group_tokens = F.array_prepend("prefix", F.lit(None))
    cluster_id = F.coalesce("family", "part")
    position = F.col("place")
    memberships = materialize(
        shingle_sets.join(ranked_tokens, "key")
        .withColumns(
            {
                "prefix": prefix_tokens("smallest"),
                "unlimited": F.size(prefix_tokens("n_shingles")),
            }
        )
        .filter(F.size("prefix") > 0)
        .join(clusters.toDF("part", "family"), "part", "left")
        .select("*", F.posexplode(group_tokens).alias("place", "token"))
        .select(
            *["key", "part", "share", cluster_id.alias("family")],
            F.xxhash64(cluster_id, "token").alias("group"),
            (position > 0).alias("by_shingle"),
            ((position > 0) & (position > F.col("unlimited"))).alias("is_limited"),
        )
    )
    plan_keys = ["family", "by_shingle"]
    groups = materialize(
        memberships.groupBy(*plan_keys, "group", "part")
        .agg(F.sum("share").alias("share"), F.every("is_limited").alias("is_limited"))
        .groupBy(*plan_keys, "group")
        .agg(
            F.sum("share").alias("size"),
            (F.sum("share") - F.max("share")).alias("strays"),
            ((F.count("*") > 1) & ~F.every("is_limited")).alias("may_link"),
        )
        .filter("may_link")
    )
    # Each set is shuffled once. Every block outside the largest component adds another shuffle and
    # a comparison, which costs twice as much as a shuffle.
    costs = groups.groupBy(*plan_keys).agg(
        F.sum(F.expr("size * (1 + 3 * strays)")).alias("cost")
    )
    cheapest_plans = costs.groupBy("family").agg(
        F.min_by("by_shingle", "cost").alias("by_shingle")
    )
    selected_groups = lookup_join(groups, cheapest_plans, plan_keys).select(
        "group", "size", "strays"
    )
    return lookup_join(memberships.drop(*plan_keys), selected_groups, "group")


def _find_tile_edges(
    memberships: DataFrame, shingle_sets: DataFrame, settings: MinHashConfig
) -> DataFrame:
    """Return edges between the components of each group, as a spanning forest per tile."""
    component_sizes = memberships.groupBy("group", "part").agg(F.count("*").alias("n"))
    largest_components = component_sizes.groupBy("group").agg(
        F.max(F.struct("n", "part")).part, F.count("*") > 1
    )
    is_largest = F.col("part") == F.col("largest")
    kind = F.col("is_limited").cast("int") + 2 * is_largest.cast("int")
    unresolved_groups = largest_components.toDF(
        "group", "largest", "is_divided"
    ).filter("is_divided")
    classified = lookup_join(memberships, unresolved_groups, "group").withColumn(
        "kind", kind
    )
    ids = materialize(classified.select("group", "key", "part", "share", "kind"))
    tiled = assign_tiles(ids, F.col("share"), _COMPARABLE_KINDS).join(
        shingle_sets.select("key", "shingles"), "key"
    )

    def find_edges(tile: pa.Table) -> pa.Table:
        a, b = (
            np.array(list(_spanning_edges(tile, settings)), np.int64).reshape(-1, 2).T
        )
        return pa.table({"a": a, "b": b})

    return materialize(by_tile(tiled).applyInArrow(find_edges, "a long, b long"))


def _spanning_edges(
    tile: pa.Table, settings: MinHashConfig
) -> Iterator[tuple[int, int]]:
    (left, right), shingle_sets = (
        split_tile_indices(tile),
        tile["shingles"].combine_chunks(),
    )
    encoded = shingle_sets.flatten().dictionary_encode()
    sizes = shingle_sets.value_lengths().to_numpy()
    codes = encoded.indices.to_numpy().astype(np.int64)
    starts = sizes.cumsum() - sizes
    right_codes = codes[concat_ranges(starts[right], sizes[right])]
    right_starts = sizes[right].cumsum() - sizes[right]
    components = tile["part"].to_numpy().copy()
    for row in left:
        in_other_component = components[right] != components[row]
        if not in_other_component.any():
            continue
        in_left_set = np.zeros(len(encoded.dictionary), bool)
        in_left_set[codes[starts[row] : starts[row] + sizes[row]]] = True
        overlap = np.add.reduceat(
            in_left_set[right_codes], right_starts, dtype=np.int64
        )
        is_similar = settings.is_reached(overlap, sizes[row] + sizes[right] - overlap)
        matched_components = np.unique(
            components[right][in_other_component & is_similar]
        )
        yield from ((components[row], component) for component in matched_components)
        components[np.isin(components, matched_components)] = components[row]
