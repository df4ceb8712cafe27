"""Groups of near-duplicate embeddings, found through an inverted multi-index.

1. Equal vectors of one label become one, which counts for all its copies.
2. Every vector lives in one cell of the grid and visits the nearest others. How far it goes is
   set by measuring recall against brute force.
3. A cell's residents are compared with each other and with its visitors, in double precision and
   in tiles of bounded size. A tile returns a row for each linked vector, never the pairs.
4. A crowded cell is cut into a part for each tight group. The vectors at a part's core are all
   linked, by the triangle inequality, so they are counted instead of compared.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenurescope.llm.components import connected_components
from tenurescope.llm.crowds import CELL_KEYS, split_skewed_cells
from tenurescope.llm.frames import get_shuffle_partitions
from tenurescope.llm.multi_index import (
    MultiIndex,
    slice_batches,
    sample_neighbours_at_cosine,
    normalise_vectors,
)
from tenurescope.llm.tiles import by_tile, assign_tiles, split_tile_indices
from tenurescope.llm.words import to_list_array, run_starts
from tenurescope.operators.joins import lookup_join
from tenurescope.settings import SEED
from tenurescope.sources.scratch import materialize, materialize_and_clean_up

# The kinds of seats in a cell, and the kinds with which each is compared.
_RESIDENT, _VISITOR, _CORE_RESIDENT, _CORE_VISITOR = range(4)
_COMPARABLE_KINDS = (
    (_RESIDENT, _VISITOR, _CORE_RESIDENT, _CORE_VISITOR),
    (_RESIDENT, _CORE_RESIDENT),
    (_RESIDENT, _VISITOR),
    (_RESIDENT,),
)

# The reaches among which one is chosen. No gap between unit vectors exceeds the last.
_PROBE_RADII = np.append(0, np.geomspace(1e-6, 4.1, 600))
_LEAST_SAMPLE, _SAMPLE_PER_CODEWORD = 4096, 32
_EDGES_SCHEMA = "key binary, n_links long, node long, linked long"


@dataclass(frozen=True)
class VectorSearchConfig:
    """Vectors are linked from a cosine of `threshold`, and `recall` of the links are to be found.

    The grid is sized for `cell_rows` vectors of the largest label in a cell. It is fitted on a
    sample of at most `sample_values` components in all, of whose vectors `queries` are compared
    with the whole table to measure recall. A tile holds about twice `strip_rows` vectors at most.
    """

    threshold: float = 0.98
    recall: float = 0.98
    cell_rows: int = 128
    strip_rows: int = 1024
    sample_values: int = 8 << 20
    queries: int = 512
    seed: int = SEED

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.recall <= 1):
            raise ValueError(
                "The threshold and the recall must be above 0 and at most 1."
            )


def find_similar_vector_groups(
    embeddings: DataFrame, search: VectorSearchConfig = VectorSearchConfig()
) -> DataFrame:
    """One row per input row: `vec_id`, `n_links`, `component_id`, `kept` and `recall`.

    Only rows with the same `label` and length of `embedding` can link. `n_links` counts the other
    rows linked directly, and none is below the threshold. The component is the smallest id that a
    row reaches over links, and that row is the one kept. `recall` is the same for all rows: the
    share found of the sampled queries' true links, or null if these have none.

    A row links with nothing if its id or label is null, or if its vector is null, empty or zero or
    holds a null or non-finite component. Without an id it has no component and is kept. Repeated
    rows link with each other, and rows that share an id share a component. Other columns are
    ignored; an empty table stays empty.
    """

    def group() -> DataFrame:
        keyed = _add_vector_keys(embeddings)
        rows = materialize(keyed.select("vec_id", "key", "is_usable"))
        vectors = materialize(
            keyed.filter("is_usable")
            .groupBy("key", "scope", "vector")
            .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
        )
        total = vectors.count()
        index = _fit(vectors, total, search)
        # In a small table, a full tile would hold far more than a task's fair share of the rows.
        fair_share = max(total // get_shuffle_partitions(vectors), search.cell_rows)
        found = _find_edges(
            vectors, index, search.threshold, min(fair_share, search.strip_rows)
        )
        repeated = vectors.filter("copies > 1").select(
            "key", F.col("copies") - 1, "node", "node"
        )
        links = materialize(found.union(repeated))
        return _assign_components(rows, links).withColumn(
            "recall", F.lit(index.recall).cast("double")
        )

    return materialize_and_clean_up(embeddings.sparkSession, group)


def _is_finite_nonzero(vector: Column) -> Column:
    """Whether all components are finite numbers, and not all zero. NaN sorts above infinity."""
    largest = F.greatest(F.array_max(vector), -F.array_min(vector))
    is_complete = F.size(F.array_compact(vector)) == F.size(vector)
    return F.coalesce(is_complete & (largest > 0) & (largest < math.inf), F.lit(False))


def _add_vector_keys(embeddings: DataFrame) -> DataFrame:
    """Each row's `vector`, the `scope` within which it may link, and a `key` for the two."""
    is_single = embeddings.select("embedding").dtypes[0][1] == "array<float>"
    vector = F.col("embedding").cast("array<float>" if is_single else "array<double>")
    vec_id = F.col("vec_id").cast("long")
    scope = F.concat_ws(" ", F.size(vector), F.col("label").cast("string"))
    is_usable = (
        vec_id.isNotNull() & F.col("label").isNotNull() & _is_finite_nonzero(vector)
    )
    lanes = [
        F.lpad(F.hex(F.xxhash64(F.lit(lane), scope, vector)), 16, "0")
        for lane in (0, 1)
    ]
    return embeddings.select(
        vec_id.alias("vec_id"),
        F.unhex(F.concat(*lanes)).alias("key"),
        is_usable.alias("is_usable"),
        scope.alias("scope"),
        vector.alias("vector"),
    )


def _fit(vectors: DataFrame, total: int, search: VectorSearchConfig) -> MultiIndex:
    """A grid from a sample, with the least reach that meets the target recall twice over.

    It must do so on the true links of sampled vectors, and on neighbours planted at exactly the
    threshold. Those stand for the hardest links, which a few large groups would outnumber.
    """
    if not total:
        return MultiIndex((np.zeros((1, 1)), np.zeros((1, 1))))
    scopes = (
        vectors.groupBy("scope")
        .agg(F.count("*"), F.max(F.size("vector")))
        .drop("scope")
    )
    largest, width = scopes.agg(F.max(F.struct("*"))).first()[0]
    codewords = math.ceil(math.sqrt(largest / search.cell_rows))
    wanted = max(_LEAST_SAMPLE, _SAMPLE_PER_CODEWORD * codewords)
    size = min(wanted, max(search.sample_values // width, 1))
    # The filter thins the rows first, so that no task has to merge every partition's first ones.
    is_drawn = F.pmod(F.xxhash64("key"), F.lit(total)) < 2 * size
    thinned = vectors.filter(
        is_drawn | (F.col("key") == vectors.agg(F.min("key")).scalar())
    )
    fitting = F.when(F.size("vector") <= width, F.col("vector")).otherwise(
        F.array(F.lit(1))
    )
    sample = (
        thinned.orderBy("key")
        .limit(size)
        .select("key", "scope", fitting.alias("vector"))
    )
    sample = sample.toArrow()

    draw = np.random.default_rng(search.seed)
    units = normalise_vectors(sample["vector"].combine_chunks(), width)
    index = MultiIndex.train(units, codewords, draw)
    some = units[:_LEAST_SAMPLE]
    planted = np.vstack(
        [some, sample_neighbours_at_cosine(some, search.threshold, draw)]
    )
    needed = index.reach_needed(planted, *np.arange(len(planted)).reshape(2, -1))
    step = _PROBE_RADII.searchsorted(
        np.quantile(needed, search.recall, method="higher")
    )
    found = _count_edges_by_radius(
        vectors, sample.slice(0, search.queries), index, search.threshold
    )
    step = max(step, found.searchsorted(search.recall * found[-1]))
    recall = float(found[step] / found[-1]) if found[-1] else None
    return replace(index, reach=float(_PROBE_RADII[step]), recall=recall)


def _count_edges_by_radius(
    vectors: DataFrame, queries: pa.Table, index: MultiIndex, threshold: float
) -> np.ndarray:
    """Of the queries' links by brute force over all vectors, how many each reach would find."""
    asked = normalise_vectors(queries["vector"].combine_chunks(), index.width)
    keys, scopes = (pa.array(queries[name].to_pylist()) for name in ("key", "scope"))
    asked_scopes = pc.index_in(scopes, scopes).to_numpy()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(_PROBE_RADII), np.int64)
        for piece in slice_batches(batches):
            units = normalise_vectors(piece["vector"], index.width)
            itself = pc.index_in(piece["key"], keys).fill_null(-1).to_numpy()
            scope = pc.index_in(piece["scope"], scopes).fill_null(-1).to_numpy()
            query, row = np.nonzero(asked @ units.T >= threshold)
            is_link = (asked_scopes[query] == scope[row]) & (query != itself[row])
            pairs = query[is_link], row[is_link] + len(asked)
            needed = index.reach_needed(np.vstack([asked, units]), *pairs)
            counts += np.bincount(
                _PROBE_RADII.searchsorted(needed), minlength=len(counts)
            )
        yield pa.record_batch(
            {"step": np.flatnonzero(counts), "links": counts[counts > 0]}
        )

    counted = vectors.select("key", "scope", "vector").mapInArrow(
        compare, "step long, links long"
    )
    totals = dict(counted.groupBy("step").agg(F.sum("links")).collect())
    return np.cumsum([totals.get(step, 0) for step in range(len(_PROBE_RADII))])


def _find_edges(
    vectors: DataFrame, index: MultiIndex, threshold: float, strip_rows: int
) -> DataFrame:
    """Rows that give a vector's `key` some `n_links`, and tie its `node` to a `linked` one."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slice_batches(batches):
            yield piece.append_column("cells", _probe_cells(index, piece["vector"]))

    placed = materialize(
        vectors.mapInArrow(place, f"{vectors.schema.toDDL()}, cells array<long>")
    )
    visits = placed.select("*", F.posexplode("cells").alias("step", "cell"))
    in_cells = visits.withColumn("is_home", F.col("step") == 0).drop("cells", "step")
    is_core = F.col("is_core")
    is_home = F.col("is_home")
    kind = F.when(is_core, F.when(is_home, _CORE_RESIDENT).otherwise(_CORE_VISITOR))
    kind = kind.when(is_home, _RESIDENT).otherwise(_VISITOR)
    in_parts = split_skewed_cells(in_cells, threshold, strip_rows)
    seats = in_parts.withColumns({"group": F.struct(*CELL_KEYS, "part"), "kind": kind})
    dealt = seats.select("group", "key", "node", "copies", "vector", "kind")
    tiles = by_tile(assign_tiles(dealt, F.lit(1 / strip_rows), _COMPARABLE_KINDS))
    compared = tiles.applyInArrow(
        lambda tile: _compare_tile(tile, threshold), _EDGES_SCHEMA
    )
    return materialize(compared).union(_core_edges(seats.filter(is_core)))


def _probe_cells(index: MultiIndex, vectors: pa.ListArray) -> pa.ListArray:
    """Each vector's home, and then the cells in its reach that have a higher number."""
    rows, cells = map(
        np.concatenate, zip(*index.traverse(normalise_vectors(vectors, index.width)))
    )
    wanted = np.flatnonzero(cells >= cells[rows])
    wanted = wanted[rows[wanted].argsort(kind="stable")]
    return to_list_array(cells[wanted], run_starts(rows[wanted]))


def _core_edges(cores: DataFrame) -> DataFrame:
    """A core's residents are linked with all the rest of it, and so its visitors with them."""
    is_home = F.col("is_home")
    totals = cores.groupBy("group").agg(
        F.sum("copies").alias("everyone"),
        F.sum(F.when(is_home, F.col("copies"))).alias("residents"),
        F.min(F.when(is_home, F.col("node"))).alias("linked"),
    )
    others = F.when(is_home, F.col("everyone") - F.col("copies")).otherwise(
        F.col("residents")
    )
    return lookup_join(cores, totals.dropna(), "group").select(
        "key", others, "node", "linked"
    )


def _compare_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Each linked row's links within the tile, and the least node that it reaches over them."""
    tile = tile.sort_by("node")
    vectors = tile["vector"].combine_chunks()
    kinds = tile["kind"].to_numpy()
    units, (left, right) = normalise_vectors(
        vectors, len(vectors[0])
    ), split_tile_indices(tile)
    one, other = np.nonzero(units[left] @ units[right].T >= threshold)
    one, other = left[one], right[other]
    meets = np.array(
        [np.isin(range(len(_COMPARABLE_KINDS)), met) for met in _COMPARABLE_KINDS]
    )
    is_new = meets[kinds[one], kinds[other]] & (
        (one < other) | (not np.array_equal(left, right))
    )
    one, other = one[is_new], other[is_new]

    copies = tile["copies"].to_numpy()
    n_links = np.zeros(len(tile), np.int64)
    np.add.at(n_links, one, copies[other])
    np.add.at(n_links, other, copies[one])
    linked = tile["node"].take(_label_components(len(tile), one, other))
    found = {
        "key": tile["key"],
        "n_links": n_links,
        "node": tile["node"],
        "linked": linked,
    }
    return pa.table(found).filter(n_links > 0)


def _label_components(size: int, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """For each of `size` rows, the least row that it reaches over the given pairs."""
    least = np.arange(size)
    while len(one):
        np.minimum.at(least, np.maximum(one, other), np.minimum(one, other))
        while (least[least] != least).any():
            least = least[least]
        apart = least[one] != least[other]
        one = least[one[apart]]
        other = least[other[apart]]
    return least


def _assign_components(rows: DataFrame, links: DataFrame) -> DataFrame:
    totals = links.groupBy("key", "node").agg(F.sum("n_links").alias("n_links"))
    usable = totals.withColumn("is_usable", F.lit(True))
    counted = materialize(
        lookup_join(rows, usable, ["key", "is_usable"], "left").drop("key")
    )
    ties = links.select("node", "linked").union(
        counted.select("vec_id", "node").dropna()
    )
    groups = connected_components(ties.distinct())
    grouped = counted.drop("node").join(
        groups, F.col("vec_id") == F.col("node"), "left"
    )
    return grouped.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
        F.col("component").isNull().alias("kept"),
    )
