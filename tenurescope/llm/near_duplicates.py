"""Near-duplicate document grouping with MinHash LSH and connected components.

Two documents share an edge if they share a band, their signatures agree, and their full shingle
sets meet the similarity threshold. No such match is lost, and no edge below the threshold is added,
yet the pairs within a bucket are never enumerated:

1. Documents with identical shingle sets are collapsed into one node.
2. Each bucket member is compared only with the bucket's leader. This connects most near-duplicates.
3. A bucket is resolved when its non-leader members are all in one component. The rest are resolved
   exactly by `open_buckets`, using their nodes' rarest shingles.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenurescope.llm.components import connected_components
from tenurescope.llm.frames import select_id_and_text
from tenurescope.llm.minhash import MinHashConfig, sketch_documents
from tenurescope.llm.open_buckets import find_remaining_edges
from tenurescope.operators.joins import lookup_join
from tenurescope.sources.scratch import materialize, materialize_and_clean_up


def find_near_duplicate_groups(
    docs: DataFrame,
    settings: MinHashConfig = MinHashConfig(),
    tile_shingles: int = 150_000,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each input row.

    `component_id` is the smallest id in the document's connected component, and that document is
    the one kept. The full text is tokenized on ASCII whitespace, with A-Z lowercased.

    A null or blank text has no shingles and forms a singleton group. Rows that share an id count
    as one document, which can match through any of its texts. A row with a null id matches nothing:
    its component is null and it is kept. Other columns are ignored; empty input gives empty output.
    """
    return materialize_and_clean_up(
        docs.sparkSession,
        lambda: _group(select_id_and_text(docs), settings, tile_shingles),
    )


def drop_near_duplicates(
    docs: DataFrame, settings: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return the documents that `find_near_duplicate_groups` keeps, with all their columns.

    Rows are also deduplicated on `doc_id` and `text`. That step only compares the texts of ids
    that occur more than once, and is spread across tasks even if every id is null.
    """
    id_counts = (
        find_near_duplicate_groups(docs, settings).groupBy("doc_id", "kept").count()
    )
    flagged_ids = materialize(
        id_counts.toDF("id", "kept", "n").filter("NOT kept OR n > 1")
    )
    same_id = docs["doc_id"].eqNullSafe(flagged_ids["id"])
    deduplicated = docs.join(
        flagged_ids.filter("kept"), same_id, "semi"
    ).dropDuplicates(["doc_id", "text"])
    return docs.join(flagged_ids, same_id, "anti").union(deduplicated)


def _group(texts: DataFrame, settings: MinHashConfig, tile_shingles: int) -> DataFrame:
    sketches = materialize(
        sketch_documents(texts, settings, ["n_shingles", "set_key", "bands"])
    )
    eligible = sketches.filter(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0))
    nodes = eligible.groupBy("set_key", "n_shingles").agg(
        F.min("doc_id").alias("node"),
        F.first("bands").alias("bands"),
        F.count("*").alias("n"),
    )
    exact_duplicates = lookup_join(
        eligible, nodes.filter("n > 1").select("set_key", "node"), "set_key"
    )

    members = materialize(_find_candidate_buckets(nodes))
    candidate_texts = texts.join(
        members.select(F.col("node").alias("doc_id")).distinct(), "doc_id", "semi"
    )
    shingle_sets = sketch_documents(
        candidate_texts.distinct(), settings, ["n_shingles", "shingles", "signature"]
    )
    shingle_sets = materialize(shingle_sets.withColumnRenamed("doc_id", "node"))

    non_leaders = members.filter(F.col("node") != F.col("leader.node"))
    components = connected_components(
        _verify_leader_edges(non_leaders, shingle_sets, settings)
    )
    unresolved = _find_unresolved_nodes(non_leaders, components).join(
        shingle_sets.drop("signature"), "node"
    )
    remaining_edges = find_remaining_edges(unresolved, settings, tile_shingles)
    groups = connected_components(
        components.union(remaining_edges).union(
            exact_duplicates.select("doc_id", "node")
        )
    )

    return sketches.join(groups, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component", "doc_id").alias("component_id"),
        F.col("component").isNull().alias("kept"),
    )


def _find_candidate_buckets(nodes: DataFrame) -> DataFrame:
    """Return each `node` of every multi-node `bucket`, with its `leader` and `smallest` set size.

    The leader is the member whose shared buckets have the largest total size. In a cluster of
    near-duplicates this is the most representative text, which most of the others resemble.
    """
    memberships = nodes.select("node", "n_shingles", F.explode("bands").alias("bucket"))
    bucket_stats = memberships.groupBy("bucket").agg(F.count("*"), F.min("n_shingles"))
    candidates = lookup_join(
        memberships,
        bucket_stats.toDF("bucket", "n", "smallest").filter("n > 1"),
        "bucket",
    )
    total_bucket_size = F.sum("n").over(Window.partitionBy("node")).alias("company")
    scored = materialize(
        candidates.select("bucket", "node", "smallest", total_bucket_size)
    )
    leaders = scored.groupBy("bucket").agg(
        F.max(F.struct("company", "node")).alias("leader")
    )
    return lookup_join(scored.drop("company"), leaders, "bucket")


def _verify_leader_edges(
    non_leaders: DataFrame, shingle_sets: DataFrame, settings: MinHashConfig
) -> DataFrame:
    """Return the (node, leader) pairs that pass both the signature and exact Jaccard checks."""
    pairs = non_leaders.select("node", F.col("leader.node").alias("leader")).distinct()
    sketches = shingle_sets.select(
        "node", F.struct("n_shingles", "signature", "shingles")
    )
    left, right = F.col("ours"), F.col("theirs")
    matching_hashes = F.filter(
        left.signature, lambda min_hash, i: min_hash == right.signature[i]
    )
    overlap = F.size(F.array_intersect(left.shingles, right.shingles)).cast("long")
    is_similar = settings.is_reached(
        overlap, left.n_shingles + right.n_shingles - overlap
    )
    return (
        pairs.join(sketches.toDF("node", "ours"), "node")
        .join(sketches.toDF("leader", "theirs"), "leader")
        .filter((F.size(matching_hashes) >= settings.least_agreement) & is_similar)
        .select("node", "leader")
    )


def _find_unresolved_nodes(non_leaders: DataFrame, components: DataFrame) -> DataFrame:
    """Return each non-leader `node` that is in an unresolved bucket.

    Each row has the node's component (`part`), and the `leaders` and `smallest` set size of its
    unresolved buckets.
    """
    component_id = F.coalesce("component", "node")
    memberships = non_leaders.join(components, "node", "left").withColumn(
        "part", component_id
    )
    is_unresolved = (F.min("part") != F.max("part")).alias("is_open")
    unresolved_buckets = (
        memberships.groupBy("bucket").agg(is_unresolved).filter("is_open")
    )
    return (
        lookup_join(memberships, unresolved_buckets, "bucket")
        .groupBy("node", "part")
        .agg(
            F.collect_set("leader.node").alias("leaders"),
            F.min("smallest").alias("smallest"),
        )
    )
