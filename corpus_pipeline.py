"""Pipeline from raw documents to training shards: filter, deduplicate, decontaminate, mix, shard.

Each stage takes the Spark session, the previous stage's output, and the corpus directory.
All stages but the last preserve the input columns, regardless of how extra columns are named.
Every stage accepts an empty DataFrame.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenurescope.llm.contamination import drop_contaminated
from tenurescope.llm.frames import unpack_row, pack_row
from tenurescope.llm.mixing import mix_sources
from tenurescope.llm.near_duplicates import drop_near_duplicates
from tenurescope.llm.quality import evaluate_quality
from tenurescope.llm.queries import NUM_SHARDS, TRAINING_MIX, read_table
from tenurescope.llm.sharding import assign_shards, tiebreaker_hash, build_uniform_tree
from tenurescope.sources.scratch import materialize_and_clean_up, ensure_parallelism


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail a quality rule, including those with null or empty text.

    Long texts are evaluated in full and never rejected for their length. Duplicate rows are
    either all kept or all dropped.
    """
    return unpack_row(evaluate_quality(docs.select(pack_row(), "text")).filter("kept"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (five-word shingle similarity >= 0.8).

    Exact duplicate rows collapse to one. Rows with a null id or no words are not clustered and
    are kept. Long texts are compared without truncation.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows with at least 5% of their words in 13-grams shared with the benchmark table.

    Each row is evaluated independently on its full text, regardless of id or length. Rows with
    no words are kept.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones (at most 2x), preserving the word count.

    A row is emitted once per draw, without truncation. Duplicate rows are sampled like any other
    row. Rows with no words are dropped; a null source is treated as its own source.
    """
    packed_df = docs.select(pack_row(), "doc_id", "source", "text")
    return unpack_row(mix_sources(packed_df, TRAINING_MIX, ties=["text"]))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a unique (`shard`, `slot`) pair, replacing any columns with those names.

    Rows with the same id (including null) share a shard and are shuffled within it, so copies of
    an upsampled document are not consecutive. Texts pass through unchanged, even if null or long.
    """
    hashed_df = docs.select(pack_row(), "doc_id", F.xxhash64("text").alias("text_hash"))
    packed_df = hashed_df.withColumn("copy", tiebreaker_hash("doc_id", "text_hash"))
    return unpack_row(
        assign_shards(packed_df, build_uniform_tree(NUM_SHARDS), ties=["copy"]),
        "shard",
        "slot",
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_clean_up(
            spark, partial(stage, spark, ensure_parallelism(docs), sf_dir)
        )
    return docs
