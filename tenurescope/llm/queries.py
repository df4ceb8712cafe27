"""Entry points that run each corpus operator over a full table in a corpus folder.

The folder holds `<table>.parquet` for `documents` (doc_id, text, lang, source), `benchmark`
(item_id, text), `labels` (doc_id, toxic), `pages` (page_id, url, html), `embeddings` (vec_id,
embedding, label) and `conversations`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenurescope.llm.collocations import top_collocations, mine_collocations
from tenurescope.llm.contamination import measure_contamination
from tenurescope.llm.frames import select_id_and_text, extract_words
from tenurescope.llm.lexicon_fitting import fit_lexicon
from tenurescope.llm.licences import scan_licences
from tenurescope.llm.minhash import MinHashConfig
from tenurescope.llm.mixing import MixtureConfig, mix_sources
from tenurescope.llm.near_duplicates import find_near_duplicate_groups
from tenurescope.llm.postings import PostingsIndex
from tenurescope.llm.quality import BASE_RULES, evaluate_quality
from tenurescope.llm.ranked_search import RankedIndex
from tenurescope.llm.sharding import (
    assign_shards,
    build_uniform_tree,
    shard_for_key,
    add_region,
)
from tenurescope.llm.similar_vectors import find_similar_vector_groups
from tenurescope.llm.substrings import remove_repeated_passages
from tenurescope.llm.toxicity import score_toxicity
from tenurescope.llm.warc import read_archives, write_archives
from tenurescope.operators.joins import lookup_join
from tenurescope.sources.scratch import (
    materialize,
    new_scratch_folder,
    ensure_parallelism,
)

NUM_SHARDS = 8
TOXICITY_THRESHOLD = 0.7
TRAINING_MIX = MixtureConfig(entropy=0, flattening=0.75, max_repeats=2)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus folder."""
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-word passages seen in an earlier document; return word counts and a checksum."""
    deduplicated = remove_repeated_passages(read_table(spark, folder, "documents"))
    digest = F.sha2(F.array_join(extract_words("text"), " "), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def web_archive_round_trip(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write all pages to WARC files and read their metadata back, resolving revisit records."""
    index = write_archives(
        read_table(spark, folder, "pages"), target or new_scratch_folder(spark, "warc")
    )
    payload_size = F.length("payload").cast("long")
    records = materialize(
        read_archives(index).withColumn("size", payload_size).drop("url", "payload")
    )
    responses = (
        records.filter(F.col("record_type") == "response")
        .groupBy(F.col("record_id").alias("refers_to"))
        .agg(
            F.min("page_id").alias("original_id"), F.min("size").alias("original_size")
        )
    )
    # Join each response to itself, since null join keys would skew them all into one partition.
    keyed = records.withColumn("refers_to", F.coalesce("refers_to", "record_id"))
    return lookup_join(keyed, responses, "refers_to", "left").select(
        "page_id",
        F.col("original_size").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        F.when(F.col("record_type") == "revisit", F.col("original_id")).alias(
            "refers_to"
        ),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's base metrics and whether it passes the quality rules."""
    evaluated = evaluate_quality(_read_documents(spark, folder))
    base_failed = F.arrays_overlap(
        "failed_rules", F.lit([rule.name for rule in BASE_RULES])
    )
    return evaluated.select(
        *[
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ],
        base_failed.alias("base_failed"),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def shard_placement(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a shard (of eight) and slot, plus its shard after adding a region."""
    text_bytes = F.col("text").cast("binary")
    doc_metadata = select_id_and_text(read_table(spark, folder, "documents")).select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    tree = build_uniform_tree(NUM_SHARDS)
    sharded = assign_shards(materialize(doc_metadata), tree, ties=["text_crc32"])
    return sharded.withColumn(
        "grown_shard", shard_for_key(F.col("doc_id"), add_region(tree))
    )


def temperature_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Temperature-sample the sources, using the corpus word count as the token budget."""
    n_tokens = F.size(extract_words("text")).alias("n_tokens")
    token_counts = materialize(
        _read_documents(spark, folder).select("doc_id", "source", n_tokens)
    )
    return mix_sources(token_counts, TRAINING_MIX, tokens=F.col("n_tokens"))


def licence_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licences detected in each document, with the best-matching passage."""
    scanned = scan_licences(_read_documents(spark, folder))
    licence_list = F.array_join("licences", ",").alias("licences")
    return scanned.select("doc_id", "licence", "dice", "passage", licence_list)


def benchmark_overlap(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Count each document's words that are covered by a 13-gram from a benchmark item."""
    index = PostingsIndex.build(
        _read_documents(spark, folder), target or new_scratch_folder(spark, "postings")
    )
    contamination = measure_contamination(index, read_table(spark, folder, "benchmark"))
    items = F.sort_array(F.col("items").cast("array<string>"))
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        "contaminated",
        F.size("near_items").cast("long").alias("n_near_items"),
    )


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents using four-word shingles and a 0.8 similarity threshold."""
    return find_near_duplicate_groups(
        _read_documents(spark, folder), MinHashConfig(shingle_words=4)
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a lexicon fitted with a third of the labels held out."""
    docs = _read_documents(spark, folder)
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3
    is_held_out = fold.eqNullSafe(1)
    lexicon = fit_lexicon(
        docs, read_table(spark, folder, "labels").filter(~is_held_out)
    )
    return score_toxicity(docs, lexicon).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def phrase_collocations(
    spark: SparkSession, folder: str, per_language: int = 2000
) -> DataFrame:
    """Return each language's most cohesive bigrams and trigrams that occur at least ten times."""
    return top_collocations(
        mine_collocations(_read_documents(spark, folder)), per_language
    )


def embedding_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's degree and component, linking same-label vectors at cosine >= 0.98."""
    return find_similar_vector_groups(
        ensure_parallelism(read_table(spark, folder, "embeddings"))
    )


def benchmark_search(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Return the top ten documents for each benchmark item, ranked by integer BM25 score."""
    index = RankedIndex.build(
        _read_documents(spark, folder), target or new_scratch_folder(spark, "ranked")
    )
    return index.search(read_table(spark, folder, "benchmark"))


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return ensure_parallelism(read_table(spark, folder, "documents"))
