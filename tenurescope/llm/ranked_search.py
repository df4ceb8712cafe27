"""Ranked lexical search: BM25 over a persisted, sharded index, using Block-Max MaxScore.

The index is partitioned by document into shards of bounded size and is never shuffled: queries
are broadcast to it in batches of bounded size. Each shard keeps a top-k heap per query, and Spark
merges the heaps. A few pilot shards are searched first to give the others a pruning threshold.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenurescope.llm.frames import (
    select_id_and_text,
    text_or_empty,
    write_large_rows,
    extract_terms,
)
from tenurescope.llm.max_score import (
    SHARD_SCHEMA,
    Bm25,
    ShardSearcher,
    build_shard_index,
)
from tenurescope.llm.words import (
    TERM_BYTE_TABLE,
    iter_rows,
    single_row_batch,
    iter_text_chunks,
)
from tenurescope.operators.joins import lookup_join
from tenurescope.operators.ranking import top_per_group
from tenurescope.sources.scratch import materialize, materialize_and_clean_up

_INDEX_SCHEMA = f"is_pilot boolean, n_documents long, {SHARD_SCHEMA}"
_FILES_PER_PILOT = 16


@dataclass(frozen=True)
class RankedIndex:
    """A persisted BM25 index with one row per shard, built once and reused across searches."""

    shards: DataFrame

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        folder: str,
        bm25: Bm25 = Bm25(),
        shard_bytes: int = 8 << 20,
    ) -> "RankedIndex":
        """Index every term of each row's full `text` and write the index to a new folder.

        Rows without terms, such as those with null or empty text, are excluded. Every other row
        counts as a document, even if its `doc_id` is duplicated or null. Other columns are ignored.
        """
        texts = select_id_and_text(docs)
        doc_lengths = texts.select(F.col("text").cast("binary")).mapInArrow(
            _count_terms, "n long"
        )
        n_documents, n_terms = doc_lengths.agg(
            F.count_if(F.col("n") > 0), F.sum("n")
        ).first()

        def index_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            # The flag is constant within a file, so each search pass can skip the other's files.
            is_pilot = TaskContext.get().partitionId() % _FILES_PER_PILOT == 0
            for chunk in iter_text_chunks(batches, shard_bytes):
                if shard := build_shard_index(chunk, bm25, n_documents, n_terms):
                    yield single_row_batch(
                        is_pilot=is_pilot, n_documents=n_documents, **shard
                    )

        return cls(
            write_large_rows(texts.mapInArrow(index_partition, _INDEX_SCHEMA), folder)
        )

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "RankedIndex":
        """Load an existing index from a folder."""
        return cls(spark.read.schema(_INDEX_SCHEMA).parquet(folder))

    def search(
        self, queries: DataFrame, k: int = 10, batch_bytes: int = 8 << 20
    ) -> DataFrame:
        """Return the top `k` documents per query `text` as `item_id`, `rank`, `doc_id`, `score`.

        The score is the sum of weight times impact over the query's distinct terms. A term found
        in df of N documents has IDF weight floor(1000 ln((2N + 2) / (2 df + 1))). Only positive
        scores are returned. Ties break by ascending id, nulls last. Pruning never changes results.

        Rows that share an `item_id`, including null, are merged into one query. Null or empty text
        returns no results, as does an empty index. Long text is not truncated. Other columns are
        ignored. About `batch_bytes` of queries are broadcast at a time.
        """
        if k < 1:
            raise ValueError("At least one result must be asked for.")

        def select_top_k(hits: DataFrame) -> DataFrame:
            order = [F.desc("score"), F.asc_nulls_last("doc_id")]
            return top_per_group(hits, ["item_id"], order, k, "rank")

        def search_batch(batch: DataFrame) -> DataFrame:
            pilot_hits = _top_k_per_shard(
                self.shards.filter("is_pilot"), batch.withColumn("floor", F.lit(1)), k
            )
            min_scores = (
                select_top_k(pilot_hits)
                .filter(F.col("rank") == k)
                .select("item_id", "score")
            )
            same_item = F.col("item_id").eqNullSafe(F.col("item"))
            with_min_scores = batch.join(
                min_scores.toDF("item", "floor"), same_item, "left"
            ).fillna(1, "floor")
            return pilot_hits.union(
                _top_k_per_shard(self.shards.filter("NOT is_pilot"), with_min_scores, k)
            )

        def search_all_batches() -> DataFrame:
            weighted = materialize(self._weigh(queries))
            query_bytes = F.octet_length(F.array_join("terms", "")) + 16 * F.size(
                "terms"
            )
            n_batches = (
                weighted.agg(F.sum(query_bytes)).first()[0] or 0
            ) // batch_bytes + 1
            batch_id = F.pmod(F.xxhash64("item_id"), F.lit(n_batches))
            batch_hits = [
                search_batch(weighted.filter(batch_id == n)) for n in range(n_batches)
            ]
            merged = select_top_k(reduce(DataFrame.union, batch_hits))
            return merged.select("item_id", "rank", "doc_id", "score")

        return materialize_and_clean_up(queries.sparkSession, search_all_batches)

    def _weigh(self, queries: DataFrame) -> DataFrame:
        """Return each `item_id` with its `terms` that have a positive IDF, and their `weights`."""
        terms = F.explode(extract_terms(text_or_empty())).alias("term")
        query_terms = materialize(queries.select("item_id", terms).distinct())
        doc_frequencies = F.inline(F.arrays_zip("terms", "frequencies")).alias(
            "term", "frequency"
        )
        idf_ratio = (2 * F.max("n_documents") + 2) / (2 * F.sum("frequency") + 1)
        weights = (
            self.shards.select("n_documents", doc_frequencies)
            .join(materialize(query_terms.select("term").distinct()), "term", "semi")
            .groupBy("term")
            .agg(F.floor(1000 * F.log(idf_ratio)).alias("weight"))
            .filter("weight > 0")
        )
        return (
            lookup_join(query_terms, weights, "term")
            .groupBy("item_id")
            .agg(F.collect_list(F.struct("term", "weight")).alias("used"))
            .selectExpr("item_id", "used.term AS terms", "used.weight AS weights")
        )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = [
            len(text.as_py().translate(TERM_BYTE_TABLE).split())
            for text in batch["text"]
        ]
        yield pa.record_batch({"n": pa.array(counts, pa.int64())})


def _top_k_per_shard(shards: DataFrame, batch: DataFrame, k: int) -> DataFrame:
    """Return each shard's top `k` documents per query that score at least the query's `floor`."""
    query_table = batch.select("item_id", "terms", "weights", "floor").toArrow()
    broadcast_queries = batch.sparkSession.sparkContext.broadcast(query_table)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in iter_rows(batches):
            yield from _search_shard(shard, broadcast_queries.value, k).to_batches()

    schema = batch.select("item_id").schema.add("doc_id", "long").add("score", "long")
    try:
        return materialize(shards.mapInArrow(search_partition, schema))
    finally:
        broadcast_queries.destroy()


def _search_shard(shard: pa.StructScalar, queries: pa.Table, k: int) -> pa.Table:
    terms = queries["terms"].combine_chunks()
    searcher = ShardSearcher(shard)
    term_ids = (
        pc.index_in(terms.flatten(), shard["terms"].values).fill_null(-1).to_numpy()
    )
    weights = pc.list_flatten(queries["weights"]).to_numpy()
    matched = np.flatnonzero(term_ids >= 0)
    by_query = np.split(
        matched, matched.searchsorted(terms.value_lengths().to_numpy().cumsum())
    )
    hits = [
        (query_idx, *hit)
        for query_idx, (term_idx, min_score) in enumerate(
            zip(by_query, queries["floor"].to_pylist())
        )
        for hit in searcher.best(
            term_ids[term_idx].astype(np.int64), weights[term_idx], k, min_score
        )
    ]
    query_rows, scores, doc_rows = np.array(hits, np.int64).reshape(-1, 3).T
    doc_ids = shard["doc_ids"].values.take(doc_rows)
    return pa.table(
        {
            "item_id": queries["item_id"].take(query_rows),
            "doc_id": doc_ids,
            "score": scores,
        }
    )
