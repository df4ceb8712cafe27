"""A persistent positional inverted index with phrase and proximity search.

The index is partitioned by document into segments of bounded size. This bounds the posting lists of
even the most frequent term, and means every match can be found within a single segment.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenurescope.llm.frames import select_id_and_text
from tenurescope.llm.words import (
    TERM_BYTE_TABLE,
    TokenizedTexts,
    bounded_slices,
    to_list_array,
    run_starts,
    iter_text_chunks,
)
from tenurescope.operators.joins import lookup_join
from tenurescope.sources.scratch import materialize

# A posting packs the document's row in its segment (high 32 bits) and the word position (low 32).
_POSITION_MASK = 2**32 - 1

_INDEX_SCHEMA = (
    "segment long, term string, frequency int, postings array<long>, "
    "documents array<struct<doc_id: long, text_hash: long, n_words: long>>"
)
_MATCHES_SCHEMA = (
    "phrase long, segment long, row int, start long, end long, exact boolean"
)
_MAX_CANDIDATES_PER_BATCH = 1 << 20

# Broadcast threshold for the query terms, and the estimated overhead per term, both in bytes.
_BROADCAST_BYTES, _TERM_OVERHEAD = 64 << 20, 48


@dataclass(frozen=True)
class PostingsIndex:
    """An inverted index stored as Parquet. It is built once and can serve any number of searches."""

    stored: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, path: str, segment_bytes: int = 8 << 20
    ) -> "PostingsIndex":
        """Index every term of each row's full `text` into a new directory. Nulls have no terms."""

        def index_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            first_segment = TaskContext.get().partitionId() << 32
            for segment, chunk in enumerate(
                iter_text_chunks(batches, segment_bytes), first_segment
            ):
                yield from _index_segment(segment, chunk).to_batches()

        texts = select_id_and_text(docs).withColumn("text_hash", F.xxhash64("text"))
        texts.mapInArrow(index_partition, _INDEX_SCHEMA).write.parquet(
            path, compression="zstd"
        )
        return cls.open(docs.sparkSession, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "PostingsIndex":
        """Open an existing index at `path`."""
        return cls(spark.read.schema(_INDEX_SCHEMA).parquet(path))

    @property
    def documents(self) -> DataFrame:
        """Each indexed document's `segment`, `row` within it, `doc_id`, `text_hash` and `n_words`."""
        exploded = self.stored.select(
            "segment", F.posexplode("documents").alias("row", "document")
        )
        return exploded.select("segment", "row", "document.*")

    def search(
        self, phrases: DataFrame, slop: int = 0, phrase_batch_size: int = 100_000
    ) -> DataFrame:
        """Find where each phrase's `terms` occur in order, with at most `slop` intervening words.

        Returns the phrase's other columns, then the `segment` and `row` of `documents`, the
        positions `start` and `end` (exclusive), and whether the match is `exact`. These replace
        any input columns of the same name. Only the shortest match per phrase and start position
        is returned. Duplicate phrases each get their own matches; a phrase with no terms, or with
        a null term, has none.

        The query terms' posting lists are shuffled once, regardless of the number of phrases. Each
        phrase is sent only to the segments that contain its rarest term, where phrases are streamed
        against the posting lists in batches of at most `phrase_batch_size`.
        """
        phrase_id = F.monotonically_increasing_id().alias("phrase")
        keyed_phrases = phrases.select(phrase_id, "terms", F.struct("*").alias("given"))
        queries = materialize(keyed_phrases.filter(F.size("terms") > 0))
        phrase_terms = queries.select(
            "phrase", F.explode(F.array_distinct("terms")).alias("term")
        )
        query_terms = materialize(phrase_terms.select("term").distinct())
        estimated_bytes = (
            query_terms.agg(F.sum(F.octet_length("term") + _TERM_OVERHEAD)).first()[0]
            or 0
        )
        if estimated_bytes <= _BROADCAST_BYTES:
            query_terms = F.broadcast(query_terms)
        posting_lists = self.stored.join(query_terms, "term")

        term_segments = materialize(
            posting_lists.select("term", "segment", "frequency")
        )
        term_frequencies = term_segments.groupBy("term").agg(
            F.sum("frequency").alias("total")
        )
        rarest_terms = (
            lookup_join(phrase_terms, term_frequencies, "term", "left")
            .groupBy("phrase")
            .agg(F.min(F.struct("total", "term")).term.alias("term"))
            .join(queries.drop("given"), "phrase")
        )
        segment_queries = lookup_join(term_segments, rarest_terms, "term").select(
            "segment", "phrase", "terms"
        )
        matches = (
            posting_lists.select("segment", "term", "postings")
            .unionByName(segment_queries, allowMissingColumns=True)
            .repartition("segment")
            .sortWithinPartitions("segment", F.col("phrase").isNotNull())
            .mapInArrow(
                lambda batches: _search_segments(batches, slop, phrase_batch_size),
                _MATCHES_SCHEMA,
            )
        )
        match_cols = matches.columns[1:]
        passthrough_cols = [
            name
            for name in phrases.columns
            if name.lower() not in ("terms", *match_cols)
        ]
        joined = matches.join(queries.drop("terms"), "phrase")
        return joined.select(
            *[F.col("given")[name].alias(name) for name in passthrough_cols],
            *match_cols,
        )


def _index_segment(segment: int, chunk: pa.Table) -> pa.Table:
    """Build a segment: one row per term, sorted by term, plus one row listing its documents."""
    words = TokenizedTexts(chunk["text"], TERM_BYTE_TABLE)
    encoded = words.tokens.dictionary_encode()
    sort_keys = encoded.indices.to_numpy().astype(np.int64) << 32 | np.arange(
        len(encoded)
    )
    sort_keys.sort()
    token_indices = sort_keys & _POSITION_MASK
    rows = words.rows[token_indices]
    postings = to_list_array(
        rows << 32 | token_indices - words.offsets[rows], run_starts(sort_keys >> 32)
    )
    terms = pa.table(
        {
            "term": encoded.dictionary.cast(pa.string()),
            "frequency": postings.value_lengths(),
            "postings": postings,
        }
    )
    doc_metadata = chunk.select(["doc_id", "text_hash"]).append_column(
        "n_words", [words.counts]
    )
    documents = pa.ListArray.from_arrays(
        [0, len(chunk)], doc_metadata.to_struct_array().combine_chunks()
    )
    tables = [terms.sort_by("term"), pa.table({"documents": documents})]
    segment_table = pa.concat_tables(tables, promote_options="default")
    return segment_table.add_column(
        0, "segment", pa.repeat(segment, len(segment_table))
    )


class _SegmentPostings:
    """A segment's posting lists, concatenated into one sorted array of keys.

    A key is `term id * span + offset`. Offsets number the words across the segment's documents,
    with `margin` padding around each document so that no match can cross a document boundary.
    """

    def __init__(self, postings: pa.ListArray, margin: int):
        self.margin = margin
        values = postings.flatten().to_numpy()
        rows = values >> 32
        positions = values & _POSITION_MASK
        extents = np.zeros(rows.max() + 1, np.int64)
        np.maximum.at(extents, rows, positions + 1)
        self.row_starts = (extents + margin).cumsum() - extents
        self.span = self.row_starts[-1] + extents[-1] + margin
        self.sizes = postings.value_lengths().to_numpy().astype(np.int64)
        self.firsts = self.sizes.cumsum() - self.sizes
        bases = (np.arange(len(postings)) * self.span).repeat(self.sizes)
        self.keys = np.append(
            bases + self.row_starts[rows] + positions, np.iinfo(np.int64).max
        )

    def places(self, term_ids: np.ndarray) -> np.ndarray:
        """Return the offsets of each term's postings, concatenated in the order given."""
        sizes = self.sizes[term_ids]
        shifts = (self.firsts[term_ids] - (sizes.cumsum() - sizes)).repeat(sizes)
        return self.keys[np.arange(len(shifts)) + shifts] % self.span

    def seek(self, term_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each term's first offset at or after the given one, or `span` if there is none."""
        bases = term_ids * self.span
        return np.minimum(
            self.keys[self.keys.searchsorted(bases + offsets)] - bases, self.span
        )

    def match(self, phrases: np.ndarray, slop: int) -> tuple[np.ndarray, ...]:
        """Match equal-length phrases, returning each match's phrase index, first and last offset."""
        rarest_first = self.sizes[phrases].argsort(axis=1)
        anchors = phrases[np.arange(len(phrases)), rarest_first[:, 0]]
        phrase_idx = np.arange(len(phrases)).repeat(self.sizes[anchors])
        starts = (
            phrase_idx * self.span + self.places(anchors) - rarest_first[phrase_idx, 0]
        )
        starts = np.sort(starts[:, None] - np.arange(slop + 1), axis=None)
        phrase_idx, starts = np.divmod(starts[run_starts(starts)], self.span)
        for term_positions in rarest_first.T[1:]:
            expected = starts + term_positions[phrase_idx]
            within_slop = (
                self.seek(phrases[phrase_idx, term_positions[phrase_idx]], expected)
                <= expected + slop
            )
            phrase_idx = phrase_idx[within_slop]
            starts = starts[within_slop]
        ends = self.seek(phrases[phrase_idx, 0], starts)
        is_match = ends == starts
        for term_ids in phrases.T[1:]:
            ends = self.seek(term_ids[phrase_idx], ends + 1)
        is_match &= ends - starts < phrases.shape[1] + slop
        return phrase_idx[is_match], starts[is_match], ends[is_match]


def _search_segments(
    batches: Iterator[pa.RecordBatch], slop: int, phrase_batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Buffer each segment's posting lists, which arrive first, then stream its phrases in batches."""

    def split_by_group(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        is_phrase = batch["phrase"].is_valid().to_numpy(zero_copy_only=False)
        boundaries = [*run_starts(batch["segment"].to_numpy(), is_phrase), len(batch)]
        return (batch[start:end] for start, end in pairwise(boundaries))

    def group_key(chunk: pa.RecordBatch) -> tuple[int, bool]:
        return chunk["segment"][0].as_py(), chunk["phrase"][0].is_valid

    for (_, is_phrase_group), chunks in groupby(
        chain.from_iterable(map(split_by_group, batches)), group_key
    ):
        if not is_phrase_group:
            postings_table = pa.Table.from_batches(chunks)
            posting_lists = None
            continue
        for queries in (
            batch
            for chunk in chunks
            for batch in pa.table(chunk).to_batches(phrase_batch_size)
        ):
            margin = pc.max(queries["terms"].value_lengths()).as_py() + slop
            if posting_lists is None or posting_lists.margin < margin:
                posting_lists = _SegmentPostings(
                    postings_table["postings"].combine_chunks(), margin
                )
            yield _search_block(posting_lists, postings_table["term"], queries, slop)


def _search_block(
    posting_lists: _SegmentPostings,
    vocabulary: pa.ChunkedArray,
    queries: pa.RecordBatch,
    slop: int,
) -> pa.RecordBatch:
    """Match phrases by intersecting the posting lists of `vocabulary`, in batches of bounded cost."""
    lengths = queries["terms"].value_lengths().to_numpy()
    term_ids = (
        pc.index_in(queries["terms"].flatten(), vocabulary).fill_null(-1).to_numpy()
    )
    matches = [np.empty((3, 0), np.int64)]
    for length in np.unique(lengths):
        query_rows = np.flatnonzero(lengths == length)
        phrases = term_ids[
            lengths.cumsum()[query_rows, None] + np.arange(-length, 0)
        ].astype(np.int64)
        has_all_terms = (phrases >= 0).all(axis=1)
        query_rows = query_rows[has_all_terms]
        phrases = phrases[has_all_terms]
        candidate_counts = posting_lists.sizes[phrases].min(axis=1) * (slop + 1)
        for batch in bounded_slices(candidate_counts, _MAX_CANDIDATES_PER_BATCH):
            phrase_idx, starts, ends = posting_lists.match(phrases[batch], slop)
            matches.append([query_rows[batch][phrase_idx], starts, ends + 1])
    phrase_idx, starts, ends = np.concatenate(matches, axis=1)
    rows = posting_lists.row_starts.searchsorted(starts, side="right") - 1
    return pa.record_batch(
        {
            **{name: queries[name].take(phrase_idx) for name in ("phrase", "segment")},
            "row": rows.astype(np.int32),
            "start": starts - posting_lists.row_starts[rows],
            "end": ends - posting_lists.row_starts[rows],
            "exact": ends - starts == lengths[phrase_idx],
        }
    )
