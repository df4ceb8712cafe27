"""Inverted index shards with compressed posting blocks and Block-Max MaxScore search.

Each posting list is split into blocks of variable-byte encoded row gaps and term frequencies. A
block's first row, last row and maximum impact are available without decompressing it.
Search uses MaxScore (Turtle and Flood, 1995) with block-max bounds (Ding and Suel, 2011).
"""

import heapq
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tenurescope.llm.words import (
    TERM_BYTE_TABLE,
    TokenizedTexts,
    concat_ranges,
    run_starts,
)

SHARD_SCHEMA = (
    "doc_ids array<long>, dampings array<long>, terms array<string>, frequencies array<int>, "
    "first_rows array<int>, last_rows array<int>, maxima array<int>, sizes array<int>, "
    "postings binary"
)

POSTINGS_PER_BLOCK = 64
# Rows are searched in windows of up to about `_PAIRS_AT_ONCE` (row, posting list) pairs. Without an
# initial score threshold, the window starts at `_FIRST_WINDOW` rows and grows 4x per iteration.
_FIRST_WINDOW, _PAIRS_AT_ONCE = 256, 1 << 20


@dataclass(frozen=True)
class Bm25:
    """Fixed-point BM25 parameters, with `k1` in tenths and `b` in hundredths."""

    k1: int = 8
    b: int = 90

    def __post_init__(self):
        if self.k1 < 0 or not 0 <= self.b <= 100:
            raise ValueError(
                "k1 may not be negative, and b must lie between 0 and 100."
            )

    def damping(self, doc_length: int, n_documents: int, n_terms: int) -> int:
        """Return the BM25 length normalisation term for a document, in thousandths."""
        return self.k1 * (100 - self.b + self.b * doc_length * n_documents // n_terms)


def compute_impacts(term_freqs: np.ndarray, length_norms: np.ndarray) -> np.ndarray:
    """Compute each posting's score contribution per unit of term weight (at most one million)."""
    return 10**9 * term_freqs // (1000 * term_freqs + length_norms)


def build_shard_index(
    chunk: pa.Table, bm25: Bm25, n_documents: int, n_terms: int
) -> dict | None:
    """Index documents in `doc_id` order as a `SHARD_SCHEMA` record, or None if they have no terms."""
    chunk = chunk.sort_by("doc_id")
    tokenized = TokenizedTexts(chunk["text"], TERM_BYTE_TABLE)
    if not len(tokenized.rows):
        return None
    length_norms = np.array(
        [bm25.damping(n, n_documents, n_terms) for n in tokenized.counts.tolist()]
    )
    encoded_terms = tokenized.tokens.dictionary_encode()
    term_row_keys = (
        encoded_terms.indices.to_numpy().astype(np.int64) << 32 | tokenized.rows
    )
    postings, term_freqs = np.unique(term_row_keys, return_counts=True)
    rows = postings & 2**32 - 1
    doc_freqs = np.bincount(postings >> 32)
    block_starts = np.flatnonzero(
        concat_ranges(np.zeros_like(doc_freqs), doc_freqs) % POSTINGS_PER_BLOCK == 0
    )
    gaps = np.diff(rows, prepend=0)
    gaps[block_starts] = 0
    compressed, byte_lengths = compress(np.column_stack([gaps, term_freqs]).ravel())
    return {
        "doc_ids": chunk["doc_id"].combine_chunks(),
        "dampings": length_norms,
        "terms": encoded_terms.dictionary.cast(pa.string()),
        "frequencies": doc_freqs.astype(np.int32),
        "first_rows": rows[block_starts].astype(np.int32),
        "last_rows": np.maximum.reduceat(rows, block_starts).astype(np.int32),
        "maxima": np.maximum.reduceat(
            compute_impacts(term_freqs, length_norms[rows]), block_starts
        ).astype(np.int32),
        "sizes": np.add.reduceat(byte_lengths, 2 * block_starts, dtype=np.int32),
        "postings": compressed.tobytes(),
    }


def compress(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Variable-byte encode integers, returning the bytes and each value's encoded length.

    Low-order bits come first, and the high bit of each byte is the continuation flag.
    """
    shifts = range(0, max(int(values.max()).bit_length(), 1), 7)
    digits = np.column_stack(
        [(values >> shift & 0x7F).astype(np.uint8) for shift in shifts]
    )
    is_needed = np.column_stack([values >> shift > 0 for shift in shifts])
    is_needed[:, 0] = True
    digits[:, :-1] |= is_needed[:, 1:].astype(np.uint8) << 7
    return digits[is_needed], is_needed.sum(axis=1, dtype=np.uint8)


def decompress(compressed: np.ndarray) -> np.ndarray:
    """Decode the variable-byte integers produced by `compress`."""
    is_last_byte = compressed < 0x80
    if is_last_byte.all():
        return compressed.astype(np.int64)
    byte_lengths = np.diff(np.flatnonzero(is_last_byte), prepend=-1)
    digits = (compressed & 0x7F).astype(np.int64) << 7 * concat_ranges(
        np.zeros_like(byte_lengths), byte_lengths
    )
    return np.add.reduceat(digits, byte_lengths.cumsum() - byte_lengths)


class ShardSearcher:
    """Top-k search over one `SHARD_SCHEMA` record. `decompressed` counts the blocks decoded."""

    def __init__(self, shard: pa.StructScalar):
        def read_column(name: str) -> np.ndarray:
            return shard[name].values.to_numpy().astype(np.int64)

        self.decompressed = 0
        self._code = np.frombuffer(shard["postings"].as_buffer(), np.uint8)
        self._dampings = read_column("dampings")
        self._sizes = read_column("sizes")
        self._offsets = self._sizes.cumsum() - self._sizes
        doc_freqs = read_column("frequencies")
        n_blocks = (doc_freqs - 1) // POSTINGS_PER_BLOCK + 1
        list_ends = n_blocks.cumsum()
        self._counts = np.full(list_ends[-1], POSTINGS_PER_BLOCK)
        self._counts[list_ends - 1] = (doc_freqs - 1) % POSTINGS_PER_BLOCK + 1
        self._list_maxima = np.maximum.reduceat(
            read_column("maxima"), list_ends - n_blocks
        )
        # Keys pack the term ID (high 32 bits) and row (low 32 bits). An empty sentinel block is last.
        term_prefixes = np.arange(len(doc_freqs)).repeat(n_blocks) << 32
        sentinel_key = len(doc_freqs) << 32
        self._first_keys = np.append(
            term_prefixes | read_column("first_rows"), sentinel_key
        )
        self._last_keys = np.append(
            term_prefixes | read_column("last_rows"), sentinel_key
        )
        self._maxima = np.append(read_column("maxima"), 0)

    def best(
        self, term_ids: np.ndarray, weights: np.ndarray, k: int, min_score: int
    ) -> list[tuple]:
        """Return the top `k` (score, row) pairs scoring at least `min_score`, which must be positive.

        Ties go to the earlier row. Posting lists whose upper bounds sum to less than the current
        threshold are non-essential: a row that appears only in those lists cannot reach it. More
        lists become non-essential as the heap fills and the threshold rises.
        """
        upper_bounds = weights * self._list_maxima[term_ids]
        order = upper_bounds.argsort()
        term_ids = term_ids[order]
        weights = weights[order]
        cumulative_bounds = upper_bounds[order].cumsum()
        heap = []
        start = 0
        width = _FIRST_WINDOW if min_score == 1 else _PAIRS_AT_ONCE
        while start < len(self._dampings):
            threshold = heap[0][0] + 1 if len(heap) == k else min_score
            pivot = cumulative_bounds.searchsorted(threshold)
            if pivot == len(term_ids):
                break
            width = min(
                width, len(self._dampings) - start, _PAIRS_AT_ONCE // len(term_ids) + 1
            )
            rows, scores = self._candidates(
                term_ids[pivot:], weights[pivot:], start, width
            )
            rows, scores = self._complete(
                rows, scores, term_ids[:pivot], weights[:pivot], threshold
            )
            for i in np.argsort(-scores, kind="stable")[:k]:
                push = heapq.heappush if len(heap) < k else heapq.heappushpop
                push(heap, (int(scores[i]), -int(rows[i])))
            start, width = start + width, 4 * width
        return [(score, -neg_row) for score, neg_row in heap]

    def _candidates(
        self, term_ids: np.ndarray, weights: np.ndarray, start: int, width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the window's rows that appear in the essential lists, with their partial scores."""
        first_blocks = self._last_keys.searchsorted(term_ids << 32 | start)
        n_blocks = (
            self._first_keys.searchsorted(term_ids << 32 | start + width) - first_blocks
        )
        blocks = concat_ranges(first_blocks, n_blocks)
        _, rows, impacts = self._read(blocks)
        impacts *= weights.repeat(n_blocks).repeat(self._counts[blocks])
        in_window = (rows >= start) & (rows < start + width)
        scores = np.zeros(width, np.int64)
        np.add.at(scores, rows[in_window] - start, impacts[in_window])
        return start + np.flatnonzero(scores), scores[scores > 0]

    def _complete(
        self,
        rows: np.ndarray,
        scores: np.ndarray,
        term_ids: np.ndarray,
        weights: np.ndarray,
        threshold: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Add scores from the non-essential lists and return the rows and scores meeting `threshold`.

        Lists are read in batches that double in size, highest upper bound first. A block is
        decompressed only for candidates whose remaining block-max bounds could reach the threshold.
        """
        keys = term_ids[:, None] << 32 | rows
        blocks = self._last_keys.searchsorted(keys)
        upper_bounds = (
            (self._first_keys[blocks] <= keys) * self._maxima[blocks] * weights[:, None]
        )
        remaining_bounds = upper_bounds.cumsum(axis=0)
        active = np.arange(len(rows))
        n_unread = len(term_ids)
        while n_unread:
            active = active[
                scores[active] + remaining_bounds[n_unread - 1, active] >= threshold
            ]
            if not len(active):
                break
            batch_start = max(2 * n_unread - len(term_ids) - 1, 0)
            term_idx, candidate_idx = np.nonzero(
                upper_bounds[batch_start:n_unread, active]
            )
            term_idx = term_idx + batch_start
            candidate_idx = active[candidate_idx]
            n_unread = batch_start
            blocks_to_read = np.sort(blocks[term_idx, candidate_idx])
            lookup_keys = keys[term_idx, candidate_idx]
            posting_keys, _, impacts = self._read(
                blocks_to_read[run_starts(blocks_to_read)]
            )
            pos = posting_keys.searchsorted(lookup_keys)
            np.add.at(
                scores,
                candidate_idx,
                (posting_keys[pos] == lookup_keys) * impacts[pos] * weights[term_idx],
            )
        active = active[scores[active] >= threshold]
        return rows[active], scores[active]

    def _read(self, blocks: np.ndarray) -> tuple[np.ndarray, ...]:
        """Decompress the blocks and return the keys, rows and impacts of their postings."""
        self.decompressed += len(blocks)
        compressed = self._code[
            concat_ranges(self._offsets[blocks], self._sizes[blocks])
        ]
        gaps, term_freqs = decompress(compressed).reshape(-1, 2).T
        counts = self._counts[blocks]
        gap_sums = gaps.cumsum()
        keys = gap_sums + (
            self._first_keys[blocks] - gap_sums[counts.cumsum() - counts]
        ).repeat(counts)
        rows = keys & 2**32 - 1
        return keys, rows, compute_impacts(term_freqs, self._dampings[rows])
