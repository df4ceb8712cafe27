"""Shingling, MinHash signatures, LSH bands and the Jaccard threshold for near-duplicates."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame

from tenurescope.llm.words import (
    ASCII_LOWER_TABLE,
    TokenizedTexts,
    to_list_array,
    run_starts,
    iter_text_chunks,
    window_hashes,
)
from tenurescope.settings import SEED

# Small enough for a chunk's shingles to stay in the CPU cache across all hash functions.
_CHUNK_BYTES = 512 << 10

_SKETCH_TYPES = {
    "doc_id": "long",
    "n_shingles": "long",
    "set_key": "binary",
    "shingles": "array<long>",
    "signature": "array<int>",
    "bands": "array<long>",
}

Counts = Column | np.ndarray


@dataclass(frozen=True)
class MinHashConfig:
    """MinHash LSH parameters for near-duplicate detection.

    Documents are near-duplicates if their shingle sets have a Jaccard similarity of at least
    `threshold`. LSH misses a pair of similarity s with probability (1 - s^band_rows)^bands. With
    the defaults, that is about 1 in 8 million at 0.8 and 1 in 15 billion at 0.85.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 40
    band_rows: int = 5
    seed: int = SEED

    @property
    def least_agreement(self) -> int:
        """Minimum number of matching signature values.

        This is six standard deviations below the expected count for a pair at the threshold.
        """
        expected = self.bands * self.band_rows * self.threshold
        return math.floor(expected - 6 * math.sqrt(expected * (1 - self.threshold)))

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold's numerator and denominator."""
        return Fraction(self.threshold).limit_denominator().as_integer_ratio()

    def is_reached(self, intersection_size: Counts, union_size: Counts) -> Counts:
        """Check whether the Jaccard similarity meets the threshold, using integer arithmetic."""
        numerator, denominator = self.ratio
        return intersection_size * denominator >= union_size * numerator


def sketch_documents(
    docs: DataFrame, config: MinHashConfig, columns: Sequence[str]
) -> DataFrame:
    """Compute each document's MinHash sketch and return `doc_id` with the requested columns.

    `shingles` is the sorted set of 64-bit shingle hashes, `n_shingles` its size and `set_key` its
    digest. `signature` holds the MinHash values and `bands` holds one LSH bucket key per band.
    """
    output_columns = ["doc_id", *columns]

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
            yield from _sketch_chunk(chunk, config).select(output_columns).to_batches()

    return docs.mapInArrow(
        sketch_batches,
        ", ".join(f"{name} {_SKETCH_TYPES[name]}" for name in output_columns),
    )


def _hash_shingles(
    tokenized: TokenizedTexts, shingle_size: int
) -> Iterator[np.ndarray]:
    """Yield each text's sorted, deduplicated shingle hashes.

    A non-empty text with fewer than `shingle_size` words becomes a single shingle. Its length is
    included in the hash because hashes are only distinct among windows of the same width.
    """
    word_hashes = tokenized.hashes()[0]
    shingles = window_hashes(word_hashes, shingle_size)
    for start, n_words in zip(tokenized.offsets.tolist(), tokenized.counts.tolist()):
        if not n_words:
            yield word_hashes[:0]
        elif n_words < shingle_size:
            hashes_with_length = np.append(
                word_hashes[start : start + n_words], np.uint64(n_words)
            )
            yield window_hashes(hashes_with_length, n_words + 1)
        else:
            sorted_shingles = np.sort(
                shingles[start : start + n_words - shingle_size + 1]
            )
            yield sorted_shingles[run_starts(sorted_shingles)]


def _sketch_chunk(chunk: pa.Table, config: MinHashConfig) -> pa.Table:
    shingle_sets = list(
        _hash_shingles(
            TokenizedTexts(chunk["text"], ASCII_LOWER_TABLE), config.shingle_words
        )
    )
    sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
    shingles = np.concatenate(shingle_sets)
    offsets = sizes.cumsum() - sizes

    # Multiply-add-shift universal hashing: the high 32 bits of (a * x + b) mod 2^64, with a odd.
    n_hashes = config.bands * config.band_rows
    a, b, band_weights = np.random.PCG64(config.seed).random_raw((3, n_hashes)) | 1
    signatures = np.zeros((len(shingle_sets), n_hashes), np.uint64)
    non_empty_rows = np.flatnonzero(sizes)
    hashed = np.empty_like(shingles)
    for k in range(n_hashes):
        np.multiply(shingles, a[k], out=hashed)
        hashed += b[k]
        signatures[non_empty_rows, k] = (
            np.minimum.reduceat(hashed, offsets[non_empty_rows]) >> 32
        )
    band_keys = (signatures * band_weights).reshape(-1, config.band_rows).sum(axis=1)

    rows = np.arange(len(shingle_sets))
    return pa.table(
        {
            "doc_id": chunk["doc_id"],
            "n_shingles": sizes,
            "set_key": [
                xxhash.xxh3_128_digest(shingle_set.tobytes())
                for shingle_set in shingle_sets
            ],
            "shingles": to_list_array(shingles.view(np.int64), offsets),
            "signature": to_list_array(
                signatures.ravel().astype(np.int32), rows * n_hashes
            ),
            "bands": to_list_array(band_keys.view(np.int64), rows * config.bands),
        }
    )
