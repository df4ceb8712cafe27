"""Task-local helpers for tokenizing batches of text and hashing word n-grams."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Byte translation table that lowercases A-Z and leaves all other bytes unchanged.
ASCII_LOWER_TABLE = bytes(range(256)).lower()
# Lowercases A-Z and also replaces non-alphanumeric ASCII characters with spaces.
TERM_BYTE_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in ASCII_LOWER_TABLE
)

# Odd multipliers with well-mixed bits, from the SplitMix64 generator.
_HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class TokenizedTexts:
    """The flattened tokens of a batch of texts, split after applying `translation_table`.

    `tokens` holds the tokens and `rows` the index of each token's source text. Text i has
    `counts[i]` tokens, starting at `offsets[i]`.
    """

    def __init__(self, texts: pa.ChunkedArray, translation_table: bytes | None = None):
        translated = [
            text.translate(translation_table)
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        strings = pa.array(translated, pa.large_binary()).view(pa.large_string())
        token_lists = pc.ascii_split_whitespace(strings)
        is_non_empty = pc.greater(pc.binary_length(token_lists.flatten()), 0)
        self.tokens = token_lists.flatten().filter(is_non_empty)
        self.rows = pc.list_parent_indices(token_lists).filter(is_non_empty).to_numpy()
        self.counts = np.bincount(self.rows, minlength=len(texts))
        self.offsets = np.append(0, self.counts.cumsum())

    def hashes(self) -> np.ndarray:
        """Return each token's 128-bit hash, as a uint64 array of shape (2, number of tokens)."""
        encoded = self.tokens.view(pa.large_binary()).dictionary_encode()
        digests = b"".join(map(xxhash.xxh3_128_digest, encoded.dictionary.to_pylist()))
        lanes = np.frombuffer(digests, "<u8").reshape(-1, 2).T
        return lanes.take(encoded.indices.to_numpy(), axis=1)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of `width` tokens that lies within one text."""
        end_rows = self.rows[width - 1 :]
        return np.flatnonzero(self.rows[: len(end_rows)] == end_rows)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window of `width` hashes, in about log2(width) doubling passes."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        mixed = hashes[:-step] * _HASH_MULTIPLIERS[0]
        mixed ^= mixed >> 32
        mixed += hashes[step:]
        mixed *= _HASH_MULTIPLIERS[1]
        mixed ^= mixed >> 29
        hashes = mixed
        current_width = current_width + step
    return hashes


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows in sorted columns."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_start)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[starts[i], starts[i] + sizes[i])`."""
    return np.arange(sizes.sum()) + (starts - (sizes.cumsum() - sizes)).repeat(sizes)


def single_row_batch(**values: object) -> pa.RecordBatch:
    """Build a single-row record batch from the given values, storing arrays as list columns."""

    def to_column(value: object) -> pa.Array:
        if isinstance(value, np.ndarray | pa.Array):
            return pa.ListArray.from_arrays([0, len(value)], value)
        return pa.array([value])

    return pa.record_batch({name: to_column(value) for name, value in values.items()})


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    """Yield each row as a struct scalar, without copying list values out of Arrow memory."""
    for batch in batches:
        yield from batch.to_struct_array()


def to_list_array(values: np.ndarray, starts: np.ndarray) -> pa.ListArray:
    """Split `values` into a list array at the offsets in `starts`."""
    return pa.ListArray.from_arrays(
        np.append(starts, len(values)).astype(np.int32), values
    )


def bounded_slices(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Return consecutive slices that each total less than `target_size`, excluding the last item."""
    starts = run_starts((sizes.cumsum() - sizes) // target_size).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.Table]:
    """Yield tables with about `target_bytes` of `text` each. Individual texts are never split."""
    for batch in batches:
        for row_slice in bounded_slices(
            pc.binary_length(batch["text"]).to_numpy(), target_bytes
        ):
            yield pa.Table.from_batches([batch[row_slice]])
