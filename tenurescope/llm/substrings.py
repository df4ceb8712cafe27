"""Deduplicate passages across documents, using a count-min sketch as a prefilter.

Documents are hash-partitioned into blocks of bounded size. Each block sketches its word windows,
and the sketches are merged. A count-min sketch never underestimates, so a window with an estimate
of 1 is unique. Only the remaining windows are grouped exactly, by a 96-bit fingerprint.

A fixed-size sketch would saturate on a large corpus. This one scales with the corpus and is split
into shards, each merged and queried by one task, so it is never collected or broadcast. Probes are
shuffled both ways in packets, which stay batched regardless of the number of blocks and shards.
"""

import math
import re
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenurescope.llm.frames import select_id_and_text, get_shuffle_partitions
from tenurescope.llm.parcels import FAN_OUT, PACKET_SCHEMA, ShuffleRouter
from tenurescope.llm.words import (
    TokenizedTexts,
    to_list_array,
    concat_ranges,
    run_starts,
    window_hashes,
)

# A probe's high bits select a line; its low bits select one of 32 counters in each of 3 rows.
_DEPTH, _COLUMN_BITS, _MOST_LINE_BITS = 3, 5, 17
_WINDOWS_PER_LINE = 8
_BYTES_PER_WORD = 6
_BYTES_PER_ROW = 32

_WORD_AND_SPACE_PATTERN = re.compile(rb"\S+\s*")
_CANDIDATES_SCHEMA = "block long, doc_id long, high long, low int, start int, more_starts array<int>, beaten boolean"
_RESULT_SCHEMA = (
    "doc_id long, text string, n_words long, n_removed long, spans array<array<long>>"
)


@dataclass(frozen=True)
class CountMin:
    """The layout of a sharded count-min sketch. A 32-bit probe addresses a window's counters."""

    shards: int
    line_bits: int

    @classmethod
    def sized_for(cls, n_windows: int, least_shards: int) -> "CountMin":
        """Return a layout with a false positive rate of at most 1-2% on unique windows."""
        n_lines = n_windows // _WINDOWS_PER_LINE + 1
        n_shards = max(least_shards, math.ceil(n_lines / 2**_MOST_LINE_BITS))
        return cls(n_shards, (math.ceil(n_lines / n_shards) - 1).bit_length())

    def addresses(self, hashes: np.ndarray) -> np.ndarray:
        """Map each hash to an address: its shard in the high 32 bits, its probe in the low 32."""
        probes = hashes & (2 ** (self.line_bits + _DEPTH * _COLUMN_BITS) - 1)
        return (hashes >> 32) % self.shards << 32 | probes

    @staticmethod
    def estimates(probes: np.ndarray) -> np.ndarray:
        """Count all of a shard's probes and return the minimum counter value for each."""
        line_offsets = probes >> (_DEPTH * _COLUMN_BITS) << _COLUMN_BITS
        min_counts = np.full(len(probes), len(probes))
        for row in range(_DEPTH):
            cells = line_offsets | (probes >> (row * _COLUMN_BITS)) & (
                2**_COLUMN_BITS - 1
            )
            np.minimum(min_counts, np.bincount(cells)[cells], out=min_counts)
        return min_counts


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 50,
    block_bytes: int = 4 << 20,
    sketch: CountMin | None = None,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Remove from each `text` every run of `window` words also found under a smaller `doc_id`.

    Returns one row per input row: `doc_id`, the remaining `text` with its original whitespace,
    `n_words`, `n_removed`, and the removed `spans` as zero-based, half-open word ranges. Windows
    are matched against the original input, and repeats within one document are kept. The `sketch`
    is sized from the corpus unless given. `fan_out` roughly limits how many blocks send their
    copies of one window to the same task. Neither affects the result.

    Null text is returned as empty, and text shorter than a window is unchanged. Long text is not
    truncated. Rows that share an id are not deduplicated against each other, and rows with a null
    id are excluded from matching. Other columns are ignored. Empty input gives empty output.
    """
    texts = select_id_and_text(docs)
    total_bytes = (
        texts.agg(F.sum(F.octet_length("text") + _BYTES_PER_ROW)).first()[0] or 0
    )
    n_partitions = get_shuffle_partitions(docs)
    sketch = sketch or CountMin.sized_for(total_bytes // _BYTES_PER_WORD, n_partitions)
    n_blocks = max(2 * n_partitions, math.ceil(total_bytes / block_bytes))
    block_id = F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_blocks))
    # All three passes reuse this single shuffle of the texts.
    blocks = texts.withColumn("block", block_id).groupBy("block")

    shard_router = ShuffleRouter(sketch.shards, 4, fan_out)
    block_router = ShuffleRouter(n_blocks, 3, fan_out)
    sketches = blocks.applyInArrow(
        lambda rows: _sketch_block(rows, window, sketch, shard_router), PACKET_SCHEMA
    )
    repeated_probes = shard_router.deliver(
        sketches, _redistribute_hot_probes
    ).applyInArrow(
        lambda packets: _filter_repeated_probes(
            shard_router.unpack(packets), block_router
        ),
        PACKET_SCHEMA,
    )
    candidates = blocks.cogroup(block_router.deliver(repeated_probes)).applyInArrow(
        lambda rows, packets: _candidates(
            rows, block_router.unpack(packets), window, sketch
        ),
        _CANDIDATES_SCHEMA,
    )
    duplicates = (
        _mark_duplicate_windows(candidates, block_router)
        .filter("beaten")
        .select("block", "start", "more_starts")
    )
    return blocks.cogroup(duplicates.groupBy("block")).applyInArrow(
        lambda rows, windows: _remove_windows(rows, windows, window), _RESULT_SCHEMA
    )


def _sort_block(rows: pa.Table) -> pa.Table:
    """Sort a block's rows deterministically, so that word offsets are the same in every pass."""
    return rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _hash_windows(rows: pa.Table, window: int, lanes: int) -> tuple[np.ndarray, ...]:
    """Return each window's word offset, document id and 64-bit hashes. Null ids sort last."""
    rows = _sort_block(rows).drop_null()
    words = TokenizedTexts(rows["text"])
    starts = words.window_starts(window)
    hashes = [
        window_hashes(word_hashes, window)[starts]
        for word_hashes in words.hashes()[:lanes]
    ]
    return starts, rows["doc_id"].to_numpy()[words.rows[starts]], *hashes


def _sketch_block(
    rows: pa.Table, window: int, sketch: CountMin, router: ShuffleRouter
) -> pa.Table:
    """Build the block's sparse sketch: each probe once, or twice if several documents share it.

    Each record holds the destination shard, source block, home shard and probe.
    """
    _, doc_ids, hashes = _hash_windows(rows, window, lanes=1)
    addresses = sketch.addresses(hashes)
    order = addresses.argsort()
    addresses = addresses[order]
    doc_ids = doc_ids[order]
    group_starts = run_starts(addresses)
    is_shared = np.minimum.reduceat(doc_ids, group_starts) != np.maximum.reduceat(
        doc_ids, group_starts
    )
    entries = addresses[group_starts].repeat(1 + is_shared)
    shards = entries >> 32
    block_ids = np.full(len(entries), rows["block"][0].as_py())
    return router.pack(shards, block_ids, shards, entries)


def _redistribute_hot_probes(records: np.ndarray, span: int) -> np.ndarray:
    """Forward two copies of each hot probe and reroute the rest to another shard in the range.

    Two copies are enough for either shard to detect the repeat. This avoids the skew of one shard
    receiving a copy from every block.
    """
    records = records.take(np.lexsort(records[[2, 1, 3, 0]]), axis=1)
    shards, blocks, _, probes = records
    group_starts = run_starts(shards, probes)
    counts = np.diff(group_starts, append=len(probes))
    excess_starts = group_starts[counts >= 4] + 2
    excess_counts = counts[counts >= 4] - 2
    target_shards = shards[excess_starts] // span * span + blocks[excess_starts] % span
    shards[concat_ranges(excess_starts, excess_counts)] = target_shards.repeat(
        excess_counts
    )
    return records


def _filter_repeated_probes(records: np.ndarray, router: ShuffleRouter) -> pa.Table:
    """Merge one sketch shard across blocks, and send each block its probes estimated above 1."""
    return router.pack(*records[1:, CountMin.estimates(records[3]) > 1])


def _mark_duplicate_windows(candidates: DataFrame, router: ShuffleRouter) -> DataFrame:
    """Flag a window as `beaten` in all documents but its first, by a tree reduction over blocks.

    Each round compares at most `fan_out` unflagged rows, so a frequent window causes no skew.
    """
    is_duplicate = F.col("beaten")
    for span in reversed(router.spans):
        bucket = F.expr(f"if(beaten, -1 - block, block div {span * router.fan_out})")
        window_spec = Window.partitionBy("high", "low", bucket)
        is_later = F.col("doc_id") > F.min("doc_id").over(window_spec)
        candidates = candidates.withColumn("beaten", is_duplicate | is_later)
    return candidates


def _candidates(
    rows: pa.Table, repeated_probes: np.ndarray, window: int, sketch: CountMin
) -> pa.Table:
    """Return candidate duplicate windows per id, `beaten` if a smaller id in the block has them."""
    windows = _hash_windows(rows, window, lanes=2)
    repeated_addresses = repeated_probes[1].astype(np.uint64) << 32 | repeated_probes[2]
    selected = np.flatnonzero(
        pc.is_in(sketch.addresses(windows[2]), pa.array(repeated_addresses))
    )
    selected = selected[np.lexsort([hashes[selected] for hashes in windows[2:]])]
    starts, doc_ids, high, low = (column[selected] for column in windows)
    low = low.astype(np.int32)
    starts = starts.astype(np.int32)
    group_starts = run_starts(high, low, doc_ids)
    more_starts = to_list_array(
        np.delete(starts, group_starts), group_starts - np.arange(len(group_starts))
    )
    is_duplicate = np.ones(len(group_starts), bool)
    is_duplicate[run_starts(high[group_starts], low[group_starts])] = False
    candidates = pa.table(
        {
            "block": pa.repeat(rows["block"][0], len(group_starts)),
            "doc_id": doc_ids[group_starts],
            "high": high[group_starts].view(np.int64),
            "low": low[group_starts],
            "start": starts[group_starts],
            "more_starts": pc.if_else(
                np.diff(group_starts, append=len(doc_ids)) > 1, more_starts, None
            ),
            "beaten": is_duplicate,
        }
    )
    # Sorting by offset keeps rows with the same id adjacent, which improves shuffle compression.
    return candidates.sort_by("start")


def _remove_windows(rows: pa.Table, windows: pa.Table, window: int) -> pa.Table:
    """Remove the words covered by the given windows from the block's documents."""
    starts = np.append(windows["start"], pc.list_flatten(windows["more_starts"]))
    rows = _sort_block(rows)
    words = TokenizedTexts(rows["text"])
    coverage_deltas = np.zeros(len(words.rows) + 1, np.int8)
    coverage_deltas[starts] += 1
    coverage_deltas[starts + window] -= 1
    is_removed = coverage_deltas[:-1].cumsum() > 0
    n_removed = np.bincount(words.rows[is_removed], minlength=len(rows))
    texts = rows["text"].cast(pa.binary()).to_pylist()
    spans = [[] for _ in texts]
    for row in np.flatnonzero(n_removed):
        removed_mask = is_removed[words.offsets[row] : words.offsets[row + 1]]
        texts[row] = b"".join(
            compress(
                _WORD_AND_SPACE_PATTERN.findall(texts[row]), (~removed_mask).tolist()
            )
        )
        boundaries = np.flatnonzero(np.diff(removed_mask, prepend=False, append=False))
        spans[row] = boundaries.reshape(-1, 2).tolist()
    return pa.table(
        {
            "doc_id": rows["doc_id"],
            "text": pa.array(texts, pa.binary()).view(pa.string()),
            "n_words": words.counts,
            "n_removed": n_removed,
            "spans": pa.array(spans, pa.list_(pa.list_(pa.int64()))),
        }
    )
