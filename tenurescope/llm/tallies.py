"""Distributed count aggregation by 64-bit key, using packed rows and bounded-size groups."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tenurescope.llm.frames import get_shuffle_partitions
from tenurescope.llm.parcels import FAN_OUT, PACKET_SCHEMA, ShuffleRouter
from tenurescope.llm.words import run_starts

# Parallel arrays of keys and their counts.
KeyCounts = tuple[np.ndarray, np.ndarray]

# Fibonacci hashing multiplier: 2^64 divided by the golden ratio.
SCATTER = np.uint64(0x9E3779B97F4A7C15)

_KEYS_PER_GROUP = 2 << 20


def aggregate_counts(
    df: DataFrame,
    count_fn: Callable[[Iterator[pa.RecordBatch]], Iterator[KeyCounts]],
    expected_keys: int,
    finalize_fn: Callable[[np.ndarray, np.ndarray], pa.Table],
    schema: str,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Sum the counts from `count_fn` by key and apply `finalize_fn` to each group's keys and totals.

    `expected_keys` includes duplicates and determines the number of groups. Counts are partially
    aggregated at every repacking stage, so a key emitted by all tasks does not skew its group.
    """
    router = ShuffleRouter(
        max(expected_keys // _KEYS_PER_GROUP, get_shuffle_partitions(df)), 5, fan_out
    )

    def encode_records(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        group_ids = (keys.astype(np.uint64) * SCATTER >> 32) % router.groups
        fields = group_ids, keys >> 32, keys, counts >> 32, counts
        return np.stack([field.astype(np.uint32) for field in fields])

    def count_and_pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, counts in count_fn(batches):
            yield from router.pack(*encode_records(keys, counts)).to_batches()

    packets_df = df.mapInArrow(count_and_pack, PACKET_SCHEMA)
    grouped = router.deliver(
        packets_df, lambda records, _: encode_records(*_sum_by_key(records))
    )
    return grouped.applyInArrow(
        lambda packets: finalize_fn(*_sum_by_key(router.unpack(packets))), schema
    )


def _sum_by_key(records: np.ndarray) -> KeyCounts:
    keys = records[1].astype(np.uint64) << 32 | records[2]
    counts = records[3].astype(np.int64) << 32 | records[4]
    order = keys.argsort()
    key_starts = run_starts(keys[order])
    return keys[order[key_starts]], np.add.reduceat(counts[order], key_starts)
