"""Join key predicate pushdown for Parquet scans, which Spark does not do automatically."""

from collections.abc import Sequence
from functools import reduce
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

# Up to MOST_KEYS keys are pushed down as IN lists. Larger sets use at most MOST_RANGES ranges.
MOST_KEYS, MOST_RANGES = 300, 64
# Spark pushes a longer IN list down as one predicate, which skips pages only by its min and max.
_MAX_IN_LIST_SIZE = 10


def prune_by_keys(stored_df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Prune `stored_df` to a superset of the rows whose `key` appears in `keys_df`.

    Small key sets are pushed down as values, so Bloom filters and page statistics can skip data.
    Large sets are pushed down as ranges, so keys above the stored maximum skip every row group,
    even when mixed with a few existing keys. `keys_df` is evaluated several times. Non-integer
    keys disable pruning.
    """
    if not isinstance(keys_df.schema[key].dataType, IntegralType):
        return stored_df
    non_null_keys = keys_df.select(key).dropna()
    column = F.col(key)
    key_values = sorted(
        value for (value,) in non_null_keys.distinct().limit(MOST_KEYS + 1).collect()
    )
    if len(key_values) <= MOST_KEYS:
        return stored_df.filter(_isin_chunked(column, key_values))
    return stored_df.filter(
        _balanced_or(
            [
                column.between(*bounds)
                for bounds in _compute_key_ranges(non_null_keys, key)
            ]
        )
    )


def pruned_by_part(
    stored_df: DataFrame, keys_df: DataFrame, key: str, partition_column: str
) -> DataFrame:
    """Like `prune_by_keys`, where both sides have a `partition_column` derived from the key.

    Each hash partition spans the full key range, so page statistics alone would read a page per
    key from every partition. For small key sets, each partition is filtered on its own keys only.
    """
    key_pairs = sorted(
        keys_df.select(partition_column, key)
        .dropna()
        .distinct()
        .limit(MOST_KEYS + 1)
        .collect()
    )
    if not 0 < len(key_pairs) <= MOST_KEYS:
        return prune_by_keys(stored_df, keys_df, key)
    scans = [
        stored_df.filter(
            (F.col(partition_column) == partition)
            & _isin_chunked(F.col(key), [value for _, value in pairs])
        )
        for partition, pairs in groupby(key_pairs, itemgetter(0))
    ]
    return reduce(DataFrame.union, scans)


def _isin_chunked(column: Column, values: Sequence[int]) -> Column:
    offsets = range(0, len(values), _MAX_IN_LIST_SIZE)
    return _balanced_or(
        [column.isin(values[i : i + _MAX_IN_LIST_SIZE]) for i in offsets]
    )


def _compute_key_ranges(keys_df: DataFrame, key: str) -> list[list[int]]:
    """Bin keys into `MOST_RANGES` equal-width buckets; return min and max per consecutive run."""
    min_key, max_key = keys_df.agg(F.min(key), F.max(key)).first()
    bucket = F.floor(
        (F.col(key).cast("double") - float(min_key))
        * MOST_RANGES
        / float(max_key - min_key)
    )
    ranges, prev_bucket_id = [], None
    for bucket_id, bucket_min, bucket_max in sorted(
        keys_df.groupBy(bucket).agg(F.min(key), F.max(key)).collect()
    ):
        if bucket_id - 1 == prev_bucket_id:
            ranges[-1][1] = bucket_max
        else:
            ranges.append([bucket_min, bucket_max])
        prev_bucket_id = bucket_id
    return ranges


def _balanced_or(conditions: Sequence[Column]) -> Column:
    """Combine conditions with OR in a balanced tree to limit expression depth."""
    if len(conditions) < 2:
        return conditions[0] if conditions else F.lit(False)
    mid = len(conditions) // 2
    return _balanced_or(conditions[:mid]) | _balanced_or(conditions[mid:])
