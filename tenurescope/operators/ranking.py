"""Top-k rows, row numbers, running totals and sequential keys for groups of any size."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenurescope.sources.scratch import reliable_checkpoint

SortOrder = Sequence[Column | str]

_SLICE, _GROUP = "_slice", "_group"


def top_per_group(
    rows: DataFrame, by: Sequence[str], order: SortOrder, k: int, rank_column: str
) -> DataFrame:
    """Return the top `k` rows of each group, numbered from 1 in `rank_column`.

    For `k` up to 1,000, Spark plans a window group limit on both sides of the shuffle. Each task
    emits at most `k` rows per group, so a skewed group is reduced before it is shuffled.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return rows.withColumn(rank_column, row_number).filter(F.col(rank_column) <= k)


def latest(rows: DataFrame, by: Sequence[str], recency: Sequence[str]) -> DataFrame:
    """Return the latest row of each group, ordered by `recency` descending with nulls last."""
    order = [F.desc_nulls_last(column) for column in recency]
    return top_per_group(rows, by, order, 1, "_place").drop("_place")


def with_running_sums(
    rows: DataFrame,
    order: SortOrder,
    sums: Mapping[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add each inclusive running sum as `<name>` and its group total as `<name>_overall`."""
    return _cumulative_aggregate(
        rows, order, sums, by, F.sum, lambda a, b: F.coalesce(a + b, a, b)
    )


def with_running_max(
    rows: DataFrame,
    order: SortOrder,
    maxima: Mapping[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Like `with_running_sums`, but compute the running maximum."""
    return _cumulative_aggregate(rows, order, maxima, by, F.max, F.greatest)


def with_row_number(
    rows: DataFrame, by: Sequence[str], order: SortOrder, rank_column: str
) -> DataFrame:
    """Number each group's rows from 1. `order` should have no ties."""
    return with_running_sums(rows, order, {rank_column: F.lit(1)}, by).drop(
        f"{rank_column}_overall"
    )


def assign_sequential_keys(
    rows: DataFrame, order: SortOrder, key: str, after: int = 0
) -> DataFrame:
    """Assign consecutive keys starting at `after` + 1, using a single range shuffle.

    Each key is the row's position in its sorted partition plus the size of preceding partitions.
    """
    sorted_df = _range_partition(rows, (), order).sortWithinPartitions(*order)
    indexed_df = reliable_checkpoint(
        sorted_df.withColumn("_position", F.monotonically_increasing_id())
    )
    partition_sizes = indexed_df.groupBy(_GROUP, _SLICE).agg(
        F.count("*").alias("_size"), F.max("_position").alias("_last")
    )
    cumulative_size = F.sum("_size").over(Window.partitionBy(_GROUP).orderBy(_SLICE))
    offsets = partition_sizes.select(
        _SLICE, (cumulative_size - F.col("_last")).alias("_shift")
    )
    # Safe to broadcast: there is one offset per shuffle partition, regardless of row count.
    return (
        indexed_df.join(F.broadcast(offsets), _SLICE)
        .withColumn(key, F.col("_position") + F.col("_shift") + after)
        .drop(_GROUP, _SLICE, "_position", "_shift")
    )


def _range_partition(rows: DataFrame, by: Sequence[str], order: SortOrder) -> DataFrame:
    """Range partition the rows into similarly sized partitions; a large group spans several.

    Boundaries are sampled, so the caller must checkpoint before using the result more than once.
    """
    group_key = F.struct(*by) if by else F.lit(0)
    partitioned_df = rows.repartitionByRange(*by, *order)
    return partitioned_df.withColumns(
        {_SLICE: F.spark_partition_id(), _GROUP: group_key}
    )


def _cumulative_aggregate(
    rows: DataFrame,
    order: SortOrder,
    values: Mapping[str, Column],
    by: Sequence[str],
    aggregate: Callable[[Column | str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Accumulate within each partition, then combine with the group's preceding subtotals."""
    partitioned_df = reliable_checkpoint(_range_partition(rows, by, order))
    subtotals = partitioned_df.groupBy(_GROUP, _SLICE).agg(
        *[aggregate(value).alias(name) for name, value in values.items()]
    )
    group_window = Window.partitionBy(_GROUP)
    preceding_window = group_window.orderBy(_SLICE).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = subtotals.select(
        _GROUP,
        _SLICE,
        F.count("*").over(group_window).alias("_spanned"),
        *[
            aggregate(name).over(preceding_window).alias(f"_before_{name}")
            for name in values
        ],
        *[
            aggregate(name).over(group_window).alias(f"_overall_{name}")
            for name in values
        ],
    ).filter(F.col("_spanned") > 1)

    partition_window = Window.partitionBy(_GROUP, _SLICE)
    running_window = partition_window.orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    result_columns = {}
    for name, value in values.items():
        local_agg = aggregate(value)
        result_columns[name] = combine(
            local_agg.over(running_window), F.col(f"_before_{name}")
        )
        result_columns[f"{name}_overall"] = F.coalesce(
            f"_overall_{name}", local_agg.over(partition_window)
        )
    # Only a partition's first and last groups can span partitions, so each has at most two offsets.
    joined_df = partitioned_df.join(F.broadcast(offsets), [_GROUP, _SLICE], "left")
    return joined_df.withColumns(result_columns).drop(*offsets.columns)
