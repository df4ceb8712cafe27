"""Exact quantiles that, unlike `percentile`, never hold a group's values in one task's memory."""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenurescope.operators.ranking import with_running_sums


def with_cumulative_counts(
    counts_df: DataFrame, by: Sequence[str], value_column: str
) -> DataFrame:
    """Add cumulative counts, given one row per group and distinct value with its `count`.

    `through` counts the group's rows up to and including the value; `through_overall` is the total.
    """
    return with_running_sums(counts_df, [value_column], {"through": F.col("count")}, by)


def interpolated_quantile(value_column: str, probability: float) -> Column:
    """Aggregate a group from `with_cumulative_counts` into a linearly interpolated quantile."""
    position = (F.col("through_overall") - 1) * F.lit(Decimal(str(probability)))
    lower = F.min(F.when(F.col("through") > F.floor(position), F.col(value_column)))
    upper = F.min(F.when(F.col("through") > F.ceil(position), F.col(value_column)))
    return lower + (upper - lower) * F.max(position % 1)


def exact_quantiles(
    df: DataFrame,
    by: Sequence[str],
    value_column: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Return one row per group that has non-null values, with a column for each named quantile."""
    counts_df = (
        df.filter(F.col(value_column).isNotNull()).groupBy(*by, value_column).count()
    )
    quantiles = [
        interpolated_quantile(value_column, p).alias(name)
        for name, p in probabilities.items()
    ]
    return (
        with_cumulative_counts(counts_df, by, value_column).groupBy(*by).agg(*quantiles)
    )
