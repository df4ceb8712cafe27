"""Slowly changing dimension (SCD) type 2 periods and point-in-time joins.

Snapshots are taken on the first of the month, so histories are first reduced to the records
visible at a month start. Each employee's row count is then bounded by the calendar, regardless of
the size of their history.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenurescope.functions.months import day, first_snapshot_from
from tenurescope.operators.joins import lookup_join
from tenurescope.operators.ranking import latest
from tenurescope.sources.warehouse import CalendarSpan

EMPLOYEE_MONTH_KEY = ["employee_id", "snapshot_month"]


def build_scd2_periods(changes: DataFrame) -> DataFrame:
    """Build contiguous, non-overlapping periods from changes unique per employee and day.

    Each period ends the day before the next starts. Only the last is open-ended and current.
    """
    window = Window.partitionBy("employee_id").orderBy("effective_date")
    periods = changes.withColumn(
        "end_date", F.date_sub(F.lead("effective_date").over(window), 1)
    )
    return periods.withColumn("is_current", F.col("end_date").isNull())


def asof_join(
    snapshots: DataFrame,
    events: DataFrame,
    date_column: str,
    tiebreakers: Sequence[str],
    reduced: bool = False,
) -> DataFrame:
    """Join each snapshot to its employee's latest event on or before `snapshot_month`.

    There is no lookback limit. Among same-day events, the one with the highest `tiebreakers` is
    used. Unmatched snapshots get nulls. Events with a null employee or date never match.

    Set `reduced` if each employee has at most one snapshot per month and one event per day. This
    rules out hot keys, so inputs already partitioned by employee are joined without a shuffle.
    """
    valid_events = events.dropna(subset=["employee_id", date_column]).withColumn(
        "_from", first_snapshot_from(date_column)
    )
    if reduced:
        return _join_latest_change(
            snapshots, valid_events, order=date_column, in_place=True
        )
    return _join_latest_change(
        snapshots,
        latest(valid_events, ["employee_id", "_from"], [date_column, *tiebreakers]),
    )


def effective_period_join(
    snapshots: DataFrame,
    periods: DataFrame,
    tiebreakers: Sequence[str],
    span: CalendarSpan,
) -> DataFrame:
    """Join each snapshot to its employee's period in effect on `snapshot_month`.

    Periods are inclusive at both ends and may overlap or have gaps. Overlaps are resolved by the
    latest effective date, then the highest `tiebreakers`. Unmatched snapshots get nulls.
    """
    precedence = ["effective_date", *tiebreakers]
    value_columns = [
        name for name in periods.columns if name not in ("employee_id", *precedence)
    ]
    month_bounds = {
        "_from": F.greatest(
            first_snapshot_from("effective_date"), day(span.first_month)
        ),
        "_until": F.date_add(F.last_day(F.least("end_date", day(span.last_month))), 1),
    }
    valid_periods = (
        periods.dropna(subset=["employee_id", "effective_date"])
        .withColumns(month_bounds)
        .filter(F.col("_from") < F.col("_until"))
    )
    # Keep one period per start and end month to bound the size of each employee's collected list.
    candidates = latest(valid_periods, ["employee_id", *month_bounds], precedence)
    period_struct = F.struct(*precedence, *value_columns, *month_bounds)
    month = F.col("_from")
    active_periods = F.filter(
        "_periods", lambda p: (p["_from"] <= month) & (month < p["_until"])
    )
    changes = (
        candidates.groupBy("employee_id")
        .agg(F.collect_list(period_struct).alias("_periods"))
        .withColumn(
            "_from", F.explode(F.array_union("_periods._from", "_periods._until"))
        )
        .withColumn("_winner", F.array_max(active_periods))
        .select(
            "employee_id",
            "_from",
            *[f"_winner.{name}" for name in precedence + value_columns],
        )
    )
    return _join_latest_change(snapshots, changes)


def _join_latest_change(
    snapshots: DataFrame,
    changes: DataFrame,
    order: str = "_from",
    in_place: bool = False,
) -> DataFrame:
    """Join each snapshot to its employee's latest change as of then. `order` must have no ties."""
    window = Window.partitionBy("_employee").orderBy(order)
    intervals = changes.withColumnRenamed("employee_id", "_employee").withColumn(
        "_until", F.lead("_from").over(window)
    )
    month = F.col("snapshot_month")
    join_condition = (
        (F.col("employee_id") == F.col("_employee"))
        & (month >= F.col("_from"))
        & (F.col("_until").isNull() | (month < F.col("_until")))
    )
    if in_place:
        non_empty_intervals = intervals.filter(
            ~F.col("_from").eqNullSafe(F.col("_until"))
        )
        joined_df = snapshots.join(non_empty_intervals, join_condition, "left")
    else:
        joined_df = lookup_join(snapshots, intervals, join_condition, "left")
    return joined_df.drop("_employee", "_from", "_until")
