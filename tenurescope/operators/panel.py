"""The employee-month panel, and the latest HR feed and pay history records for it.

A panel has one row per employee and month, so a per-employee window is bounded by the number of
calendar months. Raw fact and feed rows can have any number of duplicates, so they are
deduplicated to this grain first.
"""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenurescope.functions.months import day, month_start, month_diff
from tenurescope.operators.periods import EMPLOYEE_MONTH_KEY
from tenurescope.operators.ranking import latest
from tenurescope.operators.star import filter_exits, star_join
from tenurescope.sources.warehouse import Warehouse

# The feed's monthly measures per employee, and the columns that order its messages by recency.
MEASURE_COLUMNS = (
    "overtime_hours",
    "pto_hours_used",
    "performance_rating",
    "attrition_flag",
)
FEED_RECENCY_COLUMNS = ("received_at", "feed_id")


def month_starts_array(months: Iterable[date]) -> Column:
    """Return a sorted array of the distinct month start dates for the given dates."""
    return F.array(*map(day, sorted({month.replace(day=1) for month in months})))


def build_employee_month_spine(employees: DataFrame, months: Column) -> DataFrame:
    """Return one row per employee and month start in `months` on or after their hire date."""
    return (
        employees.withColumn("snapshot_month", F.explode(months))
        .filter(F.col("snapshot_month") >= F.col("hire_date"))
        .withColumn("tenure_months", month_diff("hire_date", "snapshot_month"))
    )


def get_active_employees(wh: Warehouse) -> DataFrame:
    """Return the employees with no exit recorded in the fact table."""
    exited_ids = filter_exits(wh.fact).select("employee_id").distinct()
    return wh.employees.join(exited_ids, "employee_id", "anti")


def build_monthly_panel(wh: Warehouse, snapshots: DataFrame) -> DataFrame:
    """Return the last loaded snapshot for each employee and month in the calendar dimension."""
    dated_snapshots = star_join(wh, snapshots.dropna(subset="employee_id"), "month")
    return latest(dated_snapshots, EMPLOYEE_MONTH_KEY, ["employment_sk"])


def truncate_at_exit(panel: DataFrame) -> DataFrame:
    """Keep each employee's months up to and including their first exit."""
    month = F.col("snapshot_month")
    exit_month = F.col("_exit_month")
    first_exit = F.min(F.when(F.col("attrition_flag"), month))
    panel_with_exit = panel.withColumn(
        "_exit_month", first_exit.over(Window.partitionBy("employee_id"))
    )
    return panel_with_exit.filter(exit_month.isNull() | (month <= exit_month)).drop(
        "_exit_month"
    )


def filter_feed_by_kind(feed: DataFrame, kind: str) -> DataFrame:
    """Return the feed messages of one kind: measures, raise or interview."""
    return feed.filter(F.col("kind") == kind)


def get_monthly_measures(feed: DataFrame) -> DataFrame:
    """Return measures messages with a non-null employee and effective date, keyed by month."""
    valid_df = filter_feed_by_kind(feed, "measures").dropna(
        subset=["employee_id", "effective_date"]
    )
    month = month_start("effective_date").alias("snapshot_month")
    return valid_df.select(
        "employee_id", month, *FEED_RECENCY_COLUMNS, *MEASURE_COLUMNS
    )


def latest_measures(feed: DataFrame) -> DataFrame:
    """Return the latest measures message for each employee and month."""
    return latest(get_monthly_measures(feed), EMPLOYEE_MONTH_KEY, FEED_RECENCY_COLUMNS)


def get_latest_pay(pay_history: DataFrame) -> DataFrame:
    """Return each employee's pay row with the latest effective date, ignoring `is_current`."""
    return latest(pay_history, ["employee_id"], ["effective_date", "compensation_id"])


def get_daily_engagement(surveys: DataFrame) -> DataFrame:
    """Return the last entered survey with a score for each non-null employee and date."""
    employee_day_key = ["employee_id", "survey_date"]
    valid_df = surveys.dropna(subset=[*employee_day_key, "engagement_score"])
    return latest(valid_df, employee_day_key, ["survey_id"])
