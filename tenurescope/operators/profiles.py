"""Snapshots enriched with employee and pay data, as input to the risk reports and the model."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenurescope.functions import pay
from tenurescope.functions.months import day
from tenurescope.functions.risk import (
    FLAG_LABELS,
    STANDARD_RULES,
    RiskRules,
    flag_count,
)
from tenurescope.operators.joins import lookup_join
from tenurescope.operators.periods import effective_period_join
from tenurescope.operators.ranking import latest
from tenurescope.operators.star import filter_active, star_join, filter_stayers
from tenurescope.sources.warehouse import Warehouse

# Identifies an employee's organisational assignment, which most of their monthly snapshots share.
ASSIGNMENT_KEY = ("manager_id", "store_id", "department_id", "employee_id")

# Output columns of a risk profile, in order.
PROFILE_COLUMNS = (
    "employee_id",
    "full_name",
    "job_level",
    "employment_type",
    "commute_distance_km",
    "department_name",
    "dept_tier",
    "store_name",
    "region",
    "manager_name",
    "tenure_months",
    "performance_rating",
    "engagement_score",
    "overtime_hours",
    "pto_hours_used",
    "pto_hours_available",
    "pay_band_position",
    "pay_band_min",
    "pay_band_max",
    "last_raise_date",
    "days_since_last_raise",
    *FLAG_LABELS,
    "risk_flag_count",
    "risk_tier",
)


def filter_current_pay_rows(wh: Warehouse) -> DataFrame:
    """Return all pay rows flagged as current. Bad data can give an employee none or several."""
    return wh.compensation.filter(F.col("is_current"))


def get_current_pay(wh: Warehouse) -> DataFrame:
    """Deduplicate current pay rows by employee, keeping the last one entered."""
    return latest(filter_current_pay_rows(wh), ["employee_id"], ["compensation_id"])


def join_snapshots_with_pay(
    wh: Warehouse, snapshots: DataFrame, pay_df: DataFrame
) -> DataFrame:
    """Join snapshots to employee, pay, department and store, with one row per matching pay row.

    Employees and pay are joined first, so the fact table is shuffled by employee only once. A
    bucketed warehouse avoids that shuffle entirely, provided no other join comes before it.
    Departments and stores are joined last to keep their strings out of the shuffle and sort.
    """
    employee_pay = star_join(wh, pay_df, "employee")
    if wh.is_bucketed:
        snapshots_with_pay = snapshots.join(employee_pay, "employee_id")
    else:
        snapshots_with_pay = lookup_join(snapshots, employee_pay, "employee_id")
    return star_join(wh, snapshots_with_pay, "department", "store")


def with_risk_profile(
    df: DataFrame, report_date: date, rules: RiskRules = STANDARD_RULES
) -> DataFrame:
    """Add band position, raise recency, the seven flags and the risk tier to snapshots with pay."""
    pay_measures = {
        "pay_band_position": pay.band_position(pay.pay_in_band_units(), places=2),
        "last_raise_date": F.col("effective_date"),
        "days_since_last_raise": pay.days_since_raise(day(report_date)),
    }
    return (
        df.withColumns(pay_measures)
        .withColumns(rules.flags())
        .withColumn("risk_flag_count", flag_count(FLAG_LABELS))
        .withColumn("risk_tier", rules.tier(F.col("risk_flag_count")))
    )


def with_pay_features(df: DataFrame, report_date: date) -> DataFrame:
    """Add the model's two pay features, as of the report date, to snapshots with pay."""
    return df.withColumns(
        {
            "pay_band_position": pay.band_position(pay.pay_in_band_units(), places=3),
            "months_since_last_raise": pay.months_since_raise(day(report_date)),
        }
    )


def with_point_in_time_pay_features(
    wh: Warehouse, dated_snapshots: DataFrame
) -> DataFrame:
    """Join the pay row in effect on each snapshot date and derive the model's pay features."""
    snapshots_with_pay = effective_period_join(
        dated_snapshots, wh.compensation, ["compensation_id"], wh.span
    )
    return snapshots_with_pay.withColumns(
        {
            "pay_band_position": pay.band_position(F.col("pay_rate"), places=3),
            "months_since_last_raise": pay.months_since_raise(F.col("snapshot_month")),
        }
    )


def risk_profiles(
    wh: Warehouse, report_date: date, rules: RiskRules = STANDARD_RULES
) -> DataFrame:
    """Return one risk profile per current pay row for each active snapshot with a known manager.

    Names and pay are looked up once per assignment. The fact table is then shuffled once, on the
    assignment key, so a very large team or store does not cause skew.
    """
    snapshots = filter_active(wh.fact)
    assignments = join_snapshots_with_pay(
        wh, snapshots.select(*ASSIGNMENT_KEY).distinct(), filter_current_pay_rows(wh)
    )
    # With assignments on the left, an employee filter is also pushed down to the pay scan.
    snapshots_with_pay = star_join(wh, assignments, "manager").join(
        snapshots, list(ASSIGNMENT_KEY)
    )
    return with_risk_profile(snapshots_with_pay, report_date, rules)


def get_latest_snapshots_with_pay(wh: Warehouse, snapshots: DataFrame) -> DataFrame:
    """Return each employee's latest snapshot that qualifies for a risk profile, with one pay row.

    The fact table is shuffled once, to select the latest snapshot per assignment. Only those rows
    are checked against the dimensions, and only each employee's latest is joined to names and pay.
    """
    recency = ["snapshot_month", "employment_sk"]
    dated_snapshots = star_join(wh, filter_active(snapshots), "month", how="left")
    assignments = latest(
        dated_snapshots,
        ["employee_id", "department_id", "store_id", "manager_id"],
        recency,
    )
    valid_assignments = star_join(
        wh, assignments, "department", "store", "manager", how="semi"
    )
    latest_snapshots = latest(valid_assignments, ["employee_id"], recency)
    return join_snapshots_with_pay(
        wh, star_join(wh, latest_snapshots, "manager"), get_current_pay(wh)
    )


def get_current_snapshots(wh: Warehouse) -> DataFrame:
    """Return the snapshot, with pay, of each employee retained in the calendar's last month."""
    return filter_stayers(
        get_latest_snapshots_with_pay(wh, wh.snapshots_of([wh.span.last_month_id]))
    )


def current_staff(
    wh: Warehouse, report_date: date, rules: RiskRules = STANDARD_RULES
) -> DataFrame:
    """Return one risk profile for each current employee."""
    return with_risk_profile(get_current_snapshots(wh), report_date, rules)
