"""Rule-based attrition risk reports: segments, watchlist, concentration and pay equity."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenurescope.functions.exact import cast_decimals_to_double, safe_divide, total
from tenurescope.functions.hazard import LOW_BAND_POSITION_BELOW
from tenurescope.functions.pay import band_position, replacement_cost
from tenurescope.functions.risk import (
    FLAG_LABELS,
    STANDARD_RULES,
    RiskRules,
    flag_count,
    is_high_performer,
)
from tenurescope.operators import profiles
from tenurescope.operators.quantiles import (
    interpolated_quantile,
    with_cumulative_counts,
)
from tenurescope.operators.ranking import with_row_number
from tenurescope.operators.star import filter_active
from tenurescope.settings import REPORT_DATE
from tenurescope.sources.scratch import reliable_checkpoint
from tenurescope.sources.warehouse import Warehouse

SEGMENT_FLAGS = [flag for flag in FLAG_LABELS if flag != "flag_low_pto_use"]


def risk_segments(
    spark: SparkSession,
    folder: str,
    report_date: date = REPORT_DATE,
    rules: RiskRules = STANDARD_RULES,
) -> DataFrame:
    """Return a six-flag risk profile for every active snapshot.

    Rows are sorted by flag count descending, then engagement ascending. Unlike
    `vw_high_risk_employees`, this report does not require a manager, omits the PTO flag, and
    computes the pay band position for hourly staff only.
    """
    wh = Warehouse(spark, folder)
    with_pay = profiles.join_snapshots_with_pay(
        wh, filter_active(wh.fact), profiles.filter_current_pay_rows(wh)
    )
    segments = profiles.with_risk_profile(with_pay, report_date, rules).select(
        "employee_id",
        "full_name",
        "job_level",
        "employment_type",
        "department_name",
        "region",
        "tenure_months",
        "performance_rating",
        "engagement_score",
        "overtime_hours",
        "commute_distance_km",
        band_position(F.col("hourly_rate"), places=2).alias("pay_band_position"),
        "days_since_last_raise",
        *SEGMENT_FLAGS,
        flag_count(SEGMENT_FLAGS).alias("risk_flag_count"),
        "employment_sk",
    )
    risk_order = [F.desc("risk_flag_count"), F.asc_nulls_last("engagement_score")]
    # Break ties on the surrogate key so that frequent scores do not skew the sort partitions.
    ordered = cast_decimals_to_double(segments).orderBy(*risk_order, "employment_sk")
    return ordered.drop("employment_sk")


def retention_watchlist(
    spark: SparkSession, folder: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Rank each store's current at-risk high performers by flag count, then replacement cost."""
    staff = profiles.current_staff(Warehouse(spark, folder), report_date)
    watchlist = staff.filter(
        is_high_performer() & (F.col("risk_tier") != "Low")
    ).select(
        "employee_id",
        "full_name",
        "store_id",
        "manager_id",
        "performance_rating",
        "risk_flag_count",
        "risk_tier",
        replacement_cost().alias("replacement_cost"),
    )
    rank_order = [
        F.desc("risk_flag_count"),
        F.desc_nulls_last("replacement_cost"),
        "employee_id",
    ]
    return cast_decimals_to_double(
        with_row_number(watchlist, ["store_id"], rank_order, "store_rank")
    )


def risk_concentration(
    spark: SparkSession, folder: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Aggregate current headcount, high-risk count and cost at risk per organisational unit.

    Each employee is counted three times: once each by department, store and manager.
    """
    staff = profiles.current_staff(Warehouse(spark, folder), report_date)
    unit_kinds = ["department", "store", "manager"]
    is_high_risk = F.col("risk_tier") == "High"
    employee_risk = staff.select(
        is_high_risk.alias("is_high"),
        F.when(is_high_risk, replacement_cost()).alias("cost"),
        *[F.col(f"{kind}_id").alias(kind) for kind in unit_kinds],
    )
    unit_totals = reliable_checkpoint(
        employee_risk.unpivot(["is_high", "cost"], unit_kinds, "unit_kind", "unit_id")
        .groupBy("unit_kind", "unit_id")
        .agg(
            F.count("*").alias("staff"),
            F.count_if("is_high").alias("high_risk"),
            total("cost").cast("double").alias("cost_at_risk"),
        )
    )
    total_high_risk = (
        unit_totals.filter(F.col("unit_kind") == unit_kinds[0])
        .agg(F.sum("high_risk"))
        .scalar()
    )
    return unit_totals.select(
        "unit_kind",
        "unit_id",
        "staff",
        "high_risk",
        safe_divide("high_risk", "staff").alias("high_risk_rate"),
        safe_divide("high_risk", total_high_risk).alias("share_of_high_risk"),
        "cost_at_risk",
    )


def pay_equity(
    spark: SparkSession, folder: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Compute pay band position quartiles for current staff by job level, region and gender.

    Also counts employees who are low in their band and those with no raise in over a year.
    """
    group_cols = ["job_level", "region", "gender"]
    position_col = "pay_band_position"
    counts = (
        profiles.current_staff(Warehouse(spark, folder), report_date)
        .dropna(subset=position_col)
        .groupBy(*group_cols, position_col)
        .agg(F.count("*").alias("count"), F.sum("flag_no_raise_1yr").alias("waiting"))
    )
    is_low_in_band = F.col(position_col) < LOW_BAND_POSITION_BELOW
    return cast_decimals_to_double(
        with_cumulative_counts(counts, group_cols, position_col)
        .groupBy(group_cols)
        .agg(
            F.sum("count").alias("staff"),
            interpolated_quantile(position_col, 0.25).alias("position_p25"),
            interpolated_quantile(position_col, 0.5).alias("position_median"),
            interpolated_quantile(position_col, 0.75).alias("position_p75"),
            total(F.when(is_low_in_band, F.col("count"))).alias("low_in_band"),
            F.sum("waiting").alias("no_raise_1yr"),
        )
    )
