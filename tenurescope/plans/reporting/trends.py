"""Trend reports for turnover, engagement, career progression, burnout and survival."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenurescope.functions.cases import holds
from tenurescope.functions.exact import (
    cast_decimals_to_double,
    safe_divide,
    to_hundredths,
    rounded_ratio,
)
from tenurescope.functions.months import day, month_index, month_sequence
from tenurescope.functions.risk import STANDARD_RULES, RiskRules
from tenurescope.operators.joins import lookup_join
from tenurescope.operators.panel import (
    get_daily_engagement,
    build_monthly_panel,
    get_active_employees,
)
from tenurescope.operators.quantiles import (
    interpolated_quantile,
    with_cumulative_counts,
)
from tenurescope.operators.star import star_join
from tenurescope.settings import REPORT_DATE
from tenurescope.sources.scratch import reliable_checkpoint
from tenurescope.sources.warehouse import Warehouse


def rolling_attrition_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute rolling 12-month turnover (exits / average headcount) per store and month.

    Duplicate snapshots are counted once per employee, store and month. Months without snapshots
    have a headcount of zero.
    """
    wh = Warehouse(spark, folder)
    store_month_key = ["store_id", "snapshot_month"]
    counts = (
        _deduplicate_employees(star_join(wh, wh.fact, "month"), store_month_key)
        .groupBy(store_month_key)
        .agg(F.count("*").alias("headcount"), F.count_if("has_left").alias("exits"))
    )
    months = month_sequence(day(wh.span.first_month), day(wh.span.last_month))
    store_month_spine = wh.stores.select(
        "store_id", F.explode(months).alias("snapshot_month")
    )
    rolling_window = (
        Window.partitionBy("store_id").orderBy("snapshot_month").rowsBetween(-11, 0)
    )
    return (
        store_month_spine.join(counts, store_month_key, "left")
        .fillna(0, ["headcount", "exits"])
        .withColumn("exits_12m", F.sum("exits").over(rolling_window))
        .withColumn("avg_headcount_12m", F.avg("headcount").over(rolling_window))
        .withColumn("turnover_12m", safe_divide("exits_12m", "avg_headcount_12m"))
    )


def tenure_survival_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exit rate and Kaplan-Meier survival estimate by job level and tenure month."""
    wh = Warehouse(spark, folder)
    observations = _deduplicate_employees(
        wh.fact.filter(F.col("tenure_months") >= 0), ["tenure_months"]
    )
    # Each window partition has one row per tenure month, regardless of headcount.
    cumulative_window = Window.partitionBy("job_level").orderBy("tenure_months")
    return (
        star_join(wh, observations, "employee")
        .groupBy("job_level", "tenure_months")
        .agg(F.count("*").alias("at_risk"), F.count_if("has_left").alias("exits"))
        .withColumn("exit_rate", safe_divide("exits", "at_risk"))
        .withColumn(
            "survival", F.product(1 - F.col("exit_rate")).over(cumulative_window)
        )
    )


def engagement_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each employee's last engagement change and least-squares slope, flagging declines."""
    x = F.unix_date("survey_date").cast("long")
    y = to_hundredths(F.col("engagement_score"))
    regression_terms = {"x": x, "y": y, "xx": x * x, "xy": x * y}
    survey_window = Window.partitionBy("employee_id").orderBy("survey_date")
    previous_score = F.lag("engagement_score").over(survey_window)
    survey_stats = (
        get_daily_engagement(Warehouse(spark, folder).surveys)
        .withColumn("change", F.col("engagement_score") - previous_score)
        .groupBy("employee_id")
        .agg(
            F.count("*").alias("surveys"),
            F.max_by("engagement_score", "survey_date").alias("latest_score"),
            F.max_by("change", "survey_date").alias("last_change"),
            *[
                F.sum(term.cast("decimal(20,0)")).alias(name)
                for name, term in regression_terms.items()
            ],
        )
    )
    covariance = F.expr("surveys * xy - x * y")
    variance = F.expr("surveys * xx - x * x")
    return cast_decimals_to_double(
        survey_stats.filter(F.col("surveys") >= 2)
        .withColumn(
            "slope_per_90_days", rounded_ratio(covariance * 90, variance * 100, 4)
        )
        .withColumn("is_declining", F.col("slope_per_90_days") < 0)
        .drop(*regression_terms)
    )


def career_velocity(
    spark: SparkSession, folder: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Compare each active employee's days in level with peers of the same level and department."""
    wh = Warehouse(spark, folder)
    as_of_date = day(report_date)
    latest_promotions = (
        wh.promotions.filter(F.col("effective_date") <= as_of_date)
        .groupBy("employee_id")
        .agg(F.max("effective_date").alias("promoted_on"))
    )
    level_start_date = F.coalesce("promoted_on", "hire_date")
    employees = reliable_checkpoint(
        get_active_employees(wh)
        .join(latest_promotions, "employee_id", "left")
        .filter(level_start_date.isNotNull())
        .select(
            "employee_id",
            F.struct("job_level", "department_id").alias("peers"),
            level_start_date.alias("level_since"),
            F.datediff(as_of_date, level_start_date).alias("days_in_level"),
        )
    )
    counts = employees.groupBy("peers", "days_in_level").count()
    cumulative_counts = with_cumulative_counts(counts, ["peers"], "days_in_level")
    median = (
        interpolated_quantile("days_in_level", 0.5)
        .cast("double")
        .alias("peer_median_days")
    )
    peer_stats = cumulative_counts.join(
        cumulative_counts.groupBy("peers").agg(median), "peers"
    )
    percentile = safe_divide(
        F.col("through") - F.col("count"), F.col("through_overall") - 1
    )
    return lookup_join(employees, peer_stats, ["peers", "days_in_level"]).select(
        "employee_id",
        "level_since",
        "days_in_level",
        "peer_median_days",
        F.coalesce(percentile, F.lit(0.0)).alias("peer_percentile"),
    )


def burnout_streaks(
    spark: SparkSession,
    folder: str,
    min_months: int = 2,
    rules: RiskRules = STANDARD_RULES,
) -> DataFrame:
    """Find streaks of high-overtime, low-PTO months and flag those that ended in an exit."""
    wh = Warehouse(spark, folder)
    has_high_overtime = F.col("overtime_hours") > rules.overtime_hours_above
    has_low_pto = F.col("pto_hours_used") < rules.pto_hours_below
    row_num = F.row_number().over(
        Window.partitionBy("employee_id").orderBy("snapshot_month")
    )
    return cast_decimals_to_double(
        build_monthly_panel(wh, wh.fact)
        .filter(has_high_overtime & has_low_pto)
        .withColumn("streak", month_index("snapshot_month") - row_num)
        .groupBy("employee_id", "streak")
        .agg(
            F.min("snapshot_month").alias("first_month"),
            F.max("snapshot_month").alias("last_month"),
            F.count("*").cast("int").alias("streak_months"),
            F.sum("overtime_hours").alias("total_overtime_hours"),
            F.max_by(holds("attrition_flag"), "snapshot_month").alias("ended_in_exit"),
        )
        .filter(F.col("streak_months") >= min_months)
        .drop("streak")
    )


def _deduplicate_employees(snapshots: DataFrame, by: list[str]) -> DataFrame:
    """Return one row per group and employee, with `has_left` true if any snapshot is an exit."""
    grouped = snapshots.dropna(subset="employee_id").groupBy(*by, "employee_id")
    return grouped.agg(F.bool_or("attrition_flag").alias("has_left"))
