"""The six dashboard views, and SQL access to the views and warehouse tables."""

from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenurescope.functions import measures
from tenurescope.functions.exact import (
    cast_decimals_to_double,
    percentage,
    rounded_mean,
    total,
)
from tenurescope.functions.pay import annual_pay, replacement_cost, replacement_factor
from tenurescope.functions.risk import STANDARD_RULES, RiskRules
from tenurescope.functions.tenure import cohort_band
from tenurescope.operators.profiles import PROFILE_COLUMNS, current_staff, risk_profiles
from tenurescope.operators.star import filter_exits, star_join
from tenurescope.plans.reporting.attrition import (
    MIN_TEAM_SIZE,
    aggregate_department_months,
)
from tenurescope.settings import REPORT_DATE
from tenurescope.sources.schema import SCHEMAS
from tenurescope.sources.warehouse import Warehouse

# Default query when no SQL is given: at-risk high performers who are overdue for a raise.
OVERDUE_RAISES_SQL = """
    SELECT department_name, region, count(*) AS snapshots, count(DISTINCT employee_id) AS employees
    FROM vw_high_risk_employees
    WHERE risk_tier = :tier
      AND performance_rating >= :min_rating
      AND last_raise_date < :raised_before
    GROUP BY department_name, region
"""
OVERDUE_RAISES_DEFAULTS = {
    "tier": "High",
    "min_rating": 4,
    "raised_before": date(2025, 4, 1),
}


def vw_monthly_attrition_by_dept(spark: SparkSession, folder: str) -> DataFrame:
    """Compute overall and regretted attrition rates by month and department."""
    return cast_decimals_to_double(
        aggregate_department_months(Warehouse(spark, folder)).select(
            "snapshot_month",
            "cal_year",
            "cal_month",
            "month_name",
            "fiscal_quarter",
            "department_name",
            "dept_tier",
            "headcount",
            "exits",
            "regretted_exits",
            "attrition_rate_pct",
            percentage("regretted_exits", "headcount", 2).alias("regretted_rate_pct"),
        )
    )


def vw_regretted_attrition(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate regretted and non-regretted exits by department, region, job level and quarter."""
    group_cols = ["department_name", "dept_tier", "region", "job_level"]
    return cast_decimals_to_double(
        _get_exits_with_dimensions(Warehouse(spark, folder))
        .groupBy(*group_cols, "fiscal_quarter", "cal_year")
        .agg(*measures.regretted_exit_aggs())
    )


def vw_cost_of_attrition(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate replacement cost by job level, employment type, department, region and quarter."""
    group_cols = ["job_level", "employment_type", "department_name", "region"]
    return cast_decimals_to_double(
        _get_exits_with_dimensions(Warehouse(spark, folder))
        .groupBy(*group_cols, "cal_year", "fiscal_quarter")
        .agg(
            F.count("*").alias("total_exits"),
            rounded_mean(annual_pay(), 0).alias("avg_annual_salary"),
            F.round(F.sum(replacement_cost())).alias("total_replacement_cost"),
        )
        .withColumn("replacement_cost_factor", replacement_factor())
    )


def vw_tenure_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate exits and leaver averages by numbered tenure band, department and job level."""
    wh = Warehouse(spark, folder)
    tenure_band = cohort_band(F.col("tenure_months"), numbered=True).alias(
        "tenure_band"
    )
    avg_overtime = rounded_mean("overtime_hours", 1).alias("avg_overtime_at_exit")
    return cast_decimals_to_double(
        star_join(wh, filter_exits(wh.fact), "department", "employee")
        .groupBy(tenure_band, "department_name", "job_level")
        .agg(*measures.leaver_profile_aggs(), avg_overtime)
    )


def vw_manager_clustering(
    spark: SparkSession, folder: str, min_team_size: int = MIN_TEAM_SIZE
) -> DataFrame:
    """Aggregate attrition and engagement by manager and by team members' department and region.

    Engagement is averaged over snapshots, so longer-tenured members carry more weight.
    """
    wh = Warehouse(spark, folder)
    avg_engagement = rounded_mean("engagement_score", 2).alias("avg_team_engagement")
    teams = (
        star_join(wh, wh.fact, "department", "store")
        .groupBy("manager_id", "department_name", "region")
        .agg(*measures.team_attrition_aggs(size="team_headcount"), avg_engagement)
        .filter(F.col("team_headcount") >= min_team_size)
    )
    columns = ["manager_id", "manager_name", "manager_level", *teams.columns[1:]]
    return cast_decimals_to_double(star_join(wh, teams, "manager").select(columns))


def vw_high_risk_employees(
    spark: SparkSession,
    folder: str,
    report_date: date = REPORT_DATE,
    current_only: bool = False,
    rules: RiskRules = STANDARD_RULES,
) -> DataFrame:
    """Return the seven risk flags, risk tier and pay band position for every active snapshot.

    The grain is one row per monthly snapshot and current pay row. With `current_only`, it is one
    row per current employee.
    """
    build_profiles = current_staff if current_only else risk_profiles
    profiles = build_profiles(Warehouse(spark, folder), report_date, rules)
    return cast_decimals_to_double(profiles.select(*PROFILE_COLUMNS))


def register_views(
    spark: SparkSession, folder: str, report_date: date = REPORT_DATE
) -> list[str]:
    """Register the warehouse tables and the six reporting views as temporary views.

    Existing temporary views with the same names are replaced. Returns the reporting view names.
    """
    wh = Warehouse(spark, folder)
    for name in filter(wh.has, SCHEMAS):
        wh.table(name).createOrReplaceTempView(name)
    views = {
        "vw_monthly_attrition_by_dept": vw_monthly_attrition_by_dept(spark, folder),
        "vw_regretted_attrition": vw_regretted_attrition(spark, folder),
        "vw_cost_of_attrition": vw_cost_of_attrition(spark, folder),
        "vw_tenure_cohort": vw_tenure_cohort(spark, folder),
        "vw_manager_clustering": vw_manager_clustering(spark, folder),
        "vw_high_risk_employees": vw_high_risk_employees(spark, folder, report_date),
    }
    for name, view in views.items():
        view.createOrReplaceTempView(name)
    return list(views)


def publish_reporting_views(
    spark: SparkSession, folder: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Register the six views and query each via SQL for its row, column and exit counts."""
    view_totals = [
        _compute_view_totals(spark, name)
        for name in register_views(spark, folder, report_date)
    ]
    return reduce(DataFrame.unionByName, view_totals)


def parameterized_sql_report(
    spark: SparkSession,
    folder: str,
    sql: str | None = None,
    parameters: Mapping[str, object] | None = None,
    report_date: date = REPORT_DATE,
) -> DataFrame:
    """Run SQL with `:name` parameters over the tables and views.

    Values are bound rather than interpolated, which prevents SQL injection. If `sql` is omitted,
    the overdue raises report runs, with `parameters` overriding its defaults.
    """
    register_views(spark, folder, report_date)
    if sql is None:
        return spark.sql(
            OVERDUE_RAISES_SQL, {**OVERDUE_RAISES_DEFAULTS, **(parameters or {})}
        )
    return spark.sql(sql, dict(parameters or {}))


def _get_exits_with_dimensions(wh: Warehouse) -> DataFrame:
    return star_join(
        wh, filter_exits(wh.fact), "month", "department", "store", "employee"
    )


def _compute_view_totals(spark: SparkSession, view_name: str) -> DataFrame:
    view = spark.sql("SELECT * FROM IDENTIFIER(:name)", {"name": view_name})
    exit_columns = [
        c for c in view.columns if c in ("exits", "total_exits", "team_exits")
    ]
    exit_total = total(exit_columns[0]) if exit_columns else F.lit(None)
    return view.agg(
        F.lit(view_name).alias("view_name"),
        F.count("*").alias("row_count"),
        F.lit(len(view.columns)).alias("column_count"),
        exit_total.cast("long").alias("exit_total"),
    )
