"""Core attrition reports: exits and replacement costs by month, department, tenure and manager."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenurescope.functions import measures
from tenurescope.functions.exact import (
    cast_decimals_to_double,
    safe_divide,
    percentage,
    rounded_mean,
    total,
)
from tenurescope.functions.pay import annual_pay, replacement_cost
from tenurescope.functions.tenure import cohort_band
from tenurescope.operators.ranking import latest, with_running_sums
from tenurescope.operators.star import filter_exits, star_join
from tenurescope.sources.warehouse import Warehouse

# Smaller teams are excluded from manager reports, since one exit would dominate their rate.
MIN_TEAM_SIZE = 5


def workforce_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return employee and snapshot counts, plus total and regretted exits from exit interviews."""
    wh = Warehouse(spark, folder)
    interview_counts = wh.interviews.agg(
        F.count("*").alias("exits"),
        F.count_if("regretted_exit").alias("regretted_exits"),
        F.count("regretted_exit").alias("verdicts"),
    )
    employee_count = wh.employees.agg(F.count("*")).scalar()
    return interview_counts.select(
        employee_count.alias("employees"),
        wh.fact.agg(F.count("*")).scalar().alias("fact_rows"),
        "exits",
        safe_divide("exits", employee_count).alias("exits_per_employee"),
        "regretted_exits",
        safe_divide("regretted_exits", "verdicts").alias("regretted_share"),
    )


def monthly_attrition(spark: SparkSession, folder: str) -> DataFrame:
    """Return headcount, exits and attrition rate by month and department.

    Rows are sorted by month, then by descending attrition rate.
    """
    wh = Warehouse(spark, folder)
    return cast_decimals_to_double(
        aggregate_department_months(wh)
        .select(
            "snapshot_month",
            "fiscal_quarter",
            "department_name",
            "dept_tier",
            "headcount",
            "exits",
            "attrition_rate_pct",
        )
        .orderBy(
            "snapshot_month",
            F.desc_nulls_first("attrition_rate_pct"),
            "department_name",
        )
    )


def regretted_attrition(spark: SparkSession, folder: str) -> DataFrame:
    """Count regretted and non-regretted exits by department."""
    wh = Warehouse(spark, folder)
    return cast_decimals_to_double(
        star_join(wh, filter_exits(wh.fact), "department")
        .groupBy("department_name")
        .agg(*measures.regretted_exit_aggs())
        .orderBy(F.desc("regretted_exits"), "department_name")
    )


def attrition_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cost of replacing leavers by job level, rounded to whole currency units."""
    wh = Warehouse(spark, folder)
    return cast_decimals_to_double(
        star_join(wh, filter_exits(wh.fact), "employee")
        .groupBy("job_level")
        .agg(
            F.count("*").alias("total_exits"),
            rounded_mean(annual_pay(), 0).alias("avg_annual_salary"),
            rounded_mean(replacement_cost(), 0).alias("avg_replacement_cost"),
            F.round(F.sum(replacement_cost())).alias("total_replacement_cost"),
        )
        .orderBy(F.desc_nulls_first("total_replacement_cost"), "job_level")
    )


def tenure_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize exits by tenure band, including leavers' engagement and performance ratings."""
    return cast_decimals_to_double(
        filter_exits(Warehouse(spark, folder).fact)
        .groupBy(cohort_band(F.col("tenure_months")).alias("tenure_band"))
        .agg(
            *measures.leaver_profile_aggs(),
            F.min("tenure_months").alias("shortest_tenure")
        )
        .orderBy(F.asc_nulls_last("shortest_tenure"))
        .drop("shortest_tenure")
    )


def manager_hotspots(
    spark: SparkSession,
    folder: str,
    min_team_size: int = MIN_TEAM_SIZE,
    managers: int = 20,
) -> DataFrame:
    """Return the managers with the highest attrition rate among all past and present team members."""
    wh = Warehouse(spark, folder)
    teams = wh.fact.groupBy("manager_id").agg(
        *measures.team_attrition_aggs(size="team_size")
    )
    return cast_decimals_to_double(
        star_join(wh, teams.filter(F.col("team_size") >= min_team_size), "manager")
        .select("manager_id", "manager_name", "manager_level", *teams.columns[1:])
        .orderBy(F.desc("team_attrition_rate_pct"), "manager_id")
        .limit(managers)
    )


def regretted_exit_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all managers by regretted exits, with cumulative shares for a Pareto analysis."""
    wh = Warehouse(spark, folder)
    is_regretted = F.col("attrition_flag") & F.col("regretted_attrition_flag")
    regretted_count = F.count_distinct(
        F.when(is_regretted, F.col("employee_id"))
    ).alias("regretted_exits")
    teams = star_join(wh, wh.fact.groupBy("manager_id").agg(regretted_count), "manager")
    ranked_df = with_running_sums(
        teams.select("manager_id", "regretted_exits"),
        order=[F.desc("regretted_exits"), "manager_id"],
        sums={"manager_rank": F.lit(1), "lost": F.col("regretted_exits")},
    )
    return ranked_df.select(
        "manager_id",
        "regretted_exits",
        "manager_rank",
        safe_divide("manager_rank", "manager_rank_overall").alias("manager_share"),
        safe_divide("lost", "lost_overall").alias("cumulative_share"),
    )


def exit_reason_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Count total, regretted and rehire-eligible leavers by department and exit reason.

    Interviews are deduplicated to the latest per employee. Reasons are trimmed and lowercased.
    """
    wh = Warehouse(spark, folder)
    reason = F.lower(F.trim("exit_reason_category")).alias("exit_reason")
    return (
        latest(wh.interviews, ["employee_id"], ["exit_id"])
        .join(wh.employees, "employee_id")
        .join(wh.departments, "department_id")
        .groupBy("department_name", reason)
        .agg(
            F.count("*").alias("leavers"),
            F.count_if("regretted_exit").alias("regretted_leavers"),
            F.count_if(F.upper(F.trim("would_rehire")) == "Y").alias("would_rehire"),
        )
        .withColumn(
            "regretted_pct",
            percentage("regretted_leavers", "leavers", 1).cast("double"),
        )
    )


def attrition_cost_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Build a cube of exits and replacement costs over year, department, region and job level.

    `rollup_mask` is the grouping ID: 8, 4, 2 and 1 are set when the respective dimension is rolled
    up, which distinguishes subtotals from null dimension values.
    """
    wh = Warehouse(spark, folder)
    exits = star_join(
        wh, filter_exits(wh.fact), "month", "department", "store", "employee"
    )
    is_regretted = F.col("regretted_attrition_flag")
    cube = (
        exits.withColumn("cost", replacement_cost())
        .cube("cal_year", "department_name", "region", "job_level")
        .agg(
            F.count("*").alias("exits"),
            F.count_distinct("employee_id").alias("leavers"),
            F.count_if(is_regretted).alias("regretted_exits"),
            total("cost").alias("replacement_cost"),
            total(F.when(is_regretted, F.col("cost"))).alias("regretted_cost"),
            F.grouping_id().cast("int").alias("rollup_mask"),
        )
    )
    return cast_decimals_to_double(cube.select("rollup_mask", *cube.columns[:-1]))


def aggregate_department_months(wh: Warehouse) -> DataFrame:
    """Aggregate the fact table by month and department keys, then inner join both dimensions."""
    counts = wh.fact.groupBy("snapshot_date_id", "department_id").agg(
        *measures.monthly_attrition_aggs()
    )
    return star_join(wh, counts, "month", "department")
