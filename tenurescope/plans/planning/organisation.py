"""Reporting chains, attrition rollups and succession risk across the full management hierarchy."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenurescope.functions.cases import indicator
from tenurescope.functions.exact import percentage
from tenurescope.functions.risk import is_high_performer
from tenurescope.operators.hierarchy import (
    rollup_organisation_totals,
    resolve_reporting_lines,
)
from tenurescope.operators.profiles import current_staff
from tenurescope.operators.ranking import assign_sequential_keys
from tenurescope.operators.star import filter_exits
from tenurescope.settings import REPORT_DATE
from tenurescope.sources.scratch import reliable_checkpoint
from tenurescope.sources.warehouse import Warehouse


def reporting_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each employee's reporting line to its root, flagging broken links and cycles."""
    return resolve_reporting_lines(Warehouse(spark, folder).employees)


def org_attrition_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up leaver counts over each manager's direct and indirect reports."""
    wh = Warehouse(spark, folder)
    regretted_flag = F.max(indicator("regretted_attrition_flag")).alias("regretted")
    leavers = filter_exits(wh.fact).groupBy("employee_id").agg(regretted_flag)
    employees = wh.employees.join(leavers, "employee_id", "left").withColumns(
        {
            "org_leavers": indicator(F.isnotnull("regretted")),
            "org_regretted_leavers": indicator(F.col("regretted") == 1),
        }
    )
    org_totals = rollup_organisation_totals(
        employees, ["org_leavers", "org_regretted_leavers"]
    )
    team_sizes = _aggregate_direct_reports(
        wh.employees, F.count("*").alias("direct_reports")
    )
    return org_totals.join(team_sizes, "employee_id").select(
        F.col("employee_id").alias("manager_id"),
        "direct_reports",
        "org_size",
        "org_depth",
        "org_leavers",
        "org_regretted_leavers",
        percentage("org_leavers", "org_size", 1)
        .cast("double")
        .alias("org_attrition_pct"),
    )


def succession_exposure(
    spark: SparkSession, folder: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Rank at-risk managers by the number of current staff below them, and count ready successors.

    A ready successor is a direct report with a high rating and low risk. Reporting lines are also
    traversed through former employees.
    """
    wh = Warehouse(spark, folder)
    tier = F.col("risk_tier")
    staff = current_staff(wh, report_date).select(
        "employee_id", "risk_tier", "performance_rating"
    )
    employees = reliable_checkpoint(
        wh.employees.join(staff, "employee_id", "left").select(
            "employee_id",
            "manager_id",
            "risk_tier",
            indicator(tier.isNotNull()).alias("staff_below"),
            indicator(tier == "High").alias("high_risk_below"),
            (is_high_performer() & (tier == "Low")).alias("is_ready"),
        )
    )
    org_totals = rollup_organisation_totals(
        employees, ["staff_below", "high_risk_below"]
    )
    successor_counts = _aggregate_direct_reports(
        employees, F.count_if("is_ready").alias("ready_successors")
    )
    at_risk_managers = (
        employees.filter(tier != "Low")
        .select("employee_id", "risk_tier")
        .join(org_totals.filter(F.col("staff_below") > 0), "employee_id")
        .join(successor_counts, "employee_id")
        .withColumnRenamed("employee_id", "manager_id")
        .select(
            "manager_id",
            "risk_tier",
            "staff_below",
            "high_risk_below",
            "ready_successors",
        )
    )
    return assign_sequential_keys(
        at_risk_managers, [F.desc("staff_below"), "manager_id"], "exposure_rank"
    )


def _aggregate_direct_reports(employees: DataFrame, agg_expr: Column) -> DataFrame:
    """Aggregate each manager's direct reports, keyed by the manager's `employee_id`."""
    direct_reports = employees.filter(F.col("manager_id") != F.col("employee_id"))
    return direct_reports.groupBy(F.col("manager_id").alias("employee_id")).agg(
        agg_expr
    )
