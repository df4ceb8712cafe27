"""Aggregate expressions over snapshots, shared by several reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tenurescope.functions.exact import rounded_mean, rounded_ratio


def monthly_attrition_aggs() -> list[Column]:
    """Return headcount (including the month's leavers), exits, regretted exits and attrition rate."""
    headcount = F.count("employee_id")
    exits = F.count_if("attrition_flag")
    return [
        headcount.alias("headcount"),
        exits.alias("exits"),
        F.count_if("regretted_attrition_flag").alias("regretted_exits"),
        rounded_ratio(exits * 100, headcount, 2).alias("attrition_rate_pct"),
    ]


def regretted_exit_aggs() -> list[Column]:
    """Count regretted and non-regretted exit rows. A null flag counts only toward the total."""
    exits = F.count("*")
    regretted_exits = F.count_if("regretted_attrition_flag")
    return [
        exits.alias("total_exits"),
        regretted_exits.alias("regretted_exits"),
        F.count_if(~F.col("regretted_attrition_flag")).alias("non_regretted_exits"),
        rounded_ratio(regretted_exits * 100, exits, 1).alias("regretted_pct"),
    ]


def leaver_profile_aggs() -> list[Column]:
    """Return exit counts and the mean engagement and performance rating over exit rows."""
    return [
        F.count("*").alias("total_exits"),
        F.count_if("regretted_attrition_flag").alias("regretted_exits"),
        rounded_mean("engagement_score", 2).alias("avg_engagement_at_exit"),
        rounded_mean("performance_rating", 2).alias("avg_performance_at_exit"),
    ]


def team_attrition_aggs(size: str) -> list[Column]:
    """Return a team's distinct employee count (aliased as `size`), exits and attrition rate."""
    employee_count = F.count_distinct("employee_id")
    exits = F.count_if("attrition_flag")
    return [
        employee_count.alias(size),
        exits.alias("team_exits"),
        F.count_if("regretted_attrition_flag").alias("team_regretted_exits"),
        rounded_ratio(exits * 100, employee_count, 1).alias("team_attrition_rate_pct"),
    ]
