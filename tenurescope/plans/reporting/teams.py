"""Incremental versions of the two manager reports, using summary tables to avoid a full fact scan.

Team size is a distinct count, so it is not additive across months. Each summary therefore stores
member ids as a sparse bitmap, one row per 64-bit word, which can be merged with a bitwise OR.
"""

import hashlib
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenurescope.functions.exact import (
    cast_decimals_to_double,
    to_hundredths,
    rounded_ratio,
)
from tenurescope.operators.merging import init_target_tables
from tenurescope.operators.star import star_join
from tenurescope.plans.reporting.attrition import MIN_TEAM_SIZE
from tenurescope.sources.table_set import PARTITION_COLUMN, TableSet
from tenurescope.sources.warehouse import Warehouse

FACT_TABLE = "fact_employment"
TEAM_MONTHS = "team_months"
TEAM_TOTALS = "team_totals"

_TEAM_KEY = ("manager_id", "department_id", "store_id")
_SUM_COLUMNS = ("exits", "regretted_exits", "scores", "score_hundredths")


def incremental_manager_hotspots(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    min_team_size: int = MIN_TEAM_SIZE,
    managers: int = 20,
) -> DataFrame:
    """Compute `manager_hotspots` on the stored fact table, reading only changed months."""
    teams = _aggregate_teams(
        _load_current_totals(spark, folder, target), ["manager_id"], "team_size"
    )
    eligible_teams = teams.drop("avg_team_engagement").filter(
        F.col("team_size") >= min_team_size
    )
    with_managers = _join_managers(
        _open_warehouse(spark, folder, target), eligible_teams
    )
    return with_managers.orderBy(F.desc("team_attrition_rate_pct"), "manager_id").limit(
        managers
    )


def incremental_manager_clustering(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    min_team_size: int = MIN_TEAM_SIZE,
) -> DataFrame:
    """Compute `vw_manager_clustering` on the stored fact table, reading only changed months."""
    wh = _open_warehouse(spark, folder, target)
    with_dimensions = star_join(
        wh, _load_current_totals(spark, folder, target), "department", "store"
    )
    teams = _aggregate_teams(
        with_dimensions, ["manager_id", "department_name", "region"], "team_headcount"
    )
    return _join_managers(wh, teams.filter(F.col("team_headcount") >= min_team_size))


def refresh_team_summaries(tables: TableSet) -> bool:
    """Refresh the team summaries from the stored fact table and return whether they changed.

    New months are aggregated and merged into the totals. A corrected or appended-to month is
    re-aggregated, and the totals are then rebuilt from all monthly summaries because a bitmap
    union cannot be reversed.
    """
    saved_versions = tables.notes.get(TEAM_MONTHS, {})
    current_versions = _get_partition_versions(tables)
    changed_parts = [
        part
        for part in saved_versions | current_versions
        if saved_versions.get(part) != current_versions.get(part)
    ]
    if not changed_parts and TEAM_TOTALS in tables:
        return False
    summaries = _merge_summaries(
        _to_summary_rows(tables.read_parts(FACT_TABLE, changed_parts)),
        [PARTITION_COLUMN, *_TEAM_KEY],
    )
    added = tables.replace_parts(TEAM_MONTHS, summaries, changed_parts).drop(
        PARTITION_COLUMN
    )
    if TEAM_TOTALS in tables and saved_versions.keys().isdisjoint(changed_parts):
        tables.replace(
            TEAM_TOTALS,
            _merge_summaries(tables.read(TEAM_TOTALS).unionByName(added), _TEAM_KEY),
        )
    else:
        tables.replace(
            TEAM_TOTALS, _merge_summaries(tables.read(TEAM_MONTHS), _TEAM_KEY)
        )
    tables.notes[TEAM_MONTHS] = current_versions
    return True


def _load_current_totals(
    spark: SparkSession, folder: str, target: str | None
) -> DataFrame:
    tables = init_target_tables(Warehouse(spark, folder), target, FACT_TABLE)
    if refresh_team_summaries(tables):
        tables.publish()
    return tables.read(TEAM_TOTALS)


def _open_warehouse(spark: SparkSession, folder: str, target: str | None) -> Warehouse:
    return Warehouse(spark, folder, TableSet(spark, target))


def _get_partition_versions(tables: TableSet) -> dict[str, str]:
    """Map each month partition of the fact table to a hash that changes on every write to it."""
    paths_by_partition = defaultdict(list)
    for subfolder in sorted(tables.describe(FACT_TABLE).subfolders):
        paths_by_partition[subfolder.rpartition("=")[2]].append(subfolder)
    return {
        part: hashlib.sha256(repr(paths).encode()).hexdigest()
        for part, paths in paths_by_partition.items()
    }


def _to_summary_rows(snapshots: DataFrame) -> DataFrame:
    """Convert each snapshot that has a manager into a single-member summary row."""
    employee_id = F.col("employee_id")
    score = F.col("engagement_score")
    member_bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), employee_id.bitwiseAND(63).cast("int")
    )

    def to_indicator(condition: Column) -> Column:
        return F.when(condition, 1).otherwise(0)

    return snapshots.dropna(subset="manager_id").select(
        *[
            PARTITION_COLUMN,
            *_TEAM_KEY,
            F.shiftright(employee_id, 6).alias("word"),
            member_bit.alias("members"),
        ],
        to_indicator(F.col("attrition_flag")).alias("exits"),
        to_indicator(F.col("regretted_attrition_flag")).alias("regretted_exits"),
        to_indicator(score.isNotNull()).alias("scores"),
        to_hundredths(score).alias("score_hundredths"),
    )


def _merge_summaries(
    summaries: DataFrame, by: list[str] | tuple[str, ...]
) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in _SUM_COLUMNS]
    return summaries.groupBy(*by, "word").agg(
        F.bit_or("members").alias("members"), *sums
    )


def _aggregate_teams(summaries: DataFrame, by: list[str], size_col: str) -> DataFrame:
    headcount = F.sum(F.coalesce(F.bit_count("members"), F.lit(0)))
    avg_engagement = rounded_ratio(F.sum("score_hundredths"), 100 * F.sum("scores"), 2)
    return (
        _merge_summaries(summaries, by)
        .groupBy(*by)
        .agg(
            headcount.alias(size_col),
            F.sum("exits").alias("team_exits"),
            F.sum("regretted_exits").alias("team_regretted_exits"),
            rounded_ratio(100 * F.sum("exits"), headcount, 1).alias(
                "team_attrition_rate_pct"
            ),
            avg_engagement.alias("avg_team_engagement"),
        )
    )


def _join_managers(wh: Warehouse, teams: DataFrame) -> DataFrame:
    columns = ["manager_id", "manager_name", "manager_level", *teams.columns[1:]]
    return cast_decimals_to_double(star_join(wh, teams, "manager").select(columns))
