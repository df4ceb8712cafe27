"""Gap detection, corrections and repair for the snapshot fact table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenurescope.functions.exact import cast_decimals_to_double
from tenurescope.functions.months import day, first_snapshot_from, month_sequence
from tenurescope.functions.risk import is_regretted_by_rating
from tenurescope.operators import panel
from tenurescope.operators.merging import init_target_tables
from tenurescope.operators.periods import EMPLOYEE_MONTH_KEY
from tenurescope.operators.ranking import assign_sequential_keys
from tenurescope.operators.star import star_join
from tenurescope.sources.schema import conform_to_schema
from tenurescope.sources.scratch import materialize
from tenurescope.sources.table_set import TableSet, collect_partition_values
from tenurescope.sources.warehouse import Warehouse, with_month_partition

FACT_TABLE = "fact_employment"
KEY_MAP_TABLE = "fact_key_map"


def missing_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """List the months between each employee's hire and first exit that have no fact row.

    The fact table is aggregated to one set of months per employee, bounded in size by the
    calendar, so the expected months are never shuffled.
    """
    wh = Warehouse(spark, folder)
    month = F.col("snapshot_month")
    observed_months = (
        star_join(wh, wh.fact, "month")
        .groupBy("employee_id")
        .agg(
            F.collect_set(month).alias("months_seen"),
            F.min(F.when(F.col("attrition_flag"), month)).alias("exit_month"),
        )
    )
    expected_months = month_sequence(
        F.greatest(first_snapshot_from("hire_date"), day(wh.span.first_month)),
        F.least("exit_month", day(wh.span.last_month)),
    )
    missing_months = F.array_except(
        expected_months, F.coalesce("months_seen", F.array())
    )
    gaps = panel.build_employee_month_spine(
        wh.employees.join(observed_months, "employee_id", "left"), missing_months
    )
    return gaps.select(*EMPLOYEE_MONTH_KEY, "tenure_months")


def fact_correction_merge(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Merge late-arriving measures from the HR feed into the stored snapshots of closed months.

    Non-null values in the latest message per employee and month overwrite the stored values;
    nulls leave them unchanged. Only month partitions with changes are rewritten. Returns every
    matched snapshot with its corrections applied.
    """
    wh = Warehouse(spark, folder)
    tables = init_target_tables(wh, target, "dim_date", FACT_TABLE)
    corrections = materialize(
        panel.latest_measures(wh.feed)
        .join(tables.read("dim_date"), F.col("snapshot_month") == F.col("full_date"))
        .select(
            "employee_id",
            F.col("date_id").alias("snapshot_date_id"),
            "feed_id",
            F.struct(*panel.MEASURE_COLUMNS).alias("reported"),
        )
    )
    month_ids = corrections.agg(F.collect_set("snapshot_date_id")).first()[0]
    candidates = with_month_partition(
        Warehouse(spark, folder, overlay=tables).snapshots_of(month_ids)
    )
    matched = materialize(_apply_corrections(candidates, corrections, "inner"))

    if changed_partitions := collect_partition_values(matched.filter("has_changed")):
        stored = tables.read_parts(FACT_TABLE, changed_partitions)
        corrected = _apply_corrections(stored, corrections, "left").select(
            stored.columns
        )
        tables.replace_parts(FACT_TABLE, corrected, changed_partitions)
        tables.publish()
    return cast_decimals_to_double(
        matched.select(
            "employment_sk",
            "feed_id",
            *panel.MEASURE_COLUMNS,
            "regretted_attrition_flag",
        )
    )


def fact_truncate_rekey(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Deduplicate the fact table, drop post-exit rows and assign sequential surrogate keys.

    The last loaded snapshot is kept for each employee and month. Returns the old-to-new key
    mapping, which is also stored as `fact_key_map` for consumers that still use the old keys.
    """
    wh = Warehouse(spark, folder)
    tables = TableSet(spark, target)
    truncated = panel.truncate_at_exit(panel.build_monthly_panel(wh, wh.fact))
    rekeyed = assign_sequential_keys(
        truncated.select(*wh.fact.columns, "snapshot_month"),
        EMPLOYEE_MONTH_KEY,
        "new_sk",
    )
    repaired = conform_to_schema(
        rekeyed.withColumn("employment_sk", F.col("new_sk")), FACT_TABLE
    )
    tables.replace(FACT_TABLE, with_month_partition(repaired))
    key_map = rekeyed.select(
        "employment_sk", "new_sk", *EMPLOYEE_MONTH_KEY, "attrition_flag"
    )
    tables.replace(KEY_MAP_TABLE, key_map)
    tables.publish()
    return tables.read(KEY_MAP_TABLE)


def _apply_corrections(
    snapshots: DataFrame, corrections: DataFrame, how: str
) -> DataFrame:
    """Apply corrections to the snapshots and flag modified rows with `has_changed`."""
    tracked_values = F.struct(*panel.MEASURE_COLUMNS, "regretted_attrition_flag")
    is_regretted = F.when(F.isnotnull("feed_id"), is_regretted_by_rating())
    return (
        snapshots.join(corrections, ["employee_id", "snapshot_date_id"], how)
        .withColumn("before", tracked_values)
        .withColumns(
            {
                name: F.coalesce(f"reported.{name}", name)
                for name in panel.MEASURE_COLUMNS
            }
        )
        .withColumn(
            "regretted_attrition_flag",
            F.coalesce(is_regretted, "regretted_attrition_flag"),
        )
        .withColumn("has_changed", tracked_values != F.col("before"))
        .drop("before", "reported")
    )
