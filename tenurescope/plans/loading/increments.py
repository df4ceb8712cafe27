"""Incremental loads of individual tables from a staged CSV export."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenurescope.functions.exact import cast_decimals_to_double
from tenurescope.operators.merging import append_new_rows, init_target_tables
from tenurescope.operators.ranking import latest, top_per_group
from tenurescope.sources.csv_files import land_records, parse_records
from tenurescope.sources.schema import SCHEMAS, conform_to_schema, primary_key
from tenurescope.sources.scratch import reliable_checkpoint
from tenurescope.sources.table_set import TableSet
from tenurescope.sources.warehouse import Warehouse, with_month_partition


def quarantine_table_name(table: str) -> str:
    """Return the name of the quarantine table for a warehouse table's rejected records."""
    return f"rejected_{table}"


def rounded_records_table_name(table: str) -> str:
    """Return the name of the table that stores the raw text of records with a rounded number."""
    return f"rounded_{table}"


def csv_read_exit_interviews(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Read the exported exit interviews as typed rows, preserving their free text.

    The records are landed as CSV files in `target`, where the malformed ones are quarantined.
    Primary and foreign keys are not validated, so duplicates are kept.
    """
    name = "dim_exit_interview"
    tables = TableSet(spark, target)
    staged_records = Warehouse(spark, folder).csv_records
    (landed,) = land_records(
        staged_records, [name], tables.new_artifact(f"landed_{name}")
    )
    records = reliable_checkpoint(landed.read(spark))
    malformed = records.filter("is_malformed").select(
        F.lit("malformed").alias("reason"), "csv_text"
    )
    tables.replace(quarantine_table_name(name), malformed)
    tables.publish()
    return conform_to_schema(records.filter("NOT is_malformed"), name)


def fact_append(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Append exported snapshots with new keys to the fact table. Existing rows are never updated.

    Records are deduplicated by key, keeping the first one exported. Returns, per snapshot date, the
    row counts before and after the load, the rows appended, and the exit count after the load.
    """
    name = "fact_employment"
    wh = Warehouse(spark, folder)
    tables = init_target_tables(wh, target, "dim_date", name)
    records = _validate_and_quarantine(wh, tables, name)
    deduplicated = conform_to_schema(
        top_per_group(records, ["employment_sk"], ["record_id"], 1, "arrival"), name
    )
    appended = append_new_rows(
        tables, name, with_month_partition(deduplicated), ["employment_sk"]
    )
    tables.publish()

    is_stored = F.isnull("is_new")
    combined = tables.read(name).unionByName(
        appended.withColumn("is_new", F.lit(True)), True
    )
    return combined.groupBy("snapshot_date_id").agg(
        (F.count_if(is_stored) - F.count("is_new")).alias("rows_before"),
        F.count("is_new").alias("rows_appended"),
        F.count_if(is_stored).alias("rows_after"),
        F.count_if(is_stored & F.col("attrition_flag")).alias("exits_after"),
    )


def employee_upsert(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Upsert exported employees into the employee dimension. No rows are deleted.

    An employee's latest record overwrites their whole row, including with nulls. Returns every
    employee with a `change_kind` of inserted, updated or unchanged.
    """
    name = "dim_employee"
    wh = Warehouse(spark, folder)
    tables = init_target_tables(wh, target, name)
    latest_records = latest(
        _validate_and_quarantine(wh, tables, name), ["employee_id"], ["record_id"]
    )
    attributes = F.struct(*SCHEMAS[name].names[1:])
    existing = tables.read(name).select("employee_id", attributes.alias("old"))
    incoming = latest_records.select("employee_id", attributes.alias("new"))
    change_kind = (
        F.when(F.isnull("old"), "inserted")
        .when(F.col("new") != F.col("old"), "updated")
        .otherwise("unchanged")
    )
    merged = reliable_checkpoint(
        existing.join(incoming, "employee_id", "full")
        .withColumn("details", F.coalesce("new", "old"))
        .select("employee_id", "details.*", change_kind.alias("change_kind"))
    )
    tables.replace(name, conform_to_schema(merged, name))
    tables.publish()
    return cast_decimals_to_double(merged)


def _validate_and_quarantine(wh: Warehouse, tables: TableSet, name: str) -> DataFrame:
    """Return a table's well-formed records with a non-null key, and quarantine the rest idempotently.

    Also stores the raw text of records in which a number was rounded.
    """
    records = reliable_checkpoint(
        parse_records(wh.csv_records, name).withColumn(
            "reason", _rejection_reason(name)
        )
    )
    dedup_keys = ["file_name", "record_id", "csv_text"]
    rejected = records.dropna(subset="reason").select("reason", "line_no", *dedup_keys)
    append_new_rows(tables, quarantine_table_name(name), rejected, dedup_keys)
    append_new_rows(
        tables,
        rounded_records_table_name(name),
        records.filter("is_rounded").select(dedup_keys),
        dedup_keys,
    )
    return records.filter(F.isnull("reason"))


def _rejection_reason(name: str) -> Column:
    return F.when(F.col("is_malformed"), "malformed").when(
        F.isnull(primary_key(name)), "bad_key"
    )
