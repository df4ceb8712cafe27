"""Full refresh of the warehouse from CSV.

Records from all nine tables are unioned into one DataFrame, with each typed row in a struct column
named after its table. Landing, deduplication and validation then take one pass each, not nine.
"""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenurescope.functions.cases import first_match
from tenurescope.operators import keys
from tenurescope.operators.joins import lookup_join
from tenurescope.plans.upkeep.month_close import (
    DERIVED_EXITS_TABLE,
    EARLY_SNAPSHOTS_TABLE,
)
from tenurescope.plans.upkeep.month_end import PROGRESS_TABLE
from tenurescope.session import run_concurrently
from tenurescope.sources.csv_files import (
    to_csv_record,
    find_exported_tables,
    land_records,
    read_csv,
)
from tenurescope.sources.schema import (
    FOREIGN_KEYS,
    WAREHOUSE_TABLES,
    conform_to_schema,
    primary_key,
)
from tenurescope.sources.scratch import materialize
from tenurescope.sources.table_set import TableSet
from tenurescope.sources.warehouse import Warehouse, with_month_partition

QUARANTINE_TABLE = "rejected_records"
ROUNDED_RECORDS_TABLE = "rounded_records"
UNRESOLVED_REFERENCES_TABLE = "unresolved_employee_references"
REJECTION_REASONS = ("malformed", "duplicate", "bad_key", "orphan")

_PARENT_TABLES = sorted({key.parent for key in FOREIGN_KEYS})
_RECORD_KEY = ["target_table", "key"]


def warehouse_full_refresh(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Overwrite all nine warehouse tables in `target` with the export staged in `csv_records`.

    The records are landed as CSV files and then loaded as described in `refresh_from_csv_files`.
    """
    records = Warehouse(spark, folder).csv_records
    tables = TableSet(spark, target)
    landed = land_records(
        records, list(WAREHOUSE_TABLES), tables.new_artifact("landed_records")
    )
    typed_dfs = run_concurrently(
        spark, [partial(source.read, spark) for source in landed]
    )
    return _refresh_tables(tables, dict(zip(WAREHOUSE_TABLES, typed_dfs)))


def refresh_from_csv_files(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Overwrite all nine warehouse tables in `target` from one CSV file or folder per table.

    A record is rejected for the first reason that applies: it is `malformed`; it is a `duplicate`
    of another; it has a `bad_key` (null or shared by differing records); or it is an `orphan`
    whose parent was not loaded. Rejected records are written to `rejected_records`.
    Employees are never rejected as orphans, since that would cascade to their whole history. Their
    foreign key violations are listed in `unresolved_employee_references` instead. A number with too
    many decimal places is rounded, and its record is counted and stored in `rounded_records`.

    All tables are published atomically at the end, so an interrupted run leaves the previous load
    in place. Returns per-table counts of input records, loaded rows and rejections by reason.
    """
    paths = find_exported_tables(spark, folder)
    missing = [name for name in WAREHOUSE_TABLES if name not in paths]
    if missing:
        raise FileNotFoundError(f"{folder} has no CSV for {', '.join(missing)}.")

    def read_table(name: str) -> DataFrame:
        return read_csv(spark, paths[name], name)

    typed_dfs = run_concurrently(
        spark, [partial(read_table, name) for name in WAREHOUSE_TABLES]
    )
    return _refresh_tables(
        TableSet(spark, target), dict(zip(WAREHOUSE_TABLES, typed_dfs))
    )


def _refresh_tables(tables: TableSet, typed_dfs: Mapping[str, DataFrame]) -> DataFrame:
    records = materialize(_deduplicate_records(typed_dfs))
    status = F.coalesce(
        "note", F.when(F.isnull("key"), "bad_key"), "fault", F.lit("sound")
    )
    classified = lookup_join(records, _find_invalid_keys(records), _RECORD_KEY, "left")
    classified = materialize(
        classified.withColumn("verdict", status), "target_table", "verdict"
    )
    status = F.col("verdict")

    def get_valid_rows(name: str) -> DataFrame:
        valid_df = classified.filter(
            (F.col("target_table") == name) & (status == "sound")
        )
        return conform_to_schema(valid_df.select(f"{name}.*"), name)

    def build_table(name: str) -> DataFrame:
        if name == QUARANTINE_TABLE:
            return _build_quarantine_rows(classified)
        if name == ROUNDED_RECORDS_TABLE:
            return classified.filter(status == "rounded").select(
                "target_table", "records", "csv_text"
            )
        if name == UNRESOLVED_REFERENCES_TABLE:
            return keys.find_foreign_key_violations(
                {"dim_employee": get_valid_rows("dim_employee")}, get_valid_rows
            )
        return (
            with_month_partition(get_valid_rows(name))
            if name == "fact_employment"
            else get_valid_rows(name)
        )

    def write_table(name: str) -> tuple[str, DataFrame]:
        return name, tables.replace(name, build_table(name))

    names = [
        *WAREHOUSE_TABLES,
        QUARANTINE_TABLE,
        ROUNDED_RECORDS_TABLE,
        UNRESOLVED_REFERENCES_TABLE,
    ]
    written_tables = dict(
        run_concurrently(tables.spark, [partial(write_table, name) for name in names])
    )
    # Clear other jobs' state, which is stale now that the tables have been overwritten.
    tables.forget(DERIVED_EXITS_TABLE)
    tables.forget(EARLY_SNAPSHOTS_TABLE)
    tables.notes.pop(PROGRESS_TABLE, None)
    tables.publish()
    return _compute_load_counts(written_tables, classified.filter(status != "rounded"))


def _deduplicate_records(typed_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Return each distinct typed row with its `key` and occurrence count (`records`).

    A malformed record yields only a row with the `note` "malformed" and its `csv_text`. A rounded
    record yields its typed row plus a similar row with the `note` "rounded".
    """
    null_note = F.lit(None).cast("string")
    notes = (
        F.when(F.col("is_malformed"), F.array(F.lit("malformed")))
        .when(F.col("is_rounded"), F.array(null_note, F.lit("rounded")))
        .otherwise(F.array(null_note))
    )
    tagged_dfs = [
        df.select(
            F.lit(name).alias("target_table"),
            F.col(primary_key(name)).alias("key"),
            F.struct(WAREHOUSE_TABLES[name].names).alias(name),
            F.when(
                F.col("is_malformed") | F.col("is_rounded"), F.col("csv_text")
            ).alias("text"),
            notes.alias("notes"),
        )
        for name, df in typed_dfs.items()
    ]
    unioned = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), tagged_dfs
    )
    csv_text = F.when(F.isnotnull("note"), F.col("text")).alias("csv_text")
    return (
        unioned.withColumn("note", F.explode_outer("notes"))
        .groupBy(*_RECORD_KEY, *typed_dfs, "note", csv_text)
        .agg(F.count("*").alias("records"))
    )


def _find_invalid_keys(records: DataFrame) -> DataFrame:
    """Return each table's invalid keys, with `fault` set to `bad_key` or, failing that, `orphan`."""
    keyed_rows = records.filter(F.isnull("note") & F.isnotnull("key"))
    key_counts = keyed_rows.groupBy(_RECORD_KEY).count()
    valid_parents = key_counts.filter(
        F.col("target_table").isin(_PARENT_TABLES) & (F.col("count") == 1)
    )

    def build_reference(parent: str, column: str) -> Column:
        return F.struct(
            F.lit(parent).alias("parent"), F.col(column).alias("parent_key")
        )

    # Parent rows are never rejected as orphans, so every parent with a valid key is loaded.
    enforced_fks = [key for key in FOREIGN_KEYS if key.table not in _PARENT_TABLES]
    fk_values = F.array(
        *[
            build_reference(key.parent, f"{key.table}.{key.column}")
            for key in enforced_fks
        ]
    )
    references = keyed_rows.select(*_RECORD_KEY, F.inline(fk_values)).dropna(
        subset="parent_key"
    )
    join_keys = ["parent", "parent_key"]
    referenced_parents = references.select(join_keys).distinct()
    missing_parents = referenced_parents.join(
        valid_parents.select(_RECORD_KEY).toDF(*join_keys), join_keys, "anti"
    )
    orphans = lookup_join(references, missing_parents, join_keys).select(
        *_RECORD_KEY, F.lit("orphan")
    )
    duplicate_keys = key_counts.filter("count > 1").select(
        *_RECORD_KEY, F.lit("bad_key").alias("fault")
    )
    return (
        duplicate_keys.union(orphans)
        .groupBy(_RECORD_KEY)
        .agg(F.min("fault").alias("fault"))
    )


def _build_quarantine_rows(classified: DataFrame) -> DataFrame:
    """Build the quarantine rows. All but one copy of a well-formed record count as duplicates."""
    duplicate_count = F.when(F.isnull("note"), F.col("records") - 1).otherwise(0)
    reason_counts = F.array(
        F.struct(
            F.col("verdict").alias("reason"),
            (F.col("records") - duplicate_count).alias("records"),
        ),
        F.struct(F.lit("duplicate").alias("reason"), duplicate_count.alias("records")),
    )
    csv_cases = [
        (F.isnotnull(name), to_csv_record([f"{name}.*"])) for name in WAREHOUSE_TABLES
    ]
    csv_text = F.coalesce("csv_text", first_match(csv_cases, None))
    return (
        classified.filter(
            F.col("verdict").isin(*REJECTION_REASONS) | (F.col("records") > 1)
        )
        .select("target_table", F.inline(reason_counts), csv_text.alias("csv_text"))
        .filter(F.col("reason").isin(*REJECTION_REASONS) & (F.col("records") > 0))
    )


def _compute_load_counts(
    written_tables: Mapping[str, DataFrame], records: DataFrame
) -> DataFrame:
    """Count the input records, loaded rows and quarantined records of each table independently."""
    count_dfs = [
        written_tables[QUARANTINE_TABLE].select("target_table", "reason", "records"),
        records.select("target_table", F.lit("records"), "records"),
        *[
            written_tables[n].select(F.lit(n), F.lit("loaded"), F.lit(1))
            for n in WAREHOUSE_TABLES
        ],
    ]
    reason = F.col("reason")
    record_count = F.col("records")
    aggregations = [
        F.sum(F.when(reason == name, record_count).otherwise(0)).alias(name)
        for name in ("records", "loaded", *REJECTION_REASONS)
    ]
    table_names_df = records.sparkSession.tvf.explode(F.lit(list(WAREHOUSE_TABLES)))
    count_dfs.append(table_names_df.select("col", F.lit("records"), F.lit(0)))
    return reduce(DataFrame.union, count_dfs).groupBy("target_table").agg(*aggregations)
