"""Streaming ingestion of CSV exports and HR feed messages."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenurescope.functions.exact import cast_decimals_to_double, total
from tenurescope.operators import panel
from tenurescope.operators.merging import ChangeLog, append_new_rows
from tenurescope.operators.periods import EMPLOYEE_MONTH_KEY
from tenurescope.operators.ranking import latest
from tenurescope.session import run_concurrently
from tenurescope.sources.csv_files import HEADER_LINE_NO, parse_records
from tenurescope.sources.schema import WAREHOUSE_TABLES, conform_to_schema
from tenurescope.sources.scratch import reliable_checkpoint
from tenurescope.sources.table_set import TableSet
from tenurescope.sources.warehouse import Warehouse
from tenurescope.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_stream

LOAD_LOG = "load_log"
MALFORMED_RECORDS = "malformed_records"
ROUNDED_RECORDS = "rounded_staged_records"
LATEST_MEASURES = ChangeLog(
    "latest_measures",
    partial(latest, by=EMPLOYEE_MONTH_KEY, recency=panel.FEED_RECENCY_COLUMNS),
)
UNPLACED_MEASURES = "unplaced_measures"

_FILE_KEY_COLUMNS = ["file_name", "target_table"]
_LOAD_COUNT_COLUMNS = ["staged", "malformed", "bad_dates"]


def stream_csv_ingest(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    cadence: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Parse incoming CSV records into typed `staged_<table>` tables, without validating keys.

    Malformed records are quarantined in `malformed_records`. Records in which a number had to be
    rounded are staged, and their raw form is saved in `rounded_staged_records`. Returns the load
    log: per-file counts of staged records, malformed records and unparseable dates.
    """
    records = Warehouse(spark, folder).stream("csv_records", cadence.files_per_batch)
    load_log = run_stream("csv_ingest", records, _stage_records, target, cadence).read(
        LOAD_LOG
    )
    return load_log.groupBy(_FILE_KEY_COLUMNS).agg(
        *[F.sum(name).alias(name) for name in _LOAD_COUNT_COLUMNS]
    )


def stream_feed_upsert(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    cadence: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert the latest HR message for each employee and month into `latest_measures`.

    Recency is based on when the HR system received a message, not on ingestion order. Measures
    with a null employee id or effective date go to `unplaced_measures`.
    """
    feed = Warehouse(spark, folder).stream("hr_feed", cadence.files_per_batch)
    measures = panel.filter_feed_by_kind(feed, "measures")
    tables = run_stream("feed_upsert", measures, _upsert_measures, target, cadence)
    return cast_decimals_to_double(LATEST_MEASURES.read(tables).drop("received_at"))


def _stage_records(batch: DataFrame, tables: TableSet) -> None:
    def stage_table(name: str) -> DataFrame:
        flagged_csv_text = F.when(
            F.col("is_malformed") | F.col("is_rounded"), F.col("csv_text")
        )
        records = reliable_checkpoint(
            parse_records(batch, name).withColumn("csv_text", flagged_csv_text)
        )
        tables.append(
            f"staged_{name}",
            conform_to_schema(records.filter("NOT is_malformed"), name),
        )
        return records.select(*batch.columns, "is_malformed", "is_rounded", "bad_dates")

    target_tables = batch.agg(F.collect_set("target_table")).first()[0]
    staging_tasks = [
        partial(stage_table, name) for name in WAREHOUSE_TABLES if name in target_tables
    ]
    # Headers are not counted, but including them gives a header-only file a row in the load log.
    null_flag = F.lit(None).cast("boolean")
    headers = batch.filter(F.col("line_no") == HEADER_LINE_NO).withColumns(
        {"is_malformed": null_flag, "is_rounded": null_flag, "bad_dates": F.lit(0)}
    )
    parse_results = reduce(
        DataFrame.unionByName, run_concurrently(tables.spark, staging_tasks), headers
    )
    is_staged = ~F.col("is_malformed")
    load_log = parse_results.groupBy(_FILE_KEY_COLUMNS).agg(
        F.count_if(is_staged).alias("staged"),
        F.count_if("is_malformed").alias("malformed"),
        total(F.when(is_staged, F.col("bad_dates"))).alias("bad_dates"),
    )
    for name, flag_col in (
        (MALFORMED_RECORDS, "is_malformed"),
        (ROUNDED_RECORDS, "is_rounded"),
    ):
        tables.append(
            name, parse_results.filter(flag_col).select(batch.columns).hint("rebalance")
        )
    tables.append(LOAD_LOG, load_log)


def _upsert_measures(batch: DataFrame, tables: TableSet) -> None:
    LATEST_MEASURES.add(tables, panel.get_monthly_measures(batch))
    null_key_df = batch.filter(F.isnull("employee_id") | F.isnull("effective_date"))
    append_new_rows(tables, UNPLACED_MEASURES, null_key_df.distinct(), ["feed_id"])
