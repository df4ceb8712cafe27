"""Streaming aggregates for dashboards: attrition by month and region, and report usage."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenurescope.functions.exact import cast_decimals_to_double
from tenurescope.functions.measures import monthly_attrition_aggs
from tenurescope.functions.months import month_label
from tenurescope.functions.requests import request_status
from tenurescope.operators.joins import lookup_join, salted_join
from tenurescope.operators.merging import filter_new_rows
from tenurescope.operators.profiles import get_latest_snapshots_with_pay
from tenurescope.operators.star import dimension
from tenurescope.plans.briefing.requests import parse_requests
from tenurescope.sources.scratch import materialize
from tenurescope.sources.table_set import (
    PARTITION_COLUMN,
    TableSet,
    collect_partition_values,
)
from tenurescope.sources.warehouse import Warehouse
from tenurescope.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_stream

REGIONAL_ATTRITION = "regional_attrition"
SEEN_REQUESTS = "seen_requests"
DAILY_REQUESTS = "daily_requests"


def stream_monthly_attrition(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    cadence: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain `regional_attrition`: headcount, exits and attrition rate per month and region.

    A snapshot counts toward its own month no matter how late it arrives. The streaming state is
    three counters per month and region.
    """
    wh = Warehouse(spark, folder)
    snapshots = wh.stream("fact_employment", cadence.files_per_batch)
    months = dimension(wh, "month").select("snapshot_date_id", "snapshot_month")
    for dim_df in (months, wh.stores.select("store_id", "region")):
        snapshots = salted_join(
            snapshots, dim_df, on=dim_df.columns[0], row_key="employment_sk"
        )
    metrics = snapshots.groupBy("snapshot_month", "region").agg(
        *monthly_attrition_aggs()
    )
    tables = run_stream(
        "monthly_attrition", metrics, _update_regional_attrition, target, cadence
    )
    return cast_decimals_to_double(tables.read(REGIONAL_ATTRITION))


def stream_report_requests(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    cadence: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain `daily_requests`: report request counts per day, action and status.

    Redelivered requests are deduplicated. Duplicates share a timestamp, so only the matching
    month partition of `seen_requests` is checked. The set of employees with a risk profile is
    computed once per run.
    """
    wh = Warehouse(spark, folder)
    requests = wh.stream("report_requests", cadence.files_per_batch)
    profiled_employees = materialize(
        get_latest_snapshots_with_pay(wh, wh.fact).select(
            "employee_id", "employment_sk"
        )
    )
    update_counts = partial(_update_request_counts, profiled_employees)
    return run_stream("report_requests", requests, update_counts, target, cadence).read(
        DAILY_REQUESTS
    )


def _update_regional_attrition(changed: DataFrame, tables: TableSet) -> None:
    if REGIONAL_ATTRITION in tables:
        changed = materialize(changed).alias("new")
        join_condition = F.expr(
            "old.snapshot_month = new.snapshot_month AND old.region <=> new.region"
        )
        unchanged = (
            tables.read(REGIONAL_ATTRITION)
            .alias("old")
            .join(changed, join_condition, "anti")
        )
        changed = changed.unionByName(unchanged)
    tables.replace(REGIONAL_ATTRITION, changed)


def _update_request_counts(
    known: DataFrame, batch: DataFrame, tables: TableSet
) -> None:
    requests = materialize(
        parse_requests(batch).withColumn(PARTITION_COLUMN, month_label("requested_at"))
    )
    months = collect_partition_values(requests)
    if SEEN_REQUESTS in tables:
        requests = filter_new_rows(
            requests, tables.read_parts(SEEN_REQUESTS, months), ["request_id"]
        )
    requests = tables.append(SEEN_REQUESTS, requests)

    group_cols = ["request_day", "report_action", "status", PARTITION_COLUMN]
    counts = (
        lookup_join(requests, known, "employee_id", "left")
        .withColumn("request_day", F.to_date("requested_at"))
        .withColumn("status", request_status(F.isnotnull("employment_sk")))
        .select(*group_cols, F.lit(1).alias("requests"))
    )
    if DAILY_REQUESTS in tables:
        counts = counts.unionByName(tables.read_parts(DAILY_REQUESTS, months))
    totals = counts.groupBy(group_cols).agg(F.sum("requests").alias("requests"))
    tables.replace_parts(DAILY_REQUESTS, totals, months)
