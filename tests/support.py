"""Helpers for building test warehouses and comparing results with their SQL definitions."""

import io
import itertools
import math
import uuid
from contextlib import contextmanager, redirect_stdout
from datetime import date, datetime
from decimal import Decimal
from functools import cache
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tenurescope.definitions import sql_definitions
from tenurescope.sources.schema import SCHEMAS
from tenurescope.sources.table_set import TableSet

get_sql_definitions = cache(sql_definitions)

# Spark's defaults, with sizes scaled down for test data and no forced skew join optimization.
SCALED_DOWN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


def _coerce(value, arrow_type):
    if value is None:
        return None
    if pa.types.is_decimal(arrow_type):
        return Decimal(str(value))
    if isinstance(value, str) and pa.types.is_date(arrow_type):
        return date.fromisoformat(value)
    if isinstance(value, str) and pa.types.is_timestamp(arrow_type):
        return datetime.fromisoformat(value)
    return value


def create_df(spark, schema, rows):
    """Create a DataFrame from tuples, accepting numbers for decimals and ISO strings for dates."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    typed_rows = [
        {f.name: _coerce(value, f.type) for f, value in zip(arrow_schema, row)}
        for row in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(typed_rows, arrow_schema), schema)


def append_parquet_file(folder, table_name, rows):
    """Append dict rows to a table as a new Parquet file. Missing columns are written as null."""
    schema = to_arrow_schema(SCHEMAS[table_name])
    assert all(set(row) <= set(schema.names) for row in rows)
    typed_rows = [
        {f.name: _coerce(row.get(f.name), f.type) for f in schema} for row in rows
    ]
    table_dir = Path(folder) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(typed_rows, schema),
        table_dir / f"{uuid.uuid4().hex}.parquet",
    )


def write_warehouse(folder, **tables):
    """Write all twelve tables and return the folder. Omitted tables are written empty."""
    for name in SCHEMAS:
        append_parquet_file(folder, name, tables.get(name, []))
    return str(folder)


def read_rows(folder, table_name):
    return pq.read_table(Path(folder) / f"{table_name}.parquet").to_pylist()


def calendar(year, month, num_months):
    """Return `dim_date` rows for consecutive months, with `date_id` starting at 1."""
    month_starts = [
        date(year + (month - 1 + n) // 12, (month - 1 + n) % 12 + 1, 1)
        for n in range(num_months)
    ]
    return [
        {
            "date_id": date_id,
            "full_date": month_start,
            "cal_year": month_start.year,
            "cal_month": month_start.month,
            "month_name": f"{month_start:%b}",
            "fiscal_quarter": f"Q{(month_start.month + 2) // 3} {month_start.year}",
        }
        for date_id, month_start in enumerate(month_starts, 1)
    ]


def export(**lines_by_table):
    """Build `csv_records` rows for one file per table: the schema's header, then the given lines."""
    records = [
        {
            "target_table": name,
            "file_name": f"{name}.csv",
            "line_no": line_no,
            "csv_text": line,
        }
        for name, lines in lines_by_table.items()
        for line_no, line in enumerate(
            [",".join(SCHEMAS[name].names).upper(), *lines], 1
        )
    ]
    return [
        {"record_id": record_id, **record}
        for record_id, record in enumerate(records, 1)
    ]


def run_sql(folder, sql):
    """Run a DuckDB query against a warehouse folder and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(folder) / f"{name}.parquet"
            source = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {name} AS FROM read_parquet('{source}')")
        return pa.table(connection.sql(sql))


def _to_arrow(result):
    return result if isinstance(result, pa.Table) else result.toArrow()


def collect_tuples(result):
    """Collect the rows of a DataFrame or Arrow table as tuples, preserving order."""
    return list(zip(*(column.to_pylist() for column in _to_arrow(result).columns)))


def sort_rows(rows):
    def sort_key(value):
        return (
            ()
            if value is None
            else (round(value, 7) if isinstance(value, float) else value,)
        )

    return sorted(rows, key=lambda row: [sort_key(value) for value in row])


def collect_sorted_rows(result):
    """Collect the rows of a DataFrame or Arrow table, sorted with nulls first."""
    return sort_rows(collect_tuples(result))


def assert_same_rows(actual, expected):
    """Assert that rows match in order, allowing for floating-point error in unrounded doubles."""

    def values_match(a, b):
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=1e-11, abs_tol=1e-13)
        return a == b

    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or (
            len(actual_row) == len(expected_row)
            and all(map(values_match, actual_row, expected_row))
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_definition(result, job_name, folder):
    """The result has the columns, types and rows of the job's SQL definition."""
    actual = _to_arrow(result)
    expected = run_sql(folder, get_sql_definitions()[job_name])
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(collect_sorted_rows(actual), collect_sorted_rows(expected))


def get_max_task_share(df):
    """Return the largest fraction of rows produced by a single task in the final stage."""
    partition_ids = (
        df.withColumn("task", F.spark_partition_id()).toArrow().to_pandas().task
    )
    return partition_ids.value_counts(normalize=True).max()


def file_split_conf(split_size):
    """Return Spark settings that split files at the given size and disable partition coalescing."""
    return {
        "spark.sql.files.maxPartitionBytes": split_size,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }


def count_scanned_rows(df, column):
    """Run the query and count the rows output by Parquet scans that read the given column."""
    with configured(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df = df.select("*")
        df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [leaves.apply(n) for n in range(leaves.size())]
    return sum(
        scan.metrics().apply("numOutputRows").value()
        for scan in scans
        if scan.nodeName().startswith("Scan parquet")
        and column in list(scan.schema().names())
    )


def collect_stage_metrics(spark, action):
    """Run the action and return Spark's metrics for each stage of its jobs."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    return [
        jvm_sc.statusStore().lastStageAttempt(stage_id)
        for stage_id in sorted(stage_ids)
    ]


def get_query_plan(df, mode="simple"):
    """Return the output of `df.explain` as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


@contextmanager
def configured(spark, settings):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@contextmanager
def stopped_before_publishing(after=0):
    """Simulate a crash by allowing `after` calls to `TableSet.publish` and failing the next."""
    original_publish = TableSet.publish
    call_counter = itertools.count()

    def publish_or_fail(tables):
        if next(call_counter) >= after:
            raise InterruptedError("stopped by the test")
        original_publish(tables)

    with mock.patch.object(TableSet, "publish", publish_or_fail):
        with pytest.raises(Exception, match="stopped by the test"):
            yield
