"""Deploy the warehouse as persistent catalog tables with live dashboard views."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenurescope.functions.exact import total
from tenurescope.plans.reporting.lasting_views import (
    publish_with_views,
    build_view_queries,
)
from tenurescope.session import clone_session, run_concurrently
from tenurescope.settings import REPORT_DATE
from tenurescope.sources import files
from tenurescope.sources.schema import WAREHOUSE_TABLES
from tenurescope.sources.table_set import TableSet
from tenurescope.sources.warehouse import (
    BUCKETED_TABLES,
    Warehouse,
    with_month_partition,
)

FACT_TABLE = "fact_employment"

# Target number of snapshots for one task to sort and join (roughly 100 bytes of memory each),
# and the minimum and maximum bucket counts.
ROWS_PER_BUCKET = 3_000_000
_FEWEST_BUCKETS, _MOST_BUCKETS = 4, 65_536

_EXIT_COLUMNS = {"attrition_flag", "exits", "total_exits", "team_exits"}
_REPORT_SCHEMA = (
    "array<struct<object_name: string, object_kind: string, column_count: int, "
    "rows_before: long, rows_after: long, exits_before: long, exits_after: long>>"
)


def warehouse_deployment(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    report_date: date = REPORT_DATE,
    database: str = "default",
    buckets: int | None = None,
    at_once: bool = False,
) -> DataFrame:
    """Write the nine tables and register them, with the six views, in a Spark catalog database.

    Other sessions can query them in SQL; applications started later call `attach_warehouse` first.
    The views reflect every later job on `target`. The fact, employee and pay tables are bucketed
    by employee, so they join without a shuffle. `buckets` defaults to a count sized from the fact.

    Unless `at_once` is set, the calendar's last month is loaded after the views are created, to
    verify that they pick up new data. Returns each object's row and exit counts before and after
    that load, as read from a separate session. A rerun overwrites everything.
    """
    wh = Warehouse(spark, folder)
    tables = TableSet(spark, target)
    if not at_once and files.qualify_path(spark, tables.folder) == files.qualify_path(
        spark, wh.folder
    ):
        raise ValueError(
            "Deploy a folder in place at once, so that a stop cannot lose a month."
        )
    month_id = F.col("snapshot_date_id")
    deferred_month_id = None if at_once else wh.span.last_month_id
    is_deferred = (
        F.lit(False)
        if deferred_month_id is None
        else month_id.eqNullSafe(deferred_month_id)
    )
    buckets = compute_bucket_count(wh.fact) if buckets is None else buckets

    def write_table(name: str) -> None:
        df = (
            with_month_partition(wh.fact.filter(~is_deferred))
            if name == FACT_TABLE
            else wh.table(name)
        )
        tables.replace(name, df, buckets if name in BUCKETED_TABLES else 0)

    run_concurrently(spark, [partial(write_table, name) for name in WAREHOUSE_TABLES])
    publish_with_views(tables, report_date, database)
    names = [*WAREHOUSE_TABLES, *build_view_queries(report_date)]
    stats_before = _measure(spark, database, names)
    tables.append(FACT_TABLE, with_month_partition(wh.fact.filter(is_deferred)))
    tables.publish()
    stats_after = _measure(spark, database, names)

    report_rows = [
        (
            name,
            "table" if name in WAREHOUSE_TABLES else "view",
            num_cols,
            rows_before,
            rows_after,
            exits_before,
            exits_after,
        )
        for name, (_, rows_before, exits_before), (
            num_cols,
            rows_after,
            exits_after,
        ) in zip(names, stats_before, stats_after)
    ]
    report = F.array(*[F.struct(*map(F.lit, row)) for row in report_rows])
    return spark.tvf.inline(report.cast(_REPORT_SCHEMA))


def compute_bucket_count(
    fact: DataFrame, rows_per_bucket: int = ROWS_PER_BUCKET
) -> int:
    """Return a power-of-two bucket count for `rows_per_bucket`, or 0 if one employee exceeds it.

    Each bucket is joined by a single task. Without bucketing, Spark can split a skewed key
    across tasks.
    """
    employee_counts = fact.groupBy("employee_id").count()
    total_rows, max_employee_rows = employee_counts.agg(
        total("count"), F.max("count")
    ).first()
    if total_rows and max_employee_rows > rows_per_bucket:
        return 0
    return min(
        max(1 << (total_rows // rows_per_bucket).bit_length(), _FEWEST_BUCKETS),
        _MOST_BUCKETS,
    )


def _measure(spark: SparkSession, database: str, names: list[str]) -> list[tuple]:
    """Return the column, row and exit counts of each table or view, read from a new session.

    A single query reads them all, so the views share the fact table's file listing and the scans
    of the small dimensions.
    """
    reader_session = clone_session(spark)
    reader_session.catalog.setCurrentDatabase(database)
    dfs = {
        name: reader_session.sql("SELECT * FROM IDENTIFIER(:name)", {"name": name})
        for name in names
    }

    def count_rows_and_exits(name: str) -> DataFrame:
        df = dfs[name]
        exit_totals = [
            total(F.col(column).cast("long"))
            for column in _EXIT_COLUMNS & set(df.columns)
        ]
        return df.agg(F.lit(name), F.count("*"), *(exit_totals or [F.lit(None)]))

    counts = {
        row[0]: row[1:]
        for row in reduce(DataFrame.union, map(count_rows_and_exits, names)).collect()
    }
    return [(len(dfs[name].columns), *counts[name]) for name in names]
