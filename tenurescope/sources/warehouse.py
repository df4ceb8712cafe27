"""Batch and streaming readers for the tables in a warehouse folder."""

import hashlib
from collections.abc import Collection, Iterable
from datetime import date
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenurescope.sources import files
from tenurescope.sources.schema import SCHEMAS
from tenurescope.sources.table_set import PARTITION_COLUMN, TableSet

# The fact table is partitioned by date id modulo this prime. That gives one partition per month
# for 85 years and caps the partition count regardless of orphaned date ids.
NUM_MONTH_PARTITIONS = 1021

# Tables that a deployed warehouse buckets identically by employee.
BUCKETED_TABLES = ("fact_employment", "dim_employee", "dim_compensation")


def with_month_partition(snapshots: DataFrame) -> DataFrame:
    """Add a partition column based only on the date id, so it is stable as the calendar grows."""
    partition_value = F.pmod("snapshot_date_id", F.lit(NUM_MONTH_PARTITIONS)).cast(
        "string"
    )
    return snapshots.withColumn(
        PARTITION_COLUMN, F.coalesce(partition_value, F.lit("undated"))
    )


class CalendarSpan(NamedTuple):
    """Bounds of the contiguous monthly calendar. All fields are None if it is empty."""

    first_month: date | None
    last_month: date | None
    last_month_id: int | None
    highest_id: int | None


def _table_property(name: str) -> property:
    return property(lambda self: self.table(name), doc=f"The rows of {name}.")


class Warehouse:
    """Reads each table with its declared schema.

    A table that a job has published in the folder is read at that version. Other tables are read
    from `<folder>/<table>.parquet`, which may be a single file or a folder of files. Tables in
    `overlay` take precedence over both.
    """

    calendar = _table_property("dim_date")
    departments = _table_property("dim_department")
    stores = _table_property("dim_store")
    employees = _table_property("dim_employee")
    compensation = _table_property("dim_compensation")
    promotions = _table_property("dim_promotion_history")
    surveys = _table_property("dim_engagement_survey")
    interviews = _table_property("dim_exit_interview")
    fact = _table_property("fact_employment")
    csv_records = _table_property("csv_records")
    feed = _table_property("hr_feed")
    requests = _table_property("report_requests")

    def __init__(
        self, spark: SparkSession, folder: str, overlay: TableSet | None = None
    ):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._table_sets = [*filter(None, [overlay]), TableSet(spark, self.folder)]

    def has(self, name: str) -> bool:
        """Return whether the table exists."""
        return bool(self._holder(name)) or files.exists(
            self.spark, self._plain_path(name)
        )

    def table(self, name: str) -> DataFrame:
        """Read a warehouse table or raw input."""
        if table_set := self._holder(name):
            return table_set.read(name)
        return self.spark.read.schema(SCHEMAS[name]).parquet(self._plain_path(name))

    @property
    def is_bucketed(self) -> bool:
        """Whether the fact, employee and compensation tables can be joined without a shuffle."""
        return all(
            (table_set := self._holder(name)) and table_set.buckets(name)
            for name in BUCKETED_TABLES
        )

    def snapshots_of(self, month_ids: Collection[int | None]) -> DataFrame:
        """Read the fact rows for the given months, pruning partitions if stored in a `TableSet`."""
        name = "fact_employment"
        date_ids = [month_id for month_id in month_ids if month_id is not None]
        if table_set := self._holder(name):
            partitions = [str(date_id % NUM_MONTH_PARTITIONS) for date_id in date_ids]
            fact_df = (
                table_set.read_parts(name, partitions)
                .filter(F.col(PARTITION_COLUMN).isin(partitions))
                .drop(PARTITION_COLUMN)
            )
        else:
            fact_df = self.fact
        return fact_df.filter(F.col("snapshot_date_id").isin(date_ids))

    def stream(self, name: str, files_per_batch: int) -> DataFrame:
        """Stream the files of `<folder>/<name>.parquet` in arrival order.

        A published table cannot be streamed, since rewritten files would be ingested twice.
        """
        if not files.exists(self.spark, self._plain_path(name)):
            raise FileNotFoundError(f"There is no {self._plain_path(name)} to watch.")
        reader = self.spark.readStream.schema(SCHEMAS[name])
        # The file stream source rejects a single file's path but accepts a glob that matches it.
        glob_pattern = f"{self.folder}/{{{name}.parquet}}"
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(
            glob_pattern
        )

    @cached_property
    def span(self) -> CalendarSpan:
        """The calendar's date and id bounds."""
        bounds_df = self.calendar.agg(
            F.min("full_date"),
            F.max("full_date"),
            F.max_by("date_id", "full_date"),
            F.max("date_id"),
        )
        return CalendarSpan(*bounds_df.first())

    def fingerprint(self, names: Iterable[str], *settings: object) -> str:
        """Return a short hash that changes whenever the tables' files or the settings change."""
        table_fingerprints = [
            (
                table_set.locations(name)
                if (table_set := self._holder(name))
                else files.get_path_fingerprint(self.spark, self._plain_path(name))
            )
            for name in names
        ]
        return hashlib.sha256(
            repr([table_fingerprints, settings]).encode()
        ).hexdigest()[:16]

    def _holder(self, name: str) -> TableSet | None:
        return next(
            (table_set for table_set in self._table_sets if name in table_set), None
        )

    def _plain_path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"
