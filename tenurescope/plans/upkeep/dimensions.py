"""Seed and backfill the date, department and promotion history dimensions."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenurescope.functions.months import day
from tenurescope.operators.calendar import (
    build_calendar_extension,
    build_month_calendar,
)
from tenurescope.operators.merging import init_target_tables, assign_surrogate_keys
from tenurescope.sources.schema import WAREHOUSE_TABLES, conform_to_schema
from tenurescope.sources.table_set import TableSet
from tenurescope.sources.warehouse import Warehouse


def seed_dimensions(
    spark: SparkSession,
    folder: str,
    first_month: date,
    length: int,
    tiers: Mapping[str, str],
) -> DataFrame:
    """Seed a new warehouse folder with a calendar of `length` months and a department dimension.

    `tiers` maps department names to tiers, and department ids are assigned in its order.
    Returns the calendar. Raises `FileExistsError` without writing if either table already exists.
    """
    wh = Warehouse(spark, folder)
    tables = TableSet(spark, folder)
    if wh.has("dim_date") or wh.has("dim_department"):
        raise FileExistsError(f"{folder} already has a calendar or departments.")
    department_rows = [
        (dept_id, *department) for dept_id, department in enumerate(tiers.items(), 1)
    ]
    departments = spark.createDataFrame(
        department_rows, WAREHOUSE_TABLES["dim_department"]
    )
    tables.replace("dim_department", departments)
    tables.replace(
        "dim_date",
        conform_to_schema(build_month_calendar(spark, first_month, length), "dim_date"),
    )
    tables.publish()
    return tables.read("dim_date")


def calendar_extension(spark: SparkSession, folder: str) -> DataFrame:
    """Return the months needed to extend the calendar through the HR feed's latest date."""
    wh = Warehouse(spark, folder)
    return build_calendar_extension(
        wh.calendar, through=wh.feed.agg(F.max("effective_date")).scalar()
    )


def promotion_history_backfill(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Backfill a current job-level record, effective at hire, for employees with no history.

    Returns only the inserted rows, so a rerun returns an empty DataFrame.
    """
    table_name = "dim_promotion_history"
    wh = Warehouse(spark, folder)
    tables = init_target_tables(wh, target, table_name)
    ids_with_history = tables.read(table_name).select("employee_id").distinct()
    initial_records = wh.employees.join(ids_with_history, "employee_id", "anti").select(
        "employee_id",
        "job_level",
        F.col("hire_date").alias("effective_date"),
        day(None).alias("end_date"),
        F.lit(True).alias("is_current"),
    )
    keyed = assign_surrogate_keys(
        initial_records, tables, table_name, order=["employee_id"]
    )
    added = tables.append(table_name, conform_to_schema(keyed, table_name))
    tables.publish()
    return added
