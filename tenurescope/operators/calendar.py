"""Build and extend the monthly calendar dimension."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenurescope.functions.months import day, month_start, month_diff


def build_month_calendar(
    spark: SparkSession, start_date: date, months: int
) -> DataFrame:
    """Build a calendar of consecutive months, numbered from 1, from the month of `start_date`."""
    month_offset = F.col("id")
    first_day = F.add_months(month_start(day(start_date)), month_offset.cast("int"))
    return spark.range(months).select(_calendar_columns(month_offset + 1, first_day))


def build_calendar_extension(calendar_df: DataFrame, through: Column) -> DataFrame:
    """Return the rows, if any, needed to extend the calendar to the month of `through`."""
    last_month_df = calendar_df.agg(
        F.max("full_date").alias("last_month"), F.max("date_id").alias("last_id")
    )
    month_offset = F.col("step")
    return (
        last_month_df.withColumn("months_short", month_diff("last_month", through))
        .filter(F.col("months_short") > 0)
        .withColumn("step", F.explode(F.sequence(F.lit(1), "months_short")))
        .select(
            _calendar_columns(
                F.col("last_id") + month_offset,
                F.add_months("last_month", month_offset),
            )
        )
    )


def _calendar_columns(date_id: Column, first_day: Column) -> list[Column]:
    quarter = F.concat(F.lit("Q"), F.quarter(first_day), F.lit(" "), F.year(first_day))
    return [
        date_id.alias("date_id"),
        first_day.alias("full_date"),
        F.year(first_day).alias("cal_year"),
        F.month(first_day).alias("cal_month"),
        F.monthname(first_day).alias("month_name"),
        quarter.alias("fiscal_quarter"),
    ]
