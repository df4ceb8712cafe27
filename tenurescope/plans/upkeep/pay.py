"""Pay bands, pending raises and the SCD Type 2 pay history."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenurescope.functions.exact import cast_or_fail, cast_decimals_to_double
from tenurescope.functions.months import day
from tenurescope.functions.pay import split_pay, standard_band
from tenurescope.operators.merging import init_target_tables, assign_surrogate_keys
from tenurescope.operators.panel import (
    FEED_RECENCY_COLUMNS,
    get_latest_pay,
    filter_feed_by_kind,
)
from tenurescope.operators.periods import build_scd2_periods
from tenurescope.operators.profiles import with_point_in_time_pay_features
from tenurescope.operators.ranking import latest
from tenurescope.operators.star import star_join
from tenurescope.settings import REPORT_DATE
from tenurescope.sources.schema import conform_to_schema
from tenurescope.sources.scratch import reliable_checkpoint
from tenurescope.sources.warehouse import Warehouse

QUARANTINE_TABLE = "set_aside_dim_compensation"

_EMPLOYEE_DAY_KEY = ["employee_id", "effective_date"]
_PAY_BAND_COLUMNS = ["pay_band_min", "pay_band_max"]
# The widest decimal type that Spark can multiply exactly, and the widest it stores in 64 bits.
_RUNNING_RATE = "decimal(31,2)"
_STORED_RATE = "decimal(18,2)"


def pay_band_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each employee's latest pay with the standard band and pay type for their level."""
    wh = Warehouse(spark, folder)
    rate = F.col("pay_rate")
    band_min = F.col("band_min")
    band_max = F.col("band_max")
    status = (
        F.when(rate < band_min, "below")
        .when(rate <= band_max, "within")
        .when(rate > band_max, "above")
    )
    return cast_decimals_to_double(
        wh.employees.join(get_latest_pay(wh.compensation), "employee_id", "left")
        .withColumns(standard_band(F.col("job_level")))
        .withColumns(split_pay(rate, F.col("pay_type")))
        .select(
            "employee_id",
            "pay_type",
            "band_min",
            "band_max",
            F.col("effective_date").alias("last_raise_date"),
            "hourly_rate",
            "monthly_salary",
            status.alias("band_status"),
        )
    )


def compound_raises(
    spark: SparkSession, folder: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Apply the HR feed's pending raises to each employee's latest pay in date order."""
    wh = Warehouse(spark, folder)
    raises = apply_raises(wh.compensation, wh.feed, report_date)
    return cast_decimals_to_double(raises.drop(*_PAY_BAND_COLUMNS))


def pay_history_merge(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    report_date: date = REPORT_DATE,
) -> DataFrame:
    """Merge pending raises into the stored pay history and rebuild its SCD Type 2 periods.

    Rows are deduplicated by employee and effective date, keeping the last one entered. Duplicates
    and rows with a null key are quarantined in `set_aside_dim_compensation`. Raises can overflow
    the 12-digit precision of loaded rates, so rates are stored with 18 digits; a larger rate fails
    the job before anything is published. The job is idempotent, because merged raises are no longer
    pending. Returns the updated history.
    """
    table_name = "dim_compensation"
    wh = Warehouse(spark, folder)
    tables = init_target_tables(wh, target, table_name)
    stored = tables.read(table_name)
    valid = stored.dropna(subset=_EMPLOYEE_DAY_KEY)
    deduplicated = reliable_checkpoint(
        latest(valid, _EMPLOYEE_DAY_KEY, ["compensation_id"])
    )
    reason = (
        F.when(F.isnull("employee_id"), "no_employee")
        .when(F.isnull("effective_date"), "no_date")
        .otherwise("superseded")
    )
    rejected = stored.join(deduplicated, "compensation_id", "anti")
    tables.append(QUARANTINE_TABLE, rejected.withColumn("reason", reason))

    raises = apply_raises(deduplicated, wh.feed, report_date)
    keyed_raises = assign_surrogate_keys(
        raises, tables, table_name, order=_EMPLOYEE_DAY_KEY
    )
    periods = build_scd2_periods(
        deduplicated.unionByName(keyed_raises, allowMissingColumns=True)
    )
    rate = cast_or_fail(F.col("pay_rate"), _STORED_RATE, "The pay rate")
    history = tables.replace(
        table_name, conform_to_schema(periods, table_name, pay_rate=rate)
    )
    tables.publish()
    return cast_decimals_to_double(history)


def point_in_time_pay(spark: SparkSession, folder: str) -> DataFrame:
    """Return the pay in effect on each snapshot date, without leaking later raises."""
    wh = Warehouse(spark, folder)
    snapshots_with_pay = with_point_in_time_pay_features(
        wh, star_join(wh, wh.fact, "month")
    )
    pay_columns = [
        "compensation_id",
        "pay_rate",
        "pay_band_position",
        "months_since_last_raise",
    ]
    return cast_decimals_to_double(
        snapshots_with_pay.select("employment_sk", *pay_columns)
    )


def apply_raises(history: DataFrame, feed: DataFrame, report_date: date) -> DataFrame:
    """Return one row per raise dated after the employee's latest pay and before the report date.

    The rate is rounded to cents after each raise to match payroll, so raises are applied
    sequentially rather than as one combined factor. Only the latest message per employee and day
    is used, which bounds each employee's array of raises by the number of days in the period.
    """
    base_pay = get_latest_pay(history.dropna(subset=_EMPLOYEE_DAY_KEY)).select(
        "employee_id",
        F.col("effective_date").alias("base_date"),
        F.col("pay_rate").cast(_RUNNING_RATE).alias("base_rate"),
        *_PAY_BAND_COLUMNS,
    )
    due_raises = filter_feed_by_kind(feed, "raise").filter(
        F.col("effective_date") < day(report_date)
    )
    sorted_raises = F.sort_array(
        F.collect_list(F.struct("effective_date", "raise_factor"))
    )
    raises_by_employee = (
        latest(due_raises, _EMPLOYEE_DAY_KEY, FEED_RECENCY_COLUMNS)
        .filter(F.col("raise_factor") > 0)
        .groupBy("employee_id")
        .agg(sorted_raises.alias("steps"))
    )
    pending_raises = F.filter(
        "steps", lambda step: step.effective_date > F.col("base_date")
    )
    rates = F.col("rates")

    def build_raise_struct(step: Column, index: Column) -> Column:
        return F.struct(
            step.effective_date.alias("effective_date"),
            (index + 1).alias("raise_no"),
            F.get(rates, index).alias("previous_rate"),
            F.get(rates, index + 1).alias("pay_rate"),
        )

    return (
        base_pay.join(raises_by_employee, "employee_id")
        .withColumn("steps", pending_raises)
        .withColumn(
            "rates", F.aggregate("steps", F.array("base_rate"), _append_next_rate)
        )
        .select(
            "employee_id",
            *_PAY_BAND_COLUMNS,
            F.inline(F.transform("steps", build_raise_struct)),
        )
    )


def _append_next_rate(rates: Column, step: Column) -> Column:
    next_rate = F.round(F.element_at(rates, -1) * step.raise_factor, 2)
    return F.concat(
        rates, F.array(cast_or_fail(next_rate, _RUNNING_RATE, "The pay rate"))
    )
