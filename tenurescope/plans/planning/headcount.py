"""Headcount movements, forecasts and approximate distinct counts."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenurescope.functions.cases import first_match
from tenurescope.functions.exact import safe_divide, total
from tenurescope.functions.months import day
from tenurescope.functions.pay import replacement_cost
from tenurescope.functions.tenure import cohort_band
from tenurescope.operators.panel import build_monthly_panel
from tenurescope.operators.profiles import get_current_snapshots
from tenurescope.operators.star import star_join
from tenurescope.sources.table_set import TableSet
from tenurescope.sources.warehouse import Warehouse

SKETCHES_TABLE = "headcount_sketches"
# 2^14 registers use at most 16 KB per sketch and give a standard error of 0.8%.
SKETCH_PRECISION = 14


def headcount_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each store's month-over-month change in headcount.

    closing = opening + joined + moved_in - moved_out - exited - unexplained, where `unexplained`
    counts employees who drop out of the fact table without a recorded exit.
    """
    wh = Warehouse(spark, folder)
    store = F.col("store_id")
    month = F.col("snapshot_month")
    employee_window = Window.partitionBy("employee_id").orderBy(month)

    def store_at_offset(offset: int) -> Column:
        is_adjacent = F.lead(month, offset).over(employee_window) == F.add_months(
            month, offset
        )
        return F.when(is_adjacent, F.lead(store, offset).over(employee_window))

    prev_store = F.col("came_from")
    next_store = F.col("went_to")
    inflow_type = first_match(
        [(prev_store.isNull(), "joined"), (prev_store != store, "moved_in")]
    )
    outflow_type = first_match(
        [
            (next_store != store, "moved_out"),
            (next_store.isNull() & F.col("attrition_flag"), "exited"),
            (next_store.isNull(), "unexplained"),
        ]
    )
    # Each snapshot counts towards its own month's closing and the next month's opening headcount.
    balance_entries = F.stack(
        F.lit(2),
        *(month, F.lit("closing"), inflow_type),
        *(F.add_months(month, 1), F.lit("opening"), outflow_type),
    )
    movement_types = ("joined", "moved_in", "moved_out", "exited", "unexplained")
    return (
        build_monthly_panel(wh, wh.fact.dropna(subset="store_id"))
        .withColumns({"came_from": store_at_offset(-1), "went_to": store_at_offset(1)})
        .select(store, balance_entries.alias("snapshot_month", "side", "move"))
        .filter((month > day(wh.span.first_month)) & (month <= day(wh.span.last_month)))
        .groupBy(store, month)
        .agg(
            F.count_if(F.col("side") == "opening").alias("opening"),
            *[
                F.count_if(F.col("move") == movement).alias(movement)
                for movement in movement_types
            ],
            F.count_if(F.col("side") == "closing").alias("closing"),
        )
    )


def headcount_budget_forecast(
    spark: SparkSession, folder: str, horizon: int = 12
) -> DataFrame:
    """Forecast each department's monthly exits, remaining staff and replacement cost.

    Current staff progress through the tenure bands and leave at each band's historical exit rate,
    assuming no new hires. Employees with equal tenure share a survival curve, so they are forecast
    as one cohort.
    """
    wh = Warehouse(spark, folder)
    tenure = F.col("tenure_months")
    exit_rate = safe_divide(
        F.count_if("attrition_flag"), F.count("attrition_flag")
    ).alias("rate")
    band_rates = wh.fact.groupBy(cohort_band(tenure).alias("band")).agg(exit_rate)
    cohorts = (
        get_current_snapshots(wh)
        .groupBy("department_name", "tenure_months")
        .agg(
            F.count("*").alias("people"),
            total(replacement_cost()).cast("double").alias("cost"),
        )
    )
    prior_months_window = (
        Window.partitionBy("department_name", "tenure_months")
        .orderBy("months_ahead")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rate = F.coalesce("rate", F.lit(0.0))
    survival_prob = F.col("present")
    return (
        cohorts.withColumn(
            "months_ahead", F.explode(F.lit(list(range(1, horizon + 1))))
        )
        .withColumn("band", cohort_band(tenure.cast("long") + F.col("months_ahead")))
        # Safe to broadcast: one row per tenure band, six at most.
        .join(F.broadcast(band_rates), "band", "left")
        .withColumn(
            "present",
            F.coalesce(F.product(1 - rate).over(prior_months_window), F.lit(1.0)),
        )
        .groupBy("department_name", "months_ahead")
        .agg(
            F.sum(survival_prob * (1 - rate) * F.col("people")).alias(
                "expected_remaining"
            ),
            F.sum(survival_prob * rate * F.col("people")).alias("expected_exits"),
            F.sum(survival_prob * rate * F.col("cost")).alias("expected_cost"),
        )
    )


def approx_distinct_headcount(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Estimate distinct employees by year and region, including subtotals and a grand total.

    Distinct counts are not additive, so a HyperLogLog sketch per month and region is stored in
    `headcount_sketches`, and every total is a union of those sketches. `rollup_mask` is the
    grouping ID: 2 is set when year is rolled up and 1 when region is.
    """
    wh = Warehouse(spark, folder)
    tables = TableSet(spark, target)
    sketches = tables.replace(
        SKETCHES_TABLE,
        star_join(wh, wh.fact.dropna(subset="employee_id"), "month", "store")
        .groupBy("snapshot_month", "cal_year", "region")
        .agg(
            F.count("*").alias("snapshots"),
            F.hll_sketch_agg("employee_id", SKETCH_PRECISION).alias("people"),
        ),
    )
    tables.publish()
    return (
        sketches.cube("cal_year", "region")
        .agg(
            F.grouping_id().cast("int").alias("rollup_mask"),
            F.sum("snapshots").alias("snapshots"),
            F.hll_sketch_estimate(F.hll_union_agg("people")).alias("people_estimate"),
        )
        .select("rollup_mask", "cal_year", "region", "snapshots", "people_estimate")
    )
