"""Build the early-warning training table from point-in-time features, avoiding look-ahead bias."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenurescope.functions.exact import safe_divide
from tenurescope.functions.months import day, month_index, month_diff
from tenurescope.operators import panel
from tenurescope.operators.joins import lookup_join
from tenurescope.operators.periods import EMPLOYEE_MONTH_KEY, asof_join
from tenurescope.sources.scratch import materialize
from tenurescope.sources.table_set import TableSet
from tenurescope.sources.warehouse import Warehouse

EARLY_WARNING_PANEL_TABLE = "early_warning_panel"
HORIZON_MONTHS = 3


def early_warning_panel(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Build point-in-time features and a future-exit label for each employee-month without an exit.

    The features are `days_in_level`, `engagement_change` between the last two surveys, mean
    `overtime_3m`, the manager's `span_of_control`, and `team_exits_12m` under that manager.
    `exits_within_3m` is null in the calendar's last three months, where it is right-censored.
    Only the last loaded snapshot per month is used, and snapshots after an exit are dropped.
    The result overwrites the `early_warning_panel` table.
    """
    wh = Warehouse(spark, folder)
    tables = TableSet(spark, target)
    level_changes = wh.promotions.select("employee_id", "effective_date")
    # Run the as-of joins before materializing, which loses the partitioning by employee.
    with_level_changes = asof_join(
        _build_employee_month_features(wh),
        level_changes.distinct(),
        "effective_date",
        [],
        reduced=True,
    )
    with_engagement = asof_join(
        with_level_changes,
        _compute_engagement_changes(wh),
        "survey_date",
        [],
        reduced=True,
    )
    employee_months = materialize(with_engagement.drop("survey_date"))
    retained_months = employee_months.filter(~F.col("attrition_flag").eqNullSafe(True))
    with_team_metrics = lookup_join(
        retained_months,
        _aggregate_team_months(employee_months),
        ["manager_id", "snapshot_month"],
        "left",
    )
    panel_df = with_team_metrics.select(
        *[*EMPLOYEE_MONTH_KEY, "employment_sk"],
        F.datediff("snapshot_month", "effective_date").alias("days_in_level"),
        *["engagement_change", "overtime_3m", "span_of_control", "team_exits_12m"],
        "exits_within_3m",
    )
    saved_df = tables.replace(EARLY_WARNING_PANEL_TABLE, panel_df)
    tables.publish()
    return saved_df


def _build_employee_month_features(wh: Warehouse) -> DataFrame:
    """Return the cleaned monthly snapshots with rolling overtime and the future-exit label.

    Months after the first exit do not affect the results for earlier months, so they are dropped
    last. This lets all windows share one sort.
    """
    employee_window = Window.partitionBy("employee_id").orderBy(
        month_index("snapshot_month")
    )
    trailing_window = employee_window.rangeBetween(-2, 0)
    horizon_window = employee_window.rangeBetween(1, HORIZON_MONTHS)
    overtime_sum = F.sum("overtime_hours").over(trailing_window).cast("double")
    has_full_horizon = (
        month_diff("snapshot_month", day(wh.span.last_month)) >= HORIZON_MONTHS
    )
    # Repartition explicitly, as the implicit window shuffle would also carry the month index.
    partitioned_panel = panel.build_monthly_panel(wh, wh.fact).repartition(
        "employee_id"
    )
    employee_months = partitioned_panel.select(
        *[*EMPLOYEE_MONTH_KEY, "employment_sk", "manager_id", "attrition_flag"],
        safe_divide(
            overtime_sum, F.count("overtime_hours").over(trailing_window)
        ).alias("overtime_3m"),
        F.when(
            has_full_horizon, F.count_if("attrition_flag").over(horizon_window) > 0
        ).alias("exits_within_3m"),
    )
    return panel.truncate_at_exit(employee_months)


def _compute_engagement_changes(wh: Warehouse) -> DataFrame:
    survey_window = Window.partitionBy("employee_id").orderBy("survey_date")
    score_change = F.col("engagement_score") - F.lag("engagement_score").over(
        survey_window
    )
    return panel.get_daily_engagement(wh.surveys).select(
        "employee_id",
        "survey_date",
        score_change.cast("double").alias("engagement_change"),
    )


def _aggregate_team_months(months: DataFrame) -> DataFrame:
    """Aggregate by manager and month, keeping window partitions small even for very large teams."""
    manager_window = Window.partitionBy("manager_id").orderBy(
        month_index("snapshot_month")
    )
    return (
        months.groupBy("manager_id", "snapshot_month")
        .agg(
            F.count("*").alias("span_of_control"),
            F.count_if("attrition_flag").alias("exits"),
        )
        .withColumn(
            "team_exits_12m", F.sum("exits").over(manager_window.rangeBetween(-11, 0))
        )
    )
