"""Month close: derive snapshots and exit records from the HR feed."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenurescope.functions.exact import cast_decimals_to_double
from tenurescope.functions.months import day
from tenurescope.functions.pay import split_pay
from tenurescope.functions.risk import is_regretted_by_interview, is_regretted_by_rating
from tenurescope.operators import panel
from tenurescope.operators.calendar import (
    build_calendar_extension,
    build_month_calendar,
)
from tenurescope.operators.joins import lookup_with_defaults
from tenurescope.operators.merging import init_target_tables, assign_surrogate_keys
from tenurescope.operators.periods import (
    EMPLOYEE_MONTH_KEY,
    asof_join,
    effective_period_join,
)
from tenurescope.operators.ranking import latest
from tenurescope.operators.star import dimension, filter_exits, star_join
from tenurescope.plans.upkeep.surveys import NEUTRAL_ENGAGEMENT
from tenurescope.settings import OPEN_MONTHS
from tenurescope.sources.schema import SCHEMAS, conform_to_schema
from tenurescope.sources.table_set import TableSet, collect_partition_values
from tenurescope.sources.warehouse import Warehouse, with_month_partition

FACT_TABLE = "fact_employment"
INTERVIEWS_TABLE = "dim_exit_interview"
# Tracks interview records inserted by `exit_records`, as opposed to those loaded from source.
DERIVED_EXITS_TABLE = "derived_exit_records"
# Stores early-arriving snapshots, loaded before their date id existed in the calendar.
EARLY_SNAPSHOTS_TABLE = "early_snapshots"
PTO_ALLOWANCE_HOURS = 80

_EXIT_KEY = ["employee_id", "exit_date"]
_SNAPSHOT_KEY = ["employee_id", "snapshot_date_id"]


def snapshot_month_close(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    months: Sequence[date] = OPEN_MONTHS,
    point_in_time: bool = False,
) -> DataFrame:
    """Derive snapshots for the given months and insert them into the stored fact table.

    Each employee hired by the first day of a month gets a row, up to and including their exit
    month. Rows use the latest pay or, with `point_in_time`, the pay effective on the snapshot
    date. The stored calendar is extended to cover the months. Existing employee-months are
    skipped, so the job is idempotent. Returns the stored rows for the given months.

    Early-arriving snapshots, loaded before the calendar had their month, do not count as closed.
    They are copied to `early_snapshots`, overwritten by any derived row for the same employee and
    month, and excluded from the result.
    """
    tables = init_target_tables(
        Warehouse(spark, folder), target, "dim_date", FACT_TABLE
    )
    added_months = tables.append(
        "dim_date", _build_missing_calendar_rows(tables.read("dim_date"), months)
    )
    wh = Warehouse(spark, folder, overlay=tables)
    tables.append(
        EARLY_SNAPSHOTS_TABLE, wh.snapshots_of(_collect_month_ids(added_months))
    )

    derived_snapshots = _build_snapshots(
        wh, _build_open_month_panel(wh, months), point_in_time
    )
    new_snapshots = derived_snapshots.join(
        _get_closed_snapshots(wh, tables, months), _SNAPSHOT_KEY, "anti"
    )
    keyed = with_month_partition(
        conform_to_schema(
            assign_surrogate_keys(
                new_snapshots, tables, FACT_TABLE, order=EMPLOYEE_MONTH_KEY
            ),
            FACT_TABLE,
        )
    )
    conflicting_parts = collect_partition_values(
        keyed.join(tables.read(EARLY_SNAPSHOTS_TABLE), _SNAPSHOT_KEY, "semi")
    )
    retained_rows = tables.read_parts(FACT_TABLE, conflicting_parts).join(
        keyed, _SNAPSHOT_KEY, "anti"
    )
    tables.replace_parts(
        FACT_TABLE,
        keyed.unionByName(retained_rows) if conflicting_parts else keyed,
        conflicting_parts,
    )
    tables.publish()

    closed_snapshots = _get_closed_snapshots(wh, tables, months)
    return cast_decimals_to_double(
        closed_snapshots.select(
            "employment_sk",
            *EMPLOYEE_MONTH_KEY,
            "monthly_salary",
            "hourly_rate",
            "overtime_hours",
            "pto_hours_used",
            "performance_rating",
            "engagement_score",
            "tenure_months",
            "attrition_flag",
            "regretted_attrition_flag",
        )
    )


def exit_records(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    months: Sequence[date] = OPEN_MONTHS,
) -> DataFrame:
    """Insert an exit interview record for each employee who left in the given months.

    The reason and comment come from the employee's latest interview in the HR feed. A voluntary
    exit by a high performer is marked as regretted and always eligible for rehire. Can run before
    or after the month close. Returns all derived records for the months, including on a rerun.
    """
    tables = init_target_tables(Warehouse(spark, folder), target, INTERVIEWS_TABLE)
    wh = Warehouse(spark, folder, overlay=tables)

    def read_derived_exits() -> DataFrame:
        derived_keys = (
            tables.read(DERIVED_EXITS_TABLE)
            if DERIVED_EXITS_TABLE in tables
            else wh.interviews.limit(0)
        )
        return wh.interviews.join(derived_keys, ["exit_id", *_EXIT_KEY], "semi")

    closed_snapshots = _get_closed_snapshots(wh, tables, months)
    candidate_exits = _build_exit_interviews(
        wh, months, closed_snapshots, recorded=read_derived_exits()
    )
    new_exits = candidate_exits.join(read_derived_exits(), _EXIT_KEY, "anti")
    added = tables.append(
        INTERVIEWS_TABLE,
        assign_surrogate_keys(new_exits, tables, INTERVIEWS_TABLE, order=_EXIT_KEY),
    )
    tables.append(DERIVED_EXITS_TABLE, added.select("exit_id", *_EXIT_KEY))
    tables.publish()
    return read_derived_exits().filter(_is_in_months(months, "exit_date"))


def _is_in_months(months: Sequence[date], column: str) -> Column:
    return F.array_contains(panel.month_starts_array(months), F.col(column))


def _collect_month_ids(calendar: DataFrame) -> list[int]:
    return [month.date_id for month in calendar.select("date_id").collect()]


def _get_closed_snapshots(
    wh: Warehouse, tables: TableSet, months: Sequence[date]
) -> DataFrame:
    """Return the months' stored snapshots joined to the calendar, excluding early-arriving ones."""
    snapshots = wh.snapshots_of(
        _collect_month_ids(wh.calendar.filter(_is_in_months(months, "full_date")))
    )
    if EARLY_SNAPSHOTS_TABLE in tables:
        join_keys = ["employment_sk", "snapshot_date_id"]
        snapshots = snapshots.join(
            tables.read(EARLY_SNAPSHOTS_TABLE), join_keys, "anti"
        )
    return star_join(wh, snapshots, "month")


def _build_missing_calendar_rows(
    calendar: DataFrame, months: Sequence[date]
) -> DataFrame:
    """Build the rows needed for the calendar to cover `months`. It can only be extended forward."""
    first_month, last_month = min(months), max(months)
    calendar_start = calendar.agg(F.min("full_date")).first()[0]
    if calendar_start is None:
        num_months = (
            12 * (last_month.year - first_month.year)
            + last_month.month
            - first_month.month
            + 1
        )
        return build_month_calendar(calendar.sparkSession, first_month, num_months)
    if first_month < calendar_start:
        raise ValueError(
            f"{first_month} lies before the calendar, which starts on {calendar_start}."
        )
    return build_calendar_extension(calendar, through=day(last_month))


def _build_open_month_panel(wh: Warehouse, months: Sequence[date]) -> DataFrame:
    """Build the employee-month panel for active employees with feed measures, truncated at exit."""
    spine = panel.build_employee_month_spine(
        panel.get_active_employees(wh), panel.month_starts_array(months)
    )
    measures = panel.latest_measures(wh.feed)
    with_measures = lookup_with_defaults(
        spine, measures, EMPLOYEE_MONTH_KEY, {"attrition_flag": False}
    )
    return panel.truncate_at_exit(with_measures)


def _build_snapshots(
    wh: Warehouse, employee_months: DataFrame, point_in_time: bool
) -> DataFrame:
    """Enrich an employee-month panel with all fact table columns except the surrogate key."""
    if point_in_time:
        with_pay = effective_period_join(
            employee_months, wh.compensation, ["compensation_id"], wh.span
        )
    else:
        with_pay = employee_months.join(
            panel.get_latest_pay(wh.compensation), "employee_id", "left"
        )
    scored_surveys = wh.surveys.dropna(subset="engagement_score")
    derived_columns = {
        **split_pay(F.col("pay_rate"), F.col("employment_type")),
        "engagement_score": F.coalesce("engagement_score", F.lit(NEUTRAL_ENGAGEMENT)),
        "pto_hours_available": F.lit(PTO_ALLOWANCE_HOURS),
        "is_active": F.lit(True),
        "regretted_attrition_flag": is_regretted_by_rating(),
    }
    return (
        asof_join(with_pay, scored_surveys, "survey_date", ["survey_id"])
        .join(dimension(wh, "month"), "snapshot_month")
        .withColumns(derived_columns)
        .select(*SCHEMAS[FACT_TABLE].names[1:], "snapshot_month")
    )


def _build_exit_interviews(
    wh: Warehouse,
    months: Sequence[date],
    closed_snapshots: DataFrame,
    recorded: DataFrame,
) -> DataFrame:
    """Build an interview record, without a surrogate key, for each exit in the given months.

    Includes exits that are not yet in the fact table. If an exit was `recorded` before its month
    was closed, the employee's later open months are excluded to avoid a second exit.
    """
    recorded_exits = recorded.select(
        F.col("employee_id").alias("leaver_id"), "exit_date"
    )
    open_snapshots = (
        _build_open_month_panel(wh, months)
        .join(closed_snapshots, EMPLOYEE_MONTH_KEY, "anti")
        .join(
            recorded_exits,
            F.expr("employee_id = leaver_id AND snapshot_month > exit_date"),
            "anti",
        )
    )
    columns = [*EMPLOYEE_MONTH_KEY, *panel.MEASURE_COLUMNS]
    snapshots = open_snapshots.select(columns).union(closed_snapshots.select(columns))

    interviews = latest(
        panel.filter_feed_by_kind(wh.feed, "interview"),
        ["employee_id"],
        panel.FEED_RECENCY_COLUMNS,
    )
    is_regretted = is_regretted_by_interview()
    return (
        filter_exits(snapshots)
        .join(interviews.drop(*panel.MEASURE_COLUMNS), "employee_id", "left")
        .select(
            "employee_id",
            F.col("snapshot_month").alias("exit_date"),
            "exit_reason_category",
            "exit_interview_text",
            F.when(is_regretted, "Y")
            .otherwise(F.col("would_rehire"))
            .alias("would_rehire"),
            is_regretted.alias("regretted_exit"),
        )
    )
