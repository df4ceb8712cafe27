"""Restartable month-end pipeline, from applying the HR feed to scoring employees."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenurescope.functions.cases import first_match
from tenurescope.functions.exact import cast_decimals_to_double
from tenurescope.operators.merging import init_target_tables
from tenurescope.operators.profiles import current_staff
from tenurescope.plans.modeling.scoring import score_current_employees
from tenurescope.plans.modeling.training import load_saved_model
from tenurescope.plans.reporting.lasting_views import publish_with_views
from tenurescope.plans.reporting.teams import TEAM_TOTALS, refresh_team_summaries
from tenurescope.plans.reporting.views import register_views
from tenurescope.plans.upkeep.month_close import exit_records, snapshot_month_close
from tenurescope.plans.upkeep.pay import pay_history_merge
from tenurescope.plans.upkeep.snapshots import fact_correction_merge
from tenurescope.settings import OPEN_MONTHS, REPORT_DATE
from tenurescope.sources.csv_files import write_csv
from tenurescope.sources.schema import WAREHOUSE_TABLES
from tenurescope.sources.table_set import TableSet
from tenurescope.sources.warehouse import Warehouse

PREVIOUS_TIERS_TABLE = "tiers_before_month_end"
RISK_MOVEMENTS_TABLE = "risk_movements"
SCORE_EXPORT_NAME = "current_scores_csv"
# Key in `TableSet.notes` that tracks the current run and its number of completed update steps.
PROGRESS_TABLE = "month_end_progress"

_TIERS_ASCENDING = ["Low", "Medium", "High"]


def month_end_run(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    model_folder: str | None = None,
    months: Sequence[date] = OPEN_MONTHS,
    report_date: date = REPORT_DATE,
) -> DataFrame:
    """Run the month-end pipeline on a stored warehouse and return risk tier movements.

    Applies the feed's corrections and raises, closes `months` and records their exits, with each
    step reading the previous step's output. It then registers the tables and the six views in the
    catalog for all sessions, scores current staff with the saved model, and exports the scores as
    `current_scores_csv`. Any team summaries in the target are refreshed.

    Returns every employee who was current before or after the run, with their rule-based
    `previous_tier` and `risk_tier`, and a `movement`: added, removed, up, down or same. A run is
    identified by its months and report date, and its previous tiers are captured only once. A
    rerun resumes after the last completed step, and repeats the updates only if the feed's content
    has changed.
    """
    source_wh = Warehouse(spark, folder)
    tables = init_target_tables(
        source_wh, target, *filter(source_wh.has, WAREHOUSE_TABLES)
    )
    month_labels = sorted({f"{month:%Y-%m}" for month in months})
    current_run = {
        "name": f"{' '.join(month_labels)} on {report_date}",
        "feed": _compute_feed_digest(source_wh.feed),
    }
    last_run = tables.notes.get(PROGRESS_TABLE, {})
    is_rerun = last_run.get("name") == current_run["name"]
    if is_rerun and not model_folder and "forest" in tables:
        model_folder = tables.folder
    model = load_saved_model(source_wh, model_folder, report_date)
    updates_done = (
        last_run["updates_done"]
        if is_rerun and last_run["feed"] == current_run["feed"]
        else 0
    )
    if not is_rerun:
        previous_staff = current_staff(Warehouse(spark, tables.folder), report_date)
        tables.replace(
            PREVIOUS_TIERS_TABLE, previous_staff.select("employee_id", "risk_tier")
        )
        if target and not model_folder:
            # A restart must score with this model, not with one fitted on the updated tables.
            model.save(tables)
        _save_progress(tables, current_run, updates_done)

    updates = [
        fact_correction_merge,
        partial(pay_history_merge, report_date=report_date),
        partial(snapshot_month_close, months=months),
        partial(exit_records, months=months),
    ]
    for step_number, update in enumerate(updates[updates_done:], updates_done + 1):
        update(spark, folder, tables.folder)
        tables = TableSet(spark, tables.folder)
        _save_progress(tables, current_run, step_number)

    register_views(spark, tables.folder, report_date)
    scores = score_current_employees(
        Warehouse(spark, tables.folder), model, report_date
    )
    movements = tables.replace(
        RISK_MOVEMENTS_TABLE,
        _compute_tier_movements(tables.read(PREVIOUS_TIERS_TABLE), scores),
    )
    current_employees = movements.filter(F.col("movement") != "removed")
    score_export = current_employees.select(
        "employee_id", "attrition_probability", "probability_tier"
    )
    write_csv(score_export, tables.new_artifact(SCORE_EXPORT_NAME))
    if TEAM_TOTALS in tables:
        refresh_team_summaries(tables)
    publish_with_views(tables, report_date)
    return cast_decimals_to_double(movements.drop("probability_tier"))


def _compute_feed_digest(feed: DataFrame) -> str:
    """Compute a digest of the feed's messages, ignoring file layout, order and duplicates."""
    hashes = feed.select(F.xxhash64(F.to_json(F.struct("*"))).alias("hash")).distinct()
    return "{}:{}".format(*hashes.agg(F.count("*"), F.bit_xor("hash")).first())


def _save_progress(tables: TableSet, run_info: dict, updates_done: int) -> None:
    tables.notes[PROGRESS_TABLE] = {**run_info, "updates_done": updates_done}
    tables.publish()


def _compute_tier_movements(previous_tiers: DataFrame, scores: DataFrame) -> DataFrame:
    tiers = F.lit(_TIERS_ASCENDING)
    previous_rank, current_rank = (
        F.array_position(tiers, F.col(name)) for name in ("previous_tier", "risk_tier")
    )
    cases = [
        (previous_rank.isNull(), "added"),
        (current_rank.isNull(), "removed"),
        (current_rank > previous_rank, "up"),
        (current_rank < previous_rank, "down"),
    ]
    joined = previous_tiers.toDF("employee_id", "previous_tier").join(
        scores, "employee_id", "full"
    )
    return joined.select(
        *[
            "employee_id",
            "previous_tier",
            "employment_sk",
            "pay_band_position",
            "risk_tier",
        ],
        first_match(cases, "same").alias("movement"),
        "attrition_probability",
        "probability_tier",
    )
