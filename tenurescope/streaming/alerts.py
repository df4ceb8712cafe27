"""Employee-level streaming jobs: engagement alerts, regretted exits and attrition risk scores."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenurescope.functions.cases import holds
from tenurescope.functions.exact import cast_decimals_to_double
from tenurescope.functions.risk import (
    STANDARD_RULES,
    probability_tier,
    is_regretted_by_interview,
)
from tenurescope.operators import profiles
from tenurescope.operators.merging import ChangeLog, filter_new_rows
from tenurescope.operators.panel import get_daily_engagement, filter_feed_by_kind
from tenurescope.operators.pruning import pruned_by_part
from tenurescope.operators.ranking import latest, top_per_group
from tenurescope.operators.star import star_join
from tenurescope.plans.modeling.scoring import score_profiles
from tenurescope.plans.modeling.training import load_saved_model
from tenurescope.settings import REPORT_DATE
from tenurescope.sources.scratch import materialize
from tenurescope.sources.table_set import (
    PARTITION_COLUMN,
    TableSet,
    collect_partition_values,
)
from tenurescope.sources.warehouse import Warehouse
from tenurescope.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_stream

EXIT_MESSAGES_TABLE = "exit_messages"
EXIT_PAIRS_TABLE = "exit_pairs"

# An exit notice matches an interview if they were received at most this many days apart.
PAIRING_WINDOW_DAYS = 30
# Survey state is hash-partitioned by employee, so that a small batch reads few partitions.
SURVEY_BUCKETS = 16


def _get_latest_two_surveys(surveys: DataFrame) -> DataFrame:
    newest_first = [F.desc("survey_date")]
    latest_df = top_per_group(
        get_daily_engagement(surveys), ["employee_id"], newest_first, 2, "age"
    )
    bucket_id = F.pmod(F.xxhash64("employee_id"), F.lit(SURVEY_BUCKETS))
    return latest_df.drop("age").withColumn(PARTITION_COLUMN, bucket_id.cast("string"))


_get_latest_snapshots = partial(
    latest, by=["employee_id"], recency=["snapshot_month", "employment_sk"]
)
_get_latest_revision = partial(latest, by=["employee_id"], recency=["revision"])

RECENT_SURVEYS = ChangeLog("recent_surveys", _get_latest_two_surveys)
ENGAGEMENT_ALERTS = ChangeLog("engagement_alerts", _get_latest_revision)
NEWEST_SCORES = ChangeLog("newest_scores", _get_latest_snapshots)


def stream_engagement_alerts(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    cadence: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain `engagement_alerts`: employees whose latest score dropped below the threshold.

    Only each employee's two latest surveys are kept as state. A newer or late-arriving survey can
    open, update or close an alert.
    """
    surveys = Warehouse(spark, folder).stream(
        "dim_engagement_survey", cadence.files_per_batch
    )
    scores = surveys.select(
        "employee_id", "survey_date", "survey_id", "engagement_score"
    )
    tables = run_stream("engagement_alerts", scores, _update_alerts, target, cadence)
    return cast_decimals_to_double(get_open_alerts(tables))


def get_open_alerts(tables: TableSet) -> DataFrame:
    """Return the open engagement alerts in a stream's target."""
    return ENGAGEMENT_ALERTS.read(tables).filter("is_open").drop("is_open", "revision")


def stream_exit_interview_match(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    cadence: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Match exit notices to their interviews in `exit_pairs`, regardless of arrival order.

    Each pair is appended once, by the batch that completes it, and flags whether a high performer
    left voluntarily.
    """
    feed = Warehouse(spark, folder).stream("hr_feed", cadence.files_per_batch)
    kind = F.col("kind")
    is_exit_message = (kind == "interview") | (
        (kind == "measures") & F.col("attrition_flag")
    )
    exits = feed.filter(is_exit_message & F.isnotnull("employee_id")).select(
        "feed_id",
        kind,
        "employee_id",
        "received_at",
        "performance_rating",
        "exit_reason_category",
    )
    return run_stream(
        "exit_interview_match", exits, _append_exit_pairs, target, cadence
    ).read(EXIT_PAIRS_TABLE)


def stream_risk_scoring(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    model_folder: str | None = None,
    report_date: date = REPORT_DATE,
    cadence: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain `newest_scores` by scoring each employee's latest snapshot with the saved model."""
    wh = Warehouse(spark, folder)
    model = load_saved_model(wh, model_folder, report_date)
    current_pay = materialize(profiles.get_current_pay(wh))

    def update_scores(batch: DataFrame, tables: TableSet) -> None:
        matched_df = star_join(
            wh, star_join(wh, batch, "month"), "department", "store", how="semi"
        )
        with_pay_df = profiles.join_snapshots_with_pay(
            wh, _get_latest_snapshots(matched_df), current_pay
        )
        scores = score_profiles(with_pay_df, model, report_date).select(
            "employee_id",
            "employment_sk",
            "snapshot_month",
            holds("attrition_flag").alias("has_left"),
            "attrition_probability",
            probability_tier(F.col("attrition_probability")).alias("probability_tier"),
        )
        NEWEST_SCORES.add(tables, scores)

    snapshots = wh.stream("fact_employment", cadence.files_per_batch)
    return NEWEST_SCORES.read(
        run_stream("risk_scoring", snapshots, update_scores, target, cadence)
    )


def _update_alerts(batch: DataFrame, tables: TableSet) -> None:
    """Recompute alerts for the batch's employees only, pruning reads of other employees' rows."""
    new_surveys = RECENT_SURVEYS.add(tables, batch)
    affected_partitions_df = tables.read_parts(
        RECENT_SURVEYS.name, collect_partition_values(new_surveys)
    )
    pruned_df = pruned_by_part(
        affected_partitions_df, new_surveys, "employee_id", PARTITION_COLUMN
    )
    threshold = STANDARD_RULES.engagement_below
    is_open = (F.col("engagement_score") < threshold) & (
        F.col("previous_score") >= threshold
    )
    alert_updates = (
        _get_latest_two_surveys(pruned_df.join(new_surveys, "employee_id", "semi"))
        .groupBy("employee_id")
        .agg(
            F.max("survey_date").alias("survey_date"),
            F.max_by("engagement_score", "survey_date").alias("engagement_score"),
            F.min("survey_date").alias("previous_date"),
            F.min_by("engagement_score", "survey_date").alias("previous_score"),
        )
        .withColumns({"is_open": is_open, "revision": F.lit(tables.version + 1)})
    )
    ENGAGEMENT_ALERTS.add(tables, alert_updates)


def _append_exit_pairs(batch: DataFrame, tables: TableSet) -> None:
    """Store the batch's new exit messages and append the pairs that they complete.

    Each partition spans one pairing window, so a match is in the same or an adjacent partition.
    """
    period = F.floor(F.unix_date(F.to_date("received_at")) / PAIRING_WINDOW_DAYS)
    incoming_df = materialize(
        batch.distinct().withColumn(PARTITION_COLUMN, period.cast("string"))
    )
    existing_df = incoming_df.limit(0)
    if EXIT_MESSAGES_TABLE in tables:
        candidate_partitions = {
            str(int(partition) + offset)
            for partition in collect_partition_values(incoming_df)
            for offset in (-1, 0, 1)
        }
        existing_df = tables.read_parts(EXIT_MESSAGES_TABLE, candidate_partitions)
        incoming_df = filter_new_rows(incoming_df, existing_df, ["feed_id"])
    new_df = tables.append(EXIT_MESSAGES_TABLE, incoming_df)
    tables.append(
        EXIT_PAIRS_TABLE,
        _join_notices_to_interviews(new_df, new_df.unionByName(existing_df)).union(
            _join_notices_to_interviews(existing_df, new_df)
        ),
    )


def _join_notices_to_interviews(
    notice_source_df: DataFrame, interview_source_df: DataFrame
) -> DataFrame:
    period = F.col(PARTITION_COLUMN).cast("long")
    notices = filter_feed_by_kind(notice_source_df, "measures").select(
        F.col("feed_id").alias("notice_feed_id"),
        F.col("received_at").alias("noticed_at"),
        F.explode(F.sequence(period - 1, period + 1)).alias("period"),
        "employee_id",
        "performance_rating",
    )
    interviews = filter_feed_by_kind(interview_source_df, "interview").drop(
        "performance_rating"
    )
    time_diff = F.abs(F.col("received_at") - F.col("noticed_at"))
    return (
        notices.join(interviews.withColumn("period", period), ["employee_id", "period"])
        .filter(time_diff <= F.make_dt_interval(F.lit(PAIRING_WINDOW_DAYS)))
        .select(
            "notice_feed_id",
            F.col("feed_id").alias("interview_feed_id"),
            "employee_id",
            "exit_reason_category",
            is_regretted_by_interview().alias("regretted_exit"),
        )
    )
