"""Batch scoring of employees with the saved model."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenurescope.functions.months import day
from tenurescope.functions.risk import probability_tier
from tenurescope.operators.profiles import (
    get_current_snapshots,
    with_pay_features,
    with_risk_profile,
)
from tenurescope.plans.modeling.forest import ExitModel
from tenurescope.plans.modeling.training import load_saved_model
from tenurescope.settings import REPORT_DATE
from tenurescope.sources.scratch import materialize, ensure_parallelism
from tenurescope.sources.table_set import PARTITION_COLUMN, TableSet
from tenurescope.sources.warehouse import Warehouse

MONTHLY_SCORES_TABLE = "monthly_risk_scores"


def score_profiles(
    snapshots_with_pay: DataFrame, model: ExitModel, report_date: date
) -> DataFrame:
    """Return risk profiles with the model's `attrition_probability` and rule-based `risk_tier`."""
    return score_stored_snapshots(materialize(snapshots_with_pay), model, report_date)


def score_stored_snapshots(
    snapshots_with_pay: DataFrame, model: ExitModel, report_date: date
) -> DataFrame:
    """Like `score_profiles`, but for snapshots that are already materialized to files."""
    scored_df = model.score(
        with_pay_features(ensure_parallelism(snapshots_with_pay), report_date)
    )
    return with_risk_profile(scored_df, report_date)


def score_current_employees(
    wh: Warehouse, model: ExitModel, report_date: date
) -> DataFrame:
    """Score each current employee's profile and add its `probability_tier`."""
    scored_df = score_profiles(get_current_snapshots(wh), model, report_date)
    return scored_df.withColumn(
        "probability_tier", probability_tier(F.col("attrition_probability"))
    )


def monthly_risk_scoring(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    model_folder: str | None = None,
    report_date: date = REPORT_DATE,
) -> DataFrame:
    """Score all current employees with the saved model and include their rule-based risk tier.

    Scores are written to `monthly_risk_scores`, partitioned by month. Only the partition for the
    calendar's last month is overwritten.
    """
    wh = Warehouse(spark, folder)
    tables = TableSet(spark, target)
    model = load_saved_model(wh, model_folder, report_date)
    month = wh.span.last_month
    scores = score_current_employees(wh, model, report_date).select(
        "employee_id",
        "employment_sk",
        "risk_tier",
        "attrition_probability",
        "probability_tier",
    )
    monthly_scores = scores.withColumns(
        {"snapshot_month": day(month), PARTITION_COLUMN: F.lit(str(month))}
    )
    saved_df = tables.replace_parts(MONTHLY_SCORES_TABLE, monthly_scores, [str(month)])
    tables.publish()
    return saved_df.select(scores.columns)
