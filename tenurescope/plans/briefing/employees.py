"""Manager-facing report cards and prompts, built from each employee's latest risk profile."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenurescope.functions import prompts
from tenurescope.functions.exact import cast_decimals_to_double
from tenurescope.operators.profiles import get_latest_snapshots_with_pay
from tenurescope.plans.modeling.scoring import score_profiles
from tenurescope.plans.modeling.training import load_saved_model
from tenurescope.settings import REPORT_DATE
from tenurescope.sources.warehouse import Warehouse


def report_cards(
    spark: SparkSession,
    folder: str,
    model_folder: str | None = None,
    report_date: date = REPORT_DATE,
) -> DataFrame:
    """Return each employee's risk card fields, including the risk tier, flags and model score."""
    band_position_text = F.coalesce(
        prompts.whole_percent(F.col("pay_band_position")), F.lit("N/A")
    )
    return cast_decimals_to_double(
        _score_all_employees(
            Warehouse(spark, folder), model_folder, report_date
        ).select(
            "employee_id",
            "full_name",
            "job_level",
            "department_name",
            "region",
            "risk_tier",
            "engagement_score",
            "tenure_months",
            band_position_text.alias("band_position_text"),
            prompts.raised_flag_labels().alias("flag_labels"),
            "attrition_probability",
            prompts.whole_percent(F.col("attrition_probability")).alias(
                "probability_text"
            ),
        )
    )


def employee_prompts(
    spark: SparkSession,
    folder: str,
    model_folder: str | None = None,
    report_date: date = REPORT_DATE,
) -> DataFrame:
    """Return three prompts per employee: explanation, retention plan and risk summary."""
    action = F.col("report_action")
    return (
        _score_all_employees(Warehouse(spark, folder), model_folder, report_date)
        .withColumn("report_action", F.explode(F.lit(list(prompts.EMPLOYEE_ACTIONS))))
        .withColumn("facts", prompts.employee_facts(action))
        .withColumn("prompt", prompts.employee_prompt(action, F.col("facts")))
        .select(
            "employee_id", "report_action", "facts", "attrition_probability", "prompt"
        )
    )


def _score_all_employees(
    wh: Warehouse, model_folder: str | None, report_date: date
) -> DataFrame:
    model = load_saved_model(wh, model_folder, report_date)
    return score_profiles(
        get_latest_snapshots_with_pay(wh, wh.fact), model, report_date
    )
