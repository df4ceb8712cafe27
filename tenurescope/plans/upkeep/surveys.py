"""Match engagement surveys to the survey schedule and to snapshots."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenurescope.functions.exact import cast_decimals_to_double, integer_divide
from tenurescope.functions.months import day
from tenurescope.operators.periods import asof_join
from tenurescope.operators.star import star_join
from tenurescope.settings import REPORT_DATE
from tenurescope.sources.warehouse import Warehouse

# Default engagement score for employees who have not answered a survey yet.
NEUTRAL_ENGAGEMENT = Decimal("3.5")


def survey_schedule(
    spark: SparkSession,
    folder: str,
    report_date: date = REPORT_DATE,
    wave_days: int = 90,
) -> DataFrame:
    """List the survey waves due for each employee and count the responses to each wave.

    A wave is due every `wave_days` days after hire. Each response is assigned to the latest wave
    due on or before the response date.
    """
    wh = Warehouse(spark, folder)
    hires = wh.employees.select("employee_id", "hire_date")
    waves_due = integer_divide(
        F.datediff(day(report_date), "hire_date") - 1, wave_days
    ).cast("int")
    schedule = hires.filter(waves_due > 0).withColumn(
        "wave", F.explode(F.sequence(F.lit(0), waves_due - 1))
    )
    wave = (
        integer_divide(F.datediff("survey_date", "hire_date"), wave_days).cast("int")
        - 1
    )
    responses = (
        wh.surveys.groupBy("employee_id", "survey_date")
        .count()
        .join(hires, "employee_id")
        .groupBy("employee_id", wave.alias("wave"))
        .agg(
            F.sum("count").alias("responses"),
            F.min("survey_date").alias("first_response_date"),
        )
    )
    return schedule.join(responses, ["employee_id", "wave"], "left").select(
        "employee_id",
        "wave",
        F.date_add("hire_date", (F.col("wave") + 1) * wave_days).alias("due_date"),
        F.coalesce("responses", F.lit(0)).alias("responses"),
        "first_response_date",
    )


def survey_asof(spark: SparkSession, folder: str) -> DataFrame:
    """Join each snapshot to the latest survey as of the snapshot date.

    `engagement_gap` reconciles the fact table with the surveys: it is the stored score minus the
    survey score, which defaults to `NEUTRAL_ENGAGEMENT`.
    """
    wh = Warehouse(spark, folder)
    surveys = wh.surveys.withColumnRenamed("engagement_score", "surveyed_score")
    matched = asof_join(
        star_join(wh, wh.fact, "month"), surveys, "survey_date", ["survey_id"]
    )
    expected_score = F.coalesce("surveyed_score", F.lit(NEUTRAL_ENGAGEMENT))
    return cast_decimals_to_double(
        matched.select(
            "employment_sk",
            "survey_id",
            F.datediff("snapshot_month", "survey_date").alias("survey_age_days"),
            "manager_relationship_score",
            "workload_score",
            "career_growth_score",
            (F.col("engagement_score") - expected_score).alias("engagement_gap"),
        )
    )
