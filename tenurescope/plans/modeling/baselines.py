"""Rule-based baseline predictors that a trained model must outperform."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenurescope.functions import hazard
from tenurescope.functions.cases import indicator
from tenurescope.functions.exact import safe_divide, to_hundredths, total
from tenurescope.functions.risk import FLAG_LABELS
from tenurescope.operators.joins import lookup_join, lookup_with_defaults
from tenurescope.operators.metrics import classification_report, roc_auc
from tenurescope.operators.profiles import get_current_pay, risk_profiles
from tenurescope.operators.star import dimension, labelled_rows, star_join
from tenurescope.settings import REPORT_DATE
from tenurescope.sources.scratch import reliable_checkpoint
from tenurescope.sources.warehouse import Warehouse

# Default quality for a manager with no ratings, and the maximum of the rating scale.
UNRATED_MANAGER_QUALITY = 0.7
MAX_SURVEY_SCORE = 5


def hazard_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rule-based monthly exit probability for every snapshot of a known employee."""
    scored = compute_hazard_rows(Warehouse(spark, folder))
    return scored.select("employment_sk", "manager_quality", "log_odds", "hazard")


def rule_classification_report(
    spark: SparkSession, folder: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Evaluate the High rule tier as an exit classifier: counts, precision, recall and F1."""
    profiles = labelled_rows(risk_profiles(Warehouse(spark, folder), report_date))
    predictions = profiles.withColumn(
        "prediction", indicator(F.col("risk_tier") == "High")
    )
    return classification_report(predictions)


def risk_flag_lift(
    spark: SparkSession, folder: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Compare the exit rate with and without each risk flag to measure its predictive value.

    `lift` is `rate_with / rate_without`. A flag with a lift near 1 only adds noise to the rule tier.
    """
    flags = list(FLAG_LABELS)
    flag_value = F.col("raised")
    row_count = F.col("row_count")
    exits = F.col("exits")
    return (
        labelled_rows(risk_profiles(Warehouse(spark, folder), report_date))
        .groupBy(flags)
        .agg(F.count("*").alias("row_count"), F.sum("label").alias("exits"))
        .unpivot(["row_count", "exits"], flags, "flag_name", "raised")
        .groupBy("flag_name")
        .agg(
            F.sum(row_count * flag_value).alias("rows_flagged"),
            safe_divide(F.sum(exits * flag_value), F.sum(row_count * flag_value)).alias(
                "rate_with"
            ),
            safe_divide(
                F.sum(exits * (1 - flag_value)), F.sum(row_count * (1 - flag_value))
            ).alias("rate_without"),
        )
        .withColumn("lift", safe_divide("rate_with", "rate_without"))
    )


def rule_roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the ROC AUC of the rule-based hazard, overall and per department."""
    wh = Warehouse(spark, folder)
    labelled_df = star_join(
        wh, labelled_rows(compute_hazard_rows(wh)), "department", how="left"
    )
    scopes = F.create_map(
        F.lit("overall"), F.lit(None), F.lit("department"), "department_name"
    )
    group_keys = ["scope_name", "department_name"]
    scoped = labelled_df.select(
        "hazard", "label", F.explode(scopes).alias(*group_keys)
    ).filter((F.col("scope_name") == "overall") | F.isnotnull("department_name"))
    # An unlabelled row does not affect the AUC, but ensures an overall row for an empty warehouse.
    placeholder = spark.range(1).select(F.lit("overall").alias("scope_name"))
    return roc_auc(
        scoped.unionByName(placeholder, allowMissingColumns=True), "hazard", group_keys
    )


def hazard_refit(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each hazard weight with the odds ratio fitted on the observed exits.

    Nine binary conditions and a label give at most 1,024 distinct rows. The logistic regression is
    fitted on those, weighted by their counts, which is exact and scans the fact table only once.
    """
    terms = list(hazard.TERM_WEIGHTS)
    labelled_df = labelled_rows(compute_hazard_rows(Warehouse(spark, folder)))
    pattern_counts = reliable_checkpoint(labelled_df.groupBy(*terms, "label").count())
    rule_weights = {"intercept": hazard.BASE_LOG_ODDS, **hazard.TERM_WEIGHTS}
    fitted_weights = (
        {} if pattern_counts.isEmpty() else _fit_logistic_weights(pattern_counts, terms)
    )
    term_structs = [
        F.struct(
            F.lit(term).alias("term"),
            F.lit(float(weight)).alias("rule_weight"),
            total(F.when(F.col(term), F.col("count"))).alias("rows_flagged"),
            F.exp(F.lit(fitted_weights.get(term))).alias("odds_ratio"),
        )
        for term, weight in rule_weights.items()
    ]
    summary = pattern_counts.withColumn("intercept", F.lit(True)).agg(
        F.array(*term_structs).alias("lines")
    )
    return summary.select(F.inline("lines"))


def compute_hazard_rows(wh: Warehouse) -> DataFrame:
    """Return snapshots with the nine hazard conditions, `log_odds` and `hazard` added."""
    employees = dimension(wh, "employee").join(
        get_current_pay(wh), "employee_id", "left"
    )
    defaults = {"manager_quality": UNRATED_MANAGER_QUALITY}
    snapshots = lookup_with_defaults(
        wh.fact, manager_quality(wh), "manager_id", defaults
    )
    return (
        lookup_join(snapshots, employees, "employee_id")
        .withColumns(hazard.hazard_conditions())
        .withColumn("log_odds", hazard.log_odds())
        .withColumn("hazard", hazard.hazard(F.col("log_odds")))
    )


def manager_quality(wh: Warehouse) -> DataFrame:
    """Return each manager's mean relationship score from current reports, scaled to a maximum of 1.

    Uses a single division of two integers, so floating-point error cannot move a mean off a threshold.
    """
    score_column = "manager_relationship_score"
    quality = safe_divide(
        to_hundredths(F.sum(score_column)),
        F.count(score_column) * MAX_SURVEY_SCORE * 100,
    )
    employee_surveys = wh.surveys.join(wh.employees, "employee_id")
    return employee_surveys.groupBy("manager_id").agg(quality.alias("manager_quality"))


def _fit_logistic_weights(
    pattern_counts: DataFrame, terms: list[str]
) -> dict[str, float]:
    assembled = VectorAssembler(inputCols=terms, outputCol="features").transform(
        pattern_counts
    )
    regression = LogisticRegression(
        weightCol="count", family="binomial", tol=1e-10, maxIter=500
    )
    model = regression.fit(assembled)
    return {
        "intercept": model.intercept,
        **dict(zip(terms, model.coefficients.toArray().tolist())),
    }
