"""Monitor feature drift against the training baseline."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenurescope.functions.exact import integer_divide
from tenurescope.functions.months import day
from tenurescope.operators import profiles
from tenurescope.operators.joins import lookup_join
from tenurescope.operators.quantiles import with_cumulative_counts
from tenurescope.operators.star import labelled_rows, star_join
from tenurescope.plans.modeling.features import (
    CATEGORICAL_COLUMNS,
    FEATURE_COLUMNS,
    NUMERIC_DEFAULTS,
    PreprocessingState,
)
from tenurescope.settings import REPORT_DATE
from tenurescope.sources.scratch import materialize
from tenurescope.sources.warehouse import Warehouse

BASELINE_END = date(2025, 1, 1)
# Conventional population stability index (PSI) threshold for a major shift.
DRIFT_THRESHOLD = 0.25
# Lower bound on bin proportions, which keeps the logarithm finite for empty bins.
MIN_BIN_PROPORTION = 0.0001

_FEATURE_MONTH_KEY = ["feature_name", "snapshot_month"]


def feature_drift_monitor(
    spark: SparkSession,
    folder: str,
    baseline_end: date = BASELINE_END,
    report_date: date = REPORT_DATE,
) -> DataFrame:
    """Compute each feature's monthly drift against the baseline period before `baseline_end`.

    `stability_index` is the PSI, binned by category code or by baseline decile. `has_drifted` is
    true above 0.25, which indicates that the model needs retraining. The input is the rows of
    `feature_matrix` with a known month. The result is empty if there are no baseline rows.
    """
    value_counts = materialize(
        _count_feature_values(Warehouse(spark, folder), report_date)
    )
    is_baseline = F.col("snapshot_month") < day(baseline_end)
    value = F.col("value")
    with_boundaries = value_counts.join(
        materialize(_compute_decile_boundaries(value_counts.filter(is_baseline))),
        "feature_name",
        "left",
    )
    decile_bin = F.array_size(F.filter("cuts", lambda boundary: boundary < value))
    grouped_by_bin = with_boundaries.groupBy(
        *_FEATURE_MONTH_KEY, F.coalesce(decile_bin, value).alias("bin")
    )
    bin_counts = materialize(grouped_by_bin.agg(F.sum("count").alias("count")))

    def sum_counts(df: DataFrame, group_cols: list[str], output_col: str) -> DataFrame:
        return df.groupBy(group_cols).agg(F.sum("count").alias(output_col))

    baseline_counts = sum_counts(
        bin_counts.filter(is_baseline), ["feature_name", "bin"], "baseline_count"
    )
    totals = sum_counts(bin_counts, _FEATURE_MONTH_KEY, "month_rows").join(
        sum_counts(bin_counts.filter(is_baseline), ["feature_name"], "baseline_rows"),
        "feature_name",
    )
    expected_counts = lookup_join(
        baseline_counts, totals.select(_FEATURE_MONTH_KEY), "feature_name"
    )
    p = F.greatest(F.col("count") / F.col("month_rows"), F.lit(MIN_BIN_PROPORTION))
    q = F.greatest(
        F.col("baseline_count") / F.col("baseline_rows"), F.lit(MIN_BIN_PROPORTION)
    )
    return (
        lookup_join(
            bin_counts.join(expected_counts, [*_FEATURE_MONTH_KEY, "bin"], "full"),
            totals,
            _FEATURE_MONTH_KEY,
        )
        .groupBy(*_FEATURE_MONTH_KEY, "month_rows")
        .agg(F.sum((p - q) * F.log(p / q)).alias("stability_index"))
        .withColumn("has_drifted", F.col("stability_index") > DRIFT_THRESHOLD)
    )


def _count_feature_values(wh: Warehouse, report_date: date) -> DataFrame:
    """Count rows by feature, month and preprocessed `value`."""
    snapshots_with_pay = profiles.join_snapshots_with_pay(
        wh, wh.fact, profiles.filter_current_pay_rows(wh)
    )
    required_cols = [
        *NUMERIC_DEFAULTS,
        *CATEGORICAL_COLUMNS,
        "attrition_flag",
        "snapshot_date_id",
    ]
    extract = materialize(
        profiles.with_pay_features(snapshots_with_pay, report_date).select(
            required_cols
        )
    )
    feature_exprs = [
        F.col("prepared")[name].cast("double").alias(name) for name in FEATURE_COLUMNS
    ]
    return (
        PreprocessingState.fit(extract)
        .apply(star_join(wh, labelled_rows(extract), "month"))
        .select("snapshot_month", *feature_exprs)
        .unpivot("snapshot_month", list(FEATURE_COLUMNS), "feature_name", "value")
        .groupBy(*_FEATURE_MONTH_KEY, "value")
        .count()
    )


def _compute_decile_boundaries(value_counts: DataFrame) -> DataFrame:
    """Return the decile boundaries of each numeric feature as the array column `cuts`."""
    numeric_counts = value_counts.filter(F.col("feature_name").isin(*NUMERIC_DEFAULTS))
    totals = numeric_counts.groupBy("feature_name", "value").agg(
        F.sum("count").alias("count")
    )
    decile_before, decile_after = (
        F.least(
            integer_divide(10 * cumulative_count, F.col("through_overall")), F.lit(9)
        )
        for cumulative_count in (F.col("through") - F.col("count"), F.col("through"))
    )
    boundaries = with_cumulative_counts(totals, ["feature_name"], "value").filter(
        decile_after > decile_before
    )
    return boundaries.groupBy("feature_name").agg(F.collect_list("value").alias("cuts"))
