"""Profile the training extract and build the summary tables for exploratory charts."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenurescope.functions.exact import (
    safe_divide,
    to_hundredths,
    total,
    integer_divide,
)
from tenurescope.functions.tenure import CHART_BANDS, chart_band
from tenurescope.operators.metrics import OUTCOMES
from tenurescope.operators.ranking import with_row_number
from tenurescope.operators.star import labelled_rows
from tenurescope.plans.modeling.features import training_rows
from tenurescope.settings import REPORT_DATE
from tenurescope.sources.scratch import reliable_checkpoint
from tenurescope.sources.warehouse import Warehouse

CONTINUOUS_FEATURES = (
    "engagement_score",
    "overtime_hours",
    "pto_hours_used",
    "commute_distance_km",
    "pay_band_position",
)
PERCENTILES = (1, 25, 50, 75, 99)
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def dataset_profile(
    spark: SparkSession, folder: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return one row with the extract's row count, class balance and share of regretted exits."""
    return summarize_outcomes(training_rows(Warehouse(spark, folder), report_date))


def null_counts(
    spark: SparkSession, folder: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return the null count of each extract column that contains nulls."""
    return count_missing_values(training_rows(Warehouse(spark, folder), report_date))


def attrition_by_driver(
    spark: SparkSession, folder: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Compute the attrition rate by job level, department tier, region and tenure band in one scan.

    `chart_order` sorts tenure bands in band order and other values by descending rate.
    """
    driver_cols = ["job_level", "dept_tier", "region", "tenure_band"]
    rates = (
        training_rows(Warehouse(spark, folder), report_date)
        .withColumn("tenure_band", chart_band(F.col("tenure_months")))
        .groupBy(driver_cols)
        .agg(
            F.count("attrition_flag").alias("known"),
            F.count_if("attrition_flag").alias("left"),
        )
        .unpivot(["known", "left"], driver_cols, "driver", "driver_value")
        .dropna(subset="driver_value")
        .groupBy("driver", "driver_value")
        .agg(F.sum("known").alias("labelled_rows"), F.sum("left").alias("exits"))
        .withColumn("attrition_rate", safe_divide("exits", "labelled_rows"))
    )
    band_order = F.array_position(F.lit(list(CHART_BANDS)), F.col("driver_value"))
    sort_keys = [
        F.when(F.col("driver") == "tenure_band", band_order),
        F.desc_nulls_last("attrition_rate"),
        "driver_value",
    ]
    ranked = with_row_number(rates, ["driver"], sort_keys, "chart_order")
    return ranked.withColumn("chart_order", F.col("chart_order").cast("int"))


def outcome_histograms(
    spark: SparkSession, folder: str, bins: int = 20, report_date: date = REPORT_DATE
) -> DataFrame:
    """Compute engagement and overtime histograms for stayers and leavers, including empty bins.

    Each histogram spans its group's range, padded by 0.5 on each side if all values are equal.
    The last bin includes its upper edge. Values are binned as integer hundredths, so
    floating-point error cannot put a value on a bin edge into the wrong bin.
    """
    group_cols = ["measure_name", "outcome"]
    measure_cols = ["engagement_score", "overtime_hours"]
    value_counts = reliable_checkpoint(
        labelled_rows(training_rows(Warehouse(spark, folder), report_date))
        .withColumn("outcome", F.get(F.lit(list(OUTCOMES)), "label"))
        .unpivot("outcome", measure_cols, "measure_name", "value")
        .dropna(subset="value")
        .groupBy(*group_cols, "value")
        .count()
        .withColumn("value", to_hundredths(F.col("value")))
    )
    padding = F.when(F.min("value") == F.max("value"), 50).otherwise(0)
    ranges = value_counts.groupBy(group_cols).agg(
        (F.min("value") - padding).alias("low"),
        (F.max("value") + padding).alias("high"),
    )
    low = F.col("low")
    range_width = F.col("high") - F.col("low")
    bin_no = F.col("bin_no")
    assigned_bin = F.least(
        integer_divide((F.col("value") - low) * bins, range_width) + 1, F.lit(bins)
    )
    # Safe to broadcast: one range per measure and outcome, so at most four rows.
    binned = value_counts.join(F.broadcast(ranges), group_cols).withColumn(
        "bin_no", assigned_bin.cast("int")
    )
    all_bins = ranges.withColumn("bin_no", F.explode(F.sequence(F.lit(1), F.lit(bins))))
    return (
        binned.unionByName(all_bins, allowMissingColumns=True)
        .withColumn("bin_low", (low * bins + range_width * (bin_no - 1)) / (100 * bins))
        .withColumn("bin_high", (low * bins + range_width * bin_no) / (100 * bins))
        .groupBy(*group_cols, "bin_no", "bin_low", "bin_high")
        .agg(total("count").alias("row_count"))
    )


def approx_feature_quantiles(
    spark: SparkSession, folder: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Estimate five percentiles of each continuous feature, in one pass and in bounded memory."""
    probabilities = [percentile / 100 for percentile in PERCENTILES]
    summary_exprs = [
        F.struct(
            F.count(name).alias("value_count"),
            F.percentile_approx(
                F.col(name).cast("double"), probabilities, QUANTILE_ACCURACY
            ).alias("at"),
        ).alias(name)
        for name in CONTINUOUS_FEATURES
    ]
    return (
        training_rows(Warehouse(spark, folder), report_date)
        .agg(*summary_exprs)
        .unpivot([], list(CONTINUOUS_FEATURES), "feature_name", "summary")
        .select(
            "*", F.posexplode(F.lit(list(PERCENTILES))).alias("index", "percentile_no")
        )
        .withColumn("estimate", F.get("summary.at", "index"))
        .select("feature_name", "percentile_no", "summary.value_count", "estimate")
    )


def outcome_count_exprs() -> list[Column]:
    """Return aggregate expressions for outcome counts and rates. Each rate excludes null flags."""
    exit_count = F.count_if("attrition_flag")
    regretted_count = F.count_if("regretted_attrition_flag")
    return [
        F.count("*").alias("row_count"),
        F.count_if(~F.col("attrition_flag")).alias("stayed_rows"),
        exit_count.alias("exited_rows"),
        safe_divide(exit_count, F.count("attrition_flag")).alias("exit_rate"),
        regretted_count.alias("regretted_rows"),
        safe_divide(regretted_count, F.count("regretted_attrition_flag")).alias(
            "regretted_share"
        ),
    ]


def summarize_outcomes(df: DataFrame) -> DataFrame:
    """Aggregate snapshots into a single row using `outcome_count_exprs`."""
    return df.agg(*outcome_count_exprs())


def null_count_exprs(df: DataFrame) -> list[Column]:
    """Return a null-count aggregate expression for each column, aliased to the column name."""
    return [F.count_if(F.isnull(name)).alias(name) for name in df.columns]


def unpivot_null_counts(counts_df: DataFrame) -> DataFrame:
    """Unpivot the single-row result of `null_count_exprs` to one row per column that has nulls."""
    return counts_df.unpivot(
        [], counts_df.columns, "frame_column", "null_count"
    ).filter("null_count > 0")


def count_missing_values(df: DataFrame) -> DataFrame:
    """Count nulls per column in one scan, omitting columns without nulls."""
    return unpivot_null_counts(df.agg(*null_count_exprs(df)))
