"""The training extract and the feature preprocessing shared by training and scoring."""

from dataclasses import dataclass
from datetime import date
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenurescope.functions.exact import cast_decimals_to_double
from tenurescope.operators import profiles
from tenurescope.operators.quantiles import exact_quantiles
from tenurescope.operators.ranking import with_row_number
from tenurescope.operators.star import labelled_rows, star_join
from tenurescope.session import run_concurrently
from tenurescope.settings import REPORT_DATE
from tenurescope.sources.scratch import materialize
from tenurescope.sources.table_set import TableSet
from tenurescope.sources.warehouse import Warehouse

# Source tables, composite row key and output columns of the training extract.
EXTRACT_TABLES = (
    "fact_employment",
    "dim_employee",
    "dim_department",
    "dim_store",
    "dim_compensation",
)
ROW_KEY = ("employment_sk", "compensation_id")
EXTRACT_COLUMNS = (
    *ROW_KEY,
    "employee_id",
    "tenure_months",
    "performance_rating",
    "engagement_score",
    "overtime_hours",
    "pto_hours_used",
    "attrition_flag",
    "regretted_attrition_flag",
    "job_level",
    "employment_type",
    "commute_distance_km",
    "department_name",
    "dept_tier",
    "region",
    "store_format",
    "pay_band_position",
    "months_since_last_raise",
)

# Numeric features in model order, mapped to the defaults used to impute nulls.
NUMERIC_DEFAULTS = {
    "tenure_months": 0.0,
    "performance_rating": 3.0,
    "engagement_score": 3.5,
    "overtime_hours": 0.0,
    "pto_hours_used": 0.0,
    "commute_distance_km": 5.0,
    "pay_band_position": 0.5,
    "months_since_last_raise": 0.0,
}
CATEGORICAL_COLUMNS = (
    "job_level",
    "employment_type",
    "dept_tier",
    "region",
    "store_format",
)
FEATURE_COLUMNS = (
    *NUMERIC_DEFAULTS,
    *(f"{name}_encoded" for name in CATEGORICAL_COLUMNS),
)

NULL_CATEGORY = "None"
UNSEEN_CODE = -1
OVERTIME_CAP_QUANTILE = 0.99

# Wide enough for the worst case: the maximum annual pay a snapshot can hold, in a one-cent band.
_BAND_POSITION_STORAGE_TYPE = "decimal(18,3)"


@dataclass(frozen=True)
class PreprocessingState:
    """Preprocessing parameters fitted on the training data, used to turn any row into features.

    Category cardinality is unbounded, so the codes stay in a DataFrame and are applied by join.
    """

    codes: DataFrame
    overtime_cap: float | None
    median_band_position: float | None

    @classmethod
    def fit(cls, df: DataFrame) -> Self:
        """Fit the category codes, overtime cap and median band position, using exact quantiles."""
        tasks = [lambda: _build_category_codes(df), lambda: _compute_cap_and_median(df)]
        codes, (cap, median) = run_concurrently(df.sparkSession, tasks)
        return cls(codes, cap, median)

    def apply(self, df: DataFrame) -> DataFrame:
        """Add `prepared`, a struct of the features in model order.

        Features are never null: null values and missing columns are imputed with defaults.
        """
        missing_cols = [
            name
            for name in (*NUMERIC_DEFAULTS, *CATEGORICAL_COLUMNS)
            if name not in df.columns
        ]
        encoded_df = df.withColumns(dict.fromkeys(missing_cols, F.lit(None)))
        for name in CATEGORICAL_COLUMNS:
            code_lookup = self.codes.filter(F.col("category") == name).select(
                F.col("value").alias(f"{name}_seen"),
                F.col("code").alias(f"{name}_encoded"),
            )
            encoded_df = encoded_df.join(
                code_lookup, _fill_null_category(name) == F.col(f"{name}_seen"), "left"
            )

        numeric_exprs = {name: F.col(name).cast("double") for name in NUMERIC_DEFAULTS}
        overtime = numeric_exprs["overtime_hours"]
        cap = F.lit(self.overtime_cap)
        numeric_exprs["overtime_hours"] = F.when(overtime > cap, cap).otherwise(
            overtime
        )
        median = F.lit(self.median_band_position)
        numeric_exprs["pay_band_position"] = F.coalesce(
            numeric_exprs["pay_band_position"], median
        )
        feature_exprs = [
            F.coalesce(
                numeric_exprs.get(name, name),
                F.lit(NUMERIC_DEFAULTS.get(name, UNSEEN_CODE)),
            )
            for name in FEATURE_COLUMNS
        ]
        feature_struct = F.struct(
            [expr.alias(name) for expr, name in zip(feature_exprs, FEATURE_COLUMNS)]
        )
        return encoded_df.select(*df.columns, feature_struct.alias("prepared"))

    def save(self, tables: TableSet) -> None:
        """Stage the preprocessing state and feature order in the table set's next version."""
        tables.replace("category_codes", self.codes)
        tables.notes["preparation"] = {
            "features": list(FEATURE_COLUMNS),
            "overtime_cap": self.overtime_cap,
            "median_band_position": self.median_band_position,
        }

    @classmethod
    def load(cls, tables: TableSet) -> Self:
        """Load the saved state, raising `ValueError` if its features differ from `FEATURE_COLUMNS`."""
        codes = tables.read("category_codes")
        saved = tables.notes["preparation"]
        if tuple(saved["features"]) != FEATURE_COLUMNS:
            raise ValueError(
                f"{tables.folder} was fitted on other features: {saved['features']}."
            )
        return cls(codes, saved["overtime_cap"], saved["median_band_position"])


def training_rows(wh: Warehouse, report_date: date) -> DataFrame:
    """Build the training extract, preserving its decimal types."""
    snapshots_with_pay = profiles.join_snapshots_with_pay(
        wh, wh.fact, profiles.filter_current_pay_rows(wh)
    )
    return profiles.with_pay_features(snapshots_with_pay, report_date).select(
        *EXTRACT_COLUMNS
    )


def select_model_inputs(extract: DataFrame) -> DataFrame:
    """Select the columns needed for training and prediction, ready for materialization.

    Spark and Parquet store decimals with precision up to 18 as integers. The band position is cast
    down because its higher precision would require a byte array, decoded per row on every scan.
    """
    required_cols = [
        *ROW_KEY,
        "employee_id",
        *NUMERIC_DEFAULTS,
        *CATEGORICAL_COLUMNS,
        "attrition_flag",
    ]
    band_position = F.col("pay_band_position").cast(_BAND_POSITION_STORAGE_TYPE)
    return extract.select(required_cols).withColumn("pay_band_position", band_position)


def build_point_in_time_extract(wh: Warehouse) -> DataFrame:
    """Build an extract with one row per snapshot with a known month, using pay as of that date."""
    snapshots = star_join(wh, wh.fact, "month", "department", "store", "employee")
    snapshots_with_pay = profiles.with_point_in_time_pay_features(wh, snapshots)
    return snapshots_with_pay.select(*EXTRACT_COLUMNS, "snapshot_month")


def training_frame(
    spark: SparkSession,
    folder: str,
    report_date: date = REPORT_DATE,
    point_in_time: bool = False,
) -> DataFrame:
    """Return the training extract: one row per snapshot and current pay row, with dimensions.

    Every month is joined to current pay, so later raises leak into older snapshots.
    With `point_in_time`, each snapshot is joined to the pay effective on its date instead.
    """
    wh = Warehouse(spark, folder)
    extract = (
        build_point_in_time_extract(wh)
        if point_in_time
        else training_rows(wh, report_date)
    )
    return cast_decimals_to_double(extract.select(*EXTRACT_COLUMNS))


def feature_matrix(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    report_date: date = REPORT_DATE,
) -> DataFrame:
    """Return the 13 features and the label for every labelled row of the extract.

    Categories are ordinal-encoded in code point order, overtime is capped at its 99th percentile,
    and nulls are imputed. The fitted preprocessing state is saved to `target`.
    """
    required_cols = [
        *ROW_KEY,
        *NUMERIC_DEFAULTS,
        *CATEGORICAL_COLUMNS,
        "attrition_flag",
    ]
    extract = materialize(
        training_rows(Warehouse(spark, folder), report_date).select(required_cols)
    )
    preprocessing = PreprocessingState.fit(extract)
    tables = TableSet(spark, target)
    if "forest" in tables:
        raise ValueError(
            f"{tables.folder} holds a model, which needs its own preparation."
        )
    preprocessing.save(tables)
    tables.publish()
    return preprocessing.apply(labelled_rows(extract)).select(
        *ROW_KEY, "prepared.*", "label"
    )


def serving_features(
    spark: SparkSession,
    folder: str,
    model_folder: str | None = None,
    report_date: date = REPORT_DATE,
) -> DataFrame:
    """Return features for each employee's latest profile, preprocessed exactly as in training.

    The preprocessing state is loaded from `model_folder` if given, or fitted on the full extract.
    """
    wh = Warehouse(spark, folder)
    if model_folder:
        preprocessing = PreprocessingState.load(TableSet(spark, model_folder))
    else:
        fit_cols = [*CATEGORICAL_COLUMNS, "overtime_hours", "pay_band_position"]
        preprocessing = PreprocessingState.fit(
            materialize(training_rows(wh, report_date).select(fit_cols))
        )
    latest_profiles = profiles.with_pay_features(
        profiles.get_latest_snapshots_with_pay(wh, wh.fact), report_date
    )
    return preprocessing.apply(latest_profiles).select(
        "employee_id", "employment_sk", "prepared.*"
    )


def _fill_null_category(col_name: str) -> Column:
    return F.coalesce(col_name, F.lit(NULL_CATEGORY))


def _build_category_codes(df: DataFrame) -> DataFrame:
    combinations = df.select(
        [_fill_null_category(name).alias(name) for name in CATEGORICAL_COLUMNS]
    ).distinct()
    distinct_values = combinations.unpivot(
        [], list(CATEGORICAL_COLUMNS), "category", "value"
    ).distinct()
    ranked = with_row_number(distinct_values, ["category"], ["value"], "code")
    return materialize(ranked.withColumn("code", (F.col("code") - 1).cast("int")))


def _compute_cap_and_median(df: DataFrame) -> tuple[float | None, float | None]:
    unpivoted_df = df.unpivot(
        [], ["overtime_hours", "pay_band_position"], "feature", "value"
    )
    probabilities = {"overtime_hours": OVERTIME_CAP_QUANTILE, "pay_band_position": 0.5}
    quantiles = exact_quantiles(
        unpivoted_df, ["feature"], "value", probabilities
    ).collect()
    quantile_by_feature = {row.feature: float(row[row.feature]) for row in quantiles}
    return quantile_by_feature.get("overtime_hours"), quantile_by_feature.get(
        "pay_band_position"
    )
