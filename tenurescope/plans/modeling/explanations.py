"""Explain each employee's score with per-feature contributions."""

from collections.abc import Iterator
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenurescope.operators.profiles import get_current_snapshots, with_pay_features
from tenurescope.plans.modeling.features import FEATURE_COLUMNS
from tenurescope.plans.modeling.training import load_saved_model
from tenurescope.settings import REPORT_DATE
from tenurescope.sources.scratch import materialize, ensure_parallelism
from tenurescope.sources.warehouse import Warehouse


def employee_risk_drivers(
    spark: SparkSession,
    folder: str,
    model_folder: str | None = None,
    report_date: date = REPORT_DATE,
) -> DataFrame:
    """Compute each feature's contribution to each current employee's exit probability.

    Along a decision path, the change in exit probability at each split is attributed to the split
    feature, then averaged over the saved forest's trees. `base_probability` (the mean at the root
    nodes) plus the 13 `contribution` values equals `attrition_probability`. `driver_rank` 1 is the
    feature that raises it most. Contributions explain the model's prediction and are not causal.
    """
    wh = Warehouse(spark, folder)
    model = load_saved_model(wh, model_folder, report_date)
    current_employees = with_pay_features(
        ensure_parallelism(materialize(get_current_snapshots(wh))), report_date
    )
    with_contributions = (
        model.score(current_employees, keep_prepared=True)
        .select(
            "employee_id",
            "attrition_probability",
            F.array("prepared.*").alias("values"),
        )
        .withColumn(
            "contributions",
            _compute_feature_contributions(spark, F.col("values"), model.nodes),
        )
    )
    driver_structs = [
        F.struct(
            -F.col("contributions")[index],
            F.lit(name).alias("feature_name"),
            F.col("values")[index].alias("feature_value"),
            F.col("contributions")[index].alias("contribution"),
        )
        for index, name in enumerate(FEATURE_COLUMNS)
    ]
    ranked_drivers = F.posexplode(F.sort_array(F.array(*driver_structs))).alias(
        "place", "driver"
    )
    return with_contributions.select(
        "employee_id", "attrition_probability", ranked_drivers
    ).select(
        "employee_id",
        *["driver.feature_name", "driver.feature_value", "driver.contribution"],
        (F.col("place") + 1).alias("driver_rank"),
        F.lit(model.nodes["share"][:, 0].mean()).alias("base_probability"),
        "attrition_probability",
    )


def _compute_feature_contributions(
    spark: SparkSession, feature_values: Column, nodes: dict[str, np.ndarray]
) -> Column:
    """Map an array of feature values to an array of contributions to the predicted probability."""
    node_arrays = [
        nodes[name] for name in ("share", "feature", "threshold", "left", "right")
    ]
    broadcast_trees = spark.sparkContext.broadcast(list(zip(*node_arrays)))
    num_features = len(FEATURE_COLUMNS)

    def compute_batch_contributions(features: np.ndarray) -> np.ndarray:
        contributions = np.zeros_like(features)
        for probability, feature, threshold, left, right in broadcast_trees.value:
            row_ids = np.arange(len(features))
            node_ids = np.zeros(len(features), np.int32)
            while (is_split := left[node_ids] >= 0).any():
                row_ids = row_ids[is_split]
                node_ids = node_ids[is_split]
                child_ids = np.where(
                    features[row_ids, feature[node_ids]] <= threshold[node_ids],
                    left[node_ids],
                    right[node_ids],
                )
                contributions[row_ids, feature[node_ids]] += (
                    probability[child_ids] - probability[node_ids]
                )
                node_ids = child_ids
        return contributions / len(broadcast_trees.value)

    @F.arrow_udf("array<double>")
    def contributions_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            contributions = compute_batch_contributions(
                batch.flatten().to_numpy().reshape(-1, num_features)
            )
            yield pa.array(list(contributions), pa.list_(pa.float64()))

    return contributions_udf(feature_values)
