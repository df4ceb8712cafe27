"""A class-balanced random forest bundled with its feature preprocessing."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenurescope.plans.modeling.features import FEATURE_COLUMNS, PreprocessingState
from tenurescope.plans.modeling.splits import balanced_class_weight, downsample_by_label
from tenurescope.plans.modeling.stages import FeaturePreparerModel, feature_vector
from tenurescope.plans.modeling.trees import make_batch_scorer, load_tree_nodes
from tenurescope.settings import SEED
from tenurescope.sources.scratch import new_scoped_folder
from tenurescope.sources.table_set import TableSet

# The training partition count depends only on the row count. Bootstrap samples are drawn per
# partition, so this keeps the forest reproducible on any cluster.
_ROWS_PER_PARTITION = 500_000
_MIN_PARTITIONS = 8
_CHECKPOINT_INTERVAL = 10
# Tells MLlib that there are two classes, even if the training data contains only one.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. Splits use Gini impurity and `sqrt` feature subsampling.

    Training uses about 8 bytes per row per tree. To bound memory, labels with more rows than
    `rows_per_label` are downsampled to about that many by key hash. Scoring still covers every row.
    """

    trees: int = 200
    max_depth: int = 10
    min_leaf_rows: int = 1
    rows_per_label: int = 5_000_000
    seed: int = SEED


STANDARD_FOREST = ForestSettings()


@dataclass(frozen=True)
class ExitModel:
    """Predicts the positive-class probability for rows of the extract."""

    preparation: PreprocessingState
    forest: RandomForestClassificationModel
    forest_path: str | None = None

    @classmethod
    def train(
        cls, df: DataFrame, preprocessing: PreprocessingState, settings: ForestSettings
    ) -> Self:
        """Train a forest on labelled rows. Category codes are treated as continuous features."""
        df, label_counts = downsample_by_label(
            df, settings.rows_per_label, settings.seed
        )
        if not label_counts:
            raise ValueError("There are no labelled rows to train on.")
        num_partitions = max(
            _MIN_PARTITIONS, sum(label_counts.values()) // _ROWS_PER_PARTITION
        )
        train_df = (
            preprocessing.apply(df)
            .repartition(num_partitions, "employment_sk", "compensation_id")
            .sortWithinPartitions("prepared", "label")
            .select(
                feature_vector(),
                F.col("label")
                .cast("double")
                .alias("label", metadata=_BINARY_LABEL_METADATA),
                balanced_class_weight(label_counts).alias("weight"),
            )
        )
        classifier = RandomForestClassifier(
            numTrees=settings.trees,
            maxDepth=settings.max_depth,
            minInstancesPerNode=settings.min_leaf_rows,
            seed=settings.seed,
            featureSubsetStrategy="sqrt",
            weightCol="weight",
            cacheNodeIds=True,
            # Each iteration adds one tree level. A checkpoint in the last one would never be read.
            checkpointInterval=max(settings.max_depth + 1, _CHECKPOINT_INTERVAL),
        )
        # Persist the input: MLlib scans it several times, and each scan would shuffle and sort again.
        try:
            return cls(preprocessing, classifier.fit(train_df.persist()))
        finally:
            train_df.unpersist()

    def score(
        self,
        df: DataFrame,
        output_col: str = "attrition_probability",
        keep_prepared: bool = False,
    ) -> DataFrame:
        """Add the predicted probability to extract rows, optionally keeping the `prepared` struct."""
        scored_df = self.score_prepared(self.preparation.apply(df), output_col)
        return scored_df if keep_prepared else scored_df.drop("prepared")

    def score_prepared(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the predicted probability to rows that already have the `prepared` feature struct."""
        return df.select("*", self._scorer(F.array("prepared.*")).alias(output_col))

    @cached_property
    def nodes(self) -> dict[str, np.ndarray]:
        """The node arrays from `load_tree_nodes`. MLlib exposes them only through a saved model."""
        spark = self.preparation.codes.sparkSession
        path = self.forest_path
        if not path:
            path = new_scoped_folder(spark, "forest")
            self.forest.save(path)
        return load_tree_nodes(spark, path)

    @cached_property
    def _scorer(self) -> Callable[[Column], Column]:
        return make_batch_scorer(self.preparation.codes.sparkSession, self.nodes)

    def as_pipeline(self) -> PipelineModel:
        """Combine the preprocessing and the forest into a `PipelineModel` that scores extract rows."""
        return PipelineModel([FeaturePreparerModel(self.preparation), self.forest])

    def importances(self) -> DataFrame:
        """Return the ranked feature importances (normalized mean decrease in impurity)."""
        feature_importances = zip(
            FEATURE_COLUMNS, self.forest.featureImportances.toArray().tolist()
        )
        ranked = sorted(feature_importances, key=lambda pair: (-pair[1], pair[0]))
        row_structs = [
            F.struct(*map(F.lit, (*pair, rank))) for rank, pair in enumerate(ranked, 1)
        ]
        return (
            self.preparation.codes.sparkSession.tvf.inline(F.array(*row_structs))
            .toDF("feature_name", "importance", "importance_rank")
            .withColumn("is_top_five", F.col("importance_rank") <= 5)
        )

    def save(self, tables: TableSet) -> None:
        """Stage the forest and its preprocessing state in the table set's next version."""
        self.forest.save(tables.new_artifact("forest"))
        self.preparation.save(tables)

    @classmethod
    def load(cls, tables: TableSet) -> Self:
        """Load the model saved in the table set."""
        path = tables.artifact("forest")
        return cls(
            PreprocessingState.load(tables),
            RandomForestClassificationModel.load(path),
            path,
        )
