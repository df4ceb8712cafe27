"""Model validation: grouped cross-validation, out-of-time backtesting and a regretted-exit model."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenurescope.functions.cases import indicator
from tenurescope.functions.months import day
from tenurescope.operators.metrics import roc_auc
from tenurescope.operators.ranking import with_row_number
from tenurescope.operators.star import labelled_rows
from tenurescope.plans.modeling.features import (
    ROW_KEY,
    PreprocessingState,
    build_point_in_time_extract,
    training_rows,
)
from tenurescope.plans.modeling.forest import ExitModel, ForestSettings
from tenurescope.plans.modeling.splits import employee_fold
from tenurescope.session import run_concurrently
from tenurescope.settings import REPORT_DATE
from tenurescope.sources.scratch import materialize, ensure_parallelism
from tenurescope.sources.table_set import TableSet
from tenurescope.sources.warehouse import Warehouse

# A smaller leaf could overfit to a single employee's monthly snapshots. Leaves this large are
# stable enough to allow a small forest, which matters when training several models.
COMPACT_FOREST = ForestSettings(trees=30, max_depth=8, min_leaf_rows=100)
BACKTEST_START = date(2025, 1, 1)


def grouped_cross_validation(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    folds: int = 5,
    report_date: date = REPORT_DATE,
    settings: ForestSettings = COMPACT_FOREST,
) -> DataFrame:
    """Return out-of-fold scores for every labelled row, with folds grouped by employee.

    Each fold's ROC-AUC is stored in `fold_roc_auc`.
    """
    tables = TableSet(spark, target)
    extract = materialize(training_rows(Warehouse(spark, folder), report_date))
    preprocessing = PreprocessingState.fit(extract)
    labelled_df = labelled_rows(extract).withColumn("fold", employee_fold(folds))

    def score_fold(fold: int) -> DataFrame:
        model = ExitModel.train(
            labelled_df.filter(F.col("fold") != fold), preprocessing, settings
        )
        scored_df = model.score(labelled_df.filter(F.col("fold") == fold))
        return scored_df.select(
            *ROW_KEY, "employee_id", "label", "fold", "attrition_probability"
        )

    fold_scores = run_concurrently(
        spark, [partial(score_fold, fold) for fold in range(1, folds + 1)]
    )
    scores = tables.replace(
        "out_of_fold_scores", reduce(DataFrame.unionByName, fold_scores)
    )
    tables.replace(
        "fold_roc_auc", roc_auc(scores, "attrition_probability", by=["fold"])
    )
    tables.publish()
    return scores


def forward_model_backtest(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    start: date = BACKTEST_START,
    settings: ForestSettings = COMPACT_FOREST,
) -> DataFrame:
    """Train on the months before `start`, then rank employees by risk in each remaining month.

    To avoid leakage, each snapshot uses point-in-time pay, and both preprocessing and the model
    are fitted on the training months only. Each month's ROC-AUC is stored in `monthly_roc_auc`.
    """
    wh = Warehouse(spark, folder)
    tables = TableSet(spark, target)
    labelled_df = materialize(labelled_rows(build_point_in_time_extract(wh)))
    is_train = F.col("snapshot_month") < day(start)
    train_df = labelled_df.filter(is_train)
    model = ExitModel.train(train_df, PreprocessingState.fit(train_df), settings)

    scored_df = model.score(ensure_parallelism(labelled_df.filter(~is_train)))
    scores = tables.replace(
        "backtest_scores",
        scored_df.select(
            "employment_sk", "snapshot_month", "label", "attrition_probability"
        ),
    )
    tables.replace(
        "monthly_roc_auc", roc_auc(scores, "attrition_probability", ["snapshot_month"])
    )
    tables.publish()
    risk_order = [F.desc("attrition_probability"), "employment_sk"]
    return with_row_number(scores, ["snapshot_month"], risk_order, "risk_rank")


def regretted_exit_model(
    spark: SparkSession,
    folder: str,
    model_folder: str | None = None,
    report_date: date = REPORT_DATE,
    settings: ForestSettings = COMPACT_FOREST,
) -> DataFrame:
    """Train a model to predict regretted exits (those of high performers) and return its scores.

    A fifth of the employees are held out as the test set. The model and its test `roc_auc` are
    saved in `model_folder`, which must differ from the attrition model's folder.
    """
    tables = TableSet(spark, model_folder)
    if "holdout" in tables.notes:
        raise ValueError(f"{tables.folder} holds the attrition model.")
    extract = materialize(training_rows(Warehouse(spark, folder), report_date))
    is_test = employee_fold(5) == 1
    labelled_df = labelled_rows(extract).withColumns(
        {
            "label": indicator(
                F.col("attrition_flag") & F.col("regretted_attrition_flag")
            ),
            "split_name": F.when(is_test, "test").otherwise("train"),
        }
    )
    model = ExitModel.train(
        labelled_df.filter(~is_test), PreprocessingState.fit(extract), settings
    )
    model.save(tables)

    scored_df = model.score(ensure_parallelism(labelled_df), "regretted_probability")
    scores = tables.replace(
        "predictions",
        scored_df.select(
            *ROW_KEY, "employee_id", "label", "split_name", "regretted_probability"
        ),
    )
    tables.replace("roc_auc", roc_auc(scores.filter(is_test), "regretted_probability"))
    tables.publish()
    return scores.withColumnRenamed("label", "regretted_label")
