"""Train, save and evaluate the random forest attrition model."""

import threading
from dataclasses import asdict
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenurescope.functions.cases import holds
from tenurescope.functions.risk import TIERS, probability_tier
from tenurescope.operators import metrics
from tenurescope.operators.observing import ObservedWrite
from tenurescope.operators.star import labelled_rows
from tenurescope.plans.modeling.features import (
    EXTRACT_TABLES,
    ROW_KEY,
    PreprocessingState,
    select_model_inputs,
    training_rows,
)
from tenurescope.plans.modeling.forest import STANDARD_FOREST, ExitModel, ForestSettings
from tenurescope.plans.modeling.profiling import (
    unpivot_null_counts,
    null_count_exprs,
    outcome_count_exprs,
)
from tenurescope.plans.modeling.splits import StratifiedHoldout
from tenurescope.session import clone_session, run_concurrently
from tenurescope.settings import REPORT_DATE
from tenurescope.sources.csv_files import write_csv
from tenurescope.sources.scratch import (
    application_folder,
    materialize,
    ensure_parallelism,
    new_scoped_folder,
)
from tenurescope.sources.table_set import TableSet
from tenurescope.sources.warehouse import Warehouse

# ROC-AUC must exceed this threshold for HR to act on the model's ranking.
MIN_ROC_AUC = 0.70
SCORE_EXPORT_NAME = "risk_scores_csv"
PIPELINE_NAME = "pipeline"

# A model folder supports only one writer at a time, so training is serialized across threads.
_training_lock = threading.Lock()


def attrition_model_run(
    spark: SparkSession,
    folder: str,
    model_folder: str | None = None,
    report_date: date = REPORT_DATE,
    settings: ForestSettings = STANDARD_FOREST,
) -> DataFrame:
    """Train, evaluate and save the model, and export a risk score for every non-exit row.

    The model, its reports and the CSV export atomically replace those in `model_folder`. The
    export includes the earlier months of employees who later left. The `pipeline` artifact is a
    full copy of the model for `PipelineModel.load`. Returns the exported scores.
    """
    wh = Warehouse(spark, folder)
    with _training_lock:
        tables = TableSet(
            spark, model_folder or _default_model_folder(wh, report_date, settings)
        )
        observer = clone_session(spark)
        extract_path = new_scoped_folder(spark, "extract")
        training_df = training_rows(Warehouse(observer, folder), report_date)
        observed_extract = ObservedWrite(
            training_df,
            outcomes=outcome_count_exprs(),
            nulls=null_count_exprs(training_df),
        )
        inputs = select_model_inputs(observed_extract.rows)
        inputs.write.parquet(extract_path)
        extract = spark.read.schema(inputs.schema).parquet(extract_path)
        model, holdout = _train(extract, settings, tables)
        predictions = tables.replace("predictions", _predict(model, holdout, extract))
        test_predictions = predictions.filter(F.col("split_name") == "test")
        column_count = F.lit(len(training_df.columns))
        reports = {
            "extract_profile": observed_extract.report("outcomes").withColumn(
                "column_count", column_count
            ),
            "extract_null_counts": unpivot_null_counts(
                observed_extract.report("nulls")
            ),
            "classification_report": metrics.classification_report(test_predictions),
            "confusion_matrix": metrics.confusion_matrix(test_predictions),
            "roc_auc": metrics.roc_auc(test_predictions, "attrition_probability"),
            "feature_importance": model.importances(),
        }
        writes = [partial(tables.replace, *item) for item in reports.items()]
        writes.append(
            partial(model.as_pipeline().save, tables.new_artifact(PIPELINE_NAME))
        )
        run_concurrently(spark, [*writes, partial(_export_scores, observer, tables)])
        tables.publish()
    return _select_stayer_scores(predictions)


def forest_predictions(
    spark: SparkSession,
    folder: str,
    model_folder: str | None = None,
    report_date: date = REPORT_DATE,
) -> DataFrame:
    """Return the predicted class and exit probability for every labelled train and test row."""
    return _predict_with_saved_model(
        Warehouse(spark, folder), model_folder, report_date, "train", "test"
    )


def forest_evaluation(
    spark: SparkSession,
    folder: str,
    model_folder: str | None = None,
    report_date: date = REPORT_DATE,
) -> DataFrame:
    """Return test-set confusion counts, precision, recall and F1 per class, along with ROC-AUC."""
    wh = Warehouse(spark, folder)
    test_predictions = materialize(
        _predict_with_saved_model(wh, model_folder, report_date, "test")
    )
    report = metrics.classification_report(test_predictions)
    report_row = F.col("report_row")
    auc = (
        metrics.roc_auc(test_predictions, "attrition_probability")
        .select("roc_auc")
        .scalar()
    )
    accuracy = (
        report.filter(report_row == "accuracy").select(F.max("f1_score")).scalar()
    )
    return (
        report.filter(report_row.isin(*metrics.OUTCOMES))
        .withColumnRenamed("report_row", "outcome")
        .withColumns({"accuracy": accuracy, "roc_auc": auc})
        .withColumn("acceptable", holds(F.col("roc_auc") > MIN_ROC_AUC))
    )


def risk_tier_calibration(
    spark: SparkSession,
    folder: str,
    model_folder: str | None = None,
    report_date: date = REPORT_DATE,
) -> DataFrame:
    """Return the observed test-set exit rate for each probability tier.

    Class balancing inflates the predicted probabilities, so they rank employees but are not
    calibrated. `exit_rate` is the actual monthly exit rate, to compare with `mean_probability`.
    """
    return (
        _predict_with_saved_model(
            Warehouse(spark, folder), model_folder, report_date, "test"
        )
        .groupBy(
            probability_tier(F.col("attrition_probability")).alias("probability_tier")
        )
        .agg(
            F.count("*").alias("test_rows"),
            F.sum("label").alias("exits"),
            F.avg("attrition_probability").alias("mean_probability"),
            F.avg("label").alias("exit_rate"),
        )
    )


def feature_importance(
    spark: SparkSession,
    folder: str,
    model_folder: str | None = None,
    report_date: date = REPORT_DATE,
) -> DataFrame:
    """Rank the features by importance so that HR can audit the model."""
    return load_saved_model(
        Warehouse(spark, folder), model_folder, report_date
    ).importances()


def tier_distribution(scores: DataFrame) -> DataFrame:
    """Count the rows in each `risk_tier`, including empty tiers."""
    return _unpivot_tier_counts(scores.agg(*_tier_count_exprs()))


def load_saved_model(
    wh: Warehouse, model_folder: str | None, report_date: date
) -> ExitModel:
    """Load the attrition model from the tables returned by `resolve_model_tables`."""
    return ExitModel.load(resolve_model_tables(wh, model_folder, report_date))


def resolve_model_tables(
    wh: Warehouse, model_folder: str | None, report_date: date
) -> TableSet:
    """Return the table set in which `attrition_model_run` saved its model.

    Without a `model_folder`, use an application-scoped folder keyed by the warehouse fingerprint,
    and train the model into it on first use.
    """
    return _find_or_train(wh, model_folder, report_date)[0]


def _find_or_train(
    wh: Warehouse, model_folder: str | None, report_date: date
) -> tuple[TableSet, DataFrame | None]:
    """Return the model's tables and, if training was needed, the materialized training extract."""
    if model_folder:
        return TableSet(wh.spark, model_folder), None
    with _training_lock:
        tables = TableSet(
            wh.spark, _default_model_folder(wh, report_date, STANDARD_FOREST)
        )
        if "forest" in tables:
            return tables, None
        extract = materialize(select_model_inputs(training_rows(wh, report_date)))
        _train(extract, STANDARD_FOREST, tables)
        tables.publish()
    return tables, extract


def _tier_count_exprs() -> list[Column]:
    return [F.count_if(F.col("risk_tier") == tier).alias(tier) for tier in TIERS]


def _unpivot_tier_counts(counts: DataFrame) -> DataFrame:
    return counts.unpivot([], list(TIERS), "risk_tier", "row_count")


def _select_stayer_scores(predictions: DataFrame) -> DataFrame:
    return predictions.filter(F.col("label") == 0).select(
        *ROW_KEY,
        "employee_id",
        "attrition_probability",
        probability_tier(F.col("attrition_probability")).alias("risk_tier"),
    )


def _export_scores(observer: SparkSession, tables: TableSet) -> None:
    """Export risk scores from the saved predictions to CSV, and save the row count per tier."""
    scores = _select_stayer_scores(
        observer.read.parquet(*tables.locations("predictions"))
    )
    observed_export = ObservedWrite(scores.drop(*ROW_KEY), tiers=_tier_count_exprs())
    write_csv(observed_export.rows, tables.new_artifact(SCORE_EXPORT_NAME))
    tables.replace(
        "tier_distribution", _unpivot_tier_counts(observed_export.report("tiers"))
    )


def _default_model_folder(
    wh: Warehouse, report_date: date, settings: ForestSettings
) -> str:
    fingerprint = wh.fingerprint(EXTRACT_TABLES, report_date, settings)
    return f"{application_folder(wh.spark)}/model-{fingerprint}"


def _train(
    extract: DataFrame, settings: ForestSettings, tables: TableSet
) -> tuple[ExitModel, StratifiedHoldout]:
    labelled_df = labelled_rows(extract)
    fit_tasks = [
        partial(PreprocessingState.fit, extract),
        partial(StratifiedHoldout.fit, labelled_df),
    ]
    preprocessing, holdout = run_concurrently(tables.spark, fit_tasks)
    model = ExitModel.train(
        labelled_df.filter(holdout.split_name() == "train"), preprocessing, settings
    )
    model.save(tables)
    tables.notes["holdout"] = asdict(holdout)
    return model, holdout


def _predict_with_saved_model(
    wh: Warehouse, model_folder: str | None, report_date: date, *splits: str
) -> DataFrame:
    """Score only the rows in the given splits with the saved model."""
    tables, extract = _find_or_train(wh, model_folder, report_date)
    holdout = StratifiedHoldout(**tables.notes["holdout"])
    split_filter = holdout.split_name().isin(*splits)
    if extract is None:
        inputs = select_model_inputs(training_rows(wh, report_date))
        split_df = materialize(labelled_rows(inputs).filter(split_filter))
    else:
        split_df = labelled_rows(extract).filter(split_filter)
    return _predict(ExitModel.load(tables), holdout, split_df).drop("employee_id")


def _predict(
    model: ExitModel, holdout: StratifiedHoldout, extract: DataFrame
) -> DataFrame:
    return model.score(ensure_parallelism(labelled_rows(extract))).select(
        *ROW_KEY,
        "employee_id",
        "label",
        holdout.split_name().alias("split_name"),
        "attrition_probability",
        (F.col("attrition_probability") > 0.5).cast("int").alias("prediction"),
    )
