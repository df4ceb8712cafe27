"""Exact evaluation metrics for exit predictions. `label` and `prediction` are 1 for an exit."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenurescope.functions.exact import safe_divide, total
from tenurescope.operators.ranking import with_running_sums

OUTCOMES = ("Stayed", "Exited")


def confusion_matrix(scored_df: DataFrame) -> DataFrame:
    """Count rows by `actual` and `predicted` outcome. Always returns four rows."""
    cells = [
        F.struct(
            F.lit(actual).alias("actual"),
            F.lit(predicted).alias("predicted"),
            _cell(label, prediction).alias("row_count"),
        )
        for label, actual in enumerate(OUTCOMES)
        for prediction, predicted in enumerate(OUTCOMES)
    ]
    return _confusion_counts(scored_df).select(F.inline(F.array(*cells)))


def classification_report(scored_df: DataFrame) -> DataFrame:
    """Return precision, recall and F1 (per class, macro, weighted) and accuracy; 0 if undefined."""
    support = [_cell(label, 0) + _cell(label, 1) for label in (0, 1)]
    predicted_counts = [_cell(0, label) + _cell(1, label) for label in (0, 1)]
    total_support = support[0] + support[1]
    stayed_metrics, exited_metrics = (
        [
            _ratio_or_zero(_cell(label, label), predicted_counts[label]),
            _ratio_or_zero(_cell(label, label), support[label]),
            _ratio_or_zero(
                2 * _cell(label, label), predicted_counts[label] + support[label]
            ),
        ]
        for label in (0, 1)
    )
    metric_pairs = list(zip(stayed_metrics, exited_metrics))
    weighted_metrics = [
        _ratio_or_zero(a * support[0] + b * support[1], total_support)
        for a, b in metric_pairs
    ]
    report_rows = [
        _class_metrics_struct(OUTCOMES[0], [_cell(0, 0), _cell(0, 1)], stayed_metrics),
        _class_metrics_struct(OUTCOMES[1], [_cell(1, 0), _cell(1, 1)], exited_metrics),
        _class_metrics_struct(
            "accuracy",
            predicted_counts,
            [_ratio_or_zero(_cell(0, 0) + _cell(1, 1), total_support)] * 3,
        ),
        _class_metrics_struct(
            "macro avg", predicted_counts, [(a + b) / 2 for a, b in metric_pairs]
        ),
        _class_metrics_struct("weighted avg", predicted_counts, weighted_metrics),
    ]
    return _confusion_counts(scored_df).select(F.inline(F.array(*report_rows)))


def roc_auc(
    scored_df: DataFrame, score_column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the exact ROC AUC per group, with the `exits` and `stayers` counts.

    Ties count as half, and `roc_auc` is null unless both classes are present. To avoid a pairwise
    join, the exits at each distinct score are multiplied by the stayers with a lower score.
    """
    counts_df = scored_df.groupBy(*by, score_column).agg(
        F.count_if(F.col("label") == 1).alias("exits"),
        F.count_if(F.col("label") == 0).alias("stayers"),
    )
    cumulative_df = with_running_sums(
        counts_df, [score_column], {"stayers_so_far": F.col("stayers")}, by
    )
    exits = F.col("exits").cast("decimal(18,0)")
    stayers = F.col("stayers")
    totals_df = cumulative_df.groupBy(*by).agg(
        total("exits").alias("exits"),
        total("stayers").alias("stayers"),
        F.sum(exits * (2 * F.col("stayers_so_far") - stayers))
        .cast("double")
        .alias("half_wins"),
    )
    auc = safe_divide("half_wins", (2 * exits * stayers).cast("double"))
    return totals_df.select(*by, "exits", "stayers", auc.alias("roc_auc"))


def _confusion_counts(scored_df: DataFrame) -> DataFrame:
    counts = [
        F.count_if(
            (F.col("label") == label) & (F.col("prediction") == prediction)
        ).alias(f"cell_{label}{prediction}")
        for label in (0, 1)
        for prediction in (0, 1)
    ]
    return scored_df.agg(*counts)


def _cell(label: int, prediction: int) -> Column:
    return F.col(f"cell_{label}{prediction}")


def _ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(safe_divide(numerator, denominator), F.lit(0.0))


def _class_metrics_struct(
    row_name: str, predicted_counts: Sequence[Column], metrics: Sequence[Column]
) -> Column:
    precision, recall, f1 = metrics
    return F.struct(
        F.lit(row_name).alias("report_row"),
        (predicted_counts[0] + predicted_counts[1]).alias("support"),
        predicted_counts[0].alias("predicted_stayed"),
        predicted_counts[1].alias("predicted_exited"),
        precision.alias("precision_score"),
        recall.alias("recall_score"),
        f1.alias("f1_score"),
    )
