"""Tests for the model's train/test split, holdout performance, reproducibility and outputs."""

import csv
from collections import Counter
from dataclasses import replace
from datetime import date
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tenurescope.functions.hazard import TERM_WEIGHTS
from tenurescope.operators.star import labelled_rows
from tenurescope.plans.modeling import (
    baselines,
    features,
    profiling,
    scoring,
    training,
    validation,
)
from tenurescope.plans.modeling.explanations import employee_risk_drivers
from tenurescope.plans.modeling.features import FEATURE_COLUMNS, PreprocessingState
from tenurescope.plans.modeling.forest import ExitModel
from tenurescope.plans.modeling.splits import (
    StratifiedHoldout,
    stratified_split,
    downsample_by_label,
)
from tenurescope.settings import REPORT_DATE
from tenurescope.sources.table_set import TableSet
from tenurescope.sources.warehouse import Warehouse
from tests.messy import SMALL_FOREST, generate_messy_tables
from tests.support import (
    append_parquet_file,
    assert_matches_definition,
    configured,
    get_sql_definitions,
    create_df,
    collect_sorted_rows,
    run_sql,
    stopped_before_publishing,
    collect_tuples,
    write_warehouse,
)

KEY_COLUMNS = ["employment_sk", "compensation_id"]


def table(df):
    return df.toArrow().to_pandas()


def run_sql_definition(folder, name):
    return run_sql(folder, get_sql_definitions()[name]).to_pandas()


def compute_roc_auc(labels, scores):
    """Compute ROC-AUC from the rank sum of the positive class (exits)."""
    num_positives = (labels == 1).sum()
    num_negatives = (labels == 0).sum()
    return (
        scores.rank()[labels == 1].sum() - num_positives * (num_positives + 1) / 2
    ) / (num_positives * num_negatives)


def tiers(probabilities):
    return [
        [None, "Low", "Medium", "High"][(p > 0) + (p > 0.3) + (p > 0.6)]
        for p in probabilities
    ]


@pytest.fixture(scope="module")
def model_folder(tmp_path_factory):
    return str(tmp_path_factory.mktemp("model"))


@pytest.fixture(scope="module")
def scores(spark, sample, model_folder):
    return table(training.attrition_model_run(spark, sample(0.01), model_folder))


@pytest.fixture(scope="module")
def predictions(spark, sample, model_folder, scores):
    return table(training.forest_predictions(spark, sample(0.01), model_folder))


def test_stratified_split_holds_out_exactly_20_percent_per_label(spark, sample):
    split = table(stratified_split(spark, sample(0.01)))
    expected = run_sql_definition(sample(0.01), "feature_matrix")
    assert (
        len(split)
        == len(expected)
        == len(split.merge(expected, on=[*KEY_COLUMNS, "label"]))
    )
    is_test = split.split_name == "test"
    for _, rows in split.groupby("label"):
        assert (rows.split_name == "test").sum() == round(len(rows) / 5)
        weight = (~is_test).sum() / (2 * (rows.split_name == "train").sum())
        assert set(rows.class_weight) == {weight}
    key_decile = pd.qcut(split.employment_sk, 10, labels=False)
    assert is_test.groupby(key_decile).mean().between(0.17, 0.23).all()


@pytest.mark.parametrize("exits, held_out", [(0, 0), (2, 0), (3, 1), (7, 1), (8, 2)])
def test_holdout_size_is_rounded_for_small_classes(spark, exits, held_out):
    rows = [(key, -key, int(key < exits)) for key in range(exits + 10)]
    df = create_df(spark, "employment_sk long, compensation_id long, label int", rows)
    test_df = df.where(StratifiedHoldout.fit(df).split_name() == "test")
    assert Counter(label for *_, label in collect_tuples(test_df)) == Counter(
        {0: 2, 1: held_out}
    )


def test_split_and_forest_are_independent_of_row_order_and_partitioning(
    spark, messy, messy_model, tmp_path
):
    tables = generate_messy_tables(seed=1)
    folder = write_warehouse(
        tmp_path, **{name: rows[::-2] for name, rows in tables.items()}
    )
    for name, rows in tables.items():
        append_parquet_file(folder, name, rows[-2::-2])
    with configured(spark, {"spark.sql.shuffle.partitions": "3"}):
        training.attrition_model_run(
            spark, folder, f"{folder}/model", settings=SMALL_FOREST
        )
    retrained_df = training.forest_predictions(spark, folder, f"{folder}/model")
    assert collect_sorted_rows(retrained_df) == collect_sorted_rows(
        training.forest_predictions(spark, messy, messy_model)
    )


def test_forest_ranks_holdout_exits_above_stayers(sample, predictions):
    test_rows = predictions[predictions.split_name == "test"]
    assert test_rows.label.sum() >= 100
    assert compute_roc_auc(test_rows.label, test_rows.attrition_probability) > 0.6
    assert predictions.attrition_probability.between(0, 1).all()
    assert (predictions.prediction == (predictions.attrition_probability > 0.5)).all()

    feature_matrix = run_sql_definition(sample(0.01), "feature_matrix")
    joined = feature_matrix.merge(predictions, on=[*KEY_COLUMNS, "label"], how="outer")
    assert len(joined) == len(predictions)
    assert (
        joined.groupby(list(FEATURE_COLUMNS)).attrition_probability.nunique().max() == 1
    )
    by_engagement = joined.attrition_probability.groupby(
        joined.engagement_score < 2.5
    ).mean()
    assert by_engagement[True] > by_engagement[False]


def test_forest_meets_auc_threshold_and_identifies_drivers_on_largest_sample(
    spark, sample
):
    evaluation = table(training.forest_evaluation(spark, sample(0.1)))
    assert (evaluation.roc_auc > 0.70).all() and evaluation.acceptable.all()
    drivers = table(employee_risk_drivers(spark, sample(0.1)))
    pivoted = drivers.pivot(index="employee_id", columns="feature_name")
    values = pivoted.feature_value
    contributions = pivoted.contribution
    assert (
        contributions[values.engagement_score < 2.5].mean().idxmax()
        == "engagement_score"
    )
    assert contributions[values.overtime_hours > 15].mean().idxmax() == "overtime_hours"


def test_base_probability_plus_contributions_equals_monthly_score(
    spark, messy, messy_model
):
    drivers = table(employee_risk_drivers(spark, messy, messy_model))
    scored = table(scoring.monthly_risk_scoring(spark, messy, model_folder=messy_model))
    serving_features = table(
        features.serving_features(spark, messy, messy_model)
    ).set_index("employee_id")
    assert (
        len(drivers) == 13 * len(scored) > 0 and drivers.base_probability.nunique() == 1
    )
    for employee_id, probability in zip(
        scored.employee_id, scored.attrition_probability
    ):
        employee_drivers = drivers[drivers.employee_id == employee_id]
        employee_drivers = employee_drivers.sort_values(
            ["contribution", "feature_name"], ascending=[False, True]
        )
        assert list(employee_drivers.driver_rank) == [*range(1, 14)]
        assert set(employee_drivers.attrition_probability) == {probability}
        assert list(employee_drivers.feature_value) == list(
            serving_features.loc[employee_id, employee_drivers.feature_name]
        )
        assert employee_drivers.base_probability.iloc[
            0
        ] + employee_drivers.contribution.sum() == pytest.approx(probability)
    importance = table(training.feature_importance(spark, messy, messy_model))
    unused_features = importance.feature_name[importance.importance == 0]
    assert not drivers.contribution[drivers.feature_name.isin(unused_features)].any()


def test_downsamples_only_labels_over_row_limit(spark):
    df = spark.range(20_000).selectExpr(
        "id AS employment_sk", "1L AS compensation_id", "int(id % 50 = 0) AS label"
    )
    assert downsample_by_label(df, 19_600, seed=1) == (df, {0: 19_600, 1: 400})
    sampled_df, counts = downsample_by_label(df, 2000, seed=1)
    assert counts == {0: pytest.approx(2000, rel=0.1), 1: 400}
    assert collect_sorted_rows(
        downsample_by_label(df.repartition(3), 2000, seed=1)[0]
    ) == collect_sorted_rows(sampled_df)


def test_forest_trained_on_downsampled_data_scores_all_rows(
    spark, messy, messy_model, target
):
    capped_settings = replace(SMALL_FOREST, rows_per_label=20)
    training.attrition_model_run(spark, messy, target, settings=capped_settings)
    capped_df, baseline_df = (
        TableSet(spark, folder).read("predictions") for folder in (target, messy_model)
    )
    assert collect_sorted_rows(capped_df.select(KEY_COLUMNS)) == collect_sorted_rows(
        baseline_df.select(KEY_COLUMNS)
    ) and collect_sorted_rows(capped_df) != collect_sorted_rows(baseline_df)


def test_saved_forest_reproduces_training_run_scores(
    spark, model_folder, scores, predictions
):
    forest = ExitModel.load(TableSet(spark, model_folder)).forest
    assert (forest.getNumTrees, forest.getMaxDepth(), forest.getSeed()) == (200, 10, 42)
    stayers = predictions[predictions.label == 0]
    matched = scores.merge(stayers, on=[*KEY_COLUMNS, "attrition_probability"])
    assert len(scores) == len(stayers) == len(matched)
    assert list(scores.risk_tier) == tiers(scores.attrition_probability)


def test_training_run_writes_reports_and_score_export(
    spark, sample, model_folder, scores, predictions
):
    tables = TableSet(spark, model_folder)
    test_rows = predictions[predictions.split_name == "test"]
    profile_df = tables.read("extract_profile").drop("column_count")
    assert_matches_definition(profile_df, "dataset_profile", sample(0.01))
    assert_matches_definition(
        tables.read("extract_null_counts"), "null_counts", sample(0.01)
    )
    assert table(tables.read("confusion_matrix")).row_count.sum() == len(test_rows)
    assert tables.read("classification_report").count() == 5
    assert tables.read("feature_importance").count() == 13
    auc = tables.read("roc_auc").first().roc_auc
    assert auc == pytest.approx(
        compute_roc_auc(test_rows.label, test_rows.attrition_probability)
    )
    tier_counts = {
        tier: (scores.risk_tier == tier).sum() for tier in ("Low", "Medium", "High")
    }
    assert dict(collect_tuples(tables.read("tier_distribution"))) == tier_counts

    paths = Path(tables.artifact(training.SCORE_EXPORT_NAME)).glob("*.csv")
    csv_rows = [
        row for path in paths for row in csv.DictReader(path.read_text().splitlines())
    ]
    assert list(csv_rows[0]) == ["employee_id", "attrition_probability", "risk_tier"]
    exported_scores = sorted(float(row["attrition_probability"]) for row in csv_rows)
    assert exported_scores == sorted(scores.attrition_probability)


def test_evaluation_metrics_match_predictions(spark, sample, model_folder, predictions):
    report = table(training.forest_evaluation(spark, sample(0.01), model_folder))
    test_rows = predictions[predictions.split_name == "test"]
    auc = compute_roc_auc(test_rows.label, test_rows.attrition_probability)
    for label, outcome in enumerate(["Stayed", "Exited"]):
        class_predictions = test_rows.prediction[test_rows.label == label]
        precision = (test_rows.label[test_rows.prediction == label] == label).mean()
        recall = (class_predictions == label).mean()
        assert report.set_index("outcome").loc[outcome].to_dict() == {
            "support": len(class_predictions),
            "predicted_stayed": (class_predictions == 0).sum(),
            "predicted_exited": (class_predictions == 1).sum(),
            "precision_score": pytest.approx(precision),
            "recall_score": pytest.approx(recall),
            "f1_score": pytest.approx(2 * precision * recall / (precision + recall)),
            "accuracy": pytest.approx((test_rows.label == test_rows.prediction).mean()),
            "roc_auc": pytest.approx(auc),
            "acceptable": auc > 0.7,
        }


def test_higher_risk_tiers_have_higher_exit_rates(
    spark, sample, model_folder, predictions
):
    test_rows = predictions[predictions.split_name == "test"]
    expected = test_rows.label.groupby(
        np.array(tiers(test_rows.attrition_probability))
    ).mean()
    calibration = table(
        training.risk_tier_calibration(spark, sample(0.01), model_folder)
    )
    assert (calibration.test_rows.sum(), calibration.exits.sum()) == (
        len(test_rows),
        test_rows.label.sum(),
    )
    rates = calibration.dropna().set_index("probability_tier").exit_rate.to_dict()
    assert rates == pytest.approx(expected.to_dict()) and rates["High"] > rates["Low"]


def test_training_frame_supports_point_in_time_pay(spark, messy):
    training_df = features.training_frame(spark, messy, point_in_time=True)
    columns = [*KEY_COLUMNS, "pay_band_position", "months_since_last_raise"]
    point_in_time_pay = run_sql(
        messy, get_sql_definitions()["point_in_time_pay"]
    ).select(columns)
    actual = collect_tuples(training_df.select(columns))
    assert actual and len(actual) == len(
        set(actual) & set(collect_tuples(point_in_time_pay))
    )


def test_known_attrition_drivers_rank_high_in_feature_importance(
    spark, sample, model_folder, scores
):
    ranked = table(training.feature_importance(spark, sample(0.01), model_folder))
    assert sorted(ranked.feature_name) == sorted(FEATURE_COLUMNS)
    assert (
        ranked.importance.sum() == pytest.approx(1)
        and ranked.importance.is_monotonic_decreasing
    )
    assert list(ranked.importance_rank) == [*range(1, 14)]
    known_drivers = {
        "engagement_score",
        "tenure_months",
        "pay_band_position",
        "overtime_hours",
    }
    assert len(known_drivers & set(ranked.feature_name[ranked.is_top_five])) >= 3


def test_monthly_scores_match_training_scores_for_current_staff(
    spark, sample, model_folder, scores
):
    monthly_scores = table(
        scoring.monthly_risk_scoring(spark, sample(0.01), model_folder=model_folder)
    )
    staff = run_sql_definition(sample(0.01), "current_staff").merge(
        scores[[*KEY_COLUMNS, "attrition_probability"]]
    )
    assert len(monthly_scores) == len(staff) == len(monthly_scores.merge(staff))
    assert list(monthly_scores.probability_tier) == tiers(
        monthly_scores.attrition_probability
    )
    mean_by_rule_tier = monthly_scores.groupby("risk_tier").attrition_probability.mean()
    assert mean_by_rule_tier["High"] > mean_by_rule_tier["Low"]


def test_scoring_overwrites_only_the_scored_month(
    spark, messy, messy_model, tmp_path, target
):
    tables = generate_messy_tables(seed=1)
    previous_month_folder = write_warehouse(
        tmp_path, **tables | {"dim_date": tables["dim_date"][:-1]}
    )
    counts = [
        scoring.monthly_risk_scoring(spark, folder, target, messy_model).count()
        for folder in (previous_month_folder, messy, messy)
    ]
    monthly_counts_df = (
        TableSet(spark, target)
        .read(scoring.MONTHLY_SCORES_TABLE)
        .groupBy("snapshot_month")
        .count()
    )
    assert collect_sorted_rows(monthly_counts_df) == [
        (date(2025, 11, 1), counts[0]),
        (date(2025, 12, 1), counts[2]),
    ]


def test_retraining_replaces_model_unless_interrupted(spark, messy, sample, target):
    def load_median():
        return PreprocessingState.load(TableSet(spark, target)).median_band_position

    training.attrition_model_run(spark, messy, target, settings=SMALL_FOREST)
    initial_median = load_median()
    with stopped_before_publishing():
        training.attrition_model_run(
            spark, sample(0.001), target, settings=SMALL_FOREST
        )
    assert load_median() == initial_median
    training.attrition_model_run(spark, sample(0.001), target, settings=SMALL_FOREST)
    assert load_median() != initial_median


def test_explicit_folder_requires_saved_model_and_default_model_is_trained_once(
    spark, messy, target
):
    with pytest.raises(LookupError, match="holds no forest"):
        training.feature_importance(spark, messy, target)
    model_tables = [
        training.resolve_model_tables(Warehouse(spark, messy), None, REPORT_DATE)
        for _ in range(2)
    ]
    assert model_tables[0].artifact("forest") == model_tables[1].artifact("forest")


def test_saved_preprocessing_transforms_new_rows_without_refitting(
    spark, messy, sample, target
):
    features.feature_matrix(spark, messy, target)
    serving_df = features.serving_features(spark, messy, model_folder=target)
    assert_matches_definition(serving_df, "serving_features", messy)
    unseen_rows = table(
        features.serving_features(spark, sample(0.001), model_folder=target)
    )
    assert features.UNSEEN_CODE in set(unseen_rows.region_encoded)
    assert unseen_rows.notna().all(axis=None)


def test_preprocessing_defaults_missing_inputs_and_preserves_zero(spark, messy):
    preprocessing = PreprocessingState.fit(
        features.training_rows(Warehouse(spark, messy), REPORT_DATE)
    )
    prepared_df = preprocessing.apply(
        create_df(spark, "pay_band_position double", [(0.0,)])
    )
    assert prepared_df.first().prepared[:8] == (0, 3, 3.5, 0, 0, 5, 0, 0)


def test_forest_trained_without_positive_labels_scores_zero(spark, messy):
    labelled_df = labelled_rows(
        features.training_rows(Warehouse(spark, messy), REPORT_DATE)
    )
    preprocessing = PreprocessingState.fit(labelled_df)
    model = ExitModel.train(labelled_df.where("label = 0"), preprocessing, SMALL_FOREST)
    assert collect_tuples(
        model.score(labelled_df).select("attrition_probability").distinct()
    ) == [(0.0,)]
    with pytest.raises(ValueError, match="no labelled rows"):
        ExitModel.train(labelled_df.where(F.lit(False)), preprocessing, SMALL_FOREST)


def test_cross_validation_groups_folds_by_employee_and_generalises(
    spark, sample, target
):
    scored = table(validation.grouped_cross_validation(spark, sample(0.01), target))
    assert len(scored) == len(run_sql_definition(sample(0.01), "feature_matrix"))
    employee_folds = scored[["employee_id", "fold"]].drop_duplicates()
    assert employee_folds.employee_id.is_unique
    assert employee_folds.fold.value_counts(normalize=True).between(0.15, 0.25).all()
    assert compute_roc_auc(scored.label, scored.attrition_probability) > 0.6
    auc_by_fold = dict(
        collect_tuples(
            TableSet(spark, target).read("fold_roc_auc").select("fold", "roc_auc")
        )
    )
    folds = scored.groupby("fold")
    assert auc_by_fold == pytest.approx(
        {
            fold: compute_roc_auc(rows.label, rows.attrition_probability)
            for fold, rows in folds
        }
    )


def write_warehouse_with_flipped_outcomes(folder, should_flip):
    tables = generate_messy_tables(seed=1)
    for row in tables["fact_employment"]:
        if row["attrition_flag"] is not None and should_flip(row):
            row["attrition_flag"] = not row["attrition_flag"]
    return write_warehouse(folder, **tables)


def test_cross_validation_does_not_leak_holdout_fold_labels(spark, messy, tmp_path):
    def score_first_fold(folder):
        scored_df = validation.grouped_cross_validation(
            spark, folder, folds=2, settings=SMALL_FOREST
        )
        fold_df = scored_df.where("fold = 1")
        return collect_sorted_rows(
            fold_df.select("employee_id", *KEY_COLUMNS, "attrition_probability")
        )

    baseline_scores = score_first_fold(messy)
    fold_employee_ids = {employee_id for employee_id, *_ in baseline_scores}
    flipped_folder = write_warehouse_with_flipped_outcomes(
        tmp_path, lambda row: row["employee_id"] in fold_employee_ids
    )
    assert score_first_fold(flipped_folder) == baseline_scores


def test_backtest_does_not_leak_future_labels(spark, messy, tmp_path):
    def run_backtest(folder):
        scored_df = validation.forward_model_backtest(
            spark, folder, None, cutoff_date, SMALL_FOREST
        )
        return collect_sorted_rows(scored_df.drop("label"))

    cutoff_date = date(2025, 10, 1)
    future_date_ids = {
        m["date_id"]
        for m in generate_messy_tables(seed=1)["dim_date"]
        if m["full_date"] >= cutoff_date
    }
    flipped_folder = write_warehouse_with_flipped_outcomes(
        tmp_path, lambda row: row["snapshot_date_id"] in future_date_ids
    )
    assert run_backtest(flipped_folder) == run_backtest(messy)


def test_backtest_ranks_all_test_period_snapshots_within_each_month(
    spark, sample, target
):
    scored = table(validation.forward_model_backtest(spark, sample(0.01), target))
    expected_sql = """
        SELECT employment_sk FROM fact_employment JOIN dim_date ON date_id = snapshot_date_id
        JOIN dim_department USING (department_id) JOIN dim_store USING (store_id)
        JOIN dim_employee USING (employee_id) WHERE attrition_flag IS NOT NULL AND cal_year >= 2025
    """
    assert sorted(zip(scored.employment_sk)) == collect_sorted_rows(
        run_sql(sample(0.01), expected_sql)
    )
    assert compute_roc_auc(scored.label, scored.attrition_probability) > 0.6
    for _, month_rows in scored.groupby("snapshot_month"):
        ordered = sorted(
            zip(
                -month_rows.attrition_probability,
                month_rows.employment_sk,
                month_rows.risk_rank,
            )
        )
        assert [rank for *_, rank in ordered] == [*range(1, len(month_rows) + 1)]
    assert TableSet(spark, target).read("monthly_roc_auc").count() == 12


def test_regretted_exit_model_generalises_to_unseen_employees(spark, sample, target):
    scored = table(validation.regretted_exit_model(spark, sample(0.1), target))
    employee_splits = scored[["employee_id", "split_name"]].drop_duplicates()
    assert (
        employee_splits.employee_id.is_unique
        and 0.15 < (employee_splits.split_name == "test").mean() < 0.25
    )
    test_rows = scored[scored.split_name == "test"]
    tables = TableSet(spark, target)
    auc = compute_roc_auc(test_rows.regretted_label, test_rows.regretted_probability)
    assert test_rows.regretted_label.sum() >= 100 and auc > 0.8
    assert tables.read("roc_auc").first().roc_auc == pytest.approx(auc)
    assert ExitModel.load(tables).forest.numFeatures == 13


def test_hazard_refit_matches_maximum_likelihood_estimates(spark, sample):
    rows = run_sql_definition(sample(0.01), "hazard_conditions").dropna(
        subset="attrition_flag"
    )
    design_matrix = np.column_stack([np.ones(len(rows)), rows[list(TERM_WEIGHTS)]])
    labels = rows.attrition_flag.to_numpy(float)
    weights = np.zeros(10)
    for _ in range(25):
        probabilities = 1 / (1 + np.exp(-design_matrix @ weights))
        hessian = (
            design_matrix.T * probabilities * (1 - probabilities)
        ) @ design_matrix
        weights += np.linalg.solve(hessian, design_matrix.T @ (labels - probabilities))

    refit = table(baselines.hazard_refit(spark, sample(0.01)))
    assert list(refit.term) == ["intercept", *TERM_WEIGHTS]
    assert list(refit.rule_weight) == [
        -4.2,
        0.5,
        0.9,
        0.6,
        0.8,
        1.1,
        0.4,
        0.7,
        0.5,
        0.3,
    ]
    assert list(refit.rows_flagged) == list(design_matrix.sum(axis=0))
    assert list(refit.odds_ratio) == pytest.approx(np.exp(weights), rel=1e-3)


def test_hazard_refit_reports_row_counts_when_no_optimum_exists(spark, empty, tmp_path):
    stayer = {
        "employment_sk": 1,
        "employee_id": 1,
        "attrition_flag": False,
        "tenure_months": 1,
    }
    folder = write_warehouse(
        tmp_path, dim_employee=[{"employee_id": 1}], fact_employment=[stayer]
    )
    assert (
        list(table(baselines.hazard_refit(spark, folder)).rows_flagged)
        == [1, 1] + [0] * 8
    )
    assert list(table(baselines.hazard_refit(spark, empty)).rows_flagged) == [0] * 10


def test_approx_quantiles_are_within_rank_error(spark, sample, empty):
    training_frame = run_sql_definition(sample(0.1), "training_frame")
    estimates = collect_tuples(profiling.approx_feature_quantiles(spark, sample(0.1)))
    assert len(estimates) == 25
    for name, percentile, count, estimate in estimates:
        values = training_frame[name].dropna()
        min_rank = (values < estimate).sum() + 1
        max_rank = (values <= estimate).sum()
        tolerance = count / 1000 + 1
        assert count == len(values) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance
    null_estimates_df = profiling.approx_feature_quantiles(spark, empty).select(
        "value_count", "estimate"
    )
    assert collect_tuples(null_estimates_df) == [(0, None)] * 25
