"""Test that training and scoring avoid recomputation and match MLlib's results exactly."""

from decimal import Decimal
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark import StorageLevel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import functions as F

from tenurescope.functions.risk import probability_tier
from tenurescope.operators.profiles import with_pay_features
from tenurescope.operators.star import labelled_rows
from tenurescope.plans.modeling import training
from tenurescope.plans.modeling.features import (
    PreprocessingState,
    select_model_inputs,
    training_rows,
)
from tenurescope.plans.modeling.forest import ExitModel, ForestSettings
from tenurescope.plans.modeling.splits import StratifiedHoldout
from tenurescope.settings import REPORT_DATE
from tenurescope.sources.schema import DECIMAL_2DP
from tenurescope.sources.scratch import materialize
from tenurescope.sources.table_set import TableSet
from tenurescope.sources.warehouse import Warehouse
from tests.messy import SMALL_FOREST
from tests.support import configured, get_query_plan, collect_sorted_rows


@pytest.fixture(scope="module")
def labelled(spark, messy):
    return materialize(
        labelled_rows(training_rows(Warehouse(spark, messy), REPORT_DATE))
    )


@pytest.fixture(scope="module")
def preparation(labelled):
    return PreprocessingState.fit(labelled)


@pytest.mark.parametrize("depth", [0, 10])
def test_scoring_unsorted_batches_matches_mllib_probabilities(
    spark, labelled, preparation, depth
):
    model = ExitModel.train(
        labelled, preparation, ForestSettings(trees=12, max_depth=depth)
    )
    non_finite_values = {
        "engagement_score": F.lit(float("nan")),
        "tenure_months": F.lit(float("-inf")),
    }
    input_df = labelled.union(labelled.withColumns(non_finite_values))
    scored_df = model.score(input_df)
    assert "ArrowEvalPython" in get_query_plan(
        scored_df
    ) and "Sort " not in get_query_plan(scored_df)
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}):
        predictions = model.as_pipeline().transform(scored_df).collect()
    assert len(predictions) == input_df.count()
    assert [row.attrition_probability for row in predictions] == [
        row.probability[1] for row in predictions
    ]


def test_training_job_reuses_materialized_extract_for_scoring(
    spark, messy, monkeypatch
):
    training_rows_spy = Mock(wraps=training_rows)
    monkeypatch.setattr(training, "training_rows", training_rows_spy)
    monkeypatch.setattr(
        training, "STANDARD_FOREST", ForestSettings(trees=3, max_depth=3)
    )
    first_run_rows = collect_sorted_rows(training.forest_predictions(spark, messy))
    assert first_run_rows and training_rows_spy.call_count == 1
    assert (
        collect_sorted_rows(training.forest_predictions(spark, messy)) == first_run_rows
    )


def test_tenth_tree_level_adds_one_job_and_no_checkpoint(spark, labelled, preparation):
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()

    def count_forest_jobs(depth):
        sc.setLocalProperty("spark.jobGroup.id", f"depth {depth}")
        try:
            model = ExitModel.train(labelled, preparation, ForestSettings(30, depth))
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        assert max(tree.depth for tree in model.forest.trees) == depth
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(f"depth {depth}"))
        return sum(
            "RandomForest.scala" in tracker.getStageInfo(max(j.stageIds)).name
            for j in jobs
        )

    assert count_forest_jobs(10) == count_forest_jobs(9) + 1


def test_training_data_is_cached_only_during_fit(labelled, preparation, monkeypatch):
    original_fit = RandomForestClassifier.fit
    fit_calls = []

    def fit_spy(classifier, train_df):
        fit_calls.append((classifier, train_df, train_df.storageLevel))
        return original_fit(classifier, train_df)

    monkeypatch.setattr(RandomForestClassifier, "fit", fit_spy)
    forest = ExitModel.train(labelled, preparation, SMALL_FOREST).forest
    [(classifier, train_df, fit_storage_level)] = fit_calls
    assert fit_storage_level.useDisk and train_df.storageLevel == StorageLevel.NONE
    assert forest.toDebugString == original_fit(classifier, train_df).toDebugString


def assert_stored_compactly(df):
    physical_types = {
        c.name: c.physical_type for c in pq.read_metadata(df.inputFiles()[0]).schema
    }
    assert physical_types["pay_band_position"] == "INT64"
    assert not {"department_name", "regretted_attrition_flag"} & physical_types.keys()


def test_compact_and_full_extracts_train_same_forest(spark, messy, monkeypatch, target):
    warehouse = Warehouse(spark, messy)
    train_spy = Mock(wraps=training._train)
    settings = ForestSettings(trees=4, max_depth=5)
    monkeypatch.setattr(training, "_train", train_spy)
    monkeypatch.setattr(training, "STANDARD_FOREST", settings)
    model = training.load_saved_model(warehouse, None, REPORT_DATE)
    assert_stored_compactly(train_spy.call_args.args[0])
    full_df = materialize(training_rows(warehouse, REPORT_DATE))
    expected_model, _ = train_spy(full_df, settings, TableSet(spark, target))
    assert collect_sorted_rows(model.score(full_df)) == collect_sorted_rows(
        expected_model.score(full_df)
    )


@pytest.mark.parametrize("sign", [1, -1])
def test_compact_extract_preserves_extreme_pay_band_position(labelled, sign):
    extreme_amount = sign * Decimal("9999999999.99")
    cent = sign * Decimal("0.01")
    pay_values = {
        "monthly_salary": extreme_amount,
        "pay_band_min": -extreme_amount,
        "pay_band_max": cent - extreme_amount,
    }
    pay_columns = {
        name: F.lit(v).cast(DECIMAL_2DP)
        for name, v in {**pay_values, "hourly_rate": None}.items()
    }
    input_df = labelled.limit(1).withColumns(
        {**pay_columns, "effective_date": F.lit(REPORT_DATE)}
    )
    materialized_df = materialize(
        select_model_inputs(with_pay_features(input_df, REPORT_DATE))
    )
    assert materialized_df.first().pay_band_position == 13 * extreme_amount / cent


def test_saved_model_is_evaluated_on_compact_extract(
    spark, messy, messy_model, monkeypatch
):
    predict_spy = Mock(wraps=training._predict)
    monkeypatch.setattr(training, "_predict", predict_spy)
    calibration_df = training.risk_tier_calibration(spark, messy, messy_model)
    assert_stored_compactly(predict_spy.call_args.args[2])
    holdout_df = (
        TableSet(spark, messy_model).read("predictions").filter("split_name = 'test'")
    )
    tier = probability_tier(F.col("attrition_probability"))
    expected_df = holdout_df.groupBy(tier).agg(F.count("*"), F.sum("label"))
    assert collect_sorted_rows(
        calibration_df.select("probability_tier", "test_rows", "exits")
    ) == collect_sorted_rows(expected_df)


@pytest.fixture
def keyed(spark):
    key_exprs = ["id AS employment_sk", "7L AS compensation_id"]
    return spark.range(1000, numPartitions=2).selectExpr(
        *key_exprs, "int(id % 10 = 0) AS label"
    )


def test_holdout_fit_scans_input_twice(spark, keyed):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    holdout = StratifiedHoldout.fit(keyed.mapInArrow(count_rows, keyed.schema))
    assert rows_read.value == 2 * 1000
    test_df = keyed.filter(holdout.split_name() == "test")
    assert collect_sorted_rows(test_df.groupBy("label").count()) == [(0, 180), (1, 20)]


def test_holdout_breaks_random_draw_ties_by_key(keyed):
    label, draw, employment_sk, compensation_id = StratifiedHoldout.fit(
        keyed
    ).last_test_rows[0]
    cutoff_keys = [
        (employment_sk - 1, compensation_id + 1),
        (employment_sk, compensation_id - 1),
        (employment_sk, compensation_id),
        (employment_sk + 1, compensation_id - 1),
    ]
    split_columns = [
        StratifiedHoldout([[label, draw, *key]]).split_name() for key in cutoff_keys
    ]
    boundary_df = keyed.filter(F.col("employment_sk") == employment_sk)
    assert tuple(boundary_df.select(split_columns).first()) == (
        "train",
        "train",
        "test",
        "test",
    )
