"""Test MLlib pipeline persistence and observed metrics, including under task retries."""

import shutil
import subprocess
import sys
from itertools import groupby
from pathlib import Path

from pyspark.ml import Pipeline, PipelineModel

from tenurescope.plans.modeling.features import serving_features, training_frame
from tenurescope.plans.modeling.profiling import (
    count_missing_values,
    summarize_outcomes,
)
from tenurescope.plans.modeling.scoring import monthly_risk_scoring
from tenurescope.plans.modeling.stages import FeaturePreparer
from tenurescope.plans.modeling.training import (
    PIPELINE_NAME,
    SCORE_EXPORT_NAME,
    tier_distribution,
)
from tenurescope.sources.table_set import TableSet
from tests.support import (
    assert_same_rows,
    get_sql_definitions,
    sort_rows,
    collect_sorted_rows,
    run_sql,
)

# Needs a separate Spark session because the default local master does not retry failed tasks.
FAILING_WRITE_SCRIPT = """
from pyspark import TaskContext
from pyspark.sql import functions as F
from tenurescope.operators.observing import ObservedWrite
from tenurescope.session import start_session
from tenurescope.sources.scratch import materialize

def fail_once_at_the_end(batches):
    yield from batches
    assert TaskContext.get().attemptNumber() > 0

rows = start_session("local[2, 2]").range(100_000).mapInArrow(fail_once_at_the_end, "id long")
written = ObservedWrite(rows, totals=[F.count("*").alias("n"), F.sum("id").alias("total")])
print(materialize(written.rows).count(), *written.report("totals").first())
"""


def test_saved_pipeline_reproduces_scores_standalone(
    spark, messy, messy_model, messy_scores, tmp_path
):
    model_path = shutil.copytree(
        TableSet(spark, messy_model).artifact(PIPELINE_NAME), tmp_path / "alone"
    )
    scored_rows = (
        PipelineModel.load(str(model_path))
        .transform(training_frame(spark, messy))
        .collect()
    )
    assert {(row[0], row[1]): row.probability[1] for row in scored_rows} == messy_scores


def test_saved_estimator_features_match_sql_definition(spark, messy, target):
    Pipeline(stages=[FeaturePreparer()]).save(target)
    training_df = training_frame(spark, messy)
    prepared_rows = (
        Pipeline.load(target).fit(training_df).transform(training_df).collect()
    )
    expected = collect_sorted_rows(
        run_sql(messy, get_sql_definitions()["prepared_rows"]).drop_columns("label")
    )
    assert_same_rows(
        sort_rows((*row[:2], *row.features.tolist()) for row in prepared_rows), expected
    )


def test_observed_metrics_match_full_scan(spark, messy, messy_model):
    tables = TableSet(spark, messy_model)
    training_df = training_frame(spark, messy)
    exported_df = spark.read.csv(tables.artifact(SCORE_EXPORT_NAME), header=True)
    expected_reports = {
        "extract_profile": summarize_outcomes(training_df),
        "extract_null_counts": count_missing_values(training_df),
        "tier_distribution": tier_distribution(exported_df),
    }
    for name, expected_df in expected_reports.items():
        observed_df = tables.read(name).drop("column_count")
        assert observed_df.dtypes == expected_df.dtypes and collect_sorted_rows(
            observed_df
        ) == collect_sorted_rows(expected_df)


def test_observed_metrics_do_not_double_count_retried_tasks():
    command = [sys.executable, "-c", FAILING_WRITE_SCRIPT]
    repo_root = Path(__file__).parents[1]
    result = subprocess.run(
        command, cwd=repo_root, capture_output=True, text=True, timeout=180
    )
    assert result.stdout.split()[-3:] == ["100000", "100000", str(sum(range(100_000)))]
