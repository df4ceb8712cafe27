"""Test that every job with a reference SQL definition returns the same result as that SQL."""

import re
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from datetime import date
from unittest import mock

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from tenurescope.jobs import get_all_jobs
from tests.support import (
    assert_matches_definition,
    assert_same_rows,
    configured,
    get_sql_definitions,
    get_query_plan,
    collect_sorted_rows,
    run_sql,
    collect_tuples,
)

JOBS = {
    name: job for name, job in get_all_jobs().items() if name in get_sql_definitions()
}
ORDERED_JOBS = [
    "monthly_attrition",
    "regretted_attrition",
    "attrition_cost",
    "tenure_cohorts",
]

# Matches Cartesian and nested loop joins, Python UDFs and single-partition sorts.
UNSCALABLE_PLAN_PATTERN = (
    r"Cartesian|NestedLoop|EvalPython|Sort \[.*\n.*Exchange SinglePartition"
)

# Small inputs would otherwise always be broadcast and coalesced into a single partition.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
}

stored_plans = ContextVar("stored_plans")


@contextmanager
def noting_stored_plans():
    """Record the physical plan of every write and checkpoint in the current thread's `stored_plans`."""

    def capture_plan(method):
        def wrapper(df):
            if (plans := stored_plans.get(None)) is not None:
                plans.append(df._jdf.queryExecution().executedPlan().toString())
            return method(df)

        return wrapper

    write = property(capture_plan(DataFrame.write.fget))
    checkpoint = capture_plan(DataFrame.checkpoint)
    with mock.patch.multiple(DataFrame, write=write, checkpoint=checkpoint):
        yield


@pytest.fixture(scope="module", params=["sample", "messy", "empty"])
def runs(request, spark, sample, messy, empty):
    """Return a warehouse directory and a future for each selected job run against it.

    Jobs run four at a time on the shared Spark session.
    """
    warehouse_dir = {"sample": sample(0.01), "messy": messy, "empty": empty}[
        request.param
    ]
    selected_tests = [
        test for test in request.session.items if "runs" in test.fixturenames
    ]
    job_names = sorted({test.callspec.params["name"] for test in selected_tests})

    def run_job(name):
        stored_plans.set([])
        result_df = JOBS[name](spark, warehouse_dir)
        return result_df, result_df.toArrow(), stored_plans.get()

    with configured(spark, CLUSTER_LIKE_CONF if warehouse_dir == messy else {}):
        with noting_stored_plans(), ThreadPoolExecutor(4) as pool:
            return warehouse_dir, {
                name: pool.submit(run_job, name) for name in job_names
            }


@pytest.mark.parametrize("name", JOBS)
def test_job_result_matches_sql_definition(runs, name):
    warehouse_dir, futures = runs
    result_df, arrow_table, intermediate_plans = futures[name].result()
    assert_matches_definition(arrow_table, name, warehouse_dir)
    for plan in [*intermediate_plans, get_query_plan(result_df)]:
        assert not re.search(UNSCALABLE_PLAN_PATTERN, plan)


def test_feature_drift_with_custom_baseline_matches_sql_definition(spark, messy):
    sql = get_sql_definitions()["feature_drift_monitor"].replace(
        "2025-01-01", "2025-10-01"
    )
    expected = collect_sorted_rows(run_sql(messy, sql))
    drift_df = JOBS["feature_drift_monitor"](
        spark, messy, baseline_end=date(2025, 10, 1)
    )
    assert_same_rows(collect_sorted_rows(drift_df), expected)
    assert {has_drifted for *_, has_drifted in expected} == {False, True}


# The drift monitor's default baseline ends before the messy warehouse's calendar begins.
@pytest.mark.parametrize(
    "name", [name for name in JOBS if name != "feature_drift_monitor"]
)
def test_sql_definition_returns_rows_on_messy_warehouse(messy, name):
    assert run_sql(messy, get_sql_definitions()[name]).num_rows > 0


@pytest.mark.parametrize("name", [*ORDERED_JOBS, "manager_hotspots"])
def test_ordered_reports_match_sql_row_order(spark, messy, name):
    assert collect_tuples(JOBS[name](spark, messy)) == collect_tuples(
        run_sql(messy, get_sql_definitions()[name])
    )
