"""Test physical plans for skew handling, predicate pushdown and pruning."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tenurescope.operators import hierarchy, ranking
from tenurescope.operators.joins import lookup_join, salted_join
from tenurescope.operators.merging import init_target_tables
from tenurescope.operators.profiles import (
    filter_current_pay_rows,
    current_staff,
    join_snapshots_with_pay,
)
from tenurescope.operators.star import star_join
from tenurescope.plans.reporting import attrition, views
from tenurescope.settings import REPORT_DATE
from tenurescope.sources.warehouse import Warehouse
from tests.support import (
    SCALED_DOWN_CONF,
    configured,
    get_max_task_share,
    get_query_plan,
    collect_sorted_rows,
)


@pytest.fixture
def skewed(spark):
    """Yield a 60,000-row DataFrame in which a third of the rows have key 0."""
    with configured(spark, SCALED_DOWN_CONF):
        key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 5000 + 1)
        yield spark.range(60_000, numPartitions=12).withColumn("key", key)


def test_lookup_join_splits_hot_key_with_derived_lookup(skewed):
    lookup_df = skewed.groupBy("key").count()
    assert get_max_task_share(skewed.join(lookup_df, "key")) > 1 / 3
    assert get_max_task_share(lookup_join(skewed, lookup_df, "key")) < 0.1


def test_star_join_splits_skewed_manager_key(spark, skewed):
    employees_df = spark.range(5001).selectExpr(
        "id AS employee_id", "'' AS full_name", "'' AS job_level"
    )
    snapshots_df = skewed.withColumnRenamed("key", "manager_id")
    assert (
        get_max_task_share(
            star_join(SimpleNamespace(employees=employees_df), snapshots_df, "manager")
        )
        < 0.1
    )


def test_ancestor_join_splits_skewed_ancestor_key(skewed):
    paths_df = skewed.toDF("employee_id", "reach")
    assert get_max_task_share(hierarchy._join_ancestor(paths_df, paths_df)) < 0.1


def test_salted_join_distributes_hot_key_without_aqe(spark, skewed):
    dim_df = spark.range(4000).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("twice")
    )
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        salted_df = salted_join(skewed, dim_df, "key", "id", broadcast_rows=3999)
        assert (
            "Broadcast" not in get_query_plan(salted_df)
            and get_max_task_share(salted_df) < 0.1
        )
        assert collect_sorted_rows(salted_df) == collect_sorted_rows(
            skewed.join(dim_df, "key")
        )
        assert "Broadcast" in get_query_plan(salted_join(skewed, dim_df, "key", "id"))


def test_ranking_distributes_hot_key_across_tasks(skewed):
    ranked_df = ranking.with_row_number(skewed, ["key"], ["id"], "rank")
    assert get_max_task_share(ranked_df) < 0.15
    assert ranked_df.filter("key = 0 AND rank = id / 3 + 1").count() == 20_000
    assert (
        get_max_task_share(
            ranking.assign_sequential_keys(skewed, ["key", "id"], "number")
        )
        < 0.1
    )


def test_latest_applies_partial_window_group_limit_before_shuffle(skewed):
    plan = get_query_plan(ranking.latest(skewed, ["key"], ["id"]))
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan)


def test_regretted_attrition_pushes_down_filter_and_prunes_columns(spark, sample):
    plan = get_query_plan(
        attrition.regretted_attrition(spark, sample(0.01)), "formatted"
    )
    assert "EqualTo(attrition_flag,true)" in plan
    assert (
        "<department_id:bigint,attrition_flag:boolean,regretted_attrition_flag:boolean>"
        in plan
    )


def test_current_staff_pushes_down_latest_month_filter(spark, sample):
    plan = get_query_plan(
        current_staff(Warehouse(spark, sample(0.01)), REPORT_DATE), "formatted"
    )
    assert "EqualTo(snapshot_date_id,60)" in plan


def test_current_staff_scans_only_latest_fact_partition(spark, sample, target):
    tables = init_target_tables(
        Warehouse(spark, sample(0.001)), target, "fact_employment"
    )
    staff_df = current_staff(
        Warehouse(spark, sample(0.001), overlay=tables), REPORT_DATE
    )
    assert re.search(
        r"PartitionFilters: .*part#\d+ = 60", get_query_plan(staff_df, "formatted")
    )
    assert {
        re.search(r"part=\w+", f)[0] for f in staff_df.inputFiles() if target in f
    } == {"part=60"}


def test_employee_filter_is_pushed_down_to_fact_and_compensation_scans(spark, sample):
    employee_df = views.vw_high_risk_employees(spark, sample(0.01)).filter(
        "employee_id = 8"
    )
    pushdown_pattern = r"(\w+)\.parquet]\nPushedFilters: .*EqualTo\(employee_id,8\)"
    filtered_tables = re.findall(
        pushdown_pattern, get_query_plan(employee_df, "formatted")
    )
    assert {"fact_employment", "dim_compensation"} <= set(filtered_tables)


def test_pay_join_does_not_shuffle_department_and_store_attributes(spark, messy):
    wh = Warehouse(spark, messy)
    broadcast_dims = {
        "departments": F.broadcast(wh.departments),
        "stores": F.broadcast(wh.stores),
    }
    tables = SimpleNamespace(
        is_bucketed=False, employees=wh.employees, **broadcast_dims
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_query_plan(
            join_snapshots_with_pay(tables, wh.fact, filter_current_pay_rows(wh)),
            "formatted",
        )
    [shuffled_columns] = re.findall(r"\) Exchange\nInput (.*employment_sk.*)", plan)
    assert not re.search("dept_tier|region|store_format", shuffled_columns)
