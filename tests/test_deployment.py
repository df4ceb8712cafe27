"""Test warehouse deployment: catalog tables, views, bucketing and data skipping."""

import re
from collections import Counter
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest

from tenurescope.plans.loading.deployment import (
    _measure,
    compute_bucket_count,
    warehouse_deployment,
)
from tenurescope.plans.loading.increments import fact_append
from tenurescope.plans.modeling.features import training_frame
from tenurescope.plans.reporting.lasting_views import (
    attach_warehouse,
    build_view_queries,
)
from tenurescope.plans.reporting.risk import risk_segments
from tenurescope.plans.reporting.views import vw_high_risk_employees
from tenurescope.settings import REPORT_DATE
from tenurescope.sources import catalog
from tenurescope.sources.layout import write_partitioned
from tenurescope.sources.schema import WAREHOUSE_TABLES
from tenurescope.sources.warehouse import Warehouse
from tests.support import (
    SCALED_DOWN_CONF,
    append_parquet_file,
    assert_matches_definition,
    calendar,
    configured,
    export,
    get_max_task_share,
    get_query_plan,
    collect_sorted_rows,
    count_scanned_rows,
    file_split_conf,
    collect_stage_metrics,
    collect_tuples,
    write_warehouse,
)

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def create_session_for_database(spark, database):
    session = spark.newSession()
    session.catalog.setCurrentDatabase(database)
    return session


@pytest.fixture(scope="module")
def deployed(spark, messy, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("deployed") / "it's here")
    warehouse_deployment(spark, messy, folder, database="messy", buckets=8)
    return folder


@pytest.fixture(scope="module")
def dashboard(spark, deployed):
    return create_session_for_database(spark, "messy")


@pytest.mark.parametrize("name", WAREHOUSE_TABLES)
def test_table_preserves_rows_types_and_comments(spark, messy, dashboard, name):
    assert collect_sorted_rows(dashboard.table(name)) == collect_sorted_rows(
        Warehouse(spark, messy).table(name)
    )
    expected_columns = [
        (field.name, field.dataType.simpleString(), field.metadata["comment"])
        for field in WAREHOUSE_TABLES[name]
    ]
    assert collect_tuples(dashboard.sql(f"DESCRIBE {name}")) == expected_columns


@pytest.mark.parametrize("name", build_view_queries(REPORT_DATE))
def test_view_matches_sql_definition(messy, dashboard, name):
    assert_matches_definition(dashboard.table(name), name, messy)


@pytest.mark.parametrize("job", [risk_segments, vw_high_risk_employees, training_frame])
def test_bucketed_employee_and_compensation_joins_avoid_shuffle(
    spark, messy, deployed, job
):
    shuffle_pattern = r"Exchange hashpartitioning\(employee_id"
    with configured(spark, NO_BROADCAST_CONF):
        assert re.search(shuffle_pattern, get_query_plan(job(spark, messy)))
        plan = get_query_plan(result_df := job(spark, deployed))
        assert plan.count("Bucketed: true") >= 3 and not re.search(
            shuffle_pattern, plan
        )
        assert_matches_definition(result_df, job.__name__, messy)


def test_employee_and_month_filters_prune_fact_scan(dashboard):
    fact_df = dashboard.table("fact_employment")
    view_df = dashboard.table("vw_high_risk_employees")
    employee_id = (
        view_df.groupBy("employee_id")
        .count()
        .orderBy("count", "employee_id")
        .first()[0]
    )
    date_id = dashboard.table("dim_date").first().date_id
    employee_df = view_df.filter(f"employee_id = {employee_id}")
    month_filter = f"snapshot_date_id = {date_id}"
    assert 0 < count_scanned_rows(employee_df, "overtime_hours") < fact_df.count() / 8
    assert (
        count_scanned_rows(fact_df.filter(month_filter), "overtime_hours")
        == fact_df.filter(month_filter).count()
    )


def test_measuring_all_tables_and_views_lists_each_file_once(spark, dashboard):
    names = [*WAREHOUSE_TABLES, *build_view_queries(REPORT_DATE)]
    file_count = sum(
        len(dashboard.table(name).inputFiles()) for name in WAREHOUSE_TABLES
    )
    files_discovered = (
        spark._jvm.org.apache.spark.metrics.source.HiveCatalogMetrics.METRIC_FILES_DISCOVERED()
    )
    initial_count = files_discovered.getCount()
    stats = _measure(spark, "messy", names)
    assert files_discovered.getCount() - initial_count == file_count
    assert [row_count for _, row_count, _ in stats] == [
        dashboard.table(name).count() for name in names
    ]


def test_regretted_attrition_and_cost_views_are_measured_in_one_pass(spark, deployed):
    def count_input_rows(*names):
        stages = collect_stage_metrics(spark, lambda: _measure(spark, "messy", names))
        return sum(stage.inputRecords() for stage in stages)

    with configured(spark, NO_BROADCAST_CONF):
        single_view_count = count_input_rows("vw_regretted_attrition")
        assert (
            0
            < count_input_rows("vw_regretted_attrition", "vw_cost_of_attrition")
            == single_view_count
        )


def test_writing_fact_table_reads_each_month_once(spark, tmp_path, target):
    folder = write_warehouse(tmp_path, dim_date=calendar(2025, 11, 2))
    for month in (1, 2):
        snapshots = [
            {
                "employment_sk": 2 * n + month,
                "employee_id": n,
                "snapshot_date_id": month,
            }
            for n in range(500)
        ]
        append_parquet_file(folder, "fact_employment", snapshots)
    with mock.patch(f"{_measure.__module__}._measure", return_value=[(0, 0, 0)] * 15):
        stages = collect_stage_metrics(
            spark,
            lambda: warehouse_deployment(
                spark, folder, target, database="once", buckets=4
            ),
        )
    assert 1000 <= sum(stage.inputRecords() for stage in stages) < 1100
    assert (
        create_session_for_database(spark, "once").table("fact_employment").count()
        == 1000
    )


@pytest.mark.parametrize(("months", "rows_before"), [(2, 3), (0, 5)])
def test_undated_orphaned_and_duplicate_snapshots_are_written(
    spark, tmp_path, months, rows_before
):
    snapshots = [
        {"employment_sk": 1, "snapshot_date_id": month}
        for month in (1, 2, 2, None, 1023)
    ]
    folder = write_warehouse(
        tmp_path, dim_date=calendar(2025, 11, months), fact_employment=snapshots
    )
    report = collect_sorted_rows(
        warehouse_deployment(spark, folder, database="odd_rows")
    )
    assert ("fact_employment", "table", 17, rows_before, 5, 0, 0) in report


def test_skewed_partition_and_bucket_is_written_by_many_tasks(spark, target):
    skewed_df = spark.range(60_000, numPartitions=12).selectExpr(
        "id",
        "if(id % 2 = 0, 0, id) AS employee_id",
        "string(if(id % 2 = 0, 0, id % 20)) AS part",
    )
    with configured(spark, SCALED_DOWN_CONF):
        write_partitioned(skewed_df, target, buckets=2)
    rows_per_task = Counter()
    for path in Path(target).glob("*/part-*.parquet"):
        rows_per_task[path.name.split("-")[1]] += pq.read_metadata(path).num_rows
    assert rows_per_task.total() == 60_000 and max(rows_per_task.values()) < 6000


def test_high_risk_view_distributes_skewed_team_across_tasks(spark, tmp_path, target):
    employee_ids = range(1, 401)
    team_keys = {"department_id": 1, "store_id": 1, "manager_id": 1}
    folder = write_warehouse(
        tmp_path,
        dim_date=calendar(2025, 11, 2),
        dim_department=[{"department_id": 1}],
        dim_store=[{"store_id": 1}],
        dim_employee=[
            {"employee_id": n, "full_name": f"Person {n}"} for n in employee_ids
        ],
        dim_compensation=[
            {"compensation_id": n, "employee_id": n, "is_current": True}
            for n in employee_ids
        ],
        fact_employment=[
            {
                "employment_sk": 2 * n + month,
                "employee_id": n,
                "snapshot_date_id": month,
            }
            | {"is_active": True, **team_keys}
            for n in employee_ids
            for month in (1, 2)
        ],
    )
    warehouse_deployment(spark, folder, target, database="one_team")
    session = create_session_for_database(spark, "one_team")
    with configured(session, NO_BROADCAST_CONF | file_split_conf("128m")):
        view_name = vw_high_risk_employees.__name__
        for view_df in (
            vw_high_risk_employees(session, folder),
            session.table(view_name),
        ):
            assert get_max_task_share(view_df) < 0.3
            assert_matches_definition(view_df, view_name, folder)


def test_views_reflect_loads_and_can_be_restored_from_folder(spark, tmp_path, target):
    def get_monthly_headcounts():
        trend_df = create_session_for_database(spark, "shop").table(
            "vw_monthly_attrition_by_dept"
        )
        return [
            count
            for _, count in collect_sorted_rows(
                trend_df.select("snapshot_month", "headcount")
            )
        ]

    snapshot = {"employee_id": 1, "department_id": 1}
    folder = write_warehouse(
        tmp_path,
        dim_date=calendar(2025, 11, 2),
        dim_department=[{"department_id": 1}],
        fact_employment=[
            {"employment_sk": n, "snapshot_date_id": n, **snapshot} for n in (1, 2)
        ],
        csv_records=export(fact_employment=["3,2,2,1" + "," * 13]),
    )
    report = collect_sorted_rows(
        warehouse_deployment(spark, folder, target, database="shop")
    )
    assert (
        "fact_employment",
        "table",
        17,
        1,
        2,
        0,
        0,
    ) in report and get_monthly_headcounts() == [1, 1]
    fact_append(spark, folder, target)
    assert get_monthly_headcounts() == [1, 2]

    spark.sql("DROP DATABASE shop CASCADE")
    assert len(attach_warehouse(spark, target)) == 15 and get_monthly_headcounts() == [
        1,
        2,
    ]
    assert (
        collect_sorted_rows(
            warehouse_deployment(spark, folder, target, database="shop")
        )
        == report
    )
    assert get_monthly_headcounts() == [1, 1]
    with pytest.raises(ValueError, match="in place"):
        warehouse_deployment(spark, folder, folder)


def test_managed_table_with_same_name_is_not_replaced(spark):
    spark.sql("CREATE DATABASE theirs")
    spark.range(3).write.saveAsTable("theirs.report")
    with pytest.raises(ValueError, match="managed tables"):
        catalog.register_tables_and_views(
            spark, "theirs", {}, {"report": "SELECT 1 AS one"}
        )
    assert spark.table("theirs.report").count() == 3


def test_bucket_count_scales_with_fact_size_and_is_zero_for_hot_key(spark):
    assert (
        compute_bucket_count(
            spark.range(9000).selectExpr("id % 900 AS employee_id"), 100
        )
        == 128
    )
    assert (
        compute_bucket_count(
            spark.range(9000).selectExpr("least(id, 6000) AS employee_id"), 100
        )
        == 0
    )


def test_bucket_is_small_enough_to_sort_in_one_task(spark):
    num_rows = 34_000_000
    num_buckets = compute_bucket_count(
        spark.range(num_rows).selectExpr("id % 1000 AS employee_id")
    )
    assert num_rows / num_buckets <= 3_000_000


def test_write_parallelism_scales_with_bucket_count(spark, target):
    with configured(spark, {"spark.sql.shuffle.partitions": "2"}):
        write_partitioned(spark.range(6400).toDF("employee_id"), target, buckets=16)
    rows_per_task = Counter()
    for path in Path(target).glob("part-*.parquet"):
        rows_per_task[path.name.split("-")[1]] += pq.read_metadata(path).num_rows
    assert rows_per_task.total() == 6400 and max(rows_per_task.values()) <= 6400 / 16
