"""End-to-end tests for the month-end job's result, persisted tables and restart behaviour."""

import csv
from pathlib import Path

import duckdb
import pytest

from tenurescope.plans.loading.deployment import warehouse_deployment
from tenurescope.plans.modeling.scoring import monthly_risk_scoring
from tenurescope.plans.reporting.lasting_views import build_view_queries
from tenurescope.plans.reporting.teams import (
    incremental_manager_hotspots,
    refresh_team_summaries,
)
from tenurescope.plans.upkeep.month_end import SCORE_EXPORT_NAME, month_end_run
from tenurescope.settings import REPORT_DATE
from tenurescope.sources.schema import SCHEMAS, WAREHOUSE_TABLES
from tenurescope.sources.table_set import TableSet
from tenurescope.sources.warehouse import Warehouse
from tests.messy import generate_messy_tables
from tests.support import (
    append_parquet_file,
    assert_same_rows,
    calendar,
    get_sql_definitions,
    read_rows,
    collect_sorted_rows,
    stopped_before_publishing,
    collect_tuples,
    write_warehouse,
)

# Chains each step's SQL definition, applying it to the tables produced by the previous step.
MONTH_END_SQL = """
    CREATE TABLE earlier AS {current_staff};
    UPDATE fact_employment AS f
    SET overtime_hours = c.overtime_hours, pto_hours_used = c.pto_hours_used,
        performance_rating = c.performance_rating, attrition_flag = c.attrition_flag
    FROM ({fact_correction_merge}) AS c WHERE f.employment_sk = c.employment_sk;
    CREATE TABLE merged AS {pay_history_merge};
    DELETE FROM dim_compensation;
    INSERT INTO dim_compensation FROM merged;
    CREATE TABLE closed AS {snapshot_month_close};
    INSERT INTO dim_date (date_id, full_date)
    SELECT (SELECT max(date_id) FROM dim_date) + n, make_date(2026, n, 1) FROM range(1, 4) AS t(n);
    INSERT INTO fact_employment BY NAME
    SELECT closed.* EXCLUDE (snapshot_month), department_id, store_id, manager_id,
           date_id AS snapshot_date_id, true AS is_active
    FROM closed JOIN dim_employee USING (employee_id) JOIN dim_date ON full_date = snapshot_month;
    SELECT employee_id, earlier.risk_tier, later.employment_sk, later.pay_band_position::DOUBLE,
           later.risk_tier
    FROM earlier FULL JOIN ({current_staff}) AS later USING (employee_id)
    ORDER BY employee_id
"""


@pytest.fixture
def shop(tmp_path):
    """Write a warehouse with five December employees and a new hire.

    The HR feed includes two exits and one pay raise.
    """

    def build_message(employee_id, kind, effective_date, **payload):
        common_fields = {
            "employee_id": employee_id,
            "effective_date": effective_date,
            "received_at": "2026-03-30",
        }
        return {"feed_id": employee_id, "kind": kind, **common_fields, **payload}

    org_keys = {"department_id": 1, "store_id": 1, "manager_id": 1}
    hire_dates = {n: "2026-02-15" if n == 6 else "2020-01-01" for n in range(1, 7)}
    employee_fields = {
        **org_keys,
        "employment_type": "Hourly",
        "commute_distance_km": 30,
    }
    pay_fields = {
        "effective_date": "2025-10-01",
        "pay_rate": 15,
        "pay_band_min": 10,
        "pay_band_max": 20,
    }
    snapshot_fields = {
        **org_keys,
        "snapshot_date_id": 1,
        "is_active": True,
        "attrition_flag": False,
    }
    return write_warehouse(
        tmp_path,
        dim_date=calendar(2025, 12, 1),
        dim_department=[{"department_id": 1, "department_name": "Tills"}],
        dim_store=[{"store_id": 1}],
        dim_employee=[
            {"employee_id": n, "hire_date": hire_date, **employee_fields}
            for n, hire_date in hire_dates.items()
        ],
        dim_compensation=[
            {"compensation_id": n, "employee_id": n, "is_current": True, **pay_fields}
            for n in hire_dates
        ],
        fact_employment=[
            {
                "employment_sk": n,
                "employee_id": n,
                "overtime_hours": 20 * (n == 3),
                **snapshot_fields,
            }
            for n in range(1, 6)
        ],
        hr_feed=[
            build_message(1, "raise", "2026-02-01", raise_factor=1.2),
            build_message(2, "measures", "2026-03-05", overtime_hours=20),
            build_message(4, "measures", "2025-12-05", attrition_flag=True),
            build_message(5, "measures", "2026-02-05", attrition_flag=True),
        ],
    )


@pytest.mark.parametrize("is_deployed", [False, True])
def test_each_step_uses_previous_step_output(
    spark, shop, messy_model, target, is_deployed
):
    if is_deployed:
        warehouse_deployment(spark, shop, target)
        incremental_manager_hotspots(spark, shop, target)
    tier_changes = collect_sorted_rows(month_end_run(spark, shop, target, messy_model))
    assert [row[:-1] for row in tier_changes] == [
        (1, "Low", 8, 0.8, "Low", "same"),
        (2, "Low", 11, 0.5, "Medium", "up"),
        (3, "Medium", 14, 0.5, "Low", "down"),
        (4, "Low", None, None, None, "removed"),
        (5, "Low", None, None, None, "removed"),
        (6, None, 17, 0.5, "Low", "added"),
    ]
    assert collect_tuples(
        Warehouse(spark, target).interviews.select("employee_id")
    ) == [(5,)]
    trend_sql = "SELECT headcount, exits FROM vw_monthly_attrition_by_dept ORDER BY snapshot_month"
    assert collect_tuples(spark.sql(trend_sql)) == [(5, 1), (4, 0), (4, 1), (4, 0)]
    dashboard_session = spark.newSession()
    for name in build_view_queries(REPORT_DATE):
        assert collect_sorted_rows(
            dashboard_session.table(name)
        ) == collect_sorted_rows(spark.table(name))
    assert Warehouse(spark, target).is_bucketed == is_deployed
    assert refresh_team_summaries(TableSet(spark, target)) != is_deployed

    scores = collect_sorted_rows(
        monthly_risk_scoring(spark, target, model_folder=messy_model)
    )
    assert {row[0]: row[-1] for row in tier_changes} == {s[0]: s[3] for s in scores} | {
        4: None,
        5: None,
    }
    paths = Path(TableSet(spark, target).artifact(SCORE_EXPORT_NAME)).glob("*.csv")
    csv_rows = [
        row for path in paths for row in csv.DictReader(path.read_text().splitlines())
    ]
    exported_tiers = {
        int(row["employee_id"]): row["probability_tier"] or None for row in csv_rows
    }
    assert exported_tiers == {score[0]: score[4] for score in scores}


def test_risk_tiers_match_chained_sql_definitions(spark, sample, messy_model):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.sql(
                f"CREATE TABLE {name} AS FROM '{sample(0.01)}/{name}.parquet'"
            )
        expected = connection.sql(
            MONTH_END_SQL.format(**get_sql_definitions())
        ).fetchall()
    tier_changes = collect_sorted_rows(
        month_end_run(spark, sample(0.01), model_folder=messy_model)
    )
    assert_same_rows([row[:5] for row in tier_changes], expected)
    assert all((row[5] == "removed") == (row[6] is None) for row in tier_changes)


def test_in_place_interruptions_and_reruns_match_single_clean_run(
    spark, messy, messy_model, tmp_path, target
):
    def run_and_collect(source_folder, target_folder):
        tier_changes = collect_sorted_rows(
            month_end_run(spark, source_folder, target_folder, messy_model)
        )
        return tier_changes, [
            collect_sorted_rows(Warehouse(spark, target_folder).table(name))
            for name in WAREHOUSE_TABLES
        ]

    folder = write_warehouse(tmp_path, **generate_messy_tables(seed=1))
    for publish_count in (3, 2, 2):
        with stopped_before_publishing(after=publish_count):
            month_end_run(spark, folder, folder, messy_model)
        assert (
            Warehouse(spark, folder).fact.count()
            >= Warehouse(spark, messy).fact.count()
        )
    assert (
        run_and_collect(folder, folder)
        == run_and_collect(folder, folder)
        == run_and_collect(messy, target)
    )


def test_ignores_redelivered_feed_messages_and_applies_new_ones(
    spark, shop, messy_model, target
):
    def append_message(**overrides):
        append_parquet_file(
            shop, "hr_feed", [read_rows(shop, "hr_feed")[0] | overrides]
        )

    with stopped_before_publishing(after=6):
        month_end_run(spark, shop, target, messy_model)
    append_message()
    first_run_rows = collect_sorted_rows(
        month_end_run(spark, shop, target, messy_model)
    )
    assert [row[5] for row in first_run_rows] == [
        "same",
        "up",
        "down",
        "removed",
        "removed",
        "added",
    ]
    table_locations = [
        TableSet(spark, target).locations(name) for name in WAREHOUSE_TABLES
    ]
    append_message()
    assert (
        collect_sorted_rows(month_end_run(spark, shop, target, messy_model))
        == first_run_rows
    )
    assert [
        TableSet(spark, target).locations(name) for name in WAREHOUSE_TABLES
    ] == table_locations

    march_fields = {
        "kind": "measures",
        "effective_date": "2026-03-09",
        "attrition_flag": None,
    }
    append_message(feed_id=9, employee_id=3, overtime_hours=20, **march_fields)
    change_types = [
        row[5]
        for row in collect_sorted_rows(month_end_run(spark, shop, target, messy_model))
    ]
    assert change_types == ["same", "up", "same", "removed", "removed", "added"]
