"""Test report options, ordering and SQL access. See test_sql_definitions.py for value checks."""

from datetime import date

from tenurescope.plans.planning import headcount
from tenurescope.plans.reporting import attrition, risk, views
from tenurescope.sources.table_set import TableSet
from tests.support import (
    get_sql_definitions,
    collect_sorted_rows,
    run_sql,
    collect_tuples,
    write_warehouse,
)


def test_hotspots_enforce_min_team_size_and_break_ties_by_manager_id(spark, tmp_path):
    teams = {manager: range(4 if manager == 1 else 5) for manager in range(1, 24)}
    fact_rows = [
        {
            "employment_sk": m * 10 + n,
            "employee_id": n,
            "manager_id": m,
            "attrition_flag": True,
        }
        for m, members in teams.items()
        for n in members
    ]
    managers = [{"employee_id": manager} for manager in teams]
    warehouse_dir = write_warehouse(
        tmp_path, dim_employee=managers, fact_employment=fact_rows
    )
    assert [
        row[0]
        for row in collect_tuples(attrition.manager_hotspots(spark, warehouse_dir))
    ] == [*range(2, 22)]
    top_two_df = attrition.manager_hotspots(
        spark, warehouse_dir, min_team_size=4, managers=2
    )
    assert [row[0] for row in collect_tuples(top_two_df)] == [1, 2]


def test_risk_segments_sort_by_flag_count_desc_then_engagement_asc(spark, messy):
    rows = collect_tuples(
        risk.risk_segments(spark, messy).select("risk_flag_count", "engagement_score")
    )
    sort_keys = [(-flag_count, score is None, score or 0) for flag_count, score in rows]
    assert sort_keys == sorted(sort_keys)


def test_high_risk_view_can_filter_to_current_staff(spark, messy):
    current_df = views.vw_high_risk_employees(spark, messy, current_only=True)
    expected = run_sql(messy, get_sql_definitions()["current_staff"]).select(
        current_df.columns
    )
    assert collect_sorted_rows(current_df) == collect_sorted_rows(expected)


def test_publishing_replaces_views_from_previous_report_date(spark, messy):
    def get_max_days_since_raise(report_date):
        views.publish_reporting_views(spark, messy, report_date)
        return spark.sql(
            "SELECT max(days_since_last_raise) FROM vw_high_risk_employees"
        ).first()[0]

    assert (
        get_max_days_since_raise(date(2026, 4, 11))
        - get_max_days_since_raise(date(2026, 4, 1))
        == 10
    )


def test_parameterized_report_prevents_sql_injection(spark, messy):
    # Synthetic SQL injection payload for this test.
    payload = "x' OR '1' = '1'; DROP VIEW dim_store -- ${spark.master} {0} :region"
    sql = "SELECT :region AS asked, count(*) AS stores FROM dim_store WHERE region = :region"
    for region, store_count in [("North", 2), (payload, 0)]:
        report_df = views.parameterized_sql_report(
            spark, messy, sql, {"region": region}
        )
        assert collect_tuples(report_df) == [(region, store_count)]
    assert views.parameterized_sql_report(
        spark, messy, parameters={"tier": payload}
    ).isEmpty()


def test_approx_headcount_is_within_tolerance_and_sketches_stay_small(
    spark, sample, messy, target
):
    exact_sql = """
        SELECT grouping(cal_year, region), cal_year, region, count(*), count(DISTINCT employee_id)
        FROM fact_employment JOIN dim_date ON date_id = snapshot_date_id
        JOIN dim_store USING (store_id)
        WHERE employee_id IS NOT NULL GROUP BY CUBE (cal_year, region)
    """
    for warehouse_dir in (messy, sample(0.1)):
        estimates = collect_sorted_rows(
            headcount.approx_distinct_headcount(spark, warehouse_dir, target)
        )
        for actual, expected in zip(
            estimates,
            collect_sorted_rows(run_sql(warehouse_dir, exact_sql)),
            strict=True,
        ):
            assert actual[:-1] == expected[:-1]
            assert abs(actual[-1] - expected[-1]) <= max(3, 0.05 * expected[-1])
    sketches_df = TableSet(spark, target).read(headcount.SKETCHES_TABLE)
    assert (
        max(len(sketch) for (sketch,) in collect_tuples(sketches_df.select("people")))
        < 17_000
    )
