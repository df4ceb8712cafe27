"""Tests that check reports against hand-calculated results on small warehouses."""

from datetime import date

import pytest

from tenurescope.plans.modeling import baselines, profiling
from tenurescope.plans.planning import headcount
from tenurescope.plans.reporting import attrition, trends, views
from tests.support import (
    assert_same_rows,
    calendar,
    collect_sorted_rows,
    write_warehouse,
)

JANUARY, FEBRUARY, APRIL, JUNE = (date(2025, month, 1) for month in (1, 2, 4, 6))
SNAPSHOT_COLUMNS = "employee_id snapshot_date_id"


def make_numbered_rows(key, columns, *rows, **defaults):
    """Convert tuples to dict rows, with sequential IDs starting at 1 in the `key` column."""
    return [
        defaults | {key: n, **dict(zip(columns.split(), row))}
        for n, row in enumerate(rows, 1)
    ]


def snapshots(columns, *rows):
    defaults = {"department_id": 1, "store_id": 1, "manager_id": 1, "is_active": True}
    return make_numbered_rows(
        "employment_sk", f"{SNAPSHOT_COLUMNS} {columns}", *rows, **defaults
    )


def shop(path, months=2, **tables):
    """Write a warehouse with 1 department, 2 stores, 1 salaried manager and 7 hourly employees."""
    hourly_employee = ("Bo", "Frontline", "Hourly")
    employees = [("Ada", "Store Manager", "Salaried"), *[hourly_employee] * 7]
    default_tables = {
        "dim_date": calendar(2025, 1, months),
        "dim_department": make_numbered_rows(
            "department_id", "department_name dept_tier", ("Tills", "Mid")
        ),
        "dim_store": make_numbered_rows("store_id", "region", ["North"], ["South"]),
        "dim_employee": make_numbered_rows(
            "employee_id",
            "full_name job_level employment_type",
            *employees,
            department_id=1,
        ),
        "dim_compensation": make_numbered_rows(
            "compensation_id", "employee_id", *zip(range(1, 9)), is_current=True
        ),
    }
    return write_warehouse(path, **default_tables | tables)


@pytest.fixture(scope="module")
def four_exits(tmp_path_factory):
    columns = (
        "attrition_flag regretted_attrition_flag tenure_months engagement_score "
        "performance_rating overtime_hours hourly_rate monthly_salary"
    )
    fact = snapshots(
        columns,
        (1, 1, False, False, 47, 4.00),
        (2, 1, True, True, 3, 2.00, 5, 10.0, 15.00),
        (3, 1, True, False, 11, 2.01, 2, 0.5, 16.01),
        (4, 1, False, False, 1, 3.00),
        (5, 1, False, True),
        (6, 1, None),
        (None, 1, False),
        (1, 2, True, None, 48, 5.00, 4, None, None, 5000.01),
        (4, 2, True, False, 2),
        (5, 2, False, False),
    )
    return shop(tmp_path_factory.mktemp("exits"), fact_employment=fact)


def test_monthly_attrition_view_aggregates_by_month_and_department(spark, four_exits):
    assert collect_sorted_rows(
        views.vw_monthly_attrition_by_dept(spark, four_exits)
    ) == [
        (JANUARY, 2025, 1, "Jan", "Q1 2025", "Tills", "Mid", 6, 2, 2, 33.33, 33.33),
        (FEBRUARY, 2025, 2, "Feb", "Q1 2025", "Tills", "Mid", 3, 2, 0, 66.67, 0.0),
    ]


def test_regretted_view_excludes_null_flag_from_both_categories(spark, four_exits):
    assert collect_sorted_rows(views.vw_regretted_attrition(spark, four_exits)) == [
        ("Tills", "Mid", "North", "Frontline", "Q1 2025", 2025, 3, 1, 2, 33.3),
        ("Tills", "Mid", "North", "Store Manager", "Q1 2025", 2025, 1, 0, 0, 0.0),
    ]


def test_cost_view_rounds_only_final_values(spark, four_exits):
    # Annual pay was 31,200 and 33,300.80 for the hourly leavers, and 60,000.12 for the manager.
    assert collect_sorted_rows(views.vw_cost_of_attrition(spark, four_exits)) == [
        (
            "Frontline",
            "Hourly",
            "Tills",
            "North",
            2025,
            "Q1 2025",
            3,
            32_250,
            32_250,
            0.5,
        ),
        (
            "Store Manager",
            "Salaried",
            "Tills",
            "North",
            2025,
            "Q1 2025",
            1,
            60_000,
            90_000,
            1.5,
        ),
    ]


def test_tenure_view_bands_include_lower_bound(spark, four_exits):
    assert collect_sorted_rows(views.vw_tenure_cohort(spark, four_exits)) == [
        ("1. 0-3 months", "Tills", "Frontline", 1, 0, None, None, None),
        ("2. 3-12 months", "Tills", "Frontline", 2, 1, 2.01, 3.5, 5.3),
        ("6. 4+ years", "Tills", "Store Manager", 1, 0, 5.0, 4.0, None),
    ]


def test_manager_view_counts_distinct_employees_and_averages_over_snapshots(
    spark, four_exits
):
    expected = [(1, "Ada", "Store Manager", "Tills", "North", 6, 4, 2, 66.7, 3.2)]
    assert (
        collect_sorted_rows(views.vw_manager_clustering(spark, four_exits)) == expected
    )


def test_headcount_bridge_reconciles_all_changes(spark, tmp_path):
    january = [(1, 1, 1), (2, 1, 1), (3, 1, 1, True), (4, 1, 1), (5, 1, 2, True)]
    february = [(1, 2, 1), (2, 2, 1), (2, 2, 2), (5, 2, 2), (6, 2, 2)]
    fact = snapshots("store_id attrition_flag", *january, *february)
    assert collect_sorted_rows(
        headcount.headcount_bridge(spark, shop(tmp_path, fact_employment=fact))
    ) == [
        (1, FEBRUARY, 4, 0, 0, 1, 1, 1, 1),
        (2, FEBRUARY, 1, 1, 1, 0, 0, 0, 3),
    ]


def test_forecast_advances_employees_through_tenure_bands(spark, tmp_path):
    # The exit rate is 50% below 3 months of tenure and 25% up to a year. Only employee 2 remains.
    first_band = [(2, 2, 1, False, 10), (3, 1, 0, True)]
    second_band = [
        (4, 1, 5, True),
        (5, 1, 5, False),
        (6, 1, 5, False),
        (7, 1, 5, False),
    ]
    fact = snapshots(
        "tenure_months attrition_flag hourly_rate", *first_band, *second_band
    )
    forecast = headcount.headcount_budget_forecast(
        spark, shop(tmp_path, fact_employment=fact)
    )
    rows = collect_sorted_rows(forecast)
    assert_same_rows(
        rows[:2], [("Tills", 1, 0.5, 0.5, 5200.0), ("Tills", 2, 0.375, 0.125, 1300.0)]
    )
    assert_same_rows(
        rows[10:], [("Tills", k, 0.5 * 0.75**9, 0.0, 0.0) for k in (11, 12)]
    )


def test_career_velocity_ranks_employees_within_peer_group(spark, tmp_path):
    hire_dates = [
        ["2026-03-22"],
        ["2020-01-01"],
        ["2026-03-01"],
        ["2026-01-01"],
        ["2020-01-01"],
        [],
    ]
    promotions = [(2, "2026-03-22"), (2, "2026-04-02")]
    source_dir = shop(
        tmp_path,
        dim_employee=make_numbered_rows(
            "employee_id", "hire_date job_level", *hire_dates, ("2026-04-01", "Lead")
        ),
        dim_promotion_history=make_numbered_rows(
            "promotion_id", "employee_id effective_date", *promotions
        ),
        fact_employment=snapshots("attrition_flag", (5, 1, True)),
    )
    assert [
        (row[0], *row[2:])
        for row in collect_sorted_rows(trends.career_velocity(spark, source_dir))
    ] == [
        (1, 10, 20.5, 0.0),
        (2, 10, 20.5, 0.0),
        (3, 31, 20.5, 2 / 3),
        (4, 90, 20.5, 1.0),
        (7, 0, 0.0, 0.0),
    ]


def test_burnout_streak_ends_at_rest_month_or_missing_month(spark, tmp_path):
    employee_1_rows = [
        (1, 1, 16, 0),
        (1, 2, 15.1, 7.9),
        (1, 3, 20, 8),
        (1, 4, 20, 0),
        (1, 5, 20, 0),
    ]
    employee_2_rows = [(2, 1, 20, 0), (2, 3, 20, 0), (2, 4, 20, 0), (2, 4, 15, 0)]
    columns = "overtime_hours pto_hours_used attrition_flag"
    fact = snapshots(columns, *employee_1_rows, (1, 6, 21, 0, True), *employee_2_rows)
    assert collect_sorted_rows(
        trends.burnout_streaks(spark, shop(tmp_path, 6, fact_employment=fact))
    ) == [
        (1, JANUARY, FEBRUARY, 2, 31.1, False),
        (1, APRIL, JUNE, 3, 61.0, True),
    ]


def test_engagement_trend_uses_least_squares_slope(spark, tmp_path):
    declining = [(1, "2025-01-01", 4), (1, "2025-04-01", 2), (1, "2025-06-30", 2.5)]
    corrected = [(2, "2025-01-01", 5), (2, "2025-01-01", 3), (2, "2025-01-08", 3.01)]
    columns = "employee_id survey_date engagement_score"
    surveys = make_numbered_rows(
        "survey_id", columns, *declining, *corrected, (3, "2025-01-01", 1)
    )
    trend = trends.engagement_trend(
        spark, shop(tmp_path, dim_engagement_survey=surveys)
    )
    assert collect_sorted_rows(trend) == [
        (1, 3, 2.5, 0.5, -0.75, True),
        (2, 2, 3.01, 0.01, 0.1286, False),
    ]


def test_survival_curve_is_cumulative_product_and_stays_at_zero(spark, tmp_path):
    zero_tenure = [(2, 1, 0, True), (2, 1, 0, False), (3, 1, 0), (4, 1, 0), (5, 1, 0)]
    nonzero_tenure = [
        (3, 2, 1, True),
        (4, 2, 1),
        (4, 3, 5, True),
        (6, 1, 9),
        (7, 1, -1, True),
    ]
    fact = snapshots("tenure_months attrition_flag", *zero_tenure, *nonzero_tenure)
    source_dir = shop(tmp_path, fact_employment=fact)
    curve = [
        row[1:]
        for row in collect_sorted_rows(trends.tenure_survival_curve(spark, source_dir))
    ]
    expected_tail = [(5, 1, 1, 1.0, 0.0), (9, 1, 0, 0.0, 0.0)]
    assert_same_rows(
        curve, [(0, 4, 1, 0.25, 0.75), (1, 2, 1, 0.5, 0.375), *expected_tail]
    )


def test_histogram_includes_max_in_last_bin_and_pads_zero_width_range(spark, tmp_path):
    stayers = [
        (1, 1, False, 1),
        (2, 1, False, 1.19),
        (3, 1, False, 1.2),
        (4, 1, False, 5),
    ]
    fact = snapshots(
        "attrition_flag engagement_score", *stayers, (5, 1, True, 2), (6, 1, None, 3)
    )
    bins = collect_sorted_rows(
        profiling.outcome_histograms(spark, shop(tmp_path, fact_employment=fact))
    )
    assert len(bins) == 40
    stayed_bins = [
        ("Stayed", 1, 1.0, 1.2, 2),
        ("Stayed", 2, 1.2, 1.4, 1),
        ("Stayed", 20, 4.8, 5.0, 1),
    ]
    assert_same_rows(
        [row[1:] for row in bins if row[-1]],
        [("Exited", 11, 2.0, 2.05, 1), *stayed_bins],
    )


def test_exit_reason_mix_uses_latest_interview_per_employee(spark, tmp_path):
    columns = "employee_id exit_reason_category regretted_exit would_rehire"
    responses = [
        (2, "Family", True, "Y"),
        (2, "Pay", False, "N"),
        (3, " pay ", True, "y"),
        (4, "PAY"),
    ]
    interviews = make_numbered_rows("exit_id", columns, *responses, [5], (99, "Pay"))
    mix = attrition.exit_reason_mix(
        spark, shop(tmp_path, dim_exit_interview=interviews)
    )
    assert collect_sorted_rows(mix) == [
        ("Tills", None, 1, 0, 0, 0.0),
        ("Tills", "pay", 3, 1, 1, 33.3),
    ]


def test_risk_flag_lift_is_ratio_of_flagged_to_unflagged_exit_rate(spark, tmp_path):
    flagged = [(1, 1, 16, True), (2, 1, 16, False), (3, 1, 16, None)]
    unflagged = [
        (4, 1, 15, True),
        (5, 1, 0, False),
        (6, 1, None, False),
        (7, 1, 0, False),
    ]
    fact = snapshots("overtime_hours attrition_flag", *flagged, *unflagged)
    lifts = collect_sorted_rows(
        baselines.risk_flag_lift(spark, shop(tmp_path, fact_employment=fact))
    )
    unset_flag_row = ("flag_long_commute", 0, None, 1 / 3, None)
    assert lifts[:2] == [("flag_high_overtime", 2, 0.5, 0.25, 2.0), unset_flag_row]
