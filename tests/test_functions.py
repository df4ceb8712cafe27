"""Edge-case tests for the business rule functions."""

import csv
import io
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tenurescope.functions import (
    exact,
    hazard,
    months,
    parsing,
    pay,
    requests,
    risk,
    tenure,
)
from tenurescope.sources.schema import DATE, BOOLEAN, INTEGER, KEY, DECIMAL_1DP
from tests.support import create_df, collect_tuples


def evaluate_columns(spark, schema, rows, *columns):
    aliased_columns = [
        column.alias(f"c{index}") for index, column in enumerate(columns)
    ]
    return collect_tuples(create_df(spark, schema, rows).select(aliased_columns))


def evaluate_by_value(spark, data_type, values, column_fn):
    """Apply a column function and return a mapping from each input value to its result."""
    results = evaluate_columns(
        spark, f"x {data_type}", [(value,) for value in values], column_fn(F.col("x"))
    )
    return {value: result for value, (result,) in zip(values, results)}


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(-(10**9), 10**9), st.integers(-400, 400)), min_size=50
    ),
    st.integers(0, 4),
)
def test_rounded_ratio_rounds_exact_value_half_away_from_zero(spark, pairs, places):
    def compute_expected_ratio(a, b):
        scaled = Fraction(a, b) * 10**places
        return Decimal(int(scaled + Fraction(1 if scaled > 0 else -1, 2))).scaleb(
            -places
        )

    ratio = exact.rounded_ratio(F.col("a"), F.col("b"), places)
    expected = [(compute_expected_ratio(a, b) if b else None,) for a, b in pairs]
    assert evaluate_columns(spark, "a long, b long", pairs, ratio) == expected


def test_percentage_avoids_double_rounding(spark):
    rows = [(23, 160), (1_437_499_999_999, 10**13), (1, 0)]
    percentages = evaluate_columns(
        spark, "a long, b long", rows, exact.percentage("a", "b", 2).cast("double")
    )
    assert percentages == [(14.38,), (14.37,), (None,)]


def test_band_position_is_unclamped_and_null_for_zero_width_band(spark):
    schema = "pay decimal(12,2), pay_band_min decimal(12,2), pay_band_max decimal(12,2)"
    rows = [(17.25, 15, 19), (14.5, 15, 19), (17, 19, 15), (17, 15, 15), (None, 15, 19)]
    positions = [
        pay.band_position(F.col("pay"), places).cast("double") for places in (2, 3)
    ]
    assert evaluate_columns(spark, schema, rows, *positions) == [
        (0.56, 0.563),
        (-0.13, -0.125),
        (0.5, 0.5),
        (None, None),
        (None, None),
    ]


def test_replacement_cost_depends_on_pay_type_and_job_level(spark):
    schema = (
        "job_level string, employment_type string, "
        "hourly_rate decimal(12,2), monthly_salary decimal(12,2)"
    )
    rows = [
        ("Frontline", "Hourly", 17.25, 1),
        ("Store Manager", None, 1, 5416.67),
        ("frontline", "hourly", 1, 1000),
        ("Regional", "Hourly", None, 1000),
    ]
    costs = evaluate_columns(spark, schema, rows, pay.replacement_cost().cast("double"))
    assert costs == [(17940.0,), (97500.06,), (12000.0,), (None,)]


def test_cohort_bands_are_left_closed_and_chart_bands_are_right_closed(spark):
    cohort_bands = {-1: "0-3 months", 0: "0-3 months", 3: "3-12 months"}
    cohort_bands |= {48: "4+ years", None: "4+ years"}
    chart_bands = {0: None, 3: "0-3m", 48: "3-4yr", 999: "4+yr", 1000: None, None: None}
    assert (
        evaluate_by_value(spark, "int", cohort_bands, tenure.cohort_band)
        == cohort_bands
    )
    assert (
        evaluate_by_value(spark, "int", chart_bands, tenure.chart_band) == chart_bands
    )


def test_risk_flag_thresholds_are_exclusive(spark):
    schema = (
        "engagement_score decimal(12,2), overtime_hours decimal(12,1), days_since_last_raise int, "
        "commute_distance_km decimal(12,1), pto_hours_used decimal(12,1), tenure_months int"
    )
    rows = [(3, 15, 365, 25, 8, 9), (2.99, 15.1, 366, 25.1, 7.9, 10), (None,) * 6]
    flags = evaluate_columns(spark, schema, rows, *risk.STANDARD_RULES.flags().values())
    assert flags == [(0,) * 7, (1, 1, 1, 1, 1, 1, 0), (0,) * 7]
    strict_overtime_flag = risk.RiskRules(overtime_hours_above=Decimal(10)).flags()[
        "flag_high_overtime"
    ]
    assert evaluate_columns(spark, schema, rows, strict_overtime_flag) == [
        (1,),
        (1,),
        (0,),
    ]


def test_risk_tier_boundaries(spark):
    by_flags = {1: "Low", 2: "Medium", 3: "Medium", 4: "High"}
    by_probability = {0.0: None, 0.3: "Low", 0.31: "Medium", 0.6: "Medium", 1.0: "High"}
    assert (
        evaluate_by_value(spark, "int", by_flags, risk.STANDARD_RULES.tier) == by_flags
    )
    assert (
        evaluate_by_value(spark, "double", by_probability, risk.probability_tier)
        == by_probability
    )


def test_hazard_ranges_from_baseline_to_cap(spark):
    schema = ", ".join(f"{term} boolean" for term in hazard.TERM_WEIGHTS)
    log_odds = hazard.log_odds()
    no_terms, all_terms = evaluate_columns(
        spark, schema, [(False,) * 9, (True,) * 9], log_odds, hazard.hazard(log_odds)
    )
    assert no_terms == (-4.2, pytest.approx(0.014774, abs=1e-6))
    assert all_terms == (1.6, 0.35)


def test_involuntary_high_performer_exit_is_regretted_only_by_rating(spark):
    schema = (
        "attrition_flag boolean, performance_rating int, exit_reason_category string"
    )
    rows = [(True, 5, "Cut (Involuntary)"), (True, 4, None), (True, None, "Moved")]
    regretted_flags = [risk.is_regretted_by_rating(), risk.is_regretted_by_interview()]
    assert evaluate_columns(spark, schema, rows, *regretted_flags) == [
        (True, False),
        (True, True),
        (False, False),
    ]


def test_first_snapshot_date_rounds_up_to_month_start(spark):
    expected = {
        date(2024, 1, 31): date(2024, 2, 1),
        date(2024, 2, 1): date(2024, 2, 1),
        date(2024, 12, 2): date(2025, 1, 1),
    }
    assert (
        evaluate_by_value(spark, "date", expected, months.first_snapshot_from)
        == expected
    )


@pytest.mark.parametrize(
    "kind, readable, unreadable",
    [
        (
            KEY,
            {"7": 7, "+7.0": 7, "-007": -7},
            ["7.5", "7.00", " 7", "7\n", "1e2", "9" * 19],
        ),
        (INTEGER, {"2147483647": 2**31 - 1}, ["2147483648"]),
        (
            DECIMAL_1DP,
            {"7": 7, "-.5": Decimal("-0.5")},
            ["1,5", "1e2", "NaN", "9" * 12],
        ),
        (
            DATE,
            {"2024-02-29": date(2024, 2, 29)},
            ["2024-02-30", "2024-2-3", "2024", "01/02/2024"],
        ),
        (BOOLEAN, {"TRUE": True, "fAlse": False}, ["Y", "1", "t", "true "]),
    ],
)
def test_parse_as_accepts_only_supported_formats(spark, kind, readable, unreadable):
    expected = readable | dict.fromkeys(unreadable)
    assert (
        evaluate_by_value(
            spark, "string", expected, lambda text: parsing.parse_as(text, kind)
        )
        == expected
    )


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.lists(st.text(',"\\\r\n aé🙂'), min_size=2), min_size=30))
def test_csv_fields_round_trip(spark, records):
    def to_csv_row(fields):
        buffer = io.StringIO()
        csv.writer(buffer).writerow(fields)
        return (buffer.getvalue().removesuffix("\r\n"),)

    records = [*records, ['a ""long"", text\n' * 20_000, ""]]
    parsed = evaluate_columns(
        spark,
        "x string",
        list(map(to_csv_row, records)),
        parsing.parse_csv_fields(F.col("x")),
    )
    assert parsed == [(fields,) for fields in records]


def test_parses_user_entered_employee_ids(spark):
    expected_by_input = {
        " 7 ": (True, 7),
        "+007": (True, 7),
        "-3": (True, -3),
        "9" * 30: (True, None),
        **dict.fromkeys(["7.0", "0", "-00", "\t7", "7\n", "", None], (False, None)),
    }
    columns = [requests.has_employee_id(), requests.requested_employee_id()]
    parsed = evaluate_columns(
        spark, "employee_ref string", [(text,) for text in expected_by_input], *columns
    )
    assert parsed == list(expected_by_input.values())
