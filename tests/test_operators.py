"""Test the distributed operators against brute-force Python implementations."""

import random
from datetime import date
from itertools import accumulate, groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from tenurescope.operators import hierarchy, metrics, periods, ranking
from tenurescope.operators.calendar import build_month_calendar
from tenurescope.operators.inference import coerce_dates, infer_booleans
from tenurescope.operators.quantiles import exact_quantiles
from tests.support import (
    assert_same_rows,
    calendar,
    create_df,
    sort_rows,
    collect_sorted_rows,
    collect_tuples,
)


@pytest.fixture(scope="module")
def lopsided():
    """Return skewed (group, id, amount) rows where a hot key and the null key span many partitions."""
    rng = random.Random(5)
    groups = ["hot"] * 4 + [None] * 2 + list("abcdef")
    return [
        (rng.choice(groups), key, rng.randint(-5, 40))
        for key in rng.sample(range(9000), 3000)
    ]


@pytest.fixture(scope="module")
def lopsided_rows(spark, lopsided):
    return create_df(spark, "team string, id long, amount long", lopsided).repartition(
        5
    )


def group_rows_by_key(rows):
    return [
        list(group) for _, group in groupby(sort_rows(rows), key=lambda row: row[0])
    ]


def test_running_sums_carry_across_partitions(lopsided, lopsided_rows):
    expected = [
        (*row, running_sum, sum(amount for *_, amount in group))
        for group in group_rows_by_key(lopsided)
        for row, running_sum in zip(group, accumulate(amount for *_, amount in group))
    ]
    result_df = ranking.with_running_sums(
        lopsided_rows, ["id"], {"sum": F.col("amount")}, ["team"]
    )
    assert result_df.columns == ["team", "id", "amount", "sum", "sum_overall"]
    assert collect_sorted_rows(result_df) == expected


def test_running_max_carries_across_partitions(lopsided, lopsided_rows):
    rows_desc = sorted(lopsided, key=lambda row: -row[1])
    expected = zip(
        rows_desc, accumulate((amount * 300 - key for _, key, amount in rows_desc), max)
    )
    value_exprs = {"peak": F.col("amount") * 300 - F.col("id")}
    result_df = ranking.with_running_max(
        lopsided_rows, [F.desc("id")], value_exprs
    ).select("id", "peak")
    assert dict(collect_tuples(result_df)) == {row[1]: peak for row, peak in expected}


def test_row_number_supports_mixed_sort_order_within_groups(lopsided, lopsided_rows):
    expected = [
        (*row, rank)
        for group in group_rows_by_key(lopsided)
        for rank, row in enumerate(sorted(group, key=lambda row: (-row[2], row[1])), 1)
    ]
    ranked_df = ranking.with_row_number(
        lopsided_rows, ["team"], [F.desc("amount"), "id"], "rank"
    )
    assert collect_sorted_rows(ranked_df) == sort_rows(expected)


def test_sequential_keys_have_no_gaps(lopsided, lopsided_rows):
    keyed_df = ranking.assign_sequential_keys(
        lopsided_rows, ["team", "id"], "key", after=2**40
    )
    assert collect_sorted_rows(keyed_df) == [
        (*row, n) for n, row in enumerate(sort_rows(lopsided), 2**40 + 1)
    ]


def test_exact_quantiles_match_numpy_interpolation(lopsided, lopsided_rows):
    probabilities = {"least": 0, "low": 0.25, "middle": 0.5, "high": 0.99, "most": 1}
    expected = [
        (
            group[0][0],
            *np.quantile(
                [key for _, key, _ in group], list(probabilities.values())
            ).tolist(),
        )
        for group in group_rows_by_key(lopsided)
    ]
    result_df = exact_quantiles(lopsided_rows, ["team"], "id", probabilities)
    assert_same_rows(
        [
            (team, *map(float, values))
            for team, *values in collect_sorted_rows(result_df)
        ],
        expected,
    )


def test_quantiles_ignore_nulls(spark):
    df = create_df(spark, "x int", [(1,), (2,), (3,), (100,), (None,)])
    (actual,) = collect_tuples(
        exact_quantiles(df, [], "x", {"cap": 0.99, "median": 0.5})
    )
    assert list(map(float, actual)) == [97.09, 2.5]


def test_roc_auc_matches_pairwise_concordance(spark):
    rng = random.Random(2)
    labels = [int(rng.random() < 0.2) for _ in range(600)]
    rows = [(rng.choice("ab"), label, rng.randint(0, 60) / 60) for label in labels]
    expected = [("all stay", 0, 1, None)]
    for group in group_rows_by_key(rows):
        negatives, positives = (
            [score for _, label, score in group if label == n] for n in (0, 1)
        )
        auc = np.mean(
            [(pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives]
        )
        expected.append((group[0][0], len(positives), len(negatives), float(auc)))
    scored_df = create_df(
        spark, "team string, label int, score double", [*rows, ("all stay", 0, 0.5)]
    )
    assert_same_rows(
        collect_sorted_rows(metrics.roc_auc(scored_df, "score", ["team"])),
        sort_rows(expected),
    )


def test_confusion_matrix_and_classification_report(spark):
    scored_df = create_df(
        spark, "label int, prediction int", [(0, 0), (0, 0), (1, 0), (1, 1)]
    )
    assert collect_tuples(metrics.confusion_matrix(scored_df)) == [
        ("Stayed", "Stayed", 2),
        ("Stayed", "Exited", 0),
        ("Exited", "Stayed", 1),
        ("Exited", "Exited", 1),
    ]
    expected = [
        ("Stayed", 2, 2, 0, 2 / 3, 1.0, 0.8),
        ("Exited", 2, 1, 1, 1.0, 0.5, 2 / 3),
        ("accuracy", 4, 3, 1, 0.75, 0.75, 0.75),
        ("macro avg", 4, 3, 1, 5 / 6, 0.75, 11 / 15),
        ("weighted avg", 4, 3, 1, 5 / 6, 0.75, 11 / 15),
    ]
    assert_same_rows(collect_tuples(metrics.classification_report(scored_df)), expected)


def test_scd2_period_ends_the_day_before_the_next_starts(spark):
    changes = [(1, "2024-03-01"), (1, "2023-01-10"), (2, "2020-01-01")]
    periods_df = periods.build_scd2_periods(
        create_df(spark, "employee_id long, effective_date date", changes)
    )
    assert collect_sorted_rows(periods_df.drop("effective_date")) == [
        (1, None, True),
        (1, date(2024, 2, 29), False),
        (2, None, True),
    ]


def test_asof_join_includes_same_day_and_excludes_future_rows(spark):
    snapshots = [
        (1, "2024-01-01"),
        (1, "2024-02-01"),
        (1, "2030-01-01"),
        (None, "2030-01-01"),
    ]
    surveys = [
        (1, "2024-02-01", 2),
        (1, "2024-02-01", 3),
        (1, "2024-02-02", 1),
        (1, None, 9),
    ]
    joined_df = periods.asof_join(
        create_df(spark, "employee_id long, snapshot_month date", snapshots),
        create_df(
            spark,
            "employee_id long, day date, id int",
            [*surveys, (None, "2020-01-01", 8)],
        ),
        "day",
        ["id"],
    )
    assert [row[-1] for row in collect_sorted_rows(joined_df)] == [None, None, 3, 1]


def test_month_calendar_starts_in_month_of_start_date(spark):
    expected = [tuple(month.values()) for month in calendar(2023, 11, 15)]
    assert (
        collect_sorted_rows(build_month_calendar(spark, date(2023, 11, 30), 15))
        == expected
    )


def test_infers_dates_from_column_names_and_booleans_from_values(spark):
    schema = (
        "HIREDATE string, gappy string, letters string, stray string, unfilled string"
    )
    rows = [
        ("2024-02-30", "True", "Y", "true", None),
        ("2024-02-29", None, "N", "maybe", None),
        (None, "FALSE", None, None, None),
    ]
    assert collect_tuples(
        infer_booleans(coerce_dates(create_df(spark, schema, rows)))
    ) == [
        (None, True, "Y", "true", None),
        (date(2024, 2, 29), None, "N", "maybe", None),
        (None, False, None, None, None),
    ]


def generate_reporting_lines(seed):
    """Return an employee-to-manager mapping with shuffled IDs.

    It contains a deep chain, a long cycle with a long tail, a star and a random graph.
    """
    rng = random.Random(seed)
    managers = {0: None} | {n: n - 1 for n in range(1, 150)}
    managers |= {150 + n: 150 + (n + 1) % 37 for n in range(37)} | {
        n: n - 1 for n in range(187, 260)
    }
    managers |= dict.fromkeys(range(260, 400), 260)
    candidate_managers = [None, 9999, *range(150, 187), *range(400, 520)]
    managers |= {n: rng.choice(candidate_managers) for n in range(400, 520)}
    managers |= {520: 520, 521: 522, 522: 521, 523: None, 524: 9999}
    id_map = dict(zip(managers, rng.sample(range(-300, 300), len(managers))))
    return {
        id_map[employee]: id_map.get(manager, manager)
        for employee, manager in managers.items()
    }


def get_management_chain(employee, managers):
    path = [employee]
    while managers[path[-1]] in managers and managers[path[-1]] not in path:
        path.append(managers[path[-1]])
    return path


@pytest.mark.parametrize("seed", [1, 2])
def test_resolve_reporting_lines_handles_deep_chains_and_cycles(spark, seed):
    managers = generate_reporting_lines(seed)
    expected = []
    for employee in managers:
        path = get_management_chain(employee, managers)
        next_manager = managers[path[-1]]
        if next_manager in path:
            depth = path.index(next_manager)
            status = "under_loop" if depth else "in_loop"
            expected.append((employee, status, min(path[depth:]), depth))
        else:
            status = "rooted" if next_manager is None else "dangling"
            expected.append((employee, status, path[-1], len(path) - 1))
    employees_df = create_df(
        spark, "employee_id long, manager_id long", managers.items()
    )
    assert collect_sorted_rows(
        hierarchy.resolve_reporting_lines(employees_df)
    ) == sort_rows(expected)


@pytest.mark.parametrize("seed", [1, 2])
def test_organisation_rollup_handles_deep_chains_and_cycles(spark, seed):
    managers = generate_reporting_lines(seed)
    descendants = {}
    for employee in managers:
        for depth, manager in enumerate(
            get_management_chain(employee, managers)[1:], 1
        ):
            descendants.setdefault(manager, {})[employee] = depth
    expected = [
        (m, len(org), max(org.values()), sum(org)) for m, org in descendants.items()
    ]
    employees_df = create_df(
        spark, "employee_id long, manager_id long", managers.items()
    )
    totals_df = hierarchy.rollup_organisation_totals(
        employees_df.selectExpr("*", "employee_id AS ids"), ["ids"]
    )
    result_df = totals_df.select("employee_id", "org_size", "org_depth", "ids")
    assert collect_sorted_rows(result_df) == sort_rows(expected)
