"""Test that lookups, appends and alerts skip stored data that cannot contain their keys."""

import random
from datetime import date
from unittest import mock

import pytest
from pyspark.sql import functions as F

from tenurescope.operators.merging import filter_new_rows
from tenurescope.operators.pruning import MOST_KEYS, pruned_by_part, prune_by_keys
from tenurescope.plans.briefing.requests import employee_lookup
from tenurescope.sources.schema import SCHEMAS, conform_to_schema
from tenurescope.sources.table_set import TableSet
from tenurescope.sources.warehouse import Warehouse, with_month_partition
from tenurescope.streaming import alerts
from tests.support import (
    calendar,
    create_df,
    collect_sorted_rows,
    count_scanned_rows,
    write_warehouse,
)

PEOPLE, MONTHS, LOADS = 200_000, 3, 4
LOOKUP_IDS = [17, 99_997, 150_001]


@pytest.fixture(scope="module")
def large(spark, tmp_path_factory):
    """Build a warehouse whose fact table has four loads per month, each spanning the full ID range."""
    warehouse_dir = write_warehouse(
        tmp_path_factory.mktemp("large"),
        dim_date=calendar(2025, 10, MONTHS),
        dim_department=[{"department_id": 1}],
        dim_store=[{"store_id": 1}],
        dim_employee=[{"employee_id": key} for key in (1, *LOOKUP_IDS)],
        dim_compensation=[
            dict(compensation_id=n, employee_id=n, is_current=True) for n in LOOKUP_IDS
        ],
        report_requests=[
            {"request_id": n, "employee_ref": str(n)} for n in (*LOOKUP_IDS, 10**18)
        ],
    )
    table_name, key = "fact_employment", F.col("id")
    column_exprs = dict.fromkeys(SCHEMAS[table_name].names, F.lit(1))
    column_exprs |= {"employment_sk": key, "employee_id": key % PEOPLE}
    column_exprs |= {"snapshot_date_id": F.floor(key / PEOPLE) + 1}
    tables = TableSet(spark, warehouse_dir)
    for load_index in range(LOADS):
        batch_df = spark.range(load_index, PEOPLE * MONTHS, LOADS).withColumns(
            column_exprs
        )
        tables.append(
            table_name, with_month_partition(conform_to_schema(batch_df, table_name))
        )
    tables.publish()
    return warehouse_dir


def test_employee_lookup_scans_small_fraction_of_fact_table(spark, large):
    result_df = employee_lookup(spark, large)
    expected = [(key, key + PEOPLE * (MONTHS - 1)) for key in LOOKUP_IDS]
    assert (
        collect_sorted_rows(result_df.select("employee_id", "employment_sk"))
        == expected
    )
    # Min/max statistics alone would match a page in each of the four loads. Bloom filters cut that to one.
    assert (
        0
        < count_scanned_rows(result_df, "employment_sk")
        <= len(LOOKUP_IDS) * MONTHS * 4096
    )


def test_pruning_skips_stored_rows_for_new_keys_and_still_rejects_duplicates(
    spark, large
):
    fact_df = Warehouse(spark, large).fact
    row_count = PEOPLE * MONTHS
    new_keys_df = spark.range(row_count, row_count + 5000).toDF("employment_sk")
    assert (
        count_scanned_rows(
            prune_by_keys(fact_df, new_keys_df, "employment_sk"), "employee_id"
        )
        == 0
    )
    mixed_keys_df = new_keys_df.union(
        create_df(spark, "employment_sk long", [(5,), (300_000,)])
    )
    assert (
        count_scanned_rows(
            prune_by_keys(fact_df, mixed_keys_df, "employment_sk"), "employee_id"
        )
        < row_count / 10
    )
    assert collect_sorted_rows(
        filter_new_rows(mixed_keys_df, fact_df, ["employment_sk"])
    ) == collect_sorted_rows(new_keys_df)


def test_small_survey_batch_scans_one_state_page_per_respondent(spark, target):
    def build_surveys(ids_df, survey_date, score):
        key = F.col("id")
        return ids_df.select(
            key.alias("employee_id"),
            F.lit(survey_date).alias("survey_date"),
            (12 * key + survey_date.month).alias("survey_id"),
            F.lit(score).cast("decimal(12, 2)").alias("engagement_score"),
        )

    def prune_and_count(*args):
        pruned_df = pruned_by_part(*args)
        scanned_counts.append(count_scanned_rows(pruned_df, "survey_date"))
        return pruned_df

    tables = TableSet(spark, target)
    n_employees = 1_500_000
    n_respondents = 50
    scanned_counts = []
    alerts.RECENT_SURVEYS.add(
        tables, build_surveys(spark.range(n_employees), date(2025, 1, 1), 4)
    )
    respondents_df = spark.range(0, n_employees, n_employees // n_respondents)
    with mock.patch.object(alerts, "pruned_by_part", prune_and_count):
        alerts._update_alerts(
            build_surveys(respondents_df, date(2025, 4, 1), 2), tables
        )
    assert collect_sorted_rows(
        alerts.get_open_alerts(tables).select("employee_id")
    ) == collect_sorted_rows(respondents_df)
    assert 0 < sum(scanned_counts) <= n_respondents * (4096 + 1)


@pytest.mark.parametrize("n_keys", [0, 25, MOST_KEYS, 2000])
def test_pruning_never_drops_matching_rows(spark, n_keys):
    rng = random.Random(n_keys)
    keys = [
        -(2**63),
        2**63 - 1,
        *(rng.getrandbits(rng.randrange(9, 60)) for _ in range(4000)),
    ]
    stored_df = create_df(spark, "key long", [(key,) for key in [*keys, None]])
    lookup_df = create_df(spark, "key long", [(key,) for key in [*keys[:n_keys], None]])
    retained_keys = {
        key
        for (key,) in collect_sorted_rows(prune_by_keys(stored_df, lookup_df, "key"))
    }
    assert retained_keys >= set(keys[:n_keys]) and (
        n_keys > MOST_KEYS or retained_keys == set(keys[:n_keys])
    )
