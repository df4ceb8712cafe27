"""Tests for the loading jobs' output tables, including after reruns and interruptions."""

from decimal import Decimal
from pathlib import Path

import pytest

from tenurescope.plans.loading import checks, increments, refresh
from tenurescope.sources.table_set import TableSet
from tenurescope.sources.warehouse import Warehouse
from tenurescope.streaming import ingest
from tests.support import (
    assert_matches_definition,
    export,
    collect_sorted_rows,
    stopped_before_publishing,
    collect_tuples,
    write_warehouse,
)

# The employees and invalid records are synthetic test data.
SMALL_EXPORT = export(
    dim_department=[
        "1,Tills,Mid",
        "1.0,Tills,Mid",
        "2,Stock,Mid",
        "2,Yard,Mid",
        ",Lost,Mid",
        "3",
    ],
    dim_employee=[
        "1,Ada,F,1990-02-30,2020-01-01,5,Frontline,Hourly,2,,2",
        "2,Bo,,,,,,,1,,",
    ],
    dim_promotion_history=["1,1,,,,TRUE", "2,9,,,,", "3,,,,,", "4,1,,,,Y"],
)


def test_full_refresh_quarantines_records_by_first_failed_check(
    spark, tmp_path, target
):
    folder = write_warehouse(tmp_path / "in", csv_records=SMALL_EXPORT)
    result_df = refresh.warehouse_full_refresh(spark, folder, target)
    counts = {name: rest for name, *rest in collect_tuples(result_df)}
    assert counts["dim_department"] == [6, 1, 1, 1, 3, 0]
    assert counts["dim_promotion_history"] == [4, 2, 1, 0, 0, 1]
    assert counts["fact_employment"] == [0] * 6

    tables = TableSet(spark, target)
    assert collect_sorted_rows(tables.read(refresh.QUARANTINE_TABLE)) == [
        ("dim_department", "bad_key", 1, ",Lost,Mid"),
        ("dim_department", "bad_key", 1, "2,Stock,Mid"),
        ("dim_department", "bad_key", 1, "2,Yard,Mid"),
        ("dim_department", "duplicate", 1, "1,Tills,Mid"),
        ("dim_department", "malformed", 1, "3"),
        ("dim_promotion_history", "malformed", 1, "4,1,,,,Y"),
        ("dim_promotion_history", "orphan", 1, "2,9,,,,"),
    ]
    unresolved_df = tables.read(refresh.UNRESOLVED_REFERENCES_TABLE)
    assert collect_tuples(unresolved_df) == [("dim_employee", "department_id", 1, 2)]
    assert collect_tuples(checks.foreign_key_check(spark, target)) == collect_tuples(
        unresolved_df
    )


def test_all_loaders_retain_raw_text_of_rounded_records(spark, tmp_path, target):
    rounded_record = "1,Ada,,,,5.55,,,,,"
    exact_record = "2,Bo,,,,5.500,,,,,"
    records = export(
        dim_employee=[
            rounded_record,
            rounded_record,
            exact_record,
            "3,Cy,,,,5.55,,,x,,",
        ]
    )
    folder = write_warehouse(tmp_path / "in", csv_records=records)
    refresh.warehouse_full_refresh(spark, folder, target)
    increments.employee_upsert(spark, folder, target)
    ingest.stream_csv_ingest(spark, folder, target)
    tables = TableSet(spark, target)
    commutes_df = tables.read("dim_employee").select("commute_distance_km")
    assert collect_sorted_rows(commutes_df) == [(Decimal("5.5"),), (Decimal("5.6"),)]
    assert collect_tuples(tables.read(refresh.ROUNDED_RECORDS_TABLE)) == [
        ("dim_employee", 2, rounded_record)
    ]
    for name in (
        increments.rounded_records_table_name("dim_employee"),
        ingest.ROUNDED_RECORDS,
    ):
        assert (
            collect_tuples(tables.read(name).select("csv_text"))
            == [(rounded_record,)] * 2
        )


def test_interrupted_refresh_preserves_previous_load(spark, messy, tmp_path, target):
    def collect_employees():
        return collect_sorted_rows(Warehouse(spark, target).employees)

    small_folder = write_warehouse(tmp_path, csv_records=SMALL_EXPORT)
    refresh.warehouse_full_refresh(spark, small_folder, target)
    previous_rows = collect_employees()
    with stopped_before_publishing():
        refresh.warehouse_full_refresh(spark, messy, target)
    assert collect_employees() == previous_rows and len(previous_rows) == 2

    rerun_df = refresh.warehouse_full_refresh(spark, messy, target)
    assert_matches_definition(rerun_df, "warehouse_full_refresh", messy)


def test_refresh_from_csv_files_requires_all_tables(spark, tmp_path):
    (tmp_path / "dim_promotionhistory.csv").touch()
    with pytest.raises(
        FileNotFoundError, match="dim_compensation, dim_engagement_survey"
    ):
        refresh.refresh_from_csv_files(spark, str(tmp_path))


def test_malformed_interviews_are_quarantined(spark, tmp_path, target):
    # The interviews are synthetic test data.
    lines = [
        '1,2,2024-01-01,Pay," said ""no"",\r\nand left\\",Y,True',
        "2,x,,,,,",
        "3,2",
    ]
    folder = write_warehouse(tmp_path, csv_records=export(dim_exit_interview=lines))
    interviews_df = increments.csv_read_exit_interviews(spark, folder, target)
    assert collect_tuples(interviews_df.select("exit_interview_text")) == [
        (' said "no",\r\nand left\\',)
    ]
    assert all(field.metadata["comment"] for field in interviews_df.schema)
    quarantine_df = TableSet(spark, target).read(
        increments.quarantine_table_name("dim_exit_interview")
    )
    assert collect_sorted_rows(quarantine_df) == [
        ("malformed", "2,x,,,,,"),
        ("malformed", "3,2"),
    ]


def test_fact_append_is_idempotent_across_interruptions_and_reruns(
    spark, messy, target
):
    def get_row_counts():
        names = ["fact_employment", increments.quarantine_table_name("fact_employment")]
        return [TableSet(spark, target).read(name).count() for name in names]

    with stopped_before_publishing(after=1):
        increments.fact_append(spark, messy, target)
    assert collect_sorted_rows(Warehouse(spark, target).fact) == collect_sorted_rows(
        Warehouse(spark, messy).fact
    )

    assert_matches_definition(
        increments.fact_append(spark, messy, target), "fact_append", messy
    )
    first_run_counts = get_row_counts()
    assert (
        increments.fact_append(spark, messy, target)
        .filter("rows_appended > 0")
        .isEmpty()
    )
    assert get_row_counts() == first_run_counts and first_run_counts[1] > 0


def test_employee_upsert_is_idempotent_across_interruptions_and_reruns(
    spark, messy, target
):
    with stopped_before_publishing(after=1):
        increments.employee_upsert(spark, messy, target)
    assert collect_sorted_rows(
        Warehouse(spark, target).employees
    ) == collect_sorted_rows(Warehouse(spark, messy).employees)

    first_run_df = increments.employee_upsert(spark, messy, target)
    assert {kind for (kind,) in collect_tuples(first_run_df.select("change_kind"))} == {
        "inserted",
        "updated",
        "unchanged",
    }
    second_run_df = increments.employee_upsert(spark, messy, target)
    assert collect_sorted_rows(second_run_df) == [
        (*row[:-1], "unchanged") for row in collect_sorted_rows(first_run_df)
    ]
    quarantine_df = TableSet(spark, target).read(
        increments.quarantine_table_name("dim_employee")
    )
    assert collect_sorted_rows(quarantine_df.select("reason").distinct()) == [
        ("bad_key",),
        ("malformed",),
    ]
