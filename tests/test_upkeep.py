"""Tests for the tables the upkeep jobs write, including after reruns and interrupted runs."""

import shutil
from datetime import date, timedelta

import pytest

from tenurescope.plans.loading.checks import history_integrity_check
from tenurescope.plans.loading.increments import fact_append
from tenurescope.plans.loading.refresh import warehouse_full_refresh
from tenurescope.plans.reporting.attrition import monthly_attrition
from tenurescope.plans.upkeep import dimensions, month_close, pay, snapshots
from tenurescope.settings import OPEN_MONTHS
from tenurescope.sources.schema import SCHEMAS
from tenurescope.sources.table_set import TableSet, collect_partition_values
from tenurescope.sources.warehouse import (
    NUM_MONTH_PARTITIONS,
    Warehouse,
    with_month_partition,
)
from tests.support import (
    assert_matches_definition,
    calendar,
    export,
    collect_sorted_rows,
    stopped_before_publishing,
    collect_tuples,
    write_warehouse,
)

FACT_TABLE = "fact_employment"


def make_feed_message(feed_id, kind, effective_date, **payload):
    metadata = {
        "employee_id": 1,
        "effective_date": effective_date,
        "received_at": "2026-03-01",
    }
    return {"feed_id": feed_id, "kind": kind, **metadata, **payload}


def test_month_close_is_atomic_and_idempotent(spark, messy, target):
    with stopped_before_publishing(after=1):
        month_close.snapshot_month_close(spark, messy, target)
    for _ in range(2):
        closed = month_close.snapshot_month_close(spark, messy, target)
        assert_matches_definition(closed, "snapshot_month_close", messy)

    source = Warehouse(spark, messy)
    tables = TableSet(spark, target)
    assert tables.read(FACT_TABLE).columns == SCHEMAS[FACT_TABLE].names
    added = tables.read_parts(FACT_TABLE).join(closed, "employment_sk", "semi")
    retained = source.fact.join(added, ["employee_id", "snapshot_date_id"], "anti")
    assert tables.read(FACT_TABLE).count() == retained.count() + closed.count()
    all_stored = tables.read(FACT_TABLE).union(
        tables.read(month_close.EARLY_SNAPSHOTS_TABLE)
    )
    assert source.fact.subtract(all_stored).isEmpty()
    constants = added.select(
        "part", "snapshot_date_id", "pto_hours_available", "is_active"
    ).distinct()
    assert collect_sorted_rows(constants) == [
        (str(month_id), month_id, 80, True) for month_id in (10, 8, 9)
    ]
    key_columns = ["employee_id", "department_id", "store_id", "manager_id"]
    assert (
        added.select(key_columns)
        .subtract(source.employees.select(key_columns))
        .isEmpty()
    )
    assert tables.read("dim_date").count() == 10


@pytest.mark.parametrize("in_place", [True, False])
def test_incremental_month_close_matches_batch_close(
    spark, sample, tmp_path, target, in_place
):
    source_dir = str(tmp_path)
    target = source_dir if in_place else target
    for name in SCHEMAS:
        shutil.copyfile(
            f"{sample(0.001)}/{name}.parquet", f"{source_dir}/{name}.parquet"
        )
    batch = month_close.snapshot_month_close(spark, sample(0.001))
    for month in OPEN_MONTHS:
        month_close.snapshot_month_close(spark, source_dir, target, [month])
    incremental = month_close.snapshot_month_close(spark, source_dir, target)
    assert collect_sorted_rows(
        incremental.drop("employment_sk")
    ) == collect_sorted_rows(batch.drop("employment_sk"))

    assert (
        collect_tuples(monthly_attrition(spark, source_dir))[-1][0] == OPEN_MONTHS[-1]
    ) == in_place
    exits = month_close.exit_records(spark, source_dir, target)
    assert not exits.isEmpty()
    assert_matches_definition(exits, "exit_records", sample(0.001))


def test_closing_partially_loaded_month_adds_only_missing_employees(spark, tmp_path):
    employees = [{"employee_id": key, "hire_date": "2025-01-01"} for key in (1, 2)]
    existing_rows = [{"employment_sk": 7, "employee_id": 2, "snapshot_date_id": 1}]
    source_dir = write_warehouse(
        tmp_path,
        dim_date=calendar(2025, 12, 1),
        dim_employee=employees,
        fact_employment=existing_rows,
    )
    closed = month_close.snapshot_month_close(
        spark, source_dir, months=[date(2025, 12, 1)]
    )
    assert collect_sorted_rows(closed.select("employment_sk", "employee_id")) == [
        (7, 2),
        (8, 1),
    ]
    with pytest.raises(ValueError, match="before the calendar"):
        month_close.snapshot_month_close(spark, source_dir, months=[date(2025, 11, 1)])


def test_first_month_close_initializes_date_dimension(spark, tmp_path, target):
    source_dir = write_warehouse(
        tmp_path, dim_employee=[{"employee_id": 1, "hire_date": "2026-01-31"}]
    )
    closed = month_close.snapshot_month_close(spark, source_dir, target)
    assert collect_sorted_rows(closed.select("employment_sk", "tenure_months")) == [
        (1, 1),
        (2, 2),
    ]
    assert Warehouse(spark, target).calendar.count() == 3


def test_month_close_supports_point_in_time_pay_rates(spark, tmp_path):
    employee = {
        "employee_id": 1,
        "hire_date": "2025-01-01",
        "employment_type": "Hourly",
    }
    history = [
        {
            "compensation_id": rate,
            "employee_id": 1,
            "effective_date": effective_date,
            "pay_rate": rate,
        }
        for rate, effective_date in [(15, "2025-01-01"), (16, "2026-02-02")]
    ]
    source_dir = write_warehouse(
        tmp_path,
        dim_date=calendar(2025, 12, 1),
        dim_employee=[employee],
        dim_compensation=history,
    )
    for point_in_time, rates in [(False, [16, 16, 16]), (True, [15, 15, 16])]:
        closed = month_close.snapshot_month_close(
            spark, source_dir, point_in_time=point_in_time
        )
        assert collect_sorted_rows(closed.select("snapshot_month", "hourly_rate")) == [
            *zip(OPEN_MONTHS, rates)
        ]


def test_exit_records_append_is_idempotent(spark, messy, target):
    for _ in range(2):
        records = month_close.exit_records(spark, messy, target)
        assert_matches_definition(records, "exit_records", messy)
    expected = Warehouse(spark, messy).interviews.unionByName(records)
    assert collect_sorted_rows(
        Warehouse(spark, target).interviews
    ) == collect_sorted_rows(expected)


def test_exit_records_after_full_refresh_match_fresh_run(spark, tmp_path):
    february = [date(2026, 2, 1)]
    csv_records = export(
        dim_employee=["1,Ada,,,2020-01-01,,,,,,"], dim_exit_interview=["50,1,,,,,"]
    )
    feed = [make_feed_message(1, "measures", "2026-02-10", attrition_flag=True)]
    source_dir = write_warehouse(tmp_path, csv_records=csv_records, hr_feed=feed)
    assert month_close.exit_records(spark, source_dir, source_dir).isEmpty()
    for _ in range(2):
        warehouse_full_refresh(spark, source_dir, source_dir)
        fresh = collect_tuples(
            month_close.exit_records(spark, source_dir, months=february)
        )
        in_place = collect_tuples(
            month_close.exit_records(spark, source_dir, source_dir, february)
        )
        assert in_place == fresh == [(51, 1, february[0], None, None, None, False)]


def test_incremental_exit_records_before_month_close_have_no_duplicates(
    spark, tmp_path, target
):
    feed = [
        make_feed_message(n, "measures", f"2026-0{n}-10", attrition_flag=True)
        for n in (1, 2)
    ]
    employees = [{"employee_id": 1, "hire_date": "2020-01-01"}]
    source_dir = write_warehouse(tmp_path, dim_employee=employees, hr_feed=feed)
    runs = [
        month_close.exit_records(spark, source_dir, target, [month])
        for month in OPEN_MONTHS[:2]
    ]
    assert [records.count() for records in runs] == [1, 0]


def test_month_close_supersedes_early_snapshots(spark, tmp_path, target):
    source_dir = write_warehouse(
        tmp_path,
        dim_date=calendar(2025, 12, 1),
        dim_employee=[
            {"employee_id": key, "hire_date": "2025-01-01"} for key in (1, 2)
        ],
        csv_records=export(fact_employment=["7,1,2" + "," * 14, "8,9,2" + "," * 14]),
    )
    fact_append(spark, source_dir, target)
    for _ in range(2):
        month_close.snapshot_month_close(spark, source_dir, target, [date(2026, 1, 1)])
    tables = TableSet(spark, target)
    assert [row[:3] for row in collect_sorted_rows(tables.read(FACT_TABLE))] == [
        (8, 9, 2),
        (9, 1, 2),
        (10, 2, 2),
    ]
    assert [
        row[0]
        for row in collect_sorted_rows(tables.read(month_close.EARLY_SNAPSHOTS_TABLE))
    ] == [7, 8]


def test_partition_count_is_bounded_for_orphaned_date_ids(spark):
    orphaned_ids = spark.range(50_000).selectExpr(
        "nullif(xxhash64(id), xxhash64(7L)) AS snapshot_date_id"
    )
    assert (
        len(collect_partition_values(with_month_partition(orphaned_ids)))
        == NUM_MONTH_PARTITIONS + 1
    )


def write_warehouse_with_doubling_feed(path, num_raises):
    start_date = date(2025, 1, 1)
    base_pay = {
        "compensation_id": 1,
        "employee_id": 1,
        "effective_date": start_date,
        "pay_rate": 60_000,
    }
    feed = [
        make_feed_message(n, "raise", start_date + timedelta(n + 1), raise_factor=2)
        for n in range(num_raises)
    ]
    return write_warehouse(path, dim_compensation=[base_pay], hr_feed=feed)


def test_pay_rate_exceeding_column_precision_is_preserved(spark, tmp_path, target):
    source_dir = write_warehouse_with_doubling_feed(tmp_path, 18)
    assert (
        collect_sorted_rows(pay.compound_raises(spark, source_dir))[-1][-1]
        == 15_728_640_000
    )
    for _ in range(2):
        current = pay.pay_history_merge(spark, source_dir, target).filter("is_current")
        assert collect_tuples(current.select("pay_rate")) == [(15_728_640_000,)]


@pytest.mark.parametrize("times", [50, 100])
def test_pay_history_merge_fails_on_rate_overflow(spark, tmp_path, target, times):
    with pytest.raises(Exception, match="does not fit"):
        pay.pay_history_merge(
            spark, write_warehouse_with_doubling_feed(tmp_path, times), target
        )
    assert Warehouse(spark, target).compensation.count() == 1


def test_raises_are_rounded_at_every_step(spark, tmp_path):
    base_pay = {"compensation_id": 1, "employee_id": 1, "effective_date": "2025-01-01"}
    feed = [
        make_feed_message(1, "raise", "2026-02-01", raise_factor=1.12),
        make_feed_message(2, "raise", "2026-01-01", raise_factor=1.03),
        make_feed_message(3, "raise", "2026-04-01", raise_factor=2),
    ]
    history = [base_pay | {"pay_rate": 15.15}]
    source_dir = write_warehouse(tmp_path, dim_compensation=history, hr_feed=feed)
    assert collect_sorted_rows(pay.compound_raises(spark, source_dir)) == [
        (1, date(2026, 1, 1), 1, 15.15, 15.6),
        (1, date(2026, 2, 1), 2, 15.6, 17.47),
    ]


def test_pay_history_merge_passes_integrity_check_without_data_loss(
    spark, messy, target
):
    source = Warehouse(spark, messy).compensation
    with stopped_before_publishing(after=1):
        pay.pay_history_merge(spark, messy, target)
    assert collect_sorted_rows(
        Warehouse(spark, target).compensation
    ) == collect_sorted_rows(source)

    for _ in range(2):
        history = pay.pay_history_merge(spark, messy, target)
        assert_matches_definition(history, "pay_history_merge", messy)
    quarantined = TableSet(spark, target).read(pay.QUARANTINE_TABLE).drop("reason")
    assert collect_sorted_rows(quarantined) == collect_sorted_rows(
        source.join(history, "compensation_id", "anti")
    )

    dimensions.promotion_history_backfill(spark, messy, target)
    violations = history_integrity_check(spark, target)
    assert violations.filter("history_table = 'dim_compensation'").isEmpty()


def test_promotion_backfill_is_idempotent(spark, messy, target):
    added = dimensions.promotion_history_backfill(spark, messy, target)
    assert dimensions.promotion_history_backfill(spark, messy, target).isEmpty()
    expected = Warehouse(spark, messy).promotions.unionByName(added)
    assert collect_sorted_rows(
        Warehouse(spark, target).promotions
    ) == collect_sorted_rows(expected)


def test_corrections_rewrite_only_affected_partitions(spark, tmp_path, target):
    fact = [
        {
            "employment_sk": key,
            "employee_id": employee_id,
            "snapshot_date_id": month,
            "overtime_hours": 1,
        }
        for key, (employee_id, month) in enumerate(
            [(1, 1), (1, 2), (1, 2), (2, 2), (1, None)]
        )
    ]
    feed = [
        make_feed_message(
            9, "measures", "2025-02-14", performance_rating=4, attrition_flag=True
        )
    ]
    source_dir = write_warehouse(
        tmp_path, dim_date=calendar(2025, 1, 2), fact_employment=fact, hr_feed=feed
    )
    with stopped_before_publishing(after=1):
        snapshots.fact_correction_merge(spark, source_dir, target)
    unaffected_files = (
        TableSet(spark, target).read_parts(FACT_TABLE, ["1", "undated"]).inputFiles()
    )

    for _ in range(2):
        merged = snapshots.fact_correction_merge(spark, source_dir, target)
        assert collect_sorted_rows(merged) == [
            (key, 9, 1.0, None, 4, True, True) for key in (1, 2)
        ]
    tables = TableSet(spark, target)
    assert tables.version == 2
    assert len(unaffected_files) == 2 and set(unaffected_files) < set(
        tables.read(FACT_TABLE).inputFiles()
    )
    regretted_flags = dict(
        collect_tuples(
            tables.read(FACT_TABLE).select("employment_sk", "regretted_attrition_flag")
        )
    )
    assert regretted_flags == {0: None, 1: True, 2: True, 3: None, 4: None}


def test_fact_rekey_preserves_values_under_new_surrogate_keys(spark, messy, target):
    key_map = snapshots.fact_truncate_rekey(spark, messy, target).select(
        "employment_sk", "new_sk"
    )
    source = Warehouse(spark, messy).fact
    expected = source.join(key_map, "employment_sk").select(
        "new_sk", *source.columns[1:]
    )
    assert collect_sorted_rows(Warehouse(spark, target).fact) == collect_sorted_rows(
        expected
    )
    assert (
        len(collect_partition_values(TableSet(spark, target).read_parts(FACT_TABLE)))
        == 7
    )


def test_seed_dimensions_requires_new_warehouse(spark, target):
    tiers = {"Tills": "Shop", "Buying": "Mid"}
    assert (
        dimensions.seed_dimensions(spark, target, date(2024, 1, 15), 36, tiers).count()
        == 36
    )
    departments = Warehouse(spark, target).departments
    assert collect_sorted_rows(departments) == [
        (1, "Tills", "Shop"),
        (2, "Buying", "Mid"),
    ]
    with pytest.raises(FileExistsError):
        dimensions.seed_dimensions(spark, target, date(2020, 1, 1), 1, tiers)
