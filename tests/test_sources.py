"""Test published tables, CSV I/O, the warehouse and the shared scratch directory."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tenurescope.session import run_concurrently
from tenurescope.sources import scratch
from tenurescope.sources.csv_files import land_records, read_csv, write_csv
from tenurescope.sources.schema import SCHEMAS, conform_to_schema
from tenurescope.sources.table_set import MAX_WRITES, TableSet
from tenurescope.sources.warehouse import Warehouse
from tests.support import (
    append_parquet_file,
    configured,
    export,
    create_df,
    collect_sorted_rows,
    file_split_conf,
    collect_tuples,
    write_warehouse,
)

DEPARTMENT_SCHEMA = SCHEMAS["dim_department"].simpleString()


def create_partitioned_df(spark, *rows):
    return create_df(spark, "id long, part string", rows)


def test_publish_commits_changes_atomically(spark, target):
    writer = TableSet(spark, target)
    writer.replace("a", spark.range(2))
    writer.append("b", spark.range(3))
    writer.notes["loaded"] = 1
    assert writer.read("b").count() == 3
    assert "a" not in TableSet(spark, target)

    writer.publish()
    reader = TableSet(spark, target)
    assert (reader.read("a").count(), reader.read("b").count()) == (2, 3)
    assert reader.notes == {"loaded": 1}


def test_reader_keeps_snapshot_when_table_is_replaced(spark, target):
    tables = TableSet(spark, target)
    original_df = tables.replace("a", spark.range(2))
    old_locations = tables.locations("a")
    tables.replace("a", tables.read("a").union(spark.range(5)))
    tables.publish()
    assert (original_df.count(), tables.read("a").count()) == (2, 7)
    assert tables.superseded_folders() == old_locations


def test_second_concurrent_writer_fails_to_publish(spark, target):
    first_writer = TableSet(spark, target)
    second_writer = TableSet(spark, target)
    first_writer.replace("a", spark.range(1))
    second_writer.replace("a", spark.range(2))
    first_writer.publish()
    with pytest.raises(FileExistsError):
        second_writer.publish()
    assert TableSet(spark, target).read("a").count() == 1


def test_partition_overwrite_preserves_other_partitions_and_partition_values(
    spark, target
):
    tables = TableSet(spark, target)
    tables.replace("a", create_partitioned_df(spark, (1, "01"), (2, "02"), (3, "03")))
    untouched_files = tables.read_parts("a", ["01"]).inputFiles()
    tables.replace_parts("a", create_partitioned_df(spark, (4, "02")), ["02", "03"])
    assert collect_sorted_rows(tables.read_parts("a")) == [(1, "01"), (4, "02")]
    assert tables.read_parts("a", ["01"]).inputFiles() == untouched_files
    assert collect_tuples(tables.read_parts("a", ["03"])) == []


def test_table_set_resolves_latest_version(spark, target):
    tables = TableSet(spark, target)
    for version in range(20):
        assert TableSet(spark, target).version == version
        tables.publish()


def test_compaction_merges_small_writes_per_partition_and_skips_large_write(
    spark, target
):
    tables = TableSet(spark, target)
    large_df = tables.append(
        "a",
        create_partitioned_df(spark, (0, "y"), *[(-n * n, "x") for n in range(20_000)]),
    )
    for row_id in range(1, MAX_WRITES + 2):
        tables.append("a", create_partitioned_df(spark, (row_id, "x")))
    assert len(tables.locations("a")) == 4
    assert set(large_df.inputFiles()) < set(tables.read("a").inputFiles())
    assert tables.read("a").count() == 20_002 + MAX_WRITES


def test_append_resolves_columns_by_name(spark, target):
    tables = TableSet(spark, target)
    tables.append("a", create_df(spark, "x long, y long", [(1, 2)]))
    tables.append("a", create_df(spark, "y int, x int", [(4, 3)]))
    assert collect_sorted_rows(tables.read("a")) == [(1, 2), (3, 4)]
    with pytest.raises(ValueError, match="has the columns"):
        tables.append("a", create_df(spark, "x long", [(5,)]))


def test_warehouse_prefers_published_table_and_detects_changes(spark, tmp_path):
    warehouse_dir = write_warehouse(tmp_path, dim_store=[{"store_id": 1}])
    fingerprints = [
        Warehouse(spark, warehouse_dir).fingerprint(["dim_store"]) for _ in range(2)
    ]
    append_parquet_file(warehouse_dir, "dim_store", [{"store_id": 2}])
    fingerprints.append(Warehouse(spark, warehouse_dir).fingerprint(["dim_store"]))

    tables = TableSet(spark, warehouse_dir)
    tables.replace(
        "dim_store", Warehouse(spark, warehouse_dir).stores.filter("store_id = 2")
    )
    tables.publish()
    fingerprints.append(Warehouse(spark, warehouse_dir).fingerprint(["dim_store"]))
    assert collect_tuples(
        Warehouse(spark, warehouse_dir).stores.select("store_id")
    ) == [(2,)]
    assert fingerprints[0] == fingerprints[1] and len(set(fingerprints)) == 3


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(st.tuples(*[st.text(",\"\\\r\n\t #\0'aé🙂\ufeff\u2028")] * 2), min_size=40)
)
def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path_factory, texts):
    rows = [(row_id, *pair) for row_id, pair in enumerate(texts)]
    output_dir = str(tmp_path_factory.mktemp("csv") / "out")
    write_csv(create_df(spark, DEPARTMENT_SCHEMA, rows), output_dir)
    result_df = read_csv(spark, output_dir, "dim_department").drop(
        "is_rounded", "bad_dates", "csv_text"
    )
    assert collect_sorted_rows(result_df) == [
        (row_id, a or None, b or None, False) for row_id, a, b in rows
    ]


def test_header_matching_ignores_order_case_and_naming_style(spark, tmp_path):
    path = tmp_path / "calendar.csv"
    header = b"Year,DateID,FULL_DATE,Month,MonthName,FiscalQuarter"
    path.write_bytes(header + b"\r\n2024,7.0,x,2,Feb,Q1\r\n")
    result_df = read_csv(spark, str(path), "dim_date")
    assert collect_tuples(result_df.drop("csv_text")) == [
        (7, None, 2024, 2, "Feb", "Q1", False, False, 1)
    ]
    assert result_df.schema["cal_year"].metadata == {"comment": "Calendar year"}


@pytest.mark.parametrize("start, end", [("", "\n"), ("", "\r\n"), ("\ufeff", "\r\n")])
def test_quoted_newlines_are_preserved_with_lf_and_crlf(spark, tmp_path, start, end):
    lines = ["DepartmentID,DepartmentName,DeptTier", '1,"a\r\nb\nc","x"', "2,d,y", ""]
    (tmp_path / "a.csv").write_bytes((start + end.join(lines)).encode())
    result_df = conform_to_schema(
        read_csv(spark, str(tmp_path), "dim_department"), "dim_department"
    )
    assert collect_sorted_rows(result_df) == [(1, "a\r\nb\nc", "x"), (2, "d", "y")]


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_large_csv_is_split_across_tasks_with_consistent_validation(
    spark, tmp_path, end
):
    def write_and_read(*extra_records):
        path = tmp_path / f"fact-{len(extra_records)}.csv"
        path.write_bytes(
            end.join(
                [",".join(SCHEMAS[table_name].names), *lines, *extra_records, ""]
            ).encode()
        )
        with configured(spark, file_split_conf("32k")):
            records_df = read_csv(spark, str(path), table_name)
            return records_df.rdd.getNumPartitions(), collect_sorted_rows(records_df)

    # Synthetic malformed records for this test.
    table_name = "fact_employment"
    multiline_record = f'9999,"two{end}lines",1'
    lines = [
        f'{n},"7",1,1,1,1,,15.5,0.25,1,80,3,3.5,9,true,false,false' for n in range(4000)
    ]
    lines[100:103] = ["100,too,few", "101,x" + "," * 15, ""]
    (n_tasks, rows), (n_tasks_multiline, rows_multiline) = (
        write_and_read(),
        write_and_read(multiline_record),
    )
    assert n_tasks > 5 and len(rows) == 3999 and sum(row[-4] for row in rows) == 2
    assert (
        n_tasks_multiline > 3
        and rows_multiline[:-1] == rows
        and rows_multiline[-1][-1] == multiline_record
    )


def test_read_csv_rejects_inconsistent_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("department_id,department_name,dept_tier\n1,a,x\n")
    (tmp_path / "b.csv").write_text("department_id,dept_tier,department_name\n2,x,b\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, str(tmp_path), "dim_department").collect()


def test_read_csv_rejects_header_that_does_not_match_schema(spark, tmp_path):
    (tmp_path / "a.csv").write_text("department_id,name,dept_tier\n1,a,b\n")
    with pytest.raises(ValueError, match="does not list the columns"):
        read_csv(spark, str(tmp_path), "dim_department")


def test_every_landed_file_starts_with_header(spark, tmp_path):
    records = export(dim_department=[f'{n},"two\nlines",x' for n in range(30)])
    for offset in range(3):
        append_parquet_file(tmp_path, "csv_records", records[offset::3])
    staged_df = Warehouse(spark, tmp_path).csv_records
    department_csv, store_csv = land_records(
        staged_df, ["dim_department", "dim_store"], f"{tmp_path}/in"
    )
    first_lines = [
        path.read_text().split("\n")[0]
        for path in Path(department_csv.path).glob("part-*")
    ]
    assert first_lines == ["DEPARTMENT_ID,DEPARTMENT_NAME,DEPT_TIER"] * 4
    assert store_csv.read(spark).isEmpty()
    result_df = conform_to_schema(department_csv.read(spark), "dim_department")
    assert collect_sorted_rows(result_df) == [(n, "two\nlines", "x") for n in range(30)]


def test_scratch_uses_configured_checkpoint_directory(spark, tmp_path):
    scratch.shared_folder(spark)
    with configured(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with configured(spark, {scratch.CHECKPOINT_SETTING: str(tmp_path)}):
            assert all(
                str(tmp_path) in f
                for f in scratch.materialize(spark.range(3)).inputFiles()
            )


def test_short_lived_scratch_deletes_only_intermediates_created_in_scope(spark):
    def input_files_exist(df):
        return all(Path(urlparse(uri).path).exists() for uri in df.inputFiles())

    outer_df = scratch.materialize(spark.range(3))
    with scratch.short_lived_scratch(spark):
        (inner_df,) = run_concurrently(spark, [lambda: scratch.materialize(outer_df)])
        table_df = TableSet(spark).replace("kept", inner_df)
    assert [input_files_exist(df) for df in (outer_df, inner_df, table_df)] == [
        True,
        False,
        True,
    ]


def test_materialize_and_clean_up_keeps_only_final_result(spark):
    def build_df():
        intermediate_df = scratch.materialize(spark.range(3))
        intermediate_files.extend(intermediate_df.inputFiles())
        return intermediate_df

    intermediate_files = []
    assert scratch.materialize_and_clean_up(spark, build_df).count() == 3
    assert intermediate_files and not any(
        Path(urlparse(uri).path).exists() for uri in intermediate_files
    )
