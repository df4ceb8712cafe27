"""Test CSV staging, using Python's csv reader as the reference for parsing and record numbering."""

import csv
import io
import random
from unittest import mock

import pytest

from tenurescope.plans.loading.increments import employee_upsert
from tenurescope.plans.loading.staging import stage_csv_files
from tenurescope.sources import csv_splits
from tenurescope.sources.schema import SCHEMAS
from tenurescope.sources.warehouse import Warehouse
from tests.support import (
    configured,
    collect_sorted_rows,
    file_split_conf,
    write_warehouse,
)

COLUMNS = SCHEMAS["dim_department"].names


def departments(seed, column_order, line_terminator):
    """Generate CSV text with runs of simple records, blank lines and quoted fields spanning many splits."""
    rng = random.Random(seed)
    buffer = io.StringIO(newline="")
    writer = csv.DictWriter(
        buffer,
        column_order,
        lineterminator=line_terminator,
        quoting=csv.QUOTE_NONNUMERIC,
    )
    writer.writeheader()
    fragments = ["a", "é🙂", ",", '"', "\n", "\r\n", "\n\n", "\n7,looks,whole\n"]
    for n in range(1200):
        name = "".join(rng.choices(fragments, k=4)) if n // 200 % 2 else f"calm, {n}"
        name = "no quote here\n" * 300 if n % 450 == 20 else name
        writer.writerow(dict(zip(COLUMNS, [n, name, "Mid"])))
        buffer.write(line_terminator * (1500 if n == 700 else n % 311 == 0))
    return buffer.getvalue()


def parse_csv_sequentially(text):
    """Return (record number, first line number, fields in schema order) for each record, header first."""
    reader = csv.reader(io.StringIO(text, newline="\n"))
    records = []
    header, first_line = next(reader), 2
    for fields in reader:
        if fields:
            records.append(
                (
                    len(records) + 2,
                    first_line,
                    [fields[header.index(name)] for name in COLUMNS],
                )
            )
        first_line = reader.line_num + 1
    return [(1, 1, COLUMNS), *records]


def test_record_numbering_across_splits_matches_sequential_reader(spark, tmp_path):
    csv_texts = [departments(1, COLUMNS, "\n"), departments(2, COLUMNS[::-1], "\r\n")]
    (tmp_path / "Dim_Department").mkdir()
    for name, text in zip("abc", [csv_texts[0], "\ufeff" + csv_texts[1], ""]):
        (tmp_path / "Dim_Department" / f"{name}.csv").write_bytes(text.encode())
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "1k"}):
        staged_rows = collect_sorted_rows(stage_csv_files(spark, str(tmp_path)))
    actual = [
        (record_number, first_line, next(csv.reader(io.StringIO(text, newline="\n"))))
        for *_, record_number, text, first_line in staged_rows
    ]
    assert actual == parse_csv_sequentially(csv_texts[0]) + parse_csv_sequentially(
        csv_texts[1]
    )
    assert [row[0] for row in staged_rows] == list(range(1, 2403))


def test_quoted_newline_shuffles_only_affected_split(spark, tmp_path):
    records = [f'{n},"name, {n}",Mid' for n in range(20_000)]
    records[9000] = '9000,"two\nlines",Mid'
    (tmp_path / "large.csv").write_text("\n".join(records))
    patcher = mock.patch.object(
        csv_splits, "_composed", side_effect=csv_splits._composed
    )
    with configured(spark, file_split_conf("32k")), patcher as composed_spy:
        result_df = csv_splits.assemble_records(
            csv_splits.read_file_lines(spark, str(tmp_path))
        )
    assert collect_sorted_rows(result_df.drop("origin")) == [
        (n + 1, n + 1 + (n > 9000), record) for n, record in enumerate(records)
    ]
    assert (
        max(call.args[0].count() for call in composed_spy.call_args_list)
        < len(records) / 10
    )


def test_staged_records_feed_upsert_and_invalid_header_leaves_them_unchanged(
    spark, tmp_path
):
    existing_rows = [
        {"employee_id": 1, "full_name": "Kept"},
        {"employee_id": 2, "full_name": "Old"},
    ]
    warehouse_dir = write_warehouse(tmp_path / "hr", dim_employee=existing_rows)
    export_dir = tmp_path / "export"
    other_columns = SCHEMAS["dim_employee"].names[2:]
    empty_fields = "," * len(other_columns)
    lines = [
        f"FullName,EmployeeID,{','.join(other_columns)}",
        f"First,2{empty_fields}",
        f'"Two\nLines",3{empty_fields}',
    ]
    export_dir.mkdir()
    (export_dir / "dim_employee.csv").write_text(
        "\n".join([*lines, "too,few", f"Last,2{empty_fields}"])
    )
    staged_df = stage_csv_files(spark, str(export_dir), warehouse_dir)
    assert collect_sorted_rows(
        staged_df.filter("csv_text = 'too,few'").select("line_no", "first_line")
    ) == [(4, 5)]

    (export_dir / "dim_store.csv").write_text("store_id,name\n1,a\n")
    with pytest.raises(ValueError, match="dim_store.csv does not list the columns"):
        stage_csv_files(spark, str(export_dir), warehouse_dir)
    assert Warehouse(spark, warehouse_dir).csv_records.count() == 5
    merged_df = employee_upsert(spark, warehouse_dir).select(
        "employee_id", "full_name", "change_kind"
    )
    assert collect_sorted_rows(merged_df) == [
        (1, "Kept", "unchanged"),
        (2, "Last", "updated"),
        (3, "Two\nLines", "inserted"),
    ]


def test_staging_rejects_directory_without_tables(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        stage_csv_files(spark, str(tmp_path))
