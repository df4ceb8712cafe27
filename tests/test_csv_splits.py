"""Test split reads of large multiline CSV files against single-task reads and Python's `csv`."""

import csv
import io
import random

import pytest

from tenurescope.sources.csv_files import read_csv
from tenurescope.sources.files import data_file_sizes
from tenurescope.sources.schema import SCHEMAS, conform_to_schema
from tenurescope.sources.warehouse import Warehouse
from tests.support import (
    configured,
    get_max_task_share,
    read_rows,
    collect_sorted_rows,
    file_split_conf,
)

HEADER = "DepartmentID,DepartmentName,DeptTier"


def read_with_split_size(spark, path, split_size, table="dim_department"):
    """Return the CSV records and the largest fraction of them produced by a single task."""
    with configured(spark, file_split_conf(split_size)):
        records_df = read_csv(spark, str(path), table)
        return records_df.toArrow(), get_max_task_share(records_df)


@pytest.mark.parametrize("start, end", [("", "\n"), ("\ufeff", "\r\n")])
def test_split_read_matches_single_task_rows_and_rejections(
    spark, tmp_path, start, end
):
    # Synthetic malformed records: stray quotes, extra fields and quoted text resembling a record.
    rng = random.Random(len(end))
    fragments = [
        "a",
        "é🙂",
        ",",
        '""',
        " ",
        "\\",
        "\n",
        "\r\n",
        end * 2,
        f"{end}7,looks,whole{end}",
    ]
    edge_case_fields = [
        '5" nail',
        '"a"b',
        '"a" ',
        '"said "no" twice"',
        '""',
        "",
        " ",
        'x""',
        ' "y',
    ]

    def make_field(allow_edge_cases):
        quoted = '"' + "".join(rng.choices(fragments, k=rng.randrange(6))) + '"'
        return rng.choice(
            [
                quoted,
                quoted,
                quoted,
                "plain",
                rng.choice(edge_case_fields) * allow_edge_cases,
            ]
        )

    # After a stray quote in the last field, Spark's built-in reader keeps the CR of a CRLF as text.
    records = [
        f"{n},{make_field(True)},{make_field(len(end) == 1)}" for n in range(1500)
    ]
    records[::23] = [f"{record}," for record in records[::23]]
    records[700:704] = [
        "",
        "  ",
        "x,not,numbered",
        '9,"' + f"no quote here{end}" * 900 + '",long',
    ]
    path = tmp_path / "export.csv"
    path.write_bytes(
        (start + end.join([HEADER, *records, '1500,last,"never closed'])).encode()
    )
    expected = collect_sorted_rows(read_csv(spark, str(path), "dim_department"))
    actual, max_task_share = read_with_split_size(spark, path, "2k")
    assert collect_sorted_rows(actual) == expected and max_task_share < 0.35
    assert len(expected) > 1400 and 50 < sum(row[3] for row in expected) < 200


def test_sample_comments_round_trip_through_large_file(spark, sample, tmp_path):
    table_name = "dim_exit_interview"
    buffer = io.StringIO(newline="")
    writer = csv.DictWriter(buffer, SCHEMAS[table_name].names)
    writer.writeheader()
    writer.writerows(read_rows(sample(0.01), table_name))
    (tmp_path / "comments.csv").write_bytes(buffer.getvalue().encode())
    actual, max_task_share = read_with_split_size(spark, tmp_path, "8k", table_name)
    expected_df = conform_to_schema(
        Warehouse(spark, sample(0.01)).interviews, table_name
    ).replace("", None)
    assert (
        collect_sorted_rows(actual.select(SCHEMAS[table_name].names))
        == collect_sorted_rows(expected_df)
        and max_task_share < 0.5
    )


def test_quote_state_and_header_are_handled_per_file(spark, tmp_path):
    (tmp_path / "a.csv").write_text(f'{HEADER}\n1,a,"open to\nthe end of the file')
    (tmp_path / "b.csv").write_text(f'{HEADER.lower()}\n2,"b\n",y\n')
    actual, _ = read_with_split_size(spark, tmp_path, "20")
    assert [row[:3] for row in collect_sorted_rows(actual)] == [
        (1, "a", "open to\nthe end of the file"),
        (2, "b\n", "y"),
    ]
    (tmp_path / "c.csv").write_text("DepartmentID,DeptTier,DepartmentName\n3,z,c\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_with_split_size(spark, tmp_path, "20")


def test_data_file_sizes_resolves_globs_and_skips_hidden_files(spark, tmp_path):
    for size, name in enumerate(
        ["a b.csv", "c.csv", "d.txt", "_SUCCESS", ".hidden.csv"], 1
    ):
        (tmp_path / name).write_text("x" * size)
    for path, expected_sizes in {
        "": [1, 2, 3],
        "/*.csv": [1, 2],
        "/a b.csv": [1],
    }.items():
        assert sorted(data_file_sizes(spark, f"{tmp_path}{path}")) == expected_sizes
