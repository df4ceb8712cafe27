"""Read and write RFC 4180 CSV, either as files with headers or as export records in a table.

Both readers return a warehouse table's typed columns plus four more:

- `is_malformed`: the record has the wrong number of fields, or a number or boolean that cannot
  be cast to its column type.
- `is_rounded`: the record is well formed, but a number exceeds its column's decimal scale.
- `bad_dates`: the count of unparseable dates. These become null without invalidating the record.
- `csv_text`: the record text, for the quarantine.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructField, StructType

from tenurescope.functions.parsing import (
    parse_csv_fields,
    empty_as_null,
    requires_rounding,
    parse_as,
)
from tenurescope.sources import files
from tenurescope.sources.csv_splits import read_file_lines, assemble_records
from tenurescope.sources.schema import DATE, SCHEMAS, TEXT, WAREHOUSE_TABLES

HEADER_LINE_NO = 1

# By default, Spark escapes quotes with a backslash and trims whitespace on write.
_DIALECT_OPTIONS = {
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# If unset, `charToEscapeQuoteEscaping` is NUL, so a NUL before any quote would be dropped.
_READ_OPTIONS = {
    **_DIALECT_OPTIONS,
    "charToEscapeQuoteEscaping": '"',
    "columnNameOfCorruptRecord": "_ragged_record",
}
# Alternative column names accepted in headers, ignoring case and underscores.
_HEADER_ALIASES = {"year": "cal_year", "month": "cal_month"}
# `monotonically_increasing_id` stores a row's position within its task in the low 33 bits.
_ROWS_PER_TASK = 1 << 33
# Matches an empty line or one complete record, but not a whitespace-only line, which Spark's
# line-based reader skips.
_FIELD_PATTERN = r'(?:"(?:[^"\r\n]++|"")*+"|[^,"\r\n]*+)'
_COMPLETE_RECORD_PATTERN = (
    rf"\A(?![\x00-\x20]++\z){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
)


class LandedFiles(NamedTuple):
    """The path and header of the CSV files that `land_records` wrote for one table."""

    table: str
    path: str
    header: list[str]

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the typed records. Each file is one task's output, so it needs no splitting."""
        return _read_files(
            spark, self.path, self.table, self.header, "\n", by_line=False
        )


def write_csv(df: DataFrame, folder: str) -> None:
    """Write UTF-8 CSV files with headers to a new folder. Null and "" both become empty fields."""
    df.write.options(**_DIALECT_OPTIONS).csv(folder, header=True)


def to_csv_record(columns: Sequence[str]) -> Column:
    """Serialize the columns as one CSV record."""
    return F.to_csv(F.struct(*columns), _DIALECT_OPTIONS)


def read_csv(
    spark: SparkSession, path: str, table: str, is_internal_export: bool = False
) -> DataFrame:
    """Read a CSV file or folder with headers, using a warehouse table's declared schema.

    Columns are matched by name, ignoring order, case and underscores, so `HireDate` matches
    `hire_date`. The read fails if any file's header differs from the first file's.

    Large files are split across tasks and yield the same records as a single-task read. If a
    first pass shows that every line is a complete record, the files are read line by line. If
    quoted fields span lines, `assemble_records` finds the record boundaries. When every file fits
    in one task, both steps are skipped and the data is read once.

    Set `is_internal_export` for output of `write_csv`, whose header and line separator are known.
    Only string columns can contain line breaks, so an export without any is read once regardless
    of size.
    """
    schema = SCHEMAS[table]
    header, line_sep = (
        (schema.names, "\n")
        if is_internal_export
        else _read_first_header(spark, path, table)
    )
    if is_internal_export and all(field.dataType != TEXT for field in schema):
        return _read_files(spark, path, table, header, line_sep, by_line=True)
    if not _has_large_file(spark, path):
        return _read_files(spark, path, table, header, line_sep, by_line=False)
    lines = spark.read.text(path, lineSep=line_sep)
    if lines.filter(~F.col("value").rlike(_COMPLETE_RECORD_PATTERN)).isEmpty():
        return _read_files(spark, path, table, header, line_sep, by_line=True)
    return _parse_record_text(
        assemble_records(read_file_lines(spark, path, line_sep), line_sep),
        table,
        header,
    )


def drop_header_records(records: DataFrame, table: str | None = None) -> DataFrame:
    """Drop the header records from an export, optionally filtering to one table."""
    data_records = records.filter(F.col("line_no") != HEADER_LINE_NO)
    return (
        data_records.filter(F.col("target_table") == table) if table else data_records
    )


def parse_records(records: DataFrame, table: str) -> DataFrame:
    """Parse one table's records into typed columns without a shuffle, keeping lineage columns."""
    names = SCHEMAS[table].names
    tokenized = drop_header_records(records, table).withColumn(
        "_fields", parse_csv_fields(F.col("csv_text"))
    )
    fields = {
        name: empty_as_null(F.get("_fields", index)) for index, name in enumerate(names)
    }
    raw_df = tokenized.withColumns(
        {**fields, "is_malformed": F.size("_fields") != len(names)}
    )
    return _cast_to_schema(raw_df.drop("_fields"), table)


def land_records(
    records: DataFrame, tables: Sequence[str], folder: str
) -> list[LandedFiles]:
    """Write the tables' raw records as CSV files in one pass, using the export's original headers.

    Each task writes the headers at the top of its own files, which avoids a shuffle and turns a
    large exported file into many small ones that can be read in parallel.
    """
    selected = records.filter(F.col("target_table").isin(*tables))
    headers_by_table = selected.filter(F.col("line_no") == HEADER_LINE_NO).groupBy(
        "target_table"
    )
    headers = {table: SCHEMAS[table].names for table in tables}
    headers |= dict(headers_by_table.agg(parse_csv_fields(F.min("csv_text"))).collect())

    def build_line(table: Column, is_data: bool, text: Column) -> Column:
        return F.struct(
            table.alias("table"), F.lit(is_data).alias("is_data"), text.alias("value")
        )

    header_lines = [
        build_line(F.lit(table), False, F.lit(",".join(names)))
        for table, names in headers.items()
    ]
    # Readers skip empty lines, so write an empty record as a single quoted empty field.
    text = F.coalesce(empty_as_null(F.col("csv_text")), F.lit('""'))
    record = build_line(F.col("target_table"), True, text)
    is_first_in_task = F.monotonically_increasing_id() % _ROWS_PER_TASK == 0
    lines = F.when(is_first_in_task, F.array(*header_lines, record)).otherwise(
        F.array(record)
    )
    # An extra task writes only the headers, so an empty export still produces files.
    headers_only = records.sparkSession.range(1, numPartitions=1).select(
        F.array(*header_lines)
    )
    line_arrays = (
        drop_header_records(selected).select(lines.alias("lines")).union(headers_only)
    )
    sorted_lines = line_arrays.select(F.inline("lines")).sortWithinPartitions(
        "table", "is_data"
    )
    sorted_lines.drop("is_data").write.partitionBy("table").text(folder)
    return [
        LandedFiles(table, f"{folder}/table={table}", headers[table])
        for table in tables
    ]


def comparable_name(name: str) -> str:
    """Normalize a table or column name, since case and underscores vary between exports."""
    return name.lower().replace("_", "")


def get_column_aliases(table: str) -> dict[str, str]:
    """Map each accepted header name, normalized by `comparable_name`, to the table's column."""
    return {
        **_HEADER_ALIASES,
        **{comparable_name(name): name for name in SCHEMAS[table].names},
    }


def find_exported_tables(spark: SparkSession, folder: str) -> dict[str, str]:
    """Return the path of each warehouse table that has a matching file or subfolder in `folder`."""
    entries = files.list_names(spark, folder)
    paths = {
        comparable_name(entry.partition(".")[0]): f"{folder}/{entry}"
        for entry in entries
    }
    return {
        name: path
        for name in WAREHOUSE_TABLES
        if (path := paths.get(comparable_name(name)))
    }


def _read_first_header(
    spark: SparkSession, path: str, table: str
) -> tuple[list[str], str]:
    """Return the column names and line separator of the first file."""
    header = (
        _build_csv_reader(spark, "\n", by_line=False).csv(path).columns
        or SCHEMAS[table].names
    )
    line_sep = "\r\n" if header[-1].endswith("\r") else "\n"
    return [*header[:-1], header[-1].removesuffix("\r")], line_sep


def _has_large_file(spark: SparkSession, path: str) -> bool:
    """Check whether any file exceeds Spark's maximum partition size, using only file metadata."""
    max_partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    return any(
        size > max_partition_bytes for size in files.data_file_sizes(spark, path)
    )


def _build_csv_reader(
    spark: SparkSession, line_sep: str, by_line: bool
) -> DataFrameReader:
    # Set `lineSep` explicitly: auto-detection would also convert CRLF to LF inside quoted fields.
    return spark.read.options(
        **_READ_OPTIONS, header=True, multiLine=not by_line, lineSep=line_sep
    )


def _build_string_schema(header: Sequence[str]) -> StructType:
    return StructType([StructField(name, TEXT) for name in [*header, "_ragged_record"]])


def _read_files(
    spark: SparkSession,
    path: str,
    table: str,
    header: list[str],
    line_sep: str,
    by_line: bool,
) -> DataFrame:
    raw_df = _build_csv_reader(spark, line_sep, by_line).csv(
        path, _build_string_schema(header), enforceSchema=False
    )
    return _fields_to_typed_rows(raw_df, table, header)


def _parse_record_text(records: DataFrame, table: str, header: list[str]) -> DataFrame:
    """Parse record text with Spark's CSV parser and validate each file's header."""
    string_schema = _build_string_schema(_match_header(header, table))
    header_names = parse_csv_fields(F.lower("csv_text"))
    error_message = F.concat(
        F.lit("A CSV header does not conform to the first: "), "csv_text"
    )
    is_data = (
        F.when(F.col("record_no") != HEADER_LINE_NO, True)
        .when(header_names == F.lit([name.lower() for name in header]), False)
        .otherwise(F.raise_error(error_message))
    )
    parsed = F.from_csv("csv_text", string_schema.toDDL(), _READ_OPTIONS)
    return _fields_to_typed_rows(
        records.filter(is_data).select(F.inline(F.array(parsed))), table, header
    )


def _fields_to_typed_rows(
    raw_df: DataFrame, table: str, header: list[str]
) -> DataFrame:
    columns = _match_header(header, table)
    records = raw_df.toDF(*columns, "_ragged_record").select(
        *columns,
        F.col("_ragged_record").isNotNull().alias("is_malformed"),
        F.coalesce("_ragged_record", to_csv_record(columns)).alias("csv_text"),
    )
    return _cast_to_schema(records, table)


def _match_header(header: Sequence[str], table: str) -> list[str]:
    expected_columns = SCHEMAS[table].names
    aliases = get_column_aliases(table)
    columns = [aliases.get(comparable_name(name), name) for name in header]
    if sorted(columns) != sorted(expected_columns):
        raise ValueError(
            f"The header {list(header)} does not list the columns of {table}."
        )
    return columns


def _cast_to_schema(raw_df: DataFrame, table: str) -> DataFrame:
    non_string_fields = [field for field in SCHEMAS[table] if field.dataType != TEXT]
    parsed_columns = {
        f"_{f.name}": parse_as(F.col(f.name), f.dataType) for f in SCHEMAS[table]
    }
    parse_failed = {
        f.name: F.isnotnull(f.name) & F.isnull(f"_{f.name}") for f in non_string_fields
    }
    type_errors = [
        parse_failed[f.name] for f in non_string_fields if f.dataType != DATE
    ]
    date_errors = [
        parse_failed[f.name].cast("int")
        for f in non_string_fields
        if f.dataType == DATE
    ]
    decimal_fields = [
        f for f in non_string_fields if isinstance(f.dataType, DecimalType)
    ]
    rounding_flags = [
        requires_rounding(F.col(f.name), f.dataType) for f in decimal_fields
    ]
    is_malformed = reduce(or_, type_errors, F.col("is_malformed"))
    validated = raw_df.withColumns(parsed_columns).withColumn(
        "is_malformed", is_malformed
    )
    return validated.select(
        *[
            F.col(f"_{f.name}").alias(f.name, metadata=f.metadata)
            for f in SCHEMAS[table]
        ],
        "is_malformed",
        (~F.col("is_malformed") & reduce(or_, rounding_flags, F.lit(False))).alias(
            "is_rounded"
        ),
        sum(date_errors, F.lit(0)).alias("bad_dates"),
        *[
            name
            for name in raw_df.columns
            if name not in (*SCHEMAS[table].names, "is_malformed")
        ],
    )
