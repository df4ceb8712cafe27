"""Stage raw CSV files in `csv_records`, the table that the checks and incremental loads read."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenurescope.functions.cases import first_match
from tenurescope.functions.parsing import parse_csv_fields, split_raw_csv_fields
from tenurescope.operators.ranking import with_running_sums
from tenurescope.sources.csv_files import (
    HEADER_LINE_NO,
    get_column_aliases,
    find_exported_tables,
)
from tenurescope.sources.csv_splits import read_file_lines, assemble_records
from tenurescope.sources.schema import SCHEMAS
from tenurescope.sources.scratch import materialize, short_lived_scratch
from tenurescope.sources.table_set import TableSet

STAGING_TABLE = "csv_records"

_FILE_KEY = ["target_table", "file_name"]


def stage_csv_files(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Stage a folder's CSV files in `target`, overwriting any previously staged export.

    The folder has a file or subfolder named after each exported table, from one to all nine.
    `fact_append`, `employee_upsert`, `warehouse_full_refresh` and the CSV checks then read them
    from the target. Returns the staged records, as described in `read_records_for_staging`.
    """
    if not (paths := find_exported_tables(spark, folder)):
        raise FileNotFoundError(f"{folder} has no CSV of any warehouse table.")
    tables = TableSet(spark, target)
    with short_lived_scratch(spark):
        staged = tables.replace(STAGING_TABLE, read_records_for_staging(spark, paths))
    tables.publish()
    return staged


def read_records_for_staging(
    spark: SparkSession, paths: Mapping[str, str]
) -> DataFrame:
    """Read the records of each table's file or folder, splitting large files across tasks.

    `record_id` numbers the records from 1, ordered by table, file name and position. `line_no` is
    the record number within its file, and `first_line` is the physical line on which it starts.
    Records may end in LF or CRLF, and empty lines are skipped.

    Each file has its own header, matched regardless of column order, case and underscores. Headers
    are normalized and fields are reordered to match the schema, except in records with the wrong
    field count. A header that does not match its table's columns fails the whole export.
    """

    def read_table_lines(table: str) -> DataFrame:
        origin = F.struct(
            F.lit(table).alias("target_table"), F.col("origin").alias("file_name")
        )
        return read_file_lines(spark, paths[table]).withColumn("origin", origin)

    assembled = assemble_records(reduce(DataFrame.union, map(read_table_lines, paths)))
    line_no = F.col("record_no").cast("int").alias("line_no")
    records = materialize(
        assembled.select("origin.*", line_no, "csv_text", "first_line")
    )
    return records.join(_build_file_metadata(records, list(paths)), _FILE_KEY).select(
        (F.col("records_before") + F.col("line_no")).alias("record_id"),
        *[
            *_FILE_KEY,
            "line_no",
            _reorder_fields_to_schema().alias("csv_text"),
            "first_line",
        ],
    )


def _build_file_metadata(records: DataFrame, tables: list[str]) -> DataFrame:
    """Return each file's record offset and the header positions of its table's schema columns."""
    aliases = {
        alias: name
        for table in tables
        for alias, name in get_column_aliases(table).items()
    }
    alias_map = F.map_from_arrays(F.lit(list(aliases)), F.lit(list(aliases.values())))
    schema_cases = [
        (F.col("target_table") == table, F.lit(SCHEMAS[table].names))
        for table in tables
    ]
    header_columns = F.transform(
        parse_csv_fields(F.lower("header")),
        lambda name: F.try_element_at(alias_map, F.replace(name, F.lit("_"))),
    )
    file_stats = records.groupBy(_FILE_KEY).agg(
        F.count("*").alias("records"),
        F.max(F.when(F.col("line_no") == HEADER_LINE_NO, F.col("csv_text"))).alias(
            "header"
        ),
    )
    file_metadata = materialize(
        with_running_sums(file_stats, _FILE_KEY, {"through": F.col("records")})
        .withColumn("records_before", F.col("through") - F.col("records"))
        .withColumn("declared", first_match(schema_cases, None))
        .withColumn(
            "places",
            F.transform(
                "declared", lambda name: F.array_position(header_columns, name)
            ),
        )
    )
    has_invalid_header = (F.array_min("places") == 0) | (
        F.size(header_columns) != F.size("declared")
    )
    if invalid_file := file_metadata.filter(has_invalid_header).first():
        file = invalid_file.file_name
        table = invalid_file.target_table
        raise ValueError(f"The header of {file} does not list the columns of {table}.")
    return file_metadata.select(*_FILE_KEY, "records_before", "declared", "places")


def _reorder_fields_to_schema() -> Column:
    text = F.col("csv_text")
    positions = F.col("places")

    def reorder_fields(fields: Column) -> Column:
        reordered = F.transform(
            positions, lambda position: F.element_at(fields, position.cast("int"))
        )
        return F.when(
            F.size(fields) == F.size(positions), F.array_join(reordered, ",")
        ).otherwise(text)

    return (
        F.when(F.col("line_no") == HEADER_LINE_NO, F.array_join("declared", ",")).when(
            positions == F.sort_array(positions), text
        )
        # Wrap the fields in a one-element array so the split runs once, not once per position.
        .otherwise(F.transform(F.array(split_raw_csv_fields(text)), reorder_fields)[0])
    )
