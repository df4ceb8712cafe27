"""Data quality checks for staged CSV exports and warehouse tables."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenurescope.functions.cases import first_match, holds, indicator
from tenurescope.functions.exact import total
from tenurescope.functions.months import month_start
from tenurescope.functions.parsing import (
    parse_csv_fields,
    parse_boolean,
    parse_date,
    parse_integer,
)
from tenurescope.operators.inference import DATE_COLUMNS, is_boolean_column
from tenurescope.operators.keys import find_foreign_key_violations, find_key_violations
from tenurescope.operators.ranking import latest, top_per_group
from tenurescope.operators.star import filter_exits, star_join
from tenurescope.sources.csv_files import HEADER_LINE_NO, drop_header_records
from tenurescope.sources.schema import WAREHOUSE_TABLES, primary_key
from tenurescope.sources.warehouse import Warehouse


def csv_column_inference(spark: SparkSession, folder: str) -> DataFrame:
    """Infer an export's date and boolean columns, and count the values that would fail to parse.

    Date columns are identified by name. A column is boolean if it has values and all of them are
    the word true or false. Records whose field count differs from their file's header are ignored.
    """
    records = Warehouse(spark, folder).csv_records
    join_keys = ["file_name", "width", "position"]
    headers = _explode_fields(records.filter(F.col("line_no") == HEADER_LINE_NO))
    column_names = headers.select(
        "target_table", *join_keys, F.lower("text").alias("source_column")
    )

    # Pre-aggregate by file and position to avoid joining every record to its header.
    text = F.col("text")
    field_counts = (
        _explode_fields(drop_header_records(records))
        .filter(text != "")
        .groupBy(join_keys)
        .agg(
            F.count("*").alias("filled"),
            F.count(parse_date(text)).alias("dates"),
            F.count(parse_boolean(text)).alias("booleans"),
            F.count_if(parse_boolean(text)).alias("trues"),
        )
    )
    column_stats = (
        column_names.distinct()
        .join(field_counts, join_keys, "left")
        .groupBy("target_table", "source_column")
        .agg(
            *[
                total(name).alias(name)
                for name in ("filled", "dates", "booleans", "trues")
            ]
        )
    )
    non_empty_count = F.col("filled")
    is_date = F.col("source_column").isin(DATE_COLUMNS)
    is_boolean = ~is_date & is_boolean_column(non_empty_count, F.col("booleans"))
    return column_stats.select(
        "target_table",
        "source_column",
        first_match([(is_date, "date"), (is_boolean, "boolean")], "other").alias(
            "inferred_kind"
        ),
        "filled",
        F.when(is_date, non_empty_count - F.col("dates"))
        .otherwise(0)
        .alias("bad_dates"),
        F.when(is_boolean, F.col("trues")).otherwise(0).alias("true_values"),
    )


def primary_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """List the missing and duplicate primary keys in an export before it is loaded.

    A non-integer key counts as missing. Other fields are not validated.
    """
    key = parse_integer(F.col("key_text"))
    records = (
        drop_header_records(Warehouse(spark, folder).csv_records)
        .withColumn("key_text", F.get(parse_csv_fields(F.col("csv_text")), 0))
        .withColumn("key_value", key)
    )
    first_record_id = F.min("record_id").alias("first_record_id")
    return find_key_violations(
        records, "key_value", "target_table", details=[first_record_id]
    ).select("target_table", "key_value", "violation", "records", "first_record_id")


def foreign_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """List all foreign key violations in the warehouse. Null foreign keys are allowed."""
    wh = Warehouse(spark, folder)
    return find_foreign_key_violations(
        {name: wh.table(name) for name in WAREHOUSE_TABLES}, wh.table
    )


def history_integrity_check(spark: SparkSession, folder: str) -> DataFrame:
    """Find employees whose pay or promotion history (SCD Type 2) is invalid.

    A valid history has exactly one current row. Each period has an effective date, does not end
    before it starts, and ends the day before the next period starts.
    """
    wh = Warehouse(spark, folder)
    pay_violations = _count_history_violations(wh, "dim_compensation")
    return pay_violations.unionByName(
        _count_history_violations(wh, "dim_promotion_history")
    )


def exit_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each employee's first exit in the fact table with their latest exit interview.

    `finding` reports the first mismatch: the exit or interview is missing, the months differ, or
    the regretted flags differ.
    """
    wh = Warehouse(spark, folder)
    exits_with_month = star_join(
        wh, filter_exits(wh.fact).dropna(subset="employee_id"), "month"
    )
    order_by = ["snapshot_month", F.desc("employment_sk")]
    first_exits = top_per_group(
        exits_with_month, ["employee_id"], order_by, 1, "exit_no"
    )
    interviews = latest(
        wh.interviews.dropna(subset="employee_id"), ["employee_id"], ["exit_id"]
    )
    mismatch_cases = [
        (F.isnull("exit_id"), "no_interview"),
        (F.isnull("employment_sk"), "no_exit"),
        (~holds(month_start("exit_date") == F.col("snapshot_month")), "date_differs"),
        (
            holds("regretted_attrition_flag") != holds("regretted_exit"),
            "regret_differs",
        ),
    ]
    return first_exits.join(interviews, "employee_id", "full").select(
        "employee_id",
        F.col("snapshot_month").alias("exit_month"),
        F.col("regretted_attrition_flag").alias("fact_regretted"),
        F.col("exit_date").alias("interview_date"),
        F.col("regretted_exit").alias("interview_regretted"),
        "exit_reason_category",
        first_match(mismatch_cases, "agreed").alias("finding"),
    )


def _explode_fields(records: DataFrame) -> DataFrame:
    """Return one row per field, with its `position`, `text` and record field count (`width`)."""
    parsed = records.withColumn("fields", parse_csv_fields(F.col("csv_text")))
    return parsed.withColumn("width", F.size("fields")).select(
        "target_table",
        "file_name",
        "width",
        F.posexplode_outer("fields").alias("position", "text"),
    )


def _count_history_violations(wh: Warehouse, table: str) -> DataFrame:
    """Count violations per employee, aggregating by effective date before applying the window.

    For each effective date, every row except the last is followed by a row with the same date. So
    all rows are first compared with their own effective date, and the last row's result is then
    replaced by a comparison with the next effective date.
    """
    start = F.col("effective_date")
    end = F.col("end_date")
    daily_counts = (
        wh.table(table)
        .dropna(subset="employee_id")
        .groupBy("employee_id", "effective_date")
        .agg(
            F.count_if("is_current").alias("current_rows"),
            F.count_if(start.isNull()).alias("undated_rows"),
            F.count_if(end < start).alias("reversed_rows"),
            F.sum(_overlaps(end, start)).alias("overlap_count"),
            F.sum(_has_gap(end, start)).alias("gap_count"),
            F.max_by(end, primary_key(table)).alias("end_date"),
        )
    )
    lead_start = F.lead(start).over(Window.partitionBy("employee_id").orderBy(start))
    next_start = F.col("next_start")
    overlaps = (
        F.col("overlap_count") - _overlaps(end, start) + _overlaps(end, next_start)
    )
    gaps = F.col("gap_count") - _has_gap(end, start) + _has_gap(end, next_start)
    return (
        daily_counts.withColumn("next_start", F.when(start.isNotNull(), lead_start))
        .groupBy(F.lit(table).alias("history_table"), "employee_id")
        .agg(
            F.sum("current_rows").alias("current_rows"),
            F.sum("undated_rows").alias("undated_rows"),
            F.sum("reversed_rows").alias("reversed_rows"),
            F.sum(overlaps).alias("overlap_count"),
            F.sum(gaps).alias("gap_count"),
        )
        .filter(
            "current_rows != 1 OR undated_rows + reversed_rows + overlap_count + gap_count > 0"
        )
    )


def _overlaps(end: Column, next_start: Column) -> Column:
    return indicator(F.coalesce(end, next_start) >= next_start)


def _has_gap(end: Column, next_start: Column) -> Column:
    return indicator(F.datediff(next_start, end) > 1)
