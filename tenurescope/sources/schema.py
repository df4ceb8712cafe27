"""Declared schemas and keys of the nine warehouse tables and the three raw inputs."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

KEY = LongType()
INTEGER = IntegerType()
TEXT = StringType()
DATE = DateType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampNTZType()
DECIMAL_1DP = DecimalType(12, 1)
DECIMAL_2DP = DecimalType(12, 2)


def _build_schema(*columns: tuple[str, DataType, str]) -> StructType:
    return StructType(
        [
            StructField(name, data_type, metadata={"comment": comment})
            for name, data_type, comment in columns
        ]
    )


# Parent tables precede the tables that reference them. The first column is the primary key.
WAREHOUSE_TABLES = {
    "dim_date": _build_schema(
        ("date_id", KEY, "One calendar month"),
        ("full_date", DATE, "First day of the month, on which its snapshot is taken"),
        ("cal_year", INTEGER, "Calendar year"),
        ("cal_month", INTEGER, "Month of the year, 1 to 12"),
        ("month_name", TEXT, "English three-letter name"),
        ("fiscal_quarter", TEXT, "Calendar quarter and year, such as Q1 2024"),
    ),
    "dim_department": _build_schema(
        ("department_id", KEY, "One department"),
        ("department_name", TEXT, "Unique display name"),
        ("dept_tier", TEXT, "Frontline, Mid or Corporate"),
    ),
    "dim_store": _build_schema(
        ("store_id", KEY, "One site"),
        ("store_name", TEXT, "Display name, which sites may share"),
        ("region", TEXT, "Sales region"),
        ("store_format", TEXT, "Kind of premises"),
        ("store_size_category", TEXT, "Size class"),
    ),
    "dim_employee": _build_schema(
        ("employee_id", KEY, "One person as last known, leavers included"),
        ("full_name", TEXT, "Display name, which people may share"),
        ("gender", TEXT, "Self-reported gender"),
        ("dob", DATE, "Date of birth"),
        ("hire_date", DATE, "First day of employment"),
        ("commute_distance_km", DECIMAL_1DP, "Distance from home to work"),
        ("job_level", TEXT, "Level that sets the pay band and the replacement cost"),
        ("employment_type", TEXT, "Hourly or Salaried"),
        ("department_id", KEY, "Latest department"),
        ("store_id", KEY, "Latest site"),
        ("manager_id", KEY, "Latest line manager, who is another employee"),
    ),
    "dim_compensation": _build_schema(
        ("compensation_id", KEY, "One pay period"),
        ("employee_id", KEY, "Who was paid"),
        ("effective_date", DATE, "First day of the period"),
        ("end_date", DATE, "Last day of the period; null while it is open"),
        ("pay_rate", DECIMAL_2DP, "Per hour for hourly levels, otherwise per year"),
        ("pay_band_min", DECIMAL_2DP, "Bottom of the band, in the unit of pay_rate"),
        ("pay_band_max", DECIMAL_2DP, "Top of the band, in the unit of pay_rate"),
        ("is_current", BOOLEAN, "True for the period in force"),
    ),
    "dim_promotion_history": _build_schema(
        ("promotion_id", KEY, "One period at a job level"),
        ("employee_id", KEY, "Who held the level"),
        ("effective_date", DATE, "First day of the period"),
        ("end_date", DATE, "Last day of the period; null while it is open"),
        ("job_level", TEXT, "Level held in the period"),
        ("is_current", BOOLEAN, "True for the period in force"),
    ),
    "dim_engagement_survey": _build_schema(
        ("survey_id", KEY, "One response"),
        ("employee_id", KEY, "Who answered; null if anonymous"),
        ("survey_date", DATE, "Day of the response"),
        ("engagement_score", DECIMAL_2DP, "Overall engagement, 1 to 5"),
        (
            "manager_relationship_score",
            DECIMAL_2DP,
            "Relationship with the manager, 1 to 5",
        ),
        ("workload_score", DECIMAL_2DP, "Satisfaction with the workload, 1 to 5"),
        ("career_growth_score", DECIMAL_2DP, "Satisfaction with career growth, 1 to 5"),
    ),
    "dim_exit_interview": _build_schema(
        ("exit_id", KEY, "One interview with a leaver"),
        ("employee_id", KEY, "Who left"),
        ("exit_date", DATE, "Day of the exit"),
        (
            "exit_reason_category",
            TEXT,
            "Main reason; dismissals contain the word Involuntary",
        ),
        ("exit_interview_text", TEXT, "The leaver's own words, which may span lines"),
        ("would_rehire", TEXT, "Y or N, kept as text"),
        ("regretted_exit", BOOLEAN, "True if a high performer left by choice"),
    ),
    "fact_employment": _build_schema(
        ("employment_sk", KEY, "One employee in one month"),
        ("employee_id", KEY, "Whose snapshot it is"),
        ("snapshot_date_id", KEY, "Month of the snapshot"),
        ("department_id", KEY, "Department in that month"),
        ("store_id", KEY, "Site in that month"),
        ("manager_id", KEY, "Line manager in that month"),
        ("monthly_salary", DECIMAL_2DP, "Pay per month; null for hourly staff"),
        ("hourly_rate", DECIMAL_2DP, "Pay per hour; null for salaried staff"),
        ("overtime_hours", DECIMAL_1DP, "Overtime worked in the month"),
        ("pto_hours_used", DECIMAL_1DP, "Paid time off taken in the month"),
        ("pto_hours_available", DECIMAL_1DP, "Paid time off allowance"),
        ("performance_rating", INTEGER, "Rating, 1 to 5"),
        ("engagement_score", DECIMAL_2DP, "Latest engagement score known on the day"),
        ("tenure_months", INTEGER, "Month boundaries crossed since hire"),
        ("is_active", BOOLEAN, "True while employed, the exit month included"),
        ("attrition_flag", BOOLEAN, "True if the employee left in this month"),
        ("regretted_attrition_flag", BOOLEAN, "True if they left with a high rating"),
    ),
}

RAW_INPUTS = {
    "csv_records": _build_schema(
        ("record_id", KEY, "Rises in export order"),
        ("target_table", TEXT, "Warehouse table that the record belongs to"),
        ("file_name", TEXT, "Exported file"),
        ("line_no", INTEGER, "Position in the file; 1 is the header"),
        ("csv_text", TEXT, "The RFC 4180 record without its final line break"),
    ),
    "hr_feed": _build_schema(
        ("feed_id", KEY, "Message id; a redelivered message repeats it"),
        ("kind", TEXT, "measures, raise or interview"),
        ("employee_id", KEY, "Whom the message is about"),
        ("effective_date", DATE, "Day that the message applies to"),
        ("received_at", TIMESTAMP, "Time of arrival"),
        ("overtime_hours", DECIMAL_1DP, "For measures: overtime in the month"),
        ("pto_hours_used", DECIMAL_1DP, "For measures: paid time off in the month"),
        ("performance_rating", INTEGER, "For measures: rating, 1 to 5"),
        ("attrition_flag", BOOLEAN, "For measures: true if the employee left"),
        ("raise_factor", DecimalType(6, 4), "For a raise: new pay over old pay"),
        ("exit_reason_category", TEXT, "For an interview: main reason"),
        ("exit_interview_text", TEXT, "For an interview: the leaver's own words"),
        ("would_rehire", TEXT, "For an interview: Y or N"),
    ),
    "report_requests": _build_schema(
        ("request_id", KEY, "Request id; a redelivered request repeats it"),
        ("requested_at", TIMESTAMP, "Time of the request"),
        ("employee_ref", TEXT, "The employee id as it was typed"),
        ("action_name", TEXT, "The kind of report as it was typed"),
    ),
}

SCHEMAS = {**WAREHOUSE_TABLES, **RAW_INPUTS}


class ForeignKey(NamedTuple):
    """A column of `table` whose non-null values should be primary keys of `parent`."""

    table: str
    column: str
    parent: str


FOREIGN_KEYS = (
    ForeignKey("dim_employee", "department_id", "dim_department"),
    ForeignKey("dim_employee", "store_id", "dim_store"),
    ForeignKey("dim_employee", "manager_id", "dim_employee"),
    ForeignKey("dim_compensation", "employee_id", "dim_employee"),
    ForeignKey("dim_promotion_history", "employee_id", "dim_employee"),
    ForeignKey("dim_engagement_survey", "employee_id", "dim_employee"),
    ForeignKey("dim_exit_interview", "employee_id", "dim_employee"),
    ForeignKey("fact_employment", "snapshot_date_id", "dim_date"),
    ForeignKey("fact_employment", "department_id", "dim_department"),
    ForeignKey("fact_employment", "store_id", "dim_store"),
    ForeignKey("fact_employment", "employee_id", "dim_employee"),
    ForeignKey("fact_employment", "manager_id", "dim_employee"),
)


def primary_key(table: str) -> str:
    """Return the name of the table's primary key column."""
    return SCHEMAS[table].names[0]


def foreign_keys(table: str) -> list[ForeignKey]:
    """Return the foreign keys defined on the table."""
    return [key for key in FOREIGN_KEYS if key.table == table]


def conform_to_schema(df: DataFrame, table: str, **overrides: Column) -> DataFrame:
    """Select the table's columns by name, applying the declared order, types and comments.

    A column in `overrides` replaces the column of the same name and is not cast.
    """
    columns = {
        f.name: F.col(f.name).cast(f.dataType) for f in SCHEMAS[table]
    } | overrides
    return df.select(
        [columns[f.name].alias(f.name, metadata=f.metadata) for f in SCHEMAS[table]]
    )
