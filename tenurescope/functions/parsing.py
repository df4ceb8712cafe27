"""Strict parsing of string fields.

Spark's casts are too lenient for ingestion: they trim whitespace and accept `Y` as a boolean and
`2024` as a date. These parsers return null for anything but the expected format.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    StringType,
)

_INTEGER_PATTERN = r"\A[+-]?[0-9]+(\.0)?\z"
_DECIMAL_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# One field plus its trailing comma. Possessive quantifiers avoid a stack overflow on long input.
_CSV_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'


def parse_integer(text: Column, data_type: DataType | str = "long") -> Column:
    """Parse an optionally signed integer. Allows a trailing `.0`, as DataFrame libraries write."""
    return F.when(
        text.rlike(_INTEGER_PATTERN),
        F.substring_index(text, ".", 1).try_cast(data_type),
    )


def parse_decimal(text: Column, data_type: DecimalType) -> Column:
    """Parse a decimal with no exponent or digit grouping, rounding half up to the type's scale."""
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast(data_type))


def requires_rounding(text: Column, data_type: DecimalType) -> Column:
    """Return whether `parse_decimal` would round the value; false for null."""
    return text.isNotNull() & text.rlike(rf"\.[0-9]{{{data_type.scale}}}0*+[1-9]")


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in yyyy-MM-dd format."""
    return F.when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def parse_boolean(text: Column) -> Column:
    """Parse `true` or `false`, case-insensitively."""
    return F.when(text.rlike(r"(?i)\A(true|false)\z"), text.try_cast("boolean"))


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse a string as one of the data types used in the warehouse schema."""
    match data_type:
        case StringType():
            return text
        case IntegralType():
            return parse_integer(text, data_type)
        case DecimalType():
            return parse_decimal(text, data_type)
        case DateType():
            return parse_date(text)
        case BooleanType():
            return parse_boolean(text)
    raise TypeError(f"Text cannot be read as {data_type.simpleString()}.")


def _unquote(field: Column) -> Column:
    inner = field.substr(F.lit(2), F.length(field) - 2)
    is_quoted = field.startswith('"') & field.endswith('"')
    return F.when(is_quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def split_raw_csv_fields(record: Column) -> Column:
    """Split an RFC 4180 record into raw fields, preserving quotes."""
    return F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(_CSV_FIELD_PATTERN))


def parse_csv_fields(record: Column) -> Column:
    """Split an RFC 4180 record into unquoted fields. Unlike `from_csv`, exposes the field count."""
    return F.when(
        record.contains('"'), F.transform(split_raw_csv_fields(record), _unquote)
    ).otherwise(F.split(record, ","))


def empty_as_null(text: Column) -> Column:
    """Convert empty strings to null, since CSV encodes null as an empty field."""
    return F.when(text != "", text)
