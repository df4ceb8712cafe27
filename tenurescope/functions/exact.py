"""Ratios and means computed with exact arithmetic and rounded only once.

In floating point, 100 * 23 / 160 rounds to 14.37 instead of 14.38, and Spark's decimal `avg`
and `/` round intermediate results, causing double rounding. These expressions avoid both issues.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def integer_divide(numerator: Column, denominator: Column | int) -> Column:
    """Divide and truncate toward zero."""
    return F.call_function("div", numerator, F.lit(denominator))


def rounded_ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """Divide integers or decimals, rounding half away from zero; null on division by zero.

    The quotient is truncated to one extra decimal place, which is enough to round correctly.
    """
    extended_scale = scale + 1
    truncated = integer_divide(
        numerator * 10**extended_scale, F.when(denominator != 0, denominator)
    )
    return F.round(truncated * F.lit(Decimal(1).scaleb(-extended_scale)), scale)


def percentage(numerator_col: str, denominator_col: str, scale: int) -> Column:
    """Return one count column as a rounded percentage of another."""
    return rounded_ratio(F.col(numerator_col) * 100, F.col(denominator_col), scale)


def rounded_mean(column: Column | str, scale: int) -> Column:
    """Aggregate function: return the rounded mean of non-null values, or null if there are none."""
    return rounded_ratio(F.sum(column), F.count(column), scale)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide counts or doubles without rounding; null on division by zero."""
    return F.try_divide(numerator, denominator)


def total(column: Column | str) -> Column:
    """Aggregate function: return the sum, or 0 if there are no non-null values."""
    return F.coalesce(F.sum(column), F.lit(0))


def to_hundredths(amount: Column) -> Column:
    """Convert a decimal with scale <= 2 to integer hundredths, which are cheaper to divide."""
    return (amount * 100).cast("long")


def cast_or_fail(value: Column, data_type: str, label: str) -> Column:
    """Cast to `data_type`, failing the job on an invalid cast regardless of ANSI mode."""
    cast_value = value.try_cast(data_type)
    error_message = F.concat(
        F.lit(f"{label} "), value.cast("string"), F.lit(f" does not fit {data_type}.")
    )
    return F.when(
        value.isNotNull() & cast_value.isNull(), F.raise_error(error_message)
    ).otherwise(cast_value)


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double, as dashboards expect. Apply only after all arithmetic."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: F.col(name).cast("double") for name in decimal_cols})
