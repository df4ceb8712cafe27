"""Type inference for the string columns of a table with no declared schema."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenurescope.functions.parsing import parse_boolean, parse_date
from tenurescope.sources.csv_files import comparable_name
from tenurescope.sources.schema import DATE, WAREHOUSE_TABLES

DATE_COLUMNS = sorted(
    {
        field.name
        for table in WAREHOUSE_TABLES.values()
        for field in table
        if field.dataType == DATE
    }
)


def is_boolean_column(non_null_count: Column, boolean_count: Column) -> Column:
    """Return whether a column has non-null values and all of them parse as booleans."""
    return (non_null_count > 0) & (boolean_count == non_null_count)


def coerce_dates(
    df: DataFrame, column_names: Collection[str] = DATE_COLUMNS
) -> DataFrame:
    """Parse the named string columns (case-insensitive) as dates. Invalid dates become null."""
    normalized_names = set(map(comparable_name, column_names))
    date_columns = [
        name for name in _text_columns(df) if comparable_name(name) in normalized_names
    ]
    return df.withColumns({name: parse_date(F.col(name)) for name in date_columns})


def infer_booleans(df: DataFrame) -> DataFrame:
    """Cast string columns containing only true and false to boolean, detected in a single scan."""
    candidates = {name: parse_boolean(F.col(name)) for name in _text_columns(df)}
    checks = [
        is_boolean_column(F.count(n), F.count(parsed))
        for n, parsed in candidates.items()
    ]
    results = df.agg(F.array(checks)).first()[0]
    return df.withColumns(
        {n: candidates[n] for n, is_bool in zip(candidates, results) if is_bool}
    )


def _text_columns(df: DataFrame) -> list[str]:
    return [name for name, dtype in df.dtypes if dtype == "string"]
