"""Primary and foreign key checks, since Parquet does not enforce constraints.

The checks first find the violating key values, so only keys are shuffled. There are normally few
violations, so Spark can broadcast them to find the affected rows.
"""

from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenurescope.functions.cases import translate
from tenurescope.sources.schema import foreign_keys, primary_key
from tenurescope.sources.scratch import materialize

TableReader = Callable[[str], DataFrame]

_MISSING_PARENT_KEYS = ["parent", "missing_id"]


def find_key_violations(
    df: DataFrame, key: str, *group_columns: str, details: Iterable[Column] = ()
) -> DataFrame:
    """Return null or duplicate key values with their `violation` type and `records` count."""
    counts_df = df.groupBy(*group_columns, key).agg(
        F.count("*").alias("records"), *details
    )
    violation = F.when(F.isnull(key), "null_key").when(
        F.col("records") > 1, "duplicate_key"
    )
    return counts_df.withColumn("violation", violation).filter(F.isnotnull("violation"))


def find_foreign_key_violations(
    child_tables: Mapping[str, DataFrame], read_parent: TableReader
) -> DataFrame:
    """Return one row per orphaned foreign key reference. Null foreign keys are allowed."""
    orphans_df = _foreign_key_references(child_tables).join(
        _find_missing_parent_keys(child_tables, read_parent), _MISSING_PARENT_KEYS
    )
    return orphans_df.select("child_table", "child_column", "child_key", "missing_id")


def _find_missing_parent_keys(
    child_tables: Mapping[str, DataFrame], read_parent: TableReader
) -> DataFrame:
    """Return the distinct referenced (`parent`, `missing_id`) pairs that have no parent row."""
    parent_names = sorted(
        {key.parent for table in child_tables for key in foreign_keys(table)}
    )
    key_dfs = [
        read_parent(name).select(F.lit(name), primary_key(name))
        for name in parent_names
    ]
    existing_keys = reduce(DataFrame.union, key_dfs).toDF(*_MISSING_PARENT_KEYS)
    referenced_keys = (
        _foreign_key_references(child_tables).select(_MISSING_PARENT_KEYS).distinct()
    )
    return materialize(
        referenced_keys.join(existing_keys, _MISSING_PARENT_KEYS, "anti")
    )


def _foreign_key_references(child_tables: Mapping[str, DataFrame]) -> DataFrame:
    def unpivot_foreign_keys(table: str) -> DataFrame:
        parent_by_column = {key.column: key.parent for key in foreign_keys(table)}
        return (
            child_tables[table]
            .withColumns(
                {"child_table": F.lit(table), "child_key": F.col(primary_key(table))}
            )
            .unpivot(
                ["child_table", "child_key"],
                list(parent_by_column),
                "child_column",
                "missing_id",
            )
            .dropna(subset="missing_id")
            .withColumn("parent", translate(F.col("child_column"), parent_by_column))
        )

    return reduce(
        DataFrame.unionByName,
        map(unpivot_foreign_keys, filter(foreign_keys, child_tables)),
    )
