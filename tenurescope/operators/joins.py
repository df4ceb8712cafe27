"""Joins that handle key skew.

Warehouse tables are never broadcast without a size check. Spark broadcasts a side that is below
its broadcast threshold and shuffles a larger one.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum row count for broadcasting a narrow dimension table.
MAX_BROADCAST_ROWS = 1_000_000


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | list[str] | Column,
    how: str = "inner",
) -> DataFrame:
    """Join a large DataFrame to a smaller derived table, splitting hot keys across tasks.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from
    a shuffle for that join. A lookup just grouped or joined on the same key would reuse its
    partitioning, which silently disables skew handling. Rebalancing the lookup prevents that.
    """
    return df.join(lookup_df.hint("rebalance"), on, how)


def lookup_with_defaults(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | list[str],
    defaults: Mapping[str, object],
) -> DataFrame:
    """Left join to a lookup table and fill nulls in the looked-up columns with defaults."""
    filled_columns = {
        name: F.coalesce(name, F.lit(value)) for name, value in defaults.items()
    }
    return lookup_join(df, lookup_df, on, "left").withColumns(filled_columns)


def salted_join(
    df: DataFrame,
    dimension_df: DataFrame,
    on: str,
    row_key: str,
    num_salts: int = 64,
    broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Inner join with salting, for stateful streams where AQE cannot split a hot key.

    A dimension with at most `broadcast_rows` rows is broadcast. A larger one is replicated once
    per salt, and each input row is salted with a hash of its unique `row_key`.
    """
    if dimension_df.count() <= broadcast_rows:
        return df.join(F.broadcast(dimension_df), on)
    replicated_df = dimension_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    )
    salted_df = df.withColumn("_salt", F.pmod(F.hash(row_key), F.lit(num_salts)))
    return salted_df.join(replicated_df.hint("merge"), [on, "_salt"]).drop("_salt")
