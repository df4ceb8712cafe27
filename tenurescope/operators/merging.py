"""Idempotent writes to stored tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenurescope.operators.pruning import prune_by_keys
from tenurescope.operators.ranking import assign_sequential_keys
from tenurescope.session import run_concurrently
from tenurescope.sources.schema import primary_key
from tenurescope.sources.scratch import materialize
from tenurescope.sources.table_set import TableSet
from tenurescope.sources.warehouse import Warehouse, with_month_partition


def init_target_tables(
    wh: Warehouse, target: str | None, *table_names: str
) -> TableSet:
    """Open a job's target folder, copying any missing tables from the warehouse.

    The target may be the warehouse folder itself, in which case its readers see the job's changes.
    """
    tables = TableSet(wh.spark, target)

    def copy_table(name: str) -> None:
        tables.replace(
            name,
            (
                with_month_partition(wh.fact)
                if name == "fact_employment"
                else wh.table(name)
            ),
        )

    if missing := [name for name in table_names if name not in tables]:
        run_concurrently(wh.spark, [partial(copy_table, name) for name in missing])
        tables.publish()
    return tables


def filter_new_rows(
    df: DataFrame, stored_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose keys are not in the stored table.

    The stored table is the large side. Semi joining it to the incoming keys first lets Spark
    broadcast them when there are few, whereas a plain anti join would always shuffle every stored
    key. The scan is pruned to the row groups that could match on the first key column.
    """
    df, keys = materialize(df), list(keys)
    existing_keys = (
        prune_by_keys(stored_df, df, keys[0])
        .select(keys)
        .join(df.select(keys), keys, "semi")
    )
    return df.join(existing_keys, keys, "anti").select(df.columns)


def append_new_rows(
    tables: TableSet, table_name: str, df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Append the rows whose keys are not yet in the table, and return the appended rows."""
    if table_name in tables:
        df = filter_new_rows(df, tables.read(table_name), keys)
    return tables.append(table_name, df)


def get_max_primary_key(tables: TableSet, table_name: str) -> int:
    """Return the maximum primary key of a stored warehouse table, or 0 if it is empty."""
    return tables.read(table_name).agg(F.max(primary_key(table_name))).first()[0] or 0


def assign_surrogate_keys(
    df: DataFrame, tables: TableSet, table_name: str, order: Sequence[str]
) -> DataFrame:
    """Assign consecutive primary keys, starting after the stored table's maximum."""
    return assign_sequential_keys(
        df,
        order,
        primary_key(table_name),
        after=get_max_primary_key(tables, table_name),
    )


@dataclass(frozen=True)
class ChangeLog:
    """A merge-on-read table: upserts are appended, so write cost depends only on batch size.

    `resolve` deduplicates any set of rows to the effective records. It is applied to each batch,
    when small writes are compacted, and on every read. Its result must not depend on row order,
    duplicates, or whether some of the rows were already resolved.
    """

    name: str
    resolve: Callable[[DataFrame], DataFrame]

    def add(self, tables: TableSet, df: DataFrame) -> DataFrame:
        """Resolve and append a batch, and return the appended rows."""
        return tables.append(self.name, self.resolve(df), self.resolve)

    def read(self, tables: TableSet) -> DataFrame:
        """Return the current resolved state of the table."""
        return self.resolve(tables.read(self.name))
