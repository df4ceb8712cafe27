"""Register stored tables and views in the Spark catalog, where all sessions can query them.

The tables are external: each location is a glob pattern matching the folders of one published
version. Publishing a new version updates the location, so dependent views do not need to be
recreated. No server is required, and this module never deletes files.
"""

import hashlib
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

BUCKET_KEY = "employee_id"

_OWNER = "tenurescope.folder"
_SHAPE = "tenurescope.shape"


class StoredTable(NamedTuple):
    """Parquet files in `subfolders` of `folder`, bucketed by employee if `buckets` is nonzero."""

    folder: str
    subfolders: Sequence[str]
    schema: StructType
    buckets: int = 0

    @property
    def location(self) -> str:
        """The glob pattern matching only this table's subfolders."""
        subfolder_glob = (
            f"{{{','.join(self.subfolders)}}}" if self.subfolders else "no_rows"
        )
        return f"{self.folder}/{subfolder_glob}"

    @property
    def shape(self) -> str:
        """The CREATE TABLE DDL fragment for the columns, comments, format and bucketing."""
        columns = ", ".join(
            f"{_quote_identifier(field.name)} {field.dataType.simpleString()} "
            f"COMMENT {_quote_literal(field.metadata.get('comment', ''))}"
            for field in self.schema
        )
        bucket_clause = f" CLUSTERED BY ({BUCKET_KEY}) INTO {self.buckets} BUCKETS"
        return f"({columns}) USING parquet{bucket_clause if self.buckets else ''}"

    def create(self, spark: SparkSession, name: str) -> None:
        """Create an external table called `name` over the files."""
        properties = f"'{_OWNER}' = '{_digest(self.folder)}', '{_SHAPE}' = '{_digest(self.shape)}'"
        location_clause = f"LOCATION {_quote_literal(self.location)}"
        spark.sql(
            f"CREATE TABLE {name} {self.shape} {location_clause} TBLPROPERTIES ({properties})"
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the files through a short-lived table, since bucketing metadata requires one."""
        with passing_name(spark) as name:
            self.create(spark, name)
            return spark.table(name)


@contextmanager
def passing_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for a temporary external table, and drop the table on exit."""
    name = f"tenurescope_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def register_tables_and_views(
    spark: SparkSession,
    database: str,
    tables: Mapping[str, StoredTable],
    views: Mapping[str, str],
) -> None:
    """Create or replace the external tables and the views defined on them.

    A managed table is never replaced, since dropping it would delete its files.
    """
    # Use a separate session so view queries cannot resolve to the caller's temporary views.
    session = spark.newSession()
    session.sql(f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)}")
    session.sql(f"USE {_quote_identifier(database)}")
    existing_names = filter(session.catalog.tableExists, [*tables, *views])
    table_types = {
        name: session.catalog.getTable(name).tableType for name in existing_names
    }
    if managed := [
        name for name, table_type in table_types.items() if table_type == "MANAGED"
    ]:
        raise ValueError(f"The database {database} has managed tables named {managed}.")
    for name, table_type in table_types.items():
        session.sql(
            f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} {_quote_identifier(name)}"
        )
    for name, table in tables.items():
        table.create(session, _quote_identifier(name))
        if name in table_types:
            spark.catalog.refreshTable(_quote_identifier(database, name))
    for name, query in views.items():
        session.sql(f"CREATE VIEW {_quote_identifier(name)} AS {query}")


def update_table_locations(
    spark: SparkSession, database: str, tables: Mapping[str, StoredTable]
) -> None:
    """Point existing tables at their new files, skipping any not registered from the same folder.

    Other sessions that have already read a table see the change after `REFRESH TABLE`, or
    automatically if `spark.sql.metadataCacheTTLSeconds` is set.
    """
    for name, table in tables.items():
        qualified_name = _quote_identifier(database, name)
        if not spark.catalog.tableExists(qualified_name):
            continue
        properties = dict(spark.sql(f"SHOW TBLPROPERTIES {qualified_name}").collect())
        if properties.get(_OWNER) != _digest(table.folder):
            continue
        if properties[_SHAPE] == _digest(table.shape):
            spark.sql(
                f"ALTER TABLE {qualified_name} SET LOCATION {_quote_literal(table.location)}"
            )
        else:
            spark.sql(f"DROP TABLE {qualified_name}")
            table.create(spark, qualified_name)


def _digest(text: str) -> str:
    """Hash a table property value, since Spark might redact the raw text as a secret."""
    return hashlib.sha256(text.encode()).hexdigest()


def _quote_identifier(*parts: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
