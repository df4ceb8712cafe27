"""A versioned folder of Parquet tables with atomic multi-table commits.

Overwriting Parquet in place loses the table if the job fails midway. Instead, every write goes
to a new subfolder, and a small versioned manifest lists the subfolders that make up each table::

    <folder>/fact_employment/write=3f9c.../part=60/*.parquet
    <folder>/_versions/00000007.json

This module never deletes files. `superseded_folders` lists what a retention policy may remove.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tenurescope.sources import catalog, files
from tenurescope.sources.layout import PARTITION_COLUMN, write_partitioned
from tenurescope.sources.scratch import new_scratch_folder

# Key in `notes` for the `database`, `tables` and `views` registered in the catalog for this folder.
CATALOG_METADATA_KEY = "catalog"

# A partition's small writes are compacted once it has more than this many writes.
MAX_WRITES = 16


def collect_partition_values(df: DataFrame) -> list[str]:
    """Collect the sorted, distinct partition values of `df`, one per affected subfolder."""
    return sorted(
        row[PARTITION_COLUMN]
        for row in df.select(PARTITION_COLUMN).distinct().collect()
    )


def _parse_partition_value(subfolder: str) -> str:
    return subfolder.partition(f"/{PARTITION_COLUMN}=")[2]


class TableSet:
    """The latest published version of a folder, plus this instance's uncommitted changes.

    Changes become visible to other readers only after `publish`. A folder supports one writer at
    a time: a writer whose version is stale fails instead of overwriting the other's commit.
    `notes` holds small JSON metadata values that are committed along with the tables.
    If `folder` is omitted, a new one is used in the cluster's shared scratch space.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = (
            str(folder).rstrip("/") if folder else new_scratch_folder(spark, "tables")
        )
        self.version = self._latest_version()
        manifest_json = (
            files.read_text(spark, self._manifest(self.version))
            if self.version
            else "{}"
        )
        manifest = json.loads(manifest_json)
        self._entries: dict[str, dict] = manifest.get("entries", {})
        self._published = dict(self._entries)
        self.notes: dict[str, object] = manifest.get("notes", {})

    def __contains__(self, name: str) -> bool:
        return name in self._entries

    def locations(self, name: str) -> list[str]:
        """Return the folders that contain a table's data files."""
        return [
            f"{self.folder}/{subfolder}"
            for subfolder in self._entry(name)["subfolders"]
        ]

    def buckets(self, name: str) -> int:
        """Return a table's number of employee buckets, or 0 if it is not bucketed."""
        return self._entries.get(name, {}).get("buckets", 0)

    def describe(self, name: str) -> catalog.StoredTable:
        """Return the metadata needed to register a table in the catalog."""
        folder = files.qualify_path(self.spark, self.folder)
        subfolders = self._entry(name)["subfolders"]
        data_schema = StructType(
            [field for field in self._schema(name) if field.name != PARTITION_COLUMN]
        )
        return catalog.StoredTable(folder, subfolders, data_schema, self.buckets(name))

    def read(self, name: str) -> DataFrame:
        """Read a whole table without its partition column, preserving any bucketing."""
        if self.buckets(name):
            return self.describe(name).read(self.spark)
        return self.read_parts(name).drop(PARTITION_COLUMN)

    def read_parts(self, name: str, parts: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions of a table (all by default), including the partition column."""
        subfolders = self._entry(name)["subfolders"]
        return self._scan(
            name,
            [
                s
                for s in subfolders
                if parts is None or _parse_partition_value(s) in parts
            ],
        )

    def replace(
        self, name: str, df: DataFrame, buckets: int | None = None
    ) -> DataFrame:
        """Overwrite a table with `df`, using `buckets` if given, and return the written rows."""
        return self._write(name, df, [], buckets)

    def append(
        self,
        name: str,
        df: DataFrame,
        compact_fn: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Append `df` by column name, creating the table if needed, and return the written rows.

        Small writes are periodically compacted into one, applying `compact_fn` if given.
        """
        written_df = self.replace_parts(name, df, parts=())
        if small_writes := self._small_writes(name):
            retained_subfolders = [
                s for s in self._entry(name)["subfolders"] if s not in small_writes
            ]
            merged_df = self._scan(name, small_writes)
            self._write(
                name,
                compact_fn(merged_df) if compact_fn else merged_df,
                retained_subfolders,
            )
        return written_df

    def forget(self, name: str) -> None:
        """Drop a table from the next version, if it exists, without deleting its files."""
        self._entries.pop(name, None)

    def replace_parts(
        self, name: str, df: DataFrame, parts: Collection[str]
    ) -> DataFrame:
        """Overwrite the given partitions with `df`, leaving other partitions' files untouched."""
        if name not in self:
            return self.replace(name, df)
        retained_subfolders = [
            s
            for s in self._entry(name)["subfolders"]
            if _parse_partition_value(s) not in parts
        ]
        schema = self._schema(name)
        if set(df.columns) != set(schema.names):
            raise ValueError(
                f"{name} has the columns {schema.names}, not {df.columns}."
            )
        cast_columns = [
            F.col(f.name).cast(f.dataType).alias(f.name, metadata=f.metadata)
            for f in schema
        ]
        return self._write(name, df.select(cast_columns), retained_subfolders)

    def new_artifact(self, name: str) -> str:
        """Register and return a new path for a non-table artifact, such as a model or CSV export."""
        self._entries[name] = {"subfolders": [self._new_subfolder(name)]}
        return self.artifact(name)

    def artifact(self, name: str) -> str:
        """Return the current path of an artifact."""
        return self.locations(name)[0]

    def publish(self) -> None:
        """Atomically commit all pending changes as the folder's next version."""
        manifest = {"entries": self._entries, "notes": self.notes}
        files.create_text_file(
            self.spark, self._manifest(self.version + 1), json.dumps(manifest)
        )
        self.version += 1
        if catalog_metadata := self.notes.get(CATALOG_METADATA_KEY):
            changed_tables = [
                n
                for n in catalog_metadata["tables"]
                if self._entry(n) != self._published.get(n)
            ]
            catalog.update_table_locations(
                self.spark,
                catalog_metadata["database"],
                {n: self.describe(n) for n in changed_tables},
            )
        self._published = dict(self._entries)

    def superseded_folders(self) -> list[str]:
        """List unreferenced write folders, left behind by older versions or interrupted runs."""
        unreferenced_folders = []
        for name, entry in self._entries.items():
            referenced_dirs = {
                subfolder.split("/")[1] for subfolder in entry["subfolders"]
            }
            unreferenced_folders += [
                f"{self.folder}/{name}/{write_dir}"
                for write_dir in files.list_names(self.spark, f"{self.folder}/{name}")
                if write_dir.startswith("write=") and write_dir not in referenced_dirs
            ]
        return unreferenced_folders

    def _manifest(self, version: int) -> str:
        return f"{self.folder}/_versions/{version:08d}.json"

    def _latest_version(self) -> int:
        """Find the latest version by exponential search, which relies on contiguous versions."""

        def is_missing(version: int) -> bool:
            return not files.exists(self.spark, self._manifest(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def _small_writes(self, name: str) -> list[str]:
        """Select the subfolders to compact from partitions with more than `MAX_WRITES` writes.

        The largest write is skipped for as long as it exceeds all smaller ones combined. This
        limits write amplification: a row is only rewritten into a write at least twice the size.
        """
        to_compact = []
        for _, group in groupby(
            sorted(self._entry(name)["subfolders"], key=_parse_partition_value),
            _parse_partition_value,
        ):
            if len(writes := list(group)) > MAX_WRITES:
                writes_by_size = sorted(
                    (files.size(self.spark, f"{self.folder}/{s}"), s) for s in writes
                )
                while writes_by_size and writes_by_size[-1][0] > sum(
                    size for size, _ in writes_by_size[:-1]
                ):
                    writes_by_size.pop()
                to_compact += [subfolder for _, subfolder in writes_by_size]
        return to_compact

    def _entry(self, name: str) -> dict:
        if name not in self:
            raise LookupError(f"{self.folder} holds no {name}.")
        return self._entries[name]

    def _schema(self, name: str) -> StructType:
        return StructType.fromJson(self._entry(name)["schema"])

    @staticmethod
    def _new_subfolder(name: str) -> str:
        return f"{name}/write={uuid.uuid4().hex}"

    def _write(
        self,
        name: str,
        df: DataFrame,
        retained_subfolders: list[str],
        buckets: int | None = None,
    ) -> DataFrame:
        subfolder = self._new_subfolder(name)
        path = f"{self.folder}/{subfolder}"
        new_subfolders = [subfolder]
        buckets = self.buckets(name) if buckets is None else buckets
        write_partitioned(df, path, buckets)
        if PARTITION_COLUMN in df.columns:
            partition_dirs = [
                p
                for p in files.list_names(self.spark, path)
                if p.startswith(f"{PARTITION_COLUMN}=")
            ]
            new_subfolders = [
                f"{subfolder}/{partition_dir}" for partition_dir in partition_dirs
            ]
        schema = df.schema.jsonValue()
        self._entries[name] = {
            "schema": schema,
            "subfolders": retained_subfolders + new_subfolders,
            "buckets": buckets,
        }
        return self._scan(name, new_subfolders)

    def _scan(self, name: str, subfolders: list[str]) -> DataFrame:
        schema = self._schema(name)
        reader = self.spark.read.schema(StructType(list(schema)).add("write", "string"))
        if subfolders:
            reader = reader.option("basePath", f"{self.folder}/{name}")
        return reader.parquet(*[f"{self.folder}/{s}" for s in subfolders]).select(
            schema.names
        )
