"""Scratch storage for intermediate results, on a shared file system to survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tenurescope.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scoped_scratch_folders: ContextVar[list[str]] = ContextVar("made_in_block")


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session is in local mode, where tasks run in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory (`spark.checkpoint.dir`).

    It must be configured except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tenurescope-"))
        folder = sc.getCheckpointDir()
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def application_folder(spark: SparkSession) -> str:
    """Return this Spark application's subfolder of the shared folder."""
    return f"{shared_folder(spark)}/tenurescope-{spark.sparkContext.applicationId}"


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path in the shared folder."""
    return f"{application_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def new_scoped_folder(spark: SparkSession, prefix: str) -> str:
    """Return a new scratch path that the enclosing `short_lived_scratch`, if any, deletes on exit."""
    folder = new_scratch_folder(spark, prefix)
    _scoped_scratch_folders.get([]).append(folder)
    return folder


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly write `df` to a reliable checkpoint, which also pins its partitioning."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame, *partition_by: str) -> DataFrame:
    """Write `df` to Parquet and read it back, enabling pruning and accurate size estimates."""
    spark = df.sparkSession
    folder = new_scoped_folder(spark, "rows")
    df.write.parquet(folder, partitionBy=list(partition_by) or None)
    return spark.read.schema(df.schema).parquet(folder)


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scoped scratch folders created inside the block."""
    created_folders: list[str] = []
    token = _scoped_scratch_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for folder in created_folders:
            fs, path = files.get_fs_and_path(spark, folder)
            fs.delete(path, True)


def materialize_and_clean_up(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build_df`, then delete its intermediate scratch folders."""
    folder = new_scoped_folder(spark, "rows")
    with short_lived_scratch(spark):
        df = build_df()
        df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a file-backed DataFrame if it has fewer input files than there are cores.

    Use before expensive per-row work.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores) if len(df.inputFiles()) < num_cores else df
