"""Parquet partitioning, bucketing and sort order that let readers skip most of a table's data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenurescope.sources import files
from tenurescope.sources.catalog import BUCKET_KEY, passing_name

# Tables with this column are partitioned by it, so that individual partitions can be read and
# overwritten. Its values are plain strings such as "2025-12" and are never null.
PARTITION_COLUMN = "part"

# Each file in a large partition spans all employees, so skipping files requires a Bloom filter.
# Within a file, rows are sorted by employee, so small pages allow skipping by page statistics.
_LOOKUP_WRITE_OPTIONS = {
    f"parquet.bloom.filter.enabled#{BUCKET_KEY}": "true",
    "parquet.bloom.filter.adaptive.enabled": "true",
    f"parquet.bloom.filter.candidates.number#{BUCKET_KEY}": 10,
    "parquet.block.size": 32 << 20,
    "parquet.page.row.count.limit": 4096,
}

# The bucket count scales with table size, so this bounds the rows that each write task sorts.
_WRITERS_PER_BUCKET = 2
# Hash each bucket's table partitions across extra shuffle partitions, so that few of those have
# to be split into additional files.
_PARTITIONS_PER_BUCKET = 16


def write_partitioned(df: DataFrame, path: str, buckets: int = 0) -> None:
    """Write `df` to a new folder, partitioned by `PARTITION_COLUMN` if it has that column.

    If `buckets` is nonzero, the output is bucketed by employee.
    """
    partition_cols = [PARTITION_COLUMN] if PARTITION_COLUMN in df.columns else []
    sort_cols = [BUCKET_KEY] if BUCKET_KEY in df.columns else []
    if buckets:
        repartitioned_df = _repartition_by_bucket(df, buckets)
        writer = (
            repartitioned_df.write.options(**_LOOKUP_WRITE_OPTIONS)
            .bucketBy(buckets, BUCKET_KEY)
            .sortBy(sort_cols)
        )
        location = files.qualify_path(df.sparkSession, path)
        with passing_name(df.sparkSession) as temp_table:
            writer.saveAsTable(
                temp_table, "parquet", partitionBy=partition_cols or None, path=location
            )
    elif partition_cols:
        # Rebalancing avoids small files and splits a skewed partition across many tasks.
        repartitioned_df = df.hint("rebalance", PARTITION_COLUMN).sortWithinPartitions(
            *partition_cols, *sort_cols
        )
        repartitioned_df.write.options(
            **(_LOOKUP_WRITE_OPTIONS if sort_cols else {})
        ).parquet(path, partitionBy=partition_cols)
    else:
        df.write.parquet(path)


def _repartition_by_bucket(df: DataFrame, buckets: int) -> DataFrame:
    """Repartition to about one file per table partition and bucket, splitting skewed ones.

    Range partitioning needs an extra pass to compute its bounds, so it is used only for
    unpartitioned tables, whose few buckets would hash to tasks unevenly.
    """
    bucket_id = F.pmod(F.hash(BUCKET_KEY), F.lit(buckets))
    if PARTITION_COLUMN not in df.columns:
        return _repartition_by_range(
            df, [bucket_id, df.columns[0]], _WRITERS_PER_BUCKET * buckets
        )
    with_bucket_df = df.withColumn("_bucket", bucket_id)
    num_partitions = _PARTITIONS_PER_BUCKET * buckets
    return with_bucket_df.hint(
        "rebalance", num_partitions, PARTITION_COLUMN, "_bucket"
    ).drop("_bucket")


def _repartition_by_range(
    df: DataFrame, range_cols: list[Column | str], min_partitions: int
) -> DataFrame:
    """Range-partition using the session's shuffle partition count, or `min_partitions` if larger."""
    if min_partitions > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return df.repartitionByRange(min_partitions, *range_cols)
    return df.repartitionByRange(*range_cols)
