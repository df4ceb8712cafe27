"""Apply each micro-batch to a set of tables exactly once."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tenurescope.sources.scratch import short_lived_scratch
from tenurescope.sources.table_set import TableSet


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings for a file stream.

    Without `every_seconds`, the stream processes all available files and stops, which suits
    scheduled jobs. With it, the stream polls for new files at that interval until it is stopped.
    """

    files_per_batch: int = 1000
    every_seconds: int | None = None


AVAILABLE_NOW = TriggerConfig()


def run_stream(
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, TableSet], object],
    target: str | None,
    trigger_config: TriggerConfig,
) -> TableSet:
    """Run `process_batch` on each micro-batch and return the tables once the stream terminates.

    A batch's changes and its batch ID are committed atomically. If the job stops before the commit,
    the batch is reprocessed from scratch; if it stops after, the replay is detected and skipped.
    """
    spark = stream_df.sparkSession
    last_batch_key = f"last_batch_of_{name}"
    tables = TableSet(spark, target)

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        if last_batch_key in tables.notes and batch_id <= tables.notes[last_batch_key]:
            # A stateful stream commits its state only if the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with short_lived_scratch(spark):
            process_batch(batch_df, tables)
        tables.notes[last_batch_key] = batch_id
        tables.publish()

    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch_once)
    if trigger_config.every_seconds:
        writer = writer.trigger(
            processingTime=f"{trigger_config.every_seconds} seconds"
        )
    else:
        writer = writer.trigger(availableNow=True)
    writer.start(
        checkpointLocation=f"{tables.folder}/_streams/{name}"
    ).awaitTermination()

    # Reopen the tables to discard uncommitted changes from an interrupted batch.
    tables = TableSet(spark, tables.folder)
    if last_batch_key not in tables.notes:
        # No files have arrived yet. Create the empty tables with an empty batch ahead of batch 0.
        process_batch_once(spark.createDataFrame([], stream_df.schema), -1)
    return tables
