"""Helpers for reading a table as a file stream and running it with the available-now trigger.

A job stops after processing all files that existed at startup. When restarted with the same
output directory, it resumes from its checkpoint and processes only new files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from foldwise.functions.numeric import nan_to_null
from foldwise.runtime import files
from foldwise.runtime.limits import STREAM_BATCH_BYTES
from foldwise.runtime.scratch import temporary_tables
from foldwise.runtime.session import session_settings
from foldwise.sources.batches import AppendTable
from foldwise.sources.outputs import JobOutput
from foldwise.sources.schemas import SCHEMAS

BatchHandler = Callable[[DataFrame, int], None]

# Store streaming state in RocksDB on executor disks, so it can grow beyond executor memory.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_stream(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table as a file stream with its declared schema, converting NaN to null."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    reader = reader.option("maxBytesPerTrigger", STREAM_BATCH_BYTES.of(spark))
    # The file source requires a directory or a glob. A glob also matches a single-file table.
    pattern = files.join(files.escape_glob(data_dir), f"{{{table_name}.parquet}}")
    return nan_to_null(reader.parquet(pattern))


def read_distinct_messages(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Stream ``message_id`` and ``columns`` from the feed, deduplicated by message ID.

    Messages can arrive arbitrarily late, and a watermark would drop them. Every message ID is
    therefore kept in state, so queries on this stream should run with ``ROCKSDB_STATE_SETTINGS``.
    """
    feed_df = read_stream(spark, data_dir, "passenger_feed")
    return feed_df.select("message_id", *columns).dropDuplicates(["message_id"])


def run_available_now(
    writer: DataStreamWriter, output: JobOutput, settings: dict | None = None
) -> None:
    """Process all data available since the checkpoint. ``settings`` apply only to this query."""
    writer = writer.option("checkpointLocation", output.path("stream_checkpoint"))
    with session_settings(output.spark, settings or {}):
        query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def make_idempotent_handler(table: AppendTable, handler: BatchHandler) -> BatchHandler:
    """Make a batch handler idempotent. Its last step must write the batch to ``table``.

    A committed batch that is replayed after a restart skips the handler. It is still fully
    evaluated, because a stateful query needs it to rebuild its state. Temporary tables are
    dropped at the end of each batch.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has(batch_id):
            batch_df.write.format("noop").mode("append").save()
        else:
            with temporary_tables():
                handler(batch_df, batch_id)

    return process_batch
