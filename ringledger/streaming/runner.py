"""Shared streaming helpers for reading an inbox and writing each batch exactly once.

Spark replays the last batch on restart. Every table therefore commits the batch ID together with
its rows, and skips any batch it has already committed. A job keeps its tables and its checkpoint
under one path, since their batch IDs must stay in sync.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ringledger.frames import empty_dataframe
from ringledger.schemas import TABLE_SCHEMAS
from ringledger.sinks.published import PublishedTable

# Compact a date partition's folders once this many have a similar size.
COMPACTION_FAN_IN = 8


def read_inbox_stream(
    spark: SparkSession, inbox: str, log_name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the Parquet files arriving in ``inbox``, oldest first, using the log's schema."""
    # By default, Spark ignores files more than a week older than the newest one.
    reader = spark.readStream.schema(TABLE_SCHEMAS[log_name]).option(
        "maxFileAge", "100000d"
    )
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(inbox)


def is_batch_committed(table: PublishedTable, batch_id: int) -> bool:
    """Return whether a batch is already committed. Raise if the checkpoint is behind the table."""
    committed_id = table.notes.get("batch_id", -1)
    if batch_id < committed_id:
        raise RuntimeError(
            f"{table.path} is at batch {committed_id}, but its checkpoint at {batch_id}"
        )
    return batch_id == committed_id


def run_batches(
    stream: DataFrame,
    tables: Sequence[PublishedTable],
    write_batch: Callable[[DataFrame, int], None],
    every: str | None,
) -> StreamingQuery:
    """Call ``write_batch`` for each new batch, and compact the ``tables`` it writes to.

    ``write_batch`` must finish by publishing the ``batch_id`` to the last table. If ``every`` is a
    trigger interval such as ``"1 minute"``, the query runs until stopped. Otherwise it processes
    all available data and terminates.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if not is_batch_committed(tables[-1], batch_id):
            # A stream runs in its own session. A union uses the session of its first input, so
            # this rebinds the batch to the caller's session, which has adaptive query execution.
            write_batch(
                empty_dataframe(tables[-1].spark, batch.schema).unionByName(batch),
                batch_id,
            )
        for table in tables:
            table.compact(COMPACTION_FAN_IN)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
        .start(checkpointLocation=f"{tables[-1].path}/_checkpoint")
    )
