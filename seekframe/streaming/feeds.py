"""Helpers that run a sink on the micro-batches of a stream, or on a table with a batch id column."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from seekframe.columns import quoted
from seekframe.session import create_scratch_folder
from seekframe.sources.snapshot import Batch

# Processes one micro-batch. A sink must pass the ``Batch`` to every write so that replays are idempotent.
Sink = Callable[[DataFrame, Batch], object]

FILES_PER_BATCH = 1000


def file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream existing and newly arriving Parquet files at ``path``, at most ``files_per_batch`` per micro-batch."""
    # Spark requires a plain path to be a directory, whereas a glob pattern can also match a single file.
    parent, separator, name = path.rstrip("/").rpartition("/")
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # With the default maxFileAge, Spark would skip a file that arrives with a week-old timestamp.
    return reader.option("maxFileAge", "36500d").parquet(
        f"{parent}{separator}{{{name}}}"
    )


def start_stream(
    stream: DataFrame, sink: Sink, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Start a streaming query that writes ``stream`` to ``sink``, resuming from ``checkpoint`` if it exists.

    With a trigger ``interval`` such as ``"1 minute"``, the query runs until stopped. Otherwise it
    processes all available data and terminates.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query id is stored in the checkpoint, so it changes exactly when batch ids reset.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        sink(batch_df, Batch(f"stream {query_id or checkpoint}", batch_id))

    writer = stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint
    )
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    ).start()


def process_available(stream: DataFrame, sink: Sink, checkpoint: str) -> None:
    """Write all data that has arrived since ``checkpoint`` to ``sink``, blocking until done."""
    start_stream(stream, sink, checkpoint).awaitTermination()


def split_by_batch(sink: Sink, column: str) -> Sink:
    """Wrap ``sink`` so that it is called once per batch id in ``column``, in ascending order.

    The input is read once and staged to Parquet, partitioned by batch id.
    """

    def split_sink(df: DataFrame, parent_batch: Batch) -> None:
        staging_path = create_scratch_folder(df.sparkSession, "batches")
        df.write.partitionBy(column).parquet(staging_path)
        staged_df = df.sparkSession.read.schema(df.schema).parquet(staging_path)
        for (batch_id,) in (
            staged_df.select(quoted(column))
            .distinct()
            .orderBy(quoted(column))
            .toLocalIterator()
        ):
            sink(
                staged_df.where(f"{quoted(column)} = {batch_id}"),
                Batch(parent_batch.as_writer, batch_id),
            )

    return split_sink
