"""Helpers for running streaming queries and processing micro-batches idempotently."""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from roadpulse.session import SMALL_SPLIT_SETTINGS, preferring
from roadpulse.sources.tables import read_folder
from roadpulse.sources.versioned import Snapshot
from roadpulse.sources.workspace import WRITE_SETTINGS

# Default settings for streaming queries. Values set on the session take precedence.
STREAM_SETTINGS = {
    **WRITE_SETTINGS,
    # Keep state on disk, because a backlog can produce more state than fits in the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Merge session windows before the shuffle, so the readings for a hot key are not all sent to one task.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    # Filter late rows by the latest watermark, so a restart between batches cannot change which rows are late.
    "spark.sql.streaming.statefulOperator.allowMultiple": "false",
}

_start_lock = threading.Lock()


@dataclass(frozen=True)
class BatchId:
    """Identifies a micro-batch across retries and restarts, so that sinks can skip duplicate writes."""

    stream: str
    number: int

    @property
    def name(self) -> str:
        return f"batch-{self.number:010d}-{self.stream}"

    @property
    def note(self) -> dict[str, int]:
        """Commit metadata that marks this batch as written to a versioned table."""
        return {f"stream {self.stream}": self.number}

    def is_in(self, snapshot: Snapshot) -> bool:
        return snapshot.notes.get(f"stream {self.stream}", -1) >= self.number


def foreach_batch(
    stream: DataFrame, handler: Callable[[DataFrame, BatchId], None]
) -> DataStreamWriter:
    """Call ``handler`` for every micro-batch. A failed batch is retried with the same rows and ID."""

    def process_batch(batch: DataFrame, batch_number: int) -> None:
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(batch, BatchId(query_id, batch_number))

    return stream.writeStream.foreachBatch(process_batch)


def folder_writer(stream: DataFrame, path: str) -> DataStreamWriter:
    """Append a stream to a Parquet folder with exactly-once semantics."""
    return stream.writeStream.format("parquet").option("path", path)


def console_writer(stream: DataFrame) -> DataStreamWriter:
    """Print the first rows of every batch, for debugging."""
    return stream.writeStream.format("console").option("truncate", False)


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    progress_folder: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a streaming query, resuming from the checkpoint in ``progress_folder``.

    By default the query processes all available data and stops. If ``every`` is set (such as ``"5 seconds"``), it keeps
    running with that trigger interval.
    """
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    # A query copies the session's settings when it starts.
    with _start_lock, preferring(spark, STREAM_SETTINGS):
        return writer.option("checkpointLocation", progress_folder).start()


@contextmanager
def running(
    spark: SparkSession,
    writer: DataStreamWriter,
    progress_folder: str,
    every: str | None = "0 seconds",
) -> Iterator[StreamingQuery]:
    """Run a streaming query for the duration of a ``with`` block."""
    query = start(spark, writer, progress_folder, every)
    try:
        yield query
    finally:
        query.stop()


def run_available_now(
    spark: SparkSession, writer: DataStreamWriter, progress_folder: str
) -> None:
    """Process everything that has arrived since the last run, then stop."""
    with running(spark, writer, progress_folder, every=None) as query:
        query.awaitTermination()


def run_available_now_to_folder(stream: DataFrame, folder: str) -> DataFrame:
    """Write all available data to ``<folder>/output`` and return the full output, including earlier runs."""
    spark = stream.sparkSession
    # A file source computes input splits from the settings of the session that created it, not the query's copy.
    with preferring(spark, SMALL_SPLIT_SETTINGS):
        run_available_now(
            spark, folder_writer(stream, f"{folder}/output"), f"{folder}/progress"
        )
    return read_folder(spark, f"{folder}/output", stream.schema)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a ``with`` block, so multiple actions can reuse it."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()
