"""Ingestion streams: publishing, archiving and deduplication."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StringType, StructField, StructType

from roadpulse import schemas
from roadpulse.operators import messages
from roadpulse.operators.salvage import recover_readings
from roadpulse.sources.tables import BatchFolder
from roadpulse.sources.topics import Topic
from roadpulse.sources.versioned import VersionedTable
from roadpulse.streaming.runner import BatchId, cached, foreach_batch

QUARANTINED_RECORD = StructType(
    [*schemas.TOPIC_RECORD, StructField("verdict", StringType())]
)


def publisher_writer(
    readings: DataFrame, cars: DataFrame, sensor_topic: Topic
) -> DataStreamWriter:
    """Publish readings from registered cars as sensor messages."""
    return topic_writer(messages.sensor_messages(readings, cars), sensor_topic)


def topic_writer(stream: DataFrame, topic: Topic) -> DataStreamWriter:
    """Publish a stream with ``msg_key`` and ``msg_value`` columns to ``topic``."""
    return foreach_batch(
        stream, lambda batch, batch_id: topic.publish(batch, batch_id.name)
    )


def append_once(table: VersionedTable, df: DataFrame, batch_id: BatchId) -> None:
    """Append a batch idempotently, skipping it if an earlier attempt already committed it."""
    if not batch_id.is_in(table.snapshot()):
        table.commit(table.stage(df), notes=batch_id.note)


def archive_writer(
    records: DataFrame, archive: VersionedTable, quarantine: BatchFolder
) -> DataStreamWriter:
    """Append valid sensor messages to the archive as readings, and quarantine invalid ones in raw form."""

    def route_batch(batch: DataFrame, batch_id: BatchId) -> None:
        with cached(batch):
            valid_records = batch.where(is_valid).withColumnRenamed(
                "msg_time", "ingest_time"
            )
            append_once(
                archive, valid_records.select(schemas.ARCHIVED_RECORD.names), batch_id
            )
            quarantine.write(
                batch.where(~is_valid).select(QUARANTINED_RECORD.names), batch_id.name
            )

    is_valid = col("verdict") == messages.VALID
    # Only quarantined records need the raw bytes, so null them out for the valid majority before caching.
    bytes_if_invalid = {
        column: when(~is_valid, col(column)) for column in ("msg_key", "msg_value")
    }
    return foreach_batch(
        messages.validate(records).withColumns(bytes_if_invalid), route_batch
    )


def salvage_writer(quarantined: DataFrame, archive: VersionedTable) -> DataStreamWriter:
    """Recover readings from a stream of quarantined records and append them to the archive."""
    recovered = recover_readings(
        quarantined, keep=["msg_time", *schemas.POSITION]
    ).withColumnRenamed("msg_time", "ingest_time")
    return foreach_batch(
        recovered, lambda batch, batch_id: append_once(archive, batch, batch_id)
    )


def dedup_writer(readings: DataFrame, output: VersionedTable) -> DataStreamWriter:
    """Deduplicate readings across all batches and append them to ``output``.

    Duplicates can arrive arbitrarily far apart, so there is no watermark and Spark's state store retains every reading
    on disk. Each batch looks up only its own rows in the store.
    """

    def append_batch(batch: DataFrame, batch_id: BatchId) -> None:
        if batch_id.is_in(output.snapshot()):
            # Force evaluation of a retried batch so that its readings are added to the state store.
            batch.count()
        else:
            append_once(output, batch, batch_id)

    return foreach_batch(
        readings.select(schemas.READING.names).dropDuplicates(), append_batch
    )
