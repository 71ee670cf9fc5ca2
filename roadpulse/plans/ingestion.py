"""Jobs that publish readings to the sensor topic and consume them from it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, octet_length

from roadpulse import schemas
from roadpulse.deployment import SENSOR_TOPIC, Deployment
from roadpulse.functions.clock import utc_date
from roadpulse.operators import messages
from roadpulse.schemas import POSITION
from roadpulse.sources.deliveries import DailyDeliveries
from roadpulse.sources.tables import BatchFolder, read_table, stream_table
from roadpulse.sources.versioned import VersionedTable
from roadpulse.sources.workspace import resolve_job_folder
from roadpulse.streaming.ingestion import (
    QUARANTINED_RECORD,
    archive_writer,
    dedup_writer,
)
from roadpulse.streaming.rekeying import REKEYED_RECORD_SCHEMA, rekeying_writer
from roadpulse.streaming.runner import run_available_now, running


def sensor_publish(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Publish the readings of registered cars as keyed JSON messages and return the messages as text.

    The message key and new event id are both ``<car_id>_<epoch seconds>``. Timestamps have millisecond precision.
    A rerun with the same folder publishes the files added to the archive since the previous run.
    """
    deployment = Deployment(spark, resolve_job_folder(spark, folder, "publisher"))
    deployment.dimensions.load_cars(read_table(spark, data_dir, "cars"))
    deployment.publish_new(data_dir)
    return messages.as_text(deployment.topic(SENSOR_TOPIC).read(spark))


def sensor_message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode raw topic records into typed readings; malformed or wrongly typed values become null.

    Returns one row per record, with its partition and offset, so that a null can be traced to its payload.
    """
    return messages.decode(
        read_table(spark, data_dir, "sensor_messages"), schemas.READING, POSITION
    )


def topic_archive_stream(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Archive the topic's valid readings by date, quarantine the rest, and return the validation results.

    Returns one row per message. ``verdict`` is ``ok`` or the first validation error, which is stored in quarantine
    with the raw payload.
    """
    deployment = _deployment_with_archive(spark, data_dir, folder)
    archived = deployment.archive.read().select(
        *POSITION,
        lit(messages.VALID).alias("verdict"),
        utc_date("event_time").alias("event_date"),
    )
    quarantined = deployment.quarantine.read(spark, QUARANTINED_RECORD).select(
        *POSITION, "verdict"
    )
    return archived.unionByName(quarantined, allowMissingColumns=True)


def quarantine_salvage_stream(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Recover quarantined messages that can be repaired unambiguously and add them to the archive.

    Returns the recovered readings, each with its partition, offset and original validation error (``verdict``).
    """
    deployment = _deployment_with_archive(spark, data_dir, folder)
    run_available_now(spark, deployment.salvager(), deployment.progress("salvager"))
    quarantined = deployment.quarantine.read(spark, QUARANTINED_RECORD).select(
        *POSITION, "verdict"
    )
    return (
        deployment.archive.read()
        .join(quarantined, list(POSITION))
        .select(*quarantined.columns, *schemas.READING.names)
    )


def reading_dedup_stream(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Deduplicate readings that producers or brokers deliver more than once.

    Rows are duplicates if they match on every column except ingestion time; a shared event id is not enough.
    """
    folder = resolve_job_folder(spark, folder, "dedup")
    output = VersionedTable(spark, f"{folder}/output", schemas.READING)
    run_available_now(
        spark,
        dedup_writer(stream_table(spark, data_dir, "sensor_readings"), output),
        f"{folder}/progress",
    )
    return output.read()


def topic_rekey_stream(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Copy the sensor topic in daily batches to a topic keyed by car id, so that messages are ordered per car."""
    folder = resolve_job_folder(spark, folder, "rekeying")
    source_records = read_table(spark, data_dir, "sensor_messages").withColumnRenamed(
        "msg_time", "ingest_time"
    )
    daily_batches = DailyDeliveries(source_records, f"{folder}/deliveries")
    topic = BatchFolder(f"{folder}/topic")
    records = daily_batches.stream().withColumnRenamed("ingest_time", "msg_time")
    with running(
        spark,
        rekeying_writer(records, topic, f"{folder}/offsets"),
        f"{folder}/progress",
    ) as query:
        daily_batches.feed(query)
    display_columns = {
        "msg_key": col("msg_key").cast("string"),
        "msg_value": octet_length("msg_value").cast("long"),
    }
    return (
        topic.read(spark, REKEYED_RECORD_SCHEMA)
        .withColumns(display_columns)
        .withColumnRenamed("msg_value", "n_bytes")
    )


def _deployment_with_archive(
    spark: SparkSession, data_dir: str, folder: str | None
) -> Deployment:
    deployment = Deployment(spark, resolve_job_folder(spark, folder, "topic-archive"))
    records = stream_table(spark, data_dir, "sensor_messages")
    run_available_now(
        spark,
        archive_writer(records, deployment.archive, deployment.quarantine),
        deployment.progress("archiver"),
    )
    return deployment
