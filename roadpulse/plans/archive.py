"""Maintenance jobs for archives and aggregate tables."""

from pyspark.sql import DataFrame, SparkSession

from roadpulse import schemas
from roadpulse.functions.clock import utc_date
from roadpulse.maintenance import archive
from roadpulse.maintenance.daily_totals import DailyTotals
from roadpulse.maintenance.event_archive import EventArchive
from roadpulse.operators.messages import decode
from roadpulse.sources.deliveries import DailyDeliveries
from roadpulse.sources.tables import read_table
from roadpulse.sources.versioned import VersionedTable
from roadpulse.sources.workspace import resolve_job_folder


def archive_merge(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Build an archive deduplicated by event ID, then upsert new and redelivered readings from the topic.

    The row with the latest ingestion time is retained. ``outcome`` is ``kept``, ``updated`` or ``inserted``.
    """
    event_archive = EventArchive(
        spark, resolve_job_folder(spark, folder, "event-archive")
    )
    if event_archive.events.snapshot().version == 0:
        event_archive.load(read_table(spark, data_dir, "sensor_readings"))
    updates = decode(
        read_table(spark, data_dir, "sensor_messages"),
        schemas.READING,
        keep=["msg_time"],
    )
    event_archive.merge(updates.withColumnRenamed("msg_time", "ingest_time"))
    return event_archive.events.read()


def daily_totals_incremental(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Aggregate daily totals per car incrementally, applying late readings to their event date.

    Returns one row per car and event date, with the number of contributing deliveries and the latest delivery date.
    """
    folder = resolve_job_folder(spark, folder, "daily-totals")
    totals = DailyTotals(spark, f"{folder}/totals")
    readings = read_table(spark, data_dir, "sensor_readings").drop("event_id")
    for delivery in DailyDeliveries(readings, f"{folder}/deliveries"):
        totals.add_delivery(*delivery)
    return totals.read()


def archive_compaction(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write readings to files by ingestion hour, then compact them into a few files per event date.

    The compacted files replace the originals only if the row counts match. Returns the compacted archive.
    """
    table = archive.open_archive(
        spark, f"{resolve_job_folder(spark, folder, 'compaction')}/archive"
    )
    if table.snapshot().version == 0:
        archive.append_hourly(table, read_table(spark, data_dir, "sensor_readings"))
    archive.compact(table)
    return table.read().select(
        *schemas.ARCHIVED_READING.names, utc_date("event_time").alias("event_date")
    )


def archive_retention(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Retain three days of raw readings and return the per-minute summaries that replace expired data.

    The retention period is relative to the latest ingestion date. Readings with a null event time are retained.
    """
    folder = resolve_job_folder(spark, folder, "retention")
    summaries = archive.open_summaries(spark, f"{folder}/summaries")
    archive.expire(_get_or_create_archive(spark, data_dir, folder), summaries)
    return archive.read_minute_summaries(summaries)


def removed_car_purge(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Purge archived readings for cars removed from the registry and return a deletion summary.

    Returns one row per ingestion date, with row counts before and after. Re-registered cars are not purged.
    Fails with a list of folders to delete if files from an earlier run still contain readings for removed cars.
    """
    table = _get_or_create_archive(
        spark, data_dir, resolve_job_folder(spark, folder, "purge")
    )
    return archive.purge_departed(table, read_table(spark, data_dir, "car_changes"))


def _get_or_create_archive(
    spark: SparkSession, data_dir: str, folder: str
) -> VersionedTable:
    """Open the archive in ``folder``, populating it from the input table on the first run."""
    table = archive.open_archive(spark, f"{folder}/archive")
    if table.snapshot().version == 0:
        archive.append(table, read_table(spark, data_dir, "sensor_readings"))
    return table
