"""The reading archive: loading, compaction, retention and erasure.

Each job rewrites only the affected date partitions and commits atomically, so an interrupted job leaves the
archive consistent and is safe to rerun.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, regexp_extract, when

from roadpulse import schemas
from roadpulse.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    period_index,
    period_start,
    utc_date,
)
from roadpulse.maintenance import tallies
from roadpulse.operators.registry import get_deleted_car_ids
from roadpulse.sources.versioned import (
    NULL_DATE_PARTITION,
    TEMP_FOLDER,
    VersionedTable,
    folder_date,
)
from roadpulse.sources.workspace import materialize

MINUTE_SUMMARY_SCHEMA = f"car_id bigint, minute_start timestamp, {tallies.SCHEMA}"


class ErasureIncomplete(RuntimeError):
    """The readings were purged as reported in ``account``, but the orphaned ``folders`` may still contain them."""

    def __init__(self, folders: list[str], audit_report: DataFrame):
        super().__init__(
            "\n".join(
                ["readings of departed cars are on disk until you delete:", *folders]
            )
        )
        self.folders = folders
        self.account = audit_report


def open_archive(spark: SparkSession, path: str) -> VersionedTable:
    """Open the archive at ``path``, partitioned by event date."""
    return VersionedTable(spark, path, schemas.ARCHIVED_RECORD, dated_by="event_time")


def open_summaries(spark: SparkSession, path: str) -> VersionedTable:
    """Open the per-minute summary table that ``expire`` maintains at ``path``."""
    return VersionedTable(spark, path, MINUTE_SUMMARY_SCHEMA, dated_by="minute_start")


def append(archive: VersionedTable, readings: DataFrame) -> None:
    """Append readings to their event date partitions."""
    archive.commit(archive.stage(readings))


def append_hourly(archive: VersionedTable, readings: DataFrame) -> None:
    """Append readings in separate files for each hour of ``ingest_time``, to be merged later by ``compact``."""
    hourly = readings.withColumn("ingest_hour", period_index("ingest_time", HOUR))
    archive.commit(
        archive.stage_undated(hourly.hint("rebalance", "ingest_hour"), "ingest_hour")
    )


def compact(archive: VersionedTable) -> None:
    """Rewrite each date partition that has new files since its last compaction into a few large files."""
    snapshot = archive.snapshot()
    compacted = set(snapshot.notes.get("compacted", ())).intersection(snapshot.folders)
    uncompacted = snapshot.where(lambda folder: folder not in compacted)
    if not uncompacted.folders:
        return
    affected = snapshot.holding(uncompacted.dates())
    readings = affected.read()
    staged = archive.stage(readings, few_files=True)
    n_before = readings.count()
    n_after = staged.read().count()
    if n_before != n_after:
        raise RuntimeError(
            f"compaction of {archive.path} read {n_before} rows but wrote {n_after}"
        )
    compacted = compacted.difference(affected.folders).union(staged.folders)
    archive.commit(staged, replacing=affected, notes={"compacted": sorted(compacted)})


def expire(
    archive: VersionedTable,
    summaries: VersionedTable,
    retention_days: int = 3,
    today: date | None = None,
) -> None:
    """Replace readings dated ``retention_days`` or more days before ``today`` with summaries per car and minute.

    ``today`` defaults to the latest ingest date. Readings with a null event time never expire.

    The summaries are committed first, with their source folders recorded in the commit metadata. If a run stops
    before removing those folders, the next run removes them without double counting. Late-arriving readings for
    an expired date are merged into its summaries.
    """
    _remove_summarised(archive, summaries)
    snapshot = archive.snapshot()
    today = today or snapshot.read().agg(utc_date(F.max("ingest_time"))).first()[0]
    if today is None:
        return
    cutoff_date = (today - timedelta(days=retention_days)).isoformat()
    partition_dates = set(map(folder_date, snapshot.folders)) - {
        None,
        NULL_DATE_PARTITION,
    }
    # ISO dates sort lexicographically, except those after the year 9999, which start with a plus sign.
    source = snapshot.holding(
        day for day in partition_dates if day <= cutoff_date and not day.startswith("+")
    )
    if not source.folders:
        return

    expired = source.read().where(utc_date("event_time") <= cutoff_date)
    by_minute = expired.withColumn("minute_start", period_start("event_time", MINUTE))
    keys = ["car_id", "minute_start"]
    affected = summaries.snapshot().holding(source.dates())
    merged = tallies.aggregate_readings(by_minute, keys).unionByName(affected.read())
    merged = merged.groupBy(*keys).agg(*tallies.merge_aggregates())
    metadata = {"summarised": {"folders": source.folders, "through": cutoff_date}}
    summaries.commit(summaries.stage(merged), replacing=affected, notes=metadata)
    _remove_summarised(archive, summaries)


def read_minute_summaries(summaries: VersionedTable) -> DataFrame:
    """Read the stored summaries and compute their averages."""
    return summaries.read().select(
        "car_id",
        "minute_start",
        "n_readings",
        "n_alerts",
        tallies.average("speed"),
        "max_speed",
        tallies.average("rpm"),
        "max_rpm",
    )


def purge_departed(archive: VersionedTable, changes: DataFrame) -> DataFrame:
    """Purge all readings of cars deleted from the registry, and return an audit report per ingest date.

    Files from earlier runs are dropped from the archive but never physically deleted. Raises ``ErasureIncomplete``
    if any of them may still contain purged readings. Delete the folders it lists, then rerun the purge.
    """
    deleted_cars = materialize(get_deleted_car_ids(changes), "departed-cars")
    snapshot = archive.snapshot()
    counts_before = materialize(
        _count_readings(snapshot.read(), deleted_cars), "purge-census"
    )
    affected = snapshot.holding(
        archive.dates_of(counts_before.where(col("departed_id").isNotNull()))
    )
    if affected.folders:
        remaining = affected.read().join(deleted_cars, "car_id", "left_anti")
        archive.commit(archive.stage(remaining), replacing=affected)

    counts_after = materialize(
        _count_readings(archive.read(), deleted_cars), "purge-census"
    )
    if not counts_after.where(col("departed_id").isNotNull()).isEmpty():
        raise RuntimeError(f"{archive.path} still holds readings of departed cars")
    archive.erase_replaced()

    deletion_counts = counts_before.groupBy("ingest_date").agg(
        F.sum("count").alias("n_before"),
        F.sum(when(col("departed_id").isNotNull(), col("count")).otherwise(0)).alias(
            "n_deleted"
        ),
        count_distinct("departed_id").alias("n_cars_deleted"),
    )
    remaining_counts = counts_after.groupBy("ingest_date").agg(
        F.sum("count").alias("n_after")
    )
    audit_report = deletion_counts.join(remaining_counts, "ingest_date", "left").fillna(
        {"n_after": 0}
    )
    if orphan_folders := _find_orphan_folders_with_cars(archive, deleted_cars):
        raise ErasureIncomplete(orphan_folders, audit_report)
    return audit_report


def _find_orphan_folders_with_cars(
    archive: VersionedTable, cars: DataFrame
) -> list[str]:
    """Return the folders outside the current snapshot that contain these cars or cannot be read."""
    orphans = archive.unused_folders()
    readable = [folder for folder in orphans if not folder.endswith(TEMP_FOLDER)]
    if not readable:
        return orphans
    df = (
        archive.spark.read.schema("car_id bigint")
        .option("recursiveFileLookup", True)
        .parquet(*readable)
    )
    relative_folder = regexp_extract(
        "_metadata.file_path", r".*(/write-.*/)[^/]*$", 1
    ).alias("folder")
    matches = (
        df.select("car_id", relative_folder)
        .join(cars, "car_id", "left_semi")
        .select("folder")
        .distinct()
    )
    paths = [archive.path + row.folder for row in matches.collect()]
    unmatched = {
        folder
        for folder in readable
        if not any(path.startswith(f"{folder}/") for path in paths)
    }
    return [folder for folder in orphans if folder not in unmatched]


def _count_readings(readings: DataFrame, deleted_cars: DataFrame) -> DataFrame:
    """Count rows per ingest date, event day and deleted car; all other cars are grouped under null."""
    date_columns = {
        "ingest_date": utc_date("ingest_time"),
        "event_time": period_start("event_time", DAY),
    }
    return (
        readings.withColumns(date_columns)
        .groupBy(*date_columns, "car_id")
        .count()
        .join(deleted_cars.withColumn("departed_id", col("car_id")), "car_id", "left")
        .groupBy(*date_columns, "departed_id")
        .agg(F.sum("count").alias("count"))
    )


def _remove_summarised(archive: VersionedTable, summaries: VersionedTable) -> None:
    """Delete the archive rows covered by the latest summary commit, if they are still present."""
    metadata = summaries.snapshot().notes.get("summarised", {"folders": ()})
    source = archive.snapshot().where(set(metadata["folders"]).__contains__)
    if not source.folders:
        return
    # Date partitions expire in full; only undated folders can contain rows to retain.
    undated = source.holding([])
    is_retained = col("event_time").isNull() | (
        utc_date("event_time") > metadata["through"]
    )
    archive.commit(
        archive.stage(undated.read().where(is_retained)) if undated.folders else None,
        replacing=source,
    )
    archive.erase_replaced()
