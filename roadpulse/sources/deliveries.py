"""Replay archived readings in ingestion order."""

from collections.abc import Iterator
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_date
from pyspark.sql.streaming import StreamingQuery

from roadpulse.functions.clock import utc_date
from roadpulse.sources.files import Files
from roadpulse.sources.tables import BatchFolder, read_folder

_FILES_PER_CORE = 8
_MIN_ROWS_PER_FILE = 20_000


class Delivery(NamedTuple):
    """A uniquely named batch of readings ingested on one UTC date."""

    ingest_date: date
    readings: DataFrame
    name: str


class DailyDeliveries:
    """Archived readings partitioned under ``folder`` into one delivery per UTC date of ``ingest_time``.

    A new instance on the same folder resumes with the pending deliveries, followed by any newly archived rows.
    New rows for an already staged date form an additional delivery for that date.
    """

    def __init__(self, readings: DataFrame, folder: str):
        self._spark = readings.sparkSession
        self._schema = readings.schema
        self._files = Files(self._spark, folder)
        self._waiting = f"{folder}/waiting"
        self._inbox = f"{folder}/inbox"
        self._split_new(readings, known=read_folder(self._spark, folder, self._schema))

    def __iter__(self) -> Iterator[Delivery]:
        """Yield the pending deliveries in order, for use in batch jobs."""
        for name in self._waiting_names():
            readings = self._spark.read.schema(self._schema).parquet(
                f"{self._waiting}/{name}"
            )
            yield Delivery(date.fromisoformat(name.partition("=")[2]), readings, name)

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame of the readings delivered by ``feed``."""
        return BatchFolder(self._inbox).stream(self._spark, self._schema)

    def feed(self, query: StreamingQuery, count: int | None = None) -> None:
        """Feed ``count`` deliveries (all by default) to a running query, waiting for each to be processed.

        A delivery may contain any number of files. They are moved to the inbox atomically and form one micro-batch.
        """
        query.processAllAvailable()
        for name in self._waiting_names()[:count]:
            self._files.rename(
                f"{self._waiting}/{name}", f"{self._inbox}/{name.replace('/', '-')}"
            )
            query.processAllAvailable()

    def _waiting_names(self) -> list[str]:
        splits = self._files.names(self._waiting)
        return [
            f"{split}/{day}"
            for split in splits
            for day in self._files.names(f"{self._waiting}/{split}")
        ]

    def _split_new(self, readings: DataFrame, known: DataFrame) -> None:
        """Write the rows missing from earlier splits as a new split. Only changed dates are compared row by row."""
        day = utc_date("ingest_time")
        source_stats = _compute_daily_checksums(readings)
        known_stats = _compute_daily_checksums(known)
        changed_days = [
            epoch_day
            for epoch_day, stats in source_stats.items()
            if stats != known_stats.get(epoch_day)
        ]
        if not changed_days:
            return
        is_known = unix_date(day).isin(list(known_stats))
        is_changed = unix_date(day).isin(
            [epoch_day for epoch_day in changed_days if epoch_day in known_stats]
        )
        new_df = readings.where(~is_known).union(
            readings.where(is_changed).exceptAll(known.where(is_changed))
        )
        # Cap rows per file, or an archive sorted by ingest time would produce too few files per day to use all cores.
        n_files = self._spark.sparkContext.defaultParallelism * _FILES_PER_CORE
        rows_per_file = max(
            _MIN_ROWS_PER_FILE,
            sum(source_stats[d].n_rows for d in changed_days) // n_files,
        )
        split_name = f"split-{len(self._files.names(self._waiting)):06d}"
        dated_df = new_df.withColumn("ingest_date", day)
        BatchFolder(self._waiting).write(
            dated_df, split_name, "ingest_date", maxRecordsPerFile=rows_per_file
        )


def _compute_daily_checksums(readings: DataFrame) -> dict[int, Row]:
    """Return the row count and ``ingest_time`` checksum per ingest date, keyed by days since the Unix epoch."""
    grouped_by_day = readings.groupBy(unix_date(utc_date("ingest_time")).alias("day"))
    checksum = F.sum(F.hash("ingest_time") % 65_536)
    return {
        row.day: row
        for row in grouped_by_day.agg(F.count("*").alias("n_rows"), checksum).collect()
    }
