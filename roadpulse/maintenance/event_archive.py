"""An archive deduplicated by event id, in which the most recently ingested reading replaces earlier ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, struct, when, xxhash64
from pyspark.sql.types import StringType, StructField, StructType

from roadpulse import schemas
from roadpulse.operators.joins import join_summary
from roadpulse.session import limit_task_size
from roadpulse.sources.versioned import Snapshot, VersionedTable
from roadpulse.sources.workspace import materialize

# Maximum number of ids to broadcast when joining against the archive. Larger sets use a shuffle join.
MAX_BROADCAST_IDS = 2_000_000

_STORED_SCHEMA = StructType(
    [*schemas.ARCHIVED_READING, StructField("outcome", StringType())]
)

# For each event id, deduplication keeps the row that sorts highest on these columns; nulls sort lowest.
_DEDUP_ORDER_COLUMNS = ["ingest_time", "event_time", "car_id", "speed", "rpm", "gear"]


class EventArchive:
    """The archive under ``folder``, partitioned by event date, with a quarantine table for readings with no event id.

    ``outcome`` records how a row was written: ``kept`` from the initial load, or ``inserted`` or ``updated``
    by a merge. Loads and merges are idempotent, so an interrupted run is safe to retry.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.events = VersionedTable(
            spark, f"{folder}/events", _STORED_SCHEMA, dated_by="event_time"
        )
        self.set_aside = VersionedTable(
            spark,
            f"{folder}/without_id",
            schemas.ARCHIVED_READING,
            dated_by="event_time",
        )

    def load(self, readings: DataFrame) -> None:
        """Overwrite the archive with a full load of ``readings``."""
        deduplicated = _deduplicate_by_event_id(readings).withColumn(
            "outcome", lit("kept")
        )
        with limit_task_size(readings.sparkSession, readings.count()):
            for table, df in (
                (self.set_aside, _filter_missing_id(readings)),
                (self.events, deduplicated),
            ):
                snapshot = table.snapshot()
                table.commit(table.stage(df), replacing=snapshot)

    def merge(self, readings: DataFrame) -> None:
        """Upsert readings. New rows are appended; only date partitions with updated rows are rewritten."""
        readings = materialize(
            readings.select(schemas.ARCHIVED_READING.names), "archive-arrivals"
        )
        snapshot = self.events.snapshot()
        with limit_task_size(
            readings.sparkSession, snapshot.read().count() + readings.count()
        ):
            self._put_aside(_filter_missing_id(readings))
            self._upsert(readings, snapshot)

    def _upsert(self, readings: DataFrame, snapshot: Snapshot) -> None:
        candidates = _find_candidate_matches(snapshot.read(), readings)
        changes = materialize(
            _compute_upserts(candidates, _deduplicate_by_event_id(readings)),
            "archive-changes",
        )
        updated_keys = changes.where(col("outcome") == "updated").select(
            "event_id", "replaced.event_time"
        )
        affected = snapshot.holding(self.events.dates_of(updated_keys))
        unchanged = affected.read().join(
            _broadcast_if_small(updated_keys), "event_id", "left_anti"
        )
        merged = unchanged.unionByName(changes.drop("replaced"))
        self.events.commit(self.events.stage(merged), replacing=affected)

    def _put_aside(self, readings: DataFrame) -> None:
        existing = (
            self.set_aside.snapshot()
            .holding(self.set_aside.dates_of(readings))
            .read()
            .distinct()
        )
        new_readings = join_summary(
            readings, existing, readings.columns, "left_anti", null_safe=True
        )
        self.set_aside.commit(self.set_aside.stage(new_readings))


def _filter_missing_id(readings: DataFrame) -> DataFrame:
    return readings.where(col("event_id").isNull())


def _deduplicate_by_event_id(readings: DataFrame) -> DataFrame:
    """Return the highest-precedence row for each non-null event id."""
    return (
        readings.where(col("event_id").isNotNull())
        .groupBy("event_id")
        .agg(F.max(struct(*_DEDUP_ORDER_COLUMNS)).alias("winner"))
        .select("event_id", "winner.*")
    )


def _find_candidate_matches(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return existing rows whose id hash matches an incoming row's. Hashes can collide, so an exact join must follow.

    Most incoming rows are new. Only hashes are shuffled to find the rest, and small batches need no shuffle at all.
    """
    id_hash = xxhash64("event_id")
    existing_hashes, incoming_hashes = (
        df.select(id_hash.alias("id_hash"))
        for df in (existing, incoming.dropna(subset="event_id"))
    )
    matched_hashes = materialize(
        existing_hashes.join(incoming_hashes, "id_hash", "left_semi"),
        "archive-shared-ids",
    )
    return existing.join(
        _broadcast_if_small(matched_hashes), id_hash == col("id_hash"), "left_semi"
    )


def _broadcast_if_small(ids: DataFrame) -> DataFrame:
    return broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids


def _compute_upserts(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return incoming rows that are new or supersede an existing row, with their ``outcome`` and the ``replaced`` row.

    An update may move a reading to another date, so ids are matched across all partitions.
    """
    current_versions = existing.select(
        "event_id", struct(*_DEDUP_ORDER_COLUMNS).alias("replaced")
    )
    is_new = col("replaced").isNull()
    return (
        incoming.join(current_versions, "event_id", "left")
        .where(is_new | (struct(*_DEDUP_ORDER_COLUMNS) > col("replaced")))
        .withColumn("outcome", when(is_new, "inserted").otherwise("updated"))
    )
