"""Streaming enrichment, a retry store for unmatched readings, and each car's latest state."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by, struct
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from roadpulse import schemas
from roadpulse.operators.enrichment import enrich, find_unmatched_readings
from roadpulse.operators.messages import decode, enriched_messages
from roadpulse.operators.registry import Dimensions
from roadpulse.operators.timeline import filter_with_car_and_time
from roadpulse.schemas import POSITION
from roadpulse.sources.tables import BatchFolder
from roadpulse.sources.topics import Topic
from roadpulse.sources.versioned import VersionedTable
from roadpulse.sources.workspace import write_parquet
from roadpulse.streaming.ingestion import append_once, topic_writer
from roadpulse.streaming.runner import BatchId, cached, console_writer, foreach_batch

DEFERRED_READING = StructType([*schemas.RECORD_POSITION, *schemas.READING])
RECOVERED_READING = StructType([*schemas.RECORD_POSITION, *schemas.ENRICHED_READING])
CAR_STATE = StructType(
    [
        *schemas.ENRICHED_READING,
        schemas.TOPIC_RECORD["msg_time"],
        *schemas.RECORD_POSITION,
    ]
)

_RECENCY_ORDER = ["event_time", "msg_time", *POSITION]


def decode_and_enrich(
    records: DataFrame, dimensions: Dimensions, keep: Sequence[str] = ()
) -> DataFrame:
    """Decode and enrich sensor topic records. Dimensions are not refreshed while the stream runs."""
    return enrich(decode(records, schemas.READING, keep), dimensions, keep)


def enrichment_writer(
    records: DataFrame,
    dimensions: Dimensions,
    enriched_topic: Topic,
    keep: Sequence[str] = (),
) -> DataStreamWriter:
    """Publish the enriched readings. ``keep`` lists record columns to pass through to each message."""
    return topic_writer(
        enriched_messages(decode_and_enrich(records, dimensions, keep)), enriched_topic
    )


def enrichment_debug_writer(
    records: DataFrame, dimensions: Dimensions
) -> DataStreamWriter:
    """Print the enriched readings instead of publishing them."""
    return console_writer(decode_and_enrich(records, dimensions))


class DeferredReadingStore:
    """Stores unmatched readings for replay once their car appears in the registry."""

    def __init__(self, spark: SparkSession, folder: str, enriched_topic: Topic):
        self._spark = spark
        self._parked = VersionedTable(spark, f"{folder}/parked", DEFERRED_READING)
        self._outboxes = f"{folder}/recovered"
        self._topic = enriched_topic

    def parked(self) -> DataFrame:
        """Return the readings that are still deferred."""
        return self._parked.read()

    def recovered(self) -> DataFrame:
        """Return the readings enriched by all replays so far."""
        return self._read_outboxes(self._replays())

    def enrichment_writer(
        self, records: DataFrame, dimensions: Dimensions
    ) -> DataStreamWriter:
        """Publish the enriched readings, deferring unmatched readings instead of dropping them."""

        def enrich_or_defer(batch: DataFrame, batch_id: BatchId) -> None:
            with cached(batch):
                self._topic.publish(
                    enriched_messages(enrich(batch, dimensions)), batch_id.name
                )
                append_once(
                    self._parked, find_unmatched_readings(batch, dimensions), batch_id
                )

        return foreach_batch(
            decode(records, schemas.READING, POSITION), enrich_or_defer
        )

    def replay(self, dimensions: Dimensions) -> None:
        """Publish the deferred readings that now match ``dimensions`` and leave the rest deferred.

        Recovered rows are written to an outbox. A single commit then removes them from the deferred table and records
        the outbox. If a replay stops before publishing, the next one completes it, so no rows are lost or duplicated.
        """
        self._publish_last_outbox()
        snapshot = self._parked.snapshot()
        outbox_name = f"replay-{uuid.uuid4().hex}"
        write_parquet(
            enrich(snapshot.read(), dimensions, POSITION),
            f"{self._outboxes}/{outbox_name}",
        )
        staged_unmatched = self._parked.stage(
            find_unmatched_readings(snapshot.read(), dimensions)
        )
        self._parked.commit(
            staged_unmatched,
            replacing=snapshot,
            notes={"replays": [*self._replays(), outbox_name]},
        )
        self._publish_last_outbox()

    def _replays(self) -> list[str]:
        return self._parked.snapshot().notes.get("replays", [])

    def _read_outboxes(self, names: Sequence[str]) -> DataFrame:
        return self._spark.read.schema(RECOVERED_READING).parquet(
            *(f"{self._outboxes}/{name}" for name in names)
        )

    def _publish_last_outbox(self) -> None:
        for name in self._replays()[-1:]:
            self._topic.publish(
                enriched_messages(self._read_outboxes([name]).drop(*POSITION)), name
            )


def car_state_writer(records: DataFrame, states: BatchFolder) -> DataStreamWriter:
    """Append each car's latest enriched reading by event time to ``states``; see ``read_car_states``.

    Spark's state store holds the latest row per car, and each batch writes only the cars it received readings for.
    Partial aggregation before the shuffle avoids skew from hot keys. A retried batch writes the same rows again.
    """
    value_cols = [
        name for name in CAR_STATE.names if name not in ("car_id", *_RECENCY_ORDER)
    ]
    latest_readings = (
        filter_with_car_and_time(
            decode(records, schemas.ENRICHED_READING, ["msg_time", *POSITION])
        )
        .groupBy("car_id")
        .agg(F.max(struct(*_RECENCY_ORDER, *value_cols)).alias("newest"))
        .select("car_id", "newest.*")
    )

    def append_batch(batch: DataFrame, batch_id: BatchId) -> None:
        # Spark commits state only if the batch is computed, so use a unique name to keep retries from being skipped.
        states.write(batch, f"{batch_id.name}-{uuid.uuid4().hex}")

    return foreach_batch(latest_readings, append_batch).outputMode("update")


def read_car_states(spark: SparkSession, states: BatchFolder) -> DataFrame:
    """Return the latest row (``CAR_STATE``) for each car from the output of ``car_state_writer``."""
    latest_state = max_by(struct(*CAR_STATE.names), struct(*_RECENCY_ORDER))
    return (
        states.read(spark, CAR_STATE)
        .groupBy("car_id")
        .agg(latest_state.alias("newest"))
        .select("newest.*")
    )
