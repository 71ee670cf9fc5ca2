"""A deployment of the telemetry pipeline: its dimension tables, topics and processing stages.

::

    readings -> publish -> sensors-sample -> enrich -> samples-enriched -> detect -> alert-data
                                 |                                                -> anomaly-alerts
                                 +-> archive and quarantine
"""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count_if, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from roadpulse import schemas
from roadpulse.functions.rules import (
    STANDARD_ALERTS,
    STANDARD_ANOMALIES,
    AlertRule,
    AnomalyRule,
)
from roadpulse.maintenance.archive import open_archive, open_summaries
from roadpulse.operators.detection import Predecessor, filter_threshold_alerts
from roadpulse.operators.messages import (
    to_alert_messages,
    extract_car_ids,
    decode,
    sensor_messages,
)
from roadpulse.sources.dimensions import DimensionStore
from roadpulse.sources.tables import BatchFolder, stream_table
from roadpulse.sources.topics import FolderTopic, KafkaTopic, Topic
from roadpulse.sources.versioned import VersionedTable
from roadpulse.streaming.detection import detection_debug_writer, detection_writer
from roadpulse.streaming.enrichment import enrichment_debug_writer, enrichment_writer
from roadpulse.streaming.ingestion import (
    QUARANTINED_RECORD,
    archive_writer,
    publisher_writer,
    salvage_writer,
    topic_writer,
)
from roadpulse.streaming.runner import run_available_now, running
from roadpulse.streaming.windows import continuous_anomaly_writer

# Topic names.
SENSOR_TOPIC = "sensors-sample"
ENRICHED_TOPIC = "samples-enriched"
ALERT_TOPIC = "alert-data"
ANOMALY_TOPIC = "anomaly-alerts"


@dataclass(frozen=True)
class Deployment:
    """A pipeline deployment under ``root``. Topics use Kafka if ``kafka_servers`` is set, and files otherwise."""

    spark: SparkSession
    root: str
    kafka_servers: str | None = None
    topic_options: Mapping[str, str] = field(default_factory=dict)
    predecessor: Predecessor = Predecessor.FLEET_ORDER
    alert_rule: AlertRule = STANDARD_ALERTS
    anomaly_rule: AnomalyRule = STANDARD_ANOMALIES

    @property
    def dimensions(self) -> DimensionStore:
        return DimensionStore(self.spark, f"{self.root}/dims")

    @cached_property
    def archive(self) -> VersionedTable:
        return open_archive(self.spark, f"{self.root}/archive")

    @cached_property
    def summaries(self) -> VersionedTable:
        """Aggregates of the readings that have expired from the archive."""
        return open_summaries(self.spark, f"{self.root}/summaries")

    @property
    def quarantine(self) -> BatchFolder:
        return BatchFolder(f"{self.root}/quarantine")

    def topic(self, name: str) -> Topic:
        if self.kafka_servers:
            return KafkaTopic(
                self.kafka_servers,
                name,
                f"{self.root}/receipts/{name}",
                self.topic_options,
            )
        return FolderTopic(self.topic_folder(name), self.topic_options)

    def topic_folder(self, name: str) -> str:
        """Return the directory of a file-backed topic."""
        return f"{self.root}/topics/{name}"

    def progress(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream."""
        return f"{self.root}/progress/{stream_name}"

    def publish(self, readings: DataFrame, batch_name: str | None = None) -> None:
        """Publish a batch of readings to the sensor topic. Idempotent when ``batch_name`` is given."""
        messages = sensor_messages(readings, self.dimensions.cars())
        self.topic(SENSOR_TOPIC).publish(
            messages, batch_name or f"load-{uuid.uuid4().hex}"
        )

    def publisher(self, readings: DataFrame) -> DataStreamWriter:
        """Build the stream writer that publishes incoming readings to the sensor topic."""
        return publisher_writer(
            readings, self.dimensions.cars(), self.topic(SENSOR_TOPIC)
        )

    def archiver(self) -> DataStreamWriter:
        """Build the stream writer that archives the sensor topic and quarantines invalid messages."""
        return archive_writer(
            self.topic(SENSOR_TOPIC).stream(self.spark), self.archive, self.quarantine
        )

    def salvager(self) -> DataStreamWriter:
        """Build the stream writer that appends readings recovered from quarantine to the archive."""
        return salvage_writer(
            self.quarantine.stream(self.spark, QUARANTINED_RECORD), self.archive
        )

    def enrichment(self, debug: bool = False) -> DataStreamWriter:
        """Build the stream writer from the sensor topic to the enriched topic, or to the console if ``debug``."""
        records = self.topic(SENSOR_TOPIC).stream(self.spark)
        if debug:
            return enrichment_debug_writer(records, self.dimensions.read())
        return enrichment_writer(
            records, self.dimensions.read(), self.topic(ENRICHED_TOPIC)
        )

    def enriched_stream(self) -> DataFrame:
        """Read the enriched topic as a stream of deserialized readings."""
        return decode(
            self.topic(ENRICHED_TOPIC).stream(self.spark), schemas.ENRICHED_READING
        )

    def detection(self, debug: bool = False) -> DataStreamWriter:
        """Build the alert and anomaly stream writer for the enriched topic. If ``debug``, write to the console."""
        rules = self.predecessor, self.alert_rule, self.anomaly_rule
        if debug:
            return detection_debug_writer(self.enriched_stream(), *rules)
        output_topics = self.topic(ALERT_TOPIC), self.topic(ANOMALY_TOPIC)
        return detection_writer(self.enriched_stream(), *output_topics, *rules)

    def detection_across_batches(self) -> dict[str, DataStreamWriter]:
        """Build two named stream writers that replace ``detection``, with per-car windows spanning micro-batches."""
        alerts = to_alert_messages(
            filter_threshold_alerts(self.enriched_stream(), self.alert_rule)
        )
        return {
            "alerts": topic_writer(alerts, self.topic(ALERT_TOPIC)),
            "anomalies": continuous_anomaly_writer(
                self.enriched_stream(),
                self.topic(ANOMALY_TOPIC),
                f"{self.root}/windows",
                self.anomaly_rule,
            ),
        }

    def catch_up(self) -> None:
        """Run enrichment and then detection on all messages published since the last run."""
        run_available_now(self.spark, self.enrichment(), self.progress("enrichment"))
        run_available_now(self.spark, self.detection(), self.progress("detection"))

    def publish_new(self, data_dir: str) -> None:
        """Incrementally publish the sensor reading files in ``data_dir``, skipping those already processed."""
        readings = stream_table(self.spark, data_dir, "sensor_readings")
        run_available_now(
            self.spark, self.publisher(readings), self.progress("publisher")
        )

    def run_chain(self, data_dir: str, n_car_files: int = 1) -> None:
        """Run all stages sequentially on the input tables. Reruns only add readings from new files."""
        self.dimensions.load_all(data_dir, n_car_files)
        self.publish_new(data_dir)
        self.catch_up()

    def live_streams(self, readings: DataFrame) -> dict[str, DataStreamWriter]:
        """Build the publishing, enrichment and detection stream writers, keyed by name in pipeline order."""
        return {
            "publisher": self.publisher(readings),
            "enrichment": self.enrichment(),
            "detection": self.detection(),
        }

    @contextmanager
    def side_by_side(
        self,
        writers: Mapping[str, DataStreamWriter],
        trigger_interval: str | None = "0 seconds",
    ) -> Iterator[list[StreamingQuery]]:
        """Run the streams concurrently, each with its own checkpoint, until the context exits."""
        with ExitStack() as stack:
            yield [
                stack.enter_context(
                    running(self.spark, writer, self.progress(name), trigger_interval)
                )
                for name, writer in writers.items()
            ]

    def counts_per_car(self) -> DataFrame:
        """Count the messages in each topic for every registered car."""
        topics = {
            "n_published": SENSOR_TOPIC,
            "n_enriched": ENRICHED_TOPIC,
            "n_alerts": ALERT_TOPIC,
            "n_anomalies": ANOMALY_TOPIC,
        }
        tagged_ids = self.dimensions.cars().select(
            "car_id", lit("registry").alias("seen_in")
        )
        for topic in topics.values():
            tagged_ids = tagged_ids.union(
                extract_car_ids(self.topic(topic).read(self.spark)).select(
                    "car_id", lit(topic)
                )
            )
        count_exprs = [
            count_if(col("seen_in") == topic).alias(name)
            for name, topic in topics.items()
        ]
        return (
            tagged_ids.groupBy("car_id")
            .agg(
                *count_exprs,
                bool_or(col("seen_in") == "registry").alias("is_registered"),
            )
            .where("is_registered")
            .drop("is_registered")
        )
