"""Jobs that run multiple pipeline stages together."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from roadpulse import schemas
from roadpulse.deployment import ALERT_TOPIC, ANOMALY_TOPIC, Deployment
from roadpulse.operators.messages import decode
from roadpulse.sources.deliveries import DailyDeliveries
from roadpulse.sources.tables import read_folder, read_table, stream_table
from roadpulse.sources.workspace import resolve_job_folder
from roadpulse.streaming.detection import detection_writer
from roadpulse.streaming.runner import run_available_now

_SIGNAL_SCHEMA = (
    "msg_key binary, car_id bigint, signal_time timestamp, msg_value binary"
)


def alert_detection_job(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Publish alerts and anomalies from a single read of the enriched topic and return the messages.

    Alerts are keyed by event ID, anomalies by car and window start. ``signal_time`` is the event time or window start.
    """
    deployment = Deployment(spark, resolve_job_folder(spark, folder, "detection"))
    enriched = decode(
        stream_table(spark, data_dir, "enriched_messages"), schemas.ENRICHED_READING
    )
    writer = detection_writer(
        enriched, deployment.topic(ALERT_TOPIC), deployment.topic(ANOMALY_TOPIC)
    )
    run_available_now(spark, writer, deployment.progress("detection"))
    return _read_signal_messages(deployment)


def telemetry_end_to_end(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Run the load, publish, enrich and detect stages in sequence and count messages per registered car and stage.

    Each stage reads only the previous stage's output, so the counts show where a car's readings are dropped.
    """
    deployment = Deployment(spark, resolve_job_folder(spark, folder, "chain"))
    deployment.run_chain(data_dir)
    return deployment.counts_per_car()


def live_concurrent_run(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Replay the archive through concurrent publisher, enrichment and detection streams.

    Returns the alert and anomaly messages. Micro-batch boundaries depend on timing, so anomalies near
    those boundaries can differ between runs. Alerts are deterministic.
    """
    deployment = Deployment(spark, resolve_job_folder(spark, folder, "live"))
    deployment.dimensions.load_all(data_dir)
    readings = read_table(spark, data_dir, "sensor_readings").drop("event_id")
    deliveries = DailyDeliveries(readings, f"{deployment.root}/deliveries")
    with deployment.side_by_side(deployment.live_streams(deliveries.stream())) as (
        publisher,
        enrichment,
        detection,
    ):
        deliveries.feed(publisher)
        enrichment.processAllAvailable()
        detection.processAllAvailable()
    return _read_signal_messages(deployment)


def _read_signal_messages(deployment: Deployment) -> DataFrame:
    """Read alert and anomaly messages with their metadata columns, casting keys and values to strings."""
    alerts, anomalies = (
        read_folder(
            deployment.spark, deployment.topic_folder(name), _SIGNAL_SCHEMA
        ).select(lit(name).alias("topic"), "*")
        for name in (ALERT_TOPIC, ANOMALY_TOPIC)
    )
    string_columns = {
        name: col(name).cast("string") for name in ("msg_key", "msg_value")
    }
    return alerts.union(anomalies).withColumns(string_columns)
