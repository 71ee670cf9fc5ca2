"""Sliding-window aggregation and anomaly detection jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, StructField, StructType

from roadpulse import schemas
from roadpulse.deployment import ANOMALY_TOPIC
from roadpulse.functions.clock import utc_date
from roadpulse.operators import averages
from roadpulse.operators.detection import (
    Predecessor,
    find_anomalies,
    build_incidents,
    filter_threshold_alerts,
)
from roadpulse.operators.enrichment import with_expected_gear
from roadpulse.operators.messages import decode
from roadpulse.reports.alerting import sweep_anomaly_rules
from roadpulse.sources.deliveries import DailyDeliveries
from roadpulse.sources.tables import BatchFolder, read_table, stream_table
from roadpulse.sources.topics import FolderTopic
from roadpulse.sources.workspace import resolve_job_folder
from roadpulse.streaming.confirmation import (
    join_alerts_to_anomalies,
    eager_anomaly_writer,
)
from roadpulse.streaming.detection import batch_anomaly_writer
from roadpulse.streaming.runner import (
    run_available_now,
    run_available_now_to_folder,
    running,
)
from roadpulse.streaming.windows import (
    CLOSED_WINDOW,
    closed_window_writer,
    continuous_anomaly_writer,
)


def sliding_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average gear, speed and rpm per car over 10-second windows with a 1-second slide.

    Returns one row per car and non-empty window. Late, duplicate and implausible readings are all included.
    """
    return averages.compute_sliding_averages(
        read_table(spark, data_dir, "sensor_readings")
    )


def rolling_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the car's trailing 10-second average gear, speed and rpm to each reading.

    Both window bounds are inclusive, so a car's readings with the same timestamp get the same averages.
    """
    return averages.rolling_averages(read_table(spark, data_dir, "sensor_readings"))


def fleet_window_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fleet-wide sliding averages alongside the previous window's values.

    All readings are weighted equally, regardless of car. ``n_cars`` is the number of distinct cars in the window.
    """
    return averages.compute_fleet_trend(read_table(spark, data_dir, "sensor_readings"))


def anomalies_per_car(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes in the archive's sliding averages relative to the same car's previous window.

    Returns one row per window matching ``AnomalyRule``, with its averages and the previous window's as ``lag_*``.
    """
    return find_anomalies(
        read_table(spark, data_dir, "sensor_readings"), Predecessor.SAME_CAR
    )


def anomalies_fleet_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalies in the archive using the detection job's global ordering by car and time."""
    return find_anomalies(
        read_table(spark, data_dir, "sensor_readings"), Predecessor.FLEET_ORDER
    )


def anomaly_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each car's overlapping anomalous windows into incidents and count the alerts per incident.

    A single maneuver usually flags several consecutive windows. Merging reports it once, with a start and end time.
    """
    return build_incidents(read_table(spark, data_dir, "sensor_readings"))


def anomaly_factor_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count anomalous windows in the archive for each combination of speed and rpm factors."""
    return sweep_anomaly_rules(read_table(spark, data_dir, "sensor_readings"))


def anomaly_detection_stream(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Detect spikes in the enriched topic by comparing windows ordered globally by car and time.

    A car's first window is compared with the last window of the preceding car ID. See ``Predecessor``.
    """
    folder = resolve_job_folder(spark, folder, "anomalies")
    output = BatchFolder(f"{folder}/output")
    readings = decode(
        stream_table(spark, data_dir, "enriched_messages"), schemas.ENRICHED_READING
    )
    run_available_now(
        spark, batch_anomaly_writer(readings, output), f"{folder}/progress"
    )
    return output.read(spark, schemas.ANOMALY)


def anomalies_per_batch_stream(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Replay the archive in daily batches and detect anomalies in each batch independently.

    Detection is stateless. ``batch_date`` is the ingestion date of the readings.
    """
    folder = resolve_job_folder(spark, folder, "batch-anomalies")
    output = BatchFolder(f"{folder}/output")
    deliveries = _create_daily_deliveries(spark, data_dir, folder)
    readings = deliveries.stream().withColumn("batch_date", utc_date("ingest_time"))
    writer = batch_anomaly_writer(readings, output, within=["batch_date"])
    with running(spark, writer, f"{folder}/progress") as query:
        deliveries.feed(query)
    return output.read(
        spark, StructType([StructField("batch_date", DateType()), *schemas.ANOMALY])
    )


def closed_window_averages_stream(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Replay the archive in daily batches and emit each window once it closes, dropping late readings.

    A window closes when the watermark (the maximum event time across all cars minus 10 seconds) reaches its end.
    The latest windows remain open.
    """
    folder = resolve_job_folder(spark, folder, "closed-windows")
    deliveries = _create_daily_deliveries(spark, data_dir, folder)
    output = BatchFolder(f"{folder}/output")
    writer = closed_window_writer(deliveries.stream(), output, f"{folder}/windows")
    with running(spark, writer, f"{folder}/progress") as query:
        deliveries.feed(query)
    return output.read(spark, CLOSED_WINDOW)


def anomalies_stateful_stream(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Replay the archive in daily batches and compare each closed window with the car's previous window.

    Unlike per-batch detection, this keeps state across batches and restarts. Returns the published anomalies.
    """
    folder = resolve_job_folder(spark, folder, "continuous-anomalies")
    topic = FolderTopic(f"{folder}/{ANOMALY_TOPIC}")
    deliveries = _create_daily_deliveries(spark, data_dir, folder)
    writer = continuous_anomaly_writer(deliveries.stream(), topic, f"{folder}/windows")
    with running(spark, writer, f"{folder}/progress") as query:
        deliveries.feed(query)
    return decode(topic.read(spark), schemas.ANOMALY)


def confirmed_alerts_stream(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Join the alert and anomaly streams to find alerts within an anomalous window of the same car.

    Returns one row per alert and matching window, so an alert can appear up to 10 times. Unmatched alerts are dropped.
    """
    folder = resolve_job_folder(spark, folder, "confirmed-alerts")
    readings = stream_table(spark, data_dir, "sensor_readings")
    anomalies = BatchFolder(f"{folder}/anomalies")
    run_available_now(
        spark,
        eager_anomaly_writer(readings, anomalies, f"{folder}/windows"),
        f"{folder}/anomaly_progress",
    )
    alerts = filter_threshold_alerts(with_expected_gear(readings))
    return run_available_now_to_folder(
        join_alerts_to_anomalies(alerts, anomalies.stream(spark, schemas.ANOMALY)),
        folder,
    )


def _create_daily_deliveries(
    spark: SparkSession, data_dir: str, folder: str
) -> DailyDeliveries:
    readings = read_table(spark, data_dir, "sensor_readings").drop("event_id")
    return DailyDeliveries(readings, f"{folder}/deliveries")
