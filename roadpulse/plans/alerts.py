"""Threshold alert jobs."""

from pyspark.sql import DataFrame, SparkSession

from roadpulse import schemas
from roadpulse.operators.cooldown import COOLDOWN_STATE_SCHEMA
from roadpulse.operators.detection import build_alert_log, filter_threshold_alerts
from roadpulse.operators.enrichment import enrich, with_expected_gear
from roadpulse.operators.messages import decode
from roadpulse.reports import alerting
from roadpulse.sources.dimensions import read_input_dimensions
from roadpulse.sources.tables import BatchFolder, read_table, read_tables, stream_table
from roadpulse.sources.versioned import VersionedTable
from roadpulse.sources.workspace import resolve_job_folder, write_and_read_back
from roadpulse.streaming.alerts import (
    ALERT_COUNTS_SCHEMA,
    NOTIFICATION_SCHEMA,
    alert_count_writer,
    notification_writer,
)
from roadpulse.streaming.car_table import CarTable
from roadpulse.streaming.detection import alert_writer
from roadpulse.streaming.runner import run_available_now


def threshold_alert_stream(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Emit an alert for each enriched message that shows speeding, over-revving or a wrong gear.

    Alerts retain all columns of the source message. Each micro-batch is sorted by car and event time.
    """
    folder = resolve_job_folder(spark, folder, "alerts")
    output = BatchFolder(f"{folder}/output")
    run_available_now(
        spark,
        alert_writer(_enriched_stream(spark, data_dir), output),
        f"{folder}/progress",
    )
    return output.read(spark, schemas.ENRICHED_READING)


def archive_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich archived readings and filter for alerts, as a batch equivalent of the streaming pipeline."""
    readings = read_table(spark, data_dir, "sensor_readings")
    return filter_threshold_alerts(
        enrich(readings, read_input_dimensions(spark, data_dir))
    )


def alert_log_ordered(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the archive's alerts and their reasons to a numbered log, sorted by car and event time.

    ``line_number`` starts at 1 and has no gaps. The output files preserve that order.
    """
    log = build_alert_log(read_table(spark, data_dir, "sensor_readings"))
    return write_and_read_back(
        log, f"{resolve_job_folder(spark, folder, 'alert-log')}/log"
    )


def alert_counts_stream(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Maintain alert counts and peak values per 15-minute window, brand and color for a dashboard.

    An alert with multiple reasons is counted under each. Late messages update their event-time window.
    """
    folder = resolve_job_folder(spark, folder, "alert-counts")
    counts = VersionedTable(
        spark, f"{folder}/counts", ALERT_COUNTS_SCHEMA, dated_by="period_start"
    )
    run_available_now(
        spark,
        alert_count_writer(_enriched_stream(spark, data_dir), counts),
        f"{folder}/progress",
    )
    return counts.read()


def alert_cooldown_stream(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Throttle alerts to at most one notification per car in any 60-second interval.

    Returns one row per notification, with the number of alerts suppressed since the car's previous notification.
    """
    folder = resolve_job_folder(spark, folder, "notifications")
    output = BatchFolder(f"{folder}/output")
    state = CarTable(spark, f"{folder}/waits", COOLDOWN_STATE_SCHEMA)
    alerts = filter_threshold_alerts(
        with_expected_gear(stream_table(spark, data_dir, "sensor_readings"))
    )
    run_available_now(
        spark, notification_writer(alerts, output, state), f"{folder}/progress"
    )
    return output.read(spark, NOTIFICATION_SCHEMA)


def alert_rates_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up alert rates and counts per reason at the model, brand and fleet levels.

    ``grain`` identifies the aggregation level, since a null brand or model name can also be a missing value.
    """
    readings = read_table(spark, data_dir, "sensor_readings")
    return alerting.compute_alert_rates(
        readings, read_input_dimensions(spark, data_dir)
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts that archived readings would trigger under 75 threshold combinations.

    Returns one row per speed limit, rpm limit and ``gear_slack`` (the allowed deviation from the expected gear).
    """
    return alerting.sweep_thresholds(read_table(spark, data_dir, "sensor_readings"))


def gear_usage_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate expected and actual gears per model to help identify false wrong-gear alerts.

    Returns one row per model and expected gear, with a count for each actual gear and the mismatch rate.
    """
    return alerting.compute_gear_usage(
        *read_tables(spark, data_dir, "sensor_readings", "cars")
    )


def driver_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and rank drivers by the share of their readings that trigger an alert.

    Rank 1 has the highest alert share. Drivers with no readings are included with a null share and rank.
    """
    return alerting.compute_driver_scores(
        *read_tables(spark, data_dir, "sensor_readings", "cars")
    )


def top_speeders_per_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three drivers by seconds spent speeding for each day and brand.

    Each distinct second counts once. Ties are broken by highest peak speed, then lowest driver ID.
    """
    records = read_table(spark, data_dir, "enriched_messages")
    return alerting.find_top_speeders(decode(records, schemas.ENRICHED_READING))


def _enriched_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode(
        stream_table(spark, data_dir, "enriched_messages"), schemas.ENRICHED_READING
    )
