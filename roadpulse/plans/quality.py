"""Jobs that monitor data quality for topics, feeds and sensors."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from roadpulse.reports import audits, sensor_health
from roadpulse.sources.tables import read_table, read_tables


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the offset ranges missing from each topic partition, so that they can be refetched.

    Returns one row per offset gap, with the timestamps of the records before and after it.
    """
    return _report_per_topic(spark, data_dir, audits.offset_gaps)


def topic_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each topic's hourly volume and peak minute, to size batches and detect partition skew."""
    return _report_per_topic(spark, data_dir, audits.hourly_load)


def payload_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw topic's payload fields, their types and when they first appeared, to detect schema drift.

    Returns one row per top-level field name and JSON type. ``is_declared`` is false for those that the decoder does
    not expect.
    """
    return audits.profile_fields(read_table(spark, data_dir, "sensor_messages"))


def lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings dropped at each allowed-lateness threshold, to help choose one for the streams.

    Returns one row for each of seven thresholds, from zero to one day.
    """
    return sensor_health.lateness_losses(read_table(spark, data_dir, "sensor_readings"))


def faulty_car_clocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cars with clock skew or a clock reset, which puts their readings into the wrong windows."""
    return sensor_health.find_faulty_clocks(
        read_table(spark, data_dir, "sensor_readings")
    )


def reading_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each car's feed for duplicates, id collisions, missing or out-of-range values and clock errors.

    Returns one row per car id, with a count for each issue type. A reading can have multiple issues.
    """
    return sensor_health.compute_feed_quality(
        read_table(spark, data_dir, "sensor_readings")
    )


def approx_noisy_cars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: car ids that account for more than one percent of a day's rows."""
    return sensor_health.find_noisy_cars(read_table(spark, data_dir, "sensor_readings"))


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs in which a moving car reports constant speed and rpm, indicating a stuck sensor.

    Returns one row per run of at least ten readings with no gap longer than ten seconds.
    """
    return sensor_health.find_stuck_runs(read_table(spark, data_dir, "sensor_readings"))


def daily_speed_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the day-over-day change in each car model's speed distribution, to detect sensor drift.

    ``drift`` ranges from 0 (identical distributions) to 1 (no overlap).
    """
    return sensor_health.compute_speed_drift(
        *read_tables(spark, data_dir, "sensor_readings", "cars")
    )


def model_rpm_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings whose rpm is an outlier for their car model, gear and speed band, e.g. due to clutch slip.

    Outliers lie more than three interquartile ranges outside the quartiles, returned as ``rpm_q1`` and ``rpm_q3``.
    """
    return sensor_health.find_rpm_outliers(
        *read_tables(spark, data_dir, "sensor_readings", "cars")
    )


def _report_per_topic(
    spark: SparkSession, data_dir: str, report: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    sensor_report, enriched_report = (
        report(read_table(spark, data_dir, topic)).select(
            lit(topic).alias("topic"), "*"
        )
        for topic in ("sensor_messages", "enriched_messages")
    )
    return sensor_report.union(enriched_report)
