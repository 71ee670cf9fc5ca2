"""Jobs that compute fleet-wide metrics."""

from pyspark.sql import DataFrame, SparkSession

from roadpulse.reports import fleet
from roadpulse.sources.tables import read_table, read_tables
from roadpulse.sources.workspace import resolve_job_folder, write_and_read_back


def fleet_roll_call(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily activity for every registered car, including cars with no readings.

    Readings are grouped by ingestion date. ``last_heard_date`` shows when an inactive car last reported.
    """
    return fleet.compute_daily_car_activity(
        *read_tables(spark, data_dir, "sensor_readings", "cars")
    )


def peak_cars_on_road(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent trips per hour, for stream capacity planning.

    A trip lasts from its first reading to its last. ``peak_at`` is when the hourly peak was first reached.
    """
    return fleet.compute_hourly_peak_concurrency(
        read_table(spark, data_dir, "sensor_readings")
    )


def approx_active_cars(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Store hourly cardinality sketches and use them to estimate active cars per hour, per day and overall.

    The distinct counts are exact for small fleets and within a few percent for any fleet size.
    """
    sketches = fleet.build_hourly_car_sketches(
        read_table(spark, data_dir, "sensor_readings")
    )
    return fleet.estimate_active_cars(
        write_and_read_back(
            sketches,
            f"{resolve_job_folder(spark, folder, 'active-cars')}/hourly_sketches",
        )
    )


def approx_sensor_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each car model's median and upper percentiles of speed and rpm, as a basis for per-model limits.

    Returns one row per model, sensor and percentile. Each estimate is an observed value, with a rank error of at
    most 0.1 percentage points.
    """
    return fleet.estimate_sensor_percentiles(
        *read_tables(spark, data_dir, "sensor_readings", "cars")
    )
