"""Per-car time series analysis jobs."""

from pyspark.sql import DataFrame, SparkSession

from roadpulse.operators import signals
from roadpulse.reports import driving
from roadpulse.sources.tables import read_table, read_tables, stream_table
from roadpulse.sources.workspace import resolve_job_folder, write_and_read_back
from roadpulse.streaming.runner import run_available_now_to_folder
from roadpulse.streaming.sessions import detect_finished_trips, find_signal_losses


def trip_sessions_stream(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Sessionize each car's readings into trips and emit each trip once it ends.

    An inactivity gap of more than five minutes ends a trip. Open sessions are excluded from the result.
    """
    trips = detect_finished_trips(stream_table(spark, data_dir, "sensor_readings"))
    return run_available_now_to_folder(
        trips, resolve_job_folder(spark, folder, "trips")
    )


def trip_logbook(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """List each trip in the archive with its alerts and the driver assigned as of the trip start.

    Cars can be reassigned, so the driver is looked up in the registry's change history. The driver is null
    if the car was not registered at that time.
    """
    readings, cars, changes = read_tables(
        spark, data_dir, "sensor_readings", "cars", "car_changes"
    )
    trips = write_and_read_back(
        driving.sessionize_trips(readings),
        f"{resolve_job_folder(spark, folder, 'logbook')}/trips",
    )
    return driving.with_trip_driver(trips, cars, changes)


def signal_loss_stream(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Detect moving cars that stop reporting for more than a minute, even if they never resume.

    Returns one row per signal loss, with the car's last reported event time and speed.
    """
    losses = find_signal_losses(stream_table(spark, data_dir, "sensor_readings"))
    return run_available_now_to_folder(
        losses, resolve_job_folder(spark, folder, "signal-losses")
    )


def speeding_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive speeding readings into episodes with a start time, end time and peak speed.

    An episode ends when the car is back within the speed limit or the gap between readings exceeds 10 seconds.
    """
    return driving.find_speeding_episodes(
        read_table(spark, data_dir, "sensor_readings")
    )


def harsh_speed_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect harsh braking and acceleration between a car's consecutive readings.

    A speed change is harsh if it exceeds 12 km/h per second between readings 0.5 to 3 seconds apart.
    """
    return driving.find_harsh_speed_changes(
        read_table(spark, data_dir, "sensor_readings")
    )


def gear_shift_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count gear shifts per model and summarize the speed and rpm at which they occur.

    Returns one row per model and gear pair. Shifts across a gap of more than 3 seconds are excluded.
    """
    return driving.summarise_gear_shifts(
        *read_tables(spark, data_dir, "sensor_readings", "cars")
    )


def daily_distance_and_idling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily distance, moving time and idle time per car.

    Each reading is carried forward to the next if the gap is at most 10 seconds. Longer gaps are excluded.
    """
    return driving.compute_distance_and_idling(
        read_table(spark, data_dir, "sensor_readings")
    )


def per_second_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each car's speed and rpm to 1-second intervals, interpolating short gaps.

    Gaps of up to 10 seconds are filled with interpolated rows where ``n_readings`` is 0. Longer gaps are not filled.
    """
    return signals.resample_per_second(read_table(spark, data_dir, "sensor_readings"))


def smoothed_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an exponentially weighted moving average of speed per car, as an alternative to the 10-second window.

    Returns one row per car and timestamp. Weights decay with a half-life of 10 seconds.
    """
    return signals.smooth_speed(read_table(spark, data_dir, "sensor_readings"))
