"""Session window streams that detect finished trips and signal losses from gaps in a car's readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, session_window, struct

from roadpulse.functions.clock import add_micros
from roadpulse.functions.rules import TRIP_GAP_SECONDS
from roadpulse.operators.timeline import filter_with_car_and_time
from roadpulse.streaming.watermarks import (
    ALLOWED_LATENESS,
    unshift_time,
    with_watermark,
)


def detect_finished_trips(
    readings: DataFrame,
    gap_seconds: int = TRIP_GAP_SECONDS,
    lateness: str = ALLOWED_LATENESS,
) -> DataFrame:
    """Emit one row per trip once the watermark confirms more than ``gap_seconds`` of inactivity after it."""
    return (
        with_watermark(filter_with_car_and_time(readings), "event_time", lateness)
        .groupBy("car_id", session_window("event_time", f"{gap_seconds} seconds"))
        .agg(
            unshift_time(F.min("event_time")).alias("trip_start"),
            unshift_time(F.max("event_time")).alias("trip_end"),
            count("*").alias("n_readings"),
            avg("speed").alias("avg_speed"),
            F.max("speed").alias("max_speed"),
            F.max("rpm").alias("max_rpm"),
        )
        .drop("session_window")
    )


def find_signal_losses(
    readings: DataFrame, timeout_seconds: int = 60, lateness: str = ALLOWED_LATENESS
) -> DataFrame:
    """Emit one row each time a moving car sends no readings for more than ``timeout_seconds``.

    Readings from other cars advance the watermark, so a loss is reported even if the car never sends again.
    """
    watermarked = with_watermark(
        filter_with_car_and_time(readings), "event_time", lateness
    )
    # A session closes when the watermark reaches its end, but a reading at exactly that timestamp is not late.
    # Offset the session time by one microsecond, keeping the same watermark, so that reading is included.
    session_time = add_micros("event_time", 1).alias(
        "heard_at", metadata=watermarked.schema["event_time"].metadata
    )
    return (
        watermarked.select(
            "car_id",
            session_time,
            unshift_time("event_time").alias("last_seen"),
            "speed",
        )
        .groupBy("car_id", session_window("heard_at", f"{timeout_seconds} seconds"))
        .agg(F.max(struct("last_seen", col("speed").alias("last_speed"))).alias("last"))
        .select("car_id", "last.*")
        .where(col("last_speed") > 0)
    )
