"""Driving behaviour reports: trips, speeding, harsh manoeuvres, gear shifts, distance and idling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when, zeroifnull

from roadpulse.functions.clock import HOUR, MICROS_PER_SECOND, micros_between, utc_date
from roadpulse.functions.rules import (
    STANDARD_ALERTS,
    TRIP_GAP_SECONDS,
    AlertRule,
    is_nominal,
)
from roadpulse.operators.as_of import with_car_as_of
from roadpulse.operators.enrichment import with_expected_gear
from roadpulse.operators.registry import with_model_id
from roadpulse.operators.timeline import (
    find_active_spans,
    find_runs,
    filter_with_car_and_time,
    aggregate_per_timestamp,
    with_predecessor,
    with_successor,
)
from roadpulse.schemas import SENSORS

# Consecutive readings only indicate a manoeuvre within the maximum gap. Below the minimum, noise dominates the rate.
MAX_STEP_SECONDS = 3
MIN_STEP_MICROS = 500_000


def sessionize_trips(
    readings: DataFrame,
    gap_seconds: int = TRIP_GAP_SECONDS,
    rule: AlertRule = STANDARD_ALERTS,
) -> DataFrame:
    """Sessionize each car's readings into trips, with reading count, alert count and maximum speed."""
    points = with_expected_gear(readings).withColumns(
        {
            "n_readings": lit(1),
            "n_alerts": rule.fires().cast("int"),
            "max_speed": col("speed"),
        }
    )
    spans = find_active_spans(
        points,
        gap_seconds,
        {"n_readings": F.sum, "n_alerts": F.sum, "max_speed": F.max},
    )
    return spans.withColumnsRenamed({"run_start": "trip_start", "run_end": "trip_end"})


def with_trip_driver(
    trips: DataFrame, cars: DataFrame, changes: DataFrame
) -> DataFrame:
    """Add the car's registered ``driver_id`` as of the trip start, or null if there was none.

    A trip that matches multiple drivers produces one row per driver. ``trips`` is scanned multiple times.
    """
    trip_starts = trips.withColumn("event_time", col("trip_start"))
    car_drivers = cars.select("car_id", "driver_id").distinct()
    return with_car_as_of(trip_starts, car_drivers, changes, "left").select(
        *trips.columns, "driver_id"
    )


def find_speeding_episodes(
    readings: DataFrame, max_gap_seconds: int = 10, rule: AlertRule = STANDARD_ALERTS
) -> DataFrame:
    """Find continuous speeding episodes. Each ends at a speed within the limit or a gap over ``max_gap_seconds``."""
    points = aggregate_per_timestamp(
        readings.where(col("speed").isNotNull()), "speed"
    ).select(
        "car_id",
        "event_time",
        (col("speed") > rule.max_speed).alias("is_speeding"),
        lit(1).alias("n_moments"),
        col("speed").alias("peak_speed"),
    )
    aggregations = {"n_moments": F.sum, "peak_speed": F.max}
    runs = find_runs(
        points,
        max_gap_seconds,
        aggregations,
        constant=["is_speeding"],
        keep=col("is_speeding"),
    )
    return runs.drop("is_speeding").withColumnsRenamed(
        {"run_start": "episode_start", "run_end": "episode_end"}
    )


def find_harsh_speed_changes(
    readings: DataFrame, max_kmh_per_second: int = 12
) -> DataFrame:
    """Find acceleration and braking events that exceed ``max_kmh_per_second`` between consecutive timestamps."""
    lagged = with_predecessor(
        aggregate_per_timestamp(readings.where(is_nominal("speed")), "speed"),
        ["speed"],
        MAX_STEP_SECONDS,
    )
    gap_micros = micros_between("previous.event_time", "event_time")
    scaled_delta = (col("speed") - col("previous.speed")).cast(
        "long"
    ) * MICROS_PER_SECOND
    return lagged.where(
        (gap_micros >= MIN_STEP_MICROS)
        & (F.abs(scaled_delta) > gap_micros * max_kmh_per_second)
    ).select(
        "car_id",
        "event_time",
        "speed",
        col("previous.event_time").alias("previous_time"),
        col("previous.speed").alias("previous_speed"),
        (scaled_delta / gap_micros).alias("kmh_per_second"),
        when(scaled_delta < 0, "braking").otherwise("acceleration").alias("kind"),
    )


def summarise_gear_shifts(readings: DataFrame, cars: DataFrame) -> DataFrame:
    """Count shifts per model and gear transition, with the average speed and rpm before the shift."""
    valid_readings = (
        filter_with_car_and_time(readings)
        .where(is_nominal(*SENSORS))
        .select("car_id", "event_time", *SENSORS)
        .distinct()
    )
    shifts_per_car = (
        with_predecessor(valid_readings, SENSORS, MAX_STEP_SECONDS)
        .where(
            (col("previous.gear") != col("gear"))
            & (col("previous.event_time") < col("event_time"))
        )
        .groupBy(
            "car_id",
            col("previous.gear").alias("from_gear"),
            col("gear").alias("to_gear"),
        )
        .agg(
            count("*").alias("n_shifts"),
            F.sum("previous.speed").alias("sum_speed"),
            F.sum("previous.rpm").alias("sum_rpm"),
        )
    )
    return (
        with_model_id(shifts_per_car, cars)
        .groupBy("model_id", "from_gear", "to_gear")
        .agg(
            F.sum("n_shifts").alias("n_shifts"),
            count("*").alias("n_cars"),
            (F.sum("sum_speed") / F.sum("n_shifts")).alias("avg_speed_before"),
            (F.sum("sum_rpm") / F.sum("n_shifts")).alias("avg_rpm_before"),
        )
    )


def compute_distance_and_idling(
    readings: DataFrame, max_gap_seconds: int = 10
) -> DataFrame:
    """Compute daily distance, moving time and idle time (stationary with the engine on) per car.

    Values are carried forward to the car's next timestamp. Gaps longer than ``max_gap_seconds`` are excluded.
    """
    points = aggregate_per_timestamp(
        readings.where(is_nominal("speed")), "speed", "rpm"
    )
    duration_micros = zeroifnull(micros_between("event_time", "next.event_time"))
    speed = col("speed")

    def sum_seconds_if(condition: Column) -> Column:
        return F.sum(when(condition, duration_micros).otherwise(0)) / MICROS_PER_SECOND

    return (
        with_successor(points, [], max_gap_seconds)
        .groupBy("car_id", utc_date("event_time").alias("event_date"))
        .agg(
            (F.sum(speed * duration_micros) / (HOUR * MICROS_PER_SECOND)).alias(
                "distance_km"
            ),
            sum_seconds_if(speed > 0).alias("moving_seconds"),
            sum_seconds_if((speed == 0) & (col("rpm") > 0)).alias("idle_seconds"),
        )
    )
