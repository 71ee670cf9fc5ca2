"""Resample and smooth each car's irregular sensor time series."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    sequence,
    struct,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
    zeroifnull,
)

from roadpulse.functions.clock import MICROS_PER_SECOND, period_index, period_start
from roadpulse.functions.rules import is_nominal
from roadpulse.operators.timeline import (
    slice_window,
    filter_with_car_and_time,
    with_successor,
)

# Weights are relative to the slice start and grow by at most a factor of 2**6 within a slice.
_HALF_LIVES_PER_SLICE = 6
# After this many half-lives, a weight underflows to 0 in double precision.
_HALF_LIVES_TO_ZERO = 1075


def resample_per_second(readings: DataFrame, max_gap_seconds: int = 10) -> DataFrame:
    """Average speed and rpm per car and second, linearly interpolating gaps of up to ``max_gap_seconds``.

    Readings with a null or out-of-range speed or rpm are excluded. Interpolated rows have ``n_readings`` set to 0.
    """
    sensors = ["speed", "rpm"]
    per_second = (
        filter_with_car_and_time(readings)
        .where(is_nominal(*sensors))
        .groupBy("car_id", period_start("event_time", 1).alias("event_time"))
        .agg(
            count("*").alias("n_readings"),
            *(avg(sensor).alias(sensor) for sensor in sensors),
        )
    )
    gap_seconds = coalesce(
        unix_seconds("next.event_time") - unix_seconds("event_time"), lit(1)
    )
    step = col("step")

    def interpolate(sensor: str) -> Column:
        delta = zeroifnull(col(f"next.{sensor}") - col(sensor))
        return (col(sensor) + delta * step / gap_seconds).alias(sensor)

    return (
        with_successor(per_second, sensors, max_gap_seconds)
        .withColumn("step", explode(sequence(lit(0), gap_seconds - 1)))
        .select(
            "car_id",
            timestamp_seconds(unix_seconds("event_time") + step).alias("second_start"),
            when(step == 0, col("n_readings")).otherwise(0).alias("n_readings"),
            *map(interpolate, sensors),
        )
    )


def smooth_speed(readings: DataFrame, half_life_seconds: int = 10) -> DataFrame:
    """Compute the mean and exponentially weighted moving average (EWMA) of speed per car and timestamp.

    Decaying and growing weights differ only by a factor that cancels in the average. Within a time slice, the
    EWMA is therefore a ratio of running sums, each including the decayed totals of earlier slices.
    """
    slice_seconds = half_life_seconds * _HALF_LIVES_PER_SLICE
    micros_into_slice = (
        unix_micros("event_time") - col("slice") * slice_seconds * MICROS_PER_SECOND
    )
    weight = F.pow(2.0, micros_into_slice / (half_life_seconds * MICROS_PER_SECOND))
    sliced = (
        filter_with_car_and_time(readings)
        .where(is_nominal("speed"))
        .withColumn("slice", period_index("event_time", slice_seconds))
    )
    timestamp_totals = sliced.groupBy("car_id", "slice", "event_time").agg(
        F.sum("speed").alias("sum_speed"), count("*").alias("n_readings")
    )
    slice_totals = sliced.groupBy("car_id", "slice").agg(
        F.sum(col("speed") * weight).alias("mass"), F.sum(weight).alias("weight")
    )
    cumulative_window = slice_window("event_time").rowsBetween(
        Window.unboundedPreceding, 0
    )
    running_totals = timestamp_totals.withColumns(
        {
            "mass": F.sum(col("sum_speed") * weight).over(cumulative_window),
            "weight": F.sum(col("n_readings") * weight).over(cumulative_window),
        }
    )
    ewma = (col("mass") + col("earlier_mass")) / (col("weight") + col("earlier_weight"))
    return running_totals.join(
        _compute_decayed_carryover(slice_totals), ["car_id", "slice"]
    ).select(
        "car_id",
        "event_time",
        (col("sum_speed") / col("n_readings")).alias("mean_speed"),
        when(ewma < 1e-6, 0.0).otherwise(ewma).alias("smoothed_speed"),
    )


def _compute_decayed_carryover(slice_totals: DataFrame) -> DataFrame:
    """For each car and slice, sum the ``mass`` and ``weight`` of earlier slices, decayed to the slice start."""
    lookback_slices = math.ceil(_HALF_LIVES_TO_ZERO / _HALF_LIVES_PER_SLICE)
    lookback_window = (
        Window.partitionBy("car_id").orderBy("slice").rangeBetween(-lookback_slices, -1)
    )

    def sum_with_decay(name: str) -> Column:
        def accumulate(acc: Column, prior_slice: Column) -> Column:
            half_lives = (col("slice") - prior_slice["slice"]) * _HALF_LIVES_PER_SLICE
            return acc + prior_slice[name] * F.pow(0.5, half_lives)

        return aggregate("earlier", lit(0.0), accumulate).alias(f"earlier_{name}")

    prior_slices = collect_list(struct("slice", "mass", "weight")).over(lookback_window)
    return slice_totals.withColumn("earlier", prior_slices).select(
        "car_id", "slice", sum_with_decay("mass"), sum_with_decay("weight")
    )
