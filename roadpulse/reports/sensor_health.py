"""Data quality reports for the feed and individual sensors: late data, duplicates, stuck values, drift and outliers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    floor,
    greatest,
    inline,
    lag,
    lit,
    map_from_entries,
    max_by,
    sequence,
    struct,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from roadpulse import schemas
from roadpulse.functions.clock import (
    DAY,
    MICROS_PER_SECOND,
    MINUTE,
    micros_between,
    period_index,
    utc_date,
)
from roadpulse.functions.rules import NOMINAL_RANGES, any_null, is_nominal
from roadpulse.operators.ordering import with_preceding_max
from roadpulse.operators.quantiles import compute_exact_percentiles
from roadpulse.operators.registry import with_model_id
from roadpulse.operators.timeline import find_runs, filter_with_car_and_time
from roadpulse.sources.workspace import materialize

LATENESS_THRESHOLDS = (0, 1, 10, 60, 600, 3600, 86400)
SPEED_BAND_KMH = 10
# Longer than any real ingestion delay.
CLOCK_RESET_THRESHOLD_SECONDS = 365 * DAY


def lateness_losses(
    readings: DataFrame, allowances: Sequence[int] = LATENESS_THRESHOLDS
) -> DataFrame:
    """Count the late readings and affected cars for each watermark delay in ``allowances``, given in seconds.

    Lateness is how far a reading's event time lags behind the maximum event time ingested strictly before it.
    """
    timestamped_df = readings.where(col("event_time").isNotNull())
    arrivals_df = timestamped_df.groupBy("ingest_time").agg(
        F.max("event_time").alias("newest")
    )
    prior_max_df = with_preceding_max(
        arrivals_df,
        period_index("ingest_time", MINUTE),
        "ingest_time",
        "newest",
        "seen",
    )
    lateness = greatest(micros_between("event_time", "seen"), lit(0))
    late_columns = {seconds: f"late_{seconds}" for seconds in allowances}
    car_counts_df = (
        timestamped_df.join(prior_max_df, "ingest_time")
        .groupBy("car_id")
        .agg(
            count("*").alias("n_rows"),
            *(
                count_if(lateness > seconds * MICROS_PER_SECOND).alias(name)
                for seconds, name in late_columns.items()
            ),
        )
    )
    summary_structs = [
        struct(
            lit(seconds).alias("allowance_seconds"),
            zeroifnull(F.sum(name)).alias("n_late"),
            count(when(col(name) > 0, col("car_id"))).alias("n_cars"),
            try_divide(F.sum(name), F.sum("n_rows")).alias("late_share"),
        )
        for seconds, name in late_columns.items()
    ]
    return car_counts_df.agg(array(*summary_structs).alias("lines")).select(
        inline("lines")
    )


def find_faulty_clocks(
    readings: DataFrame, tolerance_seconds: int = 2, min_readings: int = 20
) -> DataFrame:
    """Return the days a car's clock was ``ahead``, ``behind`` or ``reset``, with its offset (positive when ahead).

    Readings that appear over a year old indicate a clock reset, regardless of their count. For the rest, the daily
    offset is the mode in whole seconds, which is robust to outliers. An ingestion delay looks like a slow clock but
    does not recur, so a clock is only flagged as behind if it has a matching offset on another day.
    """
    offset = col("offset_seconds")
    is_reset = col("is_reset")
    group_keys = ["car_id", "ingest_date", "is_reset"]
    offset_window = Window.partitionBy("car_id").orderBy(offset)
    is_recurring = count("*").over(offset_window.rangeBetween(-1, 1)) > 1
    fault = (
        when(is_reset, "reset")
        .when(offset > tolerance_seconds, "ahead")
        .when((offset < -tolerance_seconds) & is_recurring, "behind")
    )
    return (
        filter_with_car_and_time(readings)
        .withColumn(
            "offset_seconds",
            ceil(micros_between("ingest_time", "event_time") / MICROS_PER_SECOND),
        )
        .withColumns(
            {
                "ingest_date": utc_date("ingest_time"),
                "is_reset": offset < -CLOCK_RESET_THRESHOLD_SECONDS,
            }
        )
        .groupBy(*group_keys, offset)
        .count()
        .groupBy(*group_keys)
        .agg(
            F.sum("count").alias("n_readings"),
            max_by(offset, struct("count", offset)).alias("offset_seconds"),
        )
        .where(is_reset | (col("n_readings") >= min_readings))
        .withColumn("fault", fault)
        .where(col("fault").isNotNull())
        .drop("is_reset")
    )


def compute_feed_quality(readings: DataFrame, max_delay_seconds: int = 10) -> DataFrame:
    """Count duplicates, event ID collisions, missing or out-of-range values and timestamp faults per car ID."""
    delay = micros_between("event_time", "ingest_time")
    checks = {
        "n_incomplete": any_null(*schemas.READING.names),
        "n_out_of_range": ~is_nominal(*schemas.SENSORS),
        "n_clock_ahead": delay < 0,
        "n_delayed": delay > max_delay_seconds * MICROS_PER_SECOND,
    }
    sum_exprs = [F.sum(name).alias(name) for name in ("n_rows", *checks)]
    return (
        readings.groupBy(*schemas.READING.names)
        .agg(
            count("*").alias("n_rows"),
            *(count_if(condition).alias(name) for name, condition in checks.items()),
        )
        .groupBy("car_id", "event_id")
        .agg(count("*").alias("n_distinct"), *sum_exprs)
        .groupBy("car_id")
        .agg(
            F.sum(col("n_rows") - col("n_distinct")).alias("n_repeats"),
            count(when(col("n_distinct") > 1, col("event_id"))).alias("n_clashing_ids"),
            *sum_exprs,
        )
        .select("car_id", "n_rows", "n_repeats", "n_clashing_ids", *checks)
    )


def find_noisy_cars(readings: DataFrame, percent: float = 1) -> DataFrame:
    """Return the car IDs that account for more than ``percent`` of the rows ingested on a day.

    Counts are exact: with partial aggregation before the shuffle, they cost no more than a frequency sketch.
    """
    car_counts_df = (
        readings.where(col("car_id").isNotNull())
        .groupBy(utc_date("ingest_time").alias("ingest_date"), "car_id")
        .agg(count("*").alias("approx_rows"))
    )
    daily_totals_df = car_counts_df.groupBy("ingest_date").agg(
        F.sum("approx_rows").alias("n_day_rows")
    )
    # Safe to broadcast: there is only one row per calendar day.
    return (
        car_counts_df.join(broadcast(daily_totals_df), "ingest_date")
        .where(col("approx_rows") * 100 > col("n_day_rows") * percent)
        .select("ingest_date", "car_id", "n_day_rows", "approx_rows")
    )


def find_stuck_runs(
    readings: DataFrame, min_readings: int = 10, max_gap_seconds: int = 10
) -> DataFrame:
    """Return runs of consecutive readings in which a moving car reports identical speed and rpm."""
    points_df = (
        readings.select("car_id", "event_time", "speed", "rpm").dropna().distinct()
    )
    return find_runs(
        points_df.withColumn("n_readings", lit(1)),
        max_gap_seconds,
        measures={"n_readings": F.sum},
        constant=["speed", "rpm"],
        keep=(col("n_readings") >= min_readings) & (col("speed") > 0),
    )


def compute_speed_drift(readings: DataFrame, cars: DataFrame) -> DataFrame:
    """Compute the Kolmogorov-Smirnov distance between a model's speeds on each day and its previous day with data."""
    valid_df = readings.where(col("event_time").isNotNull() & is_nominal("speed"))
    # Histogram size is bounded: at most one entry per nominal speed.
    histograms_df = (
        with_model_id(valid_df, cars)
        .groupBy("model_id", utc_date("event_time").alias("event_date"), "speed")
        .count()
        .groupBy("model_id", "event_date")
        .agg(
            F.sum("count").alias("n_readings"),
            map_from_entries(collect_list(struct("speed", "count"))).alias("histogram"),
        )
    )
    lag_columns = {
        "previous_date": "event_date",
        "n_previous": "n_readings",
        "previous_histogram": "histogram",
    }
    date_window = Window.partitionBy("model_id").orderBy("event_date")

    def update_ks_state(acc: Column, speed: Column) -> Column:
        curr_sum = acc["now"] + zeroifnull(try_element_at("histogram", speed))
        prev_sum = acc["then"] + zeroifnull(try_element_at("previous_histogram", speed))
        max_distance = greatest(
            acc["widest"],
            F.abs(curr_sum / col("n_readings") - prev_sum / col("n_previous")),
        )
        return struct(
            curr_sum.alias("now"), prev_sum.alias("then"), max_distance.alias("widest")
        )

    initial_state = struct(
        *(lit(0.0).alias(name) for name in ("now", "then", "widest"))
    )
    drift = aggregate(
        sequence(*map(lit, NOMINAL_RANGES["speed"])), initial_state, update_ks_state
    )["widest"]
    return (
        histograms_df.withColumns(
            {
                name: lag(source).over(date_window)
                for name, source in lag_columns.items()
            }
        )
        .where(col("previous_date").isNotNull())
        .select(
            "model_id",
            "event_date",
            "previous_date",
            "n_readings",
            "n_previous",
            drift.alias("drift"),
        )
    )


def find_rpm_outliers(
    readings: DataFrame, cars: DataFrame, min_readings: int = 20, iqr_factor: int = 3
) -> DataFrame:
    """Return readings whose rpm is more than ``iqr_factor`` interquartile ranges outside their group's quartiles.

    Readings are grouped by model, gear and speed band. Groups with fewer than ``min_readings`` rows are skipped.
    """
    group_keys = ["model_id", "gear", "speed_band"]
    banded_df = with_model_id(
        readings.where(is_nominal(*schemas.SENSORS)), cars
    ).withColumn("speed_band", floor(col("speed") / SPEED_BAND_KMH))
    quartiles_df = compute_exact_percentiles(
        banded_df, group_keys, "rpm", {"rpm_q1": 25, "rpm_q3": 75}
    )
    # Materialize the quartiles so the planner knows their size and can join without shuffling the readings.
    quartiles_df = materialize(
        quartiles_df.where(col("n_values") >= min_readings), "rpm-quartiles"
    )
    rpm = col("rpm")
    q1 = col("rpm_q1")
    q3 = col("rpm_q3")
    return (
        banded_df.join(quartiles_df, group_keys)
        .where(greatest(q1 - rpm, rpm - q3) > (q3 - q1) * iqr_factor)
        .select(*schemas.READING.names, "model_id", "rpm_q1", "rpm_q3")
    )
