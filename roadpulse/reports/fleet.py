"""Fleet reports: car activity, peak concurrency, sensor percentiles and cars linked by shared drivers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    inline,
    lit,
    percentile_approx,
    posexplode,
    sequence,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    timestamp_seconds,
    when,
)

from roadpulse.functions.clock import (
    DAY,
    HOUR,
    period_index,
    period_start,
    add_micros,
    utc_date,
)
from roadpulse.functions.rules import TRIP_GAP_SECONDS
from roadpulse.operators.components import with_component
from roadpulse.operators.joins import join_summary
from roadpulse.operators.ordering import with_preceding_sum
from roadpulse.operators.registry import with_model_id
from roadpulse.operators.timeline import (
    find_active_spans,
    filter_with_car_and_time,
    time_slice,
)
from roadpulse.sources.workspace import materialize

# Each sketch retains 2**14 hashes. Counts are exact up to that many cars, with a 0.8% standard error above that.
SKETCH_LOG_SIZE = 14
# Approximate percentiles have a relative rank error of at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000


def compute_daily_car_activity(readings: DataFrame, cars: DataFrame) -> DataFrame:
    """Compute activity for every registered car on every observed ingest date, including cars with no readings."""
    dated_readings = readings.withColumn("ingest_date", utc_date("ingest_time"))
    # Safe to collect: there is one row per calendar day, regardless of the number of readings.
    dates = sorted(
        row.ingest_date
        for row in dated_readings.select("ingest_date").distinct().collect()
    )
    daily_activity = dated_readings.groupBy("car_id", "ingest_date").agg(
        count("*").alias("n_readings"),
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
    )
    running_window = (
        Window.partitionBy("car_id")
        .orderBy("ingest_date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        cars.select("car_id")
        .distinct()
        .withColumn("ingest_date", explode(lit(dates).cast("array<date>")))
        .join(daily_activity, ["car_id", "ingest_date"], "left")
        .withColumn(
            "last_heard_date",
            F.max(when(col("n_readings") > 0, col("ingest_date"))).over(running_window),
        )
        .fillna({"n_readings": 0})
    )


def compute_hourly_peak_concurrency(
    readings: DataFrame, gap_seconds: int = TRIP_GAP_SECONDS
) -> DataFrame:
    """Compute the peak number of concurrent trips per hour and the earliest time that peak was reached.

    A running count increments at each trip's start and decrements just after its end. Trips also emit a zero
    delta at each hour boundary they span, so hours with no trip starts are still reported.
    """
    hour_indexes = sequence(
        period_index("run_start", HOUR), period_index("run_end", HOUR) + 1
    )
    hour_start = timestamp_seconds(col("hour") * HOUR)
    is_start = hour_start <= col("run_start")
    is_end = hour_start > col("run_end")
    timestamp = (
        when(is_start, col("run_start"))
        .when(is_end, add_micros("run_end", 1))
        .otherwise(hour_start)
    )
    deltas = (
        find_active_spans(readings, gap_seconds)
        .withColumn("hour", explode(hour_indexes))
        .groupBy(timestamp.alias("instant"))
        .agg(F.sum(when(is_start, 1).when(is_end, -1).otherwise(0)).alias("step"))
    )
    concurrency = col("before") + col("step")
    return (
        with_preceding_sum(deltas, time_slice("instant"), "instant", "step", "before")
        .where(concurrency > 0)
        .groupBy(period_start("instant", HOUR).alias("hour_start"))
        .agg(
            F.max(concurrency).alias("peak_cars"),
            F.min(struct(-concurrency, "instant"))["instant"].alias("peak_at"),
        )
    )


def build_hourly_car_sketches(readings: DataFrame) -> DataFrame:
    """Count readings and build a theta sketch of car ids for each hour.

    A theta sketch depends only on the set of ids, so row order and duplicates do not affect the estimate.
    """
    return (
        filter_with_car_and_time(readings)
        .groupBy(period_start("event_time", HOUR).alias("hour_start"), "car_id")
        .count()
        .groupBy("hour_start")
        .agg(
            F.sum("count").alias("n_readings"),
            theta_sketch_agg("car_id", SKETCH_LOG_SIZE).alias("sketch"),
        )
    )


def estimate_active_cars(sketches: DataFrame) -> DataFrame:
    """Estimate distinct cars per hour, per day and overall by merging sketches from ``build_hourly_car_sketches``."""
    period_starts = {
        "hour": col("hour_start"),
        "day": period_start("hour_start", DAY),
        "all": lit(None).cast("timestamp"),
    }
    grains = [
        struct(lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    ]
    return (
        sketches.select(inline(array(*grains)), "n_readings", "sketch")
        .groupBy("grain", "period_start")
        .agg(
            F.sum("n_readings").alias("n_readings"),
            theta_sketch_estimate(theta_union_agg("sketch", SKETCH_LOG_SIZE)).alias(
                "approx_cars"
            ),
        )
    )


def estimate_sensor_percentiles(
    readings: DataFrame, cars: DataFrame, percentiles: Sequence[int] = (50, 90, 95, 99)
) -> DataFrame:
    """Estimate speed and rpm percentiles per model, including out-of-range values."""
    quantiles = [percentile / 100 for percentile in percentiles]
    summaries = [
        struct(
            lit(sensor).alias("sensor"),
            count(sensor).alias("n_values"),
            percentile_approx(sensor, quantiles, PERCENTILE_ACCURACY).alias(
                "estimates"
            ),
        )
        for sensor in ("speed", "rpm")
    ]
    percent_level = lit(list(percentiles))[col("place")].alias("percent_level")
    return (
        with_model_id(readings, cars)
        .groupBy("model_id")
        .agg(array(*summaries).alias("summaries"))
        .select("model_id", inline("summaries"))
        .select("*", posexplode("estimates").alias("place", "estimate"))
        .select("model_id", "sensor", percent_level, "n_values", "estimate")
    )


def find_connected_cars(cars: DataFrame, changes: DataFrame) -> DataFrame:
    """Find connected components of cars linked by current or past drivers.

    Each driver's cars are linked to an anchor, the driver's minimum car id. This gives one edge per car
    instead of one per pair of cars.
    """
    columns = ["car_id", "driver_id"]
    car_drivers = cars.select(columns).union(
        changes.where(~col("removed")).select(columns)
    )
    anchors = (
        car_drivers.dropna().groupBy("driver_id").agg(F.min("car_id").alias("anchor"))
    )
    edges = join_summary(car_drivers, anchors, ["driver_id"]).select("car_id", "anchor")
    # Count each driver only at their anchor car to avoid double counting.
    nodes = (
        car_drivers.select("car_id", lit(0).alias("n_drivers"))
        .union(anchors.select("anchor", lit(1)))
        .groupBy("car_id")
        .agg(F.sum("n_drivers").alias("n_drivers"))
    )
    car_components = materialize(with_component(nodes, "car_id", edges), "car-pools")
    component_stats = car_components.groupBy("component").agg(
        F.min("car_id").alias("group_id"),
        count("*").alias("n_cars"),
        F.sum("n_drivers").alias("n_drivers"),
    )
    return join_summary(
        car_components.select("car_id", "component"), component_stats, ["component"]
    ).drop("component")
