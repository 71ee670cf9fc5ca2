"""Threshold alerts on individual readings and anomaly detection on sliding-window averages."""

from collections.abc import Callable, Sequence
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    sequence,
    unix_seconds,
    xxhash64,
)

from roadpulse import schemas
from roadpulse.functions.clock import HOUR
from roadpulse.functions.rules import (
    STANDARD_ALERTS,
    STANDARD_ANOMALIES,
    AlertRule,
    AnomalyRule,
)
from roadpulse.operators.averages import (
    LAGGED_AVERAGES,
    STANDARD_WINDOWS,
    SlidingWindows,
    compute_adjacent_averages,
)
from roadpulse.operators.enrichment import with_expected_gear
from roadpulse.operators.ordering import (
    RunBoundaries,
    id_levels,
    link_runs,
    number_rows,
)
from roadpulse.operators.timeline import find_runs, filter_with_car_and_time, time_slice


class Predecessor(Enum):
    """How to select the previous window for comparison."""

    # The same car's previous window. A car's first window is never anomalous.
    SAME_CAR = "same-car"
    # The previous row by car id and time. A car's first window is compared with the previous car's last.
    FLEET_ORDER = "fleet-order"


def filter_threshold_alerts(
    enriched: DataFrame, rule: AlertRule = STANDARD_ALERTS
) -> DataFrame:
    """Return the batch or streaming rows that trigger an alert, using their existing ``expected_gear``."""
    return enriched.where(rule.fires())


def build_alert_log(
    readings: DataFrame, rule: AlertRule = STANDARD_ALERTS
) -> DataFrame:
    """Return all alerts with reason flags, ordered by car and time and numbered by ``line_number``."""
    alerts = filter_threshold_alerts(with_expected_gear(readings), rule).select(
        schemas.READING.names
    )
    sort_cols = ["car_id", "event_time", "event_id", "speed", "rpm", "gear"]
    reason_flags = [
        condition.alias(f"is_{name}") for name, condition in rule.reasons().items()
    ]
    numbered = with_expected_gear(number_rows(alerts, sort_cols, "line_number"))
    return numbered.select("line_number", *schemas.READING.names, *reason_flags)


def find_anomalies(
    readings: DataFrame,
    predecessor_mode: Predecessor = Predecessor.SAME_CAR,
    rule: AnomalyRule = STANDARD_ANOMALIES,
    windows: SlidingWindows = STANDARD_WINDOWS,
    within: Sequence[str] = (),
    hold: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return sliding windows whose averages rose sharply from the previous window, regardless of the time gap.

    ``within`` lists grouping columns; each group is processed independently. ``FLEET_ORDER`` reads the anomalous
    and boundary windows twice. Spark reuses that computation unless ``readings`` is cached, in which case pass a
    ``hold`` callback that caches these windows too.
    """
    is_run_start = col("n_before") == 0
    is_run_end = col("n_after") == 0
    averages = compute_adjacent_averages(readings, windows, within)
    if hold:
        averages = hold(averages.where(rule.fires() | is_run_start | is_run_end))
    return find_anomalies_across_gaps(
        averages, is_run_start, is_run_end, rule, predecessor_mode, within
    )


def find_anomalies_across_gaps(
    averages: DataFrame,
    is_run_start: Column,
    is_run_end: Column,
    rule: AnomalyRule = STANDARD_ANOMALIES,
    predecessor_mode: Predecessor = Predecessor.SAME_CAR,
    within: Sequence[str] = (),
) -> DataFrame:
    """Find anomalies in the output of ``compute_adjacent_averages``.

    The first window of a contiguous run is compared with the last window of the previous run. All other windows
    are compared with their adjacent predecessor.
    """
    boundaries = RunBoundaries(
        is_run_start,
        is_run_end,
        spread_by=xxhash64("car_id", time_slice("window_start")),
    )
    levels = [[*within, "car_id"]]
    if predecessor_mode is Predecessor.FLEET_ORDER:
        levels += id_levels("car_id", *within)
    anomalies = link_runs(
        averages,
        boundaries,
        levels,
        ["car_id", "window_start"],
        LAGGED_AVERAGES,
        keep=rule.fires(),
    )
    return anomalies.select(*within, *schemas.ANOMALY.names)


def build_incidents(
    readings: DataFrame,
    anomaly_rule: AnomalyRule = STANDARD_ANOMALIES,
    alert_rule: AlertRule = STANDARD_ALERTS,
    windows: SlidingWindows = STANDARD_WINDOWS,
) -> DataFrame:
    """Merge each car's overlapping or adjacent anomalous windows into incidents with reading and alert counts.

    Readings are pre-aggregated per second and equi-joined to incidents on car and second, which avoids a range
    join between a car's readings and all of its incidents.
    """
    readings = filter_with_car_and_time(readings)
    anomalies = find_anomalies(readings, rule=anomaly_rule, windows=windows).select(
        "car_id",
        col("window_start").alias("event_time"),
        col("window_end").alias("incident_end"),
        lit(1).alias("n_windows"),
    )
    incidents = find_runs(
        anomalies, windows.length_seconds, {"incident_end": F.max, "n_windows": F.sum}
    )
    per_second_stats = (
        with_expected_gear(readings)
        .groupBy("car_id", unix_seconds("event_time").alias("second"))
        .agg(
            count("*").alias("n_readings"),
            count_if(alert_rule.fires()).alias("n_alerts"),
            F.max("speed").alias("max_speed"),
        )
    )
    return (
        _explode_to_seconds(incidents.withColumnRenamed("run_start", "incident_start"))
        .join(per_second_stats, ["car_id", "second"])
        .groupBy("car_id", "incident_start", "incident_end", "n_windows")
        .agg(
            F.sum("n_readings").alias("n_readings"),
            F.sum("n_alerts").alias("n_alerts"),
            F.max("max_speed").alias("max_speed"),
        )
    )


def _explode_to_seconds(incidents: DataFrame) -> DataFrame:
    """Explode each incident into one row per ``second``, in hourly chunks to bound the array size."""
    first_second = unix_seconds("incident_start")
    last_second = unix_seconds("incident_end") - 1
    hourly_chunks = incidents.withColumn(
        "hour_begin", explode(sequence(first_second, last_second, lit(HOUR)))
    )
    seconds = sequence("hour_begin", least(col("hour_begin") + (HOUR - 1), last_second))
    return hourly_chunks.withColumn("second", explode(seconds))
