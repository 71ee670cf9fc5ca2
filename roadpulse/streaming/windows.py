"""Sliding windows that span batches: final averages and their anomalies.

A window closes once the maximum event time across all cars reaches its end plus the allowed lateness. In a large batch
nearly all windows open and close within that batch, so these writers use batch aggregation and keep only the last few
seconds of readings as state. ``aggregate_closed_windows`` streams the same averages using Spark's state store.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, lit, max_by, unix_seconds
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import LongType, StructField, StructType

from roadpulse import schemas
from roadpulse.functions.rules import STANDARD_ANOMALIES, AnomalyRule
from roadpulse.operators.averages import (
    AVERAGES,
    STANDARD_WINDOWS,
    SlidingWindows,
    compute_adjacent_averages,
    compute_sliding_averages,
)
from roadpulse.operators.detection import find_anomalies_across_gaps
from roadpulse.operators.messages import to_anomaly_messages
from roadpulse.sources.tables import BatchFolder
from roadpulse.sources.topics import Topic
from roadpulse.sources.versioned import VersionedTable
from roadpulse.streaming.car_table import CarTable
from roadpulse.streaming.runner import BatchId, cached, foreach_batch
from roadpulse.streaming.watermarks import (
    ALLOWED_LATENESS,
    LATENESS_SECONDS,
    SHIFT_SECONDS,
    unshift_time,
    with_watermark,
)

CLOSED_WINDOW = StructType(
    [*schemas.WINDOW[:3], StructField("n_readings", LongType()), *schemas.WINDOW[3:]]
)

_MIN_EPOCH_SENTINEL = -(2**62)


def aggregate_closed_windows(
    readings: DataFrame,
    windows: SlidingWindows = STANDARD_WINDOWS,
    lateness: str = ALLOWED_LATENESS,
) -> DataFrame:
    """Compute each car's sliding averages, emitting and evicting each window once the watermark passes its end.

    A reading contributes only to windows that are still open when it arrives.
    """
    window = F.window(
        "event_time",
        f"{windows.length_seconds} seconds",
        f"{windows.slide_seconds} seconds",
        startTime=f"{SHIFT_SECONDS % windows.slide_seconds} seconds",
    )
    averages = [avg(sensor).alias(f"avg_{sensor}") for sensor in schemas.SENSORS]
    return (
        with_watermark(
            readings.where(col("event_time").isNotNull()), "event_time", lateness
        )
        .groupBy("car_id", window)
        .agg(count("*").alias("n_readings"), *averages)
        .select(
            "car_id",
            unshift_time("window.start").alias("window_start"),
            unshift_time("window.end").alias("window_end"),
            "n_readings",
            *AVERAGES,
        )
    )


def closed_window_writer(
    readings: DataFrame,
    output: BatchFolder,
    state_folder: str,
    windows: SlidingWindows = STANDARD_WINDOWS,
    lateness_seconds: int = LATENESS_SECONDS,
) -> DataStreamWriter:
    """Append each car's sliding averages (``CLOSED_WINDOW``) once, in the batch that closes their window."""

    def write_averages(pending: DataFrame, end_times: range, batch_id: BatchId) -> None:
        output.write(
            compute_sliding_averages(pending, windows).where(
                _in_time_range("window_end", end_times)
            ),
            batch_id.name,
        )

    return _window_close_writer(
        readings, state_folder, windows, lateness_seconds, write_averages
    )


def continuous_anomaly_writer(
    readings: DataFrame,
    anomaly_topic: Topic,
    state_folder: str,
    rule: AnomalyRule = STANDARD_ANOMALIES,
    lateness_seconds: int = LATENESS_SECONDS,
) -> DataStreamWriter:
    """Publish closed windows that are anomalous compared with the same car's previous window.

    Windows close in time order, so later batches need only each car's latest closed window. That state is saved
    only after publishing, so a retried batch starts from the same rows as its first attempt.
    """
    last_windows = CarTable(
        readings.sparkSession, f"{state_folder}/last_windows", schemas.WINDOW
    )
    starts_run = col("opens")
    ends_run = col("closes")

    def publish_anomalies(
        pending: DataFrame, end_times: range, batch_id: BatchId
    ) -> None:
        # Late readings may have changed the averages preceding the first window, so compare it with the saved ones.
        boundary_flags = {
            "opens": (col("n_before") == 0)
            | _in_time_range("window_end", end_times[:1]),
            "closes": (col("n_after") == 0)
            | _in_time_range("window_end", end_times[-1:]),
        }
        closing = (
            compute_adjacent_averages(pending)
            .where(_in_time_range("window_end", end_times))
            .withColumns(boundary_flags)
        )
        with cached(closing.where(rule.fires() | starts_run | ends_run)) as candidates:
            previous = last_windows.of_cars_in(pending).withColumns(
                {"opens": lit(False), "closes": lit(True)}
            )
            anomalies = find_anomalies_across_gaps(
                candidates.unionByName(previous, allowMissingColumns=True),
                starts_run,
                ends_run,
                rule,
            )
            anomaly_topic.publish(to_anomaly_messages(anomalies), batch_id.name)
            last_windows.update(
                _get_latest_windows(
                    candidates.where(ends_run).select(schemas.WINDOW.names)
                ),
                batch_id,
            )

    return _window_close_writer(
        readings, state_folder, STANDARD_WINDOWS, lateness_seconds, publish_anomalies
    )


def _window_close_writer(
    readings: DataFrame,
    state_folder: str,
    windows: SlidingWindows,
    lateness_seconds: int,
    on_close: Callable[[DataFrame, range, BatchId], None],
) -> DataStreamWriter:
    """Buffer the readings of open windows and call ``on_close`` whenever a batch advances the watermark.

    The callback receives all pending readings, the range of closing window end times in epoch seconds, and the batch ID.
    """
    buffer_table = VersionedTable(
        readings.sparkSession, f"{state_folder}/open_readings", schemas.MEASUREMENT
    )

    def advance_watermark(batch: DataFrame, batch_id: BatchId) -> None:
        snapshot = buffer_table.snapshot()
        if (
            batch_id.is_in(snapshot)
            or (max_time := batch.agg(unix_seconds(F.max("event_time"))).first()[0])
            is None
        ):
            return
        previous_watermark = snapshot.notes.get("closed_until", _MIN_EPOCH_SENTINEL)
        watermark = max(previous_watermark, max_time - lateness_seconds)
        pending = batch.union(snapshot.read())
        if watermark > previous_watermark:
            on_close(pending, range(previous_watermark + 1, watermark + 1), batch_id)
        retention_range = range(
            watermark - windows.length_seconds + 1, watermark + lateness_seconds + 1
        )
        staged = buffer_table.stage(
            pending.where(_in_time_range("event_time", retention_range))
        )
        buffer_table.commit(
            staged,
            replacing=snapshot,
            notes={**batch_id.note, "closed_until": watermark},
        )

    return foreach_batch(readings.select(schemas.MEASUREMENT.names), advance_watermark)


def _in_time_range(time_col: str, seconds: range) -> Column:
    # Codegen inlines numeric literals, forcing a recompile for every batch. Arrays are passed as references instead.
    epoch_second = array(unix_seconds(time_col))
    start, stop = (
        array(lit(bound).cast("long")) for bound in (seconds.start, seconds.stop)
    )
    return (epoch_second >= start) & (epoch_second < stop)


def _get_latest_windows(windows: DataFrame) -> DataFrame:
    """Return the latest window for each car by start time."""
    aggs = [
        max_by(name, "window_start").alias(name)
        for name in windows.columns
        if name != "car_id"
    ]
    return windows.groupBy("car_id").agg(*aggs)
