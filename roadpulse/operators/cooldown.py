"""Throttle each car's alerts to at most one notification per cooldown period.

Each notification depends on the previous one, which would normally force a car's alerts into a single task.
To process them in parallel, they are split into time segments (the ``stretch`` column). A segment depends on
earlier data only through the time of the last notification before it, which allows three steps:

1. Per segment: for each candidate first notification, find the resulting last notification.
2. Per car: scan these summaries in order to find the last notification before each segment.
3. Per segment: use that time to select the notifications.

Each step scans sorted rows of integers. Steps 1 and 3 are vectorised across all segments in a batch.
"""

import sys
from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    desc_nulls_first,
    floor,
    lit,
    nullif,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)

from roadpulse.functions.clock import MICROS_PER_SECOND, period_index
from roadpulse.operators.timeline import filter_with_car_and_time

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

COOLDOWN_STATE_SCHEMA = (
    "car_id bigint, notified_at timestamp, n_pending bigint, n_late bigint"
)

COOLDOWNS_PER_SEGMENT = 5
_MIN_TIME_SENTINEL = -(2**62)

# Column layout of the arrays that each step consumes and yields. Input arrays contain only complete segments.
_COLUMNS = ["car_id", "stretch", "period", "time", "value"]
_STRETCH, _PERIOD, _TIME, _VALUE = range(1, 5)
Tables = Iterator[np.ndarray]


def apply_cooldown(
    alerts: DataFrame, state: DataFrame, cooldown_seconds: int = 60
) -> DataFrame:
    """Throttle alerts. Pass the result to ``get_notifications`` and ``update_cooldown_state``.

    A car's earliest alert triggers a notification, as does the first one at least ``cooldown_seconds`` later,
    and so on. ``state`` is carried over from earlier batches (``COOLDOWN_STATE_SCHEMA``). Alerts at or before
    their car's last notification are treated as late and ignored.
    """
    period = period_index("event_time", cooldown_seconds)
    alert_counts = (
        filter_with_car_and_time(alerts)
        .groupBy("car_id", "event_time")
        .count()
        .select(
            "car_id",
            floor(period / COOLDOWNS_PER_SEGMENT),
            period,
            unix_micros("event_time"),
            "count",
        )
    )
    last_notified = unix_micros("notified_at")
    seed_rows = state.select(
        "car_id",
        lit(_MIN_TIME_SENTINEL),
        lit(_MIN_TIME_SENTINEL),
        last_notified,
        last_notified,
    )

    wait = cooldown_seconds * MICROS_PER_SECOND
    summaries = _map_sorted_partitions(
        alert_counts, ["car_id", "stretch"], partial(_summarise_segments, wait)
    )
    headers = _map_sorted_partitions(
        summaries.union(seed_rows),
        ["car_id"],
        partial(_propagate_last_notification, wait),
    )
    selected = _map_sorted_partitions(
        alert_counts.union(headers),
        ["car_id", "stretch"],
        partial(_select_notifications, wait),
    )

    suppressed_counts = selected.select(
        "car_id",
        "period",
        timestamp_micros(nullif("time", lit(_MIN_TIME_SENTINEL))).alias("notified_at"),
        col("value").alias("n_alerts"),
    ).unionByName(
        state.select("car_id", col("n_pending").alias("n_alerts")),
        allowMissingColumns=True,
    )
    # At most one row per car and cooldown period remains. Assign each row's count to the next notification.
    descending_window = Window.partitionBy("car_id").orderBy(
        desc("period"), desc_nulls_first("notified_at")
    )
    next_notification = F.min("notified_at").over(
        descending_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        suppressed_counts.withColumn("notified_at", next_notification)
        .groupBy("car_id", "notified_at")
        .agg(F.sum("n_alerts").alias("n_suppressed"))
    )


def get_notifications(throttled: DataFrame) -> DataFrame:
    """Return the notifications, each with the number of alerts suppressed since the previous one."""
    return throttled.where(col("notified_at").isNotNull())


def update_cooldown_state(
    alerts: DataFrame, throttled: DataFrame, state: DataFrame
) -> DataFrame:
    """Return each car's last notification time, count of alerts suppressed since, and total late alert count."""
    n_pending = when(col("notified_at").isNull(), col("n_suppressed")).otherwise(0)
    late_alerts = alerts.join(state, "car_id").where(
        col("event_time") < col("notified_at")
    )
    state_with_late_alerts = state.union(
        late_alerts.withColumn("n_late", lit(1)).select(state.columns)
    )
    return (
        throttled.unionByName(state_with_late_alerts, allowMissingColumns=True)
        .groupBy("car_id")
        .agg(
            F.max("notified_at").alias("notified_at"),
            F.sum(n_pending).alias("n_pending"),
            zeroifnull(F.sum("n_late")).alias("n_late"),
        )
    )


def _summarise_segments(wait: int, tables: Tables) -> Tables:
    """Step 1: yield candidate (first, last) notification times for each segment.

    When several candidates lead to the same last notification, only the latest is kept.
    """
    for alerts in tables:
        is_start = _is_segment_start(alerts)
        segment_ids = np.cumsum(is_start) - 1
        times = _to_global_timeline(alerts, segment_ids, wait)
        next_idx = np.searchsorted(times, times + wait)
        last_idx = np.where(
            np.append(segment_ids, -1)[next_idx] == segment_ids,
            next_idx,
            np.arange(len(alerts)),
        )
        while (last_idx != last_idx[last_idx]).any():
            last_idx = last_idx[last_idx]
        # A carried-over cooldown expires in the segment's first period, so the first alert after that period
        # is the latest possible first notification.
        in_first_period = (
            alerts[:, _PERIOD] == alerts[:, _STRETCH] * COOLDOWNS_PER_SEGMENT
        )
        first_idx = np.flatnonzero(is_start | np.roll(in_first_period, 1))
        first_idx = first_idx[np.diff(last_idx[first_idx], append=-1) != 0]
        summaries = alerts[first_idx]
        summaries[:, _VALUE] = alerts[last_idx[first_idx], _TIME]
        yield summaries


def _propagate_last_notification(wait: int, tables: Tables) -> Tables:
    """Step 2: yield a header row per segment that sorts before its alerts and holds the prior notification time."""
    current_car, last_notified = None, _MIN_TIME_SENTINEL
    for summaries in tables:
        headers = []
        for (car_id, segment), rows in groupby(
            summaries.tolist(), lambda row: row[:_PERIOD]
        ):
            if car_id != current_car:
                current_car, last_notified = car_id, _MIN_TIME_SENTINEL
            if segment != _MIN_TIME_SENTINEL:
                headers.append((car_id, segment, _MIN_TIME_SENTINEL, last_notified, 0))
            last_notified = next(
                (row[_VALUE] for row in rows if row[_TIME] >= last_notified + wait),
                last_notified,
            )
        yield np.array(headers, np.int64).reshape(-1, len(_COLUMNS))


def _select_notifications(wait: int, tables: Tables) -> Tables:
    """Step 3: yield each notification with the count suppressed before it, plus each segment's trailing count."""
    for rows in tables:
        is_header = rows[:, _PERIOD] == _MIN_TIME_SENTINEL
        segment_ids = np.cumsum(is_header) - 1
        times = _to_global_timeline(rows, segment_ids, wait)
        last_notified = times[is_header]
        alerts = rows[~is_header]
        segment_ids = segment_ids[~is_header]
        times = times[~is_header]
        segment_ends = np.cumsum(np.bincount(segment_ids))

        is_notification = np.zeros(len(alerts), np.bool_)
        next_idx = np.searchsorted(times, last_notified + wait)
        end_idx = segment_ends
        while (in_segment := next_idx < end_idx).any():
            is_notification[next_idx[in_segment]] = True
            next_idx = np.searchsorted(times, times[next_idx[in_segment]] + wait)
            end_idx = end_idx[in_segment]

        suppressed_counts = np.where(
            ~is_notification & (times > last_notified[segment_ids]),
            alerts[:, _VALUE],
            0,
        )
        output_idx = np.union1d(np.flatnonzero(is_notification), segment_ends - 1)
        selected = alerts[output_idx]
        selected[~is_notification[output_idx], _TIME] = _MIN_TIME_SENTINEL
        selected[:, _VALUE] = np.diff(
            np.cumsum(suppressed_counts)[output_idx], prepend=0
        )
        yield selected[is_notification[output_idx] | (selected[:, _VALUE] > 0)]


def _to_global_timeline(
    rows: np.ndarray, segment_ids: np.ndarray, wait: int
) -> np.ndarray:
    """Map the timestamps of all segments onto one timeline, padded so no cooldown extends into the next segment."""
    length = COOLDOWNS_PER_SEGMENT * wait
    return segment_ids * (length + 3 * wait) + np.clip(
        rows[:, _TIME] - rows[:, _STRETCH] * length, -wait, length
    )


def _is_segment_start(rows: np.ndarray) -> np.ndarray:
    return np.append(True, (rows[1:, :_PERIOD] != rows[:-1, :_PERIOD]).any(axis=1))


def _map_sorted_partitions(
    df: DataFrame, partition_by: list[str], step_fn: Callable[[Tables], Tables]
) -> DataFrame:
    """Repartition by ``partition_by``, then sort each partition and apply ``step_fn`` to it."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in step_fn(_iter_complete_segments(batches)):
            yield pa.record_batch(list(table.T), names=_COLUMNS)

    sorted_df = (
        df.toDF(*_COLUMNS)
        .repartition(*partition_by)
        .sortWithinPartitions(*_COLUMNS[:_VALUE])
    )
    return sorted_df.mapInArrow(
        process_partition, ", ".join(f"{column} bigint" for column in _COLUMNS)
    )


def _iter_complete_segments(batches: Iterator[pa.RecordBatch]) -> Tables:
    buffer = []
    for batch in filter(len, batches):
        table = np.column_stack([column.to_numpy() for column in batch.columns])
        if last_segment_start := np.flatnonzero(_is_segment_start(table))[-1]:
            yield np.concatenate([*buffer, table[:last_segment_start]])
            buffer = []
        buffer.append(table[last_segment_start:])
    if buffer:
        yield np.concatenate(buffer)
