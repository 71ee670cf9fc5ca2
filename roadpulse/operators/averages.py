"""Sliding-window and per-reading rolling averages of gear, speed and rpm.

Sensor values are integers, so their sums are independent of row order and comparisons between an average
and a threshold are deterministic.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    timestamp_seconds,
    try_divide,
    unix_micros,
    zeroifnull,
)

from roadpulse import schemas
from roadpulse.functions.clock import DAY, MICROS_PER_SECOND, period_index
from roadpulse.operators.frames import WindowFrame, aggregate_frames
from roadpulse.operators.ordering import with_previous
from roadpulse.operators.timeline import (
    slice_window,
    filter_with_car_and_time,
    with_slice_overlap,
)
from roadpulse.schemas import SENSORS

AVERAGES = {f"avg_{sensor}": f"avg({sensor})" for sensor in SENSORS}
LAGGED_AVERAGES = {f"lag_{average}": average for average in AVERAGES}

# Averages decomposed into sums and counts, which can be added and subtracted.
_TOTALS = {
    "n_readings": "count(*)",
    **{f"sum_{sensor}": f"sum({sensor})" for sensor in SENSORS},
    **{f"n_{sensor}": f"count({sensor})" for sensor in SENSORS},
}


@dataclass(frozen=True)
class SlidingWindows:
    """Sliding windows of ``length_seconds`` that start every ``slide_seconds``, aligned to the Unix epoch."""

    length_seconds: int = 10
    slide_seconds: int = 1

    def __post_init__(self):
        if (
            not 0 < self.slide_seconds <= self.length_seconds
            or self.length_seconds % self.slide_seconds
        ):
            raise ValueError(
                "the window length must be a positive multiple of the slide"
            )

    def frame(self, agg_expr: str, slide_offset: int = 0) -> WindowFrame:
        """Build the frame for a SQL aggregate over the window ``slide_offset`` slides from the current one."""
        return WindowFrame(
            agg_expr,
            slide_offset,
            slide_offset + self.length_seconds // self.slide_seconds - 1,
        )

    def averages(self) -> dict[str, WindowFrame]:
        """Return the frames that compute ``AVERAGES`` over the current window."""
        return {name: self.frame(agg_expr) for name, agg_expr in AVERAGES.items()}

    def aggregate(
        self,
        readings: DataFrame,
        keys: Sequence[str],
        frames: Mapping[str, WindowFrame],
    ) -> DataFrame:
        """Compute ``n_readings`` and ``frames`` per group and non-empty window. Null grouping keys are kept."""
        frames = {"n_readings": self.frame("count(*)"), **frames}
        start = col("step") * self.slide_seconds
        return (
            aggregate_frames(
                readings, keys, period_index("event_time", self.slide_seconds), frames
            )
            .where(col("n_readings") > 0)
            .select(
                *keys,
                timestamp_seconds(start).alias("window_start"),
                timestamp_seconds(start + self.length_seconds).alias("window_end"),
                *frames,
            )
        )


STANDARD_WINDOWS = SlidingWindows()


def compute_sliding_averages(
    readings: DataFrame, windows: SlidingWindows = STANDARD_WINDOWS
) -> DataFrame:
    """Count and average each car's readings in every non-empty window."""
    return windows.aggregate(readings, ["car_id"], windows.averages())


def compute_adjacent_averages(
    readings: DataFrame,
    windows: SlidingWindows = STANDARD_WINDOWS,
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Compute sliding averages plus the ``LAGGED_AVERAGES`` of the window one slide earlier, even if it is empty.

    ``n_before`` and ``n_after`` count the readings in the windows one slide earlier and later. ``extra_keys``
    lists columns to group by in addition to ``car_id``.
    """
    frames = {
        **windows.averages(),
        **{
            name: windows.frame(AVERAGES[source], -1)
            for name, source in LAGGED_AVERAGES.items()
        },
        "n_before": windows.frame("count(*)", -1),
        "n_after": windows.frame("count(*)", 1),
    }
    return windows.aggregate(readings, [*extra_keys, "car_id"], frames)


def compute_fleet_trend(
    readings: DataFrame, windows: SlidingWindows = STANDARD_WINDOWS
) -> DataFrame:
    """Compute fleet-wide sliding averages plus the averages of the previous non-empty window."""
    # Only the car count needs per-car rows. The averages are pre-aggregated by time step before their shuffle.
    car_counts = (
        windows.aggregate(readings, ["car_id"], {})
        .groupBy("window_start")
        .agg(count("car_id").alias("n_cars"))
    )
    fleet_averages = (
        windows.aggregate(readings, [], windows.averages())
        .join(car_counts, "window_start")
        .select("window_start", "window_end", "n_readings", "n_cars", *AVERAGES)
    )
    return with_previous(
        fleet_averages,
        [[period_index("window_start", DAY)], []],
        ["window_start"],
        LAGGED_AVERAGES,
    )


def rolling_averages(readings: DataFrame, span_seconds: int = 10) -> DataFrame:
    """Add per-car averages over the trailing ``span_seconds`` to each reading, including both endpoints.

    Window totals are the difference of two cumulative sums, so the cost is independent of the number of
    readings in the window.
    """
    agg_exprs = [expr(agg_expr).alias(name) for name, agg_expr in _TOTALS.items()]
    timestamp_totals = (
        filter_with_car_and_time(readings)
        .groupBy("car_id", "event_time")
        .agg(*agg_exprs)
    )
    base_window = slice_window("micros")
    running_window = base_window.rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    preceding_window = base_window.rangeBetween(
        Window.unboundedPreceding, -span_seconds * MICROS_PER_SECOND - 1
    )
    rolling_totals = {
        name: F.sum(name).over(running_window)
        - zeroifnull(F.sum(name).over(preceding_window))
        for name in _TOTALS
    }
    averages = [
        try_divide(f"sum_{sensor}", f"n_{sensor}").alias(f"avg_{sensor}")
        for sensor in SENSORS
    ]
    rolling_stats = (
        with_slice_overlap(timestamp_totals, seconds_before=span_seconds)
        .withColumn("micros", unix_micros("event_time"))
        .withColumns(rolling_totals)
        .where("is_own")
        .select("car_id", "event_time", "n_readings", *averages)
    )
    joined = readings.join(rolling_stats, ["car_id", "event_time"])
    return joined.select(*schemas.READING.names, "n_readings", *AVERAGES)
