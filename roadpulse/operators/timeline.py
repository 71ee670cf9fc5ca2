"""Skew-tolerant time series operations that split each car's readings across tasks.

A single car id can be a hot key because all unconfigured units report the same id. Timelines are therefore
split into short time slices, and windows are partitioned by car and slice. Dependencies between slices are
handled either by replicating overlapping rows or by a second pass over summaries, whose count depends on the
time range rather than the number of readings.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    lag,
    lead,
    lit,
    row_number,
    sequence,
    struct,
    unix_seconds,
    when,
)

from roadpulse.functions.clock import MICROS_PER_SECOND, micros_between, period_index

# Slice length for registry changes and summaries, and a shorter one for sorting individual readings.
SLICE_SECONDS = 300
READING_SLICE_SECONDS = 30
# Minimum ratio of slice length to total overlap, which limits row replication.
_SLICE_PER_MARGIN = 5

# Maps each column to its aggregate function, which must support re-aggregating its own partial results.
Measures = Mapping[str, Callable[[str], Column]]


def filter_with_car_and_time(readings: DataFrame) -> DataFrame:
    """Return readings with a non-null ``car_id`` and ``event_time``."""
    return readings.where(col("car_id").isNotNull() & col("event_time").isNotNull())


def aggregate_per_timestamp(readings: DataFrame, *sensors: str) -> DataFrame:
    """Return one row per car and timestamp, with the maximum value of each given sensor."""
    max_exprs = [F.max(sensor).alias(sensor) for sensor in sensors]
    return (
        filter_with_car_and_time(readings)
        .groupBy("car_id", "event_time")
        .agg(*max_exprs)
    )


def time_slice(time_col: Column | str) -> Column:
    """Return the index of the slice containing ``time_col``."""
    return period_index(time_col, SLICE_SECONDS)


def slice_window(*order: Column | str) -> WindowSpec:
    """Return a window partitioned by ``car_id`` and ``slice`` and sorted by ``order``."""
    return Window.partitionBy("car_id", "slice").orderBy(*order)


def with_slice_overlap(
    df: DataFrame, seconds_before: int = 0, seconds_after: int = 0
) -> DataFrame:
    """Assign each row to its ``slice`` and replicate it to slices whose lookback or lookahead includes it.

    ``is_own`` is false for replicated rows. Drop them after computing the window functions.
    """
    epoch_second = unix_seconds("event_time")
    slice_seconds = max(
        READING_SLICE_SECONDS, _SLICE_PER_MARGIN * (seconds_before + seconds_after)
    )
    first_slice = floor((epoch_second - seconds_after) / slice_seconds)
    last_slice = floor((epoch_second + seconds_before) / slice_seconds)
    sliced = df.withColumn("slice", explode(sequence(first_slice, last_slice)))
    return sliced.withColumn(
        "is_own", col("slice") == period_index("event_time", slice_seconds)
    )


def with_predecessor(
    df: DataFrame, columns: Sequence[str], max_gap_seconds: int
) -> DataFrame:
    """Add a ``previous`` struct with ``event_time`` and ``columns`` from the car's previous row.

    The struct is null if that row is more than ``max_gap_seconds`` earlier. Timestamp ties are broken by ``columns``.
    """
    sliced = with_slice_overlap(df, seconds_before=max_gap_seconds)
    return _with_neighbour(sliced, "previous", lag, columns, max_gap_seconds)


def with_successor(
    df: DataFrame, columns: Sequence[str], max_gap_seconds: int
) -> DataFrame:
    """Add a ``next`` struct from the car's next row. See ``with_predecessor``."""
    sliced = with_slice_overlap(df, seconds_after=max_gap_seconds)
    return _with_neighbour(sliced, "next", lead, columns, max_gap_seconds)


def _with_neighbour(
    sliced: DataFrame,
    name: str,
    offset_func: Callable[[Column], Column],
    columns: Sequence[str],
    max_gap_seconds: int,
) -> DataFrame:
    neighbour = offset_func(struct("event_time", *columns)).over(
        slice_window("event_time", *columns)
    )
    within_max_gap = (
        F.abs(micros_between("event_time", f"{name}.event_time"))
        <= max_gap_seconds * MICROS_PER_SECOND
    )
    return (
        sliced.withColumn(name, neighbour)
        .where("is_own")
        .withColumn(name, when(within_max_gap, col(name)))
        .drop("slice", "is_own")
    )


def find_runs(
    events: DataFrame,
    max_gap_seconds: int,
    measures: Measures,
    constant: Sequence[str] = (),
    keep: Column | None = None,
) -> DataFrame:
    """Group each car's events into runs from ``run_start`` to ``run_end`` (gaps and islands).

    A run is a maximal sequence of consecutive events that have equal ``constant`` columns and are at most
    ``max_gap_seconds`` apart. Runs are first detected within slices and then merged across slice boundaries,
    so a run can have any length.

    Args:
        events: Input rows, unique by ``car_id``, ``event_time`` and the ``constant`` columns.
        max_gap_seconds: Maximum gap between consecutive events in a run.
        measures: Columns to aggregate over each run, mapped to their aggregate functions.
        constant: Columns that start a new run when their value changes. They also break timestamp ties.
        keep: Filter applied to the merged runs.
    """
    keep = lit(True) if keep is None else keep
    in_slice = slice_window("run_start", *constant)
    event_time = col("event_time")
    spans = events.withColumns(
        {
            "slice": period_index(event_time, READING_SLICE_SECONDS),
            "run_start": event_time,
            "run_end": event_time,
        }
    ).withColumns(
        {
            "_opens": row_number().over(in_slice) == 1,
            "_closes": lead(lit(False), default=True).over(in_slice),
            "_continues": _continues_previous_span(in_slice, max_gap_seconds, constant),
        }
    )
    boundary_flags = {"_opens": F.max, "_closes": F.max}
    partial_runs = _merge_spans(
        spans, in_slice, ["slice", *constant], {**measures, **boundary_flags}
    )

    is_boundary = col("_opens") | col("_closes")
    across_slices = Window.partitionBy("car_id", "_inside").orderBy("slice", "_piece")
    partial_runs = (
        partial_runs.where(keep | is_boundary)
        .withColumnRenamed("_run", "_piece")
        .withColumn("_inside", when(~is_boundary, col("slice")))
        .withColumn(
            "_continues",
            col("_opens")
            & _continues_previous_span(across_slices, max_gap_seconds, constant),
        )
    )
    runs = _merge_spans(partial_runs, across_slices, ["_inside", *constant], measures)
    return runs.where(keep).select(
        "car_id", "run_start", "run_end", *constant, *measures
    )


def find_active_spans(
    readings: DataFrame, max_gap_seconds: int, measures: Measures | None = None
) -> DataFrame:
    """Sessionize each car's readings into spans (``run_start`` to ``run_end``) with no gap over ``max_gap_seconds``.

    Readings in the same time bucket of ``max_gap_seconds`` always belong to the same span, so each bucket is
    pre-aggregated to one row before the shuffle.
    """
    measures = measures or {}
    buckets = (
        filter_with_car_and_time(readings)
        .groupBy("car_id", period_index("event_time", max_gap_seconds))
        .agg(
            F.min("event_time").alias("run_start"),
            F.max("event_time").alias("run_end"),
            *(agg_func(column).alias(column) for column, agg_func in measures.items()),
        )
    )
    car_window = Window.partitionBy("car_id").orderBy("run_start")
    spans = buckets.withColumn(
        "_continues", _continues_previous_span(car_window, max_gap_seconds)
    )
    return _merge_spans(spans, car_window, [], measures).drop("_run")


def _continues_previous_span(
    window: WindowSpec, max_gap_seconds: int, constant: Sequence[str] = ()
) -> Column:
    """Check whether a span is within ``max_gap_seconds`` of the previous one and has equal ``constant`` columns."""
    gap_micros = micros_between(lag("run_end").over(window), "run_start")
    is_continuation = gap_micros <= max_gap_seconds * MICROS_PER_SECOND
    for column in constant:
        is_continuation &= lag(column).over(window).eqNullSafe(col(column))
    return is_continuation


def _merge_spans(
    spans: DataFrame, window: WindowSpec, group_keys: Sequence[str], measures: Measures
) -> DataFrame:
    """Merge each span flagged ``_continues`` into the previous span, numbering the results in ``_run``."""
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        spans.withColumn(
            "_run",
            F.sum(when(col("_continues"), 0).otherwise(1)).over(cumulative_window),
        )
        .groupBy("car_id", *group_keys, "_run")
        .agg(
            F.min("run_start").alias("run_start"),
            F.max("run_end").alias("run_end"),
            *(agg_func(column).alias(column) for column, agg_func in measures.items()),
        )
    )
