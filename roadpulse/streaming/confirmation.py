"""Join the alert stream to a stream of anomalies emitted without waiting for windows to close."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    lag,
    lead,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter

from roadpulse import schemas
from roadpulse.functions.clock import period_index, add_micros
from roadpulse.functions.rules import STANDARD_ANOMALIES, AnomalyRule
from roadpulse.operators.averages import STANDARD_WINDOWS
from roadpulse.operators.detection import find_anomalies
from roadpulse.operators.timeline import READING_SLICE_SECONDS, filter_with_car_and_time
from roadpulse.session import limit_task_size
from roadpulse.sources.tables import BatchFolder
from roadpulse.streaming.runner import BatchId, cached, foreach_batch

# Number of salt buckets for the alerts of each car and period. Windows are replicated to every bucket.
N_SALT_BUCKETS = 4
# Maximum number of car or slice keys to broadcast in a semi join. Larger key sets require a shuffle.
MAX_BROADCAST_KEYS = 250_000

_WINDOW_SECONDS = STANDARD_WINDOWS.length_seconds


def eager_anomaly_writer(
    readings: DataFrame,
    output: BatchFolder,
    state_folder: str,
    rule: AnomalyRule = STANDARD_ANOMALIES,
) -> DataStreamWriter:
    """Append each car's anomalous windows as soon as they are detected, including windows that are still open.

    All readings are stored. However late a reading arrives, its windows and the following window are re-evaluated
    against all data received so far. A window is appended once by every batch that finds it anomalous, so the output
    may contain duplicates.
    """
    history = BatchFolder(f"{state_folder}/readings")

    def detect(batch: DataFrame, batch_id: BatchId) -> None:
        spark = batch.sparkSession
        history.write(batch, batch_id.name)
        stored = history.read(spark, schemas.MEASUREMENT)
        with limit_task_size(spark, stored.count()), cached(
            _distinct_slices(batch)
        ) as batch_slices:
            car_ids = batch_slices.select("car_id").distinct()
            # This prefilter is only an optimization and is not worth a shuffle by car, which would skew on hot keys.
            if car_ids.count() <= MAX_BROADCAST_KEYS:
                stored = stored.join(broadcast(car_ids), "car_id", "left_semi")
            with cached(
                _with_neighbours(batch_slices, _distinct_slices(stored))
            ) as adjacent_slices:
                required_keys = _explode_slice_keys(
                    adjacent_slices, "previous", "slice", "next"
                )
                inputs = _filter_by_keys(
                    stored.withColumn("slice", _slice("event_time")), required_keys
                ).drop("slice")
                # Assign each window to the slice containing its last microsecond. That slice may have no readings.
                anomalies = find_anomalies(inputs, rule=rule).withColumn(
                    "slice", _slice(add_micros("window_end", -1))
                )
                affected_keys = _explode_slice_keys(
                    adjacent_slices, "slice", col("slice") + 1, "next"
                )
                output.write(
                    _filter_by_keys(anomalies, affected_keys).drop("slice"),
                    batch_id.name,
                )

    return foreach_batch(
        filter_with_car_and_time(readings).select(schemas.MEASUREMENT.names), detect
    )


def join_alerts_to_anomalies(
    alerts: DataFrame, anomalous_windows: DataFrame, n_buckets: int = N_SALT_BUCKETS
) -> DataFrame:
    """Join each alert to every anomalous window of the same car that contains its event time.

    This stream-stream join has no watermark, so either side may lag indefinitely and Spark's state store retains both.
    Windows are deduplicated, keeping the first to arrive. The join key includes the period and a salt to mitigate
    skew; ``n_buckets`` must stay the same across restarts.
    """
    salt = pmod(
        xxhash64(*schemas.READING.names, spark_partition_id()), lit(n_buckets)
    ).cast("int")
    salted_alerts = filter_with_car_and_time(alerts).select(
        *schemas.READING.names,
        period_index("event_time", _WINDOW_SECONDS).alias("period"),
        salt.alias("lane"),
    )
    first, last = (
        period_index(time_col, _WINDOW_SECONDS)
        for time_col in ("window_start", add_micros("window_end", -1))
    )
    replicated_windows = (
        anomalous_windows.select(schemas.WINDOW.names)
        .dropDuplicates(["car_id", "window_start"])
        .withColumn("period", explode(sequence(first, last)))
        .withColumn("lane", explode(sequence(lit(0), lit(n_buckets - 1))))
    )
    is_in_window = (col("event_time") >= col("window_start")) & (
        col("event_time") < col("window_end")
    )
    matches = salted_alerts.join(
        replicated_windows, ["car_id", "period", "lane"]
    ).where(is_in_window)
    return matches.select(*schemas.READING.names, *schemas.WINDOW.names[1:])


def _slice(time_col: Column | str) -> Column:
    """Return the time slice index of a timestamp.

    Slices are longer than windows, so a window and its predecessor span at most two non-empty slices.
    """
    return period_index(time_col, READING_SLICE_SECONDS)


def _distinct_slices(readings: DataFrame) -> DataFrame:
    return readings.select("car_id", _slice("event_time").alias("slice")).distinct()


def _with_neighbours(batch_slices: DataFrame, stored_slices: DataFrame) -> DataFrame:
    """Add the car's ``previous`` and ``next`` non-empty slice to each batch slice, regardless of gaps."""
    window_spec = Window.partitionBy("car_id").orderBy("slice")
    neighbours = {
        "previous": lag("slice").over(window_spec),
        "next": lead("slice").over(window_spec),
    }
    return _filter_by_keys(stored_slices.withColumns(neighbours), batch_slices)


def _explode_slice_keys(df: DataFrame, *slice_cols: Column | str) -> DataFrame:
    return (
        df.select("car_id", explode(array(*slice_cols)).alias("slice"))
        .dropna()
        .distinct()
    )


def _filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    return df.join(
        broadcast(keys) if keys.count() <= MAX_BROADCAST_KEYS else keys,
        keys.columns,
        "left_semi",
    )
