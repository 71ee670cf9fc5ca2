"""Watermark helpers that prevent rows in a stream's first batch from being dropped as late.

Spark's watermark starts at the Unix epoch, which would drop readings from a device whose clock was reset to just
before 1970. Timestamps are therefore shifted forward by 2000 years for stateful operators, which preserves month,
day and time of day.
"""

from pyspark.sql import Column, DataFrame

from roadpulse.functions.clock import DAY, MICROS_PER_SECOND, add_micros

LATENESS_SECONDS = 10
ALLOWED_LATENESS = f"{LATENESS_SECONDS} seconds"

SHIFT_SECONDS = 730_485 * DAY


def with_watermark(stream: DataFrame, time_col: str, lateness: str) -> DataFrame:
    """Shift ``time_col`` forward and define a watermark on it. Undo the shift with ``unshift_time``."""
    shifted = stream.withColumn(
        time_col, add_micros(time_col, SHIFT_SECONDS * MICROS_PER_SECOND)
    )
    return shifted.withWatermark(time_col, lateness)


def unshift_time(shifted_col: Column | str) -> Column:
    """Restore the original timestamp of a column shifted by ``with_watermark``."""
    return add_micros(shifted_col, -SHIFT_SECONDS * MICROS_PER_SECOND)
