"""Predict the gear from car model, speed and rpm.

In a given gear, rpm is a fixed multiple of speed, so the classifier bins their ratio and stores the most
frequent gear in each bin. It falls back to coarser bins when a car model has too few readings in a bin.
Training only aggregates counts, so it takes a single pass and is independent of row order.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    floor,
    greatest,
    inline,
    lit,
    log,
    struct,
    when,
)

from roadpulse.functions.clock import utc_date
from roadpulse.functions.rules import NOMINAL_RANGES, expected_gear, is_nominal
from roadpulse.operators.registry import with_model_id
from roadpulse.schemas import SENSORS

# Grouping keys for each bin level, ordered from most specific to most general.
BINS = {
    "model_ratio_speed": ("model_id", "ratio_band", "speed_band"),
    "model_ratio": ("model_id", "ratio_band"),
    "ratio": ("ratio_band",),
    "speed": ("speed_band",),
}
MIN_VOTES = 5
RATIO_BAND_PERCENT = 5
SPEED_BAND_KMH = 10

_FEATURES = ("model_id", "ratio_band", "speed_band")


def build_examples(readings: DataFrame, cars: DataFrame) -> DataFrame:
    """Return valid readings of registered cars with their ``event_date``, one row per reading and car model."""
    valid_readings = readings.where(
        col("event_time").isNotNull() & is_nominal(*SENSORS)
    )
    return with_model_id(valid_readings, cars).select(
        "model_id", *SENSORS, utc_date("event_time").alias("event_date")
    )


def train(examples: DataFrame) -> DataFrame:
    """Return the most frequent gear in each bin, if it has at least ``MIN_VOTES``. Ties go to the lower gear."""
    bins = [
        struct(
            lit(name).alias("bin"),
            *(
                when(lit(feature in keys), col(feature)).alias(feature)
                for feature in _FEATURES
            ),
        )
        for name, keys in BINS.items()
    ]
    most_frequent_gear = F.min(struct(-col("votes"), "gear"))["gear"]
    return (
        _with_bands(examples)
        .groupBy(*_FEATURES, "gear")
        .count()
        .select(inline(array(*bins)), "gear", "count")
        .groupBy("bin", *_FEATURES, "gear")
        .agg(F.sum("count").alias("votes"))
        .where(col("votes") >= MIN_VOTES)
        .groupBy("bin", *_FEATURES)
        .agg(most_frequent_gear.alias("winner"))
    )


def predict(model: DataFrame, df: DataFrame) -> DataFrame:
    """Add ``predicted_gear`` to a batch or streaming DataFrame, using the expected-gear rule if no bin matches."""
    joined = _with_bands(df)
    for name, keys in BINS.items():
        lookup = model.where(col("bin") == name).select(
            *keys, col("winner").alias(f"by_{name}")
        )
        joined = joined.join(lookup, list(keys), "left")
    fallback_gear = greatest(expected_gear(), lit(NOMINAL_RANGES["gear"][0]))
    prediction = coalesce(*(f"by_{name}" for name in BINS), fallback_gear)
    return joined.select(*df.columns, prediction.alias("predicted_gear"))


def _with_bands(df: DataFrame) -> DataFrame:
    log_ratio = log((col("rpm") + 1) / greatest(col("speed"), lit(0.5)))
    return df.withColumns(
        {
            "ratio_band": floor(log_ratio * 100 / RATIO_BAND_PERCENT),
            "speed_band": floor(col("speed") / SPEED_BAND_KMH),
        }
    )
