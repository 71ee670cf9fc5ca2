"""Generate a synthetic fleet and its readings for demos and load tests.

Values are derived by hashing a seed and the row's key, so the output is deterministic across task retries and
partition counts.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    pmod,
    sequence,
    timestamp_micros,
    unix_micros,
    xxhash64,
)

from roadpulse import schemas
from roadpulse.functions.clock import MICROS_PER_SECOND
from roadpulse.functions.payloads import car_second_key
from roadpulse.functions.rules import NOMINAL_RANGES

# Default (brand, model) pairs and colors for a new deployment. Ids start at 1.
DEFAULT_MODELS = (
    ("Mazda", "3"),
    ("Mazda", "6"),
    ("Toyota", "Corolla"),
    ("Hyundai", "i20"),
    ("Kia", "Sportage"),
    ("Kia", "Rio"),
    ("Kia", "Picanto"),
)
DEFAULT_COLORS = ("Black", "Red", "Gray", "White", "Green", "Blue", "Pink")

# Car ids have seven digits until that range is exhausted; driver ids have nine.
_FIRST_CAR_ID = 1_000_000
_CAR_ID_SPACE_SIZE = 9_000_000
_DRIVER_ID_RANGE = (100_000_000, 999_999_999)
# Coprime with the id space size, so the stride generates each seven-digit id exactly once.
_CAR_ID_STRIDE = 7_368_787


def create_default_models(spark: SparkSession) -> DataFrame:
    rows = [
        (model_id, *names) for model_id, names in enumerate(DEFAULT_MODELS, start=1)
    ]
    return spark.createDataFrame(rows, schemas.CAR_MODEL)


def create_default_colors(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        list(enumerate(DEFAULT_COLORS, start=1)), schemas.CAR_COLOR
    )


def generate_synthetic_cars(
    spark: SparkSession, n_cars: int, seed: int = 0
) -> DataFrame:
    """Generate ``n_cars`` cars with unique ids, each with a driver and one of the default models and colors."""
    row_index = col("id")
    offset = row_index % _CAR_ID_SPACE_SIZE
    permuted_offset = pmod(offset * _CAR_ID_STRIDE + seed, lit(_CAR_ID_SPACE_SIZE))
    return spark.range(n_cars).select(
        (_FIRST_CAR_ID + (row_index - offset) + permuted_offset).alias("car_id"),
        _deterministic_randint("driver_id", _DRIVER_ID_RANGE, seed, row_index),
        _deterministic_randint("car_model", (1, len(DEFAULT_MODELS)), seed, row_index),
        _deterministic_randint("color_id", (1, len(DEFAULT_COLORS)), seed, row_index),
    )


def generate_synthetic_readings(
    cars: DataFrame, start: datetime, n_seconds: int, seed: int = 0
) -> DataFrame:
    """Generate one reading per car per second from ``start``, uniformly distributed over the nominal ranges."""
    if n_seconds < 1:
        raise ValueError("n_seconds must be at least 1")
    ticks = explode(sequence(lit(0).cast("long"), lit(n_seconds - 1))).alias("tick")
    event_time = timestamp_micros(
        unix_micros(lit(start)) + col("tick") * MICROS_PER_SECOND
    )
    time_grid = (
        cars.select("car_id")
        .distinct()
        .select("car_id", ticks)
        .withColumn("event_time", event_time)
    )
    sensor_values = {
        sensor: _deterministic_randint(
            sensor, bounds, seed, col("car_id"), col("event_time")
        ).cast("int")
        for sensor, bounds in NOMINAL_RANGES.items()
    }
    readings = time_grid.withColumns(
        {"event_id": car_second_key("event_time"), **sensor_values}
    )
    return readings.select(schemas.READING.names)


def _deterministic_randint(
    name: str, bounds: tuple[int, int], seed: int, *key_cols: Column
) -> Column:
    """Return an integer within ``bounds`` (inclusive), determined only by ``name``, ``seed`` and ``key_cols``."""
    low, high = bounds
    hash_value = xxhash64(lit(name), lit(seed), *key_cols)
    return (low + pmod(hash_value, lit(high - low + 1))).alias(name)
