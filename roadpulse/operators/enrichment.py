"""Add driver, brand, model, color and expected gear to readings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from roadpulse import schemas
from roadpulse.functions.rules import expected_gear
from roadpulse.operators.registry import Dimensions


def with_expected_gear(readings: DataFrame) -> DataFrame:
    """Add the ``expected_gear`` column used by the alert rule."""
    return readings.withColumn("expected_gear", expected_gear())


def enrich(
    readings: DataFrame, dimensions: Dimensions, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Enrich batch or streaming readings with dimension attributes, preserving ``passthrough_cols``.

    Each reading produces one row per matching car row with a known model and color. Readings of unknown
    cars are therefore dropped, and a car id with multiple dimension rows fans out its readings.
    """
    joined = dimensions.with_names(readings.join(dimensions.cars, "car_id"))
    return with_expected_gear(joined).select(
        *passthrough_cols, *schemas.ENRICHED_READING.names
    )


def find_unmatched_readings(readings: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Return readings with a non-null ``car_id`` that ``enrich`` drops for lack of a dimension match."""
    with_car_id = readings.where(col("car_id").isNotNull())
    return with_car_id.join(dimensions.catalog(), "car_id", "left_anti").select(
        readings.columns
    )
