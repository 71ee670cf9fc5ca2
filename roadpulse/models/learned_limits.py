"""Learn speed and rpm limits for each car model from historical readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from roadpulse.functions.rules import STANDARD_ALERTS, AlertRule, is_nominal
from roadpulse.operators.quantiles import compute_exact_percentiles
from roadpulse.operators.registry import with_model_id

LIMITED_SENSORS = ("speed", "rpm")


def train(
    readings: DataFrame, cars: DataFrame, percentile: int = 99, min_readings: int = 100
) -> DataFrame:
    """Compute ``speed_limit`` and ``rpm_limit`` as exact percentiles per car model with enough valid readings."""
    valid_readings = with_model_id(readings.where(is_nominal(*LIMITED_SENSORS)), cars)
    sensor_values = valid_readings.unpivot(
        "model_id", list(LIMITED_SENSORS), "sensor", "value"
    )
    limits = [
        F.max(when(col("sensor") == sensor, col("limit"))).alias(f"{sensor}_limit")
        for sensor in LIMITED_SENSORS
    ]
    return (
        compute_exact_percentiles(
            sensor_values, ["model_id", "sensor"], "value", {"limit": percentile}
        )
        .where(col("n_values") >= min_readings)
        .groupBy("model_id")
        .agg(*limits)
    )


def detect_alerts(
    limits: DataFrame,
    readings: DataFrame,
    cars: DataFrame,
    fallback: AlertRule = STANDARD_ALERTS,
) -> DataFrame:
    """Return batch or streaming readings that exceed a limit for their car model, with ``model_id`` and limits.

    Car models without learned limits use the ``fallback`` limits.
    """
    return (
        with_model_id(readings, cars)
        .join(limits, "model_id", "left")
        .fillna({"speed_limit": fallback.max_speed, "rpm_limit": fallback.max_rpm})
        .where((col("speed") > col("speed_limit")) | (col("rpm") > col("rpm_limit")))
    )
