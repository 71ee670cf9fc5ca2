"""Regress rpm on speed in each gear: a robust fit per car model, and a per-car fit to detect worn parts."""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    least,
    lit,
    regr_intercept,
    regr_r2,
    regr_slope,
)

from roadpulse.functions.rules import is_nominal
from roadpulse.operators.registry import with_model_id
from roadpulse.schemas import SENSORS

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Below this speed the clutch may be disengaged, so rpm does not reliably reflect the gear ratio.
MIN_ENGAGED_SPEED = 20
MIN_READINGS = 30
_BISECTION_ITERATIONS = 60


def fit_gear_ratios(
    readings: DataFrame, cars: DataFrame, tolerance_rpm: int = 100
) -> DataFrame:
    """Estimate rpm per km/h for each car model and gear using Huber regression through the origin.

    Residuals beyond ``tolerance_rpm`` are penalised linearly, so clutch slip has little effect on the fit.
    Readings are pre-aggregated into counts per speed and rpm. The nominal ranges allow fewer than 1.5 million
    such pairs, which bounds the input to each fit regardless of how many readings a model has.
    """

    def fit_group(counts: pa.Table) -> pa.Table:
        speed, rpm, weight = (
            counts[name].to_numpy() for name in ("speed", "rpm", "count")
        )
        key = counts.select(["model_id", "gear"]).slice(0, 1)
        ratio = _fit_huber_slope(
            speed.astype(float), rpm.astype(float), weight, tolerance_rpm
        )
        return key.append_column("n_readings", [[weight.sum()]]).append_column(
            "rpm_per_kmh", [[ratio]]
        )

    return (
        with_model_id(_filter_engaged(readings), cars)
        .groupBy("model_id", "gear", "speed", "rpm")
        .count()
        .groupBy("model_id", "gear")
        .applyInArrow(
            fit_group,
            "model_id bigint, gear int, n_readings bigint, rpm_per_kmh double",
        )
        .where(col("n_readings") >= MIN_READINGS)
    )


def fit_rpm_regressions(readings: DataFrame) -> DataFrame:
    """Fit a least-squares regression of rpm on speed for each car and gear in which both vary."""
    return (
        _filter_engaged(readings)
        .where(col("car_id").isNotNull())
        .groupBy("car_id", "gear")
        .agg(
            count("*").alias("n_readings"),
            regr_slope("rpm", "speed").alias("slope"),
            regr_intercept("rpm", "speed").alias("intercept"),
            least(regr_r2("rpm", "speed"), lit(1.0)).alias("r_squared"),
            ((F.min("speed") < F.max("speed")) & (F.min("rpm") < F.max("rpm"))).alias(
                "both_vary"
            ),
        )
        .where((col("n_readings") >= MIN_READINGS) & col("both_vary"))
        .drop("both_vary")
    )


def _filter_engaged(readings: DataFrame) -> DataFrame:
    return readings.where(
        is_nominal(*SENSORS) & (col("speed") >= MIN_ENGAGED_SPEED) & (col("rpm") > 0)
    )


def _fit_huber_slope(
    x: np.ndarray, y: np.ndarray, weight: np.ndarray, tolerance: float
) -> float:
    """Find the slope that minimises the Huber loss. The loss is convex, so bisect on the sign of its derivative."""
    low, high = (y / x).min(), (y / x).max()
    weighted_x = weight * x
    for _ in range(_BISECTION_ITERATIONS):
        mid = (low + high) / 2
        if (weighted_x * np.clip(y - mid * x, -tolerance, tolerance)).sum() > 0:
            low = mid
        else:
            high = mid
    return (low + high) / 2
