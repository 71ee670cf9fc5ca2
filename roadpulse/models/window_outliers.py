"""Detect outliers in the second-to-second deltas of sliding averages using Mahalanobis distance."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, covar_pop, lit

from roadpulse.functions.rules import is_nominal
from roadpulse.operators.averages import AVERAGES, compute_adjacent_averages
from roadpulse.operators.timeline import filter_with_car_and_time
from roadpulse.schemas import SENSORS

DELTA_COLUMNS = tuple(f"{sensor}_change" for sensor in SENSORS)

# Chi-squared critical value for three degrees of freedom, exceeded by 0.1% of normally distributed deltas.
MAX_SCORE = 16.27

# Variances and correlation matrix eigenvalues below these thresholds are treated as rounding error.
_MIN_VARIANCE = 1e-20
_MIN_EIGENVALUE = 1e-12


def compute_window_deltas(readings: DataFrame) -> DataFrame:
    """Compute the change in each car's averages of valid readings relative to the window one second earlier."""
    averages = compute_adjacent_averages(
        filter_with_car_and_time(readings).where(is_nominal(*SENSORS))
    )
    deltas = [
        (col(name) - col(f"lag_{name}")).alias(delta_col)
        for name, delta_col in zip(AVERAGES, DELTA_COLUMNS)
    ]
    return averages.where(col("n_before") > 0).select("car_id", "window_start", *deltas)


def train(deltas: DataFrame) -> DataFrame:
    """Return a single-row model with ``n_changes``, the ``mean`` delta and the population ``covariance``."""
    covariance = array(
        *(
            array(*(covar_pop(row, column) for column in DELTA_COLUMNS))
            for row in DELTA_COLUMNS
        )
    )
    mean = array(*map(avg, DELTA_COLUMNS))
    return deltas.agg(
        count("*").alias("n_changes"),
        mean.alias("mean"),
        covariance.alias("covariance"),
    )


def detect_outliers(
    model: DataFrame, deltas: DataFrame, max_score: float = MAX_SCORE
) -> DataFrame:
    """Return deltas whose squared Mahalanobis distance, ``score``, exceeds ``max_score``.

    The result is empty if the covariance matrix is singular.
    """
    stats = model.first()
    covariance = np.array(stats.covariance, float)
    if not stats.n_changes or _is_singular(covariance):
        return deltas.withColumn("score", lit(None).cast("double")).limit(0)
    deviations = [col(name) - mean for name, mean in zip(DELTA_COLUMNS, stats.mean)]
    score = sum(
        deviations[row] * deviations[column] * float(weight)
        for (row, column), weight in np.ndenumerate(np.linalg.inv(covariance))
    )
    return deltas.withColumn("score", score).where(col("score") > max_score)


def _is_singular(covariance: np.ndarray) -> bool:
    """Check for singularity on the correlation matrix, since rpm deltas are 1,000 times the size of gear deltas."""
    variances = np.diag(covariance)
    if variances.min() < _MIN_VARIANCE:
        return True
    return (
        np.linalg.eigvalsh(covariance / np.sqrt(np.outer(variances, variances))).min()
        < _MIN_EIGENVALUE
    )
