"""Cluster cars into driving styles with k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_min, array_position, avg, col, count, lit

from roadpulse.functions.rules import (
    NOMINAL_RANGES,
    STANDARD_ALERTS,
    AlertRule,
    is_nominal,
)
from roadpulse.operators.enrichment import with_expected_gear
from roadpulse.schemas import SENSORS

FEATURE_COLUMNS = ("speed_level", "rpm_level", "speeding_share", "wrong_gear_share")
MIN_READINGS = 30
_N_RESTARTS = 10


def build_car_profiles(
    readings: DataFrame, rule: AlertRule = STANDARD_ALERTS
) -> DataFrame:
    """Build one feature row per car with enough valid readings. All ``FEATURE_COLUMNS`` are between 0 and 1."""
    reasons = rule.reasons()
    scaled_means = [
        (avg(name) / (NOMINAL_RANGES[name][1] + 1)).alias(f"{name}_level")
        for name in ("speed", "rpm")
    ]
    alert_rates = [
        avg(reasons[name].cast("int")).alias(f"{name}_share")
        for name in ("speeding", "wrong_gear")
    ]
    return (
        with_expected_gear(
            readings.where(col("car_id").isNotNull() & is_nominal(*SENSORS))
        )
        .groupBy("car_id")
        .agg(count("*").alias("n_readings"), *scaled_means, *alert_rates)
        .where(col("n_readings") >= MIN_READINGS)
        .drop("n_readings")
    )


def with_style(profiles: DataFrame, n_styles: int = 4) -> DataFrame:
    """Add a ``style`` cluster label, numbered from 1 by ascending mean speed. Scans ``profiles`` several times.

    No cluster is empty. With fewer distinct points than ``n_styles``, each point forms its own cluster.
    """
    points = profiles.select(*FEATURE_COLUMNS).distinct().limit(n_styles + 1).collect()
    if len(points) <= n_styles:
        return profiles.withColumn(
            "style", _nearest_centroid(sorted(map(tuple, points)))
        )

    vectors = profiles.select(
        array_to_vector(array(*FEATURE_COLUMNS)).alias("features")
    )
    for seed in range(_N_RESTARTS):
        model = KMeans(k=n_styles, seed=seed, initSteps=5, maxIter=300, tol=1e-5).fit(
            vectors
        )
        centroids = [tuple(map(float, centroid)) for centroid in model.clusterCenters()]
        clusters = profiles.groupBy(_nearest_centroid(centroids).alias("place")).agg(
            avg("speed_level").alias("speed")
        )
        cluster_ids = [
            row.place for row in sorted(clusters.collect(), key=lambda row: row.speed)
        ]
        if len(cluster_ids) == n_styles:
            return profiles.withColumn(
                "style",
                array_position(lit(cluster_ids), _nearest_centroid(centroids)).cast(
                    "int"
                ),
            )
    raise RuntimeError(f"k-means left a style empty in {_N_RESTARTS} attempts")


def compute_style_centroids(labelled_profiles: DataFrame) -> DataFrame:
    """Return the centroid and car count of each driving style."""
    means = [avg(name).alias(name) for name in FEATURE_COLUMNS]
    return labelled_profiles.groupBy("style").agg(count("*").alias("n_cars"), *means)


def _nearest_centroid(centroids: list[tuple[float, ...]]) -> Column:
    """Return the 1-based index of the centroid nearest to a row's feature vector."""
    sq_dists = [
        sum((col(name) - value) ** 2 for name, value in zip(FEATURE_COLUMNS, centroid))
        for centroid in centroids
    ]
    distances = array(*sq_dists).cast("array<double>")
    return array_position(distances, array_min(distances)).cast("int")
