"""Infer a car's model from its rpm-to-speed ratios."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, min_by, struct

from roadpulse.functions.rules import is_nominal
from roadpulse.operators.joins import join_summary
from roadpulse.schemas import SENSORS
from roadpulse.sources.workspace import materialize

# Below this speed the clutch may be slipping.
MIN_SPEED = 20


def infer_models(
    readings: DataFrame, registry: DataFrame, models: DataFrame, min_readings: int = 30
) -> DataFrame:
    """For each car without a unique known model, select the model with the lowest mean absolute rpm error.

    Rpm is predicted from gear ratios learned from the other cars. A candidate model must have a ratio for
    every gear the car has used.
    """
    resolved_cars = (
        registry.groupBy("car_id")
        .agg(
            F.min("car_model").alias("model_id"),
            count_distinct(struct("car_model")).alias("n_variants"),
        )
        .where(col("n_variants") == 1)
        .join(models, "model_id", "left_semi")
    )
    is_driving = is_nominal(*SENSORS) & (col("speed") >= MIN_SPEED) & (col("rpm") > 0)
    valid_readings = readings.where(col("car_id").isNotNull() & is_driving)
    sums = (
        F.sum("rpm").alias("rpm"),
        F.sum("speed").alias("speed"),
        count("*").alias("count"),
    )
    gear_totals = materialize(
        valid_readings.groupBy("car_id", "gear").agg(*sums), "gear-totals"
    )
    ratio = (F.sum("rpm") / F.sum("speed")).alias("ratio")
    n_readings = F.sum("count").alias("n_readings")
    ratios = (
        gear_totals.join(resolved_cars, "car_id").groupBy("model_id", "gear").agg(ratio)
    )
    reading_counts = (
        gear_totals.join(resolved_cars, "car_id", "left_anti")
        .groupBy("car_id")
        .agg(n_readings)
    )
    unresolved_cars = reading_counts.where(col("n_readings") >= min_readings)

    points = (
        join_summary(valid_readings, unresolved_cars, ["car_id"], "left_semi")
        .groupBy("car_id", *SENSORS)
        .count()
    )
    mae = F.sum(col("count") * F.abs(col("rpm") - col("speed") * col("ratio"))) / F.sum(
        "count"
    )
    scores = (
        join_summary(points, ratios, ["gear"])
        .groupBy("car_id", "model_id")
        .agg(n_readings, mae.alias("misfit"))
    )
    # Joining on n_readings keeps only models scored on every reading, i.e. those covering all of the car's gears.
    return (
        unresolved_cars.join(scores, ["car_id", "n_readings"], "left")
        .groupBy("car_id", "n_readings")
        .agg(
            min_by("model_id", struct("misfit", "model_id")).alias("model_id"),
            F.min("misfit").alias("misfit"),
        )
    )
