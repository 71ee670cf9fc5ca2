"""Dimension lookups, change log processing and SCD Type 2 history for the car registry."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, struct

from roadpulse import schemas
from roadpulse.operators.joins import join_summary
from roadpulse.operators.ordering import with_previous
from roadpulse.operators.timeline import time_slice


@dataclass(frozen=True)
class Dimensions:
    """The car dimension, which has no duplicate rows, and the model and color lookup tables.

    Joins to these tables use no broadcast hint. Spark broadcasts any side whose measured size is small enough,
    which always includes the lookup tables, and shuffles the car dimension once it exceeds the threshold.
    """

    cars: DataFrame
    models: DataFrame
    colors: DataFrame

    def with_names(self, df: DataFrame) -> DataFrame:
        """Resolve ``car_model`` and ``color_id`` to names, dropping rows with an unknown model or color."""
        models = self.models.withColumnsRenamed(
            {"car_brand": "brand_name", "car_model": "model_name"}
        )
        with_model = df.withColumnRenamed("car_model", "model_id").join(
            models, "model_id"
        )
        return with_model.join(self.colors, "color_id")

    def catalog(self) -> DataFrame:
        """Return all car rows with a known model and color, including brand, model and color names."""
        return self.with_names(self.cars).select(
            "car_id",
            "driver_id",
            "model_id",
            "color_id",
            "brand_name",
            "model_name",
            "color_name",
        )


def with_model_id(df: DataFrame, cars: DataFrame) -> DataFrame:
    """Join each row to every distinct ``model_id`` registered for its car, dropping rows with no match."""
    models = cars.where(col("car_model").isNotNull()).select(
        "car_id", col("car_model").alias("model_id")
    )
    return df.join(models.distinct(), "car_id")


def get_latest_changes(
    changes: DataFrame, per: Sequence[str] = ("car_id",)
) -> DataFrame:
    """Return the latest change per group by ``changed_at``, breaking ties by the highest ``change_id``."""
    by_precedence = struct("changed_at", "change_id", *schemas.CAR.names, "removed")
    return (
        changes.groupBy(*per).agg(F.max(by_precedence).alias("last")).select("last.*")
    )


def apply_changes(cars: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply each car's latest change to the car dimension as an upsert or a delete."""
    unchanged = join_summary(
        cars, changes.select("car_id").distinct(), ["car_id"], "left_anti"
    )
    upserts = get_latest_changes(changes).where(~col("removed"))
    return unchanged.unionByName(upserts.select(schemas.CAR.names))


def get_deleted_car_ids(changes: DataFrame) -> DataFrame:
    """Return the ids of cars whose latest change is a delete."""
    return get_latest_changes(changes).where("removed").select("car_id")


def build_scd2_history(cars: DataFrame, changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each car, with versions valid over ``[valid_from, valid_to)``.

    Rows from ``cars`` have a null (unbounded) ``valid_from``. Each change closes the car's current versions and,
    unless it is a delete, starts a new one. ``valid_to`` is null for current versions.
    """
    changed_versions = with_previous(
        get_latest_changes(changes, per=["car_id", "changed_at"]).withColumnRenamed(
            "changed_at", "valid_from"
        ),
        levels=[["car_id", time_slice("valid_from")], ["car_id"]],
        order=[desc("valid_from")],
        columns={"valid_to": "valid_from"},
        keep=~col("removed"),
    )
    first_changes = changes.groupBy("car_id").agg(F.min("changed_at").alias("valid_to"))
    initial_versions = join_summary(cars, first_changes, ["car_id"], "left")
    versions = changed_versions.unionByName(initial_versions, allowMissingColumns=True)
    return versions.select(*schemas.CAR.names, "valid_from", "valid_to")
