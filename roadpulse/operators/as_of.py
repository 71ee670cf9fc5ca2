"""Point-in-time (as-of) joins between readings and the car registry.

A range join would pair each reading with every change to its car. Instead, readings and change timestamps are
unioned and sorted per car and time slice, so the cost scales with the sum of their row counts, not the product.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    sequence,
    spark_partition_id,
)

from roadpulse import schemas
from roadpulse.operators.enrichment import with_expected_gear
from roadpulse.operators.joins import join_summary
from roadpulse.operators.registry import Dimensions, get_latest_changes
from roadpulse.operators.timeline import filter_with_car_and_time, time_slice
from roadpulse.sources.workspace import materialize

ROWS_PER_SALT_BUCKET = 500_000

_SLICE_KEYS = ["car_id", "slice"]


def enrich_as_of(
    readings: DataFrame, dimensions: Dimensions, changes: DataFrame
) -> DataFrame:
    """Enrich readings with their car's registry record as of ``event_time``.

    ``valid_from`` is the time of the change that created the record, or null before the car's first change.
    Readings sent while the car was unregistered are dropped.
    """
    matched = with_car_as_of(
        filter_with_car_and_time(readings).select(schemas.READING.names),
        dimensions.cars,
        changes,
    )
    enriched = with_expected_gear(dimensions.with_names(matched))
    return enriched.select(*schemas.ENRICHED_READING.names, "valid_from")


def with_car_as_of(
    df: DataFrame, cars: DataFrame, changes: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each row to its car's registry records as of ``event_time`` and add ``valid_from``."""
    upserts = get_latest_changes(changes, per=["car_id", "changed_at"]).where(
        ~col("removed")
    )
    versions = upserts.select(
        *schemas.CAR.names, col("changed_at").alias("valid_from")
    ).unionByName(cars, allowMissingColumns=True)
    return join_summary(
        with_last_edit_time(df, changes),
        versions,
        ["car_id", "valid_from"],
        how,
        null_safe=True,
    )


def with_last_edit_time(
    readings: DataFrame, changes: DataFrame, rows_per_lane: int = ROWS_PER_SALT_BUCKET
) -> DataFrame:
    """Add ``valid_from``, the time of the car's latest registry change at or before ``event_time``.

    Skewed slices with more than ``rows_per_lane`` readings are salted, and their changes are replicated to
    every salt bucket (the ``lane`` column).
    """
    sliced = readings.withColumn("slice", time_slice("event_time"))
    edits = changes.select(
        "car_id", time_slice("changed_at").alias("slice"), "changed_at"
    ).distinct()
    bucket_counts = sliced.groupBy(*_SLICE_KEYS).agg(
        ceil(count("*") / rows_per_lane).alias("n_lanes")
    )
    slices = materialize(bucket_counts, "slices-in-use")
    markers = edits.unionByName(_get_last_edit_before_slices(slices, edits)).withColumn(
        "event_time", col("changed_at")
    )

    skewed = materialize(slices.where(col("n_lanes") > 1), "crowded-slices")
    n_buckets = coalesce("n_lanes", lit(1))
    salted = sliced.join(skewed, _SLICE_KEYS, "left").withColumn(
        "lane", spark_partition_id() % n_buckets
    )
    replicated = markers.join(skewed, _SLICE_KEYS, "left").withColumn(
        "lane", explode(sequence(lit(0), n_buckets - 1))
    )

    running_window = (
        Window.partitionBy(*_SLICE_KEYS, "lane")
        .orderBy("event_time", asc_nulls_last("changed_at"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        salted.unionByName(replicated, allowMissingColumns=True)
        .withColumn("valid_from", F.max("changed_at").over(running_window))
        .where(col("changed_at").isNull())
        .select(*readings.columns, "valid_from")
    )


def _get_last_edit_before_slices(slices: DataFrame, edits: DataFrame) -> DataFrame:
    """Return the time of the latest registry change before each of a car's non-empty time slices."""
    preceding_window = (
        Window.partitionBy("car_id")
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        edits.unionByName(slices.select(_SLICE_KEYS), allowMissingColumns=True)
        .groupBy(*_SLICE_KEYS)
        .agg(F.max("changed_at").alias("last_edit"))
        .select(
            *_SLICE_KEYS, F.max("last_edit").over(preceding_window).alias("changed_at")
        )
        .where(col("changed_at").isNotNull())
    )
