"""A persistent state table keyed by car, whose update cost scales with the number of cars in each batch."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import broadcast, col, desc, lit, rank
from pyspark.sql.types import LongType, StructField, StructType

from roadpulse.sources.files import Files
from roadpulse.sources.versioned import VersionedTable
from roadpulse.streaming.runner import BatchId

# Folder count that triggers compaction of similarly sized folders.
MAX_FOLDERS = 16
# Maximum number of car IDs to broadcast in a lookup. Larger lookups fall back to a shuffle join.
MAX_BROADCAST_CARS = 1_000_000


class CarTable:
    """A merge-on-read table with any number of rows per ``car_id``. Null is treated as a regular key.

    An update appends new rows for the changed cars, and each car's latest update supersedes its earlier ones.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._table = VersionedTable(
            spark, path, StructType([*fields, StructField("_update", LongType())])
        )
        self._files = Files(spark, path)

    def has(self, batch_id: BatchId) -> bool:
        """Return whether the batch's update has already been committed."""
        return batch_id.is_in(self._table.snapshot())

    def read(self) -> DataFrame:
        return _filter_latest_updates(self._table.read()).drop("_update")

    def of_cars_in(self, df: DataFrame) -> DataFrame:
        """Return the current rows for the cars in ``df``."""
        snapshot = self._table.snapshot()
        stored = snapshot.read()
        car_ids = df.select(col("car_id").alias("_wanted")).distinct()
        if snapshot.folders:
            car_ids = (
                broadcast(car_ids) if car_ids.count() <= MAX_BROADCAST_CARS else car_ids
            )
            stored = _filter_latest_updates(
                stored.join(
                    car_ids, col("car_id").eqNullSafe(col("_wanted")), "left_semi"
                )
            )
        return stored.drop("_update")

    def update(self, df: DataFrame, batch_id: BatchId) -> None:
        """Atomically replace all rows for the cars in ``df``."""
        self._merge_small_folders()
        version = lit(self._table.snapshot().version).cast("long")
        self._table.commit(
            self._table.stage(df.withColumn("_update", version)), notes=batch_id.note
        )

    def _merge_small_folders(self) -> None:
        """Compact folders of similar size (size-tiered compaction), so large folders are rarely rewritten."""
        snapshot = self._table.snapshot()
        if len(snapshot.folders) < MAX_FOLDERS:
            return
        small_folders, total_size = set(), 0
        for size, folder in sorted(
            (self._files.size(f"{self._table.path}/{name}"), name)
            for name in snapshot.folders
        ):
            if len(small_folders) >= 2 and size > 2 * total_size:
                break
            small_folders.add(folder)
            total_size += size
        to_compact = snapshot.where(small_folders.__contains__)
        self._table.commit(
            self._table.stage(_filter_latest_updates(to_compact.read())),
            replacing=to_compact,
        )


def _filter_latest_updates(df: DataFrame) -> DataFrame:
    update_rank = rank().over(Window.partitionBy("car_id").orderBy(desc("_update")))
    return df.withColumn("_age", update_rank).where(col("_age") == 1).drop("_age")
