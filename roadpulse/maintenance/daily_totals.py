"""Daily totals per car, updated incrementally with each delivery."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from roadpulse.functions.clock import DAY, period_start, utc_date
from roadpulse.maintenance import tallies
from roadpulse.operators.timeline import filter_with_car_and_time
from roadpulse.sources.versioned import VersionedTable

_STORED_SCHEMA = f"car_id bigint, day_start timestamp, {tallies.SCHEMA}, n_deliveries bigint, last_delivery date"
_KEYS = ["car_id", "day_start"]


class DailyTotals:
    """The daily totals table at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = VersionedTable(spark, path, _STORED_SCHEMA, dated_by="day_start")

    def add_delivery(
        self, delivery_date: date, readings: DataFrame, delivery_id: str | None = None
    ) -> None:
        """Merge a delivery into the totals for its event dates, however late the readings arrive.

        Idempotent: ``delivery_id`` (by default the delivery date) is recorded in the same commit, so replays are no-ops.
        """
        delivery_id = delivery_id or delivery_date.isoformat()
        snapshot = self._table.snapshot()
        processed_ids = snapshot.notes.get("deliveries", [])
        if delivery_id in processed_ids:
            return
        by_day = filter_with_car_and_time(readings).withColumn(
            "day_start", period_start("event_time", DAY)
        )
        affected = snapshot.holding(self._table.dates_of(by_day))
        totals = (
            tallies.aggregate_readings(by_day, _KEYS)
            .withColumns({"n_deliveries": lit(1), "last_delivery": lit(delivery_date)})
            .unionByName(affected.read())
            .groupBy(*_KEYS)
            .agg(
                *tallies.merge_aggregates(),
                F.sum("n_deliveries").alias("n_deliveries"),
                F.max("last_delivery").alias("last_delivery"),
            )
        )
        metadata = {"deliveries": [*processed_ids, delivery_id]}
        self._table.commit(
            self._table.stage(totals), replacing=affected, notes=metadata
        )

    def read(self) -> DataFrame:
        """Return one row per car and UTC event date."""
        return self._table.read().select(
            "car_id",
            utc_date("day_start").alias("event_date"),
            "n_readings",
            "n_alerts",
            tallies.average("speed"),
            "max_speed",
            "n_deliveries",
            "last_delivery",
        )
