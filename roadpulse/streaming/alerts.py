"""Streams that reduce alert volume: dashboard counts and rate-limited notifications."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import DataStreamWriter

from roadpulse.functions.clock import MINUTE, period_start
from roadpulse.functions.rules import STANDARD_ALERTS, AlertRule
from roadpulse.operators import cooldown
from roadpulse.operators.detection import filter_threshold_alerts
from roadpulse.sources.tables import BatchFolder
from roadpulse.sources.versioned import VersionedTable
from roadpulse.streaming.car_table import CarTable
from roadpulse.streaming.runner import BatchId, cached, foreach_batch

ALERT_COUNTS_SCHEMA = """
    period_start timestamp, brand_name string, color_name string, n_alerts bigint,
    n_speeding bigint, n_over_rev bigint, n_wrong_gear bigint, max_speed int, max_rpm int
"""
NOTIFICATION_SCHEMA = "car_id bigint, notified_at timestamp, n_suppressed bigint"


def alert_count_writer(
    enriched: DataFrame,
    counts_table: VersionedTable,
    rule: AlertRule = STANDARD_ALERTS,
    period_seconds: int = 15 * MINUTE,
) -> DataStreamWriter:
    """Upsert alert counts per period, brand and color into ``counts_table``.

    The table uses ``ALERT_COUNTS_SCHEMA`` and is partitioned by the date of ``period_start``. There is no watermark,
    so late messages are always counted. State grows with the number of periods, brands and colors, not with
    message volume.
    """
    keys = ["period_start", "brand_name", "color_name"]
    running_counts = (
        filter_threshold_alerts(enriched, rule)
        .withColumn("period_start", period_start("event_time", period_seconds))
        .where(col("period_start").isNotNull())
        .groupBy(*keys)
        .agg(
            count("*").alias("n_alerts"),
            *rule.reason_counts(),
            F.max("speed").alias("max_speed"),
            F.max("rpm").alias("max_rpm"),
        )
    )
    # Counts and maxima never decrease, so the greater of the stored and updated values is the current one.
    merge_aggs = [
        F.max(name).alias(name) for name in running_counts.columns if name not in keys
    ]

    def upsert(updates: DataFrame, _: BatchId) -> None:
        with cached(updates):
            snapshot = counts_table.snapshot().holding(counts_table.dates_of(updates))
            merged = (
                updates.unionByName(snapshot.read()).groupBy(*keys).agg(*merge_aggs)
            )
            counts_table.commit(counts_table.stage(merged), replacing=snapshot)

    return foreach_batch(running_counts, upsert).outputMode("update")


def notification_writer(
    alerts: DataFrame,
    output: BatchFolder,
    cooldown_state: CarTable,
    cooldown_seconds: int = MINUTE,
) -> DataStreamWriter:
    """Write at most one notification (``NOTIFICATION_SCHEMA``) per car in any interval of ``cooldown_seconds``.

    ``cooldown_state`` (``cooldown.COOLDOWN_STATE_SCHEMA``) persists each car's last notification across batches and
    restarts, and counts the alerts dropped as late. A stateful operator keyed by car would give the same result, but
    would send all alerts for a hot key through a single task.
    """

    def write_notifications(batch: DataFrame, batch_id: BatchId) -> None:
        if cooldown_state.has(batch_id):
            return
        previous_state = cooldown_state.of_cars_in(batch)
        with cached(
            cooldown.apply_cooldown(batch, previous_state, cooldown_seconds)
        ) as decisions:
            output.write(cooldown.get_notifications(decisions), batch_id.name)
            cooldown_state.update(
                cooldown.update_cooldown_state(batch, decisions, previous_state),
                batch_id,
            )

    return foreach_batch(alerts.select("car_id", "event_time"), write_notifications)
