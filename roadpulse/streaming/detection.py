"""Stateless detection that processes each micro-batch independently.

Windows are truncated at batch boundaries, so the detected anomalies depend on how readings are batched. See
``roadpulse.streaming.windows`` for detection that spans batches.
"""

from collections.abc import Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import DataStreamWriter

from roadpulse import schemas
from roadpulse.functions.rules import (
    STANDARD_ALERTS,
    STANDARD_ANOMALIES,
    AlertRule,
    AnomalyRule,
)
from roadpulse.operators.detection import (
    Predecessor,
    find_anomalies,
    filter_threshold_alerts,
)
from roadpulse.operators.messages import to_alert_messages, to_anomaly_messages
from roadpulse.operators.ordering import sort_with_salt
from roadpulse.session import preferring
from roadpulse.sources.tables import BatchFolder
from roadpulse.sources.topics import Topic
from roadpulse.streaming.runner import BatchId, cached, foreach_batch

ALERT_ORDER = ("car_id", "event_time")

# A cached batch is read only twice, so compression is not worth the overhead.
_UNCOMPRESSED_CACHE_SETTINGS = {"spark.sql.inMemoryColumnarStorage.compressed": "false"}


def detection_writer(
    enriched: DataFrame,
    alert_topic: Topic,
    anomaly_topic: Topic,
    predecessor_mode: Predecessor = Predecessor.FLEET_ORDER,
    alert_rule: AlertRule = STANDARD_ALERTS,
    anomaly_rule: AnomalyRule = STANDARD_ANOMALIES,
) -> DataStreamWriter:
    """Publish to the alert and anomaly topics from a single read of the enriched readings.

    If the stream stops between the two writes, the topic that already has the batch skips it on retry.
    """

    def detect(batch: DataFrame, batch_id: BatchId) -> None:
        with preferring(batch.sparkSession, _UNCOMPRESSED_CACHE_SETTINGS), cached(
            batch
        ), ExitStack() as stack:
            alert_topic.publish(
                to_alert_messages(filter_threshold_alerts(batch, alert_rule)),
                batch_id.name,
            )
            anomalies = find_anomalies(
                batch,
                predecessor_mode,
                anomaly_rule,
                hold=lambda df: stack.enter_context(cached(df)),
            )
            anomaly_topic.publish(to_anomaly_messages(anomalies), batch_id.name)

    # Only alerts need their string columns, so null them out for all other readings before caching.
    string_cols = {
        name: when(alert_rule.fires(), col(name))
        for name, dtype in enriched.dtypes
        if dtype == "string"
    }
    return foreach_batch(enriched.withColumns(string_cols), detect)


def detection_debug_writer(
    enriched: DataFrame,
    predecessor_mode: Predecessor = Predecessor.FLEET_ORDER,
    alert_rule: AlertRule = STANDARD_ALERTS,
    anomaly_rule: AnomalyRule = STANDARD_ANOMALIES,
) -> DataStreamWriter:
    """Print the first readings, alerts and anomalies of each batch instead of publishing them."""

    def show_batch(batch: DataFrame, batch_id: BatchId) -> None:
        with cached(batch):
            sections = {
                "readings": batch.orderBy(*ALERT_ORDER),
                "alerts": filter_threshold_alerts(batch, alert_rule).orderBy(
                    *ALERT_ORDER
                ),
                "anomalies": find_anomalies(
                    batch, predecessor_mode, anomaly_rule
                ).orderBy("car_id", "window_start"),
            }
            for title, df in sections.items():
                print(f"Batch {batch_id.number}: {title}")
                df.show(truncate=False)

    return foreach_batch(enriched, show_batch)


def alert_writer(
    enriched: DataFrame, output: BatchFolder, rule: AlertRule = STANDARD_ALERTS
) -> DataStreamWriter:
    """Write each batch's alerts as typed rows, sorted by car and event time."""

    def write_sorted(alerts: DataFrame, batch_id: BatchId) -> None:
        # Sorting samples its input first, so cache the batch to avoid decoding it twice.
        with cached(alerts):
            output.write(sort_with_salt(alerts, ALERT_ORDER), batch_id.name)

    return foreach_batch(filter_threshold_alerts(enriched, rule), write_sorted)


def batch_anomaly_writer(
    readings: DataFrame,
    output: BatchFolder,
    predecessor_mode: Predecessor = Predecessor.FLEET_ORDER,
    rule: AnomalyRule = STANDARD_ANOMALIES,
    within: Sequence[str] = (),
) -> DataStreamWriter:
    """Write each batch's anomalies as typed rows. ``within`` is passed through to ``find_anomalies``."""

    def detect(batch: DataFrame, batch_id: BatchId) -> None:
        output.write(
            find_anomalies(batch, predecessor_mode, rule, within=within), batch_id.name
        )

    return foreach_batch(
        readings.select(*within, "car_id", "event_time", *schemas.SENSORS), detect
    )
