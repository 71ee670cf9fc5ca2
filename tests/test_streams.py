"""Tests for streams across batches, restarts and failures. Each ``run_available_now`` call restarts from the checkpoint."""

import json

import pyarrow.parquet as pq
import pytest

from roadpulse import schemas
from roadpulse.maintenance.archive import open_archive
from roadpulse.operators.cooldown import COOLDOWN_STATE_SCHEMA
from roadpulse.operators.enrichment import with_expected_gear
from roadpulse.operators.messages import decode
from roadpulse.operators.registry import Dimensions
from roadpulse.sources.deliveries import DailyDeliveries
from roadpulse.sources.files import Files
from roadpulse.sources.tables import BatchFolder
from roadpulse.sources.topics import FolderTopic
from roadpulse.sources.versioned import VersionedTable
from roadpulse.streaming import (
    alerts,
    detection,
    enrichment,
    ingestion,
    sessions,
    windows,
)
from roadpulse.streaming.car_table import CarTable
from roadpulse.streaming.confirmation import join_alerts_to_anomalies
from roadpulse.streaming.runner import (
    STREAM_SETTINGS,
    run_available_now,
    run_available_now_to_folder,
    foreach_batch,
    running,
)
from tests.awkward import COLORS, DAY, MODELS
from tests.builders import (
    Inbox,
    at,
    make_car,
    frame,
    make_reading,
    make_topic_record,
    collect_sorted_rows,
    collect_sorted_values,
)
from tests.faults import stops_at


@pytest.fixture
def inbox(tmp_path):
    return Inbox(tmp_path / "readings")


@pytest.fixture
def records(tmp_path):
    return Inbox(tmp_path / "records", schemas.TOPIC_RECORD)


@pytest.fixture
def resume(spark, tmp_path):
    return lambda writer: run_available_now(spark, writer, f"{tmp_path}/progress")


def make_dimensions(spark, *car_ids):
    cars = frame(spark, [make_car(car_id) for car_id in car_ids], schemas.CAR)
    return Dimensions(
        cars,
        frame(spark, MODELS, schemas.CAR_MODEL),
        frame(spark, COLORS, schemas.CAR_COLOR),
    )


def read_published_values(spark, topic, column):
    return collect_sorted_values(decode(topic.read(spark), schemas.READING), column)


def test_stream_settings_do_not_leak_into_session(spark, inbox, tmp_path):
    run_available_now_to_folder(inbox.stream(spark), f"{tmp_path}/job")
    assert all(spark.conf.get(key, None) is None for key in STREAM_SETTINGS)


def test_each_delivery_is_one_micro_batch_across_restarts(spark, tmp_path):
    readings = frame(
        spark,
        [make_reading(car_id, 0, arrived=car_id // 2 * DAY) for car_id in range(6)],
    )
    batches = []
    for max_deliveries in (1, None):
        deliveries = DailyDeliveries(readings, f"{tmp_path}/deliveries")
        writer = foreach_batch(
            deliveries.stream(),
            lambda batch, _: batches.append(collect_sorted_values(batch, "car_id")),
        )
        with running(spark, writer, f"{tmp_path}/progress") as query:
            deliveries.feed(query, max_deliveries)
    assert batches == [[0, 1], [2, 3], [4, 5]]


def test_enrichment_publishes_no_duplicates_after_failure(
    spark, records, resume, tmp_path
):
    topic = FolderTopic(f"{tmp_path}/enriched")
    writer = enrichment.enrichment_writer(
        records.stream(spark), make_dimensions(spark, 1), topic
    )
    records.add(
        make_topic_record(0, make_reading(1, 0, event_id="a")),
        make_topic_record(1, make_reading(2, 0, event_id="unknown car")),
    )
    with stops_at(FolderTopic, "publish", after=True):
        resume(writer)
    records.add(make_topic_record(2, make_reading(1, 1, event_id="b")))
    resume(writer)
    assert read_published_values(spark, topic, "event_id") == ["a", "b"]
    assert collect_sorted_values(topic.read(spark), "msg_key") == [b"a", b"b"]


def test_detection_publishes_exactly_once_after_failure_between_sinks(
    spark, inbox, resume, tmp_path
):
    alert_topic = FolderTopic(f"{tmp_path}/alerts")
    anomaly_topic = FolderTopic(f"{tmp_path}/anomalies")
    writer = detection.detection_writer(
        with_expected_gear(inbox.stream(spark)), alert_topic, anomaly_topic
    )
    inbox.add(
        make_reading(1, 0), make_reading(1, 20, speed=130, rpm=None, event_id="fast")
    )
    with stops_at(FolderTopic, "publish", call=2):
        resume(writer)
    for _ in range(2):
        resume(writer)
    assert read_published_values(spark, alert_topic, "event_id") == ["fast"]
    ((key, value),) = collect_sorted_rows(
        anomaly_topic.read(spark), "msg_key", "msg_value"
    )
    assert key == b"1_1704067211"
    assert json.loads(value) == {
        "car_id": 1,
        "window_start": "2024-01-01T00:00:11.000Z",
        "window_end": "2024-01-01T00:00:21.000Z",
        "avg_gear": 2,
        "avg_speed": 130,
        "lag_avg_gear": 2,
        "lag_avg_speed": 60,
        "lag_avg_rpm": 2000,
    }


def test_alerts_are_sorted_by_car_and_time_within_batch(spark, inbox, resume, tmp_path):
    inbox.add(
        *(
            make_reading(car_id, second, 150)
            for car_id, second in [(2, 0), (1, 5), (None, 9), (1, 3)]
        )
    )
    resume(
        detection.alert_writer(
            with_expected_gear(inbox.stream(spark)), BatchFolder(f"{tmp_path}/alerts")
        )
    )
    written_rows = [
        row
        for file in sorted(tmp_path.glob("alerts/*/*.parquet"))
        for row in pq.read_table(file).to_pylist()
    ]
    assert [(row["car_id"], row["event_time"].second) for row in written_rows] == [
        (None, 9),
        (1, 3),
        (1, 5),
        (2, 0),
    ]


def test_messages_are_archived_or_quarantined_exactly_once(
    spark, records, resume, tmp_path
):
    archive = open_archive(spark, f"{tmp_path}/archive")
    quarantine = BatchFolder(f"{tmp_path}/quarantine")
    writer = ingestion.archive_writer(records.stream(spark), archive, quarantine)
    # The second payload is deliberately malformed.
    records.add(
        make_topic_record(0, make_reading(1, 0)), make_topic_record(1, b"\xff{")
    )
    with stops_at(BatchFolder, "write"):
        resume(writer)
    resume(writer)
    assert collect_sorted_values(archive.read(), "msg_offset") == [0]
    assert archive.snapshot().dates() == {"2024-01-01"}
    rejected = quarantine.read(spark, ingestion.QUARANTINED_RECORD)
    assert collect_sorted_rows(rejected, "msg_value", "verdict") == [
        (b"\xff{", "unreadable")
    ]


def test_removes_duplicates_regardless_of_lateness(spark, inbox, resume, tmp_path):
    output = VersionedTable(
        spark, f"{tmp_path}/output", schemas.READING, dated_by="event_time"
    )
    first_batch = [
        make_reading(1, 0),
        make_reading(1, 0),
        make_reading(None, None, None, None, None, None),
    ]
    for batch in (
        first_batch,
        [make_reading(1, 400 * DAY)],
        [*first_batch, make_reading(1, 0, speed=61, arrived=500 * DAY)],
    ):
        inbox.add(*batch)
        resume(ingestion.dedup_writer(inbox.stream(spark), output))
    expected = [(None, None), (at(0), 60), (at(0), 61), (at(400 * DAY), 60)]
    assert collect_sorted_rows(output.read(), "event_time", "speed") == expected


def test_older_reading_does_not_overwrite_car_state(spark, records, resume, tmp_path):
    states = BatchFolder(f"{tmp_path}/states")
    writer = enrichment.car_state_writer(records.stream(spark), states)
    records.add(
        make_topic_record(0, make_reading(1, 10, speed=10)),
        make_topic_record(1, make_reading(2, 10, speed=20)),
    )
    with stops_at(BatchFolder, "write", after=True):
        resume(writer)
    records.add(
        make_topic_record(2, make_reading(1, 9, speed=11)),
        make_topic_record(3, make_reading(2, 10, speed=None)),
    )
    resume(writer)
    assert collect_sorted_rows(
        enrichment.read_car_states(spark, states), "car_id", "speed"
    ) == [(1, 10), (2, None)]
    raw_batches = spark.read.parquet(f"{states.path}/batch-*")
    assert (
        collect_sorted_rows(raw_batches, "car_id", "speed")
        == [(1, 10)] * 3 + [(2, None)] + [(2, 20)] * 2
    )


def test_deferred_readings_are_published_once_after_car_is_registered(
    spark, records, resume, tmp_path
):
    topic = FolderTopic(f"{tmp_path}/enriched")
    deferred_store = enrichment.DeferredReadingStore(
        spark, f"{tmp_path}/parking", topic
    )
    records.add(
        *(
            make_topic_record(offset, make_reading(car_id, 0))
            for offset, car_id in enumerate([1, 2, 3, None])
        )
    )
    resume(
        deferred_store.enrichment_writer(
            records.stream(spark), make_dimensions(spark, 1)
        )
    )
    assert collect_sorted_values(deferred_store.parked(), "car_id") == [2, 3]
    assert deferred_store.recovered().isEmpty()
    with stops_at(FolderTopic, "publish"):
        deferred_store.replay(make_dimensions(spark, 1, 2))
    for _ in range(2):
        deferred_store.replay(make_dimensions(spark, 1, 2))
    assert read_published_values(spark, topic, "car_id") == [1, 2]
    assert collect_sorted_values(deferred_store.recovered(), "car_id") == [2]
    assert collect_sorted_values(deferred_store.parked(), "car_id") == [3]


def test_alert_counts_handle_late_and_replayed_batches(spark, resume, tmp_path):
    enriched = Inbox(tmp_path / "enriched", schemas.ENRICHED_READING)
    counts = VersionedTable(
        spark, f"{tmp_path}/counts", alerts.ALERT_COUNTS_SCHEMA, dated_by="period_start"
    )
    writer = alerts.alert_count_writer(enriched.stream(spark), counts)
    enriched.add(make_reading(1, 0, 150), make_reading(1, DAY, 130))
    resume(writer)
    enriched.add(make_reading(2, 899, 140))
    with stops_at(VersionedTable, "commit", after=True):
        resume(writer)
    resume(writer)
    assert collect_sorted_rows(
        counts.read(), "period_start", "n_alerts", "max_speed"
    ) == [(at(0), 2, 150), (at(DAY), 1, 130)]


def test_cooldown_state_persists_across_batches_and_failures(
    spark, inbox, resume, tmp_path
):
    output = BatchFolder(f"{tmp_path}/output")
    cooldown_state = CarTable(spark, f"{tmp_path}/waits", COOLDOWN_STATE_SCHEMA)
    writer = alerts.notification_writer(inbox.stream(spark), output, cooldown_state)
    inbox.add(make_reading(1, 0), make_reading(1, 30))
    with stops_at(VersionedTable, "commit"):
        resume(writer)
    inbox.add(make_reading(1, 59), make_reading(2, 59))
    with stops_at(VersionedTable, "commit", call=2, after=True):
        resume(writer)
    inbox.add(
        make_reading(1, 60),
        make_reading(2, 60),
        make_reading(2, 58),
        make_reading(2, -900),
        make_reading(2, 59),
    )
    resume(writer)
    assert collect_sorted_rows(output.read(spark, alerts.NOTIFICATION_SCHEMA)) == [
        (1, at(0), 0),
        (1, at(60), 2),
        (2, at(59), 0),
    ]
    assert collect_sorted_rows(cooldown_state.read()) == [
        (1, at(60), 0, 0),
        (2, at(59), 1, 2),
    ]


def test_late_reading_updates_only_open_windows(spark, inbox, tmp_path):
    for batch in (
        [make_reading(1, 0, 50), make_reading(2, 15)],
        [make_reading(1, 0, 100), make_reading(2, 60)],
    ):
        inbox.add(*batch)
        closed_windows = run_available_now_to_folder(
            windows.aggregate_closed_windows(inbox.stream(spark)), f"{tmp_path}/job"
        )
    expected = [(at(end), 50 if end <= 5 else 75) for end in range(1, 11)]
    assert (
        collect_sorted_rows(
            closed_windows.where("car_id = 1"), "window_end", "avg_speed"
        )
        == expected
    )
    assert collect_sorted_values(closed_windows.where("car_id = 2"), "window_end") == [
        at(end) for end in range(16, 26)
    ]


def test_closed_window_writer_matches_watermarked_aggregation_despite_failures(
    spark, inbox, resume, tmp_path
):
    output = BatchFolder(f"{tmp_path}/output")
    writer = windows.closed_window_writer(
        inbox.stream(spark), output, f"{tmp_path}/state"
    )
    batches = [
        [
            make_reading(1, 0, 50),
            make_reading(None, 14, None),
            make_reading(2, 15.9),
            make_reading(2, None),
        ],
        [make_reading(1, -5, 70), make_reading(1, -4, 90), make_reading(1, 3, 10)],
        [make_reading(1, 0, 100), make_reading(2, 60)],
    ]
    for batch, fail_after_commit in zip(batches, [False, True, False]):
        inbox.add(*batch)
        with stops_at(VersionedTable, "commit", after=fail_after_commit):
            resume(writer)
        resume(writer)
        expected = run_available_now_to_folder(
            windows.aggregate_closed_windows(inbox.stream(spark)), f"{tmp_path}/job"
        )
        assert collect_sorted_rows(
            output.read(spark, windows.CLOSED_WINDOW)
        ) == collect_sorted_rows(expected)


@pytest.mark.parametrize(("call", "after"), [(1, False), (1, True), (2, True)])
def test_anomaly_detection_restores_previous_window_after_failure(
    spark, inbox, resume, tmp_path, call, after
):
    topic = FolderTopic(f"{tmp_path}/topic")
    writer = windows.continuous_anomaly_writer(
        inbox.stream(spark), topic, f"{tmp_path}/state"
    )
    inbox.add(make_reading(None, 0, 40), make_reading(2, 30))
    resume(writer)
    inbox.add(make_reading(None, 100, 80), make_reading(2, 130))
    with stops_at(VersionedTable, "commit", call, after):
        resume(writer)
    inbox.add(
        make_reading(None, 200, 85), make_reading(None, 300, 100), make_reading(2, 330)
    )
    resume(writer)
    anomalies = collect_sorted_rows(
        decode(topic.read(spark), schemas.ANOMALY),
        "car_id",
        "window_start",
        "avg_speed",
        "lag_avg_speed",
    )
    assert anomalies == [(None, at(91), 80, 40), (None, at(291), 100, 85)]


def test_trip_session_spans_restarts_and_is_emitted_once(spark, inbox, tmp_path):
    def process_batch(*batch):
        inbox.add(*batch)
        trips = run_available_now_to_folder(
            sessions.detect_finished_trips(inbox.stream(spark)), f"{tmp_path}/job"
        )
        return collect_sorted_rows(
            trips, "car_id", "trip_start", "trip_end", "n_readings"
        )

    assert process_batch(make_reading(1, 0)) == []
    assert process_batch(make_reading(1, 300), make_reading(2, 609.9999)) == []
    assert process_batch(make_reading(2, 610)) == [(1, at(0), at(300), 2)]


def test_signal_loss_is_reported_without_further_readings_from_car(
    spark, inbox, tmp_path
):
    def process_batch(*batch):
        inbox.add(*batch)
        return collect_sorted_rows(
            run_available_now_to_folder(
                sessions.find_signal_losses(inbox.stream(spark)), f"{tmp_path}/job"
            )
        )

    assert (
        process_batch(
            make_reading(1, 0, 50),
            make_reading(2, 0, 0),
            make_reading(3, 0, 50),
            make_reading(4, 70),
        )
        == []
    )
    assert process_batch(make_reading(3, 60, None), make_reading(4, 70.001)) == [
        (1, at(0), 50)
    ]


def test_alerts_are_confirmed_regardless_of_stream_arrival_order(
    spark, inbox, resume, tmp_path
):
    def make_anomaly(car_id, start):
        return {
            "car_id": car_id,
            "window_start": at(start),
            "window_end": at(start + 10),
        }

    anomalies = Inbox(tmp_path / "anomalies", schemas.ANOMALY)
    output = BatchFolder(f"{tmp_path}/output")
    confirmed = join_alerts_to_anomalies(inbox.stream(spark), anomalies.stream(spark))
    writer = foreach_batch(
        confirmed, lambda batch, batch_id: output.write(batch, batch_id.name)
    )
    inbox.add(
        make_reading(1, DAY + 4), make_reading(1, DAY + 5), make_reading(3, 9 * DAY)
    )
    anomalies.add(make_anomaly(2, DAY - 5), make_anomaly(3, 9 * DAY))
    resume(writer)
    inbox.add(make_reading(2, DAY - 5), make_reading(2, DAY), make_reading(2, DAY - 6))
    anomalies.add(make_anomaly(1, DAY - 5), make_anomaly(3, 9 * DAY))
    with stops_at(Files, "rename"):
        resume(writer)
    resume(writer)
    expected = [(1, at(DAY + 4)), (2, at(DAY - 5)), (2, at(DAY)), (3, at(9 * DAY))]
    assert (
        collect_sorted_rows(
            output.read(spark, confirmed.schema), "car_id", "event_time"
        )
        == expected
    )
