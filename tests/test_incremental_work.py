"""Tests that incremental processing cost scales with batch size rather than table size."""

import pytest

from roadpulse import schemas
from roadpulse.maintenance.event_archive import EventArchive
from roadpulse.operators.cooldown import COOLDOWN_STATE_SCHEMA
from roadpulse.sources.tables import BatchFolder
from roadpulse.sources.versioned import VersionedTable
from roadpulse.streaming import alerts, car_table, enrichment, ingestion
from roadpulse.streaming.car_table import CarTable
from roadpulse.streaming.confirmation import (
    join_alerts_to_anomalies,
    eager_anomaly_writer,
)
from roadpulse.streaming.runner import (
    BatchId,
    run_available_now,
    run_available_now_to_folder,
    running,
)
from tests.awkward import DAY
from tests.builders import (
    Inbox,
    at,
    frame,
    make_reading,
    make_topic_record,
    collect_sorted_rows,
)
from tests.event_log import event_log
from tests.settings import with_settings

LARGE_INITIAL_BATCH = [
    make_reading(car_id, 0, event_id=f"old {car_id}") for car_id in range(20_000)
]
SMALL_INCREMENTAL_BATCH = [
    make_reading(car_id, DAY, event_id=f"new {car_id}") for car_id in range(10)
]
MAX_INCREMENTAL_ROWS = 1000


@pytest.fixture(autouse=True)
def large_tables_cannot_be_broadcast(spark):
    with with_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "30k"}):
        yield


def car_states(spark, stream, folder):
    return enrichment.car_state_writer(stream, BatchFolder(f"{folder}/states"))


def notifications(spark, stream, folder):
    cooldown_state = CarTable(spark, f"{folder}/waits", COOLDOWN_STATE_SCHEMA)
    return alerts.notification_writer(
        stream, BatchFolder(f"{folder}/output"), cooldown_state
    )


def prompt_anomalies(spark, stream, folder):
    return eager_anomaly_writer(
        stream, BatchFolder(f"{folder}/output"), f"{folder}/state"
    )


@pytest.mark.parametrize("make_writer", [car_states, notifications, prompt_anomalies])
def test_small_batch_does_not_shuffle_or_rewrite_full_state(
    spark, tmp_path, make_writer
):
    uses_topic_records = make_writer is car_states
    source = Inbox(
        tmp_path / "inbox",
        schemas.TOPIC_RECORD if uses_topic_records else schemas.ARCHIVED_READING,
    )
    writer = make_writer(spark, source.stream(spark), tmp_path)

    def process_batch(readings):
        source.add(
            *(
                (
                    make_topic_record(*indexed_reading)
                    for indexed_reading in enumerate(readings)
                )
                if uses_topic_records
                else readings
            )
        )
        run_available_now(spark, writer, f"{tmp_path}/progress")

    process_batch(LARGE_INITIAL_BATCH)
    with event_log(spark, tmp_path) as log:
        process_batch(SMALL_INCREMENTAL_BATCH)
    assert len(SMALL_INCREMENTAL_BATCH) <= log.n_rows_moved() < MAX_INCREMENTAL_ROWS


def test_small_merge_does_not_shuffle_or_rewrite_full_archive(spark, tmp_path):
    archive = EventArchive(spark, f"{tmp_path}/archive")
    archive.load(frame(spark, LARGE_INITIAL_BATCH + SMALL_INCREMENTAL_BATCH[:5]))
    with event_log(spark, tmp_path) as log:
        archive.merge(
            frame(spark, [row | {"speed": 61} for row in SMALL_INCREMENTAL_BATCH])
        )
    assert len(SMALL_INCREMENTAL_BATCH) <= log.n_rows_moved() < MAX_INCREMENTAL_ROWS
    outcome_counts_df = archive.events.read().groupBy("outcome").count()
    assert collect_sorted_rows(outcome_counts_df) == [
        ("inserted", 5),
        ("kept", len(LARGE_INITIAL_BATCH)),
        ("updated", 5),
    ]


def test_deduplication_reads_only_current_batch(spark, tmp_path):
    source = Inbox(tmp_path / "inbox")
    sink = VersionedTable(spark, f"{tmp_path}/output", schemas.READING)
    writer = ingestion.dedup_writer(source.stream(spark), sink)
    with (
        with_settings(spark, {"spark.sql.shuffle.partitions": "1"}),
        event_log(spark, tmp_path) as log,
        running(spark, writer, f"{tmp_path}/progress") as query,
    ):
        for batch_number in range(20):
            source.add(
                *LARGE_INITIAL_BATCH[50 * batch_number : 50 * batch_number + 100]
            )
            query.processAllAvailable()
    assert (log.n_rows_read(), sink.read().count()) == (2000, 1050)


def test_confirmation_join_spreads_skewed_key_across_tasks(spark, tmp_path):
    alert_source = Inbox(tmp_path / "alerts")
    anomaly_source = Inbox(tmp_path / "anomalies", schemas.ANOMALY)
    alert_source.add(*(make_reading(1, 0, speed) for speed in range(121, 521)))
    anomaly_source.add({"car_id": 1, "window_start": at(0), "window_end": at(10)})
    confirmed_df = run_available_now_to_folder(
        join_alerts_to_anomalies(
            alert_source.stream(spark), anomaly_source.stream(spark)
        ),
        f"{tmp_path}/job",
    )
    rows_per_task = [
        row["count"]
        for row in confirmed_df.groupBy("_metadata.file_name").count().collect()
    ]
    assert sum(rows_per_task) == 400 and max(rows_per_task) < 250


def test_car_table_compacts_small_folders_without_rewriting_large_folder(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(car_table, "MAX_FOLDERS", 3)
    monkeypatch.setattr(car_table, "MAX_BROADCAST_CARS", 0)
    table = CarTable(spark, str(tmp_path), schemas.ARCHIVED_READING)
    table.update(frame(spark, LARGE_INITIAL_BATCH), BatchId("stream", 0))
    initial_files = set(table.read().inputFiles())
    for batch_number in range(1, 7):
        updates = [
            make_reading(batch_number, 0, batch_number),
            make_reading(None, 0, batch_number),
            make_reading(None, 1, batch_number),
        ]
        table.update(frame(spark, updates), BatchId("stream", batch_number))
    assert initial_files < set(table.read().inputFiles())
    assert len({file.rpartition("/")[0] for file in table.read().inputFiles()}) <= 3
    lookup_keys_df = frame(
        spark, [make_reading(car_id, 0) for car_id in (None, 0, 1, 6, -1)]
    )
    assert collect_sorted_rows(table.of_cars_in(lookup_keys_df), "car_id", "speed") == [
        (None, 6),
        (None, 6),
        (0, 60),
        (1, 1),
        (6, 6),
    ]
    assert table.read().count() == len(LARGE_INITIAL_BATCH) + 2
