"""Tests for rerunning the built-in jobs in the same job folder after a failure or with new input."""

import shutil
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from roadpulse.maintenance.archive import ErasureIncomplete
from roadpulse.plans import anomalies, archive, chain, enrichment, ingestion
from roadpulse.sources.dimensions import DimensionStore
from roadpulse.sources.files import Files
from roadpulse.sources.tables import TABLE_SCHEMAS
from roadpulse.sources.topics import FolderTopic
from roadpulse.sources.versioned import VersionedTable
from tests.awkward import COLORS, DAY, MODELS
from tests.builders import (
    Inbox,
    at,
    make_car,
    make_car_change,
    make_reading,
    make_topic_record,
    collect_sorted_rows,
    write_tables,
)
from tests.faults import stops_at

JOBS_ON_READINGS = [
    ingestion.sensor_publish,
    chain.telemetry_end_to_end,
    chain.live_concurrent_run,
    archive.daily_totals_incremental,
    anomalies.anomalies_per_batch_stream,
    anomalies.closed_window_averages_stream,
    anomalies.anomalies_stateful_stream,
]


def set_up_incremental_table(
    folder: Path, table_name: str, **tables: list[dict]
) -> tuple[Inbox, str, str]:
    """Write the input tables and return the appendable table, the data directory and the job folder."""
    data_dir = write_tables(
        folder / "tables",
        cars=[make_car(1)],
        car_models=MODELS,
        car_colors=COLORS,
        **tables,
    )
    Path(data_dir, f"{table_name}.parquet").unlink()
    return (
        Inbox(Path(data_dir, f"{table_name}.parquet"), TABLE_SCHEMAS[table_name]),
        data_dir,
        str(folder / "job"),
    )


@pytest.fixture(scope="module")
def reruns(spark, tmp_path_factory):
    """Map each job to a future of its results after day one, day two, a rerun, and a fresh run over both days."""

    def run_repeatedly(job, folder):
        readings, data_dir, job_folder = set_up_incremental_table(
            folder, "sensor_readings"
        )
        results = []
        for day_start in (0, DAY):
            readings.add(
                make_reading(1, day_start),
                make_reading(1, day_start + 20, 150),
                make_reading(1, day_start + 60, 150),
            )
            results.append(collect_sorted_rows(job(spark, data_dir, job_folder)))
        return (
            *results,
            collect_sorted_rows(job(spark, data_dir, job_folder)),
            collect_sorted_rows(job(spark, data_dir)),
        )

    with ThreadPoolExecutor(max_workers=5) as pool:
        return {
            job: pool.submit(run_repeatedly, job, tmp_path_factory.mktemp("rerun"))
            for job in JOBS_ON_READINGS
        }


@pytest.mark.parametrize("job", JOBS_ON_READINGS, ids=lambda job: job.__name__)
def test_reruns_are_incremental_and_idempotent(reruns, job):
    first, second, third, fresh = reruns[job].result()
    assert first != second == third == fresh


def test_live_run_publishes_anomalies_within_each_delivery(reruns):
    anomaly_times = [
        row[3]
        for row in reruns[chain.live_concurrent_run].result()[-1]
        if row[0] == "anomaly-alerts"
    ]
    assert anomaly_times == [at(11), at(DAY + 11)]


def test_rows_added_to_processed_day_are_counted_once(spark, tmp_path):
    for n_copies in (1, 3, 3):
        data_dir = write_tables(
            tmp_path / "tables", sensor_readings=[make_reading(1, 0)] * n_copies
        )
        totals = archive.daily_totals_incremental(
            spark, data_dir, str(tmp_path / "job")
        )
        assert collect_sorted_rows(totals, "car_id", "n_readings") == [(1, n_copies)]


def test_alert_is_confirmed_against_baseline_from_previous_run(spark, tmp_path):
    readings, *folders = set_up_incremental_table(tmp_path, "sensor_readings")
    confirmed_alerts = [(at(20), at(11), 150)]
    for reading, expected in (
        (make_reading(1, 0), []),
        (make_reading(1, 20, 150), confirmed_alerts),
        (make_reading(1, 21), confirmed_alerts),
    ):
        readings.add(reading)
        result = anomalies.confirmed_alerts_stream(spark, *folders)
        assert (
            collect_sorted_rows(result, "event_time", "window_start", "avg_speed")
            == expected
        )


def test_late_readings_confirm_same_alerts_as_on_time_readings(spark, tmp_path):
    readings, data_dir, job_folder = set_up_incremental_table(
        tmp_path, "sensor_readings"
    )
    # Car 1's alert and car 2's low-speed baseline arrive late. Car 3 has a constant high speed, so no anomaly.
    on_time = [
        make_reading(1, 0),
        make_reading(2, 5000, 150),
        make_reading(3, 0, 150),
        *(make_reading(car_id, DAY) for car_id in (1, 2, 3)),
    ]
    late = [
        make_reading(1, 2000, 150),
        make_reading(2, 2000),
        make_reading(3, 2000, 150),
    ]
    for batch in on_time, late:
        readings.add(*batch)
        result = anomalies.confirmed_alerts_stream(spark, data_dir, job_folder)
    assert collect_sorted_rows(result, "car_id", "window_start") == [
        (1, at(1991)),
        (2, at(4991)),
    ]
    assert collect_sorted_rows(result) == collect_sorted_rows(
        anomalies.confirmed_alerts_stream(spark, data_dir)
    )


@pytest.mark.parametrize(
    "stop",
    [
        (FolderTopic, "publish"),
        (Files, "write_text"),
        (DimensionStore, "_write_cars", 2),
        (FolderTopic, "publish", 2),
    ],
    ids=["first run", "after the first run", "merge", "second run"],
)
def test_enrichment_with_refresh_recovers_from_each_failure_point(
    spark, tmp_path, stop
):
    topic, *folders = set_up_incremental_table(
        tmp_path,
        "sensor_messages",
        car_changes=[make_car_change(1, 0, 1, driver_id=777)],
    )
    topic.add(
        make_topic_record(0, make_reading(1, 0)),
        make_topic_record(1, make_reading(1, DAY), second=DAY),
    )
    with stops_at(*stop):
        enrichment.enrichment_restart_after_refresh(spark, *folders)
    enriched = enrichment.enrichment_restart_after_refresh(spark, *folders)
    assert collect_sorted_rows(enriched, "msg_offset", "run_number", "driver_id") == [
        (0, 1, 100),
        (1, 2, 777),
    ]


def test_each_stale_message_gets_one_correction_referencing_its_offset(spark, tmp_path):
    topic, data_dir, job_folder = set_up_incremental_table(
        tmp_path, "enriched_messages"
    )
    for offsets, n_corrections in ([0], 1), ([1, 2], 3), ([], 3):
        topic.add(
            *(
                make_topic_record(offset, make_reading(1, 0) | {"driver_id": 5})
                for offset in offsets
            )
        )
        corrections = enrichment.stale_enrichment_repair(spark, data_dir, job_folder)
        assert collect_sorted_rows(corrections, "msg_offset", "driver_id") == [
            (offset, 100) for offset in range(n_corrections)
        ]
        assert (
            FolderTopic(f"{job_folder}/corrections").read(spark).count()
            == n_corrections
        )


def test_interrupted_purge_fails_until_reported_folders_are_deleted(spark, tmp_path):
    readings, *folders = set_up_incremental_table(
        tmp_path,
        "sensor_readings",
        car_changes=[make_car_change(1, 0, 1, removed=True)],
    )
    readings.add(make_reading(1, 0), make_reading(2, 0), make_reading(2, DAY))
    with stops_at(VersionedTable, "commit", call=2):
        archive.removed_car_purge(spark, *folders)
    partial_write_dir = tmp_path / "job" / "archive" / "write-killed" / "_temporary"
    partial_write_dir.mkdir(parents=True)

    def read_car_ids_on_disk():
        files = (tmp_path / "job").rglob("*.parquet")
        return {
            row["car_id"]
            for file in files
            for row in pq.ParquetFile(file).read().to_pylist()
        }

    with pytest.raises(ErasureIncomplete) as exc_info:
        archive.removed_car_purge(spark, *folders)
    assert read_car_ids_on_disk() == {1, 2}
    assert len(exc_info.value.folders) == 2 and str(partial_write_dir) in str(
        exc_info.value
    )
    for folder in exc_info.value.folders:
        shutil.rmtree(folder)
    assert collect_sorted_rows(
        archive.removed_car_purge(spark, *folders), "n_after"
    ) == [(1,), (1,)]
    assert read_car_ids_on_disk() == {2}


def test_rekeyed_topic_offsets_stay_contiguous_after_failure(spark, tmp_path):
    topic, *folders = set_up_incremental_table(tmp_path, "sensor_messages")
    topic.add(
        make_topic_record(7, make_reading(33, 0), second=5),
        make_topic_record(8, make_reading(1, 0)),
    )
    with stops_at(VersionedTable, "commit"):
        ingestion.topic_rekey_stream(spark, *folders)
    topic.add(make_topic_record(9, make_reading(-31, 0)))
    rekeyed = ingestion.topic_rekey_stream(spark, *folders)
    assert collect_sorted_rows(
        rekeyed, "msg_partition", "msg_offset", "source_offset"
    ) == [(1, 0, 8), (1, 1, 7), (1, 2, 9)]
