"""Tests that table maintenance jobs are safe to rerun after an interruption at any point."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, timestamp_seconds

from roadpulse import schemas
from roadpulse.maintenance import archive
from roadpulse.maintenance.daily_totals import DailyTotals
from roadpulse.maintenance.event_archive import EventArchive
from roadpulse.sources.versioned import NULL_DATE_PARTITION, VersionedTable
from tests.awkward import DAY
from tests.builders import (
    at,
    make_car_change,
    frame,
    make_reading,
    collect_sorted_rows,
    collect_sorted_values,
)
from tests.faults import stops_at


@pytest.fixture
def table(spark, tmp_path):
    return archive.open_archive(spark, f"{tmp_path}/archive")


@pytest.fixture
def summaries(spark, tmp_path):
    return archive.open_summaries(spark, f"{tmp_path}/summaries")


def test_compaction_writes_one_file_per_date_and_preserves_rows(spark, table):
    rows = [make_reading(1, hour * 3600) for hour in range(20, 28)] + [
        make_reading(1, None),
        make_reading(2, 0, arrived=DAY),
    ] * 2
    readings_df = frame(spark, rows)
    archive.append_hourly(table, readings_df)
    with stops_at(VersionedTable, "commit"):
        archive.compact(table)
    assert collect_sorted_rows(
        table.read(), *readings_df.columns
    ) == collect_sorted_rows(readings_df)

    archive.compact(table)
    compacted_snapshot = table.snapshot()
    assert compacted_snapshot.dates() == {
        "2024-01-01",
        "2024-01-02",
        NULL_DATE_PARTITION,
    }
    assert len(compacted_snapshot.read().inputFiles()) == 3
    assert collect_sorted_rows(
        compacted_snapshot.read(), *readings_df.columns
    ) == collect_sorted_rows(readings_df)
    archive.compact(table)
    assert table.snapshot() == compacted_snapshot


def test_compaction_rewrites_only_partitions_with_new_files(spark, table):
    archive.append(table, frame(spark, [make_reading(1, 0), make_reading(1, DAY)]))
    archive.compact(table)
    first_day_folders = table.snapshot().holding(["2024-01-01"]).folders
    archive.append(table, frame(spark, [make_reading(2, DAY)]))
    archive.compact(table)
    assert table.snapshot().holding(["2024-01-01"]).folders == first_day_folders
    assert (len(table.read().inputFiles()), table.read().count()) == (2, 3)


def test_compaction_preserves_topic_partition_and_offset(spark, table):
    streamed_df = frame(
        spark,
        [make_reading(1, 0) | {"msg_partition": 2, "msg_offset": 3}],
        schemas.ARCHIVED_RECORD,
    )
    archive.append(table, streamed_df)
    archive.compact(table)
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(streamed_df)


def test_compaction_aborts_on_row_count_mismatch(spark, table, monkeypatch):
    archive.append(table, frame(spark, [make_reading(1, 0), make_reading(2, 0)]))
    original_stage = table.stage
    monkeypatch.setattr(
        table,
        "stage",
        lambda df, **options: original_stage(df.where("car_id = 1"), **options),
    )
    with pytest.raises(RuntimeError, match="read 2 rows but wrote 1"):
        archive.compact(table)
    assert table.read().count() == 2


@pytest.mark.parametrize("add", [archive.append, archive.append_hourly])
@pytest.mark.parametrize("commit", [1, 2])
def test_retention_counts_each_reading_exactly_once_after_interruption(
    spark, table, summaries, add, commit
):
    rows = [
        make_reading(1, 0, 10),
        make_reading(1, 59, 130),
        make_reading(2, DAY, arrived=3 * DAY),
        make_reading(3, None),
    ]
    add(table, frame(spark, rows))
    with stops_at(VersionedTable, "commit", call=commit):
        archive.expire(table, summaries)
    assert table.read().count() == 4
    for _ in range(2):
        archive.expire(table, summaries)
    assert collect_sorted_values(table.read(), "car_id") == [2, 3]
    assert collect_sorted_rows(archive.read_minute_summaries(summaries)) == [
        (1, at(0), 2, 2, 70, 130, 2000, 2000)
    ]


def test_late_readings_for_expired_date_are_added_to_summaries(spark, table, summaries):
    for speed in (60, 80):
        archive.append(table, frame(spark, [make_reading(1, 0, speed)]))
        archive.expire(table, summaries, today=date(2024, 1, 4))
    assert collect_sorted_rows(
        archive.read_minute_summaries(summaries), "n_readings", "avg_speed"
    ) == [(2, 70)]
    assert table.read().isEmpty()


def test_reading_with_far_future_event_time_does_not_expire(spark, table, summaries):
    archive.append(
        table,
        frame(spark, [make_reading(1, 0)]).withColumn(
            "event_time", timestamp_seconds(lit(10**12))
        ),
    )
    archive.expire(table, summaries)
    assert table.read().count() == 1


def test_purge_physically_deletes_readings(spark, table, tmp_path):
    archive.append(
        table,
        frame(
            spark,
            [
                make_reading(car_id, second)
                for car_id in (1, 2, None)
                for second in (0, None)
            ],
        ),
    )
    changes_df = frame(
        spark,
        [
            make_car_change(1, 0, 1, True),
            make_car_change(3, 0, 2, True),
            make_car_change(2, 1, 2),
        ],
        schemas.CAR_CHANGE,
    )
    assert collect_sorted_rows(archive.purge_departed(table, changes_df)) == [
        (date(2024, 1, 1), 6, 2, 1, 4)
    ]
    rows_on_disk = [
        row
        for file in tmp_path.rglob("*.parquet")
        for row in pq.ParquetFile(file).read().to_pylist()
    ]
    assert {row["car_id"] for row in rows_on_disk} == {2, None}
    assert collect_sorted_rows(archive.purge_departed(table, changes_df)) == [
        (date(2024, 1, 1), 4, 0, 0, 4)
    ]


@pytest.mark.parametrize("commit", [1, 2])
def test_interrupted_merge_can_be_retried(spark, tmp_path, commit):
    event_archive = EventArchive(spark, str(tmp_path))
    event_archive.load(
        frame(
            spark,
            [
                make_reading(1, 0, event_id=event_id)
                for event_id in ("moved", "same", "stale", None)
            ],
        )
    )
    incoming_rows = [
        make_reading(1, DAY, event_id="moved"),
        make_reading(1, 0, event_id="same"),
        make_reading(1, 5, event_id="stale", arrived=-1),
        make_reading(1, 2 * DAY, event_id="new"),
        make_reading(2, 0, event_id=None),
    ]
    with stops_at(VersionedTable, "commit", call=commit):
        event_archive.merge(frame(spark, incoming_rows))
    event_archive.merge(frame(spark, incoming_rows))
    merged_snapshot = event_archive.events.snapshot()
    event_archive.merge(frame(spark, incoming_rows))

    assert event_archive.events.snapshot().folders == merged_snapshot.folders
    assert collect_sorted_rows(
        merged_snapshot.read(), "event_id", "event_time", "outcome"
    ) == [
        ("moved", at(DAY), "updated"),
        ("new", at(2 * DAY), "inserted"),
        ("same", at(0), "kept"),
        ("stale", at(0), "kept"),
    ]
    assert collect_sorted_values(event_archive.set_aside.read(), "car_id") == [1, 2]


def test_daily_batch_is_applied_exactly_once_and_updates_earlier_dates(spark, tmp_path):
    first_batch = date(2024, 1, 1), frame(spark, [make_reading(1, 0, 60)])
    second_batch = date(2024, 1, 2), frame(
        spark, [make_reading(1, 1, 80), make_reading(1, DAY, None)]
    )
    DailyTotals(spark, str(tmp_path)).add_delivery(*first_batch)
    totals = DailyTotals(spark, str(tmp_path))
    with stops_at(VersionedTable, "commit"):
        totals.add_delivery(*second_batch)
    for batch in (first_batch, second_batch, second_batch):
        totals.add_delivery(*batch)
    assert collect_sorted_rows(totals.read()) == [
        (1, date(2024, 1, 1), 2, 0, 70, 80, 2, date(2024, 1, 2)),
        (1, date(2024, 1, 2), 1, 0, None, None, 1, date(2024, 1, 2)),
    ]
