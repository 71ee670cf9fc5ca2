"""Tests for output folders, versioned tables, topics and workspace folders."""

from pathlib import Path
from unittest.mock import Mock, patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.streaming import DataStreamReader

from roadpulse import schemas
from roadpulse.plans import alerts, enrichment
from roadpulse.sources.files import Files
from roadpulse.sources.tables import BatchFolder
from roadpulse.sources.topics import FolderTopic, KafkaTopic
from roadpulse.sources.versioned import VersionedTable
from roadpulse.sources.workspace import SHARED_FOLDER_SETTING, get_shared_folder
from tests.awkward import COLORS, DAY, MODELS
from tests.builders import (
    at,
    make_car,
    frame,
    make_reading,
    collect_sorted_rows,
    collect_sorted_values,
    write_tables,
)
from tests.faults import stops_at

# Placeholder broker address; the tests never connect to it.
SERVERS = "broker.invalid:9092"


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(
        spark, str(tmp_path), schemas.ARCHIVED_READING, dated_by="event_time"
    )


@pytest.fixture
def message(spark):
    return spark.createDataFrame([("k", "v")], "msg_key string, msg_value string")


def test_batch_write_is_atomic_and_idempotent(spark, tmp_path):
    output = BatchFolder(str(tmp_path / "output"))
    with stops_at(Files, "rename"):
        output.write(spark.range(3), "first")
    assert output.read(spark, "id bigint").isEmpty()
    for _ in range(2):
        output.write(spark.range(3), "first")
    assert collect_sorted_values(output.read(spark, "id bigint"), "id") == [0, 1, 2]


def test_rejects_file_system_without_atomic_rename(spark, tmp_path):
    with patch.object(
        Files, "qualified", return_value="s3a://made-up/path"
    ), pytest.raises(OSError, match="atomic"):
        BatchFolder(str(tmp_path)).write(spark.range(3), "first")


def test_staged_rows_are_not_visible_until_committed(spark, table):
    staged = table.stage(frame(spark, [make_reading(1, 0), make_reading(2, None)]))
    assert table.read().isEmpty()
    table.commit(staged, notes={"source": "test"})
    assert collect_sorted_values(table.read(), "car_id") == [1, 2]
    assert table.snapshot().notes == {"source": "test"}


def test_partition_overwrite_preserves_other_partitions_and_existing_snapshots(
    spark, table
):
    table.commit(table.stage(frame(spark, [make_reading(1, 0), make_reading(2, DAY)])))
    old_snapshot = table.snapshot()
    table.commit(
        table.stage(frame(spark, [make_reading(3, DAY)])),
        replacing=old_snapshot.holding(["2024-01-02"]),
    )
    assert collect_sorted_values(table.read(), "car_id") == [1, 3]
    assert collect_sorted_values(old_snapshot.read(), "car_id") == [1, 2]


def test_concurrent_overwrites_of_same_partition_conflict(spark, table):
    table.commit(table.stage(frame(spark, [make_reading(1, 0)])))
    shared_snapshot = table.snapshot()
    table.commit(
        table.stage(frame(spark, [make_reading(2, 0)])), replacing=shared_snapshot
    )
    with pytest.raises(RuntimeError, match="another job"):
        table.commit(
            table.stage(frame(spark, [make_reading(3, 0)])), replacing=shared_snapshot
        )
    assert collect_sorted_values(table.read(), "car_id") == [2]


def test_concurrent_appends_preserve_rows_from_both_commits(spark, table):
    stale_snapshot = table.snapshot()
    table.commit(table.stage(frame(spark, [make_reading(1, 0)])))
    with patch.object(
        table, "snapshot", side_effect=[stale_snapshot, table.snapshot()]
    ):
        table.commit(table.stage(frame(spark, [make_reading(2, 0)])))
    assert collect_sorted_values(table.read(), "car_id") == [1, 2]


def test_unused_files_from_previous_run_are_listed_but_not_deleted(spark, table):
    table.commit(table.stage(frame(spark, [make_reading(1, 0)])))
    reopened_table = VersionedTable(spark, table.path, table.schema, table.dated_by)
    reopened_table.commit(
        reopened_table.stage(frame(spark, [make_reading(2, 0)])),
        replacing=reopened_table.snapshot(),
    )
    reopened_table.erase_replaced()
    (unused_folder,) = reopened_table.unused_folders()
    assert collect_sorted_values(spark.read.parquet(unused_folder), "car_id") == [1]


def test_folder_topic_publish_is_idempotent_per_batch_name(spark, tmp_path, message):
    topic = FolderTopic(str(tmp_path))
    for batch_name in ("first", "first", "second"):
        topic.publish(message, batch_name)
    assert (
        collect_sorted_rows(topic.read(spark), "msg_key", "msg_value")
        == [(b"k", b"v")] * 2
    )
    assert (
        len(set(collect_sorted_rows(topic.read(spark).dropna(), *schemas.POSITION)))
        == 2
    )


def test_kafka_topic_subscribes_from_earliest_offset(spark, tmp_path):
    kafka_schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    kafka_records = spark.createDataFrame(
        [(b"k", b"v", "readings", 3, 17, at(0))], kafka_schema
    )
    topic = KafkaTopic(
        SERVERS, "readings", str(tmp_path), {"maxOffsetsPerTrigger": "100"}
    )
    with patch.object(
        DataStreamReader, "load", return_value=kafka_records
    ) as mock_load:
        records = topic.stream(spark)
    assert mock_load.call_args.kwargs == {
        "format": "kafka",
        "kafka.bootstrap.servers": SERVERS,
        "subscribe": "readings",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "100",
    }
    assert records.schema == schemas.TOPIC_RECORD
    assert collect_sorted_rows(records) == [(3, 17, at(0), b"k", b"v")]


def test_kafka_topic_does_not_republish_completed_batch(tmp_path, message):
    topic = KafkaTopic(SERVERS, "alerts", str(tmp_path))
    with stops_at(DataFrameWriter, "save"):
        topic.publish(message, "first")
    with patch.object(DataFrameWriter, "save") as mock_save:
        topic.publish(message, "first")
        topic.publish(message, "first")
    mock_save.assert_called_once_with(
        format="kafka",
        mode="append",
        topic="alerts",
        **{"kafka.bootstrap.servers": SERVERS}
    )


def test_cluster_requires_shared_folder_setting():
    cluster_session = Mock(
        conf={}, sparkContext=Mock(master="yarn", getCheckpointDir=lambda: None)
    )
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(cluster_session)
    cluster_session.conf[SHARED_FOLDER_SETTING] = "hdfs:///shared"
    assert get_shared_folder(cluster_session) == "hdfs:///shared"


def test_backfill_overwrites_only_affected_partitions(spark, tmp_path):
    def backfill(run_name, *readings):
        tables = {
            "cars": [make_car(1)],
            "car_models": MODELS,
            "car_colors": COLORS,
            "sensor_readings": list(readings),
        }
        return enrichment.enrichment_backfill(
            spark, write_tables(tmp_path / run_name, **tables), str(tmp_path / "job")
        )

    backfill(
        "first",
        make_reading(1, 0, 10),
        make_reading(1, DAY, 20),
        make_reading(1, None, 30),
    )
    assert collect_sorted_values(
        backfill("second", make_reading(1, DAY, 21), make_reading(1, None, 31)), "speed"
    ) == [10, 21, 31]


def test_alert_log_files_are_sorted_by_line_number(spark, data_dirs, tmp_path):
    n_lines = alerts.alert_log_ordered(
        spark, data_dirs["large_sample"], str(tmp_path)
    ).count()
    files = sorted(Path(tmp_path, "log").glob("*.parquet"))
    line_numbers = [
        number
        for file in files
        for number in pq.read_table(file)["line_number"].to_pylist()
    ]
    assert line_numbers == list(range(1, n_lines + 1))
