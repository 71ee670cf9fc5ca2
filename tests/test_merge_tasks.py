"""Tests that large archive loads and merges shuffle rows only once, in tasks small enough to avoid spilling."""

import pytest

from roadpulse import schemas
from roadpulse.maintenance import event_archive
from roadpulse.maintenance.event_archive import EventArchive
from tests.builders import collect_sorted_rows
from tests.event_log import event_log
from tests.settings import with_settings

EXPECTED_MERGE_COUNTS = [("inserted", 1900), ("kept", 19_900), ("updated", 100)]


@pytest.fixture
def archive(spark, tmp_path):
    with with_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield EventArchive(spark, f"{tmp_path}/archive")


def make_readings_df(spark, start_id, end_id, arrived):
    return spark.range(start_id, end_id).selectExpr(
        "sha2(string(id), 512) AS event_id",
        "timestamp_seconds(id) AS event_time",
        "id AS car_id",
        *(f"1 AS {sensor}" for sensor in schemas.SENSORS),
        f"timestamp_seconds({arrived}) AS ingest_time",
    )


def test_large_load_is_distributed_across_tasks(
    spark, tmp_path, archive, one_shuffle_partition
):
    with event_log(spark, tmp_path) as log:
        archive.load(make_readings_df(spark, 0, 20_000, arrived=0))
    assert log.most_rows_shuffled_to_a_task() < 5000


def test_large_merge_with_few_updates_does_not_shuffle_archived_rows(
    spark, tmp_path_factory, archive
):
    with event_log(spark, tmp_path_factory.mktemp("load")) as load_log:
        archive.load(make_readings_df(spark, 0, 20_000, arrived=0))
    with event_log(spark, tmp_path_factory.mktemp("merge")) as merge_log:
        archive.merge(make_readings_df(spark, 19_900, 21_900, arrived=1))
    assert merge_log.n_bytes_shuffled() < load_log.n_bytes_shuffled() / 2
    assert (
        collect_sorted_rows(archive.events.read().groupBy("outcome").count())
        == EXPECTED_MERGE_COUNTS
    )


def test_merge_applies_all_updates_when_broadcast_limit_is_exceeded(
    spark, archive, monkeypatch
):
    monkeypatch.setattr(event_archive, "MAX_BROADCAST_IDS", 0)
    archive.load(make_readings_df(spark, 0, 20_000, arrived=0))
    archive.merge(make_readings_df(spark, 19_900, 21_900, arrived=1))
    assert (
        collect_sorted_rows(archive.events.read().groupBy("outcome").count())
        == EXPECTED_MERGE_COUNTS
    )
