"""Scalability tests for backfills: no single task should hold a fixed fraction of the archive."""

from roadpulse.plans.enrichment import enrichment_backfill
from tests.awkward import COLORS, DAY, MODELS
from tests.builders import make_car, make_reading, write_tables
from tests.event_log import event_log
from tests.settings import with_settings

MAX_CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


def write_week_of_readings(data_dir):
    readings = [
        make_reading(i % 1000, i % 7 * DAY, event_id=str(i)) for i in range(20_000)
    ]
    cars = [make_car(car_id) for car_id in range(1000)]
    return write_tables(
        data_dir,
        sensor_readings=readings,
        cars=cars,
        car_models=MODELS,
        car_colors=COLORS,
    )


def test_writes_few_date_partitions_without_sort_when_writer_limit_is_unset(
    spark, tmp_path
):
    with with_settings(spark, {MAX_CONCURRENT_WRITERS_KEY: "0"}), event_log(
        spark, tmp_path
    ) as log:
        spark.conf.unset(MAX_CONCURRENT_WRITERS_KEY)
        backfilled_df = enrichment_backfill(
            spark, write_week_of_readings(tmp_path / "tables"), f"{tmp_path}/job"
        )
    assert "Sort" not in {node["nodeName"] for node in log.plan_nodes()}
    assert (
        backfilled_df.count(),
        backfilled_df.select("event_date").distinct().count(),
    ) == (20_000, 7)


def test_registry_above_broadcast_threshold_is_joined_across_multiple_tasks(
    spark, tmp_path, one_shuffle_partition
):
    with with_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "3k"}
    ), event_log(spark, tmp_path) as log:
        backfilled_df = enrichment_backfill(
            spark, write_week_of_readings(tmp_path / "tables"), f"{tmp_path}/job"
        )
    assert 1000 < log.most_rows_shuffled_to_a_task() < 5000
    assert backfilled_df.count() == 20_000
