"""Tests that window aggregation for a large batch is distributed across enough tasks."""

from roadpulse import schemas
from roadpulse.sources.tables import BatchFolder
from roadpulse.streaming.confirmation import eager_anomaly_writer
from roadpulse.streaming.runner import run_available_now
from tests.builders import Inbox, at, make_reading, collect_sorted_rows
from tests.event_log import event_log


def test_large_batch_is_processed_across_multiple_tasks(
    spark, tmp_path, one_shuffle_partition
):
    source = Inbox(tmp_path / "inbox")
    sink = BatchFolder(f"{tmp_path}/output")
    source.add(
        *(
            make_reading(car_id, second, 60 + 30 * second)
            for car_id in range(10_000)
            for second in (0, 1)
        )
    )
    with event_log(spark, tmp_path) as log:
        run_available_now(
            spark,
            eager_anomaly_writer(source.stream(spark), sink, f"{tmp_path}/state"),
            f"{tmp_path}/progress",
        )
    assert log.most_rows_shuffled_to_a_task() < 10_000
    window_counts_df = sink.read(spark, schemas.ANOMALY).groupBy("window_start").count()
    assert collect_sorted_rows(window_counts_df) == [(at(-8), 10_000), (at(1), 10_000)]
