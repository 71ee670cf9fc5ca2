"""Check that per-task input stays bounded as the backlog grows, since sessionization sorts each task's readings."""

import pytest

from roadpulse.plans.driving import signal_loss_stream, trip_sessions_stream
from tests.event_log import event_log
from tests.settings import with_settings


@pytest.mark.parametrize("job", [trip_sessions_stream, signal_loss_stream])
def test_backlog_is_read_in_small_partitions_despite_low_parallelism(
    spark, tmp_path, job
):
    spark.range(200_000, numPartitions=8).selectExpr(
        "sha2(string(id), 512) AS event_id",
        "timestamp_seconds(id) AS event_time",
        "id div 1000 AS car_id",
        "50 AS speed",
    ).write.parquet(f"{tmp_path}/sensor_readings.parquet")
    with with_settings(spark, {"spark.sql.files.minPartitionNum": "1"}), event_log(
        spark, tmp_path
    ) as log:
        closed_sessions = job(spark, str(tmp_path), f"{tmp_path}/job")
    assert log.most_rows_read_by_a_task() <= 75_000
    assert closed_sessions.count() == 199
