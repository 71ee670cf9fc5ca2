"""Tests that the pipeline's streaming queries avoid recomputation and unnecessary work."""

import pyarrow.parquet as pq

from roadpulse.operators.enrichment import with_expected_gear
from roadpulse.sources.tables import BatchFolder
from roadpulse.sources.topics import FolderTopic
from roadpulse.streaming.detection import batch_anomaly_writer, detection_writer
from roadpulse.streaming.runner import run_available_now
from tests.builders import Inbox, make_reading
from tests.event_log import event_log


def test_detection_aggregates_windows_once_per_batch(spark, tmp_path, tmp_path_factory):
    source = Inbox(tmp_path / "inbox")
    source.add(*(make_reading(1, second) for second in range(20_000)))
    readings_df = with_expected_gear(source.stream(spark))

    def measure_rows_moved(writer):
        run_dir = tmp_path_factory.mktemp("stream")
        with event_log(spark, run_dir) as log:
            run_available_now(spark, writer, f"{run_dir}/progress")
        return log.n_rows_moved()

    writer_with_alerts = detection_writer(
        readings_df,
        FolderTopic(f"{tmp_path}/alerts"),
        FolderTopic(f"{tmp_path}/anomalies"),
    )
    assert measure_rows_moved(writer_with_alerts) < 1.1 * measure_rows_moved(
        batch_anomaly_writer(readings_df, BatchFolder(f"{tmp_path}/alone"))
    )


def test_folder_topic_disables_dictionary_encoding_and_statistics_for_payloads(
    spark, tmp_path
):
    messages_df = spark.range(1000, numPartitions=1).selectExpr(
        "'key' AS msg_key", "'{}' AS msg_value"
    )
    FolderTopic(str(tmp_path)).publish(messages_df, "only")
    (file,) = tmp_path.glob("only/*.parquet")
    columns = {
        column["path_in_schema"]: column
        for column in pq.read_metadata(file).row_group(0).to_dict()["columns"]
    }
    for name in ("msg_key", "msg_value"):
        assert not any(
            "DICTIONARY" in encoding for encoding in columns[name]["encodings"]
        )
        assert not columns[name]["is_stats_set"]
    assert columns["msg_offset"]["is_stats_set"]
