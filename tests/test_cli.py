"""Tests for the CLI commands, run against the shared test Spark session."""

import os
import signal
import threading
import time
from contextlib import contextmanager

import pytest
from pyspark.errors import StreamingQueryException

from roadpulse import cli, schemas
from roadpulse.deployment import ALERT_TOPIC, ENRICHED_TOPIC, SENSOR_TOPIC, Deployment
from roadpulse.maintenance.archive import ErasureIncomplete
from roadpulse.plans import catalog
from roadpulse.sources.topics import FolderTopic
from tests.awkward import COLORS, MODELS
from tests.builders import (
    Inbox,
    make_car,
    make_car_change,
    make_reading,
    collect_sorted_rows,
    collect_sorted_values,
    write_tables,
)


@pytest.fixture
def deployment(spark, tmp_path):
    return Deployment(spark, str(tmp_path / "site"))


@pytest.fixture
def run(spark, deployment):
    def run_command(name, *arguments):
        args = cli.parse_args(
            [name, *arguments, *([] if name == "job" else ["--root", deployment.root])]
        )
        args.command(spark, args)

    return run_command


@pytest.fixture
def data(tmp_path):
    readings = [
        make_reading(1, 0),
        make_reading(1, 20, 130, gear=4),
        make_reading(2, 0),
        make_reading(3, 0),
    ]
    tables = {
        "cars": [make_car(1)],
        "car_changes": [make_car_change(1, 0, 2)],
        "car_models": MODELS,
        "car_colors": COLORS,
    }
    return "--data", write_tables(
        tmp_path / "tables", sensor_readings=readings, **tables
    )


@contextmanager
def console_output(spark):
    """Capture JVM console output, which pytest does not capture."""
    java = spark._jvm.java
    console = getattr(getattr(spark._jvm.scala, "Console$"), "MODULE$")
    buffer = java.io.ByteArrayOutputStream()
    console.setOutDirect(java.io.PrintStream(buffer, True))
    try:
        yield buffer
    finally:
        console.setOutDirect(java.lang.System.out)


def test_pipeline_stages_run_as_separate_commands(run, deployment, data):
    for command in ("load-lists", "load-cars", "merge-cars", "publish"):
        run(command, *data)
    run("enrich", "--topic-option", "maxFilesPerTrigger=1")
    run("detect", "--max-speed", "59", "--predecessor", "same-car")
    assert collect_sorted_rows(deployment.counts_per_car()) == [
        (1, 2, 2, 2, 1),
        (2, 1, 1, 1, 0),
    ]


def test_cross_batch_detection_uses_state_from_previous_run(
    run, deployment, data, tmp_path
):
    deployment.dimensions.load_all(data[1])
    for second, speed in ((0, 60), (100, 65)):
        readings = [make_reading(1, second, speed), make_reading(1, second + 30, speed)]
        run(
            "publish",
            "--data",
            write_tables(tmp_path / f"at-{second}", sensor_readings=readings),
        )
        run("enrich")
        run("detect", "--across-batches", "--max-speed", "60", "--speed-factor", "1.05")
    assert collect_sorted_rows(deployment.counts_per_car()) == [(1, 4, 4, 2, 1)]


def test_chain_command_is_idempotent(run, deployment, data):
    for _ in range(2):
        run("chain", *data)
        assert collect_sorted_rows(deployment.counts_per_car()) == [(1, 2, 2, 1, 1)]


def test_maintenance_commands_run_on_streamed_archive(
    run, deployment, tmp_path, capsys
):
    readings = [make_reading(1, 0), make_reading(2, 0), make_reading(2, 1, speed=999)]
    tables = {
        "cars": [make_car(1), make_car(2)],
        "car_changes": [make_car_change(1, 0, 1, removed=True)],
        "sensor_readings": readings,
    }
    data_args = "--data", write_tables(tmp_path / "tables", **tables)
    run("load-cars", *data_args)
    for _ in range(2):
        run("publish", *data_args)
        run("archive")
        run("salvage")
    run("compact")
    assert collect_sorted_values(deployment.archive.read(), "car_id") == [1, 1, 2, 2]
    with pytest.raises(ErasureIncomplete):
        run("purge", *data_args)
    run("expire")
    assert deployment.archive.read().isEmpty()
    assert collect_sorted_rows(deployment.summaries.read(), "car_id", "n_readings") == [
        (2, 2)
    ]

    capsys.readouterr()
    run("unused-folders")
    parquet_dirs = {
        str(file.parent) for file in tmp_path.glob("site/archive/**/*.parquet")
    }
    assert set(capsys.readouterr().out.split()) == parquet_dirs


def test_debug_mode_prints_without_modifying_topics_or_checkpoints(
    spark, run, deployment, capsys
):
    run("generate-fleet")
    run("generate-readings")
    with console_output(spark) as console:
        run("enrich", "--debug")
    assert (
        "brand_name" in console.toString()
        and "only showing top 20 rows" in console.toString()
    )
    assert deployment.topic(ENRICHED_TOPIC).read(spark).isEmpty()
    run("enrich")
    assert [
        deployment.topic(name).read(spark).count()
        for name in (SENSOR_TOPIC, ENRICHED_TOPIC)
    ] == [60, 60]
    run("detect", "--debug")
    stdout = capsys.readouterr().out
    assert all(
        f"Batch 0: {section}" in stdout
        for section in ("readings", "alerts", "anomalies")
    )
    assert deployment.topic(ALERT_TOPIC).read(spark).isEmpty()


def test_live_streams_process_new_readings_and_stop_on_sigterm(
    spark, run, deployment, data, tmp_path
):
    deployment.dimensions.load_all(data[1])
    source = Inbox(
        tmp_path / "feed" / "sensor_readings.parquet", schemas.ARCHIVED_READING
    )
    alert_topic = deployment.topic(ALERT_TOPIC)

    def send_then_terminate():
        deadline = time.monotonic() + 120
        for n_sent in (1, 2):
            source.add(make_reading(1, n_sent, 150))
            while (
                alert_topic.read(spark).count() < n_sent and time.monotonic() < deadline
            ):
                time.sleep(0.2)
        if signal.getsignal(signal.SIGTERM) != signal.SIG_DFL:
            os.kill(os.getpid(), signal.SIGTERM)

    threading.Thread(target=send_then_terminate, daemon=True).start()
    run("live", "--data", str(tmp_path / "feed"), "--every", "100 milliseconds")
    assert alert_topic.read(spark).count() == 2
    assert not spark.streams.active
    assert signal.getsignal(signal.SIGTERM) == signal.SIG_DFL


def test_stream_failure_propagates_to_command(run, data, monkeypatch):
    for command in ("load-lists", "load-cars", "publish"):
        run(command, *data)
    monkeypatch.delattr(FolderTopic, "publish")
    with pytest.raises(StreamingQueryException):
        run("enrich")


def test_job_command_writes_output(spark, run, data, tmp_path):
    run(
        "job",
        "car_dimension_upsert",
        *data,
        "--folder",
        f"{tmp_path}/job",
        "--output",
        f"{tmp_path}/result",
    )
    assert collect_sorted_values(
        spark.read.parquet(f"{tmp_path}/result"), "car_id"
    ) == [1, 2]
    assert (tmp_path / "job" / "cars").is_dir()


def test_job_without_storage_rejects_folder_option(data):
    with pytest.raises(SystemExit):
        cli.parse_args(["job", "car_catalog", *data, "--folder", "anywhere"])


def test_list_jobs_prints_every_job_with_description(capsys):
    cli.main(["list-jobs"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.partition(": ")[0] for line in lines] == list(catalog.JOBS)
    assert all(line.endswith(".") for line in lines)
