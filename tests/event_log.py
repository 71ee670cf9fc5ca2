"""Capture a Spark event log during a ``with`` block to inspect task metrics and physical plans."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession


class EventLog:
    def __init__(self, folder: Path):
        self._file = folder / "events"

    def n_rows_read(self) -> int:
        return sum(task["Input Metrics"]["Records Read"] for task in self._tasks())

    def n_bytes_written(self) -> int:
        return sum(task["Output Metrics"]["Bytes Written"] for task in self._tasks())

    def n_rows_moved(self) -> int:
        """Return the total number of shuffle and output records written across all tasks."""
        return sum(
            task["Shuffle Write Metrics"]["Shuffle Records Written"]
            + task["Output Metrics"]["Records Written"]
            for task in self._tasks()
        )

    def n_bytes_shuffled(self) -> int:
        return sum(
            task["Shuffle Write Metrics"]["Shuffle Bytes Written"]
            for task in self._tasks()
        )

    def most_rows_read_by_a_task(self) -> int:
        return max(task["Input Metrics"]["Records Read"] for task in self._tasks())

    def most_rows_shuffled_to_a_task(self) -> int:
        return max(
            task["Shuffle Read Metrics"]["Total Records Read"] for task in self._tasks()
        )

    def plan_nodes(self) -> Iterator[dict]:
        """Yield every node of every physical plan."""
        for event in self._events():
            stack = [event["sparkPlanInfo"]] if "sparkPlanInfo" in event else []
            while stack:
                yield (node := stack.pop())
                stack += node["children"]

    def _tasks(self) -> Iterator[dict]:
        return (
            event["Task Metrics"] for event in self._events() if "Task Metrics" in event
        )

    def _events(self) -> Iterator[dict]:
        with self._file.open() as lines:
            yield from map(json.loads, lines)


@contextmanager
def event_log(spark: SparkSession, folder: Path) -> Iterator[EventLog]:
    """Record Spark events within the block. Read the log only after the block exits."""
    jvm, context = spark._jvm, spark._jsc.sc()
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    context.listenerBus().waitUntilEmpty()
    listener.start()
    context.addSparkListener(listener)
    try:
        yield EventLog(folder)
    finally:
        context.listenerBus().waitUntilEmpty(60_000)
        context.removeSparkListener(listener)
        listener.stop()
