"""SparkSession setup for the CLI, and default settings that the library applies to any session."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    # Results do not depend on the session time zone; this only affects how timestamps are displayed.
    "spark.sql.session.timeZone": "UTC",
    # Joins with the car registry rely on adaptive query execution (AQE) to handle skewed car IDs.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # When cores are idle, even 1 MB of messages justifies a separate task.
    "spark.sql.files.openCostInBytes": "1m",
    # Let tasks that write to only a few date partitions skip the sort.
    "spark.sql.maxConcurrentOutputFileWriters": "12",
    # Streaming queries run the same plans in every micro-batch. These settings avoid recompiling the generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Saves several JVM calls for every column expression that a batch builds.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# For tasks that sort or group their entire input, where readings expand to about 20 times their Parquet size.
SMALL_SPLIT_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "8m",
    "spark.sql.files.openCostInBytes": "256k",
}
ROWS_PER_SHUFFLE_TASK = 500_000


def build_session(
    app_name: str = "roadpulse",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, it is left to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with all tasks in a single JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def preferring(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply ``settings`` as defaults within a ``with`` block, without overriding values set on the session.

    The changes are visible to other threads sharing the session, so only use this for settings read once per job.
    """
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def limit_task_size(spark: SparkSession, n_rows: int) -> AbstractContextManager[None]:
    """Apply defaults within a ``with`` block so that task count, rather than task size, grows with the input.

    AQE coalesces small shuffle partitions but does not split uniformly large ones, so the initial partition count
    must be high enough for ``n_rows``.
    """
    settings = {
        **SMALL_SPLIT_SETTINGS,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    }
    n_partitions = n_rows // ROWS_PER_SHUFFLE_TASK
    if n_partitions > int(spark.conf.get("spark.sql.shuffle.partitions")):
        settings["spark.sql.adaptive.coalescePartitions.initialPartitionNum"] = str(
            n_partitions
        )
    return preferring(spark, settings)
