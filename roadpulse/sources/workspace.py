"""Parquet writes, work folders and checkpointing on shared storage that survives executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from roadpulse.session import is_local, preferring

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Spark's default timestamp type (INT96) is larger, slower and prevents row group skipping on time filters.
WRITE_SETTINGS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}
# Let tasks that write to only a few partitions skip the sort.
_PARTITIONED_WRITE_SETTINGS = {
    **WRITE_SETTINGS,
    "spark.sql.maxConcurrentOutputFileWriters": "12",
}


def get_shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="roadpulse-"))
    return sc.getCheckpointDir()


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return (
        f"{get_shared_folder(spark).rstrip('/')}/roadpulse/{prefix}-{uuid.uuid4().hex}"
    )


def resolve_job_folder(spark: SparkSession, folder: str | None, prefix: str) -> str:
    """Return ``folder`` if given, otherwise the path of a new work folder."""
    return folder or new_work_folder(spark, prefix)


def write_parquet(
    df: DataFrame, path: str, *partition_cols: str, **options: str | int
) -> None:
    """Write ``df`` as Parquet in overwrite mode, optionally partitioned by ``partition_cols``."""
    with preferring(
        df.sparkSession,
        _PARTITIONED_WRITE_SETTINGS if partition_cols else WRITE_SETTINGS,
    ):
        df.write.options(**options).parquet(
            path, mode="overwrite", partitionBy=list(partition_cols) or None
        )


def write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` with ``write_parquet`` and return a DataFrame backed by the written files."""
    write_parquet(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize ``df`` in a work folder, so it is computed once and downstream steps read files of known size."""
    return write_and_read_back(df, new_work_folder(df.sparkSession, prefix))


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df``. Unlike ``materialize``, this preserves its partitions and the row order within them."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(df.sparkSession))
    return df.checkpoint()
