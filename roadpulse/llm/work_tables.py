"""Intermediate tables materialized to the cluster's shared storage so that they survive executor loss."""

import uuid
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from roadpulse.llm.memory import trigger_spark_cleanup
from roadpulse.session import preferring
from roadpulse.sources.files import Files
from roadpulse.sources.workspace import write_and_read_back, new_work_folder

# Shuffle files are not needed once a table is written. By default, Spark keeps them until garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class WorkTables:
    """A temporary folder for one operator's intermediate tables, deleted when the ``with`` block exits."""

    def __init__(self, spark: SparkSession, purpose: str):
        self._spark = spark
        self._folder = new_work_folder(spark, purpose)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        Files(self._spark, self._folder).remove(self._folder)
        trigger_spark_cleanup(self._spark)

    def new_path(self) -> str:
        return f"{self._folder}/{uuid.uuid4().hex}"

    def step(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame for use within the ``with`` block."""
        return _store_with_shuffle_cleanup(df, self.new_path())


def materialize_result(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize a DataFrame to a table that is retained for downstream readers."""
    return _store_with_shuffle_cleanup(df, new_work_folder(df.sparkSession, purpose))


def materialize_bucketed(
    df: DataFrame, purpose: str, join_key: str, n_buckets: int
) -> DataFrame:
    """Like ``materialize_result``, but bucketed so that a join on ``join_key`` does not shuffle this table.

    Spark stores bucketing metadata only in its catalog. The catalog entry is dropped immediately; the files remain.
    """
    spark = df.sparkSession
    table_name = f"roadpulse_{uuid.uuid4().hex}"
    path = new_work_folder(spark, purpose)
    df.write.bucketBy(n_buckets, join_key).saveAsTable(
        table_name, format="parquet", path=path, compression="zstd"
    )
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def _store_with_shuffle_cleanup(df: DataFrame, path: str) -> DataFrame:
    with preferring(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return write_and_read_back(df, path)
