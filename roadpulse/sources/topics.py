"""Message topics backed by Kafka or by a Parquet folder."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    current_timestamp,
    monotonically_increasing_id,
    spark_partition_id,
)

from roadpulse import schemas
from roadpulse.sources.files import Files
from roadpulse.sources.tables import BatchFolder

# monotonically_increasing_id() stores the row number within a partition in its lower 33 bits.
_OFFSETS_PER_BATCH = 1 << 33
# JSON parsing is expensive per byte, so use small row groups to let readers split a file across tasks.
_SMALL_ROW_GROUP_OPTIONS = {"parquet.block.size": 2 << 20}
# These columns are nearly unique and never filtered by value. Parquet would retry dictionary encoding per row group.
_PLAIN_ENCODING_OPTIONS = {
    **{
        f"parquet.enable.dictionary#{name}": "false"
        for name in ("msg_key", "msg_value", "msg_offset")
    },
    **{
        f"parquet.column.statistics.enabled#{name}": "false"
        for name in ("msg_key", "msg_value")
    },
}


class Topic(Protocol):
    """A log of keyed messages. Records are read with the ``schemas.TOPIC_RECORD`` schema."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all records currently in the topic."""

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream records from the earliest offset, unless the query resumes from a checkpoint."""

    def publish(self, messages: DataFrame, batch_name: str) -> None:
        """Append ``msg_key`` and ``msg_value``, unless ``batch_name`` has already been published."""


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet files.

    A record's partition is the Spark partition ID of its write task. Offsets increase across batches, with gaps,
    provided there are no concurrent publishers. Columns other than key and value are preserved in the files.
    ``options`` are passed to Spark's file stream source, e.g. ``maxBytesPerTrigger``.
    """

    path: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession) -> DataFrame:
        return BatchFolder(self.path).read(spark, schemas.TOPIC_RECORD)

    def stream(self, spark: SparkSession) -> DataFrame:
        return BatchFolder(self.path).stream(
            spark, schemas.TOPIC_RECORD, **self.options
        )

    def publish(self, messages: DataFrame, batch_name: str) -> None:
        n_batches = len(Files(messages.sparkSession, self.path).names(self.path))
        records = messages.withColumns(
            {
                "msg_partition": spark_partition_id().cast("long"),
                "msg_offset": monotonically_increasing_id() % _OFFSETS_PER_BATCH
                + n_batches * _OFFSETS_PER_BATCH,
                "msg_key": col("msg_key").cast("binary"),
                "msg_value": col("msg_value").cast("binary"),
                "msg_time": current_timestamp(),
            }
        )
        BatchFolder(self.path).write(
            records, batch_name, **_SMALL_ROW_GROUP_OPTIONS, **_PLAIN_ENCODING_OPTIONS
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's ``spark-sql-kafka-0-10`` package.

    A marker file in ``receipt_folder`` prevents a completed batch from being republished. Spark's Kafka writer is
    not transactional, so delivery is at-least-once: retrying a partially written batch may produce duplicates.
    ``options`` are passed to Spark's Kafka connector, e.g. ``maxOffsetsPerTrigger`` or ``kafka.security.protocol``.
    """

    servers: str
    name: str
    receipt_folder: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession) -> DataFrame:
        return _to_topic_records(
            spark.read.load(format="kafka", **self._subscription())
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        return _to_topic_records(
            spark.readStream.load(format="kafka", **self._subscription())
        )

    def publish(self, messages: DataFrame, batch_name: str) -> None:
        fs = Files(messages.sparkSession, self.receipt_folder)
        marker_path = f"{self.receipt_folder}/{batch_name}"
        if fs.exists(marker_path):
            return
        records = messages.select(
            col("msg_key").alias("key"), col("msg_value").alias("value")
        )
        records.write.save(
            format="kafka", mode="append", topic=self.name, **self._connection()
        )
        fs.write_text(marker_path, "")

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}

    def _subscription(self) -> dict[str, str]:
        return {
            "subscribe": self.name,
            "startingOffsets": "earliest",
            **self._connection(),
        }


def _to_topic_records(kafka_df: DataFrame) -> DataFrame:
    records = kafka_df.select(
        col("partition").cast("long"), "offset", "timestamp", "key", "value"
    )
    return records.toDF(*schemas.TOPIC_RECORD.names)
