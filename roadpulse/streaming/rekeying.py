"""Copy a topic into one that is keyed and partitioned by car."""

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, pmod
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from roadpulse import schemas
from roadpulse.operators.messages import decode
from roadpulse.operators.ordering import number_rows
from roadpulse.sources.tables import BatchFolder
from roadpulse.sources.versioned import VersionedTable
from roadpulse.streaming.runner import BatchId, cached, foreach_batch

N_PARTITIONS = 32
SOURCE_COLUMN_MAPPING = {
    "msg_time": "source_time",
    "msg_partition": "source_partition",
    "msg_offset": "source_offset",
}
REKEYED_RECORD_SCHEMA = """
    msg_partition bigint, msg_offset bigint, msg_key binary, msg_value binary,
    source_partition bigint, source_offset bigint, source_time timestamp
"""


def rekeying_writer(
    records: DataFrame, topic: BatchFolder, state_folder: str
) -> DataStreamWriter:
    """Append each record (``REKEYED_RECORD_SCHEMA``) to its car's partition, with contiguous offsets in arrival order.

    Records without a car ID are routed by their source partition. The next offsets are committed only after the batch
    is written, so a retry starts from the same offsets. Row numbering uses a distributed sort, so a large topic
    partition is not limited to a single task.
    """
    offsets_table = VersionedTable(
        records.sparkSession, state_folder, schemas.RECORD_POSITION
    )

    def append_batch(batch: DataFrame, batch_id: BatchId) -> None:
        snapshot = offsets_table.snapshot()
        if batch_id.is_in(snapshot):
            return
        next_offsets = snapshot.notes.get("free_offsets", [0] * N_PARTITIONS)
        with cached(batch):
            counts_by_partition = dict(batch.groupBy("msg_partition").count().collect())
            counts = [
                counts_by_partition.get(partition, 0)
                for partition in range(N_PARTITIONS)
            ]
            deltas = lit(
                [
                    offset - first_row
                    for offset, first_row in zip(
                        next_offsets, accumulate(counts, initial=1)
                    )
                ]
            )
            numbered = number_rows(
                batch, ["msg_partition", *SOURCE_COLUMN_MAPPING.values()], "msg_offset"
            )
            offset = col("msg_offset") + deltas[col("msg_partition").cast("int")]
            topic.write(numbered.withColumn("msg_offset", offset), batch_id.name)
        offsets_table.commit(
            None,
            notes={
                **batch_id.note,
                "free_offsets": list(map(sum, zip(next_offsets, counts))),
            },
        )

    decoded = decode(
        records,
        StructType([schemas.READING["car_id"]]),
        keep=[*SOURCE_COLUMN_MAPPING, "msg_value"],
    )
    target_cols = {
        "msg_key": col("car_id").cast("string").cast("binary"),
        "msg_partition": pmod(
            coalesce("car_id", "source_partition"), lit(N_PARTITIONS)
        ),
        "msg_time": col("source_time"),
    }
    return foreach_batch(
        decoded.withColumnsRenamed(SOURCE_COLUMN_MAPPING)
        .withColumns(target_cols)
        .drop("car_id"),
        append_batch,
    )
