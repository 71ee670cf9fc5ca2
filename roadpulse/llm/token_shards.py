"""Storage for a corpus as a single stream of token ids, split into grammar-compressed shards.

The store is a Parquet directory with one row per shard, so Spark's commit protocol ensures a complete write on any
file system. Its columns are:

- ``part``, ``start_in_part``, ``n_tokens``: position in the stream. Each write task produces one part, in one file.
- ``first_doc_id``, ``last_doc_id``: min/max statistics for data skipping.
- ``doc_ids``, ``doc_sizes``: the shard's documents in order, and the token count of each.
- ``terminals``, ``rules``, ``rule_lengths``, ``sequence``: the serialized ``Grammar``.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    spark_partition_id,
    xxhash64,
)

from roadpulse.llm.batch_encoding import TokenizerFile
from roadpulse.llm.columns import sanitize_text
from roadpulse.llm.grammar import GRAMMAR_PARTS, Grammar
from roadpulse.llm.ragged import Ragged, sizes_to_offsets

SHARD_TOKENS = 1 << 20

_SHARD_SCHEMA = (
    "start_in_part long, n_tokens long, doc_ids array<long>, doc_sizes array<long>, "
    "terminals binary, rules binary, rule_lengths binary, sequence binary"
)
_STORED_SHARD_SCHEMA = f"{_SHARD_SCHEMA}, part int, first_doc_id long, last_doc_id long"
# Rows are large, so Parquet must check the row group size after every row.
_WRITE_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
    "compression": "zstd",
}

Document = tuple[int | None, bytes]


@dataclass(frozen=True)
class TokenShards:
    """Reader and writer for the token shard store in the directory ``path``."""

    path: str

    def write(
        self,
        documents: DataFrame,
        tokenizer_path: str,
        end_id: int,
        shard_tokens: int = SHARD_TOKENS,
    ) -> None:
        """Tokenize each text, append ``end_id`` and write in ascending ``doc_id`` order. The directory must not exist.

        A null or empty text encodes to just ``end_id``. Null ids sort first; rows with duplicate ids are all kept,
        ordered by text hash. Other columns are ignored. A shard is flushed after the document that brings it to at
        least ``shard_tokens`` tokens, so documents never span shards. Empty input produces an empty store.
        """
        tokenizer = TokenizerFile(tokenizer_path)
        sort_keys = ["doc_id", xxhash64("text")]
        shards = (
            documents.select(col("doc_id").cast("long"), "text")
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .withColumn("text", sanitize_text())
            .mapInArrow(
                lambda batches: _compress_to_shards(
                    _encode_documents(batches, tokenizer, end_id), shard_tokens
                ),
                _SHARD_SCHEMA,
            )
        )
        index_cols = {
            "part": spark_partition_id(),
            "first_doc_id": array_min("doc_ids"),
            "last_doc_id": array_max("doc_ids"),
        }
        shards.withColumns(index_cols).write.options(**_WRITE_OPTIONS).parquet(
            self.path
        )

    def shards(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(_STORED_SHARD_SCHEMA).parquet(self.path)

    def read(self, spark: SparkSession, doc_ids: range | None = None) -> DataFrame:
        """Read each document's ``doc_id``, stream offset ``start``, ``n_tokens`` and ``id_bytes``.

        ``id_bytes`` holds the token ids as little-endian uint32. If a ``doc_ids`` range is given, only overlapping
        shards are read, and only the matching slice of each is decompressed.
        """
        shards = self.shards(spark)
        # Collects only one row per write task, regardless of the number of documents.
        part_sizes = dict(sorted(shards.groupBy("part").sum("n_tokens").collect()))
        part_offsets = dict(
            zip(part_sizes, sizes_to_offsets(list(part_sizes.values())).tolist())
        )
        if doc_ids is not None:
            shards = shards.where(
                (col("last_doc_id") >= doc_ids.start)
                & (col("first_doc_id") < doc_ids.stop)
            )
        return shards.mapInArrow(
            lambda batches: _decompress_shards(batches, part_offsets, doc_ids),
            "doc_id long, start long, n_tokens long, id_bytes binary",
        )


def _encode_documents(
    batches: Iterator[pa.RecordBatch], tokenizer: TokenizerFile, end_id: int
) -> Iterator[Document]:
    encoder = None
    end_bytes = end_id.to_bytes(4, "little")
    for batch in batches:
        encoder = encoder or tokenizer.encoder()
        for doc_id, id_bytes in zip(
            batch["doc_id"].to_pylist(), encoder(batch["text"])
        ):
            yield doc_id, id_bytes + end_bytes


def _compress_to_shards(
    documents: Iterator[Document], shard_tokens: int
) -> Iterator[pa.RecordBatch]:
    start, n_tokens, buffer = 0, 0, []
    for document in documents:
        buffer.append(document)
        n_tokens += len(document[1]) // 4
        if n_tokens >= shard_tokens:
            yield _build_shard(buffer, start)
            start, n_tokens, buffer = start + n_tokens, 0, []
    if buffer:
        yield _build_shard(buffer, start)


def _build_shard(documents: list[Document], start: int) -> pa.RecordBatch:
    doc_ids, id_bytes = zip(*documents)
    token_ids = np.frombuffer(b"".join(id_bytes), "<u4")
    return pa.record_batch(
        {
            "start_in_part": [start],
            "n_tokens": [len(token_ids)],
            "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
            "doc_sizes": [[len(doc_bytes) // 4 for doc_bytes in id_bytes]],
            **{
                name: [data]
                for name, data in Grammar.compress(token_ids).to_bytes().items()
            },
        }
    )


def _decompress_shards(
    batches: Iterator[pa.RecordBatch],
    part_offsets: dict[int, int],
    doc_ids: range | None,
) -> Iterator[pa.RecordBatch]:
    for shard in (row.as_py() for batch in batches for row in batch.to_struct_array()):
        is_selected = [
            doc_ids is None or (doc_id is not None and doc_id in doc_ids)
            for doc_id in shard["doc_ids"]
        ]
        if not any(is_selected):
            continue
        first, last = np.flatnonzero(is_selected)[[0, -1]]
        offsets = sizes_to_offsets(shard["doc_sizes"])[first : last + 2]
        grammar = Grammar.from_bytes(*(shard[name] for name in GRAMMAR_PARTS))
        token_ids = Ragged(
            grammar.extract(offsets[0], offsets[-1]), offsets - offsets[0]
        )
        documents = {
            "doc_id": pa.array(shard["doc_ids"][first : last + 1], pa.int64()),
            "start": part_offsets[shard["part"]]
            + shard["start_in_part"]
            + offsets[:-1],
            "n_tokens": token_ids.sizes,
            "id_bytes": [doc_tokens.tobytes() for doc_tokens in token_ids.lists()],
        }
        yield pa.record_batch(documents).filter(is_selected[first : last + 1])
