"""A sharded string set that executors write to files and query via memory mapping.

Shards are range-partitioned by 64-bit xxHash digest. Each file contains the string count, the digests in ascending
order, the string offsets, and the strings in digest order. Memory-mapped files use no heap, all tasks on a host share
their pages, and a lookup reads the strings only to verify a digest match.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, substring, xxhash64, zeroifnull

from roadpulse.llm.ragged import sizes_to_offsets, ragged_ranges
from roadpulse.sources.workspace import new_work_folder

# Every executor may need to store a copy of the files on local disk.
MAX_BYTES = 8 << 30

_BYTES_PER_CHUNK = 16 << 20
# Shards on a mounted file system are memory-mapped in place. Otherwise, Spark distributes a copy to every executor.
_MOUNTED = "file:"
# Must match the seed of Spark's ``xxhash64``, which computes the sort key.
_SEED = 42


@dataclass(frozen=True)
class DigestArray:
    """Index of each shard's minimum digest and path, sorted by digest. The shard files survive executor loss."""

    lowest_digests: list[int]
    paths: list[str]

    @classmethod
    def build(cls, strings: DataFrame, max_bytes: int = MAX_BYTES) -> Self:
        """Build the set from a single-column DataFrame's distinct non-empty strings, one sorted shard per task."""
        spark = strings.sparkSession
        string_col = col("string")
        distinct = strings.toDF("string").where(string_col != "").distinct()
        n_bytes = distinct.agg(
            zeroifnull(F.sum(octet_length(string_col) + 16))
        ).first()[0]
        if n_bytes > max_bytes:
            raise ValueError(
                f"the set takes {n_bytes} bytes on every executor, more than the {max_bytes} allowed"
            )
        if not n_bytes:
            return cls([], [])
        shard_dir = new_work_folder(spark, "digest-array")
        (
            distinct.select(
                xxhash64(string_col).alias("digest"), string_col.cast("binary")
            )
            .repartitionByRange(1 + n_bytes // _BYTES_PER_CHUNK, "digest")
            .sortWithinPartitions("digest")
            .mapInArrow(_build_shard, "content binary")
            # The text writer preserves the raw bytes and only appends a newline.
            .select(col("content").cast("string"))
            .write.text(shard_dir, compression="none")
        )
        files = spark.read.format("binaryFile").load(shard_dir).where(col("length") > 0)
        headers = files.select(substring("content", 9, 8), "path").collect()
        shards = sorted(
            (int.from_bytes(min_digest, "little", signed=True), path)
            for min_digest, path in headers
        )
        for _, path in shards:
            if not path.startswith(_MOUNTED):
                spark.sparkContext.addFile(path)
        return cls(
            [min_digest for min_digest, _ in shards], [path for _, path in shards]
        )

    def contains(self, strings: list[str]) -> np.ndarray:
        """Return a boolean mask indicating which strings are in the set."""
        is_member = np.zeros(len(strings), np.bool_)
        digests = self._digests(strings)
        queries = pa.array(strings, pa.large_string())
        order = np.argsort(digests)
        by_shard = np.split(
            order,
            np.searchsorted(digests[order], np.array(self.lowest_digests, np.int64)),
        )[1:]
        for path, indices in zip(self.paths, by_shard):
            if len(indices):
                keys, shard_strings = _mmap_shard(path)
                starts = np.searchsorted(keys, digests[indices])
                candidates = ragged_ranges(
                    starts, np.searchsorted(keys, digests[indices], "right") - starts
                )
                query_indices = indices[candidates.rows()]
                is_match = pc.equal(
                    shard_strings.take(candidates.values), queries.take(query_indices)
                )
                is_member[query_indices[is_match.to_numpy(False)]] = True
        return is_member

    @staticmethod
    def _digests(strings: list[str]) -> np.ndarray:
        unsigned = (
            xxhash.xxh64_intdigest(string.encode(), _SEED) for string in strings
        )
        return np.fromiter(unsigned, np.uint64).view(np.int64)


def _build_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if non_empty_batches := list(filter(len, batches)):
        table = pa.Table.from_batches(non_empty_batches)
        offsets = sizes_to_offsets(pc.binary_length(table["string"]).to_numpy())
        header = np.concatenate(
            [[len(table)], table["digest"].to_numpy(), offsets]
        ).astype("<i8")
        yield pa.record_batch(
            {"content": [header.tobytes() + b"".join(table["string"].to_pylist())]}
        )


def _mmap_shard(path: str) -> tuple[np.ndarray, pa.LargeStringArray]:
    local_path = (
        path.removeprefix(_MOUNTED)
        if path.startswith(_MOUNTED)
        else SparkFiles.get(path.rpartition("/")[2])
    )
    content = pa.memory_map(local_path).read_buffer()
    size = int(np.frombuffer(content, "<i8", 1)[0])
    offsets = content.slice(8 * (size + 1), 8 * (size + 1))
    data = content.slice(16 * (size + 1))
    return np.frombuffer(content, "<i8", size, 8), pa.LargeStringArray.from_buffers(
        size, offsets, data
    )
