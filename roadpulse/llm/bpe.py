"""Byte-level BPE encoding via a distinct-word lookup table, and decoding via a token-piece lookup table.

A corpus has thousands of times more words than distinct words, and shuffling one row per word would cost several
times the corpus size. Documents are therefore packed into dictionary-encoded blocks: a list of distinct words plus a
slot (dictionary index) per position. Only the dictionaries are joined with the word table, and the resulting token
ids are mapped back to positions by slot.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    floor,
    inline,
    log2,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    struct,
)

from roadpulse.functions.batches import coalesce_batches
from roadpulse.llm.columns import sanitize_text
from roadpulse.llm.memory import releasing_memory
from roadpulse.llm.ragged import Ragged, sizes_to_offsets, ragged_ranges, unique_counts
from roadpulse.llm.vocabulary import ByteLevelVocabulary, split_words
from roadpulse.llm.work_tables import materialize_bucketed, materialize_result
from roadpulse.session import preferring

# Limits on the number and byte length of broadcast words. These are the hot keys of the word join.
COMMON_WORDS = 1 << 18
COMMON_WORD_BYTES = 32
# A block is flushed after the batch that brings it to either threshold.
BLOCK_DOCUMENTS = 10_000
BLOCK_BYTES = 32 << 20

# The JVM holds several off-heap copies of each batch sent to Python, so transfer blocks in small batches.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "1m"}
# With several buckets per input partition, few blocks share a bucket. Spark caps the total bucket count.
_BUCKETS_PER_PARTITION = 3
_MAX_BUCKETS = 100_000
_WORDS_PER_OUTPUT_BATCH = 1 << 17
_WORDS_PER_LOOKUP_BATCH = 1 << 19


def encode(
    documents: DataFrame,
    vocabulary: ByteLevelVocabulary,
    max_broadcast_words: int = COMMON_WORDS,
) -> DataFrame:
    """Tokenize each row and return ``doc_id`` and ``ids``, matching the output of the ``tokenizers`` library.

    Null or empty text yields no ids. Rows with a null or duplicate ``doc_id`` are encoded normally, and other
    columns are ignored. Text is never truncated, and empty input returns no rows.

    BPE merges run once per distinct word in the corpus. The blocks and the word table are materialized eagerly.
    ``max_broadcast_words`` limits how many words use a broadcast join; it does not affect the result.
    """
    words = documents.select(
        col("doc_id").cast("long"),
        split_words(sanitize_text(), vocabulary).alias("words"),
    )
    packed = words.mapInArrow(
        _pack_blocks,
        "doc_ids array<long>, sizes binary, slots binary, words array<string>",
    )
    numbered = packed.withColumn("block", monotonically_increasing_id())
    n_buckets = min(
        _MAX_BUCKETS, 1 + _BUCKETS_PER_PARTITION * documents.rdd.getNumPartitions()
    )
    with preferring(documents.sparkSession, _SMALL_BATCH_CONF):
        blocks = materialize_bucketed(numbered, "word-blocks", "block", n_buckets)
    block_words = blocks.select("block", posexplode("words").alias("slot", "word"))
    word_table = materialize_result(
        _build_word_table(block_words, vocabulary), "word-table"
    )
    lookup_results = (
        _join_token_ids(block_words, word_table, max_broadcast_words)
        .mapInArrow(
            _pack_lookup_results, "block long, slots binary, sizes binary, ids binary"
        )
        .repartition(n_buckets, "block")
        .groupBy("block")
        .agg(collect_list(struct("slots", "sizes", "ids")).alias("replies"))
    )
    blocks_with_ids = blocks.drop("words").join(
        lookup_results.hint("merge"), "block", "left"
    )
    return blocks_with_ids.mapInArrow(_resolve_slots, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, vocabulary: ByteLevelVocabulary) -> DataFrame:
    """Decode rows of ``doc_id`` and ``ids`` to ``doc_id``, ``id_bytes`` (ids as little-endian uint32) and ``text``.

    Special tokens are kept in the text. Null and unknown ids are skipped, and a null array decodes to an empty string.
    Invalid UTF-8 is replaced with U+FFFD. The vocabulary is broadcast, so a document's pieces stay in one task.
    """
    pieces = vocabulary.pieces()
    piece_table = pa.table(
        {"id": pa.array(pieces.keys(), pa.int32()), "piece": list(pieces.values())}
    )
    ids = coalesce(col("ids").cast("array<int>"), array())
    document = struct(col("doc_id").cast("long").alias("doc_id"), ids.alias("ids"))
    # Explode to one row per distinct id in a document. Only the first row holds the document struct.
    rows = inline(arrays_zip(array_distinct(ids), array(document))).alias(
        "id", "document"
    )
    return (
        encoded.select(rows)
        .join(
            broadcast(encoded.sparkSession.createDataFrame(piece_table)), "id", "left"
        )
        .mapInArrow(_concatenate_pieces, "doc_id long, id_bytes binary, text string")
    )


def _build_word_table(
    block_words: DataFrame, vocabulary: ByteLevelVocabulary
) -> DataFrame:
    @arrow_udf("array<int>")
    @releasing_memory
    def encode_words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        merger = None
        for words in batches:
            merger = merger or vocabulary.merger()
            yield pa.array(
                [merger.ids(word) for word in words.to_numpy(False)],
                pa.list_(pa.int32()),
            )

    return (
        block_words.groupBy("word")
        .agg(F.count("*").alias("n_blocks"))
        .withColumn("ids", encode_words("word"))
    )


def _join_token_ids(
    block_words: DataFrame, word_table: DataFrame, max_broadcast_words: int
) -> DataFrame:
    """Look up token ids, using a broadcast join for the words in the most blocks and a shuffle join for the rest."""
    is_short = octet_length("word") <= COMMON_WORD_BYTES
    # Log-scale frequency bins: four per doubling, so at most 256 in total.
    freq_bin = floor(4 * log2("n_blocks"))
    common_bins, n_words = [], 0
    for row in sorted(
        word_table.where(is_short).groupBy(freq_bin.alias("grade")).count().collect(),
        reverse=True,
    ):
        n_words += row["count"]
        if n_words <= max_broadcast_words:
            common_bins.append(row["grade"])
    is_common = is_short & freq_bin.isin(common_bins)
    common, rare = (
        word_table.where(condition).select("word", "ids")
        for condition in (is_common, ~is_common)
    )
    # An anti join would prune the ids and need a second broadcast. A left join reuses the inner join's broadcast.
    unmatched = (
        block_words.join(broadcast(common), "word", "left")
        .where(col("ids").isNull())
        .drop("ids")
    )
    return (
        block_words.join(broadcast(common), "word")
        .unionByName(unmatched.join(rare, "word"))
        .drop("word")
    )


def _compress_ints(values: np.ndarray) -> bytes:
    """Byte-shuffle 32-bit integers (group their bytes by significance) and compress them with Zstandard."""
    return zstandard.compress(
        values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1
    )


def _decompress_ints(compressed: pa.BinaryScalar) -> np.ndarray:
    byte_planes = np.frombuffer(
        zstandard.decompress(compressed.as_py()), np.uint8
    ).reshape(4, -1)
    return np.stack(byte_planes, axis=1).view("<i4").ravel()


def _buffer_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, n_documents, n_bytes = [], 0, 0
    for batch in batches:
        buffer.append(batch)
        n_documents = n_documents + len(batch)
        n_bytes = n_bytes + batch.nbytes
        if n_documents >= BLOCK_DOCUMENTS or n_bytes >= BLOCK_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, n_documents, n_bytes = [], 0, 0
    if buffer:
        yield pa.Table.from_batches(buffer)


@releasing_memory
def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Dictionary-encode each block into one row. Frequent words get the lowest slots, which compress best."""
    for block in _buffer_blocks(batches):
        encoded = pc.list_flatten(block["words"]).dictionary_encode().combine_chunks()
        codes = encoded.indices.to_numpy()
        by_frequency = np.argsort(-unique_counts(codes)[1], kind="stable")
        code_to_slot = np.empty(len(by_frequency), np.int32)
        code_to_slot[by_frequency] = np.arange(len(by_frequency))
        yield pa.record_batch(
            {
                "doc_ids": pa.ListArray.from_arrays(
                    [0, len(block)], block["doc_id"].combine_chunks()
                ),
                "sizes": [
                    _compress_ints(pc.list_value_length(block["words"]).to_numpy())
                ],
                "slots": [_compress_ints(code_to_slot[codes])],
                "words": pa.ListArray.from_arrays(
                    [0, len(by_frequency)], encoded.dictionary.take(by_frequency)
                ),
            }
        )


@releasing_memory
def _pack_lookup_results(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack each batch of (block, slot, ids) rows into one compressed row per block before the shuffle."""
    for words in coalesce_batches(batches, _WORDS_PER_LOOKUP_BATCH):
        words = words.take(np.lexsort([words["slot"], words["block"]]))
        blocks, counts = unique_counts(words["block"].to_numpy())
        parts = [
            words.slice(start, count)
            for start, count in zip(sizes_to_offsets(counts), counts)
        ]
        yield pa.record_batch(
            {
                "block": blocks,
                "slots": [
                    _compress_ints(np.diff(part["slot"], prepend=0)) for part in parts
                ],
                "sizes": [
                    _compress_ints(part["ids"].value_lengths().to_numpy())
                    for part in parts
                ],
                "ids": [
                    _compress_ints(part["ids"].flatten().to_numpy()) for part in parts
                ],
            }
        )


@releasing_memory
def _resolve_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Unpack blocks into one row per document, replacing each slot with its word's token ids."""
    for block in (block for batch in batches for block in batch.to_struct_array()):
        ids, starts, sizes = _index_ids_by_slot(block["replies"].values or [])
        slots = _decompress_ints(block["slots"])
        doc_offsets = sizes_to_offsets(_decompress_ints(block["sizes"]))
        batch_offsets = sizes_to_offsets(
            unique_counts(doc_offsets[:-1] // _WORDS_PER_OUTPUT_BATCH)[1]
        )
        for start, end in zip(batch_offsets, batch_offsets[1:]):
            batch_slots = slots[doc_offsets[start] : doc_offsets[end]]
            indices = ragged_ranges(starts[batch_slots], sizes[batch_slots])
            offsets = indices.bounds[
                doc_offsets[start : end + 1] - doc_offsets[start]
            ].astype(np.int32)
            id_lists = pa.ListArray.from_arrays(offsets, ids[indices.values])
            yield pa.record_batch(
                {"doc_id": block["doc_ids"].values[start:end], "ids": id_lists}
            )


def _index_ids_by_slot(
    results: pa.StructArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's flattened token ids, plus the start offset and token count for each slot."""
    empty = np.empty(0, np.int32)
    slots = np.concatenate(
        [empty, *(np.cumsum(_decompress_ints(result["slots"])) for result in results)]
    )
    sizes, ids = (
        np.concatenate([empty, *(_decompress_ints(result[name]) for result in results)])
        for name in ("sizes", "ids")
    )
    slot_to_index = np.empty(len(slots), np.int64)
    slot_to_index[slots] = np.arange(len(slots))
    return ids, sizes_to_offsets(sizes)[slot_to_index], sizes[slot_to_index]


@releasing_memory
def _concatenate_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for joined in _rebatch_by_document(batches):
        doc_ids, id_lists = joined["document"].drop_null().flatten()
        ids, offsets = id_lists.flatten(), sizes_to_offsets(id_lists.value_lengths())
        indices = pc.index_in(ids, joined["id"])
        if indices.null_count:
            raise RuntimeError(
                "the join with the vocabulary has parted a document from its pieces"
            )
        pieces = joined["piece"].take(indices)
        if pieces.null_count:
            is_known = pieces.is_valid()
            ids, pieces, offsets = (
                ids.filter(is_known),
                pieces.drop_null(),
                sizes_to_offsets(is_known.to_numpy(False))[offsets],
            )
        texts = pc.binary_join(
            pa.ListArray.from_arrays(offsets.astype(np.int32), pieces), b""
        )
        yield pa.record_batch(
            {
                "doc_id": doc_ids,
                "id_bytes": [
                    tokens.tobytes()
                    for tokens in Ragged(ids.to_numpy().astype("<u4"), offsets).lists()
                ],
                "text": [text.decode(errors="replace") for text in texts.to_pylist()],
            }
        )


def _rebatch_by_document(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch the joined rows so that no document spans a batch boundary."""
    buffer = []
    for batch in batches:
        doc_starts = np.flatnonzero(batch["document"].is_valid().to_numpy(False))
        if len(doc_starts) and (buffer or doc_starts[-1]):
            yield pa.concat_batches([*buffer, batch.slice(0, doc_starts[-1])])
            buffer, batch = [], batch.slice(doc_starts[-1])
        buffer.append(batch)
    if buffer:
        yield pa.concat_batches(buffer)
