"""Tests that freed memory is released to the OS and that encoding avoids unnecessary memory use."""

import ctypes
import mmap
import os

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from roadpulse.llm import bpe, jobs, memory
from roadpulse.llm.vocabulary import ByteLevelVocabulary, get_tokenizer_path
from tests.llm.corpora import documents, make_edge_case_rows, sort_rows
from tests.event_log import event_log
from tests.settings import with_settings

# Below malloc's mmap threshold, so blocks are allocated from the heap rather than mapped individually.
BLOCK_BYTES = 100_000


@pytest.fixture(scope="module")
def vocabulary():
    return ByteLevelVocabulary(get_tokenizer_path(jobs.BYTE_VOCABULARY))


def fragment_heap(malloc, memset, free):
    """Allocate blocks, free every other one, and return the freed and in-use addresses."""
    blocks = [malloc(BLOCK_BYTES) for _ in range(201)]
    for block in blocks:
        memset(block, 1, BLOCK_BYTES)
    for block in blocks[1::2]:
        free(block)
    return blocks[1::2], blocks[::2]


def measure_resident_fraction(pid, blocks):
    """Return the fraction of blocks whose middle page is resident, based on the top bit of its pagemap entry."""
    with open(f"/proc/{pid}/pagemap", "rb") as pagemap:
        entries = [
            os.pread(
                pagemap.fileno(), 8, (block + BLOCK_BYTES // 2) // mmap.PAGESIZE * 8
            )
            for block in blocks
        ]
    return sum(entry[-1] >> 7 for entry in entries) / len(blocks)


def n_python_workers(node):
    """Count the Python workers a task needs for this plan node and its descendants in the same stage."""
    if "Exchange" in node["nodeName"]:
        return 0
    return ("Arrow" in node["nodeName"]) + sum(map(n_python_workers, node["children"]))


def test_python_releases_freed_memory_from_fragmented_heap():
    libc = ctypes.CDLL(None)
    libc.malloc.restype, libc.free.argtypes = ctypes.c_void_p, [ctypes.c_void_p]
    freed, in_use = fragment_heap(libc.malloc, ctypes.memset, libc.free)
    memory.release_memory()
    assert (
        measure_resident_fraction(os.getpid(), freed)
        < 0.5
        < measure_resident_fraction(os.getpid(), in_use)
    )
    for block in in_use:
        libc.free(block)


def test_jvm_releases_freed_off_heap_memory(spark):
    jvm_platform = spark._jvm.org.apache.spark.unsafe.Platform
    pid = spark.sparkContext._gateway.proc.pid
    freed, in_use = fragment_heap(
        jvm_platform.allocateMemory, jvm_platform.setMemory, jvm_platform.freeMemory
    )
    memory.trigger_spark_cleanup(spark)
    assert (
        measure_resident_fraction(pid, freed)
        < 0.5
        < measure_resident_fraction(pid, in_use)
    )
    for block in in_use:
        jvm_platform.freeMemory(block)


def test_cleanup_tolerates_jvm_without_trim_support(spark, monkeypatch):
    monkeypatch.setattr(memory, "_TRIM_COMMAND", "noSuchCommand")
    memory.trigger_spark_cleanup(spark)
    assert spark.range(3).count() == 3


def test_common_words_are_broadcast_once(spark, vocabulary):
    with with_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        encoded_df = bpe.encode(
            documents(spark, [(1, "one two three"), (2, "one " + "long" * 20)]),
            vocabulary,
        )
        assert len(encoded_df.collect()) == 2
    final_plan = (
        encoded_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    assert final_plan.count("- BroadcastExchange") == 1


def test_block_is_sent_to_python_in_small_arrow_batches(spark, vocabulary, monkeypatch):
    original_pack_blocks = bpe._pack_blocks

    def pack_with_size_check(batches):
        batches = list(batches)
        assert max(batch.nbytes for batch in batches) < 2 << 20
        [block] = original_pack_blocks(batches)
        yield block

    monkeypatch.setattr(bpe, "_pack_blocks", pack_with_size_check)
    docs_df = spark.range(1000, numPartitions=1).selectExpr(
        "id AS doc_id", "repeat(' word', 600) AS text"
    )
    assert bpe.encode(docs_df, vocabulary).where("size(ids) = 600").count() == 1000


@pytest.mark.parametrize(
    ("limit", "value"), [("BLOCK_DOCUMENTS", 3), ("BLOCK_BYTES", 300)]
)
def test_token_ids_are_independent_of_block_boundaries(
    spark, vocabulary, monkeypatch, limit, value
):
    monkeypatch.setattr(bpe, limit, value)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(jobs.BYTE_VOCABULARY))
    rows = make_edge_case_rows()
    with with_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        encoded_df = bpe.encode(documents(spark, rows).coalesce(1), vocabulary)
    expected = [
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in rows
    ]
    assert sort_rows(encoded_df.collect()) == sort_rows(expected)


def test_pipeline_encoding_uses_one_python_worker_per_task(spark, tmp_path):
    docs_df = documents(spark, make_edge_case_rows())
    with event_log(spark, tmp_path) as log:
        rows = corpus_pipeline.encode_tokens(spark, docs_df, str(tmp_path)).collect()
    assert max(map(n_python_workers, log.plan_nodes())) == 1
    assert sort_rows(rows) == sort_rows(jobs.encode_and_decode(docs_df).collect())


def test_near_duplicate_removal_uses_one_python_worker_per_task(spark, tmp_path):
    text = " ".join(f"word{i}" for i in range(100))
    docs_df = documents(
        spark, [(1, text), (2, f"{text} more"), (3, "another text"), (4, None)]
    )
    with event_log(spark, tmp_path) as log:
        deduplicated_rows = corpus_pipeline.remove_near_duplicates(
            spark, docs_df, str(tmp_path)
        ).collect()
    assert max(map(n_python_workers, log.plan_nodes())) == 1
    assert sorted(row["doc_id"] for row in deduplicated_rows) == [1, 3, 4]
