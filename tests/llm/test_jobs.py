"""Tests for the built-in corpus jobs and the pipeline, using sample tables, synthetic cases and empty tables."""

import zlib
from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

import corpus_pipeline
from roadpulse.llm import jobs, jobs_sql
from roadpulse.llm.vocabulary import get_tokenizer_path
from roadpulse.sources.workspace import materialize
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    documents,
    insulting,
    junk,
    generate_labelled_corpus,
    make_edge_case_rows,
    sort_rows,
    prose,
    write_corpus,
)

REFERENCE_SQL_BY_JOB = {
    jobs.benchmark_contamination: jobs_sql.BENCHMARK_HITS,
    jobs.near_duplicates: jobs_sql.NEAR_DUPLICATE_GROUPS,
    jobs.url_verdicts: jobs_sql.URL_VERDICTS,
}
JOBS = [
    corpus_pipeline.run,
    *REFERENCE_SQL_BY_JOB,
    jobs.token_counts,
    jobs.quality_verdicts,
    jobs.compressed_token_stream,
    jobs.predicted_languages,
    jobs.token_round_trip,
    jobs.toxicity_scores,
    jobs.license_findings,
]


@pytest.fixture(scope="module")
def results(spark, data_dirs, tmp_path_factory):
    """Run every job on the sample and empty tables. Planning dominates small jobs, so they run concurrently."""
    input_dirs = {
        "sample": data_dirs["large_sample"],
        "empty": write_corpus(tmp_path_factory.mktemp("no-documents")),
    }
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (job, name): pool.submit(
            lambda job, data_dir: job(spark, data_dir).toArrow(), job, data_dir
        )
        for job in JOBS
        for name, data_dir in input_dirs.items()
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def beside_documents(results, data_dirs):
    """Return a function that joins a job's sample output to the labelled documents, ordered by doc_id."""
    data_dir = data_dirs["large_sample"]
    corpus, labels = (
        pd.read_parquet(f"{data_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    labelled = corpus.merge(labels, "left", "doc_id").sort_values("doc_id")
    return lambda job: labelled.merge(
        results[job, "sample"].result().to_pandas(), "left", "doc_id", validate="1:1"
    )


def encode_with_reference_tokenizer(name, texts):
    encodings = Tokenizer.from_file(get_tokenizer_path(name)).encode_batch_fast(
        list(texts), add_special_tokens=False
    )
    return [np.array(encoding.ids, "<u4") for encoding in encodings]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_empty_input_returns_no_rows_with_same_schema(results, job):
    empty, sample = (results[job, name].result() for name in ("empty", "sample"))
    assert (empty.num_rows, empty.schema) == (0, sample.schema)


@pytest.mark.parametrize("job", REFERENCE_SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(results, data_dirs, job):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "pages"):
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dirs['large_sample']}/{name}.parquet'"
            )
        assert_same_rows(
            results[job, "sample"].result(),
            connection.sql(REFERENCE_SQL_BY_JOB[job]).to_arrow_table(),
        )


def test_token_counts_and_digests_match_reference_tokenizer(beside_documents):
    counts = beside_documents(jobs.token_counts)
    encoded = beside_documents(jobs.token_round_trip)
    expected_ids = encode_with_reference_tokenizer(jobs.BYTE_VOCABULARY, counts.text)
    assert (
        list(counts.n_tokens) == list(encoded.n_tokens) == list(map(len, expected_ids))
    )
    assert list(counts.over_limit) == [len(ids) > 512 for ids in expected_ids]
    assert list(encoded.ids_sha256) == [sha256(ids).hexdigest() for ids in expected_ids]
    assert list(encoded.decoded_sha256) == [
        sha256(text.encode()).hexdigest() for text in encoded.text
    ]


def test_token_stream_matches_reference_ids_with_eos_tokens(beside_documents):
    stored = beside_documents(jobs.compressed_token_stream)
    expected_ids = [
        np.append(ids, np.uint32(1))
        for ids in encode_with_reference_tokenizer(jobs.WORD_VOCABULARY, stored.text)
    ]
    assert list(stored.ids_crc32) == list(map(zlib.crc32, expected_ids))
    assert list(stored.start + stored.n_tokens) == list(
        np.cumsum(list(map(len, expected_ids)))
    )


def test_classifiers_are_accurate_on_held_out_documents(beside_documents):
    languages = beside_documents(jobs.predicted_languages)
    held_out = languages.held_out
    assert list(held_out) == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in languages.doc_id
    ]
    assert (languages.lang_pred == languages.lang)[held_out].mean() >= 0.97

    scores = beside_documents(jobs.toxicity_scores)[held_out]
    assert scores.predicted[scores.toxic == 1].mean() >= 0.75
    assert scores.predicted[scores.toxic == 0].mean() <= 0.02

    verdicts = beside_documents(jobs.quality_verdicts)[held_out]
    assert verdicts.kept[verdicts.quality == 0].mean() <= 0.1
    assert verdicts.kept[(verdicts.quality == 1) & ~verdicts.base_failed].mean() >= 0.98


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path_factory):
    rows, labels = generate_labelled_corpus(300)
    flipped_labels = [
        (row[0], 0, 1) if zlib.crc32(str(row[0]).encode()) % 4 == 2 else row
        for row in labels
    ]
    input_dirs = [
        write_corpus(tmp_path_factory.mktemp("labels"), rows, label_rows)
        for label_rows in (labels, flipped_labels)
    ]
    for train in jobs.quality_model, jobs.toxicity_model:
        assert np.array_equal(
            *(train(spark, data_dir).weights for data_dir in input_dirs)
        )


def test_detects_license_notices_in_sample(beside_documents):
    findings = beside_documents(jobs.license_findings)
    has_notice = findings.text.str.contains("(?m)^Released under the MIT License.$")
    assert has_notice.any()
    assert all(
        any(match["license"] == "MIT" for match in matches)
        for matches in findings.matches[has_notice]
    )
    assert (
        findings.text[findings.license.notna()]
        .str.contains("licens|reserved", case=False)
        .all()
    )


def test_pipeline_keeps_only_documents_passing_all_filters(beside_documents):
    is_retained = beside_documents(corpus_pipeline.run).n_tokens.notna()
    component_ids = beside_documents(jobs.near_duplicates).component_id
    passes_filters = (
        (beside_documents(jobs.toxicity_scores).predicted == 0)
        & beside_documents(jobs.quality_verdicts).kept
        & ~beside_documents(jobs.benchmark_contamination).contaminated
    )
    assert passes_filters[is_retained].all()
    assert is_retained[passes_filters & ~component_ids.duplicated(keep=False)].all()


def test_each_stage_drops_expected_rows_from_edge_case_input(spark, tmp_path):
    clean_text = prose(20, 200)
    benchmark_text = prose(21, 30)
    data_dir = write_corpus(
        tmp_path,
        *generate_labelled_corpus(),
        benchmark=[(1, benchmark_text), (None, None)],
    )
    long_rows = [
        row for row in make_edge_case_rows() if len((row[1] or "").split()) >= 50
    ]
    dropped_by_stage = {
        "toxicity": [(800, insulting(22, 100))],
        "quality": [
            (801, junk(23, 100)),
            *(row for row in make_edge_case_rows() if row not in long_rows),
        ],
        "near_duplicates": [
            (803, clean_text),
            (804, f"{clean_text} kalo"),
            (500, prose(1, 70)),
        ],
        "decontamination": [(805, f"{prose(24, 80)} {benchmark_text}")],
    }
    rows = [
        *dict.fromkeys(long_rows),
        (802, clean_text),
        *(row for dropped in dropped_by_stage.values() for row in dropped),
    ]
    docs_df = documents(spark, rows, "score", "kept", "component_id", "n_hit", "ids")
    docs_df = docs_df.withColumn("lang", lit(None).cast("string"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, data_dir), name)
        for row in dropped_by_stage[name]:
            rows.remove(row)
        assert sort_rows(docs_df.collect()) == sort_rows(
            (*row, *["extra"] * 5, None) for row in rows
        ), name
    encoded_df = corpus_pipeline.encode_tokens(spark, docs_df, data_dir).select(
        "doc_id", "decoded_sha256"
    )
    assert sort_rows(encoded_df.collect()) == sort_rows(
        (doc_id, sha256(text.encode()).hexdigest()) for doc_id, text in rows
    )
