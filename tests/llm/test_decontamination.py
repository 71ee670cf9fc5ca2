"""Test decontamination and positional index search against a brute-force scan."""

import random
import re

import pyarrow.parquet as pq
import pytest

from roadpulse.llm.decontamination import compute_contamination, drop_contaminated
from roadpulse.llm.positional_index import PositionalIndex
from tests.llm.corpora import documents, make_edge_case_rows, sort_rows, prose

BENCHMARK_TEXT = prose(900, 25)
BENCHMARK_ITEMS = [
    (2, BENCHMARK_TEXT),
    (10, BENCHMARK_TEXT),
    (2, BENCHMARK_TEXT),
    (3, "Two, three!"),
    (4, "É"),
    (5, None),
    (6, "?!"),
    (None, "same same"),
]


def extract_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def scan(text, items):
    words = extract_words(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_words in (
        (item_id, extract_words(item_text)) for item_id, item_text in items
    ):
        width = min(10, len(item_words))
        ngrams = {
            tuple(item_words[start : start + width])
            for start in range(len(item_words) - width + 1)
            if width
        }
        for start in range(len(words)):
            if tuple(words[start : start + width]) in ngrams:
                matched_positions.update(range(start, start + width))
                matched_item_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        sorted(map(str, matched_item_ids - {None})),
    )


def make_benchmark_df(spark, items):
    return documents(spark, items, "words", "phrase").withColumnRenamed(
        "doc_id", "item_id"
    )


def test_contamination_report_matches_brute_force(spark):
    words = BENCHMARK_TEXT.split()
    injected_texts = [
        BENCHMARK_TEXT,
        BENCHMARK_TEXT.upper().replace(" ", "-\n"),
        f"{BENCHMARK_TEXT} gap {BENCHMARK_TEXT}",
    ]
    injected_texts += [" ".join(words[3:13]), " ".join(words[3:12])]
    split_ngram_rows = [
        (700, " ".join(words[:5])),
        (700, "x " * 5 + " ".join(words[5:10])),
    ]
    rows = [
        *make_edge_case_rows(),
        *enumerate(injected_texts, 600),
        *split_ngram_rows,
        (None, BENCHMARK_TEXT),
    ]
    report_df = compute_contamination(
        documents(spark, rows, "doc", "term", "n_words"),
        make_benchmark_df(spark, BENCHMARK_ITEMS),
    )
    assert sort_rows(report_df.collect()) == sort_rows(
        (doc_id, *scan(text, BENCHMARK_ITEMS)) for doc_id, text in rows
    )


@pytest.mark.parametrize(("slack", "max_broadcast_terms"), [(0, 0), (2, 10_000)])
def test_phrase_and_proximity_search_with_high_frequency_terms(
    spark, tmp_path, slack, max_broadcast_terms
):
    rng = random.Random(slack)
    texts = [
        rng.choices("abcdef", [20, 9, 5, 3, 2, 1], k=rng.randrange(60))
        for _ in range(40)
    ]
    phrases = [rng.choices("abcdef", k=length % 7) for length in range(28)] + [
        ["a", "unknown"]
    ]
    index = PositionalIndex.build(
        documents(spark, list(enumerate(map(" ".join, texts)))), str(tmp_path / "index")
    )
    queries_df = spark.createDataFrame(
        list(enumerate(phrases)), "phrase long, words array<string>"
    )
    matches_df = index.search(queries_df, slack, max_broadcast_terms).join(
        index.documents(), "doc"
    )

    def compute_distance(text, phrase, start):
        return max(
            min(
                (
                    abs(position - start - offset)
                    for position, term in enumerate(text)
                    if term == word
                ),
                default=len(text) + 9,
            )
            for offset, word in enumerate(phrase)
        )

    expected = [
        (phrase_id, doc_id, start, compute_distance(text, phrase, start))
        for phrase_id, phrase in enumerate(phrases)
        for doc_id, text in enumerate(texts)
        for start, word in enumerate(text)
        if phrase[:1] == [word] and compute_distance(text, phrase, start) <= slack
    ]
    assert {row[3] for row in expected} == set(range(slack + 1))
    assert sort_rows(
        matches_df.select("phrase", "doc_id", "start", "distance").collect()
    ) == sort_rows(expected)


def test_slack_detects_contamination_with_inserted_words(spark):
    padded_text = " ".join(
        f"{word} um" if position % 8 == 4 else word
        for position, word in enumerate(BENCHMARK_TEXT.split())
    )
    corpus_df = documents(
        spark,
        [(1, padded_text), (2, prose(5, 80)), (3, None), (None, BENCHMARK_TEXT)],
        "n_hit",
        "a.b",
    )
    assert scan(padded_text, BENCHMARK_ITEMS[:1])[1] == 0
    filtered_df = drop_contaminated(
        corpus_df, make_benchmark_df(spark, BENCHMARK_ITEMS[:1]), slack=1
    )
    assert filtered_df.columns == corpus_df.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == [2, 3]


def test_large_partition_is_indexed_in_small_sorted_segments(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "roadpulse.llm.positional_index.SEGMENT_BYTES", 5000, raising=False
    )
    rows = [(doc_id, prose(doc_id, 40)) for doc_id in range(500)]
    PositionalIndex.build(documents(spark, rows).coalesce(1), str(tmp_path / "index"))
    segments = [
        pq.read_table(file)["term"].drop_null().to_pylist()
        for file in tmp_path.glob("index/*.parquet")
    ]
    assert all(terms == sorted(terms) for terms in segments)
    assert sum(map(len, segments)) == sum(len(extract_words(text)) for _, text in rows)
    assert max(map(len, segments)) < 2000
