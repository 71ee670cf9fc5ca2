"""Test the quality, toxicity and language classifiers: exact metrics, held-out accuracy and edge cases."""

import re
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from roadpulse.llm.language import MAX_LANGUAGES, LanguageModel, with_language
from roadpulse.llm.quality import (
    QualityModel,
    QualityRule,
    drop_low_quality,
    with_quality,
)
from roadpulse.llm.toxicity import THRESHOLD, ToxicityModel, drop_toxic, with_toxicity
from roadpulse.llm.training import Examples, draw, fetch_examples, sigmoid
from tests.llm.corpora import (
    TOXIC_WORDS,
    SYLLABLES,
    documents,
    insulting,
    junk,
    generate_labelled_corpus,
    make_edge_case_rows,
    sort_rows,
    prose,
)

EXAMPLE_SCHEMA = "lang string, text string"
QUALITY_METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


@pytest.fixture(scope="module")
def training(spark):
    rows, labels = generate_labelled_corpus()
    edge_case_labels = [(None, 0, 1), (2, None, None), labels[0], (9999, 0, 1)]
    return (
        documents(
            spark, [*rows, rows[0], (None, None), (700, None)], "label", "n_chars"
        ),
        spark.createDataFrame(
            labels + edge_case_labels, "doc_id long, quality int, toxic int"
        ),
    )


@pytest.fixture(scope="module")
def quality_model(training):
    return QualityModel.train(*training)


@pytest.fixture(scope="module")
def toxicity_model(training):
    corpus_df, labels_df = training
    return ToxicityModel.train(
        corpus_df, labels_df.where("toxic = 1 AND NOT doc_id % 20 <=> 10"), prior=0.1
    )


def compute_quality_metrics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    base_failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    n_symbols = len(re.findall(r"[#*$%&|<>]", text))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def test_quality_metrics_match_reference_implementation(spark, quality_model):
    unique_words = [f"w{i}" for i in range(50)]
    boundary_cases = [
        unique_words[:49],
        unique_words,
        unique_words[:45] + unique_words[:15],
        unique_words[:44] + unique_words[:15],
    ]
    rows = (
        make_edge_case_rows()
        + [(600, " ".join(words)) for words in boundary_cases]
        + [(601, "a a a a"), (602, "a a a")] * 3
    )
    scored_df = with_quality(documents(spark, rows, "kept", "N_WORDS"), quality_model)
    expected = [(doc_id, *compute_quality_metrics(text or "")) for doc_id, text in rows]
    assert sort_rows(
        scored_df.select("doc_id", *QUALITY_METRIC_COLUMNS).collect()
    ) == sort_rows(expected)
    assert scored_df.where(
        "kept AND base_failed OR NOT quality_score BETWEEN 0 AND 1"
    ).isEmpty()


def test_quality_filter_drops_unseen_low_quality_text_and_preserves_clean_rows(
    spark, quality_model
):
    clean_rows = [(seed, prose(seed, 60 + 40 * seed)) for seed in range(40)]
    corpus_df = documents(
        spark,
        [*clean_rows, *((seed, junk(seed, 100)) for seed in range(40)), (1, None)],
        "kept",
    )
    assert sort_rows(drop_low_quality(corpus_df, quality_model).collect()) == sort_rows(
        (*row, "extra") for row in clean_rows
    )
    assert (
        drop_low_quality(
            corpus_df, quality_model, QualityRule(min_words=0, min_score=0)
        ).count()
        == 81
    )


def test_quality_scores_are_calibrated_under_noisy_labels():
    rng = np.random.default_rng(0)
    texts = [(junk if seed % 2 else prose)(seed, 40) for seed in range(2400)]
    train_texts = pa.array(texts[:2000])
    is_positive = rng.random(2000) < np.resize([0.8, 0.3], 2000)
    model = QualityModel.fit(
        train_texts.filter(is_positive), train_texts.filter(~is_positive)
    )
    scores = sigmoid(model.margins(texts[2000:]))
    assert [scores[::2].mean(), scores[1::2].mean()] == pytest.approx(
        [0.8, 0.3], abs=0.07
    )


def test_models_trained_on_single_class_reject_nothing():
    texts = pa.array(["a b"])
    empty_texts = pa.array([], pa.string())
    assert sigmoid(
        QualityModel.fit(empty_texts, texts).margins(["a b", ""])
    ).tolist() == [1, 1]
    assert ToxicityModel.fit(empty_texts, texts, 0.1).scores(["a b", ""]).tolist() == [
        0,
        0,
    ]


def test_training_sample_is_bounded_and_independent_of_partitioning(training):
    corpus_df, labels_df = training
    labelled_df = labels_df.withColumnRenamed("quality", "label")
    sample_df = draw(labelled_df, 50)
    assert len(sample_df.collect()) == 50
    assert sample_df.collect() == draw(labelled_df.repartition(5), 50).collect()
    positives, negatives = fetch_examples(corpus_df, sample_df, max_chars=20_000)
    assert (
        18_000
        < len("".join(positives.texts.to_pylist() + negatives.texts.to_pylist()))
        <= 20_000
    )


def test_toxicity_model_learns_without_negative_labels(spark, toxicity_model):
    clean_rows = [
        (seed, prose(seed, 5 + 60 * seed)) for seed in range(40)
    ] + make_edge_case_rows()
    toxic_rows = [(seed, insulting(seed, 20 + 30 * seed).upper()) for seed in range(40)]
    filtered_df = drop_toxic(
        documents(spark, clean_rows + toxic_rows, "score"), toxicity_model
    )
    assert sort_rows(filtered_df.collect()) == sort_rows(
        (*row, "extra") for row in clean_rows
    )


def scale_down_weights(model):
    """Return a copy with smaller weights so that, as in natural text, an isolated toxic word is not flagged."""
    return replace(model, weights=model.weights / 10)


@pytest.mark.parametrize("language", SYLLABLES)
def test_toxicity_prediction_is_robust_to_document_length(language):
    texts = [
        (prose if seed % 10 else insulting)(1000 + seed, 60 + seed % 90, language)
        for seed in range(600)
    ]
    model = scale_down_weights(
        ToxicityModel.fit(pa.array(texts[::10]), pa.array(texts), prior=0.1)
    )
    for n_words in 20_000, 200_000:
        clean = f" {TOXIC_WORDS[0]} ".join(
            prose(seed, 1000, language) for seed in range(n_words // 1000)
        )
        toxic = insulting(2, n_words, language)
        partly_toxic = (
            f"{clean} {insulting(3, 1000, language)} {prose(4, 3000, language)}"
        )
        assert (model.scores([clean, toxic, partly_toxic]) >= THRESHOLD).tolist() == [
            False,
            True,
            True,
        ]


def test_toxicity_score_increases_with_toxic_word_count(toxicity_model):
    scores = scale_down_weights(toxicity_model).scores(
        [f"{TOXIC_WORDS[0]} " * n + "0 " * (2000 - n) for n in range(12)]
    )
    assert (np.diff(scores) > 0).all()


def test_removes_near_duplicate_training_examples():
    original, other = prose(1, 200), prose(2, 200)
    examples = Examples(
        pa.array([original, "", f"{original} kalo", "a b", original.upper(), other]), 8
    ).without_near_copies()
    assert (examples.texts.to_pylist(), examples.texts_per_document) == (
        [original, "", "a b", other],
        0.5,
    )


@pytest.mark.parametrize("ending", ["", " copy{}"], ids=["exact", "near"])
def test_toxicity_model_is_robust_to_heavily_duplicated_toxic_document(spark, ending):
    rows, labels = generate_labelled_corpus()
    duplicates = [
        (doc_id, insulting(7, 150) + ending.format(doc_id))
        for doc_id in range(1000, 1300)
    ]
    toxic_ids = [doc_id for doc_id, _, toxic in labels if toxic] + [
        doc_id for doc_id, _ in duplicates
    ]
    corpus_df = documents(spark, rows + duplicates)
    model = ToxicityModel.train(
        corpus_df, corpus_df.where(corpus_df.doc_id.isin(toxic_ids)), prior=0.4
    )
    assert model.scores([prose(seed, 100) for seed in range(100, 140)]).max() < 0.1
    assert (
        model.scores(
            [duplicates[0][1], *(insulting(seed, 100) for seed in range(40))]
        ).min()
        > 0.5
    )


def test_edge_case_rows_get_toxicity_scores_and_threshold_is_inclusive(
    spark, toxicity_model
):
    min_score = float(toxicity_model.scores([""])[0])
    scored_rows = with_toxicity(
        documents(spark, make_edge_case_rows(), "score", "predicted"),
        toxicity_model,
        min_score,
    ).collect()
    assert len(scored_rows) == len(make_edge_case_rows())
    assert all(
        min_score <= row.score <= 1 and row.predicted == 1 for row in scored_rows
    )


def test_language_detection_on_unseen_text_and_text_without_letters(spark):
    examples = [
        (language, prose(seed, 50, language))
        for language in SYLLABLES
        for seed in range(10)
    ]
    model = LanguageModel.train(
        spark.createDataFrame([*examples, (None, "x"), ("east", None)], EXAMPLE_SCHEMA)
    )
    language_by_text = {
        prose(seed, 8, language): language
        for language in SYLLABLES
        for seed in range(100, 130)
    }
    rows = [*enumerate(language_by_text), *make_edge_case_rows()]
    predictions = with_language(
        documents(spark, rows, "lang", "score", "lang_pred"), model
    ).collect()
    assert len(predictions) == len(rows)
    for row in predictions:
        if any(map(str.isalpha, row.text or "")):
            assert (
                row.lang_pred
                == language_by_text.get(row.text, row.lang_pred)
                in SYLLABLES
            )
            assert 1 / 3 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)


def test_language_posteriors_follow_bayes_rule_and_ties_break_alphabetically(spark):
    def predict(*examples):
        model = LanguageModel.train(spark.createDataFrame(examples, EXAMPLE_SCHEMA))
        return with_language(documents(spark, [(1, "ba")]), model).first()[2:]

    assert predict(("y", "ab"), ("x", "ab")) == ("x", 0.5)
    # Both languages have the same n-grams, but their document counts give a 3:1 prior.
    assert predict(*[("y", "ab")] * 3, ("x", "ab  ab  ab")) == (
        "y",
        pytest.approx(0.75),
    )
    assert predict() == ("und", 0)


def test_rejects_language_matrix_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="more than"):
        LanguageModel.train(
            spark.range(MAX_LANGUAGES + 1).selectExpr("id AS lang", "'a' AS text")
        )
