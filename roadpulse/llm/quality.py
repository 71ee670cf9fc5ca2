"""Quality filtering: fixed rules on length and repetition, then a calibrated logistic regression."""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import chain
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from roadpulse.llm.batches import Texts, text_blocks, text_columns
from roadpulse.llm.hashing import WHITE_SPACE, Words, character_ngrams, windows
from roadpulse.llm.memory import release_finished_work
from roadpulse.llm.ragged import Ragged, locate, tally
from roadpulse.llm.sparse import SparseRows, buckets
from roadpulse.llm.training import draw, fetch_examples, minimize, sigmoid, softplus

SYMBOLS = b"#*$%&|<>"
REPEAT_WIDTH = 3

_BITS = 16
_CHARACTER_ORDER = 3
# Words, word pairs and character n-grams each have their own row of weights.
_N_FAMILIES = 3
_RIDGE = 1e-4
_FITTING_STEPS = 30
_CALIBRATION_SHARE = 0.25

_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, quality_score double"
)


@dataclass(frozen=True)
class QualityRule:
    """A document needs so many words, may repeat so many percent of them, and must be good with this chance."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_score: float = 0.5


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression over hashed words, word pairs and character trigrams."""

    weights: np.ndarray
    bias: float

    @classmethod
    def train(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_examples: int = 4000,
        max_chars: int = 16_000_000,
    ) -> Self:
        """Learn from ``labels`` (``doc_id``, and ``quality`` 1 for good or 0 for bad).

        The fit runs in one process, on a sample of at most ``max_examples`` whole texts and ``max_chars``
        characters. Rows with a null id or label are left out.
        """
        drawn = draw(
            labels.select("doc_id", col("quality").alias("label")), max_examples
        )
        model = cls.fit(
            *(
                examples.texts
                for examples in fetch_examples(documents, drawn, max_chars)
            )
        )
        release_finished_work(documents.sparkSession)
        return model

    @classmethod
    def fit(cls, good: Texts, bad: Texts) -> Self:
        """Fit on three quarters of each class, and calibrate on the rest by Platt's method.

        Without examples of both classes there is nothing to tell apart, and every text scores 1.
        """
        if not (len(good) and len(bad)):
            return cls(np.zeros((_N_FAMILIES, 1 << _BITS), np.float32), np.inf)
        n_good, n_bad = (int(len(texts) * _CALIBRATION_SHARE) for texts in (good, bad))
        model = cls(*_regress(good[n_good:], bad[n_bad:]))
        if not (n_good and n_bad):
            return model
        blocks, is_good = _labelled_blocks(good[:n_good], bad[:n_bad])
        margins = np.concatenate([model.margins(block) for block in blocks])
        slope, shift = _platt_scaling(margins, is_good)
        return replace(
            model, weights=slope * model.weights, bias=slope * model.bias + shift
        )

    def margins(self, texts: list[str], words: Ragged | None = None) -> np.ndarray:
        """The log odds that each text is good. ``words`` are the texts' word hashes, if they are at hand."""
        return _margins(_features(texts, words), self.weights, self.bias)


def with_quality(
    documents: DataFrame, model: QualityModel, rule: QualityRule = QualityRule()
) -> DataFrame:
    """Add each document's measures and verdict. Words are separated by ASCII white space.

    - ``n_words``, and ``word_chars``, the code points in them.
    - ``n_symbols``: characters of ``SYMBOLS``.
    - ``n_dup_lines``: lines that have a word and equal an earlier line.
    - ``n_repeat_words``: words inside any three-word window that the text holds more than once.
    - ``base_failed``: too short or too repetitive. A null or empty text counts 0 everywhere and fails.
    - ``kept``: not failed, and ``quality_score``, the chance that it is good, reaches the rule's minimum.

    A value exactly at a limit passes. Repeated rows are judged alike, and columns of these names are replaced.
    Texts of any length are read whole, and an empty table gives no rows.
    """
    return documents.withColumns(_quality_columns(model, rule))


def drop_low_quality(
    documents: DataFrame, model: QualityModel, rule: QualityRule = QualityRule()
) -> DataFrame:
    """The rows that ``with_quality`` marks as kept, unchanged."""
    return documents.where(_quality_columns(model, rule)["kept"])


def _quality_columns(model: QualityModel, rule: QualityRule) -> dict[str, Column]:
    def judge(texts: list[str]) -> dict[str, np.ndarray | list[int]]:
        encoded = [text.encode() for text in texts]
        words = Words(encoded).hashes()
        n_repeat_words = _count_repeated_words(words)
        failed = (words.sizes < rule.min_words) | (
            100 * n_repeat_words > rule.max_repeat_percent * words.sizes
        )
        scores = sigmoid(model.margins(texts, words))
        return {
            "n_words": words.sizes,
            "word_chars": [
                len(text) - _count_bytes(data, WHITE_SPACE)
                for text, data in zip(texts, encoded)
            ],
            "n_symbols": [_count_bytes(data, SYMBOLS) for data in encoded],
            "n_dup_lines": [_count_repeated_lines(data) for data in encoded],
            "n_repeat_words": n_repeat_words,
            "base_failed": failed,
            "kept": ~failed & (scores >= rule.min_score),
            "quality_score": scores,
        }

    return text_columns(judge, _SCHEMA)


def _count_bytes(data: bytes, wanted: bytes) -> int:
    return len(data) - len(data.translate(None, wanted))


def _count_repeated_lines(data: bytes) -> int:
    lines = [line for line in data.split(b"\n") if line.strip(WHITE_SPACE)]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: Ragged) -> np.ndarray:
    triples = windows(words, REPEAT_WIDTH)
    rows = triples.rows()
    in_its_text = triples.values + rows.view(np.uint64)
    distinct, counts = tally(in_its_text)
    repeated = np.flatnonzero(locate(distinct[counts > 1], in_its_text)[1])
    # A repeated window adds the words that the one before it has not covered. Texts lie a window apart.
    places = repeated + REPEAT_WIDTH * rows[repeated]
    added = np.minimum(np.diff(places, prepend=-REPEAT_WIDTH), REPEAT_WIDTH)
    return Ragged(added, np.searchsorted(repeated, triples.bounds)).sums()


def _features(texts: list[str], words: Ragged | None = None) -> list[SparseRows]:
    words = words or Words([text.encode() for text in texts]).hashes()
    families = [words, windows(words, 2), *character_ngrams(texts, [_CHARACTER_ORDER])]
    return [
        SparseRows.count(buckets(hashes, _BITS), _BITS).root_shares()
        for hashes in families
    ]


def _margins(
    features: list[SparseRows], weights: np.ndarray, bias: float
) -> np.ndarray:
    return bias + sum(family.times(own) for family, own in zip(features, weights))


def _labelled_blocks(good: Texts, bad: Texts) -> tuple[Iterator[list[str]], np.ndarray]:
    return chain(text_blocks(good), text_blocks(bad)), np.repeat(
        [True, False], [len(good), len(bad)]
    )


def _regress(good: Texts, bad: Texts) -> tuple[np.ndarray, float]:
    blocks, is_good = _labelled_blocks(good, bad)
    features = [SparseRows.stack(list(parts)) for parts in zip(*map(_features, blocks))]

    def objective(point: np.ndarray) -> tuple[float, np.ndarray]:
        weights = point[:-1]
        margins = _margins(features, weights.reshape(_N_FAMILIES, -1), point[-1])
        errors = (sigmoid(margins) - is_good) / len(is_good)
        gradient = (
            np.concatenate([family.transposed_times(errors) for family in features])
            + _RIDGE * weights
        )
        loss = np.mean(softplus(margins) - is_good * margins) + _RIDGE / 2 * (
            weights @ weights
        )
        return loss, np.append(gradient, errors.sum())

    best = minimize(objective, np.zeros((_N_FAMILIES << _BITS) + 1), _FITTING_STEPS)
    return best[:-1].reshape(_N_FAMILIES, -1).astype(np.float32), float(best[-1])


def _platt_scaling(margins: np.ndarray, is_good: np.ndarray) -> list[float]:
    """The slope and shift that turn margins into log odds. Softened targets keep a small sample from certainty."""
    targets = np.where(is_good, 1 - 1 / (is_good.sum() + 2), 1 / ((~is_good).sum() + 2))
    inputs = np.column_stack([margins, np.ones_like(margins)])

    def objective(point: np.ndarray) -> tuple[float, np.ndarray]:
        odds = inputs @ point
        return np.mean(softplus(odds) - targets * odds), (
            sigmoid(odds) - targets
        ) @ inputs / len(targets)

    return minimize(objective, np.array([1.0, 0.0]), _FITTING_STEPS).tolist()
