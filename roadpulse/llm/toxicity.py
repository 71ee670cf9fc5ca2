"""Toxicity scores learned from confirmed toxic documents and unlabelled text alone.

The method is that of Kiryo, Niu, du Plessis and Sugiyama, "Positive-unlabeled learning with non-negative risk
estimator" (NeurIPS 2017). Unlabelled text is a mixture with a known toxic share, the prior. So the loss on clean text
is the loss on unlabelled text minus the prior times that on toxic text. A model that memorises its examples would
drive this estimate below zero, so it is clamped there.
"""

from dataclasses import dataclass, replace
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from roadpulse.llm.batches import Texts, text_blocks, text_columns
from roadpulse.llm.hashing import SPACE_AND_PUNCTUATION, Words
from roadpulse.llm.memory import release_finished_work
from roadpulse.llm.ragged import Ragged, locate, tally
from roadpulse.llm.sparse import SparseRows
from roadpulse.llm.training import Examples, draw, fetch_examples, sigmoid

THRESHOLD = 0.3

_STEM_BYTES = (4, 5, 6, 7)
_TERMS_PER_WORD = 1 + len(_STEM_BYTES)
_CUE_BITS = 12
# A cue occurs in so many toxic texts, beyond chance by this log likelihood ratio, and is toxic in this share of uses.
_MIN_CUE_TEXTS = 2
_MIN_CUE_EVIDENCE = 4.0
_MIN_CUE_PRECISION = 0.25
# A term's density is its count over the root of the text's length plus a base, in units of words.
_BASE_WORDS, _UNIT_WORDS = 100, 400
# A longer text scores as its worst passage of so many words does.
_PASSAGE_WORDS = 2000
# Fitting clips counts here, so that no one text sways a small sample. Scoring counts every occurrence.
_MAX_FITTED_REPEATS = 8
# In choosing cues, the first density counts as one use, and none counts as more than the second.
_DENSITY_OF_ONE_USE, _MAX_DENSITY = 2.0, 3.5

_LASSO = 0.03
_STEPS = 300
_STEP_SIZE = 0.5
_MOMENTUM = 0.9


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier over cues: hashed words and word stems that toxic texts hold unusually often.

    No weight is negative, so no friendly word can cancel an insult.
    """

    cues: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def train(
        cls,
        documents: DataFrame,
        confirmed: DataFrame,
        prior: float,
        max_confirmed: int = 3000,
        max_unlabelled: int = 9000,
        max_chars: int = 40_000_000,
    ) -> Self:
        """Learn from the documents whose ``doc_id`` is in ``confirmed``, with all documents as unlabelled text.

        ``prior`` is the share of toxic documents in the corpus. The fit runs in one process, on a sample of at most
        ``max_confirmed`` and ``max_unlabelled`` whole texts and ``max_chars`` characters. Null ids are left out.
        Exact and near copies count once, so a much-copied text does not crowd out what the others teach.
        """
        toxic = draw(confirmed.select("doc_id", lit(1).alias("label")), max_confirmed)
        unlabelled = draw(
            documents.select("doc_id", lit(0).alias("label")), max_unlabelled
        )
        model = cls.fit(
            *_without_copies(
                *fetch_examples(documents, toxic.union(unlabelled), max_chars), prior
            )
        )
        release_finished_work(documents.sparkSession)
        return model

    @classmethod
    def fit(cls, toxic: Texts, unlabelled: Texts, prior: float) -> Self:
        """Minimise the non-negative risk. If either kind of text is missing, every text scores 0."""
        if not 0 <= prior <= 1:
            raise ValueError("the prior is a share between 0 and 1")
        if not (len(toxic) and len(unlabelled) and prior):
            return cls(np.empty(0, np.uint64), np.zeros(1 << _CUE_BITS), -np.inf)
        cues = _select_cues(toxic, unlabelled, prior)
        toxic_rows, unlabelled_rows = (
            SparseRows.stack([_features(block, cues) for block in text_blocks(texts)])
            for texts in (toxic, unlabelled)
        )
        return cls(cues, *_minimize_risk(toxic_rows, unlabelled_rows, prior))

    def scores(self, texts: list[str]) -> np.ndarray:
        """The score of each text's worst passage, so that no amount of other text dilutes it."""
        terms, n_words = _terms(texts)
        found, words = _find_cues(terms, self.cues)
        weights = self.weights[found.values]
        totals = Ragged(weights, found.bounds).sums()
        for text in np.flatnonzero(n_words > _PASSAGE_WORDS):
            own = slice(*found.bounds[text : text + 2])
            totals[text] = _heaviest_passage(words[own], weights[own])
        return sigmoid(
            self.bias + _density(totals, np.minimum(n_words, _PASSAGE_WORDS))
        )


def with_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score``, from 0 to 1, and ``predicted``, 1 from the threshold on and otherwise 0.

    A null or empty text gets the model's lowest score, like any text without a cue. Repeated rows are scored alike,
    and columns of these names are replaced. Texts of any length are read whole, and an empty table gives no rows.
    """
    score = _score(model)
    return documents.withColumns(
        {"score": score, "predicted": (score >= threshold).cast("int")}
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """The rows that score below the threshold, unchanged."""
    return documents.where(_score(model) < threshold)


def _score(model: ToxicityModel) -> Column:
    return text_columns(lambda texts: {"score": model.scores(texts)}, "score double")[
        "score"
    ]


def _without_copies(
    toxic: Examples, unlabelled: Examples, prior: float
) -> tuple[Texts, Texts, float]:
    """One text for each group of copies, and the prior among these texts.

    If toxic texts are copied more than others, they are a smaller share of what remains. The prior is lowered to
    match but never raised: too low a one costs little, while too high a one lets clean texts pass for toxic.
    """
    toxic = toxic.without_near_copies()
    unlabelled = unlabelled.without_near_copies()
    return (
        toxic.texts,
        unlabelled.texts,
        prior * min(1.0, toxic.texts_per_document / unlabelled.texts_per_document),
    )


def _terms(texts: list[str]) -> tuple[Ragged, np.ndarray]:
    """The hashes of each text's words and of their stems, and its number of words."""
    words = Words([text.lower().encode() for text in texts], SPACE_AND_PUNCTUATION)
    whole = words.hashes()
    terms = np.column_stack([whole.values, *words.stem_hashes(_STEM_BYTES)])
    return Ragged(terms.ravel(), terms.shape[1] * whole.bounds), whole.sizes


def _find_cues(terms: Ragged, cues: np.ndarray) -> tuple[Ragged, np.ndarray]:
    """For every occurrence of a cue, the cue's number, listed by text, and the number of the word that holds it."""
    # The last two bytes of a hash rule out most terms far more cheaply than a search.
    is_possible = np.zeros(1 << 16, np.bool_)
    is_possible[cues.astype(np.uint16)] = True
    possible = np.flatnonzero(is_possible.take(terms.values.astype(np.uint16)))
    places, is_cue = locate(cues, terms.values[possible])
    positions = possible[is_cue]
    return (
        Ragged(places[is_cue], np.searchsorted(positions, terms.bounds)),
        positions // _TERMS_PER_WORD,
    )


def _heaviest_passage(words: np.ndarray, weights: np.ndarray) -> float:
    """The greatest sum of weights in any passage. None is negative, so only passages that begin at a cue are tried."""
    running = np.append(0.0, np.cumsum(weights))
    return (running[np.searchsorted(words, words + _PASSAGE_WORDS)] - running[:-1]).max(
        initial=0.0
    )


def _features(texts: list[str], cues: np.ndarray) -> SparseRows:
    terms, n_words = _terms(texts)
    counts = SparseRows.count(_find_cues(terms, cues)[0], _CUE_BITS)
    clipped = np.minimum(counts.values, _MAX_FITTED_REPEATS)
    return replace(
        counts, values=_density(clipped, np.repeat(n_words, np.diff(counts.bounds)))
    )


def _density(counts: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """Counts damped in long texts, which hold a few of any term by chance."""
    return counts * np.sqrt(_UNIT_WORDS / (n_words + _BASE_WORDS))


def _select_cues(toxic: Texts, unlabelled: Texts, prior: float) -> np.ndarray:
    """The terms that toxic texts use most clearly more often than unlabelled ones, sorted."""
    terms = _recurring_terms(toxic)
    observed = _count_uses(toxic, terms)
    expected = (_count_uses(unlabelled, terms) + 1) * len(toxic) / len(unlabelled)
    evidence = np.where(
        observed > expected,
        observed * np.log(observed / expected) - (observed - expected),
        0,
    )
    eligible = np.flatnonzero(
        (evidence >= _MIN_CUE_EVIDENCE)
        & (prior * observed / expected >= _MIN_CUE_PRECISION)
    )
    return np.sort(
        terms[
            eligible[np.argsort(-evidence[eligible], kind="stable")[: 1 << _CUE_BITS]]
        ]
    )


def _recurring_terms(texts: Texts) -> np.ndarray:
    """The terms that are in enough of the texts to be cues."""
    in_texts = np.concatenate(
        [
            tally(own)[0]
            for block in text_blocks(texts)
            for own in _terms(block)[0].lists()
        ]
    )
    in_texts.sort()
    later = in_texts[_MIN_CUE_TEXTS - 1 :]
    return tally(later[later == in_texts[: len(later)]])[0]


def _count_uses(texts: Texts, terms: np.ndarray) -> np.ndarray:
    """Squared densities, so that a term that a text dwells on outweighs many passing mentions."""
    uses = np.zeros(len(terms))
    for block_terms, n_words in map(_terms, text_blocks(texts)):
        for own, length in zip(block_terms.lists(), n_words):
            distinct, counts = tally(own)
            places, is_known = locate(terms, distinct)
            clipped = np.minimum(counts[is_known], _MAX_FITTED_REPEATS)
            densities = np.minimum(_density(clipped, length), _MAX_DENSITY)
            uses[places[is_known]] += (densities / _DENSITY_OF_ONE_USE) ** 2
    return uses


def _minimize_risk(
    toxic: SparseRows, unlabelled: SparseRows, prior: float
) -> tuple[np.ndarray, float]:
    """Projected gradient descent on ``prior * toxic risk + max(0, clean risk)`` and a lasso penalty, over the prior.

    The toxic risk has the logistic loss, so that no kind of toxic text is given up. The clean risk has the bounded
    sigmoid loss, so that the chance excess of toxic text among the unlabelled weighs little.
    """
    n_toxic = len(toxic.bounds) - 1
    n_unlabelled = len(unlabelled.bounds) - 1
    point = np.append(np.zeros(toxic.n_columns), np.log(prior))
    weights = point[:-1]
    velocity = np.zeros_like(point)
    for _ in range(_STEPS):
        on_toxic, on_unlabelled = (
            sigmoid(rows.times(weights) + point[-1]) for rows in (toxic, unlabelled)
        )
        has_clean_risk = on_unlabelled.mean() - prior * on_toxic.mean() >= 0
        toxic_slopes = -(1 - on_toxic) * (1 + has_clean_risk * on_toxic) / n_toxic
        unlabelled_slopes = (
            has_clean_risk
            * on_unlabelled
            * (1 - on_unlabelled)
            / (prior * n_unlabelled)
        )
        by_weight = toxic.transposed_times(toxic_slopes) + unlabelled.transposed_times(
            unlabelled_slopes
        )
        gradient = np.append(
            by_weight + _LASSO / n_toxic, toxic_slopes.sum() + unlabelled_slopes.sum()
        )
        velocity = _MOMENTUM * velocity - _STEP_SIZE * gradient
        point += velocity
        np.maximum(weights, 0, out=weights)
    return weights, float(point[-1])
