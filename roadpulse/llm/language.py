"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from roadpulse.llm.batches import iter_text_blocks, compute_text_columns
from roadpulse.llm.columns import sanitize_text
from roadpulse.llm.hashing import hash_character_ngrams
from roadpulse.llm.ragged import Ragged
from roadpulse.llm.sparse import SparseRows, hash_to_buckets

UNDETERMINED = "und"
# Caps the broadcast matrix at 64 MB, given 2**_HASH_BITS float32 columns per language.
MAX_LANGUAGES = 256

_HASH_BITS = 16
_NGRAM_ORDERS = (1, 2, 3)
_SMOOTHING = 0.1


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes parameters: a log prior and a row of n-gram log probabilities per language, sorted by language."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    @classmethod
    def train(cls, documents: DataFrame) -> Self:
        """Train on documents with a non-null ``lang``. N-gram counts are pre-aggregated within each partition."""
        labeled_df = documents.select(
            col("lang").cast("string"), sanitize_text().alias("text")
        ).dropna(subset="lang")
        doc_counts = dict(
            sorted(
                labeled_df.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
            )
        )
        if len(doc_counts) > MAX_LANGUAGES:
            raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
        languages = list(doc_counts)
        cell_counts = (
            labeled_df.mapInArrow(
                lambda batches: _count_ngrams(batches, languages), "cell int, n long"
            )
            .groupBy("cell")
            .agg(F.sum("n").alias("n"))
            .toArrow()
        )
        counts = np.full((len(languages), 1 << _HASH_BITS), _SMOOTHING)
        counts.ravel()[cell_counts["cell"].to_numpy()] += cell_counts["n"].to_numpy()
        priors = np.array(list(doc_counts.values())) / sum(doc_counts.values())
        return cls(
            languages,
            np.log(priors),
            np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32),
        )


def with_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most likely language, and ``score``, its posterior probability.

    Ties are broken alphabetically. Null texts and texts without letters get ``und`` with score 0, as do all texts if
    the model has no languages. Duplicate rows get the same prediction, and existing output columns are overwritten.
    Texts are never truncated, and empty input returns an empty DataFrame.
    """
    languages = np.array(model.languages, object)
    log_priors = model.log_priors
    broadcast_log_probs = documents.sparkSession.sparkContext.broadcast(
        model.log_probabilities
    )

    def predict_batch(texts: list[str]) -> dict[str, np.ndarray]:
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if len(languages):
            ngram_counts = [
                SparseRows.count(indices, _HASH_BITS)
                for indices in _ngram_feature_indices(texts)
            ]
            log_likelihoods = [
                sum(counts.times(row) for counts in ngram_counts)
                for row in broadcast_log_probs.value
            ]
            has_letter = np.array([any(map(str.isalpha, text)) for text in texts])
            log_joint = (np.column_stack(log_likelihoods) + log_priors)[has_letter]
            predictions[has_letter] = languages[log_joint.argmax(axis=1)]
            scores[has_letter] = 1 / np.exp(
                log_joint - log_joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
        return {"lang_pred": predictions, "score": scores}

    return documents.withColumns(
        compute_text_columns(predict_batch, "lang_pred string, score double")
    )


def _ngram_feature_indices(texts: list[str]) -> list[Ragged]:
    return [
        hash_to_buckets(hashes, _HASH_BITS)
        for hashes in hash_character_ngrams(
            [text.lower() for text in texts], _NGRAM_ORDERS
        )
    ]


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], languages: list[str]
) -> Iterator[pa.RecordBatch]:
    counts_by_language = defaultdict(lambda: np.zeros(1 << _HASH_BITS, np.int64))
    for batch in batches:
        for language in batch["lang"].unique().to_pylist():
            for block in iter_text_blocks(
                batch["text"].filter(pc.equal(batch["lang"], language))
            ):
                for indices in _ngram_feature_indices(block):
                    counts_by_language[language] += np.bincount(
                        indices.values, minlength=1 << _HASH_BITS
                    )
    for language, counts in counts_by_language.items():
        nonzero = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "cell": ((languages.index(language) << _HASH_BITS) + nonzero).astype(
                    np.int32
                ),
                "n": counts[nonzero],
            }
        )
