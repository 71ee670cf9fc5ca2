"""What the classifiers share: a bounded training sample, and the arithmetic of fitting."""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    crc32,
    desc,
    length,
    lit,
    octet_length,
    pmod,
    xxhash64,
    zeroifnull,
)

from roadpulse.llm.batches import Texts, text_blocks
from roadpulse.llm.columns import whole_text
from roadpulse.llm.hashing import Words, windows
from roadpulse.llm.memory import release_finished_work
from roadpulse.llm.ragged import tally

_LOTS = 1 << 62
_REMEMBERED_STEPS = 6
# A text's sketch is so many of the lowest hashes of its shingles, each of so many words.
_SKETCH_SIZE, _SHINGLE_WORDS = 16, 5


class Examples(NamedTuple):
    """Training texts, and the number of drawn documents that they stand for, copies included."""

    texts: Texts
    n_documents: int

    @property
    def texts_per_document(self) -> float:
        return len(self.texts) / self.n_documents if self.n_documents else 1.0

    def without_near_copies(self) -> Self:
        """Let the earlier texts stand for each text that shares more than half of its sketch with them."""
        seen, is_new = set(), []
        for block in text_blocks(self.texts):
            words = Words([text.lower().encode() for text in block]).hashes()
            for shingles in windows(words, _SHINGLE_WORDS, keep_short=True).lists():
                sketch = set(tally(shingles)[0][:_SKETCH_SIZE].tolist())
                is_new.append(2 * len(sketch & seen) <= len(sketch))
                seen |= sketch
        return self._replace(texts=self.texts.filter(pa.array(is_new, pa.bool_())))


def is_held_out() -> Column:
    """True for a fixed quarter of the documents, which training must not see. False for a null ``doc_id``."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def draw(labelled: DataFrame, max_rows: int) -> DataFrame:
    """At most ``max_rows`` distinct rows of ``doc_id`` and ``label``. The same rows always give the same draw."""
    rows = labelled.select("doc_id", col("label").cast("int")).dropna()
    lot = pmod(xxhash64("doc_id"), lit(_LOTS))
    # Thinned first, or every partition would send its own first ``max_rows`` rows to one task.
    share = 2 * max_rows / max(rows.count(), 1)
    return (
        rows.where(lot / _LOTS <= share)
        .distinct()
        .orderBy(lot, "label")
        .limit(max_rows)
    )


def fetch_examples(
    documents: DataFrame, drawn: DataFrame, max_chars: int
) -> tuple[Examples, Examples]:
    """The whole drawn texts with a positive label, and the others, each shuffled; ``max_chars`` characters at most.

    Copies count once, and so does an id. A text that would take more than a tenth of the room is passed over.
    """
    release_finished_work(documents.sparkSession)
    shuffled = Window.orderBy(xxhash64("text"), "label").rowsBetween(
        Window.unboundedPreceding, 0
    )
    examples = (
        documents.select("doc_id", "text")
        .where(zeroifnull(octet_length("text")) <= max_chars // 10)
        .join(broadcast(drawn), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max(whole_text()).alias("text"))
        .groupBy("label", "text")
        .agg(count("*").alias("n_copies"))
        .withColumn("n_chars", F.sum(length("text")).over(shuffled))
        .where(col("n_chars") <= max_chars)
        .sortWithinPartitions(desc("label"), "n_chars")
        .toArrow()
    )
    n_positive = np.count_nonzero(examples["label"].to_numpy() > 0)
    parts = examples[:n_positive], examples[n_positive:]
    return tuple(
        Examples(part["text"], int(part["n_copies"].to_numpy().sum())) for part in parts
    )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def softplus(margins: np.ndarray) -> np.ndarray:
    """The logistic loss of a negative example with this margin."""
    return np.logaddexp(0.0, margins)


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    start: np.ndarray,
    steps: int,
) -> np.ndarray:
    """Approach the minimum of a smooth convex function by L-BFGS. ``objective`` gives value and gradient."""
    point, (value, gradient) = start, objective(start)
    history = deque(maxlen=_REMEMBERED_STEPS)
    for _ in range(steps):
        move = -_inverse_hessian_times(gradient, history)
        while (trial := objective(point + move))[0] > value + 1e-4 * (
            gradient @ move
        ) + 1e-12:
            move /= 2
        change = trial[1] - gradient
        point, (value, gradient) = point + move, trial
        if move @ change < 1e-9:
            break
        history.append((move, change))
    return point


def _inverse_hessian_times(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    product, shares = gradient.copy(), []
    for move, change in reversed(history):
        shares.append((move @ product) / (move @ change))
        product -= shares[-1] * change
    if history:
        move, change = history[-1]
        product *= (move @ change) / (change @ change)
    for move, change in history:
        product += (shares.pop() - (change @ product) / (move @ change)) * move
    return product
