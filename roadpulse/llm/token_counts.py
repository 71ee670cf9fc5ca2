"""Exact token counting that skips BPE merges for known single-token words."""

from collections.abc import Iterator
from contextlib import suppress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, octet_length

from roadpulse.llm.columns import sanitize_text
from roadpulse.llm.ragged import Ragged, sizes_to_offsets
from roadpulse.llm.vocabulary import ByteLevelVocabulary, WordMerger, split_words


def find_single_token_words(vocabulary: ByteLevelVocabulary) -> list[str]:
    """Return the vocabulary strings that encode to exactly one token. The result depends only on the vocabulary.

    Vocabulary membership is not sufficient: a higher-priority merge can prevent a string's own merge from applying.
    """
    strings = []
    for piece in vocabulary.pieces().values():
        with suppress(UnicodeDecodeError):
            strings.append(piece.decode())
    merger = vocabulary.merger()
    return [string for string in strings if len(merger.ids(string)) == 1]


def with_token_counts(
    documents: DataFrame, vocabulary: ByteLevelVocabulary
) -> DataFrame:
    """Add ``n_bytes``, the text's size in UTF-8, and ``n_tokens``. Both are 0 for a null or empty text.

    Spark splits the text into words. Words from ``find_single_token_words`` count as one token; the rest are
    BPE-encoded once per Arrow batch. Duplicate rows get identical counts, and existing columns with these names are
    overwritten. Texts are never truncated, and empty input produces no rows.
    """
    single_token_words = pa.array(find_single_token_words(vocabulary), pa.string())

    @arrow_udf("long")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        merger = None
        for words in batches:
            merger = merger or vocabulary.merger()
            yield _count_batch_tokens(words, single_token_words, merger)

    text = sanitize_text()
    counts = {
        "n_bytes": octet_length(text).cast("long"),
        "n_tokens": count_tokens(split_words(text, vocabulary)),
    }
    return documents.withColumns(counts)


def _count_batch_tokens(
    words: pa.ListArray, single_token_words: pa.Array, merger: WordMerger
) -> pa.Array:
    encoded = words.flatten().dictionary_encode()
    needs_merging = pc.indices_nonzero(
        pc.invert(pc.is_in(encoded.dictionary, single_token_words))
    ).to_numpy()
    counts = np.ones(len(encoded.dictionary), np.int32)
    counts[needs_merging] = [
        len(merger.ids(word))
        for word in encoded.dictionary.take(needs_merging).to_numpy(False)
    ]
    return pa.array(
        Ragged(
            counts[encoded.indices.to_numpy()], sizes_to_offsets(words.value_lengths())
        ).sums(),
        pa.int64(),
    )
