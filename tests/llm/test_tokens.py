"""Tests for token counting, encoding, decoding and storage, using the ``tokenizers`` library as the reference."""

import json
import random
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from roadpulse.llm import bpe
from roadpulse.llm.batch_encoding import TokenizerFile
from roadpulse.llm.grammar import Grammar
from roadpulse.llm.jobs import BYTE_VOCABULARY, WORD_VOCABULARY
from roadpulse.llm.token_counts import find_single_token_words, with_token_counts
from roadpulse.llm.token_shards import TokenShards
from roadpulse.llm.vocabulary import (
    ByteLevelVocabulary,
    spell,
    split_words,
    get_tokenizer_path,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    sort_rows,
    prose,
)
from tests.settings import with_settings

SMALL_BATCH_SETTINGS = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "97",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="module")
def vocabulary():
    return ByteLevelVocabulary(get_tokenizer_path(BYTE_VOCABULARY))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(get_tokenizer_path(BYTE_VOCABULARY))


def encode_text(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def serialize_token_ids(ids):
    return np.array(ids, "<u4").tobytes()


def generate_random_text_rows(n_rows):
    rng = random.Random(0)
    fragments = [
        *"".join(EDGE_CASE_TEXTS[1:-1]),
        *["<|endoftext|>", "'s", "'ll", "Word", " "] * 9,
    ]
    return [(1000 + i, "".join(rng.choices(fragments, k=30))) for i in range(n_rows)]


def test_pre_tokenization_matches_reference_across_unicode_scripts(
    spark, vocabulary, library
):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x20000),
        *range(0x20000, 0x110000, 23),
    ]
    texts = [
        "".join(f"{chr(cp)}!{chr(cp)}a" for cp in code_points[offset::200])
        for offset in range(200)
    ]
    words_df = documents(spark, list(enumerate(texts))).select(
        "doc_id", split_words(col("text"), vocabulary)
    )
    for doc_id, words in words_df.collect():
        assert list(map(spell, words)) == [
            word for word, _ in library.pre_tokenizer.pre_tokenize_str(texts[doc_id])
        ]


def test_token_counts_match_reference(spark, vocabulary, library):
    rows = make_edge_case_rows() + generate_random_text_rows(1000)
    counts_df = with_token_counts(
        documents(spark, rows, "N_Tokens", "n_bytes", "words"), vocabulary
    )
    expected = [
        (doc_id, len((text or "").encode()), len(encode_text(library, text)), "extra")
        for doc_id, text in rows
    ]
    assert sort_rows(
        counts_df.select("doc_id", "n_bytes", "n_tokens", "words").collect()
    ) == sort_rows(expected)


def test_vocabulary_entry_unreachable_by_merges_is_not_a_single_token(spark, tmp_path):
    tokenizer_config = json.loads(Path(get_tokenizer_path(BYTE_VOCABULARY)).read_text())
    token_to_id = {
        token: token_id
        for token_id, token in enumerate(["a", "b", "c", "bc", "ab", "abc"])
    }
    tokenizer_config["model"] |= {
        "vocab": token_to_id,
        "merges": [["b", "c"], ["a", "b"], ["ab", "c"]],
    }
    (tmp_path / "tiny.json").write_text(
        json.dumps(tokenizer_config | {"added_tokens": []})
    )
    tiny_vocabulary = ByteLevelVocabulary(str(tmp_path / "tiny.json"))
    assert find_single_token_words(tiny_vocabulary) == ["a", "b", "c", "bc", "ab"]
    assert (
        with_token_counts(documents(spark, [(1, "abc")]), tiny_vocabulary).first()[
            "n_tokens"
        ]
        == 2
    )


def test_rejects_vocabulary_without_byte_level_pre_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteLevelVocabulary(get_tokenizer_path(WORD_VOCABULARY))


@pytest.mark.parametrize("common_words", [0, 300])
def test_encoding_matches_reference_and_round_trips(
    spark, vocabulary, library, common_words
):
    rows = make_edge_case_rows() + generate_random_text_rows(1000)
    with with_settings(spark, SMALL_BATCH_SETTINGS):
        encoded_df = bpe.encode(
            documents(spark, rows, "words", "block", "ids"), vocabulary, common_words
        )
        decoded_rows = bpe.decode(encoded_df, vocabulary).collect()
    assert sort_rows(decoded_rows) == sort_rows(
        (doc_id, serialize_token_ids(encode_text(library, text)), text or "")
        for doc_id, text in rows
    )
    assert not spark.catalog.listTables()


def test_encodes_corpus_with_only_null_and_empty_text(spark, vocabulary):
    assert sort_rows(
        bpe.encode(documents(spark, [(1, None), (2, "")]), vocabulary).collect()
    ) == [(1, []), (2, [])]


def test_decoding_arbitrary_ids_matches_reference(spark, vocabulary, library):
    rng = random.Random(0)
    sequences = [
        [rng.choice([rng.randrange(256), rng.randrange(50_300)]) for _ in range(40)]
        for _ in range(200)
    ]
    encoded_df = spark.createDataFrame(
        [*enumerate(sequences), (-1, None), (-2, [None, 64])],
        "doc_id long, ids array<int>",
    )
    expected = {
        doc_id: library.decode(ids, skip_special_tokens=False)
        for doc_id, ids in enumerate(sequences)
    }
    assert dict(
        bpe.decode(encoded_df, vocabulary).drop("id_bytes").collect()
    ) == expected | {-1: "", -2: "a"}


@pytest.mark.parametrize("name", [WORD_VOCABULARY, BYTE_VOCABULARY])
def test_per_word_batch_encoding_matches_reference(name):
    encoder = TokenizerFile(get_tokenizer_path(name)).encoder()
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    latin_text = " ".join(f"{chr(cp)}b B{chr(cp)}" for cp in range(0x250))
    for texts in [""], [
        latin_text,
        *(
            text or ""
            for _, text in make_edge_case_rows() + generate_random_text_rows(3000)
        ),
    ]:
        assert list(encoder(pa.array(texts))) == [
            serialize_token_ids(encode_text(tokenizer, text)) for text in texts
        ]


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.integers(0, 3), max_size=12), max_size=8),
    st.integers(1, 40),
    st.data(),
)
def test_grammar_extracts_original_ids_for_any_range(patterns, repeats, data):
    ids = np.array(
        [token for pattern in patterns for token in pattern * repeats], "<u4"
    )
    grammar = Grammar.from_bytes(**Grammar.compress(ids).to_bytes())
    start = data.draw(st.integers(0, len(ids)))
    stop = data.draw(st.integers(start, len(ids)))
    assert grammar.extract(0, len(ids)).tolist() == ids.tolist()
    assert grammar.extract(start, stop).tolist() == ids[start:stop].tolist()


@pytest.mark.parametrize("n_distinct", [1, 500, 55_000, 70_000])
def test_grammar_compresses_repeats_for_any_alphabet_size(n_distinct):
    ids = np.resize(
        np.random.default_rng(0).permutation(n_distinct).astype("<u4") * 3, 600_000
    )
    grammar = Grammar.from_bytes(**Grammar.compress(ids).to_bytes())
    assert np.array_equal(grammar.extract(0, len(ids)), ids)
    assert len(grammar.sequence) < (0.01 if n_distinct <= 500 else 0.95) * len(ids)
    with pytest.raises(IndexError):
        grammar.extract(0, len(ids) + 1)


def test_shards_store_all_documents_in_order_and_support_range_reads(spark, tmp_path):
    tokenizer_path = get_tokenizer_path(WORD_VOCABULARY)
    shards = TokenShards(str(tmp_path / "shards"))
    rows = make_edge_case_rows() + [
        (100 + seed, prose(seed, 80)) for seed in range(200)
    ]
    tokenizer = Tokenizer.from_file(tokenizer_path)
    with with_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        shards.write(
            documents(spark, rows, "part", "start", "n_tokens"),
            tokenizer_path,
            end_id=1,
            shard_tokens=2000,
        )
    assert (
        shards.shards(spark).count()
        > shards.shards(spark).select("part").distinct().count()
        > 1
    )

    stored_rows = sorted(shards.read(spark).collect(), key=lambda row: row.start)
    expected = [
        (doc_id, serialize_token_ids([*encode_text(tokenizer, text), 1]))
        for doc_id, text in rows
    ]
    assert sort_rows((row.doc_id, row.id_bytes) for row in stored_rows) == sort_rows(
        expected
    )
    assert [row.doc_id for row in stored_rows] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert [row.start for row in stored_rows] == [
        0,
        *accumulate(row.n_tokens for row in stored_rows[:-1]),
    ]
    doc_id_range = range(120, 190, 7)
    assert sort_rows(shards.read(spark, doc_id_range).collect()) == sort_rows(
        row for row in stored_rows if row.doc_id in doc_id_range
    )
