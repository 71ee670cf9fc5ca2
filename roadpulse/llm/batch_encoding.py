"""Batch-encode texts with the ``tokenizers`` library, deduplicating words to avoid repeated encoding."""

import json
import re
import string
import struct
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from roadpulse.llm.ragged import sizes_to_offsets
from roadpulse.llm.vocabulary import spell

# A tokenizer with this config lowercases, removes whitespace and splits letter sequences from other characters.
_LOWERCASE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# A plain word is Latin-1 letters, which normalization only lowercases, then optional ASCII digits and punctuation.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_DIGITS_AND_PUNCTUATION = string.digits + string.punctuation
_PLAIN_WORD = f"^[{_LETTERS}]+[[:digit:][:punct:]]*$"


class TokenizerFile:
    """A ``tokenizers`` JSON definition of any kind, read on the driver and serialized to executors with the tasks."""

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        self._encodes_word_by_word = (
            (config["normalizer"] or {}).get("normalizers") == _LOWERCASE_NORMALIZERS
            and (config["pre_tokenizer"] or {}).get("pretokenizers")
            == _WORD_PRE_TOKENIZERS
            and all(
                re.fullmatch(r"<\S+>", token["content"])
                for token in config["added_tokens"]
            )
            and not any(token["single_word"] for token in config["added_tokens"])
        )

    def encoder(self) -> Callable[[pa.StringArray], Iterator[bytes]]:
        """Return a function that encodes each text as little-endian uint32 token ids.

        No special tokens, truncation or padding are applied. If a word's ids are guaranteed to be independent of its
        context, each distinct word is encoded once per batch. Otherwise each text is encoded in full.
        """
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return partial(
            _encode_by_word if self._encodes_word_by_word else _encode_full_texts,
            tokenizer,
        )


def _encode_by_word(tokenizer: Tokenizer, texts: pa.StringArray) -> Iterator[bytes]:
    words = pc.ascii_split_whitespace(texts)
    dict_encoded = words.flatten().dictionary_encode()
    ids_by_word = _encode_words(tokenizer, dict_encoded.dictionary)
    for start, end in pairwise(sizes_to_offsets(words.value_lengths())):
        token_ids = ids_by_word.take(dict_encoded.indices[start:end])
        _, _, data_buffer = token_ids.buffers()
        yield data_buffer[: token_ids.total_values_length].to_pybytes()


def _encode_words(tokenizer: Tokenizer, words: pa.StringArray) -> pa.BinaryArray:
    """Encode the letters of plain words directly with the BPE model, and the rest with the slower full pipeline."""
    is_plain = pc.match_substring_regex(words, _PLAIN_WORD)
    tokenize = tokenizer.model.tokenize
    letters = pc.utf8_lower(
        pc.ascii_rtrim(pc.if_else(is_plain, words, ""), _DIGITS_AND_PUNCTUATION)
    ).dictionary_encode()
    remainders = pc.if_else(
        is_plain, pc.utf8_ltrim(words, _LETTERS), words
    ).dictionary_encode()
    byte_level_words = (
        word if word.isascii() else spell(word)
        for word in letters.dictionary.to_numpy(False)
    )
    letter_ids = pa.array(
        [
            _pack_ids([token.id for token in tokenize(word)])
            for word in byte_level_words
        ],
        pa.binary(),
    )
    remainder_ids = pa.array(
        _encode_full_texts(tokenizer, remainders.dictionary), pa.binary()
    )
    return pc.binary_join_element_wise(
        letter_ids.take(letters.indices), remainder_ids.take(remainders.indices), b""
    )


def _encode_full_texts(tokenizer: Tokenizer, texts: pa.StringArray) -> Iterator[bytes]:
    for text in texts:
        yield _pack_ids(tokenizer.encode(text.as_py(), add_special_tokens=False).ids)


def _pack_ids(token_ids: list[int]) -> bytes:
    return struct.pack(f"<{len(token_ids)}I", *token_ids)
