"""Byte-level BPE vocabularies in the JSON format of the ``tokenizers`` library."""

import json
import os
from collections.abc import Iterator
from functools import cache
from pathlib import Path

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_extract_all
from tokenizers import Regex, Tokenizer, pre_tokenizers

# Byte-level BPE maps visible Latin-1 bytes to themselves, and the rest to consecutive code points from U+0100.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_OTHER_BYTES = sorted(set(range(256)).difference(_VISIBLE_BYTES))
_SYMBOLS = "".join(
    chr(256 + _OTHER_BYTES.index(byte) if byte in _OTHER_BYTES else byte)
    for byte in range(256)
)
_BYTE_OF_SYMBOL = {ord(symbol): byte for byte, symbol in enumerate(_SYMBOLS)}

# The ranges that contain all Unicode letters and numbers: the first four planes, excluding surrogates.
_CODE_POINT_RANGES = (range(0xD800), range(0xE000, 0x40000))


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def spell(word: str) -> str:
    """Map a word's UTF-8 bytes to the byte-level BPE alphabet."""
    return word.encode().decode("latin-1").translate(_SYMBOLS)


class WordMerger:
    """Applies a vocabulary's BPE merges to individual words."""

    def __init__(self, tokenizer: Tokenizer, special_ids: dict[str, int]):
        self._tokenize = tokenizer.model.tokenize
        self._special_ids = special_ids

    def ids(self, word: str) -> list[int]:
        if word in self._special_ids:
            return [self._special_ids[word]]
        return [token.id for token in self._tokenize(spell(word))]


class ByteLevelVocabulary:
    """A vocabulary file, read on the driver and serialized with the tasks.

    Its truncation and padding settings are ignored, and no special tokens are added to a text.
    """

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        if not _is_plain_byte_level(config):
            raise ValueError(
                f"{path} is not a byte-level BPE with the standard word split and no normalizer"
            )
        self.special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }

    def merger(self) -> WordMerger:
        return WordMerger(Tokenizer.from_str(self._definition), self.special_ids)

    def pieces(self) -> dict[int, bytes]:
        """Return a mapping from token id to decoded bytes."""
        vocab = json.loads(self._definition)["model"]["vocab"]
        regular_tokens = {
            token_id: token.translate(_BYTE_OF_SYMBOL).encode("latin-1")
            for token, token_id in vocab.items()
            if token not in self.special_ids
        }
        return regular_tokens | {
            token_id: token.encode() for token, token_id in self.special_ids.items()
        }


def split_words(text: Column, vocabulary: ByteLevelVocabulary) -> Column:
    """Pre-tokenize text into words with the standard byte-level pattern. Tokens never cross word boundaries.

    A special token forms its own word and acts as the end of input for the preceding text.
    """
    special = (
        "|".join(
            rf"\Q{token}\E"
            for token in sorted(vocabulary.special_ids, key=len, reverse=True)
        )
        or "(?!)"
    )
    letter = _category_char_class("L")
    number = _category_char_class("N")
    space = r"\p{IsWhite_Space}"
    patterns = [
        rf" ?+[{letter}]++",
        special,
        "'(?:s|t|re|ve|m|ll|d)",
        rf" ?+[{number}]++",
        rf" ?+(?:(?!{special})[^{space}{letter}{number}])++",
        rf"{space}+(?={space}|{special}|\z)",
        space,
    ]
    return regexp_extract_all(text, lit("|".join(patterns)), 0)


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    # ``split_words`` only finds special tokens that start with punctuation, and matches them literally.
    has_unsupported_special_token = any(
        token["content"][0].isalnum() or token["content"][0].isspace() or token[option]
        for token in config["added_tokens"]
        for option in ("lstrip", "rstrip", "single_word")
    )
    return (
        config["model"]["type"] == "BPE"
        and config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not has_unsupported_special_token
    )


@cache
def _category_char_class(name: str) -> str:
    """Return the body of a Java regex character class for a Unicode category.

    The JVM may support an older Unicode version than the tokenizer, so code points that the JVM treats as unassigned
    are classified by the tokenizer instead.
    """
    ranges = "".join(
        rf"\x{{{first:X}}}-\x{{{last:X}}}" for first, last in _category_ranges(name)
    )
    return rf"\p{{{name}}}[\p{{Cn}}&&[{ranges}]]"


def _category_ranges(name: str) -> Iterator[tuple[int, int]]:
    splitter = pre_tokenizers.Split(Regex(rf"\p{{{name}}}+"), "removed", invert=True)
    for code_points in _CODE_POINT_RANGES:
        for run, _ in splitter.pre_tokenize_str("".join(map(chr, code_points))):
            yield ord(run[0]), ord(run[-1])
