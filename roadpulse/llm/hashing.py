"""Vectorized hashing of words, word n-grams and character n-grams over batches of texts.

Words and word n-grams are compared by their 64-bit hashes, with a collision probability of about 2**-64 per
comparison.
"""

from collections.abc import Sequence

import numpy as np

from roadpulse.llm.ragged import Ragged, sizes_to_offsets, ragged_ranges

WHITE_SPACE = b" \t\n\v\f\r"
SPACE_AND_PUNCTUATION = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# The multipliers of the SplitMix64 finalizer, and 2**64 and 2**32 divided by the golden ratio.
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)
GOLDEN_64 = np.uint64(0x9E3779B97F4A7C15)
GOLDEN_32 = np.uint32(0x9E3779B1)

_PREFIX_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer for 64-bit integers."""
    mixed = values.astype(np.uint64)
    for shift, multiplier in ((30, _MIX_1), (27, _MIX_2)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    return mixed ^ (mixed >> np.uint64(31))


class Words:
    """A batch of UTF-8 texts split into words on ``separators``, which must include the newline byte."""

    def __init__(self, texts: Sequence[bytes], separators: bytes = WHITE_SPACE):
        self._data = b"\n".join(texts) + b"\n" * 8
        is_word_byte = np.ones(256, np.bool_)
        is_word_byte[list(separators)] = False
        word_mask = np.frombuffer(
            self._data.translate(is_word_byte.tobytes()), np.bool_
        )
        boundaries = np.flatnonzero(np.diff(word_mask, prepend=False))
        self._starts = boundaries[::2].copy()
        self._lengths = boundaries[1::2] - boundaries[::2]
        self._bounds = np.searchsorted(
            self._starts, sizes_to_offsets([len(text) + 1 for text in texts])
        )

    def hashes(self) -> Ragged:
        """Return the word hashes for each text."""
        lengths = self._lengths
        sums = mix64(self._eight_bytes(self._starts, lengths))
        long_words = np.flatnonzero(lengths > 8)
        chunk_indices = ragged_ranges(
            np.ones_like(long_words), (lengths[long_words] - 1) // 8
        )
        word_indices = np.repeat(long_words, chunk_indices.sizes)
        byte_offsets = 8 * chunk_indices.values
        chunks = mix64(
            self._eight_bytes(
                self._starts[word_indices] + byte_offsets,
                lengths[word_indices] - byte_offsets,
            )
        )
        sums[long_words] += np.add.reduceat(
            mix64(chunks + byte_offsets.view(np.uint64)), chunk_indices.bounds[:-1]
        )
        return Ragged(mix64(sums + lengths.view(np.uint64) * GOLDEN_64), self._bounds)

    def stem_hashes(self, prefix_lengths: Sequence[int]) -> list[np.ndarray]:
        """Hash every word's prefix at each of the given byte lengths, which must be less than eight."""
        prefixes = self._eight_bytes(self._starts, self._lengths)
        return [
            mix64(prefixes & _PREFIX_MASKS[n_bytes] | np.uint64(n_bytes << 56))
            for n_bytes in prefix_lengths
        ]

    def _eight_bytes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        sliding_view = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=(1,))
        return sliding_view[starts] & _PREFIX_MASKS.take(lengths, mode="clip")


def hash_word_ngrams(
    words: Ragged, ngram_size: int, keep_short: bool = False
) -> Ragged:
    """Hash each text's word n-grams. With ``keep_short``, a non-empty text with too few words forms one n-gram."""
    sizes = words.sizes
    starts = words.bounds[:-1] + ngram_size * np.arange(len(sizes))
    padded = np.zeros(len(words.values) + ngram_size * (len(sizes) + 1), np.uint64)
    padded[ragged_ranges(starts, sizes).values] = words.values
    positions = ragged_ranges(
        starts, np.maximum(sizes - ngram_size + 1, np.minimum(sizes, int(keep_short)))
    )
    return Ragged(
        mix64(_rolling_hash(padded, ngram_size, GOLDEN_64)[positions.values]),
        positions.bounds,
    )


def hash_character_ngrams(texts: Sequence[str], orders: Sequence[int]) -> list[Ragged]:
    """Return 32-bit character n-gram hashes for each order. Texts are padded with spaces at both ends."""
    padding = " " * (max(orders) - 1)
    code_points = np.frombuffer(
        (padding + padding.join(texts) + padding).encode("utf-32-le"), "<u4"
    )
    mixed = code_points * GOLDEN_32
    mixed ^= mixed >> np.uint32(15)
    offsets = sizes_to_offsets([len(padding) + len(text) for text in texts])
    return [
        Ragged(_rolling_hash(mixed, order, GOLDEN_32)[: offsets[-1]], offsets)
        for order in orders
    ]


def _rolling_hash(
    values: np.ndarray, window_size: int, multiplier: np.unsignedinteger
) -> np.ndarray:
    count = len(values) - window_size + 1
    hashes = values[:count] * multiplier
    for offset in range(1, window_size):
        hashes += values[offset : offset + count]
        hashes *= multiplier
    return hashes
