"""Re-Pair compression of a sequence of token ids, with random access.

Based on Larsson and Moffat, "Off-line dictionary-based compression" (2000), which repeatedly replaces the most
frequent pair of adjacent symbols with a new symbol. This implementation replaces many of the most frequent pairs in
each pass, and resolves overlaps in favour of the more frequent pair.
"""

from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np

from roadpulse.llm.hashing import GOLDEN_32, GOLDEN_64
from roadpulse.llm.ragged import sizes_to_offsets, unique_counts

GRAMMAR_PARTS = ("terminals", "rules", "rule_lengths", "sequence")
# A rule and its length take as much space as four symbols, so replacing a rarer pair saves nothing.
MIN_PAIR_COUNT = 5

_RULES_PER_PASS = 1 << 13
_LOOKUP_BITS = 18
# Compression stops after the first pass that shortens the sequence by less than this fraction.
_MIN_GAIN = 0.02


@dataclass(frozen=True)
class Grammar:
    """A grammar-compressed sequence of token ids.

    Symbol ``s`` is either the token id ``terminals[s]`` or, for nonterminals, the pair ``rules[s - len(terminals)]``.
    ``rule_lengths`` holds each rule's expanded length, and ``sequence`` expands to the whole input.
    """

    terminals: np.ndarray
    rules: np.ndarray
    rule_lengths: np.ndarray
    sequence: np.ndarray

    @classmethod
    def compress(cls, ids: np.ndarray) -> Self:
        is_used = np.bincount(ids) > 0
        terminals = np.flatnonzero(is_used).astype("<u4")
        symbol_type = _symbol_dtype(len(terminals))
        sequence = (np.cumsum(is_used) - 1).astype(symbol_type).take(ids)
        rules = np.empty((0, 2), symbol_type)
        lengths = np.ones(len(terminals), "<u4")
        while len(sequence) > MIN_PAIR_COUNT:
            pairs = _pack_adjacent_pairs(sequence)
            top_pairs = _most_frequent_pairs(
                pairs, min(_RULES_PER_PASS, np.iinfo(symbol_type).max - len(lengths))
            )
            if not len(top_pairs):
                break
            sequence, new_rules = _replace(sequence, pairs, top_pairs, len(lengths))
            rules = np.concatenate([rules, new_rules])
            lengths = np.concatenate(
                [lengths, lengths[new_rules[:, 0]] + lengths[new_rules[:, 1]]]
            )
            if len(sequence) > (1 - _MIN_GAIN) * len(pairs):
                break
        return cls(terminals, rules, lengths[len(terminals) :], sequence)

    @classmethod
    def from_bytes(
        cls, terminals: bytes, rules: bytes, rule_lengths: bytes, sequence: bytes
    ) -> Self:
        symbol_type = _symbol_dtype(len(terminals) // 4)
        return cls(
            np.frombuffer(terminals, "<u4"),
            np.frombuffer(rules, symbol_type).reshape(-1, 2),
            np.frombuffer(rule_lengths, "<u4"),
            np.frombuffer(sequence, symbol_type),
        )

    def to_bytes(self) -> dict[str, bytes]:
        """Serialize the four arrays as little-endian unsigned integers."""
        return {name: getattr(self, name).tobytes() for name in GRAMMAR_PARTS}

    def extract(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in ``[start, stop)``, expanding only the symbols that overlap this range."""
        if not 0 <= start <= stop <= self._offsets[-1]:
            raise IndexError(
                f"the range {start} to {stop} is not within {self._offsets[-1]} ids"
            )
        first = np.searchsorted(self._offsets, start, "right") - 1
        last = np.searchsorted(self._offsets, stop)
        base_offset = self._offsets[first]
        n_terminals = len(self.terminals)
        expanded = np.empty(self._offsets[last] - base_offset, self.sequence.dtype)
        symbols = self.sequence[first:last]
        starts = self._offsets[first:last] - base_offset
        while len(symbols):
            expanded[starts] = symbols
            nonterminal_indices = np.flatnonzero(symbols >= n_terminals)
            left, right = self.rules.take(
                symbols[nonterminal_indices] - n_terminals, axis=0
            ).T
            starts = starts[nonterminal_indices]
            symbols = np.concatenate([left, right])
            starts = np.concatenate([starts, starts + self._lengths.take(left)])
        return self.terminals.take(expanded[start - base_offset : stop - base_offset])

    @cached_property
    def _lengths(self) -> np.ndarray:
        return np.concatenate([np.ones(len(self.terminals), "<u4"), self.rule_lengths])

    @cached_property
    def _offsets(self) -> np.ndarray:
        return sizes_to_offsets(self._lengths.take(self.sequence))


def _symbol_dtype(n_terminals: int) -> np.dtype:
    """Return uint16 if it fits the terminals plus one pass of rules, otherwise uint32."""
    return np.dtype("<u2" if n_terminals + _RULES_PER_PASS < 1 << 16 else "<u4")


def _pack_adjacent_pairs(sequence: np.ndarray) -> np.ndarray:
    """Pack each pair of adjacent symbols into one double-width integer."""
    return np.ndarray(
        len(sequence) - 1,
        f"<u{2 * sequence.itemsize}",
        sequence,
        strides=sequence.strides,
    ).copy()


def _most_frequent_pairs(pairs: np.ndarray, limit: int) -> np.ndarray:
    """Return the top ``limit`` pairs that occur at least ``MIN_PAIR_COUNT`` times, most frequent last."""
    sorted_pairs = np.sort(pairs)
    shifted = sorted_pairs[MIN_PAIR_COUNT - 1 :]
    frequent, counts = unique_counts(shifted[shifted == sorted_pairs[: len(shifted)]])
    return frequent[np.argsort(-counts, kind="stable")[:limit][::-1]]


def _replace(
    sequence: np.ndarray, pairs: np.ndarray, top_pairs: np.ndarray, next_symbol: int
) -> tuple[np.ndarray, np.ndarray]:
    """Replace occurrences of ``top_pairs`` with new symbols, and return the updated sequence and the new rules."""
    rank_by_slot = np.zeros(1 << _LOOKUP_BITS, np.uint16)
    np.maximum.at(
        rank_by_slot,
        _hash_to_slots(top_pairs),
        np.arange(1, len(top_pairs) + 1, dtype=np.uint16),
    )
    ranks = rank_by_slot.take(_hash_to_slots(pairs))
    ranks *= np.concatenate([top_pairs[:1], top_pairs]).take(ranks) == pairs
    # All pairs in a run of one symbol have the same rank, so break ties by preferring every second pair.
    priority = np.pad(2 * ranks, 1)
    priority[1:-1:2] += ranks[::2] > 0
    positions = np.flatnonzero(
        (priority[1:-1] > priority[:-2]) & (priority[1:-1] > priority[2:])
    )
    pair_indices = ranks[positions] - 1
    is_applied = np.bincount(pair_indices, minlength=len(top_pairs)) > 0
    replaced = sequence.copy()
    keep_mask = np.ones(len(sequence), np.bool_)
    replaced[positions] = (
        (next_symbol - 1 + np.cumsum(is_applied))
        .astype(sequence.dtype)
        .take(pair_indices)
    )
    keep_mask[positions + 1] = False
    return replaced.compress(keep_mask), top_pairs[is_applied].view(
        sequence.dtype
    ).reshape(-1, 2)


def _hash_to_slots(pairs: np.ndarray) -> np.ndarray:
    multiplier = GOLDEN_32 if pairs.itemsize == 4 else GOLDEN_64
    return (
        pairs * multiplier >> pairs.dtype.type(8 * pairs.itemsize - _LOOKUP_BITS)
    ).astype(np.intp)
