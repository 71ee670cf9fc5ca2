"""Detect license texts and notices in documents using the Dice coefficient over word bigrams.

The Dice coefficient is twice the number of shared bigrams divided by the sum of both bigram counts. To reach a
threshold ``d`` against a template of ``n`` bigrams, a passage needs between ``n * d / (2 - d)`` and
``n * (2 - d) / d`` bigrams, and the overlap must be at least the lower bound. These bounds prune nearly all templates
for a document, and nearly all passages for a template.
"""

import heapq
import re
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain, compress, count, pairwise, takewhile
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import zeroifnull

from roadpulse.llm.batches import compute_text_columns
from roadpulse.llm.license_templates import LICENSE_TEMPLATES

MIN_DICE = 0.85
# Limit the total size because every task holds all templates in memory.
MAX_TEMPLATE_BYTES = 8 << 20

_WORD = re.compile(r"[^\W_]+")
_TOKEN = re.compile(r"\S+")
# Spelling variants that are equivalent in license text.
_SPELLING_REPLACEMENTS = {
    "licenc": "licens",
    "https": "http",
    "non-commercial": "noncommercial",
}
_EPSILON = 1e-9
# A digit within this many words after a license name is treated as its version, as in "CC BY-NC-SA 3.0".
_VERSION_LOOKAHEAD_WORDS = 3

_SCHEMA = "license string, dice double, matches array<struct<license: string, dice: double, start: long, end: long>>"


class Match(NamedTuple):
    """A character span ``[start, end)`` that matches a template of ``license``."""

    license: str
    dice: float
    start: int
    end: int


def normalized_words(text: str) -> list[str]:
    """Split text into words, dropping punctuation and normalizing case, Unicode forms and spelling variants."""
    normalized = unicodedata.normalize("NFKC", text).casefold()
    for variant, canonical in _SPELLING_REPLACEMENTS.items():
        normalized = normalized.replace(variant, canonical)
    return _WORD.findall(normalized)


class _Occurrences(NamedTuple):
    """Positions of a template's bigrams in a text. Each counts only in passages starting after its ``counts_after``.

    A bigram that occurs ``k`` times in the template adds to the overlap at most ``k`` times per passage. An occurrence
    therefore counts only if the ``k``-th previous one is outside the passage, which lets a single cumulative sum score
    all passages with the same start.
    """

    places: np.ndarray
    counts_after: np.ndarray


class LicenseScanner:
    """Fuzzy-matches passages against ``(license, text)`` templates. A passage can start and end at any word."""

    def __init__(
        self,
        templates: Iterable[tuple[str, str]] = LICENSE_TEMPLATES,
        min_dice: float = MIN_DICE,
    ):
        if not 0 < min_dice <= 1:
            raise ValueError("the Dice threshold must be above 0 and at most 1")
        tokenized = [
            (name, words)
            for name, text in templates
            if len(words := normalized_words(text)) > 1
        ]
        self._templates = [
            (name, Counter(pairwise(words))) for name, words in tokenized
        ]
        self._versions = [_extract_trailing_version(words) for _, words in tokenized]
        self._min_dice = min_dice
        self._sizes = sizes = np.array(
            [bigrams.total() for _, bigrams in self._templates]
        )
        self._smallest = np.ceil(sizes * min_dice / (2 - min_dice) - _EPSILON).astype(
            int
        )
        self._largest = np.floor(sizes * (2 - min_dice) / min_dice + _EPSILON).astype(
            int
        )
        # Inverted index from bigram to template IDs, with one entry per occurrence in the template.
        self._holders = {}
        for template_id, (_, bigrams) in enumerate(self._templates):
            for bigram in bigrams.elements():
                self._holders.setdefault(bigram, []).append(template_id)

    def scan(self, text: str) -> list[Match]:
        """Return the license matches in a text, ordered by position.

        Overlaps are resolved by highest Dice score, then longest span, earliest start and license name.
        A match never displaces one whose template is at least twice as long, since a license may quote a notice.
        """
        words = normalized_words(text)
        shared_bigrams = self._holders.keys() & pairwise(words)
        template_ids = np.fromiter(
            chain.from_iterable(map(self._holders.get, shared_bigrams)), np.intp
        )
        candidates = np.flatnonzero(
            np.bincount(template_ids, minlength=len(self._templates)) >= self._smallest
        )
        if not len(candidates):
            return []
        bigrams = list(pairwise(words))
        hits = {
            idx: _find_occurrences(bigrams, self._templates[idx][1])
            for idx in candidates.tolist()
        }
        starts = [
            (idx, start)
            for idx, template_hits in hits.items()
            for start in self._starts(idx, template_hits)
        ]
        matches = self._choose(text, words, starts, hits) if starts else []
        return sorted(matches, key=lambda match: (match.start, -match.end))

    def _starts(self, template_id: int, hits: _Occurrences) -> list[int]:
        """Return candidate start positions. Only template bigrams qualify, as any other at a boundary lowers Dice."""
        positions = hits.places
        n_in_window = np.searchsorted(
            positions, positions + self._largest[template_id]
        ) - np.arange(len(positions))
        return positions[n_in_window >= self._smallest[template_id]].tolist()

    def _closest_passage(
        self, template_id: int, hits: _Occurrences, start: int, limit: int
    ) -> tuple[float, int]:
        """Return the Dice score and end of the best passage from word ``start`` that ends before word ``limit``."""
        window = slice(
            *np.searchsorted(
                hits.places, [start, min(start + self._largest[template_id], limit - 1)]
            )
        )
        positions = hits.places[window]
        if not len(positions):
            return 0.0, start
        dice = (
            2
            * np.cumsum(hits.counts_after[window] < start)
            / (positions + 1 - start + self._sizes[template_id])
        )
        return float(dice.max()), int(positions[-1 - dice[::-1].argmax()]) + 2

    def _choose(
        self,
        text: str,
        words: list[str],
        starts: list[tuple],
        hits: dict[int, _Occurrences],
    ) -> list[Match]:
        """Select matches greedily, best first. A conflicting passage is truncated at the conflict and rescored."""
        spans = list(_word_spans(text))
        heap = []
        selected = []
        # Size of the selected template covering each word, or 0 if there is none.
        covering_sizes = np.zeros(len(spans), np.int64)

        def push_candidate(template_id: int, start: int, limit: int) -> None:
            dice, end = self._closest_passage(
                template_id, hits[template_id], start, limit
            )
            if dice >= self._min_dice and not _has_version_mismatch(
                words, end, self._versions[template_id]
            ):
                match = Match(
                    self._templates[template_id][0],
                    dice,
                    spans[start][0],
                    spans[end - 1][1],
                )
                heapq.heappush(
                    heap, (_match_sort_key(match), template_id, start, end, match)
                )

        for template_id, start in starts:
            push_candidate(template_id, start, len(spans))
        while heap:
            _, template_id, start, end, match = heapq.heappop(heap)
            size = self._sizes[template_id]
            has_conflict = 2 * covering_sizes[start:end] > size
            if has_conflict.any():
                push_candidate(template_id, start, start + int(has_conflict.argmax()))
            else:
                covering_sizes[start:end] = size
                selected.append(match)
        return selected


def read_templates(
    spark: SparkSession, folder: str, max_bytes: int = MAX_TEMPLATE_BYTES
) -> list[tuple[str, str]]:
    """Read templates from a directory with one text file per license, such as the SPDX license list.

    Each template is named after its file, without any ``.txt`` suffix. Raises ``ValueError`` if the total size
    exceeds ``max_bytes``.
    """
    files = spark.read.format("binaryFile").load(folder)
    n_bytes = files.agg(zeroifnull(F.sum("length"))).first()[0]
    if n_bytes > max_bytes:
        raise ValueError(
            f"the templates take {n_bytes} bytes, more than the {max_bytes} allowed"
        )
    return sorted(
        (
            file.path.rpartition("/")[2].removesuffix(".txt"),
            file.content.decode(errors="replace"),
        )
        for file in files.select("path", "content").collect()
    )


def with_licenses(
    documents: DataFrame, scanner: LicenseScanner | None = None
) -> DataFrame:
    """Add the best match's ``license`` and ``dice``, and all ``matches`` with their character offsets.

    If nothing matches, as with null or empty text, ``license`` and ``dice`` are null and ``matches`` is empty.
    Duplicate rows get the same result, and existing output columns are overwritten. Ties are broken as in
    ``LicenseScanner.scan``. A notice nested in a longer match is listed but never selected as the best match.
    Texts are never truncated, and empty input returns an empty DataFrame.
    """
    scanner = scanner or LicenseScanner()

    def scan_batch(texts: list[str]) -> dict[str, list]:
        all_matches = [scanner.scan(text) for text in texts]
        best_matches = [
            min(_drop_nested_matches(matches), key=_match_sort_key, default=None)
            for matches in all_matches
        ]
        return {
            "license": [match and match.license for match in best_matches],
            "dice": [match and match.dice for match in best_matches],
            "matches": all_matches,
        }

    return documents.withColumns(compute_text_columns(scan_batch, _SCHEMA))


def _drop_nested_matches(matches: list[Match]) -> Iterator[Match]:
    """Yield the matches that are not contained in another match. The input must be sorted by position."""
    max_end = 0
    for match in matches:
        if match.end > max_end:
            max_end = match.end
            yield match


def _extract_trailing_version(words: list[str]) -> str | None:
    """Return the first of the trailing numeric words (the major version), or None if there are none."""
    numbers = list(takewhile(str.isdigit, reversed(words)))
    return numbers[-1] if numbers else None


def _has_version_mismatch(words: list[str], end: int, version: str | None) -> bool:
    """Check whether a passage stops just before a version number that differs from the template's."""
    if version is None or words[end - 1].isdigit():
        return False
    digits = (
        word
        for word in words[end : end + _VERSION_LOOKAHEAD_WORDS]
        if len(word) == 1 and word.isdigit()
    )
    return next(digits, version) != version


def _word_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield the original character span of each word from ``normalized_words``, including attached punctuation.

    Words that are split or merged by normalization share the span of their whole whitespace-delimited token.
    """
    for token in _TOKEN.finditer(text):
        n_words = (
            1
            if token[0].isascii() and token[0].isalnum()
            else len(normalized_words(token[0]))
        )
        if (
            n_words > 1
            and len(
                starts := [word.start() for word in _WORD.finditer(text, *token.span())]
            )
            == n_words
        ):
            yield from pairwise([token.start(), *starts[1:], token.end()])
        else:
            yield from [token.span()] * n_words


def _find_occurrences(bigrams: list[tuple], template_counts: Counter) -> _Occurrences:
    positions = list(compress(count(), map(template_counts.__contains__, bigrams)))
    positions_by_bigram = defaultdict(list)
    counts_after = []
    for position in positions:
        previous_positions = positions_by_bigram[bigrams[position]]
        max_count = template_counts[bigrams[position]]
        counts_after.append(
            previous_positions[-max_count]
            if len(previous_positions) >= max_count
            else -1
        )
        previous_positions.append(position)
    return _Occurrences(np.array(positions, np.int64), np.array(counts_after, np.int64))


def _match_sort_key(match: Match) -> tuple:
    return -match.dice, match.start - match.end, match.start, match.license
