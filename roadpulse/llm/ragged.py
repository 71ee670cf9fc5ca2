"""Ragged arrays: variable-length lists stored in one flat array, for vectorized operations on batches of texts."""

from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike


class Ragged(NamedTuple):
    """A ragged array in which list ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def from_arrow(cls, lists: pa.ListArray) -> Self:
        return cls(
            lists.flatten().to_numpy(),
            sizes_to_offsets(lists.value_lengths().fill_null(0).to_numpy()),
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def rows(self) -> np.ndarray:
        """Return the index of the list that each value belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.sizes)

    def lists(self) -> list[np.ndarray]:
        offsets = self.bounds.tolist()
        return [self.values[start:end] for start, end in zip(offsets, offsets[1:])]

    def sums(self) -> np.ndarray:
        """Return the sum of each list, or 0 for an empty list. Floats are summed in double precision."""
        non_empty = self.sizes > 0
        sums = np.zeros(
            len(non_empty),
            np.float64 if self.values.dtype.kind == "f" else self.values.dtype,
        )
        sums[non_empty] = np.add.reduceat(
            self.values, self.bounds[:-1][non_empty], dtype=sums.dtype
        )
        return sums


def sizes_to_offsets(sizes: ArrayLike) -> np.ndarray:
    """Convert list sizes to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ragged_ranges(starts: np.ndarray, sizes: np.ndarray) -> Ragged:
    """Return a ragged array holding ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return Ragged(
        np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes), offsets
    )


def unique_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order, along with their counts."""
    sorted_values = np.sort(values)
    is_boundary = np.ones(len(sorted_values) + 1, np.bool_)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_boundary[1:-1])
    boundaries = np.flatnonzero(is_boundary)
    return sorted_values[boundaries[:-1]], boundaries[1:] - boundaries[:-1]


def search_sorted(
    sorted_values: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary search a sorted array, returning each value's leftmost insertion index and whether it was found."""
    indices = np.searchsorted(sorted_values, values)
    if not len(sorted_values):
        return indices, np.zeros(len(values), np.bool_)
    return indices, sorted_values.take(indices, mode="clip") == values
