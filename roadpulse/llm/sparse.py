"""Sparse matrices of hashed features, one row per text."""

from dataclasses import dataclass, replace
from typing import Self

import numpy as np

from roadpulse.llm.ragged import Ragged, sizes_to_offsets, unique_counts


@dataclass(frozen=True)
class SparseRows:
    """A CSR matrix in which row ``i`` is the slice ``bounds[i]:bounds[i + 1]`` of ``columns`` and ``values``."""

    columns: np.ndarray
    values: np.ndarray
    bounds: np.ndarray
    n_columns: int

    @classmethod
    def count(cls, columns: Ragged, bits: int) -> Self:
        """Build a count matrix with ``2**bits`` columns from each row's list of column indices."""
        n_rows = len(columns.sizes)
        # Packed (row, column) keys sort twice as fast in 32 bits, which is usually enough for a block of texts.
        key_dtype = np.uint32 if n_rows << bits < 1 << 32 else np.uint64
        row_starts = np.arange(n_rows + 1, dtype=key_dtype) << key_dtype(bits)
        keys, counts = unique_counts(
            np.repeat(row_starts[:-1], columns.sizes)
            | columns.values.astype(key_dtype, copy=False)
        )
        column_indices = (keys & key_dtype((1 << bits) - 1)).astype(np.int32)
        return cls(
            column_indices,
            counts.astype(np.float32),
            np.searchsorted(keys, row_starts),
            1 << bits,
        )

    @classmethod
    def stack(cls, matrices: list[Self]) -> Self:
        """Stack matrices vertically."""
        return cls(
            np.concatenate([matrix.columns for matrix in matrices]),
            np.concatenate([matrix.values for matrix in matrices]),
            sizes_to_offsets(
                np.concatenate([np.diff(matrix.bounds) for matrix in matrices])
            ),
            matrices[0].n_columns,
        )

    def root_shares(self) -> Self:
        """L1-normalize each row and take square roots, giving unit L2 norm regardless of text length."""
        totals = Ragged(self.values, self.bounds).sums().astype(np.float32)
        return replace(
            self, values=np.sqrt(self.values / np.repeat(totals, np.diff(self.bounds)))
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return ``X @ weights``, the weighted sum of each row."""
        return Ragged(weights.take(self.columns) * self.values, self.bounds).sums()

    def transposed_times(self, row_weights: np.ndarray) -> np.ndarray:
        """Return ``X.T @ row_weights``, the weighted sum of each column."""
        return np.bincount(
            self.columns,
            np.repeat(row_weights, np.diff(self.bounds)) * self.values,
            self.n_columns,
        )


def hash_to_buckets(hashes: Ragged, bits: int) -> Ragged:
    """Map hashes to ``2**bits`` buckets using their most significant bits."""
    hash_dtype = hashes.values.dtype
    return Ragged(
        hashes.values >> hash_dtype.type(8 * hash_dtype.itemsize - bits), hashes.bounds
    )
