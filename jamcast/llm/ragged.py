"""Ragged arrays backed by one flat NumPy array, for vectorised processing of many rows per call."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The multipliers of the SplitMix64 finaliser.
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to pseudorandom 64-bit values with a bijective mixing function."""
    values = values.astype(np.uint64)
    for multiplier in _MIX_MULTIPLIERS:
        values ^= values >> np.uint64(31)
        values *= multiplier
    values ^= values >> np.uint64(31)
    return values


def permutation_multipliers(count: int) -> np.ndarray:
    """Return ``count`` odd multipliers, each defining a different pseudorandom permutation of hash values."""
    return mix64(np.arange(1, count + 1)) | np.uint64(1)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    return np.arange(sizes.sum()) + np.repeat(
        starts - (np.cumsum(sizes) - sizes), sizes
    )


def hash_isin(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    """Test membership like ``numpy.isin``, but with a hash lookup."""
    return pc.is_in(pa.array(values), pa.array(value_set)).to_numpy(
        zero_copy_only=False
    )


def chunk_slices(offsets: np.ndarray, max_values: int) -> Iterator[slice]:
    """Yield slices of consecutive rows with at most ``max_values`` values. An oversized row gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            int(np.searchsorted(offsets, offsets[start] + max_values, "right")) - 1,
            start + 1,
        )
        yield slice(start, end)
        start = end


@dataclass(frozen=True)
class Ragged:
    """A ragged array in which row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> Self:
        """Split flat values into rows of the given sizes."""
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    @classmethod
    def of_rows(
        cls, values: np.ndarray, row_indices: np.ndarray, num_rows: int
    ) -> Self:
        """Group values into ``num_rows`` rows by their row index."""
        return cls.of_sizes(
            values[np.argsort(row_indices, kind="stable")],
            np.bincount(row_indices, minlength=num_rows),
        )

    @classmethod
    def from_arrow(cls, hashes: pa.ListArray) -> Self:
        """Build from Spark's lists of signed 64-bit hashes. Null lists become empty rows."""
        sizes = hashes.value_lengths().fill_null(0).to_numpy()
        return cls.of_sizes(hashes.flatten().to_numpy().view(np.uint64), sizes)

    def to_arrow(self) -> pa.ListArray:
        """Convert to Arrow lists of signed 64-bit hashes, since Spark has no unsigned types."""
        return pa.ListArray.from_arrays(self.offsets, self.values.view(np.int64))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def sizes(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def holding(self, values: np.ndarray) -> Self:
        """Return a ragged array with the same offsets and the given values."""
        return Ragged(values, self.offsets)

    def cut(self, starts: np.ndarray, sizes: np.ndarray) -> Self:
        """Build new rows from slices of the flat values."""
        return Ragged.of_sizes(self.values[concat_ranges(starts, sizes)], sizes)

    def take(self, row_indices: np.ndarray) -> Self:
        """Select rows by index, in the given order."""
        starts = self.offsets[row_indices]
        return self.cut(starts, self.offsets[row_indices + 1] - starts)

    def where(self, mask: np.ndarray) -> Self:
        """Filter values by a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def without_runs(self) -> Self:
        """Remove consecutive duplicates within each row."""
        is_run_start = np.ones(len(self.values) + 1, bool)
        is_run_start[1:-1] = self.values[1:] != self.values[:-1]
        is_run_start[self.offsets] = True
        return self.where(is_run_start[:-1])

    def as_sets(self) -> Self:
        """Return each row's distinct values in ascending order."""
        sorted_rows = self.holding(self.values.copy())
        for row in sorted_rows:
            row.sort()
        return sorted_rows.without_runs()

    def reduce(self, ufunc: np.ufunc) -> np.ndarray:
        """Reduce each row with ``ufunc``, returning 0 for empty rows."""
        non_empty = self.sizes > 0
        result = np.zeros((len(self), *self.values.shape[1:]), self.values.dtype)
        result[non_empty] = ufunc.reduceat(self.values, self.offsets[:-1][non_empty])
        return result
