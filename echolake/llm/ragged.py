"""Ragged arrays backed by two flat NumPy arrays, with conversions to and from Arrow."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike, DTypeLike


def lengths_to_bounds(lengths: ArrayLike) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    bounds = lengths_to_bounds(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


class Ragged(NamedTuple):
    """An array of variable-length rows, where row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_bytes(cls, array: pa.Array, dtype: DTypeLike = np.uint8) -> Ragged:
        """Read an Arrow string or binary array without nulls as rows of ``dtype`` values."""
        array = array.cast(pa.large_binary())
        _, offsets, data = array.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        values = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]].view(dtype)
        return cls(values, (bounds - bounds[0]) // values.itemsize)

    @classmethod
    def of_lists(cls, array: pa.Array, field: str | None = None) -> Ragged:
        """Convert an Arrow list array without nulls, optionally selecting one struct field."""
        values = array.flatten() if field is None else array.flatten().field(field)
        return cls(
            values.to_numpy(zero_copy_only=False),
            lengths_to_bounds(array.value_lengths()),
        )

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.lengths)

    def row(self, index: int) -> np.ndarray:
        """Return a view of one row."""
        return self.values[self.bounds[index] : self.bounds[index + 1]]

    def take(self, indices: np.ndarray, skip: int = 0) -> Ragged:
        """Select rows in the given order, dropping the first ``skip`` values of each."""
        starts = self.bounds[indices] + skip
        lengths = self.bounds[1:][indices] - starts
        return Ragged(
            self.values[concat_ranges(starts, lengths)], lengths_to_bounds(lengths)
        )

    def where(self, mask: np.ndarray) -> Ragged:
        """Filter the values within each row by a boolean mask."""
        return Ragged(self.values[mask], lengths_to_bounds(mask)[self.bounds])

    def joined(self, group_bounds: np.ndarray) -> Ragged:
        """Concatenate rows ``group_bounds[i]:group_bounds[i + 1]`` into row ``i``."""
        return Ragged(self.values, self.bounds[group_bounds])

    def split(self, size: int) -> Ragged:
        """Split each row into rows of ``size`` values, the last of which may be shorter."""
        n_chunks = -(-self.lengths // size)
        starts = np.repeat(self.bounds[:-1], n_chunks) + size * concat_ranges(
            np.zeros_like(n_chunks), n_chunks
        )
        return Ragged(self.values, np.append(starts, self.bounds[-1]))

    def appended(self, value: ArrayLike, repeats: ArrayLike = 1) -> Ragged:
        """Return a copy with ``value`` appended to each row ``repeats`` times."""
        values = np.insert(self.values, np.repeat(self.bounds[1:], repeats), value)
        return Ragged(values, lengths_to_bounds(self.lengths + repeats))

    def fold(self, ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Reduce ``values`` per row, using this array's row bounds. Empty rows yield 0."""
        non_empty = self.lengths > 0
        result = np.zeros(len(non_empty), values.dtype)
        result[non_empty] = ufunc.reduceat(values, self.bounds[:-1][non_empty])
        return result

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the values in each row for which ``mask`` is true."""
        return self.fold(np.add, mask.astype(np.int64))

    def to_bytes(self, data_type: pa.DataType | None = None) -> pa.Array:
        """Return each row's bytes as an Arrow binary (default) or string value."""
        offsets = pa.array(self.bounds * self.values.itemsize, pa.int32()).buffers()[1]
        buffers = [None, offsets, pa.py_buffer(self.values)]
        return pa.Array.from_buffers(
            data_type or pa.binary(), len(self.bounds) - 1, buffers
        )

    def to_lists(self) -> pa.Array:
        """Convert to an Arrow list array."""
        return pa.ListArray.from_arrays(pa.array(self.bounds, pa.int32()), self.values)
