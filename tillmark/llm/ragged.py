"""Ragged arrays stored as two flat arrays: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``.

This matches Arrow's memory layout, so tasks can vectorize operations over a whole batch of texts.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def split_row_ranges(offsets: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split rows into ``(start, stop)`` ranges that exceed ``limit`` values by less than one row."""
    starts = np.flatnonzero(np.diff(offsets[:-1] // limit, prepend=-1))
    return pairwise([*starts.tolist(), len(offsets) - 1])


class RaggedArray(NamedTuple):
    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, array: pa.Array | pa.ChunkedArray, dtype=np.uint8) -> Self:
        """Read each string or binary value as a row of ``dtype``. Nulls become empty rows."""
        array = pc.fill_null(array.cast(pa.large_binary()), b"")
        if isinstance(array, pa.ChunkedArray):
            array = array.combine_chunks()
        _, offsets_buffer, data_buffer = array.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(array) + 1, 8 * array.offset
        )
        values = np.frombuffer(data_buffer or b"", np.uint8)[
            offsets[0] : offsets[-1]
        ].view(dtype)
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def of_lists(cls, array: pa.Array) -> Self:
        """Build from an Arrow list array. Nulls become empty rows."""
        lengths = pc.fill_null(pc.list_value_length(array), 0).to_numpy()
        return cls(pc.list_flatten(array).to_numpy(), lengths_to_offsets(lengths))

    @classmethod
    def of_spans(
        cls, values: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> Self:
        """Build one row from each span of ``values``."""
        offsets = lengths_to_offsets(lengths)
        indices = np.repeat(starts - offsets[:-1], lengths)
        indices += np.arange(offsets[-1])
        return cls(values[indices], offsets)

    @classmethod
    def of_owned(
        cls, values: np.ndarray, row_indices: np.ndarray, row_count: int
    ) -> Self:
        """Group ``values`` into rows by ``row_indices``, preserving order within each row."""
        lengths = np.bincount(row_indices, minlength=row_count)
        return cls(
            values[np.argsort(row_indices, kind="stable")], lengths_to_offsets(lengths)
        )

    @property
    def row_count(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(self.row_count), self.lengths)

    def rows(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:stop] for start, stop in pairwise(self.offsets.tolist())
        )

    def with_values(self, values: np.ndarray) -> Self:
        return RaggedArray(values, self.offsets)

    def take(self, row_indices: np.ndarray) -> Self:
        starts = self.offsets[row_indices]
        return self.of_spans(
            self.values, starts, self.offsets[1:][row_indices] - starts
        )

    def followed_by(self, other: Self) -> Self:
        offsets = np.append(self.offsets, len(self.values) + other.offsets[1:])
        return RaggedArray(np.append(self.values, other.values), offsets)

    def where(self, mask: np.ndarray) -> Self:
        """Filter the values in each row by ``mask``, preserving the row count."""
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.offsets))

    def joined(self, row_offsets: np.ndarray) -> Self:
        """Concatenate the rows between consecutive ``row_offsets``."""
        return RaggedArray(self.values, self.offsets[row_offsets])

    def sorted(self) -> Self:
        result = self.with_values(self.values.copy())
        for row in result.rows():
            row.sort()
        return result

    def counted(self) -> tuple[Self, np.ndarray]:
        """Return each row's distinct values in ascending order, and their counts within the row."""
        sorted_rows = self.sorted()
        is_first = np.ones(len(self.values) + 1, bool)
        is_first[1:-1] = sorted_rows.values[1:] != sorted_rows.values[:-1]
        is_first[self.offsets] = True
        return sorted_rows.where(is_first[:-1]), np.diff(np.flatnonzero(is_first))

    def sums(self) -> np.ndarray:
        """Sum each row independently, so adjacent rows cannot affect the result."""
        totals = np.zeros(
            self.row_count, float if self.values.dtype.kind == "f" else np.int64
        )
        non_empty = self.lengths > 0
        totals[non_empty] = np.add.reduceat(
            self.values, self.offsets[:-1][non_empty], dtype=totals.dtype
        )
        return totals

    def as_binary(self) -> pa.Array:
        byte_offsets = self.offsets.astype(np.int64) * self.values.itemsize
        buffers = [
            None,
            pa.py_buffer(byte_offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), self.row_count, buffers).cast(
            pa.binary()
        )

    def as_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)
