"""Ragged arrays stored as flat values and offsets for zero-copy sharing between NumPy and Arrow."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


@dataclass(frozen=True)
class Ragged:
    """A ragged array where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``. Offsets run from 0 to ``len(values)``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: Iterable[int]) -> "Ragged":
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_rows(cls, rows: Sequence[Sequence[int]]) -> "Ragged":
        lengths = np.fromiter(map(len, rows), np.int64, len(rows))
        return cls.of_lengths(
            np.fromiter(chain.from_iterable(rows), np.int32, lengths.sum()), lengths
        )

    @classmethod
    def of_bytes(cls, strings: pa.Array) -> "Ragged":
        """Build a ragged array of UTF-8 bytes. ``strings`` must not contain nulls."""
        if not len(strings):
            return cls.of_lengths(np.empty(0, np.uint8), [])
        strings = strings.cast(pa.large_binary())
        _, offsets, data = strings.buffers()
        offsets = np.frombuffer(offsets, np.int64)[strings.offset :][: len(strings) + 1]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def of_code_points(cls, strings: pa.Array) -> "Ragged":
        """Build a ragged array of Unicode code points. ``strings`` must not contain nulls."""
        utf32_bytes = (
            cls.of_bytes(strings).values.tobytes().decode().encode("utf-32-le")
        )
        return cls.of_lengths(
            np.frombuffer(utf32_bytes, "<u4"), pc.utf8_length(strings).to_numpy()
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def per_value(self, row_values: np.ndarray) -> np.ndarray:
        """Repeat each entry of ``row_values`` once per element in the corresponding row."""
        return np.repeat(row_values, self.lengths)

    def with_values(self, values: np.ndarray) -> "Ragged":
        return Ragged(values, self.offsets)

    def sums(self) -> np.ndarray:
        """Sum each row independently of the others. Empty rows sum to 0."""
        sums = np.zeros(len(self), np.result_type(self.values, np.int64))
        non_empty = self.lengths > 0
        sums[non_empty] = np.add.reduceat(
            self.values, self.offsets[:-1][non_empty], dtype=sums.dtype
        )
        return sums

    def take(self, indices: np.ndarray) -> "Ragged":
        """Return the rows at ``indices``, in the given order."""
        selected = pa.LargeListArray.from_arrays(self.offsets, self.values).take(
            indices
        )
        return Ragged(selected.values.to_numpy(), selected.offsets.to_numpy())

    def expand(self, lookup: "Ragged") -> "Ragged":
        """Replace each value with the elements of the ``lookup`` row at that index."""
        selected = lookup.take(self.values)
        return Ragged(selected.values, selected.offsets[self.offsets])

    def cut(self, start_mask: np.ndarray) -> tuple["Ragged", np.ndarray]:
        """Split rows before each value flagged in ``start_mask``. Return the segments and each row's offset into them."""
        is_boundary = np.append(start_mask, True)
        is_boundary[self.offsets] = True
        offsets = np.flatnonzero(is_boundary)
        return Ragged(self.values, offsets), np.searchsorted(offsets, self.offsets)

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.Array:
        """Return the raw bytes of each row as an Arrow binary array."""
        offsets = self.offsets * self.values.itemsize
        data = np.ascontiguousarray(self.values)
        return pa.Array.from_buffers(
            pa.large_binary(),
            len(self),
            [None, pa.py_buffer(offsets), pa.py_buffer(data)],
        )

    def to_strings(self) -> pa.Array:
        """Return rows of UTF-8 bytes as an Arrow string array."""
        return self.to_binary().view(pa.large_string())


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ranges into parallel arrays of range indices and the integers in each range."""
    lengths = ends - starts
    range_indices = np.repeat(np.arange(len(starts)), lengths)
    return (
        range_indices,
        np.arange(len(range_indices)) + (ends - np.cumsum(lengths))[range_indices],
    )
