"""NumPy helpers for vectorised processing of all rows in a task."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

# 2^64 divided by the golden ratio, and the two multipliers of the SplitMix64 finaliser.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# Below this mean row length, a single prefix sum is faster than a per-row reduction.
_SHORT_ROW_LENGTH = 8


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows in a flat array: row i is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: Iterable[int]) -> Self:
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_bytes(cls, column: pa.Array | pa.ChunkedArray) -> Self:
        """Build a ragged byte array from a string or binary column. Nulls become empty rows."""
        if isinstance(column, pa.ChunkedArray):
            column = column.cast(pa.large_binary()).combine_chunks()
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data or b"", np.uint8)
        return cls(values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def row(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    @property
    def starts(self) -> np.ndarray:
        return self.offsets[:-1]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def row_numbers(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Return the per-row sums of ``weights``, which has one entry per value."""
        totals = np.zeros(len(self), np.result_type(weights, np.int64))
        if totals.dtype == np.int64 and len(weights) < _SHORT_ROW_LENGTH * len(self):
            return np.diff(
                np.concatenate([[0], weights], dtype=np.int64).cumsum()[self.offsets]
            )
        non_empty = self.lengths > 0
        totals[non_empty] = np.add.reduceat(
            weights, self.starts[non_empty], dtype=totals.dtype
        )
        return totals

    def where(self, mask: np.ndarray) -> Self:
        return self.of_lengths(self.values[mask], self.sums(mask))

    def to_binary(self) -> pa.Array:
        offsets = (self.offsets * self.values.itemsize).astype(np.int32)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    ends = np.cumsum(lengths, dtype=np.int64)
    shifts = np.repeat(starts - ends + lengths, lengths)
    return shifts + np.arange(len(shifts))


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive rows equal in all columns."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    boundaries = np.flatnonzero(is_boundary)
    return boundaries[:-1], boundaries[1:] - boundaries[:-1]


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort an array of non-negative integers.

    Sorting values is several times faster than sorting indices, so each pass packs the index and
    as many key bits as fit into one value, starting from the least significant bits.
    """
    keys, positions = keys.astype(np.uint64, copy=False), np.arange(
        len(keys), dtype=np.uint64
    )
    index_bits = len(keys).bit_length()
    order = slice(None)
    for shift in range(0, int(keys.max(initial=1)).bit_length(), 64 - index_bits):
        packed = keys[order] >> shift
        packed <<= index_bits
        packed |= positions
        packed.sort()
        packed &= (1 << index_bits) - 1
        order = order[packed.view(np.int64)] if shift else packed.view(np.int64)
    return order


def slices_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total weight of at most ``limit``.

    An element that exceeds the limit gets its own slice.
    """
    cumsum = np.concatenate([[0], np.cumsum(weights, dtype=np.int64)])
    start = 0
    while start < len(weights):
        stop = max(
            start + 1, int(np.searchsorted(cumsum, cumsum[start] + limit, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the bijective SplitMix64 finaliser."""
    mixed = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def iter_partial_counts(
    batches: Iterable[np.ndarray], capacity: int = 1_000_000
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield partial counts of unsigned keys, flushing on reaching ``capacity`` distinct keys."""
    empty_counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    key_counts = empty_counts
    buffer = []
    buffer_size = 0
    for batch in batches:
        buffer.append(batch)
        buffer_size += len(batch)
        if buffer_size >= capacity:
            key_counts = _merge_counts(*key_counts, buffer)
            buffer = []
            buffer_size = 0
            if len(key_counts[0]) >= capacity:
                yield key_counts
                key_counts = empty_counts
    yield _merge_counts(*key_counts, buffer) if buffer_size else key_counts


def _merge_counts(
    keys: np.ndarray, counts: np.ndarray, batches: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    new_keys = np.sort(np.concatenate(batches))
    starts, lengths = runs(new_keys)
    keys = np.concatenate([keys, new_keys[starts]])
    counts = np.concatenate([counts, lengths])
    order = np.argsort(keys, kind="stable")
    starts, _ = runs(keys[order])
    return keys[order[starts]], np.add.reduceat(counts[order], starts)
