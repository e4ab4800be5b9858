"""Vectorised helpers for NumPy and Arrow arrays within a single task."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOWER_HALF = np.uint64(0xFFFFFFFF)

_BLOCK_ROWS = 1 << 14


class RaggedArray(NamedTuple):
    """Variable-length rows, where row `i` is `values[offsets[i]:offsets[i + 1]]` and offsets start at 0."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_sizes(
        cls, values: np.ndarray, sizes: Sequence[int] | np.ndarray
    ) -> RaggedArray:
        return cls(values, sizes_to_offsets(sizes))

    @classmethod
    def of_lists(cls, lists: pa.ChunkedArray) -> RaggedArray:
        return cls.of_sizes(
            pc.list_flatten(lists).to_numpy(), pc.list_value_length(lists).to_numpy()
        )

    @classmethod
    def of_bytes(cls, texts: pa.Array | pa.ChunkedArray) -> RaggedArray:
        """Build one row of bytes per string. Nulls become empty rows."""
        texts = texts.cast(pa.large_binary())
        if texts.null_count:
            texts = texts.fill_null(b"")
        if isinstance(texts, pa.ChunkedArray):
            texts = texts.chunk(0) if texts.num_chunks == 1 else texts.combine_chunks()
        if not len(texts):
            return cls.of_sizes(np.empty(0, np.uint8), [])
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def joined(cls, parts: Sequence[RaggedArray]) -> RaggedArray:
        return cls.of_sizes(
            *map(np.concatenate, zip(*((part.values, part.sizes) for part in parts)))
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.sizes)

    def take(self, row_indices: np.ndarray) -> RaggedArray:
        sizes = self.offsets[row_indices + 1] - self.offsets[row_indices]
        return RaggedArray.of_sizes(
            self.values[concat_ranges(self.offsets[row_indices], sizes)], sizes
        )

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter values by a boolean mask, preserving all rows."""
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.offsets))

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the values selected by `mask` in each row."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets))

    def reduce(self, ufunc: np.ufunc) -> np.ndarray:
        """Reduce each row with `ufunc`, returning 0 for empty rows."""
        non_empty = self.sizes > 0
        result = np.zeros(len(non_empty), self.values.dtype)
        result[non_empty] = ufunc.reduceat(self.values, self.offsets[:-1][non_empty])
        return result

    def distinct(self) -> RaggedArray:
        """Return the distinct values of each row in ascending order."""
        values = self.values.copy()
        for start, end in pairwise(self.offsets.tolist()):
            values[start:end].sort()
        is_first = is_run_start(values)
        is_first[self.offsets[:-1][self.sizes > 0]] = True
        return RaggedArray(values, self.offsets).where(is_first)

    def slices(self, n_values: int) -> Iterator[RaggedArray]:
        """Yield consecutive batches of about `n_values` values without splitting rows."""
        for row_slice in row_slices(self.offsets, n_values):
            offsets = self.offsets[row_slice.start : row_slice.stop + 1]
            yield RaggedArray(
                self.values[offsets[0] : offsets[-1]], offsets - offsets[0]
            )

    def to_lists(self) -> pa.Array:
        """Convert rows of 64-bit values to an Arrow list array matching Spark's `array<bigint>`."""
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), self.values.view(np.int64)
        )

    def to_binary(self) -> pa.Array:
        """Return the raw bytes of each row as an Arrow binary array."""
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self.offsets) - 1, buffers
        ).cast(pa.binary())


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert row sizes to start offsets, followed by the end offset of the last row."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def row_slices(offsets: np.ndarray, n_values: int) -> list[slice]:
    """Split rows into one or more slices, each with fewer than `n_values` values excluding its last row."""
    boundaries = run_starts(offsets[:-1] // n_values)[1:].tolist()
    return [
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries, len(offsets) - 1])
    ]


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask selecting the first row and each row that differs from the previous one."""
    mask = np.zeros(len(columns[0]), bool)
    mask[:1] = True
    for column in columns:
        mask[1:] |= column[1:] != column[:-1]
    return mask


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows."""
    return np.flatnonzero(is_run_start(*columns))


def apply_blockwise(
    func: Callable[..., np.ndarray], *columns: np.ndarray
) -> np.ndarray:
    """Apply a row-wise function in blocks small enough for intermediate arrays to stay in the CPU cache."""
    result = np.empty(len(columns[0]), func(*(column[:0] for column in columns)).dtype)
    for start in range(0, len(result), _BLOCK_ROWS):
        block = slice(start, start + _BLOCK_ROWS)
        result[block] = func(*(column[block] for column in columns))
    return result


def approximate_argsort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort uint64 keys, ignoring the low bits needed to store a row index.

    Packing the row index into those bits and sorting directly is several times faster than `argsort`.
    """
    row_mask = np.uint64((1 << len(keys).bit_length()) - 1)
    packed = keys & ~row_mask
    packed |= np.arange(len(keys), dtype=np.min_scalar_type(len(keys)))
    packed.sort()
    packed &= row_mask
    return packed.view(np.int64)


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable `argsort` of uint64 keys. Fast when most keys differ in their high bits."""
    order = approximate_argsort(keys)
    return order.take(np.argsort(keys.take(order), kind="stable"))


def factorize(values: np.ndarray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode values in order of appearance. Returns each value's code and each code's first index."""
    codes = pc.dictionary_encode(values).indices.to_numpy()
    return codes, run_starts(np.maximum.accumulate(codes))


def lookup_indices(
    values: np.ndarray | pa.Array, value_set: np.ndarray | pa.Array
) -> np.ndarray:
    """Return the index of each value in `value_set`, or -1 if it is not found."""
    return pc.index_in(values, value_set=pa.array(value_set)).fill_null(-1).to_numpy()


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    mixed = values.view(np.uint64) + GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def row_hashes(*columns: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash for each row of the integer columns."""
    hashes = np.uint64(0)
    for column in columns:
        hashes = mix(hashes + column.astype(np.uint64, copy=False))
    return hashes


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset from 0 through `len(data)`, zero-padded at the end."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def window_hashes(hashes: np.ndarray, width: int, input_width: int = 1) -> np.ndarray:
    """Hash each sliding window of `width` positions, given hashes that each cover `input_width` positions."""
    for shift in _doubling_shifts(input_width, width):
        hashes = (
            hashes[:-shift] * (GOLDEN_GAMMA + np.uint64(2 * shift)) + hashes[shift:]
        )
    return hashes


def sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the first minimum in each window of `width` hashes, comparing only the high 32 bits."""
    minima = hashes & ~_LOWER_HALF | np.arange(len(hashes), dtype=np.uint64)
    for shift in _doubling_shifts(1, width):
        minima = np.minimum(minima[:-shift], minima[shift:])
    return (minima & _LOWER_HALF).view(np.int64)


def _doubling_shifts(width: int, target_width: int) -> Iterator[int]:
    """Yield the shifts that grow windows from `width` to `target_width` by merging each with a shifted window."""
    while width < target_width:
        yield (shift := min(width, target_width - width))
        width += shift
