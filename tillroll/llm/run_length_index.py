"""A run-length Burrows-Wheeler transform (BWT) index with sampled run ends, built over the texts of a single task.

This is the r-index of Gagie, Navarro and Prezza (2018). Matching statistics are computed following Bannai, Gagie and
I (2020): a backward pass finds the pointers, using suffix array samples at run boundaries; lengths are computed after.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tillroll.llm.arrays import (
    RaggedArray,
    uint64_windows,
    is_run_start,
    sizes_to_offsets,
    run_starts,
)


class MatchingStatistics(NamedTuple):
    """For each text position: its suffix array row, the previous row's suffix, and their common prefix length."""

    rows: np.ndarray
    pointers: np.ndarray
    lengths: np.ndarray


class RunLengthIndex:
    """An index over one or more texts. Positions refer to their concatenation, with a unique separator after each."""

    def __init__(self, texts: RaggedArray):
        n_texts = len(texts.sizes)
        self._sizes = texts.sizes
        self._separators = texts.offsets[1:] + np.arange(n_texts)
        symbols = np.insert(
            texts.values.astype(np.int32) + n_texts,
            texts.offsets[1:],
            np.arange(n_texts),
        )
        self._text = uint64_windows((symbols - n_texts).astype(np.uint8))

        suffix_array = _build_suffix_array(symbols)
        bwt = symbols[suffix_array - 1]
        run_start_mask = is_run_start(bwt)
        self._run_starts = np.flatnonzero(run_start_mask)
        self._run_bits = np.packbits(
            np.pad(run_start_mask, (0, -len(symbols) % 64)), bitorder="little"
        ).view("<u8")
        self._runs_before = sizes_to_offsets(np.bitwise_count(self._run_bits))

        # Sorting the runs by symbol gives the BWT matrix's first column, where each run follows the previous run's end.
        lengths = np.diff(self._run_starts, append=len(symbols))
        run_heads = bwt[self._run_starts].astype(np.min_scalar_type(n_texts + 255))
        symbol_order = np.argsort(run_heads, kind="stable")
        end_samples = suffix_array[self._run_starts + lengths - 1]
        self._first_rows, self._samples_above = np.empty((2, len(lengths)), np.int64)
        self._first_rows[symbol_order] = sizes_to_offsets(lengths[symbol_order])[:-1]
        self._samples_above[symbol_order] = np.roll(
            end_samples[symbol_order] - 1, 1
        ) % len(symbols)

    @property
    def n_runs(self) -> int:
        return len(self._run_starts)

    def matching_statistics(self) -> MatchingStatistics:
        """Compute matching statistics for all texts at once, scanning backward one symbol per step."""
        size = self._separators[-1] + 1
        rows = np.zeros(size, np.int64)
        pointers = np.full(size, size - 1)
        is_sampled = np.ones(size, bool)
        row = np.argsort(-self._sizes)
        position = self._separators[row]
        pointer = self._separators[row - 1]
        rows[position], pointers[position] = row, pointer
        for n_active in len(row) - np.cumsum(np.bincount(self._sizes))[:-1]:
            row = row[:n_active]
            position = position[:n_active] - 1
            run = self._run_of(row)
            run_offset = row - self._run_starts[run]
            pointer = np.where(
                run_offset == 0, self._samples_above[run], pointer[:n_active] - 1
            )
            row = self._first_rows[run] + run_offset
            rows[position], pointers[position], is_sampled[position] = (
                row,
                pointer,
                run_offset == 0,
            )

        # Within a run each step extends the match by one symbol, so bytes are only compared at sampled positions.
        sampled_idx = np.flatnonzero(is_sampled)
        match_ends = sampled_idx + self._common_lengths(
            sampled_idx, pointers[sampled_idx]
        )
        return MatchingStatistics(
            rows,
            pointers,
            np.repeat(match_ends, np.diff(sampled_idx, prepend=-1)) - np.arange(size),
        )

    def later_occurrences(self, min_length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and offset of each substring of `min_length` bytes that also occurs earlier."""
        rows, pointers, lengths = self.matching_statistics()
        matches = np.flatnonzero(lengths >= min_length)
        matches = matches[np.argsort(rows[matches])]
        # A substring's occurrences fill consecutive rows, with adjacent rows sharing at least `min_length` bytes.
        group_starts = run_starts(rows[matches] - np.arange(len(matches)))
        is_duplicate = np.zeros(len(rows), bool)
        is_duplicate[matches] = is_duplicate[pointers[matches]] = True
        is_duplicate[
            np.minimum.reduceat(np.minimum(matches, pointers[matches]), group_starts)
        ] = False
        positions = np.flatnonzero(is_duplicate)
        text_idx = np.searchsorted(self._separators, positions)
        return text_idx, positions - (self._separators - self._sizes)[text_idx]

    def _run_of(self, rows: np.ndarray) -> np.ndarray:
        word_idx = rows >> 6
        return (
            self._runs_before[word_idx]
            + np.bitwise_count(self._run_bits[word_idx] << (~rows & 63).view(np.uint64))
            - 1
        )

    def _common_lengths(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        text_ends = np.repeat(self._separators, self._sizes + 1)
        limits = np.minimum(text_ends[a] - a, text_ends[b] - b)
        lengths = np.zeros(len(a), np.int64)
        active = np.arange(len(a))
        offset = 0
        while len(active):
            difference = self._text[a[active] + offset] ^ self._text[b[active] + offset]
            lengths[active] += np.bitwise_count(~difference & (difference - 1)) >> 3
            offset += 8
            active = active[(difference == 0) & (limits[active] > offset)]
        return np.minimum(lengths, limits)


def _build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only tied suffixes. The last symbol must be unique."""
    size = len(symbols)
    bits = max(int(symbols.max()).bit_length(), 1)
    prefix_length = 63 // bits
    padded = np.pad(symbols, (0, prefix_length))
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys <<= bits
        keys |= padded[offset : offset + size]
    suffix_array, ranks = np.empty((2, size), np.int64)
    rows = tied = np.arange(size)
    while len(rows):
        key_order = np.argsort(keys)
        suffix_array[rows] = tied = tied[key_order]
        is_group_start = is_run_start(keys[key_order])
        ranks[tied] = rank = np.maximum.accumulate(rows * is_group_start)
        unresolved = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        rows, tied = rows[unresolved], tied[unresolved]
        keys = rank[unresolved] * size + ranks[tied + prefix_length]
        prefix_length *= 2
    return suffix_array
