"""64-bit word and shingle hashes, computed directly on UTF-8 bytes without creating Python strings."""

from __future__ import annotations

import numpy as np

from tillroll.llm.arrays import (
    GOLDEN_GAMMA,
    RaggedArray,
    uint64_windows,
    mix,
    concat_ranges,
    row_hashes,
)

# Hash texts in slices of this many bytes so that intermediate arrays fit in the CPU cache.
SLICE_BYTES = 1 << 18

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def is_between(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the bytes in the inclusive ASCII range from `first` to `last`."""
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are ASCII whitespace."""
    return (data == ord(" ")) | is_between(data, "\t", "\r")


def word_hashes(texts: RaggedArray, fold_case: bool = True) -> RaggedArray:
    """Split each text on ASCII whitespace and hash its words. `fold_case` lowercases ASCII letters first."""
    return RaggedArray.joined(
        [_word_hashes(chunk, fold_case) for chunk in texts.slices(SLICE_BYTES)]
    )


def word_bounds(texts: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and length of each word in the texts' byte buffer."""
    in_word = ~is_space(texts.values)
    is_continuation = np.zeros(len(in_word) + 1, bool)
    is_continuation[1:-1] = in_word[1:] & in_word[:-1]
    is_continuation[texts.offsets] = False
    starts = np.flatnonzero(in_word & ~is_continuation[:-1])
    return starts, np.flatnonzero(in_word & ~is_continuation[1:]) + 1 - starts


def _word_hashes(texts: RaggedArray, fold_case: bool) -> RaggedArray:
    data, (starts, lengths) = texts.values, word_bounds(texts)
    blocks = uint64_windows(
        data | is_between(data, "A", "Z").view(np.uint8) * np.uint8(0x20)
        if fold_case
        else data
    )
    hashes = mix(
        blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.view(np.uint64)
    long_words = np.flatnonzero(lengths > 8)
    n_tail_blocks = (lengths[long_words] - 1) // 8
    word_idx = np.repeat(long_words, n_tail_blocks)
    byte_offsets = 8 * concat_ranges(1, n_tail_blocks)
    tail_blocks = (
        blocks[starts[word_idx] + byte_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - byte_offsets, 8)]
    )
    np.add.at(hashes, word_idx, row_hashes(byte_offsets, tail_blocks))
    return RaggedArray(hashes, np.searchsorted(starts, texts.offsets))


def shingle_sets(words: RaggedArray, width: int) -> RaggedArray:
    """Return each text's sorted, distinct `width`-word shingle hashes. A shorter non-empty text has one shingle."""
    return RaggedArray.joined(
        [
            _hash_shingles(chunk, width).distinct()
            for chunk in words.slices(SLICE_BYTES // 8)
        ]
    )


def _hash_shingles(words: RaggedArray, width: int) -> RaggedArray:
    sizes = words.sizes
    starts = words.offsets[:-1] + np.arange(len(sizes)) * (width - 1)
    padded = np.zeros(len(words.values) + (len(sizes) + 1) * (width - 1), np.uint64)
    padded[concat_ranges(starts, sizes)] = words.values
    hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for offset in range(width):
        hashes *= GOLDEN_GAMMA
        hashes += padded[offset : offset + len(hashes)]
    counts = np.maximum(sizes - width + 1, sizes > 0)
    return RaggedArray.of_sizes(mix(hashes[concat_ranges(starts, counts)]), counts)
