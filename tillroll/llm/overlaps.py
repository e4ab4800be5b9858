"""Compute pairwise set intersection sizes as the product of two blocks of a sparse incidence matrix."""

from __future__ import annotations

import numpy as np

from tillroll.llm.arrays import RaggedArray, factorize, sizes_to_offsets, row_slices

# A dense matrix product does about this many multiplications in the time it takes to enumerate one pair.
_DENSE_SPEED_UP = 256
_MAX_BLOCK_CELLS = 1 << 20


def overlap_counts(left: RaggedArray, right: RaggedArray) -> np.ndarray:
    """Return the matrix of intersection sizes between each left row and each right row.

    Counts are accumulated over batches of columns, using dense matrix products for columns that occur in many rows
    and enumerating the matching row pairs for the rest.
    """
    codes, first_indices = factorize(np.concatenate((left.values, right.values)))
    postings = [
        RaggedArray.of_sizes(
            rows.owners[np.argsort(columns)],
            np.bincount(columns, minlength=len(first_indices)),
        )
        for rows, columns in zip((left, right), np.split(codes, [len(left.values)]))
    ]
    n_left = len(left.sizes)
    n_right = len(right.sizes)
    n_pairs = postings[0].sizes * postings[1].sizes
    is_dense = n_pairs > n_left * n_right / _DENSE_SPEED_UP + (n_left + n_right) / 16
    dense = np.flatnonzero(is_dense)
    sparse = np.flatnonzero(~is_dense & (n_pairs > 0))

    counts = np.zeros((n_left, n_right), np.int64)
    batch_size = max(_MAX_BLOCK_CELLS // (n_left + n_right), 1)
    for start in range(0, len(dense), batch_size):
        left_cols, right_cols = (
            side.take(dense[start : start + batch_size]) for side in postings
        )
        counts += (
            _incidence_matrix(left_cols, n_left).T
            @ _incidence_matrix(right_cols, n_right)
        ).astype(np.int64)
    for batch in row_slices(sizes_to_offsets(n_pairs[sparse]), _MAX_BLOCK_CELLS):
        left_cols = postings[0].take(sparse[batch])
        right_cols = postings[1].take(sparse[batch][left_cols.owners])
        flat_indices = (
            np.repeat(left_cols.values * n_right, right_cols.sizes) + right_cols.values
        )
        counts += np.bincount(flat_indices, minlength=counts.size).reshape(counts.shape)
    return counts


def _incidence_matrix(columns: RaggedArray, n_rows: int) -> np.ndarray:
    matrix = np.zeros((len(columns.sizes), n_rows), np.float32)
    matrix[columns.owners, columns.values] = 1
    return matrix
