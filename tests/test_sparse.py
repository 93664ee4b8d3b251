"""Tests that executor-side sparse matrix operations match dense NumPy."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import array_shapes, arrays

from textwarden.operators.sparse import SparseRows

MATRIX_STRATEGY = arrays(
    float,
    array_shapes(min_dims=2, max_dims=2),
    elements=st.sampled_from([0.0, 0.0, 1.0, -2.5]),
)


def sparse(matrix):
    indices = np.nonzero(matrix)
    return SparseRows.from_entries(*indices, matrix[indices], *matrix.shape)


@settings(deadline=None, database=None)
@given(MATRIX_STRATEGY)
def test_sparse_operations_match_dense(matrix):
    rows, (num_rows, num_cols) = sparse(matrix), matrix.shape
    row_indices = np.array([num_rows - 1, 0, 0])
    column_mask = np.arange(num_cols) % 2 == 1
    np.testing.assert_array_equal(
        rows.take(row_indices).to_dense(), matrix[row_indices]
    )
    np.testing.assert_array_equal(
        rows.columns(column_mask).to_dense(), matrix[:, column_mask]
    )
    np.testing.assert_array_equal(rows.transposed().to_dense(), matrix.T)
    np.testing.assert_array_equal(
        np.vstack([chunk.to_dense() for chunk in rows.chunks(2)]), matrix
    )
    np.testing.assert_array_equal(rows.dot(matrix.T), matrix @ matrix.T)
    np.testing.assert_allclose(
        np.linalg.norm(rows.unit_length().to_dense(), axis=1), matrix.any(axis=1)
    )
    stacked = SparseRows.side_by_side([rows, SparseRows.from_dense(matrix)])
    np.testing.assert_array_equal(stacked.to_dense(), np.hstack([matrix, matrix]))


@settings(deadline=None, database=None)
@given(MATRIX_STRATEGY)
def test_from_vectors_reads_sliced_batch_of_sparse_and_dense_vectors(matrix):
    vectors = pa.concat_arrays(
        [
            sparse(matrix).to_vectors(),
            SparseRows.from_dense(matrix).to_vectors(dense=True),
        ]
    )
    decoded = SparseRows.from_vectors(vectors.slice(1), matrix.shape[1])
    np.testing.assert_array_equal(decoded.to_dense(), np.vstack([matrix[1:], matrix]))


def test_from_vectors_rejects_dimension_mismatch():
    with pytest.raises(ValueError, match="width 3"):
        SparseRows.from_vectors(sparse(np.eye(2)).to_vectors(), 3)


def test_dot_product_is_identical_regardless_of_chunking():
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(37, 301))
    weights = rng.normal(size=(301, 65))
    for rows in (sparse(matrix), sparse(matrix * (matrix > 1))):
        np.testing.assert_array_equal(
            np.vstack([chunk.dot(weights) for chunk in rows.chunks(5)]),
            rows.dot(weights),
        )
