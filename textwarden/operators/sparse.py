"""A NumPy-backed sparse matrix for computing on an Arrow batch of Spark ML vectors within a task."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa

# Matrix multiplication gathers about this many elements at a time so that they fit in the CPU cache.
_MAX_ELEMENTS_PER_CHUNK = 1 << 16


@dataclass(frozen=True)
class SparseRows:
    """A compressed sparse row (CSR) matrix.

    The column indices (``slots``) and ``values`` of row ``i`` are stored at ``offsets[i]:offsets[i + 1]``.
    """

    offsets: np.ndarray
    slots: np.ndarray
    values: np.ndarray
    width: int

    @classmethod
    def from_entries(
        cls,
        row_idx: np.ndarray,
        col_idx: np.ndarray,
        values: np.ndarray,
        num_rows: int,
        width: int,
    ) -> Self:
        """Build a matrix from coordinate (COO) entries, preserving their input order within each row."""
        order = np.argsort(row_idx, kind="stable")
        return cls(
            _lengths_to_offsets(np.bincount(row_idx, minlength=num_rows)),
            col_idx[order],
            values[order],
            width,
        )

    @classmethod
    def from_occurrences(
        cls, row_idx: np.ndarray, col_idx: np.ndarray, num_rows: int, width: int
    ) -> Self:
        """Build a matrix that counts the occurrences of each (row, column) pair."""
        flat_idx, counts = np.unique(
            row_idx.astype(np.int64) * width + col_idx, return_counts=True
        )
        return cls(
            np.searchsorted(flat_idx, np.arange(num_rows + 1) * width),
            flat_idx % width,
            counts.astype(float),
            width,
        )

    @classmethod
    def from_dense(cls, matrix: np.ndarray) -> Self:
        """Convert a dense matrix, storing every element including zeros."""
        num_rows, width = matrix.shape
        col_idx = np.tile(np.arange(width, dtype=np.int32), num_rows)
        return cls(np.arange(num_rows + 1) * width, col_idx, matrix.ravel(), width)

    @classmethod
    def from_vectors(cls, vectors: pa.Array | pa.ChunkedArray, width: int) -> Self:
        """Convert sparse or dense Spark ML vectors, raising ``ValueError`` if any vector's size is not ``width``."""
        if isinstance(vectors, pa.ChunkedArray):
            vectors = vectors.combine_chunks()
        is_dense = vectors.field("type").to_numpy() == 1
        lengths = vectors.field("values").value_lengths().to_numpy()
        if (
            np.where(is_dense, lengths, vectors.field("size").fill_null(0).to_numpy())
            != width
        ).any():
            raise ValueError(f"expected feature vectors of width {width}")
        col_idx = vectors.field("indices").flatten().to_numpy()
        if is_dense.all():
            col_idx = np.tile(np.arange(width, dtype=np.int32), len(vectors))
        elif is_dense.any():
            sparse_col_idx = col_idx
            col_idx = _concat_ranges(np.zeros_like(lengths), lengths)
            col_idx[np.repeat(~is_dense, lengths)] = sparse_col_idx
        return cls(
            _lengths_to_offsets(lengths),
            col_idx,
            vectors.field("values").flatten().to_numpy(),
            width,
        )

    @classmethod
    def side_by_side(cls, blocks: Sequence[Self]) -> Self:
        """Horizontally stack blocks that have the same number of rows."""
        if len(blocks) == 1:
            return blocks[0]
        col_offsets = _lengths_to_offsets([block.width for block in blocks])
        return cls.from_entries(
            np.concatenate([block.rows() for block in blocks]),
            np.concatenate(
                [block.slots + offset for block, offset in zip(blocks, col_offsets)]
            ),
            np.concatenate([block.values for block in blocks]),
            len(blocks[0]),
            int(col_offsets[-1]),
        )

    def to_vectors(self, dense: bool = False) -> pa.StructArray:
        """Convert the rows to Spark ML vectors. Set ``dense`` only if every row stores all columns."""
        num_rows = len(self)
        if dense:
            sizes = pa.nulls(num_rows, pa.int32())
            indices = pa.nulls(num_rows, pa.list_(pa.int32()))
        else:
            sizes = pa.array(np.full(num_rows, self.width, np.int32))
            indices = self._lists(self.slots.astype(np.int32))
        fields = [
            pa.array(np.full(num_rows, dense, np.int8)),
            sizes,
            indices,
            self.value_lists(),
        ]
        return pa.StructArray.from_arrays(fields, ["type", "size", "indices", "values"])

    def value_lists(self) -> pa.ListArray:
        """Return each row's stored values as an Arrow list array."""
        return self._lists(self.values.astype(float, copy=False))

    def to_dense(self, dtype: type = float) -> np.ndarray:
        """Return a dense copy of the matrix."""
        if len(self.values) == len(self) * self.width:
            return self.values.astype(dtype).reshape(len(self), self.width)
        matrix = np.zeros((len(self), self.width), dtype)
        matrix[self.rows(), self.slots] = self.values
        return matrix

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def rows(self) -> np.ndarray:
        """Return the row index of each stored entry."""
        return np.repeat(np.arange(len(self)), np.diff(self.offsets))

    def row_sums(self, entry_values: np.ndarray) -> np.ndarray:
        """Sum ``entry_values`` (one value per stored entry) by row."""
        return np.bincount(self.rows(), entry_values, minlength=len(self))

    def squared_lengths(self) -> np.ndarray:
        """Return the squared L2 norm of each row."""
        if len(self.values) == len(self) * self.width:
            matrix = self.values.reshape(len(self), self.width)
            return np.vecdot(matrix, matrix)
        return self.row_sums(self.values**2)

    def take(self, row_idx: np.ndarray) -> Self:
        """Select rows by index. Indices may repeat."""
        if len(self.values) == len(self) * self.width:
            col_idx, values = (
                array.reshape(len(self), self.width)[row_idx].ravel()
                for array in (self.slots, self.values)
            )
            return replace(
                self,
                offsets=np.arange(len(row_idx) + 1) * self.width,
                slots=col_idx,
                values=values,
            )
        lengths = self.offsets[row_idx + 1] - self.offsets[row_idx]
        entries = _concat_ranges(self.offsets[row_idx], lengths)
        return replace(
            self,
            offsets=_lengths_to_offsets(lengths),
            slots=self.slots[entries],
            values=self.values[entries],
        )

    def chunks(self, chunk_size: int) -> Iterator[Self]:
        """Yield chunks of at most ``chunk_size`` rows, to bound the size of dense intermediates."""
        for start in range(0, len(self), chunk_size):
            offsets = self.offsets[start : start + chunk_size + 1]
            entries = slice(offsets[0], offsets[-1])
            yield replace(
                self,
                offsets=offsets - offsets[0],
                slots=self.slots[entries],
                values=self.values[entries],
            )

    def columns(self, mask: np.ndarray) -> Self:
        """Select the columns where ``mask`` is true and reindex them from 0."""
        if mask.all():
            return self
        entry_mask = mask[self.slots]
        new_idx = np.cumsum(mask) - 1
        return type(self)(
            _lengths_to_offsets(entry_mask)[self.offsets],
            new_idx[self.slots[entry_mask]],
            self.values[entry_mask],
            int(mask.sum()),
        )

    def transposed(self) -> Self:
        """Return the transpose of the matrix."""
        return self.from_entries(
            self.slots, self.rows(), self.values, self.width, len(self)
        )

    def unit_length(self) -> Self:
        """L2-normalise each row, leaving all-zero rows unchanged."""
        norms = np.sqrt(self.row_sums(self.values**2))
        return replace(
            self, values=self.values / np.where(norms > 0, norms, 1)[self.rows()]
        )

    def dot(self, matrix: np.ndarray) -> np.ndarray:
        """Multiply by ``matrix`` row by row, so that equal rows give bitwise-identical results in any batch."""
        if len(self.values) == len(self) * self.width:
            return deterministic_matmul(self.to_dense(), matrix)
        product = np.zeros((len(self), matrix.shape[1]))
        lengths = np.diff(self.offsets)
        # Batch rows with the same number of stored entries into a single matmul call.
        for length in np.unique(lengths[lengths > 0]):
            group_rows = np.flatnonzero(lengths == length)
            step = max(_MAX_ELEMENTS_PER_CHUNK // (length * matrix.shape[1]), 1)
            for start in range(0, len(group_rows), step):
                row_idx = group_rows[start : start + step]
                entries = self.offsets[row_idx, None] + np.arange(length)
                product[row_idx] = (
                    self.values[entries][:, None, :]
                    @ matrix.take(self.slots[entries], axis=0)
                )[:, 0]
        return product

    def _lists(self, entry_values: np.ndarray) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), entry_values
        )


def deterministic_matmul(rows: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Compute ``rows @ matrix`` with a summation order that does not depend on a row's position in the batch."""
    return (rows[:, None, :] @ matrix)[:, 0]


def _lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each (start, length) pair."""
    offsets = _lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)
