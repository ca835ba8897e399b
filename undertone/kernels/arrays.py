"""Conversions between Arrow list columns and NumPy matrices."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def coalesce_batches(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.Table]:
    """Combine consecutive batches into tables of at least ``min_bytes``, except for the last."""
    pending, pending_bytes = [], 0
    for batch in batches:
        pending.append(batch)
        pending_bytes += batch.nbytes
        if pending_bytes >= min_bytes:
            yield pa.Table.from_batches(pending)
            pending, pending_bytes = [], 0
    if pending:
        yield pa.Table.from_batches(pending)


def to_matrix(vectors: pa.Array | pa.ChunkedArray, n_dims: int) -> np.ndarray:
    """Convert a list column to a matrix with one row per non-null vector."""
    return (
        pc.list_flatten(vectors)
        .to_numpy()
        .reshape(len(vectors) - vectors.null_count, n_dims)
    )


def to_lists(
    values: pa.Array, sizes: np.ndarray, mask: np.ndarray | None = None
) -> pa.Array:
    """Split ``values`` into consecutive lists of the given sizes, null where ``mask`` is true."""
    offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
    return pa.ListArray.from_arrays(
        offsets, values, mask=None if mask is None else pa.array(mask)
    )


def to_vectors(matrix: np.ndarray, is_valid: np.ndarray | None = None) -> pa.Array:
    """Convert matrix rows to a list column, inserting a null wherever ``is_valid`` is false."""
    is_valid = np.ones(len(matrix), bool) if is_valid is None else is_valid
    return to_lists(pa.array(matrix.ravel()), is_valid * matrix.shape[1], ~is_valid)


def not_null_mask(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return a boolean mask of the non-null entries in a column."""
    return column.is_valid().to_numpy(zero_copy_only=False)


def row_norms(matrix: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each row."""
    return np.sqrt(np.einsum("ij,ij->i", matrix, matrix))


def unit_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving zero rows unchanged."""
    norms = row_norms(matrix)
    return matrix / np.where(norms > 0, norms, 1)[:, None]
