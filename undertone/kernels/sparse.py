"""Multiply a batch of sparse rows by a small number of dense vectors."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def entries(vectors: pa.StructArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert MLlib sparse vector structs to COO format: ``(rows, columns, values)``."""
    indices = vectors.field("indices")
    values = vectors.field("values")
    rows = np.repeat(np.arange(len(vectors)), pc.list_value_length(indices).to_numpy())
    return (
        rows,
        pc.list_flatten(indices).to_numpy().astype(int),
        pc.list_flatten(values).to_numpy(),
    )


def counts(
    docs: pa.Array, vocab: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count the ``vocab`` terms in each tokenized document, in the format of :func:`entries`."""
    rows = np.repeat(
        np.arange(len(docs)), pc.list_value_length(docs).fill_null(0).to_numpy()
    )
    columns = pc.index_in(pc.list_flatten(docs), vocab).fill_null(-1).to_numpy()
    flat_idx, values = np.unique(
        (rows * len(vocab) + columns)[columns >= 0], return_counts=True
    )
    return *np.divmod(flat_idx, len(vocab)), values


def multiply(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    n_rows: int,
    vectors: np.ndarray,
) -> np.ndarray:
    """Multiply a COO matrix by each row of ``vectors``, returning one product per row."""
    products = np.empty((len(vectors), n_rows))
    for product, vector in zip(products, vectors):
        product[:] = np.bincount(rows, values * vector.take(columns), n_rows)
    return products


def add_gram_product(
    sums: np.ndarray,
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    vectors: np.ndarray,
) -> None:
    """For each row ``x`` of ``vectors``, add ``A.T @ A @ x`` to the matching row of ``sums``."""
    for total, vector in zip(sums, vectors):
        product = np.bincount(rows, values * vector.take(columns))
        np.add.at(total, columns, values * product.take(rows))
