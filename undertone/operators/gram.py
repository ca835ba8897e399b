"""Multiply a block of vectors by ``A^T A`` in one pass over a table of sparse ``tfidf`` rows."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from undertone.kernels import sparse
from undertone.kernels.arrays import coalesce_batches
from undertone.sources.workspace import releasing_shuffles

# Bytes of input rows a task multiplies per chunk. Peak memory is several times this size.
STRETCH_BYTES = 2**20
TERMS_PER_GROUP = 1024
# Partial products up to this total size are collected directly, without a shuffle.
COLLECTED_BYTES = 32 * 2**20

SHARE_SCHEMA = "first_term bigint, share binary"


class GramProduct:
    """Distributed Gram product: tasks compute partial products, which are summed per term group."""

    def __init__(self, matrix: DataFrame):
        self._rows = matrix.select(F.unwrap_udt("tfidf").alias("row"))
        self._n_tasks = matrix.rdd.getNumPartitions()

    def __call__(self, vectors: np.ndarray) -> np.ndarray:
        """Compute ``A^T A x`` for each row ``x`` of ``vectors``."""
        vectors_bc = self._rows.sparkSession.sparkContext.broadcast(
            np.ascontiguousarray(vectors)
        )
        n_vectors, n_terms = vectors.shape

        def compute_partials(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            partial = np.zeros((n_vectors, n_terms))
            for chunk in coalesce_batches(batches, STRETCH_BYTES):
                row_indices, term_ids, weights = sparse.entries(
                    chunk["row"].combine_chunks()
                )
                sparse.add_gram_product(
                    partial, row_indices, term_ids, weights, vectors_bc.value
                )
            for start in range(0, n_terms, TERMS_PER_GROUP):
                group = partial[:, start : start + TERMS_PER_GROUP]
                yield pa.record_batch(
                    {"first_term": [start], "share": [group.tobytes()]}
                )

        def sum_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = 0
            for batch in batches:
                total += sum(
                    np.frombuffer(partial.as_buffer()) for partial in batch["share"]
                )
            yield batch[:1].set_column(1, "share", pa.array([total.tobytes()]))

        with releasing_shuffles(self._rows.sparkSession):
            partials_df = self._rows.mapInArrow(compute_partials, SHARE_SCHEMA)
            if self._n_tasks * vectors.nbytes > COLLECTED_BYTES:
                partials_df = partials_df.groupBy("first_term").applyInArrow(
                    sum_partials, SHARE_SCHEMA
                )
            collected = partials_df.toArrow()
            product = np.zeros((n_vectors, n_terms))
        vectors_bc.destroy()
        for start, partial in zip(
            collected["first_term"].to_pylist(), collected["share"]
        ):
            group = np.frombuffer(partial.as_buffer()).reshape(n_vectors, -1)
            product[:, start : start + TERMS_PER_GROUP] += group
        return product
