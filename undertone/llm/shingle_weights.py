"""TF-IDF weights of word shingles, with exact document frequencies over the whole corpus.

Documents are hash-partitioned by ID into *blocks*, and shingle hashes are range-partitioned into
the same number of *buckets*. Each block sends its partial document frequencies to the buckets and
receives the global totals in the same order. A bucket receives each shingle at most once per block,
so neither frequent shingles nor duplicate documents create hot keys. Block assignment depends only
on the IDs, so task retries are deterministic.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from undertone.kernels.arrays import to_lists
from undertone.llm.batches import (
    flatten_lists,
    parent_indices,
    string_bytes,
    sanitize_text,
)
from undertone.llm.shingles import mix, compute_shingles

BLOCK_BYTES = 6 * 2**20
# The leading bytes of sorted hashes form long runs, which compress well when stored separately.
HEAD_BYTES = 2

TALLY_SCHEMA = (
    "bucket bigint, block bigint, heads binary, tails binary, counts array<int>"
)
TOTALS_SCHEMA = "block bigint, bucket bigint, doc_freq array<bigint>"
SET_SCHEMA = (
    "doc_id bigint, digest binary, shingles array<bigint>, weights array<double>,"
    " private_weight double, total_weight double, mean_idf double"
)


class CountMatrix(NamedTuple):
    """Sparse counts: ``shingles[columns[i]]`` occurs ``tf[i]`` times in ``doc_ids[rows[i]]``."""

    doc_ids: np.ndarray
    shingles: np.ndarray
    rows: np.ndarray
    columns: np.ndarray
    tf: np.ndarray


def compute_shingle_weights(
    documents: DataFrame, shingle_words: int, idf_floor: float, min_shared_ratio: float
) -> DataFrame:
    """Compute a weighted shingle set per non-null ``doc_id``; duplicate IDs use ``min(text)``.

    The weight of a shingle found in ``df`` of ``N`` documents is its term frequency times
    ``idf_floor + (1 - idf_floor) * ln((N + 1) / df) / ln(N + 1)``.

    Returns:
        ``doc_id``; the ``shingles`` shared with other documents, sorted by ascending document
        frequency and then hash, with their ``weights``; the ``private_weight`` of the unshared
        shingles; the ``total_weight``; the ``mean_idf``; and a ``digest`` of the whole set. Digest,
        shingles and weights are null if less than ``min_shared_ratio`` of the weight is shared,
        since the weighted Jaccard similarity to any other document is then below that threshold.
    """
    texts = documents.select(
        F.col("doc_id").cast("bigint"), sanitize_text("text").alias("text")
    )
    texts = texts.filter("doc_id IS NOT NULL")
    n_rows, n_docs, n_bytes = texts.selectExpr(
        "count(*)",
        "count(DISTINCT doc_id)",
        "coalesce(sum(octet_length(text) + 64L), 0)",
    ).first()
    if n_rows > n_docs:
        # Rows with the same ID would all land in one block, so deduplicate with a map-side combine.
        texts = texts.groupBy("doc_id").agg(F.min("text").alias("text"))
    parallelism = documents.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(math.ceil(n_bytes / BLOCK_BYTES), parallelism)

    def count_block_shingles(key: tuple, block: pa.Table) -> pa.Table:
        return _count_shingles_by_bucket(
            key[0].as_py(), _build_count_matrix(block, shingle_words), n_blocks
        )

    def compute_block_weights(block: pa.Table, totals: pa.Table) -> pa.Table:
        doc_freq, _ = flatten_lists(totals.sort_by("bucket")["doc_freq"])
        idf = 1 - (1 - idf_floor) * np.log(doc_freq) / np.log(n_docs + 1)
        return _build_weighted_sets(
            _build_count_matrix(block, shingle_words), doc_freq, idf, min_shared_ratio
        )

    blocks = texts.withColumn("block", F.expr(f"pmod(xxhash64(doc_id), {n_blocks})"))
    partial_counts = blocks.groupBy("block").applyInArrow(
        count_block_shingles, TALLY_SCHEMA
    )
    totals = partial_counts.groupBy("bucket").applyInArrow(
        _sum_bucket_counts, TOTALS_SCHEMA
    )
    return (
        blocks.groupBy("block")
        .cogroup(totals.groupBy("block"))
        .applyInArrow(compute_block_weights, SET_SCHEMA)
    )


def _build_count_matrix(block: pa.Table, shingle_words: int) -> CountMatrix:
    doc_ids = block["doc_id"].to_numpy()
    hashes, sizes = compute_shingles(block["text"].combine_chunks(), shingle_words)
    shingles, columns = np.unique(hashes, return_inverse=True)
    packed_indices, tf = np.unique(
        parent_indices(sizes) << 32 | columns, return_counts=True
    )
    return CountMatrix(
        doc_ids, shingles, packed_indices >> 32, packed_indices & 0xFFFFFFFF, tf
    )


def _count_shingles_by_bucket(
    block: int, matrix: CountMatrix, n_buckets: int
) -> pa.Table:
    """Return one row per bucket with the block's distinct shingles and their document counts."""
    buckets, sizes = np.unique(
        (matrix.shingles >> 32) * n_buckets >> 32, return_counts=True
    )
    hash_bytes = matrix.shingles.astype(">u8").view(np.uint8).reshape(-1, 8)
    return pa.table(
        {
            "bucket": buckets.astype(np.int64),
            "block": np.full(len(buckets), block),
            "heads": _to_binary(hash_bytes[:, :HEAD_BYTES], sizes),
            "tails": _to_binary(hash_bytes[:, HEAD_BYTES:], sizes),
            "counts": to_lists(
                pa.array(np.bincount(matrix.columns), pa.int32()), sizes
            ),
        }
    )


def _sum_bucket_counts(partial_counts: pa.Table) -> pa.Table:
    """Sum one bucket's partial counts and return the global document frequencies for each block."""
    counts, sizes = flatten_lists(partial_counts["counts"])
    hash_parts = [
        string_bytes(partial_counts[name].combine_chunks())[0]
        for name in ("heads", "tails")
    ]
    shingles = np.hstack([part.reshape(len(counts), -1) for part in hash_parts]).view(
        np.uint64
    )
    _, shingle_ids = np.unique(shingles.ravel(), return_inverse=True)
    doc_freq = np.bincount(shingle_ids, counts).astype(np.int64)[shingle_ids]
    keys = partial_counts.select(["block", "bucket"])
    return keys.append_column("doc_freq", to_lists(pa.array(doc_freq), sizes))


def _build_weighted_sets(
    matrix: CountMatrix, doc_freq: np.ndarray, idf: np.ndarray, min_shared_ratio: float
) -> pa.Table:
    doc_ids, shingles, rows, columns, tf = matrix
    weights, is_shared, shingles = (
        tf * idf[columns],
        (doc_freq > 1)[columns],
        shingles[columns],
    )
    total_weight = np.bincount(rows, weights)
    private_weight = np.bincount(rows, weights * ~is_shared)
    is_unique = total_weight - private_weight < min_shared_ratio * total_weight * (
        1 - 1e-9
    )

    row_starts = np.searchsorted(rows, np.arange(len(doc_ids)))
    term_counts = tf.astype(np.uint64)
    hash_sums = [
        np.add.reduceat(hashes * term_counts, row_starts)
        for hashes in (shingles, mix(shingles))
    ]
    digests = [pair.tobytes() for pair in np.column_stack(hash_sums)]
    output_indices = np.flatnonzero(is_shared & ~is_unique[rows])
    output_indices = output_indices[
        np.argsort(
            rows[output_indices] << 40 | doc_freq[columns[output_indices]],
            kind="stable",
        )
    ]
    sizes = np.bincount(rows[output_indices], minlength=len(doc_ids))
    return pa.table(
        {
            "doc_id": doc_ids,
            "digest": pa.array(digests, pa.binary(), mask=is_unique),
            "shingles": to_lists(
                pa.array(shingles[output_indices].view(np.int64)), sizes, is_unique
            ),
            "weights": to_lists(pa.array(weights[output_indices]), sizes, is_unique),
            "private_weight": private_weight,
            "total_weight": total_weight,
            "mean_idf": total_weight / np.bincount(rows, tf),
        }
    )


def _to_binary(byte_matrix: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Pack each group of ``sizes[i]`` consecutive rows of a byte matrix into one binary value."""
    offsets = (np.append(0, np.cumsum(sizes)) * byte_matrix.shape[1]).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(byte_matrix.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(sizes), buffers)
