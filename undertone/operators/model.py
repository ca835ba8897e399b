"""Fit a latent semantic model ``A ~= U S V^T`` to a corpus and embed text with it."""

import hashlib
import math
import threading
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from undertone.defaults import MAX_TERMS, RANK
from undertone.functions.vectors import sparse_squared_norm
from undertone.kernels import sparse
from undertone.kernels.arrays import not_null_mask, to_vectors
from undertone.operators.corpus import drop_short_docs
from undertone.operators.gram import GramProduct
from undertone.operators.svd import block_svd, truncated_svd
from undertone.operators.tfidf import Vectorizer
from undertone.operators.vocabulary import build_vocabulary
from undertone.sources.workspace import ScratchTables

TERM_SCHEMA = "term_id int, term string, total_count bigint, doc_freq bigint, idf double, v array<double>"
CONCEPT_SCHEMA = "concept int, sigma double, energy_share double"

# V is broadcast, so it must stay below 1 GiB.
MAX_FACTOR_ENTRIES = 2**27
# Stopping early at these residuals keeps singular value errors well within 3% and 1%, respectively.
ROUGH_TOLERANCE = 0.04
REFRESH_TOLERANCE = 0.03
# Each task returns a product over all terms, and needs several entries per term to amortize that.
MIN_ENTRIES_PER_TERM = 4
MAX_ENTRIES_PER_TASK = 20_000_000

# Run one fit at a time, since each holds vocabulary-sized vectors on the driver and in every task.
_fit_lock = threading.Lock()


@dataclass(frozen=True, eq=False)
class ConceptSpace:
    """The model parameters, whose size is bounded by the settings regardless of corpus size.

    Attributes:
        vectorizer: the vocabulary and its IDF weights.
        factors: ``V^T``, one row per concept.
        sigma: the singular values, in descending order.
        energy_share: the fraction of the squared Frobenius norm that each concept explains.
    """

    vectorizer: Vectorizer
    factors: np.ndarray
    sigma: np.ndarray
    energy_share: np.ndarray

    @property
    def spark(self) -> SparkSession:
        """The Spark session this space is bound to."""
        return self.vectorizer.spark

    @property
    def vocabulary(self) -> pa.Table:
        """The output of ``build_vocabulary``, ordered by ``term_id``."""
        return self.vectorizer.vocabulary

    @property
    def rank(self) -> int:
        """The number of concepts."""
        return len(self.sigma)

    @property
    def fingerprint(self) -> str:
        """A hash of the factors that identifies this space and is stable across save and load."""
        return hashlib.sha256(self.factors.tobytes()).hexdigest()[:16]

    @cached_property
    def _term_factors(self) -> Broadcast:
        return self.spark.sparkContext.broadcast(
            (self.vocabulary.combine_chunks(), self.factors)
        )

    def truncated(self, rank: int) -> "ConceptSpace":
        """Return the space of the leading ``rank`` concepts, equivalent to a fit at that rank."""
        return replace(
            self,
            factors=self.factors[:rank],
            sigma=self.sigma[:rank],
            energy_share=self.energy_share[:rank],
        )

    def concepts(self) -> DataFrame:
        """Return one row per ``concept``, with its ``sigma`` and ``energy_share``."""
        columns = [np.arange(self.rank, dtype=np.int32), self.sigma, self.energy_share]
        return self.spark.createDataFrame(
            pa.table(columns, ["concept", "sigma", "energy_share"])
        )

    def terms(self) -> DataFrame:
        """Return the vocabulary, with each term's row of ``V`` as ``v``."""
        term_factors_bc = self._term_factors

        def look_up_terms(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            vocabulary, factors = term_factors_bc.value
            for batch in batches:
                term_ids = batch["id"].to_numpy()
                rows = vocabulary.take(term_ids).append_column(
                    "v", to_vectors(factors.T[term_ids])
                )
                yield from rows.to_batches()

        return self.spark.range(len(self.vocabulary)).mapInArrow(
            look_up_terms, TERM_SCHEMA
        )

    def project(self, rows: DataFrame, name: str = "vector") -> DataFrame:
        """Add ``qV``, where ``q`` is the TF-IDF vector of a row's ``terms``; null if none is known."""
        term_factors_bc = self._term_factors

        @F.arrow_udf("array<double>")
        def project_terms(term_lists: pa.Array) -> pa.Array:
            vocabulary, factors = term_factors_bc.value
            row_indices, term_ids, tf = sparse.counts(
                term_lists, vocabulary["term"].combine_chunks()
            )
            weights = tf * vocabulary["idf"].to_numpy()[term_ids]
            vectors = sparse.multiply(
                row_indices, term_ids, weights, len(term_lists), factors
            ).T
            has_terms = np.bincount(row_indices, minlength=len(term_lists)) > 0
            return to_vectors(vectors[has_terms], has_terms)

        return rows.withColumn(name, project_terms("terms"))

    def embed(self, rows: DataFrame, name: str = "embedding") -> DataFrame:
        """Like :meth:`project`, but use a zero vector if all terms are out of vocabulary."""
        zero_vector = F.expr(f"array_repeat(0D, {self.rank})")
        return self.project(rows, name).withColumn(name, F.coalesce(name, zero_vector))

    def times_sigma(self, vector: str) -> Column:
        """Multiply the named vector column element-wise by the singular values."""
        return F.expr(
            f"zip_with({vector}, {self._sigma_sql()}, (x, sigma) -> x * sigma)"
        )

    def over_sigma(self, vector: str) -> Column:
        """Divide the named vector column element-wise by the singular values."""
        return F.expr(
            f"zip_with({vector}, {self._sigma_sql()}, (x, sigma) -> x / sigma)"
        )

    def _sigma_sql(self) -> str:
        values = ", ".join(f"{value!r}D" for value in self.sigma.tolist())
        return f"CAST(array({values}) AS array<double>)"


@dataclass(frozen=True, eq=False)
class LsaModel:
    """A concept space and its training ``documents``, with their rows of ``US`` as ``embedding``."""

    space: ConceptSpace
    documents: DataFrame

    def truncated(self, rank: int) -> "LsaModel":
        """Return the model truncated to the leading ``rank`` concepts, without refitting."""
        if rank >= self.space.rank:
            return self
        embedding = F.expr(f"slice(embedding, 1, {rank})")
        return LsaModel(
            self.space.truncated(rank),
            self.documents.withColumn("embedding", embedding),
        )


def embed_rows(space: ConceptSpace, rows: DataFrame) -> DataFrame:
    """Replace each row's ``terms`` with their ``embedding``, without a shuffle."""
    return space.embed(rows).drop("terms")


def fit_model(
    rows: DataFrame,
    rank: int = RANK,
    max_terms: int = MAX_TERMS,
    tolerance: float | None = None,
    start: ConceptSpace | None = None,
) -> LsaModel:
    """Fit the vocabulary, IDF weights and concepts on the rows that have two or more ``terms``.

    Args:
        rows: ``doc_id``, ``label`` and ``terms``. The rows are scanned several times, so
            materialize them if they are expensive to compute.
        rank: the number of concepts, capped at the rank of the matrix.
        max_terms: the maximum vocabulary size.
        tolerance: if set, run an approximate fit in a few passes and stop at this relative residual.
        start: the concept space of a similar corpus, used to warm-start an approximate fit.
    """
    if rank < 1 or max_terms < 1:
        raise ValueError(f"Cannot fit {rank} concepts over {max_terms} terms.")
    documents_df = drop_short_docs(rows)
    vectorizer = Vectorizer.of(build_vocabulary(documents_df, max_terms))
    vocabulary = vectorizer.vocabulary
    n_terms = len(vectorizer.vocabulary)
    if min(rank, n_terms) * n_terms > MAX_FACTOR_ENTRIES:
        raise ValueError(
            f"Cannot fit {rank} concepts over {n_terms} terms: V would exceed 1 GiB."
        )

    tfidf_df = vectorizer.with_weights(documents_df).select("tfidf")
    with _fit_lock, ScratchTables(rows.sparkSession, "fit") as scratch:
        matrix_df = scratch.checkpoint(tfidf_df.repartition(_n_tasks(vectorizer)))
        energy = matrix_df.agg(F.sum(sparse_squared_norm("tfidf"))).first()[0]
        if not energy:
            sigma, factors = np.empty(0), np.empty((0, n_terms))
        elif tolerance is None:
            sigma, factors = truncated_svd(matrix_df, n_terms, rank)
        else:
            scales = (
                np.sqrt(vocabulary["total_count"].to_numpy())
                * vocabulary["idf"].to_numpy()
            )
            initial_factors = (
                None
                if start is None
                else _align_factors_to_vocabulary(start, vocabulary)
            )
            sigma, factors = block_svd(
                GramProduct(matrix_df), scales, rank, tolerance, initial_factors
            )
    space = ConceptSpace(vectorizer, factors, sigma, sigma**2 / (energy or 1))
    return LsaModel(space, embed_rows(space, documents_df))


def _n_tasks(vectorizer: Vectorizer) -> int:
    """Choose the number of partitions for the repeated passes over the matrix.

    Each pass waits for its last task, so a count above the core count is rounded up to full waves.
    """
    n_entries = int(vectorizer.vocabulary["total_count"].to_numpy().sum())
    max_useful_tasks = n_entries // (
        MIN_ENTRIES_PER_TERM * max(len(vectorizer.vocabulary), 10_000)
    )
    min_tasks = math.ceil(n_entries / MAX_ENTRIES_PER_TASK)
    n_cores = vectorizer.spark.sparkContext.defaultParallelism
    if min_tasks > n_cores:
        return math.ceil(min_tasks / n_cores) * n_cores
    return max(min(max_useful_tasks, n_cores), min_tasks, 2)


def _align_factors_to_vocabulary(
    space: ConceptSpace, vocabulary: pa.Table
) -> np.ndarray:
    """Reindex a space's factors to another vocabulary, filling unseen terms with zeros."""
    old_ids = pc.index_in(vocabulary["term"], space.vocabulary["term"].combine_chunks())
    factors = np.zeros((space.rank, len(vocabulary)))
    factors[:, not_null_mask(old_ids)] = space.factors[
        :, old_ids.drop_null().to_numpy()
    ]
    return factors
