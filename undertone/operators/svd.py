"""Truncated SVD of a DataFrame of sparse ``tfidf`` vectors.

Results are the leading singular values and the sign-normalized right singular vectors, as rows.
Fewer than ``rank`` components are returned if the matrix has a lower rank.

*Exact* means the same for every solver: each component's residual ``|A^T A v - sigma^2 v|`` is at
most ``EXACT_RESIDUAL * sigma^2``, up to rounding error. See :func:`estimate_factor_errors` for the
resulting error bounds on V.
"""

import threading
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
from py4j.protocol import Py4JJavaError
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame

from undertone.defaults import SCORE_SCALE
from undertone.operators.basis import Basis
from undertone.operators.gram import GramProduct

Factors = tuple[np.ndarray, np.ndarray]
MatrixProduct = Callable[[np.ndarray], np.ndarray]

# Singular values below this fraction of the largest are treated as rounding noise.
RANK_TOLERANCE = 3e-7
# Relative residual tolerances for exact components (same as MLlib) and for oversampled ones.
EXACT_RESIDUAL, WATCHED_RESIDUAL = 1e-10, 0.1
MAX_PASSES = 500
# Up to this many terms, MLlib decomposes the full Gram matrix A^T A after a single pass.
MAX_DENSE_TERMS = 256
# MLlib needs about three passes per component, so higher ranks use blocks of this many vectors.
BLOCK_SIZE = 24
# Number of probe vectors used to detect components that MLlib missed.
N_PROBE_VECTORS = 8

# ARPACK keeps its state in static variables, so only one fit can run at a time.
_solver_lock = threading.Lock()


class SvdEstimate(NamedTuple):
    """Intermediate result where ``basis.mix(mixtures)`` approximates the right singular vectors."""

    squares: np.ndarray
    residuals: np.ndarray
    mixtures: np.ndarray
    basis: Basis


def truncated_svd(matrix: DataFrame, n_terms: int, rank: int) -> Factors:
    """Compute the exact truncated SVD of a nonzero matrix.

    Uses ``RowMatrix.computeSVD``, or :func:`block_svd` for high ranks. Both can only detect a
    singular value's multiplicity up to their block size. If a higher multiplicity could affect
    the result, the SVD is recomputed with a block large enough for every component.
    """
    if n_terms <= max(MAX_DENSE_TERMS, rank):
        sigma, factors = _compute_mllib_svd(matrix, n_terms)
        return sigma[:rank], _fix_signs(factors[:rank])

    multiply = GramProduct(matrix)
    scales = np.ones(n_terms)
    if rank <= BLOCK_SIZE:
        try:
            sigma, factors = _compute_mllib_svd(matrix, rank)
            if len(sigma) == rank and not _has_missed_component(
                multiply, sigma, factors
            ):
                return sigma, _fix_signs(factors)
        except Py4JJavaError as error:
            if "ARPACK" not in str(error):
                raise
    else:
        sigma, factors = block_svd(
            multiply, scales, rank, EXACT_RESIDUAL, width=BLOCK_SIZE
        )
        if not np.isclose(
            sigma[BLOCK_SIZE - 1 :], sigma[: 1 - BLOCK_SIZE], rtol=1e-9, atol=0
        ).any():
            return sigma, factors
    return block_svd(multiply, scales, rank, EXACT_RESIDUAL)


def estimate_factor_errors(sigma: np.ndarray) -> np.ndarray:
    """Bound the error of each exact component except the last as residual / spectral gap."""
    eigenvalues = sigma**2
    gaps = -np.diff(eigenvalues, prepend=np.inf)
    residuals = EXACT_RESIDUAL * eigenvalues[:-1] + RANK_TOLERANCE**2 * eigenvalues[0]
    return residuals / np.minimum(gaps[:-1], gaps[1:])


def block_svd(
    multiply: MatrixProduct,
    scales: np.ndarray,
    rank: int,
    tolerance: float,
    initial_vectors: np.ndarray | None = None,
    width: int | None = None,
) -> Factors:
    """Compute a truncated SVD by block Krylov iteration, with residuals within ``tolerance``.

    Args:
        multiply: a :class:`GramProduct`; each call is a pass over the corpus.
        scales: approximate column magnitudes, used only to speed up convergence.
        rank: the number of components.
        tolerance: the relative residual at which to stop.
        initial_vectors: row vectors for a warm start. If given, extra components must also
            converge to a looser tolerance, to detect new ones that a good warm start would miss.
        width: the block size; defaults to ``rank`` plus 50% oversampling (at least 32 vectors).
    """
    restart_size = rank + max(rank // 2, 32)
    tolerances = np.full(rank, tolerance)
    if initial_vectors is not None:
        initial_vectors = initial_vectors[:rank]
        tolerances = np.append(
            tolerances, np.full((restart_size - rank) // 2, WATCHED_RESIDUAL)
        )
    tolerances = tolerances[: len(scales)]

    estimates = _iter_estimates(
        multiply, scales, width or restart_size, restart_size, initial_vectors
    )
    for eigenvalues, residuals, eigenvectors, basis in estimates:
        noise_floor = RANK_TOLERANCE**2 * eigenvalues[0]
        leading = eigenvalues[: len(tolerances)]
        if len(leading) == len(tolerances) and np.all(
            residuals[: len(leading)]
            <= tolerances * np.maximum(leading, noise_floor) + noise_floor
        ):
            n_components = np.count_nonzero(eigenvalues[:rank] > noise_floor)
            return np.sqrt(eigenvalues[:n_components]), _fix_signs(
                basis.mix(eigenvectors[:n_components])
            )
    raise ArithmeticError(f"The SVD did not converge in {MAX_PASSES} passes.")


def _iter_estimates(
    multiply: MatrixProduct,
    scales: np.ndarray,
    width: int,
    restart_size: int,
    initial_vectors: np.ndarray | None = None,
) -> Iterator[SvdEstimate]:
    """Yield an estimate from the accumulated basis after each block of ``width`` vectors.

    When the basis is full, restart from the top ``restart_size`` Ritz vectors. See Musco and Musco,
    "Randomized block Krylov methods for stronger and faster approximate SVD" (2015). Large blocks
    are split across passes so that the driver and tasks only hold one slice at a time.
    """
    n_terms = len(scales)
    capacity = 3 * restart_size
    n_used = 0
    if n_terms <= capacity + width:
        yield _solve_dense(multiply, n_terms)
        return
    basis = _build_initial_basis(scales, width, initial_vectors)
    projected = np.zeros((capacity, capacity + width))
    for _ in range(MAX_PASSES):
        new_block = slice(n_used, n_used + width)
        n_used = n_used + width
        for chunk in basis.slices(new_block.start, n_used):
            coordinates = basis.extend(multiply(basis[chunk]))
            projected[chunk, : len(basis)] = coordinates
        eigenvalues, eigenvectors = np.linalg.eigh(projected[:n_used, :n_used])
        eigenvalues = eigenvalues[::-1]
        eigenvectors = eigenvectors.T[::-1].copy()

        residuals = np.linalg.norm(
            eigenvectors[:, new_block] @ projected[new_block, n_used : len(basis)],
            axis=1,
        )
        yield SvdEstimate(eigenvalues, residuals, eigenvectors, basis)
        if len(basis) > capacity:
            basis = basis.condensed(eigenvectors[:restart_size])
            projected[:], n_used = 0, restart_size
            projected[:n_used, :n_used] = np.diag(eigenvalues[:n_used])


def _build_initial_basis(
    scales: np.ndarray, width: int, initial_vectors: np.ndarray | None
) -> Basis:
    """Build a basis from ``initial_vectors``, padded to ``width`` with random vectors."""
    basis = Basis(len(scales))
    rng = np.random.default_rng(0)
    for chunk in basis.slices(0, width):
        block = rng.standard_normal((chunk.stop - chunk.start, len(scales))) * scales
        if initial_vectors is not None:
            block[: len(initial_vectors[chunk])] = initial_vectors[chunk]
        basis.extend(block)
    return basis


def _solve_dense(multiply: MatrixProduct, n_terms: int) -> SvdEstimate:
    """Decompose ``A^T A`` directly, for vocabularies so small that the blocks would span them."""
    basis = Basis(n_terms)
    basis.append(np.eye(n_terms))
    eigenvalues, eigenvectors = np.linalg.eigh(multiply(np.eye(n_terms)))
    return SvdEstimate(
        eigenvalues[::-1], np.zeros(n_terms), eigenvectors.T[::-1].copy(), basis
    )


def _has_missed_component(
    multiply: MatrixProduct, sigma: np.ndarray, factors: np.ndarray
) -> bool:
    """Check the orthogonal complement of ``factors`` for a singular value above ``sigma[-1]``.

    A missed value would repeat an earlier one, so iterate until the complement's top eigenvalue
    either exceeds the last component's or converges clearly below the next larger one.
    """
    cutoff = sigma[-1] ** 2 * (1 + 10 * EXACT_RESIDUAL)
    if not len(larger_sigma := sigma[sigma**2 > cutoff]):
        return False

    def deflate(vectors: np.ndarray) -> np.ndarray:
        return vectors - vectors @ factors.T @ factors

    def multiply_deflated(block: np.ndarray) -> np.ndarray:
        return deflate(multiply(deflate(block)))

    for estimate in _iter_estimates(
        multiply_deflated,
        np.ones(factors.shape[1]),
        N_PROBE_VECTORS,
        4 * N_PROBE_VECTORS,
    ):
        top_eigenvalue = estimate.squares[0]
        noise_floor = (RANK_TOLERANCE * sigma[0]) ** 2
        if top_eigenvalue > cutoff:
            break
        margin = min(larger_sigma[-1] ** 2 - top_eigenvalue, top_eigenvalue)
        if estimate.residuals[0] <= WATCHED_RESIDUAL * margin + noise_floor:
            return False
    return True


def _compute_mllib_svd(matrix: DataFrame, rank: int) -> Factors:
    row_matrix = RowMatrix(MLUtils.convertVectorColumnsFromML(matrix.select("tfidf")))
    # Persist the JVM RDD: a cached DataFrame would be deserialized on each of about 100 passes.
    storage_level = (
        matrix.sparkSession._jvm.org.apache.spark.storage.StorageLevel.MEMORY_AND_DISK()
    )
    cached_rdd = row_matrix._java_matrix_wrapper._java_model.rows().persist(
        storage_level
    )
    try:
        with _solver_lock:
            result = row_matrix.computeSVD(rank, rCond=RANK_TOLERANCE)
        return result.s.toArray(), result.V.toArray().T.copy()
    finally:
        cached_rdd.unpersist(False)


def _fix_signs(vectors: np.ndarray) -> np.ndarray:
    """Flip signs in place so that each row's largest-magnitude entry is positive.

    Magnitudes are compared to six decimal places, with ties going to the first entry.
    """
    for vector in vectors:
        if vector[np.argmax(np.rint(np.abs(vector) * SCORE_SCALE))] < 0:
            vector *= -1
    return vectors
