"""Tests for the SVD against NumPy, including degenerate matrices."""

import time
import tracemalloc
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.linalg import Vectors

from tests.comparison import assert_same_concepts
from tests.expected import Tables
from undertone.kernels.arrays import to_vectors
from undertone.operators import basis, gram, model, svd
from undertone.operators.gram import GramProduct
from undertone.operators.model import REFRESH_TOLERANCE, ROUGH_TOLERANCE, fit_model
from undertone.operators.partitioning import run_concurrently
from undertone.operators.svd import EXACT_RESIDUAL, block_svd, truncated_svd
from undertone.queries import tuning, updates
from undertone.queries.inputs import training_lines
from undertone.sources.workspace import materialize

RNG = np.random.default_rng(5)


def make_matrix_with_spectrum(sigma, n_columns: int) -> np.ndarray:
    rotation = np.linalg.qr(RNG.standard_normal((n_columns, len(sigma))))[0]
    return (rotation * sigma).T


def create_sparse_df(spark, matrix: np.ndarray):
    rows = [
        (Vectors.sparse(len(row), np.flatnonzero(row), row[row != 0]),)
        for row in matrix
    ]
    return materialize(spark.createDataFrame(rows, ["tfidf"]).coalesce(2))


def top_singular_vectors(matrix: np.ndarray) -> np.ndarray:
    return np.linalg.svd(matrix, full_matrices=False).Vh[:18]


class CountingProduct:
    def __init__(self, matrix: np.ndarray):
        self.matrix, self.passes = matrix, 0

    def __call__(self, vectors: np.ndarray) -> np.ndarray:
        self.passes += 1
        return vectors @ self.matrix.T @ self.matrix


@pytest.mark.parametrize(
    "matrix, rank",
    [
        pytest.param(
            RNG.standard_normal((400, 300)), 18, id="flat spectrum, with restarts"
        ),
        pytest.param(RNG.standard_normal((200, 310)), 150, id="high rank"),
        pytest.param(
            np.diag(np.geomspace(2, 0.01, 900)), 150, id="high rank in blocks"
        ),
        pytest.param(
            np.diag([3] * 45 + [*np.geomspace(2, 0.01, 455)]), 60, id="more copies"
        ),
        pytest.param(np.eye(40, 900), 150, id="high rank of few rows"),
        pytest.param(RNG.standard_normal((5, 300)), 18, id="fewer rows than concepts"),
        pytest.param(
            RNG.standard_normal((300, 11)), 18, id="fewer columns than concepts"
        ),
        pytest.param(RNG.standard_normal((30, 1)), 1, id="one column"),
        pytest.param(
            make_matrix_with_spectrum([3] * 15 + [2] * 15 + [1] * 50, 200),
            18,
            id="few terms repeat",
        ),
        pytest.param(
            make_matrix_with_spectrum([3] * 15 + [2] * 15 + [1] * 50, 300),
            18,
            id="repeated values",
        ),
        pytest.param(
            make_matrix_with_spectrum([2] * 40, 300), 18, id="all values equal"
        ),
        pytest.param(np.eye(300), 18, id="identity"),
        pytest.param(
            np.diag([2.01] * 12 + [*np.geomspace(2, 0.01, 288)]), 18, id="barely ahead"
        ),
        pytest.param(
            np.diag([1.52] * 2 + [*np.geomspace(2, 0.01, 298)]), 18, id="one late pair"
        ),
        pytest.param(
            make_matrix_with_spectrum([1e4, *np.linspace(2, 1, 99)], 300),
            18,
            id="dominant value",
        ),
    ],
)
def test_factors_match_numpy(spark, matrix, rank):
    sigma, factors = truncated_svd(
        create_sparse_df(spark, matrix), matrix.shape[1], rank
    )
    expected_sigma = np.linalg.svd(matrix, compute_uv=False)
    np.testing.assert_allclose(
        sigma, expected_sigma[expected_sigma > 1e-9][:rank], rtol=1e-7
    )
    np.testing.assert_allclose(factors @ factors.T, np.eye(len(sigma)), atol=1e-12)
    residuals = factors @ matrix.T @ matrix - factors * sigma[:, None] ** 2
    np.testing.assert_allclose(
        residuals, 0, atol=EXACT_RESIDUAL * expected_sigma.max() ** 2
    )
    assert all(row[np.argmax(np.abs(row))] > 0 for row in factors)


@pytest.mark.parametrize("newcomer", [9.2, 50])
def test_warm_start_converges_quickly_and_finds_new_orthogonal_concept(newcomer):
    old_matrix = np.pad(
        make_matrix_with_spectrum(40 / np.sqrt(np.arange(3, 303)), 2000), (0, 1)
    )
    new_matrix = old_matrix.copy()
    new_matrix[-1, -1] = newcomer
    product = CountingProduct(new_matrix)
    scales = np.linalg.norm(new_matrix, axis=0)
    sigma, _ = block_svd(
        product, scales, 18, REFRESH_TOLERANCE, top_singular_vectors(old_matrix)
    )
    np.testing.assert_allclose(
        sigma, np.linalg.svd(new_matrix, compute_uv=False)[:18], rtol=0.002
    )
    assert product.passes <= 8


def test_high_rank_fit_peak_memory_is_proportional_to_factor_size(monkeypatch):
    monkeypatch.setattr(basis, "SLICE_BYTES", 2**20)
    expected_sigma = 1 / np.sqrt(np.arange(1, 20_001))
    tracemalloc.start()
    try:
        sigma, factors = block_svd(
            lambda x: x * expected_sigma**2, expected_sigma, 150, ROUGH_TOLERANCE
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 2.5 * factors.nbytes
    np.testing.assert_allclose(sigma, expected_sigma[:150], rtol=0.03)
    np.testing.assert_allclose(factors @ factors.T, np.eye(150), atol=1e-12)


@pytest.mark.parametrize(
    "spectrum", [np.linspace(2, 1, 250), [3] * 15 + [2] * 15, [5, 4, 3]]
)
def test_block_svd_is_exact_with_sliced_blocks(monkeypatch, spectrum):
    monkeypatch.setattr(basis, "SLICE_BYTES", 7 * 8 * 300)
    matrix = make_matrix_with_spectrum(spectrum, 300)
    sigma, factors = block_svd(
        CountingProduct(matrix), np.ones(300), 18, EXACT_RESIDUAL
    )
    np.testing.assert_allclose(sigma, spectrum[:18], rtol=1e-10)
    residuals = factors @ matrix.T @ matrix - factors * sigma[:, None] ** 2
    np.testing.assert_allclose(residuals, 0, atol=EXACT_RESIDUAL * sigma[0] ** 2)


def generate_edge_case_counts(seed: int) -> np.ndarray:
    """Generate term counts that may include duplicate rows and one outlier count.

    The trailing rows each contain a single new term, all with the same count.
    """
    rng = np.random.default_rng(seed)
    term_weights = 1 / np.arange(1, rng.integers(3, 400)) ** rng.uniform(0, 1.5)
    doc_lengths = rng.integers(2, 12, rng.integers(1, 300))
    counts = rng.multinomial(doc_lengths, term_weights / term_weights.sum())
    counts = np.vstack([counts[[0] * rng.choice([0, 300])], counts])
    counts[-1, -1] += rng.choice([0, 0, 500])
    new_docs = np.eye(rng.integers(1, 60)) * rng.choice([2, 3, 8])
    counts = np.pad(counts, (0, len(new_docs))) + np.pad(
        new_docs, [(n, 0) for n in counts.shape]
    )
    return counts[:, counts.any(axis=0)]


@pytest.mark.parametrize("seed", range(40))
def test_all_fit_modes_stay_within_error_bounds(spark, seed):
    def build_svd_inputs(counts):
        idf = np.log((len(counts) + 1) / (np.count_nonzero(counts, axis=0) + 1))
        return CountingProduct(counts * idf), np.sqrt(counts.sum(axis=0)) * idf

    counts = generate_edge_case_counts(seed)
    product, scales = build_svd_inputs(counts)
    expected_sigma = np.linalg.svd(product.matrix, compute_uv=False)
    expected_sigma = expected_sigma[expected_sigma > 1e-9 * expected_sigma[0]]
    warm_start = top_singular_vectors(
        build_svd_inputs(counts[: len(counts) * 9 // 10])[0].matrix
    )

    exact_sigma, _ = truncated_svd(
        create_sparse_df(spark, product.matrix), len(scales), 18
    )
    approx_sigma, _ = block_svd(product, scales, 150, ROUGH_TOLERANCE)
    refreshed_sigma, _ = block_svd(product, scales, 18, REFRESH_TOLERANCE, warm_start)
    np.testing.assert_allclose(exact_sigma, expected_sigma[:18], rtol=1e-8)
    np.testing.assert_allclose(approx_sigma, expected_sigma[:150], rtol=0.03)
    np.testing.assert_allclose(refreshed_sigma, expected_sigma[:18], rtol=0.01)


@pytest.fixture(scope="module")
def truth(sample_dir):
    return Tables(sample_dir).model


def test_sample_model_matches_numpy(spark, sample_dir, truth, sample_sigma):
    space = fit_model(training_lines(spark, sample_dir)).space
    assert space.vocabulary["term"].to_pylist() == truth.terms
    assert_same_concepts(space.factors, truth.v.T, sample_sigma, n_fits=1)


def test_high_rank_fit_matches_numpy_in_few_passes(
    spark, sample_dir, sample_sigma, monkeypatch
):
    passes, multiply = [], GramProduct.__call__
    monkeypatch.setattr(
        GramProduct, "__call__", lambda *args: passes.append(1) or multiply(*args)
    )
    space = fit_model(training_lines(spark, sample_dir), rank=150).space
    assert 0 < len(passes) < 40
    expected_factors = Tables(sample_dir).wide_model.v.T
    assert_same_concepts(
        space.factors[:-1], expected_factors[:-1], sample_sigma, n_fits=1
    )


@pytest.mark.parametrize(
    "twin, matters", [(0, True), (16, True), (17, False), (30, False)]
)
def test_detects_missed_repeated_singular_value_with_dense_vector(twin, matters):
    sigma = np.geomspace(2, 0.5, 200)
    matrix = make_matrix_with_spectrum([*sigma, sigma[twin]], 3000)
    components = sigma[:18], matrix[:18] / sigma[:18, None]
    assert svd._has_missed_component(CountingProduct(matrix), *components) == matters


def test_fit_recovers_from_cached_block_loss(spark, sample_dir, truth, sample_sigma):
    jvm_context = spark.sparkContext._jsc.sc()
    n_evictions = 0
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(fit_model, training_lines(spark, sample_dir))
        while not future.done():
            for rdd_info in jvm_context.getRDDStorageInfo():
                jvm_context.env().blockManager().master().removeRdd(rdd_info.id(), True)
                n_evictions += 1
            time.sleep(0.05)
    assert n_evictions > 1
    assert_same_concepts(
        future.result().space.factors, truth.v.T, sample_sigma, n_fits=1
    )


def test_concurrent_fits_do_not_interfere(spark, sample_dir, truth):
    fit = partial(fit_model, training_lines(spark, sample_dir))
    for rank, fitted in zip((2, 4, 3), run_concurrently(spark, fit, (2, 4, 3))):
        np.testing.assert_allclose(fitted.space.factors.T, truth.v[:, :rank], atol=1e-9)


@pytest.mark.parametrize(
    "query, n_fits",
    [
        (tuning.compare_term_extractors, 3),
        (updates.concept_drift, 2),
        (tuning.vocabulary_size_sweep, 3),
        (tuning.cross_validate_classifier, 5),
    ],
)
def test_comparison_queries_run_svds_sequentially(
    spark, data_dir, monkeypatch, query, n_fits
):
    active_fits, concurrency_levels = [], []

    def slow_svd(matrix, n_terms, rank):
        active_fits.append(rank)
        time.sleep(1)
        concurrency_levels.append(len(active_fits))
        active_fits.pop()
        return np.ones(1), np.eye(1, n_terms)

    monkeypatch.setattr(model, "truncated_svd", slow_svd)
    query(spark, data_dir)
    assert concurrency_levels == [1] * n_fits


@pytest.mark.parametrize("limit", [0, 2**30], ids=["shuffled", "collected"])
def test_gram_product_sums_all_partial_results(
    spark, truth, monkeypatch, setting, limit
):
    monkeypatch.setattr(gram, "STRETCH_BYTES", 1)
    monkeypatch.setattr(gram, "TERMS_PER_GROUP", 300)
    monkeypatch.setattr(gram, "COLLECTED_BYTES", limit)
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    vectors = RNG.standard_normal((3, len(truth.terms)))
    product = GramProduct(create_sparse_df(spark, truth.a))(vectors)
    np.testing.assert_allclose(product, vectors @ truth.a.T @ truth.a, atol=1e-8)


def test_gram_product_cleans_up_shuffle_files(spark, monkeypatch):
    def list_shuffle_files() -> set[Path]:
        disk = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
        return {
            file
            for root in disk.localDirsString()
            for file in Path(root).glob("*/shuffle_*")
        }

    monkeypatch.setattr(gram, "COLLECTED_BYTES", 0)
    multiply = GramProduct(create_sparse_df(spark, np.eye(30)))
    files_before = list_shuffle_files()
    np.testing.assert_array_equal(multiply(np.ones((2, 30))), 1)
    deadline = time.monotonic() + 3
    while list_shuffle_files() - files_before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files() - files_before


def test_gram_product_task_uses_bounded_memory(spark):
    matrix_df = Mock(**{"rdd.getNumPartitions.return_value": 1})
    rows_df = matrix_df.select.return_value
    rows_df.sparkSession.sparkContext.broadcast = lambda value: Mock(value=value)
    entries = [
        to_vectors(np.tile(values, (5000, 1)))
        for values in (np.arange(10), np.ones(10))
    ]
    batch = pa.record_batch(
        {"row": pa.StructArray.from_arrays(entries, ["indices", "values"])}
    )
    rows_df.mapInArrow = lambda task, _: Mock(
        toArrow=lambda: pa.Table.from_batches(task([batch] * 50))
    )
    tracemalloc.start()
    try:
        product = GramProduct(matrix_df)(np.ones((8, 10)))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    np.testing.assert_array_equal(product, 50 * 5000 * 10)
    assert peak_bytes < 16 * 2**20


@pytest.mark.parametrize(
    "millions, n_tasks", [(50, 12), (240, 12), (241, 24), (500, 36)]
)
def test_large_matrix_task_count_is_multiple_of_parallelism(millions, n_tasks):
    vectorizer = Mock(vocabulary=pa.table({"total_count": [10**6] * millions}))
    vectorizer.spark.sparkContext.defaultParallelism = 12
    assert model._n_tasks(vectorizer) == n_tasks


@pytest.mark.parametrize("settings", [{"rank": 0}, {"max_terms": 0}])
def test_fit_rejects_invalid_settings(spark, sample_dir, settings):
    with pytest.raises(ValueError, match="Cannot fit"):
        fit_model(training_lines(spark, sample_dir), **settings)


def test_model_size_limit_uses_actual_vocabulary_size(
    spark, sample_dir, truth, monkeypatch
):
    monkeypatch.setattr(model, "MAX_FACTOR_ENTRIES", 2 * len(truth.terms))
    assert (
        fit_model(training_lines(spark, sample_dir), 2, max_terms=10**9).space.rank == 2
    )
    with pytest.raises(ValueError, match="Cannot fit"):
        fit_model(training_lines(spark, sample_dir), 3)


def test_fit_leaves_no_persisted_rdds(spark, sample_dir):
    rdd_ids_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    fit_model(training_lines(spark, sample_dir), rank=3)
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= rdd_ids_before
