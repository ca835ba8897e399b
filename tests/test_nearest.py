"""The top-k similarity join matches the brute-force result under every join strategy."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql import functions as F

from tests import brute_force
from tests.comparison import assert_same_rows, collect_rows
from undertone.kernels.arrays import to_vectors, unit_rows
from undertone.kernels.matching import top_k_pairs, top_k_pairs_pruned
from undertone.operators import cells, leaders, matching, nearest
from undertone.operators.joins import BROADCAST_SETTING
from undertone.operators.nearest import NearestIndex, explode_ranked_matches
from undertone.operators.search import knn_self_join

VECTOR_DIM = 6


def generate_clustered_vectors(count: int, seed: int) -> np.ndarray:
    """Generate vectors around a few centroids, with norms spanning several orders of magnitude."""
    rng = np.random.default_rng(seed)
    centroids = np.random.default_rng(0).standard_normal((12, VECTOR_DIM))
    vectors = rng.choice(centroids, count) + 0.4 * rng.standard_normal(
        (count, VECTOR_DIM)
    )
    return vectors * rng.lognormal(0, 0.6, (count, 1))


def awkward(count: int, seed: int) -> np.ndarray:
    """Generate edge-case vectors: a third are identical, some are their negation, zero or tiny."""
    vectors = generate_clustered_vectors(count, seed)
    vectors[::3] = 2.0
    vectors[1::50], vectors[2::50] = 0.0, -2.0
    vectors[4::50] *= 1e-8
    return vectors


def create_vector_df(spark, id_col: str, ids: np.ndarray, vectors: np.ndarray):
    """Create a DataFrame of the vectors, plus one row with a null vector."""
    has_vector = np.arange(len(ids) + 1) < len(ids)
    table = pa.table(
        {id_col: np.append(ids, 10**9), "vector": to_vectors(vectors, has_vector)}
    )
    return spark.createDataFrame(table)


def search(spark, probes, items, k):
    ids = np.random.default_rng(1).permutation(len(items)) * 7 - 999
    index = NearestIndex(create_vector_df(spark, "id", ids, items), VECTOR_DIM, k, "id")
    matches_df = index.search(
        create_vector_df(spark, "probe", np.arange(len(probes)), probes)
    )
    expected = [
        (probe_id, rank, int(ids[i]), score)
        for probe_id, vector in enumerate(probes)
        for rank, (i, score) in enumerate(brute_force.top(items @ vector, ids, k), 1)
    ]
    return matches_df, expected


@pytest.fixture
def small_cells(monkeypatch):
    """Lower the thresholds so a few thousand vectors need a multi-level cell index and tiling."""
    monkeypatch.setattr(nearest, "FEW_MATCHES", 0)
    monkeypatch.setattr(leaders, "MAX_LEADERS", 0)
    monkeypatch.setattr(cells, "ITEMS_PER_CELL", 16)
    monkeypatch.setattr(cells, "MAX_BRANCHES", 8)
    monkeypatch.setattr(matching, "TILE_ROWS", 300)


@pytest.fixture(params=["probes broadcast", "cells"])
def route(request):
    if request.param == "cells":
        request.getfixturevalue("small_cells")


@pytest.mark.parametrize("scale", [np.asarray, unit_rows], ids=["dot", "cosine"])
def test_every_join_strategy_matches_brute_force(spark, route, scale):
    matches_df, expected = search(
        spark, scale(awkward(600, 2)), scale(awkward(3000, 3)), k=7
    )
    assert_same_rows(explode_ranked_matches(matches_df, "id", "score"), expected)


def test_knn_self_join_matches_brute_force(spark, route):
    ids = np.arange(900)
    vectors = unit_rows(awkward(900, 3))
    cosines = vectors @ vectors.T
    np.fill_diagonal(cosines, np.nan)
    expected = [
        (probe_id, rank, neighbor_id)
        for probe_id, scores in enumerate(cosines)
        for rank, (neighbor_id, _) in enumerate(brute_force.top(scores, -ids, 4), 1)
    ]
    matches_df = knn_self_join(
        create_vector_df(spark, "id", ids, vectors), VECTOR_DIM, 4, "-id"
    )
    assert_same_rows(explode_ranked_matches(matches_df, "id AS other"), expected)


@pytest.mark.parametrize("n_items", [0, 3])
def test_keeps_all_probes_with_fewer_than_k_items(spark, route, n_items):
    matches_df, _ = search(
        spark, awkward(20, 2), generate_clustered_vectors(n_items, 3), k=7
    )
    match_counts = dict(collect_rows(matches_df.selectExpr("probe", "size(matches)")))
    assert match_counts == {**dict.fromkeys(range(20), n_items), 10**9: 0}


def test_returns_next_best_matches_when_many_duplicates_are_excluded(spark, route):
    index = NearestIndex(
        create_vector_df(spark, "id", np.arange(50), np.ones((50, VECTOR_DIM))),
        VECTOR_DIM,
        2,
        "id",
    )
    probes_df = create_vector_df(spark, "probe", np.arange(1), np.ones((1, VECTOR_DIM)))
    matches_df = index.search(probes_df, barred="sequence(10, 49)")
    assert_same_rows(explode_ranked_matches(matches_df, "id"), [(0, 1, 9), (0, 2, 8)])


def test_items_are_scored_in_their_source_partitions(spark, monkeypatch):
    items_df = spark.range(0, 40, 1, 4).selectExpr(
        "id", "spark_partition_id() AS part", "array(double(id % 10)) AS vector"
    )
    collected, to_arrow = [], type(items_df).toArrow
    monkeypatch.setattr(
        type(items_df), "toArrow", lambda df: collected.append(df) or to_arrow(df)
    )
    matches_df = NearestIndex(items_df, 1, 4, "id").search(
        spark.sql("SELECT array(1D) AS vector")
    )
    assert [df.columns for df in collected] == [matching.PROBE_COLUMNS]
    assert [match.part for match in matches_df.first().matches] == [3, 2, 1, 0]


def test_search_retains_only_index_and_result_checkpoints(spark, small_cells):
    def list_checkpoints() -> set[Path]:
        checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
        return {*checkpoint_dir.iterdir(), *checkpoint_dir.glob("*/rdd-*")}

    before = list_checkpoints()
    items_df = create_vector_df(
        spark, "id", np.arange(3000), unit_rows(generate_clustered_vectors(3000, 3))
    )
    index = NearestIndex(items_df, VECTOR_DIM, 3, "id")
    results = [index.search(items_df), index.search(items_df.limit(5))]
    n_levels = len(index._cells[3]._forks)
    assert n_levels > 1 and len(list_checkpoints() - before) == 1 + n_levels + len(
        results
    )
    assert [result_df.count() for result_df in results] == [3001, 5]


def test_cell_count_scales_with_items_while_cell_size_stays_bounded(spark, small_cells):
    def get_cell_sizes(count: int) -> list[int]:
        items_df = create_vector_df(
            spark,
            "preference",
            np.arange(count),
            unit_rows(generate_clustered_vectors(count, 3)),
        )
        assigned_df = cells.CellIndex(items_df, VECTOR_DIM, 3).items
        return [size for _, size in assigned_df.groupBy("cell").count().collect()]

    sizes_1x = get_cell_sizes(600)
    sizes_10x = get_cell_sizes(6000)
    assert len(sizes_10x) > 6 * len(sizes_1x) and np.median(sizes_10x) < 2 * np.median(
        sizes_1x
    )


@pytest.mark.parametrize("scale", [np.asarray, unit_rows], ids=["dot", "cosine"])
def test_cell_search_is_exact_for_distinct_probes(spark, small_cells, scale):
    matches_df, expected = search(
        spark, scale(generate_clustered_vectors(600, 2)), scale(awkward(3000, 3)), k=7
    )
    assert_same_rows(explode_ranked_matches(matches_df, "id", "score"), expected)


def test_probe_is_shuffled_once_per_cell_and_not_during_traversal(
    spark, small_cells, monkeypatch
):
    probe_cell_pairs = []
    join_cells = matching.TopKMatcher.join_cells

    def spy_join_cells(matcher, probes, *args):
        probe_cell_pairs.extend(collect_rows(probes.select("probe_id", "cell")))
        return join_cells(matcher, probes, *args)

    monkeypatch.setattr(matching.TopKMatcher, "join_cells", spy_join_cells)
    monkeypatch.delattr(cells, "meet_in_tiles")
    matches_df, expected = search(
        spark,
        unit_rows(awkward(200, 2)),
        unit_rows(generate_clustered_vectors(500, 3)),
        k=5,
    )
    assert len(probe_cell_pairs) == len(set(probe_cell_pairs)) > 200
    assert_same_rows(explode_ranked_matches(matches_df, "id", "score"), expected)


def test_index_levels_too_large_to_broadcast_use_shuffle_join(
    spark, no_broadcast, small_cells
):
    matches_df, expected = search(
        spark,
        unit_rows(awkward(200, 2)),
        unit_rows(generate_clustered_vectors(500, 3)),
        k=5,
    )
    assert_same_rows(explode_ranked_matches(matches_df, "id", "score"), expected)


def test_oversized_cell_is_split_into_tiles(
    spark, no_broadcast, small_cells, monkeypatch
):
    monkeypatch.setattr(cells, "ITEMS_PER_CELL", 10**6)
    matches_df, expected = search(
        spark,
        unit_rows(awkward(700, 2)),
        unit_rows(generate_clustered_vectors(900, 3)),
        k=5,
    )
    assert_same_rows(explode_ranked_matches(matches_df, "id", "score"), expected)


@pytest.mark.parametrize("k", [1, 10, 100])
def test_kernel_matches_brute_force_across_blocks(k):
    probes = unit_rows(awkward(200, 2))
    items = unit_rows(awkward(20_000, 3))
    _, item_indices, _ = top_k_pairs(
        probes, items, k, np.full(200, -np.inf), np.empty((2, 0), int)
    )
    expected = [
        brute_force.top(items @ probe, -np.arange(len(items)), k) for probe in probes
    ]
    assert item_indices.tolist() == [i for matches in expected for i, _ in matches]


@pytest.mark.parametrize("scale", [np.asarray, unit_rows], ids=["dot", "cosine"])
@pytest.mark.parametrize(
    "k, floor_level", [(1, -np.inf), (10, -np.inf), (10, 9e5), (100, -np.inf)]
)
def test_pruning_by_norm_and_distance_preserves_matches(scale, k, floor_level):
    items = scale(awkward(9000, 3))
    probes = np.vstack([items[:400], scale(awkward(200, 2))])
    args = probes, items, k, np.full(600, floor_level), np.tile(np.arange(400), (2, 1))
    np.testing.assert_array_equal(top_k_pairs_pruned(*args), top_k_pairs(*args))


def test_probes_resolved_by_high_norm_items_are_not_shuffled(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(nearest, "FEW_MATCHES", 0)
    monkeypatch.setattr(leaders, "MAX_LEADERS", 400)
    monkeypatch.delattr(nearest, "CellIndex")
    high_norm_items = 1000 * np.random.default_rng(4).standard_normal((300, VECTOR_DIM))
    items = np.vstack(
        [awkward(2000, 3), high_norm_items, np.full((500, VECTOR_DIM), 2000)]
    )
    matches_df, expected = search(spark, awkward(300, 2), items, k=7)
    matches_df.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert_same_rows(explode_ranked_matches(matches_df, "id", "score"), expected)


@pytest.mark.parametrize("max_scans", [8, 0], ids=["scans", "cells"])
def test_fallback_search_is_exact_for_unresolved_probes(
    spark, monkeypatch, setting, max_scans
):
    monkeypatch.setattr(nearest, "MAX_SCANS", max_scans)
    setting(BROADCAST_SETTING, 8000)
    matches_df, expected = search(spark, awkward(300, 2), awkward(2000, 3), k=7)
    assert_same_rows(explode_ranked_matches(matches_df, "id", "score"), expected)


def create_items_with_counter(spark, vectors: np.ndarray):
    """Return a DataFrame of lazily computed vectors and an accumulator counting evaluations."""
    n_computed = spark.sparkContext.accumulator(0)

    @F.arrow_udf("array<double>")
    def compute_vectors(ids: pa.Array) -> pa.Array:
        n_computed.add(len(ids))
        return to_vectors(vectors[ids.to_numpy()])

    return (
        spark.range(len(vectors)).withColumn("vector", compute_vectors("id")),
        n_computed,
    )


def test_each_high_norm_scan_computes_vectors_once(spark, monkeypatch):
    monkeypatch.setattr(leaders, "MAX_LEADERS", 400)
    high_norm_items = 1000 * np.random.default_rng(4).standard_normal((300, VECTOR_DIM))
    items_df, n_computed = create_items_with_counter(
        spark, np.vstack([generate_clustered_vectors(2000, 3), high_norm_items])
    )
    probes_df = create_vector_df(
        spark, "probe", np.arange(20), generate_clustered_vectors(20, 2)
    )
    matches_df = NearestIndex(items_df, VECTOR_DIM, 7, "id").search(
        probes_df, in_cells=True
    )
    assert explode_ranked_matches(matches_df, "id").count() == 20 * 7
    assert n_computed.value == 2 * 2300


def tie_prone_matrices(max_rows: int):
    shapes = st.tuples(st.integers(1, max_rows), st.just(2))
    return arrays(
        float, shapes, elements=st.sampled_from([0, 1, -1, 0.5, 3, 1e-8, 1 + 1e-8])
    )


@settings(deadline=None, max_examples=300, database=None)
@given(
    tie_prone_matrices(6),
    tie_prone_matrices(40),
    st.integers(1, 6),
    st.sampled_from([-np.inf, 0, 1e6]),
)
def test_kernel_breaks_ties_and_applies_thresholds_and_exclusions(
    probes, items, k, floor_level
):
    thresholds = np.full(len(probes), floor_level)
    excluded_pairs = np.array(
        [np.arange(len(probes)), np.arange(len(probes)) % len(items)]
    )
    probe_indices, item_indices, _ = top_k_pairs(
        probes, items, k, thresholds, excluded_pairs
    )
    scores = probes @ items.T
    scores[tuple(excluded_pairs)] = np.nan
    for probe_index, probe_scores in enumerate(scores):
        top_matches = brute_force.top(probe_scores, -np.arange(len(items)), k)
        expected = [i for i, score in top_matches if round(score * 1e6) >= floor_level]
        assert item_indices[probe_indices == probe_index].tolist() == expected
