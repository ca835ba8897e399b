"""Each SVD-based query matches a dense, brute-force reference implementation."""

from collections import Counter

import numpy as np
import pytest

from tests import brute_force
from tests.comparison import assert_same_rows, collect_rows
from tests.expected import Expected, group_by_key
from undertone.queries import classification, concepts, feed, inputs, search, updates
from undertone.queries.catalog import all_queries

EXACT_QUERIES = [
    pytest.param(query, id=name)
    for name, query in all_queries().items()
    if hasattr(Expected, name)
]


@pytest.fixture(scope="module")
def expected(data_dir):
    return Expected(data_dir)


@pytest.fixture(scope="module")
def run(spark, data_dir):
    """Yield a query runner. The default model is fitted once on the training lines and reused."""
    model = inputs.fitted_model(spark, data_dir)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(inputs, "fit_model", lambda lines: model)
        yield lambda query: collect_rows(query(spark, data_dir))


@pytest.mark.parametrize("query", EXACT_QUERIES)
def test_exact_query_matches_brute_force(run, expected, query):
    expected_rows = list(getattr(expected, query.__name__)())
    assert expected_rows
    assert_same_rows(run(query), expected_rows)


def test_approx_high_rank_singular_values_are_within_three_percent(run, expected):
    concept_ids, sigma = zip(*sorted(run(concepts.approx_high_rank_model)))
    assert concept_ids == tuple(range(150))
    np.testing.assert_allclose(sigma, expected.wide_model.sigma, rtol=0.03)


def test_refreshed_model_is_orthonormal_and_within_one_percent(run, expected):
    reference = expected.updated_model
    rows = run(updates.refresh_lsa_model)
    v = np.full(reference.v.shape, np.nan)
    sigma = np.zeros(reference.rank)
    for concept, term, concept_sigma, loading in rows:
        v[reference.term_ids[term], concept], sigma[concept] = loading, concept_sigma
    assert len(rows) == v.size
    np.testing.assert_allclose(v.T @ v, np.eye(reference.rank), atol=1e-9)
    np.testing.assert_allclose(
        sigma, np.linalg.norm(reference.a @ v, axis=0), rtol=1e-9
    )
    np.testing.assert_allclose(sigma, reference.sigma, rtol=0.01)


def test_clustering_converges(run, expected):
    model = expected.model
    points = dict(zip(model.ids.tolist(), map(brute_force.unit, model.us)))
    doc_ids, _, clusters, distances = map(
        np.array, zip(*run(concepts.cluster_documents))
    )
    assert sorted(doc_ids) == sorted(
        key for key, point in points.items() if point is not None
    )
    assert set(clusters) == set(range(20))

    matrix = np.array([points[doc_id] for doc_id in doc_ids])
    centroids = np.array(
        [matrix[clusters == cluster_id].mean(axis=0) for cluster_id in range(20)]
    )
    sq_distances = ((matrix[:, None] - centroids) ** 2).sum(axis=2)
    np.testing.assert_allclose(
        distances, sq_distances[np.arange(len(matrix)), clusters], atol=1e-7
    )
    assert np.mean(distances <= sq_distances.min(axis=1) + 1e-7) >= 0.99


def test_logistic_probabilities_match_newtons_method(run, expected):
    model = expected.model
    test_rows = sorted(expected.lines("test_lines"))

    def build_features(embeddings):
        return np.c_[
            np.nan_to_num(brute_force.normalize_rows(embeddings)),
            np.ones(len(embeddings)),
        ]

    x = build_features(model.us)
    y = np.array(model.labels) == "sara"
    ridge = np.diag([0.001] * model.rank + [0])
    weights = np.zeros(model.rank + 1)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ weights))
        hessian = (x.T * p * (1 - p)) @ x / len(x) + ridge
        weights -= np.linalg.solve(hessian, x.T @ (p - y) / len(x) + ridge @ weights)
    margins = (
        build_features(np.array([model.embed(terms) for _, _, terms in test_rows]))
        @ weights
    )

    rows = sorted(run(classification.logistic_concept_classifier))
    assert [row[:2] for row in rows] == [row[:2] for row in test_rows]
    np.testing.assert_allclose(
        [row[2] for row in rows], 1 / (1 + np.exp(-margins)), rtol=0.002
    )
    assert all((row[3] == "sara") == (row[2] > 0.5) for row in rows)


def compute_recall(results: list[tuple], scores_by_key: dict, ids: np.ndarray) -> float:
    """Validate ``(key, rank, doc_id, score)`` rows against the true scores and return recall@10.

    A true score of NaN marks an excluded document.
    """
    positions = {doc_id: i for i, doc_id in enumerate(ids.tolist())}
    hits = 0
    results_by_key = group_by_key((row[0], row[1:]) for row in sorted(results))
    assert results_by_key.keys() == scores_by_key.keys()
    for key, rows in results_by_key.items():
        ranks, doc_ids, scores = zip(*rows)
        assert ranks == tuple(range(1, 11)) and len(set(doc_ids)) == 10
        true_scores = scores_by_key[key][[positions[doc_id] for doc_id in doc_ids]]
        np.testing.assert_allclose(scores, true_scores, atol=1e-7)
        sort_keys = list(zip(np.round(scores, 6), doc_ids))
        assert sort_keys == sorted(sort_keys, reverse=True)
        hits += np.sum(
            true_scores >= brute_force.top(scores_by_key[key], ids, 10)[-1][1] - 1e-6
        )
    return hits / len(results)


def test_approx_labeled_neighbors_have_high_recall(run, expected):
    model = expected.model
    rows = run(search.approx_labeled_neighbors)
    probes = [
        (key, terms)
        for key, _, terms in expected.lines("test_lines")
        if model.weights(terms)
    ]
    scores = {key: model.us @ model.embed(terms) for key, terms in probes}
    assert (
        compute_recall([(*row[:3], row[4]) for row in rows], scores, model.ids) >= 0.9
    )
    assert {row[2:4] for row in rows} <= set(zip(model.ids.tolist(), model.labels))


def test_approx_similar_docs_have_high_recall(run, expected):
    ids = expected.model.ids
    unit_vectors = brute_force.normalize_rows(expected.model.us)
    cosines = unit_vectors @ unit_vectors.T
    np.fill_diagonal(cosines, np.nan)
    scores = {
        key: row for key, row in zip(ids.tolist(), cosines) if not np.isnan(row).all()
    }
    assert compute_recall(run(search.approx_similar_docs), scores, ids) >= 0.9


def test_approx_score_quantiles_are_within_rank_error_bound(run, expected):
    scores = np.array(
        [row["score"] for row in expected.feed if row["score"] is not None]
    )
    rows = sorted(run(feed.approx_score_quantiles))
    assert [row[0] for row in rows] == [50, 75, 90, 95, 99]
    for percentile, threshold, n_scored in rows:
        assert n_scored == len(scores)
        assert np.mean(scores < threshold - 1e-5) <= percentile / 100 + 0.001
        assert np.mean(scores <= threshold + 1e-5) >= percentile / 100 - 0.001


def test_distinct_term_estimates_are_within_five_percent(run, expected):
    dated_rows = [row for row in expected.feed if row["posted_at"]]
    terms_by_day = group_by_key(
        (row["posted_at"].date(), term) for row in dated_rows for term in row["terms"]
    )
    rows = sorted(run(feed.approx_distinct_terms))
    seen_terms = set()
    assert [row[0] for row in rows] == sorted(terms_by_day)
    for day, daily_count, cumulative_count in rows:
        seen_terms.update(terms_by_day[day])
        assert daily_count == pytest.approx(
            len(set(terms_by_day[day])), rel=0.05, abs=2
        )
        assert cumulative_count == pytest.approx(len(seen_terms), rel=0.05, abs=2)


def test_approx_frequent_terms_are_complete_and_within_error_bound(run, expected):
    counts = Counter(
        word for row in expected.feed for word in brute_force.words(row["text"])
    )
    total = counts.total()
    rows = run(feed.approx_frequent_terms)
    assert {word for word, n in counts.items() if n >= 0.001 * total} <= {
        row[0] for row in rows
    }
    for word, estimate, is_stopword in rows:
        assert counts[word] >= 0.0005 * total >= abs(estimate - counts[word])
        assert is_stopword == (word in expected.cleaner.stopwords)
