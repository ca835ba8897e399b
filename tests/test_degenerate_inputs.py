"""Queries return well-defined results for empty tables and inputs that yield no LSA concepts."""

from functools import cache

import pytest

from tests.comparison import assert_matches_sql, assert_same_rows, collect_rows
from tests.expected import Expected
from tests.made_up import generate_synthetic_tables, write_tables
from tests.test_queries_against_brute_force import EXACT_QUERIES
from tests.test_queries_against_sql import queries_with_sql
from undertone.operators import clustering
from undertone.operators.model import fit_model
from undertone.operators.voting import score_by_topic
from undertone.queries import (
    classification,
    cleaning,
    concepts,
    feed,
    inputs,
    search,
    updates,
)


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(generate_synthetic_tables(), [])
    )


@pytest.fixture(scope="module")
def flat_dir(tmp_path_factory):
    """Write a corpus with every term in every document, giving zero IDF and no concepts."""
    lines = [(doc_id, "sara", "badok kilur") for doc_id in (1, 2, 6)]
    tables = generate_synthetic_tables() | {"train_lines": lines, "affix_rules": []}
    return write_tables(tmp_path_factory.mktemp("flat"), tables)


@pytest.mark.parametrize("query, sql", list(queries_with_sql()))
def test_empty_tables_match_sql(spark, empty_dir, query, sql):
    assert_matches_sql(query(spark, empty_dir), sql, empty_dir)


@pytest.fixture(scope="module")
def default_fit(spark):
    """Return a cached function that fits one model per data directory, shared across queries."""
    return cache(lambda data_dir: fit_model(inputs.training_lines(spark, data_dir)))


@pytest.mark.parametrize("query", EXACT_QUERIES)
@pytest.mark.parametrize("folder", ["empty_dir", "flat_dir"])
def test_model_without_concepts_matches_brute_force(
    request, spark, monkeypatch, default_fit, folder, query
):
    data_dir = request.getfixturevalue(folder)
    monkeypatch.setattr(inputs, "fit_model", lambda lines: default_fit(data_dir))
    assert_same_rows(
        query(spark, data_dir), getattr(Expected(data_dir), query.__name__)()
    )


@pytest.mark.parametrize(
    "query",
    [
        cleaning.annotate_sentences,
        concepts.approx_high_rank_model,
        concepts.cluster_documents,
        classification.logistic_concept_classifier,
        search.approx_labeled_neighbors,
        search.approx_similar_docs,
        feed.approx_score_quantiles,
        feed.approx_distinct_terms,
        feed.approx_frequent_terms,
        updates.refresh_lsa_model,
    ],
)
def test_empty_tables_return_no_rows(spark, empty_dir, query):
    assert collect_rows(query(spark, empty_dir)) == []


def test_single_training_class_is_predicted_with_probability_one(spark, flat_dir):
    predictions = classification.logistic_concept_classifier(spark, flat_dir)
    assert {row[2:] for row in collect_rows(predictions)} == {(1.0, "sara")}


def test_voting_handles_high_cardinality_labels(spark):
    documents = spark.range(10_001).selectExpr(
        "id AS doc_id",
        "string(id) AS label",
        "array(string(id % 7), string(id % 11)) AS terms",
    )
    scores = score_by_topic(
        fit_model(documents), documents.filter("doc_id = 5").drop("label")
    )
    assert scores.selectExpr("count(*)", "round(sum(topic_score), 9)").first() == (
        10_001,
        1,
    )


def test_assigns_one_cluster_per_distinct_point_when_k_is_larger(spark):
    term_lists = [["a", "b"]] * 500 + [["c", "d"], ["e", "f", "f"], ["c", "g"]]
    documents = spark.createDataFrame(
        [(i, "x", terms) for i, terms in enumerate(term_lists)]
    )
    clusters = clustering.cluster_documents(
        fit_model(documents.toDF("doc_id", "label", "terms")), 20
    )
    assert sorted(dict(collect_rows(clusters.groupBy("cluster").count())).values()) == [
        1,
        1,
        1,
        500,
    ]
    assert {row[2] for row in collect_rows(clusters)} == {0, 1, 2, 3}
