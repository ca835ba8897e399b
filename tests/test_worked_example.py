"""Worked example on eight synthetic documents at rank 2, with hard-coded expected values."""

import pytest

from tests.comparison import assert_same_rows, collect_rows
from undertone.defaults import Classes
from undertone.operators import concepts, search, tuning
from undertone.operators.corpus import with_terms
from undertone.operators.model import fit_model
from undertone.operators.tfidf import build_document_term_matrix
from undertone.operators.voting import VoteClassifier
from undertone.sources.models import load_model, save_model

CLASSES = Classes(positive="flagged", negative="normal")
TRAIN = [
    (1, "normal", "bola gol bola tim"),
    (2, "normal", "tim gol menang"),
    (3, "normal", "bola tim main"),
    (4, "flagged", "benci usir benci kaum"),
    (5, "flagged", "kaum usir tim"),
    (6, "flagged", "benci kaum"),
    (7, "normal", "bola"),
    (8, "normal", ""),
]
TEST = [
    (101, "flagged", "benci kaum"),
    (102, "normal", "bola gol"),
    (103, "flagged", "tim usir"),
    (104, "normal", "tim tim usir"),
    (105, "flagged", "bola usir"),
    (106, "flagged", "asing"),
]


def assert_rows(result_df, expected):
    assert_same_rows(result_df, expected, tolerance=1e-6)


@pytest.fixture(scope="module")
def train(spark):
    return with_terms(
        spark.createDataFrame(TRAIN, "doc_id bigint, label string, text string")
    )


@pytest.fixture(scope="module")
def held_out(spark):
    return with_terms(
        spark.createDataFrame(TEST, "query_id bigint, label string, text string")
    )


@pytest.fixture(scope="module")
def model(spark, train, tmp_path_factory):
    """Fit, save and reload the model, so tests that use it also cover the round trip."""
    path = str(tmp_path_factory.mktemp("model"))
    save_model(fit_model(train, rank=2), path)
    return load_model(spark, path)


def test_vocabulary_and_term_factors(model):
    assert_rows(
        model.space.terms().selectExpr("* EXCEPT (v)", "v[0]", "v[1]"),
        [
            (0, "tim", 4, 4, 0.336472, 0.156607, 0.196743),
            (1, "benci", 3, 2, 0.847298, 0.702031, -0.413803),
            (2, "bola", 3, 2, 0.847298, 0.394961, 0.707341),
            (3, "kaum", 3, 3, 0.559616, 0.337693, -0.186338),
            (4, "gol", 2, 2, 0.847298, 0.205559, 0.364250),
            (5, "usir", 2, 2, 0.847298, 0.379798, -0.204079),
            (6, "main", 1, 1, 1.252763, 0.139392, 0.247489),
            (7, "menang", 1, 1, 1.252763, 0.081641, 0.139387),
        ],
    )


def test_document_embeddings(model):
    assert_rows(
        model.documents.selectExpr("doc_id", "embedding[0]", "embedding[1]"),
        [
            (1, 0.896162, 1.573484),
            (2, 0.329140, 0.549445),
            (3, 0.561969, 0.975573),
            (4, 1.700439, -0.978422),
            (5, 0.563475, -0.210994),
            (6, 0.783807, -0.454892),
        ],
    )


def test_concept_count_is_capped_at_matrix_rank(train):
    space = fit_model(train, rank=18).space
    expected_sigma = [2.247354, 2.222215, 1.519693, 1.115978, 0.932203, 0.411425]
    assert space.sigma == pytest.approx(expected_sigma, abs=1e-6)
    assert space.energy_share.sum() == pytest.approx(1)


def test_document_without_vocabulary_terms_is_retained(train):
    matrix = build_document_term_matrix(train, max_terms=1)
    assert_rows(matrix.documents, [row[:2] for row in TRAIN[:6]])
    assert_rows(
        matrix.entries.select("doc_id", "weight"), [(i, 0.336472) for i in (1, 2, 3, 5)]
    )
    embeddings = dict(
        collect_rows(fit_model(train, max_terms=1).documents.drop("label"))
    )
    assert embeddings[4] == embeddings[6] == [0.0]


def test_concept_summaries(model):
    top_terms_df = concepts.top_terms_per_concept(model.space.truncated(1), 3)
    assert_rows(
        top_terms_df.select("rank", "term", "weight"),
        [(1, "benci", 0.702031), (2, "bola", 0.394961), (3, "usir", 0.379798)],
    )
    assert_rows(
        concepts.top_docs_per_concept(model.truncated(1), 3).select(
            "rank", "doc_id", "weight"
        ),
        [(1, 4, 0.756640), (2, 1, 0.398763), (3, 6, 0.348769)],
    )


def test_term_search_returns_related_document_without_the_term(spark, model):
    result_df = search.top_docs_for_term(model, spark.sql("SELECT 'gol' AS term"), 3)
    assert_rows(
        result_df.drop("label"), [(1, 1, 0.757356), (2, 3, 0.470870), (3, 2, 0.267793)]
    )


def test_term_search_breaks_ties_by_vocabulary_order(spark, model):
    result_df = search.top_terms_for_term(
        model.space, spark.sql("SELECT 'gol' AS term"), 3
    )
    assert_rows(
        result_df.drop("term_id"),
        [(1, "gol", 1.0), (2, "main", 1.0), (3, "bola", 0.999990)],
    )


def test_document_is_most_similar_to_itself(spark, model):
    result_df = search.top_docs_for_doc(model, spark.sql("SELECT 5L AS doc_id"), 3)
    assert_rows(
        result_df.drop("label"), [(1, 5, 1.0), (2, 4, 0.986608), (3, 6, 0.985994)]
    )


def test_scores_are_unclamped_and_out_of_vocabulary_text_is_not_flagged(
    model, held_out
):
    assert_rows(
        VoteClassifier(model, classes=CLASSES).classify(held_out).drop("label"),
        [
            (101, 1.002751, "flagged"),
            (102, 0.015283, "normal"),
            (103, 0.795431, "flagged"),
            (104, 0.682060, "flagged"),
            (105, 0.342519, "normal"),
            (106, None, "normal"),
        ],
    )


def test_grid_uses_strict_thresholds_and_ranks_null_precision_last(train, held_out):
    grid_df = tuning.tune_grid(
        train, held_out, [2], [0.5, 0.8, 1.0], neighbors=3, classes=CLASSES
    )
    assert collect_rows(tuning.rank_grid(grid_df)) == [
        (2, 0.8, 2, 0, 2, 2, 1.0, 0.5, 1),
        (2, 0.5, 2, 1, 2, 1, 2 / 3, 0.5, 2),
        (2, 1.0, 0, 0, 4, 2, None, 0.0, 3),
    ]


def test_smaller_vocabulary_has_lower_coverage(train, held_out):
    sweep_df = tuning.sweep_vocabulary_sizes(
        train, held_out, [1, 3, 100], rank=2, classes=CLASSES
    )
    assert_rows(
        sweep_df.selectExpr("max_terms", "n_terms", "known_share", "tp + fp + fn + tn"),
        [(1, 1, 3 / 12, 6), (3, 3, 6 / 12, 6), (100, 8, 11 / 12, 6)],
    )
