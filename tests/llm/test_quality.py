"""Quality model strengths match pairwise preferences, and the cutoff is a corpus-wide quantile."""

import numpy as np
import pytest

from tests.comparison import assert_same_rows, collect_rows
from tests.llm import dense_fits
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    generate_low_quality_text,
    generate_prose,
    table,
    with_conflicting_columns,
)
from undertone.llm import queries
from undertone.llm.examples import is_held_out
from undertone.llm.filters import QualityFilter
from undertone.llm.quality import (
    QualitySettings,
    StrengthQuantiles,
    fit_bradley_terry,
    fit_quality_model,
    build_preference_pairs,
    sample_quality_labels,
)


@pytest.fixture(scope="module")
def trained(corpus):
    return QualityFilter.train(*corpus)


def test_held_out_accuracy(corpus, trained):
    documents, labels = corpus
    predictions = trained.scores(documents).join(labels, "doc_id").filter(is_held_out())
    assert predictions.selectExpr("avg(int(predicted <> quality))").first()[0] <= 0.01


def test_filter_keeps_documents_predicted_high_quality(corpus, trained):
    expected_ids = trained.scores(corpus[0]).filter("predicted = 1").select("doc_id")
    assert_same_rows(
        trained.keep(corpus[0]).select("doc_id"), collect_rows(expected_ids)
    )


def test_model_is_invariant_to_held_out_labels_duplicates_and_partitioning(
    corpus, trained
):
    documents, labels = corpus
    flipped_labels = labels.withColumn(
        "quality", labels.quality.bitwiseXOR(is_held_out().cast("int"))
    )
    duplicated_docs = with_conflicting_columns(
        documents.union(documents).repartition(5), "good", "features"
    )
    retrained_model = QualityFilter.train(
        duplicated_docs, with_conflicting_columns(flipped_labels, "good", "text")
    ).model
    np.testing.assert_allclose(retrained_model.weights, trained.model.weights)


def test_recovers_true_weights_from_noisy_preferences():
    rng = np.random.default_rng(0)
    true_weights = np.array([1.5, -0.5, 0])
    differences = rng.standard_normal((40_000, 3))
    first_wins = rng.random(len(differences)) < 1 / (
        1 + np.exp(-differences @ true_weights)
    )
    weights = fit_bradley_terry(differences * np.where(first_wins, 1, -1)[:, None])
    np.testing.assert_allclose(weights, true_weights, atol=0.05)


def test_contradictory_null_and_unknown_preferences_yield_zero_weights(spark):
    documents = table(
        spark,
        [
            (1, generate_prose(1)),
            (2, generate_low_quality_text(2)),
            (None, generate_prose(3)),
        ],
    )
    pairs = [(1, 2), (1, 2), (2, 1), (1, 1), (None, 2), (1, 99)]
    model = fit_quality_model(
        documents, table(spark, pairs, "better bigint, worse bigint")
    )
    np.testing.assert_allclose(model.weights, 0, atol=1e-9)


def test_samples_are_capped_per_class_and_every_sampled_label_is_paired(corpus):
    pairs = collect_rows(
        build_preference_pairs(
            sample_quality_labels(corpus[1], max_per_class=200), partners=3
        )
    )
    better_ids, worse_ids = map(set, zip(*pairs))
    assert len(set(pairs)) == 600 and len(better_ids) == 200
    assert worse_ids == set(range(0, 900, 7)) and not better_ids & worse_ids
    assert (
        QualityFilter.train(*corpus, QualitySettings(max_per_class=30)).judged.count()
        == 60
    )


@pytest.mark.parametrize(
    "share, dropped", [(0, 0), (0.25, 25), (0.6, 50), (0.9, 90), (1, 100)]
)
def test_quantile_cutoff_drops_fraction_without_splitting_ties(spark, share, dropped):
    strengths = [i / 7 - 9 for i in range(50)] + [0.5] * 40 + [100.0] * 10
    quantiles = StrengthQuantiles.of(table(spark, zip(strengths), "strength double"))
    assert sum(strength < quantiles.cut(share) for strength in strengths) == dropped


def test_explicit_drop_fraction_applies_to_high_quality_documents(spark, trained):
    documents = table(
        spark, [(doc_id, generate_prose(doc_id, 40 + doc_id)) for doc_id in range(200)]
    )
    assert trained.keep(documents).count() == 200
    assert (
        100
        <= QualityFilter(trained.model, trained.judged, 0.5).keep(documents).count()
        <= 110
    )


def test_scores_edge_case_rows(spark, trained):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, generate_prose(1)),
        (99, generate_prose(2, 200)),
        (99, generate_prose(2, 200)),
    ]
    documents = with_conflicting_columns(table(spark, rows), "score", "strength", "bin")
    scores = collect_rows(trained.scores(documents))
    assert len(scores) == len(rows)
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.3)
        for _, score, predicted in scores
    )
    filtered_docs = trained.keep(documents)
    retained_ids = [row[0] for row in collect_rows(filtered_docs)]
    assert filtered_docs.columns == documents.columns
    assert retained_ids[-3:] == [None, 99, 99] and not set(retained_ids) & {
        0,
        1,
        2,
        3,
        4,
    }


@pytest.mark.parametrize(
    "condition", ["false", "quality = 1"], ids=["no labels", "none bad"]
)
def test_keeps_all_documents_without_preference_pairs(corpus, condition):
    documents, labels = corpus
    assert (
        QualityFilter.train(documents, labels.filter(condition)).keep(documents).count()
        == 900
    )


def test_empty_input_returns_no_scores(corpus):
    empty_df = corpus[0].limit(0)
    assert QualityFilter.train(empty_df, corpus[1]).scores(empty_df).isEmpty()


def test_accuracy_on_sample_tables(spark, sample_dir):
    labels = queries.read_full_table(spark, sample_dir, "labels")
    predictions = queries.quality_scores(spark, sample_dir).join(labels, "doc_id")
    assert predictions.selectExpr("avg(int(predicted = quality))").first()[0] >= 0.95


def test_query_matches_dense_fit_and_is_accurate_on_held_out_texts(
    spark, labelled_sample
):
    data_dir, texts, labels = labelled_sample
    rows = collect_rows(queries.quality_scores(spark, data_dir))
    dense_scores = dense_fits.compute_quality_scores(texts, labels["quality"])
    expected = [
        (doc_id, dense_fits.is_held_out(doc_id), score, int(score >= 0.3))
        for doc_id, score in dense_scores.items()
    ]
    assert_same_rows(rows, expected, tolerance=1e-6)
    held_out_rows = [row for row in rows if row[1] and row[0] in labels["quality"]]
    assert (
        np.mean([row[3] == labels["quality"][row[0]] for row in held_out_rows]) >= 0.97
    )
