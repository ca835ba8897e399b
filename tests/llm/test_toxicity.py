"""Tests for the positive-unlabelled (PU) toxicity classifier. All toxic terms are synthetic."""

from functools import cache

import numpy as np
import pytest

from tests.comparison import assert_same_rows, collect_rows
from tests.llm import dense_fits
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    generate_prose,
    table,
    with_conflicting_columns,
)
from undertone.llm import queries
from undertone.llm.examples import is_held_out
from undertone.llm.filters import ToxicityFilter
from undertone.llm.shingles import hash_spans
from undertone.llm.toxicity import (
    FEATURE_HASH_BITS,
    ToxicitySettings,
    fit_toxicity_model,
    minimize_pu_risk,
)
from undertone.llm.validation import count_validation_errors


@pytest.fixture(scope="module")
def trained(corpus):
    return ToxicityFilter.train(*corpus)


def error_rate(classifier: ToxicityFilter, documents, labels) -> float:
    predictions = classifier.scores(documents).join(labels, "doc_id")
    return predictions.selectExpr("avg(int(predicted <> toxic))").first()[0]


def test_held_out_accuracy(corpus, trained):
    documents, labels = corpus
    assert error_rate(trained, documents.filter(is_held_out()), labels) <= 0.01


def test_detects_unlabelled_toxic_documents(corpus):
    documents, labels = corpus
    classifier = ToxicityFilter.train(
        documents, labels, ToxicitySettings(max_confirmed=25)
    )
    assert error_rate(classifier, documents, labels) <= 0.01


def test_keeps_all_features_that_meet_selection_thresholds(spark):
    toxic_terms = [f"x{i}" for i in range(6000)]
    rows = [
        (n, " ".join([str(n), *toxic_terms[n % 60 :: 60] * (n < 600)]))
        for n in range(6000)
    ]
    documents = table(spark, rows)
    settings = ToxicitySettings((), min_lift=2, min_evidence=1)
    model = fit_toxicity_model(
        documents, documents.filter("doc_id < 600"), 0.1, settings
    )
    assert len(model.cues) > 5950


def test_hyperparameter_validation_excludes_held_out_labels(corpus):
    documents, labels = corpus
    flipped_labels = labels.withColumn(
        "toxic", labels.toxic.bitwiseXOR(is_held_out().cast("int"))
    )
    candidates = [ToxicitySettings(), ToxicitySettings(min_lift=1000)]
    default_errors, high_lift_errors = count_validation_errors(
        ToxicityFilter, candidates, documents, flipped_labels
    )
    assert (
        default_errors <= 7
        and high_lift_errors
        == labels.filter(~is_held_out()).filter("toxic = 1").count()
    )


def test_model_is_invariant_to_held_out_labels_duplicates_and_partitioning(
    corpus, trained
):
    documents, labels = corpus
    flipped_labels = labels.withColumn(
        "toxic", labels.toxic.bitwiseXOR(is_held_out().cast("int"))
    )
    duplicated_docs = with_conflicting_columns(
        documents.union(documents).repartition(5), "confirmed", "toxic"
    )
    retrained_model = ToxicityFilter.train(duplicated_docs, flipped_labels).model
    np.testing.assert_array_equal(retrained_model.cues, trained.model.cues)
    np.testing.assert_allclose(retrained_model.weights, trained.model.weights)


def test_detects_unseen_inflection_at_end_of_long_text(spark, trained):
    non_toxic_text = generate_prose(5000, 3000)
    rows = [
        (1, non_toxic_text),
        (
            2,
            f"{non_toxic_text} {replace_random_words(generate_prose(1), 90, 1, ['Zorglitude', 'QUIBZY'])}",
        ),
    ]
    assert collect_rows(trained.keep(table(spark, rows)).select("doc_id")) == [(1,)]


def test_scores_and_keeps_edge_case_rows(spark, trained):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "one"), (5, "one")]
    documents = with_conflicting_columns(table(spark, rows), "score", "predicted")
    scores = collect_rows(trained.scores(documents))
    assert len(scores) == len(rows)
    assert all(0 <= score < 0.5 and predicted == 0 for _, score, predicted in scores)
    assert_same_rows(trained.keep(documents), collect_rows(documents))


@pytest.mark.parametrize(
    "condition", ["false", "toxic = 0"], ids=["no labels", "none toxic"]
)
def test_keeps_all_documents_without_positive_labels(corpus, condition):
    documents, labels = corpus
    assert (
        ToxicityFilter.train(documents, labels.filter(condition))
        .keep(documents)
        .count()
        == 900
    )


def test_empty_input_returns_no_scores(corpus):
    empty_df = corpus[0].limit(0)
    assert ToxicityFilter.train(empty_df, corpus[1]).scores(empty_df).isEmpty()


def test_class_prior_determines_whether_feature_predicts_toxicity():
    # All 50 positive examples and 300 of 1,000 unlabelled examples have the feature.
    row_indices = np.arange(350)
    is_positive = np.arange(1050) < 50

    def compute_logit(prior: float) -> float:
        return minimize_pu_risk(
            row_indices, row_indices * 0, np.ones(350), 1, is_positive, prior
        ).sum()

    assert compute_logit(0.05) < 0 < compute_logit(0.3)


def test_rejects_out_of_range_prior(corpus):
    with pytest.raises(ValueError, match="prior"):
        fit_toxicity_model(*corpus, prior=1.5)


@cache
def cue_of(cue: tuple[bytes, bool]) -> int:
    hashed = hash_spans(
        np.frombuffer(cue[0], np.uint8), np.array([0]), np.array([len(cue[0])])
    )
    return int((~hashed if cue[1] else hashed)[0]) >> 64 - FEATURE_HASH_BITS


def test_query_matches_dense_fit_and_detects_held_out_toxic_texts(
    spark, labelled_sample
):
    data_dir, texts, labels = labelled_sample
    result = queries.toxicity_scores(spark, data_dir)
    assert result.columns == ["doc_id", "held_out", "score", "predicted"]
    rows = collect_rows(result)
    dense_scores = dense_fits.compute_toxicity_scores(texts, labels["toxic"], cue_of)
    expected = [
        (doc_id, dense_fits.is_held_out(doc_id), score, int(score >= 0.5))
        for doc_id, score in dense_scores.items()
    ]
    assert_same_rows(rows, expected, tolerance=1e-4)

    held_out_preds = {
        row[0]: row[3] for row in rows if row[1] and row[0] in labels["toxic"]
    }
    preds_by_label = [
        [
            held_out_preds[doc_id]
            for doc_id in held_out_preds
            if labels["toxic"][doc_id] == label
        ]
        for label in (0, 1)
    ]
    assert np.mean(preds_by_label[0]) <= 0.02 and np.mean(preds_by_label[1]) >= 0.75


def test_scores_every_sample_document(spark, sample_dir):
    scores = queries.toxicity_scores(spark, sample_dir)
    assert (
        scores.dropna().count()
        == queries.read_full_table(spark, sample_dir, "documents").count()
    )
