"""Queries that classify the held-out lines, then explain and evaluate the predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from undertone.functions.text import letter_runs
from undertone.operators import evaluation, voting
from undertone.operators.baselines import classify_with_logistic_regression
from undertone.operators.model import fit_model
from undertone.operators.partitioning import ensure_min_partitions
from undertone.operators.voting import VoteClassifier
from undertone.queries.inputs import fitted_model, held_out_lines
from undertone.sources.tables import read_table
from undertone.sources.workspace import materialize


def classify_test_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and classify each held-out line by a weighted vote of its ten nearest neighbours."""
    return VoteClassifier(fitted_model(spark, data_dir)).classify(
        held_out_lines(spark, data_dir)
    )


def cosine_vote_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify held-out lines by a cosine similarity vote, so long documents do not dominate."""
    classifier = VoteClassifier(fitted_model(spark, data_dir), cosine=True)
    return classifier.classify(held_out_lines(spark, data_dir))


def logistic_concept_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify held-out lines by logistic regression on the concepts, with no neighbour search."""
    return classify_with_logistic_regression(
        fitted_model(spark, data_dir), held_out_lines(spark, data_dir)
    )


def topic_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positive class's share of the neighbour scores for each held-out line."""
    return classify_test_lines(spark, data_dir).select("query_id", "topic_score")


def predict_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the true and predicted label of each held-out line."""
    return classify_test_lines(spark, data_dir).select(
        "query_id", "label", "predicted_label"
    )


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the vote classifier's confusion matrix counts on the held-out lines."""
    return classify_test_lines(spark, data_dir).agg(*evaluation.confusion_counts())


def precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the vote classifier's confusion matrix counts, precision and recall."""
    return evaluation.evaluate(classify_test_lines(spark, data_dir))


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall at every threshold derived from the held-out scores."""
    return evaluation.precision_recall_curve(classify_test_lines(spark, data_dir))


def calibrate_topic_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate scores to positive-class probabilities using the held-out labels."""
    return evaluation.calibrate_scores(classify_test_lines(spark, data_dir))


def explain_topic_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each term's contribution to the score of its held-out line."""
    lines = held_out_lines(spark, data_dir).drop("label")
    return voting.compute_term_contributions(fitted_model(spark, data_dir), lines)


def influential_training_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each voting training document's votes, in total and for incorrect predictions."""
    classifier = VoteClassifier(fitted_model(spark, data_dir))
    return voting.compute_voter_influence(classifier, held_out_lines(spark, data_dir))


def multi_topic_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score long documents by language with a neighbour vote, using an 80/20 train/test split."""
    documents = materialize(
        ensure_min_partitions(read_table(spark, data_dir, "documents")).select(
            "doc_id", F.col("lang").alias("label"), letter_runs("text").alias("terms")
        )
    )
    is_held_out = F.expr("pmod(doc_id, 5) = 0")
    model = fit_model(documents.filter(~is_held_out).filter("label IS NOT NULL"))
    return voting.score_by_topic(model, documents.filter(is_held_out).drop("label"))
