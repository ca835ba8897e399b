"""Queries on the vocabulary and the TF-IDF matrix."""

from pyspark.sql import DataFrame, SparkSession

from undertone.operators import search, term_analysis, tfidf, vocabulary
from undertone.operators.baselines import classify_with_naive_bayes
from undertone.operators.cleaning import LEMMATIZED
from undertone.queries.inputs import (
    extract_feed_terms,
    held_out_lines,
    read_requests_by_kind,
    read_training_documents,
    training_lines,
)
from undertone.sources.workspace import materialize

KEYWORDS_PER_DOCUMENT = 5


def _build_training_matrix(
    spark: SparkSession, data_dir: str
) -> tfidf.DocumentTermMatrix:
    return tfidf.build_document_term_matrix(training_lines(spark, data_dir))


def build_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent training terms with zero-based IDs, counts and IDF."""
    return vocabulary.build_vocabulary(read_training_documents(spark, data_dir))


def fit_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute document frequency and IDF for all training terms, ignoring the vocabulary limit."""
    term_stats = materialize(
        vocabulary.term_statistics(read_training_documents(spark, data_dir))
    )
    return vocabulary.fit_idf(term_stats).select("term", "doc_freq", "idf")


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency of each vocabulary term in each training document."""
    return _build_training_matrix(spark, data_dir).entries.select(
        "doc_id", "term_id", "tf"
    )


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training TF-IDF matrix in coordinate (COO) format."""
    return _build_training_matrix(spark, data_dir).entries.select(
        "doc_id", "term_id", "weight"
    )


def document_term_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training TF-IDF matrix entries with their labels and terms."""
    entries = _build_training_matrix(spark, data_dir).entries
    return entries.select("doc_id", "term_id", "label", "term", "tf", "weight")


def raw_document_term_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the TF-IDF matrix entries for the deduplicated, lemmatized raw comments."""
    lemmas = materialize(
        extract_feed_terms(spark, data_dir, "label", recipe=LEMMATIZED)
    )
    entries = tfidf.build_document_term_matrix(lemmas).entries
    return entries.select("comment_id", "term_id", "label", "term", "tf", "weight")


def query_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF weights for the held-out lines using the training vocabulary and IDF."""
    lines = held_out_lines(spark, data_dir).drop("label")
    return tfidf.compute_tfidf_weights(lines, build_vocabulary(spark, data_dir))


def doc_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five terms by TF-IDF weight for each training document."""
    entries = _build_training_matrix(spark, data_dir).entries
    return term_analysis.extract_document_keywords(entries, KEYWORDS_PER_DOCUMENT)


def class_distinctive_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how strongly each vocabulary term separates the positive class from the rest."""
    return term_analysis.score_distinctive_terms(
        read_training_documents(spark, data_dir)
    )


def keyword_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten keyword matches per multi-term request, as a semantic search baseline."""
    documents = read_training_documents(spark, data_dir)
    requests = read_requests_by_kind(spark, data_dir, "query")
    return search.keyword_search(
        documents, vocabulary.build_vocabulary(documents), requests
    )


def naive_bayes_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the held-out lines with naive Bayes, as a baseline for the LSA k-NN classifier."""
    return classify_with_naive_bayes(
        training_lines(spark, data_dir), held_out_lines(spark, data_dir)
    )
