"""Queries that rank terms and documents in concept space."""

from pyspark.sql import DataFrame, SparkSession

from undertone.operators import search
from undertone.queries.inputs import fitted_model, held_out_lines, read_requests_by_kind


def top_docs_for_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten training documents per requested term, which they need not contain."""
    requests = read_requests_by_kind(spark, data_dir, "term")
    return search.top_docs_for_term(fitted_model(spark, data_dir), requests)


def top_terms_for_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten terms most similar to each requested term."""
    requests = read_requests_by_kind(spark, data_dir, "term")
    return search.top_terms_for_term(fitted_model(spark, data_dir).space, requests)


def top_docs_for_doc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten training documents most similar to each requested document."""
    requests = read_requests_by_kind(spark, data_dir, "doc")
    return search.top_docs_for_doc(fitted_model(spark, data_dir), requests)


def top_docs_for_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten training documents per multi-term request using semantic search."""
    requests = read_requests_by_kind(spark, data_dir, "query")
    return search.top_docs_for_query(fitted_model(spark, data_dir), requests)


def expand_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten expansion terms per multi-term request, to broaden searches and watch lists."""
    requests = read_requests_by_kind(spark, data_dir, "query")
    return search.expand_queries(fitted_model(spark, data_dir).space, requests)


def term_thesaurus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most similar other terms for each vocabulary term, flagging mutual pairs."""
    return search.build_term_thesaurus(fitted_model(spark, data_dir).space)


def labeled_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten labeled training documents used in each held-out line's k-NN vote."""
    lines = held_out_lines(spark, data_dir).drop("label")
    neighbors = search.top_docs_for_query(fitted_model(spark, data_dir), lines)
    return neighbors.withColumnRenamed("label", "neighbor_label")


def approx_labeled_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten training documents per held-out line without scoring every pair.

    Only cells that cannot contain a match are pruned, so results are exact at any scale.
    """
    lines = held_out_lines(spark, data_dir).drop("label")
    neighbors = search.top_docs_in_bulk(fitted_model(spark, data_dir), lines)
    return neighbors.withColumnRenamed("label", "neighbor_label")


def approx_similar_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most similar other documents for every document in the corpus.

    Only cells that cannot contain a match are pruned, so results are exact at any scale.
    """
    return search.find_similar_documents(fitted_model(spark, data_dir))
