"""Batch search over an LSA model. Each search takes a table of requests and keeps their columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from undertone.defaults import TOP_N
from undertone.functions.scores import level
from undertone.functions.vectors import unit
from undertone.operators.joins import join_salted
from undertone.operators.model import ConceptSpace, LsaModel
from undertone.operators.nearest import NearestIndex, explode_ranked_matches
from undertone.operators.tfidf import compute_term_frequencies, compute_tfidf_weights
from undertone.operators.windows import top_n_per_group
from undertone.sources.workspace import materialize


def build_document_index(model: LsaModel, n: int, cosine: bool = False) -> NearestIndex:
    """Index the training documents by their rows of ``US``, normalized if ``cosine`` is set.

    Ties are broken by descending ``doc_id``.
    """
    vector = unit("embedding") if cosine else F.col("embedding")
    items = model.documents.select("doc_id", "label", vector.alias("vector"))
    return NearestIndex(items, model.space.rank, n, "doc_id", one_length=cosine)


def term_directions(space: ConceptSpace) -> DataFrame:
    """Return ``term_id``, ``term`` and ``vector``, the term's L2-normalized row of ``VS``."""
    embeddings = space.terms().withColumn("embedding", space.times_sigma("v"))
    return embeddings.select("term_id", "term", unit("embedding").alias("vector"))


def build_term_index(space: ConceptSpace, n: int) -> NearestIndex:
    """Index the normalized term embeddings. Ties go to lower ids, i.e. more frequent terms."""
    # Materialize so that search tasks do not need a second Python worker with a copy of V.
    return NearestIndex(materialize(term_directions(space)), space.rank, n, "-term_id")


def top_docs_for_query(
    model: LsaModel, requests: DataFrame, n: int = TOP_N
) -> DataFrame:
    """Return the top documents for each ``terms`` array, scored by ``dot((US)[d], qV)``.

    Requests with no in-vocabulary terms produce no rows.
    """
    matches = build_document_index(model, n).search(
        model.space.project(requests).drop("terms")
    )
    return explode_ranked_matches(matches, "doc_id", "label", "score")


def top_docs_in_bulk(model: LsaModel, requests: DataFrame, n: int = TOP_N) -> DataFrame:
    """Search like :func:`top_docs_for_query` at corpus scale, without scoring every pair."""
    queries = model.space.project(requests).drop("terms")
    matches = build_document_index(model, n).search(queries, in_cells=True)
    return explode_ranked_matches(matches, "doc_id", "label", "score")


def top_docs_for_term(
    model: LsaModel, requests: DataFrame, n: int = TOP_N
) -> DataFrame:
    """Return the top documents per ``term`` by reconstructed weight, ``dot((US)[d], V[t])``."""
    queries = requests.join(
        model.space.terms().selectExpr("term", "v AS vector"), "term"
    )
    matches = build_document_index(model, n).search(queries.drop("term"))
    return explode_ranked_matches(matches, "doc_id", "label", "score")


def top_docs_for_doc(model: LsaModel, requests: DataFrame, n: int = TOP_N) -> DataFrame:
    """Return the top documents per ``doc_id`` by cosine similarity, including self-matches."""
    embeddings = requests.join(model.documents.select("doc_id", "embedding"), "doc_id")
    queries = embeddings.withColumn("vector", unit("embedding")).drop(
        "doc_id", "embedding"
    )
    matches = build_document_index(model, n, cosine=True).search(queries)
    return explode_ranked_matches(matches, "doc_id", "label", "score")


def top_terms_for_term(
    space: ConceptSpace, requests: DataFrame, n: int = TOP_N
) -> DataFrame:
    """Return the top terms per ``term`` by cosine similarity, including self-matches."""
    queries = requests.join(term_directions(space), "term").drop("term", "term_id")
    return explode_ranked_matches(
        build_term_index(space, n).search(queries), "term_id", "term", "score"
    )


def expand_queries(
    space: ConceptSpace, requests: DataFrame, n: int = TOP_N
) -> DataFrame:
    """Return the terms whose ``VS`` rows are nearest ``qVS``, excluding the query's ``terms``."""
    queries = (
        space.project(requests)
        .withColumn("vector", space.times_sigma("vector"))
        .withColumn("vector", unit("vector"))
        .transform(space.vectorizer.with_counts)
        .withColumn("own_ids", F.unwrap_udt("tf").indices)
        .drop("terms", "tf")
    )
    matches = build_term_index(space, n).search(
        queries, barred="transform(own_ids, id -> -id)"
    )
    return explode_ranked_matches(matches.drop("own_ids"), "term", "score")


def knn_self_join(items: DataFrame, n_dims: int, n: int, tie_breaker: str) -> DataFrame:
    """Replace each item's ``vector`` with ``matches``, its nearest neighbors excluding itself.

    Optimized for unit vectors: skips materializing and shuffling items to find the largest norms.
    """
    index = NearestIndex(items, n_dims, n, tie_breaker, one_length=True)
    return index.search(items, barred=f"array({tie_breaker})", in_cells=True)


def find_similar_documents(model: LsaModel, n: int = TOP_N) -> DataFrame:
    """Return each document's nearest neighbors by cosine similarity, excluding self-matches."""
    items = model.documents.select("doc_id", unit("embedding").alias("vector"))
    matches = knn_self_join(items, model.space.rank, n, "doc_id")
    return explode_ranked_matches(matches, "doc_id AS similar_doc_id", "score")


def build_term_thesaurus(space: ConceptSpace, n: int = TOP_N) -> DataFrame:
    """Return each term's nearest other terms by cosine similarity, flagging mutual neighbors."""
    matches = knn_self_join(term_directions(space), space.rank, n, "-term_id")
    pairs = explode_ranked_matches(
        matches, "term_id AS related_id", "term AS related_term", "score"
    )
    pair_window = (
        "PARTITION BY least(term_id, related_id), greatest(term_id, related_id)"
    )
    return pairs.selectExpr(
        "term",
        "rank",
        "related_term",
        "score",
        f"count(*) OVER ({pair_window}) = 2 AS mutual",
    )


def keyword_search(
    documents: DataFrame, vocabulary: DataFrame, requests: DataFrame, n: int = TOP_N
) -> DataFrame:
    """Return the top documents per ``request_id``, scored by ``dot(A[d], q)``.

    Only documents containing at least one of the request's ``terms`` are considered.
    """
    weights = compute_tfidf_weights(requests.select("request_id", "terms"), vocabulary)
    # Each occurrence in a document adds the term's IDF times its query weight to the score.
    query_terms = materialize(
        weights.selectExpr("request_id", "term", "weight * weight / tf AS gain")
    )
    shared_terms = join_salted(
        compute_term_frequencies(documents), query_terms, "term", "doc_id"
    )
    scored = shared_terms.groupBy("request_id", "doc_id", "label").agg(
        F.expr("int(count(*)) AS n_matched"), F.expr("sum(tf * gain) AS score")
    )
    top_docs = top_n_per_group(
        scored, ["request_id"], [level("score").desc(), F.desc("doc_id")], n
    )
    return top_docs.select(
        "request_id", "rank", "doc_id", "label", "n_matched", "score"
    )
