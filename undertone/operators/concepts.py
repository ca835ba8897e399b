"""Inspect a fitted model: embeddings, top terms and documents, reconstruction error and drift."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from undertone.defaults import TOP_N
from undertone.functions.scores import level
from undertone.functions.vectors import (
    argmax_abs,
    dot,
    posexplode_once,
    sparse_squared_norm,
    unit,
)
from undertone.operators.model import ConceptSpace, LsaModel, embed_rows
from undertone.operators.windows import top_n_per_group


def explode_by_concept(rows: DataFrame, *vector_cols: str) -> DataFrame:
    """Explode to one row per ``concept``, replacing each vector with its element at that index.

    The first vector determines the number of rows; the others may be null.
    """
    other_cols = rows.drop(*vector_cols).columns
    exploded = rows.select(
        *other_cols, *vector_cols[1:], posexplode_once(vector_cols[0])
    )
    return exploded.selectExpr(
        *other_cols,
        "pos AS concept",
        f"col AS {vector_cols[0]}",
        *[f"{column}[pos] AS {column}" for column in vector_cols[1:]],
    )


def term_embeddings(space: ConceptSpace) -> DataFrame:
    """Return each term's row ``v`` of ``V``, ``embedding`` in ``VS`` and its ``unit`` vector."""
    terms = space.terms().select(
        "term_id", "term", "v", space.times_sigma("v").alias("embedding")
    )
    return terms.withColumn("unit", unit("embedding"))


def document_embeddings(model: LsaModel) -> DataFrame:
    """Return each document's row ``u`` of ``U``, ``embedding`` in ``US`` and its ``unit`` vector."""
    return model.documents.withColumns(
        {"u": model.space.over_sigma("embedding"), "unit": unit("embedding")}
    )


def top_terms_per_concept(space: ConceptSpace, n: int = TOP_N) -> DataFrame:
    """Return the top ``n`` terms per concept by signed ``weight`` in ``V``."""
    weights = explode_by_concept(
        space.terms().selectExpr("term_id", "term", "v AS weight"), "weight"
    )
    top_terms = top_n_per_group(
        weights, ["concept"], [level("weight").desc(), "term_id"], n
    )
    return top_terms.select("concept", "rank", "term_id", "term", "weight")


def top_docs_per_concept(model: LsaModel, n: int = TOP_N) -> DataFrame:
    """Return the top ``n`` documents per concept by signed ``weight`` in ``U``."""
    factors = document_embeddings(model).selectExpr("doc_id", "label", "u AS weight")
    order = [level("weight").desc(), F.desc("doc_id")]
    top_docs = top_n_per_group(
        explode_by_concept(factors, "weight"), ["concept"], order, n
    )
    return top_docs.select("concept", "rank", "doc_id", "label", "weight")


def compute_label_profile(model: LsaModel) -> DataFrame:
    """Compute the embedding mean, stddev and dominant-concept count per concept and label."""
    documents = model.documents.select(
        "label", "embedding", argmax_abs("embedding").alias("dominant")
    )
    return (
        explode_by_concept(documents, "embedding")
        .groupBy("concept", "label")
        .agg(
            F.expr("avg(embedding) AS mean_embedding"),
            F.expr("stddev_pop(embedding) AS stddev_embedding"),
            F.expr("count_if(dominant = concept) AS n_dominant"),
        )
    )


def compute_reconstruction_error(space: ConceptSpace, rows: DataFrame) -> DataFrame:
    """Replace ``terms`` with ``energy`` (squared TF-IDF norm) and its unexplained ``residual_share``.

    ``V`` is orthonormal, so the residual is the energy minus the embedding's squared norm. This
    avoids building the dense reconstruction.
    """
    weighted = space.vectorizer.with_weights(rows).withColumn(
        "energy", sparse_squared_norm("tfidf")
    )
    embedded = embed_rows(space, weighted.drop("tfidf"))
    residual = F.greatest(F.col("energy") - dot("embedding", "embedding"), F.lit(0.0))
    return embedded.withColumn("residual_share", F.try_divide(residual, "energy")).drop(
        "embedding"
    )


def compute_concept_drift(old: ConceptSpace, new: ConceptSpace) -> DataFrame:
    """Return the most similar ``new_concept`` and its ``similarity`` for each old concept.

    Similarity is the absolute dot product over the shared terms. ``retained`` is the fraction of
    the old concept that lies in the span of the new concepts.
    """
    old_weights = explode_by_concept(old.terms().select("term", "v"), "v")
    joined = old_weights.join(
        F.broadcast(new.terms().selectExpr("term", "v AS new_v")), "term"
    )
    similarity_sql = ", ".join(
        f"abs(sum(v * new_v[{concept}]))" for concept in range(new.rank)
    )
    similarities = joined.groupBy("concept").agg(
        F.expr(f"CAST(array({similarity_sql}) AS array<double>) AS overlaps")
    )
    all_concepts = old.concepts().join(similarities, "concept", "left")
    pairs = all_concepts.selectExpr(
        "concept", f"posexplode_outer(coalesce(overlaps, array_repeat(0D, {new.rank})))"
    )
    sort_key = F.struct(level("col"), F.expr("-pos"))
    return pairs.groupBy("concept").agg(
        F.max_by("pos", sort_key).alias("new_concept"),
        F.max_by("col", sort_key).alias("similarity"),
        F.expr("coalesce(sum(col * col), 0D) AS retained"),
    )
