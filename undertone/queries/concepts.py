"""Queries that fit the model and describe its concepts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from undertone.functions.vectors import unit
from undertone.operators import clustering, concepts
from undertone.operators.coherence import coherence
from undertone.operators.concepts import explode_by_concept
from undertone.operators.model import ROUGH_TOLERANCE
from undertone.plans.modelling import train_model
from undertone.queries.inputs import (
    fitted_model,
    held_out_lines,
    read_training_documents,
    training_lines,
    read_training_texts,
)
from undertone.sources.tables import read_table
from undertone.sources.workspace import materialize, make_scratch_path

HIGH_RANK = 150
THEMES = 20


def fit_lsa_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the model, and return each concept's singular value and energy share."""
    lines = read_training_texts(spark, data_dir)
    return train_model(lines, make_scratch_path(spark, "model")).space.concepts()


def approx_high_rank_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a rank-150 model, stopping once singular values are within a few percent."""
    lines = read_training_texts(spark, data_dir)
    model = train_model(
        lines, make_scratch_path(spark, "model"), HIGH_RANK, tolerance=ROUGH_TOLERANCE
    )
    return model.space.concepts().select("concept", "sigma")


def truncated_svd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries of factors U, S and V. ``row_id`` is a document, concept or term id."""
    model = fitted_model(spark, data_dir)
    u = concepts.document_embeddings(model).selectExpr(
        "'U' AS factor", "doc_id AS row_id", "u AS value"
    )
    v = model.space.terms().selectExpr(
        "'V' AS factor", "term_id AS row_id", "v AS value"
    )
    s = model.space.concepts().selectExpr(
        "'S' AS factor", "concept AS row_id", "concept", "sigma AS value"
    )
    return explode_by_concept(u.unionByName(v), "value").unionByName(s)


def term_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the V factor, embedding and normalized embedding per term and concept."""
    terms = concepts.term_embeddings(fitted_model(spark, data_dir).space)
    entries = explode_by_concept(terms, "v", "embedding", "unit")
    return entries.select("term_id", "concept", "term", "v", "embedding", "unit")


def doc_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the U factor, embedding and normalized embedding per document and concept."""
    documents = concepts.document_embeddings(fitted_model(spark, data_dir))
    entries = explode_by_concept(documents, "embedding", "u", "unit")
    return entries.select("doc_id", "concept", "label", "u", "embedding", "unit")


def normalize_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """L2-normalize the stored embeddings and return one row per element, null where undefined."""
    vectors = read_table(spark, data_dir, "embeddings").selectExpr(
        "vec_id", "CAST(embedding AS array<double>) AS vector"
    )
    entries = explode_by_concept(
        vectors.withColumn("unit", unit("vector")), "vector", "unit"
    )
    return entries.selectExpr("vec_id", "concept AS position", "unit")


def top_terms_per_concept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-weighted terms for each concept."""
    return concepts.top_terms_per_concept(fitted_model(spark, data_dir).space)


def concept_coherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the coherence of each concept's top ten terms on the training and held-out lines."""
    top_terms = materialize(top_terms_per_concept(spark, data_dir))
    train, test = (
        coherence(top_terms, read_lines(spark, data_dir)).withColumn(
            "corpus", F.lit(name)
        )
        for name, read_lines in (("train", training_lines), ("test", held_out_lines))
    )
    return train.union(test).select(
        "concept", "corpus", "n_pairs", "n_unseen", "coherence"
    )


def top_docs_per_concept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-weighted training documents for each concept."""
    return concepts.top_docs_per_concept(fitted_model(spark, data_dir))


def concept_label_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the association between concepts and class labels."""
    return concepts.compute_label_profile(fitted_model(spark, data_dir))


def reconstruction_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the low-rank reconstruction error of each training document."""
    space = fitted_model(spark, data_dir).space
    return concepts.compute_reconstruction_error(
        space, read_training_documents(spark, data_dir)
    )


def cluster_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the training documents into twenty clusters without using their labels."""
    return clustering.cluster_documents(fitted_model(spark, data_dir), THEMES)
