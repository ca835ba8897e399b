"""Queries that apply corpus updates to stored results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from undertone.operators import concepts
from undertone.operators.cleaning import extract_terms
from undertone.operators.concepts import explode_by_concept
from undertone.operators.corpus import apply_updates, with_terms
from undertone.operators.model import fit_model
from undertone.operators.partitioning import run_concurrently
from undertone.plans import retraining
from undertone.plans.maintenance import StoredIndex, StoredStatistics
from undertone.plans.modelling import refresh_model
from undertone.queries.inputs import (
    fitted_model,
    held_out_lines,
    read_raw_feed,
    saved_model_path,
    read_training_texts,
)
from undertone.sources.lexicons import read_lexicon_tables
from undertone.sources.tables import read_table
from undertone.sources.workspace import make_scratch_path


def _read_lines_and_updates(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_training_texts(spark, data_dir), read_table(
        spark, data_dir, "train_updates"
    )


def refresh_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge updates into stored term statistics and return the vocabulary with old and new IDs."""
    lines, updates = _read_lines_and_updates(spark, data_dir)
    term_stats = StoredStatistics(spark, make_scratch_path(spark, "statistics"))
    term_stats.initialize(lines)
    previous_ids = term_stats.vocabulary().selectExpr(
        "term", "term_id AS previous_term_id"
    )
    term_stats.apply(updates)
    new_vocabulary = term_stats.vocabulary()
    joined = new_vocabulary.join(F.broadcast(previous_ids), "term", "left")
    return joined.select(*new_vocabulary.columns, "previous_term_id")


def upsert_doc_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert updates into a stored search index with a frozen model and return the index."""
    lines, updates = _read_lines_and_updates(spark, data_dir)
    index = StoredIndex(
        fitted_model(spark, data_dir).space, make_scratch_path(spark, "index")
    )
    index.initialize(lines)
    index.apply(updates)
    entries = explode_by_concept(index.documents(), "embedding")
    return entries.select("doc_id", "concept", "label", "embedding")


def refresh_lsa_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a saved model in a few passes and return the new singular values and ``V``."""
    lines, updates = _read_lines_and_updates(spark, data_dir)
    space = refresh_model(lines, updates, saved_model_path(spark, data_dir)).space
    factors = explode_by_concept(space.terms().select("term", "v"), "v")
    with_sigma = factors.join(F.broadcast(space.concepts()), "concept")
    return with_sigma.select("concept", "term", "sigma", "v")


def retrain_from_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain with moderator reviews and report both models' metrics and which one is served."""
    reviewed_comments = read_raw_feed(spark, data_dir, "label").filter(
        "label IS NOT NULL"
    )
    return retraining.retrain_from_reviews(
        read_training_texts(spark, data_dir),
        extract_terms(reviewed_comments, read_lexicon_tables(spark, data_dir)),
        held_out_lines(spark, data_dir),
        saved_model_path(spark, data_dir),
        make_scratch_path(spark, "retraining"),
    )


def concept_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each concept's drift after updates, to decide whether to replace the served model."""
    lines, updates = _read_lines_and_updates(spark, data_dir)
    corpora = with_terms(lines), with_terms(apply_updates(lines, updates))
    old_model, new_model = run_concurrently(spark, fit_model, corpora)
    return concepts.compute_concept_drift(old_model.space, new_model.space)
