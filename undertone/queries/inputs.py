"""Input DataFrames and models shared by several queries."""

from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from undertone.operators.cleaning import CLEANED, CleaningRecipe, extract_terms
from undertone.operators.corpus import deduplicate_comments, drop_short_docs, with_terms
from undertone.operators.model import LsaModel, fit_model
from undertone.operators.partitioning import run_concurrently, ensure_min_partitions
from undertone.plans.modelling import train_model
from undertone.sources.lexicons import read_lexicon_tables
from undertone.sources.tables import read_table
from undertone.sources.workspace import make_scratch_path

Trained = TypeVar("Trained")


def read_raw_feed(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read ``comment_id``, ``columns`` and ``text`` from the feed, including duplicates."""
    comments = read_table(spark, data_dir, "raw_comments").select(
        "comment_id", *columns, "text"
    )
    return ensure_min_partitions(comments)


def read_deduplicated_feed(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Read ``comment_id``, ``columns`` and ``text`` from the feed, dropping duplicates."""
    comments = read_table(spark, data_dir, "raw_comments").select(
        "comment_id", *columns, "text"
    )
    return deduplicate_comments(comments)


def extract_feed_terms(
    spark: SparkSession, data_dir: str, *columns: str, recipe: CleaningRecipe = CLEANED
) -> DataFrame:
    """Return ``comment_id``, ``columns`` and the extracted ``terms`` of each distinct comment."""
    lexicons = read_lexicon_tables(spark, data_dir)
    return extract_terms(read_raw_feed(spark, data_dir, *columns), lexicons, recipe)


def read_training_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``doc_id``, ``label`` and cleaned ``text`` for every training line."""
    return ensure_min_partitions(read_table(spark, data_dir, "train_lines"))


def training_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``doc_id``, ``label`` and ``terms`` for every training line."""
    return with_terms(read_training_texts(spark, data_dir))


def read_training_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training lines that have at least two terms."""
    return drop_short_docs(training_lines(spark, data_dir))


def held_out_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``query_id``, ``label`` and ``terms`` for every test line."""
    return with_terms(ensure_min_partitions(read_table(spark, data_dir, "test_lines")))


def read_requests_by_kind(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """Read search requests of one ``kind``: ``request_id`` and ``term``, ``doc_id`` or ``terms``."""
    requests = read_table(spark, data_dir, "search_requests").filter(
        F.col("kind") == kind
    )
    if kind == "query":
        return with_terms(requests.select("request_id", "text"))
    return requests.selectExpr(
        "request_id", "doc_id" if kind == "doc" else "text AS term"
    )


def fitted_model(spark: SparkSession, data_dir: str) -> LsaModel:
    """Fit a new LSA model on the training lines."""
    return fit_model(training_lines(spark, data_dir))


def saved_model_path(spark: SparkSession, data_dir: str) -> str:
    """Fit a model on the training lines, save it and return its path."""
    path = make_scratch_path(spark, "model")
    train_model(read_training_texts(spark, data_dir), path)
    return path


def train_and_extract_feed_terms(
    train: Callable[[SparkSession, str], Trained],
    spark: SparkSession,
    data_dir: str,
    *columns: str
) -> tuple[Trained, DataFrame]:
    """Run ``train`` and :func:`extract_feed_terms` concurrently and return both results."""
    jobs = (
        lambda: train(spark, data_dir),
        lambda: extract_feed_terms(spark, data_dir, *columns),
    )
    train_result, comments = run_concurrently(spark, lambda job: job(), jobs)
    return train_result, comments
