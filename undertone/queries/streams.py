"""Queries that replay a stored table through a streaming job and return its final result."""

from pyspark.sql import DataFrame, SparkSession

from undertone.operators.vocabulary import build_vocabulary
from undertone.queries.inputs import (
    read_requests_by_kind,
    saved_model_path,
    read_training_documents,
)
from undertone.sources.lexicons import read_lexicon_tables
from undertone.sources.replay import replay_table
from undertone.sources.tables import read_table
from undertone.sources.workspace import make_scratch_path
from undertone.streaming import comments
from undertone.streaming.corpus import UpsertCorpus


def _replay_feed(
    spark: SparkSession, data_dir: str, job_class: type[comments.CommentJob], *job_args
) -> DataFrame:
    job = job_class(
        make_scratch_path(spark, "stream"),
        read_lexicon_tables(spark, data_dir),
        *job_args
    )
    return job.catch_up(replay_table(spark, data_dir, "raw_comments"))


def stream_clean_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean incoming comments and write them to a deduplicated table."""
    return _replay_feed(spark, data_dir, comments.CleanComments)


def stream_score_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean incoming comments and classify them with a saved model for live moderation."""
    return _replay_feed(
        spark, data_dir, comments.ScoreComments, saved_model_path(spark, data_dir)
    )


def stream_term_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update term counts, document frequencies and IDF for the next training run."""
    return _replay_feed(spark, data_dir, comments.TermStatistics)


def stream_hourly_flag_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the streaming classifier's hourly flag rate, precision and recall."""
    model_path = saved_model_path(spark, data_dir)
    return _replay_feed(spark, data_dir, comments.HourlyFlagRates, model_path)


def stream_vocabulary_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the daily out-of-vocabulary rate as a signal to retrain."""
    vocabulary = build_vocabulary(read_training_documents(spark, data_dir))
    return _replay_feed(spark, data_dir, comments.VocabularyDrift, vocabulary)


def stream_standing_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a running top ten of matching comments for each saved multi-term search."""
    model_path = saved_model_path(spark, data_dir)
    requests = read_requests_by_kind(spark, data_dir, "query")
    return _replay_feed(
        spark, data_dir, comments.StandingSearches, model_path, requests
    )


def stream_upsert_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of out-of-order updates into the stored training corpus."""
    job = UpsertCorpus(
        make_scratch_path(spark, "stream"), read_table(spark, data_dir, "train_lines")
    )
    return job.catch_up(replay_table(spark, data_dir, "train_updates"))
