"""Queries that score, embed and summarize the raw comment feed."""

from pyspark.sql import DataFrame, SparkSession

from undertone.operators import feed, sketches
from undertone.operators.cleaning import explode_tokens, explode_cleaning_steps
from undertone.operators.concepts import explode_by_concept
from undertone.operators.model import embed_rows
from undertone.operators.voting import VoteClassifier
from undertone.plans.modelling import embed_comments, score_comments
from undertone.queries.inputs import (
    train_and_extract_feed_terms,
    read_deduplicated_feed,
    fitted_model,
    read_raw_feed,
    saved_model_path,
)
from undertone.sources.lexicons import read_lexicon_tables
from undertone.sources.workspace import make_scratch_path

FREQUENT_SHARE = 0.001
REVIEW_PERCENTILES = (50, 75, 90, 95, 99)


def score_raw_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and classify each distinct comment with a saved model and write the predictions."""
    model_path, comments = train_and_extract_feed_terms(
        saved_model_path, spark, data_dir, "article_id"
    )
    return score_comments(comments, model_path, make_scratch_path(spark, "predictions"))


def fold_in_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed each distinct comment in a saved model's concept space, without refitting."""
    model_path, comments = train_and_extract_feed_terms(
        saved_model_path, spark, data_dir
    )
    embeddings = embed_comments(
        comments, model_path, make_scratch_path(spark, "embeddings")
    )
    return explode_by_concept(embeddings, "embedding")


def article_flag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize flagged comments per article and identify the comment to review first."""
    model, comments = train_and_extract_feed_terms(
        fitted_model, spark, data_dir, "article_id"
    )
    return feed.article_flag_report(VoteClassifier(model).classify(comments))


def daily_concept_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate comment embeddings by day to show concept trends in the feed."""
    model, comments = train_and_extract_feed_terms(
        fitted_model, spark, data_dir, "posted_at"
    )
    return feed.daily_concept_trends(embed_rows(model.space, comments))


def related_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each article's ten nearest articles by comment thread similarity in concept space."""
    model, comments = train_and_extract_feed_terms(
        fitted_model, spark, data_dir, "article_id"
    )
    return feed.related_articles(embed_rows(model.space, comments), model.space.rank)


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the feed's score percentiles, to choose thresholds that fit a review budget."""
    model, comments = train_and_extract_feed_terms(fitted_model, spark, data_dir)
    return sketches.estimate_score_percentiles(
        VoteClassifier(model).classify(comments), REVIEW_PERCENTILES
    )


def approx_distinct_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct term counts, to size the vocabulary."""
    comments = read_raw_feed(spark, data_dir, "posted_at")
    lexicons = read_lexicon_tables(spark, data_dir)
    return sketches.estimate_daily_distinct_terms(
        explode_cleaning_steps(comments, lexicons, ["term"])
    )


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words that make up at least 0.1% of the feed's tokens and flag the stop words."""
    words = explode_tokens(read_deduplicated_feed(spark, data_dir)).selectExpr(
        "lower(token) AS word"
    )
    stopwords = read_lexicon_tables(spark, data_dir).stopwords.selectExpr(
        "word", "true AS listed"
    )
    frequent_words = sketches.find_frequent_words(words, FREQUENT_SHARE)
    return frequent_words.join(stopwords, "word", "left").fillna(False, "listed")
