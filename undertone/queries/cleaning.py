"""Queries for the individual text cleaning steps and the end-to-end cleaning pipeline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from undertone.functions import text
from undertone.operators import audit, cleaning, corpus
from undertone.operators.annotation import annotate
from undertone.operators.cleaning import CLEANED, LEMMATIZED, STEMMED, CleaningRecipe
from undertone.operators.partitioning import run_concurrently, ensure_min_partitions
from undertone.operators.repairs import write_spelling_repairs
from undertone.plans.cleaning import clean_lines
from undertone.queries.inputs import read_deduplicated_feed, extract_feed_terms
from undertone.sources.lexicons import read_lexicon_tables
from undertone.sources.tables import read_table, with_row_origin
from undertone.sources.text_files import explode_file_lines
from undertone.sources.workspace import make_scratch_path


def _count_feed_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.count_words(read_deduplicated_feed(spark, data_dir)).filter(
        "word != ''"
    )


def _extract_terms_per_row(
    spark: SparkSession, data_dir: str, recipe: CleaningRecipe, name: str
) -> DataFrame:
    """Return space-separated terms per feed row, using row origin to keep duplicates separate."""
    comments = read_table(spark, data_dir, "raw_comments").select(
        "comment_id", "label", "text"
    )
    rows = ensure_min_partitions(with_row_origin(comments))
    return cleaning.extract_terms(
        rows, read_lexicon_tables(spark, data_dir), recipe
    ).selectExpr(
        "comment_id",
        "label",
        f"array_join(terms, ' ') AS {name}",
        "size(terms) AS n_terms",
    )


def read_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stop word with its count among the feed's lower-cased tokens."""
    stopwords = read_lexicon_tables(spark, data_dir).stopwords
    return audit.count_lexicon_usage(stopwords, _count_feed_words(spark, data_dir))


def read_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dictionary root with its count among the feed's lower-cased tokens."""
    dictionary = read_lexicon_tables(spark, data_dir).dictionary
    return audit.count_lexicon_usage(dictionary, _count_feed_words(spark, data_dir))


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each distinct comment into raw tokens with their positions."""
    return cleaning.explode_tokens(read_deduplicated_feed(spark, data_dir))


def strip_non_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each token before and after removing non-letter characters."""
    return tokenize(spark, data_dir).withColumn(
        "letters", text.strip_non_letters("token")
    )


def filter_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep alphabetic tokens of three or more letters and lower-case them."""
    valid_tokens = tokenize(spark, data_dir).filter(text.is_term("token"))
    return valid_tokens.selectExpr("comment_id", "position", "lower(token) AS term")


def remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove tokens that exactly match a stop word, preserving the original positions."""
    stopwords = read_lexicon_tables(spark, data_dir).stopwords
    return cleaning.remove_stopwords(tokenize(spark, data_dir), "token", stopwords)


def lemmatize_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct word in the feed with its occurrence count and lemma."""
    lemmas = read_lexicon_tables(spark, data_dir).lemmas
    return cleaning.lemmatize_words(_count_feed_words(spark, data_dir), lemmas)


def stem_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stem each distinct word in the feed and flag whether its root is in the dictionary."""
    words = _count_feed_words(spark, data_dir)
    lexicons = read_lexicon_tables(spark, data_dir)
    return lexicons.stemmer.stem(words, "word").select("word", "root", "in_dictionary")


def clean_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each feed row: lemmatize, strip non-letters, stem and remove stop words."""
    return _extract_terms_per_row(spark, data_dir, CLEANED, "clean_text")


def extract_stemmed_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the stems of each feed row, dropping stop words and tokens with non-letters."""
    return _extract_terms_per_row(spark, data_dir, STEMMED, "terms")


def extract_lemmatized_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the lemmas of each feed row, dropping stop words and tokens with non-letters."""
    return _extract_terms_per_row(spark, data_dir, LEMMATIZED, "terms")


def extract_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract stemmed and lemmatized terms, with one row per distinct comment and extractor."""

    def apply_recipe(recipe: CleaningRecipe) -> DataFrame:
        return extract_feed_terms(spark, data_dir, recipe=recipe).selectExpr(
            "comment_id",
            f"'{recipe.name}' AS extractor",
            "array_join(terms, ' ') AS terms",
        )

    return corpus.union_corpora(
        run_concurrently(spark, apply_recipe, (STEMMED, LEMMATIZED))
    )


def clean_comment_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the comment files into per-class text files and count occurrences of each line."""
    lines = explode_file_lines(
        ensure_min_partitions(read_table(spark, data_dir, "comment_files"))
    )
    lexicons = read_lexicon_tables(spark, data_dir)
    output_df = clean_lines(lines, lexicons, make_scratch_path(spark, "cleaned"))
    return output_df.groupBy("corpus", "label", F.expr("text AS clean_text")).agg(
        F.expr("count(*) AS n_lines")
    )


def annotate_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split distinct comments into sentences and tag each token with part of speech and lemma."""
    tagger_tables = (
        read_table(spark, data_dir, name)
        for name in ("word_readings", "class_transitions")
    )
    return annotate(
        read_deduplicated_feed(spark, data_dir),
        read_lexicon_tables(spark, data_dir),
        *tagger_tables,
    )


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens each cleaning step changes or drops, per label ('unreviewed' if null)."""
    comments = read_deduplicated_feed(spark, data_dir, "label").fillna(
        "unreviewed", "label"
    )
    return audit.compute_cleaning_funnel(comments, read_lexicon_tables(spark, data_dir))


def dictionary_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cleaned terms that are missing from the root dictionary."""
    comments = read_deduplicated_feed(spark, data_dir)
    return audit.find_dictionary_gaps(comments, read_lexicon_tables(spark, data_dir))


def propose_spelling_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write lemma entries for review, mapping misspelled words to the closest roots in use."""
    comments = read_deduplicated_feed(spark, data_dir)
    lexicons = read_lexicon_tables(spark, data_dir)
    return write_spelling_repairs(
        comments, lexicons, make_scratch_path(spark, "proposals")
    )
