"""Audit the cleaning pipeline and its lexicons against deduplicated raw comments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from undertone.operators.cleaning import explode_cleaning_steps
from undertone.sources.lexicons import Lexicons

# Maps each funnel metric to a SQL predicate over a word's intermediate cleaning columns.
FUNNEL_STEPS = {
    "n_tokens": "word != ''",
    "n_lemmatized": "lemma != word",
    "n_stripped": "letters != lemma",
    "n_stemmed": "root != letters",
    "n_rejected": "word != '' AND NOT well_formed",
    "n_stopwords": "well_formed AND term IS NULL",
    "n_terms": "term IS NOT NULL",
}


def compute_cleaning_funnel(comments: DataFrame, lexicons: Lexicons) -> DataFrame:
    """Count, per ``label``, the tokens each step changes or drops and the comments left empty."""
    flags = [f"({condition}) AS {name}" for name, condition in FUNNEL_STEPS.items()]
    tokens = explode_cleaning_steps(
        comments.select("comment_id", "label", "text"), lexicons, flags
    )
    per_comment = tokens.groupBy("comment_id", "label").agg(
        *[F.expr(f"count_if({name}) AS {name}") for name in FUNNEL_STEPS]
    )
    return per_comment.groupBy("label").agg(
        F.expr("count(*) AS n_comments"),
        F.expr("count_if(n_terms = 0) AS n_emptied"),
        *[F.expr(f"sum({name}) AS {name}") for name in FUNNEL_STEPS],
    )


def find_dictionary_gaps(comments: DataFrame, lexicons: Lexicons) -> DataFrame:
    """Return retained terms missing from the dictionary, with counts and most frequent form."""
    oov_term_sql = "CASE WHEN NOT in_dictionary THEN term END AS term"
    tokens = explode_cleaning_steps(
        comments.select("comment_id", "text"), lexicons, [oov_term_sql]
    )
    counts = (
        tokens.filter("term IS NOT NULL").groupBy("comment_id", "term", "word").count()
    )
    # Flag one form per comment and term so both aggregations can use sums, not distinct counts.
    flagged = counts.selectExpr(
        "*", "word = min(word) OVER (PARTITION BY comment_id, term) AS is_credited"
    )
    form_counts = flagged.groupBy("term", "word").agg(
        F.expr("sum(count) AS occurrences"),
        F.expr("count_if(is_credited) AS n_comments"),
    )
    return form_counts.groupBy("term").agg(
        F.expr("sum(occurrences) AS total_count"),
        F.expr("sum(n_comments) AS n_comments"),
        F.expr("count(*) AS n_forms"),
        F.expr("min(struct(-occurrences, word)).word AS top_form"),
    )


def count_lexicon_usage(lexicon: DataFrame, word_counts: DataFrame) -> DataFrame:
    """Return every lexicon ``word`` with its ``occurrences``, which is 0 for unused entries."""
    usage = lexicon.join(word_counts.filter("word != ''"), "word", "left")
    return usage.selectExpr("word", "coalesce(occurrences, 0) AS occurrences")
