"""Tokenize and normalize raw text into terms.

A token's term depends only on its spelling. Stemming is expensive, so it runs once per distinct
word to build a lookup table, which is then applied to each occurrence. Recipes without stemming
look words up directly in the lexicons, in a single pass over the text.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from undertone.functions.text import is_term, strip_non_letters, tokenize
from undertone.kernels.arrays import not_null_mask, to_lists
from undertone.operators.joins import (
    broadcast_if_small,
    get_broadcast_threshold,
    join_by_popularity,
    measure_table_size,
    split_hot_and_cold,
)
from undertone.sources.lexicons import Lexicons
from undertone.sources.workspace import materialize


@dataclass(frozen=True)
class CleaningRecipe:
    """Steps applied to a lower-cased token before short terms and stop words are dropped."""

    name: str
    lemmatize: bool = False
    strip: bool = False
    stem: bool = False


CLEANED = CleaningRecipe("cleaned", lemmatize=True, strip=True, stem=True)
STEMMED = CleaningRecipe("stemmed", stem=True)
LEMMATIZED = CleaningRecipe("lemmatized", lemmatize=True)
RECIPES = (CLEANED, STEMMED, LEMMATIZED)


def _non_text_columns(rows: DataFrame) -> list[str]:
    return [column for column in rows.columns if column != "text"]


def explode_tokens(rows: DataFrame) -> DataFrame:
    """Explode ``text`` into one row per raw ``token``, with its zero-based ``position``."""
    tokens = F.posexplode(tokenize("text")).alias("position", "token")
    return rows.select(*_non_text_columns(rows), tokens)


def explode_words(rows: DataFrame) -> DataFrame:
    """Explode ``text`` into one row per lower-cased ``word``, with its zero-based ``position``.

    A text with no tokens yields one row with an empty word and a null position, so that it is
    preserved through joins and aggregations.
    """
    other_cols = _non_text_columns(rows)
    tokens = rows.select(*other_cols, F.posexplode_outer(tokenize("text")))
    return tokens.selectExpr(
        *other_cols, "pos AS position", "coalesce(lower(col), '') AS word"
    )


def count_words(rows: DataFrame, *group_cols: str) -> DataFrame:
    """Count the ``occurrences`` of each distinct ``word`` from :func:`explode_words`, per group."""
    words = explode_words(rows.select(*group_cols, "text"))
    return words.groupBy(*group_cols, "word").agg(F.expr("count(*) AS occurrences"))


def remove_stopwords(tokens: DataFrame, column: str, stopwords: DataFrame) -> DataFrame:
    """Drop rows whose ``column`` exactly matches a stop word."""
    lookup = broadcast_if_small(stopwords.toDF(column))
    return tokens.join(lookup, column, "left_anti").select(*tokens.columns)


def lemmatize_words(words: DataFrame, lemmas: DataFrame) -> DataFrame:
    """Add the lower-cased ``lemma`` of each ``word``, falling back to the word itself."""
    lookup = lemmas.filter("form != ''").selectExpr(
        "form AS word", "lower(lemma) AS listed_lemma"
    )
    joined = words.join(lookup, "word", "left")
    return joined.selectExpr(*words.columns, "coalesce(listed_lemma, word) AS lemma")


def with_cleaning_steps(
    words: DataFrame, lexicons: Lexicons, recipe: CleaningRecipe = CLEANED
) -> DataFrame:
    """Add a column for each cleaning step applied to ``word``. Stemming requires distinct rows.

    ``lemma``, ``letters`` and ``root`` are the results of lemmatizing, stripping and stemming; a
    disabled step passes its input through. ``well_formed`` indicates whether the root is a valid
    term, and ``term`` is the root, or null if it is malformed or a stop word.
    """
    if recipe.lemmatize:
        words = lemmatize_words(words, lexicons.joinable_lemmas)
    else:
        words = words.selectExpr("*", "word AS lemma")
    words = words.withColumn(
        "letters", strip_non_letters("lemma") if recipe.strip else words.lemma
    )
    if recipe.stem:
        words = lexicons.stemmer.stem(words, "letters")
    else:
        words = words.selectExpr("*", "letters AS root")
    words = words.withColumn("well_formed", is_term("root"))

    stopwords = lexicons.joinable_stopwords.selectExpr(
        "word AS root", "true AS stopped"
    )
    return words.join(stopwords, "root", "left").selectExpr(
        *words.columns,
        "CASE WHEN well_formed AND stopped IS NULL THEN root END AS term",
    )


def explode_cleaning_steps(
    rows: DataFrame,
    lexicons: Lexicons,
    exprs: Sequence[str],
    recipe: CleaningRecipe = CLEANED,
) -> DataFrame:
    """Apply :func:`explode_words` and add ``exprs``, evaluated over the cleaning step columns."""
    if not recipe.stem:
        words = explode_words(rows)
        return with_cleaning_steps(words, lexicons, recipe).selectExpr(
            *words.columns, *exprs
        )
    lookup = _build_word_lookup(rows, lexicons, exprs, recipe)
    words = explode_words(rows)
    other_cols = _non_text_columns(rows)
    return join_by_popularity(
        words, lookup, "word", "occurrences", spread_by=other_cols
    )


def extract_terms(
    rows: DataFrame,
    lexicons: Lexicons,
    recipe: CleaningRecipe = CLEANED,
    redeliveries: bool = True,
) -> DataFrame:
    """Replace ``text`` with an array of its ``terms``, preserving order and repeats.

    The other columns must identify the text. Rows that match on all of them are treated as
    redeliveries and deduplicated, with map-side aggregation before the shuffle. If
    ``redeliveries`` is false, stemming shuffles only the texts that contain a rare word.
    """
    key_cols = _non_text_columns(rows)
    if redeliveries or not recipe.stem:
        segments = (
            _build_stemmed_segments if recipe.stem else _build_unstemmed_segments
        )(rows, lexicons, recipe)
        return _reassemble_segments(segments, key_cols)

    texts, rare_words = _split_at_rare_words(rows, lexicons, recipe)
    texts = materialize(texts)
    resolved = texts.filter("size(text) = 1").select(
        *key_cols, _split_terms("text[0].terms")
    )
    if rare_words is None:
        return resolved
    segments = _resolve_rare_words(texts.filter("size(text) > 1"), rare_words)
    return resolved.union(_reassemble_segments(segments, key_cols))


def _split_terms(terms_sql: str) -> Column:
    # Terms contain only letters, so they are shuffled space-delimited, far smaller than an array.
    return F.expr(f"array_remove(split({terms_sql}, ' '), '') AS terms")


def _reassemble_segments(segments: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    terms_sql = (
        "array_join(sort_array(collect_set(struct(position, terms))).terms, ' ')"
    )
    return segments.groupBy(*key_cols).agg(_split_terms(terms_sql))


def _build_word_lookup(
    rows: DataFrame, lexicons: Lexicons, exprs: Sequence[str], recipe: CleaningRecipe
) -> DataFrame:
    cleaned_words = with_cleaning_steps(count_words(rows), lexicons, recipe)
    return materialize(cleaned_words.selectExpr("word", "occurrences", *exprs))


def _words() -> Column:
    return F.transform(tokenize("text"), F.lower)


def _build_stemmed_segments(
    rows: DataFrame, lexicons: Lexicons, recipe: CleaningRecipe
) -> DataFrame:
    """Explode ``text`` into segments of space-delimited ``terms``, each with its ``position``.

    Frequent words are resolved by a broadcast lookup. Each rare word starts a new segment and is
    resolved by a shuffle join. To avoid skew, even from duplicates of one row, a text's first
    segment is salted with its other columns and its source partition ID.
    """
    return _resolve_rare_words(*_split_at_rare_words(rows, lexicons, recipe))


def _split_at_rare_words(
    rows: DataFrame, lexicons: Lexicons, recipe: CleaningRecipe
) -> tuple[DataFrame, DataFrame | None]:
    """Return the rows with ``text`` as an array of segments, and the rare-word lookup, if any."""
    lookup = _build_word_lookup(rows, lexicons, ["term"], recipe)
    frequent_words, rare_words = split_hot_and_cold(lookup, "occurrences", fill=True)
    lookup_bc = rows.sparkSession.sparkContext.broadcast(
        frequent_words.toArrow().combine_chunks()
    )

    @F.arrow_udf("array<struct<rare_word: string, terms: string>>")
    def split_into_segments(texts: pa.Array) -> pa.Array:
        text_idx, words, terms, is_known = _look_up_terms(texts, lookup_bc.value)
        sizes = 1 + np.bincount(text_idx[~is_known], minlength=len(texts))
        segment_idx = text_idx + np.cumsum(~is_known)
        rare_idx = np.full(sizes.sum(), -1)
        rare_idx[segment_idx[~is_known]] = np.flatnonzero(~is_known)
        joined_terms = pc.binary_join(
            _group_terms(terms.cast(pa.string()), segment_idx, len(rare_idx)), " "
        )
        columns = words.take(pa.array(rare_idx, mask=rare_idx < 0)), joined_terms
        return to_lists(
            pa.StructArray.from_arrays(columns, ["rare_word", "terms"]), sizes
        )

    return rows.withColumn("text", split_into_segments(_words())), rare_words


def _resolve_rare_words(texts: DataFrame, rare_words: DataFrame | None) -> DataFrame:
    """Explode a segmented ``text`` into one row per segment, prepending its rare word's term."""
    other_cols = _non_text_columns(texts)
    exploded = texts.select(*other_cols, F.posexplode_outer("text"))
    segments = exploded.selectExpr(*other_cols, "pos AS position", "col.*")
    if rare_words is None:
        return segments
    segments = segments.withColumn("from_split", F.spark_partition_id())
    # Words contain no spaces, so the salt never matches. As an expression it is not itself shuffled.
    salt = F.concat(F.lit(" "), F.xxhash64("from_split", *other_cols).cast("string"))
    lookup = (
        rare_words.filter("term IS NOT NULL").toDF("route", "rare_term").hint("merge")
    )
    joined = segments.join(
        lookup, F.coalesce("rare_word", salt) == F.col("route"), "left"
    )
    return joined.selectExpr(
        *other_cols, "position", "concat_ws(' ', rare_term, terms) AS terms"
    )


def _build_unstemmed_segments(
    rows: DataFrame, lexicons: Lexicons, recipe: CleaningRecipe
) -> DataFrame:
    """Return one segment per text, or one per word if the lexicons are too large to broadcast.

    Recipes that strip non-letters also produce one segment per word.
    """
    other_cols = _non_text_columns(rows)
    forms = lexicons.lemmas.selectExpr("form AS word")
    words = forms.union(lexicons.stopwords.select("word")).distinct()
    lookup = materialize(
        with_cleaning_steps(words, lexicons, recipe).select("word", "term")
    )
    if recipe.strip or measure_table_size(lookup).bytes > get_broadcast_threshold(
        rows.sparkSession
    ):
        return explode_cleaning_steps(rows, lexicons, ["term AS terms"], recipe)
    lookup_bc = rows.sparkSession.sparkContext.broadcast(
        lookup.toArrow().combine_chunks()
    )

    @F.arrow_udf("array<string>")
    def replace_known_words(texts: pa.Array) -> pa.Array:
        text_idx, words, terms, is_known = _look_up_terms(texts, lookup_bc.value)
        return _group_terms(pc.if_else(is_known, terms, words), text_idx, len(texts))

    replaced = rows.select(*other_cols, replace_known_words(_words()).alias("terms"))
    joined_terms = F.array_join(F.filter("terms", is_term), " ")
    return replaced.withColumns({"position": F.lit(0), "terms": joined_terms})


def _look_up_terms(
    texts: pa.Array, lookup: pa.Table
) -> tuple[np.ndarray, pa.Array, pa.Array, np.ndarray]:
    """Flatten texts into parallel arrays of text index, word, term and whether it was found."""
    words = texts.flatten()
    text_idx = np.repeat(np.arange(len(texts)), texts.value_lengths().to_numpy())
    # Filter first: hashing the whole lookup table per batch costs far more than scanning it.
    batch_lookup = lookup.filter(pc.is_in(lookup["word"], words.unique()))
    indices = pc.index_in(words, batch_lookup["word"].combine_chunks())
    return (
        text_idx,
        words,
        batch_lookup["term"].combine_chunks().take(indices),
        not_null_mask(indices),
    )


def _group_terms(terms: pa.Array, group_ids: np.ndarray, n_groups: int) -> pa.Array:
    """Collect non-null terms into one list per group. ``group_ids`` must be sorted ascending."""
    return to_lists(
        terms.drop_null(),
        np.bincount(group_ids[not_null_mask(terms)], minlength=n_groups),
    )
