"""Suggest lemma entries for misspelt and obfuscated words from the nearest roots in the corpus.

Uses symmetric deletion: if two words are within n edits, deleting at most n characters from each
prefix yields a common string. Joining on those strings limits candidate pairs to words with similar
prefixes, which are then filtered by exact edit distance.
"""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from undertone.operators.cleaning import count_words, with_cleaning_steps
from undertone.operators.joins import join_salted
from undertone.operators.partitioning import repartition_by_keys
from undertone.sources.lexicons import Lexicons
from undertone.sources.tables import get_table_path
from undertone.sources.workspace import ScratchTables

MAX_EDIT_DISTANCE = 2
# Prefix length used to build join keys. This bounds the keys per word without losing matches.
PREFIX_LENGTH = 9


def write_spelling_repairs(
    comments: DataFrame,
    lexicons: Lexicons,
    output_dir: str,
    max_distance: int = MAX_EDIT_DISTANCE,
) -> DataFrame:
    """Write suggested corrections for review, as a ``lemma_forms`` table the cleaner can load.

    Terms of the cleaned ``text`` are roots if they are in the dictionary, and unknown otherwise.
    Fails if the table already exists in ``output_dir``, so a lexicon in use is never overwritten.

    Returns:
        The written table: each ``form`` that cleans to an unknown ``term`` with a root within
        ``max_distance``, its ``n_occurrences``, and the columns of :func:`find_nearest_roots`.
    """
    spark = comments.sparkSession
    path = get_table_path(output_dir, "lemma_forms")
    with ScratchTables(spark, "repairs") as scratch:
        cleaned_df = with_cleaning_steps(count_words(comments), lexicons).filter(
            "term IS NOT NULL"
        )
        dictionary_df = lexicons.dictionary.selectExpr(
            "word AS term", "true AS is_root"
        )
        forms_df = cleaned_df.selectExpr(
            "word AS form", "term", "occurrences AS n_occurrences"
        )
        forms_df = scratch.keep(forms_df.join(dictionary_df, "term", "left"))

        roots_df = (
            forms_df.filter("is_root").groupBy("term").agg(F.sum("n_occurrences"))
        )
        unknown_df = repartition_by_keys(
            forms_df.filter("is_root IS NULL").select("term"), "term"
        ).distinct()
        nearest_df = find_nearest_roots(
            unknown_df, scratch.keep(roots_df.toDF("lemma", "uses")), max_distance
        )
        suggestions_df = forms_df.join(nearest_df, "term").select(
            "form", "term", "n_occurrences", "lemma", "distance", "n_candidates"
        )
        suggestions_df.write.parquet(path)
    return spark.read.parquet(path)


def find_nearest_roots(
    unknown_df: DataFrame, roots_df: DataFrame, max_distance: int = MAX_EDIT_DISTANCE
) -> DataFrame:
    """Find the nearest ``lemma`` for each ``term``, within ``max_distance`` code point edits.

    Ties among the ``n_candidates`` at that ``distance`` are broken by the most ``uses``, then by
    code point order.
    """
    keyed_dfs = _with_deletion_keys(
        unknown_df, "term", max_distance
    ), _with_deletion_keys(roots_df, "lemma", max_distance)
    candidates_df = join_salted(*keyed_dfs, "key", "term").drop("key")
    has_similar_length = F.abs(F.length("term") - F.length("lemma")) <= max_distance
    scored_df = candidates_df.withColumn(
        "distance", F.when(has_similar_length, F.levenshtein("term", "lemma"))
    )
    matches_df = scored_df.filter(F.col("distance") <= max_distance).distinct()
    best_per_distance_df = matches_df.groupBy("term", "distance").agg(
        F.expr("min(struct(-uses, lemma)).lemma AS lemma"),
        F.expr("count(*) AS n_candidates"),
    )
    nearest = F.min(F.struct("distance", "lemma", "n_candidates")).alias("nearest")
    return best_per_distance_df.groupBy("term").agg(nearest).select("term", "nearest.*")


def _with_deletion_keys(df: DataFrame, word_col: str, max_deletions: int) -> DataFrame:
    """Explode to one row per distinct ``key``: a hashed prefix with up to ``max_deletions`` deletions."""

    def build_deletion_sql(positions: tuple[int, ...]) -> str:
        segments = zip((0, *positions), (*positions, PREFIX_LENGTH + 1))
        return " || ".join(
            f"substr({word_col}, {low + 1}, {high - low - 1})" for low, high in segments
        )

    combos_by_count = (
        combinations(range(1, PREFIX_LENGTH + 1), count)
        for count in range(max_deletions + 1)
    )
    keys_sql = ", ".join(
        f"xxhash64({build_deletion_sql(positions)})"
        for combos in combos_by_count
        for positions in combos
    )
    return df.selectExpr("*", f"explode(array_distinct(array({keys_sql}))) AS key")
