"""Lexicons used for text cleaning."""

from dataclasses import dataclass, fields
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from undertone.operators.joins import broadcast_if_small
from undertone.operators.stemming import Stemmer
from undertone.sources.tables import SCHEMAS, read_table


@dataclass(frozen=True)
class Lexicons:
    """The four text cleaning lexicons as DataFrames.

    Attributes:
        stopwords: distinct ``word`` values to drop.
        dictionary: distinct root words, in the ``word`` column.
        lemmas: ``form`` and its base form ``lemma``, one row per form.
        affix_rules: ``stage``, ``priority``, ``pattern`` (``^prefix`` or ``suffix$``) and
            ``replacement``.
    """

    stopwords: DataFrame
    dictionary: DataFrame
    lemmas: DataFrame
    affix_rules: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        """Return the four DataFrames keyed by name."""
        return {field.name: getattr(self, field.name) for field in fields(self)}

    @cached_property
    def joinable_lemmas(self) -> DataFrame:
        """The lemmas, with a broadcast hint if small enough. The size is checked only once."""
        return broadcast_if_small(self.lemmas)

    @cached_property
    def joinable_stopwords(self) -> DataFrame:
        """The stop words, with a broadcast hint if small enough. The size is checked only once."""
        return broadcast_if_small(self.stopwords)

    @cached_property
    def stemmer(self) -> Stemmer:
        """A stemmer built once from the dictionary and affix rules, and reused across batches."""
        return Stemmer(self.dictionary, self.affix_rules)


def parse_stopwords(lines: DataFrame) -> DataFrame:
    """Return each distinct ``line`` as a stop word, preserving whitespace and case."""
    return lines.selectExpr("line AS word").distinct()


def parse_dictionary(lines: DataFrame) -> DataFrame:
    """Extract distinct root words from the first space-delimited field of each ``line``."""
    return lines.selectExpr("substring_index(line, ' ', 1) AS word").distinct()


def read_lexicon_tables(spark: SparkSession, data_dir: str) -> Lexicons:
    """Read the lexicons from their four Parquet tables."""
    return Lexicons(
        stopwords=parse_stopwords(read_table(spark, data_dir, "stopword_lines")),
        dictionary=parse_dictionary(read_table(spark, data_dir, "dictionary_lines")),
        lemmas=read_table(spark, data_dir, "lemma_forms"),
        affix_rules=read_table(spark, data_dir, "affix_rules"),
    )


def read_lexicon_files(
    spark: SparkSession,
    stopwords_path: str,
    dictionary_path: str,
    lemmas_path: str | None = None,
    affix_rules_path: str | None = None,
) -> Lexicons:
    """Read stop words and roots from text files, and lemmas and rules from CSV with a header.

    Without a lemma file, no words are lemmatized. Affix rules default to the Indonesian rules.
    """

    def read_csv(
        path: str | None, table_name: str, default_rows: list[tuple]
    ) -> DataFrame:
        if path is None:
            return spark.createDataFrame(default_rows, SCHEMAS[table_name])
        return spark.read.csv(path, SCHEMAS[table_name], header=True, mode="FAILFAST")

    return Lexicons(
        stopwords=parse_stopwords(spark.read.text(stopwords_path).toDF("line")),
        dictionary=parse_dictionary(spark.read.text(dictionary_path).toDF("line")),
        lemmas=read_csv(lemmas_path, "lemma_forms", []),
        affix_rules=read_csv(
            affix_rules_path, "affix_rules", indonesian_affix_rules()
        ).fillna(""),
    )


def indonesian_affix_rules() -> list[tuple[int, int, str, str]]:
    """Return ``affix_rules`` rows based on Adriani et al., "Stemming Indonesian" (ACM TALIP, 2007).

    The stages strip a particle, a possessive, a derivational suffix and up to three prefixes.
    """
    suffix_stages = [
        ("lah", "kah", "tah", "pun"),
        ("ku", "mu", "nya"),
        ("kan", "an", "i"),
    ]
    plain_prefixes = ("di", "ke", "se", "ber", "ter", "per")
    # Before a vowel, the nasal in meN- and peN- replaces the root's initial consonant.
    nasal_to_consonant = {"ny": "s", "m": "p", "n": "t", "ng": "k"}

    prefix_rules = [(f"^{prefix}", "") for prefix in plain_prefixes]
    for base in ("me", "pe"):
        for nasal, consonant in nasal_to_consonant.items():
            prefix_rules += [
                (f"^{base}{nasal}{vowel}", consonant + vowel) for vowel in "aiueo"
            ]
        prefix_rules += [(f"^{base}{nasal}", "") for nasal in ("ng", "m", "n", "")]
    stages = [[(f"{suffix}$", "") for suffix in stage] for stage in suffix_stages] + [
        prefix_rules
    ] * 3
    return [
        (stage, priority, pattern, replacement)
        for stage, rules in enumerate(stages, 1)
        for priority, (pattern, replacement) in enumerate(rules, 1)
    ]
