"""Group the spelling variants in a corpus under their most frequent forms."""

import string
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from undertone.llm.trie_frontier import find_one_edit_neighbors
from undertone.sources.workspace import ScratchTables, materialize, releasing_shuffles

# ASCII letters and the upper range of Latin-1.
LETTER_PATTERN = r"[A-Za-zÀ-ÿ]"


@dataclass(frozen=True)
class VariantRule:
    """Thresholds for selecting candidate words and classifying them as variants.

    Attributes:
        min_length: Minimum length in code points. Shorter words have too many one-edit neighbors.
        min_count: Minimum number of occurrences.
        dominance: Minimum frequency ratio of a dominant form to its variant. Must exceed 1.
    """

    min_length: int = 6
    min_count: int = 5
    dominance: float = 5

    def __post_init__(self):
        if self.dominance <= 1:
            raise ValueError(
                f"With a dominance of {self.dominance}, forms could run in a circle."
            )


def extract_letter_runs(documents: DataFrame, min_length: int = 1) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of at least ``min_length`` letters.

    Only A-Z are lowercased. Null and empty texts produce no rows, long texts are never truncated,
    and every row is processed, even if its ID is null.
    """
    runs = F.regexp_extract_all("text", F.lit(f"{LETTER_PATTERN}{{{min_length},}}+"), 0)
    lowercased = F.translate("run", string.ascii_uppercase, string.ascii_lowercase)
    exploded = documents.select("doc_id", F.explode(runs).alias("run"))
    return exploded.select("doc_id", lowercased.alias("word"))


def group_spellings(
    occurrences: DataFrame, rule: VariantRule = VariantRule()
) -> DataFrame:
    """Map each word in ``occurrences`` to its dominant spelling, if it has one.

    Two words are *neighbors* if they differ by one inserted, deleted or substituted code point.
    Each row is one occurrence of its ``word``. Counts are combined map-side, so frequent words do
    not create hot keys. Null words and other columns are ignored, there is no maximum word length,
    and empty input produces no rows.

    Returns:
        ``word``; its ``form``, the most frequent neighbor if it meets the dominance threshold, with
        ties broken by code point order; the ``root`` at the end of the chain of forms; the word's
        count ``n``; its neighbor count ``n_near``; and the form's count ``form_n``.
    """
    spark = occurrences.sparkSession
    with ScratchTables(spark, "spelling") as scratch, releasing_shuffles(spark):
        word_counts = occurrences.groupBy(
            F.make_valid_utf8("word").alias("word")
        ).count()
        frequent_words = scratch.keep(
            word_counts.toDF("word", "n").filter(F.col("n") >= rule.min_count)
        )
        # Filter after materializing, or predicate pushdown would evaluate every occurrence twice.
        words = frequent_words.filter(F.length("word") >= rule.min_length)

        neighbors = find_one_edit_neighbors(words, scratch).join(
            words.toDF("near", "near_n"), "near"
        )
        top_neighbors = neighbors.groupBy("word").agg(
            F.expr("count(*) AS n_near"),
            F.expr("min(struct(-near_n, near, near_n)) AS best"),
        )
        dominant_form = F.when(
            F.col("best.near_n") >= rule.dominance * F.col("n"), F.col("best")
        )
        with_forms = scratch.keep(
            words.join(top_neighbors, "word", "left").withColumn("best", dominant_form)
        )

        pointers = with_forms.filter("best IS NOT NULL").selectExpr(
            "word", "best.near AS root"
        )
        with_roots = with_forms.join(_resolve_roots(pointers, scratch), "word", "left")
        return materialize(
            with_roots.selectExpr(
                "word",
                "best.near AS form",
                "coalesce(root, word) AS root",
                "n",
                "coalesce(n_near, 0L) AS n_near",
                "best.near_n AS form_n",
            )
        )


def _resolve_roots(pointers: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Resolve each ``word`` to the final ``root`` of its chain using pointer jumping."""
    while True:
        with_next_hop = pointers.join(pointers.toDF("root", "further"), "root", "left")
        updated = scratch.keep(
            with_next_hop.selectExpr("word", "nvl(further, root) AS root", "further")
        )
        pointers = updated.drop("further")
        if updated.filter("further IS NOT NULL").isEmpty():
            return pointers
