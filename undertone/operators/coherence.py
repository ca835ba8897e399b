"""Topic coherence of each concept's top terms, by normalized pointwise mutual information (NPMI).

See Lau, Newman and Baldwin, "Machine reading tea leaves" (2014).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from undertone.operators.corpus import drop_short_docs

PAIR_SCORE_SQL = """
    CASE WHEN a = b THEN NULL
         WHEN n_both IS NULL THEN -1D
         WHEN n_both = n_docs THEN 1D
         ELSE ln(n_both / n_a * n_docs / n_b) / ln(n_docs / n_both) END
"""


def coherence(top_terms: DataFrame, corpus: DataFrame) -> DataFrame:
    """Compute each concept's NPMI coherence over the documents with at least two ``terms``.

    Scores range from -1, if two terms never co-occur, to 1, if they only ever occur together.

    Args:
        top_terms: a few rows of ``concept`` and ``term`` per concept. The model's settings bound
            their number, so the term pairs are broadcast and only pair counts are shuffled.
        corpus: the reference corpus, which may differ from the training corpus.

    Returns:
        One row per ``concept`` with ``n_pairs``, ``n_unseen`` (pairs that never co-occur) and
        ``coherence`` (the mean pair score, or null if there are no pairs).
    """
    documents = drop_short_docs(corpus)
    sides = (top_terms.select("concept", F.col("term").alias(side)) for side in "ab")
    # Include self-pairs, which give each term's document frequency.
    pairs = next(sides).join(next(sides), "concept").filter("a <= b")

    distinct_terms = documents.select(F.array_distinct("terms").alias("held"))
    candidates = distinct_terms.withColumn("a", F.explode("held")).join(
        F.broadcast(pairs.select("a", "b").distinct()), "a"
    )
    cooccurrences = (
        candidates.filter("array_contains(held, b)").groupBy("a", "b").count()
    )
    pair_counts = pairs.join(cooccurrences, ["a", "b"], "left").selectExpr(
        "*",
        "count AS n_both",
        "max(if(a = b, count, NULL)) OVER (PARTITION BY concept, a) AS n_a",
        "max(if(a = b, count, NULL)) OVER (PARTITION BY concept, b) AS n_b",
        f"{documents.count()}L AS n_docs",
    )
    return pair_counts.groupBy("concept").agg(
        F.expr("int(count_if(a < b)) AS n_pairs"),
        F.expr("int(count_if(a < b AND n_both IS NULL)) AS n_unseen"),
        F.expr(f"avg({PAIR_SCORE_SQL}) AS coherence"),
    )
