"""Term statistics, vocabulary selection and inverse document frequencies."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from undertone.defaults import MAX_TERMS
from undertone.sources.workspace import materialize

# Maximum number of rows to merge in the final task of the vocabulary's top-n query.
MAX_MERGED_TERMS = 4_000_000


def term_statistics(documents: DataFrame, *group_cols: str) -> DataFrame:
    """Compute ``total_count`` and ``doc_freq`` for each ``term`` in ``terms``, per group.

    A sentinel row with a null term stores the document count in ``doc_freq``. One pass therefore
    yields all IDF inputs, and statistics for disjoint sets of documents can be merged by summing.
    """
    exploded = documents.selectExpr(
        *group_cols,
        "size(terms) AS n",
        "posexplode(concat(terms, array_distinct(terms), array(NULL)))",
    )
    return exploded.groupBy(*group_cols, F.expr("col AS term")).agg(
        F.expr("count_if(pos < n) AS total_count"),
        F.expr("count_if(pos >= n) AS doc_freq"),
    )


def negate_statistics(statistics: DataFrame) -> DataFrame:
    """Negate the counts, producing a delta that removes their documents from the totals."""
    return statistics.selectExpr(
        "term", "-total_count AS total_count", "-doc_freq AS doc_freq"
    )


def sum_statistics(statistics: DataFrame) -> DataFrame:
    """Sum the statistics by term and drop terms that no longer appear in any document."""
    totals = statistics.groupBy("term").agg(
        F.expr("sum(total_count) AS total_count"), F.expr("sum(doc_freq) AS doc_freq")
    )
    return totals.filter("doc_freq != 0 OR total_count != 0")


def _idf() -> Column:
    return F.expr("ln((n_docs + 1) / (doc_freq + 1)) AS idf")


def fit_idf(statistics: DataFrame) -> DataFrame:
    """Return each term's statistics with its smoothed ``idf``, ``ln((N + 1) / (doc_freq + 1))``."""
    n_docs = statistics.filter("term IS NULL").selectExpr("sum(doc_freq)").scalar()
    terms = statistics.filter("term IS NOT NULL").withColumn("n_docs", n_docs)
    return terms.select("term", "total_count", "doc_freq", _idf())


def select_vocabulary(statistics: DataFrame, max_terms: int = MAX_TERMS) -> DataFrame:
    """Select the ``max_terms`` most frequent terms, adding a zero-based ``term_id`` and ``idf``.

    Ties are broken by code point order. The window functions run only on rows within the limit.
    """
    n_partitions = int(statistics.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if n_partitions * max_terms > MAX_MERGED_TERMS:
        statistics = _prune_infrequent_terms(materialize(statistics), max_terms)
        # A top-n query allocates space for n rows even if the input is smaller.
        max_terms = min(max_terms, statistics.count())
    sort_cols = F.expr("term IS NOT NULL"), F.desc("total_count"), "term"
    window = "OVER (ORDER BY term IS NOT NULL, total_count DESC, term)"
    ranked = (
        statistics.orderBy(*sort_cols)
        .limit(max_terms + 1)
        .selectExpr(
            "*",
            f"row_number() {window} - 2 AS term_id",
            f"first(doc_freq) {window} AS n_docs",
        )
    )
    terms = ranked.filter("term_id >= 0")
    return terms.select("term_id", "term", "total_count", "doc_freq", _idf())


def _prune_infrequent_terms(statistics: DataFrame, max_terms: int) -> DataFrame:
    """Use a histogram of counts to drop terms outside the top ``max_terms``, keeping ties.

    T occurrences yield at most ``sqrt(2 T)`` distinct counts, so the histogram stays small.
    """
    histogram = statistics.groupBy("total_count").count()
    n_more_frequent = "sum(count) OVER (ORDER BY total_count DESC) - count AS n_ahead"
    top_buckets = histogram.selectExpr("total_count", n_more_frequent).filter(
        f"n_ahead < {max_terms}"
    )
    cutoff = top_buckets.selectExpr("coalesce(min(total_count), 0)").first()[0]
    return statistics.filter(f"term IS NULL OR total_count >= {cutoff}")


def build_vocabulary(documents: DataFrame, max_terms: int = MAX_TERMS) -> DataFrame:
    """Build a vocabulary of the most frequent terms.

    The columns are ``term_id``, ``term``, ``total_count``, ``doc_freq`` and ``idf``.
    """
    return select_vocabulary(term_statistics(documents), max_terms)
