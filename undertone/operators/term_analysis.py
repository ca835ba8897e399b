"""Term statistics by class and document, computed before any factorization."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from undertone.defaults import CLASSES, MAX_TERMS, Classes
from undertone.functions.scores import level
from undertone.operators.vocabulary import (
    select_vocabulary,
    sum_statistics,
    term_statistics,
)
from undertone.operators.windows import top_n_per_group
from undertone.sources.workspace import materialize


class ClassSizes(NamedTuple):
    """The number of documents in and outside the positive class."""

    positive: int
    negative: int


def count_terms_by_class(
    documents: DataFrame, max_terms: int = MAX_TERMS, classes: Classes = CLASSES
) -> tuple[DataFrame, ClassSizes]:
    """Return per-class occurrence and document counts by vocabulary ``term``, plus class sizes.

    The count columns are ``positive_count``, ``positive_docs``, ``negative_count`` and
    ``negative_docs``. The corpus is scanned once.
    """
    flagged_docs = documents.withColumn(
        "positive", F.col("label").eqNullSafe(classes.positive)
    )
    statistics = materialize(term_statistics(flagged_docs, "positive"))
    class_sizes = dict(
        statistics.filter("term IS NULL").select("positive", "doc_freq").collect()
    )
    vocabulary = select_vocabulary(sum_statistics(statistics), max_terms).select("term")
    class_conditions = {"positive": "positive", "negative": "NOT positive"}
    aggregations = [
        F.expr(f"sum(if({condition}, {source_col}, 0)) AS {class_name}_{suffix}")
        for class_name, condition in class_conditions.items()
        for suffix, source_col in (("count", "total_count"), ("docs", "doc_freq"))
    ]
    counts = (
        statistics.join(F.broadcast(vocabulary), "term")
        .groupBy("term")
        .agg(*aggregations)
    )
    return counts, ClassSizes(class_sizes.get(True, 0), class_sizes.get(False, 0))


def score_distinctive_terms(
    documents: DataFrame, max_terms: int = MAX_TERMS, classes: Classes = CLASSES
) -> DataFrame:
    """Compute the ``chi_square`` statistic between each vocabulary term's presence and the class.

    ``leans_to`` is the class in which the term is overrepresented.
    """
    counts, (n_positive, n_negative) = count_terms_by_class(
        documents, max_terms, classes
    )
    n_docs = n_positive + n_negative
    # Use decimals for the contingency table's determinant, as the products can overflow 64 bits.
    determinant = F.expr(
        f"positive_docs * {n_negative}BD - negative_docs * {n_positive}BD"
    )
    doc_freq = "double(positive_docs + negative_docs)"
    marginal_product = F.expr(
        f"{doc_freq} * ({n_docs} - {doc_freq}) * {n_positive} * {n_negative}"
    )
    return counts.select(
        "term",
        "positive_docs",
        "negative_docs",
        F.try_divide(F.pow(determinant, 2) * n_docs, marginal_product).alias(
            "chi_square"
        ),
        F.when(determinant > 0, classes.positive)
        .when(determinant < 0, classes.negative)
        .alias("leans_to"),
    )


def extract_document_keywords(entries: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` terms by ``weight`` per ``doc_id``. Ties go to more frequent terms."""
    top_terms = top_n_per_group(
        entries, ["doc_id"], [level("weight").desc(), "term_id"], n
    )
    return top_terms.select("doc_id", "rank", "term", "weight")
