"""Build a corpus: union inputs, assign IDs, split text into terms and upsert updates."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from undertone.functions.text import split_terms
from undertone.sources.workspace import materialize

MIN_DOCUMENT_TERMS = 2


def union_corpora(corpora: Iterable[DataFrame]) -> DataFrame:
    """Union all inputs by column name, keeping duplicates."""
    return reduce(lambda acc, corpus: acc.unionByName(corpus), corpora)


def assign_doc_ids(rows: DataFrame, *order: str) -> DataFrame:
    """Add a unique ``doc_id``, materializing the result to keep IDs stable across actions.

    IDs are not consecutive. If ``order`` is given, they increase with it, at the cost of a sort.
    """
    ordered = rows.orderBy(*order) if order else rows
    return materialize(ordered.withColumn("doc_id", F.monotonically_increasing_id()))


def deduplicate_comments(comments: DataFrame) -> DataFrame:
    """Deduplicate on ``comment_id``. Redeliveries are exact copies, so any one can be kept."""
    return comments.dropDuplicates(["comment_id"])


def with_terms(lines: DataFrame) -> DataFrame:
    """Replace the cleaned ``text`` of each line with an array of its ``terms``."""
    return lines.withColumn("terms", split_terms("text")).drop("text")


def has_min_terms() -> Column:
    """Return a predicate for rows with enough ``terms`` to train on, counting repeats."""
    return F.expr(f"size(terms) >= {MIN_DOCUMENT_TERMS}")


def drop_short_docs(rows: DataFrame) -> DataFrame:
    """Keep the rows that have enough ``terms`` to train on."""
    return rows.filter(has_min_terms())


def with_null_version_columns(rows: DataFrame) -> DataFrame:
    """Add null ``changed_at`` and ``update_id`` to original rows, so any update supersedes them."""
    return rows.selectExpr(
        "*",
        "CAST(NULL AS timestamp) AS changed_at",
        "CAST(NULL AS bigint) AS update_id",
    )


def latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest row per ``doc_id``, by ``changed_at`` and then ``update_id``.

    Aggregates instead of using a window, so heavily edited documents are reduced before the shuffle.
    """
    latest = F.max_by(F.struct(*versions.columns), F.struct("changed_at", "update_id"))
    return versions.groupBy("doc_id").agg(latest.alias("newest")).select("newest.*")


def updated_ids(updates: DataFrame) -> DataFrame:
    """Return the distinct ``doc_id`` values. Joining on only these avoids shuffling a large table."""
    return updates.select("doc_id").distinct()


def apply_updates(corpus: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert each document's latest update into the corpus."""
    unchanged = corpus.join(updated_ids(updates), "doc_id", "left_anti")
    return unchanged.unionByName(latest_versions(updates).select(*corpus.columns))
