"""Drop rows rejected by an earlier scan without re-evaluating their text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from undertone.operators.joins import broadcast_if_small
from undertone.sources.workspace import materialize


def text_mark() -> Column:
    """Return ``text_mark``, a text hash to distinguish rows with a null or duplicate ``doc_id``."""
    return F.xxhash64("text").alias("text_mark")


def drop_rejected(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join documents against the rejected ``(doc_id, text_mark)`` keys, keeping all columns.

    Documents are not shuffled as long as the rejected keys fit within the broadcast threshold.
    """
    rejected_keys = broadcast_if_small(
        materialize(rejected.select("doc_id", "text_mark").distinct())
    )
    is_rejected = F.expr(
        "row.doc_id <=> key.doc_id AND xxhash64(row.text) = key.text_mark"
    )
    return documents.alias("row").join(
        rejected_keys.alias("key"), is_rejected, "left_anti"
    )
