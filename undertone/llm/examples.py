"""Select size-bounded training samples for the classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUM_FOLDS = 5


def fold() -> Column:
    """Return each row's zero-based fold index, derived from a hash of ``doc_id``."""
    return F.expr(f"crc32(CAST(doc_id AS string)) % {NUM_FOLDS}")


def is_held_out() -> Column:
    """Return whether a row is in the held-out fold, which must not be used for training."""
    return fold() == 0


def sample_ids(df: DataFrame, limit: int, salt: str) -> DataFrame:
    """Deterministically sample up to ``limit`` distinct, non-null ``doc_id`` values."""
    ids = df.select("doc_id").dropna().distinct()
    return ids.orderBy(F.xxhash64("doc_id", F.lit(salt)), "doc_id").limit(limit)


def get_sample_texts(documents: DataFrame, sample: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``text`` for a bounded sample, keeping the minimum text per ID."""
    sampled_documents = documents.join(
        F.broadcast(sample.select("doc_id")), "doc_id", "left_semi"
    )
    return sampled_documents.groupBy("doc_id").agg(F.min("text").alias("text"))
