"""Near-duplicate detection using weighted MinHash LSH over TF-IDF shingles.

Two documents *match* if their weighted MinHash signatures collide in a band and their exact
weighted Jaccard similarity meets the threshold. A class is a connected component of the matches.

Candidate pairs are never materialized as rows, regardless of LSH bucket size:

1. Documents with identical weighted sets are deduplicated to one representative.
2. A member is pruned from a bucket if its weights alone rule out any match. This handles documents
   that fill a common template with unique words, without any pairwise comparison.
3. The remaining members are verified against a pivot, by prefix filtering and in tiles; see
   ``buckets``.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from undertone.kernels.arrays import to_vectors
from undertone.llm.batches import has_duplicate_ids, sanitize_text
from undertone.llm.buckets import BucketJoin, with_class_id
from undertone.llm.shingle_weights import compute_shingle_weights
from undertone.llm.shingles import SHINGLE_WORDS
from undertone.llm.weighted_minhash import (
    compute_band_keys,
    draw_pools,
    compute_weighted_minhash,
)
from undertone.operators.joins import broadcast_if_small
from undertone.sources.workspace import ScratchTables, materialize, releasing_shuffles


@dataclass(frozen=True)
class SimilaritySettings:
    """Similarity and LSH parameters for near-duplicate detection.

    Attributes:
        threshold: The minimum weighted Jaccard similarity for a match.
        shingle_words: The number of words per shingle. A shorter text is a single shingle.
        idf_floor: The weight of a shingle found in every document, relative to 1 for a shingle
            found in only one. Without a floor, a heavily duplicated text would have almost no
            weight, and its near duplicates would be compared on their edits alone.
        samples_per_band: The LSH band size. Larger values give fewer candidates but need more bands.
        miss_chance: The probability that a pair exactly at the threshold collides in no band.
    """

    threshold: float = 0.8
    shingle_words: int = SHINGLE_WORDS
    idf_floor: float = 0.5
    samples_per_band: int = 5
    miss_chance: float = 5e-4

    @property
    def n_bands(self) -> int:
        """The number of LSH bands needed to meet ``miss_chance``; 20 with the default settings."""
        band_miss_prob = max(
            1 - self.threshold**self.samples_per_band, self.miss_chance
        )
        return math.ceil(math.log(self.miss_chance) / math.log(band_miss_prob))


def near_duplicate_classes(
    documents: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Assign each document to a near-duplicate class.

    ``documents`` must have an integer ``doc_id`` and a ``text``. Null text is treated as empty, and
    texts without words are duplicates only if identical. Rows with the same id count as one
    document, using the text that sorts first. Rows with a null id are excluded. Long texts are not
    truncated, an empty input returns no rows, and other columns are ignored.

    Returns:
        ``doc_id``; ``class_id``, the smallest id in its class; and ``keep``, true if they are equal.
    """
    spark = documents.sparkSession
    with ScratchTables(spark, "near-duplicates") as scratch, releasing_shuffles(spark):
        weighted = scratch.keep(
            compute_shingle_weights(
                documents,
                settings.shingle_words,
                settings.idf_floor,
                settings.threshold,
            )
        )
        shingle_sets = weighted.filter("digest IS NOT NULL")
        representatives = scratch.keep(_deduplicate_by_digest(shingle_sets, settings))
        candidates = _get_candidate_members(representatives, settings, scratch)
        classes = BucketJoin(shingle_sets, settings.threshold, scratch).classes(
            candidates
        )

        class_by_digest = with_class_id(representatives, classes).select(
            "digest", "class_id"
        )
        clustered = shingle_sets.join(class_by_digest, "digest").select(
            "doc_id", "class_id"
        )
        singletons = weighted.filter("digest IS NULL").selectExpr(
            "doc_id", "doc_id AS class_id"
        )
        return materialize(
            clustered.union(singletons).withColumn("keep", F.expr("doc_id = class_id"))
        )


def drop_near_duplicates(
    documents: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep one row per near-duplicate class, with all columns. Rows with a null id are all kept."""
    dropped_ids = (
        near_duplicate_classes(documents, settings).filter("NOT keep").select("doc_id")
    )
    dropped_ids = broadcast_if_small(dropped_ids)
    join_condition = F.expr("row.doc_id = dropped.doc_id")
    retained = documents.alias("row").join(
        dropped_ids.alias("dropped"), join_condition, "left_anti"
    )
    if not has_duplicate_ids(documents):
        return retained
    min_text_row = F.min_by(F.struct("*"), sanitize_text("text")).alias("judged")
    deduplicated = (
        retained.filter("doc_id IS NOT NULL").groupBy("doc_id").agg(min_text_row)
    )
    return deduplicated.select("judged.*").union(retained.filter("doc_id IS NULL"))


def _deduplicate_by_digest(
    shingle_sets: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    """Return the document with the smallest id for each ``digest``, with its LSH ``buckets``."""
    buckets = _lsh_band_keys(shingle_sets.sparkSession, settings)
    enriched = shingle_sets.withColumns(
        {"size": F.size("shingles"), "buckets": buckets}
    )
    metadata = F.struct(
        "doc_id", "mean_idf", "total_weight", "private_weight", "size", "buckets"
    )
    return (
        enriched.groupBy("digest")
        .agg(F.min(metadata).alias("first"))
        .select("digest", "first.*")
    )


def _lsh_band_keys(spark: SparkSession, settings: SimilaritySettings) -> Column:
    """Compute the LSH band keys of a weighted shingle set.

    Private shingles never match, so they are collapsed into one element with their total weight.
    """
    pools = spark.sparkContext.broadcast(
        draw_pools(settings.n_bands * settings.samples_per_band)
    )

    @F.arrow_udf("array<bigint>")
    def band_keys_udf(
        digests: pa.Array,
        shingles: pa.Array,
        weights: pa.Array,
        private_weights: pa.Array,
    ) -> pa.Array:
        signatures = []
        for digest, doc_shingles, doc_weights, private_weight in zip(
            digests, shingles, weights, private_weights
        ):
            elements = doc_shingles.values.to_numpy().view(np.uint64)
            element_weights = doc_weights.values.to_numpy()
            if private_weight.as_py():
                elements = np.append(
                    elements, np.frombuffer(digest.as_py(), np.uint64, 1)
                )
                element_weights = np.append(element_weights, private_weight.as_py())
            signatures.append(
                compute_weighted_minhash(elements, element_weights, pools.value)
            )
        return to_vectors(compute_band_keys(np.array(signatures), settings.n_bands))

    return band_keys_udf("digest", "shingles", "weights", "private_weight")


def _get_candidate_members(
    representatives: DataFrame, settings: SimilaritySettings, scratch: ScratchTables
) -> DataFrame:
    """Return the members of each ``bucket`` that could have a match in it, excluding the ``pivot``.

    Members are pruned using an upper bound on similarity: the intersection is at most the member's
    shared weight, and the union is at least its private weight plus the bucket's minimum total.

    The pivot is the most typical member (lowest mean IDF). Buckets with the same pivot overlap
    heavily, so they are merged.
    """
    members = representatives.withColumn("bucket", F.explode("buckets"))
    bucket_stats = members.groupBy("bucket").agg(
        F.expr("min(struct(mean_idf, doc_id)).doc_id AS pivot"),
        F.expr("min(total_weight) AS lightest"),
        F.expr("count(*) AS n_members"),
    )
    shared_buckets = scratch.keep(
        bucket_stats.filter("n_members > 1").drop("n_members")
    )
    max_similarity = F.expr(
        "(total_weight - private_weight) / (private_weight + lightest)"
    )
    candidates = members.join(shared_buckets, "bucket").filter(
        max_similarity >= settings.threshold * (1 - 1e-9)
    )
    non_pivots = candidates.filter("doc_id <> pivot").groupBy("pivot", "doc_id", "size")
    return non_pivots.agg(F.min("lightest").alias("lightest")).withColumn(
        "bucket", F.col("pivot")
    )
