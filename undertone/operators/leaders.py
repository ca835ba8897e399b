"""Prune dot-product searches using the highest-norm items (leaders), which dominate if norms vary.

A dot product is at most the product of the two norms. A probe whose matches among the leaders beat
that bound for all remaining items is resolved in place, without being replicated or shuffled.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from undertone.defaults import SCORE_SCALE
from undertone.functions.vectors import length
from undertone.kernels.arrays import not_null_mask, row_norms, to_lists, to_matrix
from undertone.operators.joins import get_broadcast_threshold, row_bytes
from undertone.operators.matching import (
    TopKMatcher,
    find_top_k_matches,
    limit_duplicate_vectors,
)
from undertone.sources.workspace import ScratchTables

MAX_LEADERS = 100_000
# Norms are bucketed on a log scale, with this many buckets per factor of e.
STEPS = 32


@dataclass(frozen=True)
class Leaders:
    """The highest-norm items that fit in a broadcast, plus the top ``k`` items by preference.

    Attributes:
        matcher: the top-k search configuration.
        shared: the selected items, broadcast as an Arrow table.
        others_length: upper bound on the norms of the remaining items; None if there are none.
        least_favourite: exclusive upper bound on the preferences of the remaining items.
    """

    matcher: TopKMatcher
    shared: Broadcast
    others_length: float | None
    least_favourite: int

    @classmethod
    def of(
        cls, items: DataFrame, matcher: TopKMatcher, n_copies: int
    ) -> "Leaders | None":
        """Select leaders in two scans. Return None unless their norms clearly exceed the median."""
        norm_bucket = F.floor(STEPS * F.ln(F.greatest(length("vector"), F.lit(1e-12))))
        # Filter null vectors afterwards, since predicate pushdown would recompute each vector.
        item_stats_df = items.select(
            "preference",
            F.when(F.isnotnull("vector"), norm_bucket).alias("step"),
            F.xxhash64("vector").alias("hash"),
            row_bytes(items.drop("vector")).alias("bytes"),
        )
        with ScratchTables(items.sparkSession, "leaders") as scratch:
            valid_df = scratch.checkpoint(item_stats_df).filter("step IS NOT NULL")
            top_by_preference = valid_df.orderBy(F.desc("preference")).take(n_copies)
            vector_counts_df = valid_df.groupBy("step", "hash").agg(
                F.expr(f"least(count(*), {n_copies}) AS n"),
                F.expr("max(bytes) AS bytes"),
            )
            size_aggs = F.sum("n"), F.expr(
                f"sum(n * (bytes + {8 * (matcher.width + 1)}))"
            )
            # Safe to collect: the range of a double limits the buckets to some thousands.
            histogram = sorted(
                vector_counts_df.groupBy("step").agg(*size_aggs).collect(), reverse=True
            )
        if not histogram:
            return None

        buckets, counts, n_bytes = np.array(histogram).T
        counts = counts.cumsum()
        n_bytes = n_bytes.cumsum()
        n_buckets = np.sum(
            (counts <= MAX_LEADERS)
            & (n_bytes <= get_broadcast_threshold(items.sparkSession))
        )
        if (
            not n_buckets
            or buckets[0] - buckets[np.searchsorted(counts, counts[-1] / 2)] < STEPS / 4
        ):
            return None
        min_preference = top_by_preference[-1].preference
        is_leader = (norm_bucket >= int(buckets[n_buckets - 1])) | (
            F.col("preference") >= min_preference
        )
        # A filter would be pushed down and compute the vectors in a second Python worker per task.
        leader_row = F.when(F.isnotnull("vector") & is_leader, F.array(F.struct("*")))
        leaders_df = limit_duplicate_vectors(
            items.select(F.inline(leader_row)), n_copies
        )
        leaders_bc = items.sparkSession.sparkContext.broadcast(
            leaders_df.toArrow().combine_chunks()
        )
        norm_bound = (
            math.exp((buckets[n_buckets] + 1.001) / STEPS)
            if n_buckets < len(buckets)
            else None
        )
        return cls(matcher, leaders_bc, norm_bound, min_preference)

    def meet(self, probes: DataFrame) -> DataFrame:
        """Add each probe's top leaders as ``matches``, and null the ``vector`` of resolved probes.

        Probes that may still match another item keep it, and get a ``floor`` set by the leaders.
        """
        width = self.matcher.width
        k = self.matcher.k
        leaders_bc = self.shared
        norm_bound = self.others_length
        min_preference = self.least_favourite
        result_schema = StructType().add("matches", ArrayType(self.matcher.match_type))

        @F.arrow_udf(result_schema.add("floor", "double").add("is_open", "boolean"))
        def match(vectors: pa.Array, excluded: pa.Array, floors: pa.Array) -> pa.Array:
            valid_indices = np.flatnonzero(not_null_mask(vectors))
            is_unresolved = np.zeros(len(vectors), bool)
            batch = pa.table(
                {"vector": vectors, "barred": excluded, "floor": floors}
            ).take(valid_indices)
            probe_indices, matches = find_top_k_matches(
                width, k, batch, leaders_bc.value
            )
            match_counts = np.bincount(
                valid_indices[probe_indices], minlength=len(vectors)
            )
            kth_matches = matches.take(match_counts.cumsum()[match_counts == k] - 1)
            levels = np.full(len(vectors), -np.inf)
            levels[match_counts == k] = kth_matches.field("level").to_numpy()
            if norm_bound is not None:
                # Remaining items lose ties to a top-preference item, so they need the next level.
                thresholds = levels - 0.501
                thresholds[match_counts == k] += (
                    kth_matches.field("preference").to_numpy() >= min_preference
                )
                upper_bounds = row_norms(to_matrix(vectors, width)) * (
                    norm_bound * SCORE_SCALE
                )
                is_unresolved[valid_indices] = thresholds[valid_indices] <= upper_bounds
            columns = to_lists(matches, match_counts), levels - 1, is_unresolved
            return pa.StructArray.from_arrays(columns, ["matches", "floor", "is_open"])

        # Mark the UDF nondeterministic so Spark does not re-evaluate it for each use of its result.
        matched_df = probes.withColumn(
            "outcome", match.asNondeterministic()("vector", "barred", "floor")
        )
        updates = {name: matched_df.outcome[name] for name in ("matches", "floor")}
        updates["vector"] = F.when(matched_df.outcome.is_open, matched_df.vector)
        return matched_df.withColumns(updates).drop("outcome")
