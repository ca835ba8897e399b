"""Approximate aggregations. Tasks shuffle fixed-size, mergeable sketches instead of rows."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from undertone.functions.times import utc_day

# 2^15 HyperLogLog buckets give a standard error of 0.6%.
HLL_PRECISION = 15
# The relative rank error of a percentile is at most 1 / accuracy.
PERCENTILE_ACCURACY = 10_000


def estimate_daily_distinct_terms(occurrences: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct counts of non-null ``term`` by UTC posting day."""
    valid_df = occurrences.filter("posted_at IS NOT NULL AND term IS NOT NULL")
    daily_sketches = valid_df.groupBy(utc_day("posted_at").alias("day")).agg(
        F.hll_sketch_agg("term", HLL_PRECISION).alias("sketch")
    )
    return daily_sketches.selectExpr(
        "day",
        "hll_sketch_estimate(sketch) AS day_terms",
        "hll_sketch_estimate(hll_union_agg(sketch) OVER (ORDER BY day)) AS terms_so_far",
    )


def find_frequent_words(occurrences: DataFrame, min_support: float) -> DataFrame:
    """Return every ``word`` with relative frequency >= ``min_support``, and none below half that.

    The sketch tracks enough words to limit the error in ``estimated_count`` to a quarter of the
    minimum support, so filtering at three quarters satisfies both bounds.
    """
    k = math.ceil(2 / min_support)
    max_tracked = math.ceil(16 / min_support)
    summary = occurrences.selectExpr(
        f"approx_top_k(word, {k}, {max_tracked}) AS top", "count(word) AS total"
    )
    estimates = summary.selectExpr("total", "inline(top) AS (word, estimated_count)")
    return estimates.filter(f"estimated_count >= total * {0.75 * min_support!r}D").drop(
        "total"
    )


def estimate_score_percentiles(
    scored: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate the ``threshold`` at each ``percentile`` of the non-null ``topic_score`` values."""
    probabilities = [percentile / 100 for percentile in percentiles]
    summary = scored.agg(
        F.percentile_approx("topic_score", probabilities, PERCENTILE_ACCURACY).alias(
            "thresholds"
        ),
        F.count("topic_score").alias("n_scored"),
    )
    return summary.selectExpr(
        "posexplode(thresholds) AS (pos, threshold)", "n_scored"
    ).select(
        F.lit(list(percentiles))[F.col("pos")].alias("percentile"),
        "threshold",
        "n_scored",
    )
