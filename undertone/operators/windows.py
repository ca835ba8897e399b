"""Rankings and running totals that avoid processing a large group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from undertone.sources.workspace import materialize

STEPS_PER_RANGE = 4096


def top_n_per_group(
    df: DataFrame,
    group_by: Sequence[Column | str],
    order_by: Sequence[Column | str],
    n: int,
) -> DataFrame:
    """Return the top ``n`` rows of each group with a 1-based ``rank`` column.

    Spark applies the limit in each partition before the shuffle, so skewed groups stay small.
    """
    rank = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(f"rank <= {n}")


def with_totals_above(
    df: DataFrame, step_col: str, count_cols: Sequence[str]
) -> DataFrame:
    """Add ``<count>_above`` (sum over larger steps) and ``<count>_all`` (grand total) per count.

    ``df`` must have one row per integer value of ``step_col``; null sorts lowest. Running totals
    are computed in parallel within step ranges, so the global window sees only one row per range.
    """
    bucketed = materialize(
        df.selectExpr("*", f"floor({step_col} / {STEPS_PER_RANGE}) AS step_range")
    )
    frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    range_totals = bucketed.groupBy("step_range").agg(
        *[F.sum(name).alias(name) for name in count_cols]
    )
    offsets = range_totals.selectExpr(
        "step_range AS offset_range",
        *[f"sum({name}) OVER () AS {name}_all" for name in count_cols],
        *[
            f"sum({name}) OVER (ORDER BY step_range DESC {frame}) AS {name}_offset"
            for name in count_cols
        ],
    )
    window = f"OVER (PARTITION BY step_range ORDER BY {step_col} DESC {frame})"
    return bucketed.join(offsets, F.expr("step_range <=> offset_range")).selectExpr(
        *df.columns,
        *[f"{name}_all" for name in count_cols],
        *[
            f"coalesce({name}_offset, 0) + coalesce(sum({name}) {window}, 0) AS {name}_above"
            for name in count_cols
        ],
    )
