"""Scalable consecutive row numbering for DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from undertone.sources.workspace import ScratchTables


def range_partition(df: DataFrame, *sort_cols: str) -> DataFrame:
    """Range-partition and sort rows, adding a ``mark`` id that is consecutive in each partition."""
    sorted_df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    return sorted_df.withColumn("mark", F.monotonically_increasing_id())


def with_row_index(
    df: DataFrame, sort_cols: list[str], index_col: str, scratch: ScratchTables
) -> DataFrame:
    """Add ``index_col``, a zero-based row index ordered by ``sort_cols`` with nulls first.

    Rows are numbered locally within each range partition. Only the counts, one row per partition,
    pass through a global window, and the resulting offsets are broadcast.
    """
    partitioned = scratch.keep(
        range_partition(df, *sort_cols).withColumn("part", F.spark_partition_id())
    )
    offset_expr = "sum(count(*)) OVER (ORDER BY part) - count(*) - min(mark) AS shift"
    offsets = scratch.keep(partitioned.groupBy("part").agg(F.expr(offset_expr)))
    joined = partitioned.join(F.broadcast(offsets), "part")
    return joined.select(*df.columns, F.expr("mark + shift").alias(index_col))
