"""Skew-resistant joins that decide what to broadcast from measured table sizes."""

import math
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from undertone.sources.workspace import materialize

BROADCAST_SETTING = "spark.undertone.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 48 * 2**20
ROWS_PER_SALT = 100_000
# Approximate per-row overhead in a join's hash table, excluding the row's values.
HASHED_ROW_BYTES = 96


class TableSize(NamedTuple):
    """A table's row count and size in bytes."""

    rows: int
    bytes: int


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum size in bytes for broadcasting a data-dependent table."""
    return int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def _bytes_sql(value: str, kind: DataType) -> str:
    """Build a SQL expression for the size in bytes of a number, string, array or struct."""
    if isinstance(kind, StringType):
        return f"8L + coalesce(octet_length({value}), 0)"
    if isinstance(kind, ArrayType):
        element_sql = _bytes_sql("element", kind.elementType)
        return f"coalesce(aggregate({value}, 8L, (total, element) -> total + {element_sql}), 8L)"
    if isinstance(kind, StructType):
        return " + ".join(
            _bytes_sql(f"{value}.`{field.name}`", field.dataType) for field in kind
        )
    return "8L"


def _row_bytes_sql(df: DataFrame) -> str:
    return " + ".join(
        _bytes_sql(f"`{field.name}`", field.dataType) for field in df.schema
    )


def row_bytes(df: DataFrame) -> Column:
    """Return a column with the size of each row in bytes."""
    return F.expr(_row_bytes_sql(df))


def measure_table_size(df: DataFrame) -> TableSize:
    """Count the rows and bytes of a table in one scan."""
    return TableSize(
        *df.selectExpr("count(*)", f"coalesce(sum({_row_bytes_sql(df)}), 0)").first()
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` is within the broadcast threshold. Scans ``df`` once."""
    size = measure_table_size(df)
    fits = size.bytes + size.rows * HASHED_ROW_BYTES <= get_broadcast_threshold(
        df.sparkSession
    )
    return F.broadcast(df) if fits else df


def split_hot_and_cold(
    df: DataFrame, count_col: str, max_bytes: float = math.inf, fill: bool = False
) -> tuple[DataFrame, DataFrame | None]:
    """Split a materialized table into hot and cold rows, dropping ``count_col`` from both.

    The size limit is the smaller of the broadcast threshold and ``max_bytes``. A row is hot if its
    fraction of the total count is at least its fraction of that limit, so the hot rows always fit.
    If the whole table fits, the cold side is None. With ``fill``, any remaining capacity goes to
    the rows with the next highest counts.
    """
    limit = min(get_broadcast_threshold(df.sparkSession), max_bytes)
    size_sql = _row_bytes_sql(df)
    total_bytes, total_count = df.selectExpr(
        f"sum({size_sql})", f"sum({count_col})"
    ).first()
    if total_bytes is None or total_bytes <= limit:
        return df.drop(count_col), None
    is_hot = F.expr(f"{count_col} / {total_count} * {limit} >= {size_sql}")
    if fill:
        # A total of T allows at most sqrt(2 T) distinct counts, so the histogram stays small.
        count = F.when(is_hot, total_count + 1).otherwise(F.col(count_col))
        histogram = df.groupBy(count).agg(F.expr(f"sum({size_sql})")).collect()
        counts, sizes = zip(*sorted(histogram, reverse=True))
        is_hot = count > next(
            n for n, used in zip(counts, accumulate(sizes)) if used > limit
        )
    return df.filter(is_hot).drop(count_col), df.filter(~is_hot).drop(count_col)


def join_by_popularity(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    count_col: str,
    max_bytes: float = math.inf,
    spread_by: Sequence[Column | str] = (),
) -> DataFrame:
    """Inner-join ``df`` to a materialized ``lookup_df`` with per-key row counts in ``count_col``.

    A lookup table within the broadcast threshold and ``max_bytes`` is broadcast in full. Otherwise
    only hot keys are broadcast: those whose fraction of the rows is at least their fraction of the
    size limit, so they always fit. Cold keys use a shuffle join and are too rare to cause skew.
    ``df`` is scanned once: rows matched by the broadcast pass through the shuffle keyed by their
    partition ID. Pass ``spread_by`` columns to salt that key so no task receives a whole partition.
    """
    hot_df, cold_df = split_hot_and_cold(lookup_df, count_col, max_bytes)
    if cold_df is None:
        return df.join(F.broadcast(hot_df), key)

    payload = F.struct(*hot_df.drop(key).columns)
    hot_df = F.broadcast(hot_df.select(key, payload.alias("popular_match")))
    cold_df = cold_df.select(F.col(key).alias("rare_key"), payload.alias("rare_match"))

    passthrough_key = (
        F.xxhash64(F.spark_partition_id(), *spread_by)
        if spread_by
        else F.spark_partition_id()
    )
    shuffle_key = F.when(F.isnull("popular_match"), F.xxhash64(key)).otherwise(
        passthrough_key
    )
    keyed_df = df.join(hot_df, key, "left").withColumn("route", shuffle_key)
    joined_df = keyed_df.join(
        cold_df.hint("merge"), F.col("route") == F.xxhash64("rare_key"), "left"
    )
    match = F.expr(f"if(`{key}` = rare_key, rare_match, popular_match)")
    matched_df = joined_df.select(*df.columns, match.alias("match")).filter(
        "match IS NOT NULL"
    )
    return matched_df.select(key, *df.drop(key).columns, "match.*")


def join_salted(
    df: DataFrame, lookup_df: DataFrame, key: str, id_expr: str
) -> DataFrame:
    """Inner-join ``df``, which may be skewed on ``key``, to a smaller ``lookup_df``.

    A lookup table within the broadcast threshold is broadcast. Otherwise rows are salted by a hash
    of ``id_expr``, with the number of salts scaled to each key's row count, and the lookup rows are
    replicated for each salt.
    """
    if measure_table_size(lookup_df).bytes <= get_broadcast_threshold(
        lookup_df.sparkSession
    ):
        return df.join(F.broadcast(lookup_df), key)
    key_counts_df = df.groupBy(key).count().join(lookup_df, key, "left_semi")
    salt_counts_df = materialize(
        key_counts_df.selectExpr("*", f"ceil(count / {ROWS_PER_SALT}) AS n_salts")
    )
    id_hash = F.expr(f"xxhash64({id_expr})")
    with_counts_df = join_by_popularity(
        df, salt_counts_df, key, "count", spread_by=[id_hash]
    )
    salted_df = with_counts_df.select(
        *df.columns, F.pmod(id_hash, F.col("n_salts")).alias("salt")
    )
    replicated_df = lookup_df.join(salt_counts_df, key).selectExpr(
        *lookup_df.columns, "explode(sequence(0L, n_salts - 1)) AS salt"
    )
    return salted_df.join(replicated_df.hint("merge"), [key, "salt"]).drop("salt")
