"""Streaming readers for the input tables."""

import math

from pyspark.sql import DataFrame, SparkSession

from undertone.sources.tables import SCHEMAS, read_table, get_table_path
from undertone.sources.workspace import make_scratch_path

REPLAY_BATCHES = 3


def read_stream(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from ``path`` using the table's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def replay_table(
    spark: SparkSession, data_dir: str, table_name: str, n_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay a stored table in about ``n_batches`` micro-batches to backfill a streaming job.

    A file cannot span micro-batches, so a table with too few files is repartitioned first.
    """
    df = read_table(spark, data_dir, table_name)
    path = get_table_path(data_dir, table_name)
    n_files = len(df.inputFiles())
    if n_files < n_batches:
        path = make_scratch_path(spark, table_name)
        n_files = max(df.rdd.getNumPartitions(), n_batches)
        df.repartition(n_files).write.parquet(path)
    return read_stream(spark, path, table_name, math.ceil(n_files / n_batches))
