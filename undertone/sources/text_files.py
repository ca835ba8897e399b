"""Read and write labeled text files with one comment per line."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from undertone.functions.text import split_lines
from undertone.operators.corpus import union_corpora
from undertone.sources.folders import Folder


def explode_file_lines(files_df: DataFrame) -> DataFrame:
    """Explode ``content`` into one row per line, with a 1-based ``line_no`` and ``text``."""
    other_columns = [column for column in files_df.columns if column != "content"]
    lines_df = files_df.select(*other_columns, F.posexplode(split_lines("content")))
    return lines_df.selectExpr(*other_columns, "pos + 1 AS line_no", "col AS text")


def read_labeled_files(
    spark: SparkSession, labeled_paths: Iterable[tuple[str, str]]
) -> DataFrame:
    """Read ``(label, path)`` pairs into one ``(label, text)`` row per line, keeping duplicates."""
    return union_corpora(
        spark.read.text(path).select(
            F.lit(label).alias("label"), F.col("value").alias("text")
        )
        for label, path in labeled_paths
    )


def write_term_lines(terms_df: DataFrame, path: str) -> None:
    """Write each row's ``terms`` as one line under ``<path>/corpus=.../label=...``.

    A row without terms produces a blank line, and line breaks inside a term become spaces.
    Any previous output is replaced.
    """
    Folder(terms_df.sparkSession, path).supersede("corpus")
    line = F.regexp_replace(F.array_join("terms", " "), r"[\r\n]", " ")
    lines_df = terms_df.select("corpus", "label", line.alias("value"))
    lines_df.write.mode("append").partitionBy("corpus", "label").text(path)


def read_term_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of :func:`write_term_lines` as ``corpus``, ``label`` and ``text``."""
    schema = "value string, corpus string, label string"
    has_partitions = any(
        name.startswith("corpus=") for name in Folder(spark, path).names()
    )
    lines_df = (
        spark.read.schema(schema).text(path)
        if has_partitions
        else spark.createDataFrame([], schema)
    )
    # Spark reads empty-string partition values back as null.
    return lines_df.selectExpr("corpus", "label", "value AS text").fillna("")
