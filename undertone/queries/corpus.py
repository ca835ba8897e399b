"""Queries that read, union, assign ids to, split and write labelled lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from undertone.operators import corpus
from undertone.operators.partitioning import ensure_min_partitions
from undertone.queries.inputs import read_training_documents
from undertone.sources import text_files
from undertone.sources.tables import read_table
from undertone.sources.workspace import make_scratch_path


def _read_comment_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = text_files.explode_file_lines(
        ensure_min_partitions(read_table(spark, data_dir, "comment_files"))
    )
    return lines.select("file_id", "line_no", "corpus", "label", "text")


def read_labeled_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every comment file line with its label and an id, including blanks and duplicates."""
    return corpus.assign_doc_ids(_read_comment_lines(spark, data_dir))


def assign_doc_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each comment file line a stable id that increases by file and line number."""
    lines = _read_comment_lines(spark, data_dir).select("file_id", "line_no", "label")
    return corpus.assign_doc_ids(lines, "file_id", "line_no")


def union_corpora(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the training and test lines, keeping duplicates."""
    return corpus.union_corpora(
        read_table(spark, data_dir, f"{name}_lines").selectExpr(
            f"'{name}' AS corpus", f"{id_col} AS line_id", "label", "text"
        )
        for name, id_col in (("train", "doc_id"), ("test", "query_id"))
    )


def split_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the training and test lines into one row per term.

    ``kept`` is true for all test lines and for training lines that meet the minimum term count.
    """
    lines = corpus.with_terms(union_corpora(spark, data_dir))
    marked = lines.withColumn(
        "kept", corpus.has_min_terms() | F.expr("corpus = 'test'")
    )
    terms = marked.selectExpr("*", "posexplode(terms) AS (position, term)")
    return terms.select("corpus", "line_id", "position", "label", "term", "kept")


def drop_short_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training lines that have at least two terms, with their term counts."""
    documents = read_training_documents(spark, data_dir)
    return documents.selectExpr("doc_id", "label", "size(terms) AS n_terms")


def write_term_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the training and test lines as per-class text files and count occurrences of each."""
    output = make_scratch_path(spark, "lines")
    text_files.write_term_lines(
        corpus.with_terms(union_corpora(spark, data_dir)), output
    )
    output_df = text_files.read_term_lines(spark, output)
    return output_df.groupBy("corpus", "label", "text").agg(
        F.expr("count(*) AS n_lines")
    )
