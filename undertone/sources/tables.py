"""Input table schemas and Parquet read/write helpers."""

from pyspark.sql import DataFrame, SparkSession

from undertone.sources.folders import Folder

SCHEMAS = {
    "raw_comments": (
        "comment_id bigint, article_id bigint, label string, text string,"
        " posted_at timestamp, received_at timestamp"
    ),
    "comment_files": "file_id bigint, corpus string, label string, content string",
    "train_lines": "doc_id bigint, label string, text string",
    "test_lines": "query_id bigint, label string, text string",
    "train_updates": (
        "update_id bigint, doc_id bigint, label string, text string, changed_at timestamp"
    ),
    "search_requests": "request_id bigint, kind string, text string, doc_id bigint",
    "stopword_lines": "line string",
    "dictionary_lines": "line string",
    "lemma_forms": "form string, lemma string",
    "affix_rules": "stage int, priority int, pattern string, replacement string",
    "word_readings": "form string, word_class string, lemma string, weight int",
    "class_transitions": "previous_class string, next_class string, weight int",
    "documents": "doc_id bigint, text string, lang string",
    "embeddings": "vec_id bigint, embedding array<float>",
}


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the path to a table's Parquet file or directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        get_table_path(data_dir, table_name)
    )


def with_row_origin(source_df: DataFrame) -> DataFrame:
    """Add ``file_hash`` and ``row_index`` to distinguish duplicates consistently across retries."""
    return source_df.selectExpr(
        "*", "xxhash64(_metadata.file_path) AS file_hash", "_metadata.row_index"
    )


def fingerprint(rows: DataFrame) -> str:
    """Return a checksum of the table's content that is independent of row order."""
    checksum_expr = "sum(CAST(xxhash64(to_json(struct(*))) AS decimal(28)))"
    return rows.selectExpr(f"concat_ws(':', count(*), {checksum_expr})").first()[0]


def overwrite_table(rows: DataFrame, path: str, *partition_columns: str) -> DataFrame:
    """Write ``rows`` as Parquet, replacing any previous output, and read the result back."""
    Folder(rows.sparkSession, path).supersede(*partition_columns)
    rows.write.mode("append").partitionBy(*partition_columns).parquet(path)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )
