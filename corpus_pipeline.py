"""Preprocessing pipeline that converts raw documents to token ids for training.

The stages filter out toxic and low-quality documents, remove near-duplicates, drop documents that
contain a benchmark item, and tokenize the rest, in that order.

``sf_dir`` contains the ``documents``, ``labels`` and ``benchmark`` tables. The classifiers are
trained on the labelled documents there and applied to the stage's input DataFrame.

Every stage processes long texts without truncation and returns no rows for empty input. The first
four preserve all input columns, regardless of name; the last reads only ``doc_id`` and ``text``.
See each stage's docstring for its handling of nulls and duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from undertone.llm.batches import sanitize_text
from undertone.llm.byte_bpe import ByteBpe, read_rank_file
from undertone.llm.decontamination import drop_leaked
from undertone.llm.filters import QualityFilter, ToxicityFilter
from undertone.llm.near_duplicates import drop_near_duplicates
from undertone.llm.queries import RANK_FILE, read_full_table, tokenizer_path
from undertone.operators.partitioning import ensure_min_partitions
from undertone.sources.workspace import make_scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic rows. Null and empty texts are kept; duplicates are kept or dropped together."""
    return ToxicityFilter.train(*_read_training_tables(spark, sf_dir)).keep(
        ensure_min_partitions(docs)
    )


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows above the quality threshold.

    Texts with no words rank last, and tied rows are kept or dropped together.
    """
    return QualityFilter.train(*_read_training_tables(spark, sf_dir)).keep(
        ensure_min_partitions(docs)
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near-duplicates, keeping one row with the smallest id per group.

    Rows with a null id are always kept.
    """
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a benchmark item.

    Null and empty texts are kept; duplicates are kept or dropped together.
    """
    return drop_leaked(
        ensure_min_partitions(docs), read_full_table(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids`` and ``n_tokens`` for each row; null text yields no tokens.

    The ``round_trip`` column indicates whether decoding the ids reproduces the text.
    """
    bpe = ByteBpe(spark, read_rank_file(tokenizer_path(RANK_FILE)))
    round_trip_df = ensure_min_partitions(docs.select("doc_id", "text")).withColumn(
        "trip", bpe.round_trip("text")
    )
    return round_trip_df.select(
        "doc_id",
        F.col("trip.ids").alias("token_ids"),
        F.size("trip.ids").cast("bigint").alias("n_tokens"),
        (F.col("trip.decoded") == sanitize_text("text").cast("binary")).alias(
            "round_trip"
        ),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_junk),
    ("near_duplicates", drop_copies),
    ("decontamination", drop_contaminated),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents and return a DataFrame that reads the final output.

    Each stage writes Parquet to a subdirectory named after it, which the next stage reads.
    ``output_dir`` should be a new directory and defaults to one in the session's shared directory.
    """
    output_dir = output_dir or make_scratch_path(spark, "corpus")
    docs = read_full_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


def _read_training_tables(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_full_table(spark, sf_dir, "documents"), read_full_table(
        spark, sf_dir, "labels"
    )
