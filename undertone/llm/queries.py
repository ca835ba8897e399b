"""Queries that run each operator on its full input table, as functions of ``(spark, data_dir)``."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from undertone.llm.byte_bpe import ByteBpe, read_rank_file
from undertone.llm.capture_index import find_captures_by_url, write_capture_index
from undertone.llm.chat import audit_chats, format_chats
from undertone.llm.curve_search import nearest_neighbors
from undertone.llm.decontamination import find_leaks
from undertone.llm.examples import is_held_out
from undertone.llm.filters import QualityFilter, ToxicityFilter
from undertone.llm.licenses import known_licenses, scan_licenses
from undertone.llm.manifest import write_manifest
from undertone.llm.multiproof import audit, proof_digest
from undertone.llm.near_duplicates import near_duplicate_classes
from undertone.llm.spelling import VariantRule, group_spellings, extract_letter_runs
from undertone.llm.substring_dedup import remove_duplicate_substrings
from undertone.llm.token_counts import count_tokens, read_merge_rules
from undertone.llm.warc import read_records, write_warc
from undertone.operators.partitioning import ensure_min_partitions
from undertone.sources.tables import get_table_path
from undertone.sources.workspace import make_scratch_path

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
MERGE_FILE = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048


def read_full_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with all of its columns."""
    return spark.read.parquet(get_table_path(data_dir, name))


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path to a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(
        read_full_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def _with_held_out_flag(scores: DataFrame) -> DataFrame:
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token IDs and decoded text."""
    bpe = ByteBpe(spark, read_rank_file(tokenizer_path(RANK_FILE)))
    round_trips = _read_documents(spark, data_dir).select(
        "doc_id", bpe.round_trip("text").alias("trip")
    )
    return round_trips.selectExpr(
        "doc_id",
        "bigint(size(trip.ids)) AS n_tokens",
        "sha2(array_join(trip.ids, ','), 256) AS ids_sha256",
        "sha2(trip.decoded, 256) AS decoded_sha256",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag those held out from training."""
    tables = (
        read_full_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return _with_held_out_flag(
        ToxicityFilter.train(*tables).scores(_read_documents(spark, data_dir))
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match known licenses against each whole document and against its parts."""
    return scan_licenses(
        read_full_table(spark, data_dir, "documents"), known_licenses(spark)
    )


def chat_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation's turns and loss mask, as parsed from its formatted text."""
    turns = read_full_table(spark, data_dir, "conversations")
    return audit_chats(format_chats(turns, turns_per_part=None))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each benchmark item to documents containing at least 80% of its five-word shingles."""
    return find_leaks(
        _read_documents(spark, data_dir), read_full_table(spark, data_dir, "benchmark")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for quality and flag those held out from training."""
    tables = (
        read_full_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return _with_held_out_flag(
        QualityFilter.train(*tables).scores(_read_documents(spark, data_dir))
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive and index all pages, then look up every URL and read its records back."""
    pages = read_full_table(spark, data_dir, "pages")
    archive_dir = make_scratch_path(spark, "archive")
    write_capture_index(write_warc(pages, archive_dir), archive_dir)
    return read_records(find_captures_by_url(pages, archive_dir), archive_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag documents over the 2,048-token context limit."""
    n_tokens = count_tokens(spark, "text", read_merge_rules(tokenizer_path(MERGE_FILE)))
    n_bytes = F.expr("coalesce(octet_length(text), 0L) AS n_bytes")
    counts = _read_documents(spark, data_dir).select(
        "doc_id", n_bytes, n_tokens.alias("n_tokens")
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near duplicates and flag the document to keep in each cluster."""
    return near_duplicate_classes(read_full_table(spark, data_dir, "documents"))


def embedding_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbors of each embedding whose ID is divisible by 100."""
    embeddings = read_full_table(spark, data_dir, "embeddings")
    return nearest_neighbors(embeddings, embeddings.filter("vec_id % 100 = 0"))


def manifest_audit(
    spark: SparkSession, data_dir: str, replica: DataFrame | None = None
) -> DataFrame:
    """Write a document manifest and verify each row of ``replica`` (default: the source table)."""
    documents = read_full_table(spark, data_dir, "documents")
    manifest = write_manifest(documents, make_scratch_path(spark, "manifest"))
    audit_results = audit(manifest, documents if replica is None else replica)
    with_digests = audit_results.withColumn("proof", proof_digest("proof"))
    return with_digests.withColumnRenamed("proof", "proof_sha256")


def deduplicated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word spans seen in earlier documents and return word counts and text digests."""
    deduplicated = remove_duplicate_substrings(
        read_full_table(spark, data_dir, "documents")
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each word that meets the length and count thresholds to its dominant spelling, if any."""
    return group_spellings(
        extract_letter_runs(_read_documents(spark, data_dir), VariantRule.min_length)
    )
