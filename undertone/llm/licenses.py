"""Detect licenses by hashing canonicalized text, using only built-in SQL functions.

The digest of each canonicalized document is joined against the digests of known licenses. Its
blocks, paragraphs and lines are matched the same way, to detect headers in source code and notices
in prose.
"""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from undertone.llm.canonical_text import (
    BLOCK_DELIMITER,
    canonicalize_text,
    strip_delimiters,
)
from undertone.llm.license_texts import get_license_variants
from undertone.operators.joins import broadcast_if_small

# Delimiters for blocks, paragraphs and lines, respectively.
SEGMENT_DELIMITERS = (BLOCK_DELIMITER, "\n\n", "\n")


def known_licenses(spark: SparkSession) -> DataFrame:
    """Return ``license`` and ``text`` for each built-in license variant."""
    variants = F.from_json(
        F.lit(json.dumps(get_license_variants())), "map<string, array<string>>"
    )
    licenses = spark.sql("SELECT 1").select(
        F.explode(variants).alias("license", "texts")
    )
    return licenses.select("license", F.explode("texts").alias("text"))


def read_license_files(spark: SparkSession, directory: str) -> DataFrame:
    """Read ``license`` and ``text`` from ``<identifier>.txt`` files (SPDX License List layout)."""
    files = spark.read.text(directory, wholetext=True, pathGlobFilter="*.txt")
    file_name = F.url_decode(
        F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    )
    license_id = F.regexp_replace(file_name, r"\.txt$", "").alias("license")
    return files.select(license_id, F.col("value").alias("text"))


def scan_licenses(documents: DataFrame, licenses: DataFrame) -> DataFrame:
    """Match each document's full text and segments against known licenses.

    A segment match says nothing about the rest of the document. For example, a license with an
    added restriction has a null ``license``.

    Null text is treated as empty, text without letters or numbers never matches, and long texts are
    not truncated. Rows are deduplicated by ID and canonical text, and a null ID is treated like any
    other ID. If two licenses share a variant, ``license`` is the one that sorts first. Empty input
    gives empty output, and other columns are ignored.

    Args:
        documents: DataFrame with ``doc_id`` and ``text``.
        licenses: DataFrame with ``license`` and ``text`` for each variant. The digests are
            broadcast if their measured size is small enough; otherwise a shuffle join is used.

    Returns:
        One row per document with ``doc_id``; ``canonical_sha256`` of the full text; ``license``, if
        the full text matches one; and the sorted ``part_licenses`` matched by its blocks,
        paragraphs and lines.
    """
    variants = licenses.select(
        "license", _digest(canonicalize_text("text")).alias("digest")
    )
    license_digests = variants.filter(F.col("digest") != _digest(F.lit("")))

    canonical = documents.select("doc_id", canonicalize_text("text").alias("form"))
    hashed = canonical.select("*", _digest(F.col("form")).alias("canonical_sha256"))
    splits = F.concat(*(F.split("form", delimiter) for delimiter in SEGMENT_DELIMITERS))
    segments = F.array_except(splits, F.array("form", F.lit("")))
    all_digests = F.concat(F.array("canonical_sha256"), F.transform(segments, _digest))
    segment_digests = hashed.select(
        "doc_id", "canonical_sha256", F.posexplode(all_digests).alias("part", "digest")
    )
    joined = segment_digests.join(broadcast_if_small(license_digests), "digest", "left")
    filtered = joined.filter("part = 0 OR license IS NOT NULL")
    return filtered.groupBy("doc_id", "canonical_sha256").agg(
        F.expr("min(license) FILTER (WHERE part = 0) AS license"),
        F.expr("sort_array(collect_set(license)) AS part_licenses"),
    )


def _digest(canonical: Column) -> Column:
    return F.sha2(strip_delimiters(canonical), 256)
