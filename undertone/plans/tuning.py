"""Hyperparameter tuning jobs for cleaned line files or raw comment files."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from undertone.operators.cleaning import extract_terms
from undertone.operators.corpus import assign_doc_ids, with_terms
from undertone.operators.partitioning import run_concurrently, ensure_min_partitions
from undertone.operators.tuning import rank_grid, tune_grid
from undertone.sources.folders import Folder
from undertone.sources.lexicons import Lexicons
from undertone.sources.tables import fingerprint, overwrite_table
from undertone.sources.text_files import explode_file_lines, read_labeled_files

HAND_OFF_SCHEMA = "doc_id bigint, text string, corpus string, label string"


def tune_from_line_files(
    spark: SparkSession,
    train_files: Iterable[tuple[str, str]],
    test_files: Iterable[tuple[str, str]],
    **settings,
) -> DataFrame:
    """Run a grid search on cleaned text files and return the ranked results.

    Files are given as ``(label, path)`` pairs. ``settings`` are passed to
    :func:`undertone.operators.tuning.tune_grid`.
    """
    train = assign_doc_ids(read_labeled_files(spark, train_files))
    test = read_labeled_files(spark, test_files)
    return rank_grid(tune_grid(with_terms(train), with_terms(test), **settings))


def build_train_test_lines(files: DataFrame) -> DataFrame:
    """Return the train and test lines with a ``doc_id`` that increases by file and line number.

    The id is derived from ``file_id`` and ``line_no`` without a global sort. Lines are sorted and
    materialized only if that pair is not a unique key or cannot be packed into 64 bits.
    """
    files = files.filter("corpus IN ('train', 'test')")
    is_unique, min_id, max_id, max_lines = files.selectExpr(
        "count(DISTINCT file_id) = count(*)",
        "min(file_id)",
        "max(file_id)",
        "coalesce(max(octet_length(content)), 0)",
    ).first()
    if (
        is_unique
        and isinstance(min_id, int)
        and (max_id - min_id + 1) * max_lines < 2**63
    ):
        doc_id = f"(file_id - {min_id}L) * {max_lines} + line_no AS doc_id"
        lines = explode_file_lines(ensure_min_partitions(files)).selectExpr("*", doc_id)
    else:
        lines = assign_doc_ids(explode_file_lines(files), "file_id", "line_no")
    return lines.select("doc_id", "corpus", "label", "text")


def tune_from_raw_files(
    files: DataFrame, lexicons: Lexicons, hand_off: str, **settings
) -> DataFrame:
    """Clean raw comment files, stage them in ``hand_off`` and return ranked grid search results.

    Completed staging data from the same files and lexicons is reused, so an interrupted run resumes
    without cleaning again. Staging data from different inputs raises ``ValueError``. It is stored
    as Parquet rather than text to preserve the ids that break ties between neighbours.
    """
    spark = files.sparkSession
    staging_dir = Folder(spark, hand_off)
    table_path = (staging_dir / "lines").path
    sources = {"files": files, **lexicons.tables()}
    fingerprints = dict(
        zip(sources, run_concurrently(spark, fingerprint, sources.values()))
    )
    if not staging_dir.is_complete():
        cleaned = extract_terms(
            build_train_test_lines(files), lexicons, redeliveries=False
        )
        text_df = cleaned.selectExpr(
            "doc_id", "array_join(terms, ' ') AS text", "corpus", "label"
        )
        overwrite_table(text_df, table_path, "corpus", "label")
        staging_dir.mark_complete(fingerprints)
    elif changed := [
        name for name, _ in fingerprints.items() - staging_dir.facts().items()
    ]:
        raise ValueError(
            f"{hand_off} was made from other {', '.join(sorted(changed))}."
        )

    # Spark reads an empty-string partition value back as null, so restore empty labels.
    lines = with_terms(
        spark.read.schema(HAND_OFF_SCHEMA).parquet(table_path).fillna("", "label")
    )
    train = lines.filter("corpus = 'train'")
    test = lines.filter("corpus = 'test'")
    return rank_grid(tune_grid(train, test, **settings))
