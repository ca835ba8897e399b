"""Versioned model storage, with three Parquet tables per version.

``terms`` stores the vocabulary with IDF and ``V``, ``concepts`` the singular values, and
``documents`` the labeled rows of ``US``. Versions are immutable, so readers keep using the previous
one until a new save is complete. Each version's completion marker records its hyperparameters.
"""

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from undertone.defaults import MAX_TERMS
from undertone.kernels.arrays import to_matrix
from undertone.operators.model import (
    CONCEPT_SCHEMA,
    TERM_SCHEMA,
    ConceptSpace,
    LsaModel,
)
from undertone.operators.partitioning import run_concurrently
from undertone.operators.tfidf import Vectorizer
from undertone.sources.folders import Folder

DOCUMENT_SCHEMA = "doc_id bigint, label string, embedding array<double>"
VERSION_PREFIX = "version="


def save_model(
    model: LsaModel, path: str, rank: int | None = None, max_terms: int = MAX_TERMS
) -> None:
    """Save the model as the next version under ``path``, with its requested hyperparameters."""
    root = Folder(model.space.spark, path)
    version_dir = root / f"{VERSION_PREFIX}{max(_list_versions(root), default=0) + 1}"
    tables = {
        "terms": model.space.terms(),
        "concepts": model.space.concepts().coalesce(1),
        "documents": model.documents.select("doc_id", "label", "embedding"),
    }

    def write_table(name: str) -> None:
        tables[name].write.parquet((version_dir / name).path)

    run_concurrently(root.spark, write_table, tables)
    version_dir.mark_complete(
        {"rank": rank or model.space.rank, "max_terms": max_terms}
    )


def resolve_model_version(spark: SparkSession, path: str) -> Folder:
    """Return the version directory at ``path``, or the latest complete version under it."""
    root = Folder(spark, path)
    newest_first = [
        root / f"{VERSION_PREFIX}{n}"
        for n in sorted(_list_versions(root), reverse=True)
    ]
    version_dir = next(
        (folder for folder in (root, *newest_first) if folder.is_complete()), None
    )
    if version_dir is None:
        raise FileNotFoundError(f"No complete model under {path}.")
    return version_dir


def load_model(spark: SparkSession, path: str) -> LsaModel:
    """Load the version selected by :func:`resolve_model_version`. Documents are read lazily."""
    version_dir = resolve_model_version(spark, path)

    def read_model_table(name: str, schema: str) -> DataFrame:
        return spark.read.schema(schema).parquet((version_dir / name).path)

    terms = read_model_table("terms", TERM_SCHEMA).toArrow().sort_by("term_id")
    concepts = read_model_table("concepts", CONCEPT_SCHEMA).toArrow().sort_by("concept")
    space = ConceptSpace(
        Vectorizer(spark, terms.drop_columns("v")),
        factors=np.ascontiguousarray(to_matrix(terms["v"], len(concepts)).T),
        sigma=concepts["sigma"].to_numpy(),
        energy_share=concepts["energy_share"].to_numpy(),
    )
    return LsaModel(space, read_model_table("documents", DOCUMENT_SCHEMA))


def _list_versions(root: Folder) -> list[int]:
    names = [name for name in root.names() if name.startswith(VERSION_PREFIX)]
    return [int(name.removeprefix(VERSION_PREFIX)) for name in names]
