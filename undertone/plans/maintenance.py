"""Incremental maintenance of stored results, without reprocessing the full corpus.

Each document is versioned by ``changed_at`` and ``update_id``, so stale or duplicate updates are
detected and have no effect.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from undertone.defaults import MAX_TERMS
from undertone.operators.corpus import (
    with_null_version_columns,
    drop_short_docs,
    has_min_terms,
    latest_versions,
    updated_ids,
    with_terms,
)
from undertone.operators.model import ConceptSpace
from undertone.operators.vocabulary import (
    negate_statistics,
    select_vocabulary,
    sum_statistics,
    term_statistics,
)
from undertone.sources.folders import Folder
from undertone.sources.increments import IncrementalTables, TableSpec
from undertone.sources.workspace import materialize

SNAPSHOT_INTERVAL = 16


def _versioned_table(columns_ddl: str) -> TableSpec:
    schema = f"doc_id bigint, {columns_ddl}, changed_at timestamp, update_id bigint"
    return TableSpec(schema, latest_versions, SNAPSHOT_INTERVAL, key="doc_id")


CORPUS_TABLE = _versioned_table("label string, text string")
INDEX_TABLE = _versioned_table("label string, embedding array<double>")
STATISTICS_TABLE = TableSpec(
    "term string, total_count bigint, doc_freq bigint",
    sum_statistics,
    SNAPSHOT_INTERVAL,
)


def _line_statistics(lines: DataFrame) -> DataFrame:
    return term_statistics(drop_short_docs(with_terms(lines)))


class StoredStatistics:
    """Incrementally maintained term statistics, stored with their source texts.

    Terms beyond the vocabulary limit are also kept, because an update can move them into the
    vocabulary.
    """

    def __init__(self, spark: SparkSession, path: str):
        tables = {"corpus": CORPUS_TABLE, "statistics": STATISTICS_TABLE}
        self._store = IncrementalTables(spark, path, tables)

    def initialize(self, lines: DataFrame) -> None:
        """Store the initial corpus and its statistics. No-op if already initialized."""
        if not self._store.n_batches():
            self._store.append(
                {
                    "corpus": with_null_version_columns(lines),
                    "statistics": _line_statistics(lines),
                }
            )

    def apply(self, updates: DataFrame) -> None:
        """Add the term counts of the new texts and subtract those of the texts they replace."""
        affected_docs = self._store.read("corpus").join(
            updated_ids(updates), "doc_id", "left_semi"
        )
        stored_versions = affected_docs.selectExpr(
            "doc_id", "text AS old_text", "struct(changed_at, update_id) AS old_version"
        )
        is_newer = "old_version IS NULL OR struct(changed_at, update_id) > old_version"
        incoming = latest_versions(updates).join(stored_versions, "doc_id", "left")
        changes = materialize(incoming.filter(is_newer))
        added = _line_statistics(changes)
        removed = negate_statistics(
            _line_statistics(changes.selectExpr("old_text AS text"))
        )
        self._store.append(
            {
                "corpus": changes.drop("old_text", "old_version"),
                "statistics": sum_statistics(added.unionByName(removed)),
            }
        )

    def vocabulary(self, max_terms: int = MAX_TERMS) -> DataFrame:
        """Return a snapshot of the current vocabulary, unaffected by later updates."""
        return select_vocabulary(self._store.read("statistics"), max_terms)


class StoredIndex:
    """Incrementally maintained document embeddings in a fixed concept space.

    Embeddings from different spaces are not comparable, so opening an index with a different space
    raises ``ValueError``.
    """

    def __init__(self, space: ConceptSpace, path: str):
        folder = Folder(space.spark, path)
        space_dir = f"space={space.fingerprint}"
        if set(folder.names()) - {space_dir}:
            raise ValueError(f"{path} is not an index of this model version.")
        self._space = space
        self._store = IncrementalTables(
            space.spark, (folder / space_dir).path, {"documents": INDEX_TABLE}
        )

    def initialize(self, lines: DataFrame) -> None:
        """Store the embeddings of the initial corpus. No-op if already initialized."""
        if not self._store.n_batches():
            self._upsert(with_null_version_columns(lines))

    def apply(self, updates: DataFrame) -> None:
        """Embed the changed documents and upsert them into the index."""
        self._upsert(latest_versions(updates))

    def documents(self) -> DataFrame:
        """Return ``doc_id``, ``label`` and ``embedding``, for use as a model's documents."""
        current = self._store.read("documents").filter("embedding IS NOT NULL")
        return current.select("doc_id", "label", "embedding")

    def _upsert(self, versions: DataFrame) -> None:
        # Texts that are too short leave a tombstone (null embedding) to block stale updates.
        embedded = self._space.embed(with_terms(versions))
        rows = embedded.withColumn(
            "embedding", F.when(has_min_terms(), F.col("embedding"))
        )
        self._store.append({"documents": rows.drop("terms")})
