"""Upsert a stream of updates into the training corpus."""

from pyspark.sql import DataFrame

from undertone.operators.corpus import with_null_version_columns, latest_versions
from undertone.plans.maintenance import CORPUS_TABLE
from undertone.streaming.job import StreamJob


class UpsertCorpus(StreamJob):
    """Seed the corpus table with ``lines`` and upsert the latest version of each document.

    Updates are ordered by version, not arrival time, so late and duplicate updates need no
    streaming state.
    """

    initial_batches = 1

    def __init__(self, path: str, lines: DataFrame):
        super().__init__(lines.sparkSession, path, {"corpus": CORPUS_TABLE})
        if not self.store.n_batches():
            self.store.append({"corpus": with_null_version_columns(lines)})

    def changes(self, batch_df: DataFrame) -> dict[str, DataFrame]:
        return {"corpus": latest_versions(batch_df)}

    def result(self) -> DataFrame:
        return self.store.read("corpus").select("doc_id", "label", "text", "update_id")
