"""Base class for streaming jobs that write micro-batches to incremental tables exactly once."""

import uuid
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from undertone.operators.model import LsaModel
from undertone.sources.increments import IncrementalTables, TableSpec
from undertone.sources.models import load_model, resolve_model_version
from undertone.sources.workspace import is_local_mode

# Deduplication state never expires, so store it on disk with RocksDB rather than on the heap.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming job that maintains incremental tables under ``path``.

    The checkpoint is stored alongside the tables. On restart, Spark replays the unfinished batch
    with the same batch id, and the write is skipped if it was already committed. Other inputs are
    *pinned* under the same path on the first run, so restarts do not change the results.
    """

    # Number of batches committed to the tables before the first micro-batch.
    initial_batches = 0

    def __init__(self, spark: SparkSession, path: str, tables: Mapping[str, TableSpec]):
        self.store = IncrementalTables(spark, path, tables)

    def pin_table(self, name: str, df: DataFrame) -> DataFrame:
        """Snapshot ``df`` under ``name`` on the first run and return that snapshot on every run."""
        folder = self.store.folder / "_pinned" / name
        if not folder.is_complete():
            attempt_id = uuid.uuid4().hex
            df.write.parquet((folder / attempt_id).path)
            folder.mark_complete({"attempt": attempt_id})
        snapshot_folder = folder / folder.facts()["attempt"]
        return df.sparkSession.read.schema(df.schema).parquet(snapshot_folder.path)

    def pin_model(self, model_path: str, **settings) -> LsaModel:
        """Load the model version that ``model_path`` resolved to on the first run.

        Raises ``ValueError`` if that version has been overwritten or ``settings`` have changed.
        """
        folder = self.store.folder / "_pinned" / "model"
        pinned_metadata = folder.facts() if folder.is_complete() else None
        version_path = (
            pinned_metadata["version"]
            if pinned_metadata
            else resolve_model_version(folder.spark, model_path).path
        )
        model = load_model(folder.spark, version_path)
        metadata = {
            "version": version_path,
            "fingerprint": model.space.fingerprint,
            **settings,
        }
        if pinned_metadata is None:
            folder.mark_complete(metadata)
        elif pinned_metadata != metadata:
            raise ValueError(
                f"{self.store.folder.path} was started with {pinned_metadata}, not {metadata}."
            )
        return model

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def changes(self, batch_df: DataFrame) -> Mapping[str, DataFrame]:
        """Return the rows to append to each table for one micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result as of the last committed batch. Safe to read while the query runs."""

    def start(self, stream_df: DataFrame, **trigger_options) -> StreamingQuery:
        """Start or resume the query, passing any options to ``DataStreamWriter.trigger``."""
        writer = self.prepare(stream_df).writeStream.foreachBatch(self._store_batch)
        writer = writer.option(
            "checkpointLocation", (self.store.folder / "_stream").path
        )
        with _apply_stream_defaults(stream_df.sparkSession):
            return (
                writer.trigger(**trigger_options) if trigger_options else writer
            ).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start(stream_df, availableNow=True).awaitTermination()
        return self.result()

    def _store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            # Evaluate the batch even if it is already committed, so the state store is updated.
            batch_df.count()
            if self.initial_batches + batch_id >= self.store.n_batches():
                self.store.append(self.changes(batch_df))
        finally:
            batch_df.unpersist()


@contextmanager
def _apply_stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset keys. A query copies the session config at startup."""
    defaults = dict(STATE_STORE_CONFIG)
    if is_local_mode(spark):
        # Stateful queries cannot coalesce small partitions, and local mode has a fixed core count.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
