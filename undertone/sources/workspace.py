"""Store intermediate results in the cluster's shared directory so they survive executor loss."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from itertools import count

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from undertone.sources.folders import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_setup_lock = threading.Lock()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            if not configured_dir and not is_local_mode(spark):
                raise ValueError(
                    f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
                )
            sc.setCheckpointDir(configured_dir or _create_temp_dir())
    return configured_dir or sc.getCheckpointDir()


def _create_temp_dir() -> str:
    """Create a local temporary directory that is deleted at process exit."""
    temp_dir = tempfile.mkdtemp(prefix="undertone-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly evaluate ``df`` once into a reliable checkpoint.

    Regardless of session config, the checkpoint files are deleted once they are no longer
    referenced, or at process exit.
    """
    get_shared_dir(df.sparkSession)
    checkpoint_df = df.checkpoint()
    rdd = _get_checkpoint_rdd(checkpoint_df)
    cleaner = df.sparkSession._jsc.sc().cleaner()
    if cleaner.isDefined():
        cleaner.get().registerRDDCheckpointDataForCleanup(rdd, rdd.id())
    _checkpoint_registry.add(_get_checkpoint_folder(checkpoint_df))
    return checkpoint_df


def _get_checkpoint_rdd(checkpoint_df: DataFrame):
    return checkpoint_df._jdf.queryExecution().analyzed().rdd()


def _get_checkpoint_folder(checkpoint_df: DataFrame) -> Folder:
    return Folder(
        checkpoint_df.sparkSession,
        _get_checkpoint_rdd(checkpoint_df).getCheckpointFile().get(),
    )


def _delete_checkpoint_files(folder: Folder) -> None:
    file_system, hadoop_path = folder.resolve()
    file_system.delete(hadoop_path, True)


class _CheckpointRegistry:
    """Track checkpoints created by this process that may still need cleanup."""

    def __init__(self):
        self._folders = []
        self._limit = 1024
        self._lock = threading.Lock()

    def add(self, folder: Folder) -> None:
        with self._lock:
            self._folders.append(folder)
            if len(self._folders) > self._limit:
                self._folders = [entry for entry in self._folders if entry.exists()]
                self._limit = 1024 + 2 * len(self._folders)

    def remove_all(self) -> None:
        with suppress(Py4JError, OSError):
            while self._folders:
                _delete_checkpoint_files(self._folders.pop())


_checkpoint_registry = _CheckpointRegistry()
atexit.register(_checkpoint_registry.remove_all)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as each query ends instead of waiting for garbage collection."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_KEY)
    spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_KEY, previous_value)


class ScratchTables:
    """Context manager that stores a job's intermediate results in the shared directory.

    They are deleted on exit, so a result needed after the block must be materialized inside it.
    """

    def __init__(self, spark: SparkSession, prefix: str):
        self._folder = Folder(spark, make_scratch_path(spark, prefix))
        self._numbers = count()
        self._checkpoints: set[DataFrame] = set()

    def __enter__(self) -> "ScratchTables":
        return self

    def __exit__(self, *exc_info) -> None:
        _delete_checkpoint_files(self._folder)
        self.release(*self._checkpoints)

    def keep(self, df: DataFrame) -> DataFrame:
        """Eagerly evaluate ``df`` once into a temporary Parquet table and read it back.

        The table has size statistics and supports column pruning. Spark can therefore broadcast it
        if it is small, and otherwise apply skew join optimization.
        """
        path = (self._folder / f"table-{next(self._numbers)}").path
        df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def checkpoint(self, df: DataFrame) -> DataFrame:
        """Like :func:`materialize`, but scoped to this block. Preserves partitioning."""
        checkpoint_df = materialize(df)
        self._checkpoints.add(checkpoint_df)
        return checkpoint_df

    def release(self, *checkpoint_dfs: DataFrame) -> None:
        """Delete the given checkpoints from this block immediately."""
        for checkpoint_df in checkpoint_dfs:
            _delete_checkpoint_files(_get_checkpoint_folder(self.retain(checkpoint_df)))

    def retain(self, checkpoint_df: DataFrame) -> DataFrame:
        """Exclude one of this block's checkpoints from cleanup when the block exits."""
        self._checkpoints.remove(checkpoint_df)
        return checkpoint_df
