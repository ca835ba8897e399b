"""Crash-safe Parquet tables that are written incrementally in batches.

Batch ``n`` writes ``<path>/<table>/batch=n`` for each table, followed by one commit marker. Readers
see only committed batches, so writes are atomic across tables and batch retries are idempotent.

Reads scan few directories regardless of the batch count. Tables with a ``combine`` function write
snapshots. Append-only tables use tiered compaction: every 16 batches are copied into one run under
``_runs``, every 16 such runs into a larger run, and so on.
"""

import uuid
from bisect import bisect_left
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from undertone.operators.partitioning import run_concurrently
from undertone.sources.folders import Folder

RUNS_PER_MERGE = 16


@dataclass(frozen=True)
class TableSpec:
    """Schema and merge strategy of an incremental table.

    Attributes:
        schema: the table schema as a DDL string.
        combine: merges rows from several batches into the current state. If unset, the table is
            append-only.
        snapshot_every: the interval, in batches, at which a full snapshot is written instead of a
            delta. Use 1 for small tables and a higher value to rewrite large tables less often.
        key: a non-null column that ``combine`` groups by. If set, snapshot rows whose keys appear
            in no later batch are read without a shuffle.
    """

    schema: str
    combine: Callable[[DataFrame], DataFrame] | None = None
    snapshot_every: int = 1
    key: str | None = None


class IncrementalTables:
    """Incremental tables stored under one ``path``. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, path: str, tables: Mapping[str, TableSpec]):
        self.folder = Folder(spark, path)
        self._spark = spark
        self._tables = tables
        self._known_batches = 0

    def n_batches(self) -> int:
        """Return the number of committed batches, which is also the next batch ID."""

        def is_uncommitted(batch_id: int) -> bool:
            return not self._marker(batch_id).is_complete()

        # Committed batch IDs are contiguous, so exponential search finds the end in few lookups.
        low, step = self._known_batches, 0
        while not is_uncommitted(low + step):
            step = 2 * step + 1
        self._known_batches = bisect_left(
            range(low + step), True, low, key=is_uncommitted
        )
        return self._known_batches

    def read(self, name: str) -> DataFrame:
        """Read the latest committed state of a table."""
        return self._with_changes(name, None)

    def append(self, changes: Mapping[str, DataFrame]) -> None:
        """Commit one batch to every table. Rows within the batch must already be combined."""
        batch_id = self.n_batches()
        batch_run = range(batch_id, batch_id + 1)
        attempt_id = uuid.uuid4().hex

        def write_table(name: str) -> None:
            spec, df = self._tables[name], changes[name]
            if spec.combine and batch_id > 0 and batch_id % spec.snapshot_every == 0:
                df = self._with_changes(name, df)
            # Any existing files must come from an uncommitted attempt at this same batch.
            Folder(self._spark, self._part(name, batch_run)).supersede()
            df.write.mode("append").parquet(self._part(name, batch_run))
            if (
                spec.combine is None
                and len(compacted_run := _runs(batch_id + 1)[-1]) > 1
            ):
                source_runs = [
                    run for run in _runs(batch_id) if run.start >= compacted_run.start
                ]
                self._scan(name, [*source_runs, batch_run]).write.parquet(
                    self._part(name, compacted_run, attempt_id)
                )

        run_concurrently(self._spark, write_table, self._tables)
        self._marker(batch_id).mark_complete({"attempt": attempt_id})

    def _with_changes(self, name: str, changes: DataFrame | None) -> DataFrame:
        """Merge the latest snapshot with subsequent batches and any pending ``changes``."""
        spec, end = self._tables[name], self.n_batches()
        if spec.combine is None or end == 0:
            return self._scan(name, _runs(end))
        start = end - 1 - (end - 1) % spec.snapshot_every
        snapshot_run, *delta_runs = (
            range(batch_id, batch_id + 1) for batch_id in range(start, end)
        )
        snapshot = self._scan(name, [snapshot_run])
        if delta_runs:
            deltas = self._scan(name, delta_runs)
            changes = deltas if changes is None else deltas.unionByName(changes)
        if changes is None:
            return snapshot
        if spec.key is None:
            return spec.combine(snapshot.unionByName(changes))
        changed_keys = changes.select(spec.key).distinct()
        affected_rows = snapshot.join(changed_keys, spec.key, "left_semi")
        merged_rows = spec.combine(affected_rows.unionByName(changes))
        return snapshot.join(changed_keys, spec.key, "left_anti").unionByName(
            merged_rows
        )

    def _scan(self, name: str, runs: list[range]) -> DataFrame:
        paths = [self._part(name, run) for run in runs]
        return self._spark.read.schema(self._tables[name].schema).parquet(*paths)

    def _part(self, name: str, run: range, attempt_id: str | None = None) -> str:
        """Return the path of a single batch or a compacted run.

        For a compacted run, ``attempt_id`` defaults to the attempt that committed its last batch.
        """
        if len(run) == 1:
            return (self.folder / name / f"batch={run[0]}").path
        attempt_id = attempt_id or self._marker(run[-1]).facts()["attempt"]
        return (self.folder / name / "_runs" / attempt_id / f"{run[0]}-{run[-1]}").path

    def _marker(self, batch_id: int) -> Folder:
        return self.folder / "_batches" / str(batch_id)


def _runs(n_batches: int) -> list[range]:
    """Return the ordered runs (batch ID ranges) of an append-only table after ``n_batches``."""
    runs, end, size = [], n_batches, 1
    while end:
        while end % (size * RUNS_PER_MERGE):
            runs.append(range(end - size, end))
            end -= size
        size *= RUNS_PER_MERGE
    return runs[::-1]
