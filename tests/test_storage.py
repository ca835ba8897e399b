"""Tests for document IDs, model persistence, incremental tables and the shared directory."""

import subprocess
import sys
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.comparison import assert_matches_sql, assert_same_rows, collect_rows
from tests.expected import Expected
from tests.made_up import generate_synthetic_tables
from undertone.operators.concepts import explode_by_concept
from undertone.operators.model import LsaModel
from undertone.plans.maintenance import StoredIndex, StoredStatistics
from undertone.queries import corpus, inputs, updates_sql
from undertone.sources.folders import Folder
from undertone.sources.increments import IncrementalTables, TableSpec
from undertone.sources.models import load_model, save_model
from undertone.sources.tables import read_table, overwrite_table
from undertone.sources.workspace import (
    ScratchTables,
    materialize,
    make_scratch_path,
    get_shared_dir,
)


@pytest.fixture(scope="module")
def model(spark, data_dir):
    return inputs.fitted_model(spark, data_dir)


def test_reads_every_line_with_unique_stable_id(spark, data_dir):
    df = corpus.read_labeled_lines(spark, data_dir)
    expected = [
        (file_id, line_no, corpus_name, label, text)
        for file_id, corpus_name, label, content in generate_synthetic_tables()[
            "comment_files"
        ]
        for line_no, text in enumerate(brute_force.split_lines(content), 1)
    ]
    assert_same_rows(df.drop("doc_id"), expected)
    assert len(set(collect_rows(df.select("doc_id")))) == len(expected)
    assert set(collect_rows(df.filter("line_no > 3").repartition(3))) < set(
        collect_rows(df)
    )


def test_doc_ids_increase_in_file_and_line_order(spark, data_dir):
    ids = [
        row[-1] for row in sorted(collect_rows(corpus.assign_doc_ids(spark, data_dir)))
    ]
    assert ids == sorted(set(ids))


def test_failed_save_keeps_previous_model_version_active(spark, model, tmp_path):
    path = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        load_model(spark, path)
    save_model(model.truncated(2), path)

    failing_df = model.documents.withColumn(
        "label", F.raise_error("disk full").cast("string")
    )
    with pytest.raises(Exception, match="disk full"):
        save_model(LsaModel(model.space, failing_df), path)
    assert load_model(spark, path).space.rank == 2

    save_model(model.truncated(3), path)
    assert load_model(spark, path).space.rank == 3
    assert load_model(spark, f"{path}/version=1").space.rank == 2


def make_update_batches(spark, data_dir):
    """Return two overlapping, out-of-order update batches followed by a full replay."""
    updates_df = read_table(spark, data_dir, "train_updates")
    return (
        updates_df.filter("update_id >= 20"),
        updates_df.filter("update_id < 30"),
        updates_df,
    )


def test_stored_statistics_ignore_duplicate_and_stale_updates(
    spark, data_dir, tmp_path
):
    for updates_df in make_update_batches(spark, data_dir):
        statistics = StoredStatistics(spark, str(tmp_path))
        statistics.initialize(read_table(spark, data_dir, "train_lines"))
        statistics.apply(updates_df)
    rebuild_sql = (
        f"SELECT * EXCLUDE previous_term_id FROM ({updates_sql.REFRESH_VOCABULARY})"
    )
    assert_matches_sql(statistics.vocabulary(), rebuild_sql, data_dir)
    assert_matches_sql(
        statistics.vocabulary(40), f"{rebuild_sql} WHERE term_id < 40", data_dir
    )


def test_stored_index_ignores_duplicate_and_stale_updates(
    spark, data_dir, model, tmp_path
):
    for updates_df in make_update_batches(spark, data_dir):
        index = StoredIndex(model.space, str(tmp_path))
        index.initialize(read_table(spark, data_dir, "train_lines"))
        index.apply(updates_df)
    entries_df = explode_by_concept(index.documents(), "embedding")
    expected = Expected(data_dir).upsert_doc_index()
    assert_same_rows(
        entries_df.select("doc_id", "concept", "label", "embedding"), expected
    )


def test_stored_index_rejects_mismatched_concept_space(
    spark, data_dir, model, tmp_path
):
    StoredIndex(model.space, str(tmp_path)).initialize(
        read_table(spark, data_dir, "train_lines")
    )
    with pytest.raises(ValueError, match="not an index of this model"):
        StoredIndex(model.space.truncated(5), str(tmp_path))


@pytest.mark.parametrize("key", [None, "id"])
def test_snapshots_limit_batches_merged_on_read(spark, tmp_path, key):
    def sum_by_id(df):
        return df.groupBy("id").sum("n").toDF("id", "n")

    store = IncrementalTables(
        spark, str(tmp_path), {"t": TableSpec("id long, n long", sum_by_id, 3, key)}
    )
    for batch_id in range(8):
        store.append(
            {"t": spark.range(batch_id, batch_id + 2, 1, 1).selectExpr("id", "1L AS n")}
        )
        expected = [
            (0, 1),
            *[(i, 2) for i in range(1, batch_id + 1)],
            (batch_id + 1, 1),
        ]
        assert_same_rows(store.read("t"), expected)
    assert {path.split("/")[-2] for path in store.read("t").inputFiles()} == {
        "batch=6",
        "batch=7",
    }


def test_reading_many_batches_uses_few_commit_checks_and_paths(
    spark, tmp_path, monkeypatch
):
    table_specs = {"t": TableSpec("id long")}
    store = IncrementalTables(spark, str(tmp_path), table_specs)
    for batch_id in range(50):
        store.append({"t": spark.range(batch_id, batch_id + 1, 1, 1)})

    calls, is_complete = [], Folder.is_complete
    monkeypatch.setattr(
        Folder, "is_complete", lambda self: calls.append(self) or is_complete(self)
    )
    result_df = IncrementalTables(spark, str(tmp_path), table_specs).read("t")
    assert_same_rows(result_df, zip(range(50)))
    input_dirs = {path.split("/")[-2] for path in result_df.inputFiles()}
    assert (
        input_dirs == {"0-15", "16-31", "32-47", "batch=48", "batch=49"}
        and len(calls) <= 13
    )


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with ScratchTables(spark, "fleeting") as scratch:
        result_df = materialize(scratch.keep(spark.range(3)))
    assert not [
        name
        for name in Folder(spark, get_shared_dir(spark)).names()
        if "fleeting" in name
    ]
    assert result_df.count() == 3


def test_stopping_plain_session_deletes_only_library_checkpoints(tmp_path):
    script = f"""
from pyspark.sql import SparkSession
from undertone.sources.workspace import materialize

settings = {{"spark.checkpoint.dir": {str(tmp_path)!r}, "spark.ui.enabled": "false"}}
spark = SparkSession.builder.master("local[1]").config(map=settings).getOrCreate()
ours, theirs = materialize(spark.range(3)), spark.range(3, numPartitions=2).checkpoint()
spark.stop()
"""
    subprocess.run(
        [sys.executable, "-c", script], check=True, cwd=Path(__file__).parents[1]
    )
    assert [
        len(list(rdd_dir.glob("part-*"))) for rdd_dir in tmp_path.glob("*/rdd-*")
    ] == [2]


def test_overwrite_replaces_previous_output_but_not_unrelated_files(spark, tmp_path):
    output_path = str(tmp_path / "new" / "output")
    overwrite_table(spark.range(5), output_path)
    assert overwrite_table(spark.range(2), output_path).count() == 2

    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        overwrite_table(spark.range(2), str(tmp_path))
    assert (tmp_path / "notes.txt").exists()


@pytest.mark.parametrize("partitions", [(), ("parity",)])
def test_superseded_outputs_remain_readable_after_failed_write(
    spark, tmp_path, partitions
):
    def create_df(count):
        return spark.range(count).selectExpr("id", "id % 2 AS parity")

    for count in (5, 3):
        overwrite_table(create_df(count), str(tmp_path), *partitions)
    failing_df = create_df(1).withColumn("id", F.raise_error("disk full").cast("long"))
    with pytest.raises(Exception, match="disk full"):
        overwrite_table(failing_df, str(tmp_path), *partitions)
    superseded = [
        spark.read.parquet(str(path)) for path in (tmp_path / "_superseded").iterdir()
    ]
    assert sorted(df.count() for df in superseded) == [3, 5]
    assert_same_rows(
        overwrite_table(create_df(2), str(tmp_path), *partitions), [(0, 0), (1, 1)]
    )


def test_uncommitted_batch_is_archived_and_excluded_from_reads(spark, tmp_path):
    spark.range(5).write.parquet(str(tmp_path / "t" / "batch=0"))
    store = IncrementalTables(spark, str(tmp_path), {"t": TableSpec("id long")})
    store.append({"t": spark.range(7, 8)})
    assert collect_rows(store.read("t")) == [(7,)]
    assert spark.read.parquet(str(tmp_path / "t")).count() == 1
    (uncommitted_dir,) = (tmp_path / "t" / "batch=0" / "_superseded").iterdir()
    assert spark.read.parquet(str(uncommitted_dir)).count() == 5


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert make_scratch_path(spark, "x").startswith(checkpoint_dir)
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_cluster_requires_explicit_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
