"""Streaming jobs resume after a stop or crash without losing or duplicating records."""

import shutil
from dataclasses import replace
from types import SimpleNamespace

import pytest

from tests.comparison import assert_matches_sql, assert_same_rows
from tests.expected import Expected
from tests.made_up import generate_synthetic_tables, write_table
from undertone.queries import inputs, streams_sql
from undertone.sources.folders import Folder
from undertone.sources.lexicons import read_lexicon_tables
from undertone.sources.models import load_model, save_model
from undertone.sources.replay import read_stream, replay_table
from undertone.sources.tables import read_table
from undertone.streaming import comments
from undertone.streaming.corpus import UpsertCorpus

JOBS = {
    "clean_comments": lambda s: comments.CleanComments(s.path, s.lexicons),
    "score_comments": lambda s: comments.ScoreComments(s.path, s.lexicons, s.model),
    "term_statistics": lambda s: comments.TermStatistics(s.path, s.lexicons),
    "hourly_flag_rates": lambda s: comments.HourlyFlagRates(
        s.path, s.lexicons, s.model
    ),
    "vocabulary_drift": lambda s: comments.VocabularyDrift(s.path, s.lexicons, s.terms),
    "standing_searches": lambda s: comments.StandingSearches(
        s.path, s.lexicons, s.model, s.asked
    ),
    "upsert_corpus": lambda s: UpsertCorpus(s.path, s.lines),
}


@pytest.fixture(scope="module")
def saved_model(spark, data_dir):
    return inputs.saved_model_path(spark, data_dir)


@pytest.fixture
def sources(spark, data_dir, tmp_path, saved_model):
    """Return the inputs used to construct the streaming jobs."""
    return SimpleNamespace(
        path=str(tmp_path / "job"),
        lexicons=read_lexicon_tables(spark, data_dir),
        model=str(shutil.copytree(saved_model, tmp_path / "model")),
        terms=load_model(spark, saved_model).space.terms(),
        asked=inputs.read_requests_by_kind(spark, data_dir, "query"),
        lines=read_table(spark, data_dir, "train_lines"),
    )


@pytest.mark.parametrize("job", JOBS)
def test_results_are_unaffected_by_crashes_and_changed_static_inputs(
    spark, data_dir, tmp_path, monkeypatch, sources, job
):
    table = "train_updates" if job == "upsert_corpus" else "raw_comments"
    rows = generate_synthetic_tables()[table]
    input_dir = tmp_path / "inbox"
    mark_complete = Folder.mark_complete

    def run_job():
        return JOBS[job](sources).catch_up(
            read_stream(spark, str(input_dir), table, files_per_batch=1)
        )

    def crash_before_commit(folder, metadata):
        raise OSError("power cut")

    def crash_after_commit(folder, metadata):
        mark_complete(folder, metadata)
        raise OSError("power cut")

    write_table(input_dir / "first.parquet", table, rows[2::3])
    assert run_job().count() > 0

    save_model(load_model(spark, sources.model).truncated(2), sources.model)
    sources.lexicons = replace(sources.lexicons, dictionary=sources.lexicons.stopwords)
    for name in ("terms", "asked", "lines"):
        setattr(sources, name, getattr(sources, name).limit(1))

    write_table(input_dir / "second.parquet", table, rows[1::3])
    for failing_commit in (crash_before_commit, crash_after_commit):
        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="power cut"
        ):
            patch.setattr(Folder, "mark_complete", failing_commit)
            run_job()

    write_table(input_dir / "third.parquet", table, rows)
    if sql := getattr(streams_sql, f"STREAM_{job.upper()}", None):
        assert_matches_sql(run_job(), sql, data_dir)
    else:
        assert_same_rows(run_job(), getattr(Expected(data_dir), f"stream_{job}")())


def test_restart_with_different_threshold_is_rejected(sources):
    comments.ScoreComments(sources.path, sources.lexicons, sources.model)
    with pytest.raises(ValueError, match="was started with"):
        comments.ScoreComments(
            sources.path, sources.lexicons, sources.model, threshold=0.7
        )


def test_single_file_table_is_replayed_in_multiple_batches(spark, data_dir, tmp_path):
    job = UpsertCorpus(str(tmp_path), read_table(spark, data_dir, "train_lines"))
    job.catch_up(replay_table(spark, data_dir, "train_updates", n_batches=4))
    assert job.store.n_batches() == job.initial_batches + 4


def test_result_is_empty_before_first_batch(spark, data_dir, tmp_path):
    job = comments.CleanComments(str(tmp_path), read_lexicon_tables(spark, data_dir))
    assert job.result().count() == 0
