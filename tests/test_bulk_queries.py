"""Queries match the brute-force results when forced onto their large-input execution plans."""

import pytest

from tests.comparison import assert_same_rows
from tests.expected import Expected
from undertone.operators import cells, cleaning, joins, leaders, nearest
from undertone.queries import inputs
from undertone.queries.catalog import all_queries

VOTING_QUERIES = [
    "article_flag_report",
    "score_raw_comments",
    "neighbor_count_sweep",
    "stream_hourly_flag_rates",
    "stream_score_comments",
    "retrain_from_reviews",
    "raw_files_to_ranked_grid",
    "approx_labeled_neighbors",
]
EMBEDDING_QUERIES = [
    "related_articles",
    "daily_concept_trends",
    "fold_in_comments",
    "stream_standing_searches",
]


@pytest.fixture(scope="module")
def check(spark, data_dir):
    """Yield a function that checks a query against its expected rows, reusing one fitted model."""
    expected = Expected(data_dir)
    model = inputs.fitted_model(spark, data_dir)

    def assert_query_matches(query_name: str) -> None:
        expected_rows = getattr(expected, query_name.removeprefix("approx_"))()
        assert_same_rows(
            all_queries()[query_name](spark, data_dir), list(expected_rows)
        )

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(inputs, "fit_model", lambda lines: model)
        yield assert_query_matches


@pytest.mark.parametrize("name", VOTING_QUERIES)
def test_bulk_neighbor_search_does_not_replicate_rows_to_cells(
    check, monkeypatch, name
):
    monkeypatch.setattr(nearest, "FEW_MATCHES", 0)
    monkeypatch.delattr(nearest, "CellIndex")
    check(name)


@pytest.mark.parametrize("name", EMBEDDING_QUERIES)
def test_large_vocabulary_feed_avoids_token_level_shuffle(
    check, setting, monkeypatch, name
):
    setting(joins.BROADCAST_SETTING, 6000)
    monkeypatch.delattr(cleaning, "join_by_popularity")
    check(name)


def test_cosine_vote_skips_scan_for_highest_norm_documents(check, monkeypatch):
    monkeypatch.setattr(nearest, "FEW_MATCHES", 0)
    monkeypatch.delattr(leaders.Leaders, "of")
    check("cosine_vote_classifier")


def test_related_articles_skips_shuffle_for_highest_norm_articles(check, monkeypatch):
    monkeypatch.delattr(leaders.Leaders, "of")
    check("related_articles")


def test_cosine_vote_finds_cells_without_shuffle(check, monkeypatch):
    monkeypatch.setattr(nearest, "FEW_MATCHES", 0)
    monkeypatch.setattr(cells, "ITEMS_PER_CELL", 16)
    monkeypatch.delattr(cells, "meet_in_tiles")
    check("cosine_vote_classifier")


@pytest.fixture
def stored_columns(spark, monkeypatch):
    """Record the columns of every checkpointed DataFrame.

    MAX_LEADERS is lowered so that searching the highest-norm documents leaves some rows unresolved.
    """
    monkeypatch.setattr(nearest, "FEW_MATCHES", 0)
    monkeypatch.setattr(leaders, "MAX_LEADERS", 60)
    columns = set()
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint
    monkeypatch.setattr(
        dataframe_cls,
        "checkpoint",
        lambda df: columns.update(df.columns) or original_checkpoint(df),
    )
    return columns


def test_feed_checkpoints_scores_without_neighbor_lists(check, stored_columns):
    check("article_flag_report")
    assert "topic_score" in stored_columns and "matches" not in stored_columns


def test_neighbor_count_sweep_checkpoints_votes_without_neighbor_lists(
    check, stored_columns
):
    check("neighbor_count_sweep")
    assert "votes" in stored_columns and "matches" not in stored_columns
