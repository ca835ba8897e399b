"""Large-input code paths return the same results, and physical plans have the expected shape."""

import sys
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from tests.comparison import assert_matches_sql, assert_same_rows, collect_rows
from tests.expected import Expected
from undertone.operators import cleaning as cleaner
from undertone.operators import joins, vocabulary, windows
from undertone.plans.tuning import build_train_test_lines
from undertone.queries import (
    cleaning,
    cleaning_sql,
    concepts,
    matrix,
    matrix_sql,
    search,
)
from undertone.queries.inputs import (
    read_deduplicated_feed,
    fitted_model,
    held_out_lines,
    read_training_documents,
)
from undertone.queries.streams_sql import STREAM_CLEAN_COMMENTS
from undertone.sources.lexicons import read_lexicon_tables
from undertone.sources.tables import SCHEMAS
from undertone.streaming.comments import CleanComments


def get_query_plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize("limit", [0, 3000])
def test_cleaning_with_word_table_too_large_to_broadcast(
    spark, data_dir, setting, limit
):
    setting(joins.BROADCAST_SETTING, limit)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    result_df = cleaning.clean_corpus(spark, data_dir)
    assert_matches_sql(result_df, cleaning_sql.CLEAN_CORPUS, data_dir)


@pytest.mark.parametrize("limit", [0, 6000])
def test_tagged_tokens_are_never_sorted_or_shuffled(
    spark, data_dir, setting, capsys, limit
):
    setting(joins.BROADCAST_SETTING, limit)
    result_df = cleaning.annotate_sentences(spark, data_dir)
    downstream_plan, tagging_node, _ = get_query_plan(result_df, capsys).partition(
        "MapInArrow"
    )
    assert (
        tagging_node
        and "Exchange" not in downstream_plan
        and "Sort" not in downstream_plan
    )
    assert_same_rows(result_df, list(Expected(data_dir).annotate_sentences()))


def test_text_is_segmented_only_at_rare_words_without_partition_skew(
    spark, data_dir, setting
):
    setting(joins.BROADCAST_SETTING, 3000)
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = spark.range(0, 800, 1, 1).selectExpr(
        "id", "repeat('badok ', 50) || 'x' || id AS text"
    )
    segments_df = cleaner._build_stemmed_segments(
        df, read_lexicon_tables(spark, data_dir), cleaner.STEMMED
    )
    partition_sizes = dict(
        collect_rows(
            segments_df.selectExpr("spark_partition_id() AS p").groupBy("p").count()
        )
    )
    assert sum(partition_sizes.values()) == 2 * 800
    assert max(partition_sizes.values()) < 300


def test_duplicate_comments_do_not_cause_partition_skew(spark, data_dir, setting):
    setting(joins.BROADCAST_SETTING, 3000)
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    ids_df = spark.range(0, 6400, 1, 32).selectExpr("if(id % 16 = 0, id, -1) AS id")
    df = ids_df.selectExpr("id", "'badok x' || id AS text")
    segments_df = cleaner._build_stemmed_segments(
        df, read_lexicon_tables(spark, data_dir), cleaner.STEMMED
    )
    partition_sizes = dict(
        collect_rows(
            segments_df.selectExpr("spark_partition_id() AS p").groupBy("p").count()
        )
    )
    assert sum(partition_sizes.values()) == 6000 + 2 * 400
    assert max(partition_sizes.values()) < 2500


@pytest.mark.parametrize("limit", [2**30, 0])
def test_terms_are_shuffled_as_strings_not_arrays(spark, data_dir, setting, limit):
    setting(joins.BROADCAST_SETTING, limit)
    df = spark.sql("SELECT 1 AS id, 'Qqq 7 xxx  zzz' AS text")
    segments_df = cleaner._build_stemmed_segments(
        df, read_lexicon_tables(spark, data_dir), cleaner.STEMMED
    )
    texts = [
        text
        for _, text in sorted(collect_rows(segments_df.select("position", "terms")))
    ]
    assert " ".join(texts).split() == ["qqq", "xxx", "zzz"]


@pytest.mark.parametrize("limit, n_shuffled", [(2**30, 0), (3000, 200)])
def test_stream_shuffles_only_comments_with_rare_words(
    spark, data_dir, tmp_path, setting, limit, n_shuffled
):
    setting(joins.BROADCAST_SETTING, limit)
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    text_expr = "'qqq' || if(id % 4 = 0, ' x' || id, '') || ' zzz' AS text"
    batch_df = spark.range(0, 800, 1, 1).selectExpr(
        "id AS comment_id", "'' AS label", text_expr
    )
    job = CleanComments(str(tmp_path), read_lexicon_tables(spark, data_dir))
    cleaned_df = job.changes(batch_df)["cleaned"].selectExpr(
        "clean_text", "spark_partition_id() > 0"
    )
    expected = [("qqq zzz", False)] * (800 - n_shuffled) + [
        ("qqq zzz", True)
    ] * n_shuffled
    assert sorted(collect_rows(cleaned_df)) == expected


@pytest.mark.parametrize("limit", [2**30, 3000, 0])
def test_disabling_redelivery_handling_preserves_terms(
    spark, data_dir, setting, capsys, limit
):
    setting(joins.BROADCAST_SETTING, limit)
    df = read_deduplicated_feed(spark, data_dir, "label")
    lexicons = read_lexicon_tables(spark, data_dir)
    cleaned_df = cleaner.extract_terms(df, lexicons, redeliveries=False)
    assert ("Exchange" in get_query_plan(cleaned_df, capsys)) == (limit < 2**30)
    result_df = cleaned_df.selectExpr(
        "comment_id", "label", "array_join(terms, ' ') AS clean_text"
    )
    assert_matches_sql(result_df, STREAM_CLEAN_COMMENTS, data_dir)


def test_small_lexicon_joins_do_not_shuffle_words_or_candidate_forms(
    spark, data_dir, setting, capsys
):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    words_df = spark.range(10).selectExpr("'badok' || id AS word")
    plan = get_query_plan(
        cleaner.with_cleaning_steps(words_df, read_lexicon_tables(spark, data_dir)),
        capsys,
    )
    assert "SortMergeJoin" not in plan and "hashpartitioning(form" not in plan


def test_term_lookup_hashes_only_words_present_in_batch(monkeypatch):
    index_in = Mock(wraps=cleaner.pc.index_in)
    monkeypatch.setattr(cleaner.pc, "index_in", index_in)
    table = pa.table({"word": list("abcdef"), "term": ["A", None, *"CDEF"]})
    _, _, terms, is_known = cleaner._look_up_terms(
        pa.array([["e", "x"], [], ["b", "e"]]), table
    )
    assert terms.to_pylist() == ["E", None, None, "E"]
    assert is_known.tolist() == [True, False, True, True]
    assert index_in.call_args.args[1].to_pylist() == ["b", "e"]


def test_repeated_words_within_broadcast_limit_do_not_split_text(
    spark, data_dir, setting
):
    setting(joins.BROADCAST_SETTING, 3000)
    text_expr = "repeat('badok ', 50) || 'y' || id % 80 || ' x' || id AS text"
    df = spark.range(800).selectExpr("id", text_expr)
    lexicons = read_lexicon_tables(spark, data_dir)
    assert (
        cleaner._build_stemmed_segments(df, lexicons, cleaner.STEMMED).count()
        == 2 * 800
    )


@pytest.mark.parametrize("limit", [0, 15, 16, 170, 1599])
def test_hot_cold_split_fills_broadcast_with_most_frequent_rows(spark, limit):
    df = spark.range(100).selectExpr("id", "100 - id AS n")
    hot_df, cold_df = joins.split_hot_and_cold(df, "n", limit, fill=True)
    assert_same_rows(hot_df, [(i,) for i in range(limit // 16)])
    assert_same_rows(cold_df, [(i,) for i in range(limit // 16, 100)])


def test_frequent_words_from_one_input_partition_do_not_cause_skew(
    spark, data_dir, setting
):
    setting(joins.BROADCAST_SETTING, 3000)
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = spark.range(0, 800, 1, 1).selectExpr(
        "id", "repeat('badok ', 50) || 'x' || id AS text"
    )
    words_df = cleaner.explode_cleaning_steps(
        df, read_lexicon_tables(spark, data_dir), ["term"]
    )
    partition_sizes = dict(
        collect_rows(
            words_df.selectExpr("spark_partition_id() AS p").groupBy("p").count()
        )
    )
    assert sum(partition_sizes.values()) == 51 * 800
    assert max(partition_sizes.values()) < 51 * 200


@pytest.mark.parametrize("limit, n_explosions", [(2**30, 0), (0, 1)])
def test_broadcast_lemma_lookup_avoids_explode(
    spark, data_dir, setting, capsys, limit, n_explosions
):
    setting(joins.BROADCAST_SETTING, limit)
    result_df = cleaning.extract_lemmatized_terms(spark, data_dir)
    assert get_query_plan(result_df, capsys).count("Generate") == n_explosions
    assert_matches_sql(result_df, cleaning_sql.EXTRACT_LEMMATIZED_TERMS, data_dir)


def test_line_ids_are_assigned_without_shuffle_or_materialization(spark, capsys):
    files_df = spark.range(0, 50, 1, spark.sparkContext.defaultParallelism).selectExpr(
        "-id AS file_id", "'train' AS corpus", "'a' AS label", r"'x\ny' AS content"
    )
    plan = get_query_plan(build_train_test_lines(files_df), capsys)
    assert "Range" in plan and "Exchange" not in plan


@pytest.mark.parametrize(
    "ids",
    [(-7, -6, 2**50), (-(2**63), 0, 2**63 - 1), (0, 1, 2**61), (None, 1, 2), (1, 2, 2)],
)
def test_line_ids_are_unique_and_monotonic_for_any_file_ids(spark, ids):
    contents = ["\n\n\n\n", "x\r\ny", "x\r\ny"]
    rows = [
        (file_id, "test", str(file_id), content)
        for file_id, content in zip(ids, contents)
    ]
    files_df = spark.createDataFrame(rows[::-1], SCHEMAS["comment_files"])
    lines = sorted(collect_rows(build_train_test_lines(files_df)))
    expected = [(ids[0], "")] * 4 + sorted(
        (file_id, text) for file_id in ids[1:] for text in "xy"
    )
    assert [line[2:] for line in lines] == [
        (str(file_id), text) for file_id, text in expected
    ]
    assert len({line[0] for line in lines}) == 8


def test_keyword_search_with_too_many_requests_to_broadcast(
    spark, data_dir, setting, monkeypatch
):
    setting(joins.BROADCAST_SETTING, 1000)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 10)
    result_df = matrix.keyword_search(spark, data_dir)
    assert_matches_sql(result_df, matrix_sql.KEYWORD_SEARCH, data_dir)


def test_table_size_includes_nested_values(spark):
    df = spark.range(3).selectExpr(
        "array(struct('äb', array(1D, 2D)), NULL) AS nested", "id"
    )
    assert joins.measure_table_size(df) == (3, 3 * (8 + (11 + 24) + (8 + 8) + 8))


def test_hot_key_is_not_shuffled_into_one_partition(spark, setting):
    setting(joins.BROADCAST_SETTING, 500)
    setting("spark.sql.adaptive.enabled", False)
    setting("spark.sql.shuffle.partitions", 16)
    df = spark.range(0, 9000, 1, 64).selectExpr("if(id % 3 = 0, -1, id) AS key")
    joined_df = joins.join_by_popularity(df, df.groupBy("key").count(), "key", "count")
    partition_sizes = dict(
        collect_rows(
            joined_df.selectExpr("spark_partition_id() AS p").groupBy("p").count()
        )
    )
    assert sum(partition_sizes.values()) == 9000
    assert max(partition_sizes.values()) < 1000


@pytest.mark.parametrize("max_terms", [1, 37, 110, 5000])
def test_histogram_cutoff_matches_full_vocabulary_prefix(
    spark, data_dir, monkeypatch, max_terms
):
    docs_df = read_training_documents(spark, data_dir)
    full_vocabulary = sorted(collect_rows(vocabulary.build_vocabulary(docs_df)))
    monkeypatch.setattr(vocabulary, "MAX_MERGED_TERMS", 0)
    assert_same_rows(
        vocabulary.build_vocabulary(docs_df, max_terms), full_vocabulary[:max_terms]
    )


def test_running_totals_carry_across_range_boundaries(spark):
    steps = [None, -9000, -4097, -4096, -1, 0, 4095, 4096, 10**12]
    rows = [(step, 2**i) for i, step in enumerate(steps)]
    counts_df = spark.createDataFrame(rows, "step long, n long")
    assert_same_rows(
        windows.with_totals_above(counts_df, "step", ["n"]).select(
            "step", "n_all", "n_above"
        ),
        [(step, 511, 512 - 2 ** (i + 1)) for i, step in enumerate(steps)],
    )


def test_tfidf_matrix_is_built_in_jvm_with_column_pruning(spark, sample_dir, capsys):
    plan = get_query_plan(matrix.tfidf_weights(spark, sample_dir), capsys)
    assert "Python" not in plan and "hashpartitioning(doc_id" not in plan
    assert "label" not in plan


def test_embedding_avoids_per_row_sparse_vectors(spark, data_dir, capsys):
    space = fitted_model(spark, data_dir).space
    embedded_df = space.embed(held_out_lines(spark, data_dir))
    assert "UDF(" not in get_query_plan(embedded_df, capsys)
    for row in space.vectorizer.with_weights(embedded_df).collect():
        np.testing.assert_allclose(
            row.embedding, space.factors @ row.tfidf.toArray(), atol=1e-9
        )


@pytest.mark.parametrize("query", [search.top_terms_for_term, search.expand_queries])
def test_vocabulary_search_uses_one_python_worker_per_task(
    spark, data_dir, capsys, query
):
    assert get_query_plan(query(spark, data_dir), capsys).count("MapInArrow") == 1


def test_scoring_does_not_shuffle_candidate_pairs(spark, sample_dir, capsys):
    plan = get_query_plan(search.labeled_neighbors(spark, sample_dir), capsys)
    assert "NestedLoop" not in plan and "Cartesian" not in plan
    assert plan.count("hashpartitioning") == plan.count("hashpartitioning(probe_id")
    assert plan.count("ArrowEvalPython") == 1 and "BatchEvalPython" not in plan


@pytest.mark.parametrize(
    "query",
    [
        search.approx_labeled_neighbors,
        search.approx_similar_docs,
        search.expand_queries,
    ],
)
def test_search_results_are_independent_of_broadcast_limit(
    spark, data_dir, setting, query
):
    expected = collect_rows(query(spark, data_dir))
    setting(joins.BROADCAST_SETTING, 0)
    assert_same_rows(query(spark, data_dir), expected)


@pytest.mark.parametrize("limit", [2**30, 3000])
@pytest.mark.parametrize(
    "query, word_counts",
    [(cleaning.extract_lemmatized_terms, 0), (cleaning.clean_corpus, 1)],
)
def test_text_is_tokenized_once_with_one_extra_pass_for_stemming(
    spark, data_dir, setting, monkeypatch, capsys, query, word_counts, limit
):
    setting(joins.BROADCAST_SETTING, limit)
    count_words = Mock(wraps=cleaner.count_words)
    monkeypatch.setattr(cleaner, "count_words", count_words)
    assert (
        get_query_plan(query(spark, data_dir), capsys).count("regexp_extract_all") == 1
    )
    assert count_words.call_count == word_counts


def test_top_k_limit_is_applied_before_shuffle(spark, sample_dir, capsys):
    plan = get_query_plan(concepts.top_docs_per_concept(spark, sample_dir), capsys)
    assert plan.count("WindowGroupLimit") == 2
    assert plan.count("ArrowEvalPython") == 1


def test_workers_never_import_the_library(spark, sample_dir):
    def list_loaded_modules(batches):
        for _ in batches:
            yield pa.record_batch({"name": list(sys.modules)})

    assert collect_rows(search.term_thesaurus(spark, sample_dir))
    modules_df = spark.range(0, 64, 1, 64).mapInArrow(
        list_loaded_modules, "name string"
    )
    assert collect_rows(modules_df.filter("name = 'undertone'")) == []
