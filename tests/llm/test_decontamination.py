"""Test benchmark leak detection against a brute-force comparison of all document-item pairs."""

from itertools import product

import pyarrow.parquet as pq
import pytest
import regex

from tests.comparison import assert_same_rows, collect_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    generate_prose,
    table,
    with_conflicting_columns,
)
from undertone.llm import decontamination, queries
from undertone.llm.decontamination import LeakSettings, drop_leaked, find_leaks
from undertone.operators.joins import BROADCAST_SETTING

SIZES = (5, 6, 9, 14, 30, 60, 200, 1500)
ITEMS = [(size, generate_prose(size, size)) for size in SIZES]
ITEMS += [
    ITEMS[3],
    (None, generate_prose(30, 30)),
    (1, None),
    (2, ""),
    (3, "?!... 😂"),
    (4, "One"),
]
PASSAGES = [
    replace_random_words(text, edits, size)
    for size, text in ITEMS[:8]
    for edits in (0, 1, 2, 5)
]
SPLIT_ITEM_PARTS = generate_prose(200, 200).partition(". ")
TEXTS = [
    *EDGE_CASE_TEXTS,
    *(
        f"{generate_prose(n + 999, n)}\n{text.upper()} {generate_prose(n + 2000)}"
        for n, text in enumerate(PASSAGES)
    ),
    f"{generate_prose(3000, 150_000)} {generate_prose(5, 5)}",
    f"{SPLIT_ITEM_PARTS[2]} {generate_prose(3001, 5000)} {SPLIT_ITEM_PARTS[0]}",
    *(generate_prose(seed) for seed in range(4000, 4040)),
]
DOCUMENTS = [
    *enumerate(TEXTS),
    (None, generate_prose(14, 14)),
    *[(-1, generate_prose(60, 60))] * 2,
]
# Synthetic benchmark questions.
SHORT_ITEMS = ["Zymurgy", "Quokka jam?", "Who mixed quartz", "Name the oddest zebra."]
UNSPACED_ITEMS = [
    "月亮上最高的茶山叫什么名字？",
    "茶山",
    "コーヒーの川はどこですか",
    "แมวสีม่วงชื่ออะไร",
]


def tokenize(text: str | None) -> list[str]:
    spaced = regex.sub(
        r"[\p{Han}\p{Hiragana}\p{Katakana}ー\p{Thai}]", r" \g<0> ", text or ""
    )
    return regex.findall(r"[\p{L}\p{M}\p{N}]+", spaced.lower())


def brute_force_leaks(
    documents: list[tuple], items: list[tuple], threshold: float
) -> list[tuple]:
    def get_ngrams(words: list[str], width: int) -> set[tuple]:
        return set(zip(*(words[start:] for start in range(width))))

    tokenized_items = [
        (item_id, words) for item_id, text in set(items) if (words := tokenize(text))
    ]
    item_ngrams = [
        (item_id, len(words[:5]), get_ngrams(words, len(words[:5])))
        for item_id, words in tokenized_items
    ]
    overlaps = []
    for doc_id, text in documents:
        doc_ngrams = {
            width: get_ngrams(tokenize(text), width)
            for width in {item[1] for item in item_ngrams}
        }
        overlaps += [
            (doc_id, item_id, len(doc_ngrams[width] & ngrams), len(ngrams))
            for item_id, width, ngrams in item_ngrams
        ]
    return [(*row, row[2] / row[3]) for row in overlaps if row[2] / row[3] >= threshold]


@pytest.fixture(
    params=[2**30, 4000, 0], ids=["in place", "joined", "joined with a full filter"]
)
def route(request, setting):
    setting(BROADCAST_SETTING, request.param)


@pytest.fixture(scope="module")
def tables(spark):
    benchmark_df = table(spark, ITEMS, "item_id bigint, text string")
    return (
        with_conflicting_columns(
            table(spark, DOCUMENTS), "item_id", "leaks", "containment"
        ),
        with_conflicting_columns(benchmark_df, "doc_id"),
    )


@pytest.mark.parametrize("threshold", [0.3, 0.8, 1.0])
def test_leaks_match_brute_force(tables, threshold):
    expected = brute_force_leaks(DOCUMENTS, ITEMS, threshold)
    assert {row[1] for row in expected} == {*SIZES, 4, None}
    assert_same_rows(find_leaks(*tables, LeakSettings(threshold)), expected)


def test_finds_short_and_unspaced_items_as_substrings(spark, route):
    items = SHORT_ITEMS + UNSPACED_ITEMS
    filler = "今天下雨了我们在家里看书" * 200
    snippets = [*items, "Name the zebra.", "Who mixed", "月亮上最高的", "แมวสีส้ม"]
    texts = [
        f"{generate_prose(n, 400)} {text} {generate_prose(n + 50, 400)}"
        for n, text in enumerate(snippets)
    ]
    texts += [filler + text + filler for text in snippets]
    benchmark_df = table(spark, enumerate(items), "item_id bigint, text string")
    leaks_df = find_leaks(table(spark, enumerate(texts)), benchmark_df).select(
        "doc_id", "item_id"
    )
    pairs = product(enumerate(texts), enumerate(items))
    assert_same_rows(
        leaks_df,
        [
            (doc_id, item_id)
            for (doc_id, text), (item_id, item) in pairs
            if item in text
        ],
    )


def test_large_benchmark_is_not_collected_and_documents_are_scanned_once(
    spark, tables, setting, monkeypatch
):
    rows_scanned = spark.sparkContext.accumulator(0)
    collected_dfs = []
    to_arrow = type(tables[0]).toArrow
    monkeypatch.setattr(
        type(tables[0]), "toArrow", lambda df: collected_dfs.append(df) or to_arrow(df)
    )
    setting(BROADCAST_SETTING, 4000)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    find_leaks(tables[0].mapInArrow(count_rows, tables[0].schema), tables[1]).count()
    assert rows_scanned.value == len(DOCUMENTS)
    assert [df.columns[0] for df in collected_dfs] == ["block"]


def test_drops_only_leaked_documents(tables, route):
    expected = brute_force_leaks(DOCUMENTS, ITEMS, 0.8)
    assert_same_rows(find_leaks(*tables), expected)
    clean_rows = [
        row
        for row in collect_rows(tables[0])
        if row[0] not in {leak[0] for leak in expected}
    ]
    assert_same_rows(drop_leaked(*tables), clean_rows)


def test_boilerplate_generates_no_candidate_pairs(spark, setting, monkeypatch):
    instruction = generate_prose(7000, 40)
    candidate_counts = []
    original_candidates = decontamination._candidates
    items = [(n, f"{instruction} {generate_prose(7001 + n, 15)}") for n in range(150)]
    documents = [
        (n, f"{generate_prose(8000 + n, 30)} {instruction} 42") for n in range(150)
    ]
    documents += [(-1 - n, f"{generate_prose(n, 30)} {text}") for n, text in items[:5]]

    def spy_on_candidates(*args):
        candidate_counts.append(original_candidates(*args).count())
        return original_candidates(*args)

    monkeypatch.setattr(decontamination, "_candidates", spy_on_candidates)
    setting(BROADCAST_SETTING, 4000)
    tables = table(spark, documents), table(spark, items, "item_id bigint, text string")
    for leak_settings in LeakSettings(), LeakSettings(boilerplate_items=len(items) + 1):
        assert_same_rows(
            find_leaks(*tables, leak_settings), brute_force_leaks(documents, items, 0.8)
        )
    assert candidate_counts == [5, len(documents) * len(items)]


def test_finds_items_with_boilerplate_at_or_above_threshold(spark, route):
    # Each document has the shared instruction plus part of a question; only that part is rare.
    instruction = [f"rule{n}" for n in range(24)]
    questions = [
        [f"q{size}w{n}" for n in range(size)]
        for size in (0, 1, 4, 5, 6, 10, 15, 30, 50)
    ]
    items = [(len(words), " ".join(instruction + words)) for words in questions]
    texts = [
        instruction + words[:end]
        for words in questions
        for end in range(len(words) + 1)
    ]
    texts += [
        instruction + words[start:]
        for words in questions
        for start in range(len(words))
    ]
    documents = list(enumerate(map(" ".join, texts)))
    expected = brute_force_leaks(documents, items, 0.8)
    assert 0.8 in {row[-1] for row in expected}
    benchmark_df = table(spark, items, "item_id bigint, text string")
    assert_same_rows(find_leaks(table(spark, documents), benchmark_df), expected)


def test_handles_empty_input(tables):
    documents_df, benchmark_df = tables
    assert find_leaks(documents_df.limit(0), benchmark_df).isEmpty()
    assert find_leaks(documents_df, benchmark_df.limit(0)).isEmpty()
    assert drop_leaked(documents_df, benchmark_df.limit(0)).count() == len(DOCUMENTS)


def test_query_searches_sample_data_in_one_pass(spark, sample_dir, capsys):
    documents, items = (
        collect_rows(pq.read_table(f"{sample_dir}/{name}.parquet").select([0, 1]))
        for name in ("documents", "benchmark")
    )
    leaks_df = queries.benchmark_leaks(spark, sample_dir)
    leaks_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("ArrowEvalPython") == 1 and "Join" not in plan
    assert_same_rows(leaks_df, brute_force_leaks(documents, items, 0.8))
