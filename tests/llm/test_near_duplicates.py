"""Test near-duplicate clusters against connected components from an all-pairs comparison."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, collect_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    generate_prose,
    extract_shingles,
    table,
    with_conflicting_columns,
)
from undertone.llm import buckets, shingle_weights
from undertone.llm.components import connected_components
from undertone.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from undertone.llm.shingles import mix
from undertone.llm.weighted_minhash import draw_pools, compute_weighted_minhash
from undertone.sources.workspace import ScratchTables


def build_weighted_sets(documents: dict[int, str]) -> dict[int, dict]:
    term_freqs = {
        doc_id: Counter(extract_shingles(text)) for doc_id, text in documents.items()
    }
    doc_freqs = Counter(shingle for counts in term_freqs.values() for shingle in counts)
    n_docs = len(term_freqs)
    idf = {
        s: 0.5 + 0.5 * math.log((n_docs + 1) / n, n_docs + 1)
        for s, n in doc_freqs.items()
    }
    return {
        doc_id: {s: tf * idf[s] for s, tf in counts.items()}
        for doc_id, counts in term_freqs.items()
    }


def label_components(nodes, edges) -> dict[int, int]:
    labels = {node: node for node in nodes}
    for edge in edges:
        low, high = sorted(labels[node] for node in edge)
        labels = {
            node: low if label == high else label for node, label in labels.items()
        }
    return labels


def brute_force_clusters(documents: dict[int, str]) -> list[tuple]:
    weights = build_weighted_sets(documents)

    def weighted_jaccard(a: dict, b: dict) -> float:
        overlap = sum(min(a[shingle], b[shingle]) for shingle in a.keys() & b.keys())
        return overlap / (sum(a.values()) + sum(b.values()) - overlap)

    edges = [
        (a, b)
        for a, b in combinations(weights, 2)
        if weighted_jaccard(weights[a], weights[b]) >= 0.8
    ]
    return [
        (doc_id, label, doc_id == label)
        for doc_id, label in label_components(weights, edges).items()
    ]


def generate_edge_case_corpus() -> dict[int, str]:
    """Generate a corpus of deduplication edge cases.

    Includes a heavily duplicated text, near duplicates on both sides of the similarity
    threshold, a chain of successive edits, and documents that share a passage.
    """
    edit_chain = [generate_prose(2, 300)]
    for step in range(25):
        edit_chain.append(replace_random_words(edit_chain[-1], 3, step))
    texts = [
        *EDGE_CASE_TEXTS,
        *[generate_prose(0)] * 150,
        generate_prose(0).upper().replace(".", " —"),
        *edit_chain,
    ]
    texts += [
        replace_random_words(generate_prose(1, 200), seed % 7, seed)
        for seed in range(120)
    ]
    texts += [
        f"{generate_prose(3, 100)} {generate_prose(100 + seed // 2, 25)} {seed}"
        for seed in range(40)
    ]
    texts += [
        replace_random_words(
            generate_prose(200 + seed // 2), seed % 2 * (seed % 5), seed
        )
        for seed in range(80)
    ]
    texts += ["again " * 100, "again " * 110, "again " * 300]
    ids = [
        2**63 - 1,
        -(2**63),
        *random.Random(0).sample(range(-999, 999), len(texts) - 2),
    ]
    return dict(zip(ids, texts))


@pytest.mark.parametrize(
    "small", [False, True], ids=["default sizes", "small blocks and tiles"]
)
def test_clusters_match_brute_force(spark, monkeypatch, setting, small):
    if small:
        monkeypatch.setattr(shingle_weights, "BLOCK_BYTES", 40_000)
        monkeypatch.setattr(buckets, "TILE_SHINGLES", 2000)
        monkeypatch.setattr(buckets, "FEW_OUTSIDERS", 2)
        setting("spark.sql.autoBroadcastJoinThreshold", -1)
    documents = generate_edge_case_corpus()
    assert_same_rows(
        near_duplicate_classes(table(spark, documents.items())),
        brute_force_clusters(documents),
    )


@pytest.fixture
def comparisons(monkeypatch):
    """Record an upper bound on the pairwise comparisons in each verification round."""
    counts = []
    original_links = buckets.BucketJoin._links

    def spy_on_links(bucket_join, tasks_df):
        pair_counts_df = tasks_df.groupBy("task").agg(
            F.expr("count_if(probes) * (count(*) - 1) AS n")
        )
        counts.append(pair_counts_df.selectExpr("coalesce(sum(n), 0)").first()[0])
        return original_links(bucket_join, tasks_df)

    monkeypatch.setattr(buckets.BucketJoin, "_links", spy_on_links)
    return counts


def generate_templated_pages(
    n_pages: int, n_passages: int, passage_lengths: range
) -> dict[int, str]:
    """Generate pages from one template, each with three passages sampled from a shared pool."""
    rng = random.Random(0)
    passages = [
        generate_prose(seed + 1, rng.choice(passage_lengths))
        for seed in range(n_passages)
    ]
    return {
        n: " ".join([generate_prose(0, 250), *rng.sample(passages, 3)])
        for n in range(n_pages)
    }


def test_documents_that_share_only_a_template_are_never_compared(spark, comparisons):
    documents = {
        n: f"{generate_prose(0, 200)} {n} {generate_prose(n + 1, 19)}"
        for n in range(200)
    }
    weights_df = shingle_weights.compute_shingle_weights(
        table(spark, documents.items()), 5, 0.5, 0.8
    )
    assert weights_df.filter("digest IS NULL").isEmpty()
    assert_same_rows(
        near_duplicate_classes(table(spark, documents.items())),
        brute_force_clusters(documents),
    )
    assert comparisons == [0, 0]


def test_repeated_bucket_splitting_preserves_clusters(spark, monkeypatch, comparisons):
    monkeypatch.setattr(buckets, "FEW_OUTSIDERS", 3)
    documents = generate_templated_pages(400, 30, range(10, 40))
    expected = brute_force_clusters(documents)
    assert 100 < sum(keep for *_, keep in expected) < 350
    assert_same_rows(near_duplicate_classes(table(spark, documents.items())), expected)
    assert len(comparisons) >= 4


def test_comparisons_scale_linearly_on_templated_corpus(spark, comparisons):
    comparisons_per_page = []
    for n_pages in (1500, 6000):
        comparisons.clear()
        near_duplicate_classes(
            table(spark, generate_templated_pages(n_pages, 100, range(40, 41)).items())
        )
        comparisons_per_page.append(sum(comparisons) / n_pages)
    assert (
        comparisons_per_page[0] < 1500 / 10
        and comparisons_per_page[1] < 1.1 * comparisons_per_page[0]
    )


def test_duplicate_id_is_weighted_once_using_min_text(spark):
    rows = [(1, "b c"), (2, "a"), *[(1, "z"), (1, "b")] * 500]
    weights_df = shingle_weights.compute_shingle_weights(table(spark, rows), 1, 0.5, 0)
    assert_same_rows(weights_df.select("doc_id", "total_weight"), [(1, 1.0), (2, 1.0)])


def test_weights_are_tf_idf_over_all_documents(spark):
    documents = generate_edge_case_corpus()
    weights_df = shingle_weights.compute_shingle_weights(
        table(spark, documents.items()), 5, 0.5, 0
    )
    totals_df = weights_df.selectExpr(
        "doc_id", "aggregate(weights, private_weight, (a, b) -> a + b)"
    )
    expected = [
        (doc_id, sum(weights.values()))
        for doc_id, weights in build_weighted_sets(documents).items()
    ]
    assert_same_rows(totals_df, expected)


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rows = [
        (7, generate_prose(1)),
        (3, generate_prose(1)),
        (3, generate_prose(1)),
        (4, "zzz"),
        (4, "aaa"),
        (5, "aaa"),
    ]
    rows += [
        (8, None),
        (9, ""),
        (10, "?!"),
        (None, generate_prose(1)),
        (None, generate_prose(1)),
    ]
    documents_df = with_conflicting_columns(
        table(spark, rows), "keep", "row", "block", "class_id", "a.b"
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    expected = [(3, generate_prose(1)), (4, "aaa"), (8, None), (10, "?!"), *rows[-2:]]
    assert_same_rows(deduplicated_df.select("doc_id", "text"), expected)


@pytest.mark.parametrize("rows", [[], [(1, "alone")]])
def test_handles_fewer_than_two_documents(spark, rows):
    assert collect_rows(near_duplicate_classes(table(spark, rows))) == [
        (1, 1, True)
    ] * len(rows)


@pytest.mark.parametrize("size", [3, 3000])
def test_minhash_match_rate_approximates_weighted_jaccard(size):
    weights_a, weights_b = np.random.default_rng(size).lognormal(0, 1, (2, size))
    pools, matches = draw_pools(100), []
    for trial in range(40):
        elements = mix(np.arange(size, dtype=np.uint64) + trial * size)
        signatures = [
            compute_weighted_minhash(elements, weights, pools)
            for weights in (weights_a, weights_b)
        ]
        matches.append(signatures[0] == signatures[1])
    similarity = (
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum()
    )
    assert np.mean(matches) == pytest.approx(similarity, abs=0.03)


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    path = rng.sample(range(100), 100)
    edges = [*zip(path, path[1:]), *((300, leaf) for leaf in range(200, 400))]
    edges += [tuple(rng.choices(range(500, 700), k=2)) for _ in range(130)]
    labels = label_components(range(700), edges)
    with ScratchTables(spark, "test") as scratch:
        components_df = connected_components(
            table(spark, edges, "a bigint, b bigint"), scratch
        )
        assert_same_rows(
            components_df, [pair for pair in labels.items() if pair[0] != pair[1]]
        )
