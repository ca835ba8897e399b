"""Edge cases for spelling correction and topic coherence. All words and typos are synthetic."""

import random

import pytest

from tests import brute_force
from tests.comparison import assert_same_rows
from undertone.operators.coherence import coherence
from undertone.operators.repairs import find_nearest_roots


@pytest.mark.parametrize("broadcast", [True, False])
def test_nearest_roots_match_brute_force_for_any_edit_position(
    request, spark, broadcast
):
    if not broadcast:
        request.getfixturevalue("no_broadcast")
    rng, alphabet = random.Random(0), "abé\U0001d41a"

    def add_typo(word: str) -> str:
        pos = rng.randint(0, len(word))
        return (
            word[:pos] + rng.choice(["", *alphabet]) + word[pos + rng.randint(0, 1) :]
        )

    words = ("".join(rng.choices(alphabet, k=rng.randint(3, 14))) for _ in range(150))
    counts = {word: rng.randint(1, 3) for word in words}
    oov_terms = {
        add_typo(add_typo(add_typo(root))) for root in [*counts] * 4
    } - counts.keys() | {"ab" * 50_000}
    roots = sorted(counts, key=lambda root: (-counts[root], root))
    expected = []
    for term in oov_terms:
        distances = [brute_force.bounded_edit_distance(3, term, root) for root in roots]
        if (min_dist := min(distances)) < 3:
            expected.append(
                (
                    term,
                    min_dist,
                    roots[distances.index(min_dist)],
                    distances.count(min_dist),
                )
            )

    result_df = find_nearest_roots(
        spark.createDataFrame(zip(oov_terms), "term string"),
        spark.createDataFrame(counts.items(), "lemma string, uses bigint"),
    )
    assert_same_rows(result_df, expected)


def test_coherence_edge_cases(spark):
    concepts = {
        0: ["", "x"],
        1: ["a", "b"],
        2: ["a", "c"],
        3: ["a", "never"],
        4: ["a"],
        5: "ax",
    }
    top_terms = [
        (concept, term) for concept, terms in concepts.items() for term in terms
    ]
    documents = [["", "x", "a", "b", "a"], ["c", "", "x"], ["never"], []]
    result_df = coherence(
        spark.createDataFrame(top_terms, "concept int, term string"),
        spark.createDataFrame(zip(documents), "terms array<string>"),
    )
    expected = [
        (1, 0, 1.0),
        (1, 0, 1.0),
        (1, 1, -1.0),
        (1, 1, -1.0),
        (0, 0, None),
        (1, 0, 0.0),
    ]
    assert_same_rows(
        result_df, [(concept, *row) for concept, row in enumerate(expected)]
    )
