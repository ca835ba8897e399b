"""Tests for column functions, stemming and annotation on hand-written, synthetic text."""

from datetime import date, datetime, timezone
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import brute_force
from tests.comparison import assert_same_rows, collect_rows
from undertone.functions import text, times
from undertone.kernels.viterbi import viterbi_decode
from undertone.operators.annotation import annotate
from undertone.operators.stemming import Stemmer
from undertone.sources.lexicons import indonesian_affix_rules, read_lexicon_tables
from undertone.sources.tables import SCHEMAS


@pytest.mark.parametrize(
    "function, cases",
    [
        (
            text.split_terms,
            {
                "a  b": ["a", "", "b"],
                " a": ["", "a"],
                "a ": ["a"],
                "": [""],
                "  ": [],
                None: [""],
            },
        ),
        (text.split_terms, {"a\tb \n": ["a\tb", "\n"], " \n": ["", "\n"]}),
        (
            text.split_lines,
            {
                "x y\r\n\nz\rw": ["x y", "", "z", "w"],
                "\ufeffa\n": ["a"],
                "\n": [""],
                "": [],
            },
        ),
        (text.split_lines, {"a\u2028b\x85c\x0b": ["a\u2028b\x85c\x0b"], None: []}),
        (text.tokenize, {"Anak-anak bermain. Gol!": ["Anak-anak", "bermain", "Gol"]}),
        (text.tokenize, {"a--b_c'": ["a", "b", "c"], "it's 2²": ["it's", "2²"]}),
        (text.tokenize, {"a-" * 50_000 + "a": ["a-" * 50_000 + "a"], None: []}),
        (text.strip_non_letters, {"anak-anak": "anakanak", "gol2": "gol", "123": ""}),
        (
            text.is_term,
            {"Bola": True, "di": False, "gol2": False, "für": True, "abc\n": False},
        ),
        (text.letter_runs, {"Ab ÄBC-def1gh": ["äbc", "def"]}),
    ],
)
def test_text_functions(spark, function, cases):
    texts_df = spark.createDataFrame([(case,) for case in cases], "text string")
    assert dict(collect_rows(texts_df.select("text", function("text")))) == cases


def test_utc_day_and_hour_ignore_session_time_zone(spark, setting):
    setting("spark.sql.session.timeZone", "Asia/Kathmandu")
    df = spark.sql("SELECT TIMESTAMP '1969-12-31 23:59:59.5Z' AS moment")
    assert collect_rows(
        df.select(times.utc_day("moment"), times.utc_hour("moment"))
    ) == [(date(1969, 12, 31), datetime(1969, 12, 31, 23, tzinfo=timezone.utc))]


def stem_words(spark, words, roots, rules):
    def to_df(values):
        return spark.createDataFrame([(value,) for value in values], "word string")

    rules_df = spark.createDataFrame(rules, SCHEMAS["affix_rules"])
    return (
        Stemmer(to_df(roots), rules_df)
        .stem(to_df(words), "word")
        .select("word", "root")
    )


def test_stemmer_strips_indonesian_affixes(spark):
    roots = {
        "bukunya": "buku",
        "dimakan": "makan",
        "menulis": "tulis",
        "menyapu": "sapu",
    }
    stemmed_df = stem_words(
        spark, [*roots, "xyzkan"], roots.values(), indonesian_affix_rules()
    )
    assert dict(collect_rows(stemmed_df)) == {**roots, "xyzkan": "xyzkan"}


def test_stage_with_prefix_and_suffix_rules_applies_only_one(spark):
    rules = [
        (-2, 1, "b$", ""),
        (-2, 5, "^a", "cc"),
        (9, 2, "^ca", ""),
        (10, 1, "ab$", "c"),
    ]
    rules += [(10, 2, "^c", ""), (10, 10, "^cc", "b")]
    words = [
        "".join(letters)
        for size in range(1, 6)
        for letters in product("abc", repeat=size)
    ]
    roots = {"", *words[2::7]}
    expected = [(word, brute_force.stem(word, roots, rules)) for word in words]
    assert_same_rows(stem_words(spark, words, roots, rules[::-1]), expected)


def test_stemmer_without_rules_leaves_words_unchanged(spark):
    assert collect_rows(stem_words(spark, ["dimakan"], ["makan"], [])) == [
        ("dimakan", "dimakan")
    ]


def test_first_matching_rule_takes_precedence_in_large_rule_set(spark):
    rules = [(1, number, f"^{number}x", "") for number in range(10_001)]
    rules[2000], rules[10_000] = (1, 2000, "^a", "early"), (1, 10_000, "^a", "late")
    assert collect_rows(stem_words(spark, ["a"], ["early", "late"], rules)) == [
        ("a", "early")
    ]


def test_annotate_matches_hand_labeled_sentences(spark, data_dir):
    texts = [
        "Itu bisa. Ani bisa dikilur 3.5 BADOKNYA!?\u00a0... yang\nbdk",
        None,
        " ?! ",
    ]
    readings = [
        ("bisa", "noun", "venom", 1),
        ("bisa", "auxiliary", "can", 2),
        ("itu", "determiner", None, 0),
        ("ani", "name", "Ani", 0),
    ]
    transitions = [
        ("determiner", "noun", 3),
        ("auxiliary", "verb", 1),
        ("particle", "noun", -1),
    ]
    annotated_df = annotate(
        spark.createDataFrame(list(enumerate(texts)), "id int, text string"),
        read_lexicon_tables(spark, data_dir),
        spark.createDataFrame(readings, SCHEMAS["word_readings"]),
        spark.createDataFrame(transitions, SCHEMAS["class_transitions"]),
    )
    assert sorted(collect_rows(annotated_df.drop("id"))) == [
        (0, 0, "Itu", "determiner", "itu"),
        (1, 0, "bisa", "noun", "venom"),
        (2, 1, "Ani", "name", "Ani"),
        (3, 1, "bisa", "auxiliary", "can"),
        (4, 1, "dikilur", "verb", "kilur"),
        (5, 1, "3", "number", "3"),
        (6, 1, "5", "number", "5"),
        (7, 1, "BADOKNYA", "noun", "badok"),
        (8, 2, "yang", "particle", "yang"),
        (9, 2, "bdk", "verb", "badok"),
    ]


CLASSES = st.sampled_from("abc")
WEIGHTS = st.integers(-1, 1)


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(
        st.lists(st.dictionaries(CLASSES, WEIGHTS, min_size=1), max_size=5), max_size=4
    ),
    st.dictionaries(st.tuples(CLASSES, CLASSES), WEIGHTS),
)
def test_viterbi_matches_first_best_path_from_brute_force(sentences, transitions):
    def score_path(path):
        transition_weights = (
            transitions.get((a, b), 0) for (a, _), (b, _) in zip(path, path[1:])
        )
        return sum(emission for _, emission in path) + sum(transition_weights)

    lattices = [[sorted(token.items()) for token in sentence] for sentence in sentences]
    tokens = [token for sentence in lattices for token in sentence]
    readings = [
        ("abc".index(tag), emission) for token in tokens for tag, emission in token
    ]
    sizes = (np.array(list(map(len, lists)), int) for lists in (tokens, lattices))
    transition_matrix = np.array(
        [[transitions.get((a, b), 0) for b in "abc"] for a in "abc"]
    )
    choices = viterbi_decode(
        *np.reshape(readings, (-1, 2)).T, *sizes, transition_matrix
    )
    expected = [
        reading
        for sentence in lattices
        for reading in max(product(*sentence), key=score_path)
    ]
    assert [token[choice] for token, choice in zip(tokens, choices)] == expected
