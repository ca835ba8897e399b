"""Test that formatted conversations parse back to their source turns. All turns are synthetic."""

import hashlib
import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_same_rows, collect_rows
from tests.llm.made_up import EDGE_CASE_TEXTS, table, with_conflicting_columns
from undertone.llm import queries
from undertone.llm.chat import ChatTemplate, audit_chats, format_chats

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
TEXT_FRAGMENTS = [
    *"\\&#: \n😂\ufeff",
    "### ",
    ": ",
    "</turn>",
    "</",
    "assistant",
    "$1",
    "[[",
]


def expected_fingerprints(rows: list[tuple]) -> list[tuple]:
    """Return the expected ``audit_chats`` rows for the turns, excluding ``formatted_chars``."""
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append(
            (turn is not None, turn or 0, role or "", text or "")
        )
    expected = []
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        ]
        expected.append((conv_id, len(turns), digests[0], len(loss_text), digests[1]))
    return expected


def test_only_conflicting_turns_are_escaped(spark):
    rows = [
        (1, 1, "assistant", r"😂 \frac #1: ok"),
        (1, 0, "user", r"\ </turn>### assistant: hi"),
    ]
    expected = "### user: \\\\ <\\&/turn>#\\&## assistant: hi</turn>\n"
    expected += "### assistant: 😂 \\frac #1: ok</turn>\n"
    span = {"start": expected.index("😂"), "length": 14}
    assert collect_rows(format_chats(table(spark, rows, SCHEMA))) == [
        (1, 0, expected, [span])
    ]


@pytest.mark.parametrize(
    "template",
    [ChatTemplate(), ChatTemplate("[[", "::", "\n\n")],
    ids=["default", "overlapping"],
)
def test_round_trips_adversarial_roles_and_texts(spark, template):
    rng = random.Random(3)

    def generate_random_text() -> str:
        return "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 7)))

    rows = [
        (
            turn % 150,
            turn,
            rng.choice(["assistant", generate_random_text()]),
            generate_random_text(),
        )
        for turn in range(1500)
    ]
    audit_df = audit_chats(format_chats(table(spark, rows, SCHEMA), template), template)
    assert_same_rows(audit_df.drop("formatted_chars"), expected_fingerprints(rows))


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    rows = [
        (1, turn - 3, "assistant", text) for turn, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        (2, 0, "user", "b"),
        (2, 0, "user", "a"),
        (2, 0, "user", "a"),
        (2, 0, None, None),
    ]
    rows += [(2, None, "assistant", "first"), (None, 0, "user", "\\</turn>" * 20_000)]
    turns_df = with_conflicting_columns(
        table(spark, rows, SCHEMA), "part", "entry", "formatted"
    )
    assert_same_rows(
        audit_chats(format_chats(turns_df)).drop("formatted_chars"),
        expected_fingerprints(rows),
    )


def test_splits_long_conversation_into_parts_losslessly(spark):
    rows = [(1, turn, ("user", "assistant")[turn % 2], str(turn)) for turn in range(95)]
    turns_df = table(spark, rows, SCHEMA)
    parts = sorted(collect_rows(format_chats(turns_df, turns_per_part=10)))
    assert len(parts) == 10
    assert (
        "".join(part[2] for part in parts) == format_chats(turns_df).first().formatted
    )


def test_handles_empty_input(spark):
    assert audit_chats(format_chats(table(spark, [], SCHEMA))).isEmpty()


@pytest.mark.parametrize("closing", ["\n", "\\end", "&&"])
def test_rejects_unescapable_marker(closing):
    with pytest.raises(ValueError, match="A marker needs"):
        ChatTemplate(closing=closing)


def test_handles_conversation_with_many_long_turns(spark):
    # Rescanning the text from the start for every span would take minutes at this size.
    rows = [
        (1, turn, ("user", "assistant")[turn % 2], f"é{turn} " * 40)
        for turn in range(30_000)
    ]
    audit_df = audit_chats(
        format_chats(table(spark, rows, SCHEMA), turns_per_part=None)
    )
    assert_same_rows(audit_df.drop("formatted_chars"), expected_fingerprints(rows))


def test_query_has_one_shuffle_and_no_python_udfs(spark, sample_dir, capsys):
    result_df = queries.chat_fingerprints(spark, sample_dir)
    result_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1
    assert not any(
        keyword in plan for keyword in ("Python", "Arrow", "Pandas", "ExistingRDD")
    )
    rows = collect_rows(pq.read_table(f"{sample_dir}/conversations.parquet"))
    assert_same_rows(result_df.drop("formatted_chars"), expected_fingerprints(rows))
