"""Test that byte-level BPE encoding matches tiktoken and decoding restores the text."""

import hashlib
import random

import numpy as np
import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import assert_same_rows, collect_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    generate_prose,
    table,
    with_conflicting_columns,
)
from undertone.llm import merging, queries
from undertone.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, read_rank_file
from undertone.llm.perfect_hash import find_seeds, compute_slots
from undertone.llm.shingles import mix

BYTES = {bytes([byte]): byte for byte in range(256)}


def library(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def ranks(tokenizer_dir):
    return read_rank_file(queries.tokenizer_path(queries.RANK_FILE, tokenizer_dir))


def assert_round_trip(spark, ranks, texts):
    bpe = ByteBpe(spark, ranks)
    reference = library(ranks)
    documents_df = with_conflicting_columns(
        table(spark, enumerate(texts)), "ids", "decoded"
    )
    encoded_df = documents_df.select("doc_id", bpe.encode("text").alias("ids"))
    assert sorted(
        collect_rows(encoded_df.withColumn("decoded", bpe.decode("ids")))
    ) == [
        (doc_id, reference.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in enumerate(texts)
    ]


def test_round_trips_edge_case_long_duplicate_and_random_texts(spark, ranks):
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices("".join(EDGE_CASE_TEXTS[2:10]), k=60)) for _ in range(300)
    ]
    assert_round_trip(
        spark,
        ranks,
        [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, generate_prose(1, 450_000), *random_texts],
    )


def test_pretokenization_matches_tiktoken_across_unicode_versions(spark, ranks):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x20000),
        *range(0x20000, 0x40000, 50),
    ]
    texts = [
        " ".join(f"{chr(code)}'s" for code in code_points[offset::200])
        for offset in range(200)
    ]
    assert_round_trip(spark, ranks, texts)


def test_exact_vocabulary_match_takes_precedence_over_merges(spark):
    ranks = BYTES | {b"aa": 256, b"xyz": 257, b"bc": 258, b"ab": 259, b"aaa": 300}
    assert_round_trip(spark, ranks, ["xyz", "xyzxyz", "aaaaa", "abc", "aab"])


@pytest.mark.parametrize(
    "texts", [[], [None], ["a"]], ids=["no rows", "no words", "no misses"]
)
def test_round_trips_minimal_input(spark, texts):
    assert_round_trip(spark, BYTES, texts)


def test_null_and_unknown_ids_decode_to_replacement_characters(spark):
    ids_df = table(
        spark, [(None,), ([97, None, -1, 256, 10**6, 98],)], "ids array<int>"
    )
    decoded_df = ids_df.select(ByteBpe(spark, BYTES).decode("ids"))
    assert collect_rows(decoded_df) == [(b"",), (("a" + "\ufffd" * 4 + "b").encode(),)]


def test_replaces_invalid_utf8_bytes(spark):
    invalid_df = spark.sql("SELECT CAST(X'61FF' AS string) AS text")
    assert collect_rows(invalid_df.select(ByteBpe(spark, BYTES).encode("text"))) == [
        ([97, 239, 191, 189],)
    ]


def test_rejects_vocabulary_with_missing_bytes(spark):
    with pytest.raises(ValueError, match="no token for the byte 0"):
        ByteBpe(spark, {b"a": 0})


@pytest.mark.parametrize("size", [1, 2, 3, 17, 50_000])
def test_hash_is_perfect_and_minimal(size):
    keys = mix(np.arange(size, dtype=np.uint64))
    assert sorted(compute_slots(keys, find_seeds(keys))) == list(range(size))


@settings(deadline=None, max_examples=300, database=None)
@given(st.lists(st.integers(0, 2), max_size=30), st.randoms(use_true_random=False))
def test_heap_merge_matches_naive_merge(symbols, rng):
    ranks = [{} for _ in range(12)]
    merged_ids = list(range(3, 12))
    for rank, merged_id in enumerate(merged_ids):
        ranks[rng.randrange(merged_id)].setdefault(rng.randrange(merged_id), rank)
    expected = list(symbols)
    while pairs := [
        (ranks[a][b], pos)
        for pos, (a, b) in enumerate(zip(expected, expected[1:]))
        if b in ranks[a]
    ]:
        rank, pos = min(pairs)
        expected[pos : pos + 2] = [merged_ids[rank]]
    assert merging.merge_pairs(symbols, ranks, merged_ids) == len(symbols) - len(
        expected
    )
    assert [symbol for symbol in symbols if symbol != merging.MERGED_AWAY] == expected


def test_cache_size_is_bounded(monkeypatch):
    monkeypatch.setattr(merging, "MEMO_ENTRIES", 5)
    cache = {}
    for start in range(0, 100, 4):
        words = ["x" * size for size in range(start, start + 4)]
        assert merging.map_with_cache(words, cache, len) == list(
            range(start, start + 4)
        )
        assert len(cache) <= 9 and all(
            len(word) <= merging.MEMO_WORD_LENGTH for word in cache
        )


def test_sample_document_digests_match_tiktoken(spark, sample_dir, ranks):
    encoding, expected = library(ranks), []
    for doc_id, text in collect_rows(
        pq.read_table(f"{sample_dir}/documents.parquet").select([0, 1])
    ):
        ids = encoding.encode_ordinary(text)
        digests = (
            hashlib.sha256(x.encode()).hexdigest()
            for x in (",".join(map(str, ids)), text)
        )
        expected.append((doc_id, len(ids), *digests))
    assert_same_rows(queries.token_round_trips(spark, sample_dir), expected)
