"""Compare token counts against encoding lengths from the tokenizers library."""

import random

import pytest
from tokenizers import Tokenizer

from tests.comparison import assert_same_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    generate_prose,
    table,
    with_conflicting_columns,
)
from undertone.llm import queries
from undertone.llm.token_counts import read_merge_rules

RANDOM_TEXTS = [
    "".join(random.Random(seed).choices("".join(EDGE_CASE_TEXTS[2:10]), k=60))
    for seed in range(300)
]
# Letters and digits that Unicode added after version 16.
RANDOM_TEXTS += ["a\u0558b", "x\u088fy's", "\U00011de0\U00011de1!", "the\U000323b0the"]
CONTEXT_LIMIT_TEXTS = ["a " * 2048, "a " * 2049]


@pytest.mark.parametrize(
    "texts",
    [
        [
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS,
            generate_prose(1, 450_000),
            *RANDOM_TEXTS,
            *CONTEXT_LIMIT_TEXTS,
        ],
        [None],
        [],
    ],
    ids=["odd", "no words", "no rows"],
)
def test_token_counts_match_tokenizers_library(spark, tokenizer_dir, tmp_path, texts):
    rows = [(i or None, text) for i, text in enumerate(texts)]
    documents = with_conflicting_columns(
        table(spark, rows), "n_tokens", "n_bytes", "over_limit"
    )
    documents.write.parquet(str(tmp_path / "documents.parquet"))

    tokenizer = Tokenizer.from_file(
        queries.tokenizer_path(queries.MERGE_FILE, tokenizer_dir)
    )
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    expected = [
        (doc_id, len((text or "").encode()), len(encoding), len(encoding) > 2048)
        for (doc_id, text), encoding in zip(rows, encodings)
    ]
    assert_same_rows(queries.document_token_counts(spark, str(tmp_path)), expected)


def test_rejects_unsupported_tokenizer(tokenizer_dir):
    with pytest.raises(ValueError, match="is no lower-casing"):
        read_merge_rules(queries.tokenizer_path("byte_bpe_50k.json", tokenizer_dir))
