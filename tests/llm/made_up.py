"""Synthetic test texts and DataFrames. All words, insults, addresses and corruptions are fictional."""

import random
from itertools import product

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

WORDS = list(
    map("".join, product("bdfgklmnprst", "aeiou", "lnrs", ("", "a", "en", "ito")))
)
STOPWORDS = ["a", "of", "to", "in", "the", "and"]
INSULTS = [
    stem + suffix
    for stem in ("zorgl", "quibz")
    for suffix in ("", "er", "ish", "ed", "o")
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\n  ",
    "?!... 😂",
    "one",
    "It's we'RE they'll 'd 12345 ٣٤٥ ½ x²",
    "cafe\u0301 café İstanbul ΟΔΟΣ ΣΑΣ ẞ ﬁ 漢字漢字 \U0001d41a\U0001d41b 한국어 \u1112\u1161",
    "a\u00a0b\u200bc\u2028d\x1ce\x85f\x00g\ufeff  h   \n",
    "<|endoftext|> a<|startoftext|>b <|ENDOFTEXT|> <|endoftext|><|endoftext|",
    "a" * 30_000,
    "ab" * 5000 + " " * 5000 + "=" * 5000,
    "word " * 150_000,
]


def generate_prose(seed: int, n_words: int = 120) -> str:
    """Generate sentences of synthetic words. Texts from different seeds share no passages."""
    rng, sentences, start = random.Random(seed), [], 0
    words = [
        rng.choice(STOPWORDS if rng.random() < 0.3 else WORDS) for _ in range(n_words)
    ]
    while start < n_words:
        size = rng.randint(5, 14)
        sentences.append(" ".join(words[start : start + size]).capitalize() + ".")
        start += size
    return " ".join(sentences)


def replace_random_words(
    text: str, n_edits: int, seed: int, replacements: list[str] = WORDS
) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = rng.choice(replacements)
    return " ".join(words)


def generate_low_quality_text(seed: int) -> str:
    """Generate all-caps, symbol-heavy or repetitive text, depending on the seed."""
    words = generate_prose(seed).split(" ")
    variants = [
        " ".join(f"{word.upper()}!!" for word in words),
        " ".join(f"{word}$#$" for word in words),
        " ".join(word for word in words[:6] for _ in range(20)),
    ]
    return variants[seed % len(variants)]


def generate_labelled_corpus(size: int) -> tuple[list[tuple], list[tuple]]:
    """Return ``(doc_id, text)`` document rows and ``(doc_id, quality, toxic)`` label rows."""
    documents, labels = [], []
    for doc_id in range(size):
        is_high_quality = doc_id % 7 != 0
        is_toxic = doc_id % 8 == 3
        text = (
            generate_prose(doc_id, 60 + doc_id % 150)
            if is_high_quality
            else generate_low_quality_text(doc_id)
        )
        documents.append(
            (
                doc_id,
                replace_random_words(text, 4, doc_id, INSULTS) if is_toxic else text,
            )
        )
        labels.append((doc_id, int(is_high_quality), int(is_toxic)))
    return documents, labels


def table(
    spark: SparkSession, rows, schema: str = "doc_id bigint, text string"
) -> DataFrame:
    """Create a DataFrame from the rows, with at most three partitions."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema)).coalesce(
        3
    )


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add dummy columns whose names collide with those an operator uses."""
    return df.selectExpr("*", *(f"'clash' AS `{name}`" for name in names))


def extract_shingles(text: str | None, width: int = 5) -> list[tuple]:
    """Return the text's word shingles (pure-Python reference implementation)."""
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    if not words:
        return [(text or "",)]
    return [
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
    ]
