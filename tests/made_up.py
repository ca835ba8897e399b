"""Input tables for the tests. All words, comments and malformed values are synthetic."""

import random
from datetime import datetime, timedelta, timezone
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from undertone.sources.lexicons import indonesian_affix_rules
from undertone.sources.tables import SCHEMAS

ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<float>": pa.list_(pa.float32()),
}
START_TIME = datetime(2024, 3, 1, tzinfo=timezone.utc)
ROOTS = [
    "".join(parts) for parts in product("bkpst", "aiu", "dlm", ("ok", "ur", "as", "eh"))
]
STOPWORDS = ["yang", "dan", "itu", "dan", "", " ini", "Tapi", "oh ya", "di"]
WORD_CLASSES = ["adverb", "name", "noun", "number", "particle", "verb"]

EDGE_CASE_RAW_TEXTS = [
    None,
    "",
    " \t ",
    "?!... 😂",
    "yang dan ITU Tapi tapi ini",
    "BADOK2 badok-badok ba'dok --badok-- b4d0k 12345 ٣٤٥",
    "cafe\u0301 café ПРИВЕТ 漢字漢字 \U0001d41a\U0001d41b \U0001d41a\U0001d41b\U0001d41c",
    "badok\u00a0kilur\u200bsumas\u2028tameh <b>badok</b> &amp; http://example.com/badok",
    "gk gpp bdk rantai kosong Besar",
    "dimemperbadokkannyalah menyumas menameh memilur mengilur di nya",
    "badok kilur " * 400,
    "a-" * 3000 + "a",
]
EDGE_CASE_LINES = [
    None,
    "",
    " ",
    "   ",
    "badok",
    " badok",
    "badok  kilur ",
    "badok\tkilur sumas\u00a0tameh",
    "BADOK Badok badok",
    "sendiri sekali",
    "ｚｚ \U0001d41a\U0001d41a badok",
    "kilur " * 40,
    "x" * 300 + " sumas",
]


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write each input table as Parquet and return the output directory."""
    for name, rows in tables.items():
        write_table(output_dir / f"{name}.parquet", name, rows)
    return str(output_dir)


def write_table(path: Path, table_name: str, rows: list[tuple]) -> None:
    """Write rows to a single Parquet file using the named table's schema."""
    fields = [field.split() for field in SCHEMAS[table_name].split(",")]
    schema = pa.schema([(column, ARROW_TYPES[dtype]) for column, dtype in fields])
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def generate_synthetic_tables() -> dict[str, list[tuple]]:
    """Generate input tables for two classes with different word distributions.

    The data includes duplicates, hot keys, nulls and boundary-value IDs.
    """
    rng = random.Random(7)

    def sample_label() -> str:
        return rng.choices(["sara", "normal", "Sara"], [10, 20, 1])[0]

    def sample_words(label: str) -> list[str]:
        ranked_roots = ROOTS[::-1] if label == "sara" else ROOTS
        weights = [1 / (rank + 3) for rank in range(len(ROOTS))]
        return rng.choices(ranked_roots, weights, k=rng.randint(2, 14))

    def generate_line(label: str) -> str:
        return " ".join(sample_words(label))

    def generate_raw_text(label: str) -> str:
        templates = [
            "{}",
            "{}",
            "di{}",
            "ber{}an",
            "{}nya",
            "{},",
            "yang {}",
            "{}.",
            "{}zz",
        ]
        return " ".join(
            rng.choice(templates).format(word) for word in sample_words(label)
        ).capitalize()

    def generate_labelled_rows(count: int, generate_text) -> list[tuple]:
        return [
            (label, generate_text(label))
            for label in (sample_label() for _ in range(count))
        ]

    def sample_timestamp(day_offsets: list[int]) -> datetime:
        return START_TIME + timedelta(
            days=rng.choice(day_offsets), minutes=rng.choice([0, 59, 60, 1439])
        )

    duplicates = [(sample_label(), "badok badur balok tumeh") for _ in range(40)]
    train = (
        generate_labelled_rows(180, generate_line)
        + duplicates
        + [(sample_label(), text) for text in EDGE_CASE_LINES]
    )
    doc_ids = [2**63 - 1, -(2**63), *rng.sample(range(-500, 500), len(train) - 2)]
    test = (
        generate_labelled_rows(50, generate_line)
        + duplicates[:3]
        + [(sample_label(), text) for text in [*EDGE_CASE_LINES, "asing"]]
    )
    short_doc_id = doc_ids[-9]
    unique_terms_doc_id = doc_ids[-4]

    comments = (
        generate_labelled_rows(120, generate_raw_text)
        + [("normal", text) for text in EDGE_CASE_RAW_TEXTS] * 2
    )
    feed = [
        (
            2**40 + 3 * i,
            rng.choice([None, 1, 1, 1, 1, 1, 1, 1, *range(2, 16)]),
            rng.choice([None, label]),
            text,
            sample_timestamp([0, 1, 2, 4, 5]) if i % 17 else None,
            sample_timestamp([6]),
        )
        for i, (label, text) in enumerate(comments)
    ]
    feed += [feed[5]] * 70 + rng.sample(feed, 20)
    rng.shuffle(feed)

    upsert_ids = [
        *doc_ids[:15],
        *[doc_ids[20]] * 10,
        short_doc_id,
        *range(900, 915),
        *range(900, 905),
    ]
    upsert_values = generate_labelled_rows(len(upsert_ids) - 4, generate_line)
    upsert_values += [("sara", text) for text in (None, "", "x", "a b")]
    rng.shuffle(upsert_values)
    updates = [
        (i, doc_id, *values, sample_timestamp([1]))
        for i, (doc_id, values) in enumerate(zip(upsert_ids, upsert_values))
    ]
    updates += rng.sample(updates, 8)
    rng.shuffle(updates)

    def generate_file_content(label: str, num_lines: int) -> str:
        return "".join(
            generate_raw_text(label) + rng.choice(["\n", "\r\n", "\r"])
            for _ in range(num_lines)
        )

    duplicate_content = generate_file_content("sara", 12)
    files = [
        ("train", "sara", "\ufeff" + generate_file_content("sara", 30)),
        ("train", "normal", generate_file_content("normal", 60) + "no final line end"),
        *[("train", label, duplicate_content) for label in ("sara", "normal", "sara")],
        ("train", "normal", "\n".join(text or "" for text in EDGE_CASE_RAW_TEXTS)),
        ("test", "sara", generate_file_content("sara", 15) + "\n\r\r\n"),
        ("test", "normal", generate_file_content("normal", 25)),
        *[
            ("test", "normal", text)
            for text in (None, "", "\ufeff", "\n", "\ufeff\ufeffbadok")
        ],
        ("spare", "a/b=c %20", generate_file_content("normal", 3)),
        ("test", "", generate_file_content("normal", 2)),
        ("test", "007", generate_file_content("normal", 2)),
    ]

    requests = [
        *[
            ("term", text, None)
            for text in [*ROOTS[:4], "badok", "BADOK", "", None, "sendiri"]
        ],
        *[("doc", None, doc_id) for doc_id in [*doc_ids[:3], doc_ids[0], doc_ids[190]]],
        *[
            ("doc", None, doc_id)
            for doc_id in [short_doc_id, unique_terms_doc_id, None, 12345]
        ],
        *[
            ("query", text, None)
            for text in [*EDGE_CASE_LINES, generate_line("sara"), " ".join(ROOTS[:60])]
        ],
        ("other", "badok", doc_ids[0]),
    ]
    nan, infinity = float("nan"), float("inf")
    vectors = [
        [3, -4],
        [0, 0],
        [1e-7],
        [],
        None,
        [1, None],
        [nan, 1],
        [infinity],
        [3e38, 3e38],
    ]
    return {
        "train_lines": [(doc_id, *row) for doc_id, row in zip(doc_ids, train)],
        "test_lines": [(i - 5, *row) for i, row in enumerate(test)],
        "raw_comments": feed,
        "train_updates": updates,
        "comment_files": [(2**62 - 2**59 * i, *row) for i, row in enumerate(files)],
        "search_requests": [(i, *row) for i, row in enumerate(requests)],
        "stopword_lines": [(word,) for word in STOPWORDS],
        "dictionary_lines": [
            *[(f"{root} {i}",) for i, root in enumerate(ROOTS) if i % 13 != 12],
            *[
                (text,)
                for text in ("badok", "", " kilur", "Besar 3", "tab\t4", "di", "ilur")
            ],
        ],
        "lemma_forms": [
            ("gk", "tidak"),
            ("gpp", "Tidak-Apa"),
            ("bdk", "dibadok"),
            ("b4d0k", "badok"),
            ("ba'dok", "yang"),
            ("rantai", "gk"),
            ("kosong", None),
            ("Besar", "kecil"),
            ("", "hantu"),
        ],
        "affix_rules": indonesian_affix_rules(),
        "documents": [
            (i - 10, text, rng.choice([label, label, label, "third", None]))
            for i, (label, text) in enumerate(comments)
        ],
        "embeddings": list(enumerate(vectors)),
        "word_readings": [
            *[
                (root, word_class, rng.choice([None, f"{root}-{word_class}"]), weight)
                for root in ROOTS[::2]
                for word_class, weight in zip(rng.sample(WORD_CLASSES, 3), (-1, 1, 1))
            ],
            *[
                (form, "name", "Nama", 0)
                for form in ("Besar", " gk", "itu", "itu", "12345", "")
            ],
        ],
        "class_transitions": [
            (*pair, rng.randint(-2, 2))
            for pair in list(product(WORD_CLASSES, repeat=2))[3:]
        ],
    }
