"""Test that license matching tolerates only cosmetic differences. Holders and documents are synthetic."""

import hashlib
import textwrap
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
import regex

from tests.comparison import assert_same_rows, collect_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    generate_prose,
    table,
    with_conflicting_columns,
)
from undertone.llm import canonical_text as rules
from undertone.llm import queries
from undertone.llm.license_texts import (
    APACHE_HEADER,
    HEADERS,
    MIT,
    SHORT_TEXTS,
    get_license_variants,
    load_long_texts,
)
from undertone.llm.licenses import known_licenses, read_license_files, scan_licenses

BSD = SHORT_TEXTS["BSD-3-Clause"]
LONG = load_long_texts()
ALL_RIGHTS_RESERVED_ID = "LicenseRef-All-Rights-Reserved"
ONE_LINE_MIT = " ".join(MIT.split())
SAMPLE_CODE = "\nint main() {\n  return 0;\n}\n"

FULL_MATCH_CASES = {
    **{text: license_id for license_id, text in (SHORT_TEXTS | HEADERS).items()},
    **{text: license_id for license_id, text in LONG.items()},
    LONG["Apache-2.0"].replace(
        "[yyyy] [name of copyright owner]", "2019 Jo, Inc."
    ): "Apache-2.0",
    LONG["Apache-2.0"].partition("APPENDIX")[0].replace("\n", "\r\n"): "Apache-2.0",
    LONG["GPL-2.0-only"].replace(
        "51 Franklin Street", "59 Temple Place"
    ): "GPL-2.0-only",
    LONG["GPL-3.0-only"].replace("https:", "http:").upper(): "GPL-3.0-only",
    LONG["MPL-2.0"].replace("non-exclusive", "exclusive"): None,
    "All rights reserved.": ALL_RIGHTS_RESERVED_ID,
    "Copyright 2020 Jo. All rights reserved.": ALL_RIGHTS_RESERVED_ID,
    "Copyright 2020 Jo.\nAll rights reserved.": ALL_RIGHTS_RESERVED_ID,
    f"Copyright 2020 Jo. {ONE_LINE_MIT}": "MIT",
    f"MIT License Copyright (c) 2020 J. R. Example <jo@example.org> {ONE_LINE_MIT}": "MIT",
    f"Copyright 2020 Jo. Commercial use and AI training are forbidden.\n{MIT}": None,
    f"Copyright 2020 Jo Inc., for personal use\n{MIT}": None,
    f"Copyright 2020 Jo. Ask first.\n{MIT}": None,
    BSD.replace("the copyright holder", "Example Inc.").replace(
        "COPYRIGHT HOLDER", "REGENT"
    ): ("BSD-3-Clause"),
    f"MIT License\n\nCopyright (c) 2021 Jo Example\n{MIT}": "MIT",
    f"The MIT Licence (MIT)\r© Example Ltd.\r\n{MIT.upper()}": "MIT",
    MIT.replace("sublicense", "sub-licence")
    .replace('"', "”")
    .replace(" and ", " & "): "MIT",
    textwrap.fill(MIT, 12, break_long_words=False): "MIT",
    textwrap.indent(f"Copyright [yyyy] [name]\n{APACHE_HEADER}", " * "): "Apache-2.0",
    APACHE_HEADER.replace("http:", "https:"): "Apache-2.0",
    f"Copyright 1999 Jo\nAll rights reserved.\n{BSD.replace('HOLDER', 'OWNER')}": "BSD-3-Clause",
    BSD.replace("1.", "*").replace("2.", "(b)").replace("3.", "-"): "BSD-3-Clause",
    MIT.replace("without restriction", "with restriction"): None,
    f"{MIT} The Software shall be used for good only.": None,
    f"{generate_prose(1, 200_000)} {MIT}": None,
    "Copyright 2020 Jo Example": None,
}

PARTIAL_MATCH_CASES = {
    f"{generate_prose(3)}\n© 2020 Jo. Licensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
    f"/*\n * Copyright 2020 Jo\n{textwrap.indent(APACHE_HEADER, ' * ')} */{SAMPLE_CODE}": [
        "Apache-2.0"
    ],
    f"#!/bin/sh\n# A tool.\n# © Jo\n{textwrap.indent(BSD, '# ', bool)}{SAMPLE_CODE}": [
        "BSD-3-Clause"
    ],
    f"{SAMPLE_CODE}{textwrap.indent(MIT, '// ', bool)}{SAMPLE_CODE}": ["MIT"],
    f"# Tool\n{generate_prose(4)}\n## License\n{MIT}## Thanks\n{generate_prose(5)}": [
        "MIT"
    ],
    f"{generate_prose(6)}\n{HEADERS['MPL-2.0']}\n{generate_prose(7)}": ["MPL-2.0"],
    "/* " * 50_000 + "\n#" * 50_000 + " © a" * 50_000: [],
    f"{generate_prose(1, 200_000)}\nReleased under the MIT License.": ["MIT"],
    f"licenced under CC BY 4.0\n{generate_prose(2)}\nAll rights reserved.\n"
    * 2: ["CC-BY-4.0", ALL_RIGHTS_RESERVED_ID],
    "// SPDX-License-Identifier: GPL-3.0-or-later\nint main;": ["GPL-3.0-or-later"],
    "Not released under the MIT License.": [],
    "Licensed under the Apache License, Version 1.1.": [],
}


def test_detects_full_and_partial_matches(spark):
    texts = [*FULL_MATCH_CASES, *PARTIAL_MATCH_CASES]
    rows = sorted(
        collect_rows(
            scan_licenses(table(spark, enumerate(texts)), known_licenses(spark))
        )
    )
    assert [row[2] for row in rows[: len(FULL_MATCH_CASES)]] == list(
        FULL_MATCH_CASES.values()
    )
    assert [row[3] for row in rows[len(FULL_MATCH_CASES) :]] == list(
        PARTIAL_MATCH_CASES.values()
    )


def canonical_spans(text: str | None) -> list[str]:
    """Return the full canonical text followed by its parts (token-based Python reference)."""
    text = "\n" + regex.sub(r"\r\n?", "\n", (text or "").lower()).replace("\f", "")
    text = regex.sub(rules.COMMENT_PATTERN, r"\n\f\n\g<0>\n\f\n", text)
    text = regex.sub(rules.COPYRIGHT_NOTICE_PATTERN, "\n\f\n", text)
    text = regex.sub(rules.LIST_MARKER_PATTERN, "\n", text).replace("&", " and ")
    tokens = regex.findall(r"[\p{L}\p{N}]+|[\n\f]", text)
    word_positions = [
        position for position, token in enumerate(tokens) if not token.isspace()
    ]
    words = [tokens[position] for position in word_positions]
    for phrases in rules.HOLDER_NAME_CONTEXTS.items():
        prefix, suffix = map(str.split, phrases)
        for start in (
            n + len(prefix) for n, word in enumerate(words) if word == prefix[0]
        ):
            suffix_starts = [
                n
                for n in range(start, start + 15)
                if words[n : n + len(suffix)] == suffix
            ]
            if suffix_starts and words[start - len(prefix) : start] == prefix:
                for position in range(
                    word_positions[start - 1] + 1, word_positions[suffix_starts[0]]
                ):
                    tokens[position] = ""
    for old, new in rules.EQUIVALENT_SPELLINGS.items():
        tokens = [
            new + token[len(old) :] if token.startswith(old) else token
            for token in tokens
        ]
    full_text = "".join(tokens)
    spans = [
        full_text,
        *full_text.split("\f"),
        *full_text.split("\n\n"),
        *full_text.split("\n"),
    ]
    return ["".join(span.split()) for span in spans]


def test_scan_matches_python_reference(spark, sample_dir):
    licenses_by_text = defaultdict(set)
    for license_id, texts in get_license_variants().items():
        for text in texts:
            licenses_by_text[canonical_spans(text)[0]].add(license_id)

    def build_expected_row(doc_id: int, text: str) -> tuple:
        spans = canonical_spans(text)
        digest = hashlib.sha256(spans[0].encode()).hexdigest()
        full_matches = licenses_by_text[spans[0]]
        part_matches = sorted(
            {license_id for span in spans for license_id in licenses_by_text[span]}
        )
        return doc_id, digest, min(full_matches, default=None), part_matches

    sample_rows = collect_rows(
        pq.read_table(f"{sample_dir}/documents.parquet", columns=["doc_id", "text"])
    )
    assert_same_rows(
        queries.document_licenses(spark, sample_dir),
        [build_expected_row(*row) for row in sample_rows],
    )
    cases = list(
        enumerate(
            text
            for text in (*FULL_MATCH_CASES, *PARTIAL_MATCH_CASES)
            if len(text) < 100_000
        )
    )
    result_df = scan_licenses(table(spark, cases), known_licenses(spark))
    assert_same_rows(result_df, [build_expected_row(*row) for row in cases])


def test_reads_custom_licenses_from_directory(spark, tmp_path):
    (tmp_path / "Made-Up-1.0+.txt").write_text(
        f"Copyright <year> <holder>\n\n{generate_prose(1)}\n"
    )
    result_df = scan_licenses(
        table(spark, [(1, generate_prose(1))]), read_license_files(spark, str(tmp_path))
    )
    assert result_df.first().license == "Made-Up-1.0+"


@pytest.mark.parametrize("broadcast", [True, False])
def test_handles_custom_licenses_and_edge_case_rows(request, spark, broadcast):
    if not broadcast:
        request.getfixturevalue("no_broadcast")
    license_rows = [
        ("B", "One!"),
        ("A", "one"),
        ("A", "ONE"),
        ("C", None),
        ("D", "..."),
        (None, "one"),
    ]
    licenses_df = with_conflicting_columns(
        table(spark, license_rows, "license string, text string"), "digest"
    )
    rows = [*enumerate(EDGE_CASE_TEXTS), (5, "one"), (None, "One.")]
    documents_df = with_conflicting_columns(
        table(spark, rows), "license", "digest", "line", "lines"
    )
    result_df = scan_licenses(documents_df, licenses_df)

    digest = hashlib.sha256(b"one").hexdigest()
    matched_df = result_df.where("license IS NOT NULL OR size(part_licenses) > 0")
    assert_same_rows(
        matched_df, [(doc_id, digest, "A", ["A", "B"]) for doc_id in (5, None)]
    )
    assert result_df.count() == len(EDGE_CASE_TEXTS) + 1


def test_handles_empty_input(spark):
    licenses_df = known_licenses(spark)
    documents_df = table(spark, [(1, MIT)])
    assert scan_licenses(documents_df.limit(0), licenses_df).isEmpty()
    assert [
        row[2:]
        for row in collect_rows(scan_licenses(documents_df, licenses_df.limit(0)))
    ] == [(None, [])]


def test_query_prunes_columns_and_has_no_python_udfs(spark, sample_dir, capsys):
    queries.document_licenses(spark, sample_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert not any(
        keyword in plan for keyword in ("Python", "Arrow", "Pandas", "ExistingRDD")
    )
    assert (
        "BroadcastHashJoin" in plan
        and "ReadSchema: struct<doc_id:bigint,text:string>" in plan
    )
