"""Tests for WARC format validity and capture index lookups. All pages are synthetic."""

import gzip
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest

from tests.comparison import assert_same_rows, collect_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    generate_prose,
    table,
    with_conflicting_columns,
)
from undertone.llm import queries, queries_sql, warc
from undertone.llm.capture_index import (
    find_captures_by_domain,
    find_captures_by_url,
    read_pages,
    url_key,
    write_capture_index,
)

SCHEMA = "page_id bigint, url string, html string"
EDGE_CASE_URLS = [
    None,
    "",
    " ",
    "no scheme",
    "http://bücher.example/😂\u2028",
    "a.example/\r\nX: y",
]
PAGES = [
    *(
        (n, f"https://s{n % 9}.example.org/{n}", generate_prose(n % 70))
        for n in range(100)
    ),
    *((n, "http://hot.example.net/", generate_prose(500)) for n in range(200, 260)),
    *((300 + n, url, "x" * 99) for n, url in enumerate(EDGE_CASE_URLS)),
    *(
        (400 + n, "http://example.org", text)
        for n, text in enumerate(EDGE_CASE_TEXTS * 2)
    ),
    *((n, "http://example-two.org/", "é" * 50) for n in (2**63 - 1, -(2**63))),
    (500, "http://notexample.org/", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = str(tmp_path_factory.mktemp("an archive"))
    capture_time = datetime(2024, 3, 1, 12)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(warc, "MAX_FILE_BYTES", 20_000)
        pages = table(spark, PAGES, SCHEMA)
        captures = warc.write_warc(
            pages, archive_dir, capture_time.replace(tzinfo=timezone.utc)
        )
    write_capture_index(captures, archive_dir, lines_per_block=7)
    return archive_dir


@pytest.mark.parametrize("rows", [PAGES, []], ids=["odd", "empty"])
def test_archive_round_trip_matches_sql(spark, tmp_path, setting, rows):
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    pages = with_conflicting_columns(
        table(spark, rows, SCHEMA), "digest", "first", "file", "low"
    )
    pages.write.parquet(str(tmp_path / "pages.parquet"))
    with duckdb.connect() as conn:
        conn.read_parquet(f"{tmp_path}/pages.parquet/*.parquet").create_view("pages")
        expected = pa.table(conn.sql(queries_sql.ARCHIVED_PAGES))
    result = queries.archived_pages(spark, str(tmp_path))
    assert result.columns == expected.column_names
    assert_same_rows(result, collect_rows(expected))


def test_files_are_standard_gzipped_warc(archive):
    records = []
    files = list(Path(archive, "records").glob("*.warc.gz"))
    for path in files:
        with gzip.open(path) as file:
            while version := file.readline():
                lines = (line.decode()[:-2] for line in iter(file.readline, b"\r\n"))
                headers = dict(line.split(": ", 1) for line in lines)
                block = file.read(int(headers["Content-Length"]))
                assert (version, file.read(4)) == (b"WARC/1.1\r\n", b"\r\n\r\n")
                assert headers["WARC-Date"] == "2024-03-01T12:00:00Z"
                records.append((headers, block.split(b"\r\n\r\n", 1)[1]))
    bodies = {headers["WARC-Record-ID"]: body for headers, body in records}
    restored = [
        (int(h["Page-ID"]), bodies.get(h.get("WARC-Refers-To"), b)) for h, b in records
    ]
    assert sorted(restored) == sorted(
        (page_id, (html or "").encode()) for page_id, _, html in PAGES
    )
    assert len(files) > 3 and len(bodies) == len(PAGES)


def test_revisit_records_resolve_payloads_from_unselected_responses(spark, archive):
    payloads = {page_id: (html or "").encode() for page_id, _, html in PAGES}
    expected = []
    for page_id, payload in payloads.items():
        canonical_id = min(
            other_id for other_id in payloads if payloads[other_id] == payload
        )
        refers_to = (
            canonical_id if canonical_id != page_id and len(payload) >= 100 else None
        )
        if page_id % 2 or page_id % 10 > 4:
            record_type = "response" if refers_to is None else "revisit"
            expected.append((page_id, record_type, refers_to, payload))
    assert {row[2] for row in expected} - {None, *(row[0] for row in expected)}
    captures = find_captures_by_url(table(spark, PAGES, SCHEMA), archive)
    pages = read_pages(
        captures.filter("pmod(page_id, 2) = 1 OR pmod(page_id, 10) > 4"), archive
    )
    assert_same_rows(
        pages.select("page_id", "record_type", "refers_to", "payload"), expected
    )


def test_url_key_canonicalizes_urls(spark):
    expected_keys = {
        "https://www.Blog.example.org/a?y&x#top": "org,example,blog)/a?x&y",
        "HTTP://jo@example.org:80": "org,example)/",
        "example.org.:8080/A b?": "org,example):8080/A%20b",
        "http://example.org?q=http://a/b": "org,example)/?q=http://a/b",
        None: "about:blank)/",
    }
    urls = table(spark, zip(expected_keys), "url string")
    assert dict(collect_rows(urls.select("url", url_key("url")))) == expected_keys


def test_url_lookup_finds_all_captures_across_blocks(spark, archive):
    urls = [
        "https://WWW.hot.example.net",
        "hot.example.net/#x",
        "s3.example.org/12",
        "0",
        "zz.zz",
    ]
    captures = find_captures_by_url(table(spark, zip(urls), "url string"), archive)
    assert sorted(row[0] for row in collect_rows(captures)) == [12, *range(200, 260)]
    payloads = (
        warc.read_records(captures, archive)
        .filter("record_type = 'response'")
        .select("payload")
    )
    assert_same_rows(
        payloads, [(generate_prose(12).encode(),), (generate_prose(500).encode(),)]
    )


def test_domain_lookup_includes_subdomains_and_excludes_similar_domains(spark, archive):
    domains = table(
        spark, [("Example.org",), ("example.org",), (None,)], "domain string"
    )
    page_ids = sorted(
        row[0] for row in collect_rows(find_captures_by_domain(domains, archive))
    )
    assert page_ids == [*range(100), *range(400, 400 + 2 * len(EDGE_CASE_TEXTS))]


def test_lookup_reads_only_required_index_blocks(spark, tmp_path):
    archive_dir = str(tmp_path)
    write_capture_index(
        warc.write_warc(table(spark, PAGES[:100], SCHEMA), archive_dir), archive_dir, 7
    )
    (index_file,) = (tmp_path / "index" / "blocks").iterdir()
    # Corrupt the first block so that any lookup that reads it fails.
    index_file.write_bytes(bytes(40) + index_file.read_bytes()[40:])
    assert (
        find_captures_by_url(table(spark, [PAGES[8]], SCHEMA), archive_dir).count() == 1
    )
    with pytest.raises(Exception, match="gzip"):
        find_captures_by_url(table(spark, [PAGES[0]], SCHEMA), archive_dir).count()


def test_handles_null_and_duplicate_page_ids(spark, tmp_path):
    rows = [
        (page_id, "http://example.org/", generate_prose(1))
        for page_id in (None, 1, 1, 2)
    ]
    captures = warc.write_warc(table(spark, rows, SCHEMA), str(tmp_path))
    records = warc.read_records(captures, str(tmp_path)).select("page_id", "refers_to")
    assert_same_rows(records, [(None, 1), (1, None), (1, None), (2, 1)])


def test_rejects_payload_with_digest_mismatch():
    record = warc.format_record(
        "2024-03-01T12:00:00Z", 1, "about:blank", b"text", "0" * 64, None
    )
    with pytest.raises(ValueError, match="damaged"):
        warc.parse_record(record)


def test_write_fails_if_archive_exists(spark, archive):
    with pytest.raises(FileExistsError):
        warc.write_warc(table(spark, [], SCHEMA), archive)
