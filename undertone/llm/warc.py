"""Write pages to WARC 1.1 archives and read individual records back by location.

Each record is a separate gzip member. Payloads are deduplicated: later pages with identical bytes
become *revisit* records that reference the *response* record containing the payload.
"""

import hashlib
import uuid
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from undertone.llm.archive_files import ArchiveFiles
from undertone.llm.batches import Batches, iter_rows, to_batches, sanitize_text
from undertone.operators.partitioning import repartition_by_keys
from undertone.sources.folders import Folder
from undertone.sources.workspace import ScratchTables, releasing_shuffles

MIN_REVISIT_BYTES = 100
MAX_FILE_BYTES = 10**9
# Salt buckets for the digest join key, to avoid skew from common payloads such as the empty one.
DIGEST_SALTS = 4096
# Records that start in the same byte range of this size are read by the same task.
READ_STRETCH_BYTES = 2**20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BLANK_LINE = b"\r\n\r\n"

CAPTURE = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
RECORD = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "refers_to_url": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def target_uri(url: Column | str) -> Column:
    """Return a non-empty, header-safe URL, with control characters removed and spaces as %20."""
    printable = F.trim(F.regexp_replace(sanitize_text(url), r"\p{Cntrl}", ""))
    return F.coalesce(
        F.nullif(F.replace(printable, F.lit(" "), F.lit("%20")), F.lit("")),
        F.lit("about:blank"),
    )


def write_warc(
    pages: DataFrame, folder: str, captured_at: datetime | None = None
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html`` into a new shared folder.

    The payload is the UTF-8 encoded HTML, or empty if that is null. Among identical payloads of at
    least 100 bytes, every row with the smallest page ID is written as a response. A page with a
    null ID is never the target of a revisit, and a missing URL becomes ``about:blank``. Long pages
    are not split, empty input produces an archive with no records, and other columns are ignored.

    Returns:
        The capture index, also saved in the folder: ``page_id``, ``url``, and the record's
        ``file``, ``offset`` and ``length``. Unreferenced files are orphans left by lost tasks.
    """
    spark = pages.sparkSession
    archive = Folder(pages.sparkSession, folder)
    if archive.names():
        raise FileExistsError(f"{folder} is not empty.")
    uri = (archive / "records").uri()
    captures_path = (archive / "captures").path
    date = (
        f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )

    def write_records(batches: Batches) -> Batches:
        with ArchiveFiles(uri) as files:

            def write_page(page: dict) -> tuple:
                if files.name is None or files.written >= MAX_FILE_BYTES:
                    files.start(".warc.gz")
                return (
                    page["page_id"],
                    page["url"],
                    *files.append(format_record(date, **page)),
                )

            yield from to_batches(map(write_page, iter_rows(batches)), CAPTURE)

    payloads = pages.select(
        F.col("page_id").cast("bigint"),
        target_uri("url").alias("url"),
        F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
    ).withColumn("digest", F.sha2("payload", 256))
    salted = payloads.withColumn(
        "salt", F.expr(f"pmod(xxhash64(page_id, url), {DIGEST_SALTS})")
    )
    grouped = salted.where(F.length("payload") >= MIN_REVISIT_BYTES).groupBy(
        "digest", "salt"
    )
    first_page = F.expr(
        "min(struct(page_id, url)) FILTER (WHERE page_id IS NOT NULL) AS first"
    )
    canonical_pages = grouped.agg(first_page, F.count("*").alias("n")).selectExpr(
        "digest",
        "salt",
        "min(first) OVER (PARTITION BY digest) AS first",
        "sum(n) OVER (PARTITION BY digest) AS n_copies",
    )

    with ScratchTables(spark, "warc") as scratch, releasing_shuffles(spark):
        duplicate_digests = scratch.keep(
            canonical_pages.where("n_copies > 1").drop("n_copies")
        )
        records = salted.join(duplicate_digests, ["digest", "salt"], "left").selectExpr(
            *payloads.columns,
            "nullif(first.page_id, page_id) AS refers_to",
            "first.url AS refers_to_url",
        )
        records.mapInArrow(write_records, from_arrow_schema(CAPTURE)).write.parquet(
            captures_path
        )
    return spark.read.parquet(captures_path)


def read_records(captures: DataFrame, folder: str) -> DataFrame:
    """Read the record at each ``file``, ``offset`` and ``length``, verifying response digests.

    Returns:
        ``page_id``, ``url`` and ``record_type``; ``refers_to`` and ``refers_to_url`` for revisits;
        the ``payload_bytes`` and ``payload_digest`` of the full payload; and ``payload`` for
        responses.
    """
    uri = (Folder(captures.sparkSession, folder) / "records").uri()

    def read(batches: Batches) -> Batches:
        with ArchiveFiles(uri) as files:
            raw_records = (
                files.read(*location.values()) for location in iter_rows(batches)
            )
            yield from to_batches(map(parse_record, raw_records), RECORD)

    locations = captures.select("file", "offset", "length").dropna()
    partitioned = repartition_by_keys(
        locations, "file", F.expr(f"offset DIV {READ_STRETCH_BYTES}")
    )
    return partitioned.sortWithinPartitions("file", "offset").mapInArrow(
        read, from_arrow_schema(RECORD)
    )


def format_record(
    date: str,
    page_id: int | None,
    url: str,
    payload: bytes,
    digest: str,
    refers_to: int | None = None,
    refers_to_url: str | None = None,
) -> bytes:
    """Serialize a response record, or a revisit with only HTTP headers if ``refers_to`` is set."""
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_head("HTTP/1.1 200 OK", http_headers) + (
        payload if refers_to is None else b""
    )
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        headers |= {
            "WARC-Type": "revisit",
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(refers_to, digest),
            "WARC-Refers-To-Target-URI": refers_to_url,
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": refers_to,
        }
    return _format_head("WARC/1.1", headers) + block + BLANK_LINE


def parse_record(record: bytes) -> tuple:
    """Parse a record into the ``RECORD`` fields. Raises on a response payload digest mismatch."""
    headers, body = _parse_head(record)
    http_headers, payload = _parse_head(body[: int(headers["Content-Length"])])
    digest = headers["WARC-Payload-Digest"].removeprefix("sha256:")
    is_response = headers["WARC-Type"] == "response"
    if is_response and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"The payload of {headers['WARC-Record-ID']} is damaged.")
    page_id, refers_to = (
        int(headers[name]) if name in headers else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    return (
        page_id,
        headers["WARC-Target-URI"],
        headers["WARC-Type"],
        refers_to,
        headers.get("WARC-Refers-To-Target-URI"),
        int(http_headers["Content-Length"]),
        digest,
        payload if is_response else None,
    )


def _record_id(page_id: int | None, digest: str) -> str:
    """Return a deterministic ID, so a revisit can reference a response without looking it up."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id} {digest}').urn}>"


def _format_head(first_line: str, headers: dict) -> bytes:
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + BLANK_LINE


def _parse_head(message: bytes) -> tuple[dict[str, str], bytes]:
    head, _, body = message.partition(BLANK_LINE)
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:]), body
