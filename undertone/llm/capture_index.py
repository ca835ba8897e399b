"""A two-level index from URLs to record locations.

Captures are sorted by a key that starts with the reversed host, so a site and its subdomains are
adjacent. The sorted lines are compressed in blocks, and a sparse block index stores each block's
first and last key. A lookup binary-searches the block index and range-reads only matching blocks.

Each range partition of the sort writes one file, with its block index as a footer. The manifest
of these files has the same schema as a block index and is searched the same way.
"""

import json
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from undertone.llm.archive_files import ArchiveFiles
from undertone.llm.batches import Batches, iter_rows, to_batches
from undertone.llm.warc import CAPTURE, read_records, target_uri
from undertone.operators.partitioning import repartition_by_keys
from undertone.sources.folders import Folder
from undertone.sources.workspace import ScratchTables, materialize

LINES_PER_BLOCK = 3000
# Captures host, port, path and query after an optional scheme and user. Ignores the fragment.
URL_PARTS_PATTERN = r"^(?:[A-Za-z][\w+.-]*://)?(?:[^/?#@]*@)?([^/?#]*?)(:\d*)?(?![^/?#])([^?#]*)\??([^#]*)"

# A key range and the location of its gzip member.
INDEX_ENTRY_SCHEMA = pa.schema(
    {
        "low": pa.string(),
        "high": pa.string(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)


def url_key(url: Column | str) -> Column:
    """The sort key: ``https://www.Blog.example.org/a?y&x#top`` has ``org,example,blog)/a?x&y``.

    Scheme, user, a leading ``www``, the ports 80 and 443 and the order of parameters do not count.
    """
    host, port, path, query = (
        F.regexp_extract(target_uri(url), URL_PARTS_PATTERN, n) for n in range(1, 5)
    )
    sorted_params = F.array_join(F.sort_array(F.split(query, "&")), "&")
    return F.concat(
        _reverse_host(host),
        F.lit(")"),
        F.when(port.isin(":", ":80", ":443"), "").otherwise(port),
        F.when(path == "", "/").otherwise(path),
        F.when(query == "", "").otherwise(F.concat(F.lit("?"), sorted_params)),
    )


def _reverse_host(host: Column | str) -> Column:
    labels = F.split(F.regexp_replace(F.lower(host), r"^www\d*\.|\.$", ""), r"\.")
    return F.array_join(F.reverse(labels), ",")


def write_capture_index(
    captures: DataFrame, folder: str, lines_per_block: int = LINES_PER_BLOCK
) -> None:
    """Write an index of the captures from ``write_warc`` to the archive folder.

    A URL can have any number of captures, which may span multiple blocks and files.
    """
    index_dir = Folder(captures.sparkSession, folder) / "index"
    uri = (index_dir / "blocks").uri()

    def write_partition(batches: Batches) -> Batches:
        lines, block_index = iter_rows(batches), []
        with ArchiveFiles(uri) as files:
            while block := list(islice(lines, lines_per_block)):
                if not block_index:
                    files.start(".cdxj.gz")
                content = "".join(
                    f"{line['key']} {line['capture']}\n" for line in block
                )
                location = files.append(content.encode())
                block_index.append((block[0]["key"], block[-1]["key"], *location))
            if block_index:
                location = files.append(json.dumps(block_index).encode())
                yield from to_batches(
                    [(block_index[0][0], block_index[-1][1], *location)],
                    INDEX_ENTRY_SCHEMA,
                )

    lines = captures.select(
        url_key("url").alias("key"),
        F.to_json(F.struct(*CAPTURE.names)).alias("capture"),
    )
    sorted_lines = lines.repartitionByRange("key", "capture").sortWithinPartitions(
        "key", "capture"
    )
    sorted_lines.mapInArrow(
        write_partition, from_arrow_schema(INDEX_ENTRY_SCHEMA)
    ).write.parquet((index_dir / "files").path)


def find_captures_by_url(urls: DataFrame, folder: str) -> DataFrame:
    """Return each capture matching the key of any ``url`` once. Null means ``about:blank``."""
    keys = urls.select(url_key("url").alias("low")).distinct()
    return _scan_key_ranges(keys.withColumn("high", F.col("low")), folder)


def find_captures_by_domain(domains: DataFrame, folder: str) -> DataFrame:
    """Return the captures for each distinct, non-null ``domain``, including its subdomains."""
    hosts = domains.select(_reverse_host("domain").alias("host")).dropna().distinct()
    # In a key, the host is followed by ")", or by "," for a subdomain. "-" sorts right after ",".
    return _scan_key_ranges(
        hosts.selectExpr("host || ')' AS low", "host || '-' AS high"), folder
    )


def read_pages(captures: DataFrame, folder: str) -> DataFrame:
    """Read records like ``read_records``, also resolving the ``payload`` of each revisit.

    Each referenced response is looked up in the index by URL and read once for all its revisits.
    Both sides of the join are materialized so adaptive execution can split skewed payloads.
    """
    with ScratchTables(captures.sparkSession, "replay") as scratch:
        records = scratch.keep(read_records(captures, folder))
        revisits = records.where("record_type = 'revisit'").drop("payload")
        references = revisits.selectExpr(
            "refers_to AS page_id", "refers_to_url AS url"
        ).distinct()
        locations = find_captures_by_url(references, folder).join(
            references, ["page_id", "url"], "left_semi"
        )
        responses = read_records(locations, folder).where("record_type = 'response'")
        payloads = scratch.keep(
            responses.select("payload_digest", "payload").distinct()
        )
        resolved = revisits.join(payloads, "payload_digest", "left")
        return materialize(
            records.where("record_type = 'response'").unionByName(resolved)
        )


def _scan_key_ranges(ranges: DataFrame, folder: str) -> DataFrame:
    """Return the captures with a key between ``low`` and ``high``, inclusive, for each range.

    Matching blocks are repartitioned so that wide ranges are read in parallel. The file manifest
    is broadcast, as it has at most one row per shuffle partition of the indexing job.
    """
    spark = ranges.sparkSession
    index_dir = Folder(spark, folder) / "index"
    uri = (index_dir / "blocks").uri()
    manifest_rows = spark.read.parquet((index_dir / "files").path).collect()
    manifest = spark.sparkContext.broadcast(sorted(map(tuple, manifest_rows)))

    def find_blocks(batches: Batches) -> Batches:
        with ArchiveFiles(uri) as files:
            load_block_index = lru_cache(4)(
                lambda *location: json.loads(files.read(*location))
            )
            matching_blocks = (
                (low, high, *block)
                for low, high in map(dict.values, iter_rows(batches))
                for location in _iter_overlapping_entries(manifest.value, low, high)
                for block in _iter_overlapping_entries(
                    load_block_index(*location), low, high
                )
            )
            yield from to_batches(matching_blocks, INDEX_ENTRY_SCHEMA)

    def read_blocks(batches: Batches) -> Batches:
        with ArchiveFiles(uri) as files:
            load_block = lru_cache(1)(
                lambda *location: _parse_block(files.read(*location))
            )
            matching_captures = (
                capture
                for low, high, *location in map(dict.values, iter_rows(batches))
                for capture in _iter_overlapping_entries(
                    load_block(*location), low, high
                )
            )
            yield from to_batches(
                matching_captures, pa.schema({"capture": pa.string()})
            )

    sorted_ranges = ranges.repartitionByRange("low").sortWithinPartitions("low")
    blocks = repartition_by_keys(
        sorted_ranges.mapInArrow(find_blocks, from_arrow_schema(INDEX_ENTRY_SCHEMA)),
        "file",
        "offset",
    )
    lines = blocks.sortWithinPartitions("file", "offset").mapInArrow(
        read_blocks, "capture string"
    )
    return lines.select(
        F.from_json("capture", from_arrow_schema(CAPTURE)).alias("c")
    ).select("c.*")


def _iter_overlapping_entries(entries: list, low: str, high: str) -> Iterator[tuple]:
    """Yield ``rest`` for each sorted ``(first_key, last_key, *rest)`` entry overlapping a range."""
    start = bisect_left(entries, low, key=itemgetter(1))
    stop = bisect_right(entries, high, key=itemgetter(0))
    return (tuple(entry[2:]) for entry in entries[start:stop])


def _parse_block(block: bytes) -> list[tuple[str, str, str]]:
    lines = (line.split(" ", 1) for line in block.decode().split("\n")[:-1])
    return [(key, key, capture) for key, capture in lines]
