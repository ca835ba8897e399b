"""Remove long word sequences that also occur in an earlier document, using an FM-index per shard.

Searching every shard for every document would be quadratic, so the data is sharded by content:

1. Documents are split into passages such that identical windows fall in passages with the same
   anchor.
2. Passages whose anchor occurs in multiple documents are shuffled to that anchor's shard. All other
   text cannot be a duplicate and is not indexed.
3. Each shard indexes its distinct passages and queries the index with its documents' passages. A
   window is a duplicate if its matching statistic against earlier documents is at least the window
   size.

To limit skew, the passages of a hot anchor are salted into *lanes*, which go to different shards.
Only the first document containing a window in each lane remains unresolved, and is reprocessed with
the whole window as its anchor. Each pass divides the number of candidates by the lane size.

Hashes only determine which shard searches a passage. The index compares the actual words.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from undertone.kernels.arrays import not_null_mask, to_lists
from undertone.llm.batches import (
    deduplicate_by_doc_id,
    map_text_rows,
    concat_ranges,
    sanitize_text,
)
from undertone.llm.fm_index import FmIndex
from undertone.llm.passages import Runs, SpacedWords, build_anchored_runs, remove_words
from undertone.operators.joins import join_by_popularity
from undertone.operators.partitioning import ensure_min_partitions
from undertone.sources.workspace import ScratchTables, materialize, releasing_shuffles

# Target number of words per shard, regardless of how many documents share them.
SHARD_WORDS = 300_000
# Byte budget for broadcasting the most frequent anchors, which avoids hot keys in the anchor join.
HOT_ANCHOR_BYTES = 2**20

PASSAGE_SCHEMA = (
    "doc_id bigint, anchor bigint, n_lanes bigint, text string, starts array<bigint>"
)
MATCH_SCHEMA = (
    "doc_id bigint, starts array<bigint>, offset bigint, length bigint, text string"
)
RESULT_SCHEMA = (
    "doc_id bigint, n_words bigint, n_removed bigint,"
    " removed array<struct<start: bigint, length: bigint>>, text string"
)


@dataclass(frozen=True)
class SubstringDedupSettings:
    """Settings for substring deduplication. Only ``window`` affects the result.

    Attributes:
        window: Minimum number of consecutive words that counts as a duplicate.
        anchor_words: Length of the shingles that anchors are chosen from. Shorter shingles produce
            fewer, longer passages but are more often shared by chance.
        lane_passages: Target number of passages with the same anchor to send to one shard.
    """

    window: int = 50
    anchor_words: int = 12
    lane_passages: int = 512

    def __post_init__(self):
        if min(self.window, self.anchor_words) < 1 or self.lane_passages < 2:
            raise ValueError(
                f"{self} needs windows and anchors of a word, and lanes of two."
            )


def remove_duplicate_substrings(
    documents: DataFrame,
    settings: SubstringDedupSettings = SubstringDedupSettings(),
    keep_layout: bool = False,
) -> DataFrame:
    """Remove every word covered by a window that also occurs in a document with a smaller ID.

    Windows are matched against the original input, and duplicates within a document are kept. Null
    text is treated as empty. Rows with the same ID are deduplicated using ``min(text)``. Rows with
    a null ID are returned but excluded from matching. Very long texts are distributed across shards
    like many short ones. Empty input produces no rows, and columns other than ``doc_id`` and
    ``text`` are ignored.

    The remaining words are joined with single spaces. With ``keep_layout``, line breaks and
    indentation are preserved instead, so a document without duplicates is returned unchanged.

    Returns:
        One row per document with ``doc_id``, ``n_words`` and ``n_removed``; the ``removed``
        intervals, each a zero-based ``start`` and a ``length`` in words; and the remaining ``text``.
    """
    spark = documents.sparkSession
    texts = deduplicate_by_doc_id(documents)
    with ScratchTables(spark, "substring-dedup") as scratch, releasing_shuffles(spark):
        intervals = reduce(
            DataFrame.union, _find_duplicate_intervals(texts, settings, scratch)
        )
        intervals_agg = F.collect_list(F.struct("start", "length")).alias("intervals")
        intervals_by_doc = materialize(intervals.groupBy("doc_id").agg(intervals_agg))
    null_id_texts = documents.filter("doc_id IS NULL").select(
        sanitize_text("text").alias("text")
    )
    with_intervals = texts.join(intervals_by_doc, "doc_id", "left").unionByName(
        null_id_texts, True
    )
    deduplicate_batch = partial(_remove_intervals, keep_layout=keep_layout)
    return map_text_rows(with_intervals, deduplicate_batch, RESULT_SCHEMA)


def _find_duplicate_intervals(
    texts: DataFrame, settings: SubstringDedupSettings, scratch: ScratchTables
) -> Iterator[DataFrame]:
    """Yield each pass's duplicate intervals (``doc_id``, ``start``, ``length``), which may overlap.

    Each pass processes *segments*: a ``text`` that begins at word offset ``start`` in its document.
    """
    segments = texts.withColumn("start", F.lit(0).cast("bigint"))
    settings = replace(
        settings, anchor_words=min(settings.anchor_words, settings.window)
    )
    count_fn = F.count
    while not segments.isEmpty():
        anchors = scratch.keep(_extract_anchors(segments, settings))
        anchor_counts = anchors.groupBy("anchor").agg(
            count_fn("doc_id").alias("n_holders"),
            F.expr("min(doc_id) < max(doc_id) AS is_shared"),
        )
        shared_anchors = scratch.keep(
            anchor_counts.filter("is_shared").drop("is_shared")
        )
        n_passages = shared_anchors.agg(F.sum("n_holders")).first()[0] or 0

        passages = _find_shared_passages(
            segments, anchors, shared_anchors, settings, scratch
        )
        matches = scratch.keep(_search_shards(passages, n_passages, settings.window))
        yield matches.filter("text IS NULL").select("doc_id", "start", "length")
        segments = matches.filter("text IS NOT NULL").select("doc_id", "text", "start")
        # In later passes, a document's passages for an anchor are identical, so count them once.
        settings = replace(settings, anchor_words=settings.window)
        count_fn = F.count_distinct
    yield texts.sparkSession.createDataFrame(
        [], "doc_id bigint, start bigint, length bigint"
    )


def _extract_anchors(
    segments: DataFrame, settings: SubstringDedupSettings
) -> DataFrame:
    """Return each passage's ``anchor`` with the ``doc_id`` and ``start`` of its segment."""

    def list_anchors(batch: pa.RecordBatch) -> pa.Table:
        runs = build_anchored_runs(
            SpacedWords.of(batch["text"]), settings.window, settings.anchor_words
        )
        anchors = to_lists(
            pa.array(runs.values), np.bincount(runs.rows, minlength=len(batch))
        )
        return pa.table(
            {"doc_id": batch["doc_id"], "start": batch["start"], "anchors": anchors}
        )

    schema = "doc_id bigint, start bigint, anchors array<bigint>"
    anchors_by_segment = map_text_rows(
        ensure_min_partitions(segments), list_anchors, schema
    )
    return anchors_by_segment.selectExpr(
        "doc_id", "start", "explode(anchors) AS anchor"
    )


def _find_shared_passages(
    segments: DataFrame,
    anchors: DataFrame,
    shared_anchors: DataFrame,
    settings: SubstringDedupSettings,
    scratch: ScratchTables,
) -> DataFrame:
    """Return each document's distinct passages with a shared anchor, and their word offsets."""

    def extract_passages(batch: pa.RecordBatch) -> pa.Table:
        texts = SpacedWords.of(batch["text"])
        target_anchors, n_lanes = batch["wanted"].flatten().flatten()
        runs = build_anchored_runs(texts, settings.window, settings.anchor_words)
        anchor_indices = pc.index_in(runs.values, target_anchors)
        rows, starts, n_windows, anchor_hashes = runs.select(
            not_null_mask(anchor_indices)
        )
        lengths = n_windows + settings.window - 1
        columns = {
            "doc_id": batch["doc_id"].take(rows),
            "anchor": anchor_hashes,
            "n_lanes": n_lanes.take(anchor_indices.drop_null()),
            "text": texts.joined(
                concat_ranges(texts.firsts[rows] + starts, lengths), lengths
            ),
        }
        passages = pa.table(
            columns | {"start": batch["start"].to_numpy()[rows] + starts}
        )
        distinct_passages = passages.group_by(
            list(columns), use_threads=False
        ).aggregate([("start", "list")])
        return distinct_passages.rename_columns([*columns, "starts"])

    lane_counts = shared_anchors.withColumn(
        "n_lanes", F.expr(f"ceil(n_holders / {settings.lane_passages})")
    )
    matched_anchors = join_by_popularity(
        anchors, lane_counts, "anchor", "n_holders", HOT_ANCHOR_BYTES
    )
    anchors_agg = F.collect_set(F.struct("anchor", "n_lanes")).alias("wanted")
    anchors_by_segment = scratch.keep(
        matched_anchors.groupBy("doc_id", "start").agg(anchors_agg)
    )
    return map_text_rows(
        ensure_min_partitions(segments).join(anchors_by_segment, ["doc_id", "start"]),
        extract_passages,
        PASSAGE_SCHEMA,
    )


def _search_shards(passages: DataFrame, n_passages: int, window: int) -> DataFrame:
    """Return duplicate intervals (null ``text``) and unresolved segments (non-null ``text``)."""

    def search(shard: pa.Table) -> pa.Table:
        return _search_shard(shard, window)

    spark = passages.sparkSession
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    min_shards = math.ceil(n_passages * 1.5 * window / SHARD_WORDS)
    n_shards = max(min_shards, spark.sparkContext.defaultParallelism)
    shard_id = F.expr(
        f"pmod(xxhash64(anchor, pmod(xxhash64(doc_id, text), n_lanes)), {n_shards})"
    )
    # Assign shards to partitions round-robin, since hash partitioning would cause skew.
    with_shard_id = passages.withColumn("shard", shard_id.cast("int"))
    shards = with_shard_id.repartitionById(n_partitions, "shard").groupBy("shard")
    matches = shards.applyInArrow(search, MATCH_SCHEMA).withColumn(
        "start", F.explode("starts")
    )
    return matches.selectExpr("doc_id", "start + offset AS start", "length", "text")


def _search_shard(shard: pa.Table, window: int) -> pa.Table:
    """Return a ``MATCH_SCHEMA`` row for each run of duplicate or unresolved windows."""
    encoded = shard["text"].combine_chunks().dictionary_encode()
    texts = SpacedWords.of(encoded.dictionary)
    text_ids = encoded.indices.to_numpy()
    symbols = texts.words.dictionary_encode().indices.to_numpy() + 1
    doc_ranks = np.unique(shard["doc_id"].to_numpy(), return_inverse=True)[1] + 1
    min_doc_ranks = _min_by_group(text_ids, doc_ranks)
    index = FmIndex(symbols, texts.counts, min_doc_ranks)

    # All later documents containing a passage get the same result, so they share one query.
    _, query_rows, query_ids = np.unique(
        2 * text_ids + (doc_ranks > min_doc_ranks[text_ids]),
        return_index=True,
        return_inverse=True,
    )
    query_lengths = texts.counts[text_ids[query_rows]]
    query_symbols = symbols.take(
        concat_ranges(texts.firsts[text_ids[query_rows]], query_lengths)
    )
    match_lengths = index.matching_statistics(
        query_symbols, query_lengths, doc_ranks[query_rows]
    )

    n_windows = texts.n_windows(window)[text_ids]
    window_match_lengths = match_lengths.take(
        concat_ranges((np.cumsum(query_lengths) - query_lengths)[query_ids], n_windows)
    )
    runs = Runs.of(window_match_lengths >= window, n_windows)
    has_other_lanes = shard["n_lanes"].to_numpy()[runs.rows] > 1
    rows, offsets, window_counts, is_duplicate = runs.select(
        runs.values | has_other_lanes
    )
    lengths = window_counts + window - 1
    unresolved_indices = concat_ranges(
        texts.firsts[text_ids[rows]] + offsets, lengths * ~is_duplicate
    )
    return pa.table(
        {
            "doc_id": shard["doc_id"].take(rows),
            "starts": shard["starts"].take(rows),
            "offset": offsets,
            "length": lengths,
            "text": pc.if_else(
                is_duplicate,
                None,
                texts.joined(unresolved_indices, lengths * ~is_duplicate),
            ),
        }
    )


def _min_by_group(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    min_values = np.full(groups.max() + 1, values.max())
    np.minimum.at(min_values, groups, values)
    return min_values


def _remove_intervals(batch: pa.RecordBatch, keep_layout: bool) -> pa.Table:
    """Remove the duplicate ``intervals`` from each text and return ``RESULT_SCHEMA`` rows."""
    texts = SpacedWords.of(batch["text"])
    starts, lengths = (
        field.to_numpy() for field in batch["intervals"].flatten().flatten()
    )
    n_intervals = pc.list_value_length(batch["intervals"]).fill_null(0).to_numpy()
    is_removed = np.zeros(len(texts.words), bool)
    is_removed[
        concat_ranges(np.repeat(texts.firsts, n_intervals) + starts, lengths)
    ] = True

    runs = Runs.of(is_removed, texts.counts)
    removed_runs = runs.select(runs.values)
    n_removed = np.bincount(removed_runs.rows, removed_runs.sizes, len(batch)).astype(
        int
    )
    merged_intervals = pa.StructArray.from_arrays(
        [removed_runs.starts, removed_runs.sizes], ["start", "length"]
    )
    if keep_layout:
        remaining_text = remove_words(batch["text"], is_removed)
    else:
        remaining_text = texts.joined(
            np.flatnonzero(~is_removed), texts.counts - n_removed
        )
    return pa.table(
        {
            "doc_id": batch["doc_id"],
            "n_words": texts.counts,
            "n_removed": n_removed,
            "removed": to_lists(
                merged_intervals, np.bincount(removed_runs.rows, minlength=len(batch))
            ),
            "text": remaining_text,
        }
    )
