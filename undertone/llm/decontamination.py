"""Detect short benchmark items in long documents using size-partitioned MinHash.

An item has *leaked* into a document if its containment, the fraction of its distinct shingles found
in the document, reaches a threshold. An item shorter than a shingle is treated as a single shingle
of its own width, so it only matches in full. In scripts written without spaces, each character
counts as a word.

The corpus is scanned once, regardless of benchmark size. If the benchmark index fits within the
broadcast threshold, it is searched map-side. Otherwise the scan emits the signatures that pass a
size-bounded Bloom filter, and these are joined with the item signatures. In both cases, each
candidate is verified by computing its exact containment in the full document.

Benchmarks often prefix thousands of questions with the same instruction, which would make every
document containing it a candidate for all of them. To avoid this, signatures for items with such
*boilerplate* use only their rarest shingles. Verification still uses all shingles.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from undertone.kernels.arrays import to_lists
from undertone.llm.batches import (
    CodeShippingWrapper,
    flatten_lists,
    map_slices,
    parent_indices,
    sanitize_text,
)
from undertone.llm.containment import SINGLE_SHINGLE_KEY, PartitionIndex, SizePartition
from undertone.llm.rejection import text_mark, drop_rejected
from undertone.llm.shingles import (
    SHINGLE_WORDS,
    shingle,
    segment_unspaced_scripts,
    split_words,
)
from undertone.operators.joins import get_broadcast_threshold, join_by_popularity
from undertone.sources.workspace import ScratchTables, materialize

# Upper bounds used to estimate index size.
INDEX_BYTES_PER_ITEM = 64
INDEX_BYTES_PER_MINIMUM = 24
INDEX_BYTES_PER_SHINGLE = 8
# Target shingles per 64-bit Bloom filter block. The filter is capped at the broadcast threshold.
SHINGLES_PER_BLOCK = 3
# Offsets of the 6-bit fields in a shingle hash that select which bits to set in its block.
BLOOM_SHIFTS = (0, 6, 12, 18)
# Byte budget for broadcasting the most frequent boilerplate, which avoids hot keys in the join.
COMMON_SHINGLE_BYTES = 2**20

ITEM = "struct<width: int, shingles: array<bigint>>"
TRACES = "struct<held: array<bigint>, signatures: array<bigint>>"
LEAKS = "array<struct<item_id: bigint, shared_shingles: bigint, item_shingles: bigint>>"
LEAK = pa.struct(
    dict.fromkeys(("item_id", "shared_shingles", "item_shingles"), pa.int64())
)


@dataclass(frozen=True)
class LeakSettings:
    """Thresholds and tuning parameters for leak detection.

    Attributes:
        containment: minimum fraction of an item's distinct shingles that a document must contain.
        shingle_words: shingle length in words, for items that are at least this long.
        miss_chance: approximate false negative rate for a leak exactly at the threshold.
        boilerplate_items: a shingle found in at least this many items is treated as boilerplate.
            This is only a performance optimization.
    """

    containment: float = 0.8
    shingle_words: int = SHINGLE_WORDS
    miss_chance: float = 1e-6
    boilerplate_items: int = 8


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Return one row per leaked item per document, without shuffling the documents.

    Every item with at least one word is searched for, so an item that is just a common word matches
    almost everywhere. Texts that are null or have no words never match, and long texts are not
    truncated. Duplicate documents are reported separately, duplicate items count once, and a null
    ID is treated like any other ID. The result is empty if either input is empty. Other columns are
    ignored.

    Args:
        documents: DataFrame with ``doc_id`` and ``text``.
        benchmark: DataFrame with an integer ``item_id`` and ``text``.
        settings: leak detection settings.

    Returns:
        ``doc_id``, ``item_id``, ``shared_shingles``, ``item_shingles`` and ``containment``.
    """
    documents = documents.select("doc_id", "text")
    with ScratchTables(documents.sparkSession, "decontamination") as scratch:
        items = _assign_size_classes(benchmark, settings, scratch)
        partitions, can_broadcast = _plan_partitions(items, settings)
        if can_broadcast:
            leaks_col = _search_broadcast_indexes(items, partitions, settings).alias(
                "leaks"
            )
            leaks = documents.select("doc_id", leaks_col).select(
                "doc_id", F.inline("leaks")
            )
        else:
            leaks = materialize(
                _join_signatures(documents, items, partitions, settings, scratch)
            )
    return leaks.withColumn("containment", F.expr("shared_shingles / item_shingles"))


def drop_leaked(
    documents: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Drop rows whose ``text`` contains a leak (see :func:`find_leaks`), keeping all columns."""
    with ScratchTables(documents.sparkSession, "decontamination") as scratch:
        items = _assign_size_classes(benchmark, settings, scratch)
        partitions, can_broadcast = _plan_partitions(items, settings)
        if can_broadcast:
            return documents.filter(
                F.size(_search_broadcast_indexes(items, partitions, settings)) == 0
            )
        keyed_documents = documents.select("doc_id", text_mark(), "text")
        leaks = _join_signatures(keyed_documents, items, partitions, settings, scratch)
        return drop_rejected(documents, leaks)


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(segment_unspaced_scripts(texts))
    return words.hashes(), words.counts


def _shingle_items(benchmark: DataFrame, shingle_words: int) -> DataFrame:
    """Return each item's surrogate key ``item``, ``item_id``, ``width`` and distinct ``shingles``."""

    def shingle_slice(texts: pa.Array) -> pa.Array:
        hashes, counts = _hash_words(texts)
        widths = np.minimum(counts, shingle_words).astype(np.int32)
        shingles, sizes = shingle(hashes, counts, shingle_words)
        for width in set(widths.tolist()) - {0, shingle_words}:
            short_shingles, short_sizes = shingle(hashes, counts, width)
            shingles[(widths == width)[parent_indices(sizes)]] = short_shingles[
                (widths == width)[parent_indices(short_sizes)]
            ]
        shingle_lists = to_lists(pa.array(shingles.view(np.int64)), sizes)
        return pa.StructArray.from_arrays(
            [widths, shingle_lists], ["width", "shingles"]
        )

    texts = benchmark.select(
        F.col("item_id").cast("bigint"), sanitize_text("text").alias("text")
    )
    shingled = texts.distinct().select(
        "item_id", map_slices(shingle_slice, "text", ITEM).alias("it")
    )
    return shingled.filter("it.width > 0").selectExpr(
        "monotonically_increasing_id() AS item",
        "item_id",
        "it.width",
        "array_distinct(it.shingles) AS shingles",
    )


def _assign_size_classes(
    benchmark: DataFrame, settings: LeakSettings, scratch: ScratchTables
) -> DataFrame:
    """Shingle items, add ``size_class`` and order boilerplate shingles last, rarest first."""
    items = scratch.keep(_shingle_items(benchmark, settings.shingle_words))
    item_shingles = items.selectExpr("item", "explode(shingles) AS shingle")
    shingle_counts = item_shingles.groupBy("shingle").agg(F.count("*").alias("n_items"))
    boilerplate = scratch.keep(
        shingle_counts.filter(F.col("n_items") >= settings.boilerplate_items)
    )
    entries = boilerplate.withColumn("entry", F.struct("n_items", "shingle"))
    item_boilerplate = join_by_popularity(
        item_shingles, entries, "shingle", "n_items", COMMON_SHINGLE_BYTES
    )
    sorted_boilerplate = F.sort_array(F.collect_list("entry")).shingle.alias(
        "boilerplate"
    )
    annotated = items.join(
        item_boilerplate.groupBy("item").agg(sorted_boilerplate), "item", "left"
    )
    classified = annotated.selectExpr(
        "item",
        "item_id",
        "width",
        "nvl(concat(array_except(shingles, boilerplate), boilerplate), shingles) AS shingles",
        f"nvl2(boilerplate, {SINGLE_SHINGLE_KEY}, length(bin(size(shingles))) - 1) AS size_class",
    )
    return scratch.keep(classified)


def _plan_partitions(
    items: DataFrame, settings: LeakSettings
) -> tuple[list[SizePartition], bool]:
    """Return a partition per width and power-of-two size, and whether to broadcast the indexes."""
    grouped = items.withColumn("n", F.size("shingles")).groupBy("width", "size_class")
    stats = grouped.agg(F.min("n"), F.max("n"), F.count("n"), F.sum("n"))
    partitions, n_bytes = [], 0
    for width, size_class, min_size, max_size, n_items, n_shingles in stats.collect():
        size_range = range(min_size, max_size + 1)
        partition = SizePartition.tuned(
            width, size_class, size_range, settings.containment, settings.miss_chance
        )
        partitions.append(partition)
        n_bytes += n_items * INDEX_BYTES_PER_ITEM + n_shingles * INDEX_BYTES_PER_SHINGLE
        n_bytes += partition.most_minima(n_items, n_shingles) * INDEX_BYTES_PER_MINIMUM
    return partitions, n_bytes <= get_broadcast_threshold(items.sparkSession)


def _get_partition_items(
    items: pa.Table, partition: SizePartition
) -> tuple[np.ndarray, ...]:
    """Return the row indices, flattened shingles and shingle counts of a partition's items."""
    masks = (
        pc.equal(items[name], getattr(partition, name))
        for name in ("width", "size_class")
    )
    rows = np.flatnonzero(pc.and_(*masks))
    shingles, sizes = flatten_lists(items["shingles"].take(rows))
    return rows, shingles.view(np.uint64), sizes


def _search_broadcast_indexes(
    items: DataFrame, partitions: list[SizePartition], settings: LeakSettings
) -> Column:
    """Return a column of the leaks in ``text``. ``items`` must be small enough to broadcast."""
    items_table, indexes = items.toArrow(), {}
    for partition in partitions:
        rows, shingles, sizes = _get_partition_items(items_table, partition)
        index = items_table["item_id"].take(rows), PartitionIndex(
            partition, shingles, sizes
        )
        indexes.setdefault(partition.width, []).append(index)
    broadcast_indexes = items.sparkSession.sparkContext.broadcast(
        CodeShippingWrapper(indexes)
    )

    def search_slice(texts: pa.Array) -> pa.Array:
        words = _hash_words(texts)
        leaks = [[] for _ in range(len(texts))]
        for width, width_indexes in broadcast_indexes.value.items():
            shingles, lengths = shingle(*words, width)
            for item_ids, index in width_indexes:
                for text_idx, item_idx, n_shared in index.search(
                    shingles, lengths, settings.containment
                ):
                    leaks[text_idx].append(
                        (item_ids[item_idx].as_py(), n_shared, index.sizes[item_idx])
                    )
        return pa.array(leaks, pa.list_(LEAK))

    return map_slices(search_slice, sanitize_text("text"), LEAKS)


def _join_signatures(
    documents: DataFrame,
    items: DataFrame,
    partitions: list[SizePartition],
    settings: LeakSettings,
    scratch: ScratchTables,
) -> DataFrame:
    """Find leaks by joining on signatures, for a benchmark of any size. AQE handles skewed keys."""

    def compute_signatures(item_batch: pa.Array) -> pa.Array:
        table = pa.Table.from_struct_array(item_batch.flatten())
        signature_chunks = []
        for partition in partitions:
            rows, shingles, sizes = _get_partition_items(table, partition)
            item_indices, minima = partition.item_minima(shingles, sizes)
            signatures = partition.signatures(minima)
            signature_chunks.append(
                (np.tile(rows[item_indices], len(signatures)), signatures.ravel())
            )
        return _group_shingles_by_row(signature_chunks, len(table))

    item_col = F.array(F.struct("width", "size_class", "shingles"))
    with_signatures = items.select(
        "item",
        map_slices(compute_signatures, item_col, "array<bigint>", 1024).alias("all"),
    )
    item_signatures = scratch.keep(
        with_signatures.selectExpr("item", "explode(array_distinct(all)) AS signature")
    )

    key_columns = documents.drop("text").columns
    scanned = documents.select(
        *key_columns,
        _candidate_shingles_and_signatures(items, partitions).alias("traces"),
    )
    candidate_docs = scratch.keep(
        scanned.filter("size(traces.signatures) > 0").selectExpr(
            *key_columns,
            "monotonically_increasing_id() AS suspect",
            "array_distinct(traces.held) AS held",
            "array_distinct(traces.signatures) AS signatures",
        )
    )
    pairs = (
        _candidates(candidate_docs, item_signatures)
        .join(items, "item")
        .join(candidate_docs, "suspect")
    )
    overlaps = pairs.selectExpr(
        *key_columns,
        "item_id",
        "bigint(size(array_intersect(held, shingles))) AS shared_shingles",
        "bigint(size(shingles)) AS item_shingles",
    )
    return overlaps.filter(
        F.expr("shared_shingles / item_shingles") >= settings.containment
    )


def _candidates(candidate_docs: DataFrame, item_signatures: DataFrame) -> DataFrame:
    """Return the distinct (``suspect``, ``item``) pairs that share a signature."""
    doc_signatures = candidate_docs.selectExpr(
        "suspect", "explode(signatures) AS signature"
    )
    return (
        doc_signatures.join(item_signatures, "signature")
        .select("suspect", "item")
        .distinct()
    )


def _candidate_shingles_and_signatures(
    items: DataFrame, partitions: list[SizePartition]
) -> Column:
    """Return a column of the shingles and signatures in ``text`` that pass the Bloom filter."""
    bloom = items.sparkSession.sparkContext.broadcast(_build_bloom_filter(items))

    def prefilter_slice(texts: pa.Array) -> pa.Array:
        words = _hash_words(texts)
        shingle_chunks = []
        signature_chunks = []
        for width in {partition.width for partition in partitions}:
            shingles, lengths = shingle(*words, width)
            is_hit = _might_contain(bloom.value, shingles)
            shingle_chunks.append((parent_indices(lengths)[is_hit], shingles[is_hit]))
            for partition in (p for p in partitions if p.width == width):
                text_indices, positions = partition.windows(lengths)
                window_has_hit = is_hit[positions].any(axis=0)
                minima = partition.window_minima(shingles[positions[:, window_has_hit]])
                signatures = partition.signatures(minima)
                hash_idx, window_idx = np.nonzero(
                    _might_contain(bloom.value, signatures)
                )
                signature_chunks.append(
                    (
                        text_indices[window_has_hit][window_idx],
                        signatures[hash_idx, window_idx],
                    )
                )
        fields = [
            _group_shingles_by_row(chunks, len(texts))
            for chunks in (shingle_chunks, signature_chunks)
        ]
        return pa.StructArray.from_arrays(fields, ["held", "signatures"])

    return map_slices(prefilter_slice, sanitize_text("text"), TRACES)


def _group_shingles_by_row(
    found: list[tuple[np.ndarray, np.ndarray]], n_rows: int
) -> pa.Array:
    """Group (row indices, shingles) array pairs into one shingle list per row."""
    rows, shingles = map(np.concatenate, zip(*found))
    sorted_shingles = shingles[np.argsort(rows)].view(np.int64)
    return to_lists(pa.array(sorted_shingles), np.bincount(rows, minlength=n_rows))


def _build_bloom_filter(items: DataFrame) -> np.ndarray:
    """Build a blocked Bloom filter of all item shingles, aggregating blocks on the executors."""
    target_blocks = (
        items.selectExpr("sum(size(shingles))").first()[0] // SHINGLES_PER_BLOCK
    )
    blocks = np.zeros(
        max(min(target_blocks, get_broadcast_threshold(items.sparkSession) // 8), 1),
        np.uint64,
    )
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(col, {n}) & 63))" for n in BLOOM_SHIFTS
    )
    block = F.expr(f"shiftrightunsigned(col, 24) % {len(blocks)} AS block")
    block_masks = (
        items.select(F.explode("shingles"))
        .groupBy(block)
        .agg(F.expr(f"bit_or({bitmask_sql})"))
    )
    block_indices, values = (
        column.to_numpy() for column in block_masks.toArrow().columns
    )
    blocks[block_indices] = values.view(np.uint64)
    return blocks


def _might_contain(blocks: np.ndarray, shingles: np.ndarray) -> np.ndarray:
    block = blocks[(shingles >> 24) % len(blocks)]
    return np.all(
        [block >> (shingles >> shift & 63) & 1 for shift in BLOOM_SHIFTS], axis=0
    )
