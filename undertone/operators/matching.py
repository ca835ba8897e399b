"""Match probes to items by broadcast or tiled cogroup, and merge the resulting candidates.

Probes have a ``probe_id``, a ``vector``, the preferences of items to exclude (``barred``), and a
minimum score level (``floor``). Each task scores its rows with a matrix product and emits only
candidates: one list of at most ``k`` items per probe. Pairs are never materialized as rows.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from undertone.kernels.arrays import (
    coalesce_batches,
    not_null_mask,
    to_lists,
    to_matrix,
)
from undertone.kernels.matching import top_k_pairs_pruned
from undertone.operators.joins import broadcast_if_small
from undertone.operators.partitioning import repartition_by_keys
from undertone.operators.windows import top_n_per_group
from undertone.sources.workspace import ScratchTables

PROBE_COLUMNS = ["probe_id", "vector", "barred", "floor"]
# Approximate row and byte limits for each side of a tile. The tighter limit applies.
TILE_ROWS, TILE_BYTES = 131_072, 32 * 2**20
TILE_KEY = ["cell", "lane", "shard"]
# A scan emits candidates once per this many bytes of items.
SCAN_BYTES = 32 * 2**20


@dataclass(frozen=True)
class TopKMatcher:
    """Finds the top ``k`` matches, as ``match_type`` structs, among vectors of size ``width``.

    A match's first fields are ``level`` and ``preference``, so greater structs are better matches.
    """

    width: int
    k: int
    match_type: StructType

    def scan(self, probes: DataFrame, items: DataFrame) -> DataFrame:
        """Find candidates by broadcasting a small set of probes. The items are not shuffled."""
        probes_bc = items.sparkSession.sparkContext.broadcast(
            probes.select(PROBE_COLUMNS).toArrow()
        )
        width, k = self.width, self.k

        def match_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in coalesce_batches(batches, SCAN_BYTES):
                valid_items = chunk.filter(chunk["vector"].is_valid())
                if len(valid_items) and len(probes_bc.value):
                    yield from _find_candidate_matches(
                        width, k, probes_bc.value, valid_items
                    ).to_batches()

        return items.mapInArrow(match_batches, self._challenger_type())

    def meet_few(self, probes: DataFrame, items: pa.Table) -> DataFrame:
        """Find candidates in a small in-memory table of items. The probes are not shuffled."""
        width, k = self.width, self.k

        def match_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if len(items):
                    yield from _find_candidate_matches(
                        width, k, pa.table(batch), items
                    ).to_batches()

        return probes.select(PROBE_COLUMNS).mapInArrow(
            match_batches, self._challenger_type()
        )

    def join_cells(
        self, probe_cells: DataFrame, items: DataFrame, scratch: ScratchTables
    ) -> DataFrame:
        """Find candidates among the items that share a ``cell`` with each probe."""
        find_candidates = partial(_find_candidate_matches, self.width, self.k)
        sides = (probe_cells.select("cell", *PROBE_COLUMNS), "probe_id"), (
            items,
            "preference",
        )
        return meet_in_tiles(
            *sides, self.width, find_candidates, self._challenger_type(), scratch
        )

    def merge(self, probes: DataFrame, candidates: DataFrame) -> DataFrame:
        """Add a ``matches`` column with each probe's top ``k`` candidates."""
        # Only the k lists with the best first entries can contribute, which bounds each group.
        order = [F.expr("found[0].level").desc(), F.expr("found[0].preference").desc()]
        top_k = F.expr(
            f"slice(sort_array(flatten(collect_list(found)), false), 1, {self.k})"
        )
        top_lists_df = top_n_per_group(candidates, ["probe_id"], order, self.k)
        matches_df = (
            top_lists_df.groupBy("probe_id").agg(top_k.alias("matches")).hint("merge")
        )
        empty_array = F.array().cast(ArrayType(self.match_type))
        return probes.join(matches_df, "probe_id", "left").withColumn(
            "matches", F.nvl("matches", empty_array)
        )

    def _challenger_type(self) -> StructType:
        return (
            StructType()
            .add("probe_id", "long")
            .add("found", ArrayType(self.match_type))
        )


def meet_in_tiles(
    left: tuple[DataFrame, str],
    right: tuple[DataFrame, str],
    width: int,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType,
    scratch: ScratchTables,
) -> DataFrame:
    """Cogroup two materialized tables by ``cell`` and apply ``func`` to each tile, without its keys.

    Each side is a table and its row ID column. A cell's left rows are hashed into lanes and its
    right rows into shards, with bucket counts scaled to the row counts. Each (lane, shard) pair is
    a tile, so no task holds an entire skewed cell. Vectors have ``width`` entries.
    """
    tile_rows = min(TILE_ROWS, TILE_BYTES // (8 * (width + 8)))

    def count_buckets(df: DataFrame, bucket_col: str) -> DataFrame:
        return df.groupBy("cell").agg(
            F.expr(f"ceil(count(*) / {tile_rows}) AS n_{bucket_col}s")
        )

    def group_by_tile(
        df: DataFrame, id_col: str, bucket_col: str, other_bucket_col: str
    ) -> GroupedData:
        # Re-alias the columns to avoid ambiguous references when both sides come from one table.
        tiled_df = df.join(bucket_counts_df, "cell").selectExpr(
            *(f"{column} AS {column}" for column in df.columns),
            f"pmod(xxhash64({id_col}, cell), n_{bucket_col}s) AS {bucket_col}",
            f"explode(sequence(0L, n_{other_bucket_col}s - 1)) AS {other_bucket_col}",
        )
        return repartition_by_keys(tiled_df, *TILE_KEY).groupBy(*TILE_KEY)

    def process_tile(left_rows: pa.Table, right_rows: pa.Table) -> pa.Table:
        if not (len(left_rows) and len(right_rows)):
            return pa.table({})
        return func(left_rows.drop_columns(TILE_KEY), right_rows.drop_columns(TILE_KEY))

    bucket_counts_df = count_buckets(left[0], "lane").join(
        count_buckets(right[0], "shard"), "cell"
    )
    bucket_counts_df = broadcast_if_small(scratch.checkpoint(bucket_counts_df))
    left_groups = group_by_tile(*left, "lane", "shard")
    right_groups = group_by_tile(*right, "shard", "lane")
    return left_groups.cogroup(right_groups).applyInArrow(process_tile, schema)


def limit_duplicate_vectors(items: DataFrame, k: int) -> DataFrame:
    """Keep the top ``k`` items by preference per distinct vector; the rest can never match."""
    group_keys = [F.xxhash64("vector"), "vector"]
    return top_n_per_group(items, group_keys, [F.desc("preference")], k).drop("rank")


def find_top_k_matches(
    width: int, k: int, probes: pa.Table, items: pa.Table
) -> tuple[np.ndarray, pa.StructArray]:
    """Return parallel arrays of probe row indices and their top ``k`` matches, ordered by probe."""
    items = items.sort_by([("preference", "descending")])
    excluded_indices = pc.index_in(
        pc.list_flatten(probes["barred"]), items["preference"].combine_chunks()
    )
    parent_indices = pc.list_parent_indices(
        probes["barred"].combine_chunks()
    ).to_numpy()
    excluded_pairs = np.array(
        [
            parent_indices[not_null_mask(excluded_indices)],
            excluded_indices.drop_null().to_numpy(),
        ]
    )

    left = to_matrix(probes["vector"], width)
    right = to_matrix(items["vector"], width)
    probe_indices, item_indices, levels = top_k_pairs_pruned(
        left, right, k, probes["floor"].to_numpy(), excluded_pairs
    )
    scores = sum(
        (a[probe_indices] * b[item_indices] for a, b in zip(left.T, right.T)),
        np.zeros(len(probe_indices)),
    )
    matched_items = items.drop_columns("vector").take(item_indices)
    matches = pa.StructArray.from_arrays(
        [levels, *(column.combine_chunks() for column in matched_items), scores],
        ["level", *matched_items.column_names, "score"],
    )
    return probe_indices, matches


def _find_candidate_matches(
    width: int, k: int, probes: pa.Table, items: pa.Table
) -> pa.Table:
    probe_indices, matches = find_top_k_matches(width, k, probes, items)
    unique_indices, match_counts = np.unique(probe_indices, return_counts=True)
    return pa.table(
        {
            "probe_id": probes["probe_id"].take(unique_indices),
            "found": to_lists(matches, match_counts),
        }
    )
