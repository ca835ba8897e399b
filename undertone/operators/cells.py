"""Partition items into cells by vector norm and direction, so that a probe can prune most cells.

Items are first bucketed into *bands* of similar norm. Oversized cells are then split level by
level: some members are sampled as centroids, and each member is assigned to the child cell of its
nearest centroid. Centroids are stored in tables like the items, so the number of cells scales with
the data; a level's centroids are broadcast only if their measured size is small. Cells are large
because a probe is replicated for each cell it visits, whereas a task can prune the distant parts
of a cell without copying anything.
"""

import json
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from undertone.defaults import SCORE_SCALE
from undertone.functions.vectors import length
from undertone.kernels.arrays import coalesce_batches, to_matrix, unit_rows
from undertone.kernels.matching import centroids_within_radius
from undertone.operators.joins import (
    broadcast_if_small,
    get_broadcast_threshold,
    measure_table_size,
)
from undertone.operators.matching import (
    PROBE_COLUMNS,
    meet_in_tiles,
    limit_duplicate_vectors,
)
from undertone.operators.windows import top_n_per_group
from undertone.sources.workspace import ScratchTables

ITEMS_PER_CELL = 16_384
# A cell is split once it has enough items for MIN_BRANCHES child cells, into at most MAX_BRANCHES.
MIN_BRANCHES, MAX_BRANCHES = 6, 128
# Band of the k highest-preference items, which are the matches for probes whose scores all tie.
FAVOURITES = "favourites"
# A probe whose scores stay below this has many ties, so its first pass includes the favourites.
FAINT_SCORE = 1e-3
# Batch size in bytes for assigning rows to child cells within a task.
BRANCHED_BYTES = 8 * 2**20


class CellIndex:
    """Top-``k`` search index that assigns each item with a non-null ``vector`` to a ``cell``.

    The index retains one copy of the items and the centroids of each level. As items or probes
    move down the tree, each level's checkpoint is released as soon as the next one is written.
    """

    def __init__(self, items: DataFrame, width: int, k: int):
        self._width, self._forks = width, []
        with ScratchTables(items.sparkSession, "cells") as scratch:
            items, self._least_favourite = _partition_into_bands(items, k, scratch)
            favourites = items.filter(f"cell = '{FAVOURITES}'").drop("cell", "radius")
            self.favourites = favourites.toArrow()
            # Doubles allow only a few thousand bands. Pad the norms to absorb rounding errors.
            max_norm = (F.max(length("vector")) * (1 + 1e-12) + 1e-300).alias("longest")
            bands = items.groupBy("cell").agg(max_norm, F.count("*").alias("size"))
            self._bands = sorted(bands.collect(), key=lambda band: -band.longest)

            # Cap the depth, as items with the same direction never split; tiling handles that skew.
            n_cells = (
                max((band.size for band in self._bands), default=0) / ITEMS_PER_CELL
            )
            for level in range(int(math.log(max(n_cells, 1), MIN_BRANCHES))):
                centroids = _sample_centres(items, level, scratch)
                if centroids.isEmpty():
                    break
                self._forks.append(scratch.retain(centroids))
                items = self._descend(items, "preference", centroids, scratch)
            self.items = scratch.retain(items).drop("radius")

    def first_visits(self, probes: DataFrame, scratch: ScratchTables) -> DataFrame:
        """Route probes to their nearest cell in the highest-norm bands, where matches are likely."""
        cells, n_items = {FAVOURITES}, 0
        for band in self._bands:
            if n_items < ITEMS_PER_CELL:
                cells.add(band.cell)
                n_items += band.size
        visits = probes.select(
            *PROBE_COLUMNS, F.explode(F.lit(sorted(cells))).alias("cell")
        )
        is_low_score = (
            length("vector") * (self._bands[0].longest if self._bands else 0)
            < FAINT_SCORE
        )
        visits = visits.filter((F.col("cell") != FAVOURITES) | is_low_score)
        return self._to_leaves(_with_nan_radius(visits), scratch)

    def with_needs(self, probes: DataFrame, k: int) -> DataFrame:
        """Update each probe's pruning bounds from the k-th of its ``matches``.

        Raises the score ``floor`` and adds ``needed``, the minimum item norm that can compete.
        """
        kth_match = F.get("matches", k - 1)
        level = F.coalesce(kth_match.level, F.lit(-math.inf))
        # Favourites win ties against all other items, which must therefore reach the next level.
        margin = F.when(kth_match.preference >= self._least_favourite, 0.499).otherwise(
            -0.501
        )
        min_norm = (
            (level + margin) / SCORE_SCALE / F.greatest(length("vector"), F.lit(1e-150))
        )
        return probes.withColumns(
            {"floor": F.greatest(level - 1, "floor"), "needed": min_norm}
        )

    def needed_visits(self, probes: DataFrame, scratch: ScratchTables) -> DataFrame:
        """Route probes to every cell within their bounds, except favourites and ``visited``."""
        bands_json = F.lit(json.dumps([band.asDict() for band in self._bands]))
        bands = F.inline(
            F.from_json(bands_json, "array<struct<cell: string, longest: double>>")
        )
        probe_bands = probes.select(*PROBE_COLUMNS, "visited", "needed", bands)
        # The radius is the sine of the widest angle at which the band's highest-norm item can match.
        radius = "sqrt(1 - pow(greatest(needed, 0) / longest, 2)) AS radius"
        candidates = probe_bands.filter(f"needed <= longest AND cell <> '{FAVOURITES}'")
        visits = candidates.selectExpr(*PROBE_COLUMNS, "visited", "cell", radius)
        return self._to_leaves(visits, scratch).filter("find_in_set(cell, visited) = 0")

    def _to_leaves(self, visits: DataFrame, scratch: ScratchTables) -> DataFrame:
        visits = scratch.checkpoint(visits)
        for centroids in self._forks:
            visits = self._descend(visits, "probe_id", centroids, scratch)
        return visits

    def _descend(
        self, rows: DataFrame, id_col: str, centroids: DataFrame, scratch: ScratchTables
    ) -> DataFrame:
        """Reassign rows in split cells to the nearest child cell and any within their ``radius``.

        Returns a new checkpoint and releases the ``rows`` checkpoint.
        """
        schema = rows.select(*rows.drop("cell").columns, "cell").schema.toNullable()
        if measure_table_size(centroids).bytes <= get_broadcast_threshold(
            rows.sparkSession
        ):
            centroids_bc = rows.sparkSession.sparkContext.broadcast(centroids.toArrow())
            width = self._width

            def assign_cells(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                for chunk in coalesce_batches(batches, BRANCHED_BYTES):
                    yield from _split_cells(width, chunk, centroids_bc.value)

            next_level = scratch.checkpoint(
                rows.select(schema.names).mapInArrow(assign_cells, schema)
            )
        else:
            sides = ((rows, id_col), (centroids, "cell"))
            split_fn = partial(_split_cell, self._width)
            reassigned = meet_in_tiles(*sides, self._width, split_fn, schema, scratch)
            unchanged = rows.join(
                broadcast_if_small(centroids.select("cell")), "cell", "left_anti"
            )
            next_level = scratch.checkpoint(reassigned.unionByName(unchanged))
        scratch.release(rows)
        return next_level


def _partition_into_bands(
    items: DataFrame, k: int, scratch: ScratchTables
) -> tuple[DataFrame, int]:
    """Return checkpointed items with their band as ``cell``, and the lowest favourite preference.

    Keeps only the ``k`` highest-preference duplicates of a vector, as the rest can never match.
    """
    checkpointed = scratch.checkpoint(items)
    candidates = checkpointed.filter("vector IS NOT NULL")
    favourites = candidates.select("preference").orderBy(F.desc("preference")).take(k)
    preference_cutoff = favourites[-1].preference if favourites else 0

    deduplicated = limit_duplicate_vectors(candidates, k)
    band = (
        F.rint(4 * F.ln(F.greatest(length("vector"), F.lit(1e-12))))
        .cast("int")
        .cast("string")
    )
    cell = F.when(F.col("preference") >= preference_cutoff, FAVOURITES).otherwise(band)
    banded = scratch.checkpoint(_with_nan_radius(deduplicated).withColumn("cell", cell))
    scratch.release(checkpointed)
    return banded, preference_cutoff


def _sample_centres(items: DataFrame, level: int, scratch: ScratchTables) -> DataFrame:
    """Sample centroids from each oversized ``cell``, so dense regions get the most child cells."""
    sizes = items.groupBy("cell").agg(
        F.expr(f"count(*) DIV {ITEMS_PER_CELL} AS n_branches")
    )
    oversized = sizes.filter(f"n_branches >= {MIN_BRANCHES} AND cell <> '{FAVOURITES}'")
    members = items.join(broadcast_if_small(scratch.checkpoint(oversized)), "cell")
    # Downsample before sorting; four times the maximum number of centroids is enough.
    sample_key = F.pmod(F.xxhash64("preference", F.lit(level)), F.lit(2**40)) / 2**40
    sampled = members.filter(
        sample_key * F.col("n_branches") * ITEMS_PER_CELL < 4 * MAX_BRANCHES
    )
    ranked = top_n_per_group(sampled, ["cell"], [sample_key], MAX_BRANCHES)
    centroids = ranked.filter("rank <= n_branches")
    return scratch.checkpoint(
        centroids.selectExpr("cell", "cell || '/' || rank AS branch", "vector")
    )


def _with_nan_radius(rows: DataFrame) -> DataFrame:
    return rows.withColumn("radius", F.lit(math.nan))


def _split_cells(
    width: int, rows: pa.Table, centroids: pa.Table
) -> Iterator[pa.RecordBatch]:
    """Apply :func:`_split_cell` to each cell that has centroids, and pass other rows through."""
    parent_cells = centroids["cell"].unique()
    row_parents = pc.index_in(rows["cell"], parent_cells).fill_null(-1).to_numpy()
    centroid_parents = pc.index_in(centroids["cell"], parent_cells).to_numpy()
    for idx in np.unique(row_parents):
        members = rows.filter(row_parents == idx).combine_chunks()
        if idx >= 0:
            reassigned = _split_cell(
                width,
                members.drop_columns("cell"),
                centroids.filter(centroid_parents == idx),
            )
            members = reassigned.cast(rows.schema)
        yield from members.to_batches()


def _split_cell(width: int, rows: pa.Table, centroids: pa.Table) -> pa.Table:
    """Assign each row to the ``cell`` of its nearest centroid and of any others within its radius."""
    centroids = centroids.sort_by("branch")
    vectors = to_matrix(rows["vector"], width)
    unit_centroids = unit_rows(to_matrix(centroids["vector"], width))
    row_idx, centroid_idx = np.nonzero(
        centroids_within_radius(vectors, rows["radius"].to_numpy(), unit_centroids)
    )
    return rows.take(row_idx).append_column(
        "cell", centroids["branch"].take(centroid_idx)
    )
