"""Approximate nearest neighbor search using shifted space-filling curves.

Items and queries are range-partitioned and sorted along several Hilbert curves. A query's
candidates are the items within a window of positions on either side of it. Candidates from all
curves are merged and ranked by exact Euclidean distance.

The required window size depends on the data: small for clustered embeddings, and a large fraction
of all items for unstructured vectors. It is therefore estimated against a brute-force search on a
sample of the queries.

Each curve is split into *pages* of consecutive items, one window long if memory allows. A page is
shuffled once and held in one task, which streams the queries whose windows overlap it. Each curve
therefore shuffles each item once and each query about twice.

Curves are searched in batches (*waves*), with one curve per wave except for small tables. A wave's
shuffle files are released before the next one starts, so disk usage stays at a few copies of the
vectors regardless of the number of curves.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from undertone.kernels.arrays import to_lists, to_matrix
from undertone.llm.batches import Batches, map_slices
from undertone.llm.hilbert import HilbertCurves
from undertone.operators.partitioning import ensure_min_partitions, repartition_by_keys
from undertone.sources.workspace import ScratchTables, materialize, releasing_shuffles

# Minimum items and maximum vector elements per page. The minimum takes precedence.
MIN_PAGE_ITEMS, MAX_PAGE_VALUES = 1024, 2**23
# Curves share a wave as long as their copies of the vectors total at most this many elements.
MAX_WAVE_VALUES = 2**23
QUERY_BATCH_SIZE = 32
# Bound on the rounding error of a squared distance, relative to the sum of the two squared norms.
ROUNDING_TOLERANCE = 1e-10

MATCH_SCHEMA = "query_id bigint, vec_id bigint, score double"
PAGE_SIDE_KEYS = ["curve", "page", "is_item"]


@dataclass(frozen=True)
class SearchSettings:
    """Settings for the number of curves and the search window size.

    Attributes:
        n_curves: Number of curves. Each adds a shuffle of the vectors but allows smaller windows.
        recall: Fraction of the sampled queries' true neighbors that the windows must contain.
        window: Positions to search on either side of a query. If set, estimation is skipped.
        sampled_items: Maximum number of items collected to fit the curves.
        sampled_queries: Maximum number of queries searched by brute force to estimate the window.
    """

    n_curves: int = 16
    recall: float = 0.97
    window: int | None = None
    sampled_items: int = 4096
    sampled_queries: int = 200


def nearest_neighbors(
    items: DataFrame,
    queries: DataFrame,
    k: int = 10,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Find up to ``k`` approximate nearest items for each query, excluding its own id.

    Both inputs need an integer ``vec_id`` and an ``embedding``; other columns are ignored. Rows
    with a null id, or a vector that is null, zero or not all finite numbers, are dropped. Ids are
    deduplicated by keeping the lexicographically smallest vector. Vectors of different dimensions
    are searched separately. If either input is empty, the result is empty.

    Returns:
        ``query_id``, a one-based ``rank``, ``vec_id``, and the exact distance as ``score``. Ties
        are broken by ascending ``vec_id``.
    """
    spark = items.sparkSession
    with ScratchTables(spark, "curve-search") as scratch, releasing_shuffles(spark):
        # Deduplicate queries by vector so that each is searched once, under its smallest id.
        query_points = scratch.keep(_prepare_points(queries, False))
        distinct_queries = query_points.groupBy("vector", "is_item").agg(
            F.min("id").alias("id")
        )
        points = scratch.keep(
            _prepare_points(items, True).unionByName(distinct_queries)
        )
        counts_by_dim = points.groupBy(F.size("vector").alias("width")).agg(
            F.count_if("is_item").alias("n_items"), F.count("*").alias("n_points")
        )
        # Fetch one extra neighbor, since a query may match itself.
        results_by_dim = [
            _search(
                points.filter(F.size("vector") == dim),
                dim,
                n_items,
                k + 1,
                settings,
                scratch,
            )
            for dim, n_items, _ in counts_by_dim.filter(
                "n_items BETWEEN 1 AND n_points - 1"
            ).collect()
        ]
        neighbors = reduce(
            DataFrame.union, results_by_dim, spark.createDataFrame([], MATCH_SCHEMA)
        )

        searched_queries = points.filter("NOT is_item").selectExpr(
            "id AS query_id", "vector"
        )
        query_id_map = scratch.keep(
            query_points.join(searched_queries, "vector").select("id", "query_id")
        )
        matches = query_id_map.join(neighbors, "query_id").selectExpr(
            "id AS query_id", "vec_id", "score"
        )
        return materialize(_rank_matches(matches.filter("vec_id <> query_id"), k))


def _search(
    points: DataFrame,
    dim: int,
    n_items: int,
    k: int,
    settings: SearchSettings,
    scratch: ScratchTables,
) -> DataFrame:
    """Find each query's ``k`` approximate nearest items among points of dimension ``dim``."""
    sample = _sample_points(points.filter("is_item"), settings.sampled_items)
    curves = HilbertCurves.fit(_to_float_matrix(sample["vector"]), settings.n_curves)
    positions = _compute_curve_positions(points, curves, n_items, scratch)
    window = max(
        settings.window or _estimate_window_size(points, positions, k, settings), k
    )
    page_size = max(min(2 * window, MAX_PAGE_VALUES // dim), MIN_PAGE_ITEMS)
    top_k = points.sparkSession.createDataFrame([], MATCH_SCHEMA).limit(0)
    for wave in _iter_curve_batches(points, positions, dim, settings.n_curves, scratch):
        candidates = _scan_pages(
            _assign_pages(wave, n_items, window, page_size), window, k
        )
        top_k = scratch.keep(_rank_matches(top_k.union(candidates), k).drop("rank"))
    return top_k


def _prepare_points(df: DataFrame, is_item: bool) -> DataFrame:
    valid_rows = df.filter(
        "vec_id IS NOT NULL AND exists(embedding, x -> x <> 0)"
        " AND forall(embedding, x -> abs(x) < double('infinity'))"
    )
    by_id = valid_rows.groupBy(F.col("vec_id").cast("bigint").alias("id"))
    return by_id.agg(
        F.min("embedding").alias("vector"), F.lit(is_item).alias("is_item")
    )


def _sample_points(points: DataFrame, limit: int) -> pa.Table:
    return points.orderBy(F.xxhash64("id")).limit(limit).toArrow().sort_by("id")


def _to_float_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return to_matrix(vectors, len(vectors[0])).astype(float)


def _compute_curve_positions(
    points: DataFrame, curves: HilbertCurves, n_items: int, scratch: ScratchTables
) -> DataFrame:
    """Compute each point's position (``place``) on each ``curve`` as the count of preceding items.

    A query sorts before items with the same key, so it is adjacent to those that win a tie-break.
    """

    def compute_keys(vectors: pa.Array) -> pa.Array:
        key_bytes = curves.keys(_to_float_matrix(vectors))
        n_vectors, n_curves, n_bytes = key_bytes.shape
        buffers = [None, pa.py_buffer(key_bytes.tobytes())]
        flat_keys = pa.Array.from_buffers(
            pa.binary(n_bytes), n_vectors * n_curves, buffers
        )
        return to_lists(flat_keys.cast(pa.binary()), np.full(n_vectors, n_curves))

    def count_preceding_items(batches: Batches) -> Batches:
        running_count = 0
        for batch in filter(len, batches):
            is_item = batch["is_item"].to_numpy(zero_copy_only=False)
            yield batch.append_column(
                "items", running_count + is_item.cumsum() - is_item
            )
            running_count += is_item.sum()

    keyed_points = ensure_min_partitions(points).select(
        "is_item",
        "id",
        map_slices(compute_keys, "vector", "array<binary>").alias("keys"),
    )
    entries = keyed_points.selectExpr(
        "posexplode(keys) AS (curve, key)", "is_item", "id"
    )
    sorted_entries = entries.repartitionByRange(*entries.columns).sortWithinPartitions(
        *entries.columns
    )
    sorted_entries = sorted_entries.selectExpr(
        "curve", "is_item", "id", "spark_partition_id() AS part"
    )
    schema = f"{sorted_entries.schema.toDDL()}, items bigint"
    local_positions = scratch.keep(
        sorted_entries.mapInArrow(count_preceding_items, schema)
    )

    # The offsets table has only one row per shuffle partition.
    offset_expr = "sum(count_if(is_item)) OVER (ORDER BY part) - count_if(is_item) AS earlier_items"
    partition_offsets = scratch.keep(
        local_positions.groupBy("part").agg(F.expr(offset_expr))
    )
    return local_positions.join(F.broadcast(partition_offsets), "part").selectExpr(
        "is_item", "id", "curve", f"earlier_items + items - curve * {n_items}L AS place"
    )


def _estimate_window_size(
    points: DataFrame, positions: DataFrame, k: int, settings: SearchSettings
) -> int:
    """Return the smallest window that reaches the target recall on a sample of the queries."""
    sample = points.sparkSession.sparkContext.broadcast(
        _sample_points(points.filter("NOT is_item"), settings.sampled_queries)
    )

    def search_brute_force(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            starts = np.zeros(len(sample.value), int)
            yield Page(batch).closest(sample.value, starts, len(batch), k)

    candidates = ensure_min_partitions(points.filter("is_item")).mapInArrow(
        search_brute_force, MATCH_SCHEMA
    )
    ground_truth = (
        _rank_matches(candidates, k)
        .filter("vec_id <> query_id")
        .select("query_id", "vec_id")
    )
    query_positions = positions.filter("NOT is_item").selectExpr(
        "id AS query_id", "curve", "place AS centre"
    )
    item_positions = positions.filter("is_item").selectExpr(
        "id AS vec_id", "curve", "place"
    )
    pairs = item_positions.join(
        F.broadcast(query_positions.join(F.broadcast(ground_truth), "query_id")),
        ["vec_id", "curve"],
    )
    min_window = F.expr("min(greatest(place - centre + 1, centre - place)) AS reach")
    required_windows = (
        pairs.groupBy("query_id", "vec_id")
        .agg(min_window)
        .toArrow()["reach"]
        .to_numpy()
    )
    return (
        int(np.quantile(required_windows, settings.recall, method="higher"))
        if len(required_windows)
        else 0
    )


def _iter_curve_batches(
    points: DataFrame,
    positions: DataFrame,
    dim: int,
    n_curves: int,
    scratch: ScratchTables,
) -> Iterator[DataFrame]:
    """Yield each wave's points with their ``curve`` and ``place``, avoiding a join per wave."""
    position_cols = [f"place_{curve}" for curve in range(n_curves)]
    pivoted_positions = positions.groupBy("is_item", "id").agg(
        *(
            F.expr(f"max(if(curve = {n}, place, NULL)) AS {name}")
            for n, name in enumerate(position_cols)
        )
    )
    points_with_positions = scratch.keep(
        points.join(pivoted_positions, ["is_item", "id"])
    )
    curves_per_wave = max(MAX_WAVE_VALUES // (points_with_positions.count() * dim), 1)
    for start in range(0, n_curves, curves_per_wave):
        wave_positions = F.posexplode(
            F.array(*position_cols[start : start + curves_per_wave])
        )
        yield points_with_positions.select(
            *points.columns, wave_positions.alias("curve", "place")
        )


def _assign_pages(
    positions: DataFrame, n_items: int, window: int, page_size: int
) -> DataFrame:
    """Assign items to a ``page``, and queries (at their window start) to each overlapping page."""
    # Shift windows inward if they would extend past either end of the curve.
    start_expr = f"greatest(least(place - {window}, {n_items - 2 * window}), 0)"
    end_expr = f"if(is_item, place, least(place + {2 * window - 1}, {n_items - 1}))"
    shifted = positions.withColumn("place", F.expr(f"if(is_item, place, {start_expr})"))
    pages_expr = f"sequence(place DIV {page_size}, {end_expr} DIV {page_size})"
    return shifted.selectExpr("*", f"explode({pages_expr}) AS page")


def _scan_pages(page_assignments: DataFrame, window: int, k: int) -> DataFrame:
    """Find the ``k`` nearest items per query window and page, without emitting any other pairs."""

    def scan_partition(batches: Batches) -> Batches:
        for (_, _, is_item), chunks in groupby(
            _split_by_page_side(batches), itemgetter(0)
        ):
            if is_item:
                items = pa.Table.from_batches(chunk for _, chunk in chunks)
                page = Page(items)
                page_start = items["place"][0].as_py()
            else:
                for _, queries in chunks:
                    yield page.closest(
                        queries, queries["place"].to_numpy() - page_start, 2 * window, k
                    )

    sort_keys = "curve", "page", F.desc("is_item"), "place"
    sorted_pages = repartition_by_keys(
        page_assignments, "curve", "page"
    ).sortWithinPartitions(*sort_keys)
    return sorted_pages.mapInArrow(scan_partition, MATCH_SCHEMA)


def _split_by_page_side(batches: Batches) -> Iterator[tuple[list, pa.RecordBatch]]:
    """Split batches into chunks that contain only items or only queries from a single page."""
    for batch in filter(len, batches):
        keys = np.column_stack(
            [batch[name].to_numpy(zero_copy_only=False) for name in PAGE_SIDE_KEYS]
        )
        boundaries = [
            0,
            *np.flatnonzero(np.diff(keys, axis=0).any(axis=1)) + 1,
            len(batch),
        ]
        yield from (
            (keys[start].tolist(), batch[start:stop])
            for start, stop in pairwise(boundaries)
        )


class Page:
    """An ordered block of item vectors, stored as an in-memory matrix."""

    def __init__(self, items: pa.Table | pa.RecordBatch):
        self._ids = items["id"].to_numpy()
        self._vectors = _to_float_matrix(items["vector"])
        self._squares = np.square(self._vectors).sum(axis=1)

    def closest(
        self, queries: pa.Table | pa.RecordBatch, starts: np.ndarray, span: int, k: int
    ) -> pa.RecordBatch:
        """Return each query's ``k`` nearest neighbors among ``span`` items from its start index."""
        query_vectors = _to_float_matrix(queries["vector"])
        row_indices = []
        scores = []
        for query, candidates in zip(
            query_vectors, self._shortlists(query_vectors, starts, span, k)
        ):
            distances = np.sqrt(
                np.square(self._vectors[candidates] - query).sum(axis=1)
            )
            top_k = np.lexsort((self._ids[candidates], distances))[:k]
            row_indices.append(candidates[top_k])
            scores.append(distances[top_k])
        return pa.record_batch(
            {
                "query_id": np.repeat(
                    queries["id"].to_numpy(), list(map(len, row_indices))
                ),
                "vec_id": self._ids[np.concatenate(row_indices)],
                "score": np.concatenate(scores),
            }
        )

    def _shortlists(
        self, query_vectors: np.ndarray, starts: np.ndarray, span: int, k: int
    ) -> Iterator[np.ndarray]:
        """Yield the row indices in each query's window that could be among its ``k`` nearest.

        Matrix multiplication computes all distances cheaply but loses precision on small ones, so
        a row is pruned only if it is too far away even after allowing for rounding error.
        """
        for offset in range(0, len(query_vectors), QUERY_BATCH_SIZE):
            query_batch = query_vectors[offset : offset + QUERY_BATCH_SIZE]
            for query, dot_products, start in zip(
                query_batch, query_batch @ self._vectors.T, starts[offset:]
            ):
                window = slice(max(start, 0), start + span)
                sq_norm_sums = self._squares[window] + query @ query
                approx_sq_dists = sq_norm_sums - 2 * dot_products[window]
                tolerance = ROUNDING_TOLERANCE * sq_norm_sums
                kth = min(k, len(approx_sq_dists)) - 1
                is_pruned = (
                    approx_sq_dists - tolerance
                    > np.partition(approx_sq_dists + tolerance, kth)[kth]
                )
                yield window.start + np.flatnonzero(~is_pruned)


def _rank_matches(matches: DataFrame, k: int) -> DataFrame:
    deduplicated = matches.groupBy("query_id", "vec_id").agg(
        F.min("score").alias("score")
    )
    rank_expr = (
        "row_number() OVER (PARTITION BY query_id ORDER BY score, vec_id) AS rank"
    )
    return deduplicated.selectExpr("query_id", rank_expr, "vec_id", "score").filter(
        F.col("rank") <= k
    )
