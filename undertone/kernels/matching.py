"""Blockwise top-k inner product search between a batch of queries and a batch of items."""

from collections.abc import Iterator

import numpy as np

from undertone.defaults import SCORE_SCALE
from undertone.kernels.arrays import row_norms, unit_rows

SCORES_PER_BLOCK = 2**18
# A leaf is a cluster of items that a query scores or prunes as a unit. Each leaf needs
# PROBES_PER_LEAF queries to amortize its cost.
ITEMS_PER_LEAF = 256
PROBES_PER_LEAF = 16
MAX_LEAVES = 192
TIE_TOLERANCE = 1e-9


def top_k_pairs(
    queries: np.ndarray,
    items: np.ndarray,
    k: int,
    min_scores: np.ndarray,
    excluded: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the ``k`` items with the highest dot product for each query.

    Args:
        queries: one or more query vectors.
        items: one or more item vectors; ties resolve to the lowest index.
        k: the maximum number of items per query.
        min_scores: the minimum quantized score to return for each query.
        excluded: pairs to skip, as a row of ascending query indices and a row of item indices.

    Returns:
        Query indices, item indices and quantized scores, sorted by query and descending score.
    """
    # The k-th largest group maximum is a cheap lower bound on the k-th highest item score.
    groups = np.unique(np.arange(8 * k) * len(items) // (8 * k))
    block_size = max(SCORES_PER_BLOCK // len(items), 16)
    results = []
    for offset in range(0, len(queries), block_size):
        scores = queries[offset : offset + block_size] * SCORE_SCALE @ items.T
        np.rint(scores, out=scores)
        start, stop = np.searchsorted(excluded[0], [offset, offset + block_size])
        scores[excluded[0, start:stop] - offset, excluded[1, start:stop]] = -np.inf

        bounds = min_scores[offset : offset + block_size].clip(min=np.finfo(float).min)
        is_candidate = scores >= bounds[:, None]
        if np.count_nonzero(is_candidate) > 2 * k * len(scores):
            maxima = np.sort(np.maximum.reduceat(scores, groups, axis=1))[
                :, -min(k, len(groups))
            ]
            is_candidate = scores >= np.maximum(maxima, bounds)[:, None]
        rows, columns = np.divmod(np.flatnonzero(is_candidate), len(items))
        order = np.lexsort((-scores[rows, columns], rows))
        best = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
        results.append(
            (
                rows[best] + offset,
                columns[best],
                scores[rows[best], columns[best]] + 0.0,
            )
        )
    return tuple(map(np.concatenate, zip(*results)))


def top_k_pairs_pruned(
    queries: np.ndarray,
    items: np.ndarray,
    k: int,
    min_scores: np.ndarray,
    excluded: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Like :func:`top_k_pairs`, but prune items by norm and direction before scoring."""
    if not len(queries):
        return np.empty(0, int), np.empty(0, int), np.empty(0)
    fetch_k = k + np.bincount(excluded[0]).max(initial=0)
    if fetch_k > 2 * k or len(items) <= ITEMS_PER_LEAF + fetch_k:
        return top_k_pairs(queries, items, k, min_scores, excluded)

    cutoffs = min_scores.copy()
    top_scores = np.full((len(queries), fetch_k), -np.inf)
    results = []
    for query_idx, item_idx in _iter_candidate_blocks(queries, items, fetch_k, cutoffs):
        rows, columns, scores = top_k_pairs(
            queries[query_idx],
            items[item_idx],
            fetch_k,
            cutoffs[query_idx],
            excluded[:, :0],
        )
        results.append((query_idx[rows], item_idx[columns], scores))
        # The first fetch_k items win all ties, so displacing one takes a strictly higher score.
        updated, inverse = np.unique(query_idx[rows], return_inverse=True)
        new_scores = np.full((len(updated), fetch_k), -np.inf)
        new_scores[inverse, _rank_within_group(rows)] = scores + 0.5 * (
            item_idx[columns] < fetch_k
        )
        top_scores[updated] = np.sort(np.hstack([top_scores[updated], new_scores]))[
            :, fetch_k:
        ]
        cutoffs[updated] = np.maximum(cutoffs[updated], np.ceil(top_scores[updated, 0]))

    rows, columns, scores = map(np.concatenate, zip(*results))
    valid = np.flatnonzero(scores >= np.floor(top_scores[rows, 0]))
    valid = valid[
        ~np.isin(rows[valid] * len(items) + columns[valid], [len(items), 1] @ excluded)
    ]
    order = valid[np.lexsort((columns[valid], -scores[valid], rows[valid]))]
    best = order[_rank_within_group(rows[order]) < k]
    return rows[best], columns[best], scores[best]


def nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of each vector's nearest unit-norm centroid by cosine similarity."""
    return np.concatenate(
        [
            (vectors[block] @ centroids.T).argmax(axis=1)
            for block in _block_slices(vectors)
        ]
    )


def centroids_within_radius(
    vectors: np.ndarray, radii: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """Return a mask of the centroids whose Voronoi cells may lie within each vector's radius.

    Each radius is the sine of an angle. The distance to a cell is at least the distance to the
    hyperplane halfway between its centroid and the vector's nearest centroid. A NaN radius selects
    only the nearest centroid.
    """
    distances = np.linalg.norm(centroids[:, None] - centroids, axis=2)
    is_near = np.empty((len(vectors), len(centroids)), bool)
    for block in _block_slices(vectors):
        cosines = unit_rows(vectors[block]) @ centroids.T
        nearest = np.arange(len(cosines)), cosines.argmax(axis=1)
        max_gap = radii[block, None] * distances[nearest[1]] + TIE_TOLERANCE
        is_near[block] = cosines[nearest][:, None] - cosines <= max_gap
        is_near[block][nearest] = True
    return is_near


def _iter_candidate_blocks(
    queries: np.ndarray, items: np.ndarray, n_first: int, cutoffs: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield blocks of query indices and item indices whose scores may reach ``cutoffs``.

    The caller raises ``cutoffs`` in place between blocks. The first block pairs every query with
    the first ``n_first`` items and the highest-norm items. The rest follow in bands of similar
    norm, in descending order. Large bands are clustered into leaves: each query searches its
    nearest leaf, then any others within its radius.
    """
    item_norms = row_norms(items)
    query_norms = row_norms(queries) * SCORE_SCALE * (1 + 1e-12)
    order = n_first + np.argsort(-item_norms[n_first:])
    neg_norms = -item_norms[order]
    start = max(ITEMS_PER_LEAF, 8 * n_first)
    yield np.arange(len(queries)), np.append(np.arange(n_first), np.sort(order[:start]))

    while start < len(order):
        max_scores = np.maximum(query_norms * -neg_norms[start], 1e-150)
        if not len(query_idx := np.flatnonzero(cutoffs - 0.501 <= max_scores)):
            return
        stop = max(
            np.searchsorted(neg_norms, 0.75 * neg_norms[start], "right"), start * 3 // 2
        )
        band, start = np.sort(order[start:stop]), stop
        n_leaves = min(
            len(band) // ITEMS_PER_LEAF, len(query_idx) // PROBES_PER_LEAF, MAX_LEAVES
        )
        if n_leaves < 8:
            yield query_idx, band
            continue

        centroids = unit_rows(
            items[np.random.default_rng(0).choice(band, n_leaves, replace=False)]
        )
        item_leaves, query_leaves = (
            nearest_centroids(x, centroids) for x in (items[band], queries[query_idx])
        )
        items_by_leaf = {
            leaf: band[item_leaves == leaf] for leaf in np.unique(item_leaves)
        }
        for leaf in np.intersect1d(item_leaves, query_leaves):
            yield query_idx[query_leaves == leaf], items_by_leaf[leaf]
        radii = np.sqrt(1 - ((cutoffs - 0.501) / max_scores)[query_idx].clip(0, 1) ** 2)
        is_near = centroids_within_radius(queries[query_idx], radii, centroids)
        is_near[np.arange(len(query_idx)), query_leaves] = False
        for leaf in np.intersect1d(item_leaves, np.flatnonzero(is_near.any(axis=0))):
            yield query_idx[is_near[:, leaf]], items_by_leaf[leaf]


def _block_slices(vectors: np.ndarray) -> list[slice]:
    block_size = SCORES_PER_BLOCK // MAX_LEAVES
    return [
        slice(offset, offset + block_size)
        for offset in range(0, len(vectors), block_size)
    ]


def _rank_within_group(group_ids: np.ndarray) -> np.ndarray:
    """Return each element's 0-based position in its group. ``group_ids`` must be ascending."""
    return np.arange(len(group_ids)) - np.searchsorted(group_ids, group_ids)
