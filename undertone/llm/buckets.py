"""Cluster similar documents in buckets of any size, without materializing candidate pairs.

Each bucket has one *pivot* document; its other members are *followers*. A *class* is a connected
component of the similarity graph.

1. Compare each follower with the pivot. This links most near-duplicates.
2. Use prefix filtering to split buckets that still have many followers outside their largest class
   (``n_outsiders``). Under a common shingle order, two sets with enough overlap must share a
   shingle in their prefixes. Rare shingles sort first and the pivot's sort last, so boilerplate
   shared by the whole bucket generates no candidates. Repeat from step 1 for each sub-bucket.
   See Chaudhuri, Ganti and Kaushik, "A primitive operator for similarity joins" (2006).
3. In the remaining buckets, including those where splitting is ineffective, compare the followers
   outside the largest class with all followers, in tiles of bounded size.

Every step is exact, so no edge that would change a class is missed.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from undertone.llm.batches import flatten_lists, parent_indices, concat_ranges
from undertone.llm.components import connected_components
from undertone.operators.partitioning import repartition_by_keys
from undertone.sources.workspace import ScratchTables

# Lower and upper bounds on the total shingles per tile of a bucket. Probe documents are replicated
# to every tile, so a tile is at least as large as the probes copied to it.
MIN_TILE_SHINGLES, TILE_SHINGLES = 8000, 200_000
# Up to this many comparisons per follower are cheaper than splitting the bucket.
FEW_OUTSIDERS = 32

FOLLOWER = ["bucket", "pivot", "doc_id", "size", "lightest"]
PREFIX_SCHEMA = "bucket bigint, doc_id bigint, class_id bigint, size int, total_weight double, shingle bigint"


@dataclass(frozen=True)
class BucketJoin:
    """Links documents whose ``sets`` have a weighted Jaccard similarity >= ``threshold``."""

    sets: DataFrame
    threshold: float
    scratch: ScratchTables

    def classes(self, followers: DataFrame) -> DataFrame:
        """Map each linked ``doc_id`` to its ``class_id``, the smallest id in its class.

        The document with that smallest id is omitted from the result.

        ``followers`` must have the columns ``bucket``, ``pivot``, ``doc_id``, ``size`` (shingle
        count) and ``lightest`` (minimum total weight of the members to compare against).
        """
        followers = self.scratch.keep(followers.select(FOLLOWER))
        classes = connected_components(self._pivot_links(followers), self.scratch)
        # Buckets from different bands overlap heavily, so the first split treats them as a single
        # group (one ``crowd`` value).
        members = self._in_mixed_buckets(followers, classes)
        members, finalized = (
            members.selectExpr("*", "0L AS crowd", "bigint(NULL) AS guide"),
            [],
        )
        while not (
            oversized := members.filter(f"n_outsiders > {FEW_OUTSIDERS}")
        ).isEmpty():
            sub_buckets = self._split(oversized)
            edges = self._pivot_links(sub_buckets.filter("class_id <> pivot_class"))
            classes = connected_components(classes.union(edges), self.scratch)
            sub_buckets = self._in_mixed_buckets(
                sub_buckets.select(*FOLLOWER, "crowd"), classes
            )

            ineffective = self.scratch.keep(
                _find_ineffective_splits(oversized, sub_buckets)
            )
            finalized.append(members.filter(f"n_outsiders <= {FEW_OUTSIDERS}"))
            finalized.append(oversized.join(ineffective, "crowd", "left_semi"))
            members = sub_buckets.join(ineffective, "crowd", "left_anti")
            members = members.withColumns(
                {"crowd": F.col("bucket"), "guide": F.col("pivot")}
            )

        if finalized:
            remaining = (df.select(FOLLOWER) for df in (*finalized, members))
            members = self._in_mixed_buckets(
                reduce(DataFrame.union, remaining), classes
            )
        edges = self._links(_build_probe_tasks(members))
        return connected_components(classes.union(edges), self.scratch)

    def _in_mixed_buckets(self, followers: DataFrame, classes: DataFrame) -> DataFrame:
        """Return the followers of buckets that span multiple classes, with bucket statistics."""
        labeled = self.scratch.keep(with_class_id(followers, classes))
        class_stats = labeled.groupBy("bucket", "class_id").agg(
            F.sum("size").alias("size"), F.count("*").alias("n")
        )
        largest = "max(struct(n, class_id, size))"
        probe_size = f"(sum(size) - {largest}.size)"
        tile_size = (
            f"least(greatest({probe_size}, {MIN_TILE_SHINGLES}), {TILE_SHINGLES})"
        )
        bucket_stats = class_stats.groupBy("bucket").agg(
            F.expr(f"{largest}.class_id AS largest"),
            F.expr("sum(n) - max(n) AS n_outsiders"),
            F.expr(f"ceil({probe_size} / {tile_size}) AS n_lanes"),
            F.expr(f"ceil(sum(size) / {tile_size}) AS n_tiles"),
        )
        return labeled.join(
            self.scratch.keep(bucket_stats.filter("n_outsiders > 0")), "bucket"
        )

    def _pivot_tasks(self, followers: DataFrame) -> DataFrame:
        """Partition followers into one ``task`` per tile, adding the pivot as each task's probe."""
        n_tiles = F.expr(f"ceil(sum(size) / {MIN_TILE_SHINGLES}) AS n_pivot_tiles")
        counts = self.scratch.keep(followers.groupBy("bucket").agg(n_tiles))
        task = F.expr("xxhash64(bucket, pmod(xxhash64(doc_id), n_pivot_tiles))")
        tiled = followers.join(counts, "bucket").withColumns(
            dict(task=task, probes=F.lit(False))
        )
        pivots = tiled.selectExpr(
            "task", "pivot AS doc_id", "true AS probes"
        ).distinct()
        return tiled.unionByName(pivots, allowMissingColumns=True)

    def _pivot_links(self, followers: DataFrame) -> DataFrame:
        tasks = self._pivot_tasks(followers)
        return self._links(
            tasks.selectExpr("task", "doc_id", "probes", "doc_id AS class_id")
        )

    def _split(self, members: DataFrame) -> DataFrame:
        """Split each ``crowd`` group by prefix filtering and return the sub-buckets' followers.

        Shingles of the group's ``guide`` document sort last. Members that share a prefix shingle
        and span multiple classes form a sub-bucket, with a pivot chosen by hash. The many shingles
        of a shared passage therefore map to the same sub-bucket.
        """
        threshold = self.threshold

        def extract_prefixes(task: pa.Table) -> pa.Table:
            return _extract_prefix_shingles(task, threshold)

        keys = (
            F.expr("crowd AS bucket"),
            F.expr("guide AS pivot"),
            "doc_id",
            "class_id",
            "size",
        )
        distinct = members.groupBy(*keys).agg(F.min("lightest").alias("lightest"))
        tasks = self._with_sets(self._pivot_tasks(self.scratch.keep(distinct)))
        prefixes = self.scratch.keep(
            tasks.applyInArrow(extract_prefixes, PREFIX_SCHEMA)
        )
        pivot_sql = "min(struct(xxhash64(doc_id), doc_id, class_id))"
        stats = prefixes.groupBy("bucket", "shingle").agg(
            F.expr(f"{pivot_sql}.doc_id AS pivot"),
            F.expr(f"{pivot_sql}.class_id AS pivot_class"),
            F.expr("min(total_weight) AS lightest"),
            F.expr("min(class_id) < max(class_id) AS is_mixed"),
        )
        matched = prefixes.join(
            self.scratch.keep(stats.filter("is_mixed")), ["bucket", "shingle"]
        )
        grouped = matched.filter("doc_id <> pivot").groupBy(
            F.col("bucket").alias("crowd"),
            "pivot",
            "pivot_class",
            "doc_id",
            "class_id",
            "size",
        )
        followers = grouped.agg(F.min("lightest").alias("lightest"))
        return self.scratch.keep(
            followers.withColumn("bucket", F.xxhash64("crowd", "pivot"))
        )

    def _links(self, tasks: DataFrame) -> DataFrame:
        """Find edges between classes by comparing each probe document with the rest of its task."""
        threshold = self.threshold

        def verify_candidates(task: pa.Table) -> pa.Table:
            return _find_spanning_edges(task.sort_by("doc_id"), threshold)

        return self._with_sets(tasks).applyInArrow(
            verify_candidates, "a bigint, b bigint"
        )

    def _with_sets(self, tasks: DataFrame) -> GroupedData:
        sets = self.sets.select("doc_id", "shingles", "weights", "private_weight")
        return repartition_by_keys(tasks.join(sets, "doc_id"), "task").groupBy("task")


def with_class_id(df: DataFrame, classes: DataFrame) -> DataFrame:
    """Add ``class_id`` from ``classes``, defaulting to ``doc_id`` for unmatched rows."""
    joined = df.join(classes, "doc_id", "left")
    return joined.withColumn("class_id", F.coalesce("class_id", "doc_id"))


def _find_ineffective_splits(oversized: DataFrame, sub_buckets: DataFrame) -> DataFrame:
    """Return the ``crowd`` groups where splitting fails to halve the number of comparisons."""
    before = oversized.selectExpr("crowd", "n_outsiders AS saved")
    after = sub_buckets.selectExpr("crowd", "-2 * n_outsiders")
    savings = before.union(after).groupBy("crowd").agg(F.sum("saved").alias("saved"))
    return savings.filter("saved < 0").select("crowd")


def _build_probe_tasks(members: DataFrame) -> DataFrame:
    """Build one task per pair of probe tile (``lane``) and member tile in each bucket.

    The probes are the members outside the bucket's largest class.
    """
    tiled = members.selectExpr(
        "*",
        "pmod(xxhash64(doc_id), n_tiles) AS own_tile",
        "if(class_id <> largest, pmod(xxhash64(doc_id), n_lanes), NULL) AS own_lane",
    )
    replicated = tiled.selectExpr(
        "*",
        """
        inline(array_union(
            transform(sequence(0L, n_lanes - 1), lane -> struct(lane, own_tile AS tile)),
            if(own_lane IS NULL, array(),
               transform(sequence(0L, n_tiles - 1), tile -> struct(own_lane AS lane, tile)))))
        """,
    )
    return replicated.selectExpr(
        "xxhash64(bucket, lane, tile) AS task",
        "doc_id",
        "lane <=> own_lane AS probes",
        "class_id",
    )


def _min_required_overlap(combined_weight: np.ndarray, threshold: float) -> np.ndarray:
    """Solve ``overlap / (combined_weight - overlap) >= threshold`` for the minimum overlap."""
    return combined_weight * threshold / (1 + threshold) * (1 - 1e-12)


def _extract_prefix_shingles(task: pa.Table, threshold: float) -> pa.Table:
    """Return a row for each shingle that could be a follower's first match with a similar set."""
    is_pivot = task["probes"].to_numpy()
    followers, (pivot_set, _) = task.filter(~is_pivot), flatten_lists(
        task.filter(is_pivot)["shingles"]
    )
    shingles, sizes = flatten_lists(followers["shingles"])
    doc_idx = parent_indices(sizes)
    order = np.argsort(2 * doc_idx + np.isin(shingles, pivot_set), kind="stable")
    shingles = shingles[order]
    weights = flatten_lists(followers["weights"])[0][order]

    total = np.bincount(doc_idx, weights) + followers["private_weight"].to_numpy()
    min_overlap = _min_required_overlap(
        total + followers["lightest"].to_numpy(), threshold
    )
    cumulative = np.cumsum(weights)
    remaining = cumulative[np.cumsum(sizes) - 1][doc_idx] - cumulative + weights
    prefix_idx = np.flatnonzero(
        remaining >= np.maximum(min_overlap, threshold * total)[doc_idx] * (1 - 1e-9)
    )
    metadata = followers.select(["bucket", "doc_id", "class_id", "size"])
    metadata = metadata.append_column("total_weight", pa.array(total)).take(
        doc_idx[prefix_idx]
    )
    return metadata.append_column("shingle", pa.array(shingles[prefix_idx]))


def _find_spanning_edges(task: pa.Table, threshold: float) -> pa.Table:
    """Return at most one edge per class in the task, as merged classes are not compared again."""
    (shingles, sizes), (weights, _) = flatten_lists(task["shingles"]), flatten_lists(
        task["weights"]
    )
    distinct, columns, doc_freq = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    starts = np.cumsum(sizes) - sizes
    doc_idx = parent_indices(sizes)
    total = np.bincount(doc_idx, weights) + task["private_weight"].to_numpy()
    # Only shingles that occur in multiple documents of the task can contribute to an overlap.
    shared_weight = np.bincount(doc_idx, weights * (doc_freq > 1)[columns])
    classes = task["class_id"].to_numpy().copy()
    is_pending = np.ones(len(task), bool)

    probe_weights, edges = np.zeros(len(distinct)), []
    for probe in np.flatnonzero(task["probes"].to_numpy()):
        is_pending[probe] = False
        min_overlap = _min_required_overlap(total + total[probe], threshold)
        can_match = np.minimum(shared_weight, shared_weight[probe]) >= min_overlap
        candidates = np.flatnonzero(
            is_pending & can_match & (classes != classes[probe])
        )
        if not len(candidates):
            continue
        probe_idx = concat_ranges(starts[probe], sizes[[probe]])
        candidate_idx = concat_ranges(starts[candidates], sizes[candidates])
        probe_weights[columns[probe_idx]] = weights[probe_idx]
        min_weights = np.minimum(
            probe_weights[columns[candidate_idx]], weights[candidate_idx]
        )
        probe_weights[columns[probe_idx]] = 0
        overlap = np.add.reduceat(
            min_weights, np.cumsum(sizes[candidates]) - sizes[candidates]
        )

        matched_classes = np.unique(
            classes[candidates[overlap >= min_overlap[candidates]]]
        )
        edges += [(classes[probe], class_id) for class_id in matched_classes]
        classes[np.isin(classes, matched_classes)] = classes[probe]
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["a", "b"])
