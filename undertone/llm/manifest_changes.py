"""Detect changes to a dataset since its manifest was written.

An audit only verifies the rows present in a copy, so it cannot detect deletions. This module diffs
the leaves of both versions instead.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from undertone.llm.manifest import TOP_TREE_ID, Manifest, leaf_digest


def diff_copy(manifest: Manifest, dataset_copy: DataFrame) -> DataFrame:
    """Diff a full copy of the dataset against the manifest, giving one row per changed ``doc_id``.

    Duplicate rows are counted individually, and a null id is treated as a regular id. Texts are
    hashed in full and never shuffled. Either side may be empty. Columns not covered by the
    manifest are ignored.

    Returns:
        ``doc_id``, the row counts ``n_removed`` and ``n_added``, and the ``change`` type:
        ``removed``, ``added``, or ``altered`` if rows were both removed and added.
    """
    digest = leaf_digest(manifest.fields).alias("digest")
    return _net_changes(
        manifest.leaves, dataset_copy.select(F.col("doc_id").cast("bigint"), digest)
    )


def diff_manifests(old: Manifest, new: Manifest) -> DataFrame:
    """Diff two dataset versions using only their manifests. The output matches :func:`diff_copy`.

    Level-1 parents are compared first, and only leaves under mismatched parents are counted. An
    update affects one parent, while an insert or delete also affects all later ones in its source.
    """
    if list(old.fields) != list(new.fields):
        raise ValueError(
            f"Leaves of {old.fields} and of {new.fields} cannot be compared."
        )
    parents = [
        manifest.nodes.filter(f"level = 1 AND tree <> {TOP_TREE_ID}")
        for manifest in (old, new)
    ]
    changed_digests = _diff_key_counts(*parents, "digest")
    changed_parents = (
        df.join(changed_digests, "digest", "left_semi") for df in parents
    )
    return _net_changes(*map(_get_candidate_leaves, (old, new), changed_parents))


def _get_candidate_leaves(manifest: Manifest, changed_parents: DataFrame) -> DataFrame:
    """Return the leaves under ``changed_parents``, plus the leaves of single-row sources."""
    leaves = manifest.leaves.withColumn(
        "position", F.expr(f"position DIV {manifest.fanout}")
    )
    candidates = leaves.join(changed_parents, ["tree", "position"], "left_semi")
    return candidates.unionByName(leaves.filter("width = 1"))


def _net_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    count_diffs = _diff_key_counts(old, new, "doc_id", "digest")
    counts_by_id = count_diffs.groupBy("doc_id").agg(
        F.expr("sum(greatest(-surplus, 0)) AS n_removed"),
        F.expr("sum(greatest(surplus, 0)) AS n_added"),
    )
    change_type = "CASE WHEN n_added = 0 THEN 'removed' WHEN n_removed = 0 THEN 'added' ELSE 'altered' END"
    return counts_by_id.withColumn("change", F.expr(change_type))


def _diff_key_counts(old: DataFrame, new: DataFrame, *keys: str) -> DataFrame:
    """Return the ``keys`` whose row counts differ, with ``surplus`` as new minus old count."""
    signed = old.selectExpr(*keys, "-1 AS sign").union(
        new.selectExpr(*keys, "1 AS sign")
    )
    return (
        signed.groupBy(*keys).agg(F.sum("sign").alias("surplus")).filter("surplus <> 0")
    )
