"""Batched Merkle inclusion proofs, and auditing of a dataset copy against its manifest.

Proofs for adjacent leaves share most of their nodes, so the requested leaves are range-partitioned.
Each partition then

1. finds the minimal set of nodes that are neither among its leaves nor derivable from them,
2. fetches those in a single join with the stored nodes,
3. hashes every internal node above its leaves once, and
4. expands the shared multiproof into one proof per leaf.

Step 1 is the Octopus algorithm from Aumasson and Endignoux, "Improving stateless hash-based
signatures" (2018). Proofs are much larger than their leaves and are never shuffled.
"""

import hashlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from undertone.llm.manifest import TOP_TREE_ID, Manifest, leaf_digest
from undertone.llm.numbering import range_partition
from undertone.operators.partitioning import repartition_by_keys
from undertone.sources.workspace import materialize

LEAVES_PER_PARTITION = 1024
DIGEST_CHARS = 64

PLACE = ("tree", "position", "width", "digest")
COORDINATES = pa.schema(
    dict.fromkeys(("part", "tree", "level", "position"), pa.int64())
)
PROOF = pa.list_(pa.struct({"before": pa.string(), "after": pa.string()}))
PROOF_COLUMNS = "subroot string, proof array<struct<before: string, after: string>>"

Coordinates = tuple[int, int, int]
# Per tree level, the concatenated digests of selected sibling groups, keyed by parent position.
Runs = list[dict[int, str]]


@dataclass(frozen=True)
class TreeShape:
    """The shape of a Merkle tree with ``width`` leaves."""

    tree: int
    width: int
    fanout: int

    def missing(self, positions: Iterable[int]) -> Iterator[Coordinates]:
        """Yield the minimal set of extra nodes needed to compute the root from the given leaves."""
        known = set(positions)
        for level, width in enumerate(self._widths()):
            groups = self._runs(known, width)
            siblings = (position for group in groups.values() for position in group)
            yield from ((self.tree, level, pos) for pos in siblings if pos not in known)
            known = set(groups)

    def derive(
        self, digests: dict[int, str], fetched: dict[Coordinates, str]
    ) -> tuple[Runs, str]:
        """Hash upward from leaf ``digests`` and return each level's sibling groups and the root."""
        levels = []
        for level, width in enumerate(self._widths()):
            groups = {
                parent: "".join(
                    digests.get(pos) or fetched[self.tree, level, pos] for pos in group
                )
                for parent, group in self._runs(digests, width).items()
            }
            levels.append(groups)
            digests = {
                p: hashlib.sha256(group.encode()).hexdigest()
                for p, group in groups.items()
            }
        return levels, digests[0]

    def path(self, levels: Runs, position: int) -> list[tuple[str, str]]:
        """Return a leaf's authentication path: the left and right sibling digests at each level."""
        steps = []
        for groups in levels:
            position, child_index = divmod(position, self.fanout)
            group = groups[position]
            start = child_index * DIGEST_CHARS
            steps.append((group[:start], group[start + DIGEST_CHARS :]))
        return steps

    def _widths(self) -> Iterator[int]:
        width = self.width
        while width > 1:
            yield width
            width = -(-width // self.fanout)

    def _runs(self, positions: Iterable[int], width: int) -> dict[int, range]:
        parents = {position // self.fanout for position in positions}
        return {
            p: range(p * self.fanout, min((p + 1) * self.fanout, width))
            for p in parents
        }


def with_proofs(manifest: Manifest, leaves: DataFrame) -> DataFrame:
    """Add ``subroot`` and ``proof`` columns to any selection of rows from ``manifest.leaves``.

    A proof has one step per level, from the leaf through its subroot to the root. Each step holds
    the concatenated sibling digests ``before`` and ``after`` the path. The proof is empty for a
    single-leaf dataset and null when ``tree`` is null. Duplicate rows each get a proof. Other
    columns are preserved, except any named ``part`` or ``mark``.
    """
    fanout = manifest.fanout
    top = TreeShape(TOP_TREE_ID, manifest.n_sources, manifest.fanout)

    def find_required_nodes(key: tuple, partition: pa.Table) -> pa.Table:
        trees = _group_leaves_by_tree(partition, fanout)
        required = [
            node for shape, digests in trees.items() for node in shape.missing(digests)
        ]
        required += top.missing(shape.tree for shape in trees)
        rows = [
            dict(zip(COORDINATES.names, (key[0].as_py(), *node))) for node in required
        ]
        return pa.Table.from_pylist(rows, COORDINATES)

    def expand_multiproof(partition: pa.Table, nodes: pa.Table) -> pa.Table:
        fetched = {
            (n["tree"], n["level"], n["position"]): n["digest"]
            for n in nodes.to_pylist()
        }
        subroots, proofs = _build_leaf_proofs(
            _group_leaves_by_tree(partition, fanout), top, fetched
        )
        leaf_keys = list(
            zip(partition["tree"].to_pylist(), partition["position"].to_pylist())
        )
        partition = partition.drop_columns("part").append_column(
            "subroot",
            pa.array([subroots.get(tree) for tree, _ in leaf_keys], pa.string()),
        )
        return partition.append_column(
            "proof", pa.array(map(proofs.get, leaf_keys), PROOF)
        )

    leaves = leaves.drop("subroot", "proof", "part", "mark")
    partition_id = F.expr(f"mark DIV {LEAVES_PER_PARTITION} AS part")
    partitioned = materialize(
        range_partition(leaves, "tree", "position").select(
            *leaves.columns, partition_id
        )
    )

    required = partitioned.select("part", *PLACE).groupBy("part")
    required = required.applyInArrow(
        find_required_nodes, "part bigint, tree bigint, level bigint, position bigint"
    )
    fetched = required.join(manifest.nodes, ["tree", "level", "position"])
    cogrouped = (
        repartition_by_keys(partitioned, "part")
        .groupBy("part")
        .cogroup(fetched.groupBy("part"))
    )
    return cogrouped.applyInArrow(
        expand_multiproof, f"{leaves.schema.toDDL()}, {PROOF_COLUMNS}"
    )


def compute_root_from_proof(leaf: Column | str, proof: Column | str) -> Column:
    """Recompute the Merkle root from a leaf digest and its proof."""
    return F.aggregate(
        proof,
        leaf,
        lambda node, step: F.sha2(F.concat(step.before, node, step.after), 256),
    )


def proof_digest(proof: Column | str) -> Column:
    """Return the SHA-256 of a proof's sibling digests, ordered by level and then left to right."""
    siblings = F.transform(proof, lambda step: F.concat(step.before, step.after))
    return F.sha2(F.array_join(siblings, ""), 256)


def audit(manifest: Manifest, dataset_copy: DataFrame) -> DataFrame:
    """Verify every row of a full or partial dataset copy against the manifest root.

    Each row is matched to the first leaf with the same digest, falling back to the first with the
    same ``doc_id`` (null-safe). Unmatched rows fail verification and have nulls for the leaf and
    its derived columns. Duplicate rows are matched to successive identical leaves. Texts are hashed
    in full, an empty input returns no rows, and columns not covered by the manifest are ignored.

    Returns:
        ``doc_id``; the manifest's ``leaf``, ``subroot``, ``root`` and ``proof``; the
        ``folded_root`` recomputed from the row; and ``verified``, true if the two roots match.
    """
    row_digest = leaf_digest(manifest.fields).alias("claimed")
    row_counts = dataset_copy.groupBy(
        F.col("doc_id").cast("bigint").alias("doc_id"), row_digest
    ).count()
    # Identical leaves are adjacent, so they can be deduplicated to a first position and a count.
    distinct_leaves = manifest.leaves.groupBy("doc_id", "digest", "tree", "width").agg(
        F.min("position").alias("position"), F.count("*").alias("n_equal")
    )
    leaf_struct = F.struct(*PLACE, "n_equal")
    by_digest = distinct_leaves.select(
        F.col("digest").alias("claimed"), leaf_struct.alias("same")
    )
    by_id = distinct_leaves.groupBy(F.col("doc_id").alias("id")).agg(
        F.min(leaf_struct).alias("named")
    )
    joined = row_counts.join(by_digest, "claimed", "left").join(
        by_id, F.expr("doc_id <=> id"), "left"
    )
    exploded = joined.withColumn("place", F.coalesce("same", "named")).selectExpr(
        "doc_id", "claimed", "place.*", "explode(sequence(0L, count - 1)) AS repeat"
    )
    position = F.expr("position + least(repeat, n_equal - 1)")
    proofs = with_proofs(
        manifest, exploded.withColumn("position", position).drop("repeat", "n_equal")
    )
    return proofs.select(
        "doc_id",
        F.col("digest").alias("leaf"),
        "subroot",
        F.lit(manifest.root).cast("string").alias("root"),
        "proof",
        compute_root_from_proof("claimed", "proof").alias("folded_root"),
    ).withColumn("verified", F.expr("coalesce(folded_root = root, false)"))


def _group_leaves_by_tree(
    partition: pa.Table, fanout: int
) -> dict[TreeShape, dict[int, str]]:
    """Index a partition's leaf digests by tree and position."""
    trees = defaultdict(dict)
    for tree, position, width, digest in zip(
        *(partition[name].to_pylist() for name in PLACE)
    ):
        if tree is not None:
            trees[tree, width][position] = digest
    return {TreeShape(*tree, fanout): digests for tree, digests in trees.items()}


def _build_leaf_proofs(
    trees: dict[TreeShape, dict[int, str]],
    top: TreeShape,
    fetched: dict[Coordinates, str],
) -> tuple[dict[int, str], dict[tuple[int, int], list]]:
    """Return the subroot of each tree and the inclusion proof of each given leaf."""
    if not trees:
        return {}, {}
    levels, subroots, proofs = {}, {}, {}
    for shape, digests in trees.items():
        levels[shape.tree], subroots[shape.tree] = shape.derive(digests, fetched)
    top_levels, _ = top.derive(subroots, fetched)
    for shape, digests in trees.items():
        top_path = top.path(top_levels, shape.tree)
        for position in digests:
            proofs[shape.tree, position] = (
                shape.path(levels[shape.tree], position) + top_path
            )
    return subroots, proofs
