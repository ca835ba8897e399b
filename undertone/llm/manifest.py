"""Merkle tree manifest of a dataset, with a single root digest that commits to every row.

Each row is a *leaf*. The leaves of each source form one tree, whose root is the source's *subroot*.
The subroots form the top-level tree (``TOP_TREE_ID``), which yields the manifest *root*. A parent
is the SHA-256 of the concatenated hex digests of up to ``fanout`` consecutive children.

A node is identified by its ``tree`` and its zero-based ``level`` and ``position``. Each level is
built by one aggregation over groups of ``fanout`` rows, so large sources do not cause skew.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from undertone.llm.numbering import with_row_index
from undertone.sources.folders import Folder
from undertone.sources.workspace import ScratchTables

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FANOUT = 16
TOP_TREE_ID = -1
# Each source's summary row is replicated per chunk of this many leaves to avoid a hot join key.
LEAVES_PER_CHUNK = 256

NODE_SCHEMA = "tree bigint, level int, position bigint, width bigint, digest string"
LEAF_SCHEMA = f"doc_id bigint, source string, {NODE_SCHEMA}"


@dataclass(frozen=True)
class Manifest:
    """A persisted Merkle manifest.

    Attributes:
        leaves: The ``doc_id``, ``source`` and node columns of every dataset row.
        nodes: The coordinates, ``digest`` and level ``width`` of every node.
        root: The root digest to publish, or None for an empty dataset.
        n_sources: The number of sources, which is the width of the top-level tree at level 0.
        fields: The columns included in each leaf digest.
        fanout: The maximum number of children per node.
    """

    leaves: DataFrame
    nodes: DataFrame
    root: str | None
    n_sources: int
    fields: Sequence[str]
    fanout: int


def leaf_digest(fields: Sequence[str] = FIELDS) -> Column:
    """Return the SHA-256 of a row's fields, encoded as ``<bytes>:<value>`` or ``-`` if null."""
    values = [F.col(field).cast("string") for field in fields]
    prefixed = [
        F.concat(F.octet_length(value).cast("string"), F.lit(":"), value)
        for value in values
    ]
    return F.sha2(F.concat(*(F.coalesce(col, F.lit("-")) for col in prefixed)), 256)


def write_manifest(
    documents: DataFrame,
    path: str,
    fields: Sequence[str] = FIELDS,
    fanout: int = FANOUT,
) -> Manifest:
    """Hash all rows and write the Merkle trees to a new folder at ``path``. Text is never shuffled.

    Sources are sorted in byte order and their leaves by ``doc_id``, both with nulls first. Ties on
    id are broken by digest, and each duplicate row gets its own leaf. Null and empty values hash
    differently, and texts are never truncated. An empty input produces no nodes and no root.
    Columns other than ``doc_id``, ``source`` and ``fields`` are ignored.
    """
    if fanout < 2:
        raise ValueError(f"A node needs room for two or more children, not {fanout}.")
    spark = documents.sparkSession
    folder = Folder(documents.sparkSession, path)
    with ScratchTables(spark, "manifest") as scratch:
        leaves = _store(_build_leaves(documents, fields, scratch), folder / "leaves")
    n_sources, max_width = leaves.selectExpr(
        "count_if(position = 0)", "nvl(max(width), 0)"
    ).first()

    subroots = _write_upper_levels(
        leaves.drop("doc_id", "source"), max_width, fanout, folder / "sources"
    )
    top_leaves = subroots.selectExpr(
        f"{TOP_TREE_ID}L AS tree",
        "0 AS level",
        "tree AS position",
        f"{n_sources}L AS width",
        "digest",
    )
    root_row = _write_upper_levels(
        _store(top_leaves, folder / "subroots"), n_sources, fanout, folder / "top"
    ).first()
    root = root_row.digest if root_row else None
    folder.mark_complete(
        dict(root=root, n_sources=n_sources, fields=list(fields), fanout=fanout)
    )
    return read_manifest(spark, path)


def read_manifest(spark: SparkSession, path: str) -> Manifest:
    """Load a complete manifest written to ``path`` by :func:`write_manifest`."""
    folder = Folder(spark, path)
    if not folder.is_complete():
        raise FileNotFoundError(f"{path} holds no complete manifest.")
    leaves = spark.read.schema(LEAF_SCHEMA).parquet((folder / "leaves").path)
    nodes = spark.read.schema(NODE_SCHEMA).parquet(
        folder.path, recursiveFileLookup=True
    )
    return Manifest(leaves, nodes, **folder.facts())


def _build_leaves(
    documents: DataFrame, fields: Sequence[str], scratch: ScratchTables
) -> DataFrame:
    """Build one ``LEAF_SCHEMA`` row per document."""
    keys = F.col("source").cast("string"), F.col("doc_id").cast("bigint")
    digests = scratch.keep(documents.select(*keys, leaf_digest(fields).alias("digest")))
    indexed = with_row_index(digests, ["source", "doc_id", "digest"], "serial", scratch)

    source_stats = indexed.groupBy(F.col("source").alias("name")).agg(
        F.min("serial").alias("first"), F.count("*").alias("width")
    )
    source_chunks = with_row_index(
        scratch.keep(source_stats), ["first"], "tree", scratch
    ).selectExpr(
        "*",
        f"explode(sequence(first DIV {LEAVES_PER_CHUNK},"
        f" (first + width - 1) DIV {LEAVES_PER_CHUNK})) AS stretch",
    )
    join_condition = F.expr(
        f"source <=> name AND serial DIV {LEAVES_PER_CHUNK} = stretch"
    )
    return indexed.join(source_chunks, join_condition).selectExpr(
        "doc_id",
        "source",
        "tree",
        "0 AS level",
        "serial - first AS position",
        "width",
        "digest",
    )


def _write_upper_levels(
    nodes: DataFrame, max_width: int, fanout: int, folder: Folder
) -> DataFrame:
    """Write all levels above ``nodes`` and return the root node of each tree."""
    roots, level = nodes.filter("width = 1"), 0
    while max_width > 1:
        max_width = -(-max_width // fanout)
        level = level + 1
        sibling_groups = nodes.filter("width > 1").groupBy(
            "tree",
            F.lit(level).alias("level"),
            F.expr(f"position DIV {fanout} AS position"),
            F.expr(f"(width + {fanout - 1}) DIV {fanout} AS width"),
        )
        child_digests = F.sort_array(
            F.collect_list(F.struct("position", "digest"))
        ).digest
        parents = sibling_groups.agg(
            F.sha2(F.array_join(child_digests, ""), 256).alias("digest")
        )
        nodes = _store(parents, folder / f"level-{level}")
        roots = roots.union(nodes.filter("width = 1"))
    return roots


def _store(df: DataFrame, folder: Folder) -> DataFrame:
    df.write.parquet(folder.path)
    return df.sparkSession.read.schema(df.schema).parquet(folder.path)
