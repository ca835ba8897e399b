"""Find all word pairs at edit distance 1 by traversing a trie stored as an edge table.

The *frontier* is a table of states ``(word, position, node, edits)``: consuming the word up to that
position, with that many edits, reaches that node. Joining it with the edges advances every state by
one level. A state with one edit that finishes its word on another word's leaf edge is a match.

Three optimizations limit the frontier size and the number of iterations:

- Words at edit distance 1 share either their first or their second half. A second trie indexes the
  reversed words, and both traverse only the second half of a word, avoiding the high fan-out near
  the root. See Mihov and Schulz, "Fast approximate search in large dictionaries" (2004).
- Each pair is found in one direction, by a deletion or by substituting a larger code point, and
  then mirrored.
- The trie is path-compressed: only branch points are nodes, and an edge is labelled with all the
  characters between them. A very long word therefore needs no more levels than a short one.

Both sides of every join are materialized, so adaptive query execution can split skewed nodes.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from undertone.llm.batches import map_text_rows, parent_indices, concat_ranges
from undertone.llm.shingles import GOLDEN_GAMMA, mix
from undertone.operators.partitioning import ensure_min_partitions
from undertone.sources.workspace import ScratchTables

END_OF_WORD = -1

# A transition skips characters of the word and of the label; the rest of the label must match.
TRANSITIONS_SQL = """
    stack(3,
          edits = 1, 0, 0,
          edits = 0 AND letter <> substr(label, 1, 1), 1, 0,
          edits = 0 AND letter < substr(label, 1, 1), 1, 1
    ) AS (allowed, word_skip, label_skip)
"""
# Node IDs are hashes and can collide, so candidates are verified against the actual words.
ONE_EDIT_PREDICATE = """
    word <> spelt AND left(word, edited_at) = left(spelt, edited_at)
    AND substr(word, edited_at + 2) IN (substr(spelt, edited_at + 1), substr(spelt, edited_at + 2))
"""


def find_one_edit_neighbors(words: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Return ``(word, near)`` pairs that differ by one inserted, deleted or replaced code point.

    ``words`` must have a distinct, non-null ``word`` column. A word has at most two neighbours per
    alphabet character and position. The result is backed by tables in ``scratch``.
    """
    paths = scratch.keep(_build_trie_paths(words, scratch))
    edges = scratch.keep(_build_trie_edges(paths))
    # Each word's own path is already known, so seed the frontier with all its zero-edit states.
    frontier = paths.filter("position < length(word)").selectExpr(
        "word", "position", "node", "0 AS edits", "position AS edited_at"
    )
    candidates = []
    while not (candidates and frontier.isEmpty()):
        next_states = scratch.keep(_advance_frontier(frontier, edges))
        candidates.append(next_states.filter("node IS NULL"))
        frontier = next_states.filter("node IS NOT NULL").select(frontier.columns)

    matches = reduce(DataFrame.union, candidates).filter(ONE_EDIT_PREDICATE)
    pairs = matches.selectExpr(
        "if(backwards, reverse(word), word) AS a",
        "if(backwards, reverse(spelt), spelt) AS b",
    )
    return pairs.distinct().selectExpr("stack(2, a, b, b, a) AS (word, near)")


def _advance_frontier(frontier: DataFrame, edges: DataFrame) -> DataFrame:
    """Advance all states one level. At a leaf, ``node`` is null and ``spelt`` holds its word."""
    states = frontier.withColumn("letter", F.expr("substr(word, position + 1, 1)"))
    transitions = (
        states.join(edges, "node").selectExpr("*", TRANSITIONS_SQL).filter("allowed")
    )
    aligned = transitions.withColumns(
        {
            "rest": F.expr("substr(label, label_skip + 1)"),
            "read": F.expr("position + word_skip"),
        }
    )
    next_states = aligned.filter(
        "substr(word, read + 1, length(rest)) = rest"
    ).selectExpr(
        "word",
        "read + length(rest) AS position",
        "child AS node",
        "edits + word_skip AS edits",
        "edited_at",
        "spelt",
        "backwards",
    )
    return next_states.filter("node IS NOT NULL OR position = length(word)")


def _build_trie_edges(paths: DataFrame) -> DataFrame:
    """Build ``(node, label, child)`` edges. Leaf edges set ``spelt`` instead of ``child``."""
    return paths.selectExpr(
        "node",
        "substr(word, position + 1, nvl(next.position, length(word)) - position) AS label",
        "next.node AS child",
        "if(next IS NULL, word, NULL) AS spelt",
        "backwards",
    ).distinct()


def _build_trie_paths(words: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Return each branch node and the ``next`` one on every word's forward and reversed paths."""
    oriented = words.selectExpr(
        "stack(2, word, false, reverse(word), true) AS (text, backwards)"
    )
    indexed = scratch.keep(oriented.withColumn("id", F.monotonically_increasing_id()))
    schema = "id bigint, position int, node bigint, letter int"
    prefixes = scratch.keep(
        map_text_rows(ensure_min_partitions(indexed), _hash_long_prefixes, schema)
    )

    is_branch = F.expr("min(letter) < max(letter) AS is_fork")
    branches = scratch.keep(
        prefixes.groupBy("node").agg(is_branch).filter("is_fork").select("node")
    )
    sorted_branches = F.sort_array(F.collect_list(F.struct("position", "node"))).alias(
        "forks"
    )
    word_branches = (
        prefixes.join(branches, "node", "left_semi").groupBy("id").agg(sorted_branches)
    )
    paths = indexed.join(word_branches, "id").selectExpr(
        "text AS word",
        "backwards",
        "inline(arrays_zip(forks, slice(forks, 2, size(forks)))) AS (fork, next)",
    )
    return paths.select("word", "backwards", "fork.*", "next")


def _hash_long_prefixes(batch: pa.RecordBatch) -> pa.Table:
    """Return the hash and next code point of each prefix covering at least half of its word."""
    words = batch["text"].to_pylist()
    lengths = np.array([len(word) for word in words])
    code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<i4")
    code_points = np.insert(code_points, np.cumsum(lengths), END_OF_WORD)
    word_indices = parent_indices(lengths + 1)
    positions = concat_ranges(0, lengths + 1)

    char_hashes = mix(
        (positions << 21 | code_points + 1).view(np.uint64) + GOLDEN_GAMMA
    )
    prefix_sums = np.cumsum(char_hashes) - char_hashes
    is_reversed = batch["backwards"].to_numpy(zero_copy_only=False)
    nodes = prefix_sums - (prefix_sums[positions == 0] + is_reversed)[word_indices]
    second_half = np.flatnonzero(positions >= lengths[word_indices] // 2)
    return pa.table(
        {
            "id": batch["id"].take(word_indices[second_half]),
            "position": positions[second_half].astype(np.int32),
            "node": nodes[second_half].view(np.int64),
            "letter": code_points[second_half],
        }
    )
