"""Test manifests, multiproofs and audits against full Merkle trees in Python. All rows are synthetic."""

import hashlib
from collections import Counter
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.comparison import assert_same_rows, collect_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    generate_prose,
    table,
    with_conflicting_columns,
)
from undertone.llm import multiproof, queries
from undertone.llm.manifest import FIELDS, read_manifest, write_manifest
from undertone.llm.manifest_changes import diff_manifests, diff_copy
from undertone.llm.multiproof import (
    TreeShape,
    audit,
    compute_root_from_proof,
    proof_digest,
    with_proofs,
)

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string"
CONFLICTING_COLUMNS = (
    "digest",
    "tree",
    "position",
    "width",
    "count",
    "claimed",
    "proof",
    "mark",
    "part",
)


def sha256_hex(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row: tuple) -> str:
    return sha256_hex(
        *("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row)
    )


def build_merkle_tree(nodes: list[str], fanout: int) -> tuple[str, list[list]]:
    """Return the Merkle root and each leaf's proof path as (left, right) siblings per level."""
    paths, positions = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        groups = [
            nodes[start : start + fanout] for start in range(0, len(nodes), fanout)
        ]
        for path, position in zip(paths, positions):
            group, offset = groups[position // fanout], position % fanout
            path.append(("".join(group[:offset]), "".join(group[offset + 1 :])))
        nodes, positions = [sha256_hex(*group) for group in groups], [
            position // fanout for position in positions
        ]
    return nodes[0], paths


def expected_audit(
    rows: list[tuple], alter_row=lambda row: row, fanout: int = 16
) -> list[tuple]:
    """Return the expected audit of the altered rows, with each proof replaced by its digest."""
    sources = sorted(
        {row[1] for row in rows}, key=lambda s: (s is not None, (s or "").encode())
    )
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0], leaf_of(row))
    )
    groups = [[row for row in sorted_rows if row[1] == source] for source in sources]
    trees = [build_merkle_tree(list(map(leaf_of, group)), fanout) for group in groups]
    root, subroot_paths = build_merkle_tree([subroot for subroot, _ in trees], fanout)
    result = []
    for group, (subroot, paths), subroot_path in zip(groups, trees, subroot_paths):
        for row, path in zip(group, paths):
            node_hash = leaf_of(alter_row(row))
            for left, right in path + subroot_path:
                node_hash = sha256_hex(left, node_hash, right)
            proof = sha256_hex(*(left + right for left, right in path + subroot_path))
            result.append(
                (
                    row[0],
                    leaf_of(row),
                    subroot,
                    root,
                    proof,
                    node_hash,
                    node_hash == root,
                )
            )
    return result


def expected_changes(old_rows: list[tuple], new_rows: list[tuple]) -> list[tuple]:
    removed, added = (
        Counter(row[0] for row in (Counter(left) - Counter(right)).elements())
        for left, right in ((old_rows, new_rows), (new_rows, old_rows))
    )
    change_types = {
        (True, False): "removed",
        (False, True): "added",
        (True, True): "altered",
    }
    return [
        (n, removed[n], added[n], change_types[n in removed, n in added])
        for n in removed | added
    ]


def run_audit(manifest, copy_df):
    return audit(manifest, copy_df).withColumn("proof", proof_digest("proof"))


@pytest.fixture(scope="module")
def rows():
    source_sizes = {
        "hot": 700,
        None: 17,
        "": 16,
        "Z": 257,
        "é": 256,
        "￿": 2,
        "\U0001f602": 1,
    }
    source_sizes |= {f"lone{n}": 1 for n in range(26)}
    sources = [source for source, size in source_sizes.items() for _ in range(size)]
    records = [
        (n * 7919 % 2003 - 99, s, "en", n, generate_prose(n, 9))
        for n, s in enumerate(sources)
    ]
    records += [
        (2**40 + n, "odd", None, None, text) for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    return [*records, (None, "odd", None, None, None)]


@pytest.fixture(scope="module")
def manifest(spark, rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("manifest") / "v1")
    write_manifest(
        with_conflicting_columns(table(spark, rows, SCHEMA), *CONFLICTING_COLUMNS), path
    )
    return read_manifest(spark, path)


@pytest.mark.parametrize("partition_size", [1024, 23])
def test_only_altered_rows_fail_audit(
    spark, rows, manifest, monkeypatch, partition_size
):
    def alter_row(row):
        return (*row[:4], row[4].upper()) if row[4] and row[0] % 3 == 0 else row

    monkeypatch.setattr(multiproof, "LEAVES_PER_PARTITION", partition_size)
    copy_df = with_conflicting_columns(
        table(spark, map(alter_row, rows), SCHEMA), *CONFLICTING_COLUMNS
    )
    expected = expected_audit(rows, alter_row)
    assert {row[-1] for row in expected} == {True, False}
    assert_same_rows(run_audit(manifest, copy_df), expected)


def test_builds_complete_proofs_for_sparse_leaves(rows, manifest):
    proofs_df = with_proofs(manifest, manifest.leaves.filter("doc_id % 37 = 0"))
    result_df = proofs_df.select(
        "doc_id",
        "subroot",
        compute_root_from_proof("digest", "proof"),
        proof_digest("proof"),
    )
    expected = [
        row for row in expected_audit(rows) if row[0] is not None and row[0] % 37 == 0
    ]
    assert_same_rows(result_df, [(row[0], *row[2:5]) for row in expected])


def test_diff_copy_and_diff_manifests_report_same_changes(
    spark, rows, manifest, tmp_path
):
    new_rows = [row for row in rows[:650] + rows[651:-1] if row[1] not in ("", "lone3")]
    new_rows[5], new_rows[-1] = (*new_rows[5][:4], "rewritten"), (
        new_rows[-1][0],
        "lone4",
        *new_rows[-1][2:],
    )
    new_rows += [rows[690], *[(10**12, "new", "en", 1, "x")] * 40]
    expected = expected_changes(rows, new_rows)
    copy_df = table(spark, new_rows, SCHEMA)
    assert {row[-1] for row in expected} == {"removed", "added", "altered"}
    assert_same_rows(
        diff_copy(manifest, with_conflicting_columns(copy_df, *CONFLICTING_COLUMNS)),
        expected,
    )
    assert_same_rows(
        diff_manifests(manifest, write_manifest(copy_df, str(tmp_path / "m"))), expected
    )


def test_diff_handles_no_changes_empty_copy_and_mismatched_fields(
    spark, rows, manifest
):
    assert diff_manifests(manifest, manifest).isEmpty()
    changes_df = diff_copy(manifest, table(spark, [], SCHEMA))
    assert_same_rows(changes_df, expected_changes(rows, []))
    with pytest.raises(ValueError):
        diff_manifests(manifest, replace(manifest, fields=["text"]))


def test_row_missing_from_manifest_fails_audit(spark, manifest):
    unmatched_df = table(spark, [(10**15, "hot", "en", 2, "hi")] * 2, SCHEMA)
    expected_row = (10**15, None, None, manifest.root, None, None, False)
    assert collect_rows(run_audit(manifest, unmatched_df)) == [expected_row] * 2


def test_duplicate_rows_and_ids_get_separate_leaves(spark, tmp_path):
    def alter_row(row):
        return (*row[:4], row[4].lower())

    rows = [(n % 4, "a", "en", 1, "xyz"[n % 3]) for n in range(30)] + [
        (9, "a", "en", 1, "X")
    ] * 4
    manifest = write_manifest(table(spark, rows, SCHEMA), str(tmp_path / "m"), fanout=3)
    audit_df = run_audit(manifest, table(spark, map(alter_row, rows), SCHEMA))
    assert_same_rows(audit_df, expected_audit(rows, alter_row, fanout=3))


def test_single_row_root_equals_leaf_hash(spark, tmp_path):
    rows = [(5, None, None, None, "")]
    manifest = write_manifest(table(spark, rows, SCHEMA), str(tmp_path / "m"))
    assert manifest.root == leaf_of(rows[0])
    assert_same_rows(
        run_audit(manifest, table(spark, rows, SCHEMA)), expected_audit(rows)
    )


def test_handles_empty_input_and_missing_manifest(spark, tmp_path):
    manifest = write_manifest(table(spark, [], SCHEMA), str(tmp_path / "m"))
    assert manifest.root is None and manifest.nodes.isEmpty()
    assert audit(manifest, table(spark, [], SCHEMA)).isEmpty()
    with pytest.raises(FileNotFoundError):
        read_manifest(spark, str(tmp_path))


@given(st.integers(2, 16), st.integers(1, 600), st.data())
def test_only_nodes_that_cannot_be_derived_are_fetched(fanout, width, data):
    positions = data.draw(st.sets(st.integers(0, width - 1), min_size=1))
    siblings, ancestors = set(), set()
    for position in positions:
        level, size = 0, width
        while size > 1:
            start = position - position % fanout
            siblings |= {
                (7, level, sibling)
                for sibling in range(start, min(start + fanout, size))
            }
            ancestors.add((7, level, position))
            level, position, size = level + 1, position // fanout, -(-size // fanout)
    assert sorted(TreeShape(7, width, fanout).missing(positions)) == sorted(
        siblings - ancestors
    )


def test_query_matches_reference_on_sample_data(spark, sample_dir):
    rows = collect_rows(
        pq.read_table(f"{sample_dir}/documents.parquet", columns=list(FIELDS))
    )
    assert_same_rows(queries.manifest_audit(spark, sample_dir), expected_audit(rows))
