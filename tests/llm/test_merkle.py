"""Tests for the Merkle manifest against reference trees built level by level in pure Python."""

from collections import Counter
from hashlib import sha256
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablecast.llm.merkle import Manifest, Postorder, fold_proof
from tests.helpers import make_df

COLUMNS = "doc_id long, source string, text string"
NAMES = ["doc_id", "source", "text"]


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def build_tree_levels(nodes, arity):
    if len(nodes) == 1:
        return [nodes]
    parents = [
        digest(*nodes[start : start + arity]) for start in range(0, len(nodes), arity)
    ]
    return [nodes, *build_tree_levels(parents, arity)]


def traverse_postorder(levels, arity, level=-1, index=0):
    level %= len(levels)
    if level:
        for child in range(
            index * arity, min((index + 1) * arity, len(levels[level - 1]))
        ):
            yield from traverse_postorder(levels, arity, level - 1, child)
    yield level, index, levels[level][index]


def generate_proof_steps(levels, arity, index):
    for nodes in levels[:-1]:
        index, offset = divmod(index, arity)
        children = nodes[index * arity : (index + 1) * arity]
        yield offset, tuple(children[:offset] + children[offset + 1 :])


def brute_force_merkle_trees(rows, arity):
    """Return a Counter of per-row (leaf, subroot, proof, root) and each source's tree levels."""

    def sort_key(row):
        doc_id, source, _ = row
        return (
            source is not None,
            (source or "").encode(),
            doc_id is not None,
            doc_id,
            leaf(row),
        )

    sources = groupby(sorted(rows, key=sort_key), key=lambda row: row[1])
    trees = [
        build_tree_levels(list(map(leaf, source_rows)), arity)
        for _, source_rows in sources
    ]
    top_tree = build_tree_levels([levels[-1][0] for levels in trees], arity)
    proofs = [
        (
            leaf_hash,
            top_tree[0][tree],
            (
                *generate_proof_steps(levels, arity, i),
                *generate_proof_steps(top_tree, arity, tree),
            ),
            top_tree[-1][0],
        )
        for tree, levels in enumerate(trees)
        for i, leaf_hash in enumerate(levels[0])
    ]
    return Counter(proofs), trees


def count_proofs(rows):
    return Counter(
        (
            r.leaf,
            r.subroot,
            tuple((step.place, tuple(step.siblings)) for step in r.proof),
            r.root,
        )
        for r in rows
    )


@given(st.integers(2, 5), st.integers(1, 200))
def test_positions_match_postorder_traversal(arity, size):
    level, index, _ = zip(
        *traverse_postorder(build_tree_levels(["leaf"] * size, arity), arity)
    )
    positions = Postorder(arity).positions(np.array(level), np.array(index), size)
    assert positions.tolist() == list(range(len(level)))


@pytest.mark.parametrize("shape", [Postorder(3, 2), Postorder(2, 3)], ids=str)
def test_multi_block_trees_match_brute_force(spark, shuffled_joins, tmp_path, shape):
    sizes = [1, 2, 3, 4, 8, 9, 10, 27, 28, 64, 81, 82, 400]
    sources = [None, "", "Z", "a", "é", "￮", "😀", *"bcdefg"]
    rows = [
        (7 * n - 50, s, f"text {n}")
        for s, size in zip(sources, sizes)
        for n in range(size)
    ]
    docs = make_df(spark, COLUMNS, *rows).repartition(5)
    manifest = Manifest.write(docs, str(tmp_path), NAMES, shape=shape)

    expected, trees = brute_force_merkle_trees(rows, shape.arity)
    assert count_proofs(manifest.proofs().collect()) == expected
    log = (
        manifest.log().select("tree", "position", "level", "index", "digest").collect()
    )
    assert sorted(map(tuple, log)) == [
        (tree, position, *node)
        for tree, levels in enumerate(trees)
        for position, node in enumerate(traverse_postorder(levels, shape.arity))
    ]


def test_verify_handles_edge_case_rows_and_detects_changes(spark, tmp_path):
    unchanged = [
        (1, "a", None),
        (2, "a", ""),
        (3, "a", "-"),
        (4, None, "ü" * 3_000_000),
        (5, "a", "x"),
    ]
    unchanged += [
        (6, "b", "twin"),
        (6, "b", "twin"),
        (6, "b", "other"),
        (None, "b", "no id"),
    ]
    rows = [*unchanged, (7, "a", "edited"), (8, "b", "moved"), (9, "c", "lost")]
    modified_rows = [
        *unchanged,
        (7, "a", "edited\n"),
        (8, "a", "moved"),
        (10, "c", "new"),
        (5, "a", "x"),
    ]
    conflicting_cols = ["*", "1 AS leaf", "2 AS id", "3 AS tree", "4 AS `key.source`"]
    docs, modified_docs = (
        make_df(spark, COLUMNS, *data).selectExpr(conflicting_cols)
        for data in (rows, modified_rows)
    )
    root = Manifest.write(docs, str(tmp_path), NAMES).root

    manifest = Manifest.load(spark, str(tmp_path))
    results = manifest.verify(modified_docs).collect()
    assert count_proofs(results) == brute_force_merkle_trees(rows, 3)[0]
    failed = {row.id: row.folded_root for row in results if not row.verified}
    assert (
        set(failed) == {7, 8, 9} and failed[9] is None and root not in failed.values()
    )
    assert sorted(row.id for row in manifest.unlisted(modified_docs).collect()) == [
        5,
        7,
        8,
        10,
    ]

    proof_df = manifest.proofs(manifest.entries().filter("id = 9"))
    assert proof_df.select(fold_proof(F.col("leaf"), F.col("proof"))).collect() == [
        (root,)
    ]


def test_single_leaf_equals_root(spark, tmp_path):
    docs = make_df(spark, COLUMNS, (1, "a", "only"))
    (row,) = Manifest.write(docs, str(tmp_path), NAMES).verify(docs).collect()
    assert row.leaf == row.subroot == row.root == row.folded_root and row.proof == []


def test_empty_input_has_no_root(spark, tmp_path):
    with pytest.raises(LookupError):
        Manifest.load(spark, str(tmp_path))
    manifest = Manifest.write(make_df(spark, COLUMNS), str(tmp_path), NAMES)
    assert (
        manifest.root is None
        and manifest.verify(make_df(spark, COLUMNS)).collect() == []
    )
