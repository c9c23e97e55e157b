"""The tree over a table against hashing it level by level, and its versions against hashing an altered copy."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from motormart.llm.hash_tree import digest_of, joined_digests, table_tree

ROWS = "doc_id long, lang string, text string, size string, path string, top string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(doc_id, lang, text) -> str:
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, lang, text)))


def levels(nodes: list[str]) -> list[list[str]]:
    """All levels of a tree, from the leaves to the top."""
    out = [nodes]
    while len(out[-1]) > 1:
        below = out[-1]
        out.append([sha("".join(below[i : i + 2])) for i in range(0, len(below), 2)])
    return out


def neighbours(tree: list[list[str]], place: int) -> list[str]:
    found = []
    for level in tree[:-1]:
        found += [level[i] for i in range(place // 2 * 2, min(place // 2 * 2 + 2, len(level))) if i != place]
        place //= 2
    return found


def by_hashing(rows: list[tuple]) -> dict:
    """doc_id to (leaf, subroot, root, neighbours up to the root)."""
    groups = {}
    for doc, lang, text, *_ in rows:
        groups.setdefault(lang, []).append((doc, leaf_of(doc, lang, text)))
    names = sorted(groups, key=lambda n: (n is not None, (n or "").encode()))
    trees = [levels([leaf for _, leaf in sorted(groups[n])]) for n in names]
    whole = levels([tree[-1][0] for tree in trees])
    return {
        doc: (leaf, tree[-1][0], whole[-1][0], neighbours(tree, place) + neighbours(whole, at))
        for at, (name, tree) in enumerate(zip(names, trees, strict=True))
        for place, (doc, leaf) in enumerate(sorted(groups[name]))
    }


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """One language with most rows, one with a single one, names that sort differently by letters and by bytes."""
    langs = ["en"] * 25 + [None, "", "Zz", "é", "\U0001f600"] + ["de"] * 7
    return [(i * 11 % 37 - 5, lang, None if i % 9 == 0 else f"text é {i % 4}", "x", "x", "x") for i, lang in enumerate(langs)]


@pytest.mark.parametrize("block_levels", [1, 2, 12])
def test_tree_and_versions_match_hashing(spark, rows, block_levels):
    leaf = digest_of(F.col("doc_id"), F.col("lang"), F.col("text"))
    altered = F.when(F.col("doc_id") % 3 == 0, digest_of(F.col("doc_id"), F.col("lang"), F.lit("altered"))).otherwise(leaf)
    tree = table_tree(spark.createDataFrame(rows, ROWS).repartition(5), leaf, altered, block_levels=block_levels)
    found = {r.doc_id: r for r in tree.withColumn("neighbours", joined_digests(F.col("path"))).collect()}
    expected = by_hashing(rows)
    assert {d: (r.leaf, r.subroot, r.root, r.neighbours) for d, r in found.items()} == {d: (*r[:3], "".join(r[3])) for d, r in expected.items()}
    for doc, lang, text, *_ in rows:
        others = [(d, n, "altered" if d == doc and doc % 3 == 0 else t) for d, n, t, *_ in rows]
        assert found[doc].version_root == by_hashing(others)[doc][2]


def test_rows_without_or_with_repeated_ids_are_leaves_of_their_own(spark):
    rows = [(None, "en", "a"), (None, "en", "a"), (1, "en", "b"), (1, "en", "c"), (1, "en", "c")]
    leaf = digest_of(F.col("doc_id"), F.col("lang"), F.col("text"))
    found = table_tree(spark.createDataFrame(rows, "doc_id long, lang string, text string"), leaf, leaf).collect()
    ordered = [leaf_of(*r) for r in rows[:2]] + sorted(leaf_of(*r) for r in rows[2:])
    assert sorted(r.leaf for r in found) == sorted(ordered)
    assert {r.root for r in found} == {levels(ordered)[-1][0]} == {r.version_root for r in found}


def test_one_row_and_no_row(spark):
    leaf = digest_of(F.col("doc_id"))
    one = table_tree(spark.createDataFrame([(1, "en")], "doc_id long, lang string"), leaf, leaf).first()
    assert one.leaf == one.subroot == one.root == sha("1:1") and one.path == []
    assert table_tree(spark.createDataFrame([], "doc_id long, lang string"), leaf, leaf).count() == 0
