"""The Merkle manifest against trees built level by level, on rows made up for the tests."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from tidemark.llm import manifest


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_root(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [sha(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0]


@pytest.mark.parametrize("levels", [1, 2, manifest.BLOCK_LEVELS])
def test_roots_and_witnesses(spark, monkeypatch, levels):
    """Blocks of any size give the same trees, for groups of one to 21 rows, one of them without a name."""
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", levels)
    sizes = {None: 3, "a": 1, "b": 21, "z": 5, "é": 8}
    rows = [(group, i, f"{group}{i}", "kept", "old") for group, size in sizes.items() for i in range(size)]
    leaves = spark.createDataFrame(rows[::-1], "lang string, n int, digest string, position string, root string")
    found = manifest.build(leaves, "lang", ["n"], "digest").withColumn("folded", manifest.fold(F.col("digest"), F.col("witness"))).collect()
    subroots = {group: plain_root([f"{group}{i}" for i in range(size)]) for group, size in sizes.items()}
    root = plain_root(list(subroots.values()))
    assert sorted((str(r.lang), r.n, r.subroot, r.root, r.folded, r.position) for r in found) == sorted((str(g), n, subroots[g], root, root, "kept") for g, n, *_ in rows)


def test_siblings_run_from_leaf_to_root(spark):
    leaves = spark.createDataFrame([("x", i, d) for i, d in enumerate("abcde")], "g string, n int, digest string")
    found = {r.digest: r.s for r in manifest.build(leaves, "g", ["n"], "digest").withColumn("s", manifest.siblings(F.col("witness"))).collect()}
    ab, cd, e = sha("a", "b"), sha("c", "d"), sha(sha("e"))
    assert found == {"a": "b" + cd + e, "b": "a" + cd + e, "c": "d" + ab + e, "d": "c" + ab + e, "e": sha(ab, cd)}


def test_odd_rows(spark):
    schema = "g string, n int, digest string"
    assert manifest.build(spark.createDataFrame([], schema), "g", ["n"], "digest").count() == 0
    twice = manifest.build(spark.createDataFrame([("x", None, "a"), ("x", None, "a"), ("x", None, None)], schema), "g", ["n"], "digest").collect()
    assert {r.root for r in twice} == {sha(sha("", "a"), sha("a"))}


def test_digests_tell_nulls_and_borders_apart(spark):
    rows = spark.createDataFrame([("a", "b"), ("ab", ""), ("ab", None), (None, "é")], "x string, y string")
    found = [r[0] for r in rows.select(manifest.row_digest(F.col("x"), F.col("y"))).collect()]
    assert found == [sha("1:a1:b"), sha("2:ab0:"), sha("2:ab-"), sha("-2:é")]
