"""Manifest hashes and proofs against trees built in plain Python."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from vigilog.llm.manifest import Parent, folded, leaf_digest


def sha(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def tree(nodes: list[str]) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([sha("".join(levels[-1][k:k + 3])) for k in range(0, len(levels[-1]), 3)])
    return levels


def climb(levels: list[list[str]], at: int, digest: str) -> tuple[str, str]:
    """All siblings on the way up, and the top with ``digest`` at ``at``."""
    siblings = ""
    for level in levels[:-1]:
        run = level[at // 3 * 3:at // 3 * 3 + 3]
        siblings += "".join(run[:at % 3] + run[at % 3 + 1:])
        run[at % 3] = digest
        at, digest = at // 3, sha("".join(run))
    return siblings, digest


@pytest.mark.parametrize("levels", [1, 7])
def test_trees_of_all_sizes(spark, levels):
    sizes = {None: 4, "a": 1, "b": 30, "é": 10}
    rows = [(k, source, f"{source} {k}") for source, size in sizes.items() for k in range(size)]
    leaves = spark.createDataFrame(rows, "doc_id long, source string, text string").select(
        "doc_id", "source", leaf_digest("doc_id", "text").alias("leaf"),
        leaf_digest("doc_id", F.when(F.col("doc_id") % 2 == 0, "x").otherwise(F.col("text"))).alias("claimed"),
        F.lit(1).alias("tree"), F.lit(2).alias("place"))
    leaf = lambda k, text: sha(f"{len(str(k))}:{k}{len(text.encode())}:{text}")
    trees = [tree([leaf(k, f"{source} {k}") for k in range(size)]) for source, size in sizes.items()]
    top = tree([x[-1][0] for x in trees])
    want = []
    for number, (mine, (source, size)) in enumerate(zip(trees, sizes.items())):
        for k in range(size):
            within, subroot = climb(mine, k, leaf(k, f"{source} {k}" if k % 2 else "x"))
            beyond, root = climb(top, number, subroot)
            want.append((k, mine[0][k], mine[-1][0], top[-1][0], sha(within + beyond), root, k % 2 == 1))
    assert sorted(map(tuple, folded(leaves, levels=levels).collect())) == sorted(want)


def test_odd_rows(spark):
    rows = [(None, None, None), (None, None, None), (1, "a", "")]
    leaves = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn(
        "leaf", leaf_digest("doc_id", "source", "text")).withColumn("claimed", F.col("leaf"))
    found = folded(leaves).collect()
    assert [x.doc_id for x in found].count(None) == 2 and all(x.verified for x in found)
    assert {x.leaf for x in found} == {sha("---"), sha("1:11:a0:")}
    assert folded(leaves.limit(0)).count() == 0


def test_resumed_parent():
    parent = Parent(["a", "b", "c"])
    assert parent.digest == sha("abc") and parent.replaced(1, "x") == sha("axc")
    assert parent.siblings(2) == "ab"
