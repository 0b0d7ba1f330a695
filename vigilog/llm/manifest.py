"""A Merkle manifest of a dataset: one hash for all rows, and a short proof for each of them.

Rows are leaves, hashed inside Spark SQL.  Within a group (such as a source) three
neighbours at a time are hashed into a parent until one node is left, the group's
root; the groups' roots form a tree of their own in the same way.

A parent keeps a copied hash state from before each child.  To see what the root
would be if one leaf were another, the state before that child resumes with the
replacement and the children to its right; those to its left are never hashed again.

Trees are built in chunks of a few thousand neighbours.  The chunks' tops are the leaves of
the next, far smaller round, so no task ever holds a whole group.  A chunk then gets
the path from its top to the root, and each of its rows is folded along it.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.group import GroupedData

from vigilog.llm.tables import stored

FAN = 3
#: Levels of a tree that are built at a time, from chunks of ``FAN ** LEVELS`` nodes.
LEVELS = 7

NODE = "tree string, place long, size long, digest string"
PATH = "tree string, place long, path array<string>, root string"


def leaf_digest(*columns: Column | str) -> Column:
    """The hash of a row: of each value's UTF-8 byte count, a colon and the value; a null is ``-``."""
    values = [(F.col(x) if isinstance(x, str) else x).cast("string") for x in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-"))
                             for x in values]), 256)


class Parent:
    """The hash of up to three children, which can be taken up again before any of them."""

    __slots__ = ("children", "before", "digest")

    def __init__(self, children: list[str]) -> None:
        state = sha256()
        self.children, self.before = children, []
        for child in children:
            self.before.append(state.copy())
            state.update(child.encode())
        self.digest = state.hexdigest()

    def replaced(self, slot: int, child: str) -> str:
        """The hash with ``child`` at ``slot``."""
        state = self.before[slot].copy()
        state.update("".join([child, *self.children[slot + 1:]]).encode())
        return state.hexdigest()

    def siblings(self, slot: int) -> str:
        return "".join(self.children[:slot] + self.children[slot + 1:])


def grow(digests: list[str], size: int, levels: int) -> list[list[Parent]]:
    """The parents of a chunk, level by level, in a tree of ``size`` nodes at the chunk's level."""
    grown: list[list[Parent]] = []
    while size > 1 and len(grown) < levels:
        grown.append([Parent(digests[k:k + FAN]) for k in range(0, len(digests), FAN)])
        digests = [x.digest for x in grown[-1]]
        size = -(-size // FAN)
    return grown


def numbered(nodes: DataFrame, order: list[str]) -> DataFrame:
    """``nodes`` with their ``place`` in their ``tree`` by ``order``, and the tree's ``size``.

    Rows are sorted over all tasks and written with their number; the sizes of the pieces of a tree
    then give the places, so a tree may be spread over any number of tasks.
    """
    ordered = stored(nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                     .withColumn("row", F.monotonically_increasing_id()), "ordered-nodes")
    ordered = ordered.withColumn("part", F.shiftright("row", 33))
    parts = ordered.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("rows"))
    tree = Window.partitionBy("tree")
    earlier = F.sum("rows").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("tree", "part", (F.coalesce(earlier, F.lit(0)) - F.col("first")).alias("shift"),
                         F.sum("rows").over(tree).alias("size"))
    return ordered.join(parts, ["tree", "part"]).withColumn("place", F.col("row") + F.col("shift")).drop(
        "part", "row", "shift")


def _by_chunk(nodes: DataFrame, levels: int) -> GroupedData:
    return nodes.groupBy("tree", F.floor(F.col("place") / FAN ** levels).alias("chunk"))


def _above(nodes: DataFrame, levels: int) -> DataFrame:
    """For each chunk of ``nodes``: its number as ``place``, the ``path`` from its top to the root, the root."""
    def top(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        digests, size = rows.sort_values("place")["digest"].tolist(), int(rows["size"].iloc[0])
        grown = grow(digests, size, levels)
        return pd.DataFrame([(key[0], key[1], -(-size // FAN ** levels), grown[-1][0].digest if grown else digests[0])],
                            columns=["tree", "place", "size", "digest"])

    tops = stored(_by_chunk(nodes.select("tree", "place", "size", "digest"), levels).applyInPandas(top, NODE), "tree-tops")
    if tops.where("size > 1").isEmpty():
        return tops.select("tree", "place", F.expr("cast(array() as array<string>)").alias("path"),
                           F.col("digest").alias("root"))
    return _paths(tops, levels)


def _paths(nodes: DataFrame, levels: int) -> DataFrame:
    """The way of each node to the root: for each level the slot and the parent's children."""
    def lead(nodes: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        nodes = nodes.sort_values("place")
        grown = grow(nodes["digest"].tolist(), int(nodes["size"].iloc[0]), levels)
        higher, root = list(above["path"].iloc[0]), above["root"].iloc[0]
        found = []
        for at, (tree, place) in enumerate(zip(nodes["tree"], nodes["place"])):
            path = []
            for parents in grown:
                path.append(" ".join([str(at % FAN), *parents[at // FAN].children]))
                at //= FAN
            found.append((tree, place, path + higher, root))
        return pd.DataFrame(found, columns=["tree", "place", "path", "root"])

    return _by_chunk(nodes, levels).cogroup(_above(nodes, levels).groupBy("tree", "place")).applyInPandas(lead, PATH)


def folded(leaves: DataFrame, key: str = "doc_id", group: str = "source", leaf: str = "leaf",
           claimed: str = "claimed", levels: int = LEVELS) -> DataFrame:
    """The manifest's hashes for each of ``leaves``, and whether its ``claimed`` hash fits them.

    Leaves ascend by ``key`` within their ``group`` (nulls first, ties by hash), groups by name, bytewise
    and null first.  Returns ``key``, ``leaf``, ``subroot`` (of the group), ``root``, ``proof_sha256``
    (the hash of all siblings on the way to the root), ``folded_root`` (what the root would be with
    ``claimed`` in place of the leaf) and ``verified`` (whether that is the root).

    Repeated rows are leaves of their own.  Other columns are ignored; no leaves give no rows.  ``levels``
    are built in one task at a time and change no result.
    """
    kind = leaves.schema[key].dataType.simpleString()
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    nodes = stored(leaves.select(tree.alias("tree"), F.col(key).cast("string").alias("name"), F.col(key).alias("key"),
                                 F.col(leaf).alias("digest"), F.col(claimed).alias("claimed")), "leaves")
    nodes = stored(numbered(nodes, ["key", "digest", "claimed"]).drop("key"), "leaves")

    chunks = stored(_above(nodes, levels), "chunk-paths")
    groups = chunks.where("place = 0").select(F.lit("").alias("tree"), F.col("tree").alias("group"),
                                              F.col("root").alias("digest"))
    groups = stored(numbered(groups, ["group"]), "groups")
    roots = groups.select("group", "place").join(_paths(groups.drop("group"), levels), "place").select(
        F.col("group").alias("tree"), F.col("path").alias("rest"), F.col("root").alias("top"))
    chunks = chunks.join(roots, "tree").select(
        "tree", "place", F.concat("path", "rest").alias("path"), F.col("root").alias("subroot"), F.col("top").alias("root"))

    def fold(nodes: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        nodes = nodes.sort_values("place")
        leaves = nodes["digest"].tolist()
        grown = grow(leaves, int(nodes["size"].iloc[0]), levels)
        steps = [x.split(" ") for x in above["path"].iloc[0]]
        higher = [(int(slot), Parent(children)) for slot, *children in steps]
        beyond = "".join(parent.siblings(slot) for slot, parent in higher).encode()
        subroot, root = above["subroot"].iloc[0], above["root"].iloc[0]
        ends: dict[str, str] = {}  # the root that each top of this chunk leads to
        found = []
        for at, (name, leaf, digest) in enumerate(zip(nodes["name"], leaves, nodes["claimed"])):
            proof = sha256()
            for parents in grown:
                at, slot = divmod(at, FAN)
                proof.update(parents[at].siblings(slot).encode())
                digest = parents[at].replaced(slot, digest)
            proof.update(beyond)
            if digest not in ends:
                end = digest
                for slot, parent in higher:
                    end = parent.replaced(slot, end)
                ends[digest] = end
            found.append((name, leaf, subroot, root, proof.hexdigest(), ends[digest], ends[digest] == root))
        return pd.DataFrame(found, columns=["name", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"])

    found = _by_chunk(nodes, levels).cogroup(chunks.groupBy("tree", "place")).applyInPandas(
        fold, "name string, leaf string, subroot string, root string, proof_sha256 string, folded_root string, "
              "verified boolean")
    return found.withColumn("name", F.col("name").cast(kind)).withColumnRenamed("name", key)
