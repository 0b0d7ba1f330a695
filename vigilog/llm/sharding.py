"""Shards of near equal bytes by a k-d tree over document metadata.

Starting from all documents, each node is split along the dimension in which it
is widest, at the weighted median: the border at which the two sides hold bytes in
proportion to the shards that each is to become.  Medians come from histograms of
the node that are refined around the border, so each pass is one aggregate to a
few thousand rows, whatever the table's size.  Documents near each other in source,
language, length and id therefore share a shard.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigilog.llm.tables import read_table
from vigilog.session import fresh_dir

SHARDS = 40
#: Bytes that a document costs beside its text.
OVERHEAD = 16
#: Bits of a dimension's value and of the tie-break below it in a split key.
VALUE_BITS, TIE_BITS = 30, 31
BINS = 1024
#: A border is exact enough once the bytes in doubt are below this share of a shard.
TOLERANCE = 0.0002
#: Documents that are numbered within one task.
NUMBERED_TOGETHER = 20_000


@dataclass
class Node:
    """A part of the documents that becomes ``shards`` shards, the first with number ``first``."""

    first: int
    shards: int
    dimension: str | None = None
    border: int = 0
    below: Node | None = None
    above: Node | None = None

    def pick(self) -> Column:
        """The number of the leaf that a row falls into."""
        if not self.below:
            return F.lit(self.first)
        return F.when(F.col(self.dimension) < self.border, self.below.pick()).otherwise(self.above.pick())


def _borders(rows: DataFrame, nodes: dict[int, Node], widest: dict[int, tuple[int, int, int]],
             doubt: float) -> dict[int, int]:
    """The key in each node's widest dimension below which its lower side's share of bytes lies.

    ``rows`` has ``node``, ``size`` and the split keys as an array ``keys``; ``widest`` gives a
    node's dimension and the least and greatest key in it.
    """
    span = {n: (low, high) for n, (_, low, high) in widest.items()}
    before = dict.fromkeys(widest, 0)
    goal: dict[int, float] = {}
    done: dict[int, int] = {}
    while span:
        step = {n: -(-(high - low + 1) // BINS) for n, (low, high) in span.items()}
        listed = json.dumps([{"node": n, "dimension": widest[n][0], "low": low, "high": high, "step": step[n]}
                             for n, (low, high) in span.items()])  # at most one entry for each shard
        open_spans = rows.sparkSession.range(1).select(F.inline(F.from_json(
            F.lit(listed), "array<struct<node:int,dimension:int,low:long,high:long,step:long>>")))
        inside = rows.join(F.broadcast(open_spans), "node").select(
            "node", "size", "low", "high", "step", F.get("keys", "dimension").alias("key"))
        found: dict[int, list[tuple[int, int]]] = {}
        for node, place, size in inside.where("key between low and high").groupBy(
                "node", F.expr("(key - low) div step").alias("bin")).agg(
                F.sum("size")).collect():  # at most BINS rows a node
            found.setdefault(node, []).append((place, size))
        for node, bins in found.items():
            if node not in goal:
                half = nodes[node].shards // 2 / nodes[node].shards
                goal[node] = half * sum(size for _, size in bins)
            for place, size in sorted(bins):
                if before[node] + size >= goal[node]:
                    break
                before[node] += size
            begin = span[node][0] + place * step[node]
            if step[node] == 1 or size <= doubt:
                nearer = goal[node] - before[node] > size / 2
                done[node] = begin + step[node] if nearer else begin
                del span[node]
            else:
                span[node] = (begin, begin + step[node] - 1)
    return done


def kd_shards(rows: DataFrame, dimensions: list[str], shards: int) -> Column:
    """The shard of each row, as an expression over the split keys named ``dimensions``.

    ``rows`` also has ``size``.  It is read several times, so it should be a written table.
    """
    root = Node(0, shards)
    leaves = {0: root}
    total = rows.agg(F.sum("size")).first()[0] or 0
    while any(x.shards > 1 for x in leaves.values()):
        placed = rows.select("size", *dimensions, F.array(*dimensions).alias("keys"), root.pick().alias("node"))
        ranges = placed.groupBy("node").agg(*(f(x).alias(f"{f.__name__}_{x}") for x in dimensions
                                              for f in (F.min, F.max))).collect()  # one row a node
        widest = {}
        for x in ranges:
            if leaves[x["node"]].shards > 1:
                name = max(dimensions, key=lambda d: (x[f"max_{d}"] >> TIE_BITS) - (x[f"min_{d}"] >> TIE_BITS))
                widest[x["node"]] = (dimensions.index(name), x[f"min_{name}"], x[f"max_{name}"])
        borders = _borders(placed, leaves, widest, total / shards * TOLERANCE) if widest else {}
        for number, node in list(leaves.items()):
            if node.shards > 1:
                lower = node.shards // 2
                node.dimension = dimensions[widest[number][0]] if number in widest else dimensions[0]
                node.border = borders.get(number, 0)
                node.below, node.above = Node(node.first, lower), Node(node.first + lower, node.shards - lower)
                leaves[node.below.first], leaves[node.above.first] = node.below, node.above
    return root.pick()


def _split_key(value: Column, tie: Column) -> Column:
    """A value between 0 and 1 as the high bits of a key that tells equal values apart."""
    whole = F.floor(F.coalesce(value, F.lit(0.0)) * ((1 << VALUE_BITS) - 1)).cast("long")
    return F.shiftleft(whole, TIE_BITS) + tie


def sharded(spark: SparkSession, texts: DataFrame, shards: int = SHARDS) -> DataFrame:
    """The shard and place of every document.

    ``texts`` has ``doc_id``, ``text``, ``lang`` and ``source``; other columns are not used.
    Returns ``doc_id``, ``size`` (UTF-8 bytes plus 16), ``text_crc32``, ``shard`` and ``slot``, the
    document's place in its shard from 0 without gaps.  Nulls count as the smallest value of their
    dimension, a null text as empty; equal rows are spread like any others; an empty table gives no
    rows.  Shards differ by about the size of one document.
    """
    hashed = lambda name: F.pmod(F.xxhash64(name), F.lit(1 << 20)) / (1 << 20)
    text = F.coalesce("text", F.lit(""))
    rows, least, most = texts.agg(F.count("*"), F.min("doc_id"), F.max("doc_id")).first()
    slim = texts.select("doc_id", (F.octet_length(text) + OVERHEAD).cast("long").alias("size"),
                        F.crc32(text).alias("text_crc32"), hashed("source").alias("source"),
                        hashed("lang").alias("lang"), F.monotonically_increasing_id().alias("row"))
    tie = F.pmod(F.xxhash64("doc_id", "row"), F.lit(1 << TIE_BITS))
    values = {
        "by_source": F.col("source"), "by_lang": F.col("lang"), "by_size": F.log2("size") / 40,
        "by_id": (F.col("doc_id") - F.lit(least or 0)) / max((most or 0) - (least or 0), 1)}
    slim = slim.select("doc_id", "size", "text_crc32", "row",
                       *(_split_key(value, tie).alias(name) for name, value in values.items()))
    folder = fresh_dir(spark, "sharding")
    slim.write.parquet(folder)
    slim = spark.read.schema(slim.schema).parquet(folder)
    placed = slim.select("doc_id", "size", "text_crc32", "row",
                         kd_shards(slim, list(values), shards).alias("shard"))

    # Slots: number the documents of each group of a shard, then add the groups before it.
    groups = max(1, rows // shards // NUMBERED_TOGETHER)
    placed = placed.withColumn("group", F.pmod(F.xxhash64("row"), F.lit(groups)))
    earlier = Window.partitionBy("shard").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    firsts = placed.groupBy("shard", "group").count().select(
        "shard", "group", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("first"))
    number = F.row_number().over(Window.partitionBy("shard", "group").orderBy("row")) - 1
    return placed.withColumn("number", number).join(firsts, ["shard", "group"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("number")).alias("slot"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards of near equal bytes."""
    found = sharded(spark, read_table(spark, folder, "documents"))
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))
