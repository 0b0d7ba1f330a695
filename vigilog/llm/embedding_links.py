"""Near-duplicate embeddings by comparing all pairs.

No order or hash brings every close pair together in many dimensions, so each vector
meets each other one.  The vectors are dealt into blocks, and one task compares two
blocks by matrix products.  It returns how many links each vector has there and one
member of the group that these links join, never the pairs themselves, so its result
stays as small as the blocks.  Groups of all tasks together make the components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilog.llm.components import components
from vigilog.llm.tables import read_table, stored

COSINE = 0.9
#: Vectors of a block while there are few, so that several tasks share them.
BLOCK = 2_000
#: Blocks that are made for this alone; more only keep them within BLOCK_BYTES.
SPREAD = 16
BLOCK_BYTES = 32 << 20
#: Cosines that are computed together.
PRODUCTS = 1 << 22


def _units(vectors: list[bytes]) -> np.ndarray:
    rows = np.frombuffer(b"".join(vectors), np.float64).reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _by_length(vectors: list[bytes]) -> Iterator[np.ndarray]:
    """Positions of the vectors of each dimension; only these have a cosine."""
    sizes = np.fromiter(map(len, vectors), np.int64, len(vectors))
    for size in np.unique(sizes):
        yield np.flatnonzero(sizes == size)


def usable(vectors: DataFrame, key: str, embedding: str) -> DataFrame:
    """``id`` and ``vector`` (doubles as bytes) of the distinct rows that can link with others."""
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, data = [], []
            for row, values in enumerate(batch.column(1).to_pylist()):
                if values and None not in values:
                    vector = np.array(values, np.float64) + 0.0
                    if np.isfinite(vector).all() and vector.any():
                        kept.append(row)
                        data.append(vector.tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(kept, pa.int64())), pa.array(data, pa.binary())], ["id", "vector"])

    rows = vectors.where(F.col(key).isNotNull()).select(F.col(key).cast("long"), embedding)
    return rows.mapInArrow(convert, "id long, vector binary").distinct()


def _join(groups: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``groups`` (the smallest position in the group of each one) after linking ``a`` with ``b``."""
    while True:
        one, other = groups[a], groups[b]
        apart = one != other
        if not apart.any():
            return groups
        a, b, one, other = a[apart], b[apart], one[apart], other[apart]
        parents = np.arange(len(groups))
        np.minimum.at(parents, np.maximum(one, other), np.minimum(one, other))
        while (parents[parents] != parents).any():
            parents = parents[parents]
        groups = parents[groups]


def _compare(tile: pd.DataFrame, cosine: float) -> pd.DataFrame:
    """The vectors with links between a tile's two blocks: their number, and a member of their group."""
    links, groups = np.zeros(len(tile), np.int64), np.arange(len(tile))
    first, second = tile["i"].iloc[0], tile["j"].iloc[0]
    block, copies, ids = (tile[x].to_numpy() for x in ("block", "copies", "id"))
    vectors = tile["vector"].tolist()
    for rows in _by_length(vectors):
        units = _units([vectors[k] for k in rows])
        left, right = np.flatnonzero(block[rows] == first), np.flatnonzero(block[rows] == second)
        others = units[right].T
        step = max(PRODUCTS // max(len(right), 1), 1)
        for begin in range(0, len(left), step):
            a, b = np.nonzero(units[left[begin:begin + step]] @ others >= cosine)
            a, b = rows[left[a + begin]], rows[right[b]]
            if first == second:
                a, b = a[a != b], b[a != b]
            np.add.at(links, a, copies[b])
            if first != second:
                np.add.at(links, b, copies[a])
            groups = _join(groups, a, b)
    some = links > 0
    return pd.DataFrame({"id": ids[some], "links": links[some], "other": ids[groups[some]]})


def linked(vectors: DataFrame, cosine: float = COSINE, key: str = "vec_id",
           embedding: str = "embedding") -> DataFrame:
    """Each vector's number of links and component, one row for each row of ``vectors``.

    Returns ``key``, ``n_links``, ``component_id`` (the smallest id reachable) and ``kept``.  Equal
    vectors are compared once and count as often as they occur.  Vectors that are null, empty, zero or
    hold nulls or non-finite numbers link with nothing, nor do rows with a null id (their component is
    null) or vectors of different dimensions.  Repeated rows count as one vector.
    """
    copies = stored(usable(vectors, key, embedding), "vectors")
    classes = stored(copies.groupBy("vector").agg(
        F.min("id").alias("id"), F.count("*").alias("copies")), "vector-classes")

    count, size = classes.agg(F.count("*"), F.sum(F.octet_length("vector"))).first()
    blocks = max(min(-(-count // BLOCK), SPREAD), -(-(size or 0) // BLOCK_BYTES), 1)
    tiles = classes.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).select(
        F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
        "block", "id", "copies", "vector")
    near = stored(tiles.groupBy("i", "j").applyInPandas(
        lambda tile: _compare(tile, cosine), "id long, links long, other long"), "near-vectors")
    joined = components(near.select(F.col("id").alias("a"), F.col("other").alias("b")))
    links = near.groupBy("id").agg(F.sum("links").alias("links"))

    found = classes.join(joined.withColumnRenamed("node", "id"), "id", "left").join(links, "id", "left").select(
        "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
        F.coalesce("component", "id").alias("component"))
    found = copies.join(found, "vector").groupBy("id").agg(
        F.max("links").alias("links"), F.min("component").alias("component"))
    ids = vectors.select(F.col(key).alias("key"))
    return ids.join(found, F.col("key") == F.col("id"), "left").select(
        F.col("key").alias(key), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "key").alias("component_id"),
        F.coalesce(F.col("key") == F.coalesce("component", "key"), F.lit(False)).alias("kept"))


def embedding_links(spark: SparkSession, folder: str) -> DataFrame:
    """Links of at least cosine 0.9 among all embeddings."""
    return linked(read_table(spark, folder, "embeddings"))
