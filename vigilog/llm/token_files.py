"""Files of token ids in a canonical, length-limited Huffman code.

One code serves all files; its code lengths come from the counts of all ids.
A file holds documents in ascending key order.  Each document is a block that
decodes on its own: its code words end to end, padded to a byte, and the bit
offset of every ``STRIDE``-th id.  A reader can begin at any of these
checkpoints, so it decodes all stretches of a batch side by side, one table
lookup per id.

The files are Parquet files of a folder's ``blocks``; the code lengths lie in
``code``.  Spark's writer commits them, so a task that is run again leaves no
second copy, and any store that Spark reaches will do.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigilog.llm import bpe
from vigilog.llm.tables import read_table
from vigilog.llm.token_table import ROWS, write_ids
from vigilog.session import fresh_dir

VOCABULARY = "byte_bpe_50k.json"
END_ID = 2
#: Ids between two checkpoints.
STRIDE = 512
#: Code words are at most this long, or one bit longer than it takes to number the ids.
MAX_BITS = 16


def code_lengths(counts: np.ndarray) -> np.ndarray:
    """Bits of each id's code word (0 for an id that never occurs), by package-merge."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.int64)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    limit = max(MAX_BITS, len(used).bit_length() + 1)
    used = used[np.argsort(counts[used], kind="stable")]
    weights = counts[used].astype(np.int64)
    levels, current = [np.ones(len(used), bool)], weights
    for _ in range(limit - 1):
        packages = current[:len(current) // 2 * 2].reshape(-1, 2).sum(1)
        both = np.concatenate([weights, packages])
        order = np.argsort(both, kind="stable")
        levels.append(order < len(weights))
        current = both[order]
    take = 2 * len(used) - 2
    for leaf in levels[::-1]:
        leaves = int(leaf[:take].sum())
        lengths[used[:leaves]] += 1
        take = 2 * (take - leaves)
    return lengths


class Code:
    """The canonical code of given lengths: code words for writing, one table for reading."""

    def __init__(self, lengths: np.ndarray) -> None:
        self.lengths = lengths
        self.bits = int(lengths.max(initial=1))
        order = np.lexsort((np.arange(len(lengths)), lengths))
        order = order[lengths[order] > 0]
        spans = np.int64(1) << (self.bits - lengths[order])
        firsts = np.cumsum(spans) - spans
        self.words = np.zeros(len(lengths), np.uint64)
        self.words[order] = firsts >> (self.bits - lengths[order])
        fill = (1 << self.bits) - int(spans.sum())  # only a code of one id leaves room
        self.id_at = np.concatenate([np.repeat(order, spans), np.zeros(fill, np.int64)]).astype(np.uint32)
        self.length_at = np.concatenate([np.repeat(lengths[order], spans), np.ones(fill, np.int64)])

    def encode(self, texts: list[np.ndarray]) -> tuple[list[bytes], list[np.ndarray]]:
        """The bits of each text and its checkpoints."""
        counts = np.fromiter(map(len, texts), np.int64, len(texts))
        ids = np.concatenate(texts)
        sizes = self.lengths[ids]
        ends = np.cumsum(sizes)
        last = np.cumsum(counts)
        total = np.diff(np.concatenate([[0], ends[last - 1]]))
        size = (total + 7) // 8
        shift = (np.cumsum(size) - size) * 8 - (ends[last - 1] - total)
        at = ends - sizes + np.repeat(shift, counts)
        # Words of 64 bits: a code word lies in one, or its tail in the next.
        room = 64 - (at & 63) - sizes
        codes, word = self.words[ids], at >> 6
        head = np.where(room >= 0, codes << np.maximum(room, 0).astype(np.uint64),
                        codes >> np.maximum(-room, 0).astype(np.uint64))
        fresh = np.flatnonzero(np.diff(word, prepend=-1))
        packed = np.zeros(int(size.sum()) // 8 + 2, np.uint64)
        packed[word[fresh]] = np.add.reduceat(head, fresh)
        over = np.flatnonzero(room < 0)
        packed[word[over] + 1] |= codes[over] << (64 + room[over]).astype(np.uint64)
        raw = packed.astype(">u8").tobytes()
        begins = np.cumsum(size) - size
        bits = [raw[a:a + n] for a, n in zip(begins.tolist(), size.tolist())]
        starts = (last - counts).tolist()
        points = [(at[a:a + n:STRIDE] - b * 8).astype(np.int32)
                  for a, n, b in zip(starts, counts.tolist(), begins.tolist())]
        return bits, points

    def decode(self, bits: list[bytes], points: list[np.ndarray], counts: np.ndarray) -> list[np.ndarray]:
        """The ids of each text; all stretches between checkpoints advance together."""
        size = np.fromiter(map(len, bits), np.int64, len(bits))
        raw = np.frombuffer(b"".join(bits) + bytes(8), np.uint8).astype(np.uint32)
        window = raw[:-3] << 24 | raw[1:-2] << 16 | raw[2:-1] << 8 | raw[3:]
        lanes = np.fromiter(map(len, points), np.int64, len(points))
        at = np.concatenate(points).astype(np.int64) + np.repeat((np.cumsum(size) - size) * 8, lanes)
        lane = np.arange(len(at)) - np.repeat(np.cumsum(lanes) - lanes, lanes)
        left = np.minimum(np.repeat(counts, lanes) - lane * STRIDE, STRIDE)
        to = np.cumsum(left) - left
        order = np.argsort(-left, kind="stable")
        at, to, left = at[order], to[order], left[order]
        ids = np.empty(int(counts.sum()), np.uint32)
        mask, bits_down = (1 << self.bits) - 1, 32 - self.bits
        going = np.searchsorted(-left, -np.arange(STRIDE), "left").tolist()  # lanes longer than k
        for k, n in enumerate(going):
            if not n:
                break
            here = at[:n]
            peek = (window[here >> 3] >> (bits_down - (here & 7))) & mask
            ids[to[:n] + k] = self.id_at[peek]
            here += self.length_at[peek]
        return np.split(ids, np.cumsum(counts)[:-1])


def write_token_files(spark: SparkSession, texts: DataFrame, folder: str, path: str,
                      end_id: int = END_ID, key: str = "doc_id", text: str = "text") -> None:
    """Write the ids of all ``texts`` to ``folder``, in ascending ``key`` order.

    Each text is followed by ``end_id``.  A null text is empty; null keys come first; rows with
    equal keys all stay, next to each other; an empty table gives files without blocks.
    """
    ids = write_ids(spark, texts, path, end_id, key, text)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(1 << 16, np.int64)
        for batch in batches:
            for tokens in batch.column(0).to_pylist():
                totals += 0 if not tokens else np.bincount(np.frombuffer(tokens, np.uint16), minlength=1 << 16)
        seen = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(totals[seen])], ["id", "n"])

    seen = ids.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    counts = np.zeros(1 << 16, np.int64)
    for token, number in seen.collect():  # at most one row for each id of the vocabulary
        counts[token] = number
    lengths = code_lengths(counts)
    used = np.flatnonzero(lengths)
    spark.createDataFrame(pd.DataFrame({"id": used, "bits": lengths[used]}), "id long, bits long") \
        .coalesce(1).write.parquet(os.path.join(folder, "code"))

    # Borders between files: quantiles of the keys, so that equal keys share a file.
    files = int(spark.conf.get("spark.sql.shuffle.partitions"))
    steps = [k / files for k in range(1, files)]
    borders = sorted(set(ids.agg(F.percentile_approx("key", steps, 10_000)).first()[0] or [])) if steps else []

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code(lengths)
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS):
                part = batch.slice(first, ROWS)
                keys = part.column(0).to_pylist()
                tokens = [np.frombuffer(x, np.uint16) for x in part.column(2).to_pylist()]
                bits, points = code.encode(tokens)
                file = [0 if k is None else int(np.searchsorted(borders, k)) for k in keys]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(file, pa.int32()), pa.array(bits, pa.binary()),
                     pa.array(points, pa.list_(pa.int32()))], ["key", "n_ids", "file", "bits", "checkpoints"])

    kind = ids.schema["key"].dataType.simpleString()
    schema = f"key {kind}, n_ids long, file int, bits binary, checkpoints array<int>"
    blocks = ids.select("key", "n_ids", "ids").mapInArrow(encode, schema)

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = 0
        for batch in batches:
            ends = before + np.cumsum(batch.column("n_ids").to_numpy())
            yield batch.append_column("before", pa.array(ends - batch.column("n_ids").to_numpy()))
            before = int(ends[-1]) if len(ends) else before

    blocks = blocks.repartitionById(files, "file").sortWithinPartitions("key")
    blocks.mapInArrow(number, schema + ", before long").write.parquet(
        os.path.join(folder, "blocks"))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of files that :func:`write_token_files` wrote.

    Returns ``key``, ``start`` (ids of all documents before it), ``n_ids`` and ``ids``
    (little-endian 32-bit), decoded from the blocks.
    """
    code = spark.read.parquet(os.path.join(folder, "code")).toPandas()
    lengths = np.zeros(1 << 16, np.int64)
    lengths[code["id"]] = code["bits"]
    blocks = spark.read.parquet(os.path.join(folder, "blocks"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = Code(lengths)
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS):
                part = batch.slice(first, ROWS)
                counts = part.column("n_ids").to_numpy()
                points = part.column("checkpoints")
                ids = table.decode(part.column("bits").to_pylist(),
                                   [x.values.to_numpy() for x in points], counts)
                yield pa.RecordBatch.from_arrays(
                    [part.column("key"), part.column("start"), part.column("n_ids"),
                     pa.array([x.astype("<u4").tobytes() for x in ids], pa.binary())],
                    ["key", "start", "n_ids", "ids"])

    # A file's first id number is the total of the files before it; one row for each file.
    totals = blocks.groupBy("file").agg(F.sum("n_ids").alias("total"))
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    firsts = totals.select("file", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("first"))
    rows = blocks.join(F.broadcast(firsts), "file").select(
        "key", (F.col("first") + F.col("before")).alias("start"), "n_ids", "bits", "checkpoints")
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(decode, f"key {kind}, start long, n_ids long, ids binary")


def document_token_files(spark: SparkSession, folder: str,
                         tokenizer_folder: str | None = None) -> DataFrame:
    """Write all documents' ids to files in the work folder and describe what the files give back."""
    target = fresh_dir(spark, "token-files")
    write_token_files(spark, read_table(spark, folder, "documents"), target,
                      bpe.vocabulary_path(VOCABULARY, tokenizer_folder))
    return read_token_files(spark, target).select(
        F.col("key").alias("doc_id"), "start", F.col("n_ids").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))
