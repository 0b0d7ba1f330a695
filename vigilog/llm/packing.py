"""Packing documents into windows of one fixed length with little padding.

Every document gives whole windows and one remainder.  The remainders' lengths
form a histogram of fewer than ``window`` entries.  Combinations of two or three
lengths that fill a window exactly are enumerated, and a non-negative least
squares fit finds how often to use each so that together they use up the
histogram.  The rounded counts decide where most remainders go, uncut.  What
rounding leaves over is laid end to end and cut at window borders.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigilog.llm import bpe
from vigilog.llm.tables import read_table
from vigilog.llm.token_table import ROWS, write_ids

VOCABULARY = "byte_bpe_50k.json"
WINDOW = 1024
END_ID = 0
#: Largest table of first places that is broadcast, in rows of about 30 bytes.
BROADCAST_ROWS = 2_000_000
PIECES = {"start": "long", "length": "long", "doc_tokens": "long", "sequence_id": "long",
          "offset": "long", "ids": "binary"}


class Plan(NamedTuple):
    """Where the remainders of each length go, by their place among those of that length.

    Entries are sorted by ``key = length << 40 | first place``.  With ``times`` > 0,
    the entry's remainders fill sequences from ``sequence`` on, ``times`` in each,
    the first at ``offset``.  With ``times`` 0 they are laid end to end from position
    ``offset`` of the left-over stretch, which begins at ``sequence``.
    """

    key: np.ndarray
    sequence: np.ndarray
    times: np.ndarray
    offset: np.ndarray
    sequences: int


def combinations(lengths: np.ndarray, window: int) -> np.ndarray:
    """Shallow combinations of the given lengths that fill a window, one a row, 0 where unused.

    All pairs, and for each length the most even pair that fills the rest.
    """
    rest = window - lengths
    pairs = np.stack([lengths, rest, np.zeros_like(lengths)], 1)[lengths <= rest]
    triples = np.stack([lengths, rest // 2, rest - rest // 2], 1)[rest > 1]
    rows = np.unique(np.sort(np.concatenate([pairs, triples]), axis=1), axis=0)
    return rows[(np.isin(rows, lengths) | (rows == 0)).all(1)]


def repeat_counts(rows: np.ndarray, histogram: np.ndarray, rounds: int = 3000) -> np.ndarray:
    """How often to use each combination: non-negative least squares by multiplicative steps."""
    counts = histogram.astype(float).copy()
    counts[0] = 0.0
    used = rows > 0
    uses = np.ones(len(rows))
    wanted = np.where(used, counts[rows], 0).sum(1)
    for _ in range(rounds):
        made = np.bincount(rows[used], np.repeat(uses, used.sum(1)), len(counts))
        uses *= wanted / np.maximum(np.where(used, made[rows], 0).sum(1), 1e-12)
    return uses


def plan_windows(histogram: np.ndarray, window: int) -> Plan:
    """Turn the histogram of remainder lengths (index 0 unused) into places for all of them."""
    left = histogram.astype(np.int64).copy()
    left[0] = 0
    taken = np.zeros_like(left)
    entries: list[tuple[int, int, int, int]] = []
    sequence = 0
    rows = combinations(np.flatnonzero(left), window)
    uses = np.rint(repeat_counts(rows, left)).astype(np.int64) if len(rows) else np.empty(0, np.int64)
    for at in np.argsort(-uses, kind="stable"):
        lengths, times = np.unique(rows[at][rows[at] > 0], return_counts=True)
        repeats = int(min(uses[at], (left[lengths] // times).min()))
        if repeats < 1:
            continue
        offset = 0
        for length, count in zip(lengths.tolist(), times.tolist()):
            entries.append((length << 40 | int(taken[length]), sequence, count, offset))
            taken[length] += repeats * count
            left[length] -= repeats * count
            offset += length * count
        sequence += repeats
    position = 0
    for length in np.flatnonzero(left)[::-1].tolist():
        entries.append((length << 40 | int(taken[length]), sequence, 0, position))
        position += length * int(left[length])
    columns = np.array(sorted(entries), np.int64).reshape(-1, 4).T
    return Plan(*columns, sequence + -(-position // window))


def place(plan: Plan, length: int, number: int, window: int) -> list[tuple[int, int, int]]:
    """(sequence, offset, length) of each piece of the remainder with this length and number."""
    at = int(np.searchsorted(plan.key, length << 40 | number, "right")) - 1
    index = number - (int(plan.key[at]) & ((1 << 40) - 1))
    times, offset = int(plan.times[at]), int(plan.offset[at])
    if times:
        return [(int(plan.sequence[at]) + index // times, offset + index % times * length, length)]
    position = offset + index * length
    sequence, offset = int(plan.sequence[at]) + position // window, position % window
    first = min(length, window - offset)
    return [(sequence, offset, first)] + ([(sequence + 1, 0, length - first)] if first < length else [])


def packed(spark: SparkSession, texts: DataFrame, path: str, window: int = WINDOW,
           end_id: int = END_ID, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The pieces of all documents with their place: one row per piece.

    Returns ``key`` and ``start`` (ids of the document before the piece), ``length``,
    ``doc_tokens`` (with the end id), ``sequence_id``, ``offset`` and ``ids`` (little-endian
    32-bit).  Sequences hold exactly ``window`` ids, but for the last left-over one.  A null or
    empty text is its end id alone; rows with the same or a null key are packed each on their own;
    an empty table gives no rows; other columns of ``texts`` are not used.
    """
    ids = write_ids(spark, texts, path, end_id, key, text, window)
    ids = ids.withColumn("rest", F.col("n_ids") % window)
    histogram = np.zeros(window, np.int64)
    for rest, count in ids.groupBy("rest").count().collect():  # at most ``window`` rows
        histogram[rest] = count
    plan = plan_windows(histogram, window)

    # Each task numbered its own rows; add what the tasks before it hold.
    tasks = ids.groupBy("part").agg(F.sum(F.expr(f"n_ids div {window}")).alias("whole"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    tasks = tasks.select("part", F.coalesce(F.sum("whole").over(earlier), F.lit(0)).alias("first_whole"))
    firsts = ids.groupBy("part", "rest").count().select(
        "part", "rest", F.coalesce(F.sum("count").over(
            earlier.partitionBy("rest")), F.lit(0)).alias("first_number")).join(tasks, "part")
    last = ids.agg(F.max("part")).first()[0] or 0
    if (last + 1) * window <= BROADCAST_ROWS:
        firsts = F.broadcast(firsts)
    rows = ids.join(firsts, ["part", "rest"]).select(
        "key", "ids", (F.col("number") + F.col("first_number")).alias("number"),
        (F.col("whole_before") + F.col("first_whole") + plan.sequences).alias("sequence"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS):
                part = batch.slice(first, ROWS)
                source, pieces = [], []
                for row, (ids, number, sequence) in enumerate(zip(*(
                        x.to_pylist() for x in part.columns[1:]))):
                    tokens = np.frombuffer(ids, np.uint16).astype("<u4")
                    count = len(tokens)
                    places = [(sequence + k, 0, window) for k in range(count // window)]
                    if count % window:
                        places += place(plan, count % window, number, window)
                    start = 0
                    for at, offset, length in places:
                        pieces.append((start, length, count, at, offset,
                                       tokens[start:start + length].tobytes()))
                        start += length
                    source += [row] * len(places)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(source, pa.int64())),
                     *map(pa.array, zip(*pieces))], ["key", *PIECES])

    schema = rows.select("key").schema
    for name, kind in PIECES.items():
        schema = schema.add(name, kind)
    return rows.mapInArrow(cut, schema).withColumnRenamed("key", key)


def packed_documents(spark: SparkSession, folder: str,
                     tokenizer_folder: str | None = None) -> DataFrame:
    """Every piece of every document with its place in windows of 1,024 ids."""
    pieces = packed(spark, read_table(spark, folder, "documents"),
                    bpe.vocabulary_path(VOCABULARY, tokenizer_folder))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
