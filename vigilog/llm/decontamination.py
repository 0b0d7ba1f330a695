"""Finding passages of a benchmark in training texts.

The benchmark's windows of ten words go to every executor as sorted hashes and
a dictionary.  Documents are scanned where they lie: a window is looked up only
where ten words in a row all belong to the benchmark's vocabulary, and every
hit is verified against the words themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilog.llm import arrays
from vigilog.llm.tables import read_table

WINDOW_WORDS = 10
#: Bytes of benchmark text whose windows are broadcast together; more is done in several passes.
PASS_BYTES = 64 << 20
#: Words are runs of digits, letters and non-ASCII characters.
MEMBER = np.zeros(256, bool)
MEMBER[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


class Windows:
    """The word windows of some benchmark items, ready to be looked up."""

    def __init__(self, items: list[tuple[object, str]], size: int) -> None:
        self.items: dict[bytes, set[str]] = {}
        vocabulary: set[bytes] = set()
        for item, text in items:
            data = arrays.LOWER[np.frombuffer(text.encode(), np.uint8)]
            starts, ends, _ = arrays.words(data, np.array([0, len(data)]), MEMBER)
            raw = data.tobytes()
            words = [raw[a:b] for a, b in zip(starts.tolist(), ends.tolist())]
            vocabulary.update(words)
            length = min(size, len(words))
            for k in range(len(words) - length + 1 if words else 0):
                self.items.setdefault(b" ".join(words[k:k + length]), set()).add(str(item))
        self.vocabulary = np.unique(_hashes(list(vocabulary)))
        self.lengths = sorted({x.count(b" ") + 1 for x in self.items})

    def hits(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
             bounds: np.ndarray) -> Iterator[tuple[int, int, set[str]]]:
        """(first word, word count, item ids) of each window that occurs within one text."""
        if not len(starts) or not len(self.vocabulary):
            return
        hashes = arrays.span_hashes(data, starts, ends)
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        unknown = np.concatenate([[0], np.cumsum(self.vocabulary[at] != hashes)])
        text_end = np.repeat(bounds[1:], np.diff(bounds))
        for length in self.lengths:
            first = np.arange(len(starts) - length + 1)
            first = first[(unknown[first + length] == unknown[first]) & (first + length <= text_end[first])]
            for k in first.tolist():
                window = b" ".join([data[a:b].tobytes() for a, b in zip(
                    starts[k:k + length].tolist(), ends[k:k + length].tolist())])
                if window in self.items:
                    yield k, length, self.items[window]


def _hashes(words: list[bytes]) -> np.ndarray:
    sizes = np.cumsum([0, *map(len, words)])
    return arrays.span_hashes(np.frombuffer(b"".join(words), np.uint8), sizes[:-1], sizes[1:])


def find_passages(spark: SparkSession, texts: DataFrame, benchmark: DataFrame,
                  size: int = WINDOW_WORDS, pass_bytes: int = PASS_BYTES) -> DataFrame:
    """``texts`` with what its column ``text`` shares with ``benchmark`` (``item_id``, ``text``).

    Adds ``n_words``; ``spans``, the hit words as ascending (start, end) word numbers; ``n_hit``,
    the words in them; and ``items``, the ids (as strings) of the items with windows that occur.
    A-Z count as a-z.  A window is ``size`` words in a row; a shorter item is one window; an item
    without words or without an id has none.  Null and empty texts have no words.  Input columns
    named like the added ones are replaced.
    """
    added = {"n_words": "long", "spans": "array<struct<start:int,end:int>>", "items": "array<string>"}
    rows = texts.drop(*added, "n_hit")
    place, width = rows.columns.index("text"), len(rows.columns)
    schema = rows.select("*", *(F.lit(None).cast(kind).alias(name) for name, kind in added.items())).schema
    kinds = [pa.int64(), pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])),
             pa.list_(pa.string())]

    wanted = benchmark.where("item_id is not null and text is not null").select("item_id", "text")
    total = wanted.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = max(1, -(-total // pass_bytes))
    for number in range(passes):
        mine = wanted.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number)
        windows = spark.sparkContext.broadcast(Windows([tuple(x) for x in mine.collect()], size))

        def scan(batches: Iterator[pa.RecordBatch], windows=windows) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                column = batch.column(place)
                data, offsets = arrays.flat_texts(column)
                counts = np.zeros(len(column), np.int64)
                hit: dict[int, list[tuple[int, int]]] = {}
                items: dict[int, set[str]] = {}
                if batch.num_columns > width:  # found by earlier passes
                    for k, old in enumerate(batch.column(width + 1).to_pylist()):
                        if old:
                            hit[k] = [(x["start"], x["end"]) for x in old]
                            items[k] = set(batch.column(width + 2)[k].as_py())
                for first, last in arrays.blocks(offsets):
                    low = offsets[first]
                    part = arrays.LOWER[data[low:offsets[last]]]
                    starts, ends, bounds = arrays.words(part, offsets[first:last + 1] - low, MEMBER)
                    counts[first:last] = np.diff(bounds)
                    for word, length, found in windows.value.hits(part, starts, ends, bounds):
                        row = int(np.searchsorted(bounds, word, "right")) - 1
                        begin = word - int(bounds[row])
                        hit.setdefault(first + row, []).append((begin, begin + length))
                        items.setdefault(first + row, set()).update(found)
                spans = [[{"start": a, "end": b} for a, b in _union(hit.get(k, []))]
                         for k in range(len(column))]
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:width], pa.array(counts), pa.array(spans, kinds[1]),
                     pa.array([sorted(items.get(k, ())) for k in range(len(column))], kinds[2])],
                    schema.names)

        rows = rows.mapInArrow(scan, schema)
    return rows.withColumn("n_hit", F.expr("aggregate(spans, 0L, (n, x) -> n + x.end - x.start)"))


def _union(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def clean_documents(spark: SparkSession, texts: DataFrame, benchmark: DataFrame,
                    size: int = WINDOW_WORDS) -> DataFrame:
    """The rows of ``texts`` that share no window with the benchmark, with their own columns."""
    return find_passages(spark, texts, benchmark, size).where("n_hit = 0").select(*texts.columns)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """What each document shares with the benchmark, with a digest of the items found in it."""
    found = find_passages(spark, read_table(spark, folder, "documents").select("doc_id", "text"),
                          read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
