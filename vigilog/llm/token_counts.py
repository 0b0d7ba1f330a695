"""Token counts of whole texts under a byte-level BPE vocabulary.

The counts come from merging, not from a tokenizer's encoder: the distinct
pre-tokens of a batch lie end to end in one array of symbols.  Each round finds
every pre-token's pair of lowest rank and merges all its occurrences at once;
what is left when no pair has a rank are the tokens.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilog.llm import arrays, bpe
from vigilog.llm.tables import read_table

VOCABULARY = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024
#: A rank above every merge: the pair does not merge.
NONE = np.iinfo(np.int32).max


class RankMerger:
    """Counts tokens of byte strings by merging ragged arrays in rank order."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        ids, letters = model["vocab"], bpe.byte_letters()
        pairs = [x.split(" ") if isinstance(x, str) else x for x in model["merges"]]
        self._symbols = np.array([ids[x] for x in letters], np.int64)
        self._size = max(ids.values()) + 1
        keys = np.array([ids[a] * self._size + ids[b] for a, b in pairs], np.int64)
        self._order = np.argsort(keys, kind="stable").astype(np.int32)
        self._keys = keys[self._order]
        self._merged = np.array([ids[a + b] for a, b in pairs], np.int64)
        self._added = sorted(bpe.added_tokens(path), key=len, reverse=True)
        self._cache = arrays.SpanCache(self._counts)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left * self._size + right
        at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return np.where(self._keys[at] == keys, self._order[at], NONE)

    def _counts(self, parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        return np.ones(len(parts), np.int64), self.merge(parts)

    def merge(self, parts: list[bytes]) -> np.ndarray:
        """How many symbols of each non-empty byte string survive all merges."""
        counts = np.fromiter(map(len, parts), np.int64, len(parts))
        live = np.arange(len(parts))
        symbols = self._symbols[np.frombuffer(b"".join(parts), np.uint8)]
        starts = np.cumsum(counts) - counts
        ranks = np.full(len(symbols), NONE, np.int32)  # of the pair that begins here
        ranks[:-1] = self._ranks(symbols[:-1], symbols[1:])
        ranks[starts[1:] - 1] = NONE
        while len(live):
            lowest = np.minimum.reduceat(ranks, starts)
            lengths = np.diff(starts, append=len(symbols))
            going = lowest < NONE
            if going.sum() < 0.8 * len(live):  # drop the finished ones from the arrays
                counts[live[~going]] = lengths[~going]
                keep = np.repeat(going, lengths)
                symbols, ranks = symbols[keep], ranks[keep]
                live, lowest, lengths = live[going], lowest[going], lengths[going]
                starts = np.cumsum(lengths) - lengths
                if not len(live):
                    break
            hits = np.flatnonzero((ranks == np.repeat(lowest, lengths)) & (ranks < NONE))
            # In a run such as "aaa" every second place merges, from the left.
            fresh = np.diff(hits, prepend=-2) != 1
            place = np.arange(len(hits))
            hits = hits[(place - np.maximum.accumulate(np.where(fresh, place, 0))) % 2 == 0]
            symbols[hits] = self._merged[ranks[hits]]
            ranks[hits] = ranks[hits + 1]  # NONE where the string ends after this pair
            keep = np.ones(len(symbols), bool)
            keep[hits + 1] = False
            moved = hits - np.arange(len(hits))
            starts = starts - np.searchsorted(hits, starts)
            symbols, ranks = symbols[keep], ranks[keep]
            last = np.zeros(len(symbols), bool)
            last[starts[1:] - 1] = last[-1] = True
            changed = np.concatenate([moved, moved[moved > 0] - 1])
            changed = changed[~last[changed]]
            ranks[changed] = self._ranks(symbols[changed], symbols[changed + 1])
            ranks[moved[last[moved]]] = NONE
        return counts

    def count(self, column: pa.Array) -> np.ndarray:
        """Tokens of each text; a null text has none."""
        data, offsets = arrays.flat_texts(column)
        totals = np.zeros(len(column), np.int64)
        for first, last in arrays.blocks(offsets):
            low = offsets[first]
            part, at = data[low:offsets[last]], offsets[first:last + 1] - low
            starts, ends = bpe.pretokens(part, at)
            if len(starts):
                slots = self._cache.slots(part, starts, ends)
                sums = np.concatenate([[0], np.cumsum(self._cache.values[slots])])
                totals[first:last] = np.diff(sums[np.searchsorted(starts, at)])
            raw = part.tobytes()
            if any(x.encode() in raw for x in self._added):
                for k in range(last - first):
                    text = raw[at[k]:at[k + 1]].decode()
                    if any(x in text for x in self._added):
                        totals[first + k] = self._split_count(text)
        return totals

    def _split_count(self, text: str) -> int:
        """Tokens of a text that holds added tokens: one for each, and those between them."""
        found, parts = 0, [text]
        for token in self._added:
            pieces = [x.split(token) for x in parts]
            found += sum(len(x) - 1 for x in pieces)
            parts = [y for x in pieces for y in x if y]
        data, offsets = arrays.flat_texts(pa.array(parts, pa.string()))
        starts, ends = bpe.pretokens(data, offsets)
        if len(starts):
            slots = self._cache.slots(data, starts, ends)
            found += int(self._cache.values[slots].sum())
        return found


def with_token_counts(texts: DataFrame, path: str, text: str = "text",
                      output: str = "n_tokens") -> DataFrame:
    """``texts`` with the number of tokens of its ``text`` column under the vocabulary at ``path``.

    Added tokens that stand in a text count as one token.  Null and empty texts
    have 0 tokens.  Other columns pass through, but one named ``output`` is replaced.
    Each task handles its own rows, so nothing is shuffled.
    """
    rest = texts.drop(output)
    schema = rest.select("*", F.lit(0).cast("long").alias(output)).schema
    place = rest.columns.index(text)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merger = RankMerger(path)
        for batch in batches:
            counts = pa.array(merger.count(batch.column(place)))
            yield pa.RecordBatch.from_arrays([*batch.columns, counts],
                                             [*batch.schema.names, output])

    return rest.mapInArrow(count, schema)


def document_token_counts(spark: SparkSession, folder: str,
                          tokenizer_folder: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a 1,024-token window."""
    path = bpe.vocabulary_path(VOCABULARY, tokenizer_folder)
    texts = read_table(spark, folder, "documents").select(
        "doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    counted = with_token_counts(texts, path)
    return counted.select("doc_id", "n_bytes", "n_tokens",
                          (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))
