"""Likelihood of texts under a unigram model of subwords, over all their segmentations.

The subwords are those of an existing vocabulary.  Their scores come from the
corpus: each distinct training word is split once and weighs by its count.  A
word's probability is the sum over every way to spell it with subwords, computed
by a forward recursion in log space; subwords never cross white space, so a
text's probability is the product of its words' and of the end of text.

Word counts are exact for the whole corpus.  The most frequent words travel to
the executors in a table of fixed size; rarer ones are joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilog.llm import arrays, bpe
from vigilog.llm.tables import read_table
from vigilog.session import fresh_dir

VOCABULARY = "byte_bpe_50k.json"
#: The most frequent words whose counts are broadcast, at most (16 bytes each).
FREQUENT = 1 << 19
#: Distinct words that a task counts before it hands them on.
TALLY = 400_000


def count_words(texts: DataFrame, text: str = "text") -> DataFrame:
    """``hash``, ``word`` and ``n`` for each distinct word of all texts, A-Z as a-z."""
    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: list[bytes] = []

        def remember(parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
            words.extend(parts)
            return np.ones(len(parts), np.int64), np.zeros(len(parts), np.int8)

        def rows() -> pa.RecordBatch:
            sizes = np.cumsum([0, *map(len, words)])
            data = np.frombuffer(b"".join(words), np.uint8)
            hashes = arrays.span_hashes(data, sizes[:-1], sizes[1:]).view(np.int64)
            return pa.RecordBatch.from_arrays(
                [pa.array(hashes), pa.array(words, pa.binary()), pa.array(counts[:len(words)])],
                ["hash", "word", "n"])

        seen, counts = arrays.SpanCache(remember, 1 << 62), np.zeros(2 * TALLY, np.int64)
        for batch in batches:
            data, offsets = arrays.flat_texts(batch.column(0))
            for first, last in arrays.blocks(offsets):
                part = arrays.LOWER[data[offsets[first]:offsets[last]]]
                starts, ends, _ = arrays.words(part, offsets[first:last + 1] - offsets[first])
                if not len(starts):
                    continue
                found = np.bincount(seen.slots(part, starts, ends))
                if len(found) > len(counts):
                    counts = np.concatenate([counts, np.zeros(len(found), np.int64)])
                counts[:len(found)] += found
                if len(words) > TALLY:
                    yield rows()
                    words.clear()
                    seen, counts = arrays.SpanCache(remember, 1 << 62), np.zeros(2 * TALLY, np.int64)
        if words:
            yield rows()

    counted = texts.select(text).mapInArrow(tally, "hash long, word binary, n long")
    return counted.groupBy("hash", "word").agg(F.sum("n").alias("n"))


def count_pieces(words: DataFrame, path: str) -> np.ndarray:
    """How often each subword of the vocabulary at ``path`` occurs in the counted words."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, totals = bpe.Encoder(path), np.zeros(1, np.int64)
        for batch in batches:
            lengths, ids = encoder.encode_parts([b" " + x for x in batch.column(0).to_pylist()])
            found = np.bincount(ids, np.repeat(batch.column(1).to_numpy(), lengths)).astype(np.int64)
            size = max(len(found), len(totals))
            totals = np.pad(totals, (0, size - len(totals))) + np.pad(found, (0, size - len(found)))
        seen = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(totals[seen])], ["id", "n"])

    found = words.select("word", "n").mapInArrow(split, "id long, n long").groupBy("id").agg(F.sum("n"))
    counts = np.zeros(len(bpe.pieces(path)), np.int64)
    for piece, number in found.collect():  # at most one row for each subword
        counts[piece] = number
    return counts


class Lattice:
    """Log10 probabilities of words, summed over all their segmentations into subwords."""

    def __init__(self, pieces: list[bytes], scores: np.ndarray) -> None:
        keep = [k for k, x in enumerate(pieces) if x]
        sizes = np.cumsum([0, *(len(pieces[k]) for k in keep)])
        hashes = arrays.span_hashes(np.frombuffer(b"".join(pieces[k] for k in keep), np.uint8),
                                    sizes[:-1], sizes[1:])
        order = np.argsort(hashes)
        self._hashes, self._scores = hashes[order], scores[keep][order] * np.log(10)
        self._lengths = np.unique(np.diff(sizes)).tolist()
        self._maybe = np.zeros(1 << 22, bool)
        self._maybe[hashes >> np.uint64(42)] = True
        self.cache = arrays.SpanCache(lambda words: (np.ones(len(words), np.int64), self.score(words)))

    def score(self, words: list[bytes]) -> np.ndarray:
        """The forward recursion over all words at once, one more byte each step."""
        spelled = [b" " + x for x in words]
        sizes = np.fromiter(map(len, spelled), np.int64, len(spelled))
        order = np.argsort(-sizes, kind="stable")
        data = np.frombuffer(b"".join(spelled), np.uint8)
        starts, sizes = (np.cumsum(sizes) - sizes)[order], sizes[order]
        sums = arrays.prefix_sums(data)
        # forward[p] is the log probability of all spellings of a word's bytes before place p.
        forward = np.full(len(data) + len(words), -np.inf)
        base = starts + order  # each word has one place more than bytes
        forward[base] = 0.0
        longer = np.searchsorted(-sizes, -np.arange(1, int(sizes[0]) + 1), "right").tolist()
        for end, count in enumerate(longer, 1):
            total = np.full(count, -np.inf)
            for length in self._lengths:
                if length > end:
                    break
                at = starts[:count] + end
                hashes = arrays.between(sums, at - length, at)
                rows = np.flatnonzero(self._maybe[hashes >> np.uint64(42)])
                place = np.searchsorted(self._hashes, hashes[rows])
                place = np.minimum(place, len(self._hashes) - 1)
                known = self._hashes[place] == hashes[rows]
                rows, place = rows[known], place[known]
                total[rows] = np.logaddexp(total[rows], forward[base[rows] + end - length] + self._scores[place])
            forward[base[:count] + end] = total
        scores = np.empty(len(words))
        scores[order] = forward[base + sizes] / np.log(10)
        return scores


def with_likelihood(spark: SparkSession, texts: DataFrame, learn: str, path: str, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """Scores of all ``texts`` under models learned from those whose column ``learn`` is true.

    Returns ``key``, ``learn``, ``n_tokens`` (words and the end), ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (log10 likelihood under add-one word counts) and
    ``score`` (log10 likelihood under the subword model).  A null or empty text is its end alone; an
    empty table gives no rows; rows with equal or null keys are scored each on their own.
    """
    rows = texts.select(F.col(key).alias("key"), F.col(learn).alias("learn"), F.col(text).alias("text"))
    folder = fresh_dir(spark, "word-counts")
    count_words(rows.where("learn")).write.option("compression", "zstd").parquet(folder)
    words = spark.read.schema("hash long, word binary, n long").parquet(folder)
    ends = rows.where("learn").count()
    in_words, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    tokens, kinds = in_words + ends, distinct + (ends > 0)

    pieces, counts = bpe.pieces(path), count_pieces(words, path)
    total = int(counts.sum()) + ends + len(pieces) + 1
    lattice_scores = np.log10((counts + 1) / total)
    end_score = float(np.log10((ends + 1) / total))

    # The least count that few enough words reach.
    room, least = FREQUENT, 1 << 62
    for n, number in words.groupBy("n").count().orderBy(F.desc("n")).limit(FREQUENT).collect():
        if number > room:
            break
        room, least = room - number, n
    frequent = words.where(F.col("n") >= least).select("hash", "n").toPandas().sort_values("hash")
    shared = spark.sparkContext.broadcast((frequent["hash"].to_numpy(), frequent["n"].to_numpy(), lattice_scores))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, numbers, piece_scores = shared.value
        logs, lattice = np.log10(numbers + 1.0), Lattice(pieces, piece_scores)
        for batch in batches:
            data, offsets = arrays.flat_texts(batch.column(2))
            size = batch.num_rows
            n_tokens, n_known = np.ones(size, np.int64), np.full(size, int(ends > 0))
            base, model = np.full(size, np.log10(ends + 1.0)), np.full(size, end_score)
            rare, rare_counts = [], np.zeros(size, np.int64)
            for first, last in arrays.blocks(offsets):
                part = arrays.LOWER[data[offsets[first]:offsets[last]]]
                starts, ends_at, bounds = arrays.words(part, offsets[first:last + 1] - offsets[first])
                if not len(starts):
                    continue
                owner = np.repeat(np.arange(last - first), np.diff(bounds))
                total_of = lambda values, rows=owner: np.bincount(rows, values, last - first)
                n_tokens[first:last] += np.diff(bounds)
                slots = lattice.cache.slots(part, starts, ends_at)
                model[first:last] += total_of(lattice.cache.values[slots])
                hashes = arrays.span_hashes(part, starts, ends_at).view(np.int64)
                at = np.minimum(np.searchsorted(known, hashes), max(len(known) - 1, 0))
                frequent_word = known[at] == hashes if len(known) else np.zeros(len(hashes), bool)
                n_known[first:last] += total_of(frequent_word).astype(np.int64)
                base[first:last] += total_of(np.where(frequent_word, logs[at], 0.0) if len(known) else None)
                rare.append(hashes[~frequent_word])
                rare_counts[first:last] = total_of(~frequent_word)
            lists = pa.ListArray.from_arrays(
                pa.array(np.concatenate([[0], np.cumsum(rare_counts)]), pa.int32()),
                pa.array(np.concatenate([np.empty(0, np.int64), *rare])))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(n_tokens), pa.array(n_known), pa.array(base),
                 pa.array(model), lists],
                ["key", "learn", "n_tokens", "n_known", "base", "score", "rare"])

    kind = rows.schema["key"].dataType.simpleString()
    folder = fresh_dir(spark, "likelihood")
    rows.mapInArrow(score, f"key {kind}, learn boolean, n_tokens long, n_known long, base double, "
                           "score double, rare array<long>") \
        .withColumn("row", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(folder)
    scored = spark.read.parquet(folder)
    rare = scored.select("row", F.explode("rare").alias("hash")).join(
        words.where(F.col("n") < least).select("hash", "n"), "hash")
    rare = rare.groupBy("row").agg(F.sum(F.log10(F.col("n") + 1)).alias("more"), F.count("*").alias("known"))
    return scored.join(rare, "row", "left").select(
        F.col("key").alias(key), F.col("learn").alias(learn), "n_tokens",
        (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("more", F.lit(0.0))
         - F.col("n_tokens") * float(np.log10(tokens + kinds + 1))).alias("base_score"), "score")


def document_likelihood(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """The likelihood of every document, learned from six sevenths of them."""
    documents = read_table(spark, folder, "documents").select(
        "doc_id", "text", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 != 2, F.lit(False)).alias("learn"))
    scored = with_likelihood(spark, documents, "learn", bpe.vocabulary_path(VOCABULARY, tokenizer_folder))
    return scored.select("doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")
