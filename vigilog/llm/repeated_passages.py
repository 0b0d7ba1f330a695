"""Removing passages that occur more than once in a collection, by suffix order.

Two kinds count: strings of ``LENGTH`` bytes that start anywhere else, and passages
of more than ``WORDS`` words.  Finding them takes the order of all suffixes and the
prefixes that neighbours share.  To keep this within bounded tasks, texts first meet
at anchors, places that follow from the passage alone: the phrase of smallest hash in
every row of words, and the 24 bytes of smallest hash in every ``LENGTH`` bytes with few
words.  Equal passages have the same anchor at the same place, so it is enough to order
the stretches around equal anchors, once for both kinds.

The order is built column by column: all stretches of a batch, aligned at their
anchors, gain one symbol each round from the right.  The previous order, stably
sorted by the new symbol, is the new order, and shared prefixes follow from the
previous ones.  Batches come from Spark's sorted shuffle files, one after another.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from hashlib import blake2b
from tempfile import SpooledTemporaryFile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilog.llm import arrays
from vigilog.llm.tables import read_table
from vigilog.session import fresh_dir

LENGTH = 400
#: Passages of more words than this are found too, however short.
WORDS = 50
#: The fewest bytes that so many words and one more can have, with the spaces between them.
PASSAGE = 2 * WORDS + 1
#: Anchors are so many bytes, or so many words.
ANCHOR, PHRASE = 24, 4
#: Stretches that are ordered together; those of one anchor stay together.
TOGETHER = 4_000
#: Columns of stretches that are aligned at their anchors.
WIDTH = 2 * LENGTH
#: Bytes of stretches that are cut before they are handed on.
CUT_BYTES = 4 << 20
#: Bytes of stretches, and of their places, that are held in memory before a file takes them.
SPOOLED = 16 << 20
#: A place of an anchor as it is kept, and how many are handled at a time.
PLACE, PLACES = np.dtype([("row", "<i8"), ("place", "<i4"), ("which", "<i4")]), 100_000


def _sliding(values: np.ndarray, width: int, choose: np.ufunc) -> np.ndarray:
    """The least or greatest of each ``width`` successive values, by doubling."""
    done = 1
    while done * 2 <= width:
        values = choose(values[:-done], values[done:])
        done *= 2
    rest = width - done
    return choose(values[:-rest], values[rest:]) if rest else values


def _smallest(hashes: np.ndarray, width: int, wanted: np.ndarray) -> np.ndarray:
    """Places that have the smallest hash of some ``wanted`` window of ``width`` places."""
    short = (hashes >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    least = np.where(wanted, _sliding(short, width, np.minimum), np.uint32(0))
    edge = np.zeros(width - 1, np.uint32)
    return np.flatnonzero(_sliding(np.concatenate([edge, least, edge]), width, np.maximum) == short)


def anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the anchors of one text.

    The first and last word of a passage may be joined to what surrounds it, so the rows of words
    in which a phrase is chosen are two words shorter.  ``LENGTH`` bytes that hold no such row for
    certain, because their words are long, have an anchor of bytes.
    """
    places, hashes = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
    row, block = WORDS - 1, arrays.TEXT_BLOCK
    for begin in range(0, max(len(data) - LENGTH, 0) + 1, block - LENGTH + 1):
        part = data[begin:begin + block]
        starts, ends = arrays.runs(arrays.NOT_SPACE[part], np.array([0, len(part)]))
        sums = None
        if len(starts) >= row:
            sums = arrays.prefix_sums(part)
            phrases = arrays.between(sums, starts[:len(starts) - PHRASE + 1], ends[PHRASE - 1:])
            chosen = _smallest(phrases, row - PHRASE + 1, ends[row - 1:] - starts[:len(starts) - row + 1] <= LENGTH)
            places.append(starts[chosen] + begin)
            hashes.append(phrases[chosen])
        if len(part) >= LENGTH:
            before = np.zeros(len(part) + 2, np.int32)
            before[starts + 1] = 1
            np.cumsum(before, dtype=np.int32, out=before)  # words that start before each place
            few = before[LENGTH:-1] - before[1:len(part) - LENGTH + 2] <= row
            if few.any():
                sums = arrays.prefix_sums(part) if sums is None else sums
                at = np.arange(len(part) - ANCHOR + 1)
                strings = arrays.between(sums, at, at + ANCHOR)
                chosen = _smallest(strings, LENGTH - ANCHOR + 1, few)
                places.append(chosen + begin)
                hashes.append(strings[chosen])
    found, anchor = np.concatenate(places), np.concatenate(hashes)
    _, first = np.unique(arrays.mix(found.astype(np.uint64)) + anchor, return_index=True)
    return found[first], anchor[first].view(np.int64)


def stretches(raw: pa.Buffer, place: int, anchor: int, often: bool) -> Iterator[tuple[int, int, int]]:
    """Key, start and end of the parts of a text in which passages around an anchor are looked for.

    Where very many places have the anchor, they are parted by the bytes beside it.  A passage has
    ``PASSAGE`` bytes at least, so it holds all bytes of one of the two keys, and equal ones still meet.
    """
    start, end = max(place - LENGTH, 0), min(place + LENGTH, len(raw))
    if not often:
        yield anchor, start, end
        return
    before = (PASSAGE - ANCHOR) // 2
    for side, low, high in ((b"<", place - before, place), (b">", place, place + PASSAGE - before)):
        if low >= 0 and high <= len(raw):
            key = blake2b(b"%d%s" % (anchor, side) + raw[low:high].to_pybytes(), digest_size=8).digest()
            yield int.from_bytes(key, "little", signed=True), start, end


class Stretches:
    """Distinct stretches around anchors, column by column, and the places that have them.

    Both go to temporary files once they are many, so memory holds a few numbers for each distinct
    stretch, however many texts share an anchor.
    """

    def __init__(self) -> None:
        self._columns, self._places = SpooledTemporaryFile(SPOOLED), SpooledTemporaryFile(SPOOLED)
        self._firsts = [0]  # numbers of the first stretch of each block, and of the next one
        self._anchors, self._begins, self._ends = [], [], []

    def __len__(self) -> int:
        return self._firsts[-1]

    def add(self, anchors: tuple[int, ...], before: tuple[int, ...], stretches: tuple[bytes, ...]) -> None:
        """A block of stretches, each with its anchor and how many of its bytes precede that; anchors ascend."""
        begins = LENGTH - np.array(before, np.int32)
        self._anchors.append(np.array(anchors, np.int64))
        self._begins.append(begins)
        self._ends.append(begins + np.fromiter(map(len, stretches), np.int32, len(stretches)))
        rows = [bytes(begin) + stretch.ljust(WIDTH - begin, b"\0") for begin, stretch in zip(begins.tolist(), stretches)]
        self._columns.seek(0, os.SEEK_END)
        self._columns.write(np.frombuffer(b"".join(rows), np.uint8).reshape(-1, WIDTH).T.tobytes())
        self._firsts.append(len(self) + len(rows))

    def add_places(self, row: np.ndarray, place: np.ndarray, which: np.ndarray) -> None:
        """Places of texts (``row``) at which anchors lie, and the numbers of their stretches."""
        found = np.empty(len(row), PLACE)
        found["row"], found["place"], found["which"] = row, place, which
        self._places.write(found.tobytes())

    def places(self) -> Iterator[np.ndarray]:
        self._places.seek(0)
        while found := self._places.read(PLACE.itemsize * PLACES):
            yield np.frombuffer(found, PLACE)

    def outline(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The anchor of each stretch, its first column and the one after its last."""
        return np.concatenate(self._anchors), np.concatenate(self._begins), np.concatenate(self._ends)

    def column(self, place: int) -> np.ndarray:
        parts = []
        for first, last in zip(self._firsts, self._firsts[1:]):
            self._columns.seek(first * WIDTH + place * (last - first))
            parts.append(self._columns.read(last - first))
        return np.frombuffer(b"".join(parts), np.uint8)

    def blocks(self) -> Iterator[tuple[int, int, np.ndarray]]:
        """First and next number of each block, and all its columns."""
        for first, last in zip(self._firsts, self._firsts[1:]):
            self._columns.seek(first * WIDTH)
            yield first, last, np.frombuffer(self._columns.read((last - first) * WIDTH), np.uint8).reshape(WIDTH, -1)


def whole_words(data: np.ndarray, begins: np.ndarray, ends: np.ndarray, which: np.ndarray, start: np.ndarray,
                end: np.ndarray) -> np.ndarray:
    """How many whole words lie between two columns of stretches; ``data`` has a row for each column."""
    place = np.arange(WIDTH, dtype=np.int32)[:, None]
    inside = (place >= begins) & (place < ends)
    in_word = inside & (data != 32) & ((data < 9) | (data > 13))
    words = np.zeros((WIDTH + 1, data.shape[1]), np.int16)  # words that start before each column
    words[1] = in_word[0]
    words[2:] = in_word[1:] & ~in_word[:-1]
    np.cumsum(words, axis=0, dtype=np.int16, out=words)
    alnum = np.ones((WIDTH + 2, data.shape[1]), bool)  # what lies beyond the columns may go on with a word
    alnum[1:-1] = inside & ((data >= 128) | ((data | 32) - np.uint8(97) < 26) | (data - np.uint8(48) < 10))
    whole = words[end, which] - words[start + 1, which] + in_word[start, which]
    for edge in (start, end):
        whole = whole - (alnum[edge, which] & alnum[edge + 1, which])
    return whole


def repeated_parts(stretches: Stretches, twice: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each stretch repeats a part of another one of its anchor.

    A stretch that is there ``twice`` repeats itself.  Returns two arrays of starts and ends, relative to
    the anchor: of the strings of ``LENGTH`` bytes, and of the passages with more than ``WORDS`` whole
    words that one other stretch shares.  Start and end are equal where there is none.
    """
    count = len(stretches)
    groups, begins, ends = stretches.outline()
    spans = np.zeros((2, 2, count), np.int32)
    spans[:, 0] = WIDTH
    passages: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def note(kind: int, which: np.ndarray, start: np.ndarray | int, end: np.ndarray | int) -> None:
        np.minimum.at(spans[kind, 0], which, start)
        np.maximum.at(spans[kind, 1], which, end)

    def note_passages() -> None:
        """Notes those of the shared ``passages`` that have enough words."""
        which, start, end = (np.concatenate(x) for x in zip(*passages))
        passages.clear()
        for first, last, data in stretches.blocks():
            here = np.flatnonzero((which >= first) & (which < last))
            if len(here):
                whole = whole_words(data, begins[first:last], ends[first:last], which[here] - first, start[here], end[here])
                here = here[whole > WORDS]
                note(1, which[here], start[here], end[here])

    numbers = np.cumsum(np.diff(groups, prepend=groups[:1]) != 0) * 257
    order, shared, reach = np.arange(count), np.zeros(count, np.int32), np.zeros(count, np.int32)
    waiting = 0
    for column in range(WIDTH - 1, -1, -1):
        # 0: before or after the text
        symbols = ((stretches.column(column).astype(np.int16) + 1) * ((column >= begins) & (column < ends)))[order]
        keys = numbers[order] + symbols
        if (keys[1:] < keys[:-1]).any():
            moved = np.argsort(keys, kind="stable")
            keys, order, symbols = keys[moved], order[moved], symbols[moved]
            least = shared[moved]
            jump = np.flatnonzero((moved[1:] != moved[:-1] + 1) & (keys[1:] == keys[:-1])) + 1
            if len(jump):  # the least prefix shared on the way from one neighbour to the next
                ways = np.stack([moved[jump - 1] + 1, moved[jump] + 1], 1).ravel()
                least[jump] = np.minimum.reduceat(np.append(shared, 0), ways)[::2]
            shared = least
        same = np.append(False, keys[1:] == keys[:-1])
        shared = (shared + 1) * (same & (symbols > 0))
        if column <= LENGTH:
            most = np.maximum(shared, np.append(shared[1:], 0))
            found = order[most >= LENGTH]
            spans[0, 0, found] = column
            spans[0, 1, found] = np.maximum(spans[0, 1, found], column + LENGTH)
            now = np.empty(count, np.int32)
            now[order] = column + most
            # A shared passage starts where the one that starts a byte earlier ends earlier.
            which = np.flatnonzero((now < reach) & (reach > LENGTH) & (reach - column > PASSAGE))
            passages.append((which, np.full(len(which), column + 1), reach[which]))
            waiting += len(which)
            if waiting > max(count, PLACES):
                note_passages()
                waiting = 0
            reach = now
    which = np.flatnonzero((reach > LENGTH) & (reach >= PASSAGE))
    passages.append((which, np.zeros(len(which), np.int64), reach[which]))
    which = np.flatnonzero(twice)
    passages.append((which, begins[which], ends[which]))
    note_passages()
    which = which[ends[which] - begins[which] >= LENGTH]
    note(0, which, begins[which], ends[which])
    spans = np.where(spans[:, 1:] > 0, spans - LENGTH, 0)
    return spans[0], spans[1]


def merged(raw: bytes, spans: list[tuple[int, int]], whole_characters: bool = False) -> list[tuple[int, int]]:
    """The runs of bytes that ``spans`` cover, with ``whole_characters`` widened to the characters they split."""
    runs: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        end = min(end, len(raw))
        while whole_characters and start and raw[start] & 0xC0 == 0x80:
            start -= 1
        while whole_characters and end < len(raw) and raw[end] & 0xC0 == 0x80:
            end += 1
        if runs and start <= runs[-1][1]:
            runs[-1] = runs[-1][0], max(runs[-1][1], end)
        else:
            runs.append((start, end))
    return runs


def without_repeats(spark: SparkSession, texts: DataFrame, key: str = "doc_id", text: str = "text",
                    passages: bool = False) -> DataFrame:
    """What is left of each text without the strings of ``LENGTH`` bytes that start anywhere else.

    Returns ``key``, ``n_bytes``, ``spans`` (the removed runs as ascending start and end bytes), ``kept``
    (the other bytes) and ``n_repeated`` (bytes in such strings or in repeated passages of more than
    ``WORDS`` words).  With ``passages``, these passages are removed as well, in whole characters.

    Both places of a repeated passage lose it, also within one text.  A null or empty text keeps all; of
    equal texts each one is removed if it is long enough; rows with equal or null keys count as texts of
    their own; an empty table gives an empty one.
    """
    rows = texts.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = rows.withColumn("row", F.xxhash64("key", "text"))

    # Equal texts: one of them stands for all when stretches are compared.
    size = F.octet_length("text")
    words = F.when(size.between(PASSAGE, LENGTH - 1), F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")))
    small = rows.select("row", F.xxhash64("text").alias("content"), size.alias("size"), words.alias("words"))
    folder = fresh_dir(spark, "text-groups")
    small.where(F.col("size") >= PASSAGE).groupBy("content", "size").agg(
        F.min("row").alias("row"), F.count("*").alias("copies")).write.parquet(folder)
    groups = spark.read.parquet(folder)
    whole = small.where((F.col("size") >= LENGTH) | (F.col("words") > WORDS)).join(
        groups.where("copies > 1").select("content", "size"), ["content", "size"]).select("row", "size").distinct()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = arrays.flat_texts(batch.column(1))
            found = [anchors(data[a:b]) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
            counts = np.array([len(x[0]) for x in found])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(np.repeat(np.arange(len(found)), counts))),
                 pa.array(np.concatenate([np.empty(0, np.int64), *(x[0] for x in found)]).astype(np.int32)),
                 pa.array(np.concatenate([np.empty(0, np.int64), *(x[1] for x in found)]))],
                ["row", "place", "anchor"])

    folder = fresh_dir(spark, "anchors")
    rows.select("row", "text").mapInArrow(find, "row long, place int, anchor long") \
        .join(groups.select("row"), "row", "left_semi").write.parquet(folder)
    found = spark.read.schema("row long, place int, anchor long").parquet(folder)
    often = found.groupBy("anchor").count().where("count > 1").select(
        "anchor", (F.col("count") > TOGETHER).alias("often"))
    places = found.join(often, "anchor").groupBy("row").agg(
        F.collect_list(F.struct("place", "anchor", "often")).alias("places"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.binary()]
        found: list[tuple] = []

        def handed_on() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*found), kinds)],
                                              ["row", "place", "anchor", "before", "stretch"])

        size = 0
        for batch in batches:
            lists = batch.column("places")
            for k, (row, content) in enumerate(zip(batch.column("row").to_pylist(), batch.column("text"))):
                raw, places = content.as_buffer(), lists.slice(k, 1).flatten()
                for place, anchor, often in zip(*(x.to_pylist() for x in places.flatten())):
                    for key, begin, end in stretches(raw, place, anchor, often):
                        found.append((row, place, key, place - begin, raw[begin:end].to_pybytes()))
                        size += end - begin
                    if size >= CUT_BYTES:
                        yield handed_on()
                        found, size = [], 0
        if found:
            yield handed_on()

    def order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Equal stretches come one after another; each is kept once, with all its places.
        together, distinct, copies = Stretches(), [], []

        def spans() -> Iterator[pa.RecordBatch]:
            together.add(*zip(*distinct))
            found = repeated_parts(together, np.array(copies) > 1)
            for places in together.places():
                for short, (low, high) in enumerate(found):
                    some = places[(high > low)[places["which"]]]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(some["row"]), pa.array(some["place"] + low[some["which"]], pa.int32()),
                         pa.array(some["place"] + high[some["which"]], pa.int32()),
                         pa.array(np.full(len(some), short, np.int32))], ["row", "start", "end", "short"])

        for batch in batches:
            numbers, begin = [], 0
            row, place = batch.column("row").to_numpy(), batch.column("place").to_numpy()
            for k, found in enumerate(zip(*(batch.column(x).to_pylist() for x in ("anchor", "before", "stretch")))):
                if not distinct or found != distinct[-1]:
                    if distinct and found[0] == distinct[-1][0]:
                        if len(distinct) >= TOGETHER:
                            together.add(*zip(*distinct))
                            distinct = []
                    elif len(together) + len(distinct) >= TOGETHER:
                        together.add_places(row[begin:k], place[begin:k], np.array(numbers, np.int32))
                        yield from spans()
                        together, distinct, copies, numbers, begin = Stretches(), [], [], [], k
                    distinct.append(found)
                    copies.append(0)
                copies[-1] += 1
                numbers.append(len(copies) - 1)
            together.add_places(row[begin:], place[begin:], np.array(numbers, np.int32))
        if distinct:
            yield from spans()

    dealt = rows.repartition("row")  # one shuffle of the texts serves both joins
    parts = dealt.join(places, "row").mapInArrow(
        cut, "row long, place int, anchor long, before int, stretch binary")
    ordered = parts.repartition("anchor").sortWithinPartitions("anchor", "before", "stretch")
    removed = ordered.mapInArrow(order, "row long, start int, end int, short int").union(whole.select(
        "row", F.lit(0).alias("start"), F.col("size").alias("end"), (F.col("size") < LENGTH).cast("int").alias("short")))
    removed = removed.groupBy("row").agg(F.collect_set(F.struct("start", "end", "short")).alias("spans"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                part = batch.slice(first, 1000)
                sizes, spans, kept, repeated = [], [], [], []
                for content, found in zip(part.column("text"), part.column("spans")):
                    raw, found = content.as_buffer().to_pybytes(), found.as_py() or []
                    runs = merged(raw, [(x["start"], x["end"]) for x in found], passages)
                    repeated.append(sum(end - start for start, end in runs))
                    if not passages:
                        runs = merged(raw, [(x["start"], x["end"]) for x in found if not x["short"]])
                    sizes.append(len(raw))
                    spans.append([{"start": start, "end": end} for start, end in runs])
                    kept.append(b"".join(raw[a:b] for a, b in zip(
                        [0, *(end for _, end in runs)], [*(start for start, _ in runs), len(raw)])))
                yield pa.RecordBatch.from_arrays(
                    [part.column("key"), pa.array(sizes, pa.int64()), pa.array(
                        spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                     pa.array(kept, pa.binary()), pa.array(repeated, pa.int64())],
                    ["key", "n_bytes", "spans", "kept", "n_repeated"])

    kind = rows.schema["key"].dataType.simpleString()
    return dealt.join(removed, "row", "left").mapInArrow(
        remove, f"key {kind}, n_bytes long, spans array<struct<start:int,end:int>>, kept binary, n_repeated long") \
        .withColumnRenamed("key", key)


def deduplicated(spark: SparkSession, texts: DataFrame) -> DataFrame:
    """``texts`` (with ``text`` and ``n_chars``) without long repeated passages, and without texts that end empty."""
    others = [x for x in texts.columns if x not in ("text", "n_chars")]
    found = without_repeats(spark, texts.select(F.struct(*others).alias("others"), "text"), "others", passages=True)
    found = found.where(F.octet_length("kept") > 0).withColumn("text", F.col("kept").cast("string"))
    return found.select("others.*", "text", F.char_length("text").cast("long").alias("n_chars")).select(*texts.columns)


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What each document loses when every 400 bytes that occur elsewhere are removed.

    ``n_repeated`` also counts the bytes of shorter passages, of more than 50 words, that occur elsewhere.
    """
    found = without_repeats(spark, read_table(spark, folder, "documents"))
    return found.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"), "n_repeated")
