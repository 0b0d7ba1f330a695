"""Texts whose word 5-grams overlap: an exact Jaccard join, returned as components.

Two sets can only reach the threshold if they share one of their rarest shingles, so
texts meet in tiles, one for each rare shingle, ordered by set size.  In a tile a
text faces only texts of a size that the threshold allows, and only if they are not
connected already.  A bitmap of shingle parities bounds the overlap from above: every
bit in which two bitmaps differ is a shingle that only one text has.  What passes is
decided by intersecting the sorted shingle arrays.

Most links are found before, where texts with the same rarest shingle are compared
with the first of their kind; large groups of copies are connected this way in one
pass, and their tiles need no further work.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilog.llm import arrays
from vigilog.llm.components import components
from vigilog.llm.tables import read_table, stored

WORDS = 5
#: Least similarity in percent.
PERCENT = 80
#: Counters of the table that tells frequent shingles from rare ones; its size never grows.
COUNTERS_BITS = 18
#: Texts of one kind with the same rarest shingle that later ones are compared with at first.
LEADERS = 32
#: Bytes of text whose shingles meet in one slice.
SLICE_BYTES = 4 << 20
#: Most text numbers (8 bytes each) that are broadcast; more are joined by a shuffle.
BROADCAST_ROWS = 1_000_000
_WEIGHTS = arrays.mix(np.arange(101, 101 + WORDS, dtype=np.uint64)) | np.uint64(1)


def shingle_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles of all texts, repeats included, and n + 1 offsets per text.

    A text of one to four words has its whole word sequence as its only shingle.
    """
    data = arrays.LOWER[data]
    starts, ends, bounds = arrays.words(data, offsets)
    if not len(starts):
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    hashes = np.concatenate([arrays.span_hashes(data, starts, ends), np.zeros(WORDS, np.uint64)])
    counts = np.diff(bounds)
    owner_end = np.repeat(bounds[1:], counts)
    at = np.arange(len(starts))
    first = (at + WORDS <= owner_end) | ((at == np.repeat(bounds[:-1], counts)) & (owner_end - at < WORDS))
    at, owner_end = at[first], owner_end[first]
    total = np.zeros(len(at), np.uint64)
    for k, weight in enumerate(_WEIGHTS):
        total += np.where(at + k < owner_end, hashes[at + k] * weight, np.uint64(k))
    return arrays.mix(total), np.searchsorted(at, bounds)


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The ascending distinct shingle hashes of each text."""
    data, offsets = arrays.flat_texts(column)
    for first, last in arrays.blocks(offsets):
        hashes, bounds = shingle_hashes(data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            yield np.unique(hashes[a:b])


def similar(one: np.ndarray, other: np.ndarray, percent: int) -> bool:
    """Whether two sets' intersection is at least ``percent`` of their union."""
    both = len(one) + len(other)
    common = np.intersect1d(one, other, assume_unique=True).size
    return 100 * common >= percent * (both - common)


def parities(hashes: np.ndarray) -> np.ndarray:
    """A bitmap in which each shingle flips one bit, with four to eight bits for each shingle."""
    bits = 1 << min(max((4 * len(hashes) - 1).bit_length(), 6), 16)
    flips = np.bincount((hashes >> np.uint64(20)).astype(np.int64) & (bits - 1), minlength=bits) & 1
    return np.packbits(flips.astype(np.uint8), bitorder="little").view(np.uint64)


def fold(bitmaps: np.ndarray) -> np.ndarray:
    """Bitmaps of half the width: parities of bits that coincide there."""
    half = bitmaps.shape[-1] // 2
    return bitmaps[..., :half] ^ bitmaps[..., half:]


def count_shingles(texts: DataFrame) -> np.ndarray:
    """How often shingles fall on each of a fixed number of counters, over all texts."""
    parts = 64

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(1 << COUNTERS_BITS, np.int64)
        for batch in batches:
            data, offsets = arrays.flat_texts(batch.column(0))
            for first, last in arrays.blocks(offsets):
                hashes, _ = shingle_hashes(data[offsets[first]:offsets[last]],
                                           offsets[first:last + 1] - offsets[first])
                totals += np.bincount((hashes >> np.uint64(64 - COUNTERS_BITS)).astype(np.int64),
                                      minlength=len(totals))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(parts)), pa.array([x.tobytes() for x in np.split(totals, parts)])], ["part", "n"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, n in zip(*(x.to_pylist() for x in batch.columns)):
                totals[part] = totals.get(part, 0) + np.frombuffer(n, np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(totals), pa.int64()), pa.array([x.tobytes() for x in totals.values()], pa.binary())],
            ["part", "n"])

    rows = texts.select("text").mapInArrow(count, "part long, n binary").repartition("part").mapInArrow(
        add, "part long, n binary").orderBy("part").collect()  # 64 rows of fixed size
    return np.concatenate([np.zeros(0, np.int64), *(np.frombuffer(x["n"], np.int64) for x in rows)])


def ranks(counters: np.ndarray) -> np.ndarray:
    """How frequent each counter's shingles may be, from 0 for the average or less to 15."""
    if not counters.any():
        return np.zeros(1 << COUNTERS_BITS, np.uint64)
    mean = counters.mean()
    over = np.maximum(counters - mean - 4 * np.sqrt(mean), 0)
    return np.minimum(np.ceil(np.log2(over + 1)), 15).astype(np.uint64)


def keys(hashes: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """The shingles as ascending keys, rare ones first."""
    return np.sort((rank[hashes >> np.uint64(64 - COUNTERS_BITS)] << np.uint64(59)) | (hashes >> np.uint64(5)))


def _batch(names: list[str], kinds: list[pa.DataType], rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(columns, kinds)], names)


def first_links(texts: DataFrame, shared, percent: int) -> DataFrame:
    """``content``, its set size ``n``, its bitmap, and a ``leader`` that it is similar to, if found."""
    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = [int(keys(x, shared.value)[0]) if len(x) else None for x in shingle_sets(batch.column("text"))]
            yield batch.append_column("rarest", pa.array(first, pa.int64()))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, last, leaders = None, None, []
        for batch in batches:
            found = []
            for content, key, hashes in zip(batch.column("content").to_pylist(), batch.column("rarest").to_pylist(),
                                            shingle_sets(batch.column("text"))):
                if key != current:
                    current, leaders = key, []
                if content == last or any(content == x for x, _ in leaders):
                    continue
                last, leader = content, None
                for other, theirs in leaders:
                    if 100 * min(len(theirs), len(hashes)) >= percent * max(len(theirs), len(hashes)) \
                            and similar(theirs, hashes, percent):
                        leader = other
                        break
                if leader is None and key is not None:
                    leaders = [*leaders[-LEADERS + 1:], (content, hashes)]
                found.append((content, len(hashes), parities(hashes).tobytes(), leader))
            yield _batch(["content", "n", "bitmap", "leader"], [pa.int64(), pa.int64(), pa.binary(), pa.int64()], found)

    keyed = texts.mapInArrow(rarest, "content long, text string, rarest long")
    return keyed.repartition("rarest").sortWithinPartitions("rarest", "content").mapInArrow(
        compare, "content long, n long, bitmap binary, leader long")


def shared_shingles(texts: DataFrame, shared, percent: int, slices: int) -> DataFrame:
    """``tile`` and ``content``: texts that have one of their rarest shingles in common."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, contents = [], []
            for content, hashes in zip(batch.column("content").to_pylist(), shingle_sets(batch.column("text"))):
                needed = len(hashes) - -(-percent * len(hashes) // 100) + 1
                found.append(keys(hashes, shared.value)[:needed])
                contents.append(np.full(len(found[-1]), content))
            found = np.concatenate([np.empty(0, np.uint64), *found])
            contents = np.concatenate([np.empty(0, np.int64), *contents])
            slot = found % np.uint64(slices)
            order = np.argsort(slot, kind="stable")
            numbers, first = np.unique(slot[order], return_index=True)
            cuts = [*first.tolist(), len(order)]
            yield _batch(["slice", "shingles", "contents"], [pa.int64(), pa.binary(), pa.binary()], [
                (int(n), found[order[a:b]].tobytes(), contents[order[a:b]].tobytes())
                for n, a, b in zip(numbers, cuts[:-1], cuts[1:])])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pairs() -> pa.RecordBatch:
            shingles = np.frombuffer(b"".join(x[0] for x in waiting), np.int64)
            contents = np.frombuffer(b"".join(x[1] for x in waiting), np.int64)
            order = np.lexsort((contents, shingles))
            shingles, contents = shingles[order], contents[order]
            same = np.diff(shingles, prepend=~shingles[:1]) == 0
            fresh = ~same | (np.diff(contents, prepend=~contents[:1]) != 0)
            shingles, contents = shingles[fresh], contents[fresh]
            same = np.diff(shingles, prepend=~shingles[:1]) == 0
            several = same | np.append(same[1:], False)
            shingles, contents = shingles[several], contents[several]
            # Shingles shared by the same texts make one tile, named by a hash of these.
            first = np.flatnonzero(np.diff(shingles, prepend=~shingles[:1]))
            if not len(first):
                return _batch(["tile", "content"], [pa.int64(), pa.int64()], [])
            tiles = arrays.mix(np.add.reduceat(arrays.mix(contents.view(np.uint64)), first))
            _, once = np.unique(tiles, return_index=True)
            sizes = np.diff(first, append=len(contents))
            return pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(tiles[once], sizes[once]).view(np.int64)),
                 pa.array(contents[arrays.ragged(first[once], sizes[once])])], ["tile", "content"])

        current, waiting = None, []
        for batch in batches:
            for number, shingles, contents in zip(*(x.to_pylist() for x in batch.columns)):
                if number != current and waiting:
                    yield pairs()
                    waiting = []
                current = number
                waiting.append((shingles, contents))
        if waiting:
            yield pairs()

    return texts.mapInArrow(deal, "slice long, shingles binary, contents binary").repartition(
        "slice").sortWithinPartitions("slice").mapInArrow(meet, "tile long, content long")


def compare_tile(contents: np.ndarray, groups: np.ndarray, sizes: np.ndarray, bitmaps: list[bytes],
                 percent: int, partners: str) -> list[tuple[int, int, int]]:
    """Pairs of different groups in a tile whose bitmaps allow the needed overlap, and a rank.

    ``partners`` is ``all``, or which one (first) each text (second) gets: the ``smallest``, with
    rank 0, or the ``closest``, ranked by the share of its shingles that surely differ.
    """
    order = np.argsort(sizes, kind="stable")
    contents, groups, sizes = contents[order], groups[order], sizes[order]
    maps = [np.frombuffer(bitmaps[k], np.uint64) for k in order]
    widths = np.fromiter(map(len, maps), np.int64, len(maps))
    names, counts = np.unique(groups, return_counts=True)
    most = names[counts.argmax()]
    found = []
    for width in np.unique(widths):
        rows = np.flatnonzero((widths == width) | (widths == 2 * width))
        table = np.stack([maps[k] if widths[k] == width else fold(maps[k]) for k in rows])
        size, group = sizes[rows], groups[rows]
        for k in np.flatnonzero(group != most):  # each pair has such a text
            low = np.searchsorted(size, -(-size[k] * percent // 100))
            high = np.searchsorted(size, size[k] * 100 // percent, "right")
            both = size[low:high] + size[k]
            differ = np.bitwise_count(table[low:high] ^ table[k]).sum(1, dtype=np.int64)
            fits = (100 + percent) * ((both - differ) // 2) >= percent * both
            fits &= (group[low:high] != group[k])
            others, own = contents[rows[low:high][fits]], int(contents[rows[k]])
            if partners == "all":
                found += [(min(x, own), max(x, own), 0) for x in others.tolist()]
            elif partners == "smallest" and len(others):
                found.append((int(others.min()), own, 0))
            elif len(others):
                rank = (differ[fits] << 20) // both[fits]
                best = np.lexsort((others, rank))[0]
                found.append((int(others[best]), own, int(rank[best])))
    return list(set(found))


def _tiles(members: DataFrame, percent: int, partners: str) -> DataFrame:
    """The candidates of all tiles, as :func:`compare_tile` finds them, with their ``tile``."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []

        def pairs() -> pa.RecordBatch:
            tile = pa.Table.from_batches(waiting)
            found = compare_tile(*(tile[x].to_numpy() for x in ("content", "component", "n")),
                                 tile["bitmap"].to_pylist(), percent, partners)
            name = tile["tile"][0].as_py()
            return _batch(["tile", "a", "b", "rank"], [pa.int64()] * 4, [(name, *x) for x in found])

        for batch in batches:
            tiles = batch.column("tile").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(tiles)) + 1).tolist(), len(tiles)]
            for begin, end in zip(cuts[:-1], cuts[1:]):
                if waiting and end > begin and waiting[-1].column("tile")[0].as_py() != tiles[begin]:
                    yield pairs()
                    waiting = []
                if end > begin:
                    waiting.append(batch.slice(begin, end - begin))
        if waiting:
            yield pairs()

    return members.repartition("tile").sortWithinPartitions("tile").mapInArrow(
        compare, "tile long, a long, b long, rank long")


def _chosen(pairs: DataFrame, partners: str) -> DataFrame:
    """Each candidate pair once or, unless ``all`` are wanted, the best partner of each text."""
    if partners == "all":
        return pairs.select("a", "b").distinct()
    return pairs.groupBy("b").agg(F.min(F.struct("rank", "a")).alias("first")).select("first.a", "b")


def verified(texts: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs whose texts are similar, by exact intersection."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([x.tobytes() for x in shingle_sets(batch.column(1))], pa.binary())],
                ["content", "shingles"])

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.select(["a", "b"]).filter(pa.array([
                similar(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), percent)
                for x, y in zip(batch.column("one").to_pylist(), batch.column("other").to_pylist())], pa.bool_()))

    needed = stored(pairs.select(F.col("a").alias("content")).union(pairs.select("b")).distinct(), "needed")
    if needed.count() <= BROADCAST_ROWS:
        needed = F.broadcast(needed)
    found = stored(texts.join(needed, "content").dropDuplicates(["content"]).mapInArrow(
        sets, "content long, shingles binary"), "shingle-sets")
    return pairs.join(found.select(F.col("content").alias("a"), F.col("shingles").alias("one")), "a").join(
        found.select(F.col("content").alias("b"), F.col("shingles").alias("other")), "b").mapInArrow(
        check, "a long, b long")


def similar_texts(spark: SparkSession, texts: DataFrame, percent: int = PERCENT, key: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """The set size and component of every text.

    Returns ``key``, ``n_shingles`` and ``component_id``, the smallest key that can be reached over
    texts with at least ``percent`` similarity.  A null or empty text, or one of white space, has no
    shingle and is linked with nothing.  Equal texts are one node and cost no comparison.  A row with a
    null key gets the component of its text's other rows, or null.  An empty table gives no rows.
    """
    rows = texts.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text")) \
        .withColumn("content", F.xxhash64("text"))
    contents = rows.select("content", "text")
    shared = spark.sparkContext.broadcast(ranks(count_shingles(contents)))
    found = stored(first_links(contents, shared, percent), "first-links")
    links = found.where("leader is not null").select(F.col("content").alias("a"), F.col("leader").alias("b"))
    joined = components(links)

    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    members = stored(shared_shingles(contents, shared, percent, max(16, size // SLICE_BYTES)).distinct(), "tiles")

    # The smallest partner of each text joins groups of copies.  Where that pair proved too different, the
    # closest one mostly does not.  All pairs are then compared only between what is still apart.
    for partners in ("smallest", "closest", "all"):
        grouped = found.select("content", "n", "bitmap").join(
            joined.withColumnRenamed("node", "content"), "content", "left").withColumn(
            "component", F.coalesce("component", "content"))
        placed = members.join(grouped.select("content", "component"), "content")
        apart = placed.groupBy("tile").agg(F.min("component").alias("low"), F.max("component").alias("high")) \
            .where("low < high").select("tile")
        fitting = stored(_tiles(members.join(apart, "tile").join(grouped, "content"), percent, partners), "fitting")
        if fitting.isEmpty():
            break
        # Components only grow, so a tile without a candidate now will never have one.
        members = members.join(fitting.select("tile").distinct(), "tile", "left_semi")
        pairs = stored(_chosen(fitting, partners), "candidates")
        links = stored(links.union(verified(contents, pairs, percent)), "links")
        joined = components(links)

    # From texts to keys: the smallest key of each component.
    placed = rows.select("key", "content").join(
        found.select("content", "n").join(joined.withColumnRenamed("node", "content"), "content", "left").select(
            "content", "n", F.coalesce("component", "content").alias("component")), "content")
    placed = stored(placed, "placed")
    least = placed.where("n > 0").groupBy("component").agg(F.min("key").alias("least"))
    return placed.join(least, "component", "left").select(
        F.col("key").alias(key), F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("least")).otherwise(F.col("key")).alias("component_id"))


def one_of_each(spark: SparkSession, texts: DataFrame) -> DataFrame:
    """One row of ``texts`` for each component: the one with the smallest ``doc_id``, or any if all are null.

    Rows are told apart by a number of their own, so repeated or missing ids neither keep nor drop more.
    """
    rows = stored(texts.select(F.struct(*texts.columns).alias("document"),
                               F.monotonically_increasing_id().alias("number")), "numbered")
    found = similar_texts(spark, rows.select("number", "document.text"), key="number")
    first = found.join(rows.select("number", "document.doc_id"), "number").groupBy("component_id").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "number")).alias("first"))
    return rows.join(first.select("first.number"), "number", "left_semi").select("document.*")


def document_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents that share at least 80 percent of their word 5-grams."""
    return similar_texts(spark, read_table(spark, folder, "documents"))
