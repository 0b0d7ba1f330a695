"""Language identification by a small convolutional network over bytes.

Texts are cut into fixed-length windows.  Filters of two, three and four bytes
slide over a window, each keeps its greatest response, and a softmax layer turns
these into one probability for each language.  A document's prediction weighs all
its windows by the letters in them.

The network learns from every labelled text.  Its first steps are taken on a few of
them; from there each part of all texts trains a network of its own, and the mean of
these is the result.  It is applied to Arrow batches of whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from copy import deepcopy

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilog.llm import arrays
from vigilog.llm.tables import read_table

UNDETERMINED = "und"
WINDOW = 512
#: Successive windows share this many bytes, so that no filter misses a place.
OVERLAP = 3
WIDTHS = (2, 3, 4)
FILTERS = 12
SYMBOLS = 64
#: Labelled texts that the first steps are taken on, about this many, in equal parts for each language.
SAMPLE = 4_000
#: Texts that one network of many learns from, about.
TOGETHER = 8_000
#: Texts that each language has at least, if there are so many, however many languages there are.
LEAST = 40
#: Texts of fewer characters than this are not rejected for the order of their letters.
SHORT = 200
#: Proper texts that must show how much doubt they raise before any text is rejected.
HELD_OUT = 50
#: Windows convolved together.
BATCH = 64
#: Windows that are shuffled together when all texts are learned from.
WINDOWS = 2_048

#: Letters 1 to 26 without case, high bytes by their low five bits, the rest 0.
SYMBOL = np.zeros(256, np.uint8)
SYMBOL[97:123] = SYMBOL[65:91] = np.arange(1, 27)
SYMBOL[128:] = 32 + np.arange(128) % 32


def windows(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start of every text's windows, and the text that each belongs to."""
    sizes = np.diff(offsets)
    step = WINDOW - OVERLAP
    counts = np.where(sizes > 0, np.maximum(-(-(sizes - OVERLAP) // step), 1), 0)
    owner = np.repeat(np.arange(len(sizes)), counts)
    return offsets[owner] + (np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)) * step, owner


def window_symbols(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Windows as rows of symbols, padded with 0 from the end of their text."""
    at = starts[:, None] + np.arange(WINDOW)
    symbols = SYMBOL[data[np.minimum(at, len(data) - 1)]]
    symbols[at >= ends[:, None]] = 0
    return symbols


class Network:
    """Filters, pooling and softmax; ``languages`` name the outputs."""

    def __init__(self, languages: list[str], seed: int = 7) -> None:
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.doubt = 0.0  # a text is of no language only if that is more probable than this
        self.filters = [rng.normal(0, 0.3, (w, SYMBOLS, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.bias = np.zeros(FILTERS * len(WIDTHS), np.float32)
        self.dense = rng.normal(0, 0.1, (FILTERS * len(WIDTHS), len(languages))).astype(np.float32)
        self.offset = np.zeros(len(languages), np.float32)
        self._steps = 0
        self._means, self._squares = ([np.zeros_like(v) for v in self._values()] for _ in range(2))

    def _values(self) -> list[np.ndarray]:
        """The arrays that are learned."""
        return [*self.filters, self.bias, self.dense, self.offset]

    def learned(self) -> np.ndarray:
        """All that was learned, as one row of numbers."""
        return np.concatenate([v.ravel() for v in self._values()])

    def take(self, learned: np.ndarray) -> None:
        """Replace what was learned by such a row."""
        values = self._values()
        for v, part in zip(values, np.split(learned, np.cumsum([v.size for v in values])[:-1])):
            v[...] = part.reshape(v.shape)

    def _tables(self) -> tuple[np.ndarray, np.ndarray]:
        """Responses by byte pair: of all filters to their first pair, of the wider ones to what follows."""
        two, three, four = self.filters
        pair = lambda a, b: (a[:, None] + b[None, :]).reshape(SYMBOLS * SYMBOLS, FILTERS)
        first = np.concatenate([pair(x[0], x[1]) for x in self.filters], 1)
        then = np.concatenate([pair(three[2], np.zeros_like(three[2])), pair(four[2], four[3])], 1)
        return first, then

    def pool(self, symbols: np.ndarray, tables: tuple[np.ndarray, np.ndarray],
             where: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
        """Each filter's greatest response in each window and, if asked for, its place."""
        first, then = tables
        pairs = symbols[:, :-1].astype(np.intp) * SYMBOLS + symbols[:, 1:]
        found = first.take(pairs[:, :-2], axis=0, mode="clip")
        found[:, :, FILTERS:] += then.take(pairs[:, 2:], axis=0, mode="clip")
        return found.max(1), found.argmax(1) if where else None

    def probabilities(self, pooled: np.ndarray) -> np.ndarray:
        scores = np.maximum(pooled + self.bias, 0) @ self.dense + self.offset
        scores = np.exp(scores - scores.max(1, keepdims=True))
        return scores / scores.sum(1, keepdims=True)

    def train(self, symbols: np.ndarray, labels: np.ndarray, epochs: int = 12, rate: float = 0.004,
              seed: int = 11, weights: np.ndarray | None = None) -> None:
        """Adam steps on the cross entropy, which go on from those of earlier calls.

        Without ``weights`` for the languages, these weigh alike however often they occur here.
        """
        rng = np.random.default_rng(seed)
        if weights is None:
            weights = len(labels) / np.maximum(np.bincount(labels, minlength=len(self.languages)), 1) / len(self.languages)
        weight = weights.astype(np.float32)[labels]
        columns = np.arange(FILTERS)
        for _ in range(epochs):
            order = rng.permutation(len(labels))
            for begin in range(0, len(order), BATCH):
                rows = order[begin:begin + BATCH]
                pooled, place = self.pool(symbols[rows], self._tables(), where=True)
                active = np.maximum(pooled + self.bias, 0)
                error = self.probabilities(pooled)
                error[np.arange(len(rows)), labels[rows]] -= 1
                error *= weight[rows][:, None] / len(rows)
                back = (error @ self.dense.T) * (active > 0)
                slopes = []
                for k, width in enumerate(WIDTHS):
                    slope = np.zeros_like(self.filters[k])
                    mine = slice(k * FILTERS, (k + 1) * FILTERS)
                    for shift in range(width):
                        seen = symbols[rows[:, None], place[:, mine] + shift]
                        np.add.at(slope[shift], (seen, columns), back[:, mine])
                    slopes.append(slope)
                self._steps += 1
                for v, g, m, s in zip(self._values(), [*slopes, back.sum(0), active.T @ error, error.sum(0)],
                                      self._means, self._squares):
                    m += 0.1 * (g - m)
                    s += 0.001 * (g * g - s)
                    v -= rate * (m / (1 - 0.9 ** self._steps)) / (np.sqrt(s / (1 - 0.999 ** self._steps)) + 1e-8)

    def chances(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The probability of each language for each text, from all of it, and whether the text has a letter."""
        data, offsets = arrays.flat_texts(column)
        tables = self._tables()
        votes = np.zeros((len(column), len(self.languages)))
        letters, latin = np.zeros(len(column)), np.zeros(len(column), bool)
        starts, owner = windows(offsets)
        for begin in range(0, len(owner), BATCH):
            texts = owner[begin:begin + BATCH]
            part = window_symbols(data, starts[begin:begin + BATCH], offsets[texts + 1])
            weight = (part > 0).sum(1)
            chances = self.probabilities(self.pool(part, tables)[0])
            np.add.at(votes, texts, np.log(chances + 1e-9) * weight[:, None])
            np.add.at(letters, texts, weight)
            latin[texts[((part > 0) & (part < 32)).any(1)]] = True
        votes = np.exp((votes - votes.max(1, keepdims=True)) / np.maximum(letters, 1)[:, None])
        votes /= votes.sum(1, keepdims=True)
        for k in np.flatnonzero(~latin & (letters > 0)).tolist():
            latin[k] = any(map(str.isalpha, column[k].as_py()))
        return votes, latin

    def predict(self, column: pa.Array) -> tuple[list[str], np.ndarray]:
        """The language of each text and its probability."""
        votes, lettered = self.chances(column)
        if self.languages[-1] == UNDETERMINED:
            votes[votes[:, -1] <= self.doubt, -1] = 0
        best = votes.argmax(1)
        names = [self.languages[k] if some else UNDETERMINED for k, some in zip(best, lettered)]
        return names, votes[np.arange(len(best)), best] * lettered


def first_steps(network: Network, drawn: pd.DataFrame, languages: list[str], per_text: int, rejects: bool) -> None:
    """Train a new network on a few texts, with at most ``per_text`` random windows of each."""
    data, offsets = arrays.flat_texts(pa.array(drawn["text"], pa.string()))
    starts, owner = windows(offsets)
    if not len(owner):
        return
    symbols = np.concatenate([window_symbols(data, starts[k:k + BATCH], offsets[owner[k:k + BATCH] + 1])
                              for k in range(0, len(owner), BATCH)])
    letters = (symbols > 0).sum(1)
    labels = np.searchsorted(languages, drawn["label"].to_numpy())[owner]
    long = letters > 20
    other = ~np.isin(labels, labels[long]) & (letters > 0)
    rng = np.random.default_rng(3)
    order = rng.permutation(np.flatnonzero(long | other))
    rank = np.empty(len(order), np.int64)  # of each window among those of its text
    by_text = np.argsort(owner[order], kind="stable")
    sizes = np.bincount(owner[order])
    rank[by_text] = np.arange(len(order)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    order = order[rank < per_text]
    if len(order):
        network.train(*with_noise(symbols[order], labels[order], len(languages), rng) if rejects
                      else (symbols[order], labels[order]))


def with_noise(symbols: np.ndarray, labels: np.ndarray, languages: int,
               rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Windows and, as one more language, some of them with their bytes shuffled."""
    noise = rng.permutation(len(symbols))[:len(symbols) // languages]
    return (np.concatenate([symbols, rng.permuted(symbols[noise], axis=1)]),
            np.concatenate([labels, np.full(len(noise), languages)]))


def learn_from_all(network: Network, labelled: DataFrame, counts: dict[str, int], rejects: bool) -> None:
    """Train ``network`` further on every window with a letter of all ``labelled`` rows (``text, label, place``).

    Rows are dealt by the hash ``place``, so each part has texts of all kinds however the table is
    ordered.  Each part goes on from the same network; the mean of what they learned, weighed by
    their windows, replaces it.
    """
    languages, total = sorted(counts), sum(counts.values())
    weights = np.array([total / counts[x] / len(languages) for x in languages] + [1.0] * rejects)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mine, seen, rng = deepcopy(network), 0, np.random.default_rng(5)
        for batch in batches:
            data, offsets = arrays.flat_texts(batch.column(0))
            label = np.searchsorted(languages, batch.column(1).to_pylist())
            starts, owner = windows(offsets)
            for begin in range(0, len(owner), WINDOWS):
                texts = owner[begin:begin + WINDOWS]
                symbols = window_symbols(data, starts[begin:begin + WINDOWS], offsets[texts + 1])
                some = symbols.any(1)
                symbols, labels = symbols[some], label[texts[some]]
                seen += len(symbols)
                if rejects:
                    symbols, labels = with_noise(symbols, labels, len(languages), rng)
                mine.train(symbols, labels, epochs=1, weights=weights)
        if seen:
            learned = mine.learned().astype(np.float64)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(learned))), pa.array(learned * seen),
                                              pa.array(np.full(len(learned), seen))], ["number", "value", "seen"])

    parts = labelled.repartition(-(-total // TOGETHER), "place").sortWithinPartitions("place", "text", "label")
    found = parts.select("text", "label").mapInArrow(learn, "number long, value double, seen long").groupBy("number").agg(
        (F.sum("value") / F.sum("seen")).alias("value")).toPandas().sort_values("number")
    if len(found):
        network.take(found["value"].to_numpy())


def greatest_doubt(network: Network, texts: DataFrame) -> tuple[float, int]:
    """How probable it seems at most that one of the proper ``texts`` is of no language, and their number."""
    def doubts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(network.chances(batch.column(0))[0][:, -1])], ["doubt"])

    found = texts.select("text").mapInArrow(doubts, "doubt double").agg(F.max("doubt"), F.count("*")).first()
    return found[0] or 0.0, found[1]


def train_network(texts: DataFrame, sample: int = SAMPLE, key: str = "doc_id", text: str = "text",
                  label: str = "lang", per_text: int = 3, rejects: bool = False, short: int = SHORT) -> Network:
    """A network fitted on all labelled rows.

    The first steps are taken on about ``sample`` of them, drawn by a hash: the same part of each
    language, or all its rows if it has fewer, with at most ``per_text`` random windows of a text.
    From there the network learns from every window of every labelled text.  Rows with a null text,
    label or key are not learned from.  Without any labelled row the network knows no language and
    every prediction is undetermined.

    With ``rejects`` the network also learns what is no language, from windows whose bytes are
    shuffled, and predicts ``und`` for such texts.  A fifth of the rows are held out to see how much
    doubt a proper text of ``short`` characters or more can raise; only greater doubt rejects one.
    With fewer than ``HELD_OUT`` of them nothing is rejected.
    """
    labelled = texts.where(F.col(text).isNotNull() & F.col(label).isNotNull() & F.col(key).isNotNull())
    labelled = labelled.select(F.col(text).alias("text"), F.col(label).alias("label"),
                               F.xxhash64(key, text).alias("place"), (F.pmod(F.hash(key, text), F.lit(5)) == 0).alias("fifth"))
    counts = {x["label"]: x["count"] for x in labelled.groupBy("label").count().collect()}  # one row for each language
    languages = sorted(counts)
    network = Network(languages + [UNDETERMINED] * (rejects and len(languages) > 0))
    if not languages:
        return network
    learned = labelled.where(~F.col("fifth")) if rejects else labelled
    part = max(sample // len(counts), LEAST)
    shares = texts.sparkSession.createDataFrame(
        [(x, max(1, count // part)) for x, count in counts.items()], "label string, share long")
    drawn = learned.join(F.broadcast(shares), "label").where(F.pmod("place", "share") == 0).select(
        "text", "label").toPandas().sort_values(["label", "text"])
    first_steps(network, drawn, languages, per_text, rejects)
    learn_from_all(network, learned, counts, rejects)
    if rejects:
        doubt, held_out = greatest_doubt(network, labelled.where(F.col("fifth") & (F.char_length("text") >= short)))
        network.doubt = doubt if held_out >= HELD_OUT else 1.0
    return network


def with_language(texts: DataFrame, network: Network, text: str = "text") -> DataFrame:
    """``texts`` with ``lang_pred`` and its probability ``score``.

    A null text, or one without a letter, is ``und`` with score 0.  Columns of these names are
    replaced, others pass through.  Each task handles its own rows, so nothing is shuffled.
    """
    rest = texts.drop("lang_pred", "score")
    schema = rest.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    place = rest.columns.index(text)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if network.languages:
                names, scores = network.predict(batch.column(place))
            else:
                names, scores = [UNDETERMINED] * batch.num_rows, np.zeros(batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())], schema.names)

    return rest.mapInArrow(predict, schema)


def identified(texts: DataFrame, short: int = SHORT) -> DataFrame:
    """The rows of ``texts`` that are written in some language, learned from the labelled ones among them.

    Rejected are texts without a letter (null and empty ones too) and those that look to the network
    like letters in random order.  Texts of fewer than ``short`` characters are too short for that
    and stay if they have a letter, as do all with a letter where no row has a label.  Repeated rows
    are judged alike; an empty table stays empty.
    """
    network = train_network(texts, rejects=True, short=short)
    lettered = F.col("text").rlike(r"\p{L}")
    if not network.languages:
        return texts.where(lettered)
    found = with_language(texts, network)
    return found.where((F.col("lang_pred") != UNDETERMINED) | (F.char_length("text") < short) & lettered).select(*texts.columns)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, predicted by a network that a fifth of them never trained."""
    documents = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    network = train_network(documents.where(~held_out))
    found = with_language(documents.select("doc_id", "text"), network)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
