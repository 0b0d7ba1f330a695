"""Toxicity scores from a bidirectional recurrent network with attention.

A word enters the network as the sum of learned vectors for the word itself and for
its sequences of four characters, so unseen forms of a known stem are recognised.
Overlapping windows of words pass through gated recurrent units in both directions;
attention weighs their states, and the pooled state gives the window's score.  A text
is as toxic as its worst window.

The network is trained in numpy on a bounded sample of labelled texts.  Labels belong
to whole texts, so after a first round each toxic text teaches by the windows that
score highest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilog.llm import arrays
from vigilog.llm.tables import read_table

#: Words in a window, and words from one window's start to the next.
WINDOW = 32
STRIDE = 24
#: Vectors for words and as many for character sequences; what is learned is found by hash.
BUCKETS = 1 << 14
GRAM = 4
INPUTS = 16
STATES = 8
#: Labelled texts that a network is trained on, about this many, a quarter of them toxic if there are so many.
SAMPLE = 4_000
STEPS = 500
#: Words whose gates a task remembers.
REMEMBERED = 300_000
#: Labelled texts of more bytes than this are scored but not learned from.
LONGEST = 20_000
#: Windows that pass through the network together.
BATCH = 2_048
#: Score from which on a text counts as toxic.
TOXIC = 0.7

#: Bytes of words: letters, digits and everything beyond ASCII.
WORD = np.zeros(256, bool)
WORD[48:58] = WORD[65:91] = WORD[97:123] = WORD[128:] = True


def text_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased bytes, starts and ends of the words, and n + 1 word offsets per text."""
    data = arrays.LOWER[data]
    return data, *arrays.words(data, offsets, WORD)


def parts(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """How many vectors make up each word, and their numbers end to end."""
    marked = np.frombuffer(b"<" + b"><".join(words) + b">" + bytes(GRAM), np.uint8)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 2
    starts = np.cumsum(lengths) - lengths
    grams = np.maximum(lengths - GRAM + 1, 1)
    counts = grams + 1
    codes = np.zeros(len(marked) - GRAM, np.uint32)
    for k in range(GRAM):
        codes = (codes ^ marked[k:len(codes) + k]) * np.uint32(16777619)
    codes = (codes ^ codes >> np.uint32(15)) % np.uint32(BUCKETS) + np.uint32(BUCKETS)
    found = np.empty(int(counts.sum()), np.int64)
    first = np.cumsum(counts) - counts
    found[first] = (arrays.span_hashes(marked, starts, starts + lengths) % np.uint64(BUCKETS)).astype(np.int64)
    found[arrays.ragged(first + 1, grams)] = codes[arrays.ragged(starts, grams)]
    return counts, found


def windows(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The text, first word (within the text) and length of every window over texts of ``counts`` words."""
    numbers = np.where(counts > 0, np.maximum(-(-(counts - WINDOW) // STRIDE), 0) + 1, 0)
    text = np.repeat(np.arange(len(counts)), numbers)
    first = (np.arange(len(text)) - np.repeat(np.cumsum(numbers) - numbers, numbers)) * STRIDE
    return text, first, np.minimum(counts[text] - first, WINDOW)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Network:
    """Word vectors, two recurrent layers (forwards, backwards), attention and a logistic output."""

    def __init__(self, seed: int = 5) -> None:
        rng = np.random.default_rng(seed)
        normal = lambda scale, *shape: rng.normal(0, scale, shape).astype(np.float32)
        self.vectors = normal(0.1, 2 * BUCKETS, INPUTS)
        self.gates = normal(0.3, INPUTS, 2 * 3 * STATES)  # for each direction: update, reset, candidate
        self.offset = np.zeros(2 * 3 * STATES, np.float32)
        self.recur = normal(0.3, 2, STATES, 3 * STATES)
        self.attention = normal(0.3, 2 * STATES)
        self.output = normal(0.3, 2 * STATES)
        self.bias = np.zeros(1, np.float32)
        self.base = 0.0  # the score of a text without words

    def word_gates(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """What each word adds to the gates, as rows; for use in a cache."""
        counts, found = parts(words)
        return np.ones(len(words), np.int64), self.inputs(counts, found) @ self.gates + self.offset

    def inputs(self, counts: np.ndarray, found: np.ndarray) -> np.ndarray:
        summed = np.add.reduceat(self.vectors[found], np.cumsum(counts) - counts)
        return summed / np.sqrt(counts, dtype=np.float32)[:, None]

    def forward(self, gates: np.ndarray, lengths: np.ndarray, keep: bool = False) -> tuple:
        """Scores (log odds) of windows given ``gates`` (word, window, direction and gate), and what led to them."""
        steps, count = gates.shape[:2]
        gates = gates.reshape(steps, count, 2, 3 * STATES)
        state = np.zeros((2, count, STATES), np.float32)
        states = np.zeros((steps, count, 2, STATES), np.float32)
        trace = []
        for step in range(steps):
            back = steps - 1 - step
            # Backwards, the words after a window's end come first; they leave the state at zero.
            inside = np.stack([step < lengths, back < lengths])[:, :, None]
            given = np.stack([gates[step, :, 0], gates[back, :, 1]])
            held = state @ self.recur
            switch = sigmoid(given[..., :2 * STATES] + held[..., :2 * STATES])
            update, reset = switch[..., :STATES], switch[..., STATES:]
            candidate = np.tanh(given[..., 2 * STATES:] + reset * held[..., 2 * STATES:])
            new = np.where(inside, candidate + update * (state - candidate), state)
            if keep:
                trace.append((state, update, reset, candidate, held[..., 2 * STATES:], inside))
            state = new
            states[step, :, 0], states[back, :, 1] = new
        states = states.reshape(steps, count, 2 * STATES)
        weight = states @ self.attention
        weight[np.arange(steps)[:, None] >= lengths] = -np.inf
        weight = np.exp(weight - weight.max(0))
        weight /= weight.sum(0)
        pooled = np.einsum("tn,tns->ns", weight, states)
        return pooled @ self.output + self.bias[0], (states, weight, pooled, trace)

    def slopes(self, gates: np.ndarray, lengths: np.ndarray, labels: np.ndarray,
               weights: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Slopes of the cross entropy for the gates and for all values but the word vectors."""
        score, (states, weight, pooled, trace) = self.forward(gates, lengths, keep=True)
        steps, count = gates.shape[:2]
        error = ((sigmoid(score) - labels) * weights / count).astype(np.float32)
        d_pooled = error[:, None] * self.output
        d_weight = np.einsum("ns,tns->tn", d_pooled, states)
        d_weight = weight * (d_weight - (weight * d_weight).sum(0))
        d_states = weight[:, :, None] * d_pooled + d_weight[:, :, None] * self.attention
        d_attention = np.einsum("tn,tns->s", d_weight, states)
        d_states = d_states.reshape(steps, count, 2, STATES)
        d_gates = np.zeros((steps, count, 2, 3 * STATES), np.float32)
        d_recur, d_state = np.zeros_like(self.recur), np.zeros((2, count, STATES), np.float32)
        for step in range(steps - 1, -1, -1):
            back = steps - 1 - step
            state, update, reset, candidate, held, inside = trace[step]
            d_new = d_state + np.stack([d_states[step, :, 0], d_states[back, :, 1]])
            flow = np.where(inside, d_new, 0)
            d_candidate = flow * (1 - update) * (1 - candidate ** 2)
            d_update = flow * (state - candidate) * update * (1 - update)
            d_reset = d_candidate * held * reset * (1 - reset)
            d_given = np.concatenate([d_update, d_reset, d_candidate], 2)
            d_held = np.concatenate([d_update, d_reset, d_candidate * reset], 2)
            d_gates[step, :, 0], d_gates[back, :, 1] = d_given
            d_recur += state.transpose(0, 2, 1) @ d_held
            d_state = np.where(inside, flow * update, d_new) + d_held @ self.recur.transpose(0, 2, 1)
        return d_gates.reshape(steps, count, -1), [
            d_recur, d_attention, pooled.T @ error, error.sum(keepdims=True)]


    def cache(self) -> arrays.SpanCache:
        return arrays.SpanCache(self.word_gates, REMEMBERED)

    def predict(self, column: pa.Array, cache: arrays.SpanCache) -> np.ndarray:
        """The toxicity of each text, from all of it."""
        data, offsets = arrays.flat_texts(column)
        highest = np.full(len(column), np.log(self.base / (1 - self.base)))
        for first, last in arrays.blocks(offsets):
            low = offsets[first]
            part, starts, ends, per_text = text_words(data[low:offsets[last]], offsets[first:last + 1] - low)
            if not len(starts):
                continue
            words = cache.slots(part, starts, ends)
            text, begin, lengths = windows(np.diff(per_text))
            begin += per_text[text]
            text += first
            highest[text] = -np.inf
            for k in range(0, len(text), BATCH):
                rows = slice(k, k + BATCH)
                at = np.minimum(begin[rows] + np.arange(WINDOW)[:, None], len(words) - 1)
                np.maximum.at(highest, text[rows], self.forward(cache.values[words[at]], lengths[rows])[0])
        return sigmoid(highest)


class Adam:
    """Steps that are scaled by running means of the slopes and of their squares."""

    def __init__(self, values: list[np.ndarray], rate: float) -> None:
        self.values, self.rate, self.steps = values, rate, 0
        self.means, self.squares = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]

    def step(self, slopes: list[np.ndarray]) -> None:
        self.steps += 1
        rate = self.rate * np.sqrt(1 - 0.999 ** self.steps) / (1 - 0.9 ** self.steps)
        for value, slope, mean, square in zip(self.values, slopes, self.means, self.squares):
            mean += 0.1 * (slope - mean)
            square += 0.001 * (slope * slope - square)
            value -= (rate * mean / (np.sqrt(square) + 1e-8)).astype(np.float32)


class Sample:
    """Labelled texts as numbered words and windows."""

    def __init__(self, texts: pa.Array) -> None:
        data, offsets = arrays.flat_texts(texts)
        data, starts, ends, per_text = text_words(data, offsets)
        cache = arrays.SpanCache(parts, limit=1 << 62)
        self.words = cache.slots(data, starts, ends) if len(starts) else np.empty(0, np.int64)
        self.offsets, self.parts = cache.offsets, cache.values
        self.text, first, self.lengths = windows(np.diff(per_text))
        self.first = per_text[self.text] + first

    def window_words(self, rows: np.ndarray) -> np.ndarray:
        """The word numbers of some windows, one column for each; those after its end are any."""
        at = np.minimum(self.first[rows] + np.arange(WINDOW)[:, None], len(self.words) - 1)
        return self.words[at]

    def inputs(self, network: Network, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        counts = self.offsets[words + 1] - self.offsets[words]
        found = self.parts[arrays.ragged(self.offsets[words], counts)]
        return network.inputs(counts, found), counts, found

    def scores(self, network: Network) -> np.ndarray:
        """Log odds of all windows."""
        gates = self.inputs(network, np.arange(len(self.offsets) - 1))[0] @ network.gates + network.offset
        return np.concatenate([network.forward(
            gates[self.window_words(rows)], self.lengths[rows])[0]
            for rows in np.array_split(np.arange(len(self.text)), len(self.text) // BATCH + 1)])


def train(texts: pa.Array, labels: np.ndarray, steps: int = STEPS, size: int = 128, rate: float = 0.01,
          seed: int = 9) -> Network:
    """A network fitted on ``texts`` with ``labels`` 0 and 1, in about ``steps`` steps.

    In a first tenth of them all windows of toxic texts count as toxic.  From then on each text teaches by
    its highest window; for texts that are not toxic, the next highest one and a random one join it.
    """
    network, sample, rng = Network(), Sample(texts), np.random.default_rng(seed)
    network.base = float((labels.sum() + 0.5) / (len(labels) + 1))
    if not len(sample.text):
        return network
    toxic = labels[sample.text] > 0
    adam = Adam([network.vectors, network.gates, network.offset, network.recur, network.attention, network.output,
                 network.bias], rate)
    while adam.steps < steps:
        if adam.steps < steps // 10:
            rows = [rng.permutation(np.flatnonzero(x))[:size * steps // 20] for x in (toxic, ~toxic)]
        else:
            order = np.lexsort([-sample.scores(network), sample.text])
            first = np.diff(sample.text[order], prepend=-1) > 0
            second = ~first & np.append(False, first[:-1])
            clean = np.flatnonzero(~toxic)
            rows = [order[first], order[second & ~toxic[order]], rng.permutation(clean)[:first.sum()]]
        rows = rng.permutation(np.concatenate(rows))
        share = toxic[rows].mean().clip(0.01, 0.99)
        for part in np.array_split(rows, -(-len(rows) // size)):
            words, place = np.unique(sample.window_words(part), return_inverse=True)
            inputs, counts, found = sample.inputs(network, words)
            gates = (inputs @ network.gates + network.offset)[place.reshape(WINDOW, -1)]
            d_gates, rest = network.slopes(gates, sample.lengths[part], toxic[part].astype(np.float32),
                                           np.where(toxic[part], 0.5 / share, 0.5 / (1 - share)))
            by_word = np.zeros((len(words), d_gates.shape[2]), np.float32)
            np.add.at(by_word, place.ravel(), d_gates.reshape(-1, d_gates.shape[2]))
            d_inputs = by_word @ network.gates.T / np.sqrt(counts, dtype=np.float32)[:, None]
            d_vectors = np.zeros_like(network.vectors)
            np.add.at(d_vectors, found, np.repeat(d_inputs, counts, 0))
            adam.step([d_vectors, inputs.T @ by_word, by_word.sum(0), *rest])
    return network


def train_network(texts: DataFrame, labels: DataFrame, sample: int = SAMPLE, key: str = "doc_id", text: str = "text",
                  label: str = "toxic", longest: int = LONGEST) -> Network:
    """A network fitted on ``texts`` with a label of 0 or 1 in ``labels``, both with ``key``.

    About ``sample`` labels are drawn by a hash of ``key``, a quarter of them toxic if there are so many;
    only their texts are fetched.  Null texts and those of more than ``longest`` bytes are left out.
    Without any row to learn from, every text scores 0.5.
    """
    rows = labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("label")).where(F.col("label").isin(0, 1))
    counts = {x["label"]: x["count"] for x in rows.groupBy("label").count().collect()}
    toxic = min(counts.get(1, 0), sample // 4)
    share = lambda label, wanted: max(1, counts.get(label, 0) // max(wanted, 1))
    drawn = rows.where(F.pmod(F.xxhash64("key"), F.when(F.col("label") == 1, share(1, toxic)).otherwise(
        share(0, sample - toxic))) == 0)
    drawn = F.broadcast(drawn)  # about ``sample`` rows of a key and a label
    drawn = texts.select(F.col(key).alias("key"), F.col(text).alias("text")).where(
        F.octet_length("text") <= longest).join(drawn, "key").select("label", "text").toPandas().sort_values(["label", "text"])
    return train(pa.array(drawn["text"], pa.string()), drawn["label"].to_numpy(np.int64))


def with_toxicity(texts: DataFrame, network: Network, text: str = "text") -> DataFrame:
    """``texts`` with ``score``: how likely each is toxic, from 0 to 1.

    A text without words (null, empty or only signs) has the share of toxic texts among those the
    network learned from.  A column named ``score`` is replaced, others pass through.  Each task
    handles its own rows, so nothing is shuffled; an empty table stays empty.
    """
    rest = texts.drop("score")
    schema = rest.select("*", F.lit(0.0).alias("score")).schema
    place = rest.columns.index(text)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = network.cache()
        for batch in batches:
            scores = pa.array(network.predict(batch.column(place), cache).astype(np.float64))
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], schema.names)

    return rest.mapInArrow(score, schema)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, scored by a network that a third of them never trained."""
    documents = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    network = train_network(documents, read_table(spark, folder, "labels").where(~held_out))
    found = with_toxicity(documents.select("doc_id", "text"), network)
    return found.select("doc_id", held_out.alias("held_out"), "score",
                        (F.col("score") >= TOXIC).cast("int").alias("predicted"))
