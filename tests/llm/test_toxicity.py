"""The toxicity network: exact slopes, held-out texts and odd rows.  All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from vigilog.llm import toxicity
from vigilog.llm.toxicity import Network, Sample, train_network, with_toxicity


def invented(rng: random.Random, toxic: bool) -> str:
    """Invented words; a toxic text has some with the stem ``grumf``."""
    words = ["".join(rng.choices(["la", "ne", "to", "mi", "sur", "ka"], k=rng.randint(1, 4))) for _ in range(60)]
    for _ in range(3 if toxic else 0):
        words[rng.randrange(60)] = "grumf" + "".join(rng.choices("aeiou", k=3))
    return " ".join(words)


def test_slopes_equal_small_changes():
    network, rng = Network(), np.random.default_rng(1)
    gates = rng.normal(0, 1, (5, 3, 6 * toxicity.STATES)).astype(np.float32)
    lengths, labels, weights = np.array([5, 2, 1]), np.array([1, 0, 1], np.float32), np.ones(3, np.float32)

    def loss() -> float:
        score = network.forward(gates, lengths)[0].astype(np.float64)
        return float(np.mean(np.logaddexp(0, score) - labels * score))

    d_gates, rest = network.slopes(gates, lengths, labels, weights)
    for value, slope in [(gates, d_gates), *zip([network.recur, network.attention, network.output, network.bias], rest)]:
        for _ in range(20):
            at = tuple(rng.integers(0, n) for n in value.shape)
            before, step = value[at], 0.01
            value[at] = before + step
            higher = loss()
            value[at] = before - step
            change = (higher - loss()) / (2 * step)
            value[at] = before
            assert change == pytest.approx(float(slope[at]), abs=2e-4)


def test_windows_cover_every_word():
    text, first, lengths = toxicity.windows(np.array([0, 1, 32, 33, 57]))
    assert text.tolist() == [1, 2, 3, 3, 4, 4, 4]
    assert first.tolist() == [0, 0, 0, 24, 0, 24, 48] and lengths.tolist() == [1, 32, 32, 9, 32, 32, 9]


def test_held_out_texts_and_odd_rows(spark):
    rng = random.Random(3)
    rows = [(k, invented(rng, k % 4 == 0), int(k % 4 == 0)) for k in range(600)]
    table = spark.createDataFrame([*rows, (None, None, 1), (601, "la", None)], "doc_id long, text string, toxic int")
    network = train_network(table, table)
    odd = [(-1, None), (-2, ""), (-3, "%%% ..."), (-4, "mi " * 200_000 + "Grumfoua!"), (-4, "la ne to")]
    fresh = [(k, invented(rng, k % 2 == 0)) for k in range(200)]
    texts = spark.createDataFrame([*odd, *fresh], "doc_id long, text string").selectExpr("*", "'x' as score", "1 as label")
    found = with_toxicity(texts, network)
    assert found.columns == ["doc_id", "text", "label", "score"]
    found = found.collect()
    right = [(x.score >= toxicity.TOXIC) == (x.doc_id % 2 == 0) for x in found if x.doc_id >= 0]
    assert np.mean(right) > 0.95
    assert {round(x.score, 6) for x in found if x.doc_id in (-1, -2, -3)} == {round(network.base, 6)}
    assert max(x.score for x in found if x.doc_id == -4) > toxicity.TOXIC


def test_nothing_to_learn_or_score(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, toxic int")
    network = train_network(empty, empty)
    assert with_toxicity(empty, network).count() == 0
    assert network.predict(pa.array(["a", None]), network.cache()).tolist()[1] == 0.5
    assert len(Sample(pa.array([""])).text) == 0
