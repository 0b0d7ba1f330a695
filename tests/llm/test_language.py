"""What the language stage keeps, and what a network learns from.  All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from vigilog.llm import language

SYLLABLES = {"xx": ["the", "ing", "and", "ou", "er", "sh"], "yy": ["ção", "lh", "os", "ma", "em", "ri"]}


def invented(rng: random.Random, lang: str, words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(words))


def test_rejects_letters_in_random_order(spark):
    rng = random.Random(2)
    rows = [(k, invented(rng, "xx" if k % 2 else "yy", 80), "xx" if k % 2 else "yy") for k in range(300)]
    rows += [(k, invented(rng, "xx", 80), None) for k in range(300, 330)]
    noise = ["".join(rng.sample(x[1], len(x[1]))) for x in rows[:20]]
    rows += [(1000 + k, x, None) for k, x in enumerate(noise)]
    rows += [(2000, None, None), (2001, "", "xx"), (2002, "123 %%", "xx"), (2003, "qzx", None), (None, "Ω", None)]
    texts = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = [x.doc_id for x in language.identified(texts).collect()]
    assert set(range(330)) <= set(kept)
    assert 2003 in kept and None in kept and not {2000, 2001, 2002} & set(kept)
    assert len([x for x in kept if x and 1000 <= x < 2000]) <= 2
    assert language.identified(texts.limit(0)).count() == 0


def test_language_of_short_texts_only(spark):
    rng = random.Random(4)
    rows = [(k, invented(rng, "xx", 60), "xx") for k in range(100)] + [(k, "ção lhos", "yy") for k in range(100, 140)]
    network = language.train_network(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert network.predict(pa.array(["ção lhos", "the anding ersh"]))[0] == ["yy", "xx"]


def test_one_long_text_like_its_parts():
    network = language.Network(["xx", "yy"])
    rng = random.Random(6)
    text = invented(rng, "xx", 3_000)
    (name, *_), scores = network.predict(pa.array([text, None, "1"]))
    assert name in ("xx", "yy") and scores[1:].tolist() == [0, 0]
    data = np.frombuffer(text.encode(), np.uint8)
    starts, owner = language.windows(np.array([0, len(data)]))
    assert starts[0] == 0 and starts[-1] + language.WINDOW >= len(data) and set(owner) == {0}


def test_learns_from_every_labelled_text(spark):
    # One in 40 texts of yy is written like xx but for one syllable; a few drawn texts would hardly hold any.
    rng = random.Random(8)
    odd = lambda: " ".join(x + "qj" for x in invented(rng, "xx", 60).split())
    rows = [(k, invented(rng, "xx", 60), "xx") if k % 2 else (k, odd() if k % 80 == 0 else invented(rng, "yy", 60), "yy")
            for k in range(8_000)]
    texts = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    network = language.train_network(texts, sample=80)
    names, _ = network.predict(pa.array([odd() for _ in range(50)] + [invented(rng, "xx", 60) for _ in range(50)]))
    assert names[:50].count("yy") >= 48 and names[50:].count("xx") >= 48
