"""How much memory the scan of a batch of texts takes.  All texts are made up for the test."""

from __future__ import annotations

import random
import tracemalloc

import pyarrow as pa

from vigilog.llm import similar_texts


def test_shingles_of_many_texts_take_little_memory():
    rng = random.Random(1)
    column = pa.array([" ".join(rng.choices(["ka", "tomi", "schu", "under"], k=1_000)) for _ in range(1_200)])
    tracemalloc.start()
    try:
        assert sum(1 for _ in similar_texts.shingle_sets(column)) == len(column)
        assert tracemalloc.get_traced_memory()[1] < 40 << 20
    finally:
        tracemalloc.stop()
