"""The way from documents to packed sequences, on made-up rows."""

from __future__ import annotations

import random

import corpus_pipeline


def _words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(count)]


def test_stages_keep_clean_documents_only(spark, tmp_path):
    first, item = _words(1, 120), _words(2, 15)
    texts = {1: first, 2: [*first[:50], "changed", *first[51:]], 4: [*_words(3, 60), *item, *_words(4, 60)],
             5: _words(5, 90), 6: ["12", "34"]}
    rows = [(k, " ".join(x), "xx") for k, x in texts.items()]
    spark.createDataFrame([*rows, (3, None, None)], "doc_id long, text string, lang string") \
        .write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, " ".join(item)), (2, None)], "item_id long, text string") \
        .write.parquet(str(tmp_path / "benchmark.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {x.doc_id for x in packed.select("doc_id").distinct().collect()} == {1, 5}
