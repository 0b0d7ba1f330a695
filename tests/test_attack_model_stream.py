"""The classifier that learns from landing payloads; all payloads are made up for the tests."""

from __future__ import annotations

import glob
import os
import re
from collections import Counter
from hashlib import md5
from math import log

from vigilog.plans import attacks
from vigilog.sources.tables import SCHEMAS
from vigilog.streaming import classifier

ROWS = [(k, text, label) for k, (text, label) in enumerate([
    ("BTC price", "normal_request"), ("<script>alert(1)</script>", "xss"), ("1 or 1=1 union select", "sql_injection"),
    ("", "normal_request"), ("select your coin", "normal_request"), (None, "xss"), ("what is this", "unknown label"),
    ("or drop table coins", "sql_injection"), ("Zoë_1 asks btc btc", "normal_request"), ("no label", None)] * 4)]


def plain_weights(rows: list[tuple]) -> dict:
    """The weights by their definition, one row after another."""
    known = [x for x in rows if x[2] in ("normal_request", "sql_injection", "sql_injection_attempt", "xss")]
    words = {k: re.findall(r"\w{2,}", (text or "").lower()) for k, text, _ in known}
    train = [x for x in known if int(md5(f"42:{x[0]}".encode()).hexdigest()[:8], 16) % 100 < 80]
    vocabulary, found = {w for x in words.values() for w in x}, {}
    for label in {x[2] for x in train}:
        counts = Counter(w for k, _, c in train if c == label for w in words[k])
        found[label, None] = log(sum(x[2] == label for x in train) / len(train))
        found |= {(label, w): log((counts[w] + 1) / (counts.total() + len(vocabulary))) for w in vocabulary}
    return {k: round(x, 9) for k, x in found.items()}


def test_weights_follow_every_batch_once(spark, tmp_path):
    landing, out, state = (str(tmp_path / x) for x in ("landing", "out", "state"))

    def land(rows: list[tuple]) -> None:
        spark.createDataFrame(rows, SCHEMAS["payload_corpus"]).coalesce(1).write.mode("append").parquet(landing)

    def weights() -> dict:
        classifier.attack_model_stream(spark, landing, out, state, trigger={"availableNow": True}).awaitTermination()
        found = classifier.published_weights(spark, out).collect()
        assert len({(x.label, x.token) for x in found}) == len(found)
        return {(x.label, x.token): round(x.log_weight, 9) for x in found}

    land(ROWS[:7])
    assert weights() == plain_weights(ROWS[:7])
    land(ROWS[7:])
    land(ROWS[5:20])  # repeated rows count each time
    assert weights() == plain_weights([*ROWS, *ROWS[5:20]])
    last = max(glob.glob(os.path.join(state, "commits", "[0-9]*")), key=lambda x: int(os.path.basename(x)))
    os.remove(last)  # as if the job had failed before it noted the batch as done
    os.remove(os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc"))
    assert weights() == plain_weights([*ROWS, *ROWS[5:20]])


def test_batch_fit_equals_the_definition(spark, table_folder):
    found = attacks.attack_model(spark, table_folder({"payload_corpus": ROWS})).collect()
    assert {(x.label, x.token): round(x.log_weight, 9) for x in found} == plain_weights(ROWS)
    assert attacks.attack_model(spark, table_folder({})).isEmpty()
