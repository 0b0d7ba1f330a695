"""Operators against brute-force versions on random input."""

from __future__ import annotations

import random
import urllib.parse

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from vigilog.functions.access import percent_decode
from vigilog.operators.sequence import (day_offsets, running_counts, running_max_before,
                                        sequence_numbers)

PIECES = ["%", "+", "a", " ", "<", "%2", "%E2", "%82", "%AC", "%ED", "%A0", "%80", "%C0",
          "%AF", "%F0", "%9F", "%FF", "%3C", "%25", "%e2", "é", "\n"]


@settings(max_examples=3, deadline=None)
@given(st.lists(st.lists(st.sampled_from(PIECES), max_size=12).map("".join),
                min_size=200, max_size=200))
def test_percent_decode_matches_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, s string")
    got = {r.i: r.d for r in df.select("i", percent_decode(F.col("s")).alias("d")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == urllib.parse.unquote(t, errors="replace"), t


def _random_file_rows(seed: int, files: int = 3, lines: int = 40):
    rnd = random.Random(seed)
    rows = []
    for f in range(files):
        clock = rnd.randrange(86400)
        for n in range(lines):
            if rnd.random() < 0.15:
                continue
            clock = (clock + rnd.choice([5, 60, 3600, 4 * 3600, -3, -20])) % 86400
            rows.append((f, n, clock, rnd.random() < 0.3))
    return rows


def _brute_offsets(rows):
    out, prev, off = {}, {}, {}
    for f, n, c, _flag in sorted(rows):
        if f in prev and prev[f] - c > 43200:
            off[f] = off.get(f, 0) + 1
        prev[f] = c
        out[(f, n)] = off.get(f, 0)
    return out


def test_chunked_day_offsets_equal_a_sequential_walk(spark):
    for seed in range(3):
        rows = _random_file_rows(seed)
        df = spark.createDataFrame(rows, "file_id long, line_no int, clock int, flag boolean")
        for chunk in (1, 3, 7, 1000):
            got = {(r.file_id, r.line_no): r.day_offset for r in
                   day_offsets(df, "clock", chunk_size=chunk).collect()}
            assert got == _brute_offsets(rows)


def test_chunked_running_counts_and_max(spark):
    rows = _random_file_rows(11)
    df = spark.createDataFrame(rows, "file_id long, line_no int, clock int, flag boolean")
    got = running_counts(df, {"k": F.col("flag").cast("int"), "n": F.lit(1)},
                         group_col="file_id", order_col="line_no", chunk_size=4).collect()
    got_max = running_max_before(df, "clock", group_col="file_id", order_col="line_no",
                                 chunk_size=4).collect()
    want_k, want_n, want_max, acc = {}, {}, {}, {}
    for f, n, c, flag in sorted(rows):
        k, cnt, mx = acc.get(f, (0, 0, None))
        want_max[(f, n)] = mx
        k, cnt = k + int(flag), cnt + 1
        mx = c if mx is None else max(mx, c)
        acc[f] = (k, cnt, mx)
        want_k[(f, n)], want_n[(f, n)] = k, cnt
    assert {(r.file_id, r.line_no): r.k for r in got} == want_k
    assert {(r.file_id, r.line_no): r.n for r in got} == want_n
    assert {(r.file_id, r.line_no): r.prev_max for r in got_max} == want_max


def test_sequence_numbers_follow_the_total_order(spark):
    rnd = random.Random(5)
    rows = [(rnd.randrange(4), rnd.randrange(3), i) for i in range(60)]
    df = spark.createDataFrame(rows, "a int, b int, c int")
    got = {r.c: r.seq for r in sequence_numbers(df, ["a", "b"], [F.col("c")]).collect()}
    want = {c: i + 1 for i, (_a, _b, c) in enumerate(sorted(rows))}
    assert got == want
