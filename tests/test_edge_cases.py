"""Hand-computed cases on small tables built here (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from vigilog.operators import naive_bayes as nb
from vigilog.plans import access, latency, verdicts
from vigilog.plans.alerts import alert_history, invalid_alert_bodies

LINE = '10.0.0.1 - - [03/Mar/2025 10:00:00] "GET /api/cryptos?{q} HTTP/1.1" 200'

# query, alphanumeric symbol, raw symbol, decoded payload
EXTRACTION = [
    ("symbol=abc", "abc", "abc", "abc"),
    ("symbol=ABC", "ABC", "ABC", "ABC"),
    ("symbol=ab-c&page=2", "ab", "ab-c&page=2", "ab-c&page=2"),
    ("", "", None, None),
    ("symbol=", "", "", ""),
    ("page=2&symbol=abc", "", None, "abc"),
    ("symbol=%3Cb%3E", "", "%3Cb%3E", "<b>"),
    ("symbol=a+b%20c", "a", "a+b%20c", "a+b c"),
    ("symbol=5%", "5", "5%", "5%"),
    ("symbol=ok%20HTTP/1.1%3Cb%3E", "ok", "ok%20HTTP/1.1%3Cb%3E", "ok HTTP/1.1<b>"),
]


@pytest.fixture
def extraction_folder(table_folder):
    rows = [(i, 1, i, LINE.format(q=q)) for i, (q, *_rest) in enumerate(EXTRACTION)]
    rows.append((0, 1, 0, LINE.format(q=EXTRACTION[0][0])))  # a redelivered copy
    return table_folder({"access_log": rows})


def _by_id(df, col):
    return {r["line_id"]: r[col] for r in df.collect()}


def test_symbol_extraction(spark, extraction_folder):
    sym = _by_id(access.symbol_extract(spark, extraction_folder), "symbol")
    raw = _by_id(access.symbol_extract_raw(spark, extraction_folder), "raw_symbol")
    pay = _by_id(access.request_payloads(spark, extraction_folder), "payload")
    assert len(sym) == len(EXTRACTION)
    for i, (_q, want_sym, want_raw, want_payload) in enumerate(EXTRACTION):
        assert sym[i] == want_sym
        assert raw[i] == want_raw
        assert pay[i] == want_payload


def test_parse_keeps_spaces_in_target_and_nulls_bad_lines(spark, table_folder):
    folder = table_folder({"access_log": [
        (1, 1, 0, '::1 - - [03/Mar/2025 10:00:00] "GET /api/cryptos?symbol=a b "c" HTTP/1.1" 404'),
        (2, 1, 1, '10.0.0.1 - - [31/Feb/2025 10:00:00] "GET /x? HTTP/1.1" 200'),
        (3, 1, 2, '10.0.0.1 - - [03/Mar/2025 10:0'),
        (4, 1, 3, ""),
    ]})
    rows = {r.line_id: r for r in access.access_log_ingest(spark, folder).collect()}
    assert rows[1].ip == "::1" and rows[1].status == 404
    assert rows[1].target == '/api/cryptos?symbol=a b "c"'
    assert rows[1].ts == dt.datetime(2025, 3, 3, 10, 0, 0)
    assert rows[2].method == "GET" and rows[2].ts is None
    for i in (3, 4):
        assert all(rows[i][c] is None for c in ("ip", "ts", "method", "target", "protocol",
                                                "status"))


def test_tie_goes_to_smallest_symbol(spark, table_folder):
    folder = table_folder({"access_log": [(1, 1, 0, LINE.format(q="symbol=abc")),
                                          (2, 1, 1, LINE.format(q="symbol=ABC"))]})
    assert [tuple(r) for r in access.popular_symbol(spark, folder).collect()] == [("ABC", 1)]


def test_naive_bayes_hand_example(spark):
    a, b = "normal_request", "xss"
    train = spark.createDataFrame([(1, "aa aa", a), (2, "aa bb", a), (3, "cc", b)],
                                  "sample_id long, text string, label string")
    model = nb.from_counts(nb.count_tokens(train, F.lit(True)))
    texts = spark.createDataFrame([(1, "cc"), (2, "zz"), (3, "aa cc")], "k long, text string")
    got = {r.k: r for r in nb.score_texts(texts, model, key_col="k", text_col="text").collect()}
    assert got[1].predicted == b and got[2].predicted == a and got[3].predicted == a
    assert math.isclose(got[1][f"s_{a}"], round(math.log(2 / 21), 9))
    assert math.isclose(got[1][f"s_{b}"], round(math.log(1 / 6), 9))
    assert math.isclose(got[3][f"s_{a}"], round(math.log(8 / 147), 9))
    assert math.isclose(got[3][f"s_{b}"], round(math.log(1 / 24), 9))
    assert got[1]["s_sql_injection"] is None


def _landed(file_id, kind, base, landed_at, host="h1"):
    return (file_id, kind, host, f"/logs/{file_id}", base, landed_at)


def test_alert_bodies(spark, table_folder):
    t = dt.datetime(2025, 3, 3, 12)
    folder = table_folder({"alert_posts": [
        (1, t, '[{"time": "2025-03-03 06:19:30", "Cpu_data": 69.9}, {"Cpu_data": "1.5", "time": "2025-03-03 06:19:31"}]'),
        (2, t, "[]"),
        (3, t, '[{"time": "2025-03-03 06:1'),
        (4, t, '[{"Cpu_data": 2}]'),
    ]})
    got = [tuple(r) for r in alert_history(spark, folder)
           .select("seq", "post_id", "position", "ts", "cpu").orderBy("seq").collect()]
    assert got == [(1, 1, 0, dt.datetime(2025, 3, 3, 6, 19, 30), 69.9),
                   (2, 1, 1, dt.datetime(2025, 3, 3, 6, 19, 31), None),
                   (3, 4, 0, None, 2.0)]
    posts = spark.read.parquet(f"{folder}/alert_posts.parquet")
    assert [r.post_id for r in invalid_alert_bodies(posts).collect()] == [3]


def test_latency_halves_round_up(spark, table_folder):
    s = dt.datetime(2025, 3, 3, 0, 0, 0)
    folder = table_folder({"request_timings": [
        (1, "h", "/r", "", s, s + dt.timedelta(microseconds=2675000)),
        (2, "h", "/r", "", s, s - dt.timedelta(microseconds=5000)),
        (3, "h", "/r", "", s, None),
        (4, "h", "/r", "", s, s + dt.timedelta(microseconds=4999)),
    ]})
    got = {r.request_id: r.latency_seconds for r in latency.request_latency(spark, folder).collect()}
    assert got == {1: 2.68, 2: 0.0, 3: None, 4: 0.0}
    rows = latency.latency_by_route(spark, folder).collect()
    assert [(r.route, r.requests, r.unfinished) for r in rows] == [("/r", 3, 1)]


def test_verdict_validation(spark, table_folder):
    t = dt.datetime(2025, 3, 3, 12)
    folder = table_folder({"verdict_posts": [
        (1, t, "HIGH"), (2, t, " low"), (3, t, "high\n"), (4, t, "medium"), (5, t, None),
        (6, t, ""), (7, t, "0.57")]})
    got = [(r.seq, r.post_id, r.level) for r in verdicts.verdict_history(spark, folder).collect()]
    assert sorted(got) == [(1, 1, "high"), (2, 2, "low"), (3, 3, "high")]
