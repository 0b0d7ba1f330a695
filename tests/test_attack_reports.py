"""Attack, client and latency reports on hand-computed rows; lines and payloads are made up for the tests."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from vigilog.plans import access, attacks, latency

ATTACK = "<script>alert(1)</script>"
ESCAPED = "%3Cscript%3Ealert(1)%3C/script%3E"


def _line(ip: str, day: str, symbol: str) -> str:
    return f'{ip} - - [{day}/Mar/2025 10:00:00] "GET /api/cryptos?symbol={symbol} HTTP/1.1" 200'


LINES = [(1, 1, 0, _line("10.0.0.1", "05", "coin")), (2, 1, 1, _line("10.0.0.1", "05", ESCAPED)),
         (2, 1, 1, _line("10.0.0.1", "05", ESCAPED)), (3, 1, 2, _line("10.0.0.1", "05", ESCAPED)),
         (4, 1, 3, _line("10.0.0.2", "06", ESCAPED)), (5, 1, 4, "cut short"), (6, 1, 5, _line("10.0.0.2", "05", "coin"))]
CORPUS = [*((k, ATTACK, "xss") for k in range(40)), *((k, "coin", "normal_request") for k in range(40, 80)), (80, "coin", "unknown")]


@pytest.fixture
def folder(table_folder):
    known = _line("10.0.0.2", "06", ATTACK)
    timings = [(k, "n1", "/a", "", datetime(2025, 3, 5), datetime(2025, 3, 5, 0, 0, k)) for k in range(1, 12)]
    return table_folder({"access_log": LINES, "payload_corpus": CORPUS, "suspect_log": [(1, 1, 0, known)],
                         "request_timings": [*timings, (99, "n1", "/b", "", datetime(2025, 3, 5), None)]})


def _rows(found) -> list[tuple]:
    return sorted(tuple(x) for x in found.collect())


def test_payload_classes(spark, folder):
    assert _rows(attacks.classify_access_payloads(spark, folder).select("line_id", "payload", "attack_type")) == [
        (1, "coin", "normal_request"), *((k, ATTACK, "xss") for k in (2, 3, 4)), (6, "coin", "normal_request")]


def test_distinct_suspects_and_those_not_logged_yet(spark, folder):
    first, second = _line("10.0.0.1", "05", ATTACK), _line("10.0.0.2", "06", ATTACK)
    note = " \U0001F489 Type of attack: xss \U0001F489"
    columns = ["decoded", "attack_type", "annotated"]
    assert _rows(attacks.attack_detection(spark, folder).select(columns)) == [
        (first, "xss", first + note), (second, "xss", second + note)]
    assert _rows(attacks.new_suspects(spark, folder).select(columns)) == [(first, "xss", first + note)]


def test_attacks_by_client_and_their_mix(spark, folder):
    assert _rows(attacks.attacks_by_client_daily(spark, folder)) == [
        (date(2025, 3, 5), "10.0.0.1", "xss", 2), (date(2025, 3, 6), "10.0.0.2", "xss", 1)]
    assert _rows(attacks.suspect_attack_mix(spark, folder)) == [
        (date(2025, 3, 5), "xss", 1, 1.0), (date(2025, 3, 6), "xss", 1, 1.0)]


def test_corpus_keeps_known_labels_only(spark, folder):
    assert _rows(attacks.payload_corpus_ingest(spark, folder)) == sorted(CORPUS[:-1])


def test_clients_and_frequent_symbols(spark, folder):
    assert _rows(access.distinct_clients_daily_approx(spark, folder)) == [(date(2025, 3, 5), 2), (date(2025, 3, 6), 1)]
    assert _rows(access.symbol_heavy_hitters_approx(spark, folder)) == [("coin", 2)]


def test_latency_quantiles(spark, folder):
    assert _rows(latency.latency_quantiles_approx(spark, folder)) == [("/a", 6.0, 11.0, 11.0)]
