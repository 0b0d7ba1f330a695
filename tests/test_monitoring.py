"""Monitoring reports and histories on hand-made rows; all lines and posts are invented for the tests."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from tests.conftest import write_tables
from vigilog.plans import access, alerts, attacks, markets

ALERT = '{"time": "2025-03-05 10:00:00", "Cpu_data": 99.5}'


def _line(clock: str, symbol: str = "abc") -> str:
    return f'10.0.0.1 - - [05/Mar/2025 {clock}] "GET /api/cryptos?symbol={symbol} HTTP/1.1" 200'


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    at = lambda day, hour=12: datetime(2025, 3, day, hour)
    bodies = [f"[{ALERT}]", f"[{ALERT}] garbage", f"[{ALERT}]]", f"[{ALERT}]}}", f"[{ALERT}][2]", f"[{ALERT}],[2]",
              f"[{ALERT}]".replace('"', "'"), "[]", '[{"time": "2025-03-05 10:00:01", "Cpu_data": "NaN"}]',
              f'[{{"Cpu_data": 1.5, "time": "2025-03-05 10:00:02"}}, {ALERT}]', None]
    return write_tables(spark, str(tmp_path_factory.mktemp("monitoring")), {
        "alert_posts": [(k, at(6, k), body) for k, body in enumerate(bodies)],
        "landed_files": [(1, "access", "a", "a1", None, at(6)), (2, "access", "b", "b1", None, at(17, 0)),
                         (3, "access", "a", "a2", None, at(18)), (4, "cpu", "a", "c1", date(2025, 3, 5), at(6)),
                         (5, "cpu", "a", "c2", date(2025, 3, 17), at(18))],
        "access_log": [(10, 1, 0, _line("10:00:00")), (11, 1, 1, _line("09:59:50")), (12, 1, 2, _line("09:59:30", "ABC")),
                       (12, 1, 2, _line("09:59:30", "ABC")), (13, 2, 0, _line("11:00:00")), (14, 3, 0, _line("08:00:00")),
                       (15, 9, 0, _line("08:00:00"))],
        "cpu_samples": [(4, 1, 99.0, " 10:00:00"), (5, 1, 98.0, " 23:59:59"), (5, 2, 97.0, " 00:00:01"),
                        (5, 3, 20.0, " 00:00:02")],
        "market_quotes": [(k, 1, at(6), k, symbol, symbol, 1.0, cap, 1, 1.0, 0.0, at(6)) for k, symbol, cap in
                          [(1, "pan", 5.0), (2, "pan", 7.0), (3, "xyz", 9.0)]],
    })


def test_only_whole_json_arrays_are_alerts(spark, folder):
    found = alerts.alert_history(spark, folder).orderBy("seq").collect()
    assert [(x.post_id, x.position, x.cpu) for x in found] == [(0, 0, 99.5), (8, 0, None), (9, 0, 1.5), (9, 1, 99.5)]


def test_first_post_of_each_alert(spark, folder):
    found = {(x.cpu, x.post_id, x.delay_seconds) for x in alerts.cpu_alert_latency(spark, folder).collect()}
    assert found == {(99.5, 0, 14 * 3600.0), (1.5, 9, 23 * 3600.0 - 2)}


def test_requests_by_host(spark, folder):
    found = {tuple(x) for x in access.symbol_requests_by_host(spark, folder).collect()}
    assert found == {("a", "abc", 3), ("a", "ABC", 1), ("b", "abc", 1), (None, "abc", 1)}


def test_watermark_report(spark, folder):
    found = [tuple(x) for x in access.stream_watermark_report(spark, folder).orderBy("delay_seconds").collect()]
    assert found == [(0, 2, 1.0), (10, 1, 0.5), (30, 0, 0.0)]


def test_market_lookup_takes_the_largest_of_a_shared_symbol(spark, folder):
    assert [x.coin_id for x in markets.market_lookup(spark, folder, "Pan").collect()] == [2]
    assert markets.market_lookup(spark, folder, "none").isEmpty()


def test_confusion_counts_all_held_out_rows(spark, data_root):
    folder = f"{data_root}/sf0.001"
    found = attacks.attack_holdout_confusion(spark, folder).collect()
    report = {x.label: x.support for x in attacks.attack_holdout_report(spark, folder).collect()}
    assert len(found) == 16
    assert {k: sum(x.payloads for x in found if x.label == k) for k in report} == report
