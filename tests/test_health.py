"""The node timeline, verdict judgement and quiet periods on hand-computed rows, all made up for the tests."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from vigilog.plans.health import service_health_timeline
from vigilog.plans.verdicts import verdict_accuracy

AT = lambda hour, minute=0, second=0, day=5: datetime(2025, 3, day, hour, minute, second)
LINE = '10.0.0.1 - - [05/Mar/2025 {}] "GET /api/cryptos?symbol={} HTTP/1.1" 200'


def test_slots_with_one_source_and_with_all(spark, table_folder):
    attack = "%3Cscript%3E"
    folder = table_folder({
        "landed_files": [(1, "access", "n1", "a", None, AT(12)), (2, "cpu", "n1", "c", date(2025, 3, 5), AT(12)),
                         (3, "online", "n2", "o", date(2025, 3, 5), AT(12)), (4, "access", None, "x", None, AT(12))],
        "access_log": [(1, 1, 0, LINE.format("10:00:00", "abc")), (1, 1, 0, LINE.format("10:00:00", "abc")),
                       (2, 1, 1, LINE.format("10:04:59", attack)), (3, 1, 2, LINE.format("10:05:00", attack)),
                       (4, 1, 3, LINE.format("10:04:00", attack)), (5, 1, 4, "10.0.0.1 - - [05/Mar/2025 10:00:00] cut"),
                       (6, 4, 0, LINE.format("10:00:00", "abc")), (7, 1, 5, LINE.format("10:01:00", "").replace("symbol=", ""))],
        "payload_corpus": [*((k, "<script>", "xss") for k in range(30)), *((k, "abc", "normal_request") for k in range(30, 60))],
        "request_timings": [(1, "n1", "/", "", AT(10, 1), AT(10, 1, 2)), (2, "n1", "/", "", AT(10, 2), AT(10, 2, 4)),
                            (3, "n1", "/", "", AT(10, 3), None), (4, "n2", "/", "", AT(11), None)],
        "cpu_samples": [(2, 1, 10.0, " 10:00:00"), (2, 2, 20.0, " 10:04:59"), (2, 3, 90.0, " 23:00:00")],
        "online_users": [(3, 1, "10:00", 7)],
    })
    found = {(x.host, x.slot): tuple(x)[2:] for x in service_health_timeline(spark, folder).collect()}
    assert found == {
        ("n1", AT(10)): (4, 2, 3.0, 15.0, None), ("n1", AT(10, 5)): (1, 1, None, None, None),
        ("n1", AT(23)): (0, 0, None, 90.0, None), ("n2", AT(10)): (0, 0, None, None, 7.0)}


def _online(minutes: list[tuple[datetime, int]]) -> dict:
    return {"landed_files": [(1, "online", "n", "o", minutes[0][0].date(), AT(12))],
            "online_users": [(1, k, f"{ts:%H:%M}", users) for k, (ts, users) in enumerate(minutes)]}


def test_posts_at_the_borders_of_the_range(spark, table_folder):
    posts = [(1, AT(9, 55), "high"), (2, AT(9, 54, 59), "high"), (3, AT(10, 0, 0) + timedelta(microseconds=9), " Low"),
             (4, AT(10, 0, 1), "low"), (5, AT(10), "medium"), (6, AT(10, 6), "high"), (7, AT(10, 6), "low")]
    folder = table_folder({"verdict_posts": posts, **_online([(AT(10), 40), (AT(10), 20), (AT(10, 5), 0), (AT(10, 10), 29)])})
    found = {x.post_id: tuple(x)[3:] for x in verdict_accuracy(spark, folder).collect()}
    assert found == {1: (30.0, "high", True), 2: (None, None, None), 3: (20.0, "low", True), 4: (0.0, "low", True),
                     6: (29.0, "low", False), 7: (29.0, "low", True)}
