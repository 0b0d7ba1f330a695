"""Market responses from JSON files to quotes; all bodies are invented for the tests."""

from __future__ import annotations

from datetime import datetime

from vigilog import jobs
from vigilog.plans.market_files import market_files_ingest
from vigilog.sources.files import scan_market_files

DAY = lambda hour: datetime(2025, 3, 5, hour)
WHOLE = """[ {"id": "aaa", "symbol": "A", "name": "\\u00c4a", "current_price": 3.2e-07, "market_cap": 12,
 "market_cap_rank": 1, "total_volume": "7", "roi": {"x": [1]}, "last_updated": "2025-03-05T09:58:59.120Z"},
 5, {"id": 7}, {"market_cap_rank": 1.5, "id": "bbb", "last_updated": "2025-03-05"}, {"id": "aaa"}]"""
FILES = [(1, "a.json", DAY(10), DAY(11), WHOLE[:60]), (2, "a.json", DAY(10), DAY(12), WHOLE),
         (3, "a.json", DAY(10), DAY(13), '[{"id": "late"}]'), (4, "b.json", DAY(10), DAY(11), '{"error": 1}'),
         (5, "c.json", DAY(10), DAY(11), "[]"), (6, "d.json", DAY(10), DAY(11), ""), (7, "e.json", DAY(9), DAY(11), '[{"id": "e"}][]'),
         (9, "f.json", DAY(9), DAY(11), '[{"id": "f"}]'), (8, "f.json", DAY(9), DAY(11), '[{"id": "g"}]')]
FIRST = (2, 0, DAY(10), "aaa", "A", "Äa", 3.2e-07, 12.0, 1, None, None, datetime(2025, 3, 5, 9, 58, 59, 120000))
EXPECTED = [FIRST, (2, 3, DAY(10), "bbb", *[None] * 8), (2, 4, DAY(10), "aaa", *[None] * 8), (8, 0, DAY(9), "g", *[None] * 8)]


def _rows(quotes):
    return [tuple(x) for x in quotes.orderBy("response_id", "position").collect()]


def test_each_file_gives_its_quotes_once(spark, table_folder):
    assert _rows(market_files_ingest(spark, table_folder({"market_files": FILES}))) == EXPECTED


def test_repeated_and_broken_runs(spark, table_folder, tmp_path):
    deliveries = spark.read.parquet(f"{table_folder({'market_files': FILES})}/market_files.parquet")
    out = str(tmp_path / "out")
    assert jobs.loaded_quotes(spark, out).isEmpty()
    jobs.load_market_files(deliveries.where("response_id = 1 OR response_id > 7"), out)
    assert _rows(jobs.loaded_quotes(spark, out)) == EXPECTED[3:]
    for _ in range(2):
        paths = jobs.load_market_files(deliveries, out)
        assert _rows(jobs.loaded_quotes(spark, out)) == EXPECTED
        assert sorted(x.response_id for x in spark.read.parquet(paths["quarantine"]).collect()) == [1, 4, 6, 7]


def test_files_of_a_folder(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    (landing / "a.json").write_text(WHOLE)
    (landing / "b.json").write_text(WHOLE[:60])
    out = str(tmp_path / "out")
    jobs.load_market_files(scan_market_files(spark, str(landing)), out)
    assert [x[3:] for x in _rows(jobs.loaded_quotes(spark, out))] == [x[3:] for x in EXPECTED[:3]]
    (landing / "b.json").write_text('[{"id": "b"}]')
    jobs.load_market_files(scan_market_files(spark, str(landing)), out)
    assert sorted(x.api_id for x in jobs.loaded_quotes(spark, out).collect()) == ["aaa", "aaa", "b", "bbb"]
