"""Raw telemetry files to typed lines; all file contents are invented for the tests."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from vigilog import jobs
from vigilog.plans import access, raw_files

DAY = date(2025, 3, 5)
REQUEST = '10.0.0.1 - - [05/Mar/2025 10:00:00] "GET /api/cryptos?symbol=abc HTTP/1.1" 200'
NO_TIME = REQUEST.replace("05/Mar", "31/Feb")
FILES = [
    (1, "cpu", "c1.txt", DAY, "Cpu_data,time\n\n 12.5 , 23:59:58 \n3,5, 23:59:59\n7,24:00:00\n8, 00:00:01\n"
                              "9,23:59:59\nCpu_data,time\n4,00:00:02"),
    (2, "online", "o1.txt", DAY, "time,online\r\n10:00,5\r\n  \r\n9:59,6\r\n09:59, 7\r\n\r\n"),
    (3, "access", "a1.txt", None, f"{REQUEST}\r{NO_TIME}\rcut sho"),
    (4, "suspect", "s1.txt", None, ""),
    (5, "cpu", "c2.txt", DAY, "Cpu_data,time"),
]
AT = lambda day, *clock: datetime(2025, 3, day, *clock)
TARGET = "/api/cryptos?symbol=abc"
EXPECTED = [
    (1, 1, "blank", None, None, None), (1, 2, "loaded", AT(5, 23, 59, 58), 12.5, None),
    (1, 3, "bad", None, None, None), (1, 4, "bad", None, None, None),
    (1, 5, "loaded", AT(6, 0, 0, 1), 8.0, None), (1, 6, "loaded", AT(6, 23, 59, 59), 9.0, None),
    (1, 7, "bad", None, None, None), (1, 8, "loaded", AT(7, 0, 0, 2), 4.0, None),
    (2, 1, "loaded", AT(5, 10), 5.0, None), (2, 2, "blank", None, None, None), (2, 3, "bad", None, None, None),
    (2, 4, "loaded", AT(5, 9, 59), 7.0, None), (2, 5, "blank", None, None, None),
    (3, 0, "loaded", AT(5, 10), None, TARGET), (3, 1, "loaded", None, None, TARGET),
    (3, 2, "bad", None, None, None),
]


@pytest.fixture
def folder(table_folder):
    return table_folder({"raw_files": FILES})


def _rows(found):
    return [(x.raw_id, x.line_no, x.state, x.ts, x.measure, x.target) for x in found.orderBy("raw_id", "line_no").collect()]


def test_every_line_has_its_state_and_fields(spark, folder):
    assert _rows(raw_files.raw_files_ingest(spark, folder)) == EXPECTED


@pytest.fixture(params=["128m", "16b"])
def split_size(spark, request):
    """Files read whole and in splits of a few bytes."""
    names = ["spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"]
    before = {name: spark.conf.get(name) for name in names}
    for name in names:
        spark.conf.set(name, request.param)
    yield request.param
    for name, value in before.items():
        spark.conf.set(name, value)


def test_files_of_a_folder_give_the_same_tables(spark, folder, tmp_path, split_size):
    landing = tmp_path / "landing"
    landing.mkdir()
    for _, _, name, _, content in FILES:
        (landing / name).write_bytes(content.encode())
    catalogue = spark.read.parquet(f"{folder}/raw_files.parquet").drop("content")
    typed = raw_files.typed_folder_lines(spark, str(landing), catalogue)
    assert _rows(typed) == EXPECTED
    if split_size == "16b":
        assert spark.read.text(str(landing)).select("_metadata.file_block_start").distinct().count() > 1

    paths = jobs.ingest_raw_lines(typed, str(tmp_path / "out"))
    read = {kind: spark.read.parquet(path) for kind, path in paths.items()}
    assert {kind: rows.count() for kind, rows in read.items()} == {
        "access": 2, "suspect": 0, "cpu": 4, "online": 2, "quarantine": 5}
    assert read["online"].columns == ["raw_id", "line_no", "ts", "online"]
    assert {tuple(x) for x in read["quarantine"].collect()} == {
        (1, 3, "3,5, 23:59:59"), (1, 4, "7,24:00:00"), (1, 7, "Cpu_data,time"), (2, 3, "9:59,6"), (3, 2, "cut sho")}


def test_daily_report(spark, table_folder):
    late = REQUEST.replace("05/Mar", "06/Mar")
    files = [*FILES, (6, "access", "a2.txt", None, "\n".join([REQUEST.replace("abc", "ABC"), REQUEST.replace("abc", "zz"), REQUEST.replace("abc", "zz"),
                                                              REQUEST, late.replace("symbol=abc", "")])),
             (7, "suspect", "s2.txt", None, f"{REQUEST}\n{REQUEST}\ncut"), (8, "cpu", "c3.txt", DAY, "Cpu_data,time\n2.9,10:00:00\n3,10:00:01\n51,10:00:02")]
    found = [tuple(x) for x in raw_files.raw_folder_report(spark, table_folder({"raw_files": files})).orderBy("day").collect()]
    assert found == [(DAY, 5, "abc", 2, 2, 2, 7.0), (date(2025, 3, 6), 1, None, 0, 0, 0, None),
                     (date(2025, 3, 7), 0, None, 0, 0, 0, None)]


def test_most_requested_symbol_of_log_files(spark, tmp_path):
    (tmp_path / "a.txt").write_text(f"{REQUEST}\n{REQUEST.replace('abc', 'xy')}\n")
    (tmp_path / "b.txt").write_text(f"{REQUEST.replace('abc', 'xy')}\n\n{REQUEST.replace('symbol=abc', '')}")
    assert [tuple(x) for x in access.popular_symbol_in_files(spark, str(tmp_path)).collect()] == [("xy", 2)]
