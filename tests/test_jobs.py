"""Written outputs read back as what the plans return."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from vigilog import jobs
from vigilog.plans import access, verdicts
from vigilog.sources.files import scan_log_text


def _same(a, b):
    cols = b.columns
    assert sorted(map(tuple, a.select(*cols).collect())) == sorted(map(tuple, b.collect()))


def test_access_ingest_round_trip(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    paths = jobs.ingest_access_log(spark, folder, str(tmp_path / "access"))
    _same(spark.read.parquet(paths["parsed"]), access.access_log_ingest(spark, folder))
    bad = spark.read.parquet(paths["quarantine"])
    parsed = spark.read.parquet(paths["parsed"])
    assert bad.count() == parsed.where(F.col("ip").isNull()).count()


def test_rendered_lines_parse_back(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    logs = jobs.append_rendered_lines(spark, folder, str(tmp_path / "logs"))
    lines = scan_log_text(spark, logs).withColumn("line_id", F.monotonically_increasing_id())
    from vigilog.functions.access import with_access_fields
    parsed = with_access_fields(lines, keep=[])
    assert parsed.where(F.col("ip").isNull()).count() == 0
    assert parsed.count() == spark.read.parquet(f"{folder}/request_timings.parquet").count()


def test_verdicts_and_quarantine_cover_all_posts(spark, odd_folder, tmp_path):
    folder = odd_folder
    paths = jobs.record_verdicts(spark, folder, str(tmp_path / "verdicts"))
    total = spark.read.parquet(f"{folder}/verdict_posts.parquet").count()
    assert spark.read.parquet(paths["history"]).count() \
        + spark.read.parquet(paths["quarantine"]).count() == total
    _same(spark.read.parquet(paths["history"]), verdicts.verdict_history(spark, folder))
