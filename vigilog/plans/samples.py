"""Dateless metric samples to timestamped rows.

CPU and online-user files record only a time of day.  A file's first line
falls on the file's ``base_date``; walking its valid rows in line order, a
day is added whenever the clock falls back by more than twelve hours (a
midnight crossing), while small steps back (clock adjustments) keep the day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilog.functions.timeparse import clock_seconds
from vigilog.operators.sequence import DEFAULT_CHUNK_LINES, day_offsets


def timestamp_samples(rows: DataFrame, files: DataFrame, *, time_col: str, value_col: str,
                      with_seconds: bool, chunk_size: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """Valid sample rows with ``ts`` (and the file's host and landing time) attached.

    A row is valid when its value is not null and its trimmed time matches the
    clock format exactly.  Invalid and blank rows are dropped here; see
    :func:`invalid_samples` for the quarantine.
    """
    clock = clock_seconds(F.col(time_col), with_seconds)
    valid = rows.withColumn("_clock", clock) \
                .where(F.col(value_col).isNotNull() & F.col("_clock").isNotNull())
    walked = day_offsets(valid, "_clock", chunk_size=chunk_size)
    meta = files.select("file_id", "host", "base_date", "landed_at")
    joined = walked.join(meta, "file_id")
    seconds = F.col("_clock").cast("bigint") + F.col("day_offset").cast("bigint") * 86400
    ts = F.timestamp_add("SECOND", seconds, F.col("base_date").cast("timestamp_ntz"))
    return joined.withColumn("ts", ts).drop("_clock")


def invalid_samples(rows: DataFrame, *, time_col: str, value_col: str,
                    with_seconds: bool) -> DataFrame:
    """Rows set aside: blank lines, null values and malformed times, with ``reason``."""
    clock = clock_seconds(F.col(time_col), with_seconds)
    blank = F.col(value_col).isNull() & (F.col(time_col).isNull() | (F.trim(F.col(time_col)) == ""))
    reason = (F.when(blank, F.lit("blank"))
              .when(F.col(value_col).isNull(), F.lit("missing value"))
              .when(clock.isNull(), F.lit("malformed time")))
    return rows.withColumn("reason", reason).where(F.col("reason").isNotNull())
