"""As-of lookup of the latest snapshot at or before each event time.

Each snapshot is valid from its ``fetched_at`` until the next snapshot's
(ordered by ``fetched_at`` then ``snapshot_id``).  Validity intervals are cut
into hour buckets and events join them on their hour plus the interval
condition, so an event meets only the one or two intervals overlapping its
hour instead of every earlier snapshot.  The next-snapshot lookup runs per day,
with one small window over the per-day table to cross day boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigilog.functions.timeparse import hour_floor


def snapshot_intervals(snapshots: DataFrame) -> DataFrame:
    """``snapshot_id, fetched_at, valid_until`` (null: still valid) from distinct snapshots."""
    snaps = snapshots.withColumn("_day", F.to_date("fetched_at"))
    in_day = Window.partitionBy("_day").orderBy("fetched_at", "snapshot_id")
    snaps = snaps.withColumn("_next", F.lead("fetched_at").over(in_day))
    days = snaps.groupBy("_day").agg(F.min("fetched_at").alias("_first"))
    days = days.withColumn("_next_day_first", F.lead("_first").over(Window.orderBy("_day")))
    out = snaps.join(days.select("_day", "_next_day_first"), "_day")
    return out.select("snapshot_id", "fetched_at",
                      F.coalesce("_next", "_next_day_first").alias("valid_until"))


def latest_snapshot_at(events: DataFrame, ts_col: str, intervals: DataFrame) -> DataFrame:
    """Add ``snapshot_id`` of the latest snapshot with ``fetched_at <= ts`` (null if none)."""
    last_hour = events.agg(F.max(hour_floor(F.col(ts_col)))).scalar()
    first = hour_floor(F.col("fetched_at"))
    until = F.coalesce(F.col("valid_until"), F.greatest(last_hour, F.col("fetched_at")))
    last = hour_floor(until)
    hours = intervals.withColumn(
        "_hour", F.explode(F.sequence(first, F.greatest(first, last),
                                      F.expr("INTERVAL 1 HOUR"))))
    ev = events.withColumn("_hour", hour_floor(F.col(ts_col)))
    cond = ((ev["_hour"] == hours["_hour"]) & (hours["fetched_at"] <= ev[ts_col])
            & (hours["valid_until"].isNull() | (ev[ts_col] < hours["valid_until"])))
    joined = ev.join(hours.select("_hour", "fetched_at", "valid_until", "snapshot_id"),
                     cond, "left")
    return joined.select(*[ev[c] for c in events.columns], hours["snapshot_id"])
