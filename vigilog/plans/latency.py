"""Response times of served requests, and the requests rendered as access lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilog.functions.access import render_access_line
from vigilog.functions.latency import latency_seconds
from vigilog.plans.common import table


def _timed(spark: SparkSession, folder: str) -> DataFrame:
    t = table(spark, folder, "request_timings")
    return t.withColumn("latency_seconds", latency_seconds(F.col("started"), F.col("ended")))


def request_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Per request, its response time in seconds to two decimals (null if unfinished)."""
    return _timed(spark, folder).select("request_id", "route", "latency_seconds")


def response_time_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Count of finished requests and their mean response time (0.0 when there are none)."""
    t = _timed(spark, folder).where(F.col("latency_seconds").isNotNull())
    return t.agg(F.count(F.lit(1)).alias("requests"),
                 F.coalesce(F.avg("latency_seconds"), F.lit(0.0)).alias("mean_latency"))


def latency_by_route(spark: SparkSession, folder: str) -> DataFrame:
    """Per route: finished requests, mean and maximum latency, and unfinished requests."""
    t = _timed(spark, folder)
    agg = t.groupBy("route").agg(
        F.count("latency_seconds").alias("requests"),
        F.avg("latency_seconds").alias("mean_latency"),
        F.max("latency_seconds").alias("max_latency"),
        F.count(F.when(F.col("ended").isNull(), 1)).alias("unfinished"))
    return agg.where(F.col("requests") > 0)


def latency_quantiles_approx(spark: SparkSession, folder: str,
                             accuracy: int = 10000) -> DataFrame:
    """Approximate median, 95th and 99th percentile latency per route (rank error ~1/accuracy)."""
    t = _timed(spark, folder).where(F.col("latency_seconds").isNotNull())
    q = t.groupBy("route").agg(F.percentile_approx(
        "latency_seconds", [0.5, 0.95, 0.99], accuracy).alias("q"))
    return q.select("route", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"),
                    F.col("q")[2].alias("p99"))


def render_access_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Served requests as access-log lines; the host stands in for the client address."""
    t = table(spark, folder, "request_timings")
    line = render_access_line(F.col("host"), F.col("started"), F.lit("GET"), F.col("route"),
                              F.col("query"))
    return t.select("request_id", line.alias("line"))


_LAT = "floor((date_diff('microsecond', started, ended) + 5000) / 10000) / 100"

REQUEST_LATENCY_SQL = f"SELECT request_id, route, {_LAT} AS latency_seconds FROM request_timings"

RESPONSE_TIME_STATS_SQL = f"""
SELECT count(l) AS requests, coalesce(avg(l), 0.0) AS mean_latency
FROM (SELECT {_LAT} AS l FROM request_timings) WHERE l IS NOT NULL
"""

LATENCY_BY_ROUTE_SQL = f"""
SELECT route, count(l) AS requests, avg(l) AS mean_latency, max(l) AS max_latency,
       count(*) FILTER (WHERE ended IS NULL) AS unfinished
FROM (SELECT route, ended, {_LAT} AS l FROM request_timings) GROUP BY route HAVING count(l) > 0
"""

RENDER_ACCESS_LINES_SQL = """
SELECT request_id, host || ' - - [' || strftime(started, '%d/%b/%Y %H:%M:%S') || '] "GET ' || route || '?'
       || replace(query, chr(10), '\\n') || ' HTTP/1.1" 200' AS line FROM request_timings
"""
