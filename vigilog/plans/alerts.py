"""Alert bodies the CPU monitor posted: parsing and the history of what was sent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilog.functions.json_text import STRICT, array_elements
from vigilog.functions.timeparse import epoch_micros, parse_iso_time
from vigilog.operators.sequence import sequence_numbers
from vigilog.plans.common import table


def parse_alert_bodies(posts: DataFrame) -> DataFrame:
    """One row per element of each body that is a JSON array.

    ``ts`` is the element's ``time`` (``yyyy-MM-dd HH:mm:ss``) and ``cpu`` its
    ``Cpu_data`` when that is a JSON number; otherwise each is null.  Each
    field is read on its own, so a bad ``Cpu_data`` does not hide the time.
    """
    arr = posts.withColumn("_arr", array_elements(F.col("body")))
    elems = arr.where(F.col("_arr").isNotNull()).select(
        "post_id", "received_at", F.posexplode("_arr").alias("position", "_e"))
    time_text = F.from_json("_e", "struct<time:string>").getField("time")
    cpu = F.from_json("_e", "struct<Cpu_data:double>", STRICT).getField("Cpu_data")
    return elems.select("post_id", F.col("position").cast("int").alias("position"),
                        "received_at", parse_iso_time(time_text).alias("ts"), cpu.alias("cpu"))


def invalid_alert_bodies(posts: DataFrame) -> DataFrame:
    """Posts whose body is not a JSON array: ``post_id, received_at, body``."""
    return posts.where(array_elements(F.col("body")).isNull()) \
                .select("post_id", "received_at", "body")


def sent_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct ``(ts, cpu)`` pairs some valid alert post carried."""
    elems = parse_alert_bodies(table(spark, folder, "alert_posts"))
    return elems.where(F.col("ts").isNotNull() & F.col("cpu").isNotNull()) \
                .select("ts", "cpu").distinct()


def cpu_alert_latency(spark: SparkSession, folder: str) -> DataFrame:
    """How long after its sample each distinct alert was first posted: shows a lagging monitor."""
    elems = parse_alert_bodies(table(spark, folder, "alert_posts"))
    first = elems.where(F.col("ts").isNotNull() & F.col("cpu").isNotNull()).groupBy("ts", "cpu").agg(
        F.min(F.struct("received_at", "post_id")).alias("first"))
    delay = (epoch_micros(F.col("first.received_at")) - epoch_micros(F.col("ts"))) / 1e6
    return first.select("ts", "cpu", "first.post_id", "first.received_at", delay.alias("delay_seconds"))


def alert_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every posted alert element in arrival order (``received_at, post_id, position``)."""
    elems = parse_alert_bodies(table(spark, folder, "alert_posts"))
    seq = sequence_numbers(elems, ["received_at", "post_id"], [F.col("position")])
    return seq.select("seq", "post_id", "position", "received_at", "ts", "cpu")


ALERT_HISTORY_SQL = """
WITH p AS (SELECT post_id, received_at, try_cast(body AS JSON) AS j FROM alert_posts),
v AS (SELECT * FROM p WHERE j IS NOT NULL AND json_type(j) = 'ARRAY'),
e AS (SELECT post_id, received_at, CAST(i - 1 AS INTEGER) AS position, json_extract(j, '$[' || (i - 1) || ']') AS el
      FROM v, range(1, CAST(json_array_length(j) AS BIGINT) + 1) t(i))
SELECT row_number() OVER (ORDER BY received_at, post_id, position) AS seq, post_id, position, received_at,
       try_strptime(json_extract_string(el, '$.time'), '%Y-%m-%d %H:%M:%S') AS ts,
       CASE WHEN json_type(el, '$.Cpu_data') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract(el, '$.Cpu_data') AS DOUBLE) END AS cpu
FROM e
"""
