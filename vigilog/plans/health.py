"""Traffic, load and response times of each node side by side."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilog.functions.access import access_fields, access_parts
from vigilog.functions.latency import latency_seconds
from vigilog.functions.timeparse import epoch_seconds
from vigilog.operators import naive_bayes as nb
from vigilog.plans.activity import online_samples
from vigilog.plans.attacks import access_payloads, fit_attack_model
from vigilog.plans.common import landed, table
from vigilog.plans.cpu import cpu_samples

SLOT_SECONDS = 300
MEANS = ["latency", "cpu", "online"]


def _slot(ts: Column) -> Column:
    """The number of the five-minute slot that a time lies in."""
    return F.floor(epoch_seconds(ts) / SLOT_SECONDS)


def _means(rows: DataFrame, name: str, value: Column, ts: Column) -> DataFrame:
    """Total and number of the values of each host and slot."""
    return rows.groupBy("host", _slot(ts).alias("slot")).agg(
        F.sum(value).cast("double").alias(f"{name}_total"), F.count(value).alias(f"{name}_rows")).where(
        F.col(f"{name}_rows") > 0)


def _traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and suspect lines of each host and slot.

    Lines are counted by file, slot and payload before anything is joined, so one hot payload is a
    handful of rows when the classifier's answers meet it.
    """
    logged = access_fields(access_parts(F.col("value")))[1]
    lines = access_payloads(spark, folder, [F.col("file_id"), logged.alias("ts")])
    counts = lines.where(F.col("ts").isNotNull()).groupBy("file_id", _slot(F.col("ts")).alias("slot"), "payload").agg(
        F.count("*").alias("lines"))
    classes = nb.score_texts(counts.select("payload").where(F.col("payload").isNotNull()).distinct(),
                             fit_attack_model(spark, folder), key_col="payload", text_col="payload")
    suspect = F.when(F.col("predicted") != nb.NORMAL, F.col("lines")).otherwise(0)
    return counts.join(classes.select("payload", "predicted"), "payload", "left").join(
        landed(spark, folder).select("file_id", "host"), "file_id").groupBy("host", "slot").agg(
        F.sum("lines").alias("requests"), F.sum(suspect).alias("suspects"))


def service_health_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Requests, suspects, mean response time, CPU load and users of each node every five minutes.

    Each source is reduced to one row for each host and slot on its own; only these small tables meet.
    A slot that some source does not know has 0 requests, or no mean.  Rows without a host or a time
    are left out.
    """
    timings = table(spark, folder, "request_timings")
    parts = [
        _traffic(spark, folder),
        _means(timings, "latency", latency_seconds(F.col("started"), F.col("ended")), F.col("started")),
        _means(cpu_samples(spark, folder), "cpu", F.col("cpu"), F.col("ts")),
        _means(online_samples(spark, folder, with_host=True), "online", F.col("online"), F.col("ts")),
    ]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    rows = rows.where(F.col("host").isNotNull() & F.col("slot").isNotNull())
    total = lambda name: F.coalesce(F.sum(name), F.lit(0))
    slot = F.timestamp_add("SECOND", F.col("slot") * SLOT_SECONDS, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return rows.groupBy("host", "slot").agg(
        total("requests").alias("requests"), total("suspects").alias("suspects"),
        *[F.try_divide(F.sum(f"{x}_total"), F.sum(f"{x}_rows")).alias(f"mean_{x}") for x in MEANS]).withColumn("slot", slot)
