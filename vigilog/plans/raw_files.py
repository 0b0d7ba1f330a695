"""Whole raw telemetry files to typed lines, with unusable lines set aside.

In the raw-file table each file is one row with its full text, so its lines fit
one task by nature: line numbers and midnight crossings are computed with a plain
window over the file.  Files in a folder may be far larger; they are read in splits,
and their lines are numbered from the number of lines in each split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigilog.functions.access import access_fields, access_parts, extract_symbol
from vigilog.functions.timeparse import clock_seconds
from vigilog.operators.sequence import day_offsets
from vigilog.plans.common import table
from vigilog.plans.cpu import out_of_band
from vigilog.session import fresh_dir

# A sample line after the header: load and time of day, or time of day and users.
CPU_LINE = r"^ *(\d+(?:\.\d+)?) *, *(\d{2}:\d{2}:\d{2}) *\z"
ONLINE_LINE = r"^ *(\d{2}:\d{2}) *, *(\d+) *\z"
HALF_DAY = 12 * 3600


def file_lines(files: DataFrame) -> DataFrame:
    """One row per line of each file (``raw_id, kind, base_date, content``), without CSV headers.

    Lines end in LF, CRLF or CR, and are counted from 0.  A line end at the end of a file starts no
    further line, so an empty file has none.
    """
    text = F.regexp_replace("content", r"(\r\n|\r|\n)\z", "")
    lines = files.where(F.col("content") != "").select(
        "raw_id", "kind", "base_date", F.posexplode(F.split(text, r"\r\n|\r|\n", -1)).alias("line_no", "line"))
    return lines.where(~F.col("kind").isin("cpu", "online") | (F.col("line_no") > 0))


def _parsed(lines: DataFrame, *place: str) -> DataFrame:
    """Lines with ``state``, ``clock`` (of a sample), ``logged`` (time of a request) and the other fields."""
    kind, line = F.col("kind"), F.col("line")
    cpu, online = kind == "cpu", kind == "online"
    staged = lines.select(
        "*", F.when(kind.isin("access", "suspect"), access_parts(line)).alias("parts"),
        F.when(cpu, clock_seconds(F.regexp_extract(line, CPU_LINE, 2), True))
        .when(online, clock_seconds(F.regexp_extract(line, ONLINE_LINE, 1), False)).alias("clock"))
    value = F.when(cpu, F.regexp_extract(line, CPU_LINE, 1)).when(online, F.regexp_extract(line, ONLINE_LINE, 2))
    state = (F.when(F.col("parts").isNotNull() | F.col("clock").isNotNull(), "loaded")
             .when(line.rlike(r"^ *\z"), "blank").otherwise("bad"))
    return staged.select("raw_id", *place, "kind", "base_date", "line", "clock", state.alias("state"),
                          F.when(F.col("clock").isNotNull(), value).try_cast("double").alias("measure"),
                          *access_fields(F.col("parts"))).withColumnRenamed("ts", "logged")


def _sample_time(days: Column) -> Column:
    return F.timestamp_add("SECOND", F.col("clock") + days * 86400, F.col("base_date").cast("timestamp_ntz"))


def typed_lines(files: DataFrame) -> DataFrame:
    """Every line with its ``state`` (``loaded``, ``blank`` or ``bad``) and the fields of its kind.

    Sample lines carry only a time of day: the first falls on the file's ``base_date``, and a day is
    added whenever the clock falls back by more than twelve hours from one loaded line to the next.
    Fields that do not apply, or whose line is not loaded, are null.
    """
    typed = _parsed(file_lines(files), "line_no")
    order = Window.partitionBy("raw_id").orderBy("line_no")
    before = F.last("clock", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1))
    wrapped = typed.withColumn("wrap", F.when(before - F.col("clock") > HALF_DAY, 1).otherwise(0))
    days = F.sum("wrap").over(order.rowsBetween(Window.unboundedPreceding, 0))
    return wrapped.withColumn("ts", F.coalesce("logged", _sample_time(days))).drop("logged", "wrap", "clock", "base_date")


def typed_folder_lines(spark: SparkSession, path: str, catalogue: DataFrame) -> DataFrame:
    """The lines of all files under ``path``, as :func:`typed_lines` gives them, for files of any size.

    ``catalogue`` names the files: ``raw_id, kind, name, base_date``.  Files that it does not list are
    left out.  A file is read in as many splits as Spark likes.  The lines are parsed once, into the work
    folder, with their place in the task that read them; from the number of lines in each split follows
    where a split begins in its file.
    """
    read = spark.read.text(path).select(
        F.col("_metadata.file_name").alias("name"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"), F.col("value").alias("line"))
    folder = fresh_dir(spark, "folder-lines")
    _parsed(read.join(catalogue.select("raw_id", "kind", "name", "base_date"), "name"), "split", "place") \
        .write.parquet(folder)
    lines = spark.read.parquet(folder)

    splits = lines.groupBy("raw_id", "split").agg(F.min("place").alias("first"), F.count("*").alias("lines"))
    earlier = Window.partitionBy("raw_id").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select("raw_id", "split", (F.coalesce(F.sum("lines").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    lines = lines.join(splits, ["raw_id", "split"]).withColumn("line_no", (F.col("place") + F.col("shift")).cast("int"))
    lines = lines.drop("split", "place", "shift").where(~F.col("kind").isin("cpu", "online") | (F.col("line_no") > 0))

    sampled = day_offsets(lines.where(F.col("clock").isNotNull()), "clock", group_col="raw_id")
    sampled = sampled.withColumn("ts", _sample_time(F.col("day_offset"))).drop("day_offset")
    others = lines.where(F.col("clock").isNull()).withColumn("ts", F.col("logged"))
    return sampled.unionByName(others).drop("logged", "clock", "base_date")


def daily_report(lines: DataFrame) -> DataFrame:
    """Requests, most requested symbol, suspects, CPU anomalies and peak number of users of each day.

    ``lines`` are typed lines of any files; those that are not loaded or have no time do not count.
    They are first counted by day and symbol, so a symbol that a tenth of all requests ask for is one row.
    """
    of = lambda kind: F.col("kind") == kind
    loaded = lines.where((F.col("state") == "loaded") & F.col("ts").isNotNull())
    by_symbol = loaded.groupBy(F.to_date("ts").alias("day"), F.when(of("access"), extract_symbol(F.col("line"))).alias("symbol")).agg(
        F.count_if(of("access")).alias("requests"), F.count_if(of("suspect")).alias("suspects"),
        F.count_if(of("cpu") & out_of_band(F.col("measure"))).alias("cpu_anomalies"),
        F.max(F.when(of("online"), F.col("measure"))).alias("peak_online"))
    top = F.min(F.when(F.col("symbol") != "", F.struct((-F.col("requests")).alias("rank"), "symbol")))
    return by_symbol.groupBy("day").agg(
        F.sum("requests").alias("requests"), top.alias("top"), F.sum("suspects").alias("suspects"),
        F.sum("cpu_anomalies").alias("cpu_anomalies"), F.max("peak_online").alias("peak_online")).select(
        "day", "requests", F.col("top.symbol").alias("top_symbol"),
        F.coalesce(-F.col("top.rank"), F.lit(0)).alias("top_symbol_requests"), "suspects", "cpu_anomalies", "peak_online")


def raw_folder_report(spark: SparkSession, folder: str) -> DataFrame:
    """The daily report over all raw telemetry files."""
    return daily_report(typed_lines(table(spark, folder, "raw_files")))


def raw_files_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """All lines of the raw telemetry files, typed by kind, with the state of each."""
    return typed_lines(table(spark, folder, "raw_files")).select(
        "raw_id", "line_no", "kind", "state", "ts", "measure", "target")
