"""Readers for the raw files the backend writes.

* Log files (access and suspect lines) are plain text, one record per line.
* CPU and online-user samples are headed CSV with a space after the comma and
  an occasional blank line; leading white space is ignored so a padded number
  still parses.
* Market responses and the labelled training corpus are JSON.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CPU_CSV_SCHEMA = T.StructType([
    T.StructField("Cpu_data", T.DoubleType(), True),
    T.StructField("time", T.StringType(), True),
])
ONLINE_CSV_SCHEMA = T.StructType([
    T.StructField("time", T.StringType(), True),
    T.StructField("online", T.IntegerType(), True),
])
CORPUS_SCHEMA = T.StructType([
    T.StructField("sample_id", T.LongType(), True),
    T.StructField("text", T.StringType(), True),
    T.StructField("label", T.StringType(), True),
])

def _with_origin(df: DataFrame) -> DataFrame:
    """Attach the file a row came from and its position within the file split."""
    return df.withColumn("source_file", F.col("_metadata.file_path")) \
             .withColumn("block_start", F.col("_metadata.file_block_start"))


def scan_log_text(spark: SparkSession, path: str) -> DataFrame:
    """Log lines as one ``value`` column, with the file each came from."""
    return _with_origin(spark.read.text(path))


def scan_cpu_csv(spark: SparkSession, path: str) -> DataFrame:
    """Headed CPU sample CSV (``Cpu_data, time``) with a declared schema."""
    df = (spark.read.schema(CPU_CSV_SCHEMA)
          .option("header", True).option("ignoreLeadingWhiteSpace", True)
          .option("mode", "PERMISSIVE").csv(path))
    return _with_origin(df)


def scan_online_csv(spark: SparkSession, path: str) -> DataFrame:
    """Headed online-user CSV (``time, online``) with a declared schema."""
    df = (spark.read.schema(ONLINE_CSV_SCHEMA)
          .option("header", True).option("ignoreLeadingWhiteSpace", True)
          .option("mode", "PERMISSIVE").csv(path))
    return _with_origin(df)


def scan_labeled_corpus(spark: SparkSession, path: str) -> DataFrame:
    """Labelled training payloads from JSON lines, duplicates kept."""
    return spark.read.schema(CORPUS_SCHEMA).json(path)


def scan_market_files(spark: SparkSession, path: str) -> DataFrame:
    """Upstream market responses as they lie in a folder, in the shape of the table of market files.

    A file counts as asked for and landed when it was last changed; changed again, it is another delivery.
    """
    changed = F.timestamp_add("MICROSECOND", F.unix_micros("_metadata.file_modification_time"),
                              F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    file = F.col("_metadata.file_path")
    return spark.read.text(path, wholetext=True).select(
        F.xxhash64(file, changed, F.col("_metadata.file_size")).alias("response_id"), file.alias("path"),
        changed.alias("fetched_at"), changed.alias("landed_at"), F.col("value").alias("body"))
