"""Loading and de-duplicating the landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilog.sources.tables import read_table


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def one_per_line(rows: DataFrame) -> DataFrame:
    """One row per ``line_id``.

    Redelivered copies of a line are exact copies, so any projection of them
    made of deterministic expressions is identical too, and a plain
    ``distinct`` drops them: a hash aggregate on the (small) projected
    columns, where ``dropDuplicates`` on the id alone would sort to pick a
    first value of every other column.
    """
    return rows.distinct()


def quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Market quotes with redelivered copies (same ``quote_id``, identical rows) dropped."""
    return table(spark, folder, "market_quotes").distinct()


def landed(spark: SparkSession, folder: str, kind: str | None = None) -> DataFrame:
    files = table(spark, folder, "landed_files")
    return files if kind is None else files.where(F.col("kind") == kind)
