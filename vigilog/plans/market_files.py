"""Upstream market responses, landed as JSON files, to typed quotes.

A file may be delivered more than once, at first perhaps cut short.  The first
delivery that is whole counts, so a repeat adds nothing and a broken file loads
once it arrives whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigilog.functions.json_text import array_elements, typed_field
from vigilog.functions.timeparse import parse_utc_time
from vigilog.plans.common import table

#: Fields of a coin and the JSON type that each must have.
QUOTE_FIELDS = {"symbol": "string", "name": "string", "current_price": "double", "market_cap": "double",
                "market_cap_rank": "int", "total_volume": "double", "price_change_percentage_24h": "double"}


def whole_files(deliveries: DataFrame) -> DataFrame:
    """The first delivery of each ``path`` whose body is one JSON array, with its ``elements`` as JSON texts."""
    whole = deliveries.withColumn("elements", array_elements(F.col("body"))).where(F.col("elements").isNotNull())
    order = Window.partitionBy("path").orderBy("landed_at", "response_id")
    return whole.drop("body").withColumn("_n", F.row_number().over(order)).where("_n = 1").drop("_n")


def broken_deliveries(deliveries: DataFrame) -> DataFrame:
    """Deliveries whose body is no JSON array: ``response_id``, ``path`` and ``body``."""
    return deliveries.where(array_elements(F.col("body")).isNull()).select("response_id", "path", "body")


def quotes_in(files: DataFrame) -> DataFrame:
    """One row for each coin in the ``elements`` of ``files``; elements that name no coin give none.

    A field that is missing or has another type than it should is null.
    """
    coins = files.select("response_id", F.posexplode("elements").alias("position", "coin"), "fetched_at")
    coins = coins.withColumn("coin", F.try_parse_json("coin"))
    found = coins.select(
        "response_id", "position", "fetched_at", typed_field(F.col("coin"), "id", "string").alias("api_id"),
        *[typed_field(F.col("coin"), name, kind).alias(name) for name, kind in QUOTE_FIELDS.items()],
        parse_utc_time(typed_field(F.col("coin"), "last_updated", "string")).alias("last_updated"))
    return found.where(F.col("api_id").isNotNull())


def market_files_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """The quotes of all delivered market files, each file once."""
    return quotes_in(whole_files(table(spark, folder, "market_files")))
