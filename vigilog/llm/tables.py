"""The tables of texts and embeddings, read with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigilog.session import fresh_dir
from vigilog.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "benchmark": "item_id long, text string",
    "labels": "doc_id long, quality int, toxic int",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table from ``folder``."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows``, written to the shared work folder and read again.

    What follows neither computes them twice nor depends on the executors that did.
    """
    folder = fresh_dir(rows.sparkSession, name)
    rows.write.option("compression", "zstd").parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
