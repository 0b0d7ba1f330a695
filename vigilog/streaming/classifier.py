"""Keeps the attack classifier up to date as labelled payloads land."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from vigilog.operators import naive_bayes as nb
from vigilog.plans.attacks import corpus_counts
from vigilog.sinks.writers import batch_path, read_batches, write_batch_parquet
from vigilog.sources.tables import SCHEMAS
from vigilog.streaming.sources import start_stream, stream_landed_rows

WEIGHT_SCHEMA = T.StructType([T.StructField("label", T.StringType()), T.StructField("token", T.StringType()),
                              T.StructField("log_weight", T.DoubleType())])


def attack_model_stream(spark: SparkSession, landing: str, out: str, checkpoint: str, max_files: int = 1,
                        trigger: dict | None = None) -> StreamingQuery:
    """Add landed payloads to the classifier's counts and publish all its weights after each batch.

    The counts are streaming state in the checkpoint: each batch is added exactly once, also when it is
    repeated after a failure, and no batch reads earlier payloads.  Any new token changes every weight, so
    a batch writes its counts and the weights that follow from them whole, to ``counts/batch_id=<n>``
    and ``weights/batch_id=<n>``; their size is that of the vocabulary, not of the payloads.
    """
    counts = corpus_counts(stream_landed_rows(spark, landing, SCHEMAS["payload_corpus"], max_files))

    def handle(batch: DataFrame, batch_id: int) -> None:
        folder = os.path.join(out, "counts")
        write_batch_parquet(batch, folder, batch_id)
        stored = spark.read.schema(batch.schema).parquet(batch_path(folder, batch_id))
        write_batch_parquet(nb.from_counts(stored).long_form(), os.path.join(out, "weights"), batch_id)

    return start_stream(spark, counts.writeStream.queryName("attack_model_stream").outputMode("complete")
                        .option("checkpointLocation", checkpoint)
                        .trigger(**(trigger or {"processingTime": "1 minute"})).foreachBatch(handle))


def published_weights(spark: SparkSession, out: str) -> DataFrame:
    """The weights after the latest batch: ``label, token, log_weight``, a null token for a label's prior."""
    weights = read_batches(spark, os.path.join(out, "weights"), WEIGHT_SCHEMA)
    return weights.where(F.col("batch_id") == weights.agg(F.max("batch_id")).scalar()).drop("batch_id")
