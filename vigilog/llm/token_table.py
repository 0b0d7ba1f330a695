"""Documents as token ids, written once and read by the operators that need all ids twice."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilog.llm import bpe
from vigilog.session import fresh_dir

#: Rows in one Arrow batch that a task hands back.
ROWS = 2_000


def write_ids(spark: SparkSession, texts: DataFrame, path: str, end_id: int, key: str = "doc_id",
              text: str = "text", window: int = 1024) -> DataFrame:
    """A written table of ``key``, ``n_ids`` and ``ids`` for each row of ``texts``.

    ``ids`` are little-endian 16-bit numbers; the vocabulary at ``path`` must not
    exceed them.  Each text is followed by ``end_id``; a null text is empty.
    The table lies in the shared work folder: a lost executor costs a reread.

    Rows are also numbered for placement in windows: ``part`` is the task that wrote
    the row, ``number`` counts earlier rows of that task with the same ``n_ids``
    modulo ``window``, ``whole_before`` the whole windows in its earlier rows.
    """
    rows = texts.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    schema = (f"key {kind}, n_ids long, ids binary, part long, number long, whole_before long")
    names = ["key", "n_ids", "ids", "part", "number", "whole_before"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = bpe.Encoder(path)
        end = np.array([end_id], np.uint16)
        task = TaskContext.get().partitionId()
        seen, whole = [0] * window, 0
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS):
                part = batch.slice(first, ROWS)
                ids = [np.concatenate([x.astype(np.uint16), end]) for x in encoder.encode(part.column(1))]
                numbers, before = [], []
                for count in map(len, ids):
                    numbers.append(seen[count % window])
                    before.append(whole)
                    seen[count % window] += 1
                    whole += count // window
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(map(len, ids), pa.int64()),
                     pa.array([x.tobytes() for x in ids], pa.binary()),
                     pa.array([task] * len(ids), pa.int64()), pa.array(numbers, pa.int64()),
                     pa.array(before, pa.int64())], names)

    folder = fresh_dir(spark, "token-ids")
    rows.mapInArrow(encode, schema).write.option("compression", "zstd").parquet(folder)
    return spark.read.schema(schema).parquet(folder)
