"""Seeded, partition-independent train/hold-out assignment.

A row trains when the first 8 hex digits of MD5 over ``<seed>:<key parts>``,
read as an unsigned integer, modulo 100 fall below the train percentage.  The
result depends on the key only, never on row order or partitioning, and copies
of a row always land on the same side.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_bucket(seed: int, *keys: Column) -> Column:
    parts = [F.lit(str(seed))]
    for k in keys:
        parts += [F.lit(":"), k.cast("string")]
    digest = F.md5(F.concat(*parts))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % 100


def is_train(seed: int, *keys: Column, train_percent: int = 80) -> Column:
    return split_bucket(seed, *keys) < train_percent
