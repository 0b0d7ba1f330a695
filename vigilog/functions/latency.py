"""Response time of a served request."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vigilog.functions.timeparse import epoch_micros


def latency_seconds(started: Column, ended: Column) -> Column:
    """(ended - started) in seconds to two decimals, halves rounded up; null if ended is null.

    Computed on integer microseconds: floor((d + 5000) / 10000) / 100, with an
    exact integer floor so negative durations round the same way.
    """
    d = epoch_micros(ended) - epoch_micros(started)
    x = d + F.lit(5000)
    hundredths = (x - F.pmod(x, F.lit(10000))) / F.lit(10000)
    return (hundredths.cast("bigint") / F.lit(100.0)).cast("double")
