"""Ordinary least squares of one label on one feature, as Spark aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_line(rows: DataFrame, x: str, y: str) -> DataFrame:
    """One row ``slope, intercept, rows`` of the unregularised least-squares line, or none.

    A constant feature gives slope 0 and the mean label as intercept, as a
    linear-regression solver does.  No rows give no fit.
    """
    stats = rows.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(x).alias("_mx"), F.avg(y).alias("_my"),
        F.var_pop(x).alias("_vx"), F.covar_pop(x, y).alias("_cxy"),
    )
    slope = F.when(F.col("_vx") == 0, F.lit(0.0)).otherwise(F.col("_cxy") / F.col("_vx"))
    return (stats.where(F.col("rows") > 0)
            .select(slope.alias("slope"), "_mx", "_my", "rows")
            .select("slope", (F.col("_my") - F.col("slope") * F.col("_mx")).alias("intercept"),
                    F.col("rows").cast("bigint").alias("rows")))
