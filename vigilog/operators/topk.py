"""Top-k selections with a total order, so ties and empty input are deterministic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(rows: DataFrame, order: list[Column], k: int, rank_col: str | None = None) -> DataFrame:
    """The first ``k`` rows in ``order`` (a total order); empty input gives an empty frame.

    Planned as a single ``TakeOrderedAndProject``: each task keeps its own k
    best rows and only those reach the final merge.
    """
    best = rows.orderBy(*order).limit(k)
    if rank_col is None:
        return best
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_n_per_group(rows: DataFrame, group_cols: list[str], block_cols: list[str],
                    order: list[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group in ``order``, ranked from 1.

    ``block_cols`` refine the groups into bounded blocks (such as file and
    chunk).  Each block keeps only its own first ``n`` rows, so the final
    per-group ranking sees at most ``n`` rows per block rather than a whole,
    possibly huge, group.
    """
    wb = Window.partitionBy(*group_cols, *block_cols).orderBy(*order)
    candidates = rows.withColumn("_r", F.row_number().over(wb)).where(F.col("_r") <= n).drop("_r")
    wg = Window.partitionBy(*group_cols).orderBy(*order)
    return candidates.withColumn(rank_col, F.row_number().over(wg).cast("int")) \
                     .where(F.col(rank_col) <= n)
