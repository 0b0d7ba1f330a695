"""Sequential scans over ordered rows without putting a whole file in one task.

Several questions walk rows in order: the day a dateless time of day falls on
depends on every earlier wrap past midnight in its file, arrival numbers count
all earlier rows, an anomaly episode is a run of consecutive rows.  A plain
window partitioned by file would send a whole file to one task, and one file
may hold a third of all rows.  These operators split each ordered group into
fixed-size chunks of its order key, do the local work per chunk with a window,
summarise each chunk in one row, run the (small) scan over chunk summaries, and
join the chunk offsets back.  The big side stays partitioned by
``(group, chunk)`` from its window, so only the summary table moves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CHUNK_LINES = 1 << 20
_UNB = Window.unboundedPreceding


def _chunk_of(order_col: str, chunk_size: int) -> Column:
    return F.floor(F.col(order_col) / F.lit(chunk_size)).cast("bigint")


def day_offsets(rows: DataFrame, clock_col: str, *, group_col: str = "file_id",
                order_col: str = "line_no", wrap_seconds: int = 12 * 3600,
                chunk_size: int = DEFAULT_CHUNK_LINES, out_col: str = "day_offset") -> DataFrame:
    """Number of midnight wraps before each row of its group, in ``order_col`` order.

    ``clock_col`` holds seconds after midnight.  Walking a group's rows in
    order, the offset starts at 0 and grows by one whenever a clock value is
    more than ``wrap_seconds`` earlier than the previous row's.  Rows passed in
    must all be valid (non-null clock); invalid rows are filtered by the caller.
    """
    ch = "_chunk"
    df = rows.withColumn(ch, _chunk_of(order_col, chunk_size))
    w = Window.partitionBy(group_col, ch).orderBy(order_col)
    prev = F.lag(clock_col).over(w)
    df = df.withColumn("_wrap", F.when(prev - F.col(clock_col) > wrap_seconds, 1).otherwise(0))
    df = df.withColumn("_local", F.sum("_wrap").over(w.rowsBetween(_UNB, 0)))

    summary = df.groupBy(group_col, ch).agg(
        F.min_by(clock_col, order_col).alias("_first"),
        F.max_by(clock_col, order_col).alias("_last"),
        F.sum("_wrap").alias("_inner"),
    )
    wc = Window.partitionBy(group_col).orderBy(ch)
    prev_last = F.lag("_last").over(wc)
    summary = summary.withColumn(
        "_boundary", F.when(prev_last - F.col("_first") > wrap_seconds, 1).otherwise(0))
    before = F.sum(F.col("_inner") + F.col("_boundary")).over(wc.rowsBetween(_UNB, -1))
    summary = summary.select(group_col, ch,
                             (F.coalesce(before, F.lit(0)) + F.col("_boundary")).alias("_base"))
    out = df.join(summary, [group_col, ch])
    return out.withColumn(out_col, (F.col("_base") + F.col("_local")).cast("int")) \
              .drop(ch, "_wrap", "_local", "_base")


def running_counts(rows: DataFrame, counts: dict[str, Column], *, group_col: str,
                   order_col: str, chunk_size: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """Inclusive running sums of 0/1 (or any integer) expressions within each group.

    ``counts`` maps an output name to the expression to sum.  Rows are ordered
    by ``order_col`` within ``group_col``; ties are not allowed in the order.
    """
    ch = "_chunk"
    df = rows.withColumn(ch, _chunk_of(order_col, chunk_size))
    for name, expr in counts.items():
        df = df.withColumn(f"_v_{name}", expr.cast("bigint"))
    w = Window.partitionBy(group_col, ch).orderBy(order_col).rowsBetween(_UNB, 0)
    for name in counts:
        df = df.withColumn(f"_l_{name}", F.sum(f"_v_{name}").over(w))
    summary = df.groupBy(group_col, ch).agg(*[F.sum(f"_v_{n}").alias(f"_t_{n}") for n in counts])
    wc = Window.partitionBy(group_col).orderBy(ch).rowsBetween(_UNB, -1)
    summary = summary.select(group_col, ch, *[
        F.coalesce(F.sum(f"_t_{n}").over(wc), F.lit(0)).alias(f"_b_{n}") for n in counts])
    out = df.join(summary, [group_col, ch])
    for name in counts:
        out = out.withColumn(name, F.col(f"_b_{name}") + F.col(f"_l_{name}"))
    drop = [ch] + [f"_{p}_{n}" for n in counts for p in ("v", "l", "b")]
    return out.drop(*drop)


def sequence_numbers(rows: DataFrame, block_cols: list[str], order_cols: list[Column],
                     out_col: str = "seq") -> DataFrame:
    """Number all rows 1..n in the order (``block_cols``, ``order_cols``).

    ``block_cols`` must be a coarse prefix of the wanted order whose groups are
    of bounded size (such as file plus chunk of line numbers).  Each block is
    numbered locally; block offsets come from a running sum over the block
    table, which has one row per block and is the only data ordered globally.
    """
    w = Window.partitionBy(*block_cols).orderBy(*order_cols)
    local = rows.withColumn("_local", F.row_number().over(w))
    sizes = rows.groupBy(*block_cols).agg(F.count(F.lit(1)).alias("_n"))
    wb = Window.orderBy(*block_cols).rowsBetween(_UNB, -1)
    sizes = sizes.select(*block_cols, F.coalesce(F.sum("_n").over(wb), F.lit(0)).alias("_base"))
    out = local.join(sizes, block_cols)
    return out.withColumn(out_col, (F.col("_base") + F.col("_local")).cast("bigint")) \
              .drop("_local", "_base")


def chunk_column(order_col: str, chunk_size: int = DEFAULT_CHUNK_LINES) -> Column:
    """The chunk a row falls in, for use as a block column of :func:`sequence_numbers`."""
    return _chunk_of(order_col, chunk_size)


def running_max_before(rows: DataFrame, value_col: str, *, group_col: str, order_col: str,
                       chunk_size: int = DEFAULT_CHUNK_LINES, out_col: str = "prev_max") -> DataFrame:
    """Greatest ``value_col`` over the earlier rows of each group (null for the first row)."""
    ch = "_chunk"
    df = rows.withColumn(ch, _chunk_of(order_col, chunk_size))
    w = Window.partitionBy(group_col, ch).orderBy(order_col).rowsBetween(_UNB, -1)
    df = df.withColumn("_lmax", F.max(value_col).over(w))
    summary = df.groupBy(group_col, ch).agg(F.max(value_col).alias("_cmax"))
    wc = Window.partitionBy(group_col).orderBy(ch).rowsBetween(_UNB, -1)
    summary = summary.select(group_col, ch, F.max("_cmax").over(wc).alias("_bmax"))
    out = df.join(summary, [group_col, ch])
    return out.withColumn(out_col, F.greatest("_lmax", "_bmax")).drop(ch, "_lmax", "_bmax")


def running_total(rows: DataFrame, value_col: str, block_cols: list[str],
                  order_cols: list[Column], out_col: str = "total") -> DataFrame:
    """Inclusive running sum of ``value_col`` in the order (``block_cols``, ``order_cols``).

    As :func:`sequence_numbers`, blocks are a coarse, bounded prefix of the
    order; only the one-row-per-block table is ordered globally.
    """
    w = Window.partitionBy(*block_cols).orderBy(*order_cols).rowsBetween(_UNB, 0)
    local = rows.withColumn("_local", F.sum(value_col).over(w))
    sizes = rows.groupBy(*block_cols).agg(F.sum(value_col).alias("_n"))
    wb = Window.orderBy(*block_cols).rowsBetween(_UNB, -1)
    sizes = sizes.select(*block_cols, F.coalesce(F.sum("_n").over(wb), F.lit(0)).alias("_base"))
    out = local.join(sizes, block_cols)
    return out.withColumn(out_col, (F.col("_base") + F.col("_local")).cast("bigint")) \
              .drop("_local", "_base")


def joined_runs(points: DataFrame, at_col: str, sums: list[str], bucket_size: int) -> DataFrame:
    """Maximal runs of consecutive whole numbers: ``first``, ``last`` and the total of each of ``sums``.

    ``points`` holds each number once.  Runs are found within buckets of ``bucket_size`` numbers; only
    those that touch a border, two a bucket at most, are then joined in one ordered pass.
    """
    at, size = F.col(at_col), F.lit(bucket_size)
    buckets = points.withColumn("_bucket", F.floor(at / size))
    run = at - F.row_number().over(Window.partitionBy("_bucket").orderBy(at_col))
    totals = [F.sum(x).alias(x) for x in sums]
    runs = buckets.withColumn("_run", run).groupBy("_bucket", "_run").agg(
        F.min(at_col).alias("first"), F.max(at_col).alias("last"), *totals).drop("_bucket", "_run")
    touches = (F.pmod("first", size) == 0) | (F.pmod("last", size) == size - 1)
    order = Window.orderBy("first")
    starts = F.when(F.lag("last").over(order) == F.col("first") - 1, 0).otherwise(1)
    edges = runs.where(touches).withColumn("_starts", starts).withColumn(
        "_run", F.sum("_starts").over(order.rowsBetween(_UNB, 0)))
    edges = edges.groupBy("_run").agg(F.min("first").alias("first"), F.max("last").alias("last"), *totals)
    return runs.where(~touches).unionByName(edges.drop("_run"))
