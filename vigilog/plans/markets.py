"""Market quotes: landed snapshots, lookups, pages and leaders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigilog.functions import access as A
from vigilog.operators.asof import latest_snapshot_at, snapshot_intervals
from vigilog.operators.topk import top_k
from vigilog.plans.common import one_per_line, quotes, table

QUOTE_COLUMNS = ["quote_id", "snapshot_id", "fetched_at", "coin_id", "symbol", "name",
                 "current_price", "market_cap", "market_cap_rank", "total_volume",
                 "price_change_percentage_24h", "last_updated"]


def market_snapshots_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct ``quote_id``, all columns unchanged, nulls kept."""
    return quotes(spark, folder).select(*QUOTE_COLUMNS)


def latest_snapshot(q: DataFrame) -> DataFrame:
    """Quotes of the snapshot with the greatest ``fetched_at`` (ties: greatest ``snapshot_id``)."""
    best = q.agg(F.max(F.struct("fetched_at", "snapshot_id")).alias("b")) \
            .select("b.snapshot_id").scalar()
    return q.where(F.col("snapshot_id") == best)


def _cap_order() -> list:
    return [F.desc_nulls_last("market_cap"), F.asc("coin_id")]


def market_lookup(spark: SparkSession, folder: str, symbol: str = "PAN") -> DataFrame:
    """The quote for ``symbol`` (any case) in the latest snapshot, or no row."""
    snap = latest_snapshot(quotes(spark, folder))
    hits = snap.where(F.col("symbol") == F.lower(F.lit(symbol)))
    return top_k(hits, _cap_order(), 1).select(
        "coin_id", "symbol", "name", "current_price", "market_cap", "fetched_at")


def top_markets_page(spark: SparkSession, folder: str, per_page: int = 20,
                     page: int = 1) -> DataFrame:
    """One page of the latest snapshot by descending market cap."""
    snap = latest_snapshot(quotes(spark, folder))
    last = page * per_page
    ranked = top_k(snap, _cap_order(), last, rank_col="position")
    return ranked.where(F.col("position") > (page - 1) * per_page).select(
        "position", "coin_id", "symbol", "name", "market_cap", "current_price")


def latest_quote_per_coin(spark: SparkSession, folder: str) -> DataFrame:
    """Each coin's most recent quote (greatest ``fetched_at``, then snapshot, then quote)."""
    best = quotes(spark, folder).groupBy("coin_id").agg(F.max(F.struct(
        "fetched_at", "snapshot_id", "quote_id", "current_price", "market_cap",
        "market_cap_rank")).alias("b"))
    return best.select("coin_id", "b.fetched_at", "b.current_price", "b.market_cap",
                       "b.market_cap_rank")


def daily_market_leaders(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """Top ``k`` coins by market cap in each day's last snapshot."""
    q = quotes(spark, folder)
    last = q.groupBy(F.to_date("fetched_at").alias("day")).agg(
        F.max(F.struct("fetched_at", "snapshot_id")).alias("b")) \
        .select("day", F.col("b.snapshot_id").alias("snapshot_id"))
    rows = q.where(F.col("market_cap").isNotNull()).join(last, "snapshot_id")
    w = Window.partitionBy("day").orderBy(F.desc("market_cap"), F.asc("coin_id"))
    ranked = rows.withColumn("position", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("position") <= k).select(
        "day", "position", "coin_id", "symbol", "market_cap")


def requested_symbol_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """For each symbol request, the quote the latest snapshot at that time would answer.

    Within the snapshot the quote with the largest market cap (nulls last)
    wins, then the smallest ``coin_id``, then the smallest ``quote_id``.
    """
    lines = table(spark, folder, "access_log")
    req = lines.select("line_id", F.lower(A.extract_symbol(F.col("value"))).alias("symbol"),
                       A.bracket_time(F.col("value")).alias("ts"))
    req = one_per_line(req.where((F.col("symbol") != "") & F.col("ts").isNotNull()))
    q = quotes(spark, folder)
    snaps = q.groupBy("snapshot_id").agg(F.max("fetched_at").alias("fetched_at"))
    located = latest_snapshot_at(req, "ts", snapshot_intervals(snaps))
    best = q.groupBy("snapshot_id", "symbol").agg(F.min(F.struct(
        F.col("market_cap").isNull().alias("no_cap"), (-F.col("market_cap")).alias("neg_cap"),
        "coin_id", "quote_id", "current_price")).alias("b")) \
        .select("snapshot_id", "symbol", "b.coin_id", "b.current_price")
    out = located.join(best, ["snapshot_id", "symbol"], "left")
    return out.select("line_id", "symbol", "snapshot_id", "coin_id", "current_price",
                      F.col("coin_id").isNotNull().alias("found"))


# Reference SQL (DuckDB).

_QUOTES_SQL = "(SELECT DISTINCT ON (quote_id) * FROM market_quotes ORDER BY quote_id)"
_LATEST_SQL = f"""(SELECT * FROM {_QUOTES_SQL} WHERE snapshot_id =
  (SELECT snapshot_id FROM {_QUOTES_SQL} ORDER BY fetched_at DESC, snapshot_id DESC LIMIT 1))"""

MARKET_SNAPSHOTS_INGEST_SQL = f"SELECT {', '.join(QUOTE_COLUMNS)} FROM {_QUOTES_SQL}"

MARKET_LOOKUP_SQL = f"""
SELECT coin_id, symbol, name, current_price, market_cap, fetched_at FROM {_LATEST_SQL}
WHERE symbol = lower('PAN') ORDER BY market_cap DESC NULLS LAST, coin_id LIMIT 1
"""

TOP_MARKETS_PAGE_SQL = f"""
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY market_cap DESC NULLS LAST, coin_id) AS INTEGER) AS position,
  coin_id, symbol, name, market_cap, current_price FROM {_LATEST_SQL}) WHERE position BETWEEN 1 AND 20
"""

LATEST_QUOTE_PER_COIN_SQL = f"""
SELECT coin_id, fetched_at, current_price, market_cap, market_cap_rank FROM (
  SELECT *, row_number() OVER (PARTITION BY coin_id ORDER BY fetched_at DESC, snapshot_id DESC, quote_id DESC) AS r
  FROM {_QUOTES_SQL}) WHERE r = 1
"""

DAILY_MARKET_LEADERS_SQL = f"""
WITH q AS {_QUOTES_SQL},
last AS (SELECT CAST(fetched_at AS DATE) AS day, arg_max(snapshot_id, (fetched_at, snapshot_id)) AS snapshot_id
         FROM q GROUP BY 1)
SELECT day, CAST(position AS INTEGER) AS position, coin_id, symbol, market_cap FROM (
  SELECT last.day, q.coin_id, q.symbol, q.market_cap,
         row_number() OVER (PARTITION BY last.day ORDER BY q.market_cap DESC, q.coin_id) AS position
  FROM q JOIN last USING (snapshot_id) WHERE q.market_cap IS NOT NULL) WHERE position <= 20
"""

REQUESTED_SYMBOL_QUOTES_SQL = f"""
WITH q AS {_QUOTES_SQL},
snaps AS (SELECT snapshot_id, max(fetched_at) AS fetched_at FROM q GROUP BY 1),
req AS (SELECT line_id, lower(regexp_extract(value, 'GET /api/cryptos\\?symbol=([a-zA-Z0-9]+)', 1)) AS symbol,
               try_strptime(regexp_extract(value, ' \\[([^\\]]*)\\]', 1), '%d/%b/%Y %H:%M:%S') AS ts
        FROM (SELECT line_id, any_value(value) AS value FROM access_log GROUP BY line_id)),
r AS (SELECT * FROM req WHERE symbol <> '' AND ts IS NOT NULL),
loc AS (SELECT r.*, (SELECT snapshot_id FROM snaps s WHERE s.fetched_at <= r.ts
                     ORDER BY s.fetched_at DESC, s.snapshot_id DESC LIMIT 1) AS snapshot_id FROM r),
b AS (SELECT snapshot_id, symbol,
             arg_min({{'coin_id': coin_id, 'price': current_price}}, (market_cap IS NULL, -market_cap, coin_id, quote_id)) AS w
      FROM q GROUP BY 1, 2),
best AS (SELECT snapshot_id, symbol, w.coin_id AS coin_id, w.price AS current_price FROM b)
SELECT loc.line_id, loc.symbol, loc.snapshot_id, best.coin_id, best.current_price, best.coin_id IS NOT NULL AS found
FROM loc LEFT JOIN best ON best.snapshot_id = loc.snapshot_id AND best.symbol = loc.symbol
"""
