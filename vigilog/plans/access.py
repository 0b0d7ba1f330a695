"""Access-log questions: symbols requested, routes, clients, parsing and history.

Every plan first reduces a line to the few small columns it needs, then drops
redelivered copies by ``line_id``, so the de-duplicating shuffle never carries
the (possibly several KB) raw line unless the answer needs it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigilog.functions import access as A
from vigilog.functions.timeparse import epoch_seconds, hour_floor
from vigilog.operators.sequence import chunk_column, running_max_before, sequence_numbers
from vigilog.operators.topk import top_k
from vigilog.plans.common import landed, one_per_line, table
from vigilog.sources.files import scan_log_text


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "access_log")


def symbol_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Per line, the alphanumeric symbol after ``GET /api/cryptos?symbol=``, or empty."""
    lines = _lines(spark, folder)
    return one_per_line(lines.select("line_id", A.extract_symbol(F.col("value")).alias("symbol")))


def symbol_extract_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Per line, the undecoded text after the symbol marker up to the next space, or null."""
    lines = _lines(spark, folder)
    return one_per_line(lines.select("line_id",
                                     A.extract_raw_symbol(F.col("value")).alias("raw_symbol")))


def symbol_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct lines that request a symbol: ``line_id, symbol``."""
    lines = _lines(spark, folder)
    sym = lines.select("line_id", A.extract_symbol(F.col("value")).alias("symbol"))
    return one_per_line(sym.where(F.col("symbol") != ""))


def count_by_symbol(symbol_rows: DataFrame) -> DataFrame:
    """Requests per symbol, case-sensitive (partial and final hash aggregate)."""
    return symbol_rows.groupBy("symbol").agg(F.count(F.lit(1)).alias("requests"))


def symbol_request_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of distinct lines per requested symbol; ``abc`` and ``ABC`` count apart."""
    return count_by_symbol(symbol_lines(spark, folder))


def popular_symbol(spark: SparkSession, folder: str) -> DataFrame:
    """The most requested symbol and its count; ties go to the smallest symbol."""
    counts = symbol_request_counts(spark, folder)
    return top_k(counts, [F.desc("requests"), F.asc("symbol")], 1)


def popular_symbol_in_files(spark: SparkSession, path: str) -> DataFrame:
    """The most requested symbol in the access-log files under ``path``, every line counting."""
    symbols = scan_log_text(spark, path).select(A.extract_symbol(F.col("value")).alias("symbol"))
    return top_k(count_by_symbol(symbols.where(F.col("symbol") != "")), [F.desc("requests"), F.asc("symbol")], 1)


def top_symbols(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` most requested symbols, ranked from 1."""
    counts = symbol_request_counts(spark, folder)
    ranked = top_k(counts, [F.desc("requests"), F.asc("symbol")], k, rank_col="rank")
    return ranked.select("rank", "symbol", "requests")


def symbol_requests_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per symbol per hour of the time the line carries (late lines in their own hour)."""
    lines = _lines(spark, folder)
    rows = lines.select("line_id", A.extract_symbol(F.col("value")).alias("symbol"),
                        hour_floor(A.bracket_time(F.col("value"))).alias("hour"))
    rows = one_per_line(rows.where((F.col("symbol") != "") & F.col("hour").isNotNull()))
    return rows.groupBy("hour", "symbol").agg(F.count(F.lit(1)).alias("requests"))


def unknown_symbol_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Requested symbols (lower-cased) that match no coin, with their request counts.

    Counts are reduced to one row per symbol before the anti join, so the join
    only ever sees two small tables.
    """
    lowered = symbol_lines(spark, folder).select(F.lower("symbol").alias("symbol"))
    counts = count_by_symbol(lowered)
    coins = table(spark, folder, "coins").select("symbol")
    return counts.join(coins, "symbol", "left_anti")


def parsed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct line: ids plus ip, ts, method, target, protocol and status."""
    lines = one_per_line(_lines(spark, folder))
    return A.with_access_fields(lines, keep=["line_id", "file_id", "line_no"])


def access_log_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Typed request fields per distinct line; unparsable lines carry nulls in all six."""
    return parsed_lines(spark, folder)


def access_log_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct lines that do not match the access-line pattern: ``line_id, value``."""
    lines = one_per_line(_lines(spark, folder))
    return lines.where(~F.col("value").rlike(A.ACCESS_LINE_PATTERN)).select("line_id", "value")


def requests_by_route(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per (method, route) and how many had status 200; unparsable lines dropped."""
    lines = _lines(spark, folder)
    fields = A.with_access_fields(lines, keep=["line_id"])
    rows = fields.where(F.col("method").isNotNull()).select(
        "line_id", "method", A.route_of(F.col("target")).alias("route"), "status")
    rows = one_per_line(rows)
    return rows.groupBy("method", "route").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("status") == 200, 1)).alias("ok"))


def distinct_clients_daily_approx(spark: SparkSession, folder: str,
                                  relative_error: float = 0.01) -> DataFrame:
    """Approximate distinct client addresses per day (HyperLogLog++).

    Redelivered copies repeat the same address and day, so they cannot change
    a distinct count and no de-duplicating shuffle is needed.
    """
    lines = _lines(spark, folder)
    fields = A.with_access_fields(lines, keep=[])
    rows = fields.where(F.col("ip").isNotNull() & F.col("ts").isNotNull())
    return rows.groupBy(F.to_date("ts").alias("day")).agg(
        F.approx_count_distinct("ip", relative_error).alias("clients"))


def symbol_heavy_hitters_approx(spark: SparkSession, folder: str,
                                share: float = 0.01) -> DataFrame:
    """Symbols taking at least ``share`` of all symbol requests, with their counts.

    The per-symbol counts are exact (a partial hash aggregate), which is well
    within the tolerance of a heavy-hitter sketch and no dearer at scale.
    """
    counts = symbol_request_counts(spark, folder)
    total = counts.agg(F.sum("requests")).scalar()
    return counts.where(F.col("requests") >= F.lit(share) * total) \
                 .select("symbol", F.col("requests").alias("requests_estimate"))


def access_log_late_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines logged earlier than some line written before them in the same file.

    ``lateness_seconds`` is how far the line's time lies behind the greatest
    time of the file's earlier lines; its distribution sizes stream watermarks.
    """
    lines = _lines(spark, folder).select("line_id", "file_id", "line_no",
                                         A.bracket_time(F.col("value")).alias("ts"))
    rows = one_per_line(lines).where(F.col("ts").isNotNull())
    rows = running_max_before(rows, "ts", group_col="file_id", order_col="line_no")
    late = rows.where(F.col("ts") < F.col("prev_max"))
    return late.select("line_id", "file_id", "line_no", "ts",
                       (epoch_seconds(F.col("prev_max")) - epoch_seconds(F.col("ts")))
                       .cast("bigint").alias("lateness_seconds"))


def stream_watermark_report(spark: SparkSession, folder: str) -> DataFrame:
    """What each watermark delay would drop: late lines later than it, and their share.

    One row for 0 and for each distinct lateness; the running sum goes over these few rows.
    """
    late = access_log_late_lines(spark, folder).groupBy(F.col("lateness_seconds").alias("delay_seconds")).agg(
        F.count("*").alias("lines"))
    zero = late.select(F.lit(0).cast("bigint").alias("delay_seconds"), F.lit(0).cast("bigint").alias("lines"))
    steps = late.union(zero.distinct())
    above = Window.orderBy(F.desc("delay_seconds")).rowsBetween(Window.unboundedPreceding, -1)
    dropped = F.coalesce(F.sum("lines").over(above), F.lit(0))
    total = F.sum("lines").over(Window.partitionBy())
    return steps.select("delay_seconds", dropped.alias("dropped_lines"),
                        (dropped / total).alias("dropped_share"))


def symbol_requests_by_host(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per symbol and writing node, to see whether nodes serve alike; case is kept."""
    lines = _lines(spark, folder).select(
        "line_id", "file_id", F.regexp_extract("value", r"GET /api/cryptos\?symbol=([a-zA-Z0-9]+)", 1).alias("symbol"))
    counts = one_per_line(lines).where("symbol != ''").groupBy("file_id", "symbol").agg(F.count("*").alias("n"))
    hosts = landed(spark, folder).select("file_id", "host")
    return counts.join(hosts, "file_id", "left").groupBy("host", "symbol").agg(F.sum("n").alias("requests"))


def arrival_ordered(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Number rows 1.. by their file's ``landed_at``, then ``file_id``, then ``line_no``."""
    with_land = rows.join(files.select("file_id", "landed_at"), "file_id")
    blocks = with_land.withColumn("_chunk", chunk_column("line_no"))
    seq = sequence_numbers(blocks, ["landed_at", "file_id", "_chunk"], [F.col("line_no")])
    return seq.drop("_chunk")


def access_history(spark: SparkSession, folder: str) -> DataFrame:
    """The whole request history in arrival order: ``seq, line_id, value``."""
    lines = one_per_line(_lines(spark, folder))
    seq = arrival_ordered(lines, landed(spark, folder))
    return seq.select("seq", "line_id", "value")


def decode_access_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct line percent-decoded once (``+`` and stray ``%`` kept)."""
    lines = one_per_line(_lines(spark, folder))
    return lines.select("line_id", A.percent_decode(F.col("value")).alias("decoded"))


def request_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Per line, the decoded text between the first ``symbol=`` and the last later `` HTTP/1.1``."""
    lines = one_per_line(_lines(spark, folder))
    decoded = A.percent_decode(F.col("value"))
    return lines.select("line_id", A.extract_payload(decoded).alias("payload"))


# Reference SQL (DuckDB, tables registered as views under their names) stating
# what the plans above return; the test suite compares the two.

DISTINCT_LINES_SQL = "(SELECT line_id, any_value(file_id) AS file_id, any_value(line_no) AS line_no, any_value(value) AS value FROM access_log GROUP BY line_id)"

SYMBOL_EXTRACT_SQL = f"""
SELECT line_id, regexp_extract(value, 'GET /api/cryptos\\?symbol=([a-zA-Z0-9]+)', 1) AS symbol
FROM {DISTINCT_LINES_SQL}
"""

SYMBOL_EXTRACT_RAW_SQL = f"""
SELECT line_id,
       CASE WHEN strpos(value, '/api/cryptos?symbol=') > 0
            THEN regexp_extract(value, '/api/cryptos\\?symbol=([^ ]*)', 1) END AS raw_symbol
FROM {DISTINCT_LINES_SQL}
"""

SYMBOL_REQUEST_COUNTS_SQL = f"""
SELECT symbol, count(*) AS requests FROM (
  SELECT regexp_extract(value, 'GET /api/cryptos\\?symbol=([a-zA-Z0-9]+)', 1) AS symbol
  FROM {DISTINCT_LINES_SQL}) WHERE symbol <> '' GROUP BY symbol
"""

POPULAR_SYMBOL_SQL = f"""
SELECT symbol, requests FROM ({SYMBOL_REQUEST_COUNTS_SQL})
ORDER BY requests DESC, symbol ASC LIMIT 1
"""

TOP_SYMBOLS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY requests DESC, symbol ASC) AS INTEGER) AS rank, symbol, requests
FROM ({SYMBOL_REQUEST_COUNTS_SQL}) ORDER BY requests DESC, symbol ASC LIMIT 10
"""

SYMBOL_REQUESTS_HOURLY_SQL = f"""
SELECT date_trunc('hour', ts) AS hour, symbol, count(*) AS requests FROM (
  SELECT regexp_extract(value, 'GET /api/cryptos\\?symbol=([a-zA-Z0-9]+)', 1) AS symbol,
         try_strptime(regexp_extract(value, ' \\[([^\\]]*)\\]', 1), '%d/%b/%Y %H:%M:%S') AS ts
  FROM {DISTINCT_LINES_SQL}) WHERE symbol <> '' AND ts IS NOT NULL GROUP BY 1, 2
"""

UNKNOWN_SYMBOL_REQUESTS_SQL = f"""
SELECT lower(symbol) AS symbol, count(*) AS requests FROM (
  SELECT regexp_extract(value, 'GET /api/cryptos\\?symbol=([a-zA-Z0-9]+)', 1) AS symbol
  FROM {DISTINCT_LINES_SQL}) WHERE symbol <> ''
  AND lower(symbol) NOT IN (SELECT symbol FROM coins) GROUP BY 1
"""

_PARSE = r"""regexp_extract(value, '^(\S+) \S+ \S+ \[([^\]]+)\] "(\S+) (.*) (HTTP/[0-9.]+)" (\d{3})$', ['ip', 't', 'method', 'target', 'protocol', 'status'], 's')"""

ACCESS_LOG_INGEST_SQL = f"""
SELECT line_id, file_id, line_no,
       CASE WHEN m.ip <> '' THEN m.ip END AS ip,
       CASE WHEN m.ip <> '' THEN try_strptime(m.t, '%d/%b/%Y %H:%M:%S') END AS ts,
       CASE WHEN m.ip <> '' THEN m.method END AS method,
       CASE WHEN m.ip <> '' THEN m.target END AS target,
       CASE WHEN m.ip <> '' THEN m.protocol END AS protocol,
       CASE WHEN m.ip <> '' THEN CAST(m.status AS INTEGER) END AS status
FROM (SELECT line_id, file_id, line_no, {_PARSE} AS m FROM {DISTINCT_LINES_SQL})
"""

REQUESTS_BY_ROUTE_SQL = f"""
SELECT method, split_part(target, '?', 1) AS route, count(*) AS requests,
       count(*) FILTER (WHERE status = 200) AS ok
FROM ({ACCESS_LOG_INGEST_SQL}) WHERE method IS NOT NULL GROUP BY 1, 2
"""

ACCESS_LOG_LATE_LINES_SQL = f"""
SELECT line_id, file_id, line_no, ts, date_diff('second', ts, prev_max) AS lateness_seconds FROM (
  SELECT *, max(ts) OVER (PARTITION BY file_id ORDER BY line_no
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
  FROM (SELECT line_id, file_id, line_no,
               try_strptime(regexp_extract(value, ' \\[([^\\]]*)\\]', 1), '%d/%b/%Y %H:%M:%S') AS ts
        FROM {DISTINCT_LINES_SQL}) WHERE ts IS NOT NULL)
WHERE ts < prev_max
"""

ACCESS_HISTORY_SQL = f"""
SELECT row_number() OVER (ORDER BY f.landed_at, l.file_id, l.line_no) AS seq, l.line_id, l.value
FROM {DISTINCT_LINES_SQL} l JOIN landed_files f USING (file_id)
"""
