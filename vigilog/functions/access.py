"""Expressions over access-log lines.

A line is ``<ip> - - [dd/Mon/yyyy HH:mm:ss] "<METHOD> <target> HTTP/1.1" <status>``
with the query still percent-encoded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilog.functions.timeparse import format_log_time, parse_log_time

# Whole-line pattern: ip, time text, method, target (greedy), protocol, status.
ACCESS_LINE_PATTERN = r'(?s)^(\S+) \S+ \S+ \[([^\]]+)\] "(\S+) (.*) (HTTP/[0-9.]+)" (\d{3})\z'
# The batch popularity report counts the alphanumeric symbol of GET requests.
SYMBOL_PATTERN = r"GET /api/cryptos\?symbol=([a-zA-Z0-9]+)"
# The running counter takes everything after this marker up to the next space.
RAW_SYMBOL_MARKER = "/api/cryptos?symbol="
# The bracketed time after the first " [".
BRACKET_TIME_PATTERN = r" \[([^\]]*)\]"

PARSED_FIELDS = ("ip", "ts", "method", "target", "protocol", "status")


_SEP = "\u0001"


def access_parts(value: Column) -> Column:
    """The six groups of a whole-line match as an array, or null when the line does not match.

    One regex pass: the match is rewritten into separator-joined groups and
    split.  A line that itself contains the separator takes the slower path
    of one extraction per group.
    """
    p = ACCESS_LINE_PATTERN
    joined = F.regexp_replace(value, p, _SEP.join(f"${i}" for i in range(1, 7)))
    parts = F.split(joined, _SEP, -1)
    slow = F.array(*[F.regexp_extract(value, p, i) for i in range(1, 7)])
    return (F.when(F.instr(value, _SEP) == 0, F.when(F.size(parts) == 6, parts))
            .when(value.rlike(p), slow))


def access_fields(parts: Column) -> list[Column]:
    """ip, ts, method, target, protocol, status from :func:`access_parts` (all null if null)."""
    return [
        F.get(parts, 0).alias("ip"),
        parse_log_time(F.get(parts, 1)).alias("ts"),
        F.get(parts, 2).alias("method"),
        F.get(parts, 3).alias("target"),
        F.get(parts, 4).alias("protocol"),
        F.get(parts, 5).try_cast("int").alias("status"),
    ]


def with_access_fields(df: DataFrame, value_col: str = "value", keep: list[str] | None = None
                       ) -> DataFrame:
    """Project ``keep`` columns plus the six parsed fields of ``value_col``.

    The parts array is computed in its own projection so the line regex runs
    once per row; Spark does not inline an expensive expression that is used
    several times.
    """
    keep = list(df.columns) if keep is None else keep
    staged = df.select(*keep, access_parts(F.col(value_col)).alias("_parts"))
    return staged.select(*keep, *access_fields(F.col("_parts")))


def extract_symbol(value: Column) -> Column:
    """Alphanumeric symbol of ``GET /api/cryptos?symbol=``; empty string when absent."""
    return F.regexp_extract(value, SYMBOL_PATTERN, 1)


def extract_raw_symbol(value: Column) -> Column:
    """Undecoded text after the first symbol marker up to the next space; null without a marker."""
    return F.when(F.instr(value, RAW_SYMBOL_MARKER) > 0,
                  F.regexp_extract(value, r"/api/cryptos\?symbol=([^ ]*)", 1))


def bracket_time(value: Column) -> Column:
    """The time inside the first `` [...]`` of a line, parsed; null if absent or invalid."""
    return parse_log_time(F.regexp_extract(value, BRACKET_TIME_PATTERN, 1))


def client_ip(value: Column) -> Column:
    """Token 0 of the line, up to its first space."""
    return F.substring_index(value, " ", 1)


def percent_decode(value: Column) -> Column:
    """Decode ``%XX`` escapes once, keeping ``+`` and stray ``%`` as they are.

    Runs of escaped bytes are read as UTF-8 with each maximal invalid subpart
    becoming one U+FFFD.  The JVM decoder already does so, except that it
    swallows an encoded surrogate (``ED`` followed by ``A0``-``BF``) whole; that
    lead byte is rewritten to an encoded U+FFFD first, so its continuation bytes
    then decode to one U+FFFD each.
    """
    escaped = F.regexp_replace(value, r"\+", "%2B")
    escaped = F.regexp_replace(escaped, r"%(?![0-9A-Fa-f]{2})", "%25")
    escaped = F.regexp_replace(escaped, r"%[Ee][Dd](?=%[AaBb][0-9A-Fa-f])", "%EF%BF%BD")
    return F.try_url_decode(escaped)


def extract_payload(decoded: Column) -> Column:
    """Text after the first ``symbol=`` up to the last later `` HTTP/1.1``; null if either is missing."""
    p = r"(?s)symbol=(.*) HTTP/1\.1"
    return F.when(decoded.rlike(p), F.regexp_extract(decoded, p, 1))


def route_of(target: Column) -> Column:
    """Target path up to, not including, its first ``?``."""
    return F.substring_index(target, "?", 1)


def render_access_line(client: Column, ts: Column, method: Column, route: Column,
                       query: Column, status: Column | None = None) -> Column:
    """Render a served request as an access line; the ``?`` is written even for an empty query.

    A newline inside the query is written as the two characters ``\\n`` so one
    request stays one line.
    """
    status = F.lit(200) if status is None else status
    q = F.replace(F.coalesce(query, F.lit("")), F.lit("\n"), F.lit("\\n"))
    return F.format_string('%s - - [%s] "%s %s?%s HTTP/1.1" %d',
                           client, format_log_time(ts), method, route, q, status)


def annotate_suspect(decoded: Column, attack_type: Column) -> Column:
    """The suspect-log annotation: line, space, syringe, type of attack, space, syringe."""
    mark = "\U0001F489"
    return F.concat(decoded, F.lit(f" {mark} Type of attack: "), attack_type, F.lit(f" {mark}"))
