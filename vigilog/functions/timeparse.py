"""Zone-free parsing of the time formats the service writes.

All stored times are local wall-clock times without a zone.  Text is parsed as
an instant with an explicit ``+0000`` offset and turned back into the same
wall-clock time by epoch arithmetic, so the session time zone never shifts
it.  Invalid dates (31 February, hour 25) give null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F




LOG_TIME_PATTERN = r"^(\d{2})/([A-Za-z]{3})/(\d{4}) (\d{2}):(\d{2}):(\d{2})\z"
ISO_TIME_PATTERN = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})\z"


_EPOCH = "1970-01-01 00:00:00"


def _wall_clock(text: Column, pattern: str) -> Column:
    """Parse ``text`` as a UTC instant (explicit offset, so the session zone plays no part)
    and return the same wall-clock time as ``timestamp_ntz``; null if it does not parse."""
    instant = F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit(pattern + " Z"))
    return F.timestamp_add("SECOND", F.unix_seconds(instant),
                           F.lit(_EPOCH).cast("timestamp_ntz"))


def parse_log_time(text: Column) -> Column:
    """``dd/MMM/yyyy HH:mm:ss`` (English month, any case) to ``timestamp_ntz``; null if invalid."""
    return _wall_clock(text, "dd/MMM/yyyy HH:mm:ss")


def parse_iso_time(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` to ``timestamp_ntz``; null if missing or invalid."""
    return F.when(text.rlike(ISO_TIME_PATTERN), _wall_clock(text, "yyyy-MM-dd HH:mm:ss"))


# English month abbreviations in calendar order, as the access log writes them.
MONTH_ABBREVIATIONS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun",
                       "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

# Spark's date_format and timestamp_diff read a timestamp_ntz through the
# session time zone, which shifts wall-clock times inside a daylight-saving
# gap.  The helpers below use only date and clock fields, which never shift.


def format_log_time(ts: Column) -> Column:
    """Render a zoneless timestamp as ``dd/MMM/yyyy HH:mm:ss`` (seconds truncated)."""
    months = F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS])
    return F.concat(F.lpad(F.dayofmonth(ts).cast("string"), 2, "0"), F.lit("/"),
                    F.element_at(months, F.month(ts)), F.lit("/"),
                    F.lpad(F.year(ts).cast("string"), 4, "0"), F.lit(" "),
                    F.substring(ts.cast("string"), 12, 8))


def format_iso_time(ts: Column) -> Column:
    """Render a zoneless timestamp as ``yyyy-MM-dd HH:mm:ss``."""
    return F.substring(ts.cast("string"), 1, 19)


def _epoch_minute_seconds(ts: Column) -> Column:
    days = F.unix_date(F.to_date(ts)).cast("bigint")
    return days * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 of a zoneless timestamp."""
    return _epoch_minute_seconds(ts) + F.second(ts)


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a zoneless timestamp."""
    frac = (F.extract(F.lit("SECOND"), ts) * 1000000).cast("bigint")
    return _epoch_minute_seconds(ts) * 1000000 + frac


def parse_utc_time(text: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss.SSSZ`` to the same wall-clock ``timestamp_ntz``; null if invalid."""
    whole = F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z\z"),
                   _wall_clock(F.substring(text, 1, 19), "yyyy-MM-dd'T'HH:mm:ss"))
    return F.timestamp_add("MICROSECOND", F.substring(text, 21, 3).try_cast("int") * 1000, whole)


def clock_seconds(text: Column, with_seconds: bool) -> Column:
    """Seconds after midnight of a trimmed ``HH:mm:ss`` (or ``HH:mm``) text; null if invalid.

    Exactly two digits per field, hour 00-23, minute and second 00-59.
    """
    t = F.trim(text)
    if with_seconds:
        p = r"^([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])\z"
        secs = (F.regexp_extract(t, p, 1).cast("int") * 3600
                + F.regexp_extract(t, p, 2).cast("int") * 60
                + F.regexp_extract(t, p, 3).cast("int"))
    else:
        p = r"^([01][0-9]|2[0-3]):([0-5][0-9])\z"
        secs = (F.regexp_extract(t, p, 1).cast("int") * 3600
                + F.regexp_extract(t, p, 2).cast("int") * 60)
    return F.when(t.rlike(p), secs)


def hour_floor(ts: Column) -> Column:
    """The zoneless timestamp truncated to its hour."""
    secs = epoch_seconds(ts)
    return F.timestamp_add("SECOND", secs - F.pmod(secs, F.lit(3600)),
                           F.lit(_EPOCH).cast("timestamp_ntz"))
