"""Declared schemas of the landed tables and a reader that enforces them.

Every table is read with its declared schema (no inference), so a column that
drifts in type fails at read time instead of silently becoming a string.
Zoneless times are ``timestamp_ntz``: they are local wall-clock times with no
zone, and must not shift with the session time zone.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _I, _S, _D = T.LongType(), T.IntegerType(), T.StringType(), T.DoubleType()
_TS, _DATE = T.TimestampNTZType(), T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "access_log": _schema(("line_id", _L), ("file_id", _L), ("line_no", _I), ("value", _S)),
    "suspect_log": _schema(("line_id", _L), ("file_id", _L), ("line_no", _I), ("value", _S)),
    "cpu_samples": _schema(("file_id", _L), ("line_no", _I), ("cpu_data", _D), ("time", _S)),
    "online_users": _schema(("file_id", _L), ("line_no", _I), ("time", _S), ("online", _I)),
    "landed_files": _schema(("file_id", _L), ("kind", _S), ("host", _S), ("path", _S),
                            ("base_date", _DATE), ("landed_at", _TS)),
    "payload_corpus": _schema(("sample_id", _L), ("text", _S), ("label", _S)),
    "coins": _schema(("coin_id", _L), ("api_id", _S), ("symbol", _S), ("name", _S),
                     ("listed_on", _DATE)),
    "market_quotes": _schema(("quote_id", _L), ("snapshot_id", _L), ("fetched_at", _TS),
                             ("coin_id", _L), ("symbol", _S), ("name", _S),
                             ("current_price", _D), ("market_cap", _D),
                             ("market_cap_rank", _I), ("total_volume", _D),
                             ("price_change_percentage_24h", _D), ("last_updated", _TS)),
    "request_timings": _schema(("request_id", _L), ("host", _S), ("route", _S), ("query", _S),
                               ("started", _TS), ("ended", _TS)),
    "verdict_posts": _schema(("post_id", _L), ("received_at", _TS), ("prediction", _S)),
    "alert_posts": _schema(("post_id", _L), ("received_at", _TS), ("body", _S)),
    "market_files": _schema(("response_id", _L), ("path", _S), ("fetched_at", _TS), ("landed_at", _TS), ("body", _S)),
    "raw_files": _schema(("raw_id", _L), ("kind", _S), ("name", _S), ("base_date", _DATE), ("content", _S)),
}


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one landed table from ``folder`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))
