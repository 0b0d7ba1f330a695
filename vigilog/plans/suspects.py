"""The suspect log: decoded lines of requests classified as attacks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilog.plans.access import arrival_ordered
from vigilog.plans.common import landed, table


def suspect_history(spark: SparkSession, folder: str) -> DataFrame:
    """The whole suspect log in arrival order; repeated texts stay as their own rows."""
    rows = table(spark, folder, "suspect_log")
    seq = arrival_ordered(rows, landed(spark, folder))
    return seq.select("seq", "line_id", "value")


def positional_fields(value: F.Column) -> list[F.Column]:
    """Split on single spaces and read fields by fixed token positions.

    Token 0 is the address, tokens 3 and 4 the bracketed time, tokens 5 to 8
    the request and token 9 the status.  A normal nine-token line has no token
    9, so its status is null and its real status ends the request.
    """
    tok = F.split(value, " ", -1)
    status_text = F.get(tok, 9)
    return [
        F.get(tok, 0).alias("ip_address"),
        F.concat_ws(" ", F.get(tok, 3), F.get(tok, 4)).alias("timestamp"),
        F.concat_ws(" ", *[F.get(tok, i) for i in range(5, 9)]).alias("request"),
        F.when(status_text.rlike(r"^[0-9]+$"), status_text.try_cast("int")).alias("status_code"),
    ]


def suspect_fields_positional(spark: SparkSession, folder: str) -> DataFrame:
    """Address, time, request and status of each suspect line by token position."""
    rows = table(spark, folder, "suspect_log")
    return rows.select("line_id", *positional_fields(F.col("value")))


SUSPECT_HISTORY_SQL = """
SELECT row_number() OVER (ORDER BY f.landed_at, s.file_id, s.line_no) AS seq, s.line_id, s.value
FROM suspect_log s JOIN landed_files f USING (file_id)
"""

SUSPECT_FIELDS_POSITIONAL_SQL = r"""
SELECT line_id, t[1] AS ip_address, concat_ws(' ', t[4], t[5]) AS timestamp,
       concat_ws(' ', t[6], t[7], t[8], t[9]) AS request,
       CASE WHEN regexp_full_match(t[10], '[0-9]+') THEN TRY_CAST(t[10] AS INTEGER) END AS status_code
FROM (SELECT line_id, string_split(value, ' ') AS t FROM suspect_log)
"""
