"""Activity verdicts posted back to the service."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilog.functions.timeparse import epoch_seconds, hour_floor
from vigilog.operators.range_window import range_means
from vigilog.operators.sequence import sequence_numbers
from vigilog.operators.topk import top_k
from vigilog.plans.activity import ONLINE_SAMPLES_SQL, THRESHOLD, WINDOW_SECONDS, label_activity, online_samples
from vigilog.plans.common import table

LEVELS = ["high", "low"]


def latest_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """The most recently received verdict as stored (unvalidated), or no row."""
    posts = table(spark, folder, "verdict_posts")
    return top_k(posts, [F.desc("received_at"), F.desc("post_id")], 1) \
        .select("post_id", "received_at", "prediction")


def _level(prediction: F.Column) -> F.Column:
    return F.lower(F.regexp_replace(prediction, r"^\s+|\s+$", ""))


def _valid_posts(spark: SparkSession, folder: str) -> DataFrame:
    posts = table(spark, folder, "verdict_posts").withColumn("level", _level(F.col("prediction")))
    return posts.where(F.col("level").isin(LEVELS))


def verdict_history(spark: SparkSession, folder: str) -> DataFrame:
    """Valid verdicts (``high``/``low`` after trimming and lower-casing) in arrival order."""
    valid = _valid_posts(spark, folder) \
                 .withColumn("_hour", hour_floor(F.col("received_at")))
    seq = sequence_numbers(valid, ["_hour"], [F.col("received_at"), F.col("post_id")])
    return seq.select("seq", "post_id", "received_at", "level")


def verdict_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Posts whose prediction is not a valid level: ``post_id`` and the raw prediction."""
    posts = table(spark, folder, "verdict_posts")
    level = _level(F.col("prediction"))
    return posts.where(level.isNull() | ~level.isin(LEVELS)).select("post_id", "prediction")


def verdict_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid verdict beside what really followed it.

    A verdict is judged by the mean number of users online from the second it was received to five
    minutes later, both included.  Without a sample in that time nothing can be said: the mean, its
    level and ``correct`` are null.
    """
    posts = _valid_posts(spark, folder).withColumn("second", epoch_seconds(F.col("received_at")))
    samples = online_samples(spark, folder).withColumn("second", epoch_seconds(F.col("ts")))
    means = range_means(samples, "second", "online", {"actual_mean": (0, WINDOW_SECONDS)}, times=posts)
    judged = posts.join(means, "second", "left").withColumn("actual_level", label_activity(F.col("actual_mean"), THRESHOLD))
    return judged.select("post_id", "received_at", "level", "actual_mean", "actual_level",
                         (F.col("level") == F.col("actual_level")).alias("correct"))


LATEST_PREDICTION_SQL = """
SELECT post_id, received_at, prediction FROM verdict_posts ORDER BY received_at DESC, post_id DESC LIMIT 1
"""

VERDICT_HISTORY_SQL = r"""
SELECT row_number() OVER (ORDER BY received_at, post_id) AS seq, post_id, received_at, level FROM (
  SELECT *, lower(regexp_replace(prediction, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g')) AS level FROM verdict_posts)
WHERE level IN ('high', 'low')
"""

VERDICT_ACCURACY_SQL = rf"""
SELECT *, level = actual_level AS correct FROM (
  SELECT *, CASE WHEN actual_mean < 30 THEN 'low' WHEN actual_mean >= 30 THEN 'high' END AS actual_level FROM (
    SELECT p.post_id, p.received_at, p.level, avg(s.online) AS actual_mean
    FROM (SELECT post_id, received_at, lower(regexp_replace(prediction, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g')) AS level
          FROM verdict_posts) p
    LEFT JOIN {ONLINE_SAMPLES_SQL} s
      ON s.ts BETWEEN date_trunc('second', p.received_at) AND date_trunc('second', p.received_at) + INTERVAL 300 SECOND
    WHERE p.level IN ('high', 'low') GROUP BY ALL))
"""
