"""Batch jobs that write tables, logs and histories.

The plans in :mod:`vigilog.plans` only declare results.  These jobs run them
and store what the service keeps: parsed tables beside quarantines of the
lines that could not be used, fitted models, alert records, exported CSV and
the verdict history.  Outputs that are appended per run go to their own
``batch_id=<n>`` (or ``run=<n>``) partition, so re-running a run overwrites
only its own output.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigilog.plans import (access, activity, alerts, attacks, cpu, latency, market_files, markets, raw_files,
                           verdicts)
from vigilog.session import fresh_dir
from vigilog.sinks.writers import (append_csv, append_text, batch_path, read_or_empty, write_batch_json,
                                   write_batch_parquet)


def _save(df: DataFrame, path: str) -> str:
    df.write.mode("overwrite").parquet(path)
    return path


def ingest_access_log(spark: SparkSession, folder: str, out: str) -> dict[str, str]:
    """Parsed access lines to ``out/parsed``; unparsable lines (id and text) to ``out/quarantine``."""
    return {"parsed": _save(access.access_log_ingest(spark, folder), os.path.join(out, "parsed")),
            "quarantine": _save(access.access_log_quarantine(spark, folder),
                                os.path.join(out, "quarantine"))}


def ingest_cpu_samples(spark: SparkSession, folder: str, out: str) -> dict[str, str]:
    """Timestamped CPU samples to ``out/samples``; blank and invalid lines to ``out/quarantine``."""
    return {"samples": _save(cpu.cpu_samples_ingest(spark, folder), os.path.join(out, "samples")),
            "quarantine": _save(cpu.cpu_samples_quarantine(spark, folder),
                                os.path.join(out, "quarantine"))}


def ingest_online_users(spark: SparkSession, folder: str, out: str) -> dict[str, str]:
    """Timestamped online-user samples to ``out/samples``; invalid lines to ``out/quarantine``."""
    return {"samples": _save(activity.online_users_ingest(spark, folder),
                             os.path.join(out, "samples")),
            "quarantine": _save(activity.online_users_quarantine(spark, folder),
                                os.path.join(out, "quarantine"))}


def ingest_raw_lines(typed: DataFrame, out: str) -> dict[str, str]:
    """Loaded lines of raw files to one table per kind; bad lines with their text to ``out/quarantine``.

    ``typed`` comes from ``raw_files.typed_lines`` or, for a folder of files of any size, from
    ``raw_files.typed_folder_lines``.  It is computed once, into the work folder; blank lines are dropped.
    """
    parsed = _save(typed, fresh_dir(typed.sparkSession, "raw-lines"))
    lines = typed.sparkSession.read.parquet(parsed)
    request = ["ts", "ip", "method", "target", "protocol", "status"]
    fields = {"access": request, "suspect": request, "cpu": ["ts", F.col("measure").alias("cpu")],
              "online": ["ts", F.col("measure").cast("bigint").alias("online")]}
    paths = {kind: _save(lines.where((F.col("kind") == kind) & (F.col("state") == "loaded"))
                         .select("raw_id", "line_no", *columns), os.path.join(out, kind))
             for kind, columns in fields.items()}
    paths["quarantine"] = _save(lines.where("state = 'bad'").select("raw_id", "line_no", "line"),
                                os.path.join(out, "quarantine"))
    return paths


def ingest_payload_corpus(spark: SparkSession, folder: str, out: str) -> dict[str, str]:
    """The training corpus to ``out/corpus``; rows with an unknown label to ``out/quarantine``."""
    return {"corpus": _save(attacks.payload_corpus_ingest(spark, folder),
                            os.path.join(out, "corpus")),
            "quarantine": _save(attacks.corpus_quarantine(spark, folder),
                                os.path.join(out, "quarantine"))}


def append_market_snapshots(spark: SparkSession, folder: str, quotes_table: str) -> str:
    """Append newly landed quotes to the quotes table, skipping ``quote_id`` values it holds."""
    new = markets.market_snapshots_ingest(spark, folder)
    try:
        held = spark.read.parquet(quotes_table).select("quote_id")
        new = new.join(held, "quote_id", "left_anti")
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
    new.write.mode("append").parquet(quotes_table)
    return quotes_table


def store_attack_model(spark: SparkSession, folder: str, out: str) -> str:
    """Fit the attack classifier once and store its weights as ``label, token, log_weight``."""
    return _save(attacks.attack_model(spark, folder), out)


def store_activity_model(spark: SparkSession, folder: str, out: str) -> str:
    """Fit the activity line and store ``slope, intercept, rows``."""
    return _save(activity.activity_model_fit(spark, folder), out)


def write_cpu_alert_records(spark: SparkSession, folder: str, out: str, batch_id: int) -> str:
    """Write the alert records as JSON objects ``{time, Cpu_data}`` in batch ``batch_id``."""
    write_batch_json(cpu.cpu_alert_records(spark, folder), out, batch_id)
    return batch_path(out, batch_id)


def run_cpu_alert_batch(spark: SparkSession, folder: str, history: str, batch_id: int,
                        after: str = cpu.DEFAULT_AFTER) -> str:
    """One monitoring pass; the alerts it emits are recorded in the alert history."""
    new = cpu.as_alert_records(cpu.cpu_alert_batch(spark, folder, after))
    write_batch_json(new, history, batch_id)
    return batch_path(history, batch_id)


#: A loaded market file with its quotes; see :func:`load_market_files`.
LOADED_FILE = T.StructType([
    T.StructField("response_id", T.LongType()), T.StructField("path", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()), T.StructField("elements", T.ArrayType(T.StringType()))])
BROKEN_FILE = T.StructType([
    T.StructField("response_id", T.LongType()), T.StructField("path", T.StringType()),
    T.StructField("body", T.StringType())])


def load_market_files(deliveries: DataFrame, out: str) -> dict[str, str]:
    """Add market files that are not loaded yet to ``out/files``, broken deliveries to ``out/quarantine``.

    A loaded file is one row that holds its path and all its coins, so what is recorded as loaded and
    what was loaded cannot differ: a run that breaks off leaves whole files, and the next run loads the
    others.  :func:`loaded_quotes` reads the quotes.  One run at a time may write to ``out``.
    """
    spark = deliveries.sparkSession
    paths = {"files": os.path.join(out, "files"), "quarantine": os.path.join(out, "quarantine")}
    known = read_or_empty(spark, paths["files"], LOADED_FILE).select("path")
    new = deliveries.join(known, "path", "left_anti")
    market_files.whole_files(new).select(*LOADED_FILE.names).write.mode("append").parquet(paths["files"])
    aside = read_or_empty(spark, paths["quarantine"], BROKEN_FILE).select("response_id")
    market_files.broken_deliveries(deliveries).join(aside, "response_id", "left_anti") \
        .write.mode("append").parquet(paths["quarantine"])
    return paths


def loaded_quotes(spark: SparkSession, out: str) -> DataFrame:
    """The quotes of all market files that :func:`load_market_files` has loaded."""
    return market_files.quotes_in(read_or_empty(spark, os.path.join(out, "files"), LOADED_FILE))


def export_cpu_csv(spark: SparkSession, folder: str, out: str) -> str:
    """Append the samples as headed CSV (``Cpu_data,time``) with full timestamps."""
    append_csv(cpu.cpu_metric_csv_export(spark, folder).select("Cpu_data", "time"), out)
    return out


def append_forecast(spark: SparkSession, folder: str, history: str, run: int) -> str:
    """Append this run's verdict (if any) to the predictions history, one partition per run."""
    verdict = activity.activity_forecast(spark, folder).withColumn("run", F.lit(run))
    write_batch_parquet(verdict, history, run)
    return batch_path(history, run)


def record_verdicts(spark: SparkSession, folder: str, out: str) -> dict[str, str]:
    """Valid verdicts to ``out/history``; invalid posts with their raw text to ``out/quarantine``."""
    return {"history": _save(verdicts.verdict_history(spark, folder),
                             os.path.join(out, "history")),
            "quarantine": _save(verdicts.verdict_quarantine(spark, folder),
                                os.path.join(out, "quarantine"))}


def record_alert_history(spark: SparkSession, folder: str, out: str) -> dict[str, str]:
    """Parsed alert elements to ``out/history``; bodies that are not JSON arrays to ``out/quarantine``."""
    posts = spark.read.parquet(os.path.join(folder, "alert_posts.parquet"))
    return {"history": _save(alerts.alert_history(spark, folder), os.path.join(out, "history")),
            "quarantine": _save(alerts.invalid_alert_bodies(posts),
                                os.path.join(out, "quarantine"))}


def append_rendered_lines(spark: SparkSession, folder: str, log_folder: str) -> str:
    """Append served requests as access lines, as new text files in the log folder."""
    append_text(latency.render_access_lines(spark, folder), "line", log_folder)
    return log_folder


def append_new_suspects(spark: SparkSession, folder: str, suspect_folder: str) -> str:
    """Append the decoded lines of suspects the suspect log lacks, newlines escaped."""
    append_text(attacks.new_suspects(spark, folder), "decoded", suspect_folder)
    return suspect_folder
