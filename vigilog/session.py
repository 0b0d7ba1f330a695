"""Session construction and the shared work folder.

Jobs that write tables (histories, alert records, stream checkpoints) put them
under the folder the cluster names in ``spark.checkpoint.dir``.  On a cluster
that folder is shared storage; only a local session without the setting gets a
fresh folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"

#: Work folders of local sessions that name none, by application.
_local_roots: dict[str, str] = {}


def build_session(app_name: str = "vigilog", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings the jobs assume.

    * AQE on, with skew-join splitting and partition coalescing, so hot keys
      (one symbol is a tenth of all requests) are split at run time and small
      sides are broadcast only after their real size is measured.
    * Session time zone UTC: all stored times are zoneless wall-clock times.
    * RocksDB state store, so streaming dedup state can exceed memory.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    Reads ``spark.checkpoint.dir`` from the session.  When it is unset and the
    session runs in local mode, a fresh folder is created once for the application
    (and set as the RDD checkpoint folder); a cluster session without the
    setting is an error, because a machine-local folder is not shared.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getConf().get(CHECKPOINT_KEY, None)
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a shared folder before running jobs that write tables")
        root = _local_roots.get(spark.sparkContext.applicationId)
        if not root:
            root = _local_roots[spark.sparkContext.applicationId] = tempfile.mkdtemp(prefix="vigilog-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd-checkpoints"))
    return root


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder under the work root for one run of a job."""
    return os.path.join(work_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")
