"""Spark session settings and shared output folders.

Jobs that write tables or files put them under a shared folder that every
executor can reach. On a cluster that folder is the one named by
``spark.checkpoint.dir``; the same folder holds the lineage checkpoints.
When a local session has no such setting (a laptop, a unit test), one is
created once per process and registered as the checkpoint folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_FALLBACK: dict[str, str] = {}

# Settings a job needs for predictable results: UTC wall-clock semantics,
# adaptive execution (runtime broadcast conversion, skew splits, partition
# coalescing) and Arrow transfer for the few pandas-backed steps.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "pitchside",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings jobs rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the session names none, a local master gets a folder made once per
    process; on a cluster that is an error, since executors couldn't see it.
    """
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        # getCheckpointDir returns <root>/<application uuid>; keep the root.
        return os.path.dirname(current.rstrip("/"))
    if not spark.sparkContext.master.startswith("local[") and spark.sparkContext.master != "local":
        raise ValueError("Set spark.checkpoint.dir to a folder that the driver and all executors share")
    if "root" not in _LOCAL_FALLBACK:
        _LOCAL_FALLBACK["root"] = tempfile.mkdtemp(prefix="pitchside-")
        spark.sparkContext.setCheckpointDir(_LOCAL_FALLBACK["root"])
    return _LOCAL_FALLBACK["root"]


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/pitchside/{job}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a shared folder to write to."""
    root = shared_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{root}/rdd-checkpoints")
    return root
