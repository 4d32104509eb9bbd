"""Session settings the jobs rely on, and the shared folder they write to."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC.

    Feed times without an offset are UTC by convention, and zone-less text is
    read in the session zone, so every job that parses or prints times pins it.
    """
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint dir). The
    jobs never fall back to a machine-local folder: on a cluster, executors and
    restarts must all see the same files.
    """
    value = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if not value:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        value = jdir.get() if jdir.isDefined() else None
    if not value and spark.sparkContext.master.startswith("local"):
        # In local mode the local disk is the shared storage: every task and
        # any restart run on this machine.
        import tempfile

        value = tempfile.mkdtemp(prefix="livearrivals-")
        spark.conf.set(CHECKPOINT_DIR_CONF, value)
        spark.sparkContext.setCheckpointDir(value)
    if not value:
        raise RuntimeError(
            f"{CHECKPOINT_DIR_CONF} is not set; point it at a folder every executor can reach"
        )
    return value.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/livearrivals/{job}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``DataFrame.checkpoint`` at the shared folder unless already set."""
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    path = f"{shared_dir(spark)}/checkpoints"
    sc.setCheckpointDir(path)
    return path
