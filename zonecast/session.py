"""Session helpers: building a session and locating the shared work folder.

Jobs that publish tables (day partitions, snapshots, models, manifests) write
under the folder named by ``spark.checkpoint.dir``. On a cluster that setting
points at shared storage; the library never invents a machine-local location
there.
"""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "zonecast", **conf: str) -> SparkSession:
    """Return a session configured for the library's jobs.

    Adaptive execution is on so that shuffle partitions coalesce and skewed
    joins split at runtime; the session clock is UTC so that instants
    (``logged_at``) and windows align to UTC; wall-clock pickup and target
    times are ``TIMESTAMP_NTZ`` and do not depend on it.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_job_settings(spark)
    return spark


def apply_job_settings(spark: SparkSession) -> None:
    """Settings every job relies on, applied to an existing session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    directory = spark.conf.get(CHECKPOINT_CONF, None)
    if directory:
        spark.sparkContext.setCheckpointDir(directory)


def work_root(spark: SparkSession) -> str:
    """The shared folder for published tables, taken from ``spark.checkpoint.dir``.

    Where the setting is missing, a session that runs on this machine alone gets
    a new temporary folder for its lifetime; on a cluster there is no such
    folder that all executors see, so the job is refused.
    """
    directory = spark.conf.get(CHECKPOINT_CONF, None)
    if not directory and re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
        directory = tempfile.mkdtemp(prefix="zonecast-")
        spark.conf.set(CHECKPOINT_CONF, directory)
        spark.sparkContext.setCheckpointDir(directory)
    if not directory:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage before running jobs that publish tables"
        )
    return directory.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared work folder."""
    return "/".join([work_root(spark), "zonecast", *parts])


def dataset_key(*paths: str) -> str:
    """A short stable key naming a set of input locations, for per-input output folders."""
    digest = hashlib.sha1("\n".join(os.path.abspath(p) if "://" not in p else p for p in paths).encode())
    return digest.hexdigest()[:16]


def run_id() -> str:
    """A fresh identifier for a job run."""
    return uuid.uuid4().hex
