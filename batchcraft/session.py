"""Session construction and the shared work folder for jobs that write.

Jobs that persist intermediate or final tables write below one shared
folder.  On a cluster that folder is the one named by ``spark.checkpoint.dir``
(it must be visible to every executor).  Only a local session without that
setting gets a private temporary folder, so tests and local runs work too.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_ROOTS: dict[str, str] = {}


def build_session(master: str | None = None, app_name: str = "batchcraft",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with adaptive execution, UTC time and no web UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder below which jobs write their tables.

    Taken from ``spark.checkpoint.dir``; otherwise from the checkpoint folder
    already set on the SparkContext.  A local session with neither gets a new
    temporary folder, which also becomes its checkpoint folder.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir", None)
        except Exception:
            root = None
    if not root:
        root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder shared by all executors")
    key = sc.applicationId
    if key not in _LOCAL_ROOTS:
        _LOCAL_ROOTS[key] = tempfile.mkdtemp(prefix="batchcraft-")
        sc.setCheckpointDir(_LOCAL_ROOTS[key])
    return _LOCAL_ROOTS[key]


def new_work_path(spark: SparkSession, job: str) -> str:
    """A fresh, not yet existing folder path for one run of ``job``."""
    return os.path.join(work_root(spark), "batchcraft", f"{job}-{uuid.uuid4().hex[:12]}")


def new_table_name(job: str) -> str:
    """A fresh catalog table name for one run of ``job``."""
    return f"{job}_{uuid.uuid4().hex[:12]}"
