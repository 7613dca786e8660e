"""Spark session settings and the shared folder for stage tables.

The jobs assume UTC as the session zone (dates are UTC days) and ANSI mode
(Spark's default), and let adaptive query execution coalesce partitions and
split skewed joins at run time.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "issuerscope",
                  shuffle_partitions: int | None = None, conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


#: The folder made for each local application without a shared one.
_LOCAL_ROOTS: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name storage every executor can reach.
    Only a local-mode session without the setting gets a fresh folder of its
    own, so that tests and single-machine runs work out of the box.  Every call
    in a session gives the same folder.
    """
    sc = spark.sparkContext
    root = (spark.conf.get("spark.checkpoint.dir", None) or _LOCAL_ROOTS.get(sc.applicationId)
            or sc.getCheckpointDir())
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = _LOCAL_ROOTS[sc.applicationId] = tempfile.mkdtemp(prefix="issuerscope-")
    sc.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, name: str = "run") -> str:
    """A new, unique folder for the tables of one run, under the shared root."""
    root = checkpoint_root(spark)
    return os.path.join(root.rstrip("/"), "tables", f"{name}-{uuid.uuid4().hex[:12]}")


def folder_uri(path: str) -> str:
    """``path`` with its scheme; one without a scheme, or with ``file:`` alone, is local."""
    return re.sub(r"^(file:)?/(?!/)", "file:///", path)
