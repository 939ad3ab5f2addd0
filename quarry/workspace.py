"""Where jobs put the files they write: a shared folder named by the cluster.

Every write of this library lands under the folder that ``spark.checkpoint.dir``
names, so that executors on other machines see the same files and lineage can be
cut with ``DataFrame.checkpoint()``. On a cluster that setting must point at a
shared file system. Only a local-mode session without the setting gets a folder of
its own, created once per session.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CONF_KEY = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """Base folder for outputs; stable across runs when the cluster names it."""
    configured = spark.sparkContext.getConf().get(_CONF_KEY, None)
    if not configured:
        try:
            configured = spark.conf.get(_CONF_KEY)
        except Exception:
            configured = None
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            f"{_CONF_KEY} is not set; point it at a folder every executor can reach"
        )
    local_dir = tempfile.mkdtemp(prefix="quarry-")
    spark.sparkContext.setCheckpointDir(local_dir)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A stable location under the work root, e.g. ``job_dir(spark, 'trips', 'curated')``."""
    return "/".join([work_root(spark), "quarry", *parts])


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new, unused location under the work root for one run."""
    return "/".join([work_root(spark), "quarry", "runs", *parts, uuid.uuid4().hex])
