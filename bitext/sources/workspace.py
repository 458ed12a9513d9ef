"""Where jobs keep the tables they write.

On a cluster the shared folder is the one named by ``spark.checkpoint.dir``
(or set with ``SparkContext.setCheckpointDir``). A session in local mode with
no such folder gets a fresh one of its own; a cluster session without one is
an error, because a machine-local folder is not visible to the executors.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_ROOT_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    root = spark.conf.get(_ROOT_CONF, None)
    if not root:
        root = spark.sparkContext.getConf().get(_ROOT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach; "
            "jobs write their tables and checkpoints under it"
        )
    root = tempfile.mkdtemp(prefix="bitext-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set(_ROOT_CONF, root)
    return root


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A stable folder for one job's output, so that a rerun replaces it."""
    return os.path.join(shared_root(spark), "bitext", *parts)


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A folder no earlier run has used (for checkpoints of a new stream)."""
    return os.path.join(shared_root(spark), "bitext", *parts, uuid.uuid4().hex)


def free_shuffles(spark: SparkSession) -> None:
    """Let go of the shuffle files of finished steps. Spark deletes them once
    nothing refers to them, which it only notices when the driver collects garbage."""
    spark._jvm.System.gc()
