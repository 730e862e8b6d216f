"""Session helpers: where jobs put their intermediate and output folders."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def is_local(spark: SparkSession) -> bool:
    """Whether the session runs in one local process, so that all its tasks see the same disk."""
    return bool(re.match(r"local(\[|$)", spark.sparkContext.master))


def on_local_files(spark: SparkSession) -> bool:
    """Whether the session keeps its checkpoints on a disk, its own or one that all machines mount."""
    return is_local(spark) or (spark.sparkContext.getCheckpointDir() or "").startswith("file:")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by the session's checkpoint setting.

    On a cluster ``spark.checkpoint.dir`` names a shared, durable folder and is
    used as is. A session in one local process may leave it out and gets a
    fresh local folder, so that ``DataFrame.checkpoint`` and the jobs' work
    folders have a home. On any other master a missing setting is an error,
    because executors do not see each other's disks.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="riverbed-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/riverbed-work/{name}-{uuid.uuid4().hex[:12]}"
