"""Working folders for jobs that write intermediate or state tables.

Jobs write under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``).  Only when a session has none (a local test
session) is a fresh temporary folder created and set as the checkpoint
folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder, set to a fresh local folder only when the session has none."""
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="safeplate-")
    spark.sparkContext.setCheckpointDir(local)
    spark.conf.set("spark.checkpoint.dir", local)
    return local


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared folder."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
