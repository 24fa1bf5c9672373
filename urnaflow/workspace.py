"""Where jobs stage their tables.

Staged tables go under the cluster's shared folder, named by
``spark.checkpoint.dir``. Only a local session without that setting gets a
fresh temporary folder of its own; on a cluster the setting is required,
because a machine-local folder is not visible to other executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    local = tempfile.mkdtemp(prefix="urnaflow-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/urnaflow/{job}/{uuid.uuid4().hex}"
