"""Where a job keeps intermediate state: read from the session, never guessed."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and job scratch space.

    On a cluster ``spark.checkpoint.dir`` names shared storage and is used as is. Only a
    local-mode session without that setting gets a fresh temporary folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
        configured = tempfile.mkdtemp(prefix="tallyhouse-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder name under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def warehouse_root(spark: SparkSession) -> str:
    """The session's warehouse folder, where published tables live."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
