"""Output locations on the storage every executor shares.

Jobs that write (layers, archives, models, checkpoints) put their outputs
under the folder named by the session's `spark.checkpoint.dir`. On a cluster
that folder must be shared storage; in local mode, if it is unset, a fresh
temporary folder is taken and set as the checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a temporary one only in local mode."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder every executor can reach"
        )
    root = tempfile.mkdtemp(prefix="flowmetrics-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, not yet existing folder under the shared root for one run's outputs."""
    return f"{shared_root(spark)}/flowmetrics/{label}-{uuid.uuid4().hex[:12]}"
