"""Where jobs keep their stage tables and checkpoints.

Stage tables and checkpoints must live in storage every executor can reach.
On a cluster that is the folder named by ``spark.checkpoint.dir``; the jobs
read it from the session and never invent a machine-local folder there.  Only
when a local-mode session has no checkpoint folder (a laptop or a unit test)
is a fresh temporary folder created and registered as the checkpoint folder.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's reliable checkpoint folder, setting one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; on a cluster it must name shared storage "
            "for stage tables and checkpoints"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="pvflow-checkpoints-"))
    return sc.getCheckpointDir()


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh, never-before-used folder under the checkpoint root for one run's outputs."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/pvflow-{label}-{uuid.uuid4().hex[:12]}"


def lasting_folder(spark: SparkSession, label: str) -> str:
    """The folder that belongs to ``label`` in every session with the same ``spark.checkpoint.dir``."""
    # Spark's own checkpoint folder is a new one below that setting in each session.
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    return f"{root.rstrip('/')}/pvflow-{hashlib.sha256(label.encode()).hexdigest()[:16]}"
