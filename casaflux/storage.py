"""Where jobs keep intermediate and output folders they create themselves.

Jobs that write (dead letters, versioned tables, stream checkpoints, fitted models) take their
folder from the cluster's shared checkpoint location, `spark.checkpoint.dir`, so every executor
can reach it and a lost executor loses nothing. Each call returns a fresh sub-folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    In local mode a private folder is created when none is configured; on a cluster a missing
    setting is an error, because a machine-local folder would not survive an executor loss.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="casaflux-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def shared_folder(spark: SparkSession, *parts: str) -> str:
    """A new, unique folder path under the shared checkpoint folder (not yet created)."""
    return "/".join([checkpoint_root(spark), "casaflux", *parts, uuid.uuid4().hex])
