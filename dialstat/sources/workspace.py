"""Shared scratch space for jobs that write intermediate tables.

Jobs place their zones and lineage-cutting tables under the folder that the
cluster names in ``spark.checkpoint.dir``, which every executor can reach.
Only a local-mode session without that setting gets a private temporary
folder, so single-machine tests run without configuration.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide checkpoint folder of this session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="dialstat-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared root for one run of a job."""
    return f"{shared_root(spark)}/dialstat-work/{name}-{uuid.uuid4().hex[:12]}"
