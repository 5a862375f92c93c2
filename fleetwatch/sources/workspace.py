"""Work folders for tables, checkpoints and staged data written by the jobs.

They live under the shared folder the cluster names in ``spark.checkpoint.dir``
(the same place ``DataFrame.checkpoint()`` writes to), never on a machine-local
disk, so every executor and a restarted driver can see them.
"""

import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared checkpoint folder configured for this session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set: configure a shared folder for work tables")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job``; nothing else writes there."""
    return f"{work_root(spark)}/fleetwatch/{job}-{uuid.uuid4().hex[:16]}"
