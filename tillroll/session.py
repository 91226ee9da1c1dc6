"""Shared storage of a Spark session: the checkpoint folder and work folders under it.

On a cluster, ``spark.checkpoint.dir`` names a folder every executor can reach; jobs
that cut lineage or keep state write there.  A session without one (a local run or a
test) gets a fresh folder, set once on the session: in the user's home on the default file
system that the cluster shares, or a temporary one where that file system is the machine's own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set from ``spark.checkpoint.dir`` or, when that is
    unset, to a new folder on the default file system."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        store = sc._jvm.org.apache.hadoop.fs.FileSystem.get(sc._jsc.hadoopConfiguration())
        if store.getUri().getScheme() == "file":
            configured = tempfile.mkdtemp(prefix="tillroll-checkpoint-")
        else:
            configured = f"{store.getHomeDirectory()}/tillroll-checkpoint-{uuid.uuid4().hex}"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, uniquely named folder path under the checkpoint folder (not yet created)."""
    base = checkpoint_dir(spark)
    return os.path.join(base, "work", f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder and read it back, cutting its lineage.

    Used where one result feeds several branches that must see identical values (double
    sums differ in their last bits between evaluations) or where a long lineage would be
    recomputed after an executor loss.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
