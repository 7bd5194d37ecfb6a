"""Where jobs put their outputs when the caller names no folder.

The shared folder is the cluster's checkpoint folder (`spark.checkpoint.dir`, or the one set
on the context), which every executor can reach; without one, the SQL warehouse folder.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def job_root(spark: SparkSession, job: str) -> str:
    """Output base of one job below the shared folder."""
    return f"{shared_root(spark)}/vetline/{job}"
