"""Cutting the lineage of iterative plans.

An iterative job whose every round builds on the last grows a plan, and a recovery path,
as long as all rounds together. Each round's result is therefore saved as a reliable
checkpoint in the cluster's checkpoint folder (`spark.checkpoint.dir`); a lost executor
then recomputes one round, not the whole history. When the session names no checkpoint
folder, rounds are written as Parquet below the shared job folder instead.

Folders written in the Parquet mode belong to this run and are removed when it ends,
except the final result that the caller keeps.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from vetline.sinks.locations import job_root


def checkpoint_folder(spark: SparkSession) -> str | None:
    """The session's reliable checkpoint folder, taken from the context or from the
    `spark.checkpoint.dir` setting; None when neither names one."""
    sc = spark.sparkContext
    folder = sc.getCheckpointDir()
    if folder:
        return folder
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    return None


class LineageCutter:
    """Callable that materialises a DataFrame and returns one reading the saved copy. `storage`
    is where a frame is cached while its checkpoint is written."""

    def __init__(self, spark: SparkSession, job: str,
                 storage: StorageLevel = StorageLevel.MEMORY_AND_DISK):
        self.spark, self.storage = spark, storage
        self.reliable = checkpoint_folder(spark) is not None
        self.root = f"{job_root(spark, job)}/rounds-{uuid.uuid4().hex}"
        self.written: list[str] = []
        self.kept: set[str] = set()
        self.count = 0

    def __call__(self, df: DataFrame, keep: bool = False) -> DataFrame:
        if self.reliable:
            # A reliable checkpoint computes its input twice (once to count, once to
            # write the files) unless the input is cached; the cache is dropped once the
            # files exist, since the returned frame reads them.
            cached = df.persist(self.storage)
            try:
                return cached.checkpoint(eager=True)
            finally:
                cached.unpersist()
        self.count += 1
        path = f"{self.root}/{self.count}"
        df.write.mode("errorifexists").parquet(path)
        self.written.append(path)
        if keep:
            self.kept.add(path)
        return self.spark.read.parquet(path)

    def __enter__(self) -> "LineageCutter":
        return self

    def __exit__(self, *exc) -> None:
        if self.reliable or not self.written:
            return
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for path in self.written:
            if path in self.kept:
                continue
            p = jvm.org.apache.hadoop.fs.Path(path)
            p.getFileSystem(conf).delete(p, True)
