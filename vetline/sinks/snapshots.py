"""Tables kept as a series of complete Parquet snapshots below one folder.

The current table is the newest snapshot that was written to its end, which Spark marks with
a `_SUCCESS` file. A failed write therefore leaves the table as it was, and no separate
pointer can be lost. Older snapshots stay until the folder's owner expires them.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def snapshot_path(root: str, version: int) -> str:
    return f"{root}/snapshot={version:08d}"


def newest_snapshot(spark: SparkSession, root: str, below: int | None = None) -> int | None:
    """The newest complete snapshot's number, or None if there is none; with `below`, only
    smaller numbers count."""
    marks = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/snapshot=*/_SUCCESS")
    files = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = [mark.getPath().getParent().getName() for mark in files.globStatus(marks) or []]
    versions = [int(name.partition("=")[2]) for name in found]
    return max((v for v in versions if below is None or v < below), default=None)
