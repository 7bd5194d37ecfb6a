"""Tables in hash buckets, of which a merge rewrites only those that it touches.

Rows lie in a fixed number of buckets by a hash of their key. A version of the table is a small
manifest that names one folder for each bucket. A merge reads the buckets in which the batch has
keys, writes their new contents to a new folder, and then publishes a manifest that takes the
other buckets from the version before. Files are never changed, so readers of an older version
keep it, and a merge that fails leaves the table as it was.

Manifests are kept as snapshots (see `vetline.sinks.snapshots`). Folders that recent versions no
longer name stay until the owner removes them; `unused_folders` lists them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vetline.sinks.snapshots import newest_snapshot, snapshot_path

BUCKETS = 32
MANIFEST = "bucket int, folder string, buckets int"


class BucketedTable:
    """A table below `root` whose rows are found by the column `key`. The number of buckets is
    set by the first merge; one bucket should stay small enough to be rewritten often."""

    def __init__(self, spark: SparkSession, root: str, key: str, buckets: int = BUCKETS):
        self.spark, self.root, self.key, self.buckets = spark, root.rstrip("/"), key, buckets

    @property
    def _manifests(self) -> str:
        return f"{self.root}/manifest"

    def manifest(self, version: int | None) -> dict[int, str]:
        """The folder of each bucket that has rows."""
        if version is None:
            return {}
        rows = self.spark.read.schema(MANIFEST).parquet(snapshot_path(self._manifests, version)).collect()
        if rows:
            self.buckets = rows[0]["buckets"]
        return {r["bucket"]: r["folder"] for r in rows}

    def newest(self, below: int | None = None) -> int | None:
        return newest_snapshot(self.spark, self._manifests, below)

    def read(self, version: int | None = None) -> DataFrame | None:
        """A version of the table, by default the newest; None while it has no rows."""
        return self._load(self.manifest(self.newest() if version is None else version))

    def _load(self, folders: dict[int, str]) -> DataFrame | None:
        paths = [f"{self.root}/{folder}/bucket={b}" for b, folder in sorted(folders.items())]
        return self.spark.read.parquet(*paths) if paths else None

    def merge(self, batch: DataFrame, combine: Callable[[DataFrame | None, DataFrame], DataFrame],
              version: int | None = None) -> int:
        """Publishes the table after `combine(rows in the touched buckets, batch)` and returns
        its version. `combine` keeps all keys that it is given and the columns of `batch`.

        Repeating a merge under the same `version` starts from the version before, so a batch
        that is replayed after a failure counts once.
        """
        batch = batch.persist()  # read for its buckets first, then for its rows
        try:
            return self._merge(batch, combine, version)
        finally:
            batch.unpersist()

    def _merge(self, batch: DataFrame, combine: Callable[[DataFrame | None, DataFrame], DataFrame],
               version: int | None) -> int:
        earlier = self.newest(version)
        folders = self.manifest(earlier)
        bucket = F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")
        touched = [r[0] for r in batch.select(bucket).distinct().collect()]  # `buckets` at most
        version = version if version is not None else (earlier or 0) + 1
        old = self._load({b: f for b, f in folders.items() if b in touched})
        if touched:
            folder = f"data/{version:08d}-{uuid.uuid4().hex}"
            # Rebalancing puts a bucket into few files, and splits one that is too large.
            (combine(old, batch).withColumn("bucket", bucket).hint("rebalance", "bucket")
             .write.partitionBy("bucket").parquet(f"{self.root}/{folder}"))
            folders.update(dict.fromkeys(touched, folder))
        rows = [(b, f, self.buckets) for b, f in sorted(folders.items())]
        (self.spark.createDataFrame(rows, MANIFEST).coalesce(1).write.mode("overwrite")
         .parquet(snapshot_path(self._manifests, version)))
        return version

    def unused_folders(self, versions: int = 10) -> list[str]:
        """Folders of replaced data that none of the newest `versions` names."""
        kept: set[str] = set()
        seen: set[str] = set()
        number, version = 0, self.newest()
        while version is not None:
            named = set(self.manifest(version).values())
            seen |= named
            if number < versions:
                kept |= named
            number, version = number + 1, self.newest(version)
        return sorted(f"{self.root}/{f}" for f in seen - kept)
