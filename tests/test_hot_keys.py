"""Hot keys are spread over tasks, and the results are those of plain joins and groups."""

from __future__ import annotations

import re

from pyspark.sql import functions as F
from vetline.operators import hot_keys


def test_hot_keys_are_joined_in_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(hot_keys, "TASK_ROWS", 100)
    monkeypatch.setattr(hot_keys, "SHARE", 4)
    rows = spark.range(0, 3000, 1, 6).select(
        F.when(F.col("id") % 3 > 0, 0).otherwise(F.col("id") % 50).alias("k"), "id")
    sizes = rows.groupBy("k").agg(F.count("*").alias("n"))
    joined = hot_keys.join_per_key(rows, sizes, "k", "n", 3000)
    spread = joined.filter("k = 0").select(F.spark_partition_id().alias("task")).distinct()
    assert spread.count() >= 6
    assert sorted(joined.collect()) == sorted(rows.join(sizes, "k").collect())


def test_rows_are_split_by_hot_keys(spark, monkeypatch):
    monkeypatch.setattr(hot_keys, "SHARE", 4)
    rows = spark.createDataFrame([(k,) for k in ["a"] * 6 + ["b"] * 3 + ["c", None]], "k string")
    usual, hot = hot_keys.split_hot(rows, "k")
    assert sorted(r.k for r in usual.collect()) == ["c"]
    assert sorted(r.k for r in hot.collect()) == ["a"] * 6 + ["b"] * 3
