"""Merges into tables kept in hash buckets."""

from __future__ import annotations

from vetline.sinks.buckets import BucketedTable


def latest(old, new):
    both = new if old is None else old.unionByName(new)
    return both.groupBy("k").agg({"v": "max"}).withColumnRenamed("max(v)", "v")


def test_a_merge_rewrites_only_the_buckets_it_touches(spark, scratch_dir):
    table = BucketedTable(spark, scratch_dir, "k", buckets=8)
    assert table.read() is None
    first = table.merge(spark.createDataFrame([(f"k{i}", 1) for i in range(100)], "k string, v int"), latest)
    before = table.manifest(first)
    assert len(before) == 8
    second = table.merge(spark.createDataFrame([("k5", 2), ("new", 3), ("k6", 0)], "k string, v int"), latest)
    after = table.manifest(second)
    assert 1 <= sum(after[b] != before[b] for b in before) <= 3
    want = {f"k{i}": 1 for i in range(100)} | {"k5": 2, "new": 3}
    assert {r.k: r.v for r in table.read().collect()} == want
    assert table.read().count() == 101 and table.read(first).count() == 100  # readers keep theirs


def test_replayed_and_empty_merges(spark, scratch_dir):
    def add(old, new):
        return new if old is None else old.unionByName(new)

    table = BucketedTable(spark, scratch_dir, "k")
    rows = spark.createDataFrame([("a", 1), (None, 2)], "k string, v int")
    table.merge(rows, add, version=0)
    table.merge(rows, add, version=1)
    table.merge(rows, add, version=1)  # the batch of version 1 again
    assert table.read().count() == 4
    assert table.unused_folders(versions=1) and not table.unused_folders(versions=5)
    table.merge(rows.limit(0), add, version=2)
    assert table.read().count() == 4
