"""Jobs over tables stored as folders of part files, and outputs that must read back as written."""

from __future__ import annotations

import csv
import glob

from pyspark.sql import functions as F

from vetline import jobs
from vetline.plans.exports import read_curated_contracts, upsert_curated_contracts
from vetline.sources import read_table


def _records(spark, data_root):
    return read_table(spark, f"{data_root}/sf0.001", "extraction_records")


def test_streams_read_every_part_file_and_later_ones(spark, data_root, scratch_dir):
    records = _records(spark, data_root).withColumn("half", F.abs(F.hash("file_name")) % 2)
    table = f"{scratch_dir}/extraction_records.parquet"
    for half in (0, 1):
        records.filter(F.col("half") == half).drop("half").repartition(2) \
            .write.mode("append").parquet(table)
        found = jobs.stream_latest_file_version(spark, scratch_dir)
        names = spark.read.parquet(table).select("file_name").distinct()
        assert found.count() == names.count() > 0
        assert found.select("file_name").exceptAll(names).isEmpty()


def test_upsert_ignores_an_unfinished_snapshot(spark, data_root, scratch_dir):
    records = _records(spark, data_root)
    first = upsert_curated_contracts(records.filter("hash(file_name) % 2 = 0"), scratch_dir)
    keys = {r.contract_id for r in first.select("contract_id").collect()}
    first.limit(1).write.parquet(f"{scratch_dir}/manifest/snapshot=00000002/_temporary/part")
    merged = upsert_curated_contracts(records, scratch_dir)
    assert keys <= {r.contract_id for r in merged.select("contract_id").collect()}
    again = upsert_curated_contracts(records, scratch_dir)
    assert again.exceptAll(merged).isEmpty() and again.count() == merged.count()
    assert read_curated_contracts(spark, scratch_dir).count() == merged.count()
