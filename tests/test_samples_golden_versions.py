"""Review samples, golden records, version drift and the business sheet against plain Python."""

from __future__ import annotations

import json
import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.plain_rules import FIELDS, OTHERS, blank, filled, rows_of
from vetline.plans.golden import golden_records
from vetline.plans.samples import file_bands, plan_review_samples
from vetline.plans.sheets import business_sheet
from vetline.plans.versions import field_drift
from vetline.sources import read_table
from vetline.spec import TABLE_SCHEMAS


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return [read_table(spark, f"{data_root}/sf0.01", t).cache()
            for t in ("extraction_records", "field_reviews")]


def test_sample_plan_and_sample(spark, tables, scratch_dir):
    records, reviews = map(rows_of, tables)
    confidence, runs = defaultdict(list), defaultdict(set)
    for r in records:
        runs[r["run_id"]].add(r["file_name"])
        for f in FIELDS:
            c = (r["field_confidence"] or {}).get(f)
            confidence[r["file_name"], f] += [c] if c is not None and 0 <= c <= 1 else []
    band = {k: min(int(math.floor(min(v) * 10)), 9) if v else None for k, v in confidence.items()}
    verdicts = defaultdict(list)
    for r in reviews:
        key = r["file_name"], r["field_name"].lower()
        if r["is_correct"] is not None and key in band:
            verdicts[key[1], band[key]].append(r["is_correct"])
    wrong = {k: (v.count(False) + 1) / (len(v) + 2) for k, v in verdicts.items()}
    want = {(run, f): sum(wrong.get((f, band[name, f]), 0.5) for name in files)
            for run, files in runs.items() for f in FIELDS}

    plan = plan_review_samples(*tables, scratch_dir).collect()
    assert {(r.run_id, r.field): r.files for r in plan} == {k: len(runs[k[0]]) for k in want}
    assert all(abs(r.expected_wrong - want[r.run_id, r.field]) < 1e-6 for r in plan)
    assert all(r.sample_size == math.ceil(round(want[r.run_id, r.field], 6)) for r in plan)

    sample = [tuple(r) for r in spark.read.parquet(f"{scratch_dir}/sample").collect()]
    assert len(sample) == len(set(sample))
    assert Counter((run, f) for run, f, _ in sample) == {(r.run_id, r.field): r.sample_size for r in plan}
    assert all(name in runs[run] for run, _, name in sample)
    plan_review_samples(tables[0].repartition(5), tables[1], scratch_dir)
    again = {tuple(r) for r in spark.read.parquet(f"{scratch_dir}/sample").collect()}
    assert again == set(sample)


def test_samples_broadcast_no_files(spark, scratch_dir):
    """Parquet files look far smaller than their rows, so a join of all files with a table that
    grows with them would send that table through the driver."""
    made = spark.range(40_000).select(
        F.concat(F.lit("file-"), "id").alias("file_name"),
        F.when(F.col("id") % 40 > 0, F.concat(F.lit("run-"), F.col("id") % 40)).alias("run_id"),
        F.struct(*(F.lit(0.9).alias(f) for f in FIELDS)).alias("field_confidence"))
    made.write.parquet(f"{scratch_dir}/records")
    reviews = spark.createDataFrame([("file-1", "Region", False)],
                                    "file_name string, field_name string, is_correct boolean")
    limit = "spark.sql.maxBroadcastTableSize"
    usual = spark.conf.get(limit)
    spark.conf.set(limit, "24m")
    try:
        plan = plan_review_samples(spark.read.parquet(f"{scratch_dir}/records"), reviews, scratch_dir)
    finally:
        spark.conf.set(limit, usual)
    assert {(r.files, r.sample_size) for r in plan.collect()} == {(1000, 500), (1000, 667)}
    sizes = spark.read.parquet(f"{scratch_dir}/sample").groupBy("run_id", "field").agg(
        F.count_distinct("file_name").alias("n"), F.count("*").alias("rows")).collect()
    assert Counter((r.field == "region", r.n, r.rows) for r in sizes) == {
        (False, 500, 500): 40 * 11, (True, 667, 667): 40}


def _confident(spark, rows):
    """Records from (file_name, run_id, confidence of every field)."""
    return spark.createDataFrame(rows, "file_name string, run_id string, c double").select(
        "file_name", "run_id", F.struct(*(F.col("c").alias(f) for f in FIELDS)).alias("field_confidence"))


def test_a_file_has_the_band_of_its_lowest_usable_confidence(spark):
    rows = [("a", "r1", 0.95), ("a", "r1", 0.95), ("a", "r2", 0.31), ("a", None, -0.1), ("b", "r1", 1.0),
            ("c", "r1", None), ("c", "r1", math.nan), ("d", None, 1.5), ("d", None, 0.0), (None, "r1", 0.7)]
    found = [(r.file_name, r.run_id, set(r.bands), len(r.bands))
             for r in file_bands(_confident(spark, rows)).collect()]
    bands = {"a": {3}, "b": {9}, "c": {-1}, "d": {0}, None: {7}}
    assert sorted(found, key=str) == sorted(
        ((f, r, bands[f], len(FIELDS)) for f, r in {row[:2] for row in rows}), key=str)


def test_sampling_reads_each_record_once(spark, scratch_dir):
    read = spark.sparkContext.accumulator(0)

    def seen(name):
        read.add(1)
        return name

    records = _confident(spark, [(f"file-{i}", f"run-{i % 3}", 0.5) for i in range(60)]).withColumn(
        "file_name", F.udf(seen)("file_name"))
    reviews = spark.createDataFrame([("file-1", "Region", False)],
                                    "file_name string, field_name string, is_correct boolean")
    assert plan_review_samples(records, reviews, scratch_dir).count() == 3 * len(FIELDS)
    assert read.value == 60


def test_golden_records(tables):
    records, reviews = map(rows_of, tables)
    contracts, best = defaultdict(set), {}
    for r in records:
        contract = (r["fields"] or {}).get("contract_id")
        if blank(contract):
            continue
        contract = contract.strip(" ")
        contracts[r["file_name"]].add(contract)
        for f in OTHERS:
            best.setdefault((contract, f), [])
            if not blank(value := r["fields"][f]):
                c = (r["field_confidence"] or {}).get(f)
                best[contract, f].append((-math.inf if c is None else c, r["landed_at"], value))
    reviewed = defaultdict(list)
    for r in reviews:
        value = r["corrected_value"]
        if value is None and r["is_correct"]:
            value = r["extracted_value"]
        for contract in contracts[r["file_name"]] if not blank(value) else ():
            reviewed[contract, r["field_name"].lower()].append((r["reviewed_at"], r["review_id"], value))
    want = {}
    for (contract, f), found in best.items():
        top = [x for x in found if x[:2] == max(found)[:2]]
        value = min((x[2] for x in top), default=None, key=str.encode)
        row = want.setdefault(contract, [{}, []])
        row[0][f] = value
        if given := reviewed.get((contract, f)):
            row[0][f] = max(given)[2]
            row[1].append(f)
    rows = golden_records(tables[0].union(tables[0]), tables[1]).collect()
    assert len(rows) == len(want)
    assert {r.contract_id: [{f: r[f] for f in OTHERS}, r.reviewed_fields] for r in rows} == want


def test_versions_follow_their_numbers(spark):
    def record(model, file, broker, confidence):
        fields = {f: "1" for f in FIELDS} | {"broker": broker}
        return {"file_name": file, "model": model, "fields": fields,
                "field_confidence": {f: confidence for f in FIELDS}}

    records = spark.createDataFrame(
        [record("v1.10", "a", "x", 0.5), record("v1.9", "a", " ", 0.25), record("v1.9", "b", "x", None),
         record("v1.10.1", "c", "x", None), record(None, "d", "x", 1.0)], TABLE_SCHEMAS["extraction_records"])
    reviews = spark.createDataFrame(
        [{"review_id": i, "file_name": f, "field_name": "Broker", "is_correct": ok}
         for i, (f, ok) in enumerate([("a", True), ("b", False), ("b", None), ("z", True)])],
        TABLE_SCHEMAS["field_reviews"])
    rows = field_drift(records, reviews).filter("field = 'broker'").collect()
    assert {r.model: tuple(r)[2:] for r in rows} == {
        "v1.9": (None, 0.5, None, 0.25, None, 0.5, None),
        "v1.10": ("v1.9", 1.0, 0.5, 0.5, 0.25, 1.0, 0.5),
        "v1.10.1": ("v1.10", 1.0, 0.0, None, None, None, None)}


def test_drift_covers_every_version_and_field(tables):
    records = rows_of(tables[0])
    rows = field_drift(*tables).collect()
    models = {r["model"] for r in records} - {None}
    assert {(r.model, r.field) for r in rows} == {(m, f) for m in models for f in FIELDS}
    for r in rows:
        own = [filled(x["fields"], r.field) for x in records if x["model"] == r.model]
        assert abs(r.fill_rate - sum(own) / len(own)) < 1e-9


def test_business_sheet_rows(spark):
    one = json.dumps({"fields": {"contract_id": "C1", "copay": None}, "missing_fields": ["a", None, "b"],
                      "run_id": "r", "unknown": {"x": 1}}, indent=2)
    numbers = '[{"fields": {"coverage_limit": 1.50, "deductible": 4e3, "copay": 0}}, {"run_id": "é"}]'
    files = spark.createDataFrame([
        ("z/a.json", one), ("a/b.json", numbers), ("a/a.json", "<html>"), ("a/c.json", " \r\n"),
        ("a/d.JSON", one), ("a/e.json.bak", one), ("a/f.json", "[]"), ("b/b.json", one)],
        "path string, content string").repartition(4)
    rows = sorted(business_sheet(files).collect())
    assert [(r.sheet_row, r.path) for r in rows] == [
        (2, "a/a.json"), (3, "z/a.json"), (4, "a/b.json"), (5, "a/b.json"), (6, "b/b.json")]
    assert set(rows[0][2:]) == {""}
    assert (rows[1].contract_id, rows[1].copay, rows[1].missing_fields, rows[1].run_id) == ("C1", "", "a,b", "r")
    assert (rows[2].coverage_limit, rows[2].deductible, rows[2].copay) == ("1.50", "4e3", "0")
    assert rows[3].run_id == "é"
