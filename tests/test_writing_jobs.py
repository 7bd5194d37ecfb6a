"""Writing jobs: routed outputs, catalog reports, raw ingest, exports and the upsert."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from tests.conftest import as_bag, duckdb_rows, spark_rows
from vetline.operators.validation import flatten
from vetline.plans import exports
from vetline.sources import read_table
from vetline.spec import FLAT_COLUMNS, record_schema


def _base(data_root, name="sf0.001"):
    return os.path.join(data_root, name)


def test_raw_ingest_keeps_bytes(spark, data_root, scratch_dir):
    base = _base(data_root, "odd")
    docs = read_table(spark, base, "source_documents")
    landed = exports.ingest_raw(docs, os.path.join(scratch_dir, "raw"))
    assert landed.columns == ["doc_path", "file_name", "source_format", "size_bytes", "content"]
    pairs = landed.join(docs.select("doc_path", F.col("content").alias("orig")), "doc_path")
    assert pairs.filter(F.col("content") != F.col("orig")).count() == 0
    assert pairs.count() == docs.count()
    assert landed.filter(F.col("size_bytes") != F.length("content")).count() == 0


def test_quality_summary_matches_sql(spark, data_root, scratch_dir):
    base = _base(data_root, "odd")
    got = exports.export_quality_summary(read_table(spark, base, "extraction_records"),
                                         os.path.join(scratch_dir, "qs"))
    assert as_bag(spark_rows(got)) == as_bag(duckdb_rows(base, exports.QUALITY_SUMMARY_SQL))


def test_flat_csv_round_trip(spark, scratch_dir):
    # Made-up records for the test, holding values that stress the CSV dialect.
    rows = [("f1.json", "r1", "a.pdf", "pdf", "2025-07-01T00:00:00Z", "m1",
             ("C-1", 'Acme, "Inc"', " 2025-01-01", "2025-12-31\t", "PPO", "line1\nline2",
              " 1,000 ", "25", "0", "", None, "=SUM(A1)"),
             None, ["broker", None], "partial", dt.datetime(2025, 7, 2)),
            ("f2.json", None, None, None, None, None, None, None, None, None,
             dt.datetime(2025, 7, 3))]
    records = spark.createDataFrame(rows, record_schema())
    dest = os.path.join(scratch_dir, "flat")
    exports.export_flat_csv(records, dest)
    text = "".join(open(os.path.join(dest, f), newline="").read()
                   for f in sorted(os.listdir(dest)) if f.endswith(".csv"))
    assert text.startswith(",".join(FLAT_COLUMNS) + "\r\n")
    schema = flatten(records).schema
    back = (spark.read.schema(schema).option("header", True).option("multiLine", True)
            .option("escape", '"').option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False).csv(dest))
    got = sorted(back.collect(), key=lambda r: r["contract_id"] or "")
    first = got[1].asDict()
    assert first["client_name"] == 'Acme, "Inc"'
    assert first["network_name"] == "line1\nline2"
    assert first["effective_date"] == " 2025-01-01"
    assert first["termination_date"] == "2025-12-31\t"
    assert first["coverage_limit"] is None and first["copay"] == 0
    assert first["region"] in (None, "") and first["broker"] in (None, "")
    assert first["missing_fields"] == "broker"
    assert all(got[0][c] in (None, "") for c in FLAT_COLUMNS[:12])


def test_upsert_in_batches_equals_one_batch(spark, data_root, scratch_dir):
    records = read_table(spark, _base(data_root), "extraction_records")
    cut = records.select(F.percentile_approx("landed_at", 0.5)).first()[0]
    early, late = records.filter(F.col("landed_at") <= cut), records.filter(F.col("landed_at") > cut)
    staged = os.path.join(scratch_dir, "staged")
    exports.upsert_curated_contracts(early, staged)
    first = exports.read_curated_contracts(spark, staged).count()
    exports.upsert_curated_contracts(late, staged)
    exports.upsert_curated_contracts(late, staged)
    whole = os.path.join(scratch_dir, "whole")
    exports.upsert_curated_contracts(records, whole)
    a = as_bag(spark_rows(exports.read_curated_contracts(spark, staged)))
    b = as_bag(spark_rows(exports.read_curated_contracts(spark, whole)))
    assert a == b
    assert len(a) >= first
    keys = [r[0] for r in a]
    assert len(keys) == len(set(keys))


def test_flat_export_matches_sql(spark, data_root, scratch_dir):
    base = _base(data_root, "odd")
    got = exports.export_flat_csv(read_table(spark, base, "extraction_records"),
                                  os.path.join(scratch_dir, "flat"))
    assert as_bag(spark_rows(got)) == as_bag(duckdb_rows(base, exports.FLAT_EXTRACT_SQL))


def test_flat_export_of_no_records_has_its_header(spark, scratch_dir):
    from vetline.plans.exports import export_flat_csv
    from vetline.spec import FLAT_COLUMNS, TABLE_SCHEMAS

    none = spark.createDataFrame([], TABLE_SCHEMAS["extraction_records"])
    export_flat_csv(none, f"{scratch_dir}/flat")
    parts = [p for p in os.listdir(f"{scratch_dir}/flat") if p.endswith(".csv")]
    text = b"".join(open(f"{scratch_dir}/flat/{p}", "rb").read() for p in parts)
    assert text.decode() == ",".join(FLAT_COLUMNS) + "\r\n"
