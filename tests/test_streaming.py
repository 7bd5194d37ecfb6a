"""Structured Streaming jobs over the landed tables, each against a batch statement of
the same rule once the stream has processed everything available."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import as_bag, duckdb_rows, spark_rows
from vetline.operators.validation import TAGGED_RECORDS_SQL, tagged_records
from vetline.plans.storage import raw_document_rows
from vetline.sources import read_table
from vetline.spec import DEFAULT_SPEC, FLAT_COLUMNS
from vetline.streaming import document_stream, record_stream
from vetline.streaming.jobs import (StreamPaths, field_fill_windows, latest_file_versions,
                                    quarantine_alerts, raised_alerts, raw_document_ingest,
                                    run_quality_windows, running_run_counts, validate_stream)


@pytest.fixture(params=["sf0.01", "odd"], scope="module")
def base(request, data_root):
    return os.path.join(data_root, request.param)


def _paths(scratch_dir):
    return StreamPaths(os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck"))


def _records(spark, base):
    return record_stream(spark, base, glob="extraction_records.parquet")


def test_stream_validation_routes_like_batch(spark, base, scratch_dir):
    paths = _paths(scratch_dir)
    got = validate_stream(_records(spark, base), paths)
    batch = tagged_records(read_table(spark, base, "extraction_records")).select(
        *FLAT_COLUMNS, "validation_status")
    assert as_bag(spark_rows(got)) == as_bag(spark_rows(batch))
    counts = batch.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("validation_status") == "VALID").alias("valid"),
        F.count_if(F.col("validation_status") == "INVALID").alias("invalid"))
    assert as_bag(spark_rows(running_run_counts(spark, paths))) == as_bag(spark_rows(counts))


def test_stream_hourly_windows_match_sql(spark, base, scratch_dir):
    got = run_quality_windows(_records(spark, base), _paths(scratch_dir))
    want = duckdb_rows(base, (
        f"WITH {TAGGED_RECORDS_SQL} SELECT date_trunc('hour', landed_at) AS window_start, "
        "count(*) AS records, count(*) FILTER (WHERE validation_status = 'VALID') AS valid, "
        "count(*) FILTER (WHERE validation_status = 'INVALID') AS invalid FROM tagged "
        "WHERE landed_at IS NOT NULL GROUP BY 1"))
    assert as_bag(spark_rows(got)) == as_bag(want)


def test_stream_daily_fill_matches_sql(spark, base, scratch_dir):
    got = field_fill_windows(_records(spark, base), _paths(scratch_dir))
    parts = [f"SELECT CAST(date_trunc('day', landed_at) AS DATE) AS day, '{f}' AS field, "
             f"count(*) AS records, count(*) FILTER (WHERE f_{f}) AS filled, "
             f"count(*) FILTER (WHERE f_{f}) / count(*) AS fill_rate FROM tagged "
             "WHERE landed_at IS NOT NULL GROUP BY 1" for f in DEFAULT_SPEC.required]
    want = duckdb_rows(base, f"WITH {TAGGED_RECORDS_SQL} " + " UNION ALL ".join(parts))
    assert as_bag(spark_rows(got)) == as_bag(want)


def test_stream_alerts_match_sql(spark, base, scratch_dir):
    paths = _paths(scratch_dir)
    got = quarantine_alerts(_records(spark, base), paths, min_records=5,
                            max_invalid_share=0.05)
    want = duckdb_rows(base, (
        f"WITH {TAGGED_RECORDS_SQL}, c AS (SELECT run_id, count(*) AS records, "
        "count(*) FILTER (WHERE validation_status = 'INVALID') AS invalid FROM tagged "
        "GROUP BY run_id) SELECT run_id, records, invalid, invalid / records AS invalid_share "
        "FROM c WHERE run_id IS NOT NULL AND records >= 5 AND invalid / records > 0.05"))
    assert want, "the thresholds leave at least one alert"
    assert as_bag(spark_rows(got)) == as_bag(want)
    raised = [r.run_id for r in raised_alerts(spark, paths).collect()]
    assert sorted(raised) == sorted(r[0] for r in want)


def test_stream_latest_file_versions_match_sql(spark, base, scratch_dir):
    got = latest_file_versions(_records(spark, base), _paths(scratch_dir))
    order = ", ".join(f"{c} DESC NULLS LAST" for c in
                      ("landed_at", "broker", "run_id", "contract_id", "extraction_status"))
    want = duckdb_rows(base, (
        "WITH r AS (SELECT file_name, landed_at, fields.broker AS broker, run_id, "
        "fields.contract_id AS contract_id, extraction_status FROM extraction_records), "
        f"n AS (SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY {order}) AS rn "
        "FROM r) SELECT file_name, run_id, landed_at, contract_id, broker, extraction_status "
        "FROM n WHERE rn = 1"))
    assert as_bag(spark_rows(got)) == as_bag(want)


def test_stream_raw_ingest_lands_each_document_once(spark, base, scratch_dir):
    paths = _paths(scratch_dir)
    stream = document_stream(spark, base, glob="source_documents.parquet")
    got = raw_document_ingest(stream, paths)
    want = raw_document_rows(read_table(spark, base, "source_documents")).drop("content")
    assert as_bag(spark_rows(got)) == as_bag(spark_rows(want))
    # A second run finds nothing new and adds nothing.
    again = raw_document_ingest(document_stream(spark, base, glob="source_documents.parquet"),
                                paths)
    assert again.count() == want.count()
