"""Delivery timing, run-log and review views against DuckDB statements of the same rules,
on the shared tables."""

from __future__ import annotations

import os

import pytest

from tests.conftest import as_bag, duckdb_rows, spark_rows
from vetline import jobs
from vetline.plans import deliveries, reviews, runs

CASES = [
    ("late_landings", jobs.late_landing_records, deliveries.LATE_LANDINGS_SQL),
    ("latency_by_run", jobs.extraction_latency_by_run, deliveries.LATENCY_BY_RUN_SQL),
    ("current_state", jobs.run_state_current, runs.RUNS_SQL["current_state"]),
    ("orphan_records", jobs.orphan_run_records, runs.RUNS_SQL["orphan_records"]),
    ("quality_trend", jobs.run_quality_trend, runs.RUNS_SQL["quality_trend"]),
    ("review_coverage", jobs.review_coverage_by_run, runs.RUNS_SQL["review_coverage"]),
    ("accuracy_by_field", jobs.review_accuracy_by_field, reviews.REVIEWS_SQL["accuracy_by_field"]),
    ("disagreements", jobs.reviewer_disagreements, reviews.REVIEWS_SQL["disagreements"]),
    ("corrected_values", jobs.corrected_extractions, reviews.REVIEWS_SQL["corrected_values"]),
    ("reviewer_workload", jobs.reviewer_workload, reviews.REVIEWS_SQL["reviewer_workload"]),
    ("confidence_reliability", jobs.confidence_reliability,
     reviews.REVIEWS_SQL["confidence_reliability"]),
]


@pytest.fixture(params=["sf0.01", "odd"], scope="module")
def base(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("name, job, sql", CASES, ids=[c[0] for c in CASES])
def test_view_matches_sql(spark, base, name, job, sql):
    got = as_bag(spark_rows(job(spark, base)))
    want = as_bag(duckdb_rows(base, sql))
    assert got == want
