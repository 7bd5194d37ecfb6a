"""Contract and delivery views against DuckDB statements of the same rules, on the shared
tables."""

from __future__ import annotations

import os

import pytest

from tests.conftest import as_bag, duckdb_rows, spark_rows
from vetline import jobs
from vetline.plans import deliveries


@pytest.fixture(params=["sf0.01", "odd"], scope="module")
def base(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("job, sql", [
    (jobs.exact_duplicate_records, deliveries.EXACT_DUPLICATES_SQL),
    (jobs.redelivered_files, deliveries.REDELIVERED_FILES_SQL),
], ids=["exact_duplicates", "redelivered_files"])
def test_delivery_checks_match_sql(spark, base, job, sql):
    got = spark_rows(job(spark, base))
    want = duckdb_rows(base, sql)
    assert as_bag(got) == as_bag(want)


VIEW_CASES = [
    ("latest_extraction", jobs.latest_extraction_per_contract),
    ("duplicate_contract_ids", jobs.duplicate_contract_ids),
    ("amounts_by_region_and_plan", jobs.amounts_by_region_and_plan),
    ("client_portfolio", jobs.client_portfolio),
    ("broker_book", jobs.broker_book),
    ("contract_extraction_history", jobs.contract_extraction_history),
    ("field_value_conflicts", jobs.field_value_conflicts),
]
