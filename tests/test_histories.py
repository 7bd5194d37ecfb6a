"""Coverage gaps and version histories against plain Python versions of their rules."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from tests.plain_rules import AMOUNTS, OTHERS, amount, rows_of, valid
from vetline.plans.histories import coverage_gaps, update_version_history
from vetline.sources import read_table
from vetline.spec import TABLE_SCHEMAS


@pytest.fixture(scope="module")
def records(spark, data_root):
    return read_table(spark, f"{data_root}/sf0.01", "extraction_records").cache()


def day(text):
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


def plain_gaps(rows):
    latest = {}
    for r in filter(valid, rows):
        key = r["fields"]["contract_id"].strip(" ")
        if key not in latest or (r["landed_at"], r["file_name"]) > latest[key][0]:
            latest[key] = (r["landed_at"], r["file_name"]), r["fields"]
    days = {}
    for _, fields in latest.values():
        start, end = day(fields["effective_date"]), day(fields["termination_date"])
        if start and end and start <= end:
            covered = days.setdefault(fields["client_name"].strip(" "), set())
            covered.update(range(start.toordinal(), end.toordinal() + 1))
    gaps = set()
    for client, covered in days.items():
        inside = sorted(covered)
        for a, b in zip(inside, inside[1:]):
            if b > a + 1:
                gaps.add((client, dt.date.fromordinal(a + 1), dt.date.fromordinal(b - 1), b - a - 1))
    return gaps


def plain_versions(rows):
    states = {}
    for r in filter(valid, rows):
        fields = r["fields"]
        values = tuple(amount(fields[f]) if f in AMOUNTS else fields[f].strip(" ") for f in OTHERS)
        states.setdefault(fields["contract_id"].strip(" "), set()).add(
            (r["landed_at"], r["file_name"], values))
    found = set()
    for contract, seen in states.items():
        opened = []
        for landed_at, _, values in sorted(seen):
            if not opened or opened[-1][1] != values:
                opened.append((landed_at, values))
        ends = [at for at, _ in opened[1:]] + [None]
        found |= {(contract, n, *values, at, end)
                  for n, ((at, values), end) in enumerate(zip(opened, ends), 1)}
    return found


def test_gaps_equal_a_day_by_day_version(records):
    found = [tuple(r) for r in coverage_gaps(records).collect()]
    want = plain_gaps(rows_of(records))
    assert want and len(found) == len(want) and set(found) == want


def test_one_client_with_most_contracts(spark, records):
    busy = records.withColumn("fields", F.when(F.col("fields").isNotNull(), F.col("fields").withField(
        "client_name", F.lit("One Client"))))
    short = busy.withColumn("fields", F.col("fields").withField("termination_date", F.expr(
        "cast(try_to_date(fields.effective_date, 'yyyy-MM-dd') + pmod(hash(file_name), 3) as string)")))
    assert {tuple(r) for r in coverage_gaps(short).collect()} == plain_gaps(rows_of(short))


def test_history_is_the_same_in_any_order_of_batches(spark, records, scratch_dir):
    some = records.filter("pmod(hash(fields.contract_id), 4) = 0 or fields.contract_id like '%M0000001%'")
    want = plain_versions(rows_of(some))
    whole = [tuple(r) for r in update_version_history(some, f"{scratch_dir}/whole").collect()]
    assert len(whole) == len(want) and set(whole) == want
    late_first = F.pmod(F.hash("landed_at"), F.lit(3))
    for part in (2, 0, 1, 0):  # the last batch is repeated
        history = update_version_history(some.filter(late_first == part), f"{scratch_dir}/parts")
    parts = [tuple(r) for r in history.collect()]
    assert len(parts) == len(want) and set(parts) == want


def test_no_records(spark, scratch_dir):
    none = spark.createDataFrame([], TABLE_SCHEMAS["extraction_records"])
    assert coverage_gaps(none).collect() == []
    assert update_version_history(none, scratch_dir).collect() == []
