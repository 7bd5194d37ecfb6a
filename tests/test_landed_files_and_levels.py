"""Landed JSON files, service levels and flag turnaround on rows with hand-written answers."""

from __future__ import annotations

import datetime as dt
import json
from vetline.plans.reviews import flag_turnaround
from vetline.plans.runs import sla_breaches
from vetline.spec import REQUIRED_FIELDS, record_schema

GOOD = {name: "x" for name in REQUIRED_FIELDS} | {
    "coverage_limit": 1000000, "deductible": " 12.70 ", "copay": 4e3}
UTC = dt.timezone.utc


def test_runs_over_their_service_level(spark):
    def record(run, hours, **changes):
        landed = dt.datetime(2026, 1, 2, tzinfo=UTC) + dt.timedelta(hours=hours)
        fields = {k: str(v) for k, v in (GOOD | changes).items()}
        return ("f", run, None, None, "2026-01-02T00:00:00Z", None, fields, None, None, None, landed)

    rows = [record("late", 25), record("late", 24), record("fine", 24), record(None, 99),
            record("bad", 1, region=" ", copay="n/a"), record("bad", 1, copay="")]
    found = {r.run_id: tuple(r)[1:] for r in sla_breaches(
        spark.createDataFrame(rows, record_schema())).collect()}
    assert found == {"late": (2, 1, 0, 0.5, 0.0, []), "bad": (2, 0, 2, 0.0, 1.0, ["copay", "region"])}


def test_flags_find_the_review_that_answered_them(spark):
    def at(hour):
        return dt.datetime(2026, 1, 1, hour, tzinfo=UTC)

    flags = spark.createDataFrame(
        [(1, "f", "Region", at(3)), (2, "f", "region", at(5)), (3, "f", "region", at(9)),
         (4, "g", "region", at(1))],
        "flag_id long, file_name string, field_name string, flagged_at timestamp")
    reviews = spark.createDataFrame(
        [(30, "f", "region", at(2)), (21, "f", "REGION", at(5)), (20, "f", "region", at(5))],
        "review_id long, file_name string, field_name string, reviewed_at timestamp")
    found = {r.flag_id: (r.review_id, r.wait_hours) for r in flag_turnaround(flags, reviews).collect()}
    assert found == {1: (20, 2.0), 2: (20, 0.0), 3: (None, None), 4: (None, None)}
