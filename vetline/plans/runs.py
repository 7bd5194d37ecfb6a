"""Run-log views: current run state, orphaned records, quality per run and review reach."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vetline.functions import strict_utc_timestamp
from vetline.operators.validation import field_filled, record_is_valid
from vetline.spec import DEFAULT_SPEC, RecordSpec


def current_state(runs: DataFrame) -> DataFrame:
    """Per run: failed or completed when any row says so (failed wins), else its state;
    earliest start, latest finish and the number of log rows."""
    state = F.col("run_state")
    return runs.groupBy("run_id").agg(
        F.when(F.max(state == "failed"), F.lit("failed"))
        .when(F.max(state == "completed"), F.lit("completed"))
        .otherwise(F.max(state)).alias("run_state"),
        F.min("started_at").alias("started_at"),
        F.max("finished_at").alias("finished_at"),
        F.count(F.lit(1)).alias("events"))


def orphan_records(records: DataFrame, runs: DataFrame) -> DataFrame:
    """Records whose run id is NULL or absent from the run log, per run id."""
    known = runs.select("run_id").distinct()
    orphans = records.select("run_id").join(known, "run_id", "left_anti")
    return orphans.groupBy("run_id").agg(F.count(F.lit(1)).alias("records"))


def sla_breaches(records: DataFrame, max_delay_hours: float = 24.0, max_late_share: float = 0.05,
                 max_invalid_share: float = 0.25, spec: RecordSpec = DEFAULT_SPEC) -> DataFrame:
    """Runs whose records landed late, or were invalid, more often than allowed, with the
    fields that fail in them, most failures first. A record is late when it landed more than
    `max_delay_hours` after a well-formed extraction time."""
    delay = F.unix_micros("landed_at") - F.unix_micros(strict_utc_timestamp("extracted_at"))
    counts = records.filter(F.col("run_id").isNotNull()).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(delay > max_delay_hours * 3_600_000_000).alias("late"),
        F.count_if(~record_is_valid(spec)).alias("invalid"),
        *[F.count_if(~field_filled(f, spec)).alias(f"failed__{f}") for f in spec.required])
    failures = F.array_sort(F.array(*[
        F.struct((-F.col(f"failed__{f}")).alias("n"), F.lit(i).alias("place"), F.lit(f).alias("field"))
        for i, f in enumerate(spec.required)]))
    worst = F.transform(F.filter(failures, lambda x: x["n"] < 0), lambda x: x["field"])
    late, invalid = F.col("late") / F.col("records"), F.col("invalid") / F.col("records")
    return counts.filter((late > max_late_share) | (invalid > max_invalid_share)).select(
        "run_id", "records", "late", "invalid", late.alias("late_share"),
        invalid.alias("invalid_share"), worst.alias("worst_fields"))


def quality_trend(records: DataFrame, runs: DataFrame,
                  spec: RecordSpec = DEFAULT_SPEC) -> DataFrame:
    """Per run id of the records: its earliest logged start and the validity counts."""
    counts = records.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(record_is_valid(spec)).alias("valid"))
    starts = runs.groupBy("run_id").agg(F.min("started_at").alias("started_at"))
    out = counts.join(starts, "run_id", "left")
    pct = F.coalesce(F.bround(F.try_divide(F.lit(100.0) * F.col("valid"),
                                           F.col("records")), 2), F.lit(0.0))
    return out.select("run_id", "started_at", "records", "valid",
                      (F.col("records") - F.col("valid")).alias("invalid"),
                      pct.alias("valid_pct"))


def review_coverage(records: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per run: distinct landing files, those with a review, and reviews of its files."""
    files = records.select("run_id", "file_name").distinct()
    per_file = reviews.groupBy("file_name").agg(F.count(F.lit(1)).alias("n"))
    joined = files.join(per_file, "file_name", "left")
    return joined.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(F.col("n").isNotNull()).alias("reviewed_files"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("reviews"))


# DuckDB statements of the same rules; tests compare the plans above with them.
def _runs_sql() -> dict[str, str]:
    from vetline.operators.validation import TAGGED_RECORDS_SQL
    return {
        "current_state": (
            "SELECT run_id, CASE WHEN bool_or(run_state = 'failed') THEN 'failed' "
            "WHEN bool_or(run_state = 'completed') THEN 'completed' ELSE max(run_state) END "
            "AS run_state, min(started_at) AS started_at, max(finished_at) AS finished_at, "
            "count(*) AS events FROM extraction_runs GROUP BY run_id"),
        "orphan_records": (
            "SELECT run_id, count(*) AS records FROM extraction_records WHERE run_id IS NULL "
            "OR run_id NOT IN (SELECT run_id FROM extraction_runs WHERE run_id IS NOT NULL) "
            "GROUP BY run_id"),
        "quality_trend": (
            f"WITH {TAGGED_RECORDS_SQL}, c AS (SELECT run_id, count(*) AS records, "
            "count(*) FILTER (WHERE validation_status = 'VALID') AS valid FROM tagged "
            "GROUP BY run_id), s AS (SELECT run_id, min(started_at) AS started_at "
            "FROM extraction_runs GROUP BY run_id) "
            "SELECT c.run_id, s.started_at, records, valid, records - valid AS invalid, "
            "round_even(100.0 * valid / records, 2) AS valid_pct "
            "FROM c LEFT JOIN s ON c.run_id = s.run_id"),
        "review_coverage": (
            "WITH f AS (SELECT DISTINCT run_id, file_name FROM extraction_records), "
            "n AS (SELECT file_name, count(*) AS n FROM field_reviews GROUP BY file_name) "
            "SELECT run_id, count(DISTINCT f.file_name) AS files, "
            "count(n.n) AS reviewed_files, coalesce(sum(n.n), 0) AS reviews "
            "FROM f LEFT JOIN n ON f.file_name = n.file_name GROUP BY run_id"),
    }


RUNS_SQL = _runs_sql()
