"""Landing-zone delivery checks: repeated files, rewritten files and late arrivals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vetline.functions import strict_utc_timestamp

_DAY_SECONDS = 86_400


def _repeated(records: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose `keys` (NULL equal to NULL) occur on two or more rows.

    Counting the keys shuffles only the key columns; the semi join then passes on just
    the rows that can be repeats, so the full-row grouping that follows shuffles them
    instead of the whole table.
    """
    counted = records.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).filter(
        F.col("_n") >= 2).select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)])
    cond = [F.col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(keys)]
    return records.join(counted, cond, "left_semi")


def exact_duplicates(records: DataFrame) -> DataFrame:
    """Groups of two or more rows equal in every column, with their size."""
    candidates = _repeated(records, ["file_name", "landed_at"])
    counted = candidates.groupBy(*records.columns).agg(F.count(F.lit(1)).alias("copies"))
    return counted.filter(F.col("copies") >= 2).select("file_name", "landed_at", "copies")


def redelivered_files(records: DataFrame) -> DataFrame:
    """Landing file names that arrived with differing contents.

    Only names delivered twice or more can have two versions; their distinct rows are
    counted first (one small row per distinct version), then per name.
    """
    versions = _repeated(records, ["file_name"]).groupBy(*records.columns).agg(
        F.count(F.lit(1)).alias("n"))
    out = versions.groupBy("file_name").agg(
        F.sum("n").alias("deliveries"),
        F.count(F.lit(1)).alias("versions"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"))
    return out.filter(F.col("versions") >= 2)


def _delay_seconds(extracted) -> F.Column:
    return (F.unix_micros("landed_at") - F.unix_micros(extracted)) / F.lit(1_000_000.0)


def late_landings(records: DataFrame, hours: float = 24.0) -> DataFrame:
    """Records that landed more than `hours` after a well-formed extraction time."""
    ts = strict_utc_timestamp("extracted_at")
    rows = records.select("file_name", "run_id", ts.alias("extracted_ts"), "landed_at")
    rows = rows.filter(F.col("extracted_ts").isNotNull())
    delay = _delay_seconds(F.col("extracted_ts"))
    return (rows.withColumn("delay_hours", delay / F.lit(3600.0))
            .filter(F.col("delay_hours") > F.lit(hours)))


def latency_by_run(records: DataFrame) -> DataFrame:
    """Per run: records with a well-formed extraction time, mean and max delay to landing,
    and records later than a day."""
    ts = strict_utc_timestamp("extracted_at")
    rows = records.select("run_id", _delay_seconds(ts).alias("delay")).filter(
        F.col("delay").isNotNull())
    return rows.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.avg("delay").alias("avg_delay_s"),
        F.max("delay").alias("max_delay_s"),
        F.count_if(F.col("delay") > _DAY_SECONDS).alias("late_records"))


# DuckDB statements of the same rules, over the records table.
def _all_record_columns() -> str:
    from vetline.spec import TABLE_SCHEMAS
    return ", ".join(TABLE_SCHEMAS["extraction_records"].names)


EXACT_DUPLICATES_SQL = (
    "SELECT file_name, landed_at, count(*) AS copies FROM extraction_records "
    f"GROUP BY {_all_record_columns()} HAVING count(*) >= 2")

REDELIVERED_FILES_SQL = (
    f"WITH v AS (SELECT {_all_record_columns()}, count(*) AS n FROM extraction_records "
    f"GROUP BY {_all_record_columns()}) "
    "SELECT file_name, sum(n) AS deliveries, count(*) AS versions, "
    "min(landed_at) AS first_landed, max(landed_at) AS last_landed "
    "FROM v GROUP BY file_name HAVING count(*) >= 2")

_SQL_UTC_TIME = (r"CASE WHEN regexp_full_match(extracted_at, "
                 r"'\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z') THEN "
                 "try_strptime(extracted_at, '%Y-%m-%dT%H:%M:%SZ') END")

LATE_LANDINGS_SQL = (
    f"WITH t AS (SELECT file_name, run_id, {_SQL_UTC_TIME} AS extracted_ts, landed_at "
    "FROM extraction_records), "
    "d AS (SELECT *, (epoch_us(landed_at) - epoch_us(extracted_ts)) / 1e6 / 3600.0 "
    "AS delay_hours FROM t WHERE extracted_ts IS NOT NULL) "
    "SELECT file_name, run_id, extracted_ts, landed_at, delay_hours FROM d "
    "WHERE delay_hours > 24")

LATENCY_BY_RUN_SQL = (
    f"WITH t AS (SELECT run_id, (epoch_us(landed_at) - epoch_us({_SQL_UTC_TIME})) / 1e6 "
    "AS delay FROM extraction_records) "
    "SELECT run_id, count(*) AS records, avg(delay) AS avg_delay_s, max(delay) AS max_delay_s, "
    "count(*) FILTER (WHERE delay > 86400) AS late_records FROM t WHERE delay IS NOT NULL "
    "GROUP BY run_id")
