"""Deliveries: raw-zone ingest, the per-run quality summary, the flat CSV, the business
extract workbooks and the curated contract table kept up to date by upserts.

The upserted table lies in hash buckets (see `vetline.sinks.buckets`), so a batch rewrites only
the buckets in which it has contracts, and a failed run leaves the table as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vetline.operators.validation import flatten
from vetline.plans import contracts, quality, storage
from vetline.functions.values import join_list
from vetline.sinks.buckets import BucketedTable
from vetline.sinks.files import write_flat_csv, write_json, write_parquet
from vetline.sinks.workbooks import export_workbooks
from vetline.spec import DEFAULT_SPEC, FLAT_COLUMNS, RecordSpec

QUALITY_SUMMARY_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("total_contracts", T.LongType()),
    T.StructField("success_count", T.LongType()),
    T.StructField("partial_count", T.LongType()),
    T.StructField("by_format", T.MapType(T.StringType(), T.LongType())),
    T.StructField("field_fill_rate", T.MapType(T.StringType(), T.DoubleType())),
])

def ingest_raw(documents: DataFrame, dest: str) -> DataFrame:
    """Writes the raw-zone table (path, name, format, size, bytes) and returns it as read."""
    write_parquet(storage.raw_document_rows(documents), dest)
    return documents.sparkSession.read.parquet(dest)


def export_quality_summary(records: DataFrame, dest: str,
                           spec: RecordSpec = DEFAULT_SPEC) -> DataFrame:
    """Writes one JSON object per run and returns the objects as read back."""
    write_json(quality.quality_summary(records, spec), dest)
    return records.sparkSession.read.schema(QUALITY_SUMMARY_SCHEMA).json(dest)


def export_flat_csv(records: DataFrame, dest: str, spec: RecordSpec = DEFAULT_SPEC) -> DataFrame:
    """Writes every record, before validation, as an 18-column CSV row; returns the rows."""
    flat = flatten(records, spec=spec)
    write_flat_csv(flat, dest)
    return flat


def business_extract(records: DataFrame, spec: RecordSpec = DEFAULT_SPEC) -> DataFrame:
    """Every record, valid or not and uncast, as the spec's labelled business columns (the
    twelve fields, format, extraction status, missing fields, run), after its landing file
    name. A value absent from the JSON is NULL; the missing-field list is comma-joined."""
    cols = []
    for f in spec.fields:
        c = F.col(f.path)
        cols.append((join_list(c) if f.kind == "list" else c).alias(f.label))
    return records.select("file_name", *cols)


def export_business_workbooks(records: DataFrame, dest: str, spec: RecordSpec = DEFAULT_SPEC,
                              max_rows: int = 50_000) -> DataFrame:
    """Writes the business extract as workbooks per run and shard below `dest`, rows in
    landing file-name order; returns the manifest of workbooks and their row counts."""
    extract = business_extract(records, spec)
    labels = spec.labels
    run_label = labels.get("run_id", "run_id")
    columns = [f.label for f in spec.fields]
    numeric = [labels[n] for n in spec.amounts]
    return export_workbooks(extract, dest, columns, numeric, by=run_label,
                            order_by="file_name", max_rows=max_rows)


def read_curated_contracts(spark: SparkSession, table_root: str) -> DataFrame | None:
    """The published table, or None before the first upsert."""
    table = BucketedTable(spark, table_root, "contract_id").read()
    return None if table is None else table.select(*UPSERT_COLUMNS)


UPSERT_COLUMNS = (*FLAT_COLUMNS, "landed_at")


def upsert_curated_contracts(records: DataFrame, table_root: str) -> DataFrame:
    """Merges each contract's latest valid record of `records` into the table below
    `table_root`: new keys are inserted, keys whose batch record is newer are replaced and
    keys absent from the batch stay. Returns the table as published."""
    # The table keeps file_name, the second part of the (landed_at, file_name) pick, so a later
    # batch is compared exactly as a single batch would be.
    batch = contracts.latest_curated(records).select(*UPSERT_COLUMNS, "file_name")
    table = BucketedTable(records.sparkSession, table_root, "contract_id")
    current = table.read(table.merge(batch, contracts.merge_latest))
    return (batch if current is None else current).select(*UPSERT_COLUMNS)


# DuckDB statement of the per-run quality summary, over the `tagged` rows of
# TAGGED_RECORDS_SQL (one filled flag f_<field> per required field).
def _quality_summary_sql(spec: RecordSpec = DEFAULT_SPEC) -> str:
    from vetline.operators.validation import TAGGED_RECORDS_SQL
    rates = ", ".join(f"'{f}': round(avg(CAST(f_{f} AS INT)), 4)" for f in spec.required)
    return (
        f"WITH {TAGGED_RECORDS_SQL}, fm AS (SELECT run_id, source_format, count(*) AS n "
        "FROM tagged WHERE source_format IS NOT NULL GROUP BY ALL), "
        "fmap AS (SELECT run_id, map_from_entries(list((source_format, CAST(n AS BIGINT)))) "
        "AS by_format FROM fm GROUP BY run_id), "
        "agg AS (SELECT run_id, CAST(count(*) AS BIGINT) AS total_contracts, "
        "CAST(count(*) FILTER (WHERE extraction_status = 'success') AS BIGINT) AS success_count, "
        "CAST(count(*) FILTER (WHERE extraction_status = 'partial') AS BIGINT) AS partial_count, "
        f"MAP {{{rates}}} AS field_fill_rate FROM tagged GROUP BY run_id) "
        "SELECT agg.run_id, total_contracts, success_count, partial_count, "
        "coalesce(fmap.by_format, MAP {}) AS by_format, field_fill_rate FROM agg "
        "LEFT JOIN fmap ON agg.run_id IS NOT DISTINCT FROM fmap.run_id")


QUALITY_SUMMARY_SQL = _quality_summary_sql()


def _flat_sql() -> str:
    from vetline.operators.validation import TAGGED_RECORDS_SQL
    return f"WITH {TAGGED_RECORDS_SQL} SELECT {', '.join(FLAT_COLUMNS)} FROM tagged"


FLAT_EXTRACT_SQL = _flat_sql()
