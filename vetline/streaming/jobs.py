"""Streaming validation, windowed quality counts, alerts, file deduplication and ingest.

State stays small where Spark keeps it: hour and day windows (one row per window) and runs
(one row per run); the latest version of each landing file is kept in a table instead. No window has a watermark, because late records must still count in their own
window; the window count grows with the time span covered, not with the data.

Per-batch sinks write `<folder>/batch=<id>` in overwrite mode. A batch replayed after a
failure rewrites its own folder, so readers see each batch exactly once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vetline.functions import extension
from vetline.operators.fields import field_rows
from vetline.operators.latest import latest_by
from vetline.operators.validation import (INVALID, VALID, curated, field_filled,
                                          quarantined, record_is_valid, tagged_records)
from vetline.sinks.buckets import BucketedTable
from vetline.spec import DEFAULT_SPEC, FLAT_COLUMNS, RecordSpec


@dataclass(frozen=True)
class StreamPaths:
    """Output folder and checkpoint folder of one streaming job."""
    output: str
    checkpoint: str

    def sub(self, name: str) -> "StreamPaths":
        return StreamPaths(f"{self.output}/{name}", f"{self.checkpoint}/{name}")


def _run(writer, trigger_seconds: int | None):
    writer = (writer.trigger(processingTime=f"{trigger_seconds} seconds") if trigger_seconds
              else writer.trigger(availableNow=True))
    query = writer.start()
    if not trigger_seconds:
        query.awaitTermination()
    return query


def _read_or_empty(spark, path: str, schema: T.StructType) -> DataFrame:
    """The Parquet rows below `path`, or no rows when nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _batches(spark, path: str, schema: T.StructType) -> DataFrame:
    """Every committed batch folder below `path` (empty before the first batch)."""
    full = T.StructType(list(schema.fields) + [T.StructField("batch", T.LongType())])
    return _read_or_empty(spark, path, full).drop("batch")


# Validation --------------------------------------------------------------------------

TAGGED_COLUMNS = (*FLAT_COLUMNS, "validation_status")


def validate_stream(records: DataFrame, paths: StreamPaths, trigger_seconds: int | None = None,
                    spec: RecordSpec = DEFAULT_SPEC) -> DataFrame:
    """Validates records as they land: valid rows go to `curated`, invalid rows to
    `quarantine` (both appended per batch), and running totals per run_id are kept as
    state. Returns curated and quarantine rows together once the input is processed."""
    spark = records.sparkSession
    tagged = tagged_records(records, spec=spec).select(*TAGGED_COLUMNS)
    curated_path, quarantine_path = f"{paths.output}/curated", f"{paths.output}/quarantine"

    def route(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            curated(batch).write.mode("overwrite").parquet(f"{curated_path}/batch={batch_id}")
            quarantined(batch).write.mode("overwrite").parquet(
                f"{quarantine_path}/batch={batch_id}")
        finally:
            batch.unpersist()

    _run(tagged.writeStream.foreachBatch(route)
         .option("checkpointLocation", f"{paths.checkpoint}/route"), trigger_seconds)

    counts = tagged.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("validation_status") == VALID).alias("valid"),
        F.count_if(F.col("validation_status") == INVALID).alias("invalid"))

    def keep_counts(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{paths.output}/run_counts")

    _run(counts.writeStream.outputMode("complete").foreachBatch(keep_counts)
         .option("checkpointLocation", f"{paths.checkpoint}/run_counts"), trigger_seconds)
    schema = tagged.schema
    return _batches(spark, curated_path, schema).unionByName(
        _batches(spark, quarantine_path, schema))


def running_run_counts(spark, paths: StreamPaths) -> DataFrame:
    """Per run_id totals kept by validate_stream."""
    return spark.read.parquet(f"{paths.output}/run_counts")


# Windowed counts ---------------------------------------------------------------------

def _complete_table(agg: DataFrame, paths: StreamPaths, trigger_seconds: int | None) -> str:
    """Runs a complete-mode aggregation whose every batch replaces one small table."""
    target = f"{paths.output}/table"

    def replace(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target)

    _run(agg.writeStream.outputMode("complete").foreachBatch(replace)
         .option("checkpointLocation", paths.checkpoint), trigger_seconds)
    return target


HOURLY_SCHEMA = T.StructType([T.StructField("window_start", T.TimestampType()),
                              T.StructField("records", T.LongType()),
                              T.StructField("valid", T.LongType()),
                              T.StructField("invalid", T.LongType())])


def run_quality_windows(records: DataFrame, paths: StreamPaths,
                        trigger_seconds: int | None = None,
                        spec: RecordSpec = DEFAULT_SPEC) -> DataFrame:
    """Hourly tumbling windows on landed_at (UTC hours): records, valid and invalid."""
    ok = record_is_valid(spec)
    agg = (records.groupBy(F.window("landed_at", "1 hour").alias("w"))
           .agg(F.count(F.lit(1)).alias("records"), F.count_if(ok).alias("valid"),
                F.count_if(~ok).alias("invalid"))
           .select(F.col("w.start").alias("window_start"), "records", "valid", "invalid"))
    target = _complete_table(agg, paths, trigger_seconds)
    return _read_or_empty(records.sparkSession, target, HOURLY_SCHEMA)


FILL_SCHEMA = T.StructType([T.StructField("day", T.DateType()),
                            T.StructField("field", T.StringType()),
                            T.StructField("records", T.LongType()),
                            T.StructField("filled", T.LongType()),
                            T.StructField("fill_rate", T.DoubleType())])


def field_fill_windows(records: DataFrame, paths: StreamPaths,
                       trigger_seconds: int | None = None,
                       spec: RecordSpec = DEFAULT_SPEC) -> DataFrame:
    """Daily tumbling windows on landed_at (UTC days): per required field, records, filled
    and the fill rate. State is one row per day holding all twelve counts."""
    agg = (records.groupBy(F.window("landed_at", "1 day").alias("w"))
           .agg(F.count(F.lit(1)).alias("records"),
                *[F.count_if(field_filled(f, spec)).alias(f"filled__{f}") for f in spec.required])
           .withColumn("day", F.date_from_unix_date(  # the UTC day, whatever the session's zone
               F.floor(F.unix_seconds("w.start") / 86400).cast("int"))).drop("w"))
    target = _complete_table(agg, paths, trigger_seconds)
    wide_schema = T.StructType(
        [T.StructField("records", T.LongType())]
        + [T.StructField(f"filled__{f}", T.LongType()) for f in spec.required]
        + [T.StructField("day", T.DateType())])
    wide = _read_or_empty(records.sparkSession, target, wide_schema)
    rows = field_rows(wide, spec.required, lambda f: F.struct(
        F.lit(f).alias("field"), F.col(f"filled__{f}").alias("filled")), keep=["day", "records"])
    return rows.select("day", "field", "records", "filled",
                       (F.col("filled") / F.col("records")).alias("fill_rate"))


# Alerts ------------------------------------------------------------------------------

ALERT_SCHEMA = T.StructType([T.StructField("run_id", T.StringType()),
                             T.StructField("records", T.LongType()),
                             T.StructField("invalid", T.LongType()),
                             T.StructField("invalid_share", T.DoubleType())])
RAISED_SCHEMA = T.StructType(list(ALERT_SCHEMA.fields)
                             + [T.StructField("batch_id", T.LongType())])


def _over_limit(counts: DataFrame, min_records: int, max_invalid_share: float) -> DataFrame:
    share = F.col("invalid") / F.col("records")
    return (counts.filter(F.col("run_id").isNotNull() & (F.col("records") >= min_records)
                          & (share > max_invalid_share))
            .select("run_id", "records", "invalid", share.alias("invalid_share")))


def quarantine_alerts(records: DataFrame, paths: StreamPaths, min_records: int = 50,
                      max_invalid_share: float = 0.2, trigger_seconds: int | None = None,
                      spec: RecordSpec = DEFAULT_SPEC) -> DataFrame:
    """Keeps per-run totals as streaming state and raises an alert the first time a run
    has at least `min_records` records with an invalid share above `max_invalid_share`.

    Alerts are appended per batch to `alerts`, each run once: a batch only alerts runs
    that no earlier batch alerted, and a replayed batch rewrites its own folder. Returns
    the runs over the limit on their current totals.
    """
    spark = records.sparkSession
    ok = record_is_valid(spec)
    counts = records.groupBy("run_id").agg(F.count(F.lit(1)).alias("records"),
                                           F.count_if(~ok).alias("invalid"))
    alerts_path, totals_path = f"{paths.output}/alerts", f"{paths.output}/totals"

    def handle(batch: DataFrame, batch_id: int) -> None:
        # `batch` holds current totals of runs touched by this micro-batch (update mode).
        batch.persist()
        try:
            earlier = _batches(spark, alerts_path, RAISED_SCHEMA)
            earlier = earlier.filter(F.col("batch_id") < batch_id).select("run_id")
            new = _over_limit(batch, min_records, max_invalid_share).join(
                earlier, "run_id", "left_anti")
            (new.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
             .parquet(f"{alerts_path}/batch={batch_id}"))
            batch.write.mode("overwrite").parquet(f"{totals_path}/batch={batch_id}")
        finally:
            batch.unpersist()

    _run(counts.writeStream.outputMode("update").foreachBatch(handle)
         .option("checkpointLocation", paths.checkpoint), trigger_seconds)
    totals = _batches(spark, totals_path, T.StructType([
        T.StructField("run_id", T.StringType()), T.StructField("records", T.LongType()),
        T.StructField("invalid", T.LongType())]))
    # Totals only grow, so a run's current totals are its row with the most records.
    current = latest_by(totals, ["run_id"], ["records", "invalid"])
    return _over_limit(current, min_records, max_invalid_share)


def raised_alerts(spark, paths: StreamPaths) -> DataFrame:
    """Every alert raised so far, with the batch that raised it."""
    return _batches(spark, f"{paths.output}/alerts", RAISED_SCHEMA)


# Latest file version -----------------------------------------------------------------

LATEST_FILE_COLUMNS = ("file_name", "run_id", "landed_at", "contract_id", "broker",
                       "extraction_status")


def latest_file_versions(records: DataFrame, paths: StreamPaths,
                         trigger_seconds: int | None = None) -> DataFrame:
    """Keeps a table of each landing file's latest delivery: greatest landed_at, then greatest
    broker (NULL smallest), then the remaining columns so exact copies collapse.

    Each batch is merged into the hash buckets in which it has files, as the table's version of
    that batch. The stream holds no state of its own, however many files there are, and a batch
    replayed after a failure merges into the version before it again.
    """
    table = BucketedTable(records.sparkSession, f"{paths.output}/files", "file_name")
    rows = records.select("file_name", "run_id", "landed_at",
                          F.col("fields.contract_id").alias("contract_id"),
                          F.col("fields.broker").alias("broker"), "extraction_status")

    def latest(old: DataFrame | None, new: DataFrame) -> DataFrame:
        both = new if old is None else old.unionByName(new)
        return latest_by(both, ["file_name"], ["landed_at", "broker"])

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch, latest, batch_id)

    _run(rows.writeStream.foreachBatch(merge).option("checkpointLocation", paths.checkpoint),
         trigger_seconds)
    current = table.read()
    if current is None:
        current = records.sparkSession.createDataFrame([], rows.schema)
    return current.select(*LATEST_FILE_COLUMNS)


# Raw documents -----------------------------------------------------------------------

def raw_document_ingest(documents: DataFrame, paths: StreamPaths,
                        trigger_seconds: int | None = None) -> DataFrame:
    """Appends new documents, bytes unchanged, to the raw-zone table through the file
    sink, whose commit log makes each document land exactly once."""
    rows = documents.select("doc_path", "file_name", extension("file_name").alias("source_format"),
                            F.length("content").cast("long").alias("size_bytes"), "content")
    table = f"{paths.output}/raw/contracts"
    _run(rows.writeStream.format("parquet").option("path", table)
         .option("checkpointLocation", paths.checkpoint), trigger_seconds)
    return documents.sparkSession.read.parquet(table).select(
        "doc_path", "file_name", "source_format", "size_bytes")
