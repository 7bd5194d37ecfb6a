"""Review samples: how many values of each run and field to check, and which ones."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vetline.operators.lineage import LineageCutter
from vetline.operators.ranges import numbered
from vetline.spec import DEFAULT_SPEC, RecordSpec

BANDS = 10


def _band(confidence: Column) -> Column:
    """0 to 9 by tenths, 1.0 in the last; NULL unless the confidence is from 0 to 1."""
    tenth = F.least(F.floor(confidence * BANDS), F.lit(BANDS - 1)).cast("int")
    return F.when(confidence.between(0, 1), tenth)


def file_bands(records: DataFrame, spec: RecordSpec = DEFAULT_SPEC) -> DataFrame:
    """(run_id, file_name, bands): each run's files with the confidence band of every field, in
    the order of the fields; -1 without a confidence. A file's confidence is the smallest usable
    one of all its records, whichever run they belong to."""
    # The smallest confidence is in the lowest band, and bands take less room in a shuffle.
    lowest = [F.min(_band(F.col(f"field_confidence.{f}"))).alias(f) for f in spec.required]
    per_run = records.groupBy("file_name", "run_id").agg(*lowest)
    whole = Window.partitionBy("file_name")  # as many rows as the file has runs
    return per_run.select("run_id", "file_name", F.array(
        *(F.coalesce(F.min(f).over(whole), F.lit(-1)) for f in spec.required)).alias("bands"))


def wrong_rates(files: DataFrame, reviews: DataFrame, spec: RecordSpec = DEFAULT_SPEC) -> DataFrame:
    """(field, band, wrong): the probability that a value is wrong, from the reviews' verdicts
    with one right and one wrong verdict added. One row per field and band at most."""
    place = F.array_position(F.array(*map(F.lit, spec.required)), F.lower("field_name"))
    judged = reviews.filter("is_correct is not null").select(
        "file_name", place.cast("int").alias("place"), "is_correct").filter("place > 0")
    bands = files.groupBy("file_name").agg(F.any_value("bands").alias("bands"))
    return (judged.join(bands, "file_name")
            .groupBy((F.col("place") - 1).alias("field"), F.expr("bands[place - 1]").alias("band"))
            .agg(((F.count_if(~F.col("is_correct")) + 1) / (F.count("*") + 2)).alias("wrong")))


def review_sample_plan(files: DataFrame, rates: DataFrame, spec: RecordSpec = DEFAULT_SPEC) -> DataFrame:
    """(run_id, field, files, expected_wrong, sample_size): per run and field the distinct files,
    how many of their values are expected to be wrong, and that number rounded up."""
    spread = files.select("run_id", F.posexplode("bands").alias("field", "band"))
    counts = spread.groupBy("run_id", "field", "band").agg(F.count("*").alias("n"))
    expected = counts.join(F.broadcast(rates), ["field", "band"], "left").groupBy("run_id", "field").agg(
        F.sum("n").alias("files"),
        F.sum(F.col("n") * F.coalesce("wrong", F.lit(0.5))).alias("expected_wrong"))
    name = F.element_at(F.array(*map(F.lit, spec.required)), F.col("field") + 1)
    return expected.select("run_id", name.alias("field"), "files", "expected_wrong",
                           F.ceil(F.round("expected_wrong", 6)).cast("long").alias("sample_size"))


def draw_review_sample(files: DataFrame, plan: DataFrame, spec: RecordSpec = DEFAULT_SPEC) -> DataFrame:
    """(run_id, field, file_name): exactly `sample_size` files of each run and field.

    A run's files are numbered in the order of their hashes. Each field takes consecutive ones,
    the first following the last, and starts at a place of its own, so the fields' samples
    spread over a run. Only one row per run is joined with the files, and no run is ever sorted
    as a whole. The same files give the same sample.
    """
    numbers = numbered(files.select("run_id", "file_name", F.xxhash64("file_name").alias("hash")),
                       "run_id", ["hash", "file_name"], "number")
    place = F.array_position(F.array(*map(F.lit, spec.required)), F.col("field")) - 1
    start = F.floor(place * F.col("files") / len(spec.required))
    parts = plan.groupBy(F.col("run_id").alias("_run")).agg(
        F.any_value("files").alias("n"),
        F.collect_list(F.struct("field", start.alias("start"), "sample_size")).alias("parts"))

    def taken(part: Column) -> Column:
        return F.pmod(F.col("number") - 1 - part["start"], F.col("n")) < part["sample_size"]

    return numbers.join(parts, F.equal_null("run_id", "_run")).select(
        "run_id", "file_name", F.explode(F.filter("parts", taken)).alias("part")).select(
        "run_id", "part.field", "file_name")


def plan_review_samples(records: DataFrame, reviews: DataFrame, dest: str,
                        spec: RecordSpec = DEFAULT_SPEC) -> DataFrame:
    """Writes the plan and the drawn sample below `dest`, replacing earlier ones; returns the
    plan as written. Files in bands without reviews count as wrong half the time."""
    spark = records.sparkSession
    # Saved, as the rates, the plan and the sample all start from the files.
    with LineageCutter(spark, "review_samples", StorageLevel.DISK_ONLY) as cut:
        files = cut(file_bands(records, spec))
        review_sample_plan(files, wrong_rates(files, reviews, spec), spec).write.mode(
            "overwrite").parquet(f"{dest}/plan")
        plan = spark.read.parquet(f"{dest}/plan")
        draw_review_sample(files, plan, spec).write.mode("overwrite").parquet(f"{dest}/sample")
    return plan
