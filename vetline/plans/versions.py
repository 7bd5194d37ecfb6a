"""Comparisons between consecutive versions of the extractor.

Version names are ordered by the whole numbers in them, so v1.9 comes before v1.10. There are
only a few versions, so windows over them are small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vetline.operators.fields import per_field
from vetline.operators.validation import field_filled
from vetline.spec import DEFAULT_SPEC, RecordSpec


def version_order(name: str) -> Column:
    """Sort key of a version name: its whole numbers from left to right, then its bytes. A
    number without leading zeros sorts by its length and then its digits, whatever its size."""
    def number(digits: Column) -> Column:
        short = F.ltrim(digits, F.lit("0"))
        return F.concat(F.lpad(F.length(short).cast("string"), 6, "0"), short)

    numbers = F.transform(F.regexp_extract_all(F.col(name), F.lit(r"([0-9]+)")), number)
    return F.struct(numbers.alias("numbers"), F.col(name).alias("name"))


def _accuracy(records: DataFrame, reviews: DataFrame) -> DataFrame:
    """(model, field, accuracy): a review counts once for each version that read its file."""
    judged = reviews.filter("is_correct is not null").select(
        "file_name", F.lower("field_name").alias("field"), "is_correct")
    read = records.select("file_name", "model").join(
        judged.select("file_name"), "file_name", "left_semi").distinct()
    return judged.join(read, "file_name").groupBy("model", "field").agg(
        F.avg(F.col("is_correct").cast("int")).alias("accuracy"))


def field_drift(records: DataFrame, reviews: DataFrame, spec: RecordSpec = DEFAULT_SPEC) -> DataFrame:
    """Per version and field: fill rate, mean confidence and reviewed accuracy, each with its
    change against the version before. Values without data, and changes that lack a side, are
    NULL."""
    known = records.filter("model is not null")
    rates = per_field(known, ["model"], spec.required, {
        "fill_rate": lambda f: F.avg(field_filled(f, spec).cast("int")),
        "confidence": lambda f: F.avg(f"field_confidence.{f}")})
    measured = rates.join(_accuracy(known, reviews), ["model", "field"], "left")
    before = Window.partitionBy("field").orderBy(version_order("model"))
    columns = ["model", "field", F.lag("model").over(before).alias("previous_model")]
    for measure in ("fill_rate", "confidence", "accuracy"):
        change = F.round(F.col(measure) - F.lag(measure).over(before), 6)
        columns += [measure, change.alias(f"{measure}_change")]
    return measured.select(*columns)
