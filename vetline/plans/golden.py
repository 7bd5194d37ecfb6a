"""The best value of every field of a contract, whichever record or review it comes from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vetline.functions import is_blank, not_blank, trim_spaces
from vetline.spec import DEFAULT_SPEC, RecordSpec


def _most_confident(field: str) -> Column:
    """The non-blank value with the highest confidence, then the latest landing, then the first
    in byte order. All are turned so that the smallest wins; a missing confidence comes last."""
    value = F.col(f"fields.{field}")
    confidence = F.coalesce(-F.col(f"field_confidence.{field}"), F.lit(float("inf")))
    found = F.struct(confidence.alias("c"), (-F.unix_micros("landed_at")).alias("t"), value.alias("value"))
    return F.min(F.when(not_blank(value), found))["value"].alias(field)


def reviewed_values(records: DataFrame, reviews: DataFrame, spec: RecordSpec = DEFAULT_SPEC) -> DataFrame:
    """(contract_id, and each other field's value from its latest review that gives one). A
    review counts for every contract that a record of its file names."""
    others = [n for n in spec.required if n != "contract_id"]
    value = F.coalesce("corrected_value", F.when(F.col("is_correct"), F.col("extracted_value")))
    given = reviews.select("file_name", F.lower("field_name").alias("field"), "reviewed_at",
                           "review_id", value.alias("value")).filter(not_blank("value"))
    contracts = records.select("file_name", trim_spaces("fields.contract_id").alias("contract_id"))
    contracts = contracts.filter(not_blank("contract_id")).join(
        given.select("file_name"), "file_name", "left_semi").distinct()
    latest = F.struct("reviewed_at", "review_id", "value")
    return given.join(contracts, "file_name").groupBy("contract_id").agg(
        *(F.max(F.when(F.col("field") == n, latest))["value"].alias(f"reviewed_{n}") for n in others))


def golden_records(records: DataFrame, reviews: DataFrame, spec: RecordSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per contract: for each field the value of its latest review, or else that of the
    most confident extraction, as written; and the names of the fields that reviews decided."""
    others = [n for n in spec.required if n != "contract_id"]
    keyed = records.filter(~is_blank("fields.contract_id"))
    best = keyed.groupBy(trim_spaces("fields.contract_id").alias("contract_id")).agg(
        *map(_most_confident, others))
    joined = best.join(reviewed_values(records, reviews, spec), "contract_id", "left")
    decided = F.array_compact(F.array(*(F.when(F.col(f"reviewed_{n}").isNotNull(), F.lit(n))
                                        for n in others)))
    return joined.select("contract_id", *(F.coalesce(f"reviewed_{n}", n).alias(n) for n in others),
                         decided.alias("reviewed_fields"))
