"""Human review views: accuracy, disagreements, corrections, workload and reliability."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vetline.operators.fields import field_rows
from vetline.operators.latest import latest_by
from vetline.spec import DEFAULT_SPEC, RecordSpec


def _field() -> F.Column:
    return F.lower(F.col("field_name"))


def accuracy_by_field(reviews: DataFrame) -> DataFrame:
    """Per field: judged reviews, correct ones and the correct share."""
    judged = reviews.filter(F.col("is_correct").isNotNull())
    return judged.groupBy(_field().alias("field")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if("is_correct").alias("correct"),
        (F.count_if("is_correct") / F.count(F.lit(1))).alias("accuracy"))


def flag_turnaround(flags: DataFrame, reviews: DataFrame) -> DataFrame:
    """Every flag with the earliest review of its record field at or after it, and the hours it
    waited; NULL while no review has answered it. Flags and reviews of a field are read in time
    order together, so their pairs are never formed."""
    asked = flags.select("file_name", _field().alias("field"), F.col("flagged_at").alias("at"),
                         "flag_id", F.lit(None).cast("long").alias("review_id"))
    answered = reviews.select("file_name", _field().alias("field"), F.col("reviewed_at").alias("at"),
                              F.lit(None).cast("long").alias("flag_id"), "review_id")
    # A flag has no review_id and so comes before the reviews of the same moment.
    later = (Window.partitionBy("file_name", "field").orderBy("at", F.asc_nulls_first("review_id"))
             .rowsBetween(Window.currentRow, Window.unboundedFollowing))
    review = F.when(F.col("review_id").isNotNull(), F.struct("review_id", "at"))
    events = asked.unionByName(answered).withColumn(
        "next", F.first(review, ignorenulls=True).over(later))
    wait = (F.unix_micros("next.at") - F.unix_micros("at")) / 3_600_000_000
    return events.filter(F.col("flag_id").isNotNull()).select(
        "flag_id", "file_name", "field", F.col("at").alias("flagged_at"), "next.review_id",
        F.col("next.at").alias("reviewed_at"), wait.alias("wait_hours"))


def disagreements(reviews: DataFrame) -> DataFrame:
    """Record fields judged both correct and wrong, with the latest verdict."""
    judged = reviews.filter(F.col("is_correct").isNotNull())
    out = judged.groupBy("file_name", _field().alias("field")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.countDistinct("reviewer").alias("reviewers"),
        F.max("is_correct").alias("any_true"),
        F.min("is_correct").alias("all_true"),
        F.max(F.struct("reviewed_at", "review_id", "is_correct"))
        .getField("is_correct").alias("latest_verdict"))
    return out.filter(F.col("any_true") & ~F.col("all_true")).select(
        "file_name", "field", "reviews", "reviewers", "latest_verdict")


def corrected_values(reviews: DataFrame) -> DataFrame:
    """Per reviewed record field, the value decided by its latest review: the correction,
    or the extracted value when confirmed. Undecided fields give no row."""
    rows = reviews.select("file_name", _field().alias("field"), "reviewed_at", "review_id",
                          "corrected_value", "extracted_value", "is_correct")
    latest = latest_by(rows, ["file_name", "field"], ["reviewed_at", "review_id"])
    corrected = F.col("corrected_value").isNotNull()
    confirmed = ~corrected & F.coalesce(F.col("is_correct"), F.lit(False))
    return latest.filter(corrected | confirmed).select(
        "file_name", "field",
        F.when(corrected, F.col("corrected_value")).otherwise(F.col("extracted_value"))
        .alias("final_value"),
        F.when(corrected, F.lit("corrected")).otherwise(F.lit("confirmed")).alias("source"),
        "review_id")


def _utc_day(ts: str) -> F.Column:
    """Day number since 1970-01-01 in UTC, independent of the session time zone."""
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(86_400_000_000)).cast("int")


def reviewer_workload(reviews: DataFrame) -> DataFrame:
    """Per reviewer: reviews, corrections, first and last review and active UTC days."""
    return reviews.groupBy("reviewer").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count("corrected_value").alias("corrections"),
        F.min("reviewed_at").alias("first_review"),
        F.max("reviewed_at").alias("last_review"),
        F.countDistinct(_utc_day("reviewed_at")).alias("days_active"))


def record_confidences(records: DataFrame, spec: RecordSpec = DEFAULT_SPEC) -> DataFrame:
    """Per landing file and field, its confidence when every record of that file agrees on a
    non-NULL value; other (file, field) pairs are left out."""
    def item(f):
        return F.struct(F.lit(f).alias("field"), F.col(f"field_confidence.{f}").alias("c"))

    rows = field_rows(records, spec.required, item, keep=["file_name"])
    agg = rows.groupBy("file_name", "field").agg(
        F.count(F.lit(1)).alias("n"), F.count("c").alias("nn"),
        F.min("c").alias("lo"), F.max("c").alias("hi"))
    agreed = agg.filter((F.col("n") == F.col("nn")) & (F.col("lo") == F.col("hi")))
    return agreed.select("file_name", "field", F.col("lo").alias("confidence"))


def confidence_reliability(reviews: DataFrame, records: DataFrame,
                           spec: RecordSpec = DEFAULT_SPEC) -> DataFrame:
    """Per field and confidence band of width 0.1: reviews, mean confidence, accuracy."""
    judged = reviews.filter(F.col("is_correct").isNotNull()).select(
        "file_name", _field().alias("field"), "is_correct")
    # Only reviewed files matter; the semi join shrinks the records before the explode.
    reviewed = records.join(judged.select("file_name").distinct(), "file_name", "left_semi")
    scored = judged.join(record_confidences(reviewed, spec), ["file_name", "field"])
    band = F.least(F.floor(F.col("confidence") * 10), F.lit(9)) / F.lit(10.0)
    return scored.groupBy("field", band.alias("band")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("confidence").alias("mean_confidence"),
        F.avg(F.col("is_correct").cast("double")).alias("accuracy"))


# DuckDB statements of the same rules; tests compare the plans above with them.
def _reviews_sql(spec: RecordSpec = DEFAULT_SPEC) -> dict[str, str]:
    latest = "reviewed_at DESC NULLS LAST, review_id DESC NULLS LAST"
    confidences = " UNION ALL ".join(
        f"SELECT file_name, '{f}' AS field, field_confidence.{f} AS c FROM extraction_records"
        for f in spec.required)
    return {
        "accuracy_by_field": (
            "SELECT lower(field_name) AS field, count(*) AS reviews, "
            "count(*) FILTER (WHERE is_correct) AS correct, "
            "count(*) FILTER (WHERE is_correct) / count(*) AS accuracy "
            "FROM field_reviews WHERE is_correct IS NOT NULL GROUP BY 1"),
        "disagreements": (
            "SELECT file_name, lower(field_name) AS field, count(*) AS reviews, "
            "count(DISTINCT reviewer) AS reviewers, "
            f"first(is_correct ORDER BY {latest}) AS latest_verdict "
            "FROM field_reviews WHERE is_correct IS NOT NULL GROUP BY 1, 2 "
            "HAVING bool_or(is_correct) AND NOT bool_and(is_correct)"),
        "corrected_values": (
            "WITH r AS (SELECT *, lower(field_name) AS field, row_number() OVER (PARTITION BY "
            f"file_name, lower(field_name) ORDER BY {latest}) AS rn FROM field_reviews) "
            "SELECT file_name, field, coalesce(corrected_value, extracted_value) AS final_value, "
            "CASE WHEN corrected_value IS NOT NULL THEN 'corrected' ELSE 'confirmed' END "
            "AS source, review_id FROM r "
            "WHERE rn = 1 AND (corrected_value IS NOT NULL OR is_correct)"),
        "reviewer_workload": (
            "SELECT reviewer, count(*) AS reviews, count(corrected_value) AS corrections, "
            "min(reviewed_at) AS first_review, max(reviewed_at) AS last_review, "
            "count(DISTINCT CAST(reviewed_at AS DATE)) AS days_active "
            "FROM field_reviews GROUP BY reviewer"),
        "confidence_reliability": (
            "WITH j AS (SELECT file_name, lower(field_name) AS field, is_correct "
            "FROM field_reviews WHERE is_correct IS NOT NULL), "
            f"rc AS ({confidences}), "
            "a AS (SELECT file_name, field, count(*) AS n, count(c) AS nn, min(c) AS lo, "
            "max(c) AS hi FROM rc GROUP BY file_name, field), "
            "ok AS (SELECT file_name, field, lo AS confidence FROM a "
            "WHERE n = nn AND lo = hi) "
            "SELECT field, least(floor(confidence * 10), 9) / 10.0 AS band, count(*) AS reviews, "
            "avg(confidence) AS mean_confidence, avg(CAST(is_correct AS DOUBLE)) AS accuracy "
            "FROM j JOIN ok USING (file_name, field) GROUP BY 1, 2"),
    }


REVIEWS_SQL = _reviews_sql()
