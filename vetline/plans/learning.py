"""Models learned from reviewer verdicts.

* Confidence calibration: per field, a monotone map from extractor confidence to the
  probability that a value is correct (isotonic regression on the judged reviews).
* Field error classifier: a logistic regression predicting whether a reviewed value is
  wrong from its text, its confidence, its field and the extractor version.
* Correction suggestions: for fields a reviewer flagged as wrong, a suggested value learned
  from the corrections that reviewers made before.

All training data is built with joins and group-bys over the whole review and record
tables; only fitted models, whose size is bounded by the feature space and not by the row
count, reach the driver.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vetline.operators.latest import latest_by
from vetline.plans.reviews import record_confidences
from vetline.spec import DEFAULT_SPEC, RecordSpec

# Confidences are pooled to steps of 1 / CONFIDENCE_GRID before calibration, which bounds
# the fitted map at CONFIDENCE_GRID + 1 points per field whatever the row count.
CONFIDENCE_GRID = 1000

# Share of records (by a hash of the landing file name) held out from classifier training.
HOLDOUT_BUCKETS = 5


def _no_text(c: Column) -> Column:
    """NULL, or nothing but white space (tab, NBSP and other Unicode spaces included)."""
    return c.isNull() | (F.regexp_replace(c, r"[\s\p{Z}]", "") == F.lit(""))


def _file_bucket(buckets: int) -> Column:
    """Stable bucket of a record, from its landing file name."""
    return F.pmod(F.xxhash64("file_name"), F.lit(buckets)).cast("int")


def record_models(records: DataFrame) -> DataFrame:
    """Per landing file, its extractor version when every record of the file agrees on a
    non-NULL one; other files are left out."""
    agg = records.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n"), F.count("model").alias("nn"),
        F.min("model").alias("lo"), F.max("model").alias("hi"))
    agreed = agg.filter((F.col("n") == F.col("nn")) & (F.col("lo") == F.col("hi")))
    return agreed.select("file_name", F.col("lo").alias("model"))


def judged_fields(reviews: DataFrame, records: DataFrame,
                  spec: RecordSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per review with a verdict, on one of the spec's fields: review_id,
    file_name, field, extracted_value, is_correct, and the record's confidence and
    extractor version (NULL when the file's records disagree or are absent)."""
    fields = F.array(*[F.lit(f) for f in spec.required])
    judged = (reviews.filter(F.col("is_correct").isNotNull())
              .select("review_id", "file_name", F.lower("field_name").alias("field"),
                      "extracted_value", "is_correct")
              .filter(F.array_contains(fields, F.col("field"))))
    # Only reviewed files matter: the semi join shrinks the record side before the
    # per-field explode and the aggregations, so their cost follows the review count.
    reviewed = records.join(judged.select("file_name").distinct(), "file_name", "left_semi")
    return (judged.join(record_confidences(reviewed, spec), ["file_name", "field"], "left")
            .join(record_models(reviewed), "file_name", "left"))


# Confidence calibration ---------------------------------------------------------------

def _field_offset(spec: RecordSpec) -> Column:
    """2 * the field's position in the spec: each field gets its own interval [2i, 2i + 1]
    so that one isotonic fit serves all fields (see `fit_calibration`)."""
    pairs = []
    for i, f in enumerate(spec.required):
        pairs += [F.lit(f), F.lit(2.0 * i)]
    return F.create_map(*pairs)[F.col("field")]


def _clamped_confidence() -> Column:
    """Confidence limited to [0, 1]; NULL stays NULL (greatest and least skip NULLs)."""
    c = F.col("confidence")
    return F.when(c.isNotNull(), F.least(F.greatest(c, F.lit(0.0)), F.lit(1.0)))


def calibration_points(judged: DataFrame) -> DataFrame:
    """Per field and pooled confidence: judged reviews and their correct share."""
    c = _clamped_confidence()
    pooled = F.round(c * CONFIDENCE_GRID) / F.lit(float(CONFIDENCE_GRID))
    return (judged.filter(F.col("confidence").isNotNull())
            .groupBy("field", pooled.alias("confidence"))
            .agg(F.count(F.lit(1)).alias("reviews"),
                 F.avg(F.col("is_correct").cast("double")).alias("accuracy")))


def fit_calibration(points: DataFrame, spec: RecordSpec = DEFAULT_SPEC
                    ) -> IsotonicRegressionModel:
    """One weighted isotonic regression over all fields at once.

    Field i's confidences are moved to [2i, 2i + 1] and its accuracies to the same range,
    so every point of field i lies below and left of every point of field i + 1. Pooling
    adjacent violators then never crosses a field boundary, and the single fit equals one
    separate fit per field.
    """
    offset = _field_offset(spec)
    data = points.select((offset + F.col("confidence")).alias("x"),
                         (offset + F.col("accuracy")).alias("y"),
                         F.col("reviews").cast("double").alias("w"))
    return IsotonicRegression(featuresCol="x", labelCol="y", weightCol="w",
                              isotonic=True).fit(data)


def calibration_knots(model: IsotonicRegressionModel, spec: RecordSpec = DEFAULT_SPEC
                      ) -> list[tuple[str, float, float]]:
    """(field, confidence, probability_correct) at the knots of the fitted map; between
    knots the map is linear, beyond them constant."""
    out = []
    for x, y in zip(model.boundaries.toArray(), model.predictions.toArray()):
        i = min(int(x // 2), len(spec.required) - 1)
        # Rounding removes the float error of the offset; knots lie on the pooling grid.
        out.append((spec.required[i], round(float(x - 2 * i), 9), round(float(y - 2 * i), 12)))
    return out


def apply_calibration(model: IsotonicRegressionModel, rows: DataFrame,
                      spec: RecordSpec = DEFAULT_SPEC) -> DataFrame:
    """Adds `calibrated`: the probability of being correct for each row's (field,
    confidence); NULL where either is NULL or the field is unknown."""
    offset = _field_offset(spec)
    c = _clamped_confidence()
    shifted = rows.withColumn("_offset", offset).withColumn("_x", F.col("_offset") + c)
    model = model.copy().setFeaturesCol("_x").setPredictionCol("_p")
    known = shifted.filter(F.col("_x").isNotNull())
    scored = model.transform(known).withColumn("calibrated", F.col("_p") - F.col("_offset"))
    unknown = shifted.filter(F.col("_x").isNull()).withColumn(
        "calibrated", F.lit(None).cast("double"))
    cols = rows.columns + ["calibrated"]
    return scored.select(*cols).unionByName(unknown.select(*cols))


def confidence_calibration(reviews: DataFrame, records: DataFrame,
                           spec: RecordSpec = DEFAULT_SPEC) -> DataFrame:
    """Per field, the knots of the learned confidence → probability-correct map, with the
    number of judged reviews that trained the field's map."""
    judged = judged_fields(reviews, records, spec)
    points = calibration_points(judged)
    model = fit_calibration(points, spec)
    knots = reviews.sparkSession.createDataFrame(
        calibration_knots(model, spec),
        "field string, confidence double, probability_correct double")
    counts = points.groupBy("field").agg(F.sum("reviews").alias("field_reviews"))
    return knots.join(counts, "field")


# Field error classifier ---------------------------------------------------------------

def error_features(judged: DataFrame) -> DataFrame:
    """Adds the classifier's inputs: label `wrong`, numeric text and confidence features
    and the value's characters."""
    v = F.col("extracted_value")
    text = F.coalesce(v, F.lit(""))
    length = F.length(text).cast("double")
    share = (lambda pattern: F.when(length > 0, F.length(F.regexp_replace(text, pattern, ""))
                                    / length).otherwise(F.lit(0.0)))
    return judged.select(
        "*",
        (~F.col("is_correct")).cast("double").alias("wrong"),
        F.coalesce(F.col("model"), F.lit("unknown")).alias("model_version"),
        F.coalesce(F.col("confidence"), F.lit(0.0)).alias("conf"),
        F.col("confidence").isNull().cast("double").alias("conf_missing"),
        F.log1p(length).alias("log_length"),
        v.isNull().cast("double").alias("is_null"),
        _no_text(v).cast("double").alias("no_text"),
        share(r"[^0-9]").alias("digit_share"),
        share(r"[^\p{L}]").alias("letter_share"),
        (text != F.trim(text)).cast("double").alias("outer_space"),
        (F.regexp_replace(text, r"[\x00-\x7f]", "") != F.lit("")).cast("double")
        .alias("non_ascii"),
        F.split(text, "").alias("chars"))


def error_classifier_pipeline(hash_features: int = 1 << 10) -> Pipeline:
    """Field and version one-hot, hashed character bigrams and the numeric features into a
    class-weighted logistic regression."""
    stages = [
        StringIndexer(inputCols=["field", "model_version"],
                      outputCols=["field_ix", "model_ix"], handleInvalid="keep"),
        OneHotEncoder(inputCols=["field_ix", "model_ix"],
                      outputCols=["field_vec", "model_vec"], handleInvalid="keep"),
        NGram(n=2, inputCol="chars", outputCol="bigrams"),
        HashingTF(inputCol="bigrams", outputCol="bigram_vec", numFeatures=hash_features,
                  binary=True),
        VectorAssembler(inputCols=["field_vec", "model_vec", "bigram_vec", "conf",
                                   "conf_missing", "log_length", "is_null", "no_text",
                                   "digit_share", "letter_share", "outer_space", "non_ascii"],
                        outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="wrong", weightCol="weight",
                           regParam=0.01, maxIter=30, tol=1e-5),
    ]
    return Pipeline(stages=stages)


def _class_weights(train: DataFrame) -> DataFrame:
    """Adds `weight` so that wrong and correct values weigh the same in total."""
    counts = train.agg(F.count(F.lit(1)).alias("n"), F.sum("wrong").alias("w")).first()
    n, w = counts["n"], counts["w"] or 0.0
    if w == 0 or w == n:
        return train.withColumn("weight", F.lit(1.0))
    return train.withColumn("weight", F.when(F.col("wrong") == 1.0, F.lit(n / (2.0 * w)))
                            .otherwise(F.lit(n / (2.0 * (n - w)))))


def fit_error_classifier(features: DataFrame, model_dir: str | None = None) -> PipelineModel:
    """Fits the pipeline on `features`. The weighted training rows are cached for the
    fit, since every optimiser iteration is a pass over them, and released afterwards.

    With `model_dir`, the fitted model is saved in a new folder below it and read back.
    The stored model is what later runs can reuse, and scoring with it ships no training
    summary to the executors (the summary refers to the session, which cannot be
    serialised once the session has recorded observed metrics).
    """
    train = _class_weights(features).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = error_classifier_pipeline().fit(train)
    finally:
        train.unpersist()
    if model_dir is None:
        return model
    path = f"{model_dir.rstrip('/')}/model-{uuid.uuid4().hex}"
    model.write().save(path)
    return PipelineModel.load(path)


def field_error_predictions(reviews: DataFrame, records: DataFrame,
                            spec: RecordSpec = DEFAULT_SPEC,
                            model_dir: str | None = None) -> DataFrame:
    """Every judged review, scored by a classifier trained on the records outside the
    held-out bucket: review_id, file_name, field, model, confidence, holdout, wrong (the
    reviewer's label), p_wrong and predicted_wrong. The model is kept below `model_dir`
    when one is given (see `fit_error_classifier`)."""
    features = error_features(judged_fields(reviews, records, spec)).withColumn(
        "holdout", _file_bucket(HOLDOUT_BUCKETS) == 0)
    model = fit_error_classifier(features.filter(~F.col("holdout")), model_dir)
    scored = model.transform(features)
    return scored.select(
        "review_id", "file_name", "field", "model", "confidence", "holdout",
        (F.col("wrong") == 1.0).alias("wrong"),
        vector_to_array("probability")[1].alias("p_wrong"),
        (F.col("prediction") == 1.0).alias("predicted_wrong"))


# Correction suggestions ---------------------------------------------------------------

def _corrections(reviews: DataFrame) -> DataFrame:
    """Reviews whose correction differs from the extracted value."""
    return (reviews.filter(F.col("corrected_value").isNotNull()
                           & ~F.col("corrected_value").eqNullSafe(F.col("extracted_value"))
                           & F.col("field_name").isNotNull() & F.col("reviewed_at").isNotNull())
            .select(F.lower("field_name").alias("field"), "reviewed_at",
                    "extracted_value", "corrected_value"))


def _with_earlier_top(asked: DataFrame, seen: DataFrame, keys: Sequence[str],
                      value: Sequence[str], name: str) -> DataFrame:
    """Adds struct column `name` (support, *value): the most frequent `value` tuple among the
    rows of `seen` with the same keys and an earlier reviewed_at, and its count; ties go to
    the greatest tuple. NULL if there is none.

    Counts only grow, so the top at any time is the greatest (running count, value) so far.
    Running counts and tops are taken within each hour, and what earlier hours add comes from
    one row per hour, so a key with very many rows is spread over many tasks.
    """
    at = F.unix_micros("reviewed_at")
    hour = F.expr("unix_micros(reviewed_at) div 3600000000")
    earlier = (Window.unboundedPreceding, -1)
    counted = seen.groupBy(*keys, *value, hour.alias("_hour"), at.alias("_at")).agg(
        F.count(F.lit(1)).alias("_n"))
    before = counted.groupBy(*keys, *value, "_hour").agg(F.sum("_n").alias("_n")).select(
        *keys, *value, "_hour", F.coalesce(F.sum("_n").over(
            Window.partitionBy(*keys, *value).orderBy("_hour").rowsBetween(*earlier)),
            F.lit(0)).alias("_before"))
    within = F.sum("_n").over(Window.partitionBy(*keys, *value, "_hour").orderBy("_at"))
    tops = counted.join(before, [*keys, *value, "_hour"]).select(
        *keys, "_hour", "_at",
        F.struct((F.col("_before") + within).alias("support"), *value).alias("_top"))
    rows = asked.select("*", hour.alias("_hour"), at.alias("_at"), F.lit(True).alias("_asked")
                        ).unionByName(tops, allowMissingColumns=True)
    hours = rows.groupBy(*keys, "_hour").agg(F.max("_top").alias("_top")).select(
        *keys, "_hour", F.max("_top").over(
            Window.partitionBy(*keys).orderBy("_hour").rowsBetween(*earlier)).alias("_carried"))
    local = F.max("_top").over(
        Window.partitionBy(*keys, "_hour").orderBy("_at").rangeBetween(*earlier))
    return (rows.withColumn("_local", local).filter("_asked")
            .join(hours, [*keys, "_hour"], "left")
            .select(*asked.columns, F.greatest("_local", "_carried").alias(name)))


def flagged_fields(reviews: DataFrame) -> DataFrame:
    """Record fields whose latest judged review says the value is wrong, with that
    review's correction (NULL when none was given)."""
    judged = reviews.filter(F.col("is_correct").isNotNull()).select(
        "file_name", F.lower("field_name").alias("field"), "reviewed_at", "review_id",
        "extracted_value", "corrected_value", "is_correct")
    latest = latest_by(judged, ["file_name", "field"], ["reviewed_at", "review_id"])
    return latest.filter(~F.col("is_correct")).select(
        "file_name", "field", "review_id", "reviewed_at", "extracted_value",
        F.col("corrected_value").alias("reviewer_value"))


def correction_suggestions(reviews: DataFrame, min_support: int = 2) -> DataFrame:
    """A suggestion for every flagged record field, learned from all corrections reviewed
    before it and from no later ones, so `matches` measures how often a suggestion made at
    that time agrees with the reviewer.

    * exact: the most frequent correction of the same value of the field wins;
    * affix: other values with text get the field's most frequent (prefix, suffix), learned
      where a correction contains the value;
    * empty_fill: values without text get the field's most frequent correction of such
      values, if seen at least `min_support` times (a one-off replacement is not a pattern).

    Fields nothing applies to get a NULL suggestion and method 'none', as do flags without
    a time.
    """
    corrections = _corrections(reviews)
    has_text = ~_no_text(F.col("extracted_value"))
    at = F.instr(F.col("corrected_value"), F.col("extracted_value"))
    wrapped = corrections.filter(has_text & (at > 0)).select(
        "field", "reviewed_at",
        F.substring(F.col("corrected_value"), F.lit(1), at - 1).alias("prefix"),
        F.expr("substring(corrected_value, instr(corrected_value, extracted_value)"
               " + length(extracted_value))").alias("suffix"))
    joined = _with_earlier_top(flagged_fields(reviews), corrections.filter(has_text),
                               ["field", "extracted_value"], ["corrected_value"], "exact")
    joined = _with_earlier_top(joined, wrapped, ["field"], ["prefix", "suffix"], "affix")
    joined = _with_earlier_top(joined, corrections.filter(~has_text), ["field"],
                               ["corrected_value"], "fill")
    use_exact = F.col("exact").isNotNull()
    use_affix = ~use_exact & has_text & F.col("affix").isNotNull()
    use_fill = ~use_exact & ~has_text & (F.col("fill.support") >= min_support)
    suggested = (F.when(use_exact, F.col("exact.corrected_value"))
                 .when(use_affix, F.concat("affix.prefix", "extracted_value", "affix.suffix"))
                 .when(use_fill, F.col("fill.corrected_value")))
    method = (F.when(use_exact, F.lit("exact")).when(use_affix, F.lit("affix"))
              .when(use_fill, F.lit("empty_fill")).otherwise(F.lit("none")))
    support = (F.when(use_exact, F.col("exact.support")).when(use_affix, F.col("affix.support"))
               .when(use_fill, F.col("fill.support")))
    return joined.select(
        "file_name", "field", "review_id", "extracted_value",
        suggested.alias("suggested_value"), method.alias("method"),
        support.alias("support"), "reviewer_value",
        (suggested.isNotNull() & suggested.eqNullSafe(F.col("reviewer_value")))
        .alias("matches"))
