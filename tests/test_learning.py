"""Models learned from reviews: calibration against a plain pool-adjacent-violators fit,
correction suggestions against a direct re-statement of their rules, and held-out checks
of all three on the sf0.1 tables."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from vetline.plans import learning
from vetline.sources import read_table
from vetline.spec import DEFAULT_SPEC, REVIEW_SCHEMA, record_schema

T0 = dt.datetime(2026, 1, 1)


def _reviews(spark, rows):
    """rows: (review_id, file_name, field_name, extracted, corrected, is_correct, minute)."""
    data = [(rid, f, None, fld, ev, cv, ok, "rv1", T0 + dt.timedelta(minutes=m))
            for rid, f, fld, ev, cv, ok, m in rows]
    return spark.createDataFrame(data, REVIEW_SCHEMA)


def _records(spark, confidences):
    """confidences: (file_name, {field: confidence}, model) per made-up record."""
    schema = record_schema()
    names = [f.name for f in schema["field_confidence"].dataType.fields]
    data = []
    for file_name, conf, model in confidences:
        row = {f.name: None for f in schema.fields}
        row.update(file_name=file_name, model=model,
                   field_confidence={n: conf.get(n) for n in names})
        data.append(row)
    return spark.createDataFrame(data, schema)


# Calibration ----------------------------------------------------------------------------

def _pav(points):
    """Weighted pool-adjacent-violators over (x, y, w) sorted by x; fitted value per x."""
    blocks = []
    for x, y, w in sorted(points):
        blocks.append([y * w, w, [x]])
        while len(blocks) > 1 and blocks[-2][0] / blocks[-2][1] > blocks[-1][0] / blocks[-1][1]:
            s, w2, xs = blocks.pop()
            blocks[-1][0] += s
            blocks[-1][1] += w2
            blocks[-1][2] += xs
    return {x: s / w for s, w, xs in blocks for x in xs}


def _made_up_calibration_rows(seed=7):
    rng = random.Random(seed)
    records, reviews = [], []
    rid = 0
    for i in range(80):
        f = f"f{i}.json"
        conf = {"copay": round(rng.random(), 2), "broker": round(rng.random(), 2)}
        records.append((f, conf, "m1"))
        for fld in ("copay", "broker"):
            rid += 1
            ok = rng.random() < conf[fld]
            name = fld.upper() if i % 7 == 0 else fld
            reviews.append((rid, f, name, "v", None, ok, rid))
    # Odd rows: no verdict, a field outside the layout, a file without records and a file
    # whose two records disagree on the confidence.
    reviews += [(1001, "f1.json", "copay", "v", None, None, 1),
                (1002, "f1.json", "not_a_field", "v", None, True, 2),
                (1003, "missing.json", "copay", "v", None, False, 3),
                (1004, "twice.json", "copay", "v", None, False, 4)]
    records += [("twice.json", {"copay": 0.5}, "m1"), ("twice.json", {"copay": 0.6}, "m1")]
    return records, reviews


def test_calibration_equals_pool_adjacent_violators_per_field(spark):
    records, reviews = _made_up_calibration_rows()
    rec_df, rev_df = _records(spark, records), _reviews(spark, reviews)
    judged = learning.judged_fields(rev_df, rec_df)
    model = learning.fit_calibration(learning.calibration_points(judged))

    conf = {}
    for f, c, _ in records:
        for fld, v in c.items():
            conf.setdefault((f, fld), set()).add(v)
    pooled = {}
    for _, f, fld, _, _, ok, _ in reviews:
        fld = fld.lower()
        values = conf.get((f, fld))
        if ok is None or fld not in DEFAULT_SPEC.required or not values or len(values) > 1:
            continue
        key = (fld, next(iter(values)))
        n, k = pooled.get(key, (0, 0))
        pooled[key] = (n + 1, k + int(ok))
    want = {}
    for fld in ("copay", "broker"):
        pts = [(x, k / n, n) for (g, x), (n, k) in pooled.items() if g == fld]
        want.update({(fld, x): y for x, y in _pav(pts).items()})

    probe = spark.createDataFrame([(fld, x) for fld, x in want], "field string, confidence double")
    got = {(r.field, r.confidence): r.calibrated
           for r in learning.apply_calibration(model, probe).collect()}
    assert got.keys() == want.keys()
    for key, value in want.items():
        assert got[key] == pytest.approx(value, abs=1e-9)

    knots = learning.calibration_knots(model)
    for fld in ("copay", "broker"):
        ys = [y for g, _, y in knots if g == fld]
        assert ys == sorted(ys)
        assert all(0.0 <= y <= 1.0 for y in ys)


def test_calibration_unknown_field_or_confidence_gives_null(spark):
    records, reviews = _made_up_calibration_rows()
    judged = learning.judged_fields(_reviews(spark, reviews), _records(spark, records))
    model = learning.fit_calibration(learning.calibration_points(judged))
    probe = spark.createDataFrame([("copay", None), ("nope", 0.5), ("copay", 1.7)],
                                  "field string, confidence double")
    got = {(r.field, r.confidence): r.calibrated
           for r in learning.apply_calibration(model, probe).collect()}
    assert got[("copay", None)] is None
    assert got[("nope", 0.5)] is None
    assert got[("copay", 1.7)] is not None


@pytest.fixture(scope="module")
def sf01(spark, data_root):
    base = os.path.join(data_root, "sf0.1")
    return read_table(spark, base, "field_reviews"), read_table(spark, base, "extraction_records")


def test_calibration_beats_raw_confidence_on_held_out_records(spark, sf01):
    reviews, records = sf01
    judged = (learning.judged_fields(reviews, records)
              .filter(F.col("confidence").isNotNull())
              .withColumn("bucket", learning._file_bucket(learning.HOLDOUT_BUCKETS)))
    model = learning.fit_calibration(
        learning.calibration_points(judged.filter(F.col("bucket") != 0)))
    held = learning.apply_calibration(
        model, judged.filter(F.col("bucket") == 0).select("field", "confidence", "is_correct"))
    y = F.col("is_correct").cast("double")
    row = held.agg(F.avg((F.col("calibrated") - y) ** 2).alias("cal"),
                   F.avg((F.col("confidence") - y) ** 2).alias("raw"),
                   F.count(F.lit(1)).alias("n")).first()
    assert row.n > 100
    assert row.cal < row.raw


# Error classifier -----------------------------------------------------------------------

def test_error_classifier_scores_every_judged_review_and_ranks_held_out_errors(
        spark, sf01, scratch_dir):
    reviews, records = sf01
    scored = learning.field_error_predictions(reviews, records,
                                              model_dir=scratch_dir).cache()
    fields = F.array(*[F.lit(f) for f in DEFAULT_SPEC.required])
    judged = reviews.filter(F.col("is_correct").isNotNull()
                            & F.array_contains(fields, F.lower("field_name")))
    assert scored.count() == judged.count()
    assert scored.select("review_id").distinct().count() == judged.count()
    held = scored.filter("holdout").select(F.col("wrong").cast("double").alias("label"),
                                           F.col("p_wrong").alias("rawPrediction"))
    assert held.filter("label = 1").count() > 5
    auc = BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(held)
    assert auc > 0.6
    scored.unpersist()


# Correction suggestions -----------------------------------------------------------------

def _no_text(v):
    return v is None or v.strip(" \t\n\x0b\f\r\xa0") == ""


def _top(pairs):
    """key -> (most frequent value, its count); ties to the greatest value."""
    counts = {}
    for key, value in pairs:
        counts.setdefault(key, {}).setdefault(value, 0)
        counts[key][value] += 1
    return {k: max(((c, v) for v, c in vs.items()))[::-1] for k, vs in counts.items()}


def _expected_suggestions(rows, min_support=2):
    latest = {}
    for rid, f, fld, ev, cv, ok, m in rows:
        if ok is None:
            continue
        key = (f, fld.lower())
        if key not in latest or (m, rid) > latest[key][0]:
            latest[key] = ((m, rid), ev, cv, ok)
    out = {}
    for (f, fld), ((minute, rid), ev, cv, ok) in latest.items():
        if ok:
            continue
        corr = [(old, new) for _, _, g, old, new, _, m in rows
                if g.lower() == fld and m < minute and new is not None and new != old]
        exact = _top((old, new) for old, new in corr if not _no_text(old))
        affix = _top((fld, (new[:new.find(old)], new[new.find(old) + len(old):]))
                     for old, new in corr if not _no_text(old) and old in new)
        fill = {k: v for k, v in _top((fld, new) for old, new in corr if _no_text(old)).items()
                if v[1] >= min_support}
        if ev in exact and not _no_text(ev):
            value, method = exact[ev][0], "exact"
        elif not _no_text(ev) and fld in affix:
            (p, s), _ = affix[fld]
            value, method = p + ev + s, "affix"
        elif _no_text(ev) and fld in fill:
            value, method = fill[fld][0], "empty_fill"
        else:
            value, method = None, "none"
        out[(f, fld)] = (rid, value, method, cv, value is not None and value == cv)
    return out


def _made_up_correction_rows():
    # Made-up reviews: suffix corrections, a misspelling map, blanks filled with a
    # placeholder, one-off replacements, repeated and reversed verdicts, odd field case.
    rows, rid = [], 0

    def add(f, fld, ev, cv, ok, minute=0):
        nonlocal rid
        rid += 1
        rows.append((rid, f, fld, ev, cv, ok, minute or rid))

    for i in range(24):
        f = f"doc{i}.json"
        add(f, "copay" if i % 3 else "COPAY", str(10 * i), f"{10 * i} (rev)", False)
        add(f, "status", "Actve", "Active", False)
        add(f, "broker", [None, "", "\t", "\xa0"][i % 4], "UNKNOWN" if i % 5 else f"B{i} value",
            False)
        add(f, "region", "North", None, True)
    add("doc1.json", "region", "North", "North (rev)", False, minute=10_000)
    add("doc2.json", "status", "Actve", None, True, minute=10_000)
    add("doc3.json", "plan_type", "PPO", "PPO", False)
    add("doc4.json", "deductible", "5", None, None)
    add("doc5.json", "network_name", "", "Only once", False)
    return rows


def test_correction_suggestions_follow_their_rules(spark):
    rows = _made_up_correction_rows()
    df = _reviews(spark, rows)
    got = {(r.file_name, r.field): (r.review_id, r.suggested_value, r.method,
                                    r.reviewer_value, r.matches)
           for r in learning.correction_suggestions(df).collect()}
    want = _expected_suggestions(rows)
    assert got == want
    methods = {v[2] for v in got.values()}
    assert {"exact", "affix", "empty_fill"} <= methods


def test_correction_suggestions_agree_with_held_out_reviewers(spark, sf01):
    reviews, _ = sf01
    s = learning.correction_suggestions(reviews).cache()
    flagged = learning.flagged_fields(reviews).count()
    assert s.count() == flagged
    stats = s.agg(F.count_if(F.col("method") != "none").alias("made"),
                  F.count_if("matches").alias("right")).first()
    # Leaving every value as extracted agrees with no correction; learned suggestions
    # agree with most.
    assert stats.made > 0.5 * flagged
    assert stats.right > 0.6 * stats.made
    s.unpersist()
