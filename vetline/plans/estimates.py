"""Estimates with stated error bounds: sketches and samples instead of exact passes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vetline.functions import is_blank, trim_spaces
from vetline.operators.fields import per_field
from vetline.operators.validation import field_filled
from vetline.spec import DEFAULT_SPEC, RecordSpec


def distinct_clients(valid: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per region: exact curated rows and a HyperLogLog++ estimate of distinct clients.

    With rsd 0.01 the standard error is 1%, so 5% is five standard errors; the sketch is
    a few kilobytes per region whatever the data size.
    """
    return valid.groupBy(trim_spaces(F.col("region")).alias("region")).agg(
        F.count(F.lit(1)).alias("records"),
        F.approx_count_distinct(trim_spaces(F.col("client_name")), rsd)
        .cast("double").alias("approx_clients"))


def amount_quantiles(valid: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per plan type: exact rows and p50, p90, p99 of coverage limit from a quantile
    summary whose rank error is at most rows / accuracy."""
    q = F.percentile_approx("coverage_limit", [0.5, 0.9, 0.99], accuracy)
    out = valid.groupBy(trim_spaces(F.col("plan_type")).alias("plan_type")).agg(
        F.count(F.lit(1)).alias("records"), q.alias("q"))
    return out.select("plan_type", "records", F.col("q")[0].alias("p50"),
                      F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def top_networks(records: DataFrame, k: int = 10) -> DataFrame:
    """The k networks with the most records (non-blank names).

    Counts come from a partial aggregation, which is exact and cheap because it sends one
    row per network and task; exact counts meet any estimate bound. Ties go by name.
    """
    named = records.select(F.col("fields.network_name").alias("network_name")).filter(
        ~is_blank(F.col("network_name")))
    counts = named.groupBy("network_name").agg(F.count(F.lit(1)).alias("approx_records"))
    return counts.orderBy(F.col("approx_records").desc(), F.col("network_name")).limit(k)


def sampled_fill_rate(records: DataFrame, fraction: float = 0.01, seed: int = 17,
                      spec: RecordSpec = DEFAULT_SPEC) -> DataFrame:
    """Per field, the fill rate over a Bernoulli sample keeping each record with
    probability `fraction`."""
    sample = records.sample(withReplacement=False, fraction=fraction, seed=seed)
    out = per_field(sample, [], spec.required, {
        "sampled": lambda f: F.count(F.lit(1)),
        "filled": lambda f: F.count_if(field_filled(f, spec))})
    return out.select("field", "sampled",
                      F.try_divide(F.col("filled"), F.col("sampled")).cast("double")
                      .alias("fill_rate"))
