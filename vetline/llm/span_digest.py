"""Counts and checksums of text spans, for comparing scan results between runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def digest_spans(scanned: DataFrame, base_kinds: tuple[str, ...]) -> DataFrame:
    """(doc_id, n_<kind> for each base kind, base_sha256, spans) from rows with an array
    `spans` of (kind, start, end): spans as kind:start:end joined by commas in the array's
    order, and the SHA-256 of those of the base kinds."""
    base = F.filter("spans", lambda s: s["kind"].isin(*base_kinds))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [F.size(F.array_remove(kinds, kind)) for kind in base_kinds]
    counts = [(F.size(kinds) - other).cast("long").alias(f"n_{kind}")
              for kind, other in zip(base_kinds, counts)]
    return scanned.select("doc_id", *counts, F.sha2(_joined(base), 256).alias("base_sha256"),
                          _joined(F.col("spans")).alias("spans"))
