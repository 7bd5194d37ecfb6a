"""Per-field measures without exploding rows before the shuffle.

Measures for all twelve fields are computed in one aggregation (one column per field and
measure), and the small aggregated result is then turned into one row per field.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def per_field(df: DataFrame, keys: Sequence[str], fields: Sequence[str],
              measures: dict[str, Callable[[str], Column]]) -> DataFrame:
    """Aggregates `measures[m](field)` for every field, then unpivots to (keys, field, m...)."""
    aggs = [fn(f).alias(f"{m}__{f}") for f in fields for m, fn in measures.items()]
    grouped = df.groupBy(*keys).agg(*aggs) if keys else df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(f).alias("field"), *[F.col(f"{m}__{f}").alias(m) for m in measures])
        for f in fields])
    return (grouped.select(*keys, F.inline(rows)))


def field_rows(df: DataFrame, fields: Sequence[str], build: Callable[[str], Column],
               keep: Sequence[str] = ()) -> DataFrame:
    """One row per input row and field, from `build(field)` structs (row-local, no shuffle)."""
    items = F.array(*[build(f) for f in fields])
    return df.select(*keep, F.inline(items))
