"""Latest row per key as an aggregate, not a window.

`max(struct(order..., rest...))` is computed partially on every map task and merged
after the shuffle, so a key that holds a third of all rows still costs one small row
per task instead of one task sorting the whole group. Putting the remaining columns
after the order columns makes the pick deterministic when exact copies tie.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_by(df: DataFrame, keys: Sequence[str], order: Sequence[str],
              extra_aggs: Sequence[Column] = ()) -> DataFrame:
    """One row per key: the row with the greatest `order` tuple (NULLs smallest).

    `extra_aggs` are computed over the whole key group in the same aggregation.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in list(order) + rest])
    agg = df.groupBy(*keys).agg(F.max(packed).alias("_latest"), *extra_aggs)
    extra = [c for c in agg.columns if c not in keys and c != "_latest"]
    others = [c for c in df.columns if c not in keys]
    return agg.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in others], *extra)
