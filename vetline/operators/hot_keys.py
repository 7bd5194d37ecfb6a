"""Joins in which some keys hold a large share of all rows.

A shuffled join sends all rows of a key to one task. The few keys that each hold more than
one `SHARE`-th of the rows are therefore joined by broadcast, where their rows stay spread
over all tasks; there can be at most `SHARE` such keys, whatever the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARE = 1000
#: Rows that one task joins easily; in a table no larger than this no key needs spreading.
TASK_ROWS = 200_000


def split_hot(rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """`rows` in two parts: those of usual keys, and those of the keys that each hold more than
    one `SHARE`-th of them. Rows without a key are in neither."""
    sizes = rows.groupBy(key).agg(F.count("*").alias("_n"))
    total = F.broadcast(sizes.agg(F.sum("_n").alias("_total")))
    hot = F.broadcast(sizes.join(total, F.col("_n") * SHARE > F.col("_total")).select(key))
    return rows.filter(F.col(key).isNotNull()).join(hot, key, "left_anti"), rows.join(hot, key, "left_semi")


def join_per_key(rows: DataFrame, per_key: DataFrame, key: str, count: str,
                 total: int) -> DataFrame:
    """`rows` joined with one row per key. `count` names the column of `per_key` that holds
    the key's number of rows, and `total` is the number of all rows or more."""
    if total <= TASK_ROWS:
        return rows.join(per_key, key)
    heavy = F.coalesce(F.col(count), F.lit(0)) * SHARE > total
    hot, usual = per_key.filter(heavy), per_key.filter(~heavy)
    spread = rows.join(F.broadcast(hot), key)
    rest = rows.join(F.broadcast(hot.select(key)), key, "left_anti").join(usual, key)
    return spread.unionByName(rest)
