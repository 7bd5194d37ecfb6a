"""Running values within a key, without putting a hot key into one task.

Rows are range-partitioned on (key, order...), so a key with very many rows is cut into
consecutive ranges over many tasks. Each range computes its own running values, and what the
key's earlier and later ranges add is carried over in one row per key and range. Only keys that
reach over several ranges need such rows; each range shares at most two of its keys with its
neighbours, so there are at most twice as many rows as ranges, and they can be broadcast.

The ranges are drawn from a sample, so the partitioned rows are saved once and every step reads
the saved copy. `order` must sort the rows of a key totally as far as the results are concerned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vetline.operators.lineage import LineageCutter


def _sorted(names: Sequence[str]) -> list[Column]:
    return [F.col(n).asc_nulls_first() for n in names]


def _ranges(df: DataFrame, key: str, order: Sequence[str], partitions: int | None) -> DataFrame:
    """The rows with `_part`, the number of their range."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    with LineageCutter(spark, "ranges") as cut:
        return cut(df.repartitionByRange(n, *_sorted([key, *order]))
                   .withColumn("_part", F.spark_partition_id()), keep=True)


def _carry(ranged: DataFrame, key: str, summary: Column, carried: Column) -> DataFrame:
    """(key, _part, _carried) for the keys of several ranges: `summary` aggregates the rows of
    one range as column `_own`, and `carried` combines them over a window of ranges."""
    own = ranged.groupBy(key, "_part").agg(summary.alias("_own"))
    ranges = F.count(F.lit(1)).over(Window.partitionBy(key))
    spread = own.withColumn("_ranges", ranges).filter("_ranges > 1")
    return spread.select(F.col(key).alias("_key"), F.col("_part").alias("_of"),
                         carried.alias("_carried"))


def _with_carried(local: DataFrame, key: str, carry: DataFrame) -> DataFrame:
    same = F.equal_null(key, "_key") & (F.col("_part") == F.col("_of"))
    return local.join(F.broadcast(carry), same, "left")


def with_earlier_max(df: DataFrame, key: str, order: Sequence[str], value: str, name: str,
                     partitions: int | None = None) -> DataFrame:
    """Adds `name`: the greatest `value` among the rows of the same key that come before this
    one, NULL for a key's first row."""
    ranged = _ranges(df, key, order, partitions)
    before = Window.partitionBy("_part", key).orderBy(*_sorted(order)).rowsBetween(
        Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carry = _carry(ranged, key, F.max(value), F.max("_own").over(earlier))
    local = ranged.withColumn("_within", F.max(value).over(before))
    return _with_carried(local, key, carry).select(
        *df.columns, F.greatest("_within", "_carried").alias(name))


def numbered(df: DataFrame, key: str, order: Sequence[str], name: str,
             partitions: int | None = None) -> DataFrame:
    """Adds `name`: the row's number within its key, counted from 1 without gaps."""
    ranged = _ranges(df, key, order, partitions)
    rows = Window.partitionBy("_part", key).orderBy(*_sorted(order))
    earlier = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carry = _carry(ranged, key, F.count(F.lit(1)), F.sum("_own").over(earlier))
    local = ranged.withColumn("_within", F.row_number().over(rows).cast("long"))
    return _with_carried(local, key, carry).select(
        *df.columns, (F.col("_within") + F.coalesce("_carried", F.lit(0))).alias(name))


def with_next(df: DataFrame, key: str, order: Sequence[str], value: str, name: str,
              partitions: int | None = None) -> DataFrame:
    """Adds `name`: `value` of the key's next row, NULL for its last one."""
    ranged = _ranges(df, key, order, partitions)
    rows = Window.partitionBy("_part", key).orderBy(*_sorted(order))
    later = Window.partitionBy(key).orderBy("_part")
    first = F.min(F.struct(*order, F.col(value).alias("_value")))
    carry = _carry(ranged, key, first, F.lead("_own").over(later)["_value"])
    local = ranged.withColumn("_within", F.lead(F.struct(value)).over(rows))
    return _with_carried(local, key, carry).select(
        *df.columns, F.when(F.col("_within").isNotNull(), F.col(f"_within.{value}"))
        .otherwise(F.col("_carried")).alias(name))
