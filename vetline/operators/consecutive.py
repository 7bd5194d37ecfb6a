"""Previous row within a key, without putting a hot key into one task.

A window partitioned by the key alone sends every row of a key to one task. Here rows
are range-partitioned on (key, order...), so a hot key is cut into consecutive ranges
over many tasks. Each task's window finds predecessors inside its range; the only rows
left without one are the first row of each key in each partition, whose predecessor is
the last row of the nearest earlier non-empty partition when that row has the same key.
Those partition tails are one row per partition, a size bounded by the partition count. The
ranges are drawn from a sample, so the partitioned rows are saved once and both steps read
the saved copy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vetline.operators.lineage import LineageCutter


def with_previous(df: DataFrame, key: str, order: Sequence[str], values: Sequence[str],
                  partitions: int | None = None) -> DataFrame:
    """Adds struct column `previous` holding `values` of the preceding row of the same key
    in (order...) sequence, NULL for a key's first row. `order` must sort rows totally
    within a key (append value columns to break ties)."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = [key, *order]
    ranged = (df.repartitionByRange(n, *[F.col(c).asc_nulls_first() for c in sort_cols])
              .withColumn("_part", F.spark_partition_id()))
    with LineageCutter(spark, "consecutive") as cut:
        ranged = cut(ranged, keep=True)
    w = Window.partitionBy("_part", key).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    local = ranged.withColumn("_prev", F.lag(F.struct(*values)).over(w))

    tails = ranged.groupBy("_part").agg(
        F.max(F.struct(*sort_cols, F.struct(*values).alias("_values"))).alias("_tail"))
    tails = tails.select(
        "_part",
        F.lag("_tail").over(Window.orderBy("_part")).alias("_before"))
    # One row per partition: small by construction, so it is broadcast.
    joined = local.join(F.broadcast(tails), "_part", "left")
    carried = F.when(F.col(f"_before.{key}") == F.col(key), F.col("_before._values"))
    out = joined.withColumn("previous", F.coalesce(F.col("_prev"), carried))
    return out.drop("_part", "_prev", "_before")
