"""Shards of nearly equal size through a fixed number of virtual slots.

Records hash into thousands of slots by id, and a small versioned table maps each slot to a
shard. Sizes are summed per slot, and rebalancing edits the table: slots move from shards
that hold more than their share to those with room; the rest stay where they are. Records
follow their slot, so the documents themselves are never compared or sorted globally.

Everything is DataFrame and SQL work. The table has one row per slot whatever the input, so
it may be sent to every task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vetline.sinks.snapshots import newest_snapshot, snapshot_path

SLOTS = 4096
SHARDS = 16


def with_slots(documents: DataFrame, slots: int = SLOTS) -> DataFrame:
    """(doc_id, virtual_slot, size, text_crc32): size is the text's UTF-8 bytes plus one.
    A null text has no bytes."""
    text = F.coalesce("text", F.lit(""))
    return documents.select(
        "doc_id", F.expr(f"pmod(xxhash64(doc_id), {slots})").cast("int").alias("virtual_slot"),
        (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))


def first_map(spark: SparkSession, slots: int = SLOTS, shards: int = SHARDS) -> DataFrame:
    """Version 0 of the slot map: slots dealt to shards in turn."""
    return spark.range(slots).select(F.col("id").cast("int").alias("virtual_slot"),
                                     (F.col("id") % shards).cast("int").alias("shard"))


def rebalance(slot_map: DataFrame, slot_sizes: DataFrame, shards: int = SHARDS) -> DataFrame:
    """The slot map edited so that shards hold nearly equal sizes.

    `slot_map` has (virtual_slot, shard) and `slot_sizes` (virtual_slot, size, records). Slots
    are visited from the largest. A slot stays while its shard is within an equal share of the
    total; one that does not fit goes, after all the others, to the shard with most room.
    Both passes fold over one array of slots, whose length is fixed by the map.
    """
    sized = slot_map.join(slot_sizes, "virtual_slot", "left").select(
        F.coalesce("size", F.lit(0)).cast("long").alias("size"), "virtual_slot", "shard",
        F.coalesce("records", F.lit(0)).cast("long").alias("records"))
    packed = sized.agg(
        F.reverse(F.array_sort(F.collect_list(F.struct("size", "virtual_slot", "shard",
                                                       "records")))).alias("slots"),
        F.ceil(F.sum("size") / shards).alias("share"))
    slot = "struct<size:bigint,virtual_slot:int,shard:int,records:bigint>"
    state = f"struct<loads:array<bigint>,kept:array<{slot}>,moved:array<{slot}>>"
    add = "transform(acc.loads, (load, i) -> if(i = {shard}, load + x.size, load))"
    stays = packed.selectExpr("share", f"""aggregate(slots,
        cast(struct(array_repeat(0L, {shards}), array(), array()) as {state}),
        (acc, x) -> if(x.shard < {shards} and acc.loads[x.shard] + x.size <= share,
            struct({add.format(shard='x.shard')} as loads,
                   concat(acc.kept, array(x)) as kept, acc.moved as moved),
            struct(acc.loads as loads, acc.kept as kept,
                   concat(acc.moved, array(x)) as moved))) as first""")
    roomiest = "cast(array_position(acc.loads, array_min(acc.loads)) - 1 as int)"
    placed = stays.selectExpr(f"""aggregate(first.moved,
        cast(struct(first.loads, first.kept, array()) as {state}),
        (acc, x) -> struct({add.format(shard=roomiest)} as loads,
            concat(acc.kept, array(struct(x.size as size, x.virtual_slot as virtual_slot,
                {roomiest} as shard, x.records as records))) as kept,
            acc.moved as moved)).kept as slots""")
    return placed.selectExpr("inline(slots)").select("virtual_slot", "shard", "size", "records")


def save_map(slot_map: DataFrame, folder: str, version: int) -> DataFrame:
    """Stores a version of the map below `folder` and returns the stored copy. Versions are
    never overwritten; readers of an older one keep it."""
    path = snapshot_path(folder, version)
    slot_map.coalesce(1).write.mode("errorifexists").parquet(path)
    return slot_map.sparkSession.read.schema(slot_map.schema).parquet(path)


def assign_shards(documents: DataFrame, folder: str, slots: int = SLOTS,
                  shards: int = SHARDS) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot, virtual_slot) for every document.

    `slot` is the record's place in its shard, without gaps from 0: the places before its
    virtual slot, known from the map, plus its rank there by doc_id. The newest map below
    `folder` is edited for the documents' present sizes and stored as the next version; without
    one, slots are dealt in turn first, as version 0. A stored map has the number of slots it was
    made with, so `slots` must stay the same. Copies of a text are separate records. An empty
    table gives an empty result.
    """
    spark = documents.sparkSession
    records = with_slots(documents, slots)
    sizes = records.groupBy("virtual_slot").agg(F.sum("size").alias("size"),
                                                F.count("*").alias("records"))
    version = newest_snapshot(spark, folder)
    if version is None:
        version = 0
        save_map(first_map(spark, slots, shards), folder, version)
    stored = spark.read.parquet(snapshot_path(folder, version)).select("virtual_slot", "shard")
    current = save_map(rebalance(stored, sizes, shards), folder, version + 1)
    before = F.sum("records").over(
        Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(
            Window.unboundedPreceding, -1))
    places = current.select("virtual_slot", "shard", F.coalesce(before, F.lit(0)).alias("before"))
    rank = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32"))
    return (records.withColumn("rank", rank).join(F.broadcast(places), "virtual_slot")
            .select("doc_id", "size", "text_crc32", "shard",
                    (F.col("before") + F.col("rank") - 1).alias("slot"), "virtual_slot"))
