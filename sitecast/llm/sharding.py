"""Sharding by a fixed number of virtual slots and a versioned slot map.

Records are hashed into thousands of slots that never change. The bytes of
each slot are summed, and a small map says which shard holds which slot.
Rebalancing edits the newest stored map and stores the next version: slots move
from full shards to the emptiest one, so only their rows move. The map has one
row per slot, whatever the data's size. One run at a time may edit a map.

Defined results: a null text counts as empty; rows without an id and repeated
rows are placed like any other; an empty table gives no rows; an input column
named like an output column is replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitecast.llm.texts import documents, text_of
from sitecast.session import new_run_dir, shared_dir
from sitecast.sources.warehouse import path_exists

SLOTS = 4096
ROW_OVERHEAD = 16

# Slots are visited from the largest to the smallest. One moves to the emptiest
# shard if that shard stays below the load of the one it leaves.
REBALANCE_SQL = """
aggregate(
    slots,
    named_struct('loads', loads, 'moved', cast(array() AS array<struct<virtual_slot: int, shard: int>>)),
    (state, slot) -> named_struct(
        'loads', if(array_min(state.loads) + slot.bytes < state.loads[slot.shard],
            transform(state.loads, (load, k) -> load
                + if(k = array_position(state.loads, array_min(state.loads)) - 1, slot.bytes, 0L)
                - if(k = slot.shard, slot.bytes, 0L)),
            state.loads),
        'moved', if(array_min(state.loads) + slot.bytes < state.loads[slot.shard],
            array_append(state.moved, named_struct('virtual_slot', slot.virtual_slot,
                'shard', cast(array_position(state.loads, array_min(state.loads)) - 1 AS int))),
            state.moved)),
    state -> state.moved)
"""


def first_map(spark: SparkSession, shards: int, slots: int = SLOTS) -> DataFrame:
    """Version 1 of a slot map: slots dealt to the shards in turn."""
    return spark.range(slots).select(F.col("id").cast("int").alias("virtual_slot"), (F.col("id") % shards).cast("int").alias("shard"))


def rebalanced_map(slot_map: DataFrame, slot_bytes: DataFrame, shards: int) -> DataFrame:
    """The map after moving slots until the shards' bytes are nearly equal.

    ``slot_bytes`` has the bytes of each used slot. More ``shards`` than the
    map has now add empty ones, which take their share of slots.
    """
    held = slot_map.join(slot_bytes, "virtual_slot", "left").select("virtual_slot", "shard", F.coalesce("bytes", F.lit(0)).alias("bytes"))
    loads = held.groupBy("shard").agg(F.sum("bytes").alias("load")).agg(F.map_from_entries(F.collect_list(F.struct("shard", "load"))).alias("by_shard"))
    moves = (
        held.agg(F.reverse(F.array_sort(F.collect_list(F.struct("bytes", "virtual_slot", "shard")))).alias("slots"))
        .withColumn("by_shard", loads.scalar())
        .select("slots", F.expr(f"transform(sequence(0, {shards - 1}), k -> coalesce(by_shard[k], 0L))").alias("loads"))
        .select(F.explode(F.expr(REBALANCE_SQL)).alias("move"))
        .select("move.virtual_slot", F.col("move.shard").alias("new_shard"))
    )
    return slot_map.join(moves, "virtual_slot", "left").select("virtual_slot", F.coalesce("new_shard", "shard").alias("shard"))


def publish_map(slot_map: DataFrame, store_dir: str, version: int) -> DataFrame:
    """Store a version of a slot map; read it back."""
    path = f"{store_dir}/version={version}"
    # Appended, since a run that broke off may have left the folder without a file.
    slot_map.coalesce(1).write.mode("append").parquet(path)
    return slot_map.sparkSession.read.parquet(path)


def newest_map(spark: SparkSession, store_dir: str) -> tuple[int, DataFrame | None]:
    """Number and content of the newest stored version of a slot map; 0 and none if nothing is stored."""
    if not path_exists(spark, store_dir):
        return 0, None
    stored = spark.read.schema("virtual_slot int, shard int, version int").parquet(store_dir)
    version = stored.agg(F.max("version")).first()[0]
    return version or 0, stored.where(F.col("version") == version).drop("version") if version else None


def place_in_shards(docs: DataFrame, shards: int, store_dir: str, slots: int = SLOTS) -> DataFrame:
    """Every row's size, checksum, shard and place in the shard (from 0, without gaps).

    The newest slot map in ``store_dir`` is rebalanced for these rows and stored as
    the next version; without one, a new map of ``slots`` slots is version 1. A
    stored map keeps its number of slots. It can gain shards, not lose them.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    version, start = newest_map(spark, store_dir)
    if start is None:
        version, start = 1, publish_map(first_map(spark, shards, slots), store_dir, 1)
    slots, used = start.agg(F.count("*"), F.max("shard") + 1).first()
    if used > shards:
        raise ValueError(f"the stored map has {used} shards, more than {shards}")
    sized = docs.select(
        "doc_id",
        (F.octet_length(text_of()).cast("long") + ROW_OVERHEAD).alias("size"),
        F.crc32(text_of().cast("binary")).alias("text_crc32"),
    )
    rows = sized.withColumn("virtual_slot", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(slots)).cast("int")).checkpoint()
    filled = rows.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    current = publish_map(rebalanced_map(start, filled, shards), store_dir, version + 1)
    earlier = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    offsets = current.join(filled, "virtual_slot").select("virtual_slot", "shard", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("offset"))
    within = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32")
    return (
        rows.withColumn("place", F.row_number().over(within) - 1)
        .join(F.broadcast(offsets), "virtual_slot")  # one row per slot at most
        .select("doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("place")).alias("slot"), "virtual_slot")
    )


def document_shards(spark: SparkSession, data_dir: str, shards: int = 40, store_dir: str | None = None) -> DataFrame:
    """All documents in shards of nearly equal bytes."""
    placed = place_in_shards(documents(spark, data_dir), shards, store_dir or new_run_dir(spark, "slot-map"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "virtual_slot"
    )
