"""Even shards through fixed virtual slots and a versioned slot map.

Records are hashed into a fixed number of slots, far more than there are
shards.  A map says which shard holds each slot; balancing edits the map, so
whole slots move and all others stay where they are.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SLOTS = 16_384
SHARDS = 40
ROW_OVERHEAD = 16


def records(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """doc_id, size, text_crc32 and virtual_slot of every document."""
    text: Column = F.coalesce(F.col("text"), F.lit(""))
    sized = docs.select(
        "doc_id",
        (F.octet_length(text) + ROW_OVERHEAD).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    return sized.withColumn("virtual_slot", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(slots)).cast("int"))


def even_map(slots: int = SLOTS, shards: int = SHARDS) -> list[int]:
    """The first map: slots dealt to the shards in turn."""
    return [slot % shards for slot in range(slots)]


def rebalanced(slot_map: list[int], loads: dict[int, int], shards: int) -> list[int]:
    """The map edited so that the shards' loads are nearly equal.

    Each shard keeps slots, largest first, up to the mean load; those beyond
    it go to whichever shard is the lightest.  New shards start empty.
    """
    mean = sum(loads.values()) / shards
    held, edited, moving = [0] * shards, list(slot_map), []
    for slot in sorted(range(len(slot_map)), key=lambda s: (-loads.get(s, 0), s)):
        shard, load = slot_map[slot], loads.get(slot, 0)
        if shard < shards and (held[shard] + load <= mean or not held[shard]):
            held[shard] += load
        else:
            moving.append(slot)
    lightest = [(load, shard) for shard, load in enumerate(held)]
    heapq.heapify(lightest)
    for slot in moving:
        load, edited[slot] = lightest[0]
        heapq.heapreplace(lightest, (load + loads.get(slot, 0), edited[slot]))
    return edited


def write_map(spark: SparkSession, slot_map: list[int], folder: str, version: int) -> None:
    """Adds a version to the maps in ``folder``; versions are never changed."""
    listed = F.split(F.lit(",".join(map(str, slot_map))), ",")
    rows = spark.range(1, numPartitions=1).select(F.posexplode(listed).alias("virtual_slot", "shard"))
    rows.select("virtual_slot", F.col("shard").cast("int")).write.parquet(f"{folder}/version={version}")


def read_map(spark: SparkSession, folder: str, version: int) -> DataFrame:
    """(virtual_slot, shard) as of one version."""
    return spark.read.schema("virtual_slot int, shard int").parquet(f"{folder}/version={version}")


def place(rows: DataFrame, slot_map: DataFrame, counts: DataFrame) -> DataFrame:
    """Adds each record's shard and its place there, gapless from 0.

    Records are numbered within their virtual slot; slots follow one another
    in their shard.  Both tables have one row per slot, a fixed number.
    """
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = slot_map.join(counts, "virtual_slot").select(
        "virtual_slot", "shard", F.coalesce(F.sum("n_records").over(before), F.lit(0)).alias("first")
    )
    within = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")
    return (
        rows.withColumn("within", F.row_number().over(within) - 1)
        .join(F.broadcast(starts), "virtual_slot")
        .withColumn("slot", (F.col("first") + F.col("within")).cast("long"))
    )


def shard_documents(docs: DataFrame, folder: str, shards: int = SHARDS, slots: int = SLOTS) -> DataFrame:
    """Puts all documents into shards whose sizes in bytes are nearly equal.

    ``folder``, new and on shared storage, receives the slot map: version 1
    deals slots out evenly, version 2 is edited by the bytes that the slots
    hold.  Only slot totals, a fixed number of rows, reach the driver.

    Returns doc_id, size (UTF-8 bytes of the text plus 16), text_crc32, law
    (``bytes``), shard, slot (place in the shard, gapless from 0), grown_shard
    (null: under this law a new shard count means a new edit of the map) and
    virtual_slot.  A null text counts as empty; repeated rows and rows without
    doc_id are placed like any other; other columns are left out.  Documents
    are not split, so one that exceeds the mean load makes its shard larger.
    """
    spark = docs.sparkSession
    rows = records(docs, slots)
    totals = rows.groupBy("virtual_slot").agg(F.count("*").alias("n_records"), F.sum("size").alias("bytes")).collect()
    first = even_map(slots, shards)
    write_map(spark, first, folder, 1)
    write_map(spark, rebalanced(first, {r.virtual_slot: r.bytes for r in totals}, shards), folder, 2)
    number = {r.virtual_slot: r.n_records for r in totals}
    listed = F.split(F.lit(",".join(str(number.get(s, 0)) for s in range(slots))), ",")
    counts = spark.range(1, numPartitions=1).select(F.posexplode(listed).alias("virtual_slot", "n_records"))
    counts = counts.withColumn("n_records", F.col("n_records").cast("long"))
    placed = place(rows, read_map(spark, folder, 2), counts)
    law, grown = F.lit("bytes").alias("law"), F.lit(None).cast("int").alias("grown_shard")
    return placed.select("doc_id", "size", "text_crc32", law, "shard", "slot", grown, "virtual_slot")
