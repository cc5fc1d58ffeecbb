"""Statistics of all shared beginnings of conversations.

Each distinct sequence of first turns is a node of a tree.  Its digest names it,
so no text is kept.  The tree is dealt into shards of whole subtrees; in a shard a
minimal perfect hash gives every digest a slot, counts lie in flat arrays by slot,
and subtrees are added up through the slots of the parents, deepest nodes first.
Nodes with very many conversations stand above the shards and follow as a last,
small shard of their own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastemap.llm.tables import broadcast_if_few, written

# Nodes with more conversations than this stand above the shards.
MOST_MEMBERS = 50_000
NODES_IN_SHARD = 250_000
BROADCAST_NODES = 500_000
# So many neighbouring conversation ids share a row on their way to the hash.
IDS_IN_BLOCK = 4096
ROOT = bytes(15) + b"\x01"
NO_PARENT = bytes(16)


class PerfectSlots:
    """A minimal perfect hash: numbers n distinct digests from 0 to n - 1.

    Digests that are alone in their place of a table get a slot; the others go
    on to a smaller table with another hash.  The digest stored in a slot tells
    members from strangers, which get -1."""

    def __init__(self, digests: np.ndarray):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        left, taken = digests, 0
        while len(left):
            if len(self.levels) > 200:
                raise ValueError("digests are repeated")
            at = self._places(left, len(self.levels), 2 * len(left))
            alone = np.bincount(at, minlength=2 * len(left)) == 1
            self.levels.append((alone, taken - 1 + np.cumsum(alone)))
            taken += int(alone.sum())
            left = left[~alone[at]]
        self.stored = np.zeros_like(digests)
        self.stored[self._slots(digests)] = digests

    @staticmethod
    def _places(digests: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = (digests[:, 0] ^ (digests[:, 1] * np.uint64(2 * level + 1))) * np.uint64(0x9E3779B97F4A7C15)
        return ((mixed >> np.uint64(20)) % np.uint64(size)).astype(np.int64)

    def _slots(self, digests: np.ndarray) -> np.ndarray:
        slots = np.full(len(digests), -1)
        open_ = np.arange(len(digests))
        for level, (alone, ranks) in enumerate(self.levels):
            at = self._places(digests[open_], level, len(alone))
            slots[open_[alone[at]]] = ranks[at[alone[at]]]
            open_ = open_[~alone[at]]
        return slots

    def __getitem__(self, digests: np.ndarray) -> np.ndarray:
        slots = self._slots(digests)
        if len(self.stored):
            slots[(self.stored[slots] != digests).any(axis=1)] = -1
        return slots


def _digests(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(-1, 2)


SUMS = ("n_children", "n_leaves", "saved_tokens")


def add_up_subtrees(nodes: pa.Table) -> pa.Table:
    """Adds each node's numbers to those of its parent in the table, from the
    deepest nodes up.  The sums that come in are those of subtrees elsewhere."""
    digests = _digests(nodes["digest"])
    slots = PerfectSlots(digests)
    own = slots[digests]
    parent = np.empty(len(own), np.int64)
    parent[own] = slots[_digests(nodes["parent"])]
    by_slot = {}
    for name in ("depth", "conv_id", "n_convs", "n_bytes", *SUMS):
        by_slot[name] = np.empty(len(own), np.int64)
        by_slot[name][own] = nodes[name].to_numpy()
    children, leaves, saved = (by_slot[name] for name in SUMS)
    np.add.at(children, parent[parent >= 0], 1)
    leaves += children == 0
    saved += (by_slot["n_convs"] - 1) * by_slot["n_bytes"]
    order = np.argsort(-by_slot["depth"], kind="stable")
    order = order[parent[order] >= 0]
    for level in np.split(order, np.flatnonzero(np.diff(by_slot["depth"][order])) + 1):
        np.add.at(leaves, parent[level], leaves[level])
        np.add.at(saved, parent[level], saved[level])
    above = np.where(parent >= 0, by_slot["conv_id"][parent], 0)[own] if len(own) else own
    result = nodes.select(["digest", "parent", "depth", "conv_id", "n_convs"])
    result = result.append_column("parent_conv_id", pa.array(above, pa.int64(), mask=(parent < 0)[own]))
    for name in SUMS:
        result = result.append_column(name, pa.array(by_slot[name][own]))
    return result


RESULT = "digest binary, parent binary, depth long, conv_id long, n_convs long, parent_conv_id long, " + ", ".join(
    f"{name} long" for name in SUMS
)


def prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """A row per conversation and depth: the digest of its first turns, that of
    one turn less, the bytes of the last text, and whether the conversation ends
    there.  Conversations pass by in order, so none is held as a whole."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    marked = F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)
    said = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", F.unhex(F.md5(marked.cast("binary"))).alias("said"), F.octet_length(text).cast("long").alias("n_bytes")
    )
    heads = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.lit(None).cast(turns.schema["turn"].dataType).alias("turn"), F.lit(None).cast("binary").alias("said"), F.lit(0).cast("long").alias("n_bytes")
    )
    names = ["conv_id", "depth", "digest", "parent", "n_bytes", "is_end"]

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            rows = []
            for conv_id, said, n_bytes in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "said", "n_bytes"))):
                if last:
                    rows.append((*last, said is None))
                if said is None:
                    last = (conv_id, 0, ROOT, NO_PARENT, 0)
                else:
                    last = (conv_id, last[1] + 1, hashlib.md5(last[2] + said).digest(), last[2], n_bytes)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names) if rows else empty
        if last:
            yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (*last, True)], names)

    types = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.bool_()]
    empty = pa.RecordBatch.from_arrays([pa.array([], t) for t in types], names)
    schema = "conv_id long, depth long, digest binary, parent binary, n_bytes long, is_end boolean"
    together = heads.distinct().union(said).repartition("conv_id")
    return together.sortWithinPartitions("conv_id", F.col("said").isNotNull(), "turn", "said").select(
        "conv_id", "said", "n_bytes"
    ).mapInArrow(chain, schema)


def end_digests(paths: DataFrame) -> DataFrame:
    """Per node at which conversations end: the SHA-256 of their ids, ascending
    and joined by commas.  Ids travel in blocks, and pass by in order."""
    block = F.floor(F.col("conv_id") / IDS_IN_BLOCK).alias("block")
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    blocks = paths.where("is_end").groupBy("digest", block).agg(ids.alias("ids"))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for digest, ids in zip(batch.column("digest").to_pylist(), batch.column("ids").to_pylist()):
                if digest == node:
                    state.update(b"," + ids.encode())
                else:
                    if node:
                        done.append((node, state.hexdigest()))
                    node, state = digest, hashlib.sha256(ids.encode())
            yield packed(done)
        if node:
            yield packed([(node, state.hexdigest())])

    def packed(rows: list) -> pa.RecordBatch:
        columns = [pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.string())]
        return pa.RecordBatch.from_arrays(columns, ["digest", "ends_sha256"])

    in_order = blocks.repartition("digest").sortWithinPartitions("digest", "block").select("digest", "ids")
    return in_order.mapInArrow(join, "digest binary, ends_sha256 string")


def build_trie(turns: DataFrame, conversations: DataFrame | None = None, most_members: int = MOST_MEMBERS, nodes_in_shard: int = NODES_IN_SHARD) -> DataFrame:
    """One row per distinct beginning of conversations, from the empty one on.

    ``turns`` holds conv_id (whole numbers), turn, role and text; ``conversations``
    lists the conv_ids, and is needed only if some have no turns.  Turns follow
    their number, null first; equal numbers follow a digest of role and text.
    Null roles and texts count as empty, rows without conv_id are left out, and
    each repeated row is a turn of its own.  Other columns don't matter.

    conv_id is the smallest conversation that begins so, depth the number of turns,
    parent_conv_id the conv_id of the node with one turn less, n_convs and n_children
    count conversations and next nodes.  n_leaves and saved_tokens are sums over
    the node and all below it: nodes without children, and the bytes of the last
    text that all conversations but one share.  ends_sha256 covers the ids of the
    conversations that end here.
    """
    paths = written(prefixes(turns, turns.select("conv_id") if conversations is None else conversations), "prefixes")
    above = written(paths.groupBy("digest").count().where(F.col("count") > most_members).select("digest"), "top_nodes")
    marked = paths.join(broadcast_if_few(above.withColumn("is_top", F.lit(True)), BROADCAST_NODES), "digest", "left")
    # The first node of a conversation's path that is in a shard names the shard.
    first = F.min(F.when(F.col("is_top").isNull(), F.struct("depth", "digest"))).over(Window.partitionBy("conv_id"))
    nodes = written(
        marked.withColumn("head", first["digest"])
        .groupBy("digest")
        .agg(
            F.max("parent").alias("parent"),
            F.max("depth").alias("depth"),
            F.min("conv_id").alias("conv_id"),
            F.count("*").alias("n_convs"),
            F.max("n_bytes").alias("n_bytes"),
            F.max("head").alias("head"),
            F.max("is_top").alias("is_top"),
        ),
        "trie_nodes",
    )
    shards = nodes.count() // nodes_in_shard + 1
    alone = nodes.where("is_top is null").select("*", *[F.lit(0).cast("long").alias(name) for name in SUMS])
    shard = F.pmod(F.xxhash64("head"), F.lit(shards)).alias("shard")
    below = written(alone.groupBy(shard).applyInArrow(add_up_subtrees, RESULT), "trie_shards")
    tops = nodes.where("is_top").drop("head", "is_top")
    hanging = below.where("parent_conv_id is null").groupBy("parent").agg(
        F.count("*").alias("n_children"), *[F.sum(name).alias(name) for name in SUMS[1:]]
    )
    tops = tops.join(hanging.withColumnRenamed("parent", "digest"), "digest", "left").fillna(0, list(SUMS))
    upper = written(tops.groupBy(F.lit(0).alias("shard")).applyInArrow(add_up_subtrees, RESULT), "trie_top")
    named = upper.select(F.col("digest").alias("parent"), F.col("conv_id").alias("top_conv_id"))
    below = below.join(broadcast_if_few(named, BROADCAST_NODES), "parent", "left")
    below = below.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "top_conv_id")).drop("top_conv_id")
    whole = upper.unionByName(below).join(end_digests(paths), "digest", "left")
    return whole.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", *SUMS, F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256")
    )
