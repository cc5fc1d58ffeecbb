"""Exact joins of documents whose word-shingle sets are similar.

A token-group matrix: similar documents form groups, the matrix says which
groups hold a token, and a document is compared only with the members of
groups whose tokens can overlap its own far enough.

The matrix's tokens are digests of cells.  A hash deals a set's shingles into
cells, a few more than two sets of the wanted similarity can differ in, so
similar sets agree in whole cells, and sharing a cell's digest is the bound a
group must meet.  A digest covers several shingles and hence is rare, unless
it comes from a passage that many documents quote; cells with nothing but such
shingles are left out where the rest of a document suffices.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemap.llm.shingles import mix, shingle_set
from tastemap.llm.tables import broadcast_if_few, connected_components, in_slices, summed, written

# Digests per set and size class.  At the similarity asked for, a cell agrees
# with probability 1/e or more, so all of them differ in one pair in 10^9.
CELLS = 48
GROUP_SHINGLES = 65_536
# Passages that so many of all documents hold are quoted ones; this only saves work.
QUOTED_SHARE = 0.001
# Documents are counted per slot, a range of shingles that is small enough to
# hold one quoted shingle at most, as a rule.
SLOT_BITS = 20
# Smaller counting tasks are joined, since each returns the counts of all slots.
DOCUMENTS_IN_TASK = 8_192
# Up to so many (some 50 MB) candidates are sent to the texts; beyond that,
# texts are shuffled to them.
BROADCAST_CANDIDATES = 1_000_000
TEXT = "text_hash"


@lru_cache
def size_classes(percent: int) -> np.ndarray:
    """First sizes of the classes: similar sets lie in one class or in two
    that are neighbours."""
    first = [1]
    while first[-1] < 1 << 40:
        first.append(max(first[-1] + 1, -(-first[-1] * 100 // percent)))
    return np.array(first)


def _holds(values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Which of ``wanted`` are among the sorted ``values``."""
    if not len(values):
        return np.zeros(len(wanted), bool)
    return values[np.minimum(np.searchsorted(values, wanted), len(values) - 1)] == wanted


def cell_digests(shingles: np.ndarray, percent: int, quoted: np.ndarray) -> np.ndarray:
    """Digests of a set's cells, for its own size class and the next one.
    ``quoted`` holds the slots of quoted shingles."""
    n, classes = len(shingles), size_classes(percent)
    if not n:
        return np.array([], np.uint64)
    own = int(np.searchsorted(classes, n, "right")) - 1
    rare = ~_holds(quoted, _slots(shingles))
    found = []
    for k in (own, own + 1):
        differing = (100 - percent) * 2 * (int(classes[k + 1]) - 1) // (100 + percent)
        if not differing:
            continue
        cells = differing + 2
        used = min(cells, CELLS)
        bounds = np.array([min((1 << 64) * j // cells, (1 << 64) - 1) for j in range(used + 1)], np.uint64)
        for turn in range(-(-CELLS // cells)):
            dealt = mix(shingles + np.uint64(turn)) if turn else shingles
            order = np.argsort(dealt) if turn else slice(None)
            dealt, told = dealt[order], rare[order]
            if 2 * told.sum() < 5 * differing:
                told = np.ones(n, bool)
            at = np.searchsorted(dealt, bounds)
            totals = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(dealt), dtype=np.uint64)))
            telling = np.concatenate(([0], np.cumsum(told)))
            telling = telling[at[1:]] > telling[at[:-1]]
            label = np.arange(used, dtype=np.uint64) + np.uint64((k << 20) + (turn << 12))
            found.append(mix((totals[at[1:]] - totals[at[:-1]]) ^ mix(label))[telling])
    return np.concatenate(found) if found else np.array([], np.uint64)


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _set_hash(shingles: np.ndarray) -> int:
    return int(mix(np.array([np.bitwise_xor.reduce(mix(shingles)) + np.uint64(len(shingles))])).view(np.int64)[0])


def _slots(shingles: np.ndarray) -> np.ndarray:
    return shingles >> np.uint64(64 - SLOT_BITS)


def quoted_slots(docs: DataFrame, width: int) -> np.ndarray:
    """The slots of shingles that many documents hold, sorted.  All documents are
    counted.  With long texts every slot is in use, so a quoted one also stands out
    from the others."""
    total = docs.count()

    def count(batch: pa.RecordBatch, held_by: np.ndarray) -> None:
        for text in batch.column("text"):
            np.add.at(held_by, _slots(shingle_set(text.as_py(), width)).astype(np.int64), 1)

    held_by = summed(docs.select("text"), 1 << SLOT_BITS, count, total // DOCUMENTS_IN_TASK + 1)
    return np.flatnonzero(held_by >= max(10, QUOTED_SHARE * total, 2 * held_by.mean())).astype(np.uint64)


def document_sets(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Per document: doc_id, its text's hash, n_shingles, set_id (equal for
    equal sets; null for empty ones), and the digests of its set's cells, which
    a task writes once for all copies it meets."""
    quoted = quoted_slots(docs, width)
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in in_slices(batches):
            sizes, ids, digests = [], [], []
            for text in batch.column("text"):
                shingles = shingle_set(text.as_py(), width)
                sizes.append(len(shingles))
                ids.append(_set_hash(shingles) if len(shingles) else None)
                new = len(shingles) and ids[-1] not in seen
                digests.append(cell_digests(shingles, percent, quoted).view(np.int64) if new else None)
                seen.add(ids[-1])
            columns = [pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()), pa.array(digests, pa.list_(pa.int64()))]
            names = ["doc_id", TEXT, "n_shingles", "set_id", "digests"]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column(TEXT), *columns], names)

    texts = docs.select("doc_id", "text", F.xxhash64("text").alias(TEXT))
    return texts.mapInArrow(describe, f"doc_id {id_type}, {TEXT} long, n_shingles long, set_id long, digests array<long>")


def compare_group(table: pa.Table, percent: int) -> pa.Table:
    """Links among a group's members and the sets that query it; of links
    that only repeat a connection, one is kept.  Members are looked at only if
    enough of a query's shingles are in the union of theirs."""
    sets: dict[int, np.ndarray] = {}
    roles: dict[str, set[int]] = {"is_member": set(), "is_query": set()}
    ids = table.column("set_id").to_pylist()
    for set_id, shingles in zip(ids, table.column("shingles")):
        if set_id not in sets:
            sets[set_id] = np.frombuffer(shingles.as_py(), np.uint64)
    for role, having in roles.items():
        having.update(i for i, has in zip(ids, table.column(role).to_pylist()) if has)
    members, root = sorted(roles["is_member"]), {i: i for i in sets}

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    links = []
    if members:
        vocabulary, codes = np.unique(np.concatenate([sets[m] for m in members]), return_inverse=True)
        sizes = np.array([len(sets[m]) for m in members])
        starts = np.cumsum(sizes) - sizes
        present = np.zeros(len(vocabulary), np.int32)
        for q in sorted(roles["is_query"]):
            at = np.searchsorted(vocabulary, sets[q])[_holds(vocabulary, sets[q])]
            # No member shares more with it than all of them together.
            if 100 * len(at) < percent * len(sets[q]):
                continue
            present[at] = 1
            common = np.add.reduceat(present[codes], starts)
            present[at] = 0
            for m in np.flatnonzero(100 * common >= percent * (sizes + len(sets[q]) - common)):
                a, b = find(q), find(members[m])
                if a != b:
                    root[a] = b
                    links.append((q, members[m]))
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


def _open_groups(rows: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links found by opening groups: (group_id, part, set_id, is_member,
    is_query) joined with the sets' shingles."""
    return (
        rows.join(sets, "set_id")
        .groupBy("group_id", "part")
        .applyInArrow(lambda table: compare_group(table, percent), "a long, b long")
    )


def _part(load: Column) -> Column:
    """Splits a group into parts of bounded total size."""
    return F.pmod(F.xxhash64("set_id"), F.ceil(load / GROUP_SHINGLES)).cast("long")


def similar_sets(docs: DataFrame, described: DataFrame, width: int, percent: int) -> DataFrame:
    """(node, component) of all sets that are linked with another one."""
    cells = described.where("digests is not null").select("set_id", F.explode("digests").alias("digest"))
    shared = cells.groupBy("digest").agg(F.min("set_id").alias("first"), F.max("set_id").alias("last"), F.count("*").alias("held_by"))
    shared = shared.where("first < last").select("digest", "first", "held_by")
    matrix = written(cells.join(shared, "digest").distinct(), "similarity")

    # The sets that share a digest with another one.  The digest that most
    # sets hold names the group, so that a group is as large as it can be.
    most_held = F.max(F.struct("held_by", "digest", "first")).alias("most_held")
    candidates = matrix.groupBy("set_id").agg(most_held).select("set_id", F.col("most_held.first").alias("leader"))
    texts = described.where("digests is not null").groupBy("set_id").agg(F.min(TEXT).alias(TEXT), F.max("n_shingles").alias("size"))
    candidates = written(candidates.join(texts, "set_id"), "similarity")

    def read_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in in_slices(batches):
            ids, shingles = [], []
            for text, set_id in zip(batch.column("text"), batch.column("set_id").to_pylist()):
                if set_id not in seen:
                    ids.append(set_id)
                    shingles.append(shingle_set(text.as_py(), width).tobytes())
                    seen.add(set_id)
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(shingles, pa.binary())], ["set_id", "shingles"])

    wanted = broadcast_if_few(candidates.select("set_id", TEXT), BROADCAST_CANDIDATES)
    texts = docs.select("text", F.xxhash64("text").alias(TEXT)).join(wanted, TEXT)
    sets = written(texts.select("text", "set_id").mapInArrow(read_sets, "set_id long, shingles binary"), "similarity")

    # First, every set meets its own group: those with the same leader.
    loads = candidates.groupBy("leader").agg(F.sum("size").alias("load"))
    placed = candidates.join(loads, "leader").withColumn("part", _part(F.col("load")))
    yes = F.lit(True)
    own = placed.select(F.col("leader").alias("group_id"), "part", "set_id", yes.alias("is_member"), yes.alias("is_query"))
    leaders = own.select("group_id", "part", F.col("group_id").alias("set_id"), "is_member", "is_query").distinct()
    links = written(_open_groups(own.union(leaders), sets, percent), "similarity")

    # Then it meets other groups with which it shares a digest, unless all
    # members that have the digest are connected with it already.
    labels = connected_components(links)
    named = placed.join(labels.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn(
        "component", F.coalesce("component", "set_id")
    )
    weights = named.groupBy("component").agg(F.sum("size").alias("weight"))
    large = F.col("weight") >= GROUP_SHINGLES // 4
    grouped = written(
        named.join(weights, "component").select(
            "set_id",
            "component",
            F.when(large, F.col("component")).otherwise(F.col("leader")).alias("group_id"),
            F.when(large, _part(F.col("weight"))).otherwise(-1 - F.col("part")).alias("part"),
            F.when(large, F.col("weight")).otherwise(F.lit(0)).alias("weight"),
        ),
        "similarity",
    )
    split = matrix.select("digest", "set_id").join(grouped, "set_id")
    undecided = split.groupBy("digest").agg(F.min("component").alias("c"), F.max("component").alias("d")).where("c < d")
    split = split.join(undecided.select("digest"), "digest")
    # Parts come in only once the groups to meet are known, as a family's
    # parts hold much the same digests.  Of two groups, the lighter one asks,
    # and of a group's parts the one with the smaller number.
    held = split.groupBy("digest", F.struct("weight", "group_id").alias("target")).agg(
        F.min("component").alias("c"), F.max("component").alias("d"), F.max("part").alias("last_part")
    )
    # A digest brings its groups as one list, and a set joins its lists, which
    # are much alike, before it meets the groups.
    holders = held.groupBy("digest").agg(F.sort_array(F.collect_list(F.struct("target", "c", "d", "last_part"))).alias("holders"))
    to_meet = F.expr(
        """transform(filter(holders, h -> (source < h.target or source = h.target and part < h.last_part)
        and not (h.c = component and h.d = component)), h -> h.target)"""
    )
    meetings = (
        split.withColumn("source", F.struct("weight", "group_id"))
        .join(holders, "digest")
        .select("set_id", "source", F.col("part").alias("source_part"), to_meet.alias("targets"))
        .groupBy("set_id", "source", "source_part")
        .agg(F.array_distinct(F.flatten(F.collect_set("targets"))).alias("targets"))
        .select("set_id", "source", "source_part", F.explode("targets").alias("target"))
    )
    parts = grouped.select(F.struct("weight", "group_id").alias("target"), "part").distinct()
    queries = (
        meetings.join(parts, "target")
        .where("source < target or source_part < part")
        .select("target.group_id", "part", "set_id")
    )
    queries = written(queries, "similarity")
    members = grouped.join(queries.select("group_id", "part").distinct(), ["group_id", "part"])
    opened = members.select("group_id", "part", "set_id", yes.alias("is_member"), F.lit(False).alias("is_query")).union(
        queries.select("group_id", "part", "set_id", F.lit(False), yes)
    )
    more = _open_groups(opened, sets, percent)
    return connected_components(links.union(more))


def _named_sets(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """doc_id, text_hash, n_shingles and component (null for empty sets) of
    every document."""
    described = written(document_sets(docs, width, percent), "similarity")
    components = similar_sets(docs, described, width, percent).withColumnRenamed("node", "set_id")
    named = described.select("doc_id", TEXT, "n_shingles", "set_id").join(components, "set_id", "left")
    return named.withColumn("component", F.coalesce("component", "set_id")).drop("set_id")


def join_similar(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Links documents whose sets of ``width``-word shingles have a Jaccard
    similarity of at least ``percent`` / 100.

    Returns per document: doc_id, n_shingles and component_id, the smallest
    doc_id that links lead to, its own included.  Documents without words, or
    with null text, have no shingles, link with nothing and name themselves.
    Equal texts and repeated rows link with each other.  Rows without doc_id
    take part; where no linked document has one, component_id is null.  Very long
    texts are compared as a whole.  Other columns are left out.
    """
    named = _named_sets(docs, width, percent)
    first = named.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("first_id"))
    return named.join(first, "component", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("component").isNull(), F.col("doc_id")).otherwise(F.col("first_id")).alias("component_id"),
    )


def keep_one_of_similar(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The documents without those that are linked, as in ``join_similar``, with one
    that stays: the one with the smallest doc_id, then with the smallest hash
    of its text.  Rows without doc_id come last.  Documents are told apart by doc_id
    and text, so a doc_id may stand for several texts; of rows with both
    equal, one stays.  All columns are kept, and so are texts without words."""
    place = F.struct(F.col("doc_id").isNull().alias("is_nameless"), "doc_id", TEXT)
    named = written(_named_sets(docs, width, percent).where("component is not null"), "similarity")
    named = named.select("component", place.alias("place"))
    first = named.groupBy("component").agg(F.min("place").alias("first"))
    key = lambda rows: rows.select(F.col("place.doc_id").alias("dropped_id"), F.col(f"place.{TEXT}").alias("dropped_text"))
    dropped = key(named.join(first, "component").where("place != first").distinct())
    repeated = key(named.groupBy("place").count().where("count > 1"))
    text = F.xxhash64(docs["text"])

    def matching(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
        keys = broadcast_if_few(written(keys, "similarity"), BROADCAST_CANDIDATES)
        return rows.join(keys, rows["doc_id"].eqNullSafe(keys["dropped_id"]) & (text == keys["dropped_text"]), how)

    kept = matching(docs, dropped, "left_anti")
    if repeated.isEmpty():
        return kept
    once = matching(kept, repeated, "left_semi").dropDuplicates(["doc_id", "text"])
    return matching(kept, repeated, "left_anti").unionByName(once)
