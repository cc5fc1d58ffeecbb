"""Token sequences in training order, in shards of fixed-size records.

Every sequence has a number, and a keyed permutation turns numbers into slots:
the order in which training reads.  Numbers follow from the documents alone, so
the same documents and key give the same order however the rows are
partitioned.  A shard is a file that holds one range of slots; its records have
one size, so slot k starts at a known byte and reading resumes anywhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemap.llm.shingles import mix
from tastemap.llm.tables import written
from tastemap.llm.tokens import END_OF_DOCUMENT, tokenizer_file, word_ids

LENGTH = 2048
SHARD_SEQUENCES = 4096
# A task encodes each word once, so larger groups save work.
DOCUMENTS_PER_GROUP = 16_384
# Beyond this number, groups get larger.  They are read as streams.
MOST_GROUPS = 1 << 17
FEISTEL_ROUNDS = 4


def permuted(numbers: np.ndarray, size: int, key: int) -> np.ndarray:
    """A permutation of 0 to ``size`` - 1, chosen by ``key``.

    A Feistel network permutes the next larger power of four.  Values that land
    at ``size`` or beyond walk on along their cycle until they are below it.
    """
    half = max(1, -(-max(size - 1, 1).bit_length() // 2))
    mask, shift = np.uint64((1 << half) - 1), np.uint64(half)
    values = numbers.astype(np.uint64)
    walking = np.arange(len(values))
    while len(walking):
        left, right = values[walking] >> shift, values[walking] & mask
        for turn in range(FEISTEL_ROUNDS):
            salt = np.uint64((key * FEISTEL_ROUNDS + turn) * 0x9E3779B97F4A7C15 % (1 << 64))
            left, right = right, left ^ (mix(mix(right + salt)) & mask)
        values[walking] = (left << shift) | right
        walking = walking[values[walking] >= size]
    return values.astype(np.int64)


def token_sequences(docs: DataFrame, tokenizer: str, length: int) -> DataFrame:
    """Sequences of ``length`` ids, documents one after another in each group,
    the last one of a group filled up with the end id.

    A hash of doc_id and text puts a document into its group and place.  Rows
    have the group (``part``), place there, the document and token with which
    the sequence starts, and the ids as little-endian integers of two bytes, or
    four for large vocabularies.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = word_ids(tokenizer)
        width = "<u2" if len(table.packed) <= 1 << 16 else "<u4"
        part, place, rest, rest_from = TaskContext.get().partitionId(), 0, b"", None

        def rows(found: list) -> pa.RecordBatch:
            nonlocal place
            places = range(place, place := place + len(found))
            ids = [np.frombuffer(ids, "<u4").astype(width).tobytes() for _, _, ids in found]
            first = pa.array([d for d, _, _ in found], schema_id)
            columns = [pa.array([part] * len(found), pa.int64()), pa.array(places, pa.int64()), first]
            columns += [pa.array([s for _, s, _ in found], pa.int64()), pa.array(ids, pa.binary())]
            return pa.RecordBatch.from_arrays(columns, ["part", "place", "first_doc_id", "first_start", "token_ids"])

        schema_id = pa.int64()
        for batch in batches:
            schema_id = batch.schema.field("doc_id").type
            found = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = table.encode(text.as_py())
                at = 0
                while len(rest) + len(ids) - at >= 4 * length:
                    taken = 4 * length - len(rest)
                    start = rest_from if rest else (doc_id, at // 4)
                    found.append((*start, rest + ids[at : at + taken]))
                    at, rest = at + taken, b""
                if at < len(ids):
                    rest_from = rest_from if rest else (doc_id, at // 4)
                    rest += ids[at:]
            yield rows(found)
        if rest:
            yield rows([(*rest_from, rest + table.packed[END_OF_DOCUMENT] * (length - len(rest) // 4))])
        table.forget()

    schema = f"part long, place long, first_doc_id {id_type}, first_start long, token_ids binary"
    groups = min(docs.count() // DOCUMENTS_PER_GROUP + 1, MOST_GROUPS)
    placed = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("place"))
    grouped = placed.repartitionById(groups, F.expr(f"int(pmod(place, {groups}))"))
    return grouped.sortWithinPartitions("place", "doc_id").drop("place").mapInArrow(cut, schema)


def sequence_slots(docs: DataFrame, key: int, tokenizer: str | None, length: int, per_shard: int) -> tuple[DataFrame, int]:
    """The documents' sequences, each with its slot, shard and record, and how
    many there are."""
    sequences = written(token_sequences(docs, tokenizer or tokenizer_file(), length), "sequences", "zstd")
    # One row per group.
    counts = sorted(tuple(r) for r in sequences.groupBy("part").count().collect())
    total = sum(n for _, n in counts)
    starts = np.cumsum([0] + [n for _, n in counts]).tolist()
    rows = [(part, start) for (part, _), start in zip(counts, starts)]
    firsts = docs.sparkSession.createDataFrame(rows, "part long, before long")

    @F.pandas_udf("long")
    def slot_of(number: pd.Series) -> pd.Series:
        return pd.Series(permuted(number.to_numpy(), total, key))

    slots = sequences.join(F.broadcast(firsts), "part").withColumn("slot", slot_of(F.col("before") + F.col("place")))
    slots = slots.select(
        "slot",
        F.expr(f"slot div {per_shard}").alias("shard"),
        (F.col("slot") % per_shard).alias("record"),
        "first_doc_id",
        "first_start",
        "token_ids",
    )
    return slots, total


def _in_order(slots: DataFrame, shards: int) -> DataFrame:
    return slots.repartitionById(max(1, shards), F.col("shard").cast("int")).sortWithinPartitions("shard", "slot")


def order_sequences(
    docs: DataFrame, key: int = 1, tokenizer: str | None = None, length: int = LENGTH, per_shard: int = SHARD_SEQUENCES
) -> DataFrame:
    """All documents as token sequences in training order.

    Returns slot (0 to the number of sequences - 1, each once), shard and
    record (the place in the shard), first_doc_id and first_start (where the
    sequence starts), and token_ids.  Each partition holds whole shards, sorted
    by slot.  Null and empty texts are an end id each, very long ones span many
    sequences; repeated rows and rows without doc_id count like any other;
    other columns are left out.
    """
    slots, total = sequence_slots(docs, key, tokenizer, length, per_shard)
    return _in_order(slots, -(-total // per_shard))


def write_shards(
    docs: DataFrame,
    folder: str,
    key: int = 1,
    tokenizer: str | None = None,
    length: int = LENGTH,
    per_shard: int = SHARD_SEQUENCES,
) -> DataFrame:
    """Writes the sequences of ``order_sequences`` into the new ``folder``, one
    file per shard.  A record is a sequence's ids and a closing line feed.

    Returns where each record was written: slot, shard, record, file,
    byte_offset and n_bytes (with the line feed), and first_doc_id and
    first_start.  An empty table writes no shard.
    """
    slots, total = sequence_slots(docs, key, tokenizer, length, per_shard)
    records = _in_order(slots.select("slot", "shard", "token_ids"), -(-total // per_shard))
    lines = records.select("shard", F.col("token_ids").cast("string").alias("value"))
    lines.write.partitionBy("shard").option("lineSep", "\n").option("compression", "none").text(folder)
    # Lists the files; their content is not read.
    files = docs.sparkSession.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    shard = F.regexp_extract("path", r"shard=(\d+)/[^/]*$", 1).cast("long")
    files = files.select(shard.alias("shard"), F.col("path").alias("file"), "length")
    files = files.withColumn("n_bytes", F.expr(f"length div least({per_shard}, {total} - shard * {per_shard})"))
    return slots.join(files, "shard").select(
        "slot",
        "shard",
        "record",
        "file",
        (F.col("record") * F.col("n_bytes")).alias("byte_offset"),
        "n_bytes",
        "first_doc_id",
        "first_start",
    )


def read_records(shard: bytes, length: int = LENGTH, first: int = 0, width: int = 2) -> np.ndarray:
    """A shard's sequences from record ``first`` on."""
    stride = length * width + 1
    rows = np.frombuffer(shard, np.uint8, offset=first * stride).reshape(-1, stride)[:, :-1]
    return np.ascontiguousarray(rows).view(f"<u{width}")
