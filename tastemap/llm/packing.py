"""Packing documents into training windows with little padding."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemap.llm.tables import in_slices
from tastemap.llm.tokens import END_OF_DOCUMENT, tokenizer_file, word_ids

WINDOW = 4096
DOCUMENTS_PER_GROUP = 2048


class OpenWindows:
    """Windows with room left, found by best fit.

    Leaves of a segment tree stand for the room left, 0 to ``size``; a node
    counts the open windows below it.  The tightest window that still takes a
    piece is the first non-empty leaf at or after the piece's length.
    """

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(size + 1)]

    def _add(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += by
            node >>= 1

    def put(self, window: int, room: int) -> None:
        self.windows[room].append(window)
        self._add(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """The tightest window with room for ``length``, and its room."""
        node = length + self.leaves
        if not self.count[node]:
            while node & 1 or not self.count[node + 1]:
                node >>= 1
                if node <= 1:
                    return None
            node += 1
            while node < self.leaves:
                node *= 2
                node += not self.count[node]
        room = node - self.leaves
        self._add(room, -1)
        return self.windows[room].pop(), room


def best_fit_decreasing(lengths: list[int], size: int) -> tuple[list[int], list[int]]:
    """The window and the offset in it of each piece of at most ``size``."""
    windows, offsets = [0] * len(lengths), [0] * len(lengths)
    open_windows, opened = OpenWindows(size), 0
    for i in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        found = open_windows.take(lengths[i])
        if found is None:
            found, opened = (opened, size), opened + 1
        windows[i], room = found
        offsets[i] = size - room
        if room > lengths[i]:
            open_windows.put(windows[i], room - lengths[i])
    return windows, offsets


def cut_documents(
    docs: DataFrame, tokenizer: str, window: int = WINDOW, end: int | None = END_OF_DOCUMENT, keep_ids: bool = False
) -> DataFrame:
    """Tokenises each text and cuts it into full windows and a last piece.

    One row per piece: doc_id, start, length, ids_crc32, doc_tokens, and with
    ``keep_ids`` token_ids, the ids as little-endian unsigned 32-bit bytes.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = word_ids(tokenizer)
        for batch in in_slices(batches):
            keys, rows, ids = [], [], []
            for row, text in enumerate(batch.column("text")):
                tokens = table.encode(text.as_py(), end)
                total = len(tokens) // 4
                for start in range(0, total, window):
                    piece = tokens[4 * start : 4 * (start + window)]
                    keys.append(row)
                    rows.append((start, len(piece) // 4, zlib.crc32(piece), total))
                    if keep_ids:
                        ids.append(piece)
            columns = [pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [[]] * 4)]
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"] + ["token_ids"] * keep_ids
            columns = [batch.column("doc_id").take(pa.array(keys, pa.int64())), *columns]
            yield pa.RecordBatch.from_arrays(columns + [pa.array(ids, pa.binary())] * keep_ids, names)
        table.forget()

    schema = f"doc_id {id_type}, start long, length long, ids_crc32 long, doc_tokens long"
    return docs.select("doc_id", "text").mapInArrow(cut, schema + ", token_ids binary" * keep_ids)


def pack_documents(
    docs: DataFrame,
    tokenizer: str | None = None,
    window: int = WINDOW,
    end: int | None = END_OF_DOCUMENT,
    keep_ids: bool = False,
    documents_per_group: int = DOCUMENTS_PER_GROUP,
) -> DataFrame:
    """Packs all documents into windows of at most ``window`` tokens.

    Overlong documents are first cut into full windows; what remains of them
    and all shorter documents are packed by best-fit decreasing.  Texts are
    tokenised once, in place; only piece lengths (and with ``keep_ids`` the
    ids) are shuffled, in groups of a few thousand pieces chosen by hash, so
    one task's memory is bounded whatever the table's size.

    Returns one row per piece: doc_id, start (ids of the document before it),
    length, ids_crc32, doc_tokens, sequence_id and offset in that sequence,
    where pieces lie end to end from 0.  A null or empty text is its ``end``
    id alone, and nothing at all where ``end`` is None.  Repeated rows and rows
    without doc_id are packed like any other.  Other columns are left out.
    """
    pieces = cut_documents(docs, tokenizer or tokenizer_file(), window, end, keep_ids)
    groups = max(1, round(docs.count() / documents_per_group))

    def pack(table: pa.Table) -> pa.Table:
        order = [("doc_id", "ascending"), ("start", "ascending"), ("ids_crc32", "ascending")]
        table = table.sort_by(order)
        windows, offsets = best_fit_decreasing(table.column("length").to_pylist(), window)
        first = table.column("pack_group")[0].as_py() << 32
        table = table.drop_columns(["pack_group"])
        table = table.append_column("sequence_id", pa.array([first + w for w in windows], pa.int64()))
        return table.append_column("offset", pa.array(offsets, pa.int64()))

    group = F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(groups))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)
    return (
        pieces.withColumn("pack_group", group)
        .groupBy("pack_group")
        .applyInArrow(pack, f"{schema}, sequence_id long, offset long")
    )
