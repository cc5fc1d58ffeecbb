"""Reads tables from CSV files of any size, in the order of their lines.

Files are split into blocks like any other text, so one large file keeps many
tasks busy.  Whether a block starts inside a quoted cell, and how many records come
before it, follows from the blocks before it.  A first pass therefore counts each
block's quotes and records for both cases.  A second one then numbers the records
without sorting them, and keeps line breaks within cells.
"""

from __future__ import annotations

import csv
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.settings import shared_folder
from tastemap.sources.tables import SCHEMAS, SPLITS

PARSING = {"escape": '"', "multiLine": "true", "maxCharsPerColumn": "-1"}


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line with its file and the start of its block in there."""
    text = spark.read.option("lineSep", "\n").text(path)
    return text.select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"))


def _runs(batch: pa.RecordBatch) -> Iterator[tuple[tuple[str, int], pa.Array, np.ndarray, np.ndarray]]:
    """The lines of each block in a batch, the quotes in each line and before
    it, counted from the start of the run, and at last behind it."""
    if not batch.num_rows:
        return
    files, blocks = batch.column("file"), batch.column("block").to_numpy()
    codes = files.dictionary_encode().indices.to_numpy()
    new = (codes[1:] != codes[:-1]) | (blocks[1:] != blocks[:-1])
    bounds = [0, *(np.flatnonzero(new) + 1).tolist(), batch.num_rows]
    for start, end in zip(bounds, bounds[1:]):
        lines = batch.column("value").slice(start, end - start)
        quotes = pc.count_substring(lines, '"').to_numpy()
        yield (files[start].as_py(), int(blocks[start])), lines, quotes, np.concatenate([[0], np.cumsum(quotes)])


def _has_text(lines: pa.Array) -> np.ndarray:
    return ~pc.is_in(lines, pa.array(["", "\r"])).to_numpy(zero_copy_only=False)


def _tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per block: its quotes, the records that start there if it starts outside
    or inside a quoted cell, and the file's first record."""
    found: dict[tuple, list] = {}
    for batch in batches:
        for key, lines, quotes, before in _runs(batch):
            state = found.setdefault(key, [0, 0, 0, None, False])
            inside = (before[:-1] + state[0]) % 2
            text = _has_text(lines)
            state[1] += int((text & (inside == 0)).sum())
            state[2] += int((text & (inside == 1)).sum())
            if key[1] == 0 and not state[4]:
                for place in range(len(lines)):
                    if state[3] is None and not text[place]:
                        continue
                    state[3] = lines[place].as_py() if state[3] is None else state[3] + "\n" + lines[place].as_py()
                    if (inside[place] + quotes[place]) % 2 == 0:
                        state[4] = True
                        break
            state[0] += int(before[-1])
    rows = [(*key, *state[:4]) for key, state in found.items()]
    types = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string()]
    columns = [pa.array([r[i] for r in rows], t) for i, t in enumerate(types)]
    yield pa.RecordBatch.from_arrays(columns, ["file", "block", "quotes", "outside", "inside", "head"])


@dataclass(frozen=True)
class Layout:
    """Per block whether it starts inside a quoted cell, the number of the last
    record before it, and which of the headers its file has."""

    blocks: dict[tuple[str, int], tuple[int, int, int]]
    headers: list[tuple[str, ...]]
    files: dict[str, int]
    has_cut_records: bool


def _layout(lines: DataFrame) -> Layout:
    """From the counts of all blocks, a row for each."""
    rows = lines.mapInArrow(_tally, "file string, block long, quotes long, outside long, inside long, head string").collect()
    blocks, headers, files = {}, {}, {}
    inside, last, cut = 0, 0, False
    for row in sorted(rows, key=lambda r: (r.file, r.block)):
        if row.file not in files:
            if inside:
                raise ValueError(f"a quoted cell is still open at the end of the file before {row.file}")
            header = tuple(next(csv.reader([(row.head or "").removeprefix("\ufeff").rstrip("\r")]), ()))
            files[row.file] = headers.setdefault(header, len(headers))
            # The header isn't numbered.
            last -= bool(row.head)
        blocks[row.file, row.block] = inside, last, files[row.file]
        cut |= bool(inside)
        last += row.inside if inside else row.outside
        inside = (inside + row.quotes) % 2
    if inside:
        raise ValueError("a quoted cell is still open at the end of the last file")
    return Layout(blocks, list(headers), files, cut)


def _records(lines: DataFrame, layout: Layout) -> DataFrame:
    """position, header (which one the file has) and the text of each record.
    Records that blocks cut in pieces are put together at the end."""
    shared = lines.sparkSession.sparkContext.broadcast(layout.blocks)
    names = ["position", "header", "record", "piece"]
    types = [pa.int64(), pa.int32(), pa.string(), pa.int64()]

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, quotes_before, last, open_lines, first_piece = None, 0, 0, [], False

        def piece() -> list[tuple]:
            return [(last, shared.value[key][2], "\n".join(open_lines), key[1])] if open_lines else []

        for batch in batches:
            for new_key, lines, quotes, before in _runs(batch):
                pieces = []
                if new_key != key:
                    pieces = piece()
                    key, open_lines = new_key, []
                    quotes_before, last, _ = shared.value[key]
                    first_piece = bool(quotes_before)
                inside = (before[:-1] + quotes_before) % 2 == 1
                starts = ~inside & _has_text(lines)
                numbers = last + np.cumsum(starts)
                if key[1] == 0:
                    starts &= numbers != shared.value[key][1] + 1  # the header
                whole = starts & (quotes % 2 == 0)
                header = shared.value[key][2]
                # Lines of records that go on over several lines are few.
                for place in np.flatnonzero((inside | starts) & ~whole).tolist():
                    last = int(numbers[place])
                    open_lines.append(lines[place].as_py())
                    if inside[place] and quotes[place] % 2:
                        pieces.append((last, header, "\n".join(open_lines), key[1] if first_piece else None))
                        open_lines, first_piece = [], False
                last = int(numbers[-1])
                quotes_before += int(before[-1])
                count = int(whole.sum())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(numbers[whole]), pa.array(np.full(count, header, np.int32)), lines.filter(pa.array(whole)), pa.nulls(count, pa.int64())], names
                )
                yield pa.RecordBatch.from_arrays([pa.array([p[i] for p in pieces], t) for i, t in enumerate(types)], names)
        if key:
            yield pa.RecordBatch.from_arrays([pa.array([p[i] for p in piece()], t) for i, t in enumerate(types)], names)

    numbered = lines.mapInArrow(number, "position long, header int, record string, piece long")
    records = numbered.where("piece is null").drop("piece")
    if layout.has_cut_records:
        parts = F.transform(F.sort_array(F.collect_list(F.struct("piece", "record"))), lambda p: p["record"])
        cut = numbered.where("piece is not null").groupBy("position", "header").agg(F.array_join(parts, "\n").alias("record"))
        records = records.unionByName(cut)
    return records


def read_csv_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """One table from a CSV file, or from several in the order of their names.

    Each file starts with a header, by which its columns are found; a missing one
    is an error, and others are left out.  Cells may hold commas, doubled quotes
    and line breaks.  Empty cells are NULL, and so are values that don't fit their
    type.  Blank lines are skipped.  For rating events without a column ``seq``, the
    order of arrival, the number of the line takes its place, from 1 on.
    """
    lines = _lines(spark, path)
    layout = _layout(lines)
    fields = [f for f in SCHEMAS[name] if f.name != "seq" or all("seq" in h for h in layout.headers)]
    for file, header in layout.files.items():
        missing = [f.name for f in fields if f.name not in layout.headers[header]]
        if missing:
            raise ValueError(f"{name}: {file} has no column {', '.join(missing)}")
    if not layout.files:
        return spark.createDataFrame([], SCHEMAS[name])
    width = max(map(len, layout.headers))
    cells = F.from_csv(F.regexp_replace("record", "\r\\z", ""), ", ".join(f"c{i} string" for i in range(width)), PARSING)
    read = _records(lines, layout).select("position", "header", cells.alias("cells"))
    orders = [[h.index(f.name) for f in fields] for h in layout.headers]

    def cell(place: int) -> F.Column:
        found = F.lit(None).cast("string")
        for column in {order[place] for order in orders}:
            headers = [i for i, order in enumerate(orders) if order[place] == column]
            found = F.when(F.col("header").isin(headers), F.col(f"cells.c{column}")).otherwise(found)
        return F.nullif(found, F.lit(""))

    columns = {f.name: cell(i).try_cast(f.dataType).alias(f.name) for i, f in enumerate(fields)}
    return read.select(*(columns.get(f.name, F.col("position").alias("seq")) for f in SCHEMAS[name]))


def load_csv_folder(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Loads the five tables from ``folder``, where each is a CSV file, or a folder
    of them, named after the table with the ending ``.csv``.

    Writes them as Parquet to ``out_dir`` (a new shared folder by default), from
    where all other jobs can read them, and returns the rating events with their
    ``split`` and ``position``, the number of their line there."""
    out_dir = out_dir or shared_folder(spark, "csv_tables")
    parts = []
    for name in ("recipes", "users", *SPLITS):
        target = os.path.join(out_dir, f"{name}.parquet")
        read_csv_table(spark, os.path.join(folder, f"{name}.csv"), name).write.parquet(target)
        if name in SPLITS:
            events = spark.read.schema(SCHEMAS[name]).parquet(target)
            parts.append(events.select(F.lit(name).alias("split"), F.col("seq").alias("position"), *events.columns[1:]))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
