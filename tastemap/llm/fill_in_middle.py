"""Rearranges documents so that a model learns to fill in a missing middle.

A text is cut into prefix, middle and suffix, and the middle moves to the end.
Cuts are drawn in lines or characters, while the work is done on the UTF-8 bytes
of many texts at once.  Only the characters of more than one byte are listed, with
the bytes they add; between them, characters and bytes run in step, so a binary
search and an addition turn one kind of position into the other.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemap.llm.tables import in_slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
LINE_BREAK = 10


class WideCharacters:
    """The characters of more than one byte in a block of UTF-8."""

    def __init__(self, raw: np.ndarray):
        first = np.flatnonzero(raw >= 0xC0)
        added = 1 + (raw[first] >= 0xE0).astype(np.int64) + (raw[first] >= 0xF0)
        self.added = np.concatenate([[0], np.cumsum(added)])
        self.byte_ends = first + added + 1
        self.character_ends = self.byte_ends - self.added[1:]

    def characters(self, at: np.ndarray) -> np.ndarray:
        """Character positions of byte positions."""
        return at - self.added[np.searchsorted(self.byte_ends, at, side="right")]

    def bytes(self, at: np.ndarray) -> np.ndarray:
        """Byte positions of character positions."""
        return at + self.added[np.searchsorted(self.character_ends, at, side="right")]


def draws(seed: int, doc_id: object) -> tuple[int, ...]:
    """Four numbers below 2**32 that depend on the seed and the document alone."""
    key = f"{seed}:{'' if doc_id is None else doc_id}"
    return struct.unpack(">4I", hashlib.sha256(key.encode()).digest()[:16])


def _line_cuts(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray):
    """How many lines each text has, and a function from lines to bytes."""
    breaks = np.flatnonzero(raw == LINE_BREAK) + 1
    before = np.searchsorted(breaks, starts, side="right")
    whole = np.searchsorted(breaks, ends, side="right") - before
    # A last line may lack its line break.
    closed = np.concatenate([[0], breaks])[before + whole]
    count = whole + ((ends > starts) & ((whole == 0) | (closed < ends)))
    breaks = np.append(breaks, 0)

    def at(lines: np.ndarray) -> np.ndarray:
        inner = breaks[np.clip(before + lines - 1, 0, len(breaks) - 1)]
        return np.where(lines == 0, starts, np.where(lines <= whole, inner, ends))

    return count, at


def _rearrange(batch: pa.RecordBatch, unit: str, rate: int, suffix_first: int, seed: int) -> list:
    texts = batch.column("text").cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[: offsets[-1]]
    starts, ends = offsets[:-1], offsets[1:]
    wide = WideCharacters(raw)
    if unit == "line":
        count, at = _line_cuts(raw, starts, ends)
    else:
        first = wide.characters(starts)
        count, at = wide.characters(ends) - first, lambda characters: wide.bytes(first + characters)
    drawn = np.array([draws(seed, i) for i in batch.column("doc_id").to_pylist()], np.int64).reshape(-1, 4)
    cuts = np.sort(drawn[:, :2] % (count[:, None] + 1), axis=1)
    one, two = at(cuts[:, 0]), at(cuts[:, 1])
    lengths = [(wide.characters(b) - wide.characters(a)).tolist() for a, b in ((starts, one), (one, two))]
    block = raw.tobytes()
    p, s, m = PREFIX.encode(), SUFFIX.encode(), MIDDLE.encode()
    forms, outputs = [], []
    for start, a, b, end, (_, _, chosen, order) in zip(*(x.tolist() for x in (starts, one, two, ends, drawn))):
        text = block[start:end]
        if not text or chosen % 100 >= rate or p in text or s in text or m in text:
            forms.append("plain")
            outputs.append(text)
        elif order % 100 < suffix_first:
            forms.append("spm")
            outputs.append(b"".join((s, block[b:end], p, block[start:a], m, block[a:b])))
        else:
            forms.append("psm")
            outputs.append(b"".join((p, block[start:a], s, block[b:end], m, block[a:b])))
    cut = [form != "plain" for form in forms]
    lengths = [[n if c else None for n, c in zip(side, cut)] for side in lengths]
    return [pa.array(count, pa.int64()), pa.array(forms), *(pa.array(x, pa.int64()) for x in lengths), pa.array(outputs, pa.string())]


def fill_in_middle(
    docs: DataFrame, unit: str = "line", rate: int = 100, suffix_first: int = 50, seed: int = 7
) -> DataFrame:
    """Per document: ``n`` (its lines or characters, by ``unit``), ``form``,
    ``prefix_chars``, ``middle_chars`` and the rearranged text, ``output``.

    ``rate`` per cent of the documents are rearranged, ``suffix_first`` per cent
    of these in the form spm, which starts with the suffix, the others in the
    form psm.  Cuts depend on ``seed`` and doc_id alone.  Null texts count as
    empty; empty texts, and those that hold one of the marks already, stay plain,
    without lengths.  Repeated rows keep a row each; other columns are left out.
    """
    if unit not in ("line", "character"):
        raise ValueError(f"unit must be line or character, not {unit!r}")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"]

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            columns = _rearrange(batch, unit, rate, suffix_first, seed)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names)

    schema = f"doc_id {id_type}, n long, form string, prefix_chars long, middle_chars long, output string"
    return docs.select("doc_id", "text").mapInArrow(rearrange, schema)


def restored(output: Column | str, form: Column | str) -> Column:
    """The text from which a rearranged one was made."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    part = lambda text, mark, place: F.split_part(text, F.lit(mark), F.lit(place))
    head, middle = part(output, MIDDLE, 1), part(output, MIDDLE, 2)
    prefix_first = F.concat(part(part(head, SUFFIX, 1), PREFIX, 2), middle, part(head, SUFFIX, 2))
    suffix_first = F.concat(part(head, PREFIX, 2), middle, part(part(head, PREFIX, 1), SUFFIX, 2))
    return F.when(form == "psm", prefix_first).when(form == "spm", suffix_first).otherwise(output)
