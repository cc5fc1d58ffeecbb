"""Fingerprints that show how much two versions of a text have in common.

A text is cut into paragraphs, down to clauses, and each piece into a 64-bit
digest.  An invertible Bloom lookup table adds every digest to three of its
cells; a cell keeps a count and the exclusive or of its digests.  Subtracting
two texts' tables cancels what they share.  Peeling then recovers the rest:
a cell that holds a single digest names it, and taking it out of its other
cells uncovers further ones.  Where that fails, a larger table is tried.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PRINT_CELLS = 8
# Numbers of cells are powers of two.
TABLE_CELLS = (16, 64)
DIGESTS_PER_TABLE = 4
ROUNDS = 8
IDS_PER_RANGE = 100_000
KEY = ["row_hash", "text_crc32"]


def piece_digests(text: str) -> str:
    """SQL for the distinct digests of a text's pieces, which are its clauses
    whatever its length, so that any two texts compare.  The last 16 bits of a
    digest check the others, which tells a single digest from a mixture."""
    pieces = f"split({text}, '[.!?;:,|\\\\n]+\\\\s*')"
    hashes = f"transform(filter({pieces}, p -> p != ''), p -> shiftright(xxhash64(p), 16))"
    return f"array_distinct(transform({hashes}, h -> shiftleft(h, 16) | (xxhash64(h) & 65535)))"


def _hits(digest: str, cell: str, cells: int) -> str:
    return "(" + " or ".join(f"(shiftright({digest}, {s}) & {cells - 1}) = {cell}" for s in (16, 29, 42)) + ")"


def _xor(digests: str) -> str:
    return f"aggregate({digests}, 0L, (a, d) -> a ^ d)"


def printed_table(digests: str) -> str:
    """SQL for a small table of all digests, in hexadecimal."""
    held = f"filter({digests}, d -> {_hits('d', 'j', PRINT_CELLS)})"
    cell = f"concat(lpad(hex(size({held}) % 65536), 4, '0'), lpad(hex({_xor(held)}), 16, '0'))"
    return f"array_join(transform(sequence(0, {PRINT_CELLS - 1}), j -> {cell}), '')"


def _peeled(cells: int) -> str:
    """SQL for the number of digests in which ``t.a`` and ``t.b`` differ, or
    null where a table of that size can't be peeled.  A digest's cells are kept
    as a set of bits."""
    bits = lambda d: " | ".join(f"shiftleft(1L, int(shiftright({d}, {s}) & {cells - 1}))" for s in (16, 29, 42))
    marked = lambda side: f"transform(t.{side}, d -> struct(d as k, {bits('d')} as m))"
    added = lambda sign: f"(c, d) -> if((d.m & cell) = 0, c, struct(c.n {sign} 1 as n, c.k ^ d.k as k))"
    table = (
        f"element_at(transform(array(struct({marked('a')} as a, {marked('b')} as b)), u ->"
        f" transform(transform(sequence(0, {cells - 1}), j -> shiftleft(1L, j)), cell ->"
        f" aggregate(u.b, aggregate(u.a, struct(0 as n, 0L as k), {added('+')}), {added('-')}))), 1)"
    )
    single = "abs(c.n) = 1 and (c.k & 65535) = (xxhash64(shiftright(c.k, 16)) & 65535)"
    named = f"transform(filter(s.cells, c -> {single}), c -> struct(c.n as n, c.k as k, {bits('c.k')} as m))"
    taken = "if((p.m & shiftleft(1L, j)) = 0, c, struct(c.n - p.n as n, c.k ^ p.k as k))"
    return (
        f"aggregate(sequence(1, {ROUNDS}), struct({table} as cells, 0 as found), (s, r) -> element_at(transform("
        f"array(array_distinct({named})), peel -> if(size(peel) = 0, s, struct("
        f"transform(s.cells, (x, j) -> aggregate(peel, x, (c, p) -> {taken})) as cells, s.found + size(peel) as found))), 1),"
        " s -> if(exists(s.cells, c -> c.n != 0 or c.k != 0), null, s.found))"
    )


def likeness(a: str, b: str) -> str:
    """SQL for the share of digests that two texts have in common, from 0 to 1.

    Digests are dealt twice to about as many lists as fit small tables, so the
    work follows the length of the text.  The few lists that no table
    separates are compared directly.
    """
    exact = "size(array_except(t.a, t.b)) + size(array_except(t.b, t.a))"
    differing = f"coalesce({', '.join(map(_peeled, TABLE_CELLS))}, {exact})"

    def deal(one: str, two: str, lists: str, shift: int) -> str:
        of = lambda side: f"filter({side}, d -> pmod(shiftright(d, {shift}), m) = i)"
        each = f"transform(sequence(0, m - 1), i -> struct({of(one)} as a, {of(two)} as b))"
        return f"element_at(transform(array(int(ceil({lists}))), m -> {each}), 1)"

    tables = lambda one, two: f"greatest(size({one}), size({two}), 1) / {DIGESTS_PER_TABLE}"
    inner = deal("g.a", "g.b", tables("g.a", "g.b"), 37)
    dealt = f"flatten(transform({deal(a, b, f'sqrt({tables(a, b)})', 23)}, g -> {inner}))"
    total = f"aggregate({dealt}, 0, (n, t) -> n + {differing})"
    both = f"(size({a}) + size({b}))"
    return (
        f"if({both} = 0, 1D, element_at(transform(array({total}), d -> ({both} - d) / ({both} + d)), 1))"
    )


def _keyed(docs: DataFrame) -> DataFrame:
    text = F.coalesce(F.col("text"), F.lit(""))
    hashes = {"row_hash": F.xxhash64("doc_id", text), "text_crc32": F.crc32(text.cast("binary"))}
    return docs.select("doc_id", text.alias("text")).withColumns(hashes)


def _range_of(column: Column, cuts: list) -> Column:
    """The number of cuts below a value; 0 for null."""
    if not cuts:
        return F.lit(0)
    return F.coalesce(F.size(F.filter(F.array(*map(F.lit, cuts)), lambda c: c < column)), F.lit(0))


def following_documents(docs: DataFrame) -> DataFrame:
    """For each distinct row its key, and as ``next`` the key of the one with
    the next smaller doc_id; after the last comes the first.

    Rows are ordered in ranges of doc_id, whose ends are then joined up; the
    ranges' number is limited and their rows are keys, never texts.
    """
    rows = _keyed(docs).select("doc_id", *KEY, F.length("text").alias("n_chars")).distinct()
    total = docs.count()
    ranges = min(1024, max(64, total // IDS_PER_RANGE))
    cuts = docs.agg(F.percentile_approx("doc_id", [k / ranges for k in range(1, ranges)], 100 * ranges)).first()[0]
    rows = rows.withColumn("range", _range_of(F.col("doc_id"), sorted(set(cuts or []))))
    order = [F.desc_nulls_last("doc_id"), *KEY]
    key = F.struct(*KEY)
    rows = rows.withColumn("next", F.lead(key).over(Window.partitionBy("range").orderBy(*order)))
    # min and max take the first row of a range in the order used above.
    top = F.min_by(key, F.struct(F.col("doc_id").isNull(), -F.col("doc_id"), *KEY)).alias("top")
    tops = rows.groupBy("range").agg(top).withColumn("one", F.lit(1))
    descending = Window.partitionBy("one").orderBy(F.desc("range"))
    everything = descending.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    after = F.coalesce(F.lead("top").over(descending), F.first("top").over(everything))
    tops = tops.select("range", after.alias("after"))
    return rows.join(F.broadcast(tops), "range").select(
        *KEY, "n_chars", F.coalesce("next", "after").alias("next")
    )


def fingerprint_versions(docs: DataFrame) -> DataFrame:
    """Fingerprints every text and an edited version of it.

    In the edited version the last third of the text gives way to as many
    characters from the start of the next document, in descending order of
    doc_id.  Returns doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, and the likeness (0 to 1) of the text to its edited
    version, near_edited, and to the next document, near_next.

    A null text counts as empty; two texts without pieces are alike.  Repeated
    rows count as one document when the next is looked for.  Rows without
    doc_id come last.  Other columns are left out.
    """
    texts = _keyed(docs)
    follows = following_documents(docs)
    # Each text gives its start and its digests to the document before it.
    taking = follows.select(
        F.col("next.row_hash"), F.col("next.text_crc32"), F.struct(*KEY).alias("to"), F.expr("n_chars div 3 as third")
    )
    given = texts.join(taking, KEY).dropDuplicates(KEY).select(
        "to.row_hash",
        "to.text_crc32",
        F.col("doc_id").alias("next_id"),
        "third",
        F.expr("left(text, int(third))").alias("start"),
        F.expr(piece_digests("text")).alias("next_digests"),
    )
    edited = F.expr("concat(left(text, int(length(text) - third)), start)")
    joined = texts.join(given, KEY).withColumn("edited", edited)
    cut = joined.select(
        "doc_id",
        "next_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        F.expr(piece_digests("text")).alias("digests"),
        F.expr(piece_digests("edited")).alias("edited_digests"),
        "next_digests",
    )
    return cut.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        F.expr(printed_table("digests")).alias("fingerprint"),
        F.expr(printed_table("edited_digests")).alias("edited_fingerprint"),
        F.expr(likeness("digests", "edited_digests")).alias("near_edited"),
        F.expr(likeness("digests", "next_digests")).alias("near_next"),
        "next_id",
    )
