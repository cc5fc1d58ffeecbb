"""Secret scans that link the parts of a credential.

Some strings are secrets on their own: labelled values, access keys, long hex
runs.  Others, such as a short password or a random-looking word, are weak: they
count only with an identifier and an endpoint close by.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastemap.llm.tables import broadcast_if_few, written

# What each kind looks like.  Kinds reported on their own come first, in the
# order in which spans that start together are listed.
ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
PATTERNS = {
    "assign": ASSIGN,
    "access": r"AKIA[A-Z0-9]+",
    "hex": r"[0-9a-f]{16,}",
    "login": r"""(?i)(?:\b(?:user|username|login|account|client_?id)["']?\x20*[:=]\x20*["']?[\w.@+-]+|[\w.+-]+@[\w-]+\.[\w.-]+)""",
    "endpoint": r"(?:\b[a-z][a-z0-9+]{1,9}://[^\s\"'<>]+|\b\d{1,3}(?:\.\d{1,3}){3}\b)",
    "weak": r"[A-Za-z0-9+/_-]{20,}",
}
BASE = ("assign", "access", "hex")
LINKED = "linked"
STRONG_VALUE, WEAK_VALUE, ACCESS_LENGTH = 12, 6, 18
SCOPE = 200
# Up to so many texts' spans are sent to the documents by broadcast.
BROADCAST_TEXTS = 200_000
KEY = ["text_hash", "text_crc32"]


def text_key(docs: DataFrame) -> DataFrame:
    """Adds the key under which equal texts share their spans."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.withColumns({"text_hash": F.xxhash64(text), "text_crc32": F.crc32(text.cast("binary"))})


def _kept_kind(kind: str, match: Column) -> Column:
    """The kind a match counts as, or null if it is none."""
    if kind == "assign":
        value = F.length(F.regexp_extract(match, ASSIGN, 2))
        return F.when(value >= STRONG_VALUE, kind).when(value >= WEAK_VALUE, "weak")
    if kind == "access":
        return F.when(F.length(match) >= ACCESS_LENGTH, kind)
    if kind == "weak":
        mixed = F.lit(True)
        for letters in ("[a-z]", "[A-Z]", "[0-9]"):
            mixed &= match.rlike(letters)
        return F.when(mixed, kind)
    return F.lit(kind)


def find_parts(docs: DataFrame) -> DataFrame:
    """All parts in the distinct texts: the key, kind, start and end, in code
    points with the end exclusive."""
    texts = text_key(docs.select(F.coalesce(F.col("text"), F.lit("")).alias("text")))
    matched = texts.withColumns({k: F.regexp_extract_all("text", F.lit(p), F.lit(0)) for k, p in PATTERNS.items()})
    # What lies between the matches gives their places in one pass.
    between = matched.where(" or ".join(f"size({k}) > 0" for k in PATTERNS)).select(
        *KEY,
        *PATTERNS,
        *(
            F.when(F.size(k) > 0, F.transform(F.split("text", p, -1), F.length)).alias(f"{k}_gaps")
            for k, p in PATTERNS.items()
        ),
    )
    def described(kind: str) -> Column:
        return F.transform(
            kind,
            lambda m, i: F.struct(
                F.lit(kind).alias("pattern"),
                i.alias("place"),
                F.col(f"{kind}_gaps")[i].alias("gap"),
                F.length(m).alias("length"),
                _kept_kind(kind, m).alias("kind"),
            ),
        )

    rows = between.select(*KEY, F.explode(F.concat(*map(described, PATTERNS))).alias("m")).select(*KEY, "m.*").distinct()
    so_far = Window.partitionBy(*KEY, "pattern").orderBy("place")
    end = F.sum(F.col("gap") + F.col("length")).over(so_far)
    placed = rows.withColumn("end", end).withColumn("start", F.col("end") - F.col("length"))
    return placed.where("kind is not null").select(*KEY, "kind", "start", "end")


def link_parts(parts: DataFrame, scope: int = SCOPE) -> DataFrame:
    """The weak candidates with both an identifier and an endpoint within
    ``scope`` characters, as spans of kind ``linked``.

    An interval join: a text is cut into stretches of one scope each.  A weak
    candidate is filed under every stretch it touches, as it may be long, and
    every other part is sent to the stretches it can reach.
    """
    stretch = lambda c: F.floor(c / scope)
    weak = parts.where("kind = 'weak'").select(
        *KEY, "start", "end", F.explode(F.sequence(stretch(F.col("start")), stretch(F.col("end")))).alias("stretch")
    )
    others = parts.where("kind != 'weak'").select(
        *KEY,
        F.col("kind").alias("other"),
        F.col("start").alias("other_start"),
        F.col("end").alias("other_end"),
        F.explode(F.sequence(stretch(F.col("start")) - 1, stretch(F.col("end")) + 1)).alias("stretch"),
    )
    near = (F.col("other_start") <= F.col("end") + scope) & (F.col("other_end") >= F.col("start") - scope)
    overlaps = (F.col("other_start") < F.col("end")) & (F.col("other_end") > F.col("start"))
    is_known, is_apart = F.col("other").isin(*BASE) & overlaps, near & ~overlaps
    found = (
        weak.join(others, [*KEY, "stretch"])
        .groupBy(*KEY, "start", "end")
        .agg(
            F.max(is_apart & F.col("other").isin("access", "login")).alias("has_identifier"),
            F.max(is_apart & (F.col("other") == "endpoint")).alias("has_endpoint"),
            F.max(is_known).alias("is_known"),
        )
    )
    linked = found.where("has_identifier and has_endpoint and not is_known")
    return linked.select(*KEY, F.lit(LINKED).alias("kind"), "start", "end")


def spans_by_text(docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """Per distinct text with secrets: the key and ``found``, its spans
    (start, rank of the kind, kind, end) in order."""
    parts = find_parts(docs)
    spans = parts.where(F.col("kind").isin(*BASE)).unionByName(link_parts(parts, scope))
    rank = F.array_position(F.array(*map(F.lit, (*BASE, LINKED))), F.col("kind")).alias("rank")
    return spans.groupBy(*KEY).agg(F.sort_array(F.collect_list(F.struct("start", rank, "kind", "end"))).alias("found"))


def scan_documents(docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """Every document with the secrets found in its whole text.

    Returns doc_id, n_assign, n_access, n_hex, base_sha256 (of the spans of
    these three kinds) and spans, all spans written kind:start:end in order of
    start and joined by commas.  Null and empty texts have none; repeated rows
    keep one row each; other columns are left out.  Equal texts are scanned
    alike and linked once.
    """
    none = F.expr("cast(array() as array<struct<start:long, rank:long, kind:string, end:long>>)")
    found = text_key(docs).select("doc_id", *KEY).join(spans_by_text(docs, scope), KEY, "left")
    found = found.withColumn("found", F.coalesce("found", none))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    count = lambda kind: F.size(F.filter("found", lambda s: s.kind == kind)).cast("long")
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in BASE),
        F.sha2(written(F.filter("found", lambda s: s.kind != LINKED)), 256).alias("base_sha256"),
        written(F.col("found")).alias("spans"),
    )


def _kept_pieces(spans: DataFrame) -> DataFrame:
    """Per text the pieces before its secrets, as (from, length), and where the
    last secret ends.  Spans that overlap count as one."""
    before = Window.partitionBy(*KEY).orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    rows = spans.select(*KEY, F.explode("found").alias("span")).select(*KEY, "span.start", "span.end")
    rows = rows.withColumn("from", F.coalesce(F.max("end").over(before), F.lit(0)))
    piece = F.when(F.col("start") >= F.col("from"), F.struct("from", (F.col("start") - F.col("from")).alias("length")))
    return rows.groupBy(*KEY).agg(F.sort_array(F.collect_list(piece)).alias("pieces"), F.max("end").alias("last"))


def redact_documents(docs: DataFrame, scope: int = SCOPE, mark: str = "[secret]") -> DataFrame:
    """The documents with every secret replaced by ``mark``; all columns stay
    as they are but for text, and n_chars where there is one.  A text is taken
    apart once, however long it is and however many secrets it holds."""
    spans = written(spans_by_text(docs, scope), "secret_spans")
    pieces = broadcast_if_few(written(_kept_pieces(spans), "secret_spans"), BROADCAST_TEXTS)
    document = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("document")
    keyed = text_key(docs.select(document, "text")).drop("text").join(pieces, KEY, "left")

    def without_secrets(letters: Column) -> Column:
        part = lambda start, length: F.array_join(F.slice(letters, (start + 1).cast("int"), length.cast("int")), "")
        kept = F.transform("pieces", lambda p: part(p["from"], p["length"]))
        rest = part(F.col("last"), F.greatest(F.size(letters) - F.col("last"), F.lit(0)))
        return F.array_join(F.concat(kept, F.array(rest)), mark)

    # As an argument, the list of letters is made once for all pieces.
    letters = F.array(F.regexp_extract_all("document.text", F.lit("(?s)."), F.lit(0)))
    text = F.when(F.col("pieces").isNotNull(), F.transform(letters, without_secrets)[0]).otherwise(F.col("document.text"))
    changed = keyed.select("document", "pieces", text.alias("changed_text"))
    columns = {c: F.col(f"document.`{c}`").alias(c) for c in docs.columns}
    columns["text"] = F.col("changed_text").alias("text")
    if "n_chars" in columns:
        length = F.when(F.col("pieces").isNotNull(), F.length("changed_text")).otherwise(F.col("document.n_chars"))
        columns["n_chars"] = length.cast(docs.schema["n_chars"].dataType).alias("n_chars")
    return changed.select(*columns.values())
