import hashlib
import re

import pytest

from tastemap.llm.fill_in_middle import fill_in_middle, restored
from tastemap.llm.queries import rearranged_documents


def by_hand(doc_id, text, unit="line", rate=100, suffix_first=50, seed=7):
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text) if unit == "line" else list(text)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    n = len(units)
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    if not text or h[2] % 100 >= rate or any(mark in text for mark in ("<P>", "<S>", "<M>")):
        return n, "plain", None, None, text
    if h[3] % 100 < suffix_first:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


TEXTS = [None, "", "\n", "\n\n", "one", "one\n", "é", "日本\nü\n\nx", "a <P> b\nc", "<", "<\nS>\n<", "\r\n😀 \x0b\n", "longer line é\n" * 20_000]


@pytest.mark.parametrize("unit, rate, suffix_first", [("line", 100, 50), ("character", 60, 20)])
def test_equals_slices_of_texts(spark, unit, rate, suffix_first):
    rows = [(i * 100 + k, text, "x") for i, text in enumerate(TEXTS) for k in range(3 if i == 12 else 30)]
    rows += [(None, "a\nb\nc", "x"), (1, "a\nb\nc", "x"), (1, "a\nb\nc", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string")
    got = fill_in_middle(docs, unit, rate, suffix_first).withColumn("restored", restored("output", "form")).collect()
    key = lambda row: tuple(map(repr, row))
    assert sorted((tuple(r)[:-1] for r in got), key=key) == sorted(
        ((i, *by_hand(i, text, unit, rate, suffix_first)) for i, text, _ in rows), key=key
    )
    assert sorted(((r.doc_id, r.restored) for r in got), key=key) == sorted(((i, t or "") for i, t, _ in rows), key=key)
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    assert fill_in_middle(docs.limit(0), unit).collect() == []


def test_digests_of_all_documents(spark, sf0001):
    got = {r.doc_id: r for r in rearranged_documents(spark, sf0001).collect()}
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert len(got) == len(docs)
    for doc_id, text in docs:
        n, form, prefix, middle, output = by_hand(doc_id, text)
        assert tuple(got[doc_id]) == (doc_id, n, form, prefix, middle, sha(output), sha(text or ""))
