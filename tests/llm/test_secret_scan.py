"""All credentials here are made up for the tests."""

import hashlib
import re
import time

from tastemap.llm.secret_scan import redact_documents, scan_documents

HEX = "0123456789abcdef0123"
KEY_ID = "AKIA" + "QWERTYUIOPASDFGH"
TEXTS = [
    "nothing here",
    "",
    None,
    f"é password: {HEX} and Token = 'abcdef123456' {KEY_ID}, {HEX}",
    f"token=secret: {HEX}",
    "token=secret=abcdefghijklmnop token=short PASSWD:\"Long.Enough/Value=\"",
    f"AKIA{KEY_ID}\nAKIAshort AKIA1234 {KEY_ID}é{KEY_ID}",
    f"{HEX}{HEX}z{HEX[:15]} api_key : {HEX} apikey={HEX} api__key={HEX}",
    "user=ann password=hunter2 host 10.0.0.7",
    "password=hunter2 with nothing near",
    "x " * 40 + "user=ann password=hunter2" + " y" * 300 + " 10.0.0.7",
    f"{KEY_ID} Zm9vYmFyQmF6UXV4MTIzNDU2 https://store.example.com/bucket",
    "🙂" * 5 + f" secret={HEX}",
]
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)


def base_spans(text):
    text = text or ""
    found = [(m.start(), 0, "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 16]
    return sorted(found)


def test_base_spans_match_a_plain_scan(spark):
    texts = TEXTS + [f"password={HEX} " * 300, "a" * 20_000 + " " + KEY_ID]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(3, TEXTS[3], "x"), (None, TEXTS[3], None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kind string")
    got = scan_documents(docs).collect()
    assert len(got) == len(rows)
    for r in got:
        want = base_spans(texts[3 if r.doc_id is None else r.doc_id])
        listed = ",".join(f"{k}:{s}:{e}" for s, _, k, e in want)
        assert r.base_sha256 == hashlib.sha256(listed.encode()).hexdigest(), (r, listed)
        kinds = [k for _, _, k, _ in want]
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(map(kinds.count, ("assign", "access", "hex")))
        assert ",".join(s for s in r.spans.split(",") if not s.startswith("linked")) == listed


def test_weak_parts_count_only_together(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    spans = {r.doc_id: r.spans for r in scan_documents(docs).collect()}
    assert spans[8] == "linked:9:25"
    assert spans[9] == "" and spans[10] == ""
    assert spans[11] == "access:0:20,linked:21:45"


def test_long_candidates_reach_the_parts_behind_them(spark):
    texts = {n: "user=ann " + ("Zm9v" * n)[:n] + " 10.0.0.7" for n in (150, 390, 500, 610, 1000, 5000)}
    apart = {-n: "user=ann " + ("Zm9v" * n)[:n] + " y" * 110 + " 10.0.0.7" for n in texts}
    docs = spark.createDataFrame(list((texts | apart).items()), "doc_id long, text string")
    spans = {r.doc_id: r.spans for r in scan_documents(docs).collect()}
    assert spans == {n: f"linked:9:{9 + n}" for n in texts} | dict.fromkeys(apart, "")
    assert {r.text for r in redact_documents(docs.where("doc_id > 0")).collect()} == {"user=ann [secret] 10.0.0.7"}


def test_redaction_removes_only_spans(spark):
    rows = [(i, t, len(t or "") if i else None, "x") for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, found string")
    got = {r.doc_id: r for r in redact_documents(docs).collect()}
    assert got[0].text == TEXTS[0] and got[0].n_chars is None and got[2].text is None
    assert got[8].text == "user=ann [secret] host 10.0.0.7"
    assert got[4].text == f"token=secret: [secret]"
    assert got[12].text == "🙂" * 5 + " [secret]" and got[12].n_chars == 14
    assert all(not base_spans(r.text) for r in got.values())


def test_redaction_keeps_columns_with_any_name(spark):
    names = ["found", "text_hash", "text_crc32", "pieces", "document", "last", "a.b"]
    docs = spark.createDataFrame([(TEXTS[8], *names), ("plain", *names)], ["text", *names])
    got = redact_documents(docs)
    assert got.columns == docs.columns
    assert sorted(map(tuple, got.collect())) == [("plain", *names), ("user=ann [secret] host 10.0.0.7", *names)]


def test_redaction_of_very_many_secrets(spark):
    lines = [f"é token = abcdefghijklmn{i}" for i in range(30_000)]
    docs = spark.createDataFrame([(1, "\n".join(lines) + "!")], "doc_id long, text string")
    started = time.monotonic()
    (row,) = redact_documents(docs).collect()
    assert row.text == "\n".join(["é [secret]"] * 30_000) + "!"
    assert time.monotonic() - started < 60


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert scan_documents(docs).collect() == [] and redact_documents(docs).collect() == []
