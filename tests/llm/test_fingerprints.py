import hashlib

from pyspark.sql import functions as F

from tastemap.llm.fingerprints import _peeled, fingerprint_versions, likeness, piece_digests


def test_peeling_recovers_the_difference(spark):
    valid = "transform(sequence({}, {}), i -> shiftleft(shiftright(xxhash64(i), 16), 16) | (xxhash64(shiftright(xxhash64(i), 16)) & 65535))"
    row = spark.range(300).select(
        F.expr(f"struct({valid.format('id', 'id + 9')} as a, {valid.format('id + 2', 'id + 11')} as b)").alias("t")
    )
    got = row.select(F.expr(_peeled(16)).alias("small"), F.expr(_peeled(64)).alias("large")).collect()
    assert {r.small for r in got} <= {4, None} and {r.large for r in got} == {4}
    assert sum(r.small == 4 for r in got) > 270
    same = row.select(F.expr(_peeled(16).replace("t.b", "t.a")).alias("n")).distinct().collect()
    assert [r.n for r in same] == [0]


def test_likeness_is_the_share_of_common_digests(spark):
    valid = lambda a, b: f"transform(sequence({a}, {b}), i -> shiftleft(shiftright(xxhash64(i), 16), 16) | (xxhash64(shiftright(xxhash64(i), 16)) & 65535))"
    rows = spark.range(1, 60).select("id", F.expr(valid("1", "id * id")).alias("x"), F.expr(valid("id", "id * id + 5")).alias("y"))
    for r in rows.select("id", F.expr(likeness("x", "y")).alias("near")).collect():
        a, b = set(range(1, r.id**2 + 1)), set(range(r.id, r.id**2 + 6))
        assert abs(r.near - len(a & b) / len(a | b)) < 1e-12


def test_near_copies_of_any_length_are_alike(spark):
    clauses = "".join(f"clause {i:02d} of it, " for i in range(60))
    rows = spark.createDataFrame([(clauses[:n], clauses[: n + 2]) for n in (99, 399, 799)], "a string, b string")
    digests = rows.select(*(F.expr(piece_digests(c)).alias(c) for c in "ab"))
    near = [r[0] for r in digests.select(F.expr(likeness("a", "b"))).collect()]
    assert near[0] > 0.6 and near[1] > 0.85 and near[2] > 0.9


def edited(text, following):
    third = len(text) // 3
    return text[: len(text) - third] + following[:third]


def test_versions(spark):
    words = lambda k, n: " ".join(f"w{k}{i % 97}x{i}" + "," * (i % 7 == 0) + ".\n" * (i % 31 == 0) for i in range(n))
    rows = [(i * 3, words(i % 50, 5 + i * 2)) for i in range(150)] + [(1000, None), (1001, ""), (-5, "🙂é" * 10), (2000, words(3, 11))]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, next string")
    got = {r.doc_id: r for r in fingerprint_versions(docs).collect()}
    ordered = sorted(((i, t or "") for i, t in rows), reverse=True)
    prints: dict = {}
    for (i, text), (_, following) in zip(ordered, ordered[1:] + ordered[:1]):
        r = got[i]
        assert r.n_chars == len(text)
        assert r.edited_sha256 == hashlib.sha256(edited(text, following).encode()).hexdigest(), i
        assert 0 <= r.near_next <= 1 and 0 <= r.near_edited <= 1
        prints.setdefault(text, set()).add(r.fingerprint)
        if len(text) > 200 and following:
            assert r.near_edited > 0.3 > r.near_next
    assert all(len(p) == 1 for p in prints.values()) and len(set(map(str, prints.values()))) == len(prints)
    assert len(got) == len(rows)


def test_repeated_rows_missing_ids_and_empty_table(spark):
    rows = [(1, "a b c"), (1, "a b c"), (None, "x y z"), (None, None), (2, "q r s t u v")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = fingerprint_versions(docs).collect()
    assert len(got) == 5 and sorted(str(r.next_id) for r in got if r.doc_id == 2) == ["1"]
    assert fingerprint_versions(docs.limit(0)).collect() == []
