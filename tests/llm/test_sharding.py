import zlib

from tastemap.llm.sharding import even_map, read_map, rebalanced, shard_documents


def test_balancing_moves_only_what_exceeds_the_mean():
    before = even_map(400, 4)
    loads = {s: 10 + (s * 7) % 5 + (20 if s % 4 == 0 else 0) for s in range(400)}
    after = rebalanced(before, loads, 4)
    held = [sum(loads[s] for s in range(400) if after[s] == k) for k in range(4)]
    assert max(held) - min(held) <= max(loads.values())
    assert sum(a != b for a, b in zip(before, after)) < 120
    assert {s for s in range(400) if before[s] != after[s]} <= {s for s in range(400) if before[s] == 0} | {
        s for s in range(400) if sum(loads[t] for t in range(before[s], 400, 4)) > sum(loads.values()) / 4 - 40
    }


def test_a_new_shard_is_filled():
    after = rebalanced(even_map(1000, 4), dict.fromkeys(range(1000), 3), 5)
    assert [after.count(k) for k in range(5)] == [200] * 5
    assert all(a in (b, 4) for a, b in zip(after, even_map(1000, 4)))


def test_places_are_gapless_and_sizes_near_equal(spark, tmp_path):
    rows = [(i, "é" * (i * 37 % 300), "x") for i in range(3000)] + [(7, None, "x"), (None, "a", None), (None, "a", None), (8, "", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string")
    folder = str(tmp_path / "maps")
    got = shard_documents(docs, folder, shards=8, slots=512).collect()
    assert len(got) == len(rows) and {r.law for r in got} == {"bytes"}
    want = sorted((str(i), len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for i, t, _ in rows)
    assert sorted((str(r.doc_id), r["size"], r.text_crc32) for r in got) == want
    for k in range(8):
        assert sorted(r.slot for r in got if r.shard == k) == list(range(sum(r.shard == k for r in got)))
    held = [sum(r["size"] for r in got if r.shard == k) for k in range(8)]
    assert max(held) < 1.01 * min(held)
    shard_of = {r.virtual_slot: r.shard for r in read_map(spark, folder, 2).collect()}
    assert all(shard_of[r.virtual_slot] == r.shard for r in got)


def test_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert shard_documents(docs, str(tmp_path / "maps"), slots=64).collect() == []
