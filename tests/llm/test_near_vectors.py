import numpy as np

from tastemap.llm.near_vectors import link_vectors


def brute_force(rows, limit):
    usable = [v is not None and len(v) > 0 and None not in v and bool(np.isfinite(v).all()) and any(v) for _, v in rows]
    width = max(len(v or []) for _, v in rows)
    units = np.zeros((len(rows), width))
    for i, (_, v) in enumerate(rows):
        if usable[i]:
            units[i, : len(v)] = np.float32(v)
            units[i] /= np.linalg.norm(units[i])
    close = (units @ units.T >= limit) & ~np.eye(len(rows), dtype=bool)
    label = list(range(len(rows)))
    for i, j in zip(*np.nonzero(close)):
        label = [label[i] if x == label[j] else x for x in label]
    first = {x: min(rows[k][0] for k in range(len(rows)) if label[k] == x) for x in set(label)}
    return {rows[i][0]: (int(close[i].sum()), first[label[i]]) for i in range(len(rows))}


def test_links_match_brute_force(spark):
    r = np.random.default_rng(5)
    centres = r.normal(size=(6, 24))
    rows = [centres[k % 6] + r.normal(size=24) * r.choice([0.05, 0.3, 0.5]) for k in range(900)]
    rows = [np.float32(v).tolist() for v in rows]
    rows += [rows[3]] * 40 + [[2 * x for x in rows[3]], None, [], [0.0] * 24, [float("nan")] * 24, [float("inf")] * 24]
    rows += [[None] + rows[3][1:], rows[5][:20], [1.0], [3.0]]
    rows = list(enumerate(rows))
    vectors = spark.createDataFrame([(i, v, "x", 0) for i, v in rows], "vec_id long, embedding array<float>, node string, n_links int")
    for tile in (60, 4096):
        got = link_vectors(vectors, 0.9, tile).collect()
        assert {x.vec_id: (x.n_links, x.component_id) for x in got} == brute_force(rows, 0.9)
        assert all(x.kept == (x.vec_id == x.component_id) for x in got) and len(got) == len(rows)


def test_large_tiles_are_compared_in_parts(spark, monkeypatch):
    monkeypatch.setattr("tastemap.llm.near_vectors.MOST_TILES", 2)
    r = np.random.default_rng(6)
    rows = [(k, np.float32(r.normal(size=6)).tolist()) for k in range(500)]
    got = link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), 0.9, 50).collect()
    assert {x.vec_id: (x.n_links, x.component_id) for x in got} == brute_force(rows, 0.9)


def test_empty_table(spark):
    assert link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).collect() == []
