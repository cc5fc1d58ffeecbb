import random

import numpy as np
import pytest

from tastemap.llm.similarity_join import _slots, cell_digests, join_similar, keep_one_of_similar, quoted_slots
from tastemap.llm.shingles import shingle_set
from tastemap.llm.tables import connected_components


def plain_sets(text, width):
    words = (text or "").encode().lower().split()
    if len(words) < width:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}


def brute_force(rows, width, percent):
    sets = [plain_sets(t, width) for _, t in rows]
    label = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            common = len(sets[i] & sets[j])
            if sets[i] and 100 * common >= percent * (len(sets[i]) + len(sets[j]) - common) and label[i] != label[j]:
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    return {rows[i][0]: min(rows[j][0] for j in range(len(rows)) if label[j] == label[i]) for i in range(len(rows))}


def made_texts(seed):
    """Families of edited copies, quoted passages, short and repeated texts."""
    r = random.Random(seed)
    word = lambda: "".join(r.choice("abcdefgh") for _ in range(4))
    passage = [word() for _ in range(40)]
    texts = [None, "", "  ", "One", "one", "ONE two", "one two", "one two three", "é Ü é", "É ü é"]
    for size in (8, 12, 20, 35, 60, 120, 400, 900):
        for _ in range(3):
            base = [word() for _ in range(size)]
            if r.random() < 0.6:
                base[size // 2 : size // 2] = passage
            for _ in range(7):
                copy = list(base)
                for _ in range(r.randint(0, max(1, size // 25))):
                    copy[r.randrange(len(copy))] = word()
                texts.append(" ".join(copy))
    r.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("width, percent", [(3, 90), (5, 80)])
def test_components_match_brute_force(spark, width, percent):
    rows = made_texts(width)
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, set_id string, component int")
    got = join_similar(docs, width, percent).collect()
    assert {r.doc_id: r.component_id for r in got} == brute_force(rows, width, percent)
    assert {r.doc_id: r.n_shingles for r in got} == {i: len(plain_sets(t, width)) for i, t in rows}
    assert len(set(brute_force(rows, width, percent).values())) < len(rows) - 20


def test_repeated_rows_and_missing_ids(spark):
    rows = [(None, "a b c d"), (5, "a b c d"), (5, "a b c d"), (None, "x y z"), (None, None), (2, None)]
    got = join_similar(spark.createDataFrame(rows, "doc_id long, text string"), 3, 90).collect()
    assert sorted(map(str, got)) == sorted(
        f"Row(doc_id={d}, n_shingles={n}, component_id={c})"
        for d, n, c in [(None, 2, 5), (5, 2, 5), (5, 2, 5), (None, 1, None), (None, 0, None), (2, 0, 2)]
    )


def test_empty_table(spark):
    assert join_similar(spark.createDataFrame([], "doc_id long, text string")).collect() == []


@pytest.mark.parametrize("percent", [80, 90])
def test_sets_at_the_limit_share_a_digest(percent):
    r = np.random.default_rng(3)
    none = np.array([], np.uint64)
    for size in [*range(5, 60), 200, 1000, 5000] * 3:
        union = np.unique(r.integers(0, 1 << 63, size, np.uint64))
        apart = len(union) * (100 - percent) // 100
        cut = r.integers(0, apart + 1)
        drop = r.permutation(len(union))
        a, b = np.delete(union, drop[:cut]), np.delete(union, drop[cut:apart])
        if apart:
            assert np.intersect1d(cell_digests(a, percent, none), cell_digests(b, percent, none)).size


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(200)] + [(500, 400), (400, 400), (450, 500)]
    got = dict(connected_components(spark.createDataFrame(edges, "x long, y long")).collect())
    assert got == {**{i: 0 for i in range(201)}, 400: 400, 500: 400, 450: 400}


def test_one_of_each_group_stays(spark):
    """doc_id 7 stands for three texts, of which one is unique."""
    rows = [(3, "a b c d e f g", 1), (7, "a b c d e f g", 2), (7, "x y z", 3), (7, "A b c d e f g", 4), (None, "x y z", 5)]
    rows += [(None, "only here", 6), (None, "only here", 6), (8, "twice", 7), (8, "twice", 7), (1, None, 8), (1, None, 8), (2, " ", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component long")
    got = sorted(r.component for r in keep_one_of_similar(docs).collect())
    assert got == [1, 3, 6, 7, 8, 8, 9]
    assert keep_one_of_similar(docs.limit(0)).collect() == []


def test_quoted_passages_are_counted_in_all_documents(spark):
    """A passage in 12 of 12,000 documents just counts as quoted; one in 11 doesn't."""
    quoted, less = "as the old saying goes", "so they say around here"
    text = lambda i: quoted if i % 1000 == 7 else less if i % 1000 == 8 and i > 1000 else f"{i} {i + 1} {i + 2}"
    docs = spark.createDataFrame([(i, text(i)) for i in range(12_000)], "doc_id long, text string")
    assert quoted_slots(docs, 3).tolist() == sorted(_slots(shingle_set(quoted, 3)).tolist())
