"""The conversations here are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from tastemap.llm.prefix_trie import PerfectSlots, build_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def by_hand(conversations):
    """conversations: id to list of (role, text)."""
    members = defaultdict(set)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].add(conv_id)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def below(node):
        yield node
        for child in children[node]:
            yield from below(child)

    result = set()
    for node, ids in members.items():
        tree = list(below(node))
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in tree if n)
        ends = ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        leaves = sum(not children[n] for n in tree)
        result.add((min(ids), len(node), parent, len(ids), len(children[node]), leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return result


@pytest.mark.parametrize("most_members, nodes_in_shard", [(50_000, 250_000), (5, 20), (0, 1)])
def test_equals_a_plain_tree(spark, most_members, nodes_in_shard):
    pick = random.Random(4)
    said = [("user", "hi"), ("user", "é\n"), ("assistant", "hi"), ("", "user"), ("", "")]
    conversations = {i * 977: pick.choices(said, (6, 2, 1, 1, 1), k=pick.randrange(6)) for i in range(200)}
    conversations |= {10**6 + i: [said[0], said[2]] for i in range(60)}
    conversations[5] = [said[0]] * 120
    rows = [
        (i, turn or None, role or None, text or None, "x")
        for i, turns in conversations.items()
        for turn, (role, text) in enumerate(turns)
    ]
    pick.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "hi", "x")], SCHEMA)
    ids = spark.createDataFrame([(i,) for i in [*conversations, None]], "conv_id long")
    got = build_trie(turns, ids, most_members, nodes_in_shard).collect()
    assert len(got) == len(set(map(tuple, got)))
    assert set(map(tuple, got)) == by_hand(conversations)


def test_empty_tables(spark):
    turns = spark.createDataFrame([], SCHEMA)
    assert build_trie(turns).collect() == []
    silent = build_trie(turns, spark.createDataFrame([(3,), (3,)], "conv_id long")).collect()
    assert [tuple(r) for r in silent] == [(3, 0, None, 1, 0, 1, 0, hashlib.sha256(b"3").hexdigest())]


def test_slots_are_perfect_and_know_strangers():
    digests = np.random.default_rng(1).integers(0, 2**63, (10_000, 2)).astype(np.uint64)
    digests[5_000:, 0] = digests[:5_000, 0]
    slots = PerfectSlots(digests[:9_000])
    assert sorted(slots[digests[:9_000]]) == list(range(9_000))
    assert (slots[digests[9_000:]] == -1).all()
    assert (PerfectSlots(digests[:0])[digests] == -1).all()
