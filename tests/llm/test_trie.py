"""The prefix trie of conversations against a plain one.  The turns are made up for the test."""

import hashlib
import random
from collections import defaultdict

import pytest

from keyword_pulse.llm import trie


def plain(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, ends, children, totals = defaultdict(list), defaultdict(list), defaultdict(list), {}
    for conv_id, turns in conversations.items():
        ends[tuple(turns)].append(conv_id)
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    for node in sorted(members, key=len, reverse=True):
        below = [totals[c] for c in children[node]]
        saved = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        totals[node] = sum(b[0] for b in below) or 1, saved + sum(b[1] for b in below)
    return sorted(((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children[node]), *totals[node],
                    hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()) for node, ids in members.items()), key=str)


@pytest.mark.parametrize("shards", [trie.SHARDS, (2, 9, 1 << 60)])
def test_equals_a_plain_trie(spark, monkeypatch, shards):
    monkeypatch.setattr(trie, "SHARDS", shards)
    rng = random.Random(14)
    conversations = {i * 7 - 20: [(rng.choice(["user", "assistant", ""]), rng.choice(["", "a", "ab", "é"])) for _ in range(rng.randint(0, 6))] for i in range(60)}
    conversations |= {1000 + i: [("user", "hot")] * 3 for i in range(30)} | {2000: [("user", "x")] * 300}
    rows = [(c, None if not t else t, role or None, text or None, 1) for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    table = spark.createDataFrame([*rows, (None, 0, "user", "nobody's", 1)], "conv_id long, turn long, role string, text string, depth int")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    assert sorted(map(tuple, trie.prefix_trie(table.repartition(5), ids).collect()), key=str) == plain(conversations)


def test_no_conversations(spark):
    assert trie.prefix_trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_queue_spills_and_keeps_the_order():
    rng = random.Random(15)
    queue = trie.SpillingQueue(3, limit=10)
    rows = [(rng.randint(0, 30), rng.randint(0, 3), i) for i in range(500)]
    for row in rows:
        queue.push(row)
    taken = [r for key in sorted({r[:2] for r in rows}) for r in sorted(queue.pop_all(key))]
    assert taken == sorted(rows)
