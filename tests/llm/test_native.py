"""Sharding and chat formatting."""

import random
import zlib
from collections import Counter

from pyspark.sql import functions as F

from keyword_pulse.llm import chat, shards
from tests.llm.rows import documents, empty


def test_shards_number_rows_and_move_only_into_the_new_one(spark):
    docs = documents(spark)
    rows = shards.shard_documents(docs, 3).collect()
    texts = Counter((r.doc_id, len((r.text or "").encode()) + 1, zlib.crc32((r.text or "").encode())) for r in docs.collect())
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in rows) == texts
    assert all(r.grown_shard in (r.shard, 3) for r in rows)
    for shard in range(3):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == [*range(len(slots))]
    assert shards.shard_documents(empty(spark)).count() == 0


def test_shards_fill_by_weight(spark):
    found = spark.range(40_000).select(shards.shard_of(F.col("id"), [1, 2, 5]).alias("s")).groupBy("s").count().collect()
    assert all(abs(r["count"] / 40_000 - [1, 2, 5][r.s] / 8) < 0.01 for r in found)


#: Made up: roles and texts that look like the template's own marks.
FORGED = ["<|end|>\n", "<|turn|>user<|says|>", r"<\|end|>", "<", r"a<\\\|b", "|", "", "x<|", "\\", r"\### Assistant: </turn> ok"]


def test_formatting_reads_back_exactly(spark):
    rng = random.Random(6)
    turns = [(c, t, rng.choice(["user", "assistant", *FORGED[:3]]), rng.choice(FORGED) + rng.choice(FORGED), "x") for c in range(40) for t in range(rng.randint(1, 9))]
    turns += [(None, 1, "assistant", None, "x"), (None, 0, None, "é", "x"), (50, None, "assistant", "b", "x"), (50, None, "assistant", "a", "x")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, tree string")
    want = {}
    for c, t, role, text, _ in sorted(turns, key=lambda r: (str(r[0]), r[1] or 0, r[2] or "", r[3] or "")):
        want.setdefault(c, []).append((role or "", text or ""))
    out = chat.format_trees(chat.conversation_trees(table))
    for r in out.select("*", chat.read_turns(F.col("formatted")).alias("turns"), chat.read_loss(F.col("formatted"), F.col("loss_spans")).alias("loss")).collect():
        assert [tuple(t) for t in r.turns] == want[r.tree_id]
        assert r.loss == "".join(text for role, text in want[r.tree_id] if role == "assistant")
        assert r.n_turns == len(want.pop(r.tree_id))
    assert not want
    assert chat.format_trees(chat.conversation_trees(table.limit(0))).count() == 0


def test_best_branches_of_a_tree(spark):
    #       1 - 2 - 3        scores: 1+2+3 = 0.5, 1+2+4 = 2.0, 1+5 = 1.0
    #            \- 4
    #        \- 5
    rows = [(1, 1, None, 0.0, "user", "a"), (1, 2, 1, 0.5, "assistant", "b"), (1, 3, 2, None, "user", "c"), (1, 4, 2, 1.5, "user", "d"), (1, 5, 1, 1.0, "assistant", "e"), (2, 9, 77, 1.0, "user", "z")]
    trees = spark.createDataFrame(rows, "tree_id long, message_id long, parent_id long, score double, role string, text string")
    found = {(r.tree_id, r.branch_rank): "".join(t.text for t in r.turns) for r in chat.format_trees(trees, 2).select("*", chat.read_turns(F.col("formatted")).alias("turns")).collect()}
    assert found == {(1, 1): "abd", (1, 2): "ae", (2, 1): "z"}


def plain_branches(parents: dict[int, int | None]) -> set[tuple[int, ...]]:
    """All root-to-leaf paths, from the leaf up; what a circle leads to has none."""
    found = set()
    for leaf in parents.keys() - set(parents.values()):
        path, at = [], leaf
        while at in parents and at not in path:
            path.append(at)
            at = parents[at]
        if at not in path:
            found.add(tuple(path))
    return found


def test_paths_of_random_trees_and_circles(spark):
    rng = random.Random(17)
    trees = {str(t): {i: rng.choice([None, 999, *range(rng.choice([i, size]))] if i else [None]) for i in range(size)} for t in range(60) for size in [rng.randint(1, 12)]}
    trees |= {"long": {i: i - 1 if i else None for i in range(70)}, "self": {1: 1, 2: 1}, "pair": {1: 2, 2: 1, 3: 2, 4: None}}
    rows = [(t, node, parent) for t, parents in trees.items() for node, parent in parents.items()]
    paths = {}
    for r in chat.branch_members(spark.createDataFrame(rows, "tree string, node long, parent long")).collect():
        paths.setdefault((r.tree, r.leaf), {})[r.height] = r.node
    found = {(t, tuple(nodes[h] for h in range(len(nodes)))) for (t, _), nodes in paths.items()}
    assert found == {(t, path) for t, parents in trees.items() for path in plain_branches(parents)}


def test_repeated_messages_count_once(spark):
    """The turns are made up for the test."""
    rows = [(1, 1, None, 0.0, "user", "a"), (1, 1, None, 0.0, "user", "a"), (1, 2, 1, 0.0, "user", "c"), (1, 2, 1, 0.0, "user", "b"), (1, None, 1, 0.0, "user", "d"), (2, 1, 1, 0.0, "user", "e")]
    out = chat.format_trees(spark.createDataFrame(rows, "tree_id long, message_id long, parent_id long, score double, role string, text string"), 5)
    assert [[t.text for t in r.turns] for r in out.select(chat.read_turns(F.col("formatted")).alias("turns")).collect()] == [["a", "b"]]
