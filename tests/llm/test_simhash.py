import random

import xxhash

from keyword_pulse.llm import simhash
from keyword_pulse.llm.common import components
from tests.llm.rows import documents, empty


def slow_simhash(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text).translate({c: " " for c in range(9, 14)}).split(" ")
    words = [w for w in words if w]
    runs = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(nodes, near):
    """The smallest node that each one reaches."""
    low = {n: n for n in nodes}
    while True:
        new = {a: min([low[a], *(low[b] for b in nodes if near(a, b))]) for a in nodes}
        if new == low:
            return low
        low = new


def test_documents_equal_comparing_all_pairs(spark):
    docs = documents(spark)
    texts = [(r.doc_id, r.text or "") for r in docs.collect()]
    prints = {t: slow_simhash(t) for _, t in texts}
    first = {}
    for i, t in texts:
        if i is not None:
            first[prints[t]] = min(i, first.get(prints[t], i))
    low = groups([*first], lambda a, b: (a ^ b).bit_count() <= 2)
    reach = {p: min(first[q] for q in first if low[q] == low[p]) for p in first}
    want = sorted(((i, f"{prints[t]:016x}", reach[prints[t]]) for i, t in texts), key=str)
    assert sorted((tuple(r) for r in simhash.near_duplicates(docs).collect()), key=str) == want
    kept = simhash.keep_first(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted(set(reach.values()))
    assert simhash.near_duplicates(empty(spark)).count() == 0


def test_links_join_all_near_fingerprints(spark):
    rng = random.Random(4)
    values = {0, (1 << 64) - 1, 1 << 63}
    for _ in range(40):
        value = rng.getrandbits(64)
        for _ in range(rng.randint(1, 6)):
            values.add(value)
            value ^= 1 << rng.randrange(64) | 1 << rng.randrange(64) | 1 << rng.randrange(64) * rng.randint(0, 1)
    signed = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    rows = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    found = {r.node: r.component for r in components(simhash.link_fingerprints(rows)).collect()}
    near = groups(signed, lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= 2)
    assert {v: found.get(v, v) for v in signed} == near


def test_components_of_a_chain_and_repeated_edges(spark):
    edges = [(i, i + 1) for i in range(40)] + [(5, 4), (5, 4), (100, 100), (201, 200)]
    found = components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {**dict.fromkeys(range(1, 41), 0), 201: 200}
