"""Fingerprints and shards against plain versions that follow their definitions step by step."""

import math
import random
import struct

import xxhash

from keyword_pulse.llm.fingerprints import BINS, BITS, SHINGLE, Fingerprinter
from keyword_pulse.llm.shards import shard_of
from tests.llm.rows import prose

_ALL = (1 << 64) - 1


def mixed(x: int) -> int:
    x = (x ^ x >> 30) * 0xBF58476D1CE4E5B9 & _ALL
    x = (x ^ x >> 27) * 0x94D049BB133111EB & _ALL
    return x ^ x >> 31


def plain_fingerprint(text: str, ranks) -> str:
    words, lowest = text.split(), {}
    size = min(SHINGLE, len(words))
    for i in range(len(words) - size + 1 if words else 0):
        h = 0
        for word in words[i:i + size]:
            h = (h * 0x9E3779B97F4A7C15 + xxhash.xxh64_intdigest(word)) & _ALL
        h = mixed(h)
        place = h * BINS >> 64
        lowest[place] = min(h, lowest.get(place, h))
    if not lowest:
        return "0" * BINS
    sources = (b if b in lowest else min(lowest, key=lambda other: ranks[b][other]) for b in range(BINS))
    return "".join(f"{lowest[b] % (1 << BITS):x}" for b in sources)


def test_fingerprints_equal_the_plain_version():
    rng, maker = random.Random(3), Fingerprinter()
    for text in ["", " \n", "one", "two words", *(prose(rng, n) for n in (4, 5, 6, 40, 700, 9000)), "same " * 50]:
        assert maker.fingerprint(text) == plain_fingerprint(text, maker._ranks)


def test_shards_have_the_shortest_waiting_time(spark):
    weights, keys = [1.0, 2.5, 0.5, 1.0], [*range(-50, 400), None]

    def wait(key: int, shard: int) -> float:
        h = xxhash.xxh64_intdigest(struct.pack("<i", shard), 42 if key is None else xxhash.xxh64_intdigest(str(key), 42))
        return -math.log(((h >> 11) + 0.5) / (1 << 53)) / weights[shard]

    rows = spark.createDataFrame([(k,) for k in keys], "key long")
    found = {r.key: r.shard for r in rows.select("key", shard_of(rows.key, weights).alias("shard")).collect()}
    assert found == {k: min(range(4), key=lambda s: wait(k, s)) for k in keys}
