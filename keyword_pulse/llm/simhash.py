"""Near-duplicate documents by SimHash, searched with Burkhard-Keller trees."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyword_pulse.llm.common import checkpointed, components, slices, texts

#: Words in a shingle, and differing bits up to which fingerprints link.
SHINGLE, RADIUS = 3, 2


def simhash(batch: list[str], shingle: int = SHINGLE) -> np.ndarray:
    """The 64-bit SimHash of each text.

    Words are runs without ASCII white space, A to Z in lower case.  Every
    shingle, repeats included, votes with the bits of its XXH64 hash (seed 42);
    a bit is set if more than half have it.  A text without words has 0.
    """
    digest, votes, counts = xxhash.xxh64_intdigest, [], []
    for text in batch:
        words = text.encode().lower().split()
        runs = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words] if words else []
        hashes = np.fromiter((digest(b" ".join(run), 42) for run in runs), "<u8")
        counts.append(len(hashes))
        bits = np.zeros(64, np.int64)
        for at in range(0, len(hashes), 65_000):
            bits += np.unpackbits(hashes[at:at + 65_000].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.uint16)
        votes.append(bits)
    above = 2 * np.array(votes, np.int64).reshape(-1, 64) > np.array(counts, np.int64)[:, None]
    return np.packbits(above, axis=1, bitorder="little").view("<u8").ravel()


class BurkhardKellerTree:
    """Integers by Hamming distance: a child hangs at its distance to the parent."""

    def __init__(self) -> None:
        self._root: tuple[int, dict] | None = None

    def add(self, value: int) -> None:
        if self._root is None:
            self._root = (value, {})
            return
        node = self._root
        while apart := (node[0] ^ value).bit_count():
            child = node[1].get(apart)
            if child is None:
                node[1][apart] = (value, {})
                return
            node = child

    def within(self, value: int, radius: int) -> list[int]:
        """All values at most ``radius`` bits away; only edges that can lead to one are followed."""
        found, open_ = [], [self._root] if self._root else []
        while open_:
            held, children = open_.pop()
            apart = (held ^ value).bit_count()
            if apart <= radius:
                found.append(held)
            for at in range(max(1, apart - radius), apart + radius + 1):
                if at in children:
                    open_.append(children[at])
        return found


def _linked(values: list[int], radius: int) -> list[tuple[int, int]]:
    """Links that connect all values that are within ``radius`` of each other, one for each value at most."""
    tree, group = BurkhardKellerTree(), {v: v for v in values}

    def top(v: int) -> int:
        while group[v] != v:
            group[v] = v = group[group[v]]
        return v

    for v in values:
        for near in tree.within(v, radius):
            group[top(near)] = top(v)
        tree.add(v)
    return [(v, t) for v in values if (t := top(v)) != v]


def link_fingerprints(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Pairs ``(a, b)`` that connect all fingerprints within ``radius`` bits of each other.

    ``prints`` has distinct 64-bit integers ``fingerprint``.  They are cut into ``radius`` + 2
    blocks of bits; two that are close agree in two blocks at least.  So each one goes to a shard
    for every pair of blocks, and each shard has a tree of its own that its members are searched in.
    Trees are as large as the data, so they are shuffled with their shard and not broadcast.
    """
    edges = [round(64 * i / (radius + 2)) for i in range(radius + 3)]
    masks = [sum(((1 << edges[i + 1]) - (1 << edges[i])) for i in pair) for pair in combinations(range(radius + 2), 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = prints.select("fingerprint", F.posexplode(F.array(*(F.col("fingerprint").bitwiseAND(F.lit(m)) for m in signed))).alias("mask", "bits"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in chain(batches, [None]):
            table = None if batch is None else np.stack([batch.column(i).to_numpy() for i in range(3)])
            rows = table if rest is None else rest if table is None else np.concatenate([rest, table], axis=1)
            if rows is None or not rows.shape[1]:
                continue
            starts = np.flatnonzero(np.r_[True, (rows[:2, 1:] != rows[:2, :-1]).any(axis=0), True])
            if batch is not None:  # the last shard may go on in the next batch
                rest, starts = rows[:, starts[-2]:], starts[:-1]
            pairs = [p for i in np.flatnonzero(np.diff(starts) > 1)
                     for p in _linked((rows[2, starts[i]:starts[i + 1]]).view(np.uint64).tolist(), radius)]
            if pairs:
                both = np.array(pairs, np.uint64).view(np.int64)
                yield pa.record_batch([pa.array(both[:, 0]), pa.array(both[:, 1])], ["a", "b"])

    sharded = keys.repartition("mask", "bits").sortWithinPartitions("mask", "bits")
    return sharded.select(F.col("mask").cast("long"), "bits", "fingerprint").mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """Groups of documents linked by fingerprints that differ in ``radius`` bits at most.

    Returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest ``doc_id`` that links lead to.  Equal fingerprints are
    reduced to one before the search, so copies cost nothing.  A null text counts as
    empty, and all texts without words link; repeated rows stay; a null id
    never names a component unless no other id is there; no documents give no rows;
    further columns are left out.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            made = simhash(texts(batch.column("text")), shingle)
            yield pa.record_batch([batch.column("doc_id"), pa.array(made.view(np.int64))], ["doc_id", "fingerprint"])

    made = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fingerprint long")
    made = checkpointed(made)
    prints = made.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    first = prints.where("first_id is not null")
    links = (link_fingerprints(first.select("fingerprint"), radius)
             .join(first.select(F.col("fingerprint").alias("a"), F.col("first_id").alias("first_a")), "a")
             .join(first.select(F.col("fingerprint").alias("b"), F.col("first_id").alias("first_b")), "b")
             .select(F.col("first_a").alias("a"), F.col("first_b").alias("b")))
    groups = prints.join(components(links), F.col("first_id") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "first_id").alias("component_id"))
    return made.join(groups, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def keep_first(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """One document of each group of near duplicates: that with the smallest ``doc_id``.

    All columns stay.  Of rows that share the smallest id, one stays.  Rows
    without an id all stay, as nothing tells them apart.
    """
    known = docs.where("doc_id is not null")
    heads = near_duplicates(known, shingle, radius).where("doc_id = component_id").select("doc_id").distinct()
    return (known.join(heads, "doc_id", "left_semi").dropDuplicates(["doc_id"])
            .unionByName(docs.where("doc_id is null")))
