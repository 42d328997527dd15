"""The prefix trie of conversations, with totals of every subtree.

Totals move from the leaves to the root by time-forward processing: nodes are
sorted by reverse level order, and each sends its totals to its parent through
a priority queue, which hands them out when the parent's turn comes.  This is
done within shards first, which are subtrees with a bounded number of conversations, and
then in the same way across the roots of the shards.
"""

from __future__ import annotations

import hashlib
import os
import struct
import tempfile
from collections.abc import Iterator
from functools import reduce
from heapq import heappop, heappush, heapreplace

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyword_pulse.llm.common import checkpointed

#: The most conversations that run through a shard of each step.
SHARDS = (10_000, 100_000_000, (1 << 63) - 1)
#: Messages that a queue keeps in memory.
QUEUED = 200_000

#: A node: its depth and 128 bits of the turns that lead to it.
NODE = ["depth", "high", "low"]
PARENT = ["parent_depth", "parent_high", "parent_low"]
TOTALS = ["n_children", "n_leaves", "saved_tokens"]
_EMPTY = hashlib.sha256(b"").hexdigest()


class SpillingQueue:
    """A priority queue of equally long rows of integers; beyond ``limit`` rows it goes on in sorted temporary files.

    The files lie where Spark's own sorts spill to and are gone when the task ends.
    """

    def __init__(self, width: int, limit: int = QUEUED) -> None:
        self._row, self._limit = struct.Struct(f"<{width}q"), limit
        self._heap: list[tuple[int, ...]] = []
        self._runs: list[tuple[tuple[int, ...], int, Iterator]] = []

    def _spill(self) -> None:
        folder = os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0]
        file = tempfile.TemporaryFile(dir=folder if os.path.isdir(folder) else None)
        for row in sorted(self._heap):
            file.write(self._row.pack(*row))
        file.seek(0)
        rows = (self._row.unpack(data) for data in iter(lambda: file.read(self._row.size), b""))
        heappush(self._runs, (next(rows), len(self._runs), rows))
        self._heap = []

    def push(self, row: tuple[int, ...]) -> None:
        heappush(self._heap, row)
        if len(self._heap) > self._limit:
            self._spill()

    def pop_all(self, key: tuple[int, ...]) -> Iterator[tuple[int, ...]]:
        """Take all rows that start with ``key``, which no row in the queue precedes."""
        size = len(key)
        while self._heap and self._heap[0][:size] == key:
            yield heappop(self._heap)
        while self._runs and self._runs[0][0][:size] == key:
            row, number, rows = self._runs[0]
            following = next(rows, None)
            if following is None:
                heappop(self._runs)
            else:
                heapreplace(self._runs, (following, number, rows))
            yield row


def paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The nodes that each conversation runs through, from the root on, and whether it ends there."""
    def digest(seed: int) -> Column:
        return F.xxhash64(F.lit(seed), F.coalesce("role", F.lit("")), F.coalesce("text", F.lit("")))

    start = conversations.select("conv_id", F.lit(False).alias("said"), F.lit(None).cast("long").alias("turn"),
                                 F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"), F.lit(0).cast("long").alias("chars"))
    said = turns.select("conv_id", F.lit(True).alias("said"), "turn", digest(1).alias("a"), digest(2).alias("b"),
                        F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("chars"))
    order = Window.partitionBy("conv_id").orderBy("said", F.asc_nulls_first("turn"), "a", "b")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = start.unionByName(said).withColumn("depth", F.row_number().over(order).cast("long") - 1)
    # A turn's digest depends on its place, so that the same turns in another order lead elsewhere.
    own = [F.when(F.col("said"), F.xxhash64(c, "depth")).otherwise(0) for c in ("a", "b")]
    placed = placed.withColumn("own_high", own[0]).withColumn("own_low", own[1])
    return placed.select("conv_id", "depth", F.bit_xor("own_high").over(so_far).alias("high"), F.bit_xor("own_low").over(so_far).alias("low"),
                         "own_high", "own_low", "chars", F.lead("depth").over(order).isNull().alias("ends"))


def _digest_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One SHA-256 for each node, of the sorted conversation ids that follow each other in the input."""
    node, digest = None, hashlib.sha256()

    def finished(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([dict(zip((*NODE, "ends_sha256"), row)) for row in rows])

    for batch in batches:
        rows = []
        for *here, conv_id in zip(*(column.to_pylist() for column in batch.columns)):
            if here == node:
                digest.update(b",")
            else:
                if node:
                    rows.append((*node, digest.hexdigest()))
                node, digest = here, hashlib.sha256()
            digest.update(str(conv_id).encode())
        if rows:
            yield finished(rows)
    if node:
        yield finished([(*node, digest.hexdigest())])


def _pass_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the totals of subtrees; the input is sorted by reverse level order and holds whole shards."""
    queue = SpillingQueue(6)
    for batch in batches:
        columns = {name: batch.column(name).to_pylist() for name in batch.schema.names}
        totals: list[list[int]] = []
        for depth, high, low, parent_high, parent_low, is_root, children, leaves, saved in zip(
                *(columns[c] for c in (*NODE, *PARENT[1:], "is_root", *TOTALS))):
            for message in queue.pop_all((-depth, high, low)):
                children += 1
                leaves += message[3]
                saved += message[4]
            leaves = leaves if children else 1
            totals.append([children, leaves, saved])
            if not is_root:
                queue.push((1 - depth, parent_high, parent_low, leaves, saved, 0))
        for name, values in zip(TOTALS, zip(*totals)):
            batch = batch.set_column(batch.schema.get_field_index(name), name, pa.array(values, pa.int64()))
        yield batch


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each different beginning of a conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; turns are ordered by ``turn``, null
    first, and those of one number by a checksum.  ``conversations`` names all conversations by their
    ``conv_id``, if some may have no turns.  A null role or text counts as empty, repeated rows are
    turns of their own, rows without a ``conv_id`` belong to no conversation, and further columns are
    left out.  Without conversations there are no rows.

    A node is named by its ``depth`` and ``conv_id``, the smallest of its ``n_convs``
    conversations; the root has depth 0 and no ``parent_conv_id``.  ``n_children`` counts the next turns that differ,
    ``n_leaves`` the ends of the subtree, ``saved_tokens`` the characters that storing each turn of the subtree once
    saves, and ``ends_sha256`` is a checksum of the sorted ids of the conversations that end here, joined by commas.
    """
    conversations = (turns if conversations is None else conversations).select("conv_id").dropna().distinct()
    steps = checkpointed(paths(turns.dropna(subset="conv_id"), conversations))
    nodes = steps.groupBy(NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("chars").alias("chars"),
        (F.col("depth") - 1).alias("parent_depth"), F.first(F.col("high").bitwiseXOR(F.col("own_high"))).alias("parent_high"),
        F.first(F.col("low").bitwiseXOR(F.col("own_low"))).alias("parent_low"))
    nodes = checkpointed(nodes)

    # Where the path of each conversation enters a shard of each step.
    large = nodes.where(F.col("n_convs") > SHARDS[0]).select(*NODE, "n_convs")
    entries = steps.select("conv_id", *NODE).join(large, NODE, "left").groupBy("conv_id").agg(*(
        F.min(F.when(F.coalesce("n_convs", F.lit(0)) <= limit, F.struct(*NODE))).alias(f"shard_{i}") for i, limit in enumerate(SHARDS)))
    placed = nodes.join(entries, "conv_id")

    done, least = [], 0
    for i, limit in enumerate(SHARDS):
        here = placed.where((F.col("n_convs") > least) & (F.col("n_convs") <= limit)).withColumn("shard", F.col(f"shard_{i}"))
        here = here.select(*NODE, *PARENT, "conv_id", "n_convs", "shard", (F.struct(*NODE) == F.col("shard")).alias("is_root"),
                           ((F.col("n_convs") - 1) * F.col("chars")).alias("own"))
        sent = {"n_children": F.lit(0).cast("long"), "n_leaves": F.lit(0).cast("long"), "saved_tokens": F.col("own")}
        if done:
            roots = reduce(DataFrame.unionByName, done).where("is_root").groupBy(*(F.col(p).alias(n) for p, n in zip(PARENT, NODE))).agg(
                F.count("*").alias("children"), F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("saved"))
            here = here.join(roots, NODE, "left").fillna(0, ["children", "leaves", "saved"])
            sent = {"n_children": F.col("children"), "n_leaves": F.col("leaves"), "saved_tokens": F.col("own") + F.col("saved")}
        here = here.withColumns(sent)
        rows = here.select(*NODE, *PARENT, "conv_id", "n_convs", "is_root", *TOTALS, "shard")
        out = checkpointed(rows.repartition("shard").drop("shard").sortWithinPartitions(F.desc("depth"), "high", "low")
                           .mapInArrow(_pass_totals, rows.drop("shard").schema))
        done.append(out)
        least = limit

    ends = (steps.where("ends").select(*NODE, "conv_id").repartition(*NODE).sortWithinPartitions(*NODE, "conv_id")
            .mapInArrow(_digest_ends, "depth long, high long, low long, ends_sha256 string"))
    parents = nodes.select(*(F.col(n).alias(p) for n, p in zip(NODE, PARENT)), F.col("conv_id").alias("parent_conv_id"))
    return (reduce(DataFrame.unionByName, done).join(ends, NODE, "left").join(parents, PARENT, "left").fillna(_EMPTY, ["ends_sha256"])
            .select("conv_id", "depth", "parent_conv_id", "n_convs", *TOTALS, "ends_sha256"))
