"""Helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyword_pulse.session import checkpoint_root

#: Bytes of text that one Python step works on, whatever the Arrow batch holds.
SLICE_BYTES = 4 << 20


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the cluster's shared checkpoint folder, its lineage cut."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def corpus_bytes(docs: DataFrame, column: str = "text") -> int:
    """UTF-8 bytes of a text column over all rows."""
    return docs.agg(F.sum(F.octet_length(column))).first()[0] or 0


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``limit`` bytes of ``column``, one row at least."""
    for batch in batches:
        at, size = 0, 0
        lengths = pc.binary_length(batch.column(column)).fill_null(0).to_pylist()
        for row, length in enumerate(lengths):
            if size and size + length > limit:
                yield batch.slice(at, row - at)
                at, size = row, 0
            size += length
        if at < len(lengths):
            yield batch.slice(at)


def texts(column: pa.Array) -> list[str]:
    """The strings of a column, null as the empty text."""
    return [t or "" for t in column.to_pylist()]


def components(edges: DataFrame) -> DataFrame:
    """Connected components of a graph given by its edges ``(a, b)``.

    Returns ``(node, component)`` for every node that reaches a smaller one;
    ``component`` is the smallest.  Large-star and
    small-star steps take turns until the edges are stars around the smallest
    nodes, which takes a logarithmic number of turns.  Each turn shuffles edges only, is
    written to the checkpoint folder, and gathers nothing.
    """
    links = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    links, before = checkpointed(links), None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = checkpointed(small.unionByName(low.withColumnRenamed("low", "b")).distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
