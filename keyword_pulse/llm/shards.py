"""Weighted rendezvous sharding of records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Parts that a shard's rows are numbered in.  Their counts, one row for each
#: shard and part, are the only data that is broadcast.
PARTS = 1024


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """The shard of a record key among ``len(weights)`` weighted shards.

    Every shard draws an exponential waiting time from the hash of key and
    shard number, divided by its weight; the shortest wins.  A shard added at
    the end takes keys only into itself, and a shard's share of the keys is
    its share of the weights.  The key counts as text, so its column type does not
    matter; a null key has a shard like any other.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("at least one shard, and positive weights, are needed")

    def draw(shard: int, weight: float) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(key.cast("string"), F.lit(shard)), 11)
        return F.struct((-F.ln((bits + 0.5) / float(1 << 53)) / weight).alias("wait"), F.lit(shard).alias("shard"))

    return F.array_min(F.array(*(draw(i, float(w)) for i, w in enumerate(weights))))["shard"]


def number_in_shards(rows: DataFrame, shard: str, order: Sequence[str], slot: str = "slot") -> DataFrame:
    """Number the rows of each shard from 0 without a gap, in a column ``slot``.

    A shard's rows are dealt into ``PARTS`` parts by the hash of the ``order``
    columns, numbered within each part, and moved up by the rows in earlier
    parts, so that no task sees a whole shard.  Rows equal in all ``order``
    columns take any order among themselves.
    """
    part, base = f"{slot}_part", f"{slot}_base"
    dealt = rows.withColumn(part, F.pmod(F.xxhash64(*order), F.lit(PARTS)).cast("int"))
    earlier = Window.partitionBy(shard).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    bases = dealt.groupBy(shard, part).count().select(
        shard, part, F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias(base))
    within = F.row_number().over(Window.partitionBy(shard, part).orderBy(*order)) - 1
    return (dealt.withColumn(slot, within.cast("long")).join(F.broadcast(bases), [shard, part])
            .withColumn(slot, F.col(slot) + F.col(base)).drop(part, base))


def shard_documents(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Put documents into equal shards by their ``doc_id``.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text and 1), ``text_crc32``,
    ``shard``, ``slot`` and ``grown_shard``, the shard with one shard more.
    A null text counts as empty; repeated ids share a shard; no documents
    give no rows; further columns are left out.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        shard_of(F.col("doc_id"), [1.0] * shards).alias("shard"), shard_of(F.col("doc_id"), [1.0] * (shards + 1)).alias("grown_shard"))
    return number_in_shards(rows, "shard", ["doc_id", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", "shard", "slot", "grown_shard")
