"""From raw documents to packed training sequences.

Each stage reads what the one before it kept.  All but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyword_pulse.llm import packing, repeats, simhash, toxicity
from keyword_pulse.llm.queries import TOXIC, tokenizer_file
from keyword_pulse.session import work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose toxicity score is below 0.3; the classifier learns from the labels of the same documents.

    Null and empty texts stay, as do all documents if none is labelled toxic; repeated rows are scored alike.
    """
    weights = toxicity.learn(docs, toxicity.marks(docs, spark.read.parquet(f"{tables_dir}/labels.parquet")))
    return docs.where(toxicity.toxic_score(F.col("text"), weights) < TOXIC)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The first document of each group whose SimHashes differ in two bits at most.

    Null, empty and blank texts are one group; copies are too.  The smallest ``doc_id`` stays.
    """
    return simhash.keep_first(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages of 50 bytes and more that an earlier one has.

    A null text becomes empty, and so does one that only repeats others; no document goes.
    """
    return repeats.without_repeats(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of all documents, cut and placed in sequences of 4096.

    An empty document is its end mark alone; no documents give no sequences.
    """
    return packing.pack(packing.token_pieces(docs, tokenizer_file("word_bpe_49k.json"), end_id=2), packing.group_count(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeats),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder; each result is written to the shared work folder."""
    out = spark.read.parquet(f"{tables_dir}/documents.parquet")
    folder = work_dir(spark, "corpus_pipeline", fresh=True)
    for name, stage in STAGES:
        stage(spark, out, tables_dir).write.parquet(f"{folder}/{name}")
        out = spark.read.parquet(f"{folder}/{name}")
    return out
