"""The corpus operators over the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyword_pulse.llm import bpe, divergence, packing, pages, repeats, secrets, shards, simhash, toxicity

#: The score from which a text counts as toxic.
TOXIC = 0.3


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _read(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{table}.parquet")


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 50 bytes that an earlier one has."""
    cut = repeats.remove_repeats(_read(spark, tables_dir, "documents"))
    gone = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    return cut.select("doc_id", (F.octet_length("kept") + gone).cast("long").alias("n_bytes"), gone.alias("n_removed"),
                      F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checksums of every document's token ids and of the text that they decode to."""
    made = bpe.encode_documents(_read(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return made.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                       F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in eight shards, and its shard among nine."""
    return shards.shard_documents(_read(spark, tables_dir, "documents"), 8).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SimHash of every document and the group of near duplicates that it is in."""
    return simhash.near_duplicates(_read(spark, tables_dir, "documents"))


def extract_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return pages.extract_main_text(_read(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document; a quarter of the labels is held out of learning."""
    docs = _read(spark, tables_dir, "documents")
    weights = toxicity.learn(docs, toxicity.marks(docs, _read(spark, tables_dir, "labels")))
    return docs.select("doc_id", toxicity.toxic_score(F.col("text"), weights).alias("score")).select(
        "doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every piece of a document in training sequences of 4096 tokens."""
    docs = _read(spark, tables_dir, "documents")
    pieces = packing.token_pieces(docs, tokenizer_file("word_bpe_49k.json"), end_id=2)
    rows = pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return packing.pack(rows, packing.group_count(docs)).select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


#: What source_divergence returns for the documents, in DuckDB.
SOURCE_DIVERGENCE_SQL = r"""
WITH d AS (SELECT doc_id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
                  translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text FROM documents),
t AS (SELECT doc_id, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM d),
kept AS (SELECT lang, term, count(*) AS total FROM t GROUP BY lang, term HAVING count(DISTINCT doc_id) >= 30),
groups AS (SELECT DISTINCT lang, source FROM d),
c AS (SELECT g.lang, g.source, k.term, k.total, coalesce(n.n, 0) AS n
      FROM groups g JOIN kept k USING (lang) LEFT JOIN (SELECT lang, source, term, count(*) AS n FROM t GROUP BY ALL) n USING (lang, source, term)),
p AS (SELECT *, 1 + (1000000000 * (n::HUGEINT + 5)) // (sum(n) OVER g + 5 * count(*) OVER g)::HUGEINT AS p,
             1 + (1000000000 * (total::HUGEINT + 5)) // (sum(total) OVER g + 5 * count(*) OVER g)::HUGEINT AS q
      FROM c WINDOW g AS (PARTITION BY lang, source)),
apart AS (SELECT a.lang, a.source, b.source AS item, sum(abs(a.p - b.p)) AS value FROM p a JOIN p b USING (lang, term) WHERE a.source <> b.source GROUP BY ALL),
parts AS (SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(x.value, 0)::BIGINT AS value
          FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source LEFT JOIN apart x ON x.lang = a.lang AND x.source = a.source AND x.item = b.source
          UNION ALL SELECT lang, source, 'term', term, (p - q)::BIGINT FROM p WHERE n > 0 AND p > q),
ranked AS (SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INTEGER AS rank FROM parts)
SELECT * FROM ranked WHERE part = 'pair' OR rank <= 50
"""


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language are apart in their words, and the words typical of each."""
    return divergence.source_divergence(_read(spark, tables_dir, "documents"))


def scan_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The places of passwords, access keys and other secrets in every document."""
    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    base = F.filter("spans", lambda s: s["kind"].isin("assign", "access", "hex"))
    return secrets.find_secrets(_read(spark, tables_dir, "documents")).select(
        "doc_id", *(of(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        F.sha2(joined(base).cast("binary"), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
