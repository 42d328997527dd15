"""The corpus pipeline on small tables.  The insults are made-up words."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.rows import prose

SCHEMA = "doc_id long, text string, lang string, kept string, removed long, _block string"


def write_tables(spark, folder: str, rows: list[tuple]) -> None:
    docs = spark.createDataFrame([(i, text, "en", "k", 1, None) for i, text in rows], SCHEMA)
    docs.write.parquet(f"{folder}/documents.parquet")
    docs.select("doc_id", F.coalesce(F.col("text").contains("grobnik"), F.lit(False)).cast("int").alias("toxic")).write.parquet(f"{folder}/labels.parquet")


def test_stages_keep_clean_documents_and_their_columns(spark, scratch_dir):
    rng = random.Random(18)
    passage = prose(rng, 40)
    clean = {i: prose(rng, 80) for i in range(200)} | {200: None, 201: "", 202: "one", 203: f"{prose(rng, 60)} {passage} {prose(rng, 60)}", 204: f"{prose(rng, 60)} {passage} {prose(rng, 60)}"}
    toxic = {300 + i: f"{prose(rng, 60)} grobnik grobniks" for i in range(100)}
    copies = {500: clean[7], 501: clean[7], 502: ""}
    write_tables(spark, scratch_dir, [*clean.items(), *toxic.items(), *copies.items()])
    stages = dict(corpus_pipeline.STAGES)
    docs = spark.read.parquet(f"{scratch_dir}/documents.parquet")

    docs = stages["toxicity"](spark, docs, scratch_dir)
    assert {r.doc_id for r in docs.collect()} == clean.keys() | copies.keys()
    docs = stages["near_duplicates"](spark, docs, scratch_dir)
    left = {r.doc_id: r.text for r in docs.collect()}
    assert left == {i: t for i, t in clean.items() if i != 201}
    docs = stages["repeated_passages"](spark, docs, scratch_dir)
    assert docs.columns == SCHEMA.replace(" long", "").replace(" string", "").split(", ")
    cut = {r.doc_id: r for r in docs.collect()}
    assert cut.keys() == left.keys() and passage in cut[203].text and passage not in cut[204].text
    assert {i for i, r in cut.items() if r.text != (left[i] or "")} == {204} and (cut[5].kept, cut[5].removed, cut[5]._block) == ("k", 1, None)

    packed = corpus_pipeline.run(spark, scratch_dir)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == left.keys()


def test_no_documents(spark, scratch_dir):
    write_tables(spark, scratch_dir, [])
    assert corpus_pipeline.run(spark, scratch_dir).count() == 0
