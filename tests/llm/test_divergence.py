"""Source divergence against its SQL."""

import os
import random

import duckdb
from pyspark.sql import functions as F

from keyword_pulse.llm import divergence, queries
from tests.conftest import data_root
from tests.llm.rows import documents, empty


def test_equals_sql_on_documents(spark):
    folder = os.path.join(data_root(), "sf0.001")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{folder}/documents.parquet'")
    want = con.execute(queries.SOURCE_DIVERGENCE_SQL).fetchall()
    assert sorted(map(tuple, queries.source_divergence(spark, folder).collect())) == sorted(want)


def test_equals_sql_on_odd_rows(spark):
    """Null languages and sources, terms with capitals beyond ASCII, a source without terms, and clashing columns."""
    rng = random.Random(11)
    rows = [(i, " ".join(rng.choices(["Été", "été", "sol", "SOL", "a1b", "名前", "x-y", "zz"], [9, 5, 7, 3, 2, 2, 1, 1], k=rng.randint(0, 300))),
             rng.choice(["fr", None, ""]), rng.choice(["a", "b", None, "c"]), 1, "n") for i in range(400)]
    rows += [(900, None, "fr", "mute", 1, "n"), (901, "sol", "lone", "only", 1, "n")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n int, term string")
    con = duckdb.connect()
    con.register("documents", docs.toPandas())
    want = con.execute(queries.SOURCE_DIVERGENCE_SQL).fetchall()
    found = sorted(map(tuple, divergence.source_divergence(docs).collect()))
    assert found == sorted(want) and any(r[1:4] == ("mute", "pair", "a") for r in found)


def test_few_or_no_documents(spark):
    few = divergence.source_divergence(documents(spark).withColumn("source", F.col("bucket")))
    assert few.where("part = 'pair'").count() == 0
    assert divergence.source_divergence(empty(spark).withColumn("source", F.lit("s"))).count() == 0
