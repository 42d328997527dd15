"""Written outputs: keyword values survive, reruns replace, round trips are exact."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from keyword_pulse.functions.keywords import KeywordList
from keyword_pulse.operators.keywords import tag_keyword
from keyword_pulse.plans import outputs, raw_feed
from keyword_pulse.sinks import writers
from tests.conftest import data_root


def test_routes_keep_keyword_values(spark, scratch_dir):
    # Made-up posts whose keywords need care in folder names.
    df = spark.createDataFrame(
        [(1, "big data rocks"), (2, "agent 007"), (3, "a/b test"), (4, "50% off"), (5, "nothing")], "post_id long, text string"
    )
    kws = KeywordList.of(["big data", "007", "a/b", "50%"])
    out = f"{scratch_dir}/routes"
    back = writers.route_by_keyword(tag_keyword(df, kws), out)
    assert sorted((r["post_id"], r["keyword"]) for r in back.collect()) == [(1, "big data"), (2, "007"), (3, "a/b"), (4, "50%")]
    alone = writers.read_route(spark, out, "007", back.schema).collect()
    assert [(r["post_id"], r["keyword"]) for r in alone] == [(2, "007")]


def test_rerun_replaces(spark, tables, scratch_dir):
    first = outputs.rated_posts(spark, tables, f"{scratch_dir}/rated").count()
    second = outputs.rated_posts(spark, tables, f"{scratch_dir}/rated").count()
    assert first == second > 0
    a = raw_feed.ingest_landed_feed(spark, tables, f"{scratch_dir}/ingest").count()
    b = raw_feed.ingest_landed_feed(spark, tables, f"{scratch_dir}/ingest").count()
    assert a == b > 0


def test_json_landing_round_trip_is_exact(spark, scratch_dir):
    tables = os.path.join(data_root(), "odd")
    back = outputs.land_posts_as_json(spark, tables, f"{scratch_dir}/json")
    orig = spark.read.parquet(os.path.join(tables, "feed_posts.parquet")).select("post_id", "created_at", "received_at", "text")
    assert back.exceptAll(orig).count() == 0 and orig.exceptAll(back).count() == 0


def test_rated_posts_partitioned_by_keyword_and_day(spark, tables, scratch_dir):
    out = f"{scratch_dir}/rated"
    outputs.rated_posts(spark, tables, out)
    folders = sorted(os.listdir(out))
    assert "keyword=spark" in folders
    assert any(d.startswith("post_day=") for d in os.listdir(os.path.join(out, "keyword=spark")))


def test_write_report_twice_keeps_one_row_per_keyword(spark, tables, scratch_dir):
    outputs.write_report(spark, tables, f"{scratch_dir}/report")
    back = outputs.write_report(spark, tables, f"{scratch_dir}/report")
    assert back.count() == back.select("keyword").distinct().count() == back.agg(F.countDistinct("keyword")).first()[0]


def test_batch_snapshot_job_writes_texts_snapshots_and_lines(spark, tables, scratch_dir):
    from keyword_pulse.functions.keywords import KeywordList
    from keyword_pulse.plans import histories

    out = f"{scratch_dir}/snapshots"
    snaps = histories.batch_snapshot_job(spark, tables, out)
    posts = spark.read.parquet(os.path.join(tables, "feed_posts.parquet"))
    tagged = tag_keyword(posts.where("received_at IS NOT NULL"), KeywordList.default()).count()
    texts = spark.read.parquet(f"{out}/texts")
    assert texts.select(F.sum(F.size("texts"))).first()[0] == tagged
    lines = spark.read.parquet(f"{out}/lines")
    assert lines.count() == snaps.count()
    bad = lines.join(snaps, ["batch_start", "keyword"]).where(
        F.col("line") != F.format_string("Score of %s: %d", F.col("keyword"), F.col("mentions"))
    )
    assert bad.count() == 0
