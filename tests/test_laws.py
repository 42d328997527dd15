"""Laws that tie the jobs together, and brute-force checks of running totals."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from keyword_pulse.functions.keywords import KeywordList
from keyword_pulse.functions.lexicon import sentiment
from keyword_pulse.functions.text import lowered
from keyword_pulse.operators import aggregates as agg
from keyword_pulse.operators import labels, running
from keyword_pulse.operators.keywords import tag_keyword
from keyword_pulse.plans import feed_reports, histories
from keyword_pulse.plans import labels as label_jobs
from tests.conftest import data_root

KW = KeywordList.default()


def _feed(spark, size="odd"):
    return spark.read.parquet(os.path.join(data_root(), size, "feed_posts.parquet"))


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_running_counts_equal_plain_window(spark):
    posts = _feed(spark)
    got = running.running_counts(posts, KW)
    w = Window.partitionBy("keyword").orderBy("received_at", "post_id").rowsBetween(Window.unboundedPreceding, 0)
    want = tag_keyword(posts.select("post_id", "received_at", "text"), KW).select(
        "post_id", "received_at", "keyword", F.count(F.lit(1)).over(w).alias("mentions")
    )
    assert _rows(got) == _rows(want)


def test_running_counts_on_one_hot_key_with_ties(spark):
    # Made-up skewed feed: every post is about one keyword, many share a time.
    rows = [(i % 50, f"2026-03-01 00:{(i // 60) % 60:02d}:{i % 60:02d}", "spark " * (i % 3)) for i in range(3000)]
    posts = spark.createDataFrame(rows, "post_id long, received_at string, text string").withColumn(
        "received_at", F.to_timestamp("received_at")
    )
    got = running.running_counts(posts.where(F.col("text") != ""), KW, bucket="1 minute")
    nums = sorted(r["mentions"] for r in got.collect())
    assert nums == list(range(1, len(nums) + 1))


def test_running_rating_last_row_equals_rating(spark):
    posts = _feed(spark)
    last = running.running_rating(posts, KW).groupBy("keyword").agg(F.max("positive").alias("p"), F.max("negative").alias("n"))
    rating = agg.keyword_rating(posts, KW)
    joined = rating.join(last, "keyword")
    assert joined.where((F.col("p") != F.col("positive")) | (F.col("n") != F.col("negative"))).count() == 0


def test_report_is_additive(spark):
    posts = _feed(spark)
    a, b = posts.where(F.col("post_id") % 2 == 0), posts.where(F.col("post_id") % 2 == 1)
    parts = agg.keyword_report(a, KW).unionByName(agg.keyword_report(b, KW)).groupBy("keyword").agg(
        F.sum("mentions").alias("mentions"), F.sum("positive").alias("positive"), F.sum("negative").alias("negative")
    )
    whole = agg.keyword_report(posts, KW).select("keyword", "mentions", "positive", "negative")
    assert _rows(parts) == _rows(whole)
    assert whole.where(F.col("positive") + F.col("negative") > F.col("mentions")).count() == 0


def test_cumulative_and_snapshots_never_fall(spark):
    posts = _feed(spark)
    for df, t in ((running.cumulative_counts(posts, KW), "window_start"), (running.batch_snapshots(posts, KW), "batch_start")):
        w = Window.partitionBy("keyword").orderBy(t)
        assert df.withColumn("prev", F.lag("mentions").over(w)).where(F.col("prev") > F.col("mentions")).count() == 0
    last = running.cumulative_counts(posts, KW).groupBy("keyword").agg(F.max("mentions").alias("m"))
    counts = agg.keyword_counts(posts.where(F.col("created_at").isNotNull()), KW).where("mentions > 0")
    assert _rows(last) == _rows(counts)


def test_sampled_estimate_within_ten_percent(spark):
    tables = os.path.join(data_root(), "sf0.1")
    est = {r["keyword"]: r["est_mentions"] for r in feed_reports.sampled_keyword_estimate(spark, tables).collect()}
    for r in feed_reports.keyword_counts(spark, tables).collect():
        if r["mentions"] >= 10_000:
            assert abs(est[r["keyword"]] - r["mentions"]) <= 0.1 * r["mentions"]


def test_confusion_table_counts_posts_once(spark, tables):
    table = label_jobs.lexicon_vs_labels(spark, tables).collect()
    assert len(table) == 9
    posts = spark.read.parquet(os.path.join(tables, "feed_posts.parquet"))
    judged = spark.read.parquet(os.path.join(tables, "post_labels.parquet"))
    assert sum(r["posts"] for r in table) == labels.labelled_posts(posts, judged).count()


def test_learned_classifier_beats_lexicon_on_held_out(spark, tables):
    posts = spark.read.parquet(os.path.join(tables, "feed_posts.parquet")).select("post_id", "text")
    judged = spark.read.parquet(os.path.join(tables, "post_labels.parquet"))
    pred = labels.learned_sentiment(posts, judged)
    assert pred.count() == pred.select("post_id").distinct().count() == posts.where("text IS NOT NULL").select("post_id").distinct().count()
    held = labels.labelled_posts(posts, judged).where(labels.held_out()).join(pred, "post_id")
    acc = held.select(
        F.avg((F.col("consensus") == F.col("sentiment")).cast("double")).alias("model"),
        F.avg((F.col("consensus") == sentiment(lowered("text"))).cast("double")).alias("lexicon"),
    ).first()
    assert acc["model"] >= acc["lexicon"]


@pytest.mark.parametrize("job", [histories.running_counts, histories.running_score])
def test_running_numbers_have_no_gaps(spark, tables, job):
    df = job(spark, tables)
    col = df.columns[-1]
    stats = df.groupBy("keyword").agg(F.count("*").alias("n"), F.min(col).alias("lo"), F.max(col).alias("hi"), F.countDistinct(col).alias("d"))
    offset = 1 if col == "score" else 0
    for r in stats.collect():
        assert (r["lo"], r["hi"], r["d"]) == (1 + offset, r["n"] + offset, r["n"])


def test_intervals_do_not_depend_on_session_time_zone(spark, tables):
    def run():
        return (
            _rows(feed_reports.hourly_keyword_report(spark, tables)),
            _rows(histories.cumulative_counts(spark, tables)),
            _rows(running.batch_snapshots(_feed(spark, "sf0.01"), KW)),
        )

    in_utc = run()
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        elsewhere = run()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert elsewhere == in_utc


def test_partitioning_changes_nothing(spark):
    posts = _feed(spark)
    base = (_rows(agg.keyword_report(posts, KW)), _rows(running.running_counts(posts, KW)))
    for n in (1, 3, 17):
        moved = posts.repartition(n)
        assert (_rows(agg.keyword_report(moved, KW)), _rows(running.running_counts(moved, KW))) == base
