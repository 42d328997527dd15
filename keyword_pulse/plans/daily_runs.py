"""Tracking in daily runs that continue from stored totals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyword_pulse.functions.keywords import KeywordList, as_keyword_list
from keyword_pulse.functions.lexicon import DEFAULT_LEXICON
from keyword_pulse.functions.text import utc_date
from keyword_pulse.operators.aggregates import keyword_report
from keyword_pulse.operators.keywords import Keywords
from keyword_pulse.plans.sql import RATED_FEED
from keyword_pulse.session import work_dir
from keyword_pulse.sources.posts import read_table
from keyword_pulse.streaming.guard import check_checkpoint, fingerprint
from keyword_pulse.streaming.versioned import VersionedTable

_EPOCH = dt.date(1970, 1, 1)
_COUNTS = ("new_mentions", "mentions", "positive", "negative")
RUNS_SCHEMA = T.StructType(
    [T.StructField("run_day", T.DateType()), T.StructField("keyword", T.StringType()), *[T.StructField(c, T.LongType()) for c in _COUNTS]]
)


def run_day(posts: DataFrame, day: dt.date, out: str, keywords: Keywords = None) -> None:
    """Add the posts received on one UTC day to the totals of the runs before it.

    Only that day's rows are read.  Running a day again replaces its own
    totals, which start from the same earlier ones, and so changes nothing.
    Totals of another keyword list are refused.
    """
    check_checkpoint(posts.sparkSession, out, fingerprint("daily_runs", as_keyword_list(keywords), DEFAULT_LEXICON))
    number = (day - _EPOCH).days
    store = VersionedTable(posts.sparkSession, out, RUNS_SCHEMA)
    begin, end = (F.timestamp_seconds(F.lit(n * 86400)) for n in (number, number + 1))
    arrived = posts.where((F.col("received_at") >= begin) & (F.col("received_at") < end))
    new = keyword_report(arrived, keywords).select("keyword", F.col("mentions").alias("new_mentions"), "mentions", "positive", "negative")
    before = store.latest(before=number).select("keyword", F.lit(0).cast("bigint").alias("new_mentions"), "mentions", "positive", "negative")
    totals = new.unionByName(before).groupBy("keyword").agg(*[F.sum(c).alias(c) for c in _COUNTS])
    store.write(totals.withColumn("run_day", F.lit(day)), number)


def run_new_days(posts: DataFrame, out: str, keywords: Keywords = None) -> DataFrame:
    """Run every day from the last stored one on, in order, and return the totals of all runs.

    After an interruption the next call resumes at the first run that isn't
    complete; the last complete one is repeated, as its day may have gone on.
    """
    store = VersionedTable(posts.sparkSession, out, RUNS_SCHEMA)
    last = store.newest()
    if last is not None:
        posts = posts.where(F.col("received_at") >= F.timestamp_seconds(F.lit(last * 86400)))
    days = posts.select(utc_date(F.col("received_at")).alias("day")).where("day IS NOT NULL").distinct().collect()
    for day in sorted(r["day"] for r in days):
        run_day(posts, day, out, keywords)
    return store.all_versions().drop("batch_id")


DAILY_TRACKING_RUNS_SQL = f"""
WITH r AS (SELECT *, CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day FROM ({RATED_FEED})),
c AS (SELECT day, keyword, count(*) AS n, count(*) FILTER (WHERE sentiment = 'positive') AS p,
             count(*) FILTER (WHERE sentiment = 'negative') AS g
      FROM r WHERE keyword IS NOT NULL GROUP BY day, keyword),
d AS (SELECT DISTINCT day AS run_day FROM r)
SELECT run_day, keyword, CAST(coalesce(sum(n) FILTER (WHERE day = run_day), 0) AS BIGINT) AS new_mentions,
       CAST(sum(n) AS BIGINT) AS mentions, CAST(sum(p) AS BIGINT) AS positive, CAST(sum(g) AS BIGINT) AS negative
FROM d JOIN c ON c.day <= d.run_day GROUP BY run_day, keyword
"""


def daily_tracking_runs(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """New and running totals of every keyword after each daily run."""
    posts = read_table(spark, tables_dir, "feed_posts", ["received_at", "text"])
    return run_new_days(posts, out_dir or work_dir(spark, "daily_tracking_runs", fresh=True), KeywordList.default())
