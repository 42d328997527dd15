"""Per-post running totals, interval snapshots and cumulative counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyword_pulse.functions import report_lines as lines
from keyword_pulse.functions.keywords import KeywordList, as_keyword_list
from keyword_pulse.functions.text import utc_date
from keyword_pulse.operators import aggregates as agg
from keyword_pulse.operators import running
from keyword_pulse.operators.keywords import Keywords
from keyword_pulse.plans.sql import RATED_FEED, floor_seconds
from keyword_pulse.session import work_dir
from keyword_pulse.sinks.writers import read_table as read_written
from keyword_pulse.sinks.writers import write_table
from keyword_pulse.sources.posts import read_table
from keyword_pulse.streaming.guard import check_checkpoint, fingerprint
from keyword_pulse.streaming.versioned import VersionedTable

_ORDER = "ORDER BY received_at, post_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"

RUNNING_COUNTS_SQL = f"""
WITH r AS ({RATED_FEED})
SELECT post_id, received_at, keyword, count(*) OVER (PARTITION BY keyword {_ORDER}) AS mentions
FROM r WHERE keyword IS NOT NULL
"""


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_posts", ["post_id", "created_at", "received_at", "text"])


def running_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each keyword's new mention total after every tagged post, in arrival order."""
    return running.running_counts(_feed(spark, tables_dir), KeywordList.default())


RUNNING_SCORE_SQL = f"""
WITH r AS ({RATED_FEED})
SELECT post_id, received_at, keyword, count(*) OVER (PARTITION BY keyword {_ORDER}) + 1 AS score
FROM r WHERE keyword IS NOT NULL
"""


def running_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seeded score sequence: the n-th tagged post of a keyword scores n + 1."""
    return running.running_counts(_feed(spark, tables_dir), KeywordList.default(), initial=1, name="score")


RUNNING_RATING_SQL = f"""
WITH r AS ({RATED_FEED})
SELECT post_id, received_at, keyword,
       count(*) FILTER (WHERE sentiment = 'positive') OVER (PARTITION BY keyword {_ORDER}) AS positive,
       count(*) FILTER (WHERE sentiment = 'negative') OVER (PARTITION BY keyword {_ORDER}) AS negative
FROM r WHERE keyword IS NOT NULL AND sentiment <> 'neutral'
"""


def running_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each keyword's positive and negative tally after every rated post."""
    return running.running_rating(_feed(spark, tables_dir), KeywordList.default())


CUMULATIVE_COUNTS_SQL = f"""
WITH r AS ({RATED_FEED}),
t AS (SELECT {floor_seconds('created_at', 3600)} AS h, keyword FROM r
      WHERE keyword IS NOT NULL AND created_at IS NOT NULL),
hours AS (SELECT unnest(generate_series(min(h), max(h), INTERVAL 1 HOUR)) AS h FROM t),
k(keyword) AS (VALUES ('spark'), ('storm'), ('big data'), ('flink')),
c AS (SELECT hours.h, k.keyword,
             (SELECT count(*) FROM t WHERE t.keyword = k.keyword AND t.h <= hours.h) AS mentions
      FROM hours, k)
SELECT h AS window_start, keyword, mentions FROM c WHERE mentions > 0
"""


def cumulative_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each keyword's running total at the end of every hour, idle hours included."""
    return running.cumulative_counts(_feed(spark, tables_dir), KeywordList.default())


BATCH_SNAPSHOT_JOB_SQL = f"""
WITH r AS ({RATED_FEED}),
b AS (SELECT DISTINCT {floor_seconds('received_at', 1)} AS batch_start FROM feed_posts),
t AS (SELECT {floor_seconds('received_at', 1)} AS bs, keyword FROM r WHERE keyword IS NOT NULL),
tc AS (SELECT bs, keyword, count(*) AS n FROM t GROUP BY ALL),
k(keyword) AS (VALUES ('spark'), ('storm'), ('big data'), ('flink')),
grid AS (SELECT b.batch_start, k.keyword, coalesce(tc.n, 0) AS n
         FROM b CROSS JOIN k LEFT JOIN tc ON tc.bs = b.batch_start AND tc.keyword = k.keyword),
c AS (SELECT batch_start, keyword, sum(n) OVER (PARTITION BY keyword ORDER BY batch_start) AS mentions FROM grid)
SELECT batch_start, keyword, CAST(mentions AS BIGINT) AS mentions FROM c WHERE mentions > 0
"""


def batch_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running total of every seen keyword after each one-second arrival batch."""
    return running.batch_snapshots(_feed(spark, tables_dir), KeywordList.default())


TOTALS_SCHEMA = "keyword string, mentions bigint"


def continue_snapshots(posts: DataFrame, out: str, keywords: Keywords = None) -> DataFrame:
    """Add the arrival batches that are new in ``posts`` to those stored under ``out``, and return all snapshots.

    Written are ``texts/`` (each keyword's lowered texts per one-second
    batch), ``snapshots/`` (every seen keyword's running total after each batch) and ``lines/`` (their
    report lines), each with a folder for every UTC day, and ``totals/``, the totals before the last day.

    A run reads the posts from the last stored day on, replaces that day, which may have gone on, and
    continues from the totals before it.  So half a feed and then the rest give the same as one run, repeating a
    run changes nothing, and one that was interrupted is made good by the next.  Another keyword list is refused.
    """
    spark, kws = posts.sparkSession, as_keyword_list(keywords)
    check_checkpoint(spark, out, fingerprint("batch_snapshots", kws, None))
    totals = VersionedTable(spark, f"{out}/totals", T.StructType.fromDDL(TOTALS_SCHEMA))
    since = totals.newest()
    before = {}
    if since is not None:
        posts = posts.where(F.col("received_at") >= F.timestamp_seconds(F.lit(since * 86400)))
        before = {r["keyword"]: r["mentions"] for r in totals.read(since).collect()}  # a row per configured keyword

    def store(rows: DataFrame, name: str) -> DataFrame:
        rows = rows.withColumn("day", utc_date(F.col("batch_start")))
        write_table(rows, f"{out}/{name}", partition_by=["day"], dynamic=True)
        return read_written(spark, f"{out}/{name}", rows.schema)

    store(agg.group_posts(posts, kws, interval="1 second", time_col="received_at").withColumnRenamed("window_start", "batch_start"), "texts")
    snapshots = store(running.batch_snapshots(posts, kws, before=before), "snapshots")
    new = snapshots if since is None else snapshots.where(F.col("day") >= F.date_from_unix_date(F.lit(since)))
    store(new.select("batch_start", "keyword", lines.snapshot_line(F.col("keyword"), F.col("mentions")).alias("line")), "lines")

    last = new.agg(F.unix_date(F.max("day"))).first()[0]
    if last is not None and last != since:
        known = spark.createDataFrame([*before.items()], TOTALS_SCHEMA)
        ended = new.where(F.col("day") < F.date_from_unix_date(F.lit(last))).select("keyword", "mentions")
        totals.write(ended.unionByName(known).groupBy("keyword").agg(F.max("mentions").alias("mentions")), last)
    return snapshots.drop("day")


def batch_snapshot_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One-second arrival batches: each keyword's texts per batch, and a
    snapshot of every seen keyword's running total after each batch.

    A job with an ``out_dir`` continues from what earlier runs stored there.
    """
    out = out_dir or work_dir(spark, "batch_snapshot_job", fresh=True)
    return continue_snapshots(_feed(spark, tables_dir), out, KeywordList.default())


SNAPSHOT_LINES_SQL = (
    "WITH s AS (" + BATCH_SNAPSHOT_JOB_SQL + ") SELECT batch_start, keyword, "
    "'Score of ' || keyword || ': ' || mentions AS line FROM s"
)


def snapshot_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every batch snapshot rendered as its fixed report line."""
    snaps = running.batch_snapshots(_feed(spark, tables_dir), KeywordList.default())
    return snaps.select("batch_start", "keyword", lines.snapshot_line(F.col("keyword"), F.col("mentions")).alias("line"))
