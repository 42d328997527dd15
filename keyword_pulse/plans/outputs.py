"""Jobs whose result is a written table, returned as read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyword_pulse.functions.keywords import KeywordList
from keyword_pulse.operators import aggregates as agg
from keyword_pulse.operators.keywords import tag_keyword
from keyword_pulse.plans.feed_reports import KEYWORD_REPORT_SQL, TAG_KEYWORD_SQL
from keyword_pulse.plans.sql import RATED_FEED
from keyword_pulse.session import work_dir
from keyword_pulse.sinks import writers
from keyword_pulse.sources.posts import read_posts, read_table

RATED_POSTS_SQL = f"""
WITH r AS ({RATED_FEED})
SELECT post_id, created_at, received_at, t AS text, keyword, sentiment FROM r WHERE keyword IS NOT NULL
"""


def rated_posts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Tagged, rated posts stored partitioned by keyword and posting day."""
    out = out_dir or work_dir(spark, "rated_posts", fresh=True)
    posts = read_table(spark, tables_dir, "feed_posts", ["post_id", "created_at", "received_at", "text"])
    return writers.write_rated_posts(agg.rated_posts(posts, KeywordList.default()), out)


ROUTE_BY_KEYWORD_SQL = f"SELECT post_id, text, keyword FROM ({TAG_KEYWORD_SQL})"


def route_by_keyword(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One readable folder per keyword, written in one pass, read back whole."""
    out = out_dir or work_dir(spark, "routes", fresh=True)
    posts = read_table(spark, tables_dir, "feed_posts", ["post_id", "text"])
    return writers.route_by_keyword(tag_keyword(posts, KeywordList.default()), out)


WRITE_REPORT_SQL = KEYWORD_REPORT_SQL


def write_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The keyword report published to a table; rewriting keeps one row per keyword."""
    out = out_dir or work_dir(spark, "report", fresh=True)
    report = agg.keyword_report(read_table(spark, tables_dir, "feed_posts", ["text"]), KeywordList.default())
    return writers.write_report(report, out)


LAND_POSTS_AS_JSON_SQL = "SELECT post_id, created_at, received_at, text FROM feed_posts"


def land_posts_as_json(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Posts written as JSON-lines files and read back with an explicit schema."""
    out = out_dir or work_dir(spark, "landed_json", fresh=True)
    posts = read_table(spark, tables_dir, "feed_posts", ["post_id", "created_at", "received_at", "text"])
    writers.write_json_lines(posts, out)
    return read_posts(spark, out, format="json", schema=posts.schema)
