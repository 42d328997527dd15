"""Jobs that help to judge and to improve keyword tracking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyword_pulse.operators import accounts, discussions, insights
from keyword_pulse.plans.raw_feed import PARSED_LINES
from keyword_pulse.plans.sql import LOWER_TEXT, RATED_FEED, floor_seconds, lower_sql, sentiment
from keyword_pulse.session import checkpoint_root
from keyword_pulse.sources import raw_feed as rf
from keyword_pulse.sources.posts import read_table

KEYWORD_SURGES_SQL = f"""
WITH r AS ({RATED_FEED}),
c AS (SELECT {floor_seconds('received_at', 3600)} AS hour_start, keyword, count(*) AS mentions, count(*) FILTER (WHERE sentiment = 'negative') AS negative
      FROM r WHERE keyword IS NOT NULL GROUP BY ALL),
u AS (SELECT c.*, coalesce(sum(b.mentions), 0) / 7.0::DOUBLE AS usual_mentions, coalesce(sum(b.negative), 0) / 7.0::DOUBLE AS usual_negative
      FROM c LEFT JOIN c b ON b.keyword = c.keyword AND b.hour_start IN (SELECT c.hour_start - to_days(d::INTEGER) FROM range(1, 8) t(d))
      GROUP BY ALL)
SELECT hour_start, keyword, mentions, usual_mentions, mentions >= 10 AND mentions > 2 * usual_mentions AS surge,
       negative, usual_negative, negative >= 10 AND negative > 2 * usual_negative AS negative_surge
FROM u WHERE hour_start >= (SELECT {floor_seconds('min(received_at)', 3600)} + INTERVAL 7 DAY FROM feed_posts)
"""


def keyword_surges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours in which a keyword has far more posts, or negative ones, than usual at that time of day."""
    return insights.keyword_surges(read_table(spark, tables_dir, "feed_posts", ["received_at", "text"]))


KEYWORD_TOP_ACCOUNTS_SQL = f"""
WITH r AS ({RATED_FEED}),
c AS (SELECT keyword, user_id, count(*) AS mentions, count(*) FILTER (WHERE sentiment = 'positive') AS positive,
             count(*) FILTER (WHERE sentiment = 'negative') AS negative FROM r WHERE keyword IS NOT NULL GROUP BY ALL),
p AS (SELECT *, row_number() OVER (PARTITION BY keyword ORDER BY mentions DESC, user_id) AS place, sum(mentions) OVER (PARTITION BY keyword) AS total FROM c)
SELECT keyword, place, user_id, mentions, mentions / total::DOUBLE AS share, positive, negative FROM p WHERE place <= 10
"""


def keyword_top_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten accounts that post most about each keyword, to see when a few make the numbers."""
    return insights.keyword_top_accounts(read_table(spark, tables_dir, "feed_posts", ["user_id", "text"]))


_BLANK = r"[ \t\n\r\x{85}\x{2028}\x{2029}]"
KEYWORD_SUGGESTIONS_SQL = rf"""
WITH r AS (SELECT post_id, user_id, keyword, regexp_replace(t, '{_BLANK}{{2,}}|[\t\n\r\x{{85}}\x{{2028}}\x{{2029}}]', chr(10), 'g') AS t
           FROM ({RATED_FEED}) WHERE text IS NOT NULL),
s AS (SELECT post_id, user_id, keyword, list_filter(string_split(unnest(string_split(t, chr(10))), ' '), lambda x: x <> '') AS w FROM r),
m AS (SELECT post_id, user_id, keyword, unnest(list_concat(w, list_transform(range(1, len(w)), lambda i: w[i] || ' ' || w[i + 1]))) AS term FROM s),
c AS (SELECT term, count(DISTINCT post_id) FILTER (WHERE keyword IS NULL) AS missed_posts,
             count(DISTINCT user_id) FILTER (WHERE keyword IS NULL) AS missed_accounts,
             count(DISTINCT post_id) FILTER (WHERE keyword IS NOT NULL) AS tagged_posts FROM m GROUP BY term)
SELECT *, missed_posts / (missed_posts + tagged_posts)::DOUBLE AS missed_share FROM c WHERE missed_posts > 0
"""


def keyword_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words and phrases of posts that no keyword catches, to choose further keywords."""
    return insights.keyword_suggestions(read_table(spark, tables_dir, "feed_posts", ["post_id", "user_id", "text"]))


DISCUSSION_REPORT_SQL = f"""
WITH RECURSIVE p AS (
  SELECT post_id, user_id, coalesce(reply_to_post_id, repost_of_post_id) AS above, keyword, sentiment
  FROM ({RATED_FEED}) QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY received_at) = 1),
tree AS (
  SELECT post_id AS root, keyword AS named_keyword, 0 AS level, p.* FROM p WHERE above IS NULL OR above NOT IN (SELECT post_id FROM p)
  UNION ALL SELECT t.root, t.named_keyword, t.level + 1, p.* FROM tree t JOIN p ON p.above = t.post_id)
SELECT root AS root_post_id, named_keyword AS keyword, count(*) AS posts, count(*) FILTER (WHERE keyword = named_keyword) AS named,
       count(DISTINCT user_id) AS accounts, CAST(max(level) AS BIGINT) AS levels,
       count(*) FILTER (WHERE sentiment = 'positive') AS positive, count(*) FILTER (WHERE sentiment = 'negative') AS negative
FROM tree WHERE named_keyword IS NOT NULL GROUP BY ALL HAVING count(*) > 1
"""


def discussion_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts about a keyword with all answers to them, also those that don't name it."""
    columns = ["post_id", "received_at", "user_id", "reply_to_post_id", "repost_of_post_id", "text"]
    return discussions.discussion_report(read_table(spark, tables_dir, "feed_posts", columns))


ACCOUNT_WATCH_REPORT_SQL = f"""
WITH k AS (SELECT DISTINCT unnest(regexp_extract_all({LOWER_TEXT}, '@[a-z0-9_]+')) AS keyword
           FROM ({PARSED_LINES}) WHERE NOT corrupt AND notice IS NULL AND text IS NOT NULL),
p AS (SELECT row_number() OVER () AS n, {LOWER_TEXT} AS t FROM feed_posts WHERE contains(text, '@')),
r AS (SELECT p.n, any_value({sentiment('p.t')}) AS sentiment, max(k.keyword) AS keyword FROM p JOIN k ON contains(p.t, k.keyword) GROUP BY p.n)
SELECT keyword, count(*) AS mentions, count(*) + 1 AS score, count(*) FILTER (WHERE sentiment = 'positive') AS positive,
       count(*) FILTER (WHERE sentiment = 'negative') AS negative FROM r GROUP BY keyword
"""


def account_watch_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyword report with every account named in the landed feed as a keyword."""
    landed = rf.drop_notices(rf.read_posts_json(read_table(spark, tables_dir, "feed_lines", ["line_id", "line"])))
    checkpoint_root(spark)
    return accounts.account_report(read_table(spark, tables_dir, "feed_posts", ["text"]), accounts.named_accounts(landed).checkpoint())
