"""Jobs over the parsed feed (``feed_posts``) with the default keyword list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyword_pulse.functions import report_lines as lines
from keyword_pulse.functions.keywords import KeywordList
from keyword_pulse.functions.lexicon import DEFAULT_LEXICON
from keyword_pulse.operators import aggregates as agg
from keyword_pulse.operators import keywords as kw
from keyword_pulse.operators import sentiment as sent
from keyword_pulse.plans.sql import LOWER_TEXT, RATED_FEED, first_keyword, floor_seconds, quote, sentiment
from keyword_pulse.sources.posts import read_table

FEED = "feed_posts"


def _feed(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, tables_dir, FEED, list(columns))


# ---------------------------------------------------------------- reports

KEYWORD_REPORT_SQL = f"""
WITH r AS ({RATED_FEED})
SELECT keyword, count(*) AS mentions, count(*) + 1 AS score,
       count(*) FILTER (WHERE sentiment = 'positive') AS positive,
       count(*) FILTER (WHERE sentiment = 'negative') AS negative
FROM r WHERE keyword IS NOT NULL GROUP BY keyword
"""


def keyword_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship all-time report per keyword."""
    return agg.keyword_report(_feed(spark, tables_dir, "text"), KeywordList.default())


KEYWORD_REPORT_BY_LANG_SQL = f"""
WITH r AS ({RATED_FEED})
SELECT lang, keyword, count(*) AS mentions, count(*) + 1 AS score,
       count(*) FILTER (WHERE sentiment = 'positive') AS positive,
       count(*) FILTER (WHERE sentiment = 'negative') AS negative
FROM r WHERE keyword IS NOT NULL GROUP BY lang, keyword
"""


def keyword_report_by_lang(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyword report per guessed post language (null language is its own group)."""
    return agg.keyword_report_by(_feed(spark, tables_dir, "lang", "text"), ["lang"], KeywordList.default())


KEYWORD_REPORT_DISTINCT_SQL = f"""
WITH r AS ({RATED_FEED})
SELECT keyword, count(DISTINCT post_id) AS mentions, count(DISTINCT post_id) + 1 AS score,
       count(DISTINCT post_id) FILTER (WHERE sentiment = 'positive') AS positive,
       count(DISTINCT post_id) FILTER (WHERE sentiment = 'negative') AS negative
FROM r WHERE keyword IS NOT NULL GROUP BY keyword
"""


def keyword_report_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report counting distinct posts, so that redeliveries don't inflate it."""
    return agg.keyword_report_distinct(_feed(spark, tables_dir, "post_id", "text"), KeywordList.default())


LATE_ARRIVALS_REPORT_SQL = f"""
WITH r AS (SELECT *, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day,
                  CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS arrived FROM ({RATED_FEED}))
SELECT day, keyword, count(*) AS mentions, count(*) FILTER (WHERE arrived > day) AS late,
       max(epoch_us(received_at) - epoch_us(created_at)) AS max_delay_us
FROM r WHERE keyword IS NOT NULL AND created_at IS NOT NULL GROUP BY day, keyword
"""


def late_arrivals_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late posts and the longest delay per posting day and keyword, to size watermarks."""
    return agg.late_arrivals_report(_feed(spark, tables_dir, "created_at", "received_at", "text"), KeywordList.default())


KEYWORD_COUNTS_SQL = f"""
WITH r AS ({RATED_FEED}),
k(keyword) AS (VALUES ('spark'), ('storm'), ('big data'), ('flink'))
SELECT k.keyword, count(r.keyword) AS mentions
FROM k LEFT JOIN r ON r.keyword = k.keyword GROUP BY k.keyword
"""


def keyword_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mention count of every default keyword, zero for keywords never seen."""
    return agg.keyword_counts(_feed(spark, tables_dir, "text"), KeywordList.default())


KEYWORD_SCORE_SQL = f"""
WITH r AS ({RATED_FEED})
SELECT keyword, count(*) + 1 AS score FROM r WHERE keyword IS NOT NULL GROUP BY keyword
"""


def keyword_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded score per seen keyword: n tagged posts score n + 1."""
    return agg.keyword_score(_feed(spark, tables_dir, "text"), KeywordList.default())


KEYWORD_RATING_SQL = f"""
WITH r AS ({RATED_FEED})
SELECT keyword, count(*) FILTER (WHERE sentiment = 'positive') AS positive,
       count(*) FILTER (WHERE sentiment = 'negative') AS negative
FROM r WHERE keyword IS NOT NULL GROUP BY keyword
"""


def keyword_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positive and negative tallies per seen keyword."""
    return agg.keyword_rating(_feed(spark, tables_dir, "text"), KeywordList.default())


MULTILINE_KEYWORD_REPORT_SQL = f"""
WITH r AS (SELECT {first_keyword(LOWER_TEXT)} AS keyword,
                  {sentiment(LOWER_TEXT, multiline=True)} AS sentiment FROM feed_posts)
SELECT keyword, count(*) AS mentions, count(*) + 1 AS score,
       count(*) FILTER (WHERE sentiment = 'positive') AS positive,
       count(*) FILTER (WHERE sentiment = 'negative') AS negative
FROM r WHERE keyword IS NOT NULL GROUP BY keyword
"""


def multiline_keyword_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report with multi-line texts rated like any other text."""
    return agg.keyword_report(_feed(spark, tables_dir, "text"), KeywordList.default(), multiline=True)


GROUP_POSTS_SQL = f"""
WITH r AS ({RATED_FEED})
SELECT {floor_seconds('created_at', 1)} AS window_start, keyword, list_sort(list(t)) AS texts
FROM r WHERE keyword IS NOT NULL AND created_at IS NOT NULL GROUP BY ALL
"""


def group_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each keyword's lowered texts per one-second interval of posting time."""
    return agg.group_posts(_feed(spark, tables_dir, "created_at", "text"), KeywordList.default())


HOURLY_KEYWORD_REPORT_SQL = f"""
WITH r AS ({RATED_FEED})
SELECT {floor_seconds('created_at', 3600)} AS hour_start, keyword, count(*) AS mentions,
       count(*) FILTER (WHERE sentiment = 'positive') AS positive,
       count(*) FILTER (WHERE sentiment = 'negative') AS negative
FROM r WHERE keyword IS NOT NULL AND created_at IS NOT NULL GROUP BY ALL
"""


def hourly_keyword_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mentions and tallies per keyword and UTC hour of posting time."""
    return agg.interval_keyword_report(_feed(spark, tables_dir, "created_at", "text"), KeywordList.default())


SENTIMENT_TOTALS_SQL = f"""
WITH r AS ({RATED_FEED}),
s(sentiment) AS (VALUES ('positive'), ('negative'), ('neutral'))
SELECT s.sentiment, count(r.sentiment) AS posts,
       count(r.sentiment) FILTER (WHERE regexp_matches(r.t, '[\\n\\r\\x{{85}}\\x{{2028}}\\x{{2029}}]')) AS with_line_break
FROM s LEFT JOIN r ON r.sentiment = s.sentiment GROUP BY s.sentiment
"""


def sentiment_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per sentiment over the whole feed, with how many hold a line break."""
    return agg.sentiment_totals(_feed(spark, tables_dir, "text"))


MATCH_COVERAGE_SQL = f"""
WITH r AS ({RATED_FEED})
SELECT count(*) AS total_rows, count(*) FILTER (WHERE text IS NULL) AS null_text,
       count(keyword) AS matched,
       count(*) FILTER (WHERE text IS NOT NULL AND keyword IS NULL) AS unmatched,
       count(DISTINCT post_id) AS distinct_posts
FROM r
"""


def match_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every post accounted for: tagged, unmatched or without text, and distinct posts."""
    return agg.match_coverage(_feed(spark, tables_dir, "post_id", "text"), KeywordList.default())


# ---------------------------------------------------------------- row-level

TAG_KEYWORD_SQL = f"""
WITH r AS ({RATED_FEED})
SELECT post_id, created_at, received_at, t AS text, keyword FROM r WHERE keyword IS NOT NULL
"""


def tag_keyword(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every post that contains a keyword, with its lowered text and first keyword."""
    posts = _feed(spark, tables_dir, "post_id", "created_at", "received_at", "text")
    return kw.tag_keyword(posts, KeywordList.default())


NORMALIZE_TEXT_SQL = f"SELECT post_id, {LOWER_TEXT} AS text FROM feed_posts"


def normalize_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every post with its text lowered and nothing else changed."""
    return kw.normalize_text(_feed(spark, tables_dir, "post_id", "text"))


UNMATCHED_POSTS_SQL = f"""
WITH r AS ({RATED_FEED})
SELECT post_id, t AS text FROM r WHERE text IS NOT NULL AND keyword IS NULL
"""


def unmatched_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts with text that contain none of the keywords."""
    return kw.unmatched_posts(_feed(spark, tables_dir, "post_id", "text"), KeywordList.default())


UNMATCHED_REPORT_LINES_SQL = f"""
WITH r AS ({RATED_FEED})
SELECT post_id, {quote(lines.UNMATCHED_PREFIX)} || t AS line FROM r WHERE text IS NOT NULL AND keyword IS NULL
"""


def unmatched_report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log line of every post that matches no keyword."""
    un = kw.unmatched_posts(_feed(spark, tables_dir, "post_id", "text"), KeywordList.default())
    return un.select("post_id", lines.unmatched_line(F.col("text")).alias("line"))


CLASSIFY_SENTIMENT_SQL = f"SELECT post_id, {LOWER_TEXT} AS text, {sentiment(LOWER_TEXT)} AS sentiment FROM feed_posts"


def classify_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every post rated by the default lexicon (line breaks make it neutral)."""
    return _classify(_feed(spark, tables_dir, "post_id", "text"), False)


CLASSIFY_SENTIMENT_MULTILINE_SQL = (
    f"SELECT post_id, {LOWER_TEXT} AS text, {sentiment(LOWER_TEXT, multiline=True)} AS sentiment FROM feed_posts"
)


def classify_sentiment_multiline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every post rated by the default lexicon, multi-line texts included."""
    return _classify(_feed(spark, tables_dir, "post_id", "text"), True)


def _classify(posts: DataFrame, multiline: bool) -> DataFrame:
    return sent.classify_sentiment(posts, DEFAULT_LEXICON, multiline=multiline).select("post_id", "text", "sentiment")


FORMAT_REPORT_SQL = f"""
WITH r AS ({RATED_FEED}),
rep AS (SELECT keyword, count(*) AS m,
               count(*) FILTER (WHERE sentiment = 'positive') AS p,
               count(*) FILTER (WHERE sentiment = 'negative') AS n
        FROM r WHERE keyword IS NOT NULL GROUP BY keyword)
SELECT keyword, 'mentions' AS style, keyword || ' references: ' || m AS line FROM rep
UNION ALL SELECT keyword, 'score', 'Score for ' || keyword || ': ' || (m + 1) FROM rep
UNION ALL SELECT keyword, 'rating', 'Rating of ' || keyword || ': pos ' || p || ', neg ' || n FROM rep
"""


def format_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three report lines per keyword: mentions, score and rating."""
    rep = agg.keyword_report(_feed(spark, tables_dir, "text"), KeywordList.default())
    k = F.col("keyword")
    styled = F.array(
        F.struct(F.lit("mentions").alias("style"), lines.mentions_line(k, F.col("mentions")).alias("line")),
        F.struct(F.lit("score").alias("style"), lines.score_line(k, F.col("score")).alias("line")),
        F.struct(
            F.lit("rating").alias("style"), lines.rating_line(k, F.col("positive"), F.col("negative")).alias("line")
        ),
    )
    return rep.select("keyword", F.inline(styled))


# ---------------------------------------------------------------- tracking and sampling

TRACK_FILTER_SQL = f"""
SELECT post_id, received_at, text FROM (SELECT *, {LOWER_TEXT} AS t FROM feed_posts)
WHERE text IS NOT NULL AND (
  contains(t, 'spark') OR contains(t, 'storm')
  OR (contains(t, 'big') AND contains(t, 'data'))
  OR contains(t, 'flink'))
"""


def track_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts about any keyword: every term of some keyword present, in any order."""
    return kw.track_filter(_feed(spark, tables_dir, "post_id", "received_at", "text"), KeywordList.default())


SAMPLE_POSTS_SQL = """
SELECT post_id, received_at, text FROM feed_posts
WHERE substr(md5(CAST(post_id AS VARCHAR)), 1, 4) < '199a'
"""


def sample_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A repeatable one-in-ten sample decided by each post's id."""
    return kw.sample_posts(_feed(spark, tables_dir, "post_id", "received_at", "text"), 0.1)


def sampled_keyword_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mention counts estimated from the one-in-ten sample (ten times the sample count)."""
    sample = kw.sample_posts(_feed(spark, tables_dir, "post_id", "text"), 0.1)
    counts = kw.tag_keyword(sample.select("text"), KeywordList.default()).groupBy("keyword").count()
    return counts.select("keyword", (F.col("count") * F.lit(10.0)).alias("est_mentions"))


SAMPLED_FEED_JOB_SQL = f"""
SELECT post_id, {quote(lines.UNMATCHED_PREFIX)} || {LOWER_TEXT} AS line FROM feed_posts
WHERE substr(md5(CAST(post_id AS VARCHAR)), 1, 4) < '199a' AND text IS NOT NULL
"""


def sampled_feed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracking with an empty keyword list: the feed is sampled and every
    sampled post is logged as unmatched; the keyword report stays empty."""
    empty = KeywordList.of([])
    sample = kw.sample_posts(_feed(spark, tables_dir, "post_id", "text"), 0.1)
    unmatched = kw.unmatched_posts(sample, empty)
    return unmatched.select("post_id", lines.unmatched_line(F.col("text")).alias("line"))
