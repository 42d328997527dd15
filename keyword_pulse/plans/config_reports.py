"""Jobs driven by the configuration tables: keyword lists and lexicons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyword_pulse.functions.keywords import KeywordList
from keyword_pulse.operators import aggregates as agg
from keyword_pulse.operators.sentiment import classify_custom_lexicon as classify_custom
from keyword_pulse.plans.sql import RATED_FEED, lower_sql
from keyword_pulse.sources import config
from keyword_pulse.sources.posts import read_table

# Lists validated in SQL: ordered, first occurrence kept, nulls ignored.
_VALIDATED_LISTS = """
WITH kl AS (SELECT * FROM keyword_lists),
firsts AS (SELECT list_id, keyword, min(position) AS pos FROM kl WHERE keyword IS NOT NULL GROUP BY ALL),
agg AS (SELECT l.list_id, min(l.list_name) AS list_name,
               list(f.keyword ORDER BY f.pos) FILTER (WHERE f.keyword IS NOT NULL) AS kws
        FROM (SELECT DISTINCT list_id, list_name FROM kl) l LEFT JOIN firsts f USING (list_id) GROUP BY l.list_id)
SELECT list_id, list_name,
       CASE WHEN list_contains(coalesce(kws, []), '') THEN 'rejected'
            WHEN len(coalesce(kws, [])) = 0 THEN 'empty' ELSE 'ok' END AS status,
       coalesce(kws, []) AS kws
FROM agg
"""

VALIDATE_KEYWORD_LISTS_SQL = f"""
WITH v AS ({_VALIDATED_LISTS})
SELECT list_id, list_name, status,
       CASE WHEN status = 'rejected' THEN NULL ELSE kws END AS keywords,
       CASE WHEN status = 'ok' THEN list_filter(kws, lambda k: k <> {lower_sql('k')}) ELSE [] END AS warnings
FROM v
"""


def validate_keyword_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status, kept keywords and capital-letter warnings of every tracking list."""
    return config.validate_keyword_lists(read_table(spark, tables_dir, "keyword_lists"))


MULTI_LIST_REPORT_SQL = f"""
WITH v AS ({_VALIDATED_LISTS}),
kw AS (SELECT list_id, unnest(kws) AS keyword, generate_subscripts(kws, 1) AS rank FROM v WHERE status = 'ok'),
p AS (SELECT row_number() OVER () AS rid, * FROM ({RATED_FEED})),
hits AS (SELECT p.rid, kw.list_id, arg_min(kw.keyword, kw.rank) AS keyword, any_value(p.sentiment) AS sentiment
         FROM p JOIN kw ON contains(p.t, kw.keyword) GROUP BY p.rid, kw.list_id)
SELECT list_id, keyword, count(*) AS mentions, count(*) + 1 AS score,
       count(*) FILTER (WHERE sentiment = 'positive') AS positive,
       count(*) FILTER (WHERE sentiment = 'negative') AS negative
FROM hits GROUP BY list_id, keyword
"""


def _tracking_lists(spark: SparkSession, tables_dir: str) -> list[tuple[int, KeywordList]]:
    """The ``ok`` lists with at least one keyword."""
    lists = config.load_tracking_lists(read_table(spark, tables_dir, "keyword_lists"))
    return [(t.list_id, t.keywords) for t in lists if t.status == config.OK and len(t.keywords) > 0]


def multi_list_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyword report once per valid keyword list, in one pass of the feed."""
    posts = read_table(spark, tables_dir, "feed_posts", ["text"])
    return agg.multi_list_report(posts, _tracking_lists(spark, tables_dir))


KEYWORD_OVERLAP_REPORT_SQL = f"""
WITH v AS ({_VALIDATED_LISTS}),
kw AS (SELECT list_id, unnest(kws) AS keyword, generate_subscripts(kws, 1) AS rank FROM v WHERE status = 'ok'),
p AS (SELECT row_number() OVER () AS rid, t FROM ({RATED_FEED})),
hits AS (SELECT p.rid, kw.list_id, kw.keyword AS contained_keyword, kw.rank FROM p JOIN kw ON contains(p.t, kw.keyword)),
credited AS (SELECT rid, list_id, arg_min(contained_keyword, rank) AS keyword FROM hits GROUP BY rid, list_id)
SELECT list_id, keyword, contained_keyword, count(*) AS posts
FROM hits JOIN credited USING (rid, list_id) GROUP BY ALL
"""


def keyword_overlap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every valid keyword list, how many posts each keyword takes from later ones."""
    posts = read_table(spark, tables_dir, "feed_posts", ["text"])
    return agg.keyword_overlap_report(posts, _tracking_lists(spark, tables_dir))


def _lexicons(spark: SparkSession, tables_dir: str):
    return config.load_lexicons(read_table(spark, tables_dir, "sentiment_stems"))


def custom_lexicon_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyword report rated by each user-supplied lexicon."""
    posts = read_table(spark, tables_dir, "feed_posts", ["text"])
    return agg.custom_lexicon_report(posts, _lexicons(spark, tables_dir), KeywordList.default())


def classify_custom_lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every post rated by every user-supplied lexicon."""
    posts = read_table(spark, tables_dir, "feed_posts", ["post_id", "text"])
    return classify_custom(posts, _lexicons(spark, tables_dir))


# Lexicons in SQL: literal stems, nulls and empties ignored.
_LEXICON_RATED = f"""
WITH r AS ({RATED_FEED}),
lx AS (SELECT DISTINCT lexicon_id FROM sentiment_stems),
st AS (SELECT DISTINCT lexicon_id, polarity, stem FROM sentiment_stems WHERE stem IS NOT NULL AND stem <> ''),
rl AS (SELECT r.*, lx.lexicon_id FROM r, lx),
flags AS (
  SELECT rl.rid, rl.lexicon_id,
         bool_or(st.polarity = 'positive' AND contains(rl.t, st.stem)) AS pos,
         bool_or(st.polarity = 'negative' AND contains(rl.t, st.stem)) AS neg
  FROM rl LEFT JOIN st ON st.lexicon_id = rl.lexicon_id GROUP BY rl.rid, rl.lexicon_id)
SELECT rl.*, CASE WHEN rl.t IS NULL THEN 'neutral'
                  WHEN regexp_matches(rl.t, '[\\n\\r\\x{{85}}\\x{{2028}}\\x{{2029}}]') THEN 'neutral'
                  WHEN coalesce(f.pos, false) THEN 'positive'
                  WHEN coalesce(f.neg, false) THEN 'negative' ELSE 'neutral' END AS lex_sentiment
FROM rl JOIN flags f USING (rid, lexicon_id)
"""

CLASSIFY_CUSTOM_LEXICON_SQL = (
    "WITH x AS ("
    + _LEXICON_RATED.replace("FROM feed_posts", "FROM (SELECT row_number() OVER () AS rid, * FROM feed_posts)")
    + ") SELECT lexicon_id, post_id, lex_sentiment AS sentiment FROM x"
)

CUSTOM_LEXICON_REPORT_SQL = (
    "WITH x AS ("
    + _LEXICON_RATED.replace("FROM feed_posts", "FROM (SELECT row_number() OVER () AS rid, * FROM feed_posts)")
    + """) SELECT lexicon_id, keyword, count(*) AS mentions,
       count(*) FILTER (WHERE lex_sentiment = 'positive') AS positive,
       count(*) FILTER (WHERE lex_sentiment = 'negative') AS negative
FROM x WHERE keyword IS NOT NULL GROUP BY lexicon_id, keyword"""
)
