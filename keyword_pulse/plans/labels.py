"""Jobs that use human sentiment judgements (``post_labels``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyword_pulse.functions.lexicon import DEFAULT_NEGATIVE_STEMS, DEFAULT_POSITIVE_STEMS
from keyword_pulse.operators import labels, learned_lexicon
from keyword_pulse.plans.sql import lower_sql, quote, sentiment
from keyword_pulse.sources.posts import read_table

CONSENSUS_SQL = """
WITH v AS (
  SELECT post_id, annotator_id, label_id, labeled_at,
         CASE lower(trim(label)) WHEN 'positive' THEN 'positive' WHEN 'pos' THEN 'positive'
           WHEN 'negative' THEN 'negative' WHEN 'neg' THEN 'negative'
           WHEN 'neutral' THEN 'neutral' WHEN 'neu' THEN 'neutral' END AS value
  FROM post_labels),
latest AS (SELECT post_id, annotator_id, arg_max(value, (labeled_at, label_id)) AS value
           FROM v WHERE value IS NOT NULL GROUP BY ALL),
votes AS (SELECT post_id, value, count(*) AS n FROM latest GROUP BY ALL),
ranked AS (SELECT *, rank() OVER (PARTITION BY post_id ORDER BY n DESC) AS rk,
                  count(*) OVER (PARTITION BY post_id, n) AS ties FROM votes)
SELECT post_id, value AS consensus FROM ranked WHERE rk = 1 AND ties = 1
"""

LEXICON_VS_LABELS_SQL = f"""
WITH c AS ({CONSENSUS_SQL}),
p AS (SELECT DISTINCT post_id, text FROM feed_posts WHERE text IS NOT NULL),
r AS (SELECT c.consensus AS h, {sentiment(lower_sql('p.text'))} AS l FROM c JOIN p USING (post_id)),
s(v) AS (VALUES ('positive'), ('negative'), ('neutral'))
SELECT hs.v AS human_label, ls.v AS lexicon_label, count(r.h) AS posts
FROM s hs CROSS JOIN s ls LEFT JOIN r ON r.h = hs.v AND r.l = ls.v
GROUP BY hs.v, ls.v
"""


def lexicon_vs_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion table of human consensus against the default lexicon."""
    posts = read_table(spark, tables_dir, "feed_posts", ["post_id", "text"])
    judged = read_table(spark, tables_dir, "post_labels")
    return labels.lexicon_vs_labels(posts, judged)


_STEMS = ", ".join(
    f"({quote(stem)}, '{polarity}')"
    for polarity, stems in (("positive", DEFAULT_POSITIVE_STEMS), ("negative", DEFAULT_NEGATIVE_STEMS))
    for stem in stems
)
STEM_LABEL_REPORT_SQL = f"""
WITH c AS ({CONSENSUS_SQL}),
s(stem, polarity) AS (VALUES {_STEMS}),
p AS (SELECT post_id, {lower_sql('text')} AS t FROM feed_posts),
m AS (SELECT DISTINCT p.post_id, s.stem FROM p JOIN s ON contains(p.t, s.stem)),
j AS (SELECT m.stem, c.consensus FROM m JOIN c USING (post_id))
SELECT s.stem, s.polarity, count(j.consensus) AS posts,
       count(*) FILTER (WHERE j.consensus = 'positive') AS judged_positive,
       count(*) FILTER (WHERE j.consensus = 'negative') AS judged_negative,
       count(*) FILTER (WHERE j.consensus = 'neutral') AS judged_neutral
FROM s LEFT JOIN j ON j.stem = s.stem GROUP BY s.stem, s.polarity
"""


def stem_label_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Human consensus of the posts containing each default stem, to find stems that mislead."""
    posts = read_table(spark, tables_dir, "feed_posts", ["post_id", "text"])
    return labels.stem_label_report(posts, read_table(spark, tables_dir, "post_labels"))


def learned_sentiment_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sentiment of every distinct post from a model trained on consensus labels
    (held-out posts excluded from training)."""
    posts = read_table(spark, tables_dir, "feed_posts", ["post_id", "text"])
    judged = read_table(spark, tables_dir, "post_labels")
    return labels.learned_sentiment(posts, judged)


def learn_stem_lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A stem lexicon learned from consensus labels, to replace the default one in tracking jobs."""
    posts = read_table(spark, tables_dir, "feed_posts", ["post_id", "text"])
    return learned_lexicon.learn_stem_lexicon(posts, read_table(spark, tables_dir, "post_labels"))
