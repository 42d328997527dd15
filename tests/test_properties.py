"""Random texts and keyword lists: Spark agrees with the rules stated in Python."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from keyword_pulse.functions.keywords import KeywordList
from keyword_pulse.functions.lexicon import DEFAULT_NEGATIVE_STEMS, DEFAULT_POSITIVE_STEMS
from keyword_pulse.operators.keywords import tag_keyword, unmatched_posts
from keyword_pulse.operators.sentiment import classify_sentiment

PIECES = ["spark", "Storm", "BIG", " ", "data", "  ", "good", "Awful", "\n", "\r", "\t", "\u2028", "harm", "ing",
          "flink", "Ж", "é", "x", "safe", "un", "not "]
POOL = ["spark", "storm", "big data", "flink", "data", "ing", "x", "é", "ж"]
BREAKS = ("\n", "\r", "\u0085", "\u2028", "\u2029")

texts = st.lists(st.one_of(st.none(), st.lists(st.sampled_from(PIECES), max_size=8).map("".join)), min_size=1, max_size=25)
keyword_lists = st.lists(st.sampled_from(POOL), max_size=5)


def first_keyword(text, keywords):
    if text is None:
        return None
    low = text.lower()
    return next((k for k in keywords if k in low), None)


def rate(text):
    if text is None:
        return "neutral"
    low = text.lower()
    if any(b in low for b in BREAKS):
        return "neutral"
    if any(s in low for s in DEFAULT_POSITIVE_STEMS):
        return "positive"
    if any(s in low for s in DEFAULT_NEGATIVE_STEMS):
        return "negative"
    return "neutral"


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=texts, keywords=keyword_lists)
def test_tagging_matches_rule(spark, rows, keywords):
    kws = KeywordList.of(keywords, warn=False)
    df = spark.createDataFrame(list(enumerate(rows)), "post_id long, text string")
    got = {r["post_id"]: r["keyword"] for r in tag_keyword(df, kws).collect()}
    want = {i: first_keyword(t, list(kws)) for i, t in enumerate(rows)}
    assert got == {i: k for i, k in want.items() if k is not None}
    unmatched = {r["post_id"] for r in unmatched_posts(df, kws).collect()}
    assert unmatched == {i for i, t in enumerate(rows) if t is not None and want[i] is None}


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=texts)
def test_rating_matches_rule_and_ignores_case(spark, rows):
    df = spark.createDataFrame(list(enumerate(rows)), "post_id long, text string")
    got = {r["post_id"]: r["sentiment"] for r in classify_sentiment(df).collect()}
    assert got == {i: rate(t) for i, t in enumerate(rows)}
    upper = spark.createDataFrame([(i, t.upper() if t else t) for i, t in enumerate(rows)], "post_id long, text string")
    assert {r["post_id"]: r["sentiment"] for r in classify_sentiment(upper).collect()} == got


rows_for_sums = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 400), st.integers(0, 3)), min_size=1, max_size=60
)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_for_sums, bucket=st.sampled_from(["1 second", "1 minute", "1 hour"]))
def test_running_sums_match_brute_force(spark, rows, bucket):
    from pyspark.sql import functions as F

    from keyword_pulse.operators.running import running_sums, time_bucket

    data = [(i, k, s, v) for i, (k, s, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "id long, k string, s long, v long").withColumn("t", F.timestamp_seconds("s"))
    got = running_sums(df, ["k"], time_bucket(F.col("t"), bucket), ["t", "id"], {"total": F.col("v")})
    have = {r["id"]: r["total"] for r in got.collect()}
    want = {}
    for k in {r[1] for r in data}:
        run = 0
        for i, _, _, v in sorted((r for r in data if r[1] == k), key=lambda r: (r[2], r[0])):
            run += v
            want[i] = run
    assert have == want
