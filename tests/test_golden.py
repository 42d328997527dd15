"""Hand-worked cases of the tagging and rating rules."""

from __future__ import annotations

import warnings

import pytest

from keyword_pulse.functions.keywords import KeywordList, KeywordWarning
from keyword_pulse.functions.lexicon import Lexicon
from keyword_pulse.operators import aggregates as agg
from keyword_pulse.operators.keywords import tag_keyword, track_filter, unmatched_posts
from keyword_pulse.operators.sentiment import classify_custom_lexicon, classify_sentiment

# Posts made up for the test: (post_id, text, expected keyword, expected sentiment).
CASES = [
    (1, "Spark is GREAT", "spark", "positive"),
    (2, "Storm is awful", "storm", "negative"),
    (3, "Storm vs Spark", "spark", "neutral"),
    (4, "spark spark good good", "spark", "positive"),
    (5, "storm is bad but cool", "storm", "positive"),
    (6, "Sparkling water feels unsafe", "spark", "positive"),
    (7, "Brainstorming is charming", "storm", "negative"),
    (8, "Big Data is not good", "big data", "positive"),
    (9, "Data so big", None, "neutral"),
    (10, "spark\nis good", "spark", "neutral"),
    (11, "spark is good\n", "spark", "neutral"),
    (12, "storm\ris bad", "storm", "neutral"),
    (13, "storm\tis bad", "storm", "negative"),
    (14, "Шторм is good", None, "positive"),
    (15, "", None, "neutral"),
    (16, None, None, "neutral"),
    (17, "Spark is GREAT", "spark", "positive"),
    (18, "big  data twice spaced", None, "neutral"),
    (19, "spark\u2028is good", "spark", "neutral"),
    (20, "spark\u0085is good", "spark", "neutral"),
]
KW = KeywordList.of(["spark", "storm", "big data", "flink"])


@pytest.fixture
def posts(spark):
    return spark.createDataFrame([(i, t) for i, t, _, _ in CASES], "post_id long, text string")


def test_tagging(posts):
    got = {r["post_id"]: r["keyword"] for r in tag_keyword(posts, KW).collect()}
    assert got == {i: k for i, _, k, _ in CASES if k is not None}


def test_unmatched_excludes_null_text(posts):
    got = sorted(r["post_id"] for r in unmatched_posts(posts, KW).collect())
    assert got == [9, 14, 15, 18]


def test_sentiment(posts):
    got = {r["post_id"]: r["sentiment"] for r in classify_sentiment(posts).collect()}
    assert got == {i: s for i, _, _, s in CASES}


def test_report(posts):
    got = {r["keyword"]: tuple(r)[1:] for r in agg.keyword_report(posts, KW).collect()}
    assert got == {"spark": (9, 10, 4, 0), "storm": (5, 6, 1, 3), "big data": (1, 2, 1, 0)}


def test_counts_list_every_keyword(posts):
    got = {r["keyword"]: r["mentions"] for r in agg.keyword_counts(posts, KW).collect()}
    assert got == {"spark": 9, "storm": 5, "big data": 1, "flink": 0}


@pytest.mark.parametrize(
    "keywords,text,expected",
    [
        (["storm", "spark"], "Storm vs Spark", "storm"),
        (["spark", "sparkling"], "sparkling", "spark"),
        (["a.c"], "abc", None),
        (["c++"], "I like C++", "c++"),
        ([], "anything", None),
        (["007"], "agent 007", "007"),
    ],
)
def test_keyword_lists(spark, keywords, text, expected):
    df = spark.createDataFrame([(1, text)], "post_id long, text string")
    rows = tag_keyword(df, KeywordList.of(keywords)).collect()
    assert (rows[0]["keyword"] if rows else None) == expected


def test_capitals_warn_and_never_match(spark):
    with warnings.catch_warnings(record=True) as caught:
        warnings.simplefilter("always")
        kws = KeywordList.of(["Spark"])
    assert any(issubclass(w.category, KeywordWarning) for w in caught)
    df = spark.createDataFrame([(1, "Spark")], "post_id long, text string")
    assert tag_keyword(df, kws).count() == 0


def test_empty_keyword_rejected_and_repeats_dropped():
    with pytest.raises(ValueError):
        KeywordList.of(["spark", ""])
    assert list(KeywordList.of(["storm", "spark", "storm", None])) == ["storm", "spark"]


def test_track_filter_is_a_superset(posts):
    passed = {r["post_id"] for r in track_filter(posts, KW).collect()}
    tagged = {r["post_id"] for r in tag_keyword(posts, KW).collect()}
    assert tagged <= passed and 9 in passed and 18 in passed


def test_custom_lexicon_stems_are_literal(spark):
    df = spark.createDataFrame(
        [(1, "a.c and c++"), (2, "abc"), (3, "[ok] fine"), (4, "x*y"), (5, "line\nc++")], "post_id long, text string"
    )
    lex = Lexicon.of(["a.c", "c++", None, ""], ["*", "[ok]", "c++"])
    got = {r["post_id"]: r["sentiment"] for r in classify_custom_lexicon(df, [(7, lex)]).collect()}
    assert got == {1: "positive", 2: "neutral", 3: "negative", 4: "negative", 5: "neutral"}


@pytest.mark.parametrize("stem,polarity", [
    *[(s, "positive") for s in ("good", "great", "awesome", "cool", "honor", "right", "respect", "benefi", "adept", "expert", "safe", "positive")],
    *[(s, "negative") for s in ("bad", "terrible", "awful", "fear", "negat", "rubber", "poor", "unfavo", "unsuit", "horri", "uncomfort", "unfit", "harm", "evil")],
])
def test_every_default_stem(stem, polarity):
    from keyword_pulse.functions.lexicon import DEFAULT_LEXICON

    assert (stem in DEFAULT_LEXICON.positive, stem in DEFAULT_LEXICON.negative) == (polarity == "positive", polarity == "negative")
    assert len(DEFAULT_LEXICON.positive) + len(DEFAULT_LEXICON.negative) == 26
