"""Per-keyword aggregates.

Every aggregate here is one ``groupBy`` whose partial (map-side) step runs
in the same stage as the scan, tagging and rating, so only a handful of
counters per keyword and task cross the shuffle: a keyword that holds a
third of all posts costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyword_pulse.functions.keywords import KeywordList, as_keyword_list
from keyword_pulse.functions.lexicon import DEFAULT_LEXICON, NEGATIVE, NEUTRAL, POSITIVE, Lexicon, sentiment
from keyword_pulse.functions.text import first_keyword, floor_time, has_line_break, lowered, utc_date
from keyword_pulse.operators.keywords import Keywords, keyword_frame, tag_keyword, with_computed

REPORT_COLUMNS: tuple[str, ...] = ("keyword", "mentions", "score", "positive", "negative")


def _is(s: str) -> Column:
    return F.col("sentiment") == F.lit(s)


def report_measures(initial: int = 1) -> list[Column]:
    """mentions, score (= mentions + initial), positive and negative."""
    n = F.count(F.lit(1))
    return [
        n.alias("mentions"),
        (n + F.lit(initial)).cast("bigint").alias("score"),
        F.count_if(_is(POSITIVE)).alias("positive"),
        F.count_if(_is(NEGATIVE)).alias("negative"),
    ]


def rated_posts(
    posts: DataFrame, keywords: Keywords = None, lexicon: Lexicon = DEFAULT_LEXICON, *, multiline: bool = False
) -> DataFrame:
    """Tagged rows with their sentiment; the text is lowered once.

    Sentiment is computed for tagged rows only, and behind a generator, so a
    later filter on it is not pushed back into the scan.
    """
    tagged = tag_keyword(posts, keywords)
    return with_computed(tagged, sentiment=sentiment(F.col("text"), lexicon, multiline=multiline))


def keyword_report(
    posts: DataFrame,
    keywords: Keywords = None,
    lexicon: Lexicon = DEFAULT_LEXICON,
    *,
    multiline: bool = False,
    initial: int = 1,
) -> DataFrame:
    """All-time ``keyword, mentions, score, positive, negative``.

    One row per keyword with at least one tagged row.  ``score`` is the
    seeded count ``mentions + initial``.  Neutral rows count in neither tally.
    """
    return (
        rated_posts(posts.select("text"), keywords, lexicon, multiline=multiline)
        .groupBy("keyword")
        .agg(*report_measures(initial))
    )


def keyword_report_by(
    posts: DataFrame, by: Sequence[str], keywords: Keywords = None, lexicon: Lexicon = DEFAULT_LEXICON
) -> DataFrame:
    """The keyword report split by extra grouping columns (``by``), such as
    the post language; null group values form their own group."""
    rated = rated_posts(posts.select(*by, "text"), keywords, lexicon)
    return rated.groupBy(*by, "keyword").agg(*report_measures(1))


def keyword_counts(posts: DataFrame, keywords: Keywords = None) -> DataFrame:
    """``keyword, mentions`` with exactly one row per configured keyword.

    Keywords never seen get 0.  The right side of the join is the keyword
    list itself, so it holds as many rows as the list.
    """
    counts = tag_keyword(posts.select("text"), keywords).groupBy("keyword").agg(F.count(F.lit(1)).alias("mentions"))
    return keyword_frame(posts, keywords).join(counts, "keyword", "left").select(
        "keyword", F.coalesce("mentions", F.lit(0)).cast("bigint").alias("mentions")
    )


def keyword_score(posts: DataFrame, keywords: Keywords = None, initial: int = 1) -> DataFrame:
    """``keyword, score``: n tagged rows score n + initial; unseen keywords have no row."""
    return (
        tag_keyword(posts.select("text"), keywords)
        .groupBy("keyword")
        .agg((F.count(F.lit(1)) + F.lit(initial)).cast("bigint").alias("score"))
    )


def keyword_rating(
    posts: DataFrame, keywords: Keywords = None, lexicon: Lexicon = DEFAULT_LEXICON
) -> DataFrame:
    """``keyword, positive, negative`` for every keyword with a tagged row."""
    return (
        rated_posts(posts.select("text"), keywords, lexicon)
        .groupBy("keyword")
        .agg(F.count_if(_is(POSITIVE)).alias("positive"), F.count_if(_is(NEGATIVE)).alias("negative"))
    )


def group_posts(
    posts: DataFrame, keywords: Keywords = None, *, interval: str = "1 second", time_col: str = "created_at"
) -> DataFrame:
    """``window_start, keyword, texts``: each keyword's lowered texts per
    tumbling interval, duplicates kept, sorted by code point.

    A group holds one keyword's posts of one interval, so keep the interval
    short on heavy feeds.
    """
    return (
        tag_keyword(posts.where(F.col(time_col).isNotNull()).select(time_col, "text"), keywords)
        .groupBy(floor_time(F.col(time_col), interval).alias("window_start"), "keyword")
        .agg(F.sort_array(F.collect_list("text")).alias("texts"))
    )


def interval_keyword_report(
    posts: DataFrame,
    keywords: Keywords = None,
    lexicon: Lexicon = DEFAULT_LEXICON,
    *,
    interval: str = "1 hour",
    time_col: str = "created_at",
    start_col: str = "hour_start",
) -> DataFrame:
    """Per (interval, keyword): mentions, positive and negative."""
    rated = rated_posts(posts.where(F.col(time_col).isNotNull()).select(time_col, "text"), keywords, lexicon)
    return rated.groupBy(floor_time(F.col(time_col), interval).alias(start_col), "keyword").agg(
        F.count(F.lit(1)).alias("mentions"),
        F.count_if(_is(POSITIVE)).alias("positive"),
        F.count_if(_is(NEGATIVE)).alias("negative"),
    )


def sentiment_totals(posts: DataFrame, lexicon: Lexicon = DEFAULT_LEXICON) -> DataFrame:
    """Three rows, ``sentiment, posts, with_line_break``, over all rows.

    One global aggregate of six counters (partial per task), unpivoted after
    the aggregation.
    """
    t = F.col("_t")
    low = posts.select(lowered("text").alias("_t"))
    df = low.select(sentiment(t, lexicon).alias("sentiment"), F.coalesce(has_line_break(t), F.lit(False)).alias("lb"))
    cols = []
    for s in (POSITIVE, NEGATIVE, NEUTRAL):
        cols += [F.count_if(_is(s)).alias(f"{s}_n"), F.count_if(_is(s) & F.col("lb")).alias(f"{s}_lb")]
    totals = df.agg(*cols)
    return totals.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(s).alias("sentiment"), F.col(f"{s}_n").alias("posts"), F.col(f"{s}_lb").alias("with_line_break"))
                    for s in (POSITIVE, NEGATIVE, NEUTRAL)
                ]
            )
        )
    )


def match_coverage(posts: DataFrame, keywords: Keywords = None) -> DataFrame:
    """One row: total_rows, null_text, matched, unmatched, distinct_posts."""
    kws = list(as_keyword_list(keywords))
    df = posts.select("post_id", lowered("text").alias("t"))
    df = df.select("post_id", F.col("t").isNull().alias("null_text"), first_keyword(F.col("t"), kws).isNotNull().alias("matched"))
    return df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if("null_text").alias("null_text"),
        F.count_if("matched").alias("matched"),
        F.count_if(~F.col("null_text") & ~F.col("matched")).alias("unmatched"),
        F.count_distinct("post_id").alias("distinct_posts"),
    )


def _with_keyword_bits(posts: DataFrame, keywords: Sequence[str]) -> tuple[DataFrame, dict[str, Column]]:
    """The lowered texts that contain any of ``keywords``, and a test for each keyword.

    Each keyword is searched once per post; the results are bits of a few numbers.
    """
    t, size = F.col("text"), 63
    words = [keywords[i : i + size] for i in range(0, len(keywords), size)]
    bits = {
        f"_bits_{i}": reduce(Column.bitwiseOR, [F.when(t.contains(F.lit(k)), _bit(n)).otherwise(F.lit(0).cast("bigint")) for n, k in enumerate(word)])
        for i, word in enumerate(words)
    }
    searched = with_computed(posts.select(lowered("text").alias("text")), **bits)
    found = {k: F.col(f"_bits_{i}").bitwiseAND(_bit(n)) != 0 for i, word in enumerate(words) for n, k in enumerate(word)}
    return searched.where(reduce(Column.__or__, [F.col(b) != 0 for b in bits])), found


def _bit(n: int) -> Column:
    return F.lit(1 << n).cast("bigint")


def multi_list_report(
    posts: DataFrame, lists: Sequence[tuple[int, KeywordList]], lexicon: Lexicon = DEFAULT_LEXICON
) -> DataFrame:
    """The keyword report for several keyword lists over one pass of the feed.

    Every list tags a post independently; only posts that some list matches are rated.
    """
    lists = [(lid, list(kws)) for lid, kws in lists if len(kws) > 0]
    if not lists:
        none = posts.sparkSession.createDataFrame([], "list_id bigint, keyword string, sentiment string")
        return none.groupBy("list_id", "keyword").agg(*report_measures(1))
    searched, found = _with_keyword_bits(posts, list(dict.fromkeys(k for _, kws in lists for k in kws)))
    first = F.array(
        *[F.struct(F.lit(lid).cast("bigint").alias("list_id"), reduce(lambda case, k: case.when(found[k], F.lit(k)), kws, F).alias("keyword")) for lid, kws in lists]
    )
    rated = with_computed(searched, sentiment=sentiment(F.col("text"), lexicon))
    tagged = rated.select("sentiment", F.inline(first)).where(F.col("keyword").isNotNull())
    return tagged.groupBy("list_id", "keyword").agg(*report_measures(1))


def keyword_overlap_report(posts: DataFrame, lists: Sequence[tuple[int, KeywordList]]) -> DataFrame:
    """``list_id, keyword, contained_keyword, posts``: which keywords lose posts to earlier ones.

    A post is credited to the first keyword of the list that it contains;
    ``posts`` counts those credited to ``keyword`` that contain
    ``contained_keyword``, which may be the same.
    """
    lists = [(lid, list(kws)) for lid, kws in lists if len(kws) > 0]
    if not lists:
        return posts.sparkSession.createDataFrame([], "list_id bigint, keyword string, contained_keyword string, posts bigint")
    searched, found = _with_keyword_bits(posts, list(dict.fromkeys(k for _, kws in lists for k in kws)))
    matches = F.array(
        *[F.struct(F.lit(lid).cast("bigint").alias("list_id"), F.array_compact(F.array(*[F.when(found[k], F.lit(k)) for k in kws])).alias("found")) for lid, kws in lists]
    )
    pairs = searched.select(F.inline(matches)).select("list_id", F.get("found", 0).alias("keyword"), F.explode("found").alias("contained_keyword"))
    return pairs.groupBy("list_id", "keyword", "contained_keyword").agg(F.count(F.lit(1)).alias("posts"))


def custom_lexicon_report(
    posts: DataFrame, lexicons: Sequence[tuple[int, Lexicon]], keywords: Keywords = None
) -> DataFrame:
    """``lexicon_id, keyword, mentions, positive, negative`` for each lexicon.

    Tagging happens once; every lexicon rates each tagged row in the same
    projection and one aggregation counts all of them, so the feed is read
    once whatever the number of lexicons.  The per-lexicon rows are produced
    from the few aggregated rows.
    """
    tagged = tag_keyword(posts.select("text"), keywords)
    t = F.col("text")
    aggs = [F.count(F.lit(1)).alias("mentions")]
    for lid, lex in lexicons:
        s = sentiment(t, lex)
        aggs += [F.count_if(s == POSITIVE).alias(f"p_{lid}"), F.count_if(s == NEGATIVE).alias(f"n_{lid}")]
    per_kw = tagged.groupBy("keyword").agg(*aggs)
    if not lexicons:
        return per_kw.select(
            F.lit(None).cast("bigint").alias("lexicon_id"), "keyword", "mentions",
            F.lit(0).cast("bigint").alias("positive"), F.lit(0).cast("bigint").alias("negative"),
        ).where(F.lit(False))
    rows = F.array(
        *[
            F.struct(
                F.lit(lid).cast("bigint").alias("lexicon_id"),
                F.col(f"p_{lid}").alias("positive"),
                F.col(f"n_{lid}").alias("negative"),
            )
            for lid, _ in lexicons
        ]
    )
    return per_kw.select("keyword", "mentions", F.inline(rows)).select(
        "lexicon_id", "keyword", "mentions", "positive", "negative"
    )


def keyword_report_distinct(posts: DataFrame, keywords: Keywords = None, lexicon: Lexicon = DEFAULT_LEXICON) -> DataFrame:
    """The keyword report with copies and redeliveries of a post (equal ``post_id``) counted once.

    Copies are merged per task before the one shuffle on post and keyword, so a
    post delivered many times costs no more than any other.
    """
    rated = rated_posts(posts.select("post_id", "text"), keywords, lexicon)
    once = rated.groupBy("keyword", "post_id").agg(F.max(_is(POSITIVE)).alias("positive"), F.max(_is(NEGATIVE)).alias("negative"))
    n = F.count(F.lit(1))
    return once.groupBy("keyword").agg(
        n.alias("mentions"), (n + F.lit(1)).alias("score"), F.count_if("positive").alias("positive"), F.count_if("negative").alias("negative")
    )


def late_arrivals_report(posts: DataFrame, keywords: Keywords = None) -> DataFrame:
    """``day, keyword, mentions, late, max_delay_us`` per UTC day of posting.

    ``late`` counts tagged posts received on a later day; the longest delay is
    negative if all were received before they were posted.  Rows without a posting time are left out.
    """
    tagged = tag_keyword(posts.where(F.col("created_at").isNotNull()).select("created_at", "received_at", "text"), keywords)
    day = utc_date(F.col("created_at"))
    return tagged.groupBy(day.alias("day"), "keyword").agg(
        F.count(F.lit(1)).alias("mentions"),
        F.count_if(utc_date(F.col("received_at")) > day).alias("late"),
        F.max(F.unix_micros("received_at") - F.unix_micros("created_at")).alias("max_delay_us"),
    )
