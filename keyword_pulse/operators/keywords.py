"""Normalising, tagging, routing, tracking filters and sampling of posts."""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyword_pulse.functions.keywords import KeywordList, as_keyword_list
from keyword_pulse.functions.long_lists import about_any_of_many
from keyword_pulse.functions.text import LONG_LIST, first_keyword_array, lowered, string_array

Keywords = KeywordList | Iterable[str] | None


def normalize_text(posts: DataFrame, text_col: str = "text") -> DataFrame:
    """Lower-case the text; nothing is trimmed, collapsed or tokenised."""
    return posts.withColumn(text_col, lowered(text_col))


def with_computed(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns through a one-row generator.

    Catalyst can push a filter on a projected column below the projection
    (re-evaluating the expression there, even below a repartition), but not
    below a generator that produces the column; costly per-row expressions
    are therefore added this way when rows are later filtered on them.
    """
    fields = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    return df.select("*", F.inline(F.array(fields)))


def with_first_keyword(posts: DataFrame, keywords: Keywords = None, *, text_col: str = "text") -> DataFrame:
    """All rows, text lowered, with ``keyword`` = first listed keyword contained
    (null when none or when the text is null).

    The text is lowered once and the keyword search runs once per row.
    """
    kws = as_keyword_list(keywords)
    low = posts.withColumn(text_col, lowered(text_col))
    return low.select("*", F.explode(first_keyword_array(F.col(text_col), list(kws))).alias("keyword"))


def tag_keyword(posts: DataFrame, keywords: Keywords = None, *, text_col: str = "text") -> DataFrame:
    """Rows that contain a keyword, with the text lowered and ``keyword`` added.

    A row's keyword is the first one *in list order* that its lowered text
    contains as a literal substring, wherever it sits in the text.  Rows with
    null text or no keyword give no row; a row is counted once.
    """
    return with_first_keyword(posts, keywords, text_col=text_col).where(F.col("keyword").isNotNull())


def unmatched_posts(posts: DataFrame, keywords: Keywords = None, *, text_col: str = "text") -> DataFrame:
    """Rows whose lowered text contains none of the keywords (null text excluded)."""
    present = posts.where(F.col(text_col).isNotNull())
    tagged = with_first_keyword(present, keywords, text_col=text_col)
    return tagged.where(F.col("keyword").isNull()).drop("keyword")


def track_filter(posts: DataFrame, keywords: Keywords = None, *, text_col: str = "text") -> DataFrame:
    """Rows about any keyword: every space-separated term of some keyword
    occurs in the lowered text, in any order and position.

    A superset of what :func:`tag_keyword` tags, so filtering first never
    changes tagging.  Rows pass unchanged.
    """
    kws = as_keyword_list(keywords)
    low = with_computed(posts, _low=lowered(text_col))
    t = F.col("_low")
    passes = F.lit(False)
    if len(kws) > LONG_LIST:
        passes = about_any_of_many(t, kws.track_terms())
    else:
        for terms in kws.track_terms():
            all_terms = F.lit(True)
            for term in terms:
                all_terms = all_terms & t.contains(F.lit(term))
            passes = passes | all_terms
    checked = with_computed(low, _tracked=F.col(text_col).isNotNull() & passes)
    return checked.where(F.col("_tracked")).drop("_tracked", "_low")


def sample_threshold(fraction: float) -> str:
    """``ceil(fraction * 65536)`` as four lower-case hex digits."""
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    return format(min(math.ceil(fraction * 65536), 65536), "04x")


def sample_condition(fraction: float, id_col: str = "post_id") -> Column:
    """Keep a row when the MD5 of its id, in decimal, starts below the threshold.

    Decided by the id alone, so all copies of a post stay together and the
    sample does not depend on partitioning, order or replays.
    """
    threshold = sample_threshold(fraction)
    if threshold == "10000":
        return F.col(id_col).isNotNull()
    return F.substring(F.md5(F.col(id_col).cast("string")), 1, 4) < F.lit(threshold)


def sample_posts(posts: DataFrame, fraction: float = 0.1, id_col: str = "post_id") -> DataFrame:
    return posts.where(sample_condition(fraction, id_col))


def keyword_frame(posts: DataFrame, keywords: Keywords = None) -> DataFrame:
    """The configured keywords as a one-column DataFrame (one row each)."""
    kws = list(as_keyword_list(keywords))
    spark = posts.sparkSession
    return spark.range(1).select(F.explode(string_array(kws)).alias("keyword"))
