"""The fixed human-readable report lines of a tracking job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Line templates, as the tracking job logs them.
MENTIONS_TEMPLATE = "%s references: %d"
SCORE_TEMPLATE = "Score for %s: %d"
SNAPSHOT_TEMPLATE = "Score of %s: %d"
RATING_TEMPLATE = "Rating of %s: pos %d, neg %d"
UNMATCHED_PREFIX = "Keywords were not found in the tweet: "


def mentions_line(keyword: Column, mentions: Column) -> Column:
    return F.format_string(MENTIONS_TEMPLATE, keyword, mentions)


def score_line(keyword: Column, score: Column) -> Column:
    return F.format_string(SCORE_TEMPLATE, keyword, score)


def snapshot_line(keyword: Column, mentions: Column) -> Column:
    return F.format_string(SNAPSHOT_TEMPLATE, keyword, mentions)


def rating_line(keyword: Column, positive: Column, negative: Column) -> Column:
    return F.format_string(RATING_TEMPLATE, keyword, positive, negative)


def unmatched_line(lowered_text: Column) -> Column:
    """The prefix followed by the text exactly, line breaks and blanks kept."""
    return F.concat(F.lit(UNMATCHED_PREFIX), lowered_text)
