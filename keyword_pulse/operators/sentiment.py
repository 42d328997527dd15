"""Rating posts against stem lexicons."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyword_pulse.functions.lexicon import DEFAULT_LEXICON, Lexicon, sentiment
from keyword_pulse.functions.text import lowered


def classify_sentiment(
    posts: DataFrame,
    lexicon: Lexicon = DEFAULT_LEXICON,
    *,
    multiline: bool = False,
    text_col: str = "text",
    already_lowered: bool = False,
) -> DataFrame:
    """Add ``sentiment`` (positive / negative / neutral) and lower the text."""
    df = posts if already_lowered else posts.withColumn(text_col, lowered(text_col))
    return df.withColumn("sentiment", sentiment(F.col(text_col), lexicon, multiline=multiline))


def classify_custom_lexicon(
    posts: DataFrame,
    lexicons: Sequence[tuple[int, Lexicon]],
    *,
    text_col: str = "text",
    keep: Sequence[str] = ("post_id",),
) -> DataFrame:
    """One row per (lexicon, post): ``lexicon_id, <keep>, sentiment``.

    Each post is lowered once and rated by every lexicon in the same
    projection; the per-lexicon rows are generated afterwards.
    """
    t = lowered(text_col)
    ratings = F.array(
        *[
            F.struct(F.lit(lid).cast("bigint").alias("lexicon_id"), sentiment(F.col("_t"), lex).alias("sentiment"))
            for lid, lex in lexicons
        ]
    )
    base = posts.select(*keep, t.alias("_t"))
    return base.select(*keep, F.inline(ratings)).select("lexicon_id", *keep, "sentiment")
