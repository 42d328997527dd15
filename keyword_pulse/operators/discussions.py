"""Discussions: posts with all direct and indirect answers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyword_pulse.functions.lexicon import NEGATIVE, POSITIVE, sentiment
from keyword_pulse.operators.keywords import Keywords, with_computed, with_first_keyword
from keyword_pulse.session import checkpoint_root


def _stored(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def discussion_roots(links: DataFrame) -> DataFrame:
    """Follow ``post_id`` → ``above`` to the end: ``post_id``, ``root`` and ``levels`` between them.

    A root is a post that no link starts from.  The known part of every chain doubles with each join, so a
    chain of n answers takes log n of them.  Posts whose chain runs in a circle have no row.
    """
    starts = links.select(F.col("post_id").alias("above"), F.lit(True).alias("_more"))
    state = _stored(links.join(starts, "above", "left").select(
        "post_id", "above", F.lit(1).cast("bigint").alias("levels"), F.col("_more").isNull().alias("done")))
    left, before = state.where("not done").count(), None
    # If no chain ended in a round, none is longer, and only circles are left.
    while left and left != before:
        known = state.select(F.col("post_id").alias("above"), F.col("above").alias("_top"), F.col("levels").alias("_levels"), F.col("done").alias("_done"))
        further = state.where("not done").join(known, "above").select(
            "post_id", F.col("_top").alias("above"), (F.col("levels") + F.col("_levels")).alias("levels"), F.col("_done").alias("done"))
        state = _stored(state.where("done").unionByName(further))
        left, before = state.where("not done").count(), left
    return state.where("done").select("post_id", F.col("above").alias("root"), "levels")


def discussion_report(posts: DataFrame, keywords: Keywords = None) -> DataFrame:
    """One row per post that has a keyword and was answered, with its whole discussion.

    A post answers the one it replies to or, if none, the one it reposts.  ``posts`` counts the
    root and its direct and indirect answers, ``named`` those with the root's keyword, ``accounts`` their authors,
    ``positive`` and ``negative`` the posts rated so, and ``levels`` is the longest chain of answers.  A post
    delivered several times counts once, as it was first received; chains that run in a circle count nowhere.
    """
    above = F.coalesce("reply_to_post_id", "repost_of_post_id").alias("above")
    searched = with_first_keyword(posts.select("post_id", "received_at", "user_id", above, "text"), keywords)
    rated = with_computed(searched, rating=sentiment(F.col("text")))
    facts = F.struct("user_id", "above", "keyword", "rating")
    unique = _stored(rated.groupBy("post_id").agg(F.min_by(facts, "received_at").alias("p")).select("post_id", "p.*"))

    present = unique.select(F.col("post_id").alias("above"))
    answers = discussion_roots(unique.select("post_id", "above").join(present, "above").select("post_id", "above"))
    roots = unique.where("keyword is not null").select(F.col("post_id").alias("root"), F.col("keyword").alias("root_keyword"))
    answered = answers.join(roots, "root")
    first = answered.select("root", "root_keyword").distinct().select(F.col("root").alias("post_id"), "root", F.lit(0).cast("bigint").alias("levels"), "root_keyword")
    members = answered.select(first.columns).unionByName(first).join(unique, "post_id")
    return members.groupBy(F.col("root").alias("root_post_id"), F.col("root_keyword").alias("keyword")).agg(
        F.count(F.lit(1)).alias("posts"), F.count_if(members["keyword"] == F.col("root_keyword")).alias("named"),
        F.count_distinct("user_id").alias("accounts"), F.max("levels").alias("levels"),
        F.count_if(F.col("rating") == POSITIVE).alias("positive"), F.count_if(F.col("rating") == NEGATIVE).alias("negative"))
