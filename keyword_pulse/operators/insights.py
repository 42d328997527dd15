"""Reports that help to judge and to improve keyword tracking."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyword_pulse.functions.lexicon import NEGATIVE, POSITIVE
from keyword_pulse.functions.text import LINE_BREAKS, MICROS_PER_HOUR, floor_time
from keyword_pulse.operators.aggregates import rated_posts
from keyword_pulse.operators.keywords import Keywords, unmatched_posts, with_computed, with_first_keyword

#: Days whose same hour shows what is usual.
USUAL_DAYS = 7
#: A surge has so many posts at least, and so many times the usual number.
SURGE_POSTS, SURGE_FACTOR = 10, 2


def keyword_surges(posts: DataFrame, keywords: Keywords = None) -> DataFrame:
    """Each keyword's posts per hour of arrival, compared with the same hour of the days before.

    ``usual_mentions`` and ``usual_negative`` are means over the seven days
    before, in which an hour without posts counts as 0; hours less than seven days after the
    first post of the feed have no row.  ``surge`` and ``negative_surge`` tell whether an hour has at least ten
    posts and more than twice the usual number.
    """
    hour = floor_time(F.col("received_at"), "1 hour").alias("hour_start")
    counts = rated_posts(posts.select("received_at", "text"), keywords).groupBy("keyword", hour).agg(
        F.count(F.lit(1)).alias("mentions"), F.count_if(F.col("sentiment") == NEGATIVE).alias("negative"))
    number = F.floor(F.unix_micros("hour_start") / F.lit(MICROS_PER_HOUR))
    numbered = counts.withColumns({"_hour": F.pmod(number, F.lit(24)), "_day": F.floor(number / 24)})
    before = Window.partitionBy("keyword", "_hour").orderBy("_day").rangeBetween(-USUAL_DAYS, -1)
    usual = numbered.select("*", *[(F.coalesce(F.sum(c).over(before), F.lit(0)) / F.lit(float(USUAL_DAYS))).alias(f"usual_{c}") for c in ("mentions", "negative")])
    first = posts.agg(F.min("received_at").alias("received_at")).select(hour + F.make_dt_interval(F.lit(USUAL_DAYS)))

    def surge(count: str):
        return (F.col(count) >= SURGE_POSTS) & (F.col(count) > SURGE_FACTOR * F.col(f"usual_{count}"))

    return usual.where(F.col("hour_start") >= first.scalar()).select(
        "hour_start", "keyword", "mentions", "usual_mentions", surge("mentions").alias("surge"),
        "negative", "usual_negative", surge("negative").alias("negative_surge"))


def keyword_top_accounts(posts: DataFrame, keywords: Keywords = None, top: int = 10) -> DataFrame:
    """The ``top`` accounts with most posts about each keyword, and their share of these posts.

    Of accounts with equally many the one with the smaller id comes first.
    """
    counts = rated_posts(posts.select("user_id", "text"), keywords).groupBy("keyword", "user_id").agg(
        F.count(F.lit(1)).alias("mentions"),
        *[F.count_if(F.col("sentiment") == s).alias(s) for s in (POSITIVE, NEGATIVE)])
    order = Window.partitionBy("keyword").orderBy(F.desc("mentions"), "user_id")
    best = counts.withColumn("place", F.row_number().over(order).cast("bigint")).where(F.col("place") <= top)
    totals = counts.groupBy("keyword").agg(F.sum("mentions").alias("_all"))
    return best.join(totals, "keyword").select(
        "keyword", "place", "user_id", "mentions", (F.col("mentions") / F.col("_all")).alias("share"), POSITIVE, NEGATIVE)


#: Busy accounts have more posts than this, and there are so many of them at most.
BUSY_POSTS, BUSY_ACCOUNTS = 1_000, 1_000

#: Between two words of a phrase stands one space; any other run of blanks and line breaks ends it.
_PHRASE_END = f"[ \\t{''.join(LINE_BREAKS)}]{{2,}}|[\\t{''.join(LINE_BREAKS)}]"


def keyword_suggestions(posts: DataFrame, keywords: Keywords = None) -> DataFrame:
    """Words and pairs of words of the posts that no keyword catches.

    ``missed_posts`` and ``missed_accounts`` count the posts and accounts behind each term,
    ``tagged_posts`` the posts with it that a keyword does catch, and ``missed_share`` is the share of the former in
    both.  Posts and accounts count once however often they were delivered.
    """

    def terms(words):
        pairs = F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))), lambda a, b: F.concat(a, F.lit(" "), b))
        return F.concat(words, F.array_compact(pairs))

    def found(texts):
        phrases = F.flatten(F.transform(texts, lambda text: F.split(text, _PHRASE_END)))
        words = F.transform(phrases, lambda phrase: F.filter(F.split(phrase, " "), lambda w: w != ""))
        return F.explode(F.array_distinct(F.flatten(F.transform(words, terms)))).alias("term")

    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    # All deliveries of a post come together, so that no task has to remember which posts had a term.
    delivered = posts.where(F.col("text").isNotNull() & F.col("post_id").isNotNull()).select("post_id", "text").repartition("post_id")
    searched = with_computed(with_first_keyword(delivered, keywords), _missed=F.col("keyword").isNull())
    by_post = searched.groupBy("post_id", "_missed").agg(F.collect_set("text").alias("texts")).select(
        F.when(F.col("_missed"), one).otherwise(none).alias("missed_posts"), none.alias("accounts"), F.lit(None).cast("bigint").alias("busy"),
        F.when(F.col("_missed"), none).otherwise(one).alias("tagged_posts"), found(F.col("texts")))
    # So do the texts of an account, which are far smaller than its terms.  The posts of a busy account would be too many
    # for one task: they stay apart, and repeats of the account are left out when its terms are counted.
    missed = unmatched_posts(posts.where(F.col("user_id").isNotNull()).select("post_id", "user_id", "text"), keywords)
    dealt = missed.join(F.broadcast(_busy_accounts(posts)), F.col("user_id") == F.col("busy"), "left").select(
        "user_id", "busy", F.when(F.col("busy").isNotNull(), F.col("post_id")).alias("_apart"), "text").repartition("user_id", "_apart")
    by_account = dealt.groupBy("user_id", "busy", "_apart").agg(F.collect_set("text").alias("texts")).select(
        none.alias("missed_posts"), F.when(F.col("busy").isNull(), one).otherwise(none).alias("accounts"), "busy",
        none.alias("tagged_posts"), found(F.col("texts")))
    counts = by_post.unionByName(by_account).groupBy("term").agg(
        F.sum("missed_posts").alias("missed_posts"), (F.sum("accounts") + F.count_distinct("busy")).alias("missed_accounts"),
        F.sum("tagged_posts").alias("tagged_posts"))
    return counts.where("missed_posts > 0").withColumn("missed_share", F.col("missed_posts") / (F.col("missed_posts") + F.col("tagged_posts")))


def _busy_accounts(posts: DataFrame) -> DataFrame:
    """``busy``: the accounts with most posts, a short list however large the feed is.

    Posts are estimated, which is enough to share out work but not for a result.
    """
    top = posts.agg(F.call_function("approx_top_k", F.col("user_id"), F.lit(BUSY_ACCOUNTS)).alias("top"))
    return top.select(F.inline("top")).where(F.col("count") > BUSY_POSTS).select(F.col("item").alias("busy"))
