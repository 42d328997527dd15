"""Track accounts by their handles, however many there are."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyword_pulse.functions.lexicon import DEFAULT_LEXICON, NEGATIVE, POSITIVE, Lexicon, sentiment
from keyword_pulse.functions.text import lowered
from keyword_pulse.operators.aggregates import REPORT_COLUMNS
from keyword_pulse.operators.keywords import with_computed

HANDLE = "@[a-z0-9_]+"


def named_accounts(posts: DataFrame) -> DataFrame:
    """The different handles in the lowered texts, with their ``@``, as ``keyword``."""
    return posts.select(F.explode(F.regexp_extract_all(lowered("text"), F.lit(HANDLE), F.lit(0))).alias("keyword")).distinct()


def account_report(posts: DataFrame, accounts: DataFrame, lexicon: Lexicon = DEFAULT_LEXICON) -> DataFrame:
    """The keyword report with the handles in ``accounts`` as a list in descending order.

    A text belongs to the first handle of the list that it contains, and a handle is contained in
    every longer one that starts with it.  So the handles of the texts are cut to all their
    beginnings and joined with the list, which may be of any size and never leaves the executors.  Texts are counted by their
    handles first: an account that most posts name costs no more than others.
    """
    longest = accounts.agg(F.max(F.length("keyword"))).first()[0] or 0
    low = with_computed(posts.select("text"), _low=lowered("text"))
    names = F.transform(F.regexp_extract_all("_low", F.lit(HANDLE), F.lit(0)), lambda h: F.left(h, F.lit(longest)))
    texts = with_computed(low, names=F.array_sort(F.array_distinct(names)), sentiment=sentiment(F.col("_low"), lexicon)).where(F.size("names") > 0)
    counts = texts.groupBy("names").agg(
        F.count(F.lit(1)).alias("mentions"), *[F.count_if(F.col("sentiment") == s).alias(s) for s in (POSITIVE, NEGATIVE)])
    named = counts.select("*", F.explode("names").alias("name"))
    starts = named.select("name").distinct().select("name", F.explode(F.transform(F.sequence(F.lit(1), F.length("name")), lambda n: F.left("name", n))).alias("keyword"))
    first = starts.join(accounts, "keyword").groupBy("name").agg(F.max("keyword").alias("keyword"))
    tagged = named.join(first, "name").groupBy("names", "mentions", POSITIVE, NEGATIVE).agg(F.max("keyword").alias("keyword"))
    return (tagged.groupBy("keyword").agg(*[F.sum(c).alias(c) for c in ("mentions", POSITIVE, NEGATIVE)])
            .withColumn("score", F.col("mentions") + 1).select(*REPORT_COLUMNS))
