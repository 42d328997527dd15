"""Running totals: per-post histories, interval snapshots and cumulative counts.

A running total over ``keyword`` alone would put a popular keyword into one
task.  :func:`running_sums` instead numbers rows within (key, time bucket),
totals each bucket, turns the small table of bucket totals into offsets
and adds them back.  The result equals the plain window, while the largest
sort is one bucket of one key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyword_pulse.functions.keywords import as_keyword_list
from keyword_pulse.functions.lexicon import DEFAULT_LEXICON, NEGATIVE, NEUTRAL, POSITIVE, Lexicon
from keyword_pulse.functions.text import floor_time, interval_micros
from keyword_pulse.operators.aggregates import rated_posts
from keyword_pulse.operators.keywords import Keywords, tag_keyword, with_first_keyword

_BUCKET, _SPAN = "_bucket", "_span"
_LONG_MIN = -(2**63)
#: Intervals of a calendar that one row is expanded to.
_STRETCH = 10_000


def time_bucket(ts: Column, bucket: str) -> Column:
    """Bucket number of ``ts``; null times go to the first bucket, as they sort first."""
    return F.coalesce(F.floor(F.unix_micros(ts) / F.lit(interval_micros(bucket))), F.lit(_LONG_MIN))


def running_sums(
    df: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    order: Sequence[str | Column],
    values: Mapping[str, Column],
    *,
    cached: bool = False,
) -> DataFrame:
    """Add, per name in ``values``, the running sum of that value over rows of
    the same ``keys`` ordered by (``bucket``, ``order``), current row included.

    ``bucket`` must be non-decreasing in ``order`` and the values must not be
    negative (they are counts).  One shuffle on (keys, bucket) feeds both the
    within-bucket window and the bucket totals (the exchange is reused); only
    the small table of totals is shuffled again.

    Pass ``cached=True`` if ``df`` is persisted.  Spark doesn't reuse a shuffle of
    cached rows, so the totals are then added up where the rows are.
    """
    keys = list(keys)
    d = df.withColumn(_BUCKET, bucket)
    for name, v in values.items():
        d = d.withColumn(f"_v_{name}", v.cast("bigint"))
    part = d.repartition(*keys, _BUCKET)

    w_in = Window.partitionBy(*keys, _BUCKET).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = part.select("*", *[F.sum(f"_v_{n}").over(w_in).alias(f"_in_{n}") for n in values])

    if cached:
        counted = d.select(*keys, _BUCKET, *[F.col(f"_v_{n}").alias(f"_t_{n}") for n in values])
        totals = counted.groupBy(*keys, _BUCKET).agg(*[F.sum(f"_t_{n}").alias(f"_t_{n}") for n in values])
    else:
        # A running sum of non-negative values peaks at its bucket's total.  Taking
        # the totals from the windowed rows makes both branches start from the
        # same shuffle, which Spark then runs once and reuses; the source (and
        # its text work) is not read a second time.
        totals = counted = within.groupBy(*keys, _BUCKET).agg(*[F.max(f"_in_{n}").alias(f"_t_{n}") for n in values])
    offsets = _offsets(totals, counted, keys, list(values))
    joined = within.join(offsets, [*keys, _BUCKET])
    kept = [c for c in df.columns if c not in values]
    return joined.select(*kept, *[(F.col(f"_in_{n}") + F.col(f"_o_{n}")).alias(n) for n in values])


def _offsets(totals: DataFrame, counted: DataFrame, keys: list[str], names: list[str]) -> DataFrame:
    """Sums of all earlier buckets, in two levels; ``counted`` are the totals or rows that add up to them.

    Buckets are summed within spans of 4096, and spans among each other, so that
    a key with many short buckets is not one task either.
    """
    span = F.shiftright(_BUCKET, 12)

    def earlier(order: str, *part: str):
        return Window.partitionBy(*part).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)

    within = totals.withColumn(_SPAN, span).select(*keys, _SPAN, _BUCKET, *[F.coalesce(F.sum(f"_t_{n}").over(earlier(_BUCKET, *keys, _SPAN)), F.lit(0)).alias(f"_w_{n}") for n in names])
    before = counted.withColumn(_SPAN, span).groupBy(*keys, _SPAN).agg(*[F.sum(f"_t_{n}").alias(f"_t_{n}") for n in names]).select(
        *keys, _SPAN, *[F.coalesce(F.sum(f"_t_{n}").over(earlier(_SPAN, *keys)), F.lit(0)).alias(f"_s_{n}") for n in names])
    return within.join(before, [*keys, _SPAN]).select(*keys, _BUCKET, *[(F.col(f"_w_{n}") + F.col(f"_s_{n}")).alias(f"_o_{n}") for n in names])


def running_counts(
    posts: DataFrame,
    keywords: Keywords = None,
    *,
    initial: int = 0,
    name: str = "mentions",
    time_col: str = "received_at",
    bucket: str = "1 second",
) -> DataFrame:
    """``post_id, received_at, keyword, <name>``: each keyword's new total
    after every tagged row, in arrival order (time, then post id).

    With ``initial=1`` the first post gives 2, the seeded score sequence.
    """
    tagged = tag_keyword(posts.select("post_id", time_col, "text"), keywords).select("post_id", time_col, "keyword")
    out = running_sums(tagged, ["keyword"], time_bucket(F.col(time_col), bucket), [time_col, "post_id"], {name: F.lit(1)})
    return out.select("post_id", time_col, "keyword", (F.col(name) + F.lit(initial)).alias(name))


def running_rating(
    posts: DataFrame,
    keywords: Keywords = None,
    lexicon: Lexicon = DEFAULT_LEXICON,
    *,
    time_col: str = "received_at",
    bucket: str = "1 second",
) -> DataFrame:
    """``post_id, received_at, keyword, positive, negative`` after every rated
    (non-neutral) tagged row, in arrival order."""
    rated = rated_posts(posts.select("post_id", time_col, "text"), keywords, lexicon).where(
        F.col("sentiment") != NEUTRAL
    )
    rated = rated.select("post_id", time_col, "keyword", "sentiment")
    s = F.col("sentiment")
    out = running_sums(
        rated,
        ["keyword"],
        time_bucket(F.col(time_col), bucket),
        [time_col, "post_id"],
        {"positive": (s == POSITIVE).cast("int"), "negative": (s == NEGATIVE).cast("int")},
    )
    return out.select("post_id", time_col, "keyword", "positive", "negative")


def _per_keyword_columns(kws: Sequence[str]) -> list[tuple[str, str]]:
    return [(k, f"_k{i}") for i, k in enumerate(kws)]


def _unpivot_positive(df: DataFrame, start: str, cols: Sequence[tuple[str, str]], out: str) -> DataFrame:
    rows = F.array(*[F.struct(F.lit(k).alias("keyword"), F.col(c).alias(out)) for k, c in cols])
    return df.select(start, F.inline(rows)).where(F.col(out) > 0)


def cumulative_counts(
    posts: DataFrame,
    keywords: Keywords = None,
    *,
    interval: str = "1 hour",
    time_col: str = "created_at",
) -> DataFrame:
    """``window_start, keyword, mentions``: each keyword's total at the end of
    every interval, from the interval of the earliest tagged row to that of
    the latest without gaps; a keyword appears from its first interval on,
    also when idle.

    The feed is reduced to one row per interval with one counter per keyword
    before anything else; the gap-free calendar is generated from the
    overall first and last interval.
    """
    kws = list(as_keyword_list(keywords))
    cols = _per_keyword_columns(kws)
    tagged = tag_keyword(posts.where(F.col(time_col).isNotNull()).select(time_col, "text"), kws)
    start = floor_time(F.col(time_col), interval).alias("window_start")
    per_interval = tagged.groupBy(start).agg(*[F.count_if(F.col("keyword") == k).alias(c) for k, c in cols])
    # Every interval from the first to the last, made in stretches so that a long
    # calendar of short intervals is spread over tasks.
    step = interval_micros(interval)
    first, last = F.unix_micros(F.min("window_start")), F.unix_micros(F.max("window_start"))
    stretch = F.lit(step * _STRETCH)
    ends = per_interval.agg(first.alias("_first"), last.alias("_last")).where("_first is not null")
    stretches = ends.select("_last", F.explode(F.sequence("_first", "_last", stretch)).alias("_from")).repartition("_from")
    slots = stretches.select(F.explode(F.sequence("_from", F.least("_last", F.col("_from") + stretch - step), F.lit(step))).alias("_slot"))
    filled = slots.select(F.timestamp_micros("_slot").alias("window_start")).join(per_interval, "window_start", "left").select(
        "window_start", *[F.coalesce(F.col(c), F.lit(0)).alias(c) for _, c in cols])
    running = running_sums(
        filled, [], time_bucket(F.col("window_start"), "1 day"), ["window_start"], {c: F.col(c) for _, c in cols}
    )
    return _unpivot_positive(running, "window_start", cols, "mentions")


def batch_snapshots(
    posts: DataFrame,
    keywords: Keywords = None,
    *,
    interval: str = "1 second",
    time_col: str = "received_at",
    before: Mapping[str, int] | None = None,
) -> DataFrame:
    """``batch_start, keyword, mentions`` after every arrival batch.

    Batches are intervals of arrival time that hold at least one row, tagged
    or not.  Each batch lists every keyword already seen, with its running
    total, also when the keyword has no row in the batch.  Totals start from
    those in ``before``.
    """
    kws = list(as_keyword_list(keywords))
    cols = _per_keyword_columns(kws)
    timed = posts.where(F.col(time_col).isNotNull()).select(time_col, "text")
    df = with_first_keyword(timed, kws).select(floor_time(F.col(time_col), interval).alias("batch_start"), "keyword")
    per_batch = df.groupBy("batch_start").agg(*[F.count_if(F.col("keyword") == k).alias(c) for k, c in cols])
    running = running_sums(
        per_batch, [], time_bucket(F.col("batch_start"), "1 hour"), ["batch_start"], {c: F.col(c) for _, c in cols}
    )
    if before:
        running = running.select("batch_start", *[(F.col(c) + F.lit(before.get(k, 0))).alias(c) for k, c in cols])
    return _unpivot_positive(running, "batch_start", cols, "mentions")
