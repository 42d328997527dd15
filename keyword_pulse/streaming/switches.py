"""A running tracker whose keyword list can be changed.

The lists and the times from which they apply are recorded beside the totals.
A post is tagged with the list of its time of arrival, so a change never tags
earlier posts again, also when a micro-batch is repeated.
"""

from __future__ import annotations

import datetime as dt
import json
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyword_pulse.functions.keywords import as_keyword_list
from keyword_pulse.functions.lexicon import DEFAULT_LEXICON, NEGATIVE, POSITIVE, Lexicon, sentiment
from keyword_pulse.functions.text import first_keyword, lowered
from keyword_pulse.operators.keywords import Keywords, with_computed
from keyword_pulse.session import read_text, write_text
from keyword_pulse.streaming.guard import check_checkpoint, fingerprint
from keyword_pulse.streaming.jobs import DEFAULT_TRIGGER, STATE_SCHEMA
from keyword_pulse.streaming.versioned import VersionedTable

_COUNTS = ("mentions", "positive", "negative")


class Period(NamedTuple):
    """A keyword list and when it began to apply, in microseconds; the first has no beginning."""
    since: int | None
    keywords: tuple[str, ...]


def _path(out: str) -> str:
    return f"{out.rstrip('/')}/_keyword_lists.json"


def recorded_lists(spark: SparkSession, out: str) -> list[Period]:
    """Which list applied from when, oldest first."""
    return [Period(since, tuple(keywords)) for since, keywords in json.loads(read_text(spark, _path(out)) or "[]")]


def _record(spark: SparkSession, out: str, periods: list[Period]) -> None:
    write_text(spark, _path(out), json.dumps(periods, ensure_ascii=False))


def switch_keywords(spark: SparkSession, out: str, keywords: Keywords, since: dt.datetime) -> None:
    """Declare that a stopped tracker uses another list for posts that arrive from ``since`` on.

    Declaring the same switch again changes nothing.  Switches are declared in
    the order of their times, and before posts of the new period are tracked.
    """
    periods = recorded_lists(spark, out)
    if not periods:
        raise ValueError(f"no tracker writes to {out}")
    if since.tzinfo is None:
        raise ValueError("the time of a switch needs a time zone")
    new = Period((since - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1), tuple(as_keyword_list(keywords)))
    if new in periods:
        return
    if new.since <= (periods[-1].since if periods[-1].since is not None else new.since - 1):
        raise ValueError("a switch must come after the last one")
    _record(spark, out, [*periods, new])


def start_switchable_report(posts: DataFrame, out: str, checkpoint: str, keywords: Keywords = None, lexicon: Lexicon = DEFAULT_LEXICON,
                            *, trigger: dict | None = None) -> StreamingQuery:
    """Count mentions and ratings per keyword on a stream, with a list that :func:`switch_keywords` may change.

    Kept keywords continue from their totals, new ones start at 0 and dropped ones keep their
    last totals.  A list that differs from the one recorded last is refused.
    """
    spark, kws = posts.sparkSession, tuple(as_keyword_list(keywords))
    check_checkpoint(spark, checkpoint, fingerprint("switchable_report", None, lexicon), out)
    periods = recorded_lists(spark, out)
    if not periods:
        periods = [Period(None, kws)]
        _record(spark, out, periods)
    if periods[-1].keywords != kws:
        raise ValueError(f"the tracker in {out} uses another keyword list; declare the change with switch_keywords")
    totals = VersionedTable(spark, f"{out}/totals", STATE_SCHEMA)
    micros = F.coalesce(F.unix_micros("received_at"), F.lit(-(1 << 63)))

    def count(batch: DataFrame, batch_id: int) -> None:
        low = with_computed(batch.select("received_at", "text"), _low=lowered("text"))
        keyword = first_keyword(F.col("_low"), periods[0].keywords)
        for period in periods[1:]:
            keyword = F.when(micros >= period.since, first_keyword(F.col("_low"), period.keywords)).otherwise(keyword)
        tagged = with_computed(low, keyword=keyword).where(F.col("keyword").isNotNull())
        rated = with_computed(tagged, sentiment=sentiment(F.col("_low"), lexicon))
        new = rated.groupBy("keyword").agg(
            F.count(F.lit(1)).alias("mentions"), *[F.count_if(F.col("sentiment") == s).alias(s) for s in (POSITIVE, NEGATIVE)])
        both = totals.latest(before=batch_id).unionByName(new)
        totals.write(both.groupBy("keyword").agg(*[F.sum(c).alias(c) for c in _COUNTS]), batch_id)

    return posts.writeStream.foreachBatch(count).option("checkpointLocation", checkpoint).trigger(**(trigger or DEFAULT_TRIGGER)).start()


def read_switchable_report(spark: SparkSession, out: str) -> DataFrame:
    """``keyword``, its totals, and whether it is ``tracked`` by the list that applies now."""
    now = recorded_lists(spark, out)[-1].keywords
    listed = spark.createDataFrame([(k, True) for k in now], "keyword string, tracked boolean")
    return VersionedTable(spark, f"{out}/totals", STATE_SCHEMA).latest().join(listed, "keyword", "left").select(
        "keyword", *_COUNTS, F.coalesce("tracked", F.lit(False)).alias("tracked"))
