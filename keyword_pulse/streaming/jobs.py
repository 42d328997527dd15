"""Streaming versions of the tracking jobs.

Each ``start_*`` function takes a streaming DataFrame of posts (see
:func:`keyword_pulse.sources.posts.read_posts`), an output folder and a
checkpoint folder, starts one streaming query and returns it.  The matching
``read_*`` function returns what the query has published so far.

Triggers are passed as keyword arguments of ``DataStreamWriter.trigger``;
the default processes a micro-batch every second.
"""

from __future__ import annotations

import warnings
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from keyword_pulse.functions import report_lines as lines
from keyword_pulse.functions.keywords import KeywordList, KeywordWarning, as_keyword_list
from keyword_pulse.functions.lexicon import DEFAULT_LEXICON, NEGATIVE, NEUTRAL, POSITIVE, Lexicon, sentiment
from keyword_pulse.operators import aggregates as agg
from keyword_pulse.operators.keywords import (
    Keywords,
    keyword_frame,
    sample_posts,
    tag_keyword,
    track_filter,
    unmatched_posts,
    with_computed,
    with_first_keyword,
)
from keyword_pulse.operators.running import running_sums, time_bucket
from keyword_pulse.sources.config import OK, TrackingList
from keyword_pulse.streaming.guard import check_checkpoint, fingerprint
from keyword_pulse.streaming.versioned import VersionedTable

DEFAULT_TRIGGER = {"processingTime": "1 second"}

REPORT_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType() if c == "keyword" else T.LongType()) for c in agg.REPORT_COLUMNS]
)
STATE_SCHEMA = T.StructType(
    [T.StructField("keyword", T.StringType())]
    + [T.StructField(c, T.LongType()) for c in ("mentions", "positive", "negative")]
)


def _start(
    writer, checkpoint: str, trigger: dict | None, name: str | None, *, spark: SparkSession | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start a query; ``state_partitions`` sets its number of state partitions.

    A query keeps the shuffle-partition count it first ran with for the
    life of its checkpoint, and an all-time aggregate keyed by keyword holds
    only one state row per keyword, so it is started with a count sized to
    the keyword list instead of the session default.
    """
    writer = writer.option("checkpointLocation", checkpoint).trigger(**(trigger or DEFAULT_TRIGGER))
    if name:
        writer = writer.queryName(name)
    if spark is None or state_partitions is None:
        return writer.start()
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, previous)


def _keyword_state_partitions(kws: KeywordList) -> int:
    return max(1, len(kws))


def _overwrite(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def _with_persisted(fn: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """Run a micro-batch handler on a cached batch; it reads the batch more than once."""

    def run(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            fn(batch, batch_id)
        finally:
            batch.unpersist()

    return run


# ---------------------------------------------------------------- all-time aggregates


def start_aggregate(
    aggregated: DataFrame,
    key: Sequence[str],
    out: str,
    checkpoint: str,
    *,
    mode: str = "update",
    fill: Callable[[DataFrame], DataFrame] | None = None,
    trigger: dict | None = None,
    name: str | None = None,
    state_partitions: int | None = None,
    echo: bool = False,
) -> StreamingQuery:
    """Publish a streaming aggregation into a versioned table under ``out``.

    ``update``: each micro-batch's changed rows go to ``changes/`` and are
    upserted by ``key`` into ``table/``.  ``complete``: every micro-batch
    writes the whole result (after ``fill``) as the new version of ``table/``.
    With ``echo`` the published rows are also shown on the console.
    """
    if mode not in ("update", "complete"):
        raise ValueError("mode must be 'update' or 'complete'")
    key = list(key)
    spark = aggregated.sparkSession
    schema = aggregated.schema
    if fill is not None:
        schema = fill(spark.createDataFrame([], aggregated.schema)).schema
    table = VersionedTable(spark, f"{out}/table", schema)

    def publish(batch: DataFrame, batch_id: int) -> None:
        if mode == "complete":
            published = fill(batch) if fill else batch
            table.write(published, batch_id)
        else:
            # Spark emits every key that received input; keep only rows whose
            # values differ from the published version.
            changed = batch.join(table.latest(before=batch_id), list(batch.columns), "left_anti")
            _overwrite(changed, f"{out}/changes/batch_id={batch_id}")
            # Read back, so that the upsert doesn't compare the versions again.
            published = spark.read.schema(schema).parquet(f"{out}/changes/batch_id={batch_id}")
            table.upsert(published, key, batch_id)
        if echo:
            print(f"-- micro-batch {batch_id}")
            published.show(truncate=False)

    writer = aggregated.writeStream.outputMode(mode).foreachBatch(_with_persisted(publish))
    return _start(writer, checkpoint, trigger, name, spark=spark, state_partitions=state_partitions)


def read_table_version(spark: SparkSession, out: str, schema: T.StructType) -> DataFrame:
    """The newest published version of an aggregate."""
    return VersionedTable(spark, f"{out}/table", schema).latest()


def start_keyword_report(
    posts: DataFrame,
    out: str,
    checkpoint: str,
    keywords: Keywords = None,
    lexicon: Lexicon = DEFAULT_LEXICON,
    *,
    mode: str = "update",
    multiline: bool = False,
    trigger: dict | None = None,
    name: str | None = None,
    echo: bool = False,
) -> StreamingQuery:
    """All-time ``keyword, mentions, score, positive, negative`` on a stream.

    No watermark: late posts count whenever they arrive.  The checkpoint
    records the keyword list and lexicon and refuses any other.
    """
    kws = as_keyword_list(keywords)
    check_checkpoint(posts.sparkSession, checkpoint, fingerprint("keyword_report", kws, lexicon, multiline=multiline), out)
    report = agg.keyword_report(posts, kws, lexicon, multiline=multiline)
    return start_aggregate(
        report, ["keyword"], out, checkpoint, mode=mode, trigger=trigger, name=name,
        state_partitions=_keyword_state_partitions(kws), echo=echo,
    )


def read_keyword_report(spark: SparkSession, out: str) -> DataFrame:
    return read_table_version(spark, out, REPORT_SCHEMA)


def start_keyword_counts(
    posts: DataFrame, out: str, checkpoint: str, keywords: Keywords = None, *, trigger: dict | None = None
) -> StreamingQuery:
    """Mention counts with one row per configured keyword, zeros included,
    in every published result (complete mode, zeros filled per micro-batch)."""
    kws = as_keyword_list(keywords)
    check_checkpoint(posts.sparkSession, checkpoint, fingerprint("keyword_counts", kws, None), out)
    counts = tag_keyword(posts.select("text"), kws).groupBy("keyword").agg(F.count(F.lit(1)).alias("mentions"))

    def fill(batch: DataFrame) -> DataFrame:
        return keyword_frame(batch, kws).join(F.broadcast(batch), "keyword", "left").select(
            "keyword", F.coalesce("mentions", F.lit(0)).cast("bigint").alias("mentions")
        )

    return start_aggregate(
        counts, ["keyword"], out, checkpoint, mode="complete", fill=fill, trigger=trigger,
        state_partitions=_keyword_state_partitions(kws),
    )


COUNTS_SCHEMA = T.StructType([T.StructField("keyword", T.StringType()), T.StructField("mentions", T.LongType())])
RATING_SCHEMA = T.StructType(
    [T.StructField("keyword", T.StringType()), T.StructField("positive", T.LongType()), T.StructField("negative", T.LongType())]
)


def start_keyword_rating(
    posts: DataFrame,
    out: str,
    checkpoint: str,
    keywords: Keywords = None,
    lexicon: Lexicon = DEFAULT_LEXICON,
    *,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Positive and negative tallies; each micro-batch publishes the keywords it changed."""
    kws = as_keyword_list(keywords)
    check_checkpoint(posts.sparkSession, checkpoint, fingerprint("keyword_rating", kws, lexicon), out)
    rating = agg.keyword_rating(posts, kws, lexicon)
    return start_aggregate(
        rating, ["keyword"], out, checkpoint, mode="update", trigger=trigger,
        state_partitions=_keyword_state_partitions(kws),
    )


# ---------------------------------------------------------------- appended outputs


def start_routes(
    posts: DataFrame, out: str, checkpoint: str, keywords: Keywords = None, *, trigger: dict | None = None
) -> StreamingQuery:
    """Append every tagged post to its keyword's folder ``keyword=<k>/``.

    Each micro-batch replaces only its own ``batch_id`` sub-folders, so a
    replay adds no second copy.
    """
    kws = as_keyword_list(keywords)
    check_checkpoint(posts.sparkSession, checkpoint, fingerprint("routes", kws, None), out)
    tagged = tag_keyword(posts.select("post_id", "text"), kws)

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).hint("rebalance", "keyword").write.mode(
            "overwrite"
        ).option("partitionOverwriteMode", "dynamic").partitionBy("keyword", "batch_id").parquet(out)

    return _start(tagged.writeStream.foreachBatch(append), checkpoint, trigger, None)


ROUTE_SCHEMA = T.StructType(
    [
        T.StructField("post_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("keyword", T.StringType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def read_routes(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(ROUTE_SCHEMA).parquet(out).select("post_id", "text", "keyword")


def start_unmatched(
    posts: DataFrame, out: str, checkpoint: str, keywords: Keywords = None, *, trigger: dict | None = None
) -> StreamingQuery:
    """Append posts that match no keyword (``post_id``, lowered ``text``)."""
    kws = as_keyword_list(keywords)
    check_checkpoint(posts.sparkSession, checkpoint, fingerprint("unmatched", kws, None), out)
    un = unmatched_posts(posts.select("post_id", "text"), kws)

    def append(batch: DataFrame, batch_id: int) -> None:
        _overwrite(batch, f"{out}/batch_id={batch_id}")

    return _start(un.writeStream.foreachBatch(append), checkpoint, trigger, None)


UNMATCHED_SCHEMA = T.StructType(
    [T.StructField("post_id", T.LongType()), T.StructField("text", T.StringType()), T.StructField("batch_id", T.LongType())]
)


def read_unmatched(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(UNMATCHED_SCHEMA).parquet(out).select("post_id", "text")


def start_group_posts(
    posts: DataFrame,
    out: str,
    checkpoint: str,
    keywords: Keywords = None,
    *,
    interval: str = "1 second",
    watermark: str = "10 minutes",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Each keyword's texts per interval of posting time, appended once the
    watermark passes the interval; posts behind the watermark are dropped
    and the state of closed intervals is freed."""
    kws = as_keyword_list(keywords)
    check_checkpoint(posts.sparkSession, checkpoint, fingerprint("group_posts", kws, None, interval=interval), out)
    timed = posts.where(F.col("created_at").isNotNull()).withWatermark("created_at", watermark)
    tagged = tag_keyword(timed.select("created_at", "text"), kws)
    grouped = tagged.groupBy(F.window("created_at", interval), "keyword").agg(
        F.sort_array(F.collect_list("text")).alias("texts")
    )
    out_df = grouped.select(F.col("window.start").alias("window_start"), "keyword", "texts")
    writer = out_df.writeStream.outputMode("append").format("parquet").option("path", out)
    return _start(writer, checkpoint, trigger, None)


def start_cumulative_snapshots(
    posts: DataFrame, out: str, checkpoint: str, keywords: Keywords = None, *, trigger: dict | None = None
) -> StreamingQuery:
    """After every micro-batch, a snapshot of every seen keyword's running total."""
    kws = as_keyword_list(keywords)
    check_checkpoint(posts.sparkSession, checkpoint, fingerprint("cumulative_snapshots", kws, None), out)
    counts = tag_keyword(posts.select("text"), kws).groupBy("keyword").agg(F.count(F.lit(1)).alias("mentions"))

    snapshots = VersionedTable(posts.sparkSession, f"{out}/snapshots", COUNTS_SCHEMA)

    def publish(batch: DataFrame, batch_id: int) -> None:
        snapshots.write(batch, batch_id)

    return _start(
        counts.writeStream.outputMode("complete").foreachBatch(publish), checkpoint, trigger, None,
        spark=posts.sparkSession, state_partitions=_keyword_state_partitions(kws),
    )


def read_cumulative_snapshots(spark: SparkSession, out: str) -> DataFrame:
    return VersionedTable(spark, f"{out}/snapshots", COUNTS_SCHEMA).all_versions()


def start_copy(posts: DataFrame, out: str, checkpoint: str, *, trigger: dict | None = None) -> StreamingQuery:
    """Land a stream of posts as a Parquet table (exactly once, via the file sink's log)."""
    writer = posts.writeStream.outputMode("append").format("parquet").option("path", out)
    return _start(writer, checkpoint, trigger, None)


def start_print_posts(
    posts: DataFrame, checkpoint: str, n: int = 20, *, log_dir: str | None = None, trigger: dict | None = None
) -> StreamingQuery:
    """Debug sink: print at most ``n`` posts of every micro-batch to the console.

    With ``log_dir``, the printed rows are also kept per micro-batch.
    """

    def show(batch: DataFrame, batch_id: int) -> None:
        shown = batch.limit(n)
        print(f"-- micro-batch {batch_id}")
        shown.show(n, truncate=False)
        if log_dir:
            _overwrite(shown, f"{log_dir}/batch_id={batch_id}")

    return _start(posts.writeStream.foreachBatch(_with_persisted(show)), checkpoint, trigger, None)


# ---------------------------------------------------------------- per-post histories


def _with_searched(
    kws: KeywordList, lexicon: Lexicon, fn: Callable[[DataFrame, int], None]
) -> Callable[[DataFrame, int], None]:
    """Run a micro-batch handler on its posts with ``keyword`` and ``sentiment``.

    Every text is lowered, searched and rated once, and only that is cached.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        searched = with_first_keyword(batch.select("post_id", "received_at", "text"), kws)
        rated = F.when(F.col("keyword").isNotNull(), sentiment(F.col("text"), lexicon))
        _with_persisted(fn)(with_computed(searched, sentiment=rated), batch_id)

    return run


def _running_step(
    searched: DataFrame,
    batch_id: int,
    kws: KeywordList,
    state: VersionedTable,
    *,
    bucket: str,
    seed_all: bool,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Per-post running totals of one micro-batch, continued from the state
    before it.  Returns (tagged rows with totals, new state, unmatched rows).
    ``searched`` is persisted, see :func:`_with_searched`.

    Inside the micro-batch the numbering is distributed (per keyword and time
    bucket); the previous totals are one row per configured keyword.
    """
    rated = searched.where(F.col("keyword").isNotNull())
    s = F.col("sentiment")
    runs = running_sums(
        rated,
        ["keyword"],
        time_bucket(F.col("received_at"), bucket),
        ["received_at", "post_id"],
        {"mentions": F.lit(1), "positive": (s == POSITIVE).cast("int"), "negative": (s == NEGATIVE).cast("int")},
        cached=True,
    )
    prev = state.latest(before=batch_id)
    if seed_all:
        zeros = keyword_frame(searched, kws).select(
            "keyword", *[F.lit(0).cast("bigint").alias(c) for c in ("mentions", "positive", "negative")]
        )
        prev = zeros.join(prev.select("keyword"), "keyword", "left_anti").unionByName(prev)
    p = prev.select("keyword", *[F.col(c).alias(f"_p_{c}") for c in ("mentions", "positive", "negative")])
    # One row per configured keyword: a bounded broadcast.
    totals = runs.join(F.broadcast(p), "keyword", "left").select(
        "post_id",
        "received_at",
        "text",
        "keyword",
        "sentiment",
        *[(F.col(c) + F.coalesce(F.col(f"_p_{c}"), F.lit(0))).alias(c) for c in ("mentions", "positive", "negative")],
    )
    batch_totals = rated.groupBy("keyword").agg(
        F.count(F.lit(1)).alias("mentions"),
        F.count_if(s == POSITIVE).alias("positive"),
        F.count_if(s == NEGATIVE).alias("negative"),
    )
    b = batch_totals.select("keyword", *[F.col(c).alias(f"_b_{c}") for c in ("mentions", "positive", "negative")])
    new_state = prev.join(b, "keyword", "full_outer").select(
        "keyword",
        *[
            (F.coalesce(F.col(c), F.lit(0)) + F.coalesce(F.col(f"_b_{c}"), F.lit(0))).cast("bigint").alias(c)
            for c in ("mentions", "positive", "negative")
        ],
    )
    unmatched = searched.where(F.col("text").isNotNull() & F.col("keyword").isNull())
    return totals, new_state, unmatched


RUNNING_COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("post_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("keyword", T.StringType()),
        T.StructField("mentions", T.LongType()),
        T.StructField("batch_id", T.LongType()),
    ]
)
RUNNING_RATING_SCHEMA = T.StructType(
    [
        T.StructField("post_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("keyword", T.StringType()),
        T.StructField("positive", T.LongType()),
        T.StructField("negative", T.LongType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def start_running(
    posts: DataFrame,
    out: str,
    checkpoint: str,
    keywords: Keywords = None,
    lexicon: Lexicon = DEFAULT_LEXICON,
    *,
    measure: str = "counts",
    initial: int = 0,
    bucket: str = "1 second",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Per-post running totals appended per micro-batch.

    ``measure="counts"``: ``post_id, received_at, keyword, mentions`` for
    every tagged post (``initial`` added).  ``measure="rating"``: ``post_id,
    received_at, keyword, positive, negative`` for every rated post.  Within
    a keyword, posts are numbered by micro-batch, then arrival time, then id.

    Each micro-batch is numbered with the distributed running sum, and
    per-keyword totals are kept in ``state/``, so a keyword that holds most
    posts is still spread over many tasks.
    """
    if measure not in ("counts", "rating"):
        raise ValueError("measure must be 'counts' or 'rating'")
    kws = as_keyword_list(keywords)
    spark = posts.sparkSession
    check_checkpoint(spark, checkpoint, fingerprint(f"running_{measure}", kws, lexicon, initial=initial), out)

    state = VersionedTable(spark, f"{out}/state", STATE_SCHEMA)

    def step(searched: DataFrame, batch_id: int) -> None:
        totals, new_state, _ = _running_step(searched, batch_id, kws, state, bucket=bucket, seed_all=False)
        if measure == "counts":
            rows = totals.select("post_id", "received_at", "keyword", (F.col("mentions") + F.lit(initial)).alias("mentions"))
        else:
            rows = totals.where(F.col("sentiment") != NEUTRAL).select(
                "post_id", "received_at", "keyword", "positive", "negative"
            )
        _overwrite(rows, f"{out}/rows/batch_id={batch_id}")
        state.write(new_state, batch_id)

    return _start(posts.writeStream.foreachBatch(_with_searched(kws, lexicon, step)), checkpoint, trigger, None)


def read_running(spark: SparkSession, out: str, measure: str = "counts") -> DataFrame:
    schema = RUNNING_COUNTS_SCHEMA if measure == "counts" else RUNNING_RATING_SCHEMA
    return spark.read.schema(schema).parquet(f"{out}/rows").drop("batch_id")


# ---------------------------------------------------------------- whole tracking jobs

LINES_SCHEMA = T.StructType(
    [
        T.StructField("post_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("kind", T.StringType()),
        T.StructField("line", T.StringType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


DELIVERED_SCHEMA = T.StructType(
    [
        T.StructField("post_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("text", T.StringType()),
        T.StructField("keyword", T.StringType()),
        T.StructField("sentiment", T.StringType()),
    ]
)


def start_tracking_job(
    posts: DataFrame,
    job_name: str,
    keywords: Keywords,
    out: str,
    checkpoint: str,
    lexicon: Lexicon = DEFAULT_LEXICON,
    *,
    style: str = "per_post",
    bucket: str = "1 second",
    sample_fraction: float = 0.1,
    track: bool = False,
    trigger: dict | None = None,
) -> StreamingQuery:
    """A whole tracking job on a stream of posts.

    With an empty keyword list the job follows a repeatable sample of the
    feed (``sample_fraction``) and logs every sampled post as unmatched.
    With ``track`` it first keeps only posts about some keyword (every term
    of a keyword present, any order); tagging is unchanged by that.  The posts
    kept go to ``delivered/`` with their lowered text, keyword and sentiment.

    ``per_post``: per tagged post the line ``<keyword> references: <n>``, per
    rated post ``Rating of <keyword>: pos <p>, neg <n>``, per unmatched post
    the unmatched line, and each tagged post appended to its keyword's route
    under ``routes/``; state holds every configured keyword, zeros included.
    ``seeded``: per tagged post ``Score for <keyword>: <n + 1>`` and the rating
    lines, computed from one shared tagged input; state holds keywords seen.

    Lines go to ``lines/``, state to ``state/`` (one version per micro-batch).
    """
    if style not in ("per_post", "seeded"):
        raise ValueError("style must be 'per_post' or 'seeded'")
    kws = as_keyword_list(keywords)
    spark = posts.sparkSession
    check_checkpoint(
        spark, checkpoint, fingerprint(f"tracking:{style}", kws, lexicon, job_name=job_name, sample=sample_fraction, track=track), out
    )
    if len(kws) == 0:
        # Nothing to track: follow a repeatable sample of the feed instead.
        posts = sample_posts(posts, sample_fraction)
    elif track:
        posts = track_filter(posts, kws)

    state = VersionedTable(spark, f"{out}/state", STATE_SCHEMA)

    def step(searched: DataFrame, batch_id: int) -> None:
        totals, new_state, unmatched = _running_step(
            searched, batch_id, kws, state, bucket=bucket, seed_all=(style == "per_post")
        )
        k = F.col("keyword")
        if style == "per_post":
            count_line = lines.mentions_line(k, F.col("mentions"))
            kind = "mentions"
        else:
            count_line = lines.score_line(k, F.col("mentions") + F.lit(1))
            kind = "score"
        per_post = totals.select(
            "post_id",
            "received_at",
            F.inline(
                F.array(
                    F.struct(F.lit(kind).alias("kind"), count_line.alias("line")),
                    F.struct(
                        F.lit("rating").alias("kind"),
                        F.when(F.col("sentiment") != NEUTRAL, lines.rating_line(k, F.col("positive"), F.col("negative"))).alias("line"),
                    ),
                )
            ),
        ).where(F.col("line").isNotNull())
        if style == "per_post":
            un = unmatched.select(
                "post_id", "received_at", F.lit("unmatched").alias("kind"), lines.unmatched_line(F.col("text")).alias("line")
            )
            per_post = per_post.unionByName(un)
            tagged = searched.where(F.col("keyword").isNotNull())
            tagged.select("post_id", "text", "keyword", F.lit(batch_id).cast("long").alias("batch_id")).hint(
                "rebalance", "keyword"
            ).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("keyword", "batch_id").parquet(
                f"{out}/routes"
            )
        if track:
            _overwrite(searched.select(*DELIVERED_SCHEMA.names), f"{out}/delivered/batch_id={batch_id}")
        _overwrite(per_post, f"{out}/lines/batch_id={batch_id}")
        state.write(new_state, batch_id)

    writer = posts.writeStream.queryName(job_name).foreachBatch(_with_searched(kws, lexicon, step))
    return _start(writer, checkpoint, trigger, None)


def read_tracking_state(spark: SparkSession, out: str) -> DataFrame:
    return VersionedTable(spark, f"{out}/state", STATE_SCHEMA).latest()


def read_tracking_report(spark: SparkSession, out: str) -> DataFrame:
    """The keyword report of all posts that the job has seen."""
    seen = read_tracking_state(spark, out).where(F.col("mentions") > 0)
    return seen.withColumn("score", F.col("mentions") + F.lit(1)).select(*REPORT_SCHEMA.names)


def read_delivered(spark: SparkSession, out: str) -> DataFrame:
    """Every post that passed the tracking filter; ``keyword`` is null where its terms only stand apart."""
    return spark.read.schema(DELIVERED_SCHEMA).parquet(f"{out}/delivered").select(*DELIVERED_SCHEMA.names)


def read_tracking_lines(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(LINES_SCHEMA).parquet(f"{out}/lines")


def start_multi_list_tracking(
    posts: DataFrame,
    lists: Sequence[TrackingList],
    out: str,
    checkpoint_root: str,
    lexicon: Lexicon = DEFAULT_LEXICON,
    *,
    trigger: dict | None = None,
) -> tuple[list[tuple[int, StreamingQuery]], list[str]]:
    """One checkpointed report query per valid list over a shared feed.

    Rejected lists never start; lists without keywords start nothing either
    (the feed would only be sampled).  Returns the started queries and the
    messages about rejected lists and capital-letter warnings.
    """
    started, messages = [], []
    for t in lists:
        if t.status != OK:
            messages.append(f"list {t.list_id} ({t.list_name}): {t.status}, not started")
            continue
        if t.warnings:
            messages.append(f"list {t.list_id} ({t.list_name}): keywords with capitals never match: {list(t.warnings)}")
        q = start_keyword_report(
            posts, f"{out}/list_id={t.list_id}", f"{checkpoint_root}/list_id={t.list_id}", t.keywords, lexicon,
            trigger=trigger, name=None,
        )
        started.append((t.list_id, q))
    for m in messages:
        warnings.warn(m, KeywordWarning, stacklevel=2)
    return started, messages


def read_multi_list(spark: SparkSession, out: str, list_ids: Sequence[int]) -> DataFrame:
    frames = [read_keyword_report(spark, f"{out}/list_id={lid}").select(F.lit(lid).cast("bigint").alias("list_id"), "*") for lid in list_ids]
    if not frames:
        return spark.createDataFrame([], T.StructType([T.StructField("list_id", T.LongType()), *REPORT_SCHEMA.fields]))
    out_df = frames[0]
    for f in frames[1:]:
        out_df = out_df.unionByName(f)
    return out_df


# ---------------------------------------------------------------- backfill, then follow


def backfill_report(history: DataFrame, out: str, keywords: Keywords = None, lexicon: Lexicon = DEFAULT_LEXICON) -> DataFrame:
    """Count stored history in one batch and keep it as the seed totals."""
    seed = agg.keyword_report(history, as_keyword_list(keywords), lexicon)
    seed.write.mode("overwrite").parquet(f"{out}/seed")
    return history.sparkSession.read.schema(REPORT_SCHEMA).parquet(f"{out}/seed")


def start_follow_report(
    posts: DataFrame,
    out: str,
    checkpoint: str,
    keywords: Keywords = None,
    lexicon: Lexicon = DEFAULT_LEXICON,
    *,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep the backfilled report current from a stream of newer posts.

    The stream counts only its own posts; every micro-batch publishes seed
    plus stream totals, so nothing is counted twice or recounted.
    """
    kws = as_keyword_list(keywords)
    spark = posts.sparkSession
    check_checkpoint(spark, checkpoint, fingerprint("follow_report", kws, lexicon), out)
    live = agg.keyword_report(posts, kws, lexicon)

    def combine(batch: DataFrame) -> DataFrame:
        seed = batch.sparkSession.read.schema(REPORT_SCHEMA).parquet(f"{out}/seed")
        both = seed.unionByName(batch).groupBy("keyword").agg(
            F.sum("mentions").alias("mentions"), F.sum("positive").alias("positive"), F.sum("negative").alias("negative")
        )
        return both.select(
            "keyword", "mentions", (F.col("mentions") + 1).alias("score"), "positive", "negative"
        ).select(*[F.col(c).cast("bigint" if c != "keyword" else "string") for c in agg.REPORT_COLUMNS])

    return start_aggregate(
        live, ["keyword"], out, checkpoint, mode="complete", fill=combine, trigger=trigger,
        state_partitions=_keyword_state_partitions(kws),
    )


def read_follow_report(spark: SparkSession, out: str) -> DataFrame:
    """The current report: the newest published version, or the seed before any stream data."""
    table = VersionedTable(spark, f"{out}/table", REPORT_SCHEMA)
    if table.newest() is not None:
        return table.latest()
    return spark.read.schema(REPORT_SCHEMA).parquet(f"{out}/seed")
