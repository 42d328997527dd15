"""Daily runs and privacy notices on small made-up posts."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from keyword_pulse.operators.privacy import apply_privacy_notices
from keyword_pulse.operators.running import batch_snapshots
from keyword_pulse.plans.daily_runs import run_day, run_new_days
from keyword_pulse.plans.histories import continue_snapshots
from keyword_pulse.sources.raw_feed import parse_feed_lines, privacy_notices


def _posts(spark, *rows):
    return spark.createDataFrame([(dt.datetime(2026, 3, day, 12, tzinfo=dt.timezone.utc), text) for day, text in rows], "received_at timestamp, text string")


def _totals(df):
    return {(r.run_day.day, r.keyword): (r.new_mentions, r.mentions, r.positive, r.negative) for r in df.collect()}


def test_daily_runs_resume_and_repeat(spark, scratch_dir):
    first = [(1, "good Spark"), (1, None), (2, "bad spark"), (2, "storm")]
    whole = [*first, (2, "spark again"), (4, "nothing")]
    want = {
        (1, "spark"): (1, 1, 1, 0), (2, "spark"): (2, 3, 1, 1), (2, "storm"): (1, 1, 0, 0),
        (4, "spark"): (0, 3, 1, 1), (4, "storm"): (0, 1, 0, 0),
    }
    run_new_days(_posts(spark, *first), scratch_dir)
    assert _totals(run_new_days(_posts(spark, *whole), scratch_dir)) == want
    assert _totals(run_new_days(_posts(spark, *whole), scratch_dir)) == want
    run_day(_posts(spark, *whole), dt.date(2026, 3, 4), scratch_dir)
    assert _totals(run_new_days(_posts(spark, (4, "nothing")), scratch_dir)) == want


def test_daily_runs_refuse_another_keyword_list(spark, scratch_dir):
    posts = _posts(spark, (1, "spark"), (2, "spark storm"))
    want = _totals(run_new_days(posts, scratch_dir, ["spark", "storm"]))
    with pytest.raises(ValueError, match="another keyword list"):
        run_new_days(posts, scratch_dir, ["storm"])
    assert _totals(run_new_days(posts, scratch_dir, ["spark", "storm"])) == want


def _stored(spark, out):
    return [Counter(map(str, spark.read.parquet(f"{out}/{name}").collect())) for name in ("texts", "snapshots", "lines")]


def test_snapshots_continue_from_stored_batches(spark, tables, scratch_dir):
    posts = spark.read.parquet(f"{tables}/feed_posts.parquet").select("post_id", "received_at", "text")
    whole = continue_snapshots(posts, f"{scratch_dir}/once")
    assert Counter(whole.collect()) == Counter(batch_snapshots(posts).collect())
    for until in ("2026-03-09T13:14:15Z", "2026-03-09T20:00:00Z", "2026-03-20T00:00:00Z", "2027-01-01T00:00:00Z", "2027-01-01T00:00:00Z"):
        parts = continue_snapshots(posts.where(F.col("received_at") < F.lit(until).cast("timestamp")), f"{scratch_dir}/parts")
    assert parts.count() == whole.count() and _stored(spark, f"{scratch_dir}/parts") == _stored(spark, f"{scratch_dir}/once")
    with pytest.raises(ValueError, match="another keyword list"):
        continue_snapshots(posts, f"{scratch_dir}/parts", ["storm"])


def test_a_late_run_reads_only_the_last_day_on(spark, scratch_dir):
    """The earlier posts are gone from the table by then."""
    def snapshots(*rows):
        return [(r.keyword, r.mentions) for r in continue_snapshots(_posts(spark, *rows).withColumn("post_id", F.lit(1)), scratch_dir).orderBy("batch_start", "keyword").collect()]

    assert snapshots((1, "spark"), (2, "storm")) == [("spark", 1), ("spark", 1), ("storm", 1)]
    assert snapshots((2, "storm"), (2, "storm"), (3, "spark")) == [("spark", 1), ("spark", 1), ("storm", 2), ("spark", 2), ("storm", 2)]


def test_privacy_notices(spark):
    lines = [
        '{"notice": "delete", "post_id": 1}', '{"notice": "delete", "post_id": 1}', '{"notice": "delete"}',
        '{"notice": "scrub_geo", "user_id": 7, "up_to_post_id": 3}', '{"notice": "scrub_geo", "user_id": "8", "up_to_post_id": 9}',
        '{"notice": "limit", "post_id": 2}', '{"notice": "delete", "post_id": 2',
    ]
    notices = privacy_notices(parse_feed_lines(spark.createDataFrame([(x,) for x in lines], "line string")))
    posts = spark.createDataFrame(
        [(i, None, user, "t", place) for i, user, place in [(1, 7, None), (2, 7, ("de", "Ulm")), (3, 7, ("de", "Ulm")), (4, 7, ("de", "Ulm")), (5, 8, ("fr", "Metz")), (5, 8, None)]],
        "post_id long, received_at timestamp, user_id long, text string, place struct<country_code: string, full_name: string>",
    )
    got = sorted((r.post_id, r.country_code or "", r.place_name or "") for r in apply_privacy_notices(posts, notices).collect())
    assert got == [(2, "", ""), (3, "", ""), (4, "de", "Ulm"), (5, "", ""), (5, "fr", "Metz")]
