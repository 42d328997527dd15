"""Changing the keyword list of a running tracker, on small made-up posts."""

import datetime as dt

import pytest

from keyword_pulse.sources.posts import read_posts
from keyword_pulse.streaming import switches

NOW = {"availableNow": True}


def _at(day: int) -> dt.datetime:
    return dt.datetime(2026, 3, day, tzinfo=dt.timezone.utc)


def _land(spark, folder, name, *posts):
    spark.createDataFrame([(i, _at(day), text) for i, (day, text) in enumerate(posts)], "post_id long, received_at timestamp, text string").write.parquet(f"{folder}/{name}")


def _run(spark, folder, keywords):
    stream = read_posts(spark, f"{folder}/in/*/*.parquet", streaming=True)
    q = switches.start_switchable_report(stream, f"{folder}/out", f"{folder}/ck", keywords, trigger=NOW)
    q.awaitTermination()
    assert q.exception() is None
    return {r.keyword: (r.mentions, r.positive, r.negative, r.tracked) for r in switches.read_switchable_report(spark, f"{folder}/out").collect()}


def test_totals_go_on_after_a_switch(spark, scratch_dir):
    _land(spark, f"{scratch_dir}/in", "a", (1, "Good spark"), (1, "storm"), (2, "kafka"), (2, None))
    assert _run(spark, scratch_dir, ["spark", "storm"]) == {"spark": (1, 1, 0, True), "storm": (1, 0, 0, True)}
    with pytest.raises(ValueError, match="declare"):
        _run(spark, scratch_dir, ["kafka", "spark"])
    for _ in range(2):
        switches.switch_keywords(spark, f"{scratch_dir}/out", ["kafka", "spark"], _at(3))
        assert _run(spark, scratch_dir, ["kafka", "spark"]) == {"spark": (1, 1, 0, True), "storm": (1, 0, 0, False)}
    # A post of the old period that comes late is still tagged with the old list.
    _land(spark, f"{scratch_dir}/in", "b", (3, "spark kafka is bad"), (3, "storm"), (2, "kafka spark"))
    want = {"spark": (2, 1, 0, True), "storm": (1, 0, 0, False), "kafka": (1, 0, 1, True)}
    assert _run(spark, scratch_dir, ["kafka", "spark"]) == want == _run(spark, scratch_dir, ["kafka", "spark"])
    assert [p.keywords for p in switches.recorded_lists(spark, f"{scratch_dir}/out")] == [("spark", "storm"), ("kafka", "spark")]
    with pytest.raises(ValueError, match="after the last one"):
        switches.switch_keywords(spark, f"{scratch_dir}/out", ["flink"], _at(2))
