"""Suggested keywords, counted by hand."""

from __future__ import annotations

import pytest

from keyword_pulse.operators import insights

# Posts made up for the test, with repeats, missing values and empty texts: (post_id, user_id, text).
POSTS = [
    (1, 7, "Kafka rocks"), (1, 7, "Kafka rocks"), (2, 7, "kafka  rocks"), (3, 7, "kafka on spark"), (4, 8, "kafka"), (4, 9, "kafka rocks"),
    (5, None, "kafka"), (None, 10, "kafka"), (6, 8, None), (7, 8, ""), (8, 7, "rocks\nkafka"), (9, 8, "spark only"),
]
# term: (missed_posts, missed_accounts, tagged_posts)
WANT = {"kafka": (5, 4, 1), "rocks": (4, 2, 0), "kafka rocks": (2, 2, 0)}


@pytest.mark.parametrize("busy", [0, 2, 1_000])
def test_every_account_counts_once_whether_busy_or_not(spark, monkeypatch, busy):
    monkeypatch.setattr(insights, "BUSY_POSTS", busy)
    posts = spark.createDataFrame(POSTS, "post_id long, user_id long, text string").repartition(3)
    rows = insights.keyword_suggestions(posts).collect()
    assert {r["term"]: (r["missed_posts"], r["missed_accounts"], r["tagged_posts"]) for r in rows} == WANT and len(rows) == len(WANT)


def test_no_posts_give_no_suggestions(spark):
    assert insights.keyword_suggestions(spark.createDataFrame([], "post_id long, user_id long, text string")).collect() == []
