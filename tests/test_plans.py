"""Physical plans: one shuffle, one lowering, no Python, pruned scans."""

from __future__ import annotations

import os

from keyword_pulse.functions.keywords import KeywordList
from keyword_pulse.operators import aggregates as agg
from keyword_pulse.operators import insights, running


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _posts(spark, tables):
    return spark.read.parquet(os.path.join(tables, "feed_posts.parquet"))


def test_report_plan(spark, tables):
    plan = _plan(agg.keyword_report(_posts(spark, tables), KeywordList.default()))
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.count("lower(") == 1
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "ReadSchema: struct<text:string>" in plan


def test_multi_list_plan_lowers_once(spark, tables):
    lists = [(1, KeywordList.default()), (2, KeywordList.of(["storm", "spark"]))]
    plan = _plan(agg.multi_list_report(_posts(spark, tables), lists))
    assert plan.count("lower(") == 1
    assert plan.count("Exchange hashpartitioning") == 1


def test_running_sums_reuse_the_shuffle(spark, tables):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(running.running_counts(_posts(spark, tables), KeywordList.default()))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "ReusedExchange" in plan
    assert "EvalPython" not in plan


def test_suggestions_remember_no_ids_before_they_are_dealt_out(spark, tables):
    plan = _plan(insights.keyword_suggestions(_posts(spark, tables), KeywordList.default())).splitlines()
    below = [after for line, after in zip(plan, plan[1:]) if "Exchange hashpartitioning" in line and ("post_id" in line or "user_id" in line)]
    assert below and not any("Aggregate" in line for line in below)


def test_suggestions_shuffle_texts_and_not_the_terms_of_each_account(spark, tables):
    plan = _plan(insights.keyword_suggestions(_posts(spark, tables), KeywordList.default()))
    dealt = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert not any("term" in line and "user_id" in line for line in dealt)
    # The texts are dealt out once by post and once by account.
    assert sum("post_id" in line for line in dealt) == 1 and sum("user_id" in line for line in dealt) == 1
