"""Lists of thousands of keywords give the same rows as a search for each keyword."""

import random

from pyspark.sql import functions as F

from keyword_pulse.functions.keywords import KeywordList
from keyword_pulse.operators.keywords import tag_keyword, track_filter, unmatched_posts

LETTERS = ["a", "b", "ab", "ba", "c", "é", "ς", "😀", "x+", "(", "[", "\\", "$", " ", "\n", "1", "@"]


def sample(rng: random.Random, size: int) -> str:
    return "".join(rng.choices(LETTERS, k=size))


def rows(spark):
    rng = random.Random(20)
    texts = [sample(rng, rng.randint(0, 12)) for _ in range(700)] + [None, "", "AB aB", "İx", sample(rng, 3000)]
    return spark.createDataFrame([*enumerate(texts)], "post_id long, text string").withColumn("low", F.lower("text")).cache()


def test_equals_a_search_for_each_keyword(spark):
    rng = random.Random(21)
    kws = KeywordList.of(dict.fromkeys(sample(rng, rng.randint(2, 5)) for _ in range(5000)))
    posts = rows(spark)
    want = {r.post_id: next((k for k in kws if r.low is not None and k in r.low), None) for r in posts.collect()}
    found = {r.post_id: r.keyword for r in tag_keyword(posts, kws).collect()}
    assert found == {i: k for i, k in want.items() if k is not None} and len(set(found.values())) > 100
    assert {r.post_id for r in unmatched_posts(posts, kws).collect()} == {r.post_id for r in posts.where("text is not null").collect()} - found.keys()


def test_tracking_equals_a_search_for_each_term(spark):
    rng = random.Random(22)
    kws = KeywordList.of(dict.fromkeys(f"{sample(rng, 3)} {sample(rng, 3)}" for _ in range(1000)), warn=False)
    kws = KeywordList.of((k for k in kws if k.strip(" ")), warn=False)
    posts = rows(spark)
    want = {r.post_id for r in posts.collect() if r.low is not None and any(all(t in r.low for t in terms) for terms in kws.track_terms())}
    assert {r.post_id for r in track_filter(posts, kws).collect()} == want and 50 < len(want) < 700
    blank = KeywordList.of([*kws, "  "], warn=False)
    assert track_filter(posts, blank).count() == posts.where("text is not null").count()


def test_tables_are_constants_of_the_plan(spark):
    plan = tag_keyword(rows(spark), [f"word{i}" for i in range(2000)])._jdf.queryExecution().optimizedPlan().toString()
    assert "from_json" not in plan
