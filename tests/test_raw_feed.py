"""Parsing raw landed lines: corrupt lines, notices, timestamps."""

from __future__ import annotations

import datetime as dt

from keyword_pulse.sources import raw_feed as rf

# Lines made up for the test; the cut-short last line is deliberate.
LINES = [
    '{"post_id":1,"ts":"2024-01-01T00:00:00Z","text":"Spark is GREAT"}',
    '{"notice":"delete","post_id":1}',
    '{"notice":"limit"}',
    '{"notice":"scrub_geo"}',
    '{"notice":"stall"}',
    '{"post_id":2,"ts":"2024-01-01T00:00:01Z","text":"Storm\\nis awful"}',
    '{"post_id":3,"text":null}',
    '{"post_id":4,"text":"Spark is good","ts":',
    '{"post_id":"5","text":"id as a string"}',
    '{"post_id":6,"text":7}',
    '{"post_id":7,"ts":1700000000,"text":"numeric ts"}',
    '{"post_id":8,"ts":"2024-01-01 02:00:00","text":"no zone"}',
    '{"post_id":9,"ts":"2024-01-01T02:00:00.123456+02:00","text":"offset \\ud83d\\ude80"}',
    "null",
    "[]",
    "{}",
    "",
    "\r",
    "<html><body>503</body></html>",
    '{"post_id":10,"text":""}',
]


def parsed(spark):
    df = spark.createDataFrame([(i, "f", i + 1, l) for i, l in enumerate(LINES)], "line_id long, landed_file string, line_no int, line string")
    return rf.parse_feed_lines(df)


def test_corrupt_flags(spark):
    got = {r["line_id"]: r["corrupt"] for r in parsed(spark).collect()}
    corrupt = {i for i, v in got.items() if v}
    assert corrupt == {7, 8, 9, 10, 13, 14, 16, 17, 18}


def test_posts_kept(spark):
    posts = rf.drop_notices(parsed(spark)).collect()
    assert sorted(r["post_id"] for r in posts) == [1, 2, 8, 9, 10]
    by_id = {r["post_id"]: r for r in posts}
    assert by_id[2]["text"] == "Storm\nis awful"
    assert by_id[9]["text"] == "offset \U0001f680"
    assert by_id[8]["ts"] == dt.datetime(2024, 1, 1, 2, 0, 0)
    assert by_id[9]["ts"] == dt.datetime(2024, 1, 1, 0, 0, 0, 123456)


def test_notice_counts_cover_every_line(spark):
    row = rf.feed_notice_counts(parsed(spark)).collect()[0]
    parts = ["posts", "deletes", "limits", "scrub_geos", "stalls", "errors", "corrupt", "other"]
    assert sum(row[p] for p in parts) == row["lines"] == len(LINES)
    assert (row["posts"], row["deletes"], row["corrupt"], row["other"]) == (5, 1, 9, 2)


def test_quarantine_keeps_lines_exactly(spark):
    bad = rf.quarantine_bad_lines(parsed(spark)).collect()
    assert {r["line"] for r in bad} == {LINES[i] for i in (7, 8, 9, 10, 13, 14, 16, 17, 18)}


def test_line_must_be_exactly_one_object(spark):
    """Lines made up for the test, most of them broken on purpose."""
    one = '{"post_id":1,"text":"a"}'
    cases = {
        one: False, f"  {one} \t": False, f"{one} {one}": True, f"{one} garbage": True, one + "}": True, f"{one}]": True, f"{one},{one}": True,
        f"{one},": True, f'{one},"x"': True, f"{one}],[{one}": True, '{"post_id":1,"post_id":2,"text":"a"}': True,
        '{"post_id":1,"ts":"2024-01-01T02:00:00+02","text":"a"}': False, '{"post_id":1,"ts":"2024-01-01T02:00+02","text":"a"}': True,
    }
    df = spark.createDataFrame([(i, "f", i, line) for i, line in enumerate(cases)], "line_id long, landed_file string, line_no int, line string")
    found = {r["line"]: (r["corrupt"], r["ts"]) for r in rf.parse_feed_lines(df).collect()}
    assert {line: corrupt for line, (corrupt, _) in found.items()} == cases
    assert dt.datetime(2024, 1, 1) in {ts for _, ts in found.values()}


def test_new_files_add_to_what_was_ingested(spark, scratch_dir):
    from keyword_pulse.plans.raw_feed import ingest_landed_feed

    def ingest(name, rows):
        df = spark.createDataFrame([(i, file, i, line) for i, file, line in rows], "line_id long, landed_file string, line_no int, line string")
        df.write.mode("overwrite").parquet(f"{scratch_dir}/{name}/feed_lines.parquet")
        return sorted(r["line_id"] for r in ingest_landed_feed(spark, f"{scratch_dir}/{name}", f"{scratch_dir}/out").collect())

    day = '"ts":"2024-01-01T00:00:00Z"'
    first = [(1, "landing/a", f'{{"post_id":1,{day},"text":"a"}}'), (2, "landing/a", "broken")]
    second = [(3, "landing/b", f'{{"post_id":2,{day},"text":"b"}}'), (4, "landing/b", "broken too")]
    assert ingest("one", first) == [1]
    assert ingest("two", second) == [1, 3]
    assert ingest("two", second) == [1, 3]
    # A run that was stopped before its counts were written leaves posts that the next one replaces.
    spark.read.parquet(f"{scratch_dir}/out/posts/batch_id=1").write.parquet(f"{scratch_dir}/out/posts/batch_id=4")
    assert ingest("both", [*second, (5, "landing/c", f'{{"post_id":3,{day},"text":"c"}}')]) == [1, 3, 5]
    assert spark.read.parquet(f"{scratch_dir}/out/quarantine").count() == 2
    assert spark.read.parquet(f"{scratch_dir}/out/notice_counts").count() == 3
