"""Streaming jobs: restart from checkpoints, replays, configuration guard."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from keyword_pulse.functions.keywords import KeywordList
from keyword_pulse.operators import running
from keyword_pulse.operators.keywords import with_first_keyword
from keyword_pulse.sinks.writers import write_json_lines
from keyword_pulse.sources.posts import read_posts
from keyword_pulse.streaming import jobs
from keyword_pulse.streaming.versioned import VersionedTable

SCHEMA = "post_id long, created_at timestamp, received_at timestamp, text string"
KW = KeywordList.default()
NOW = {"availableNow": True}

# Made-up micro-batches of posts: (post_id, seconds after midnight, text).
BATCHES = [
    [(1, 0, "Spark is GREAT"), (2, 1, "Storm is awful"), (3, 2, "nothing")],
    [(4, 3, "Storm vs Spark")],
    [(5, 4, "storm is charming"), (6, 5, "Big Data is not good")],
]


def _land(spark, landing, i):
    rows = [(pid, f"2026-03-01 00:00:{s:02d}", f"2026-03-01 00:00:{s:02d}", t) for pid, s, t in BATCHES[i]]
    df = spark.createDataFrame(rows, "post_id long, created_at string, received_at string, text string").select(
        "post_id", F.to_timestamp("created_at").alias("created_at"), F.to_timestamp("received_at").alias("received_at"), "text"
    )
    write_json_lines(df.coalesce(1), f"{landing}/batch-{i:03d}")


def _stream(spark, landing):
    return read_posts(spark, f"{landing}/*/*.json", format="json", streaming=True, schema=spark.createDataFrame([], SCHEMA).schema, max_files_per_trigger=1)


def _run(q):
    q.awaitTermination()
    assert q.exception() is None


def _report(spark, out):
    return {r["keyword"]: (r["mentions"], r["positive"], r["negative"]) for r in jobs.read_keyword_report(spark, out).collect()}


@pytest.mark.parametrize("mode", ["update", "complete"])
def test_report_survives_restart(spark, scratch_dir, mode):
    landing, out, ck = f"{scratch_dir}/landing", f"{scratch_dir}/out", f"{scratch_dir}/ck"
    _land(spark, landing, 0)
    _land(spark, landing, 1)
    _run(jobs.start_keyword_report(_stream(spark, landing), out, ck, KW, mode=mode, trigger=NOW))
    assert _report(spark, out) == {"spark": (2, 1, 0), "storm": (1, 0, 1)}
    _land(spark, landing, 2)
    _run(jobs.start_keyword_report(_stream(spark, landing), out, ck, KW, mode=mode, trigger=NOW))
    assert _report(spark, out) == {"spark": (2, 1, 0), "storm": (2, 0, 2), "big data": (1, 1, 0)}
    if mode == "update":
        changes = spark.read.parquet(f"{out}/changes").where("batch_id = 1").collect()
        assert [(r["keyword"], r["mentions"]) for r in changes] == [("spark", 2)]


def test_rating_publishes_only_changed_tallies(spark, scratch_dir):
    landing, out, ck = f"{scratch_dir}/landing", f"{scratch_dir}/out", f"{scratch_dir}/ck"
    for i in range(3):
        _land(spark, landing, i)
    _run(jobs.start_keyword_rating(_stream(spark, landing), out, ck, KW, trigger=NOW))
    changes = spark.read.parquet(f"{out}/changes")
    # The second micro-batch holds one neutral spark post: no tally changes.
    assert changes.where("batch_id = 1").count() == 0
    final = {r["keyword"]: (r["positive"], r["negative"]) for r in jobs.read_table_version(spark, out, jobs.RATING_SCHEMA).collect()}
    assert final == {"spark": (1, 0), "storm": (0, 2), "big data": (1, 0)}


def test_checkpoint_refuses_other_keywords(spark, scratch_dir):
    landing, out, ck = f"{scratch_dir}/landing", f"{scratch_dir}/out", f"{scratch_dir}/ck"
    _land(spark, landing, 0)
    _run(jobs.start_keyword_report(_stream(spark, landing), out, ck, KW, trigger=NOW))
    # State is sized to the keyword list, not to the session's shuffle partitions.
    with open(f"{ck}/offsets/0") as f:
        assert '"spark.sql.shuffle.partitions":"4"' in f.read()
    with pytest.raises(ValueError):
        jobs.start_keyword_report(_stream(spark, landing), out, ck, KeywordList.of(["storm", "spark"]), trigger=NOW)


def test_replayed_micro_batch_adds_no_copy(spark, scratch_dir):
    landing, out, ck = f"{scratch_dir}/landing", f"{scratch_dir}/out", f"{scratch_dir}/ck"
    for i in range(3):
        _land(spark, landing, i)
    _run(jobs.start_routes(_stream(spark, landing), out, ck, KW, trigger=NOW))
    first = sorted(tuple(r) for r in jobs.read_routes(spark, out).collect())
    # Forget that the last micro-batch committed, so the restart runs it again.
    last = max(int(n) for n in os.listdir(f"{ck}/commits") if n.isdigit())
    os.remove(f"{ck}/commits/{last}")
    if os.path.exists(f"{ck}/commits/.{last}.crc"):
        os.remove(f"{ck}/commits/.{last}.crc")
    _run(jobs.start_routes(_stream(spark, landing), out, ck, KW, trigger=NOW))
    again = sorted(tuple(r) for r in jobs.read_routes(spark, out).collect())
    assert again == first and len(first) == 5


@pytest.mark.parametrize("measure", ["counts", "rating"])
def test_running_stream_equals_batch(spark, scratch_dir, measure):
    landing, out, ck = f"{scratch_dir}/landing", f"{scratch_dir}/out", f"{scratch_dir}/ck"
    _land(spark, landing, 0)
    _land(spark, landing, 1)
    _run(jobs.start_running(_stream(spark, landing), out, ck, KW, measure=measure, trigger=NOW))
    _land(spark, landing, 2)
    _run(jobs.start_running(_stream(spark, landing), out, ck, KW, measure=measure, trigger=NOW))
    got = sorted(tuple(r) for r in jobs.read_running(spark, out, measure).collect())
    batch = spark.read.schema(SCHEMA).json(f"{landing}/*/*.json")
    op = running.running_counts if measure == "counts" else running.running_rating
    want = sorted(tuple(r) for r in op(batch, KW).collect())
    assert got == want and got


def test_tracking_job_state_has_every_keyword(spark, scratch_dir):
    landing, out, ck = f"{scratch_dir}/landing", f"{scratch_dir}/out", f"{scratch_dir}/ck"
    for i in range(3):
        _land(spark, landing, i)
    _run(jobs.start_tracking_job(_stream(spark, landing), "test_job", KW, out, ck, trigger=NOW))
    state = {r["keyword"]: (r["mentions"], r["positive"], r["negative"]) for r in jobs.read_tracking_state(spark, out).collect()}
    assert state == {"spark": (2, 1, 0), "storm": (2, 0, 2), "big data": (1, 1, 0), "flink": (0, 0, 0)}
    lines = {r["line"] for r in jobs.read_tracking_lines(spark, out).collect()}
    assert {"spark references: 2", "Rating of storm: pos 0, neg 2", "Keywords were not found in the tweet: nothing"} <= lines


def test_cumulative_snapshots_after_each_batch(spark, scratch_dir):
    landing, out, ck = f"{scratch_dir}/landing", f"{scratch_dir}/out", f"{scratch_dir}/ck"
    for i in range(3):
        _land(spark, landing, i)
    _run(jobs.start_cumulative_snapshots(_stream(spark, landing), out, ck, KW, trigger=NOW))
    snaps = {}
    for r in jobs.read_cumulative_snapshots(spark, out).collect():
        snaps.setdefault(r["batch_id"], {})[r["keyword"]] = r["mentions"]
    assert [snaps[b] for b in sorted(snaps)] == [
        {"spark": 1, "storm": 1},
        {"spark": 2, "storm": 1},
        {"spark": 2, "storm": 2, "big data": 1},
    ]


def test_group_posts_stream_emits_closed_intervals(spark, scratch_dir):
    landing, out, ck = f"{scratch_dir}/landing", f"{scratch_dir}/out", f"{scratch_dir}/ck"
    _land(spark, landing, 0)
    _land(spark, landing, 1)
    # A made-up post an hour later moves the watermark past the first posts.
    late = spark.createDataFrame([(9, "2026-03-01 01:00:00", "spark again")], "post_id long, ts string, text string").select(
        "post_id", F.to_timestamp("ts").alias("created_at"), F.to_timestamp("ts").alias("received_at"), "text"
    )
    write_json_lines(late, f"{landing}/batch-009")
    _run(jobs.start_group_posts(_stream(spark, landing), out, ck, KW, watermark="1 minute", trigger=NOW))
    got = sorted((r["window_start"].second, r["keyword"], tuple(r["texts"])) for r in spark.read.parquet(out).collect())
    assert got == [(0, "spark", ("spark is great",)), (1, "storm", ("storm is awful",)), (3, "spark", ("storm vs spark",))]


def test_versioned_table_keeps_old_results_readable(spark, scratch_dir):
    from keyword_pulse.streaming.versioned import VersionedTable

    schema = spark.createDataFrame([], "keyword string, mentions long").schema
    table = VersionedTable(spark, f"{scratch_dir}/t", schema)
    table.write(spark.createDataFrame([("spark", 0)], schema), 0)
    early = table.latest()
    for b in range(1, 21):
        table.write(spark.createDataFrame([("spark", b)], schema), b)
    assert early.collect()[0]["mentions"] == 0
    assert table.latest(before=7).collect()[0]["mentions"] == 6
    table.upsert(spark.createDataFrame([("storm", 1)], schema), ["keyword"], 21)
    assert sorted(tuple(r) for r in table.latest().collect()) == [("spark", 20), ("storm", 1)]
    assert table.all_versions().count() == 23


def test_a_micro_batch_lists_no_versions(spark, scratch_dir, monkeypatch):
    from keyword_pulse.streaming import versioned

    schema = spark.createDataFrame([], "keyword string, mentions long").schema
    table = versioned.VersionedTable(spark, f"{scratch_dir}/t", schema)
    for b in range(1000):
        os.makedirs(f"{scratch_dir}/t/batch_id={b}")
    table.write(spark.createDataFrame([("spark", 3)], schema), 999)
    with monkeypatch.context() as patched:
        patched.setattr(versioned, "list_dirs", lambda *_: pytest.fail("lists the versions"))
        table.upsert(spark.createDataFrame([("storm", 1)], schema), ["keyword"], 1000)
        assert table.newest(before=0) is None
    assert sorted(map(tuple, table.latest().collect())) == [("spark", 3), ("storm", 1)]
    assert table.newest(before=1001) == 1000 and table.newest(before=999) is None


def _forget_last_commit(ck):
    """Make a restart run the last micro-batch again."""
    last = max(int(n) for n in os.listdir(f"{ck}/commits") if n.isdigit())
    for name in (f"{ck}/commits/{last}", f"{ck}/commits/.{last}.crc"):
        if os.path.exists(name):
            os.remove(name)


@pytest.mark.parametrize("job", ["running", "tracking", "upsert"])
def test_replay_carries_totals_forward_once(spark, scratch_dir, job):
    landing, out, ck = f"{scratch_dir}/landing", f"{scratch_dir}/out", f"{scratch_dir}/ck"
    start, read = {
        "running": (lambda s: jobs.start_running(s, out, ck, KW, trigger=NOW), lambda: jobs.read_running(spark, out)),
        "tracking": (lambda s: jobs.start_tracking_job(s, "replayed", KW, out, ck, trigger=NOW), lambda: jobs.read_tracking_state(spark, out)),
        "upsert": (lambda s: jobs.start_keyword_report(s, out, ck, KW, trigger=NOW), lambda: jobs.read_keyword_report(spark, out)),
    }[job]
    for i in range(3):
        _land(spark, landing, i)
    _run(start(_stream(spark, landing)))
    first = sorted(tuple(r) for r in read().collect())
    _forget_last_commit(ck)
    _run(start(_stream(spark, landing)))
    assert sorted(tuple(r) for r in read().collect()) == first and first


def test_output_folder_belongs_to_one_checkpoint(spark, scratch_dir):
    landing, out, ck = f"{scratch_dir}/landing", f"{scratch_dir}/out", f"{scratch_dir}/ck"
    _land(spark, landing, 0)
    _run(jobs.start_cumulative_snapshots(_stream(spark, landing), out, ck, KW, trigger=NOW))
    with pytest.raises(ValueError, match="another checkpoint"):
        jobs.start_cumulative_snapshots(_stream(spark, landing), out, f"{ck}2", KW, trigger=NOW)
    with pytest.raises(ValueError, match="another output folder"):
        jobs.start_cumulative_snapshots(_stream(spark, landing), f"{out}2", ck, KW, trigger=NOW)
    with pytest.raises(ValueError, match="another keyword list"):
        jobs.start_cumulative_snapshots(_stream(spark, landing), out, ck, KeywordList.of(["storm"]), trigger=NOW)


def test_printed_posts_are_limited_per_micro_batch(spark, scratch_dir, capfd):
    landing, ck = f"{scratch_dir}/landing", f"{scratch_dir}/ck"
    for i in range(2):
        _land(spark, landing, i)
    _run(jobs.start_print_posts(_stream(spark, landing).select("post_id", "text"), ck, 2, trigger=NOW))
    printed = capfd.readouterr().out
    assert printed.count("-- micro-batch") == 2
    assert sum(text in printed for _, _, text in BATCHES[0]) == 2 and "Storm vs Spark" in printed


def test_running_totals_shuffle_a_micro_batch_once(spark, scratch_dir):
    posts = spark.createDataFrame([(1, None, "spark")], "post_id long, received_at timestamp, text string")
    searched = with_first_keyword(posts, KW).withColumn("sentiment", F.lit("neutral")).persist()
    state = VersionedTable(spark, f"{scratch_dir}/state", jobs.STATE_SCHEMA)
    totals, _, _ = jobs._running_step(searched, 0, KW, state, bucket="1 second", seed_all=True)
    plan = totals._jdf.queryExecution().executedPlan().toString()
    searched.unpersist()
    assert plan.count("REPARTITION_BY_COL") == 1


def test_running_sums_of_cached_rows_are_the_same(spark):
    # Made-up posts: copies, posts without a time or keyword, and gaps from none to days.
    rows = [(i % 37, None if i % 11 == 0 else (i * i) % 500 * 997, (None, "spark", "storm")[i % 3], i % 37 % 2) for i in range(300)]
    posts = spark.createDataFrame(rows, "post_id long, second long, keyword string, good int").withColumn("at", F.timestamp_seconds("second"))

    def sums(df, cached):
        out = running.running_sums(df, ["keyword"], running.time_bucket(F.col("at"), "1 second"), ["at", "post_id"], {"n": F.lit(1), "good_n": F.col("good")}, cached=cached)
        return sorted((tuple(r) for r in out.collect()), key=repr)

    read_once = sums(posts, False)
    assert sums(posts.persist(), True) == read_once and len(read_once) == 200
    posts.unpersist()


def test_changed_totals_are_found_once(spark, scratch_dir, monkeypatch):
    plans, upsert = [], VersionedTable.upsert

    def seen(table, changed, key, batch_id):
        plans.append(changed._jdf.queryExecution().optimizedPlan().toString())
        upsert(table, changed, key, batch_id)

    monkeypatch.setattr(VersionedTable, "upsert", seen)
    landing, out, ck = f"{scratch_dir}/landing", f"{scratch_dir}/out", f"{scratch_dir}/ck"
    for i in range(2):
        _land(spark, landing, i)
    _run(jobs.start_keyword_report(_stream(spark, landing), out, ck, KW, trigger=NOW))
    assert len(plans) == 2 and not any("Join" in plan for plan in plans)
    assert _report(spark, out) == {"spark": (2, 1, 0), "storm": (1, 0, 1)}
