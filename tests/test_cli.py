"""The command line runs named jobs and writes their results."""

from __future__ import annotations

from keyword_pulse.__main__ import main, named_jobs


def test_named_jobs_are_listed():
    jobs = named_jobs()
    assert {"keyword_report", "running_counts", "ingest_landed_feed", "multi_list_report"} <= set(jobs)


def test_run_and_report_write_results(spark, tables, scratch_dir):
    assert main(["run", "keyword_counts", "--tables", tables, "--out", f"{scratch_dir}/counts"]) == 0
    counts = {r["keyword"]: r["mentions"] for r in spark.read.parquet(f"{scratch_dir}/counts").collect()}
    assert set(counts) == {"spark", "storm", "big data", "flink"}
    assert main(["report", "--tables", tables, "--keywords", "storm,spark", "--out", f"{scratch_dir}/report"]) == 0
    report = {r["keyword"]: r["mentions"] for r in spark.read.parquet(f"{scratch_dir}/report").collect()}
    assert report["storm"] >= counts["storm"] and set(report) == {"storm", "spark"}
