"""Command line: run a tracking job or a one-off report.

    python -m keyword_pulse track <job-name> [keyword ...] --source DIR --out DIR --checkpoint DIR
    python -m keyword_pulse report --tables DIR [--keywords k1,k2] [--out DIR]
    python -m keyword_pulse run <job> --tables DIR [--out DIR]
    python -m keyword_pulse list

``track`` streams landed post files (Parquet or JSON lines) and keeps the
per-keyword state, log lines and routes up to date.  Keywords narrow the feed
to posts about them first; without any it follows a one-in-ten sample.  ``report`` prints the all-time
keyword report over a folder of Parquet tables.  ``run`` runs one of the
named jobs of :mod:`keyword_pulse.plans` (``list`` shows them) and shows or
writes its result.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
import sys

from pyspark.sql import SparkSession

from keyword_pulse.functions.keywords import DEFAULT_KEYWORDS, KeywordList
from keyword_pulse.operators.aggregates import keyword_report
from keyword_pulse.sources.posts import read_posts, read_table
from keyword_pulse.streaming import jobs


def named_jobs() -> dict:
    """Every ``(spark, tables_dir)`` job defined in :mod:`keyword_pulse.plans`."""
    import keyword_pulse.plans as plans

    found = {}
    for info in pkgutil.iter_modules(plans.__path__):
        mod = importlib.import_module(f"keyword_pulse.plans.{info.name}")
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == mod.__name__ and not name.startswith("_") and params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="keyword_pulse")
    sub = parser.add_subparsers(dest="command", required=True)

    track = sub.add_parser("track", help="run a streaming tracking job")
    track.add_argument("job_name")
    track.add_argument("keywords", nargs="*")
    track.add_argument("--source", required=True, help="folder or glob of landed post files")
    track.add_argument("--format", default="parquet", choices=["parquet", "json"])
    track.add_argument("--out", required=True)
    track.add_argument("--checkpoint", required=True)
    track.add_argument("--style", default="per_post", choices=["per_post", "seeded"])
    track.add_argument("--max-files", type=int, default=100)
    track.add_argument("--once", action="store_true", help="process what has landed, then stop")

    report = sub.add_parser("report", help="print the keyword report over stored posts")
    report.add_argument("--tables", required=True)
    report.add_argument("--keywords", default=",".join(DEFAULT_KEYWORDS))
    report.add_argument("--out")

    run = sub.add_parser("run", help="run a named job over a folder of tables")
    run.add_argument("job")
    run.add_argument("--tables", required=True)
    run.add_argument("--out")
    sub.add_parser("list", help="list the named jobs")

    args = parser.parse_args(argv)
    if args.command == "list":
        for name, fn in sorted(named_jobs().items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0
    spark = SparkSession.builder.appName(f"keyword_pulse {args.command}").getOrCreate()
    if args.command == "run":
        jobs_by_name = named_jobs()
        if args.job not in jobs_by_name:
            parser.error(f"unknown job {args.job!r}; see 'list'")
        result = jobs_by_name[args.job](spark, args.tables)
        if args.out:
            result.write.mode("overwrite").parquet(args.out)
        else:
            result.show(20, truncate=False)
        return 0
    if args.command == "track":
        posts = read_posts(spark, args.source, format=args.format, streaming=True, max_files_per_trigger=args.max_files)
        trigger = {"availableNow": True} if args.once else None
        q = jobs.start_tracking_job(
            posts, args.job_name, KeywordList.of(args.keywords), args.out, args.checkpoint, style=args.style, track=bool(args.keywords), trigger=trigger
        )
        q.awaitTermination()
        return 0 if q.exception() is None else 1
    kws = KeywordList.of([k for k in args.keywords.split(",") if k != ""])
    result = keyword_report(read_table(spark, args.tables, "feed_posts", ["text"]), kws)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.orderBy("keyword").show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
