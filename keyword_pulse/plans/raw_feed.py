"""Jobs over raw landed JSON lines of the feed (``feed_lines``)."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyword_pulse.functions.keywords import KeywordList
from keyword_pulse.functions.text import utc_date
from keyword_pulse.operators import aggregates as agg
from keyword_pulse.plans.sql import LOWER_TEXT, first_keyword, sentiment
from keyword_pulse.session import work_dir
from keyword_pulse.sinks.writers import read_table as read_written
from keyword_pulse.sinks.writers import write_table
from keyword_pulse.sources import raw_feed as rf
from keyword_pulse.sources.posts import read_table
from keyword_pulse.streaming.versioned import VersionedTable


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_lines", ["line_id", "landed_file", "line_no", "line"])


# The strict parse restated with DuckDB's JSON functions.
_INT = "('UBIGINT', 'BIGINT')"
_ISO = r"'^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:?\d{2})?$'"


def _member_ok(member: str, types: str) -> str:
    t = f"json_type(j, '$.{member}')"
    return f"({t} IS NULL OR {t} = 'NULL' OR {t} IN {types})"


_TS_TEXT = "(j->>'$.ts')"
_TS = (
    f"(CASE WHEN regexp_matches({_TS_TEXT}, {_ISO}) THEN try_cast(CASE WHEN regexp_matches({_TS_TEXT}, "
    f"'(Z|[+-]\\d{{2}}:?\\d{{2}})$') THEN {_TS_TEXT} ELSE {_TS_TEXT} || '+00:00' END AS TIMESTAMPTZ) END)"
)
_OK = (
    "(j IS NOT NULL AND json_type(j) = 'OBJECT' "
    f"AND ({_member_ok('post_id', _INT)} AND (coalesce(json_type(j, '$.post_id') NOT IN {_INT}, true) "
    "OR try_cast(j->>'$.post_id' AS BIGINT) IS NOT NULL)) "
    f"AND {_member_ok('text', "('VARCHAR')")} AND {_member_ok('notice', "('VARCHAR')")} "
    f"AND (json_type(j, '$.ts') IS NULL OR json_type(j, '$.ts') = 'NULL' "
    f"OR (json_type(j, '$.ts') = 'VARCHAR' AND {_TS} IS NOT NULL)))"
)
_AUTHOR_OK = (
    f"({_member_ok('user_id', _INT)} AND (coalesce(json_type(j, '$.user_id') NOT IN {_INT}, true) "
    "OR try_cast(j->>'$.user_id' AS BIGINT) IS NOT NULL) "
    f"AND {_member_ok('lang', "('VARCHAR')")})"
)
_JSON_LINES = "SELECT *, CASE WHEN json_valid(line) THEN CAST(line AS JSON) END AS j FROM feed_lines"
PARSED_LINES = f"""
SELECT line_id, landed_file, line_no, line, corrupt,
       CASE WHEN NOT corrupt THEN CAST(j->>'$.post_id' AS BIGINT) END AS post_id,
       CASE WHEN NOT corrupt THEN {_TS} END AS ts,
       CASE WHEN NOT corrupt THEN j->>'$.text' END AS text,
       CASE WHEN NOT corrupt THEN j->>'$.notice' END AS notice
FROM (SELECT *, NOT coalesce({_OK}, false) AS corrupt FROM ({_JSON_LINES}))
"""

READ_POSTS_JSON_SQL = f"SELECT line_id, post_id, ts, text, notice, corrupt FROM ({PARSED_LINES})"


def read_posts_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed lines parsed with the fixed schema, corrupt lines flagged."""
    return rf.read_posts_json(_lines(spark, tables_dir).select("line_id", "line"))


DROP_NOTICES_SQL = (
    f"SELECT post_id, ts, text FROM ({PARSED_LINES}) WHERE NOT corrupt AND notice IS NULL AND text IS NOT NULL"
)


def drop_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts only: notices, corrupt lines and text-less objects are dropped."""
    return rf.drop_notices(rf.read_posts_json(_lines(spark, tables_dir).select("line_id", "line")))


QUARANTINE_BAD_LINES_SQL = f"SELECT line_id, landed_file, line_no, line FROM ({PARSED_LINES}) WHERE corrupt"


def quarantine_bad_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Corrupt lines written to their own table, with file and line number."""
    out = out_dir or work_dir(spark, "quarantine", fresh=True)
    bad = rf.quarantine_bad_lines(rf.parse_feed_lines(_lines(spark, tables_dir)))
    write_table(bad, out)
    return read_written(spark, out, bad.schema)


FEED_NOTICE_COUNTS_SQL = f"""
WITH p AS ({PARSED_LINES})
SELECT landed_file, count(*) AS lines,
       count(*) FILTER (WHERE NOT corrupt AND notice IS NULL AND text IS NOT NULL) AS posts,
       count(*) FILTER (WHERE NOT corrupt AND notice = 'delete') AS deletes,
       count(*) FILTER (WHERE NOT corrupt AND notice = 'limit') AS limits,
       count(*) FILTER (WHERE NOT corrupt AND notice = 'scrub_geo') AS scrub_geos,
       count(*) FILTER (WHERE NOT corrupt AND notice = 'stall') AS stalls,
       count(*) FILTER (WHERE NOT corrupt AND notice = 'error') AS errors,
       count(*) FILTER (WHERE corrupt) AS corrupt,
       count(*) FILTER (WHERE NOT corrupt AND ((notice IS NULL AND text IS NULL)
           OR notice NOT IN ('delete', 'limit', 'scrub_geo', 'stall', 'error'))) AS other
FROM p GROUP BY landed_file
"""


def feed_notice_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: posts, each notice kind, corrupt and other lines."""
    return rf.feed_notice_counts(rf.parse_feed_lines(_lines(spark, tables_dir)))


RAW_FEED_KEYWORD_REPORT_SQL = f"""
WITH p AS (SELECT {LOWER_TEXT} AS t FROM ({PARSED_LINES})
           WHERE NOT corrupt AND notice IS NULL AND text IS NOT NULL),
r AS (SELECT {first_keyword('t')} AS keyword, {sentiment('t')} AS sentiment FROM p)
SELECT keyword, count(*) AS mentions, count(*) + 1 AS score,
       count(*) FILTER (WHERE sentiment = 'positive') AS positive,
       count(*) FILTER (WHERE sentiment = 'negative') AS negative
FROM r WHERE keyword IS NOT NULL GROUP BY keyword
"""


def raw_feed_keyword_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyword report straight from raw landed lines."""
    posts = rf.drop_notices(rf.read_posts_json(_lines(spark, tables_dir).select("line_id", "line")))
    return agg.keyword_report(posts, KeywordList.default())


INGEST_LANDED_FEED_SQL = f"""
SELECT line_id, CAST(j->>'$.post_id' AS BIGINT) AS post_id, {_TS} AS ts, j->>'$.text' AS text,
       CAST(j->>'$.user_id' AS BIGINT) AS user_id, j->>'$.lang' AS lang
FROM ({_JSON_LINES})
WHERE coalesce({_OK} AND {_AUTHOR_OK}, false) AND j->>'$.notice' IS NULL AND j->>'$.text' IS NOT NULL
"""


def ingest_landed_feed(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Landed lines to a clean posts table, with quarantine and notice counts.

    Each run adds a folder ``batch_id=N`` to ``posts/`` (by UTC posting day), ``quarantine/``
    and ``notice_counts/`` under ``out_dir``; the posts of all runs are returned, read back.
    A landed file is taken in once: later runs pass over files that ``notice_counts/`` has, so
    a rerun adds nothing.  The counts are written last, so a run that was stopped is not
    counted, and the next one replaces its folders.
    """
    out = out_dir or work_dir(spark, "ingest_landed_feed", fresh=True)
    lines = _lines(spark, tables_dir)
    counts = VersionedTable(spark, f"{out}/notice_counts", rf.feed_notice_counts(rf.parse_feed_lines(lines)).schema)
    run = (counts.newest() or 0) + 1
    files = lines.select(F.col("landed_file").alias("file")).distinct()
    again = counts.all_versions().select("landed_file").join(files, F.col("landed_file").eqNullSafe(F.col("file"))).select("file")
    if run > 1 and not again.isEmpty():
        lines = lines.join(again, F.col("landed_file").eqNullSafe(F.col("file")), "left_anti")
    # Three outputs come from one parse: keep the parsed lines for the three
    # writes (blocks lost with an executor are recomputed from the lines).
    parsed = rf.parse_feed_lines(lines, with_author=True).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        posts = parsed.where(rf.is_post()).select(
            "line_id", "post_id", "ts", "text", "user_id", "lang", utc_date(F.col("ts")).alias("post_day")
        )
        write_table(posts, f"{out}/posts/batch_id={run}", partition_by=["post_day"])
        write_table(rf.quarantine_bad_lines(parsed), f"{out}/quarantine/batch_id={run}")
        counts.write(rf.feed_notice_counts(parsed), run)
    finally:
        parsed.unpersist()
    back = read_written(spark, f"{out}/posts", posts.schema)
    return back.select("line_id", "post_id", "ts", "text", "user_id", "lang")
