"""Batch writers.  Every writer overwrites what it owns, so a rerun or a
replayed micro-batch replaces its output instead of adding a second copy;
readers always use an explicit schema, never inference."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyword_pulse.functions.text import utc_date
from keyword_pulse.sources.posts import JSON_TIMESTAMP_FORMAT


def write_table(df: DataFrame, path: str, *, partition_by: list[str] | None = None, dynamic: bool = False) -> None:
    """Overwrite a Parquet table; with ``dynamic`` only the partitions written are replaced.

    Partitioned tables are rebalanced on their partition columns first: rows
    of one folder go to few tasks (not one file per task and folder), and
    adaptive execution splits a folder that holds a large share of the rows
    over several tasks instead of one.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
        if dynamic:
            w = w.option("partitionOverwriteMode", "dynamic")
    w.parquet(path)


def read_table(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def write_report(report: DataFrame, path: str) -> DataFrame:
    """Publish a per-keyword report; writing it again leaves one row per keyword."""
    write_table(report, path)
    return read_table(report.sparkSession, path, report.schema)


def route_by_keyword(tagged: DataFrame, path: str, columns: tuple[str, ...] = ("post_id", "text")) -> DataFrame:
    """Write one folder per keyword (``keyword=<value>``) in a single pass.

    Each folder is readable alone; reading the whole path with an explicit
    schema keeps keyword values exactly (``big data``, ``007``).
    """
    out = tagged.select(*columns, "keyword")
    write_table(out, path, partition_by=["keyword"])
    return read_table(out.sparkSession, path, out.schema)


def read_route(spark: SparkSession, path: str, keyword: str, schema: T.StructType) -> DataFrame:
    """One keyword's folder read alone, with the keyword added back."""
    from keyword_pulse.sinks.paths import partition_dir

    body = T.StructType([f for f in schema.fields if f.name != "keyword"])
    return spark.read.schema(body).parquet(f"{path.rstrip('/')}/{partition_dir('keyword', keyword)}").withColumn(
        "keyword", F.lit(keyword)
    )


def write_rated_posts(rated: DataFrame, path: str) -> DataFrame:
    """Tagged and rated posts, partitioned by keyword and UTC posting day.

    A rerun replaces the table.  Rows without a posting time land in the
    default partition for a null day.
    """
    cols = ["post_id", "created_at", "received_at", "text", "keyword", "sentiment"]
    out = rated.select(*cols, utc_date(F.col("created_at")).alias("post_day"))
    write_table(out, path, partition_by=["keyword", "post_day"])
    return read_table(out.sparkSession, path, out.schema).select(*cols)


def write_json_lines(df: DataFrame, path: str) -> None:
    """JSON-lines files, timestamps as microsecond ISO 8601 with an offset."""
    df.write.mode("overwrite").option("timestampFormat", JSON_TIMESTAMP_FORMAT).option(
        "timeZone", "UTC"
    ).option("ignoreNullFields", "true").json(path)


def print_posts(posts: DataFrame, n: int = 20) -> None:
    """Debug sink: show at most ``n`` posts, untruncated."""
    posts.show(n, truncate=False)
