"""Posts as stored tables or as an unbounded stream of landed files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PLACE_TYPE = T.StructType(
    [T.StructField("country_code", T.StringType()), T.StructField("full_name", T.StringType())]
)

# The parsed feed as the tracker stores it.  Fixed here, never inferred.
FEED_POSTS_SCHEMA = T.StructType(
    [
        T.StructField("post_id", T.LongType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("lang", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("hashtags", T.ArrayType(T.StringType())),
        T.StructField("reply_to_post_id", T.LongType()),
        T.StructField("repost_of_post_id", T.LongType()),
        T.StructField("client", T.StringType()),
        T.StructField("place", PLACE_TYPE),
    ]
)

POST_COLUMNS: tuple[str, ...] = ("post_id", "created_at", "received_at", "user_id", "lang", "text")


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read one Parquet table, keeping only ``columns`` so the scan prunes."""
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df


def read_posts(
    spark: SparkSession,
    path: str,
    *,
    format: str = "parquet",
    streaming: bool = False,
    schema: T.StructType = FEED_POSTS_SCHEMA,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Bring landed posts in with a fixed schema, as a batch or as a stream.

    JSON timestamps are read in UTC with microseconds; files that arrive later
    are picked up by the next micro-batch of a stream, at most
    ``max_files_per_trigger`` files at a time.
    """
    reader = spark.readStream if streaming else spark.read
    reader = reader.schema(schema).format(format)
    if format == "json":
        reader = reader.option("timeZone", "UTC").option("timestampFormat", JSON_TIMESTAMP_FORMAT)
        reader = reader.option("mode", "PERMISSIVE")
    if streaming and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.load(path)


# Microsecond ISO 8601 with an explicit offset, so a round trip keeps the instant.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
