"""Raw landed JSON lines of the feed: strict parsing, notices, quarantine.

Each line is parsed with Spark's variant JSON parser, whose value types are
exact.  That lets a line be rejected when a member has the wrong JSON type
(``post_id`` given as a string, ``text`` given as a number, a numeric
``ts``), which a schema-driven JSON read would quietly coerce.  Everything
stays a JVM expression; no row goes through Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RAW_FEED_COLUMNS: tuple[str, ...] = ("line_id", "post_id", "ts", "text", "notice", "corrupt")

# Notice kinds a feed interleaves with posts.
NOTICE_KINDS: tuple[str, ...] = ("delete", "limit", "scrub_geo", "stall", "error")

_INTEGRAL = ("BIGINT", "INT", "SMALLINT", "TINYINT")
# ISO 8601: date, T or a space, time with optional fraction, optional Z or offset.
_ISO_TS = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(\.\d{1,9})?)(Z|[+-]\d{2}(?::?\d{2})?)?$"


def _member(v: Column, name: str) -> Column:
    return F.variant_get(v, f"$.{name}", "variant")


def _json_type(v: Column, name: str) -> Column:
    """Type name of member ``name``; null when absent, ``VOID`` for JSON null."""
    return F.schema_of_variant(_member(v, name))


def _absent_or_null(t: Column) -> Column:
    return t.isNull() | (t == F.lit("VOID"))


def parse_timestamp(s: Column) -> Column:
    """ISO 8601 text to a timestamp; text without a zone is taken as UTC.

    Accepts ``T`` or a space between date and time, an optional fraction and
    ``Z`` or an offset.  Null for anything else, including bare dates and
    numbers.  The result does not depend on the session time zone.
    """
    date = F.regexp_extract(s, _ISO_TS, 1)
    time = F.regexp_extract(s, _ISO_TS, 2)
    zone = F.regexp_extract(s, _ISO_TS, 4)
    # "+0200" and "+02" -> "+02:00"; no zone -> "Z".
    zone = F.when(zone == "", F.lit("Z")).otherwise(
        F.regexp_replace(F.regexp_replace(zone, r"^([+-]\d{2})$", "$1:00"), r"^([+-]\d{2})(\d{2})$", "$1:$2")
    )
    iso = F.concat(date, F.lit("T"), time, zone)
    return F.when(s.rlike(_ISO_TS), iso.try_cast("timestamp"))


_MEMBERS = {"post_id": "bigint", "ts": "string", "text": "string", "notice": "string"}
_AUTHOR = {"user_id": "bigint", "lang": "string"}


def parse_feed_lines(lines: DataFrame, *, line_col: str = "line", with_author: bool = False) -> DataFrame:
    """Parse each line into ``post_id, ts, text, notice`` plus a ``corrupt`` flag.

    A line is corrupt when it is not one JSON object (empty, blank, cut short,
    HTML, ``null``, an array, anything behind the object, a member name twice), or when ``post_id`` is not an integer, ``text``
    or ``notice`` is not a string, or ``ts`` is not a readable ISO 8601 string.
    Absent members and JSON nulls are fine and give null.  Corrupt lines keep
    all parsed fields null.  With ``with_author`` the schema also holds
    ``user_id`` (integer) and ``lang`` (string).  Input columns pass through.

    Each line is parsed once; every member is extracted once, and its JSON
    type and typed value are read from that extract.
    """
    members = dict(_MEMBERS, **(_AUTHOR if with_author else {}))
    # The parser stops behind the first value.  The line is put in an array with its own
    # checksum behind it: only if exactly one value stands in the line does the checksum come second.
    mark = F.md5(F.col(line_col).cast("binary"))
    both = F.try_parse_json(F.concat(F.lit("["), F.col(line_col), F.lit(',"'), mark, F.lit('"]')))
    framed = lines.select("*", both.alias("_both"), mark.alias("_mark"))
    alone = F.try_variant_get("_both", "$[1]", "string") == F.col("_mark")
    parsed = framed.select(*lines.columns, F.when(alone, F.variant_get("_both", "$[0]", "variant")).alias("_v"))
    extracted = parsed.select("*", *[_member(F.col("_v"), m).alias(f"_m_{m}") for m in members])
    typed = extracted.select(
        "*",
        F.schema_of_variant("_v").alias("_top"),
        *[F.schema_of_variant(f"_m_{m}").alias(f"_t_{m}") for m in members],
        *[F.try_variant_get(f"_m_{m}", "$", kind).alias(f"_x_{m}") for m, kind in members.items()],
    ).withColumn("_x_ts", parse_timestamp(F.col("_x_ts")))

    def t(m: str) -> Column:
        return F.col(f"_t_{m}")

    def x(m: str) -> Column:
        return F.col(f"_x_{m}")

    ok = F.col("_v").isNotNull() & F.col("_top").startswith("OBJECT")
    for m, kind in members.items():
        if m == "ts":
            ok = ok & (_absent_or_null(t(m)) | ((t(m) == "STRING") & x(m).isNotNull()))
        elif kind == "bigint":
            ok = ok & (_absent_or_null(t(m)) | (t(m).isin(*_INTEGRAL) & x(m).isNotNull()))
        else:
            ok = ok & (_absent_or_null(t(m)) | (t(m) == "STRING"))
    corrupt = F.coalesce(~ok, F.lit(True))
    fields = F.struct(*[F.when(~corrupt, x(m)).alias(m) for m in members], corrupt.alias("corrupt"))
    # Generating the parsed row keeps later filters (posts only, corrupt only)
    # above the parse; pushed below it, they would parse each line again.
    return typed.select(*lines.columns, F.inline(F.array(fields)))


def read_posts_json(lines: DataFrame) -> DataFrame:
    """Raw-feed rows: ``line_id, post_id, ts, text, notice, corrupt``."""
    return parse_feed_lines(lines).select(*RAW_FEED_COLUMNS)


def is_post(raw: DataFrame | None = None) -> Column:
    """A kept post: not corrupt, no notice, text present (may be empty)."""
    return ~F.col("corrupt") & F.col("notice").isNull() & F.col("text").isNotNull()


def drop_notices(raw: DataFrame) -> DataFrame:
    """Keep posts only.  Deletion notices remove nothing; repeats stay."""
    return raw.where(is_post()).select("post_id", "ts", "text")


def quarantine_bad_lines(parsed: DataFrame) -> DataFrame:
    """Corrupt lines with where they came from, byte for byte as received."""
    return parsed.where(F.col("corrupt")).select("line_id", "landed_file", "line_no", "line")


def feed_notice_counts(parsed: DataFrame) -> DataFrame:
    """Per landed file: lines, posts, each notice kind, corrupt and other lines."""
    ok = ~F.col("corrupt")
    kinds = [F.count_if(ok & (F.col("notice") == k)).alias(f"{k}s") for k in NOTICE_KINDS]
    other = ok & ~is_post() & (F.col("notice").isNull() | ~F.col("notice").isin(*NOTICE_KINDS))
    return parsed.groupBy("landed_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(is_post()).alias("posts"),
        *kinds,
        F.count_if(F.col("corrupt")).alias("corrupt"),
        F.count_if(other).alias("other"),
    )


def privacy_notices(parsed: DataFrame) -> DataFrame:
    """Deletion and location-removal notices: ``notice, post_id, user_id, up_to_post_id``.

    An id that is absent or no JSON integer is null.
    """
    asked = parsed.where(~F.col("corrupt") & F.col("notice").isin("delete", "scrub_geo"))
    v = F.try_parse_json("line")
    ids = [
        F.when(_json_type(v, m).isin(*_INTEGRAL), F.try_variant_get(v, f"$.{m}", "bigint")).alias(m)
        for m in ("post_id", "user_id", "up_to_post_id")
    ]
    return asked.select("notice", *ids)
