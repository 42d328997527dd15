"""Tracking configurations: keyword lists and user-supplied lexicons.

Both tables are configuration, fixed in size whatever the feed volume.  The
validated lists and lexicons become literal expressions, so they are read
once on the driver; the posts themselves never are.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyword_pulse.functions.keywords import KeywordList
from keyword_pulse.functions.lexicon import Lexicon

OK, EMPTY, REJECTED = "ok", "empty", "rejected"


def validate_keyword_lists(keyword_lists: DataFrame) -> DataFrame:
    """One row per list: ``list_id, list_name, status, keywords, warnings``.

    Rows with a null keyword are ignored.  ``rejected``: the list holds an
    empty keyword (it would match every post).  ``empty``: no keyword at all
    (the feed is then sampled and nothing matches).  ``ok`` lists carry their
    keywords ordered by position, each kept at its first occurrence exactly as
    typed, and warn about keywords that differ from their lowered form.
    """
    kw = F.col("keyword")
    grouped = keyword_lists.groupBy("list_id").agg(
        F.min("list_name").alias("list_name"),
        F.array_sort(F.collect_list(F.when(kw.isNotNull(), F.struct("position", "keyword")))).alias("_entries"),
    )
    keywords = F.array_distinct(F.transform("_entries", lambda e: e["keyword"]))
    status = (
        F.when(F.exists(keywords, lambda k: k == F.lit("")), F.lit(REJECTED))
        .when(F.size(keywords) == 0, F.lit(EMPTY))
        .otherwise(F.lit(OK))
    )
    empty = F.array().cast("array<string>")
    return (
        grouped.withColumn("keywords", keywords)
        .withColumn("status", status)
        .select(
            "list_id",
            "list_name",
            "status",
            F.when(F.col("status") == REJECTED, F.lit(None).cast("array<string>"))
            .otherwise(F.col("keywords"))
            .alias("keywords"),
            F.when(F.col("status") == OK, F.filter("keywords", lambda k: k != F.lower(k)))
            .otherwise(empty)
            .alias("warnings"),
        )
    )


@dataclass(frozen=True)
class TrackingList:
    list_id: int
    list_name: str
    status: str
    keywords: KeywordList | None
    warnings: tuple[str, ...]


def load_tracking_lists(keyword_lists: DataFrame) -> list[TrackingList]:
    """Validated lists, read on the driver (a configuration table)."""
    out = []
    for r in sorted(validate_keyword_lists(keyword_lists).collect(), key=lambda row: row["list_id"]):
        kws = KeywordList.of(r["keywords"], warn=False) if r["status"] == OK else None
        if r["status"] == EMPTY:
            kws = KeywordList(())
        out.append(TrackingList(r["list_id"], r["list_name"], r["status"], kws, tuple(r["warnings"] or ())))
    return out


def load_lexicons(sentiment_stems: DataFrame) -> list[tuple[int, Lexicon]]:
    """Each lexicon of a ``lexicon_id, lexicon_name, polarity, stem`` table.

    Null and empty stems are ignored and repeats change nothing; stems are
    put in a fixed order so the same table always gives the same lexicon.
    A lexicon whose stems are all null still exists, matching nothing.
    """
    rows = sentiment_stems.select("lexicon_id", "lexicon_name", "polarity", "stem").collect()
    names: dict[int, str] = {}
    stems: dict[tuple[int, str], set[str]] = {}
    for r in rows:
        lid = r["lexicon_id"]
        names[lid] = min(names.get(lid, r["lexicon_name"]), r["lexicon_name"])
        if r["stem"]:
            stems.setdefault((lid, r["polarity"]), set()).add(r["stem"])
    return [
        (lid, Lexicon.of(sorted(stems.get((lid, "positive"), ())), sorted(stems.get((lid, "negative"), ())), names[lid]))
        for lid in sorted(names)
    ]
