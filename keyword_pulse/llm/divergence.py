"""How the sources of each language differ in their use of words.

A term's share in a source depends only on how often it occurs there.  So two
sources are compared by levels: for each source and count, bitsets name the
terms that occur so often.  AND and a bit count tell how many terms have one
count here and another one there, which is multiplied by the difference of the
two shares.  Terms that a source lacks need no bits; their number is what the
bitsets leave over.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyword_pulse.llm.common import checkpointed

#: Shares are whole numbers in units of this part.
UNIT = 1_000_000_000
#: Occurrences that every term is given beside those counted.
PRIOR = 5

#: ASCII letters and everything beyond ASCII.
_TERM = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def term_counts(docs: DataFrame) -> DataFrame:
    """Occurrences ``n`` of each term, and documents ``docs`` that have it, by ``lang`` and ``source``."""
    terms = F.regexp_extract_all(F.translate("text", _CAPITALS, _CAPITALS.lower()), F.lit(_TERM), F.lit(0))
    twice = docs.select("lang", "source", terms.alias("terms")).select(
        "lang", "source", F.explode(F.array(
            F.struct(F.lit(False).alias("once"), "terms"), F.struct(F.lit(True).alias("once"), F.array_distinct("terms").alias("terms")))).alias("all"))
    return (twice.select("lang", "source", "all.once", F.explode("all.terms").alias("term")).groupBy("lang", "source", "term")
            .agg(F.count_if(~F.col("once")).alias("n"), F.count_if("once").alias("docs")))


def share(count: Column, tokens: Column, terms: Column) -> Column:
    """A term's share of ``tokens`` occurrences of ``terms`` terms, exact in whole units; null without terms."""
    scaled = (count + PRIOR).cast("decimal(20,0)") * F.lit(UNIT).cast("decimal(10,0)")
    return 1 + F.call_function("div", scaled, F.nullif(tokens + PRIOR * terms, F.lit(0)).cast("decimal(20,0)"))


def source_divergence(docs: DataFrame, least_docs: int = 30, top: int = 50) -> DataFrame:
    """Compare the sources of each language, and name the terms typical of each.

    ``docs`` has ``text``, ``lang`` and ``source``, null counting as empty in each.
    Terms are runs of letters, only A-Z lower-cased, that ``least_docs`` documents of the
    language have.  Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``:

    * part ``pair``: ``item`` is another source of the language, ``value`` the sum of
      the differences of all terms' shares;
    * part ``term``: ``item`` is one of the ``top`` terms whose share is most above that
      in the language, ``value`` the difference.

    Ties are ranked by item.  Repeated rows count as often as they occur; a source without
    terms is compared like any other; an empty table gives no rows; further columns are left out.
    """
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    found = (term_counts(docs).groupBy("lang", "term")
             .agg(F.sum("docs").alias("docs"), F.sum("n").alias("total"), F.collect_list(F.struct("source", "n")).alias("sources"))
             .where(F.col("docs") >= least_docs).drop("docs"))
    # Terms that are about equally frequent get neighbouring numbers, so that a bitset of 64 terms has few levels.
    terms = checkpointed(found.repartitionByRange("lang", "total", "term").sortWithinPartitions("lang", "total", "term")
                         .withColumn("id", F.monotonically_increasing_id()))
    langs = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("total").alias("lang_tokens"))
    cells = terms.select("lang", "term", "id", "total", F.inline("sources"))
    tokens = cells.groupBy("lang", "source").agg(F.sum("n").alias("tokens"))
    groups = (docs.select("lang", "source").distinct().join(tokens, ["lang", "source"], "left").join(langs, "lang", "left")
              .fillna(0, ["tokens", "terms", "lang_tokens"]))
    groups = groups.withColumn("none", share(F.lit(0), F.col("tokens"), F.col("terms")))

    typical = (cells.join(groups, ["lang", "source"])
               .withColumn("value", share(F.col("n"), F.col("tokens"), F.col("terms")) - share(F.col("total"), F.col("lang_tokens"), F.col("terms")))
               .where("value > 0").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value"))
    ranks = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    typical = typical.withColumn("rank", F.row_number().over(ranks)).where(F.col("rank") <= top)
    pairs = _pair_differences(cells, groups).select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    return pairs.withColumn("rank", F.row_number().over(ranks)).unionByName(typical)


def _pair_differences(cells: DataFrame, groups: DataFrame) -> DataFrame:
    """``value`` for each ``source`` and other source ``item`` of a language.

    The sum starts as if no term occurred in either source, is set right for the terms of
    each source as if the other one had none of them, and then for the terms that both have.
    """
    bit = F.expr("shiftleft(1L, cast(id & 63 as int))")
    levels = (cells.groupBy("lang", "source", F.shiftright("id", 6).alias("word"), "n").agg(F.bit_or(bit).alias("bits"))
              .join(groups.select("lang", "source", "tokens", "terms", "none"), ["lang", "source"])
              .select("lang", "source", "word", "bits", "none", share(F.col("n"), F.col("tokens"), F.col("terms")).alias("share")))

    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(*(F.col(c).alias(c if c in ("lang", "word") else f"{name}_{c}") for c in rows.columns))

    def apart(one: str, other: str) -> Column:
        return F.abs(F.col(one) - F.col(other))

    def differences(pairs: DataFrame, value: Column) -> DataFrame:
        return pairs.select("lang", F.least("a_source", "b_source").alias("one"), F.greatest("a_source", "b_source").alias("other"), value.alias("value"))

    sources = side(groups.select("lang", "source", "terms", "none"), "b")
    neither = differences(side(groups.select("lang", "source", "none"), "a").join(sources, "lang").where("a_source < b_source"),
                          F.col("b_terms") * F.coalesce(apart("a_none", "b_none"), F.lit(0)))
    sizes = levels.groupBy("lang", "source", "none", "share").agg(F.sum(F.bit_count("bits")).alias("size"))
    single = differences(side(sizes, "a").join(sources, "lang").where("a_source <> b_source"),
                         F.col("a_size") * (apart("a_share", "b_none") - apart("a_none", "b_none")))
    joint = F.col("a_bits").bitwiseAND(F.col("b_bits"))
    both = differences(side(levels, "a").join(side(levels, "b"), ["lang", "word"]).where(F.col("a_source") < F.col("b_source")).where(joint != 0),
                       F.bit_count(joint) * (apart("a_share", "b_share") - apart("a_share", "b_none") - apart("a_none", "b_share") + apart("a_none", "b_none")))
    summed = neither.unionByName(single).unionByName(both).groupBy("lang", "one", "other").agg(F.sum("value").alias("value"))
    return summed.select("lang", "value", F.inline(F.array(
        F.struct(F.col("one").alias("source"), F.col("other").alias("item")), F.struct(F.col("other").alias("source"), F.col("one").alias("item")))))
