"""Jobs over long multilingual documents (``documents``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyword_pulse.functions.keywords import KeywordList
from keyword_pulse.operators import aggregates as agg
from keyword_pulse.operators.keywords import tag_keyword
from keyword_pulse.plans.sql import LOWER_TEXT, first_keyword, sentiment
from keyword_pulse.sources.posts import read_table

# Keywords tracked in documents, in list order.
DOCUMENT_KEYWORDS: tuple[str, ...] = ("tion", "with", "that", "flink")

TAG_LONG_DOCUMENTS_SQL = f"""
SELECT doc_id, {first_keyword(LOWER_TEXT, DOCUMENT_KEYWORDS)} AS keyword FROM documents
WHERE {first_keyword(LOWER_TEXT, DOCUMENT_KEYWORDS)} IS NOT NULL
"""


def tag_long_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's first listed keyword, over its whole text."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    return tag_keyword(docs, KeywordList.of(DOCUMENT_KEYWORDS)).select("doc_id", "keyword")


DOCUMENTS_KEYWORD_REPORT_SQL = f"""
WITH r AS (SELECT {first_keyword(LOWER_TEXT, DOCUMENT_KEYWORDS)} AS keyword,
                  {sentiment(LOWER_TEXT, multiline=True)} AS sentiment FROM documents)
SELECT keyword, count(*) AS mentions, count(*) + 1 AS score,
       count(*) FILTER (WHERE sentiment = 'positive') AS positive,
       count(*) FILTER (WHERE sentiment = 'negative') AS negative
FROM r WHERE keyword IS NOT NULL GROUP BY keyword
"""


def documents_keyword_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyword report over documents, rating multi-line texts too."""
    docs = read_table(spark, tables_dir, "documents", ["text"])
    return agg.keyword_report(docs, KeywordList.of(DOCUMENT_KEYWORDS), multiline=True)
