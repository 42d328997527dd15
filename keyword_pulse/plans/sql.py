"""SQL fragments that restate the tagging and rating rules for DuckDB."""

from __future__ import annotations

from collections.abc import Sequence

from keyword_pulse.functions.keywords import DEFAULT_KEYWORDS
from keyword_pulse.functions.lexicon import DEFAULT_NEGATIVE_STEMS, DEFAULT_POSITIVE_STEMS
from keyword_pulse.functions.text import LINE_BREAKS


def quote(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def lower_sql(x: str) -> str:
    """Lower-case ``x`` the way Spark does: capital dotted I becomes ``i`` plus a
    combining dot, and a capital sigma ending a word becomes final sigma."""
    return rf"lower(regexp_replace(replace({x}, 'İ', 'i̇'), '(\p{{L}})Σ(\P{{L}}|$)', '\1ς\2', 'g'))"


LOWER_TEXT = lower_sql("text")


def any_contains(t: str, needles: Sequence[str]) -> str:
    if not needles:
        return "FALSE"
    return "(" + " OR ".join(f"contains({t}, {quote(n)})" for n in needles) + ")"


def line_break(t: str) -> str:
    return "(" + " OR ".join(f"contains({t}, chr({ord(c)}))" for c in LINE_BREAKS) + ")"


def first_keyword(t: str, keywords: Sequence[str] = DEFAULT_KEYWORDS) -> str:
    if not keywords:
        return "CAST(NULL AS VARCHAR)"
    whens = " ".join(f"WHEN contains({t}, {quote(k)}) THEN {quote(k)}" for k in keywords)
    return f"(CASE {whens} END)"


def sentiment(
    t: str,
    positive: Sequence[str] = DEFAULT_POSITIVE_STEMS,
    negative: Sequence[str] = DEFAULT_NEGATIVE_STEMS,
    multiline: bool = False,
) -> str:
    lb = "" if multiline else f"WHEN {line_break(t)} THEN 'neutral' "
    return (
        f"(CASE WHEN {t} IS NULL THEN 'neutral' {lb}"
        f"WHEN {any_contains(t, positive)} THEN 'positive' "
        f"WHEN {any_contains(t, negative)} THEN 'negative' ELSE 'neutral' END)"
    )


def floor_seconds(ts: str, seconds: int) -> str:
    """UTC-aligned interval start, independent of the DuckDB time zone."""
    return f"to_timestamp((epoch_us({ts}) // {seconds * 1_000_000}) * {seconds})"


# Feed rows with lowered text ``t``, keyword and sentiment, as a CTE body.
RATED_FEED = (
    f"SELECT *, {LOWER_TEXT} AS t, {first_keyword(LOWER_TEXT)} AS keyword, "
    f"{sentiment(LOWER_TEXT)} AS sentiment FROM feed_posts"
)
