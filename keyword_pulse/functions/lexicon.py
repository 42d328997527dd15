"""Sentiment lexicons and the rating rule.

A post is rated on its lowered text: ``neutral`` when the text holds a line
break (the rule applies a whole-string pattern whose ``.`` stops at line
ends, so such texts never match), else ``positive`` when any positive stem
occurs, else ``negative`` when any negative stem occurs, else ``neutral``.
Stems are literal substrings, so "unsafe" and "not good" rate positive and
"charming" negative.  Positive wins when both occur.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from keyword_pulse.functions.text import contains_any, has_line_break

# Default positive stems (literal substrings of the lowered text).
DEFAULT_POSITIVE_STEMS: tuple[str, ...] = (
    "good", "great", "awesome", "cool", "honor", "right", "respect",
    "benefi", "adept", "expert", "safe", "positive",
)
# Default negative stems (literal substrings of the lowered text).
DEFAULT_NEGATIVE_STEMS: tuple[str, ...] = (
    "bad", "terrible", "awful", "fear", "negat", "rubber", "poor",
    "unfavo", "unsuit", "horri", "uncomfort", "unfit", "harm", "evil",
)

POSITIVE = "positive"
NEGATIVE = "negative"
NEUTRAL = "neutral"
SENTIMENTS: tuple[str, ...] = (POSITIVE, NEGATIVE, NEUTRAL)


def _clean(stems: Iterable[str | None]) -> tuple[str, ...]:
    out: list[str] = []
    for s in stems:
        if s is None or s == "" or s in out:
            continue
        out.append(s)
    return tuple(out)


@dataclass(frozen=True)
class Lexicon:
    """Positive and negative stems, used as literal text, never as patterns.

    Null, empty and repeated stems are dropped.  Stems are compared with the
    lowered text as given, so a stem with capitals never matches.
    """

    positive: tuple[str, ...]
    negative: tuple[str, ...]
    name: str = "default"

    @classmethod
    def of(cls, positive: Iterable[str | None], negative: Iterable[str | None], name: str = "custom") -> Lexicon:
        return cls(_clean(positive), _clean(negative), name)

    def fingerprint(self) -> str:
        return repr((self.positive, self.negative))


DEFAULT_LEXICON = Lexicon(DEFAULT_POSITIVE_STEMS, DEFAULT_NEGATIVE_STEMS, "default")


def sentiment(lowered_text: Column, lexicon: Lexicon = DEFAULT_LEXICON, *, multiline: bool = False) -> Column:
    """``positive`` / ``negative`` / ``neutral`` for an already lowered text.

    With ``multiline=True`` a line break no longer makes the post neutral;
    stems never hold a line break, so a stem split across lines never matches.
    Null text is neutral.
    """
    rule = F.when(contains_any(lowered_text, lexicon.positive), F.lit(POSITIVE)).when(
        contains_any(lowered_text, lexicon.negative), F.lit(NEGATIVE)
    )
    if not multiline:
        rule = F.when(has_line_break(lowered_text), F.lit(NEUTRAL)).when(
            contains_any(lowered_text, lexicon.positive), F.lit(POSITIVE)
        ).when(contains_any(lowered_text, lexicon.negative), F.lit(NEGATIVE))
    return rule.otherwise(F.lit(NEUTRAL))
