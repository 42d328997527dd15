"""Keyword lists as a tracking job receives them on its command line."""

from __future__ import annotations

import warnings
from collections.abc import Iterable
from dataclasses import dataclass

# The list a tracking job uses when none is given.
DEFAULT_KEYWORDS: tuple[str, ...] = ("spark", "storm", "big data", "flink")


class KeywordWarning(UserWarning):
    """A keyword can never match (it has capitals, and text is lowered)."""


@dataclass(frozen=True)
class KeywordList:
    """An ordered, validated keyword list.

    Order matters: a post belongs to the first listed keyword it contains.
    Keywords are literal text used exactly as typed; they are not lowered,
    so a keyword with capitals never matches lowered text.
    """

    keywords: tuple[str, ...]
    capitalised: tuple[str, ...] = ()

    @classmethod
    def of(cls, keywords: Iterable[str | None], *, warn: bool = True) -> KeywordList:
        """Validate a list: reject empty keywords, drop repeats keeping the
        first, skip nulls and warn about keywords with capitals."""
        kept: list[str] = []
        seen: set[str] = set()
        for k in keywords:
            if k is None:
                continue
            if not isinstance(k, str):
                raise TypeError(f"keywords must be strings, got {k!r}")
            if k == "":
                raise ValueError("an empty keyword would match every post")
            if k not in seen:
                seen.add(k)
                kept.append(k)
        caps = tuple(k for k in kept if k != k.lower())
        if warn and caps:
            warnings.warn(
                f"keywords with capitals never match lowered text: {list(caps)}",
                KeywordWarning,
                stacklevel=2,
            )
        return cls(tuple(kept), caps)

    @classmethod
    def default(cls) -> KeywordList:
        return cls.of(DEFAULT_KEYWORDS)

    def __iter__(self):
        return iter(self.keywords)

    def __len__(self) -> int:
        return len(self.keywords)

    def track_terms(self) -> list[list[str]]:
        """Per keyword, the non-empty pieces of its lowered text split at spaces."""
        return [[t for t in k.lower().split(" ") if t] for k in self.keywords]


def as_keyword_list(keywords: KeywordList | Iterable[str] | None) -> KeywordList:
    if keywords is None:
        return KeywordList.default()
    if isinstance(keywords, KeywordList):
        return keywords
    if isinstance(keywords, str):
        raise TypeError("pass keywords as a list, not a single string")
    return KeywordList.of(keywords)
