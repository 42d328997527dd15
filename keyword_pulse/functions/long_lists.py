"""Search texts for thousands of keywords at once.

One pattern holds all keywords as a prefix tree, so each place of a text is
compared with the keywords that can start there and not with the whole list.  What it finds is looked up
in a hash table that is part of the plan.  Everything stays in JVM expressions.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterable, Mapping, Sequence
from itertools import groupby
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def prefix_pattern(words: Iterable[str]) -> str:
    """A pattern for the longest of ``words`` that starts at a place."""
    words = sorted(set(words))
    parts = []
    for _, group in groupby((w for w in words if w), key=lambda w: w[0]):
        same = list(group)
        start = os.path.commonprefix([same[0], same[-1]])
        parts.append(re.escape(start) + prefix_pattern(w[len(start):] for w in same))
    if not parts:
        return ""
    return parts[0] if len(parts) == 1 and words[0] else f"(?:{'|'.join(parts)}){'' if words[0] else '?'}"


def _found(text: Column, words: Iterable[str]) -> Column:
    """The longest of ``words`` at every place of the text where one starts."""
    return F.regexp_extract_all(text, F.lit(f"(?=({prefix_pattern(words)}))"), F.lit(1))


def _constant(value: Any, kind: str) -> Column:
    """A large constant, sent as one literal."""
    return F.from_json(F.lit(json.dumps(value)), kind)


def _lookup(table: Mapping[str, Any], kind: str):
    """A function from a column of keys, all of them in ``table``, to their values."""
    buckets: list[dict[str, Any]] = [{} for _ in table]
    for key, value in table.items():
        buckets[zlib.crc32(key.encode()) % len(buckets)][key] = value
    constant = _constant(buckets, f"array<map<string,{kind}>>")
    return lambda key: constant[(F.crc32(key.cast("binary")) % len(buckets)).cast("int")][key]


def first_of_many(text: Column, keywords: Sequence[str]) -> Column:
    """The first listed keyword contained in ``text``, or null."""
    place = {k: i for i, k in reversed([*enumerate(keywords)])}
    # Shorter keywords that start at the same place are found with the longest.
    best = {k: min(place[k[:n]] for n in range(1, len(k) + 1) if k[:n] in place) for k in place}
    first = F.array_min(F.transform(_found(text, place), _lookup(best, "int")))
    return F.get(_constant(list(keywords), "array<string>"), first)


def about_any_of_many(text: Column, wanted: Sequence[Sequence[str]]) -> Column:
    """Whether ``text`` contains all terms of any of the ``wanted`` groups; null for null text."""
    if not all(wanted):
        return F.when(text.isNotNull(), F.lit(True))
    number = {term: i for i, term in enumerate(dict.fromkeys(t for terms in wanted for t in terms))}
    shorter = {t: [number[t[:n]] for n in range(1, len(t) + 1) if t[:n] in number] for t in number}
    # Each group is tested where its longest term is found.
    others: list[list[list[int]]] = [[] for _ in number]
    for terms in wanted:
        longest = max(terms, key=len)
        others[number[longest]].append(sorted({number[t] for t in terms} - {number[longest]}))
    groups = _constant(others, "array<array<array<int>>>")
    present = F.array_distinct(F.flatten(F.transform(_found(text, number), _lookup(shorter, "array<int>"))))
    return F.exists(present, lambda t: F.exists(groups[t], lambda rest: F.size(F.array_except(rest, present)) == 0))
