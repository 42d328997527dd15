"""Find secrets in texts with patterns and a trigram index.

Each slice of documents gets an inverted index of the letter triples that the
patterns can't match without.  A Boolean query of triples, derived from each
pattern, is answered with the index; only the documents that it leaves are searched with the pattern.
A pattern without such triples searches every document.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from keyword_pulse.llm.common import slices, texts


class Rule(NamedTuple):
    """A kind of secret: its pattern, and the least length of one of the pattern's groups.

    Only ASCII letters have two cases in a pattern.  Matches whose group is too short are dropped, but no match
    starts inside them.
    """
    kind: str
    pattern: str
    group: int = 0
    least: int = 0


RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", r"[0-9a-f]{32,}"),
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ )?PRIVATE KEY-----"),
    Rule("github", r"gh[opsru]_[A-Za-z0-9]{36,}"),
)

#: A trigram, or the word "all" or "any" with further queries; ("all",) is always true.
Query = str | tuple
#: Different strings that part of a pattern may stand for before the query gives up on it.
CHOICES = 12


def _all(*queries: Query) -> Query:
    parts = {q for q in queries if q != ("all",)}
    return parts.pop() if len(parts) == 1 else ("all", *sorted(parts, key=str))


def _any(*queries: Query) -> Query:
    parts = set(queries)
    return ("all",) if ("all",) in parts else parts.pop() if len(parts) == 1 else ("any", *sorted(parts, key=str))


def _having(strings: set[str]) -> Query:
    """The query for texts that hold one of the strings; a string that asks for more than another one is not needed."""
    sets = {frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in strings}
    return _any(*(_all(*s) for s in sets if not any(other < s for other in sets)))


def _characters(members: list) -> set[str] | None:
    found: set[str] = set()
    for kind, value in members:
        if str(kind) == "LITERAL":
            found.add(chr(value))
        elif str(kind) == "RANGE" and value[1] < 128:
            found.update(map(chr, range(value[0], value[1] + 1)))
        else:
            return None
    return found


def _parts(items) -> tuple[set[str] | None, Query]:
    """The strings that a parsed pattern stands for, None if too many, and what every match has."""
    strings, needed, open_end = {""}, [], False
    for kind, value in items:
        more: set[str] | None = None
        query: Query = ("all",)
        ended = False
        match str(kind):
            case "LITERAL":
                more = {chr(value)}
            case "IN":
                more = _characters(value)
            case "SUBPATTERN":
                more, query = _parts(value[-1])
            case "BRANCH":
                branches = [_parts(branch) for branch in value[1]]
                query = _any(*(q for _, q in branches))
                more = None if any(s is None for s, _ in branches) else set().union(*(s for s, _ in branches))
            case "MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT":
                least, most, inner = value
                once, once_query = _parts(inner)
                if (least, most) == (0, 1) and once is not None:
                    more = once | {""}
                elif least:
                    more, query, ended = once, once_query, most > 1
            case "AT":
                more = {""}
        more = more and {"".join(c.lower() if c.isascii() else "\0" for c in s) for s in more}
        if more is None or len(more) > CHOICES or any("\0" in s for s in more):
            needed += [_having(strings), query]
            strings, open_end = {""}, True
            continue
        if len(strings) * len(more) > CHOICES:
            needed.append(_having(strings))
            strings, open_end = {""}, True
        strings = {a + b for a, b in product(strings, more)}
        if ended:
            needed.append(_having(strings))
            strings, open_end = {""}, True
    query = _all(*needed, _having(strings))
    return (None if open_end else strings), query


def trigram_query(pattern: str) -> Query:
    """The Boolean query of lower-case trigrams that every text with a match of ``pattern`` fulfils."""
    # The parse tree of Python's own patterns has no public name.
    return _parts(re._parser.parse(pattern, re.ASCII))[1]


def _trigrams(query: Query) -> set[str]:
    return {query} if isinstance(query, str) else set().union(*map(_trigrams, query[1:]))


class _Index:
    """For each wanted trigram, the documents of a slice that have it."""

    _lower = np.arange(256, dtype=np.uint8)
    _lower[65:91] += 32

    def __init__(self, wanted: set[str]) -> None:
        self.number = {t: i for i, t in enumerate(sorted(wanted))}
        self._row = np.full(1 << 24, -1, np.int16)
        for trigram, i in self.number.items():
            self._row[int.from_bytes(trigram.encode("ascii"))] = i

    def read(self, column: pa.Array, documents: list[str]) -> None:
        # Two zero bytes part the documents, so that no wanted trigram crosses them.
        data = self._lower[np.frombuffer("\0\0".join(documents).encode(), np.uint8)].astype(np.int32)
        row = self._row[(data[:-2] << 16) | (data[1:-1] << 8) | data[2:]]
        at = np.flatnonzero(row >= 0)
        ends = np.cumsum(pc.binary_length(column).fill_null(0).to_numpy(zero_copy_only=False) + 2)
        self.postings = np.zeros((len(self.number), len(documents)), bool)
        self.postings[row[at], np.searchsorted(ends, at, "right")] = True

    def answer(self, query: Query) -> np.ndarray:
        if isinstance(query, str):
            return self.postings[self.number[query]]
        join = np.logical_and if query[0] == "all" else np.logical_or
        return join.reduce([np.full(self.postings.shape[1], query[0] == "all"), *map(self.answer, query[1:])])


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc_id`` and ``spans`` of every document: ``kind``, ``start`` and ``end`` of each secret.

    Positions count characters, the end is exclusive.  Spans are ordered by start, then by the order
    of ``rules``; matches of one rule don't overlap.  Whole texts are searched; a null
    text counts as empty and has no spans, and repeated rows each have a result.
    Further columns are left out.
    """
    queries = [trigram_query(r.pattern) for r in rules]
    span = StructType([StructField("kind", StringType()), StructField("start", LongType()), StructField("end", LongType())])
    schema = StructType([docs.schema["doc_id"], StructField("spans", ArrayType(span))])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = _Index(set().union(*map(_trigrams, queries)))
        compiled = [re.compile(r.pattern, re.ASCII) for r in rules]
        for batch in slices(batches, "text"):
            documents = texts(batch.column("text"))
            index.read(batch.column("text"), documents)
            found: list[list[tuple]] = [[] for _ in documents]
            for order, (rule, pattern, query) in enumerate(zip(rules, compiled, queries, strict=True)):
                for i in np.flatnonzero(index.answer(query)).tolist():
                    found[i] += [(m.start(), order, m.end()) for m in pattern.finditer(documents[i])
                                 if m.end(rule.group) - m.start(rule.group) >= rule.least]
            spans = [[{"kind": rules[order].kind, "start": start, "end": end} for start, order, end in sorted(row)] for row in found]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, SPANS)], ["doc_id", "spans"])

    return docs.select("doc_id", "text").mapInArrow(search, schema)


#: Arrow's form of the spans.
SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
