"""Text and time expressions.

All of them are plain Catalyst expressions, so they stay inside whole-stage
code generation and never move rows into Python.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from keyword_pulse.functions.long_lists import first_of_many

# Characters that end a line for the sentiment rule: line feed, carriage
# return, next line (U+0085), line separator (U+2028), paragraph separator
# (U+2029).  A tab is not one.
LINE_BREAKS: tuple[str, ...] = ("\n", "\r", "\u0085", "\u2028", "\u2029")

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

#: Keywords from which one search for all is faster than one for each.
LONG_LIST = 50

_UNITS = {
    "second": MICROS_PER_SECOND,
    "seconds": MICROS_PER_SECOND,
    "minute": 60 * MICROS_PER_SECOND,
    "minutes": 60 * MICROS_PER_SECOND,
    "hour": MICROS_PER_HOUR,
    "hours": MICROS_PER_HOUR,
    "day": MICROS_PER_DAY,
    "days": MICROS_PER_DAY,
}


def interval_micros(interval: str) -> int:
    """Length of an interval such as ``"1 second"`` or ``"15 minutes"``."""
    parts = interval.strip().split()
    if len(parts) != 2 or parts[1].lower() not in _UNITS:
        raise ValueError(f"unsupported interval {interval!r}; use '<n> second|minute|hour|day'")
    n = int(parts[0])
    if n <= 0:
        raise ValueError(f"interval must be positive: {interval!r}")
    return n * _UNITS[parts[1].lower()]


def lowered(text: Column | str) -> Column:
    """Lower-case with Spark's locale-free mapping; nothing is trimmed."""
    return F.lower(F.col(text) if isinstance(text, str) else text)


def contains_any(text: Column, needles: Iterable[str]) -> Column:
    """True when ``text`` holds any of ``needles`` as a literal substring.

    Built as an OR of ``contains`` tests, which short-circuits and treats
    pattern characters (``+ ( * . [ \\``) as plain text.  Null text gives null,
    which filters and ``CASE`` treat as false.
    """
    tests = [text.contains(F.lit(n)) for n in needles]
    if not tests:
        return F.lit(False)
    out = tests[0]
    for t in tests[1:]:
        out = out | t
    return out


def has_line_break(text: Column) -> Column:
    """True when the text holds any of :data:`LINE_BREAKS`."""
    return contains_any(text, LINE_BREAKS)


def string_array(values: Sequence[str]) -> Column:
    """A literal ``array<string>`` that also works for an empty list."""
    return F.array(*[F.lit(v) for v in values]).cast("array<string>")


def first_keyword(text: Column, keywords: Sequence[str]) -> Column:
    """The first listed keyword contained in ``text``, or null.

    A ``CASE`` chain: it stops at the first match, and each test is a
    code-generated literal substring search.  Lists of more than
    :data:`LONG_LIST` keywords are searched for all at once.
    """
    if not keywords:
        return F.lit(None).cast("string")
    if len(keywords) > LONG_LIST:
        return first_of_many(text, keywords)
    out = None
    for k in keywords:
        test = F.instr(text, F.lit(k)) > 0
        out = F.when(test, F.lit(k)) if out is None else out.when(test, F.lit(k))
    return out


def first_keyword_array(text: Column, keywords: Sequence[str]) -> Column:
    """A one-element array holding :func:`first_keyword` (null when none).

    Meant to be exploded and filtered afterwards: the ``Generate`` node stops
    Catalyst from pushing the "has a keyword" filter below the projection,
    which would otherwise evaluate the lowering and the keyword search twice.
    """
    return F.array(first_keyword(text, keywords))


def floor_time(ts: Column, interval: str) -> Column:
    """Start of the interval holding ``ts``, aligned to the UTC epoch.

    Works on the microsecond count, so the result does not depend on the
    session time zone.
    """
    step = F.lit(interval_micros(interval))
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, step))


def utc_date(ts: Column) -> Column:
    """Calendar date of ``ts`` in UTC, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))
