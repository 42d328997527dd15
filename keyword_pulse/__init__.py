"""Keyword mentions and sentiment over tables and streams of short posts.

Given an ordered keyword list, the library lower-cases each post, tags it
with the first listed keyword it contains, rates it against a stem lexicon
and keeps per-keyword mention counts and positive / negative tallies, as
all-time totals, interval snapshots or per-post running histories.  Every
operator is a ``DataFrame -> DataFrame`` function built from Spark's own
expressions, so the same code serves batch jobs and Structured Streaming.
"""

from keyword_pulse.functions.keywords import KeywordList
from keyword_pulse.functions.lexicon import DEFAULT_LEXICON, Lexicon

__all__ = ["DEFAULT_LEXICON", "KeywordList", "Lexicon"]
