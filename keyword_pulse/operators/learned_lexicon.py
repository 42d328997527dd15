"""Learn a stem lexicon from human judgements."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyword_pulse.functions.lexicon import DEFAULT_LEXICON, NEGATIVE, NEUTRAL, POSITIVE, SENTIMENTS, Lexicon
from keyword_pulse.functions.text import has_line_break
from keyword_pulse.operators.keywords import with_computed
from keyword_pulse.operators.labels import held_out, labelled_posts

#: Judged posts that the stems are chosen by, and candidates looked at.
POSTS, CANDIDATES = 20_000, 1_500
#: Posts that must have a candidate, and letters of the word beginnings among candidates.
LEAST, BEGINNINGS = 5, range(4, 11)

_WORDS = re.compile(r"[^\W\d_]+")


def _candidates(text: str) -> set[str]:
    """Words, their beginnings, and neighbouring words as they stand in the text."""
    words = [*_WORDS.finditer(text)]
    pairs = {text[a.start():b.end()] for a, b in zip(words, words[1:]) if text[a.end():b.start()] == " "}
    return {w[0] for w in words} | {w[0][:n] for w in words for n in BEGINNINGS if len(w[0]) > n} | pairs


def choose_stems(texts: list[str], judged: list[str], start: Lexicon = DEFAULT_LEXICON) -> Lexicon:
    """Add and remove stems one by one, each time the change that rates most texts like their judgement.

    A fifth of the texts takes no part in the choice; it tells after how many changes to stop.  Texts are
    lowered and hold no line breaks.
    """
    truth = np.array([SENTIMENTS.index(j) for j in judged])
    positive, negative, neutral = (SENTIMENTS.index(s) for s in (POSITIVE, NEGATIVE, NEUTRAL))
    counts = [Counter(c for t, y in zip(texts, truth) if y == of for c in _candidates(t)) for of in (positive, negative, neutral)]
    every = counts[0] + counts[1] + counts[2]
    telling = sorted((c for c, n in every.items() if n >= LEAST and c == c.lower()), key=lambda c: (-max(2 * counts[k][c] - every[c] for k in (0, 1)), c))
    stems = [*dict.fromkeys([*start.positive, *start.negative, *telling[:CANDIDATES]])]
    has = np.array([[s in t for s in stems] for t in texts], dtype=np.float32).reshape(len(texts), len(stems))
    chosen = np.array([0 if s in start.positive else 1 if s in start.negative else 2 for s in stems])
    learn = np.arange(len(texts)) % 5 > 0

    def rate(ups, downs):
        return np.where(ups > 0, positive, np.where(downs > 0, negative, neutral))

    best, patience = (-1.0, chosen), 0
    while patience < 15:
        ups, downs = has @ (chosen == 0), has @ (chosen == 1)
        right = rate(ups, downs) == truth
        checked = right[~learn].mean() if (~learn).any() else 0.0
        best, patience = ((checked, chosen.copy()), 0) if checked > best[0] else (best, patience + 1)
        # For each stem and each use of it: how many more texts would be rated right.
        gains = np.full((3, len(stems)), -np.inf)
        for now in range(3):
            for then in {0, 1, 2} - {now}:
                moved = rate(ups - (now == 0) + (then == 0), downs - (now == 1) + (then == 1)) == truth
                gain = (learn * (moved.astype(np.float32) - right)) @ has
                gains[then, chosen == now] = gain[chosen == now]
        then, stem = np.unravel_index(np.argmax(gains), gains.shape)
        if gains[then, stem] < 2:
            break
        chosen[stem] = then
    return Lexicon(*(tuple(s for s, use in zip(stems, best[1]) if use == of) for of in (0, 1)))


def learn_stem_lexicon(posts: DataFrame, post_labels: DataFrame, sample: int = POSTS) -> DataFrame:
    """``polarity`` and ``stem`` of a lexicon that rates posts more like human judges than the default one.

    It learns from at most ``sample`` posts with a consensus, chosen by a checksum, and never from held-out ones.
    Posts with line breaks are always neutral and teach nothing.
    """
    low = with_computed(labelled_posts(posts, post_labels).where(~held_out()), _low=F.lower("text"))
    known = low.where(~has_line_break(F.col("_low"))).orderBy(F.xxhash64("post_id"), "post_id").limit(sample).select("_low", "consensus").collect()
    found = choose_stems([r[0] for r in known], [r[1] for r in known]) if known else DEFAULT_LEXICON
    rows = [(POSITIVE, s) for s in found.positive] + [(NEGATIVE, s) for s in found.negative]
    return posts.sparkSession.createDataFrame(rows, "polarity string, stem string")
