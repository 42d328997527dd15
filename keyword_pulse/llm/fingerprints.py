"""Document fingerprints by one-permutation MinHash.

Every shingle of a text is hashed once and falls into one of ``BINS`` bins,
which keeps its smallest hash.  An empty bin borrows from the first filled one
in a random order of its own (optimal densification), and each bin stores only the low
``BITS`` bits, so that a fingerprint is 256 bytes for texts of any length.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyword_pulse.llm.common import slices, texts

#: Words in a shingle, bins in a fingerprint, bits in a bin.
SHINGLE, BINS, BITS = 5, 512, 4
#: Word hashes that a worker keeps; beyond it starts anew.
KEPT = 1_000_000

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread differences over all 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Fingerprinter:
    def __init__(self) -> None:
        self._words: dict[str, int] = {}
        rng = np.random.default_rng(20)
        #: For each bin, the rank of every other bin in its order of borrowing.
        self._ranks = np.argsort(rng.random((BINS, BINS)), axis=1).astype(np.int16)

    def _hashes(self, text: str) -> np.ndarray:
        words = text.split()
        if len(self._words) > KEPT:
            self._words.clear()
        try:
            found = [*map(self._words.__getitem__, words)]
        except KeyError:
            self._words.update((w, xxhash.xxh64_intdigest(w)) for w in set(words).difference(self._words))
            found = [*map(self._words.__getitem__, words)]
        return np.array(found, np.uint64)

    def shingles(self, text: str) -> np.ndarray:
        """A hash of every run of five words; of all words if there are fewer."""
        words = self._hashes(text)
        size = min(SHINGLE, len(words))
        out = np.zeros(len(words) - size + 1 if size else 0, np.uint64)
        for i in range(size):
            out = out * _GOLDEN + words[i:i + len(out)]
        return _mix(out)

    def fingerprint(self, text: str) -> str:
        """The fingerprint as hexadecimal digits, one for each bin; all 0 for a text without words."""
        hashes = self.shingles(text)
        if not len(hashes):
            return "0" * BINS
        low = np.full(BINS, np.iinfo(np.uint64).max, np.uint64)
        bins = (hashes >> np.uint64(64 - BINS.bit_length() + 1)).astype(np.intp)
        filled = np.zeros(BINS, bool)
        filled[bins] = True
        np.minimum.at(low, bins, hashes)
        if not filled.all():
            empty, full = np.flatnonzero(~filled), np.flatnonzero(filled)
            low[empty] = low[full[self._ranks[np.ix_(empty, full)].argmin(axis=1)]]
        digits = (low & np.uint64((1 << BITS) - 1)).astype(np.uint8)
        return (digits[::2] << 4 | digits[1::2]).tobytes().hex()


def add_fingerprints(rows: DataFrame, columns: Mapping[str, str], keep: list[str]) -> DataFrame:
    """Fingerprint several text columns of each row in one pass.

    ``columns`` maps text columns to the new fingerprint columns; ``keep``
    names the columns returned beside them.  Null counts as empty; equal texts
    have equal fingerprints; texts are read whole; no rows give no rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        maker = Fingerprinter()
        for batch in slices(batches, next(iter(columns))):
            found = {c: texts(batch.column(c)) for c in columns}
            prints = {t: maker.fingerprint(t) for t in set().union(*found.values())}  # equal texts once
            made = [pa.array([prints[t] for t in column], pa.string()) for column in found.values()]
            yield pa.record_batch([*(batch.column(k) for k in keep), *made], [*keep, *columns.values()])

    kinds = [f"`{k}` {rows.schema[k].dataType.simpleString()}" for k in keep]
    return rows.select(*dict.fromkeys([*keep, *columns])).mapInArrow(run, ", ".join([*kinds, *(f"`{c}` string" for c in columns.values())]))


def likeness(one: Column, other: Column) -> Column:
    """The share of shingles that two texts have in common, estimated from their fingerprints.

    Bins that differ in truth agree by chance in one of 2**BITS cases; the
    share of equal bins is corrected for that and kept within 0 and 1.
    """
    @F.pandas_udf("double")
    def share(a: pd.Series, b: pd.Series) -> pd.Series:
        digits = [np.frombuffer("".join(x).encode(), np.uint8).reshape(len(x), BINS) for x in (a, b)]
        chance = 1 / (1 << BITS)
        return pd.Series(np.clip(((digits[0] == digits[1]).mean(axis=1) - chance) / (1 - chance), 0, 1))

    return share(one, other)
