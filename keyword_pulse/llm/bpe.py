"""Exact byte-pair encoding by dynamic programming over prefixes, and decoding.

Every prefix of a word has exactly one last token in its encoding.  An
automaton over the vocabulary finds the tokens that end at a position; the one
that is compatible with the last token of the prefix before it is stored, and
following these back from the end gives the ids.  The work is linear in the
word, where merging pairs again and again is not.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from keyword_pulse.llm.common import slices, texts

#: How a byte-level vocabulary cuts text into words before any merge.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Encoded pieces, words and tested pairs that a worker keeps of each; beyond it starts anew.
KEPT = 500_000
_NEVER = 1 << 40


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary file, and its byte.

    Printable bytes stand for themselves, the others for letters from 256 on.
    """
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class _Steps(dict):
    """Transitions of an automaton, completed along suffix links when first taken."""

    def __init__(self, suffix: list[int]) -> None:
        super().__init__()
        self._suffix = suffix

    def __missing__(self, key: int) -> int:
        state, byte = key >> 8, key & 255
        to = self[key] = self[self._suffix[state] << 8 | byte] if state else 0
        return to


def suffix_automaton(words: dict[bytes, int]) -> tuple[dict[int, int], list[tuple[tuple[int, int], ...]]]:
    """An automaton that knows, after each byte, all given words that end there.

    Returns the transitions, keyed by state and byte in one integer, and for
    each state the ``(number, length)`` of the words that end in it, longest first.
    """
    suffix, own, depth, rows = [0], [()], [0], defaultdict(list)
    steps = _Steps(suffix)
    for word, number in words.items():
        state = 0
        for byte in word:
            key = state << 8 | byte
            to = steps.get(key)
            if to is None:
                to = steps[key] = len(suffix)
                suffix.append(0)
                own.append(())
                depth.append(depth[state] + 1)
                rows[depth[to]].append((state, byte, to))
            state = to
        own[state] = ((number, len(word)),)
    for level in sorted(rows):
        for state, byte, to in rows[level]:
            if state:
                suffix[to] = steps[suffix[state] << 8 | byte]
            own[to] += own[suffix[to]]
    return steps, own


class BytePairCodec:
    """Encodes and decodes text with a byte-level vocabulary, given as the JSON text of its file.

    Tokens are numbered by age inside: single bytes first, then merges in
    their order, so that a smaller number always merges earlier.
    """

    def __init__(self, vocabulary: str) -> None:
        import regex

        spec = json.loads(vocabulary)
        letters, ids = byte_letters(), spec["model"]["vocab"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        names = [*sorted(letters, key=letters.get), *(a + b for a, b in merges)]
        age = {name: i for i, name in reversed([*enumerate(names)])}
        self._halves = [(i, i) for i in range(256)] + [(age[a], age[b]) for a, b in merges]
        self._merged = {pair: i for i, pair in reversed([*enumerate(self._halves)]) if i >= 256}
        self._fits: dict[int, bool] = {}
        self._id = [ids[name].to_bytes(4, "little") for name in names]
        # A token is never produced if its own halves would merge in another way first.
        words = {bytes(map(letters.__getitem__, name)): i for name, i in age.items()
                 if i < 256 or self._compatible(*self._halves[i], i)}
        self._steps, self._ends = suffix_automaton(words)
        self.special = {t["content"]: t["id"].to_bytes(4, "little") for t in spec.get("added_tokens", [])}
        self._bytes = {i: bytes(map(letters.__getitem__, name)) for name, i in ids.items() if all(c in letters for c in name)}
        self._bytes |= {t["id"]: t["content"].encode() for t in spec.get("added_tokens", [])}
        self._cut_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self._words = regex.compile(WORDS)
        self._blanks = re.compile(r"\s\s|\x00")
        self._known = _Known(lambda word: self.encode_word(word.encode()))
        self._pieces = _Known(self.encode_piece)

    def _compatible(self, left: int, right: int, until: int = _NEVER) -> bool:
        """Whether no merge crosses the border of two tokens before time ``until``.

        Both tokens are taken apart along the border, the younger first.  Two
        parts that meet there would merge if that merge is older than the
        merges that take either of them away; of equal merges the left one comes first.
        """
        left_gone = right_gone = until
        while True:
            crossing = self._merged.get((left, right), _NEVER)
            if crossing < left_gone and crossing <= right_gone and crossing < until:
                return False
            if left < 256 and right < 256:
                return True
            if left > right:
                left_gone, left = left, self._halves[left][1]
            else:
                right_gone, right = right, self._halves[right][0]

    def encode_word(self, word: bytes) -> bytes:
        """The ids of one word, as little-endian 32-bit integers."""
        fits, steps, ends, state = self._fits, self._steps, self._ends, 0
        last, before = [-1], [0]
        for end, byte in enumerate(word, 1):
            state = steps[state << 8 | byte]
            for token, length in ends[state]:
                start = end - length
                if not start:
                    break
                pair = last[start] << 20 | token
                good = fits.get(pair)
                if good is None:
                    good = fits[pair] = self._compatible(last[start], token)
                if good:
                    break
            last.append(token)
            before.append(start)
        at, out = len(word), []
        while at:
            out.append(self._id[last[at]])
            at = before[at]
        if len(fits) > KEPT:
            fits.clear()
        return b"".join(reversed(out))

    def encode_piece(self, piece: str) -> bytes:
        return b"".join(map(self._known.__getitem__, self._words.findall(piece)))

    def encode(self, text: str) -> bytes:
        """The ids of a text, as little-endian 32-bit integers."""
        if self._cut_special and "<" in text or self.special and any(s in text for s in self.special):
            return b"".join(self.special.get(part) or self._plain(part) for part in self._cut_special.split(text))
        return self._plain(text)

    def _plain(self, text: str) -> bytes:
        if self._blanks.search(text):
            return self.encode_piece(text)
        # Without neighbouring blanks, no word crosses a border before a space or around a line feed.
        cut = text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0")
        return b"".join(map(self._pieces.__getitem__, cut))

    def decode(self, ids: bytes) -> str:
        """The text of ids; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self._bytes.__getitem__, memoryview(ids).cast("I"))).decode("utf-8", "replace")


class _Known(dict):
    """Results of a function of short strings, worked out when first asked for."""

    def __init__(self, function: Callable[[str], bytes]) -> None:
        super().__init__()
        self._function = function

    def __missing__(self, text: str) -> bytes:
        ids = self._function(text)
        if len(text) <= 64:
            if len(self) >= KEPT:
                self.clear()
            self[text] = ids
        return ids


def encode_documents(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """Encode every text and decode it again.

    ``vocabulary_file`` is a byte-level BPE file of the tokenizers library; the driver reads
    it and sends it to the executors.  Returns ``doc_id``, ``ids`` (binary, little-endian
    32-bit integers) and ``decoded``.  Strings of special tokens in a text
    become those tokens.  A null text counts as empty and has no ids; long texts are
    encoded whole; rows stay as they are, repeated ones too; further columns are left out.
    """
    with open(vocabulary_file, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = BytePairCodec(vocabulary.value)
        for batch in slices(batches, "text"):
            ids = [codec.encode(t) for t in texts(batch.column("text"))]
            yield pa.record_batch([batch.column("doc_id"), pa.array(ids, pa.binary()),
                                   pa.array(map(codec.decode, ids), pa.string())], ["doc_id", "ids", "decoded"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids binary, decoded string")
