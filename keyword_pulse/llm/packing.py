"""Packing tokenized documents into training sequences of fixed length."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyword_pulse.llm.common import slices, texts

#: Pieces of text, and words, whose ids a worker keeps; beyond it starts anew.
KEPT = 1_200_000
#: Pieces that are packed together, on average.
GROUP = 4000

#: Blanks for ``str.split`` that tokenizers take for signs.
_SIGNS = ("\x1c", "\x1d", "\x1e", "\x1f")


#: How the vocabulary's pre-tokenizer finds words in lower-case text.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: Words that the library encodes in one text.
_TOGETHER = 500


class WordTokenizer:
    """Encodes text with a lower-case vocabulary whose words end in ``</w>``.

    ``vocabulary`` is the JSON text of a tokenizers file.  No token crosses white
    space, so that library encodes each new word once, many at a time, and
    later uses are looked up.
    """

    def __init__(self, vocabulary: str) -> None:
        import os

        import regex

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        names = self._tokenizer.get_vocab()
        self._last = np.zeros(max(names.values()) + 1, bool)
        self._last[[i for name, i in names.items() if name.endswith("</w>")]] = True
        self._split = regex.compile(WORDS).findall
        self._pieces: dict[str, bytes] = {}
        self._words: dict[str, bytes] = {}

    def _whole(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _learn_words(self, new: list[str]) -> None:
        if len(self._words) > KEPT:
            self._words.clear()
        joined = [" ".join(new[i:i + _TOGETHER]) for i in range(0, len(new), _TOGETHER)]
        ids = [np.array(e.ids, "<u4") for e in self._tokenizer.encode_batch_fast(joined, add_special_tokens=False)]
        flat = np.concatenate(ids) if ids else np.zeros(0, "<u4")
        ends, data = ((np.flatnonzero(self._last[flat]) + 1) * 4).tolist(), flat.tobytes()
        self._words.update(zip(new, (data[a:b] for a, b in zip([0, *ends], ends)), strict=True))

    def _learn_pieces(self, new: list[str], special: bool) -> None:
        if len(self._pieces) > KEPT:
            self._pieces.clear()
        parts = {}
        for piece in new:
            # Normalizing changes nothing but case up to U+00FF; special tokens stand for themselves.
            if special and "<|" in piece or not piece.isascii() and max(piece) > "\xff":
                self._pieces[piece] = self._whole(piece)
            else:
                parts[piece] = self._split(piece.lower())
        words = set().union(*parts.values())
        if missing := [w for w in words if w not in self._words]:
            if len(self._words) > KEPT:
                missing = list(words)
            self._learn_words(missing)
        for piece, found in parts.items():
            self._pieces[piece] = b"".join(map(self._words.__getitem__, found))

    def encode(self, batch: list[str]) -> list[bytes]:
        """The ids of each text, as little-endian 32-bit integers."""
        cut = [None if any(s in text for s in _SIGNS) else text.split() for text in batch]
        used = set().union(*filter(None, cut))
        if new := [p for p in used if p not in self._pieces]:
            self._learn_pieces(list(used) if len(self._pieces) > KEPT else new, any("<|" in text for text in batch))
        ids = self._pieces.__getitem__
        return [self._whole(text) if pieces is None else b"".join(map(ids, pieces))
                for text, pieces in zip(batch, cut, strict=True)]


def token_pieces(docs: DataFrame, vocabulary_file: str, end_id: int, capacity: int = 4096) -> DataFrame:
    """Tokenize every text, end it with ``end_id`` and cut it every ``capacity`` tokens.

    ``vocabulary_file`` is a tokenizers file whose tokens never cross white space; the driver reads
    it and sends it to the executors.  Returns ``doc_id``, ``start`` (tokens of the document before the piece),
    ``length``, ``ids`` (binary, little-endian 32-bit integers) and
    ``doc_tokens``.  A null or empty text is ``end_id`` alone; repeated rows are
    tokenized each; further columns are left out.
    """
    with open(vocabulary_file, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, width = WordTokenizer(vocabulary.value), 4 * capacity
        for batch in slices(batches, "text"):
            row, start, ids, total = [], [], [], []
            for i, found in enumerate(tokenizer.encode(texts(batch.column("text")))):
                found += end
                for at in range(0, len(found), width):
                    row.append(i)
                    start.append(at // 4)
                    ids.append(found[at:at + width])
                    total.append(len(found) // 4)
            yield pa.record_batch([
                batch.column("doc_id").take(pa.array(row, pa.int64())), pa.array(start, pa.int64()),
                pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary()), pa.array(total, pa.int64()),
            ], ["doc_id", "start", "length", "ids", "doc_tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, start long, length long, ids binary, doc_tokens long")


def first_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """First-fit decreasing: the bin of each length and its offset there.

    A tournament tree holds the free space of all bins; each inner node has the larger of
    its two children's, so the first bin with room is found by going down from the root.
    """
    if len(lengths) and int(lengths.max()) > capacity:
        raise ValueError("a piece is longer than a sequence")
    leaves = 1 << max(0, len(lengths) - 1).bit_length()
    free = [capacity] * (2 * leaves)
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for i in np.argsort(-lengths, kind="stable").tolist():
        need, node = int(lengths[i]), 1
        while node < leaves:
            node *= 2
            node += free[node] < need
        bins[i], offsets[i] = node - leaves, capacity - free[node]
        free[node] -= need
        while node > 1:
            node //= 2
            most = max(free[2 * node], free[2 * node + 1])
            if free[node] == most:
                break
            free[node] = most
    return bins, offsets


def group_count(docs: DataFrame, capacity: int = 4096) -> int:
    """How many groups hold about ``GROUP`` pieces each, by the rows and bytes of the documents."""
    rows, size = docs.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    return max(1, round((rows + (size or 0) / (4 * capacity)) / GROUP))


def pack(pieces: DataFrame, groups: int, capacity: int = 4096) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have ``doc_id``, ``start`` and ``length``.

    Pieces are dealt at random, by the hash of ``doc_id`` and ``start``, into ``groups`` (see
    ``group_count``), and each group is packed on its own, so no task sees more than
    one group at a time.  No pieces give no rows.  Other columns are kept.
    """
    schema = pieces.schema.add("sequence_id", "long").add("offset", "long")

    def run(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop(columns="pack_group").sort_values(["length", "doc_id", "start"], ascending=[False, True, True])
        bins, offsets = first_fit(group["length"].to_numpy(), capacity)
        return group.assign(sequence_id=(int(key[0]) << 32) + bins, offset=offsets)

    dealt = pieces.withColumn("pack_group", F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups)))
    return dealt.groupBy("pack_group").applyInPandas(run, schema)
