"""Removal of passages that stand in an earlier document, by suffix sorting.

Every string of ``LENGTH`` bytes has an anchor: the run of ``ANCHOR`` bytes in it
with the smallest hash.  Equal strings have equal anchors, so the strings of a
corpus can be compared bucket by bucket, dealt out by anchor.

* Documents are put into blocks.  Each block asks, bucket by bucket, which of
  its anchors other blocks have too.
* For those anchors it sends the text around them, each different text once, with the smallest
  ``doc_id`` that has it.
* A bucket tells equal texts apart from others, sorts the suffixes of those that share their anchor with a different text, forms the Burrows-Wheeler
  transform, and finds which neighbours share ``LENGTH`` bytes by extending
  intervals backwards, breadth first, so that common prefixes come out by
  increasing length; the search stops at ``LENGTH``.
* Blocks hear which strings an earlier document has, and cut them out.

A passage that many documents share is sent once for each block.  Where an anchor
stands in very many blocks, its strings are dealt out one by one by their own
hash, so no bucket holds all the texts around a common phrase.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keyword_pulse.llm.common import corpus_bytes

#: Bytes of a string that counts as repeated, and of an anchor.
LENGTH, ANCHOR = 50, 20
#: Text in a block; it grows with the square root of a corpus beyond ``WIDE`` bytes, as
#: blocks and buckets exchange a message for each pair of them.
BLOCK_BYTES, WIDE = 8 << 20, 64 << 30
#: Blocks with an anchor from which its strings are dealt out one by one.
COMMON = 500

_STEP = 1 << 16
_LAST = np.iinfo(np.int64).max
#: What is told of each text sent to a bucket, and of each stretch of it that was found: its first and last string.
_OFFER = np.dtype([("size", np.uint8), ("anchor", np.uint32), ("doc", np.int64)])
_FIND = np.dtype([("text", np.uint32), ("first", np.uint8), ("last", np.uint8), ("doc", np.int64)])


def anchored_runs(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring strings of a block that share an anchor.

    ``data`` holds the texts one behind the other, ``starts`` where each begins and, last, the end.
    Returns the first and last string start of each run and the hash of the anchor.
    """
    span = LENGTH - ANCHOR + 1
    padded = np.concatenate([data, np.zeros(LENGTH + 8, np.uint8)])
    ends = np.maximum(starts[1:] - LENGTH + 1, starts[:-1])  # behind the last string of each text
    edges = np.union1d(starts[:-1], ends)
    found = []
    for at in range(0, len(data), _STEP):
        size = min(_STEP, len(data) - at)
        words = np.ndarray(size + LENGTH, "<u8", padded[at:at + size + LENGTH + 8].tobytes(), strides=(1,)).copy()  # one at each byte
        n = size + span - 1
        value = words[:n] * np.uint64(0x9E3779B97F4A7C15)
        value ^= value >> np.uint64(32)
        value += words[8:n + 8]
        value *= np.uint64(0xBF58476D1CE4E5B9)
        value ^= value >> np.uint64(29)
        value += words[ANCHOR - 8:n + ANCHOR - 8]
        value *= np.uint64(0x94D049BB133111EB)
        value ^= value >> np.uint64(32)
        best = (value & np.uint64(0xFFFFFFFFFF000000)) | np.arange(n, dtype=np.uint64)
        width = 1
        while 2 * width <= span:
            best = np.minimum(best[:-width], best[width:])
            width *= 2
        best = np.minimum(best[:size], best[span - width:span - width + size])
        new = np.r_[True, best[1:] != best[:-1]]
        new[edges[slice(*np.searchsorted(edges, [at, at + size]))] - at] = True
        first = np.flatnonzero(new)
        last = np.r_[first[1:], size] - 1
        inside = first + at < ends[np.searchsorted(starts, first + at, "right") - 1]
        first, last = first[inside], last[inside]
        found.append((first + at, last + at, value[(best[first] & np.uint64(0xFFFFFF)).astype(np.int64)]))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    first, last, anchor = map(np.concatenate, zip(*found))
    # The smallest hashes were chosen; mixed anew, they are spread over all buckets.
    anchor = (anchor ^ (anchor >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    return first, last, (anchor ^ (anchor >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def _ranks(keys: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The order of ``keys``, numbers below ``2 ** bits``; where one differs from the one before; the rank of each."""
    places = len(keys).bit_length()
    if bits + places <= 64:  # a key and its place fit into one number, and plain numbers are sorted much faster
        found = np.sort(keys << np.uint64(places) | np.arange(len(keys), dtype=np.uint64))
        order = (found & np.uint64((1 << places) - 1)).view(np.int64)
        found >>= np.uint64(places)
    else:
        order = np.argsort(keys)
        found = keys[order]
    step = np.r_[False, found[1:] != found[:-1]]
    rank = np.empty(len(keys), np.uint64)
    rank[order] = np.cumsum(step, dtype=np.uint64)
    return order, step, rank


def common_prefixes(text: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes of ``text`` in order, and where the next one shares less than ``length`` bytes with the one before.

    The order is exact for the first 64 bytes.  It also tells common
    prefixes below 16; longer ones come from extending the intervals of all 16-byte strings
    backwards: the suffixes in an interval that follow the same byte form an interval of
    strings one byte longer.  Only intervals that end where no prefix is known yet go on.
    """
    n = len(text)
    words = np.ndarray(n, ">u4", text.tobytes() + b"\0" * 4, strides=(1,))
    rank = _ranks(words.astype(np.uint64), 32)[2]
    bits = (n + 1).bit_length()
    for width in (4, 8, 16, 32):
        if width == 16:
            short = rank
        behind = np.zeros(n, np.uint64)
        behind[:max(0, n - width)] = rank[width:] + np.uint64(1)
        order, _, rank = _ranks(rank << np.uint64(bits) | behind, 2 * bits)
    known = np.ones(n + 1, bool)
    known[1:n] = short[order[1:]] != short[order[:-1]]
    place = np.empty(n, np.int64)
    place[order] = np.arange(n)
    before = np.where(order > 0, place[order - 1], -1)  # where the suffix one byte longer stands
    first_byte = text[order]
    low = np.flatnonzero(known[:n])
    high = np.r_[low[1:], n]
    for _ in range(16, length):
        sizes = high - low
        inner = np.arange(sizes.sum()) + np.repeat(low - np.r_[0, np.cumsum(sizes)[:-1]], sizes)
        to = before[inner]
        pair = np.sort((to << 32 | np.repeat(np.arange(len(low)), sizes))[to >= 0])
        if not len(pair):
            break
        to, of = pair >> 32, pair & 0xFFFFFFFF
        cut = np.flatnonzero((of[1:] != of[:-1]) | (to[1:] != to[:-1] + 1) | (first_byte[to[1:]] != first_byte[to[:-1]])) + 1
        low, high = to[np.r_[0, cut]], to[np.r_[cut, len(to)] - 1] + 1
        new = ~known[high]
        low, high = low[new], high[new]
        known[high] = True
    return order, known[:n]


def _spread(counts: np.ndarray) -> np.ndarray:
    """0, 1, ... for each count, one behind the other."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def _different(texts: Iterable[bytes], sizes: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Which of the different texts each text is, and these; ``texts`` holds them one behind the other."""
    edges = pa.py_buffer(np.r_[0, np.cumsum(sizes, dtype=np.int64)])
    found = pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, edges, pa.py_buffer(b"".join(texts))]).dictionary_encode()
    return found.indices.to_numpy(), found.dictionary


def _edges(texts: pa.Array) -> np.ndarray:
    """Where each text begins in the data of the array and, last, the end."""
    return np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]


class _Block:
    """The texts of a block, and its part of the exchange; the same rows always give the same messages."""

    def __init__(self, table: pa.Table, buckets: int) -> None:
        texts = table["text"].combine_chunks()
        texts = (texts if isinstance(texts, pa.Array) else pa.concat_arrays(texts.chunks)).fill_null("").cast(pa.large_binary())
        ids = table["doc_id"].fill_null(_LAST).to_numpy()
        self.order = np.lexsort((np.array([xxhash.xxh64_intdigest(t.as_buffer() or b"") for t in texts], np.uint64), ids))
        texts = texts.take(pa.array(self.order))
        self.ids, self.buckets = ids[self.order], buckets
        self.starts = _edges(texts)
        self.data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[:self.starts[-1]]
        self.first, self.last, self.anchor = anchored_runs(self.data, self.starts)
        self.anchors, self.which = np.unique(self.anchor, return_inverse=True)
        self.doc = np.searchsorted(self.starts, self.first, "right") - 1

    def bucket(self, keys: np.ndarray) -> np.ndarray:
        return ((keys >> np.uint64(32)) * np.uint64(self.buckets) >> np.uint64(32)).astype(np.int64)

    def parts(self, keys: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Bucket, first and end of each stretch of sorted keys."""
        buckets = self.bucket(keys)
        edges = np.r_[0, np.flatnonzero(np.diff(buckets)) + 1, len(keys)].tolist() if len(keys) else [0]
        for a, b in zip(edges, edges[1:]):
            yield int(buckets[a]), a, b

    def questions(self) -> list[tuple[int, bytes]]:
        """For each bucket five bytes of each anchor; the bucket tells the rest apart."""
        small = self.anchors.view(np.uint8).reshape(-1, 8)[:, :5]
        return [(bucket, small[a:b].tobytes()) for bucket, a, b in self.parts(self.anchors)]

    def share(self, answers: dict[int, bytes]) -> None:
        """Keep what other documents may have too, each different text once, sorted by bucket."""
        flags = np.zeros((2, len(self.anchors)), bool)
        for bucket, a, b in self.parts(self.anchors):
            if bucket in answers:
                flags[:, a:b] = np.unpackbits(np.frombuffer(answers[bucket], np.uint8).reshape(2, -1), axis=1)[:, :b - a]
        low, high = np.full(len(self.anchors), _LAST), np.full(len(self.anchors), -1)
        np.minimum.at(low, self.which, self.doc)
        np.maximum.at(high, self.which, self.doc)
        shared = (flags[0] | (low < high))[self.which]
        common = flags[1][self.which[shared]]
        first, last, key, doc = self.first[shared], self.last[shared], self.anchor[shared], self.doc[shared]
        counts = (last - first + 1)[common]
        single = np.repeat(first[common], counts) + _spread(counts)
        self.at = np.r_[first[~common], single]
        self.until = np.r_[last[~common], single] + LENGTH
        self.of = np.r_[doc[~common], np.repeat(doc[common], counts)]
        data = self.data.tobytes()
        number, texts = _different((data[a:b] for a, b in zip(self.at.tolist(), self.until.tolist())), self.until - self.at)
        keys = np.zeros(len(texts), np.uint64)
        alone = len(key) - common.sum()
        keys[number[:alone]] = key[~common]
        for i in np.unique(number[alone:]).tolist():
            keys[i] = xxhash.xxh64_intdigest(texts[i].as_buffer())
        order = np.argsort(keys, kind="stable")
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        self.keys, self.texts, self.number = keys[order], texts.take(pa.array(order)), place[number]
        self.earliest = np.full(len(order), _LAST)
        np.minimum.at(self.earliest, self.number, self.ids[self.of])

    def offers(self) -> list[tuple[int, bytes, bytes]]:
        """For each bucket the shared texts, and the length, anchor and earliest document of each."""
        numbers, edges, data = np.empty(len(self.keys), _OFFER), _edges(self.texts), self.texts.buffers()[2]
        numbers["size"], numbers["anchor"], numbers["doc"] = np.diff(edges), self.keys & np.uint64(0xFFFFFFFF), self.earliest
        return [(bucket, data[edges[a]:edges[b]].to_pybytes(), numbers[a:b].tobytes()) for bucket, a, b in self.parts(self.keys)]

    def removed(self, finds: dict[int, bytes]) -> np.ndarray:
        """Which bytes of ``data`` an earlier document covers."""
        seen = self.earliest[self.number] < self.ids[self.of]
        begin, end = [self.at[seen]], [self.until[seen]]
        runs = [(a, np.frombuffer(finds[bucket], _FIND)) for bucket, a, _ in self.parts(self.keys) if bucket in finds]
        if runs:
            text = np.concatenate([a + found["text"].astype(np.int64) for a, found in runs])
            first, last, doc = (np.concatenate([found[c] for _, found in runs]).astype(np.int64) for c in ("first", "last", "doc"))
            counts = np.bincount(text, minlength=len(self.keys))
            each = counts[self.number]
            run = np.repeat((np.cumsum(counts) - counts)[self.number], each) + _spread(each)
            of = np.repeat(np.arange(len(self.at)), each)
            hit = doc[run] < self.ids[self.of[of]]
            begin.append((self.at[of] + first[run])[hit])
            end.append((self.at[of] + last[run])[hit] + LENGTH)
        change = np.zeros(len(self.data) + 1, np.int32)
        np.add.at(change, np.concatenate(begin), 1)
        np.add.at(change, np.concatenate(end), -1)
        return np.cumsum(change[:-1]) > 0


def _answer(questions: list[bytes], common: int) -> list[bytes]:
    """For each block, which of its anchors stand in two blocks or more, and which in ``common`` or more."""
    sizes = [len(q) // 5 for q in questions]
    wide = np.zeros((sum(sizes), 8), np.uint8)
    wide[:, :5] = np.frombuffer(b"".join(questions), np.uint8).reshape(-1, 5)
    _, which, counts = np.unique(wide.view("<u8").ravel(), return_inverse=True, return_counts=True)
    blocks, edges = counts[which], np.cumsum([0, *sizes])
    return [np.packbits(np.stack([blocks[a:b] > 1, blocks[a:b] >= common]), axis=1).tobytes() for a, b in zip(edges, edges[1:])]


def _find(offers: list[tuple[bytes, bytes]]) -> list[bytes]:
    """For each block, the stretches of its texts that a document earlier than its own has."""
    told = [np.frombuffer(numbers, _OFFER) for _, numbers in offers]
    blocks, told = np.cumsum([0, *map(len, told)]), np.concatenate(told)
    which, texts = _different((text for text, _ in offers), told["size"])
    earliest = np.full(len(texts), _LAST)
    np.minimum.at(earliest, which, told["doc"])
    sizes, anchor = np.empty(len(texts), np.int64), np.empty(len(texts), np.uint32)
    sizes[which], anchor[which] = told["size"], told["anchor"]
    strings = sizes - LENGTH + 1
    docs = np.repeat(earliest, strings)
    # Only different texts around one anchor can share strings.
    _, group, counts = np.unique(anchor, return_inverse=True, return_counts=True)
    alike = counts[group] > 1
    if alike.any():
        order, step = common_prefixes(np.frombuffer(b"".join(texts.filter(pa.array(alike)).to_pylist()), np.uint8))
        ends = np.cumsum(sizes[alike])
        at = np.repeat(ends - sizes[alike], strings[alike]) + _spread(strings[alike])
        alike = np.repeat(alike, strings)
        first = np.full(len(order), _LAST)
        first[at] = docs[alike]
        first[order] = np.minimum.reduceat(first[order], np.flatnonzero(step))[np.cumsum(step) - 1]
        docs[alike] = first[at]
    text, string = np.repeat(np.arange(len(texts)), strings), _spread(strings)
    begin = np.flatnonzero(np.r_[True, (text[1:] != text[:-1]) | (docs[1:] != docs[:-1])])
    end = np.r_[begin[1:], len(text)] - 1
    runs = np.bincount(text[begin], minlength=len(texts))
    each = runs[which]
    run = np.repeat((np.cumsum(runs) - runs)[which], each) + _spread(each)
    of = np.repeat(np.arange(len(which)), each)
    earlier = docs[begin[run]] < told["doc"][of]
    run, of = run[earlier], of[earlier]
    found = np.empty(len(of), _FIND)
    found["text"] = of - np.repeat(blocks[:-1], np.diff(blocks))[of]
    found["first"], found["last"], found["doc"] = string[begin[run]], string[end[run]], docs[begin[run]]
    parts = np.searchsorted(of, blocks).tolist()
    return [found[a:b].tobytes() for a, b in zip(parts, parts[1:])]


def _whole_characters(data: np.ndarray, gone: np.ndarray) -> np.ndarray:
    """``gone``, extended to all bytes of the UTF-8 characters that it touches."""
    begins = np.flatnonzero((data & 0xC0) != 0x80)
    return np.repeat(np.logical_or.reduceat(gone, begins), np.diff(np.r_[begins, len(data)])) if len(data) else gone


def remove_repeats(docs: DataFrame, keep: Sequence[str] = (), characters: bool = False, common: int = COMMON,
                   block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Cut out every byte covered by a string of 50 bytes that also starts in a document with a smaller ``doc_id``.

    Strings are judged on the texts as given, and never cross documents.  Returns
    ``doc_id``, the columns ``keep``, ``kept`` (the remaining bytes) and ``removed`` (the cut stretches,
    ``start`` and ``end`` in bytes).  With ``characters``, a character of which a byte is repeated goes as a whole, so
    that ``kept`` is valid UTF-8.

    A null text counts as empty; documents of equal id leave each other alone; a null id
    comes after all others; no documents give no rows; further columns are left out.
    """
    size = corpus_bytes(docs)
    blocks = max(1, math.ceil(size / (block_bytes * max(1.0, math.sqrt(size / WIDE)))))
    buckets = 4 * blocks
    rows = docs.select(F.col("doc_id").cast("long"), "text", *(F.col(k) for k in keep if k not in ("doc_id", "text")),
                       F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).alias("_block")).repartition(blocks, "_block")
    message = "_block long, bucket long, kind int, body binary, numbers binary"
    fields = ["_block", "bucket", "kind", "body", "numbers"]

    def messages(block: int, kind: int, found: list[tuple]) -> pa.Table:
        columns = [*zip(*found)] or [(), ()]
        numbers = columns[2] if len(columns) > 2 else [None] * len(found)
        return pa.table([pa.array([block] * len(found), pa.int64()), pa.array(columns[0], pa.int64()), pa.array([kind] * len(found), pa.int32()),
                         pa.array(columns[1], pa.binary()), pa.array(numbers, pa.binary())], fields)

    def ask(table: pa.Table) -> pa.Table:
        return messages(table["_block"][0].as_py(), 0, _Block(table, buckets).questions())

    def reply(table: pa.Table) -> pa.Table:
        body = table["body"].to_pylist()
        kind = table["kind"][0].as_py()
        found = _find([*zip(body, table["numbers"].to_pylist())]) if kind else _answer(body, common)
        return pa.table([table["_block"], table["bucket"], table["kind"], pa.array(found, pa.binary()), pa.nulls(len(found), pa.binary())], fields)

    def heard(table: pa.Table, kind: int) -> dict[int, bytes]:
        return {bucket: body for bucket, of, body in zip(table["bucket"].to_pylist(), table["kind"].to_pylist(), table["body"].to_pylist()) if of == kind}

    def offer(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not table.num_rows:
            return messages(0, 1, [])
        block = _Block(table, buckets)
        block.share(heard(answers, 0))
        return messages(table["_block"][0].as_py(), 1, block.offers())

    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        block = _Block(table, buckets)
        block.share(heard(answers, 0))
        gone = block.removed(heard(answers, 1))
        if characters:
            gone = _whole_characters(block.data, gone)
        kept, removed = [], []
        for a, b in zip(block.starts.tolist(), block.starts[1:].tolist()):
            edges = np.flatnonzero(np.diff(np.r_[False, gone[a:b], False])).tolist()
            removed.append([{"start": s, "end": e} for s, e in zip(edges[::2], edges[1::2])])
            kept.append(block.data[a:b][~gone[a:b]].tobytes())
        out = table.take(pa.array(block.order))
        return pa.table([*(out[c] for c in names), pa.array(kept, pa.binary()), pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                        [*names, "kept", "removed"])

    names = [c for c in rows.columns if c not in ("text", "_block")]
    schema = StructType([*(rows.schema[c] for c in names), *StructType.fromDDL("kept binary, removed array<struct<start:long,end:long>>")])
    by_block = rows.groupBy("_block")
    answers = by_block.applyInArrow(ask, message).groupBy("bucket").applyInArrow(reply, message)
    finds = by_block.cogroup(answers.groupBy("_block")).applyInArrow(offer, message).groupBy("bucket").applyInArrow(reply, message)
    return by_block.cogroup(answers.unionByName(finds).groupBy("_block")).applyInArrow(cut, schema)


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut from ``text`` and ``n_chars`` counted anew.

    All columns stay.  A character of which only a part is repeated goes as a whole.
    """
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    # Packed, so that their names can't clash with those used on the way.
    packed = docs.select("doc_id", "text", F.struct(F.lit(0).alias("text"), *others).alias("others"))
    cut = remove_repeats(packed, ["others"], characters=True)
    text = F.col("kept").cast("string")
    kept = {"doc_id": F.col("doc_id").cast(docs.schema["doc_id"].dataType), "text": text, "n_chars": F.length(text).cast("long")}
    return cut.select(*(kept.get(c, F.col("others")[c]).alias(c) for c in docs.columns))
