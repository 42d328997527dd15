import random

import numpy as np
import pyarrow as pa
import pytest

from keyword_pulse.llm import repeats
from tests.llm.rows import documents, empty, prose


def by_hand(rows):
    """Each document's remaining bytes by looking up every 50-byte string."""
    last = max(i for i, _ in rows if i is not None) + 1
    rows = [(last if i is None else i, (t or "").encode()) for i, t in rows]
    first = {}
    for i, t in rows:
        for p in range(len(t) - 49):
            first[t[p:p + 50]] = min(i, first.get(t[p:p + 50], i))
    out = []
    for i, t in rows:
        gone = bytearray(len(t))
        for p in range(len(t) - 49):
            if first[t[p:p + 50]] < i:
                gone[p:p + 50] = b"\1" * 50
        out.append((None if i == last else i, bytes(c for c, g in zip(t, gone) if not g)))
    return sorted(out, key=str)


@pytest.mark.parametrize("common,block_bytes", [(500, 8 << 20), (500, 20_000), (2, 20_000)])
def test_equals_looking_up_every_string(spark, common, block_bytes):
    docs = documents(spark)
    found = repeats.remove_repeats(docs, common=common, block_bytes=block_bytes).collect()
    assert sorted(((r.doc_id, bytes(r.kept)) for r in found), key=str) == by_hand([(r.doc_id, r.text) for r in docs.collect()])
    sizes = {r.doc_id: len((r.text or "").encode()) for r in docs.collect() if r.doc_id not in (None, 5)}
    assert all(len(r.kept) + sum(s.end - s.start for s in r.removed) == sizes[r.doc_id] for r in found if r.doc_id in sizes)


def test_prefix_lengths_equal_comparison():
    rng = random.Random(1)
    text = prose(rng, 300).encode()
    text += text[100:900] + b"x" + text[50:400] + b"a" * 200
    order, step = repeats.common_prefixes(np.frombuffer(text, np.uint8))
    suffixes = [text[i:i + 50] for i in order.tolist()]
    for i in range(1, len(order)):
        if len(suffixes[i]) == len(suffixes[i - 1]) == 50:
            assert step[i] == (suffixes[i] != suffixes[i - 1])


def exchange(*blocks):
    """Each block's repeated bytes, found in one bucket."""
    blocks = [repeats._Block(pa.table({"doc_id": [*ids], "text": [*texts]}), 1) for ids, texts in (zip(*rows) for rows in blocks)]
    for block, answer in zip(blocks, repeats._answer([block.questions()[0][1] for block in blocks], repeats.COMMON)):
        block.share({0: answer})
    finds = repeats._find([block.offers()[0][1:] for block in blocks])
    return [block.removed({0: found}) for block, found in zip(blocks, finds)]


def test_only_different_texts_around_one_anchor_are_sorted(monkeypatch):
    sorted_bytes = []
    search = repeats.common_prefixes
    monkeypatch.setattr(repeats, "common_prefixes", lambda text: sorted_bytes.append(len(text)) or search(text))
    text = prose(random.Random(2), 2000)
    first, second = exchange([(1, text)], [(2, text)])
    assert not first.any() and second.all() and not sorted_bytes
    first, second = exchange([(1, text)], [(2, text[:5000] + "#" + text[5000:])])
    assert not first.any() and np.flatnonzero(~second).tolist() == [len(text[:5000].encode())]
    assert 0 < sum(sorted_bytes) < 1000


def test_documents_keep_columns_and_whole_characters(spark):
    passage = "é" * 40
    docs = documents(spark, [(100, passage + "x"), (101, "y" + passage), (102, "Ã" + passage[:30])])
    out = repeats.without_repeats(docs)
    assert out.columns == docs.columns and out.count() == docs.count()
    kept = {r.doc_id: r for r in out.collect()}
    assert kept[101].text == "y" and kept[101].n_chars == 1 and kept[101].bucket == "b"
    assert kept[102].text == "Ã"


def test_no_documents(spark):
    assert repeats.remove_repeats(empty(spark)).count() == 0
