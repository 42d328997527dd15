import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from keyword_pulse.llm import bpe, packing
from tests.llm.rows import documents, empty

BYTES, WORDS = (os.path.join(os.environ.get("TOKENIZER_DIR", ""), n) for n in ("byte_bpe_50k.json", "word_bpe_49k.json"))
pytestmark = pytest.mark.skipif(not os.path.exists(BYTES), reason="TOKENIZER_DIR names no vocabulary files")

#: Made up to hit borders between words, blanks, signs and special tokens.
ODD = ["", " ", "\n", "a  b\n\n c \n", "<|endoftext|>x<|endoftext|>", "<", "a\0b", "they'll DON'T I'D", "====    ====\t\t x", "😀 é é ﷽ Σας ΣΑΣ İi",
       "\x1c a\x1db", " " * 50, "a" * 3000, "x\x85y \x85 z", "q., .q ,,", "<|startoftext|>A"]


def ids(tokenizer, text):
    return np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def random_texts():
    rng = random.Random(2)
    return ["".join(rng.choice("ab 's\n\té<1.,|") for _ in range(rng.randrange(60))) for _ in range(3000)]


def test_codec_equals_the_library_on_odd_texts_and_the_whole_vocabulary():
    tokenizer, codec = Tokenizer.from_file(BYTES), bpe.BytePairCodec(open(BYTES, encoding="utf-8").read())
    for text in [*ODD, *random_texts(), *(tokenizer.decode([i]) for i in range(tokenizer.get_vocab_size()))]:
        assert codec.encode(text) == ids(tokenizer, text), text
        assert codec.decode(codec.encode(text)) == text


def test_word_tokenizer_equals_the_library():
    tokenizer, words = Tokenizer.from_file(WORDS), packing.WordTokenizer(open(WORDS, encoding="utf-8").read())
    texts = [*ODD, *random_texts()]
    assert words.encode(texts) == [ids(tokenizer, t) for t in texts]


def test_documents_round_trip(spark):
    docs = documents(spark)
    found = sorted(((r.doc_id, r.decoded) for r in bpe.encode_documents(docs, BYTES).collect()), key=str)
    assert found == sorted(((r.doc_id, r.text or "") for r in docs.collect()), key=str)
    assert bpe.encode_documents(empty(spark), BYTES).count() == 0


def test_first_fit_equals_trying_every_bin():
    rng = np.random.default_rng(3)
    for lengths in (rng.integers(1, 101, 300), np.full(7, 100), np.array([1]), np.zeros(0, int)):
        bins, offsets = packing.first_fit(lengths, 100)
        free = []
        for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
            at = next((b for b, f in enumerate(free) if f >= lengths[i]), len(free))
            free += [100] * (at == len(free))
            assert (bins[i], offsets[i]) == (at, 100 - free[at])
            free[at] -= lengths[i]


def test_packing_keeps_every_token_once(spark):
    docs = documents(spark)
    rows = packing.pack(packing.token_pieces(docs, WORDS, 2, 512), 3, 512).collect()
    sequences, pieces = defaultdict(list), defaultdict(bytes)
    for r in sorted(rows, key=lambda r: (str(r.doc_id), r.start)):
        assert len(r.ids) == 4 * r.length
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id] += bytes(r.ids)
    for held in sequences.values():
        end = 0
        for offset, length in sorted(held):
            assert offset == end
            end += length
        assert end <= 512
    tokenizer = Tokenizer.from_file(WORDS)
    alone = [r for r in docs.collect() if r.doc_id not in (None, 3, 5)]
    assert all(pieces[r.doc_id] == ids(tokenizer, r.text or "") + b"\2\0\0\0" for r in alone)
    assert packing.pack(packing.token_pieces(empty(spark), WORDS, 2), packing.group_count(empty(spark))).count() == 0
