"""Secret search against plain patterns.  All secrets here are made up for the test."""

import random
import re

import pytest

from keyword_pulse.llm import secrets
from tests.llm.rows import documents, empty

PIECES = ["password", "PassWd", "to", "ken", "token", "api_key", "APIKEY", "ſecret", "secret", "=", ":", ' "', "'", " ", "AKIA", "ABCD1234", "0123456789abcdef",
          "0123456789abcdef0123456789abcdef", "é", "\n", "a.b/c+d=", "-----BEGIN RSA PRIVATE KEY-----", "ghp_" + "a1B2" * 9, "word "]


def plain(text: str) -> list[tuple]:
    found = [(m.start(), i, m.end()) for i, r in enumerate(secrets.RULES) for m in re.finditer(r.pattern, text, re.ASCII)
             if len(m.group(r.group)) >= r.least]
    return [(secrets.RULES[i].kind, start, end) for start, i, end in sorted(found)]


def test_equals_a_search_of_every_text(spark):
    rng = random.Random(12)
    rows = [(i, "".join(rng.choices(PIECES, k=rng.randint(0, 40))), "s") for i in range(600)]
    rows += [(None, None, "s"), (1, "token=abcdefgh", "s"), (1, "token=abcdefgh", "s"), (2, "x" * 300_000 + " secret: 12345678", "s"), (3, "token:token:abcdefghij", "s")]
    found = secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string, spans string").repartition(3)).collect()
    key = lambda r: (str(r[0]), r[1])
    assert sorted(((r.doc_id, [tuple(s) for s in r.spans]) for r in found), key=key) == sorted(((i, plain(t or "")) for i, t, _ in rows), key=key)
    assert {s.kind for r in found for s in r.spans} == {r.kind for r in secrets.RULES}


def test_odd_documents_and_no_documents(spark):
    found = secrets.find_secrets(documents(spark)).collect()
    assert len(found) == documents(spark).count() and [tuple(s) for r in found for s in r.spans] == [("hex", 0, 40_000)]
    assert secrets.find_secrets(empty(spark)).count() == 0


@pytest.mark.parametrize("pattern, query", [
    ("AKIA[A-Z]+", ("all", "aki", "kia")), ("[0-9a-f]{32,}", ("all",)), ("a(?:bcd|ef)+g", ("any", ("all", "abc", "bcd"), "aef")),
    ("(?:foo.*bar|baz)x?", ("any", ("all", "bar", "foo"), "baz")), ("abc?|x", ("all",)), ("", ("all",)), ("éabc", "abc"), ("^(abc)$", "abc"), ("(?=xyz)abc*", ("all",))])
def test_queries_of_patterns(pattern, query):
    assert secrets.trigram_query(pattern) == query


def test_every_match_fulfils_the_query():
    rng = random.Random(13)
    for _ in range(2000):
        text = "".join(rng.choices("abABKx", k=12))
        pattern = "".join(rng.choices(["a", "b", "k", "A", "[ab]", "(?:ab|ba)", "(?:aba|b)+", "b?", "(?i:ab)", ".", "a*", "(?:ab){2}"], k=4))
        if re.search(pattern, text, re.ASCII):
            assert holds(secrets.trigram_query(pattern), "".join(c.lower() if c.isascii() else c for c in text)), (pattern, text)


def holds(query, text: str) -> bool:
    if isinstance(query, str):
        return query in text
    return (all if query[0] == "all" else any)(holds(q, text) for q in query[1:])
