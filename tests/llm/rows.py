"""Small invented documents with the odd rows that every operator must take."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, bucket string, fingerprint string, score string, n_chars long, lang string"


def prose(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choice(["th", "en", "or", "li", "é", "sa", "no"]) for _ in range(rng.randint(1, 4))) for _ in range(words))


def documents(spark, extra: list[tuple] = ()):
    """Plain, copied, nearly copied, empty, null, blank, long and repeated rows, with columns that operators may use inside."""
    rng = random.Random(7)
    texts = [prose(rng, rng.randint(3, 200)) for _ in range(30)]
    shared = prose(rng, 20)
    texts += [texts[0], texts[1] + " end", f"{texts[2]} {shared} {texts[3]}", f"{shared}\n{texts[4]}", "", None, "  \n ", "one", prose(rng, 6000), "ab" * 20_000]
    rows = [(i, t) for i, t in enumerate(texts)] + [(3, texts[3]), (3, texts[3]), (5, None), (None, texts[6]), (None, None), *extra]
    return spark.createDataFrame([(i, t, "b", "f", "s", None, None) for i, t in rows], SCHEMA).repartition(4)


def empty(spark):
    return spark.createDataFrame([], SCHEMA)
