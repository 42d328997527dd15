"""Toxicity scores from positive and unlabelled texts.

Only texts confirmed as toxic serve as examples; a sample of all texts stands
for the unlabelled corpus, toxic ones among them.  The non-negative risk estimator takes the
share of toxic texts that the unlabelled ones are expected to hold out of their
loss, and never lets that difference fall below zero.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyword_pulse.llm.common import checkpointed

#: Lengths of the word beginnings that are features beside whole words.
BEGINNINGS = (4, 5, 6)
#: Classifiers whose weights are averaged, and the most texts that each learns from.
MODELS, POSITIVES, UNLABELLED = 4, 1000, 3000
#: A feature is used if toxic texts have it more often than others by so many standard errors.
SURE = 5.0
#: Words whose features a worker keeps; beyond it starts anew.
KEPT = 500_000

#: Log-odds beyond which scores don't change.
_CERTAIN = 500.0
_WORDS = re.compile(r"[^\W\d_]+")


def word_features(word: str) -> list[str]:
    """Features of a lower-case word: itself, with a blank behind it, and its beginnings."""
    return [word + " ", *(word[:n] for n in BEGINNINGS if len(word) >= n)]


def text_features(text: str) -> set[str]:
    return {f for w in set(_WORDS.findall(text.lower())) for f in word_features(w)}


def fit_non_negative(positive: list[str], unlabelled: list[str], prior: float,
                     steps: int = 200, rate: float = 0.1, decay: float = 1e-4) -> dict[str, float]:
    """Feature weights, the bias under the empty name, that minimise the non-negative risk."""
    found = [Counter(f for t in group for f in text_features(t)) for group in (positive, unlabelled)]
    sizes = max(1, len(positive)), max(1, len(unlabelled))
    names = []
    for name, count in found[0].items():
        p, q = count / sizes[0], found[1][name] / sizes[1]
        both = (count + found[1][name]) / sum(sizes)
        if p - q > SURE * np.sqrt(both * (1 - both) * (1 / sizes[0] + 1 / sizes[1])):
            names.append(name)
    # The texts at large have every feature at least as often as their toxic share does, which bounds that share.
    often = [sum(group[name] for name in names) / size for group, size in zip(found, sizes)]
    prior = min(prior, max(often[1] / often[0], 1e-3)) if names else prior
    number = {name: i for i, name in enumerate(sorted(names))}
    rows = [[number[f] for f in text_features(t) if f in number] for t in (*positive, *unlabelled)]
    flat = np.array([f for row in rows for f in row], np.int64)
    owner = np.repeat(np.arange(len(rows)), [len(row) for row in rows])
    toxic = np.arange(len(rows)) < len(positive)
    share_p, share_u = toxic / sizes[0], ~toxic / sizes[1]
    weights, moment, speed = np.zeros((3, len(number) + 1))
    weights[-1] = np.log(prior / (1 - prior))
    for step in range(1, steps + 1):
        z = np.bincount(owner, weights[flat], len(rows)) + weights[-1]
        chance = 1 / (1 + np.exp(-z))
        as_clean = np.logaddexp(0, z)
        rest = share_u @ as_clean - prior * (share_p @ as_clean)
        # The gradient of the loss by z: toxic texts as toxic, the rest of the unlabelled as clean.
        clean = (share_u - prior * share_p) * chance
        slope = prior * share_p * (chance - 1) + clean if rest >= 0 else -clean
        grad = np.append(np.bincount(flat, slope[owner], len(number)) + decay * weights[:-1], slope.sum())
        moment = 0.9 * moment + 0.1 * grad
        speed = 0.99 * speed + 0.01 * grad ** 2
        weights = weights - rate * (moment / (1 - 0.9 ** step)) / (np.sqrt(speed / (1 - 0.99 ** step)) + 1e-8)
    return dict(zip([*number, ""], weights.tolist(), strict=True))


def marks(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``hash`` of the text and ``toxic`` (1, 0 or null) of all documents that are not held out.

    Of several labels of a document the highest counts.  No text goes through the join.
    """
    known = labels.where(~held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    return docs.where(~held_out(F.col("doc_id"))).select("doc_id", _text_hash().alias("hash")).join(known, "doc_id", "left")


def _text_hash() -> Column:
    return F.xxhash64(F.coalesce("text", F.lit("")))


def learn(docs: DataFrame, marked: DataFrame, models: int = MODELS, positives: int = POSITIVES,
          unlabelled: int = UNLABELLED) -> dict[str, float]:
    """Fit up to ``models`` classifiers on executors and average their weights.

    ``marked`` is what :func:`marks` returns for ``docs``.  Texts with 1 are the
    positive examples; a sample of all texts is the unlabelled side, and 0 is used for nothing but the
    share of toxic texts.  Each classifier learns from its own random texts, ``positives`` and
    ``unlabelled`` at most, so learning costs the same for any corpus.  Copies count once, in shares and numbers too;
    of their labels the highest counts.
    The result is empty if no text has 1.
    """
    different = checkpointed(marked.groupBy("hash").agg(F.max("toxic").alias("toxic"), F.min("doc_id").alias("doc_id")))
    counts = different.agg(F.count(F.when(F.col("toxic") == 1, 1)), F.count("toxic"), F.count("*")).first()
    if not counts[0]:
        return {}
    prior = min(0.9, counts[0] / counts[1])
    models = max(1, min(models, counts[0] // positives))

    def draw(seed: str, share: float) -> Column:
        return F.pmod(F.xxhash64("hash", F.lit(seed)), F.lit(1 << 30)) < min(1.0, share) * (1 << 30)

    toxic = F.coalesce(F.col("toxic") == 1, F.lit(False)) & draw("toxic", 2 * models * positives / counts[0])
    drawn = different.select("hash", F.col("doc_id").alias("id"), toxic.alias("toxic"), draw("any", 2 * models * unlabelled / counts[2]).alias("any")).where("toxic or any")
    # About twice as many texts are drawn as the models take, whatever the corpus holds.
    examples = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), _text_hash().alias("hash"))
                .join(F.broadcast(drawn), "hash").where(F.col("doc_id").eqNullSafe(F.col("id"))).select("hash", "text", "toxic", "any").distinct())

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["hash", "text"])
        found = fit_non_negative(group.text[group.toxic].head(positives).tolist(), group.text[group["any"]].head(unlabelled).tolist(), prior)
        return pd.DataFrame({"name": found.keys(), "weight": found.values()})

    fitted = examples.withColumn("model", F.pmod(F.xxhash64("hash", F.lit("model")), F.lit(models))).groupBy("model").applyInPandas(fit, "name string, weight double")
    return {r["name"]: r["total"] / models for r in fitted.groupBy("name").agg(F.sum("weight").alias("total")).collect()}


class _Known(dict):
    """The features of each word that have a weight, looked up when first asked for."""

    def __init__(self, weights: dict[str, float]) -> None:
        super().__init__()
        self._weights = weights

    def __missing__(self, word: str) -> tuple[str, ...]:
        if len(self) >= KEPT:
            self.clear()
        found = self[word] = tuple(f for f in word_features(word) if f in self._weights)
        return found


def toxic_score(text: Column, weights: dict[str, float]) -> Column:
    """A score from 0 to 1, higher for texts likelier to be toxic.

    Every text is read whole, and each of its features counts once, as in learning.  Null counts as empty; without weights all scores are practically 0.
    """
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known, bias = _Known(weights), weights.get("", -_CERTAIN)
        for batch in batches:
            found = (set().union(*map(known.__getitem__, set(_WORDS.findall((t or "").lower())))) for t in batch)
            z = np.array([math.fsum((bias, *map(weights.__getitem__, features))) for features in found])
            yield pd.Series(1 / (1 + np.exp(-np.clip(z, -_CERTAIN, _CERTAIN))))

    return score(text)


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for tests: a quarter of all ids, by their checksum."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))
