"""A linear toxicity classifier over character n-grams scaled by naive Bayes log-count ratios."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F

from casaflux.llm.common import map_batches, sample_of_each

LENGTHS = (5, 9)
#: High bits of an n-gram's hash that the first look at a text goes by.
BITS = 20


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether the CRC-32 of the id as text leaves that remainder. A null id counts as the text ''."""
    return F.pmod(F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))), F.lit(folds)) == fold


def ngrams(text: str | None) -> np.ndarray:
    """32-bit hashes of the lower-cased text's runs of bytes, of each length."""
    data = np.frombuffer(f" {(text or '').lower()} ".encode("utf-8", "replace"), np.uint8).astype(np.uint32)
    found, rolled = [np.zeros(0, np.uint32)], np.zeros(len(data), np.uint32)
    for k in range(min(len(data), LENGTHS[-1])):
        rolled = rolled[: len(data) - k] * np.uint32(0x01000193) + data[k:]
        if k + 1 in LENGTHS:
            found.append(rolled * np.uint32(0x9E3779B1))
    return np.concatenate(found)


class Model:
    """Weights of the telling n-grams, by ascending hash, and the bias."""

    def __init__(self, grams: np.ndarray, weights: np.ndarray, bias: float):
        self.grams, self.weights, self.bias = grams, weights, bias
        self.near = np.zeros(1 << BITS, bool)
        self.near[grams >> np.uint32(32 - BITS)] = True

    def score(self, text: str | None) -> float:
        """The chance that the text is toxic. Each distinct n-gram counts once."""
        found = ngrams(text)
        found = np.intersect1d(found[self.near[found >> np.uint32(32 - BITS)]], self.grams)
        total = self.weights[np.searchsorted(self.grams, found)].sum() + self.bias
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def counts_of(grams: np.ndarray, found: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The count of each n-gram among those found, which are in ascending order; 0 for others."""
    at = np.minimum(np.searchsorted(found, grams), len(found) - 1)
    return np.where(found[at] == grams, counts[at], 0)


def train(rows: list[np.ndarray], toxic: np.ndarray, sure: float = 3.5, features: int = 500,
          rounds: int = 25, penalty: float = 1e-3) -> Model:
    """Fit the classifier to each text's distinct n-grams.

    An n-gram's value is the log ratio of its smoothed shares of toxic and of other texts.
    The `features` n-grams whose ratios are the most standard errors from 0, and over `sure`,
    are used; others count as noise. Logistic regression on their values, with both classes weighing the same, gives the weights (Newton's method). Without texts of
    both classes the score is the share of toxic ones.
    """
    share = float(toxic.mean()) if len(toxic) else 0.0
    if share in (0.0, 1.0):
        return Model(np.zeros(0, np.uint32), np.zeros(0), 30 * (2 * share - 1))
    sides = [np.unique(np.concatenate([r for r, t in zip(rows, toxic) if t == label]), return_counts=True)
             for label in (0, 1)]
    # N-grams in under three texts of either class are never that sure.
    grams = np.union1d(*(found[counts >= 3] for found, counts in sides))
    without, with_toxic = (1.0 + counts_of(grams, *side) for side in sides)
    ratio = np.log(with_toxic / (2 + (toxic == 1).sum())) - np.log(without / (2 + (toxic == 0).sum()))
    errors = np.abs(ratio) / np.sqrt(1 / with_toxic + 1 / without)
    telling = np.sort(np.argsort(-errors, kind="stable")[:features])
    telling = telling[errors[telling] > sure]
    grams, ratio = grams[telling], ratio[telling]
    values = np.array([np.isin(grams, row) for row in rows]) * ratio
    weight = np.where(toxic == 1, 0.5 / share, 0.5 / (1 - share)) / len(toxic)
    values = np.column_stack([values, np.ones(len(rows))])
    ridge = np.append(np.full(len(telling), penalty), 1e-9)
    w = np.zeros(len(ridge))
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-np.clip(values @ w, -30, 30)))
        slope = (weight * (chance - toxic)) @ values + ridge * w
        curve = (values.T * (weight * chance * (1 - chance))) @ values + np.diag(ridge)
        move = np.linalg.solve(curve, slope)
        w -= move
        if np.abs(move).max() < 1e-6:
            break
    return Model(grams, w[:-1] * ratio, float(w[-1]))


def fit(docs: DataFrame, labels: DataFrame, per_class: int = 1500) -> Model:
    """Train on a sample of at most `per_class` labelled documents of each class.

    `labels` has doc_id and toxic (0 or 1); null ids and labels are left out. The sample is
    the same on every run. Only the distinct n-gram numbers of its texts reach the driver.
    """
    known = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").select("doc_id", "toxic")
    sample = sample_of_each(known, "toxic", per_class).distinct()
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    found = map_batches(texts.select("toxic", "text"), "toxic int, grams binary", lambda: lambda batch: {
        "toxic": batch["toxic"], "grams": [np.unique(ngrams(text)).tobytes() for text in batch["text"]]}).collect()
    return train([np.frombuffer(row.grams, np.uint32) for row in found], np.array([row.toxic for row in found], float))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Score every whole text: doc_id, score and predicted (1 from 0.5 on). Null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        own = shared.value

        def scored(batch: dict[str, list]) -> dict:
            scores = [own.score(text) for text in batch["text"]]
            return {"doc_id": batch["doc_id"], "score": scores, "predicted": [int(s >= 0.5) for s in scores]}

        return scored

    return map_batches(docs.select("doc_id", "text"), "doc_id long, score double, predicted int", start)
