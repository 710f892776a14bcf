"""Score texts for toxicity with a linear classifier over character n-grams.

A feature is the number of distinct words of a text that contain an n-gram, times the n-gram's
naive Bayes log-count ratio between toxic and clean texts.  Weights are fitted by logistic
regression with an L1 penalty, which leaves most n-grams at zero, so long clean texts gather no
score by their length alone.  The score of a word is the sum over its n-grams, so a task scores
each distinct word once.

The classifier is fitted on at most ``sample`` labelled texts.  Its size is bounded by
``MAX_FEATURES``.

Defined results: null and empty texts get the score of a text without evidence.  Letter case is
ignored.  Without labels of both kinds, every text gets the share of toxic labels, or 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreflow.llm.words import WordRows, char_ngrams, sampled, slices, sums

ORDERS = (3, 4, 5, 6)
MAX_FEATURES = 200_000
LEAST_COUNT = 4
PENALTY = 1e-4
ITERATIONS = 300


def distinct_words(text: str | None) -> set[str]:
    return set((text or "").lower().split())


@dataclass
class Classifier:
    """Weights of the n-grams in ``keys`` (sorted hashes) and the score without any of them."""

    keys: np.ndarray
    weights: np.ndarray
    bias: float

    def word_scores(self, words: list[str]) -> np.ndarray:
        total = np.zeros(len(words))
        if len(self.keys):
            for n in ORDERS:
                grams, owner = char_ngrams(words, n)
                at = np.minimum(np.searchsorted(self.keys, grams), len(self.keys) - 1)
                hit = self.keys[at] == grams
                total += np.bincount(owner[hit], self.weights[at[hit]], len(words))
        return total

    def scorer(self):
        rows = WordRows(self.word_scores)

        def score(texts: Iterator[str | None]) -> np.ndarray:
            totals = [sums(*rows.look_up(map(distinct_words, part))) for part in slices(texts)]
            return 1 / (1 + np.exp(-np.clip(self.bias + np.concatenate([np.empty(0), *totals]), -30, 30)))

        return score


def fit(texts: list[str | None], toxic: np.ndarray) -> Classifier:
    """Fit on labelled texts: log-count ratios first, then the L1 logistic weights."""
    toxic = np.asarray(toxic, float)
    rate = toxic.mean() if len(toxic) else 0.0
    if rate in (0.0, 1.0):
        return Classifier(np.empty(0, np.uint64), np.empty(0), 40.0 * rate - 20.0)
    number: dict[str, int] = {}
    parts = [np.fromiter((number.setdefault(w, len(number)) for w in distinct_words(t)), np.int64) for t in texts]
    doc = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
    word = np.concatenate(parts)
    words = list(number)
    per_toxic = np.bincount(word, toxic[doc], len(words))
    per_clean = np.bincount(word, 1 - toxic[doc], len(words))
    kept, m = [], 0
    for n in ORDERS:  # one order after another bounds the memory
        grams, owner = char_ngrams(words, n)
        keys, gram = np.unique(grams, return_inverse=True)
        in_toxic = np.bincount(gram, per_toxic[owner], len(keys))
        in_clean = np.bincount(gram, per_clean[owner], len(keys))
        ratio = np.log((in_toxic + 1) / (in_toxic.sum() + len(keys))) - np.log((in_clean + 1) / (in_clean.sum() + len(keys)))
        strength = np.where(in_toxic + in_clean >= LEAST_COUNT, np.abs(ratio), 0)
        chosen = np.argsort(-strength, kind="stable")[: MAX_FEATURES // len(ORDERS)]
        chosen = chosen[strength[chosen] > 0.5]
        place = np.full(len(keys), -1)
        place[chosen] = np.arange(len(chosen))
        has = place[gram] >= 0
        kept.append((keys[chosen], ratio[chosen], place[gram[has]] + m, owner[has]))
        m += len(chosen)
    keys, ratio, gram, owner = (np.concatenate(column) for column in zip(*kept))
    used = np.zeros(len(words), bool)
    used[owner] = True
    doc, word = doc[used[word]], word[used[word]]

    def forward(w: np.ndarray) -> np.ndarray:
        return np.bincount(doc, np.bincount(owner, (w * ratio)[gram], len(words))[word], len(toxic))

    def back(r: np.ndarray) -> np.ndarray:
        return ratio * np.bincount(gram, np.bincount(word, r[doc], len(words))[owner], m)

    probe = np.ones(m) / np.sqrt(max(m, 1))
    for _ in range(15):  # the largest curvature sets the step
        probe = back(forward(probe))
        size = np.linalg.norm(probe) or 1.0
        probe /= size
    step = 4 * len(toxic) / (1.1 * size + len(toxic))
    w = ahead = np.zeros(m)
    bias = ahead_bias = float(np.log(rate / (1 - rate)))
    momentum = 1.0
    for _ in range(ITERATIONS):
        error = (1 / (1 + np.exp(-np.clip(forward(ahead) + ahead_bias, -30, 30))) - toxic) / len(toxic)
        new = ahead - step * back(error)
        new = np.sign(new) * np.maximum(np.abs(new) - step * PENALTY, 0)
        new_bias = ahead_bias - step * error.sum()
        following = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        push = (momentum - 1) / following
        ahead, ahead_bias = new + push * (new - w), new_bias + push * (new_bias - bias)
        w, bias, momentum = new, float(new_bias), following
    used = np.flatnonzero(w)
    used = used[np.argsort(keys[used])]
    return Classifier(keys[used], (w * ratio)[used], bias)


def train(labelled: DataFrame, sample: int = 8_000) -> Classifier:
    """Fit on up to ``sample`` rows of ``labelled`` (doc_id, text, toxic)."""
    rows = sampled(labelled.where("toxic is not null").select("doc_id", "text", "toxic"), sample).toPandas()
    return fit(rows["text"].tolist(), rows["toxic"].to_numpy())


def score_toxicity(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """``docs`` with ``score`` from 0 to 1."""
    shared = docs.sparkSession.sparkContext.broadcast(classifier)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        of = shared.value.scorer()
        for texts in batches:
            yield pd.Series(of(texts))

    return docs.withColumn("score", score("text"))
