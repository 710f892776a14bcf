"""Ranked search against scoring every document for every item."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np

from scoreflow.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_ranking(docs, items, k=10):
    def terms(text):
        return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]

    bags = [(doc_id, Counter(terms(text))) for doc_id, text in docs if terms(text)]
    total, frequency = sum(sum(b.values()) for _, b in bags), Counter(t for _, b in bags for t in b)
    rows = []
    for item_id, text in items:
        scores = []
        for doc_id, bag in bags:
            room = 25 + 75 * sum(bag.values()) * len(bags) // total
            score = sum(
                math.floor(1000 * math.log((2 * len(bags) + 2) / (2 * frequency[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 8 * room))
                for t in terms(text) if t in bag
            )
            if score > 0:
                scores.append((-score, doc_id))
        rows += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows)


def corpus(seed, n):
    draw = random.Random(seed)
    words = [f"w{i}" for i in range(300)]
    return [" ".join(draw.choices(words, [1 / (i + 1) for i in range(300)], k=draw.randint(1, 80))) for _ in range(n)]


def ranked(spark, docs, items):
    docs = spark.createDataFrame([(*d, 1, 2) for d in docs], "doc_id long, text string, score int, rank int").repartition(4)
    found = ranked_search.rank_documents(docs, spark.createDataFrame(items, "item_id long, text string"))
    return sorted(map(tuple, found.collect()))


def test_ranking_equals_scoring_everything(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "BATCH_WEIGHTS", 700)
    docs = list(enumerate(corpus(1, 700)))
    docs += [(900 + i, docs[5][1]) for i in range(15)]  # more equal documents than places
    docs += [(2000, None), (2001, ""), (2002, " .,\x00 "), (2003, "W1 w2_w3 " * 9000), (2004, "日本é W7")]
    items = list(enumerate(corpus(2, 40))) + [(90, docs[5][1].upper()), (91, "日本É, 日本é"), (92, None), (93, "--"), (94, "unseen")]
    want = plain_ranking(docs, items)
    assert ranked(spark, docs, items) == want
    monkeypatch.setattr(ranked_search, "SHARD_CHARS", 2_000)  # several shards give the same
    assert ranked(spark, docs, items) == want


def test_repeated_items_and_empty_tables(spark):
    docs, items = [(1, "a b"), (1, "a b"), (2, "b c c")], [(7, "a c"), (7, "a c")]
    assert ranked(spark, docs, items) == sorted(plain_ranking(docs, items))
    assert ranked(spark, [(1, None)], items) == []
    assert ranked(spark, docs, [(7, None)]) == []


def test_bounds_hold_for_every_document():
    draw = np.random.default_rng(3)
    weights = draw.integers(0, 50, (90, 30)) * (draw.random((90, 30)) < 0.2)
    row, term = np.nonzero(weights)
    tree = ranked_search.DocumentTree(row, term, weights[row, term], 90, 30)
    bags = [{int(t): int(n) for t, n in zip(draw.integers(0, 30, 5), draw.integers(1, 4, 5))} for _ in range(20)]
    scores = np.array([[sum(weights[d, t] * n for t, n in bag.items()) for bag in bags] for d in tree.order])

    def check(item):
        for level, size in enumerate(tree.sizes):
            bound = tree.bounds(item, level, np.arange(size))
            best = scores[:, item.first : item.end].max(axis=1)
            assert all(bound[i // ranked_search.FANOUT**level] >= s for i, s in enumerate(best))
        for child in item.children:
            check(child)

    check(ranked_search.ItemNode.over(bags))
