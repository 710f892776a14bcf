"""Find documents that contain passages of a benchmark.

The test items form a small inverted index with BM25 weights, whose terms are pairs of neighbouring
words.  Every document is cut into overlapping passages, long enough that any item lies whole within
one of them, and every passage is a query.  An item's score is the BM25 weight of the terms it
shares with the passage, divided by its score against itself, so 1 means that every term is there
and one threshold serves all.

Retrieval is block-max WAND.  The largest weight of each term bounds what a passage can reach, and
most passages end there.  (Single words would not do: a passage shares common words with many items
at once, and their bounds add up.)  For the rest, the index is walked item by item: an item is scored
only if the term maxima, and then those of its block, can reach the threshold.  All items at or above
it are returned, none is cut off.

Retrieved items are verified: the question and the answer (the last sentences, at least
``ANSWER_WORDS`` words) must each share most of their three-word sequences with the passage.  One
changed word takes up to three sequences from a short answer, so an answer of fewer than ``LONG_ANSWER``
words may also be there in order with one word changed, added or left out.

The index is sent to the executors in shards of about ``SHARD_ITEMS`` items; a larger benchmark
takes more passes over the documents.  Rarity and mean length are taken from all items first, so the
shards give the same leaks and scores as one index.

Defined results: null and empty texts match nothing, and so do items of fewer than two words.  Letter case
and punctuation are ignored.  Repeated items are found separately, repeated documents in each row.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreflow.llm.words import WordRows, slices

SHARD_ITEMS = 20_000
BLOCK = 16
ANSWER_WORDS = 5
LONG_ANSWER = 10
K1, B = 1.2, 0.75
NOT_WORD = re.compile(r"[\W_]+")


def terms_of(text: str | None) -> list[str]:
    """Words in lower case without punctuation; what has no letter or digit is left out."""
    return [t for t in (NOT_WORD.sub("", w) for w in (text or "").lower().split()) if t]


def pairs_of(text: str | None) -> list[str]:
    """Pairs of neighbouring words."""
    terms = terms_of(text)
    return [f"{a} {b}" for a, b in zip(terms, terms[1:])]


def sequences(terms: list[str], n: int) -> set[tuple]:
    return {tuple(terms[i : i + n]) for i in range(len(terms) - n + 1)}


def with_one_change(words: list[str]) -> str:
    """Pattern of the words in order with one of those inside changed, left out or joined by another."""
    return "|".join(rf" {' '.join(words[:i])}(?: \w+){{0,2}} {' '.join(words[i + 1 :])} " for i in range(1, len(words) - 1))


def parts(text: str) -> list[tuple[int, set[tuple], list[str]]]:
    """Sequences of the question and of the answer, with their length, and the words of a short answer.

    A short text is both.
    """
    question = [t for t in map(terms_of, re.split(r"(?<=[.?!])\s+", text)) if t]
    answer: list[str] = []
    while question and len(answer) < ANSWER_WORDS:
        answer = question.pop() + answer
    asked = [t for sentence in question for t in sentence]
    if len(asked) < 3:
        asked = answer = asked + answer
    n = min(3, len(answer))
    short = answer if ANSWER_WORDS <= len(answer) < LONG_ANSWER else []
    return [(n, sequences(asked, n), []), (n, sequences(answer, n), short)]


def share(part: tuple[int, set[tuple], list[str]], passage: list[str]) -> float:
    """How much of a part of an item is in the passage."""
    size, wanted, short = part
    found = len(wanted & sequences(passage, size)) / len(wanted)
    if short and found < 1 and re.search(with_one_change(short), f" {' '.join(passage)} "):
        return max(found, 1 - 1 / len(short))
    return found


@dataclass
class ItemStatistics:
    """Of a set of items: their number, their mean length in pairs, and how many hold each pair."""

    items: int
    mean: float
    spread: dict[str, int]

    @classmethod
    def of(cls, texts: list[str]) -> ItemStatistics:
        bags = [own for own in map(pairs_of, texts) if own]
        return cls(len(bags), float(np.mean([len(own) for own in bags])) if bags else 1.0, Counter(p for own in bags for p in set(own)))


class ItemIndex:
    """Inverted index of test items with word, block and item weights as shares of the self-score.

    ``statistics`` are those of all items, where the index holds a part of them.
    """

    def __init__(self, items: list[tuple[object, str]], threshold: float = 0.5, statistics: ItemStatistics | None = None):
        known = statistics or ItemStatistics.of([text for _, text in items])
        self.threshold = threshold
        worded = [(item_id, text, terms_of(text)) for item_id, text in items]
        self.words: dict[str, int] = {}
        for _, _, terms in worded:
            for t in terms:
                self.words.setdefault(t, len(self.words))
        bags = [(i, text, self.pair_codes(np.array([self.words[t] for t in terms], np.int64)).tolist()) for i, text, terms in worded if len(terms) > 1]
        self.ids = [b[0] for b in bags]
        self.parts = [parts(b[1]) for b in bags]
        self.longest = max((len(b[2]) + 1 for b in bags), default=2)
        name = list(self.words)
        spread = {t: known.spread[f"{name[t // len(name)]} {name[t % len(name)]}"] for b in bags for t in set(b[2])}
        rarity = {t: float(np.log1p((known.items - n + 0.5) / (n + 0.5))) for t, n in spread.items()}
        self.keys = np.array(sorted(spread), np.int64)
        self.number = {t: i for i, t in enumerate(self.keys.tolist())}
        self.items: list[list[int]] = [[] for _ in spread]
        self.weights: list[list[float]] = [[] for _ in spread]
        for item, (_, _, terms) in enumerate(bags):
            room = K1 * (1 - B + B * len(terms) / known.mean)
            own = {t: rarity[t] * n * (K1 + 1) / (n + room) for t, n in Counter(terms).items()}
            total = sum(own.values())
            for t, weight in own.items():
                self.items[self.number[t]].append(item)
                self.weights[self.number[t]].append(weight / total)
        # The last entry is for pairs that no item has.
        self.most = np.array([max(w) for w in self.weights] + [0.0])
        self.block_most = [{} for _ in spread]
        for most, own, weights in zip(self.block_most, self.items, self.weights):
            for item, weight in zip(own, weights):
                most[item // BLOCK] = max(most.get(item // BLOCK, 0.0), weight)

    def pair_codes(self, words: np.ndarray) -> np.ndarray:
        """One number for each pair of neighbouring word numbers; negative where a word is unknown."""
        known = (words[:-1] >= 0) & (words[1:] >= 0)
        return np.where(known, words[:-1] * len(self.words) + words[1:], -1)

    def terms(self, words: np.ndarray) -> np.ndarray:
        """Place of each pair in the index; the last one for pairs that no item has."""
        if not len(self.keys):
            return np.zeros(max(len(words) - 1, 0), np.int64)
        codes = self.pair_codes(words)
        at = np.minimum(np.searchsorted(self.keys, codes), len(self.keys) - 1)
        return np.where(self.keys[at] == codes, at, len(self.keys))

    def retrieve(self, terms: list[int]) -> Iterator[tuple[int, float]]:
        """All items that reach the threshold against these distinct terms, with their scores."""
        end = len(self.ids)
        at = dict.fromkeys(terms, 0)

        def item(t: int) -> int:
            return self.items[t][at[t]] if at[t] < len(self.items[t]) else end

        while True:
            order = sorted((item(t), t) for t in at)
            reach, pivot = 0.0, None
            for k, (place, t) in enumerate(order):
                if place == end:
                    break
                reach += self.most[t]
                if reach >= self.threshold:
                    pivot = place
                    while k + 1 < len(order) and order[k + 1][0] == pivot:
                        k += 1
                    break
            if pivot is None:
                return
            front = [t for _, t in order[: k + 1]]
            block = pivot // BLOCK
            if sum(self.block_most[t].get(block, 0.0) for t in front) < self.threshold:
                # Nothing in this block reaches the threshold before another word comes in.
                following = min((block + 1) * BLOCK, order[k + 1][0] if k + 1 < len(order) else end)
            else:
                score = 0.0
                for t in front:
                    at[t] = bisect_left(self.items[t], pivot, at[t])
                    if item(t) == pivot:
                        score += self.weights[t][at[t]]
                if score >= self.threshold:
                    yield pivot, score
                following = pivot + 1
            for t in front:
                at[t] = bisect_left(self.items[t], following, at[t])


def scan_texts(index: ItemIndex, overlap: float):
    """Function that finds (text number, item, score, question and answer overlap) in a batch."""
    silent = -2  # a word of punctuation only

    def numbers(words: list[str]) -> np.ndarray:
        bare = [NOT_WORD.sub("", w) for w in words]
        return np.array([index.words.get(w, -1) if w else silent for w in bare], np.int64)

    rows = WordRows(numbers)
    step = max(index.longest, 8)

    def scan(texts: list[str | None]) -> dict[tuple[int, int], tuple[float, float, float]]:
        words, starts = rows.look_up((t or "").lower().split() for t in texts)
        heard = np.flatnonzero(words != silent)
        starts = np.searchsorted(heard, starts)
        words = words[heard]
        terms = index.terms(words)
        reach = np.concatenate([[0.0], np.cumsum(index.most[terms])])
        n = np.maximum(-(-np.diff(starts) // step) - 1, 1)
        owner = np.repeat(np.arange(len(texts)), n)
        first = starts[owner] + (np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n)) * step
        last = np.minimum(first + 2 * step, starts[owner + 1])
        bound = reach[np.maximum(last - 1, first).clip(max=len(terms))] - reach[first.clip(max=len(terms))]
        found: dict = {}
        for i in np.flatnonzero(bound >= index.threshold):
            known = np.unique(terms[first[i] : last[i] - 1])
            passage = None
            for item, score in index.retrieve(known[known < len(index.keys)].tolist()):
                if passage is None:
                    at = starts[owner[i]]
                    passage = terms_of(texts[owner[i]])[first[i] - at : last[i] - at]
                shares = [share(part, passage) for part in index.parts[item]]
                if min(shares) >= overlap:
                    key = int(owner[i]), item
                    found[key] = max(found.get(key, (0.0, 0.0, 0.0)), (score, *shares))
        return found

    return scan


def find_leaks(docs: DataFrame, items: DataFrame, threshold: float = 0.5, overlap: float = 0.6) -> DataFrame:
    """(doc_id, item_id, score, question_overlap, answer_overlap) of every leak.

    ``items`` has item_id and text.
    """
    spark = docs.sparkSession
    schema = f"doc_id long, item_id {items.schema['item_id'].dataType.simpleString()}, score double, question_overlap double, answer_overlap double"
    rows = items.where("text is not null").select("item_id", "text")
    shards = max(1, -(-rows.count() // SHARD_ITEMS))
    pairs = rows.select(F.pmod(F.xxhash64("text", "item_id"), F.lit(shards)).alias("shard"), F.pandas_udf(lambda texts: texts.map(pairs_of), "array<string>")("text").alias("pairs"))
    size = pairs.where("size(pairs) > 0").agg(F.count("*"), F.avg(F.size("pairs"))).first()
    each = pairs.select("shard", F.explode(F.array_distinct("pairs")).alias("pair"))
    spread = each.groupBy("pair").agg(F.count("*").alias("n"), F.collect_set("shard").alias("shards"))
    leaks = None
    for shard in range(shards):
        own = rows.where(F.pmod(F.xxhash64("text", "item_id"), F.lit(shards)) == shard).orderBy("text", "item_id").collect()
        held = spread.where(F.array_contains("shards", F.lit(shard).cast("long"))).select("pair", "n").collect()
        statistics = ItemStatistics(size[0], size[1] or 1.0, dict(map(tuple, held)))
        index = spark.sparkContext.broadcast(ItemIndex([tuple(r) for r in own], threshold, statistics))

        def run(frames: Iterator[pd.DataFrame], index=index) -> Iterator[pd.DataFrame]:
            scan = scan_texts(index.value, overlap)
            for frame in frames:
                doc_ids, at = frame["doc_id"].tolist(), 0
                for part in slices(frame["text"].tolist()):
                    found = scan(part)
                    yield pd.DataFrame([(doc_ids[at + d], index.value.ids[i], *v) for (d, i), v in found.items()], columns=["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])
                    at += len(part)

        part = docs.select("doc_id", "text").mapInPandas(run, schema)
        leaks = part if leaks is None else leaks.unionByName(part)
    return leaks
