"""Identify languages with interpolated Kneser-Ney character models.

For each language, every character of a word is predicted from the three before it.  Counts of
four-character runs are gathered from all labelled documents; those of shorter runs follow from
them as continuation counts.  All languages share sorted arrays of hashed runs, with one column
per language.  A text gets the language with the lowest cross-entropy per character.  A task
evaluates each distinct word once.

Discounts, continuation counts and totals come from all runs.  Only then is the size of the model
bounded: of each length, every language keeps its most frequent runs, with an equal share of
``MAX_RUNS``.  What the others weigh goes to the shorter runs.

Defined results: null texts and texts without a letter get ``und`` and score 0.  A text whose
cross-entropy is above that of nearly all labelled texts is marked ``rejected``: it fits no
learned language well.  Ties go to the language that comes first in code-point order.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreflow.llm.words import WordRows, mix, slices, sums
from scoreflow.session import fresh_dir

ORDER = 4
MAX_RUNS = 2_000_000
WORDS_AT_ONCE = 20_000
WORDS_COUNTED = 200_000  # distinct words that a task gathers before it counts their runs
ACCEPTED_SHARE = 0.999
# Scores state how sure a passage of this many characters makes us.
PASSAGE = 20
START, END = "\x02", "\x03"


def words_of(text: str | None) -> list[str]:
    return (text or "").lower().split()


def padded_codes(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code points of all words, places of the predicted ones, and the word of each place."""
    pad = START * (ORDER - 1)
    codes = np.frombuffer("".join([pad + w + END for w in words]).encode("utf-32-le", "surrogatepass"), np.uint32)
    length = np.fromiter(map(len, words), np.int64, len(words)) + 1
    owner = np.repeat(np.arange(len(words)), length)
    place = np.arange(len(owner)) + (owner + 1) * (ORDER - 1)
    return codes, place, owner


def suffix_hashes(codes: np.ndarray, place: np.ndarray, longest: int) -> Iterator[np.ndarray]:
    """Hashes of the runs of 1, 2, ... characters that end at each place."""
    h, factor = np.zeros(len(place), np.uint64), 1
    for k in range(longest):
        h = h + (codes[place - k].astype(np.uint64) + np.uint64(1)) * np.uint64(factor)
        factor = factor * 0x9E3779B97F4A7C15 % 2**64
        yield mix(h + np.uint64(k))


def count_runs(docs: DataFrame) -> DataFrame:
    """(lang, run, n) over all documents; each task sends one row per distinct run."""

    def flush(counts: dict[str, Counter]) -> Iterator[pd.DataFrame]:
        for lang, words in counts.items():
            codes, place, owner = padded_codes(list(words))
            *_, h = suffix_hashes(codes, place, ORDER)
            _, first, inverse = np.unique(h, return_index=True, return_inverse=True)
            n = np.bincount(inverse, np.fromiter(words.values(), float, len(words))[owner])
            runs = codes[place[first][:, None] + np.arange(1 - ORDER, 1)]
            text = runs.astype("<u4").tobytes().decode("utf-32-le", "surrogatepass")
            yield pd.DataFrame({"lang": lang, "run": [text[i : i + ORDER] for i in range(0, len(text), ORDER)], "n": n.astype(np.int64)})
        counts.clear()

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[str, Counter] = {}
        for frame in frames:
            for lang, text in zip(frame["lang"], frame["text"]):
                if words := words_of(text):
                    counts.setdefault(lang, Counter()).update(words)
            if sum(map(len, counts.values())) > WORDS_COUNTED:
                yield from flush(counts)
        yield from flush(counts)

    labelled = docs.where("lang is not null").select("lang", "text")
    return labelled.mapInPandas(run, "lang string, run string, n long").groupBy("lang", "run").agg(F.sum("n").alias("n"))


def least_counts(sizes: pd.DataFrame, most: int) -> dict[str, int]:
    """Per language, the count from which on at most ``most`` runs are left; sizes has lang, n and runs."""
    least = {}
    for lang, own in sizes.sort_values("n", ascending=False).groupby("lang"):
        fits = own["n"][own["runs"].cumsum() <= most]
        least[lang] = int(fits.min() if len(fits) else own["n"].max() + 1)
    return least


def discounts(sizes: pd.DataFrame) -> dict[str, float]:
    """What each language takes from every run, from its runs that occur once and twice; sizes as above."""
    once, twice = (sizes[sizes["n"] == n].groupby("lang")["runs"].sum() for n in (1, 2))
    shares = {lang: (int(once.get(lang, 0)), int(twice.get(lang, 0))) for lang in sizes["lang"].unique()}
    return {lang: ones / (ones + 2 * twos) if ones and twos else 0.5 for lang, (ones, twos) in shares.items()}


def learn(counts: DataFrame) -> LanguageModels | None:
    """Models from all (lang, run, n); None when there are none."""
    spark, folder = counts.sparkSession, fresh_dir(counts.sparkSession, "runs")
    languages, orders, now = [], [], counts
    for k in range(ORDER, 0, -1):
        now.write.parquet(f"{folder}/{k}")
        now = spark.read.parquet(f"{folder}/{k}")
        sizes = now.groupBy("lang", "n").agg(F.count("*").alias("runs")).toPandas()
        if sizes.empty:
            return None
        languages = sorted(sizes["lang"].unique())
        least, discount = least_counts(sizes, MAX_RUNS // len(languages)), discounts(sizes)
        bounds = spark.createDataFrame([(lang, least[lang], discount[lang]) for lang in least], "lang string, least long, discount double")
        rows = now.join(F.broadcast(bounds), "lang").withColumns({"context": F.substring("run", 1, k - 1), "stays": F.col("n") >= F.col("least")})
        contexts = rows.groupBy("lang", "context").agg(
            F.sum("n").alias("total"),
            F.sum(F.when(F.col("stays"), F.col("discount")).otherwise(F.col("n"))).alias("left"),
            F.max("stays").alias("stays"),
        )
        contexts = contexts.where("stays").select("lang", "context", "total", (F.col("left") / F.col("total")).alias("left")).toPandas()
        runs = rows.where("stays").select("lang", "context", "run", "n", "discount").toPandas().merge(contexts, on=["lang", "context"])
        orders.insert(0, (runs.assign(share=(runs["n"] - runs["discount"]) / runs["total"]), contexts))
        if k == 1:
            characters = now.select("run").distinct().count() + 1  # and the start of a word
        # A shorter run counts once for each character seen before it.
        now = now.groupBy("lang", F.substring("run", 2, k - 1).alias("run")).agg(F.count("*").alias("n"))
    return LanguageModels(languages, characters, orders)


class LanguageModels:
    """Kneser-Ney models of several languages over shared sorted hash arrays.

    ``runs[k]`` and ``contexts[k]`` hold (hashes, one column per language) for order k + 1: the
    discounted share of a run in its context, and the weight a context leaves to shorter runs.
    """

    def __init__(self, languages: list[str], characters: int, orders: list[tuple[pd.DataFrame, pd.DataFrame]]):
        self.languages = languages
        self.limit = np.inf
        self.uniform = 1.0 / (characters + 1)
        self.runs = [self._table(runs["run"], runs["lang"], runs["share"], 0.0) for runs, _ in orders]
        self.contexts = [self._table(contexts["context"], contexts["lang"], contexts["left"], 1.0) for _, contexts in orders]

    def _table(self, texts: pd.Series, langs: pd.Series, values: pd.Series, missing: float) -> tuple[np.ndarray, np.ndarray]:
        k = len(texts.iloc[0]) if len(texts) else 0
        if k:
            codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
            *_, h = suffix_hashes(codes, np.arange(k - 1, len(codes), k), k)
        else:
            h = np.zeros(len(texts), np.uint64)
        keys, row = np.unique(h, return_inverse=True)
        table = np.full((len(keys), len(self.languages)), missing)
        table[row, np.searchsorted(self.languages, langs)] = values
        return keys, table

    @staticmethod
    def _look_up(table: tuple[np.ndarray, np.ndarray], h: np.ndarray, missing: float) -> np.ndarray:
        keys, values = table
        if not len(keys):
            return np.full((len(h), values.shape[1]), missing)
        at = np.minimum(np.searchsorted(keys, h), len(keys) - 1)
        return np.where((keys[at] == h)[:, None], values[at], missing)

    def word_values(self, words: list[str]) -> np.ndarray:
        """Per word: log probability under each language, then the number of characters."""
        if not words:
            return np.zeros((0, len(self.languages) + 1))
        if len(words) > WORDS_AT_ONCE:
            parts = [words[i : i + WORDS_AT_ONCE] for i in range(0, len(words), WORDS_AT_ONCE)]
            return np.concatenate([self.word_values(part) for part in parts])
        codes, place, owner = padded_codes(words)
        p = np.full((len(place), len(self.languages)), self.uniform)
        before = [np.zeros(len(place), np.uint64), *suffix_hashes(codes, place - 1, ORDER - 1)]
        for k, h in enumerate(suffix_hashes(codes, place, ORDER)):
            p = self._look_up(self.runs[k], h, 0.0) + self._look_up(self.contexts[k], before[k], 1.0) * p
        starts = np.flatnonzero(np.diff(owner, prepend=-1))
        return np.column_stack([np.add.reduceat(np.log(p), starts, axis=0), np.bincount(owner)])

    def predictor(self):
        rows = WordRows(self.word_values)

        def predict(texts: list[str | None]) -> pd.DataFrame:
            none = np.empty((0, len(self.languages) + 1))
            total = np.concatenate([none, *(sums(*rows.look_up(map(words_of, part))) for part in slices(texts))])
            entropy = -total[:, :-1] / np.maximum(total[:, -1:], 1)
            best = entropy.argmin(axis=1)
            lowest = entropy.min(axis=1)
            score = 1 / np.exp(-PASSAGE * (entropy - lowest[:, None])).sum(axis=1)
            known = np.array([any(map(str.isalpha, t or "")) for t in texts], bool)
            return pd.DataFrame({
                "lang_pred": np.where(known, np.array(self.languages, object)[best], "und"),
                "score": np.where(known, score, 0.0),
                "cross_entropy": np.where(known, lowest, 0.0),
                "rejected": known & (lowest > self.limit),
            })

        return predict


def quantile(rows: DataFrame, column: str, share: float) -> float:
    """The exact quantile over all rows, between the two values next to it; only the rows above it are sorted."""
    count = rows.count()
    below, part = divmod((count - 1) * share, 1)
    above = rows.select(column).orderBy(F.desc(column)).limit(count - int(below)).orderBy(column).limit(2).collect()
    return above[0][0] + part * (above[-1][0] - above[0][0])


def train(docs: DataFrame) -> LanguageModels | None:
    """Learn from all documents (doc_id, text, lang); None when no text has a language."""
    models = learn(count_runs(docs))
    if models is None:
        return None
    folder = fresh_dir(docs.sparkSession, "cross-entropies")
    identify_languages(docs.where("lang is not null").select("text"), models).select("cross_entropy").write.parquet(folder)
    models.limit = quantile(docs.sparkSession.read.parquet(folder), "cross_entropy", ACCEPTED_SHARE)
    return models


def identify_languages(docs: DataFrame, models: LanguageModels | None) -> DataFrame:
    """``docs`` with lang_pred, score, cross_entropy and rejected."""
    if models is None:
        nothing = F.lit(0.0)
        return docs.withColumns({"lang_pred": F.lit("und"), "score": nothing, "cross_entropy": nothing, "rejected": F.lit(False)})
    shared = docs.sparkSession.sparkContext.broadcast(models)

    @F.pandas_udf("lang_pred string, score double, cross_entropy double, rejected boolean")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        of = shared.value.predictor()
        for texts in batches:
            yield of(texts.tolist())

    found = docs.withColumn("found", predict("text"))
    names = ["lang_pred", "score", "cross_entropy", "rejected"]
    return found.withColumns({n: F.col("found")[n] for n in names}).drop("found")
