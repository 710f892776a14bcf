"""Score text quality with a sparse ensemble of rules over text statistics.

A random forest of shallow trees is grown on labelled documents.  The path to each of its nodes is
a rule: a range for one or more statistics.  A lasso logistic regression over the rules keeps the
few that matter, and those are compiled into one Spark column expression.

Statistics are taken over the whole text in one pass.  Forest and regression run distributed over
all labelled rows.

Defined results: null and empty texts have statistics of 0 and are scored like any other.  Rows
with a null label are not learned from.  Without labels of both kinds every text gets the share of
good labels, or 0.5 without any.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from operator import eq

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STATISTICS = (
    "n_words", "word_length", "upper", "digits", "marks", "bars", "line_words",
    "new_words", "new_lines", "repeats", "spaces",
)
TREES = 16
DEPTH = 3
PENALTY = 0.002


def _bytes(spans: str) -> np.ndarray:
    chosen = np.zeros(256, np.int64)
    chosen[list(spans.encode())] = 1
    return chosen


UPPER, DIGITS, BARS = _bytes("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _bytes("0123456789"), _bytes("|")
MARKS = _bytes("!\"#$%&'()*+/:;<=>?@[\\]^_`{}~")


def statistics(text: str | None) -> tuple[float, ...]:
    """The values of STATISTICS for one text; shares are per byte, word or line."""
    data = (text or "").encode("utf-8", "surrogatepass")
    if not data:
        return (0.0,) * len(STATISTICS)
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    words, lines = data.split(), data.split(b"\n")
    n, n_words = len(data), max(len(words), 1)
    spaces = int(counts[32] + counts[9:14].sum())
    return (
        float(len(words)), (n - spaces) / n_words, counts @ UPPER / n, counts @ DIGITS / n, counts @ MARKS / n,
        counts @ BARS / n, len(words) / len(lines), len(set(words)) / n_words, len(set(lines)) / len(lines),
        sum(map(eq, words, words[1:])) / n_words, spaces / n,
    )


def with_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with a struct column ``stats``."""

    @F.pandas_udf(", ".join(f"{name} double" for name in STATISTICS))
    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([statistics(t) for t in texts], columns=STATISTICS, dtype=float)

    return docs.withColumn("stats", measure("text"))


Rule = tuple[tuple[str, float, float], ...]  # (statistic, above, up to), all of which must hold


@dataclass
class RuleEnsemble:
    """Weighted rules and the score of a text that none of them fits."""

    bias: float
    rules: list[tuple[Rule, float]] = field(default_factory=list)

    def score(self) -> Column:
        """Score from 0 to 1 over the ``stats`` column."""
        total = F.lit(self.bias)
        for rule, weight in self.rules:
            total = total + F.when(condition(rule), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def condition(rule: Rule) -> Column:
    """The rule as a boolean column."""
    holds = F.lit(True)
    for name, above, up_to in rule:
        value = F.col("stats")[name]
        if above > -math.inf:
            holds = holds & (value > above)
        if up_to < math.inf:
            holds = holds & (value <= up_to)
    return holds


def tree_rules(node, path: dict[str, tuple[float, float]]) -> Iterator[Rule]:
    """Rules of all nodes below ``node``, a node of a fitted tree in the JVM."""
    if path:
        yield tuple(sorted((name, *bounds) for name, bounds in path.items()))
    if node.subtreeDepth() == 0:
        return
    split = node.split()
    name, cut = STATISTICS[split.featureIndex()], float(split.threshold())
    above, up_to = path.get(name, (-math.inf, math.inf))
    yield from tree_rules(node.leftChild(), path | {name: (above, min(up_to, cut))})
    yield from tree_rules(node.rightChild(), path | {name: (max(above, cut), up_to)})


def train(labelled: DataFrame, seed: int = 1) -> RuleEnsemble:
    """Learn from ``labelled`` (stats, label 0 or 1)."""
    rows = labelled.where("label is not null").select("stats", F.col("label").cast("double").alias("label"))
    n, good = rows.agg(F.count("*"), F.sum("label")).first()
    if not n or good in (0, n):
        rate = good / n if n else 0.5
        return RuleEnsemble(40.0 * rate - 20.0 if n else 0.0)
    vectors = rows.withColumn("features", array_to_vector(F.array(*[F.col("stats")[s] for s in STATISTICS])))
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=seed, minInstancesPerNode=5, featureSubsetStrategy="onethird")
    trees = forest.fit(vectors).trees
    rules = sorted({rule for tree in trees for rule in tree_rules(tree._call_java("rootNode"), {})})
    if not rules:
        return RuleEnsemble(math.log(good / (n - good)))
    matched = rows.select("label", array_to_vector(F.array(*[condition(r).cast("double") for r in rules])).alias("features"))
    lasso = LogisticRegression(regParam=PENALTY, elasticNetParam=1.0, maxIter=60).fit(matched)
    weights = lasso.coefficients.toArray()
    return RuleEnsemble(float(lasso.intercept), [(r, float(w)) for r, w in zip(rules, weights) if w])
