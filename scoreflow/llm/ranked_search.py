"""Rank all documents for each of a set of texts, exactly, with a dual-tree search.

Documents are scored by the terms they share with an item: a term counts more when it is rare in the
corpus, frequent in the document and the document is short.  All scores are integers, so equal
scores are equal everywhere and go by ``doc_id``.

Documents become sparse vectors over the items' terms, written once.  Each task builds a hierarchy
over its documents, in which a node holds the highest weight of every term below it; the items form
a hierarchy of their highest term counts.  The product of two nodes bounds every score between the
texts below them.  Where it stays under the weakest of the scores that the items in the node already
have in ``k``-th place, the whole pair of batches is left out.  No document that could rank is lost.

One document in ``FIRST_PART`` is searched first, so that the main search starts with high bounds.
Items are searched in shards of about ``SHARD_CHARS`` characters, which bounds what is sent to the
executors.  Shards don't affect each other's results.

Defined results: null texts and texts without a term are no documents and, as items, have no rows.
Documents that share no term with an item are not ranked.  Repeated items are ranked each for itself,
repeated documents take a place each, and documents without an id come last among equal scores.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scoreflow.session import fresh_dir

SHARD_CHARS = 20_000_000
FIRST_PART = 16
BATCH_WEIGHTS = 1_000_000
FANOUT = 4
LAST = np.iinfo(np.int64).max
# ASCII letters in lower case, digits and everything beyond ASCII stay; the rest separates terms.
TERM_BYTES = bytes(b if b >= 128 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))


def terms_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(TERM_BYTES).split()


def ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All numbers from each start up to its end, one range after another."""
    n = ends - starts
    return np.arange(n.sum()) + np.repeat(starts - np.cumsum(n) + n, n)


def count_terms(docs: DataFrame, number: dict[bytes, int]) -> DataFrame:
    """doc_id, size (all terms), terms and counts (the numbered ones) of documents with a term."""
    shared = docs.sparkSession.sparkContext.broadcast(number)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value
        for batch in batches:
            ids, sizes, terms, counts, ends = [], [], [], [], [0]
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                words = terms_of(text.as_py())
                if words:
                    own = [(number[w], n) for w, n in Counter(words).items() if w in number]
                    ids.append(doc_id)
                    sizes.append(len(words))
                    terms += [t for t, _ in own]
                    counts += [n for _, n in own]
                    ends.append(len(terms))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(v, pa.int32())) for v in (terms, counts)]
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), *lists], ["doc_id", "size", "terms", "counts"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, size long, terms array<int>, counts array<int>")


def document_frequencies(counted: DataFrame, terms: int) -> np.ndarray:
    """Documents that hold each term; a task sends one row per term."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(terms, np.int64)
        for batch in batches:
            total += np.bincount(np.asarray(batch.column(0).flatten()), minlength=terms)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["term", "n"])

    rows = counted.select("terms").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(terms, np.int64)
    total[rows["term"]] = rows["n"]
    return total


@dataclass
class ItemNode:
    """Items ``first`` up to ``end`` in tree order, and the highest count of each of their terms."""

    first: int
    end: int
    terms: np.ndarray
    counts: np.ndarray
    children: list[ItemNode] = field(default_factory=list)

    @classmethod
    def over(cls, bags: list[dict[int, int]], first: int = 0) -> ItemNode:
        highest: dict[int, int] = {}
        for bag in bags:
            for t, n in bag.items():
                highest[t] = max(n, highest.get(t, 0))
        step = -(-len(bags) // FANOUT)
        below = [cls.over(bags[i : i + step], first + i) for i in range(0, len(bags), step)] if len(bags) > 1 else []
        return cls(first, first + len(bags), np.array(list(highest), np.int64), np.array(list(highest.values()), np.int64), below)


class DocumentTree:
    """Hierarchy over sparse documents: every level holds the highest weights by term and node."""

    def __init__(self, row: np.ndarray, term: np.ndarray, weight: np.ndarray, rows: int, terms: int):
        # Documents with the same heaviest term lie side by side, so that their maxima stay low.
        by_weight = np.lexsort((weight, row))
        heaviest = np.full(rows, terms)
        heaviest[row[by_weight]] = term[by_weight]
        self.order = np.argsort(heaviest, kind="stable")
        place = np.empty(rows, np.int64)
        place[self.order] = np.arange(rows)
        node, self.sizes, self.levels = place[row], [], []
        while True:
            order = np.lexsort((node, term))
            node, term, weight = node[order], term[order], weight[order]
            new = np.flatnonzero((np.diff(node, prepend=-1) != 0) | (np.diff(term, prepend=-1) != 0))
            node, term = node[new], term[new]
            weight = np.maximum.reduceat(weight, new) if len(new) else weight
            self.sizes.append(rows)
            self.levels.append((np.searchsorted(term, np.arange(terms + 1)), node, weight))
            if rows <= 1:
                return
            node, rows = node // FANOUT, -(-rows // FANOUT)

    def bounds(self, item: ItemNode, level: int, open_ones: np.ndarray) -> np.ndarray:
        """For each open node of a level, the highest score that its documents can reach with the items."""
        starts, node, weight = self.levels[level]
        begin, end = starts[item.terms], starts[item.terms + 1]
        at, count = ranges(begin, end), np.repeat(item.counts, end - begin)
        total = np.zeros(self.sizes[level], np.int64)
        np.add.at(total, node[at], weight[at] * count)
        return total[open_ones]


class Ranking:
    """The best ``k`` documents of each item so far."""

    def __init__(self, items: int, k: int, least: np.ndarray):
        self.k = k
        self.weakest = least.copy()  # a document below it has no place
        self.doc_ids = [np.empty(0, np.int64)] * items
        self.scores = [np.empty(0, np.int64)] * items

    def add(self, item: int, doc_ids: np.ndarray, scores: np.ndarray) -> None:
        doc_ids, scores = np.append(self.doc_ids[item], doc_ids), np.append(self.scores[item], scores)
        best = np.lexsort((doc_ids, -scores))[: self.k]
        self.doc_ids[item], self.scores[item] = doc_ids[best], scores[best]
        if len(best) == self.k:
            self.weakest[item] = max(self.weakest[item], scores[best[-1]])

    def search(self, root: ItemNode, tree: DocumentTree, doc_ids: np.ndarray) -> None:
        def visit(item: ItemNode, level: int, nodes: np.ndarray) -> None:
            bound = tree.bounds(item, level, nodes)
            near = bound >= self.weakest[item.first : item.end].min()
            nodes = nodes[near]
            if not len(nodes):
                return
            if level == 0 and not item.children:
                self.add(item.first, doc_ids[tree.order[nodes]], bound[near])
                return
            if level:
                level -= 1
                nodes = ranges(nodes * FANOUT, np.minimum(nodes * FANOUT + FANOUT, tree.sizes[level]))
            for child in item.children or [item]:
                visit(child, level, nodes)

        visit(root, len(tree.levels) - 1, np.zeros(1, np.int64))


def search_counts(counted: DataFrame, root: ItemNode, rarity: np.ndarray, total: int, documents: int, k: int, least: np.ndarray) -> DataFrame:
    """(item, doc_id, score) of the best documents of each item, at most ``k`` from each task and then in all."""
    shared = counted.sparkSession.sparkContext.broadcast((root, rarity, least))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        root, rarity, least = shared.value
        ranking = Ranking(root.end, k, least)
        for batch in batches:
            ends = np.concatenate([[0], np.cumsum(np.asarray(batch.column("terms").value_lengths()))])
            at = 0
            while at < len(batch):
                to = max(at + 1, int(np.searchsorted(ends, ends[at] + BATCH_WEIGHTS, "right")) - 1)
                part = batch.slice(at, to - at)
                row = np.repeat(np.arange(to - at), np.diff(ends[at : to + 1]))
                term, count = (np.asarray(part.column(c).flatten()).astype(np.int64) for c in ("terms", "counts"))
                room = 25 + 75 * np.asarray(part.column("size")) * documents // total
                weight = rarity[term] * (1_000_000_000 * count // (1_000 * count + 8 * room[row]))
                tree = DocumentTree(row, term, weight, to - at, len(rarity))
                ranking.search(root, tree, np.asarray(part.column("doc_id").fill_null(LAST)))
                at = to
        item = np.repeat(np.arange(root.end), [len(own) for own in ranking.scores])
        found = [pa.array(np.concatenate([np.empty(0, np.int64), *own])) for own in (ranking.doc_ids, ranking.scores)]
        yield pa.RecordBatch.from_arrays([pa.array(item), *found], ["item", "doc_id", "score"])

    found = counted.mapInArrow(run, "item long, doc_id long, score long")
    best = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents of each item: item_id, rank, doc_id, score.

    ``items`` has item_id and text.
    """
    spark = docs.sparkSession
    texts = items.where("text is not null").select("item_id", "text")
    size = texts.agg(F.sum(F.length("text").cast("long"))).first()[0] or 0
    shards, ranked = max(1, -(-size // SHARD_CHARS)), None
    for shard in range(shards):
        own = texts.where(F.pmod(F.xxhash64("text", "item_id"), F.lit(shards)) == shard).collect()
        found = _rank_shard(docs, [(r.item_id, terms_of(r.text)) for r in own], items.schema["item_id"].dataType, k)
        ranked = found if ranked is None else ranked.unionByName(found)
    return ranked


def _rank_shard(docs: DataFrame, items: list[tuple[object, list[bytes]]], id_type, k: int) -> DataFrame:
    spark, folder = docs.sparkSession, fresh_dir(docs.sparkSession, "terms")
    items = [(item_id, terms) for item_id, terms in items if terms]
    number: dict[bytes, int] = {}
    for _, terms in items:
        for t in terms:
            number.setdefault(t, len(number))
    count_terms(docs, number).write.parquet(folder)
    counted = spark.read.parquet(folder)
    documents, total = counted.agg(F.count("*"), F.sum("size")).first()
    names = spark.createDataFrame([], f"item long, item_id {id_type.simpleString()}")
    if not items or not documents:
        return names.selectExpr("item_id", "0 as rank", "0L as doc_id", "0L as score")
    frequency = document_frequencies(counted, len(number))
    rarity = np.floor(1000 * np.log((2 * documents + 2) / (2 * frequency + 1))).astype(np.int64)
    # Items that share frequent terms lie side by side.
    bags = [(item_id, Counter(number[t] for t in terms)) for item_id, terms in items]
    bags.sort(key=lambda item: sorted((-frequency[t], t) for t in item[1]))
    root = ItemNode.over([bag for _, bag in bags])
    least = np.ones(len(bags), np.int64)
    first = counted.where(F.pmod(F.xxhash64("doc_id", "size"), F.lit(FIRST_PART)) == 0)
    for row in search_counts(first, root, rarity, total, documents, k, least).where(F.col("rank") == k).collect():
        least[row.item] = max(row.score, 1)
    names = spark.createDataFrame([(i, item_id) for i, (item_id, _) in enumerate(bags)], names.schema)
    best = search_counts(counted, root, rarity, total, documents, k, least).join(names, "item")
    return best.select("item_id", "rank", F.nullif("doc_id", F.lit(LAST)).alias("doc_id"), "score")
