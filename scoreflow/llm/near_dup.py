"""Group near-duplicate documents with an LSH forest over MinHash signatures.

A document is the set of its word sequences (shingles).  Two documents are linked when their sets
have a Jaccard similarity of at least ``percent`` / 100, and groups are the connected documents.

1. Documents with the same set form one class, and one member stands for it from here on.
2. Each class gets a MinHash signature.  The forest sorts all signatures several times, each time
   by other values.  Documents next to each other in an order share the longest prefixes, so they
   are the candidates; in a crowded region the neighbours agree to a greater depth than in a sparse
   one, and no region needs a bucket of its own.  In every order a document is paired with the
   ``PARTNERS`` most alike of its ``REACH`` neighbours on either side.  Sorting is by range, so a large group of copies spreads over many
   tasks.  This joins most documents of a group cheaply; step 4 finds the links that it leaves.
3. Candidates are confirmed on their full sets.  In each round every group asks its lowest
   neighbour, and only that pair is compared; pairs within one group need no comparison any more.
   After ``ROUNDS`` rounds all pairs left are compared.  The result is that of comparing them all.
4. Documents whose signatures agree in one of ``BANDS`` bands form a crowd.  A crowd that lies within
   one group is settled.  In every other one, documents of different groups are compared on their full
   sets until no two of its groups have a link.  Bands have no value in common, so a linked pair
   shares none of them once in some 300,000 times at 80%, and more rarely the more alike it is.
5. The documents of large crowds, such as pages of one template, meet by their rarest shingles instead.
   A linked pair always has one of these in common, so no link is lost, and pages that share only
   the template never meet.

Defined results: null, empty and blank texts have an empty set and are linked with nothing.  A text
of fewer words than a shingle has one shingle, the whole text.  Letter case of A-Z is ignored.
Repeated rows and ids belong to the same group.  A row without a doc_id gets the group of the rows with
the same set and is not kept beside them; if none of those has an id, it has no group and is kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreflow.llm.words import WordRows, mix, slices
from scoreflow.session import fresh_dir

ORDERS = 16
DEPTH = 6
SKETCH = 48
REACH = 12
PARTNERS = 2
# A sketch of a linked pair agrees this rarely in fewer places: once in some 100,000 orders.
SKETCH_SHARE = 0.55
ROUNDS = 3
BANDS = 24
AGREEING = ORDERS * DEPTH // BANDS  # values in a band
CROWD_SHINGLES = 250_000  # documents of larger crowds are compared where they share a rare shingle
FREQUENCY_BITS = 18  # shingles are counted in this many bits of their hash
BROADCAST_IDS = 1_000_000


class Shingles:
    """Turns texts into sorted arrays of distinct 64-bit shingle hashes."""

    def __init__(self, words: int):
        self.words = words
        self.rows = WordRows(lambda new: np.fromiter(map(xxhash.xxh3_64_intdigest, new), np.uint64, len(new)))

    def sets(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        n = self.words
        for part in slices(texts):
            h, starts = self.rows.look_up((t or "").encode("utf-8", "surrogatepass").lower().split() for t in part)
            joined = self._join(h, n)
            for a, b in zip(starts, starts[1:]):
                if b - a >= n:
                    yield np.unique(joined[a : b - n + 1])
                else:
                    yield self._join(h[a:b], b - a) if b > a else np.empty(0, np.uint64)

    @staticmethod
    def _join(h: np.ndarray, n: int) -> np.ndarray:
        m = max(len(h) - n + 1, 0)
        out = np.full(m, n, np.uint64)
        for k in range(n):
            out = mix(out + h[k : k + m])
        return out


def signer():
    """Function from a set of shingles to its ORDERS x DEPTH values of 16 bits and a sketch."""
    draw = np.random.default_rng(20_240_601)
    factors = draw.integers(0, 2**63, ORDERS * DEPTH, np.uint64) * np.uint64(2) + np.uint64(1)
    shifts = draw.integers(0, 2**63, ORDERS * DEPTH, np.uint64)

    def sign(shingles: np.ndarray) -> bytes:
        least = np.full(ORDERS * DEPTH, 2**64 - 1, np.uint64)
        for at in range(0, len(shingles), 4096):  # bounds the memory for very long texts
            values = shingles[at : at + 4096, None] * factors
            values += shifts
            np.minimum(least, values.min(axis=0), out=least)
        least = mix(least)
        return (least >> np.uint64(48)).astype(">u2").tobytes() + least.astype(np.uint8)[:: ORDERS * DEPTH // SKETCH].tobytes()

    return sign


def sign_documents(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, n_shingles, set_id (null for an empty set) and signature of every row."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingles, sign = Shingles(words), signer()
        for frame in frames:
            rows = [
                (len(s), xxhash.xxh3_128_digest(s.tobytes()), sign(s)) if len(s) else (0, None, None)
                for s in shingles.sets(frame["text"].tolist())
            ]
            out = pd.DataFrame(rows, columns=["n_shingles", "set_id", "signature"])
            out.insert(0, "doc_id", frame["doc_id"].to_numpy())
            yield out

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id long, n_shingles long, set_id binary, signature binary")


def neighbours(rows: pd.DataFrame) -> pd.DataFrame:
    """Pairs (a, b, alike) of sorted rows (order, key, id, sketch) that stand close together."""
    order, ids = rows["order"].to_numpy(), rows["id"].to_numpy()
    sketch = np.frombuffer(b"".join(rows["sketch"]), np.uint8).reshape(len(rows), SKETCH)
    first = np.frombuffer(b"".join(rows["key"]), ">u2").reshape(len(rows), DEPTH)[:, 0]
    places = np.arange(len(rows))
    offsets = [*range(-REACH, 0), *range(1, REACH + 1)]
    likeness = np.zeros((len(rows), len(offsets)), np.float32)
    for gap in range(1, min(REACH, len(rows) - 1) + 1):
        alike = (sketch[gap:] == sketch[:-gap]).mean(axis=1)
        alike[(order[gap:] != order[:-gap]) | (first[gap:] != first[:-gap]) | (alike < SKETCH_SHARE)] = 0
        likeness[gap:, offsets.index(-gap)] = likeness[:-gap, offsets.index(gap)] = alike
    found = []
    for _ in range(PARTNERS):
        best = likeness.argmax(axis=1)
        alike = likeness[places, best]
        likeness[places, best] = 0
        x = places[alike > 0]
        y = x + np.array(offsets)[best[x]]
        found.append(pd.DataFrame({"a": np.minimum(ids[x], ids[y]), "b": np.maximum(ids[x], ids[y]), "alike": alike[x].astype(float)}))
    return pd.concat(found)


def candidates(classes: DataFrame) -> DataFrame:
    """Distinct pairs (a, b, alike) of classes (id, signature) that are neighbours in any order."""
    spark = classes.sparkSession
    size = 2 * DEPTH
    start = ORDERS * size + 1

    def entry(t):
        # Where whole keys tie, the order goes on by the sketch, from another place in each order.
        turn = t * (SKETCH // ORDERS)
        sketch = F.concat(F.substring("signature", start + turn, SKETCH - turn), F.substring("signature", F.lit(start), turn))
        return F.struct(t.alias("order"), F.substring("signature", t * size + 1, F.lit(size)).alias("key"), sketch.alias("sketch"))

    entries = F.transform(F.sequence(F.lit(0), F.lit(ORDERS - 1)), entry)
    rows = classes.select("id", F.explode(entries).alias("o")).select("o.order", "o.key", "o.sketch", "id")

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, before, first = TaskContext.get().partitionId(), None, True
        for frame in frames:
            if frame.empty:
                continue
            if first:
                yield frame.head(REACH).assign(border=part - 1)
                first = False
            joined = frame if before is None else pd.concat([before, frame])
            yield neighbours(joined).drop_duplicates(["a", "b"]).assign(border=-2)
            before = joined.tail(REACH)
        if before is not None:
            yield before.assign(border=part)

    columns = "border int, a long, b long, alike double, order int, key binary, id long, sketch binary"
    names = [c.split()[0] for c in columns.split(", ")]

    def padded(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in run(frames):
            out = frame.reindex(columns=names).astype(object)
            yield out.where(out.notna(), None)

    folder = fresh_dir(spark, "neighbours")
    keys = ["order", "key", "sketch", "id"]
    rows.repartitionByRange(*keys).sortWithinPartitions(*keys).mapInPandas(padded, columns).write.parquet(folder)
    found = spark.read.parquet(folder)
    # The last rows of each partition meet the first ones of the next.
    across = found.where("border >= -1 and id is not null").select("border", *keys).groupBy("border").applyInPandas(
        lambda rows: neighbours(rows.sort_values(keys)), "a long, b long, alike double"
    )
    pairs = found.where("border = -2").select("a", "b", "alike").unionByName(across)
    return pairs.where("a < b").groupBy("a", "b").agg(F.max("alike").alias("alike"))


def shingle_sets(docs: DataFrame, ids: DataFrame, words: int) -> DataFrame:
    """(id, shingles) for the documents in ``ids``; shingles are sorted 64-bit hashes."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingles = Shingles(words)
        for frame in frames:
            sets = [s.tobytes() for s in shingles.sets(frame["text"].tolist())]
            yield pd.DataFrame({"id": frame["doc_id"], "shingles": sets})

    if ids.count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)
    chosen = docs.select("doc_id", "text").join(ids.withColumnRenamed("id", "doc_id"), "doc_id", "left_semi")
    return chosen.dropDuplicates(["doc_id"]).mapInPandas(run, "id long, shingles binary")


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``pairs`` with ``linked``: whether the full sets of a and b are similar enough."""

    @F.pandas_udf("boolean")
    def linked(left: pd.Series, right: pd.Series) -> pd.Series:
        out = []
        for x, y in zip(left, right):
            x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
            both = len(np.intersect1d(x, y, assume_unique=True)) if 100 * min(len(x), len(y)) >= percent * max(len(x), len(y)) else 0
            out.append(100 * both >= percent * (len(x) + len(y) - both))
        return pd.Series(out, dtype=bool)

    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("right"))
    return pairs.join(left, "a").join(right, "b").withColumn("linked", linked("left", "right")).drop("left", "right")


def connect(pairs: DataFrame, sets: DataFrame | None, percent: int) -> DataFrame:
    """(id, group) for all ids in linked pairs; a group is named by its smallest id.

    Without ``sets`` all pairs count as linked.
    """
    spark, folder = pairs.sparkSession, fresh_dir(pairs.sparkSession, "groups")
    step = 0

    def saved(frame: DataFrame) -> DataFrame:
        nonlocal step
        step += 1
        frame.write.parquet(f"{folder}/{step}")
        return spark.read.parquet(f"{folder}/{step}")

    edges = saved(pairs.select("a", "b", "alike", F.col("a").alias("low"), F.col("b").alias("high")))
    moves = []
    rounds = 0
    while not edges.isEmpty():
        if sets is not None and rounds == ROUNDS:
            edges = saved(confirmed(edges, sets, percent).where("linked").drop("linked"))
        asked = edges.groupBy("high").agg(F.min(F.struct("low", (-F.col("alike")).alias("unlike"), "a", "b")).alias("e"))
        asked = asked.select("high", "e.low", "e.a", "e.b")
        if sets is not None and rounds < ROUNDS:
            asked = saved(confirmed(asked, sets, percent))
            refused = asked.where("not linked").select("a", "b")
            edges = edges.join(refused, ["a", "b"], "left_anti")
            asked = asked.where("linked")
        # Everyone points to a lower group; follow the pointers to their ends.
        to = saved(asked.select(F.col("high").alias("group"), F.col("low").alias("to")))
        while True:
            further = to.select(F.col("group").alias("to"), F.col("to").alias("next"))
            to = saved(to.join(further, "to", "left").select("group", F.coalesce("next", "to").alias("to"), F.col("next").isNotNull().alias("moved")))
            if to.where("moved").isEmpty():
                break
            to = to.drop("moved")
        to = to.drop("moved")
        moves.append(to)
        for end in ("low", "high"):
            edges = edges.join(to.withColumnRenamed("group", end), end, "left").withColumn(end, F.coalesce("to", end)).drop("to")
        edges = edges.where("low != high").withColumns({"low": F.least("low", "high"), "high": F.greatest("low", "high")})
        edges = saved(edges.select("a", "b", "alike", "low", "high"))
        rounds += 1
    # A group moves at most once in each round.
    if not moves:
        return pairs.select(F.col("a").alias("id"), F.col("a").alias("group")).limit(0)
    members = moves[0].select(F.col("group").alias("id"), F.col("to").alias("group"))
    for to in moves[1:]:
        later = to.select(F.col("group").alias("id"), F.col("to").alias("group"))
        members = members.join(to, "group", "left").select("id", F.coalesce("to", "group").alias("group"))
        members = members.unionByName(later.join(members, "id", "left_anti"))
    return members


def crowds(grouped: DataFrame) -> DataFrame:
    """(crowd, id, group, n_shingles, size) of all crowds with several groups; size counts shingles.

    ``grouped`` has id, group, n_shingles and signature.
    """

    def band(t: int) -> Column:
        return F.xxhash64(F.lit(t), F.substring("signature", 2 * AGREEING * t + 1, 2 * AGREEING))

    rows = grouped.select("id", "group", "n_shingles", F.explode(F.array(*map(band, range(BANDS)))).alias("crowd"))
    mixed = rows.groupBy("crowd").agg(F.min("group").alias("low"), F.max("group").alias("high"), F.sum("n_shingles").alias("size"))
    return rows.join(mixed.where("low < high").select("crowd", "size"), "crowd")


def places(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - FREQUENCY_BITS)).astype(np.int64)


def shingle_frequencies(sets: DataFrame) -> np.ndarray:
    """How many of the shingles in ``sets`` fall in each place; its length is fixed."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n = np.zeros(2**FREQUENCY_BITS, np.int64)
        for frame in frames:
            for s in frame["shingles"]:
                np.add.at(n, places(np.frombuffer(s, np.uint64)), 1)
        used = np.flatnonzero(n)
        yield pd.DataFrame({"place": used, "n": n[used]})

    counted = sets.select("shingles").mapInPandas(run, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toPandas()
    frequency = np.zeros(2**FREQUENCY_BITS, np.int64)
    frequency[counted["place"]] = counted["n"]
    return frequency


def rarest(shingles: np.ndarray, frequency: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """The rarest shingles of a set, rarest first, and how many of them it needs as the smaller one.

    Of a linked pair, one of the larger set's rarest shingles is among those that the smaller one needs.
    """
    n = len(shingles)
    order = np.lexsort((shingles, frequency[places(shingles)]))
    needed = n + 1 - -(-2 * percent * n // (100 + percent))
    return shingles[order[: n + 1 - -(-percent * n // 100)]], needed


def meetings(rows: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(crowd, one, other, id, group, turn) for the documents (id, group) of large crowds.

    A crowd is now a rare shingle.  Documents with ``turn`` are those that need it as the smaller set,
    and they are compared with all others.  Where too many share a shingle, both sides are dealt to
    parts, and ``one`` and ``other`` name a part of each.
    """
    sets = rows.join(sets, "id")
    shared = rows.sparkSession.sparkContext.broadcast(shingle_frequencies(sets))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for document, group, s in zip(frame["id"], frame["group"], frame["shingles"]):
                s = np.frombuffer(s, np.uint64)
                rare, needed = rarest(s, shared.value, percent)
                turn = np.arange(len(rare)) < needed
                yield pd.DataFrame({"crowd": rare.view(np.int64), "id": document, "group": group, "n_shingles": len(s), "turn": turn})

    met = sets.select("id", "group", "shingles").mapInPandas(run, "crowd long, id long, group long, n_shingles long, turn boolean")
    folder = fresh_dir(rows.sparkSession, "meetings")
    met.write.parquet(folder)
    met = rows.sparkSession.read.parquet(folder)
    mixed = met.groupBy("crowd").agg(
        F.min("group").alias("low"), F.max("group").alias("high"),
        F.ceil(F.sum(F.when(F.col("turn"), F.col("n_shingles"))) / CROWD_SHINGLES).alias("ones"),
        F.ceil(F.sum("n_shingles") / CROWD_SHINGLES).alias("others"),
    )
    met = met.join(mixed.where("low < high and ones > 0").drop("low", "high"), "crowd")
    met = met.withColumns({"one": F.pmod(F.xxhash64("id"), "ones"), "other": F.pmod(F.xxhash64("id", F.lit(1)), "others")})
    zero = F.lit(0).cast("long")

    def cell(one: Column, other: Column, turn: bool) -> Column:
        return F.struct(one.alias("one"), other.alias("other"), F.lit(turn).alias("turn"))

    asking = F.transform(F.sequence(zero, F.col("others") - 1), lambda other: cell(F.col("one"), other, True))
    asked = F.filter(F.sequence(zero, F.col("ones") - 1), lambda one: ~F.col("turn") | (one != F.col("one")))
    asked = F.transform(asked, lambda one: cell(one, F.col("other"), False))
    # A document with a turn is in its own part of ``one`` for every other part, and there once.
    asked = F.when(F.col("turn"), F.concat(asking, asked)).otherwise(asked)
    return met.select("crowd", "id", "group", F.explode(asked).alias("cell")).select("crowd", "cell.*", "id", "group")


def links_between(groups: np.ndarray, turn: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Linked pairs of groups, enough to connect all groups that have a link with a document in ``turn``.

    A document is compared with all those of other groups at once.  The closest one found comes next,
    as an original with many copies is the closest to each of them.  Where all documents have a turn,
    those of the largest group need none, as every other one is compared with them.
    """
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    label = np.unique(groups, return_inverse=True)[1]
    marked, done, found, following = np.zeros(codes.max() + 1, np.int32), np.zeros(len(sets), bool), [], None
    while True:
        if following is None:
            waiting = np.flatnonzero(~done & turn & (not turn.all() or label != np.bincount(label).argmax()))
            if not len(waiting):
                return found
            following = waiting[0]
        i, following = following, None
        done[i] = True
        own = codes[starts[i] : starts[i] + sizes[i]]
        marked[own] = 1
        both = np.add.reduceat(marked[codes], starts)
        marked[own] = 0
        linked = np.flatnonzero((label != label[i]) & (100 * both >= percent * (sizes[i] + sizes - both)))
        if len(linked):
            closest = linked[both[linked].argmax()]
            following = closest if turn[closest] and not done[closest] else None
            found += [(groups[i], group) for group in np.unique(groups[linked])]
            label[np.isin(label, label[linked])] = label[i]


def regroup(docs: DataFrame, grouped: DataFrame, words: int, percent: int, folder: str) -> DataFrame:
    """(set_id, group) of ``grouped`` after all links between groups within a crowd are found."""
    spark = docs.sparkSession
    crowds(grouped).write.parquet(f"{folder}/crowds")
    rows = spark.read.parquet(f"{folder}/crowds")
    shingle_sets(docs, rows.select("id").distinct(), words).write.parquet(f"{folder}/crowd-sets")
    sets = spark.read.parquet(f"{folder}/crowd-sets")
    zero = F.lit(0).cast("long")
    large = rows.where(F.col("size") > CROWD_SHINGLES).select("id", "group").distinct()
    rows = rows.where(F.col("size") <= CROWD_SHINGLES)
    rows = rows.select("crowd", zero.alias("one"), zero.alias("other"), F.lit(True).alias("turn"), "id", "group")
    if not large.isEmpty():
        rows = rows.unionByName(meetings(large, sets, percent))

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        sets = [np.frombuffer(s, np.uint64) for s in frame["shingles"]]
        found = np.array(links_between(frame["group"].to_numpy(), frame["turn"].to_numpy(bool), sets, percent), np.int64).reshape(-1, 2)
        return pd.DataFrame({"a": found.min(axis=1), "b": found.max(axis=1)})

    compared = rows.join(sets, "id").groupBy("crowd", "one", "other")
    compared.applyInPandas(compare, "a long, b long").distinct().withColumn("alike", F.lit(1.0)).write.parquet(f"{folder}/links")
    moved = connect(spark.read.parquet(f"{folder}/links"), None, percent).select(F.col("id").alias("group"), F.col("group").alias("to"))
    return grouped.join(moved, "group", "left").select("set_id", F.coalesce("to", "group").alias("group"))


def group_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id (smallest doc_id of its group) and kept, for every row."""
    spark = docs.sparkSession
    folder = fresh_dir(spark, "near-dup")
    sign_documents(docs, words).write.parquet(f"{folder}/signed")
    signed = spark.read.parquet(f"{folder}/signed")
    classes = signed.where("set_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("id"), F.min(F.struct("signature", "n_shingles")).alias("first")
    )
    classes.where("id is not null").select("set_id", "id", "first.*").write.parquet(f"{folder}/classes")
    classes = spark.read.parquet(f"{folder}/classes")
    candidates(classes.select("id", "signature")).write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    shingle_sets(docs, ids, words).write.parquet(f"{folder}/sets")
    members = connect(pairs, spark.read.parquet(f"{folder}/sets"), percent)
    grouped = classes.join(members, "id", "left").select("set_id", "id", F.coalesce("group", "id").alias("group"), "n_shingles", "signature")
    grouped.write.parquet(f"{folder}/grouped")
    named = regroup(docs, spark.read.parquet(f"{folder}/grouped"), words, percent, folder)
    rows = signed.select("doc_id", "n_shingles", "set_id").join(named, "set_id", "left")
    component = F.coalesce("group", "doc_id")
    kept = F.coalesce(F.col("doc_id") == component, component.isNull())
    return rows.select("doc_id", "n_shingles", component.alias("component_id"), kept.alias("kept"))
