"""Mix sources to target weights by pivotal dependent rounding.

Every document of a source has the same expected number of copies, target / source size.  The
whole part is taken as it is.  The fractional parts are rounded in pairs: words move at random
between two documents until one of them is entirely in or out, and the other goes on to meet the
next one.  The total of a pair never changes, so a source ends within one document of its target,
while each document keeps its expected share.

Pairs meet in a reduction tree.  The first level groups documents by a hash into small groups,
and each group leaves at most one undecided document for the next level, so no group grows with
the data however large a source is.  Everything runs as SQL expressions.

Defined results: null and empty texts have size 0 and are taken 0 times.  A null source is a
source of its own.  Documents are told apart by ``doc_id``; a repeated row is decided once.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoreflow.session import fresh_dir

GROUP = 256
MAX_COPIES = 3


def word_count(text: Column) -> Column:
    """Number of runs of characters other than blanks, tabs and line ends; null counts as 0."""
    starts = F.regexp_count(text, F.lit(r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D]"))
    return F.coalesce(starts, F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, max_copies: int = MAX_COPIES) -> DataFrame:
    """``source``, ``source_size`` and ``target`` words, from one (source, source_size) row each.

    Sources in code-point order, null last, weigh 1, 2, 3, 1, 2, 3 and so on.  Targets share the
    total by weight, none above ``max_copies`` times its source; what is cut off is shared again.
    The level at which that settles follows from one pass over the sources in order of
    size / weight: the first k are capped and the rest share what is left.  Only one row per
    source meets in this window.
    """
    everything = Window.partitionBy(F.lit(0))
    order = Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last())
    weighed = sizes.withColumn("weight", (F.row_number().over(order) - 1) % 3 + 1)
    weighed = weighed.withColumn("cap", F.col("source_size") * F.lit(float(max_copies)))
    by_ratio = Window.partitionBy(F.lit(0)).orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    level = weighed.withColumn(
        "level",
        (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
        / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))),
    )
    # The level of the first source that its share doesn't fill is the level of all later ones.
    settled = F.min(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.struct(F.col("cap") / F.col("weight"), "level"))).over(everything)
    target = F.least("cap", F.coalesce(settled["level"] * F.col("weight"), F.col("cap")))
    return level.select("source", "source_size", F.when(F.col("source_size") > 0, target).otherwise(0.0).alias("target"))


def _meet(group: Column, seed: int, level: int) -> Column:
    """Fold a group of undecided documents; gives the decided ones and the one left over.

    ``words`` is the part of a document's ``size`` that is in the mix so far.  Large documents come
    first: the small ones after them settle them, and what is left over tends to be small.
    """

    def step(state: Column, new: Column) -> Column:
        old = state["left"]
        up = F.least(old["size"] - old["words"], new["words"])  # what old can take from new
        down = F.least(old["words"], new["size"] - new["words"])  # what new can take from old
        draw = (F.xxhash64(F.lit(seed), F.lit(level), old["doc_id"], new["doc_id"]) % F.lit(1 << 30)) / float(1 << 31) + 0.5
        moved = F.when(draw * (up + down) < down, up).otherwise(-down)

        def after(doc: Column, words: Column) -> Column:
            # A tiny remainder of floating-point sums counts as none.
            snapped = F.when(words < 1e-6, 0.0).when(words > doc["size"] - 1e-6, doc["size"].cast("double")).otherwise(words)
            return F.struct(doc["size"].alias("size"), doc["doc_id"].alias("doc_id"), snapped.alias("words"))

        a, b = after(old, old["words"] + moved), after(new, new["words"] - moved)
        done = (a["words"] == 0) | (a["words"] == a["size"])
        return F.when(old.isNull(), F.struct(new.alias("left"), state["decided"].alias("decided"))).otherwise(
            F.struct(F.when(done, b).otherwise(a).alias("left"), F.concat(state["decided"], F.array(F.when(done, a).otherwise(b))).alias("decided"))
        )

    kind = "struct<size:bigint,doc_id:bigint,words:double>"
    start = F.struct(F.lit(None).cast(kind).alias("left"), F.array().cast(f"array<{kind}>").alias("decided"))
    return F.aggregate(F.sort_array(group, asc=False), start, step)


def round_copies(parts: DataFrame, seed: int = 0) -> DataFrame:
    """Decide documents whose ``words`` lie between 0 and ``size``: (doc_id, extra boolean).

    ``parts`` has source, doc_id, size, words and n (number of its source's rows).
    """
    spark = parts.sparkSession
    folder = fresh_dir(spark, "mixing")
    largest = parts.agg(F.max("n")).first()[0] or 0
    levels = max(1, math.ceil(math.log(max(largest, 2), GROUP)))
    groups = F.greatest(F.ceil(F.col("n") / GROUP), F.lit(1)).cast("long")
    rows = parts.select("source", F.pmod(F.xxhash64(F.lit(seed), "doc_id"), groups).alias("spot"), F.struct("size", F.col("doc_id").cast("long").alias("doc_id"), "words").alias("doc"))
    decided = []
    for level in range(levels):
        met = rows.groupBy("source", "spot").agg(_meet(F.collect_list("doc"), seed, level).alias("met"))
        met.write.parquet(f"{folder}/{level}")
        met = spark.read.parquet(f"{folder}/{level}")
        decided.append(met.select(F.explode("met.decided").alias("doc")))
        rows = met.where("met.left is not null").select("source", F.floor(F.col("spot") / GROUP).alias("spot"), F.col("met.left").alias("doc"))
    decided.append(rows.select("doc"))
    out = decided[0]
    for more in decided[1:]:
        out = out.unionByName(more)
    # Decided documents have all of their words or none; the one left of a source goes to the nearer.
    return out.select("doc.doc_id", (F.col("doc.words") * 2 > F.col("doc.size")).alias("extra"))


def mix_sources(docs: DataFrame, seed: int = 0) -> DataFrame:
    """One row per document: doc_id, size, source_size, target, taken words and copies."""
    spark = docs.sparkSession
    folder = fresh_dir(spark, "sizes")
    docs.select("doc_id", "source", word_count(F.col("text")).alias("size")).write.parquet(folder)
    sized = spark.read.parquet(folder)
    per_source = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    targets = source_targets(per_source.select("source", "source_size")).withColumnRenamed("source", "source_")
    counts = per_source.select(F.col("source").alias("source_n"), "n")
    per_source = targets.join(counts, F.col("source_").eqNullSafe(F.col("source_n"))).drop("source_n")
    share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    planned = sized.join(per_source, F.col("source").eqNullSafe(F.col("source_"))).drop("source_").withColumn("whole", F.floor(share + 1e-12)).withColumn("part", F.greatest(share - F.col("whole"), F.lit(0.0)))
    parts = planned.where("size > 0 and part > 1e-12").dropDuplicates(["doc_id"]).select("source", "doc_id", "size", (F.col("part") * F.col("size")).alias("words"), "n")
    extra = round_copies(parts, seed)
    copies = F.when(F.col("size") > 0, F.col("whole") + F.coalesce(F.col("extra"), F.lit(False)).cast("long")).otherwise(0)
    return planned.join(extra, "doc_id", "left").select(
        "doc_id", "size", "source_size", "target", (copies * F.col("size")).cast("long").alias("taken"), copies.cast("int").alias("copies")
    )
