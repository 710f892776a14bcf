"""Prepare a text corpus for training: filter, deduplicate, decontaminate, mix and pack documents.

Each stage takes the documents that the one before it kept.  All but the last return the columns
of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreflow.llm import decontaminate, jobs, mixing, near_dup, quality_rules
from scoreflow.session import fresh_dir


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Documents whose doc_id is not in ``ids``.

    The ids are written first, so that Spark knows their size: it broadcasts a short list and
    leaves the texts where they are.
    """
    folder = fresh_dir(docs.sparkSession, "dropped")
    ids.select("doc_id").distinct().write.parquet(folder)
    return docs.join(docs.sparkSession.read.parquet(folder), "doc_id", "left_anti").select(docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    folder = fresh_dir(spark, "statistics")
    quality_rules.with_statistics(docs).select("doc_id", "stats").write.parquet(folder)
    measured = spark.read.parquet(folder)
    known = measured.join(jobs.labels(spark, sf_dir, "quality"), "doc_id")
    score = quality_rules.train(known.select("stats", F.col("quality").alias("label"))).score()
    return without(docs, measured.where(score < jobs.LIKELY))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its five-word sequences."""
    return without(docs, near_dup.group_near_duplicates(docs, words=5, percent=80).where("not kept"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain test items."""
    return without(docs, decontaminate.find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source reaches its target weight."""
    copies = mixing.mix_sources(docs).where("copies > 0").select("doc_id", "copies").dropDuplicates(["doc_id"])
    each = copies.select("doc_id", F.explode(F.array_repeat(F.lit(0), F.col("copies"))).alias("_copy"))
    return docs.join(each, "doc_id").select(docs.columns)


def pack_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the documents as packed token ids; returns one row per document read back."""
    return jobs.packed(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_to_weights),
    ("token ids", pack_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``, each written before the next one reads it."""
    docs = jobs.documents(spark, sf_dir)
    folder = fresh_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
