"""The corpus operators applied to the tables of a folder.

Every job takes ``(spark, data_dir)`` and works on all rows and whole texts of ``documents``; some
also read ``labels`` or ``benchmark``.  Tokenizer files come from the folder that the environment
variable ``TOKENIZER_DIR`` names.  Jobs that learn set some labelled rows aside by a checksum of
their id and mark them ``held_out``, so that their scores can be judged on them.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreflow.llm import (
    decontaminate, exact_dedup, language_id, mixing, near_dup, quality_rules, secret_scan, token_counts, token_ids, toxicity,
    personal_data, ranked_search, vector_codes,
)
from scoreflow.session import fresh_dir

LIKELY = 0.3  # scores from here on count as label 1


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def labels(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Distinct (doc_id, ``name``) labels that are not null."""
    table = spark.read.parquet(f"{data_dir}/labels.parquet")
    return table.select("doc_id", name).where(F.col(name).isNotNull()).distinct()


def held_out(parts: int, part: int) -> Column:
    """Whether the checksum of a document's id falls into the part that is not learned from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document: doc_id, held_out, score, predicted."""
    folder = fresh_dir(spark, "statistics")
    quality_rules.with_statistics(documents(spark, data_dir)).select("doc_id", "stats").write.parquet(folder)
    measured = spark.read.parquet(folder).withColumn("held_out", held_out(5, 0))
    known = measured.where("not held_out").join(labels(spark, data_dir, "quality"), "doc_id")
    score = quality_rules.train(known.select("stats", F.col("quality").alias("label"))).score()
    scored = measured.select("doc_id", "held_out", score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= LIKELY).cast("int"))


def pack_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as packed token ids and read them back: doc_id, start, n_tokens, ids_crc32."""
    return packed(documents(spark, data_dir))


def packed(docs: DataFrame) -> DataFrame:
    path = fresh_dir(docs.sparkSession, "token-ids")
    token_ids.write_token_ids(docs, tokenizer("word_bpe_49k.json"), path)
    return token_ids.read_token_ids(docs.sparkSession, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain test items: doc_id, items (their ids as text), score of the best."""
    leaks = decontaminate.find_leaks(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    items = F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items")
    return leaks.groupBy("doc_id").agg(items, F.max("score").alias("score"))


def mark_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal texts: doc_id, keep_id, group_size, kept, text_sha256."""
    return exact_dedup.deduplicate_files(spark, f"{data_dir}/documents.parquet")


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document in a mix by source weights: doc_id, size, source_size, target, taken, copies."""
    return mixing.mix_sources(documents(spark, data_dir))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document: doc_id, held_out, score, predicted."""
    docs = documents(spark, data_dir).select("doc_id", "text").withColumn("held_out", held_out(4, 2))
    known = docs.where("not held_out").join(labels(spark, data_dir, "toxic"), "doc_id")
    scored = toxicity.score_toxicity(docs, toxicity.train(known)).drop("text")
    return scored.withColumn("predicted", (F.col("score") >= LIKELY).cast("int"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of texts that share 80% of their word pairs: doc_id, n_shingles, component_id, kept."""
    return near_dup.group_near_duplicates(documents(spark, data_dir), words=2, percent=80)


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets per document: doc_id, n_assign, n_access, n_hex, base_sha256, spans."""
    folder = fresh_dir(spark, "secrets")
    secret_scan.scan(documents(spark, data_dir)).write.parquet(folder)
    scanned = spark.read.parquet(folder)
    found = secret_scan.add_model_spans(scanned, secret_scan.train(scanned))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("base", 256).alias("base_sha256"), "spans")


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document: doc_id, held_out, lang_pred, score, rejected."""
    docs = documents(spark, data_dir).select("doc_id", "text", "lang").withColumn("held_out", held_out(4, 2))
    models = language_id.train(docs.where("not held_out"))
    return language_id.identify_languages(docs.drop("lang"), models).select("doc_id", "held_out", "lang_pred", "score", "rejected")


def count_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document: doc_id, n_bytes, n_tokens, over_limit (more than 512)."""
    counted = token_counts.count_tokens(documents(spark, data_dir), tokenizer("byte_bpe_50k.json"))
    return counted.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def compress_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of all embeddings: vec_id, code, error, label_error, codebooks_sha256.

    ``label_error`` is the error of all vectors with the same label (null if it passes 64 bits).
    """
    vectors = vector_codes.integer_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    books = vector_codes.train(vectors)
    folder = fresh_dir(spark, "codes")
    vector_codes.encode(vectors, books).write.parquet(folder)
    coded = spark.read.parquet(folder)
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.try_sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.reshape(-1).tolist())).encode()).hexdigest()
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("codes")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def rank_for_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best documents of each benchmark item: item_id, rank, doc_id, score."""
    return ranked_search.rank_documents(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data per document: doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans."""
    found = personal_data.find_personal_data(documents(spark, data_dir))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone", F.sha2("base", 256).alias("base_sha256"), "spans")
