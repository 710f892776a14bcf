"""Find exact duplicates in a stream of documents, with state that never expires.

Texts are equal when they are identical after all white space is deleted.  A streaming
aggregation keyed by the digest of that text keeps, for each digest, the number of documents and
the best one: its length, its stable id and its locator (the file it came from).  The state lives
on disk in RocksDB and in the stream's checkpoint, has no watermark, and so remembers every text
for as long as the stream exists; restarting with the same folder goes on where it stopped.  Rows
are combined before the shuffle, so a text that makes up a third of all rows costs its key one row
per task.

A hit is a document whose digest is already known for another one.  Hits are compared with the
full bytes of the document that stays, and texts whose digests merely collide are separated.

Defined results: null counts as the empty text.  Of equal texts the longest original stays, then
the smallest ``doc_id``.  Repeated rows are members of the same group.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreflow.session import fresh_dir

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Without this, every state partition reserves 4 MB of disk, however little it holds.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def without_spaces(text: Column) -> Column:
    """The text without blanks, tabs and line ends (U+0009 to U+000D); null becomes empty."""
    return F.coalesce(F.translate(text, " \t\n\x0b\x0c\r", ""), F.lit(""))


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def remember_texts(stream: DataFrame, folder: str, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Run the stream over all files there are; returns what is known of each digest by now.

    ``stream`` has doc_id, text and locator.  ``folder`` keeps the state between runs.
    """
    spark = stream.sparkSession
    length = F.length(F.coalesce("text", F.lit("")))
    best = F.struct(length.alias("length"), (-F.col("doc_id")).alias("negated"), "locator")
    seen = stream.groupBy(digest(without_spaces(F.col("text"))).alias("digest")).agg(F.count(F.lit(1)).alias("group_size"), F.max(best).alias("best"))

    def save(changed: DataFrame, batch: int) -> None:
        # A batch that runs again after a failure replaces its own folder.
        changed.write.mode("overwrite").parquet(f"{folder}/changes/batch={batch}")

    former = {name: spark.conf.get(name, None) for name in STATE_SETTINGS}
    for name, value in STATE_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        query = (
            seen.writeStream.outputMode("update").foreachBatch(save)
            .option("checkpointLocation", f"{folder}/state").trigger(availableNow=True).start()
        )
        query.awaitTermination()
    finally:
        for name, value in former.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    schema = "digest string, group_size long, best struct<length:int,negated:long,locator:string>, batch int"
    changes = spark.read.schema(schema).parquet(f"{folder}/changes")
    latest = changes.groupBy("digest").agg(F.max_by(F.struct("group_size", "best"), "batch").alias("now"))
    return latest.select("digest", "now.group_size", (-F.col("now.best.negated")).alias("keep_id"), F.col("now.best.locator").alias("locator"))


def mark_duplicates(docs: DataFrame, known: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """doc_id, keep_id, group_size, kept and text_sha256 for every row of ``docs``."""
    spark: SparkSession = docs.sparkSession
    length = F.length(F.coalesce("text", F.lit("")))
    plain = docs.select("doc_id", length.alias("length"), without_spaces(F.col("text")).alias("bare"))
    plain = plain.withColumn("digest", digest(F.col("bare"))).withColumn("text_sha256", sha256(F.col("bare")))
    hits_folder = fresh_dir(spark, "hits")
    repeated = known.where("group_size > 1").select("digest", "group_size", "keep_id")
    plain.join(repeated, "digest").write.parquet(hits_folder)
    hits = spark.read.parquet(hits_folder)
    keepers = hits.where("doc_id = keep_id").dropDuplicates(["digest"]).select("digest", F.col("bare").alias("kept_text"))
    collided = hits.join(keepers, "digest").where("bare != kept_text").select("digest").distinct()
    if not collided.isEmpty():
        apart = hits.join(collided, "digest", "left_semi").groupBy("digest", "bare").agg(
            F.count(F.lit(1)).alias("true_size"), F.max(F.struct("length", (-F.col("doc_id")).alias("negated"))).alias("best")
        ).select("digest", "bare", "true_size", (-F.col("best.negated")).alias("true_id"))
        hits = hits.join(apart, ["digest", "bare"], "left")
        hits = hits.withColumn("group_size", F.coalesce("true_size", "group_size")).withColumn("keep_id", F.coalesce("true_id", "keep_id"))
    columns = ["doc_id", "keep_id", "group_size", "text_sha256"]
    alone = plain.select("doc_id", "digest", "text_sha256").join(repeated.select("digest"), "digest", "left_anti")
    alone = alone.select("doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "text_sha256")
    marked = hits.select(columns).unionByName(alone)
    return marked.select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256")


def deduplicate_files(spark: SparkSession, path: str, folder: str | None = None) -> DataFrame:
    """Stream the Parquet documents in ``path`` through the state and mark every row."""
    docs = spark.read.parquet(path)
    path = path.rstrip("/")
    either = f"{path[:-1]}[{path[-1]}]"  # streams read a single file only through a pattern
    stream = spark.readStream.schema(docs.schema).parquet(either).select("doc_id", "text", F.input_file_name().alias("locator"))
    return mark_duplicates(docs, remember_texts(stream, folder or fresh_dir(spark, "exact-dedup")))
