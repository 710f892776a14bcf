"""Message topics: bounded snapshots, decoding and publishing.

A topic is read either from a Kafka cluster (``format("kafka")``, bounded by offsets from the
earliest) or from a record log: Parquet files in the broker's record shape
(topic, partition, offset, key, value, timestamp).  Both give the same columns, and the jobs
only ever see the decoded form (topic, key long, value string).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreflow.functions.topics import decode_key, decode_text, encode_key, encode_text
from scoreflow.sources.tables import TOPIC_RECORD_SCHEMA, read_declared, read_if_present


def read_kafka_snapshot(
    spark: SparkSession, servers: str, topics: Sequence[str],
    ending_offsets: str = "latest",
) -> DataFrame:
    """A bounded Kafka read from the earliest offset to ``ending_offsets``.

    Needs the Spark Kafka connector on the classpath.
    """
    return (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", "earliest")
        .option("endingOffsets", ending_offsets)
        .load()
        .select("topic", "partition", "offset", "key", "value", "timestamp")
    )


def read_record_log(
    spark: SparkSession, path: str, topics: Sequence[str] | None = None
) -> DataFrame:
    """All records of a record log, optionally only some topics (a pushed filter)."""
    df = read_declared(spark, path, TOPIC_RECORD_SCHEMA)
    if topics:
        df = df.where(F.col("topic").isin(list(topics)))
    return df


def snapshot(records: DataFrame) -> DataFrame:
    """``records`` up to the offsets that each topic partition has now.

    The end offsets, one row per topic partition, are taken first; records added later are not read.
    """
    place = ["topic", "partition"]
    ends = records.groupBy(*place).agg(F.max("offset").alias("last"))
    ends = records.sparkSession.createDataFrame(ends.collect(), ends.schema)
    return records.join(ends, place).where("offset <= last").select(*records.columns)


def decode_records(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """(*keep, topic, key, value): key as a big-endian long, value as UTF-8 text."""
    return records.select(
        *keep,
        "topic",
        decode_key(F.col("key")).alias("key"),
        decode_text(F.col("value")).alias("value"),
    )


def encode_records(df: DataFrame, value_col: str, key_col: str | None = None) -> DataFrame:
    """(key binary, value binary) records; no key column gives null keys."""
    key = encode_key(F.col(key_col)) if key_col else F.lit(None).cast("binary")
    return df.select(key.alias("key"), encode_text(F.col(value_col)).alias("value"))


def publish_kafka(records: DataFrame, servers: str, topic: str) -> None:
    """Publish (key, value) records to a Kafka topic.  Needs the Kafka connector."""
    cols = [c for c in ("key", "value") if c in records.columns]
    (
        records.select(*cols).write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .save()
    )


def publish_record_log(records: DataFrame, path: str, topic: str) -> None:
    """Append (key, value) records to a record log as topic ``topic``.

    Each Spark partition becomes one topic partition; offsets grow within a partition and go on
    after the highest one that the topic has.
    """
    log = read_if_present(records.sparkSession, path)
    last = log.where(F.col("topic") == topic).agg(F.max("offset")).first()[0] if log else None
    following = 0 if last is None else last + 1
    (
        records.select(
            F.lit(topic).alias("topic"),
            F.spark_partition_id().alias("partition"),
            (F.monotonically_increasing_id() + following).alias("offset"),
            "key",
            "value",
            F.current_timestamp().alias("timestamp"),
        )
        .write.mode("append")
        .parquet(path)
    )
