"""Stream readers: landing folders of event files and record logs, or Kafka topics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreflow.sources.tables import GAME_EVENT_SCHEMA, TOPIC_RECORD_SCHEMA


def _file_stream(
    spark: SparkSession, path: str, schema, max_files_per_trigger: int | None, fmt: str
) -> DataFrame:
    reader = spark.readStream.format(fmt).schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def read_event_stream(
    spark: SparkSession,
    landing_dir: str,
    max_files_per_trigger: int | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Game events from files landing in ``landing_dir``, with the declared event schema.

    Files are picked up in modification-time order; the source's offset log makes each file
    part of exactly one micro-batch, across restarts.
    """
    return _file_stream(spark, landing_dir, GAME_EVENT_SCHEMA, max_files_per_trigger, fmt)


def read_record_stream(
    spark: SparkSession,
    log_dir: str,
    topics: Sequence[str] | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Records of a record log as a stream, from its first file on."""
    df = _file_stream(spark, log_dir, TOPIC_RECORD_SCHEMA, max_files_per_trigger, "parquet")
    if topics:
        df = df.where(F.col("topic").isin(list(topics)))
    return df


def read_kafka_stream(spark: SparkSession, servers: str, topics: Sequence[str]) -> DataFrame:
    """Records of Kafka topics as a stream from the earliest offset (needs the connector)."""
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", "earliest")
        .load()
        .select("topic", "partition", "offset", "key", "value", "timestamp")
    )
