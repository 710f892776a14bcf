"""Message-topic jobs over ``topic_records`` (a bounded record log) and the pair and word files.

``topic_records`` holds topics ``chatter`` and ``chatter_raw`` (prose bodies) and ``pair_feed``
(``key,value`` bodies).  The same jobs run against a Kafka cluster through
``scoreflow.sources.topics.read_kafka_snapshot``.
"""

from __future__ import annotations

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreflow.functions import reports
from scoreflow.operators import aggregates, custom, joins
from scoreflow.plans.common import output_dir, result_with_lines
from scoreflow.plans.files import LINE_KEYS, RIGHT_PAIRS, pair_lines, word_lines
from scoreflow.sources.tables import table_path
from scoreflow.sources.topics import (
    decode_records,
    encode_records,
    publish_record_log,
    read_record_log,
    snapshot,
)

CHATTER_TOPICS = ("chatter", "chatter_raw")
PAIR_TOPIC = "pair_feed"


def topic_records(spark: SparkSession, data_dir: str, topics=None) -> DataFrame:
    return read_record_log(spark, table_path(data_dir, "topic_records"), topics)


def topic_snapshot_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record from the earliest offset to the present end, as (topic, key long, value text)."""
    return decode_records(snapshot(topic_records(spark, data_dir)))


def topic_word_count_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Letter-word counts over the chatter topics, written as 'WORD: N' lines."""
    out = output_dir(spark, "topic_word_count", out_dir)
    bodies = decode_records(topic_records(spark, data_dir, CHATTER_TOPICS))
    counts = aggregates.word_count(bodies, "value")
    return result_with_lines(counts, reports.pair_line(F.col("word"), F.col("n")), out)


def phrases(bodies: pa.RecordBatch) -> dict[str, list[str]]:
    """Each word of a body with the word after it; a word is a run of Unicode letters."""
    text = "\0".join(body.replace("\0", " ") for body in bodies.column("value").to_pylist() if body)
    words = regex.findall(r"\p{L}+|\0", text)  # a zero ends a body
    found = [pair for pair in zip(words, words[1:]) if "\0" not in pair]
    return {"first_word": [a for a, _ in found], "second_word": [b for _, b in found]}


def topic_phrase_counts(spark: SparkSession, data_dir: str, split=phrases) -> DataFrame:
    """Counts of the two-word phrases that ``split`` finds in the bodies of the chatter topics.

    ``split`` takes a batch of bodies and returns the columns first_word and second_word.
    """
    bodies = decode_records(topic_records(spark, data_dir, CHATTER_TOPICS)).select("value")
    found = custom.flat_map_batches(bodies, split, "first_word string, second_word string")
    return found.groupBy("first_word", "second_word").agg(F.count(F.lit(1)).alias("n"))


def topic_file_join_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Pair bodies of the pair topic joined with the right pair files on the body's key."""
    out = output_dir(spark, "topic_file_join", out_dir)
    place = ["partition", "offset"]
    bodies = decode_records(topic_records(spark, data_dir, [PAIR_TOPIC]), keep=place)
    left = joins.parsed_pairs(bodies, "value", keep=place)
    right = joins.parsed_pairs(pair_lines(spark, data_dir, RIGHT_PAIRS), keep=LINE_KEYS)
    joined = joins.join_pairs(left, right, place, LINE_KEYS)
    return result_with_lines(
        joined, reports.joined_line(F.col("key"), F.col("left_value"), F.col("right_value")), out
    )


def publish_keyed_records_job(spark: SparkSession, data_dir: str, log_dir: str | None = None,
                              topic: str = "word_lines") -> DataFrame:
    """Publish every word line keyed by its line number; returns the records read back."""
    log = output_dir(spark, "published_keyed", log_dir)
    records = encode_records(word_lines(spark, data_dir), "line", key_col="line_no")
    publish_record_log(records, log, topic)
    return read_record_log(spark, log, [topic]).select("key", "value")


def publish_unkeyed_records_job(spark: SparkSession, data_dir: str, log_dir: str | None = None,
                                topic: str = "word_lines") -> DataFrame:
    """Publish every word line with no key; returns the records read back."""
    log = output_dir(spark, "published_unkeyed", log_dir)
    records = encode_records(word_lines(spark, data_dir), "line")
    publish_record_log(records, log, topic)
    return read_record_log(spark, log, [topic]).select("key", "value")


TOPIC_WORD_COUNT_SQL = """
SELECT word, count(*) AS n
FROM (SELECT unnest(regexp_extract_all(decode(value), '\\p{L}+')) AS word
      FROM topic_records WHERE topic IN ('chatter', 'chatter_raw') AND value IS NOT NULL)
GROUP BY word
"""
