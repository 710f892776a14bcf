"""Text-file jobs over ``pair_lines``, ``number_lines`` and ``word_lines``.

Files are stored as (file_path, line_no, line) rows.  Pair files live under ``pairs/left/`` and
``pairs/right/``; word files in three feeds ``feed_a/``, ``feed_b/`` and ``feed_c/``.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreflow.functions import reports
from scoreflow.functions.text import parse_int32, parse_pair
from scoreflow.operators import aggregates, custom, joins, text
from scoreflow.plans.common import fresh_table, materialize, output_dir, result_with_lines, save_metrics
from scoreflow.sinks.tables import append_table
from scoreflow.sinks.text import write_lines, write_lines_partitioned
from scoreflow.sources.tables import read_line_table, read_text_files, table_path

LEFT_PAIRS = "pairs/left/"
RIGHT_PAIRS = "pairs/right/"
WORD_FEEDS = ("feed_a/", "feed_b/", "feed_c/")
LINE_KEYS = ("file_path", "line_no")


def pair_lines(spark: SparkSession, data_dir: str, prefix: str | tuple[str, ...] | None = None) -> DataFrame:
    return read_line_table(spark, table_path(data_dir, "pair_lines"), prefix)


def number_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_line_table(spark, table_path(data_dir, "number_lines"))


def word_lines(spark: SparkSession, data_dir: str, prefix: str | tuple[str, ...] | None = None) -> DataFrame:
    return read_line_table(spark, table_path(data_dir, "word_lines"), prefix)


def left_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return joins.parsed_pairs(pair_lines(spark, data_dir, LEFT_PAIRS), keep=LINE_KEYS)


def right_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return joins.parsed_pairs(pair_lines(spark, data_dir, RIGHT_PAIRS), keep=LINE_KEYS)


def valid_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.parse_numbers(number_lines(spark, data_dir)).where("ok").select("n")


# ---- ingest ----------------------------------------------------------------------------------

def text_files_ingest_job(spark: SparkSession, folder: str, table: str | None = None,
                          location: str | None = None) -> DataFrame:
    """Load a folder tree of text files into a warehouse table of numbered lines.

    The table (file_path, line_no, line) is what the other file jobs read.  It is created when
    missing and appended to.  Returns the lines of this run.
    """
    table = table or fresh_table("text_lines")
    location = location or output_dir(spark, "text_lines", None)
    parts = materialize(read_text_files(spark, folder), output_dir(spark, "text_parts", None))
    lines = text.number_lines(parts)
    append_table(lines, table, location)
    return lines


# ---- pairs -----------------------------------------------------------------------------------

def pairs_parse_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every pair line with ok, key and value; good pairs and bad lines go to two outputs."""
    out = output_dir(spark, "pairs_parse", out_dir)
    parsed = materialize(text.parse_pairs_marked(pair_lines(spark, data_dir)), f"{out}/all")
    parsed.where("ok").select(*LINE_KEYS, "key", "value").write.parquet(f"{out}/pairs")
    _quarantine(pair_lines(spark, data_dir), f"{out}/rejected")
    return parsed


def _quarantine(lines: DataFrame, path: str) -> None:
    """Write the bad lines (file_path, line_no, line) aside."""
    bad = lines.where(~parse_pair(F.col("line")).getField("ok"))
    bad.select(*LINE_KEYS, "line").write.mode("errorifexists").parquet(path)


def group_pair_values_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """All values of each left key, sorted, written as 'KEY: [V1, V2]' lines.

    Bad lines are set aside with their file and line number instead of failing the job.
    """
    out = output_dir(spark, "group_pair_values", out_dir)
    lines = pair_lines(spark, data_dir, LEFT_PAIRS)
    _quarantine(lines, f"{out}/rejected")
    grouped = aggregates.group_values(joins.parsed_pairs(lines))
    return result_with_lines(
        grouped, reports.grouped_values_line(F.col("key"), F.col("values")), out
    )


def join_pair_files_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Inner join of left and right pair files, written as 'key:K   value:KV{L, R}' lines.

    Keys that are hot on either side are split, so that no task makes a hot key's whole share.
    """
    out = output_dir(spark, "join_pair_files", out_dir)
    left_lines = pair_lines(spark, data_dir, LEFT_PAIRS)
    right_lines = pair_lines(spark, data_dir, RIGHT_PAIRS)
    _quarantine(pair_lines(spark, data_dir, (LEFT_PAIRS, RIGHT_PAIRS)), f"{out}/rejected")
    joined = joins.join_pairs(
        joins.parsed_pairs(left_lines, keep=LINE_KEYS),
        joins.parsed_pairs(right_lines, keep=LINE_KEYS),
        LINE_KEYS,
        LINE_KEYS,
    )
    return result_with_lines(
        joined,
        reports.joined_line(F.col("key"), F.col("left_value"), F.col("right_value")),
        out,
    )


def pair_key_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per left key: good lines and distinct values."""
    return aggregates.key_value_counts(left_pairs(spark, data_dir))


def joined_pair_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per key on both sides: m, n and m x n; the total joined rows is written as a metric."""
    out = output_dir(spark, "joined_pair_counts", out_dir)
    counts = materialize(
        joins.joined_pair_counts(left_pairs(spark, data_dir), right_pairs(spark, data_dir)),
        f"{out}/result",
    )
    total = counts.agg(F.coalesce(F.sum("joined_rows"), F.lit(0)).alias("joined_rows"))
    total.write.json(f"{out}/metrics")
    return counts


def _int_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    p = left_pairs(spark, data_dir)
    return p.select("key", parse_int32(F.col("value")).alias("n")).where(F.col("n").isNotNull())


def custom_mean_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean integer value per left key through a caller-written mergeable aggregate."""
    return custom.combine(_int_pairs(spark, data_dir), ["key"], "n", custom.MeanOfInts(), "mean")


def custom_max_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest integer value per left key through a caller-written associative reduce."""
    return custom.reduce_values(_int_pairs(spark, data_dir), ["key"], "n", np.maximum, "max_value")


# ---- numbers ---------------------------------------------------------------------------------

def numbers_parse_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every number line with ok and its value; valid and invalid lines go to two outputs."""
    out = output_dir(spark, "numbers_parse", out_dir)
    parsed = materialize(
        text.parse_numbers(number_lines(spark, data_dir), keep=[*LINE_KEYS, "line"]), f"{out}/all"
    )
    parsed.where("ok").select(*LINE_KEYS, "n").write.parquet(f"{out}/valid")
    parsed.where("NOT ok").select(*LINE_KEYS, "line").write.parquet(f"{out}/invalid")
    return parsed.drop("line")


def numbers_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact 64-bit sum of the valid integer lines; 0 when there are none."""
    return aggregates.global_sum(valid_numbers(spark, data_dir))


def numbers_max_floor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest valid integer line, never below 0."""
    return aggregates.global_max(valid_numbers(spark, data_dir), floor=0)


def numbers_true_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest valid integer line; null when there are none."""
    return aggregates.global_max(valid_numbers(spark, data_dir), floor=None)


def mean_of_numbers_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mean of the valid integer lines, written as 'sum=MEAN'; invalid lines set aside."""
    out = output_dir(spark, "mean_of_numbers", out_dir)
    parsed = text.parse_numbers(number_lines(spark, data_dir), keep=(*LINE_KEYS, "line"))
    parsed.where("NOT ok").select(*LINE_KEYS, "line").write.parquet(f"{out}/rejected")
    mean = aggregates.global_mean(parsed.where("ok"))
    return result_with_lines(mean, reports.mean_line(F.col("mean")), out)


# ---- words -----------------------------------------------------------------------------------

def union_text_files_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The three word feeds concatenated, every line and repeat kept, written as text."""
    out = output_dir(spark, "union_text_files", out_dir)
    return result_with_lines(word_lines(spark, data_dir, WORD_FEEDS).select("line"), F.col("line"), out)


def union_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each letter word over the union of the three feeds."""
    return aggregates.word_count(word_lines(spark, data_dir, WORD_FEEDS), "line")


def word_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of word lines of each length in code points."""
    return aggregates.length_histogram(word_lines(spark, data_dir))


def word_lengths_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Length of every whole line in code points, written as text lines."""
    out = output_dir(spark, "word_lengths", out_dir)
    lengths = text.word_lengths(word_lines(spark, data_dir), keep=LINE_KEYS)
    return result_with_lines(lengths, F.col("length").cast("string"), out)


def route_words_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Short words, lengths of long words and marked words, each route in its own folder.

    One pass over the input writes all three routes (a partitioned write by route).
    """
    out = output_dir(spark, "route_words", out_dir)
    routed = materialize(text.route_words(word_lines(spark, data_dir)), f"{out}/result")
    line = F.when(F.col("route") == "long", F.col("length").cast("string")).otherwise(F.col("word"))
    write_lines_partitioned(routed, line, "route", f"{out}/lines")
    return routed


def word_pairs_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word lines that split into exactly two fields on runs of non-word characters."""
    return text.word_pairs(word_lines(spark, data_dir), keep=LINE_KEYS)


def longest_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word lines of the greatest length, every tie kept."""
    return aggregates.longest(word_lines(spark, data_dir), keep=LINE_KEYS)


_PAIRS_SQL = """
WITH parsed AS (
  SELECT file_path, line_no, s, contains(s, ',') AS ok,
         CASE WHEN contains(s, ',') THEN split_part(s, ',', 1) END AS key,
         CASE WHEN contains(s, ',') THEN split_part(s, ',', 2) END AS value
  FROM (SELECT file_path, line_no, regexp_replace(line, ',+\\z', '') AS s FROM pair_lines)
)
"""

PAIRS_PARSE_QUARANTINE_SQL = _PAIRS_SQL + "SELECT file_path, line_no, ok, key, value FROM parsed"

PAIR_KEY_VALUE_COUNTS_SQL = _PAIRS_SQL + """
SELECT key, count(*) AS lines, count(DISTINCT value) AS distinct_values
FROM parsed WHERE ok AND starts_with(file_path, 'pairs/left/') GROUP BY key
"""

JOINED_PAIR_COUNTS_SQL = _PAIRS_SQL + """
, l AS (SELECT key, count(*) AS m FROM parsed WHERE ok AND starts_with(file_path, 'pairs/left/') GROUP BY key),
  r AS (SELECT key, count(*) AS n FROM parsed WHERE ok AND starts_with(file_path, 'pairs/right/') GROUP BY key)
SELECT key, m AS left_lines, n AS right_lines, m * n AS joined_rows FROM l JOIN r USING (key)
"""

JOIN_PAIR_FILES_SQL = _PAIRS_SQL + """
, l AS (SELECT key, value FROM parsed WHERE ok AND starts_with(file_path, 'pairs/left/')),
  r AS (SELECT key, value FROM parsed WHERE ok AND starts_with(file_path, 'pairs/right/'))
SELECT l.key, l.value AS left_value, r.value AS right_value FROM l JOIN r ON l.key = r.key
"""

GROUP_PAIR_VALUES_SQL = _PAIRS_SQL + """
SELECT key, list_sort(list(value)) AS values
FROM parsed WHERE ok AND starts_with(file_path, 'pairs/left/') GROUP BY key
"""

_INT_PAIRS_SQL = _PAIRS_SQL + """
, ints AS (
  SELECT key, TRY_CAST(value AS INTEGER) AS n FROM parsed
  WHERE ok AND starts_with(file_path, 'pairs/left/') AND regexp_full_match(value, '[+-]?[0-9]+')
)
"""

CUSTOM_MEAN_PER_KEY_SQL = _INT_PAIRS_SQL + """
SELECT key, avg(n) AS mean FROM ints WHERE n IS NOT NULL GROUP BY key
"""

CUSTOM_MAX_REDUCE_SQL = _INT_PAIRS_SQL + """
SELECT key, max(n) AS max_value FROM ints WHERE n IS NOT NULL GROUP BY key
"""

_NUMBERS_SQL = """
WITH parsed AS (
  SELECT file_path, line_no,
    CASE WHEN regexp_full_match(line, '[+-]?[0-9]+') THEN TRY_CAST(line AS INTEGER) END AS n
  FROM number_lines
)
"""

NUMBERS_PARSE_QUARANTINE_SQL = _NUMBERS_SQL + """
SELECT file_path, line_no, n IS NOT NULL AS ok, n FROM parsed
"""

NUMBERS_SUM_SQL = _NUMBERS_SQL + "SELECT CAST(coalesce(sum(n), 0) AS BIGINT) AS total FROM parsed"

NUMBERS_MAX_FLOOR_SQL = _NUMBERS_SQL + "SELECT greatest(coalesce(max(n), 0), 0) AS max_value FROM parsed"

NUMBERS_TRUE_MAX_SQL = _NUMBERS_SQL + "SELECT max(n) AS max_value FROM parsed"

MEAN_OF_NUMBERS_SQL = _NUMBERS_SQL + "SELECT avg(n) AS mean FROM parsed"

WORD_LENGTH_HISTOGRAM_SQL = """
SELECT CAST(length(line) AS INTEGER) AS length, count(*) AS lines FROM word_lines GROUP BY ALL
"""

WORD_LENGTHS_SQL = """
SELECT file_path, line_no, CAST(length(line) AS INTEGER) AS length FROM word_lines
"""

UNION_TEXT_FILES_SQL = """
SELECT line FROM word_lines WHERE starts_with(file_path, 'feed_a/')
UNION ALL SELECT line FROM word_lines WHERE starts_with(file_path, 'feed_b/')
UNION ALL SELECT line FROM word_lines WHERE starts_with(file_path, 'feed_c/')
"""

UNION_WORD_COUNT_SQL = """
SELECT word, count(*) AS n
FROM (SELECT unnest(regexp_extract_all(line, '\\p{L}+')) AS word FROM word_lines
      WHERE starts_with(file_path, 'feed_a/') OR starts_with(file_path, 'feed_b/')
         OR starts_with(file_path, 'feed_c/'))
GROUP BY word
"""

ROUTE_WORDS_SQL = """
SELECT file_path, line_no, 'short' AS route, line AS word, CAST(length(line) AS INTEGER) AS length
FROM word_lines WHERE length(line) <= 5
UNION ALL
SELECT file_path, line_no, 'long', NULL, CAST(length(line) AS INTEGER) FROM word_lines WHERE length(line) > 5
UNION ALL
SELECT file_path, line_no, 'marked', line, CAST(length(line) AS INTEGER) FROM word_lines
WHERE starts_with(line, 'MARKER')
"""

LONGEST_WORDS_SQL = """
SELECT file_path, line_no, line AS word, CAST(length(line) AS INTEGER) AS length FROM word_lines
WHERE length(line) = (SELECT max(length(line)) FROM word_lines)
"""

WORD_PAIRS_PARSE_SQL = """
WITH f AS (
  SELECT file_path, line_no,
    string_split_regex(regexp_replace(line, '[^A-Za-z0-9_]+\\z', ''), '[^A-Za-z0-9_]+') AS parts
  FROM word_lines
)
SELECT file_path, line_no, parts[1] AS key, parts[2] AS value FROM f WHERE len(parts) = 2
"""
