"""Whole-table and per-key aggregates over parsed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreflow.functions.text import code_points, letter_words


def group_values(pairs: DataFrame, key: str = "key", value: str = "value") -> DataFrame:
    """(key, values): every value of a key, repeats kept, sorted by code point.

    Values are first counted per (key, value) with map-side combining, so the shuffle carries one
    row per distinct pair rather than one per line; a hot key with millions of repeated lines
    moves only its distinct values.  The sorted runs are then expanded back into the full list.
    """
    runs = pairs.groupBy(key, value).agg(F.count(F.lit(1)).alias("_n"))
    grouped = runs.groupBy(key).agg(
        F.sort_array(F.collect_list(F.struct(F.col(value).alias("v"), F.col("_n").alias("n"))))
        .alias("_runs")
    )
    return grouped.select(
        key,
        F.flatten(
            F.transform("_runs", lambda r: F.array_repeat(r["v"], r["n"].cast("int")))
        ).alias("values"),
    )


def key_value_counts(pairs: DataFrame) -> DataFrame:
    """Per key: number of lines and of distinct values, via (key, value) partial counts."""
    runs = pairs.groupBy("key", "value").agg(F.count(F.lit(1)).alias("_n"))
    return runs.groupBy("key").agg(
        F.sum("_n").alias("lines"), F.count(F.lit(1)).alias("distinct_values")
    )


def word_count(texts: DataFrame, text_col: str) -> DataFrame:
    """(word, n): occurrences of each run of Unicode letters over all texts."""
    words = texts.select(F.explode(letter_words(F.col(text_col))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def global_sum(nums: DataFrame, col: str = "n") -> DataFrame:
    """One row: the 64-bit sum of ``col``; 0 when there are no values."""
    return nums.agg(F.coalesce(F.sum(F.col(col).cast("long")), F.lit(0)).alias("total"))


def global_mean(nums: DataFrame, col: str = "n") -> DataFrame:
    """One row: the mean of ``col`` as a double from an exact decimal sum; null when empty."""
    s = F.sum(F.col(col).cast("decimal(38,0)"))
    return nums.agg((s.cast("double") / F.count(col)).alias("mean"))


def global_max(nums: DataFrame, col: str = "n", floor: int | None = 0) -> DataFrame:
    """One row: the largest value, starting from ``floor``; ``floor=None`` gives the true max."""
    m = F.max(col)
    if floor is not None:
        m = F.greatest(m, F.lit(floor).cast(nums.schema[col].dataType))
    return nums.agg(m.alias("max_value"))


def length_histogram(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """(length, lines): number of lines of each length in code points."""
    return lines.groupBy(code_points(F.col(line_col)).alias("length")).agg(
        F.count(F.lit(1)).alias("lines")
    )


def longest(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """Lines whose length equals the longest length, all ties kept.

    The maximum is a scalar subquery that Spark evaluates once before the filtering scan, so no
    join, cross product or single-partition step is needed.
    """
    with_len = lines.select(*keep, F.col(line_col).alias("word"),
                            code_points(F.col(line_col)).alias("length"))
    top = with_len.select(F.max("length")).scalar()
    return with_len.where(F.col("length") == top)
