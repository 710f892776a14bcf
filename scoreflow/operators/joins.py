"""Equi-joins: key/value pairs, topic bodies against files, and same-window event pairs.

A few accounts hold a large share of the pair lines, on either side or on both.  A key makes as many
rows as its left rows times its right rows, so ``join_pairs`` splits each key whose product exceeds
``rows_per_task`` over a grid: its left rows are dealt into parts, so are its right rows, and each pair
of parts meets in a task of its own.  The grid has about the shape of the key, which keeps the copies of
rows few.  No task makes many more than ``rows_per_task`` rows of a key, whichever side is hot.  Every
other key joins unchanged, and where none is hot the join is a plain one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreflow.functions.text import parse_pair
from scoreflow.functions.time import tumbling_window

JOIN_WINDOW = "20 seconds"
ROWS_PER_TASK = 100_000_000  # rows that one key may make in one task
BROADCAST_KEYS = 100_000  # more split keys than these are joined, not sent to every task


def parsed_pairs(lines: DataFrame, line_col: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """Good ``key,value`` lines as (*keep, key, value); bad lines are left out."""
    p = lines.select(*keep, parse_pair(F.col(line_col)).alias("p"))
    return p.where(F.col("p.ok")).select(*keep, "p.key", "p.value")


def hot_keys(left: DataFrame, right: DataFrame, key: str, rows_per_task: int) -> DataFrame:
    """(key, _lefts, _rights) for keys that make over ``rows_per_task`` rows: parts of each side."""

    def sizes(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(key).agg(F.count(F.lit(1)).cast("double").alias(name))

    both = sizes(left, "_l").join(sizes(right, "_r"), key).withColumn("_tasks", F.col("_l") * F.col("_r") / rows_per_task)
    lefts = F.greatest(F.lit(1), F.least(F.col("_l"), F.ceil("_tasks"), F.round(F.sqrt(F.col("_tasks") * F.col("_l") / F.col("_r")))))
    parts = both.where("_tasks > 1").withColumn("_lefts", lefts).withColumn("_rights", F.ceil(F.col("_tasks") / F.col("_lefts")))
    return parts.select(key, F.col("_lefts").cast("int").alias("_lefts"), F.col("_rights").cast("int").alias("_rights"))


def skewed_inner_join(
    left: DataFrame, right: DataFrame, key: str, left_id: Sequence[str], right_id: Sequence[str],
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Inner join on ``key`` with hot keys split on both sides.

    ``left_id`` and ``right_id`` identify a row (e.g. file and line number), so its part is a pure
    function of the row and a retried task sends every row to the same part again.
    """
    hot = hot_keys(left, right, key, rows_per_task)
    found = hot.limit(BROADCAST_KEYS + 1).collect()
    if not found:
        return left.drop(*left_id).join(right.drop(*right_id), key)
    if len(found) <= BROADCAST_KEYS:
        hot = F.broadcast(left.sparkSession.createDataFrame(found, hot.schema))

    def dealt(df: DataFrame, row_id: Sequence[str], own: str, other: str, mine: str, copied: str) -> DataFrame:
        part = F.coalesce(F.pmod(F.xxhash64(*row_id), F.col(own)).cast("int"), F.lit(0))
        copies = F.sequence(F.lit(0), F.coalesce(F.col(other), F.lit(1)) - 1)
        return df.join(hot, key, "left").withColumn(mine, part).withColumn(copied, F.explode(copies)).drop(own, other, *row_id)

    lhs = dealt(left, left_id, "_lefts", "_rights", "_left", "_right")
    rhs = dealt(right, right_id, "_rights", "_lefts", "_right", "_left")
    return lhs.join(rhs, [key, "_left", "_right"], "inner").drop("_left", "_right")


def join_pairs(
    left: DataFrame, right: DataFrame, left_id: Sequence[str] = (), right_id: Sequence[str] = (), rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Inner equi-join of parsed pairs: (key, left_value, right_value), m x n rows per key.

    ``left_id`` and ``right_id`` are the columns that identify a row of each side; with them, hot keys
    are split.
    """
    lhs = left.select("key", F.col("value").alias("left_value"), *left_id)
    rhs = right.select("key", F.col("value").alias("right_value"), *right_id)
    if left_id and right_id:
        joined = skewed_inner_join(lhs, rhs, "key", left_id, right_id, rows_per_task)
    else:
        joined = lhs.join(rhs, "key", "inner")
    return joined.select("key", "left_value", "right_value")


def joined_pair_counts(left: DataFrame, right: DataFrame) -> DataFrame:
    """Per key on both sides: m, n and m x n, without materialising the m x n rows."""
    lc = left.groupBy("key").agg(F.count(F.lit(1)).alias("left_lines"))
    rc = right.groupBy("key").agg(F.count(F.lit(1)).alias("right_lines"))
    return lc.join(rc, "key", "inner").withColumn(
        "joined_rows", F.col("left_lines") * F.col("right_lines")
    )


def windowed_join(
    left: DataFrame,
    right: DataFrame,
    size: str = JOIN_WINDOW,
    key: str = "user_name",
    time_col: str = "ts",
) -> DataFrame:
    """Pair each left event with every right event of the same key in the same window.

    Windows are tumbling and half-open, so rows 1 ms apart across a boundary do not match.
    Null keys never match.
    """
    lw = left.select(
        tumbling_window(time_col, size).start.alias("window_start"),
        F.col(key),
        F.col("score").alias("left_score"),
    )
    rw = right.select(
        tumbling_window(time_col, size).start.alias("window_start"),
        F.col(key),
        F.col("score").alias("right_score"),
    )
    return lw.join(rw, ["window_start", key], "inner").select(
        "window_start", key, "left_score", "right_score"
    )
