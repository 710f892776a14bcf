"""Score totals per user, team and event-time window.

All totals are 64-bit sums computed with Spark's hash aggregation, which combines rows map-side
before the shuffle: a hot key (a robot playing in every team) is reduced to one partial row per
task before anything crosses the network.  Null names form their own group; a group with only
null scores has a null total.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreflow.functions.time import tumbling_window

SCORE_WINDOW = "1 minute"


def key_scores(events: DataFrame, by: str) -> DataFrame:
    """Project each event to its user or team and its score."""
    return events.select(by, "score")


def with_window(events: DataFrame, size: str = SCORE_WINDOW, time_col: str = "ts") -> DataFrame:
    """Add window_start and window_end of each row's tumbling event-time window."""
    w = tumbling_window(time_col, size)
    return events.withColumn("_w", w).select(
        *[c for c in events.columns],
        F.col("_w.start").alias("window_start"),
        F.col("_w.end").alias("window_end"),
    )


def total(col: str = "score") -> F.Column:
    return F.sum(F.col(col).cast("long")).alias("total_score")


def score_totals(events: DataFrame, by: str | Sequence[str]) -> DataFrame:
    """Total score per value of ``by`` over all time (sum of non-null scores)."""
    keys = [by] if isinstance(by, str) else list(by)
    return events.groupBy(*keys).agg(total())


def windowed_totals(
    events: DataFrame, keys: Sequence[str], size: str = SCORE_WINDOW, time_col: str = "ts"
) -> DataFrame:
    """Total score per (window_start, *keys) for tumbling windows of ``size``."""
    w = tumbling_window(time_col, size)
    return (
        events.groupBy(w.start.alias("window_start"), *keys)
        .agg(total())
    )


def windowed_team_scores(events: DataFrame, size: str = SCORE_WINDOW) -> DataFrame:
    """Team totals per tumbling window: (window_start, team, total_score)."""
    return windowed_totals(events, ["team"], size)


def user_team_window_totals(events: DataFrame, size: str = SCORE_WINDOW) -> DataFrame:
    """Totals per (window_start, user_name, team): the shared input of the spam checks."""
    return windowed_totals(events, ["user_name", "team"], size)


def multi_team_users(events: DataFrame, size: str = SCORE_WINDOW) -> DataFrame:
    """Users scoring for two or more distinct teams in one window.

    Rows with a null user or team are ignored.  Built on the (window, user, team) totals, so each
    team of a user is one row and ``count`` is the number of distinct teams.
    """
    named = events.where(F.col("user_name").isNotNull() & F.col("team").isNotNull())
    return (
        user_team_window_totals(named, size)
        .groupBy("window_start", "user_name")
        .agg(
            F.count(F.lit(1)).alias("teams"),
            F.sum("total_score").alias("total_score"),
        )
        .where(F.col("teams") >= 2)
    )
