"""Spam filter: flag users whose window total stands out against the window's mean user total.

Plan, each step a built-in aggregation, window function or join, over one scan of the events:

1. totals per (window, user, team), combined map-side before the shuffle;
2. each of those rows gets its user's window total over all teams (a robot playing for several
   teams adds up) from a window function partitioned by (window, user).  A partition holds one
   row per team the user played for in that minute, so even the busiest robot is a tiny group;
3. per window, the sum and count of non-null user totals, taken from one row per user: a small
   aggregate with one row per window;
4. step 3 joined back on window_start.  It grows with the time span, not with the data, and
   Spark broadcasts it only when its estimated or measured size is under the broadcast
   threshold; otherwise it stays a shuffle join;
5. flagged users' rows are dropped with a filter on the same rows, then summed by team.

Every branch (window stats and the rows they are joined to) is the same subtree, so Spark runs
the scan and the two shuffles once and reuses them.

The mean is sum / count, and the flag test is done exactly on integers: for weight w = p / q,
``total > w * mean`` is ``q * total * count > p * sum``.  Null user totals are never flagged and
do not enter the mean.  A null user name is one user for totals and flags, but its events are
never removed.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from scoreflow.operators.scores import SCORE_WINDOW, user_team_window_totals, with_window
from scoreflow.session import fresh_dir

SPAM_WEIGHT = 2.5

# Two readings of the spam rule.  "documented": total > weight * mean.  "as_written":
# weight * total > mean, which flags anyone above 40% of the mean at weight 2.5.
RULES = ("documented", "as_written")


def _exact(c: Column) -> Column:
    return c.cast("decimal(38,0)")


def flag_condition(
    rule: str, total: Column, window_sum: Column, window_count: Column, weight: float = SPAM_WEIGHT
) -> Column:
    """Whether a user total is flagged against its window's mean (sum / count), exactly."""
    frac = Fraction(str(weight))  # the decimal number as written, exactly
    p, q = frac.numerator, frac.denominator
    lhs_total = _exact(total) * _exact(window_count)
    if rule == "documented":
        cond = lhs_total * F.lit(q) > _exact(window_sum) * F.lit(p)
    elif rule == "as_written":
        cond = lhs_total * F.lit(p) > _exact(window_sum) * F.lit(q)
    else:
        raise ValueError(f"rule must be one of {RULES}, got {rule!r}")
    return F.coalesce(cond & (window_count > 0), F.lit(False))


def user_window_totals(uwt: DataFrame) -> DataFrame:
    """(window_start, user_name, total_score) from per-(window, user, team) totals."""
    return uwt.groupBy("window_start", "user_name").agg(
        F.sum("total_score").alias("total_score")
    )


def window_stats(user_totals: DataFrame) -> DataFrame:
    """Per window: sum and count of non-null user totals, and their mean."""
    return (
        user_totals.groupBy("window_start")
        .agg(
            F.sum("total_score").alias("window_sum"),
            F.count("total_score").alias("window_users"),
        )
        .withColumn("mean_total", F.col("window_sum") / F.col("window_users"))
    )


def attach_window_scalar(df: DataFrame, scalars: DataFrame, on: str = "window_start") -> DataFrame:
    """Give each row its window's aggregate (one row per window on the right).

    An inner equi-join; the right side has one row per window, so Spark broadcasts it when its
    size is under the broadcast threshold and falls back to a shuffle join otherwise.
    """
    return df.join(scalars, on, "inner")


def score_team_totals(uwt: DataFrame) -> DataFrame:
    """Add user and window figures to per-(window, user, team) totals.

    Input: window_start, user_name, team, total_score.  Output columns: window_start,
    user_name, team, team_total, total_score (the user's window total over all teams),
    first_of_user (true on exactly one row per window and user), window_sum, window_users,
    mean_total.
    """
    rows0 = uwt.withColumnRenamed("total_score", "team_total")
    per_user = Window.partitionBy("window_start", "user_name")
    rows = rows0.select(
        "*",
        F.sum("team_total").over(per_user).alias("total_score"),
        (F.row_number().over(per_user.orderBy("team")) == 1).alias("first_of_user"),
    )
    stats = window_stats(rows.where("first_of_user"))
    return attach_window_scalar(rows, stats)


def scored_team_rows(events: DataFrame, size: str = SCORE_WINDOW) -> DataFrame:
    """``score_team_totals`` over the events' per-(window, user, team) totals."""
    return score_team_totals(user_team_window_totals(events, size))


def scored_user_windows(events: DataFrame, size: str = SCORE_WINDOW) -> DataFrame:
    """One row per (window, user): total_score with the window's sum, count and mean."""
    return scored_team_rows(events, size).where("first_of_user").select(
        "window_start", "user_name", "total_score", "window_sum", "window_users", "mean_total"
    )


def window_mean_user_total(events: DataFrame, size: str = SCORE_WINDOW) -> DataFrame:
    """Per window: the mean of user totals (not of events)."""
    ut = user_window_totals(user_team_window_totals(events, size))
    return window_stats(ut).select("window_start", "mean_total")


def user_totals_with_window_mean(events: DataFrame, size: str = SCORE_WINDOW) -> DataFrame:
    return scored_user_windows(events, size).select(
        "window_start", "user_name", "total_score", "mean_total"
    )


def spam_users_history(events: DataFrame, size: str = SCORE_WINDOW) -> DataFrame:
    """User windows flagged by either rule, with the total's share of the window mean."""
    rows = scored_user_windows(events, size).select(
        "user_name", "window_start", "total_score",
        F.try_divide(F.col("total_score"), F.col("mean_total")).alias("mean_share"),
        *[_flag(rule, SPAM_WEIGHT).alias(rule) for rule in ("documented", "as_written")],
    )
    return rows.where("documented OR as_written")


def _flag(rule: str, weight: float) -> Column:
    return flag_condition(
        rule, F.col("total_score"), F.col("window_sum"), F.col("window_users"), weight
    )


def _removed(rule: str, weight: float) -> Column:
    """Rows of flagged users are removed; the null user's rows never are."""
    return _flag(rule, weight) & F.col("user_name").isNotNull()


def spam_users(
    events: DataFrame, rule: str, size: str = SCORE_WINDOW, weight: float = SPAM_WEIGHT
) -> DataFrame:
    """Flagged (window_start, user_name, total_score) under ``rule``."""
    scored = scored_user_windows(events, size)
    return scored.where(_flag(rule, weight)).select("window_start", "user_name", "total_score")


def spam_user_counts(
    events: DataFrame, size: str = SCORE_WINDOW, weight: float = SPAM_WEIGHT
) -> DataFrame:
    """Number of flagged user-windows under each rule, from one pass over the user totals."""
    scored = scored_user_windows(events, size)
    counts = scored.agg(*[F.count_if(_flag(rule, weight)).alias(rule) for rule in RULES])
    return counts.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(rule).alias("rule"), F.col(rule).alias("flagged_user_windows"))
                    for rule in RULES
                ]
            )
        ).alias("r")
    ).select("r.rule", "r.flagged_user_windows")


def exclude_keys(df: DataFrame, flagged: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``df`` whose ``keys`` are not in ``flagged`` (a left-anti join).

    Null keys never match, so rows with a null key are always kept.
    """
    return df.join(flagged.select(*keys), keys, "left_anti")


def count_rows(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    """Attach a row-count metric to ``df``; read ``observation.get[name]`` after an action."""
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias(name)), obs


def flagged_users(
    events: DataFrame, rule: str, size: str = SCORE_WINDOW, weight: float = SPAM_WEIGHT
) -> DataFrame:
    """Flagged (window_start, user_name, total_score)."""
    return spam_users(events, rule, size, weight)


def remaining_team_rows(
    events: DataFrame, rule: str, size: str = SCORE_WINDOW, weight: float = SPAM_WEIGHT,
    flagged_metric: Observation | None = None,
) -> DataFrame:
    """Per-(window, user, team) totals left after removing flagged users."""
    return remove_flagged(user_team_window_totals(events, size), rule, weight, flagged_metric)


def remove_flagged(
    uwt: DataFrame, rule: str, weight: float = SPAM_WEIGHT,
    flagged_metric: Observation | None = None,
) -> DataFrame:
    """Per-(window, user, team) totals without the rows of users flagged in their window.

    With ``flagged_metric``, the number of flagged user-windows is recorded on it as
    ``flagged_users`` when the result is computed.
    """
    scored = score_team_totals(uwt)
    if flagged_metric is not None:
        scored = scored.observe(
            flagged_metric,
            F.count_if(F.col("first_of_user") & _flag(rule, weight)).alias("flagged_users"),
        )
    return scored.where(~_removed(rule, weight))


def team_totals(remaining: DataFrame) -> DataFrame:
    """(window_start, team, total_score) from remaining per-(window, user, team) rows."""
    return remaining.groupBy("window_start", "team").agg(
        F.sum("team_total").alias("total_score")
    )


def revised_team_totals(uwt: DataFrame, rule: str, weight: float = SPAM_WEIGHT) -> DataFrame:
    """(window_start, team, total_score, present) of every team in per-(window, user, team) totals.

    ``total_score`` leaves flagged users out.  ``present`` is false for a team of which nobody is left.
    """
    stays = ~_removed(rule, weight)
    return score_team_totals(uwt).groupBy("window_start", "team").agg(
        F.sum(F.when(stays, F.col("team_total"))).alias("total_score"), F.bool_or(stays).alias("present")
    )


def clean_team_scores(
    events: DataFrame, rule: str, size: str = SCORE_WINDOW, weight: float = SPAM_WEIGHT,
    flagged_metric: Observation | None = None,
) -> DataFrame:
    """Team totals per window after removing every event of users flagged in that window."""
    return team_totals(remaining_team_rows(events, rule, size, weight, flagged_metric))


def exclude_flagged_events(
    events: DataFrame, rule: str = "documented", size: str = SCORE_WINDOW,
    weight: float = SPAM_WEIGHT,
) -> DataFrame:
    """Input events, repeats kept, minus those of users flagged in the event's window.

    The flagged users are written first, so that Spark knows their size: it broadcasts a short list
    and leaves the events where they are, and joins by key otherwise.
    """
    folder = fresh_dir(events.sparkSession, "flagged-users")
    flagged_users(events, rule, size, weight).select("window_start", "user_name").write.parquet(folder)
    flagged = events.sparkSession.read.parquet(folder)
    windowed = with_window(events, size).drop("window_end")
    kept = exclude_keys(windowed, flagged, ["window_start", "user_name"])
    return kept.select(*events.columns, "window_start")


def clean_user_totals(
    events: DataFrame, rule: str = "documented", size: str = SCORE_WINDOW,
    weight: float = SPAM_WEIGHT,
) -> DataFrame:
    """All-time user totals counting only windows in which the user was not flagged."""
    remaining = remaining_team_rows(events, rule, size, weight)
    return remaining.groupBy("user_name").agg(F.sum("team_total").alias("total_score"))


def spam_window_summary(
    events: DataFrame, rule: str = "documented", size: str = SCORE_WINDOW,
    weight: float = SPAM_WEIGHT,
) -> DataFrame:
    """Per window: users, flagged users, total score and the flagged users' score."""
    scored = scored_user_windows(events, size)
    flag = _flag(rule, weight)
    return scored.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if(flag).alias("flagged_users"),
        F.sum("total_score").alias("total_score"),
        F.coalesce(F.sum(F.when(flag, F.col("total_score"))), F.lit(0)).cast("long")
        .alias("flagged_score"),
    )
