"""Spam-filter jobs over ``game_events``: flag users whose one-minute total stands out against
the window's mean user total, and report team scores without them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from scoreflow.operators import spam
from scoreflow.plans.common import output_dir, result_with_lines, save_metrics
from scoreflow.plans.game import _team_window_line, game_events


def clean_team_scores_job(
    spark: SparkSession, data_dir: str, rule: str, out_dir: str | None = None
) -> DataFrame:
    """Team totals per window without flagged users' events; counts flagged users as a metric
    and writes team report lines."""
    out = output_dir(spark, f"clean_team_scores_{rule}", out_dir)
    obs = Observation("flagged")
    clean = spam.clean_team_scores(game_events(spark, data_dir), rule, flagged_metric=obs)
    result = result_with_lines(clean, _team_window_line(), out)
    save_metrics(spark, {"rule": rule, **obs.get}, f"{out}/metrics")
    return result


def clean_team_scores_documented(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team totals per window without users flagged by the documented rule (total > 2.5 x mean)."""
    return clean_team_scores_job(spark, data_dir, "documented")


def clean_team_scores_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team totals per window without users flagged by the as-written rule (2.5 x total > mean)."""
    return clean_team_scores_job(spark, data_dir, "as_written")


def window_mean_user_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per window, the mean of the users' window totals."""
    return spam.window_mean_user_total(game_events(spark, data_dir))


def spam_users_documented(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users whose window total exceeds 2.5 times the window mean."""
    return spam.spam_users(game_events(spark, data_dir), "documented")


def spam_users_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users for whom 2.5 times their window total exceeds the window mean."""
    return spam.spam_users(game_events(spark, data_dir), "as_written")


def spam_user_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged user-windows under each rule."""
    return spam.spam_user_counts(game_events(spark, data_dir))


def user_totals_with_window_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's window total beside the window's mean user total."""
    return spam.user_totals_with_window_mean(game_events(spark, data_dir))


def exclude_flagged_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events left after dropping those of users flagged in the event's window (documented rule)."""
    return spam.exclude_flagged_events(game_events(spark, data_dir), "documented")


def clean_user_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time user totals over the windows in which the user was not flagged (documented rule)."""
    return spam.clean_user_totals(game_events(spark, data_dir), "documented")


def spam_window_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per window: users, flagged users, total score and flagged users' score (documented rule)."""
    return spam.spam_window_summary(game_events(spark, data_dir), "documented")


def spam_users_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, the windows in which either rule flagged them, to compare the rules."""
    return spam.spam_users_history(game_events(spark, data_dir))


# Shared steps of the reference SQL: user totals per window over all teams and window stats.
_USER_WINDOWS_SQL = """
WITH ut AS (
  SELECT to_timestamp((epoch_ms(ts) // 60000) * 60) AS window_start, user_name,
         CAST(sum(score) AS BIGINT) AS total_score
  FROM game_events GROUP BY ALL
), ws AS (
  SELECT window_start, sum(total_score) AS s, count(total_score) AS n FROM ut GROUP BY ALL
), scored AS (
  SELECT ut.*, ws.s, ws.n,
    CASE WHEN ws.n > 0 THEN ws.s / ws.n END AS mean_total,
    coalesce(ws.n > 0 AND 2 * ut.total_score * ws.n > 5 * ws.s, false) AS flag_documented,
    coalesce(ws.n > 0 AND 5 * ut.total_score * ws.n > 2 * ws.s, false) AS flag_as_written
  FROM ut JOIN ws USING (window_start)
)
"""

WINDOW_MEAN_USER_TOTAL_SQL = _USER_WINDOWS_SQL + """
SELECT DISTINCT window_start, mean_total FROM scored
"""

SPAM_USERS_DOCUMENTED_SQL = _USER_WINDOWS_SQL + """
SELECT window_start, user_name, total_score FROM scored WHERE flag_documented
"""

SPAM_USERS_AS_WRITTEN_SQL = _USER_WINDOWS_SQL + """
SELECT window_start, user_name, total_score FROM scored WHERE flag_as_written
"""

SPAM_USER_COUNTS_SQL = _USER_WINDOWS_SQL + """
SELECT 'documented' AS rule, count(*) FILTER (WHERE flag_documented) AS flagged_user_windows
FROM scored
UNION ALL
SELECT 'as_written', count(*) FILTER (WHERE flag_as_written) FROM scored
"""

USER_TOTALS_WITH_WINDOW_MEAN_SQL = _USER_WINDOWS_SQL + """
SELECT window_start, user_name, total_score, mean_total FROM scored
"""

_CLEAN_TEAM_SQL = _USER_WINDOWS_SQL + """
, ev AS (
  SELECT to_timestamp((epoch_ms(ts) // 60000) * 60) AS window_start, user_name, team, score
  FROM game_events
)
SELECT ev.window_start, ev.team, CAST(sum(ev.score) AS BIGINT) AS total_score
FROM ev
WHERE NOT EXISTS (
  SELECT 1 FROM scored s
  WHERE s.window_start = ev.window_start AND s.user_name = ev.user_name AND s.{flag}
)
GROUP BY ALL
"""

CLEAN_TEAM_SCORES_DOCUMENTED_SQL = _CLEAN_TEAM_SQL.replace("{flag}", "flag_documented")
CLEAN_TEAM_SCORES_AS_WRITTEN_SQL = _CLEAN_TEAM_SQL.replace("{flag}", "flag_as_written")

EXCLUDE_FLAGGED_EVENTS_SQL = _USER_WINDOWS_SQL + """
, ev AS (
  SELECT user_name, team, score, ts,
         to_timestamp((epoch_ms(ts) // 60000) * 60) AS window_start
  FROM game_events
)
SELECT ev.* FROM ev
WHERE NOT EXISTS (
  SELECT 1 FROM scored s
  WHERE s.window_start = ev.window_start AND s.user_name = ev.user_name AND s.flag_documented
)
"""

CLEAN_USER_TOTALS_SQL = _USER_WINDOWS_SQL + """
SELECT user_name, CAST(sum(total_score) AS BIGINT) AS total_score
FROM scored WHERE NOT (flag_documented AND user_name IS NOT NULL)
GROUP BY ALL
"""

SPAM_WINDOW_SUMMARY_SQL = _USER_WINDOWS_SQL + """
SELECT window_start, count(*) AS users,
       count(*) FILTER (WHERE flag_documented) AS flagged_users,
       CAST(sum(total_score) AS BIGINT) AS total_score,
       CAST(coalesce(sum(total_score) FILTER (WHERE flag_documented), 0) AS BIGINT) AS flagged_score
FROM scored GROUP BY ALL
"""

SPAM_USERS_HISTORY_SQL = """
WITH ut AS (
  SELECT to_timestamp((epoch_ms(ts) // 60000) * 60) AS window_start, user_name,
         CAST(sum(score) AS BIGINT) AS total_score
  FROM game_events GROUP BY ALL
), ws AS (
  SELECT window_start, sum(total_score) AS s, count(total_score) AS n FROM ut GROUP BY ALL
), f AS (
  SELECT ut.*, CASE WHEN s <> 0 THEN total_score / (s / n) END AS mean_share,
         coalesce(2 * total_score * n > 5 * s, false) AS documented,
         coalesce(5 * total_score * n > 2 * s, false) AS as_written
  FROM ut JOIN ws USING (window_start)
)
SELECT user_name, window_start, total_score, mean_share, documented, as_written
FROM f WHERE documented OR as_written
"""
