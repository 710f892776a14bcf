"""Game-score jobs over the ``game_events`` and ``bounded_events`` tables.

Windows are one-minute tumbling event-time windows, aligned to the epoch and half-open.  Batch
jobs count every row, however late it arrived; the arrival-time jobs judge lateness by
``arrival_ts``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreflow.functions import reports
from scoreflow.functions.time import plus
from scoreflow.operators import joins, lateness, scores
from scoreflow.operators.fields import project_fields
from scoreflow.operators.spam import count_rows
from scoreflow.plans.common import fresh_table, materialize, output_dir, result_with_lines, save_metrics
from scoreflow.sinks.tables import append_table, merge_rows, write_update_log
from scoreflow.sources.tables import (
    GAME_EVENT_SCHEMA,
    read_bounded_events,
    read_declared,
    read_game_events,
    table_path,
)


def game_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_game_events(spark, table_path(data_dir, "game_events"))


def game_events_with_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_game_events(
        spark, table_path(data_dir, "game_events"), columns=GAME_EVENT_SCHEMA.fieldNames()
    )


def game_events_ingest(spark: SparkSession, data_dir: str, table: str | None = None,
                       location: str | None = None) -> DataFrame:
    """Load the game event files, with the declared schema, into a warehouse table.

    The table is created when missing and appended to; values are loaded unaltered.  A file that
    lacks a declared column fails the job before anything is loaded.  Returns the table's content.
    """
    table = table or fresh_table("game_events")
    location = location or output_dir(spark, "game_events_ingest", None)
    df = read_declared(spark, table_path(data_dir, "game_events"), GAME_EVENT_SCHEMA, every_file=True)
    append_table(df, table, location)
    return spark.table(table)


def user_score_totals_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Total score per user over all events; writes 'user: NAME total_score:N' lines."""
    out = output_dir(spark, "user_score_totals", out_dir)
    totals = scores.score_totals(game_events(spark, data_dir), "user_name")
    return result_with_lines(
        totals, reports.user_score_line(F.col("user_name"), F.col("total_score")), out
    )


def team_score_totals_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Total score per team name over all time; the user line layout is reused for teams."""
    out = output_dir(spark, "team_score_totals", out_dir)
    totals = scores.score_totals(game_events(spark, data_dir), "team")
    return result_with_lines(
        totals, reports.user_score_line(F.col("team"), F.col("total_score")), out
    )


def _team_window_line(size: str = scores.SCORE_WINDOW):
    start = F.col("window_start")
    return reports.team_window_line(
        start, plus(start, size), F.col("team"), F.col("total_score")
    )


def windowed_team_scores_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Team totals per one-minute window, written as team report lines."""
    out = output_dir(spark, "windowed_team_scores", out_dir)
    totals = scores.windowed_team_scores(game_events(spark, data_dir))
    return result_with_lines(totals, _team_window_line(), out)


def events_with_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event with the start and end of its one-minute window."""
    return scores.with_window(game_events(spark, data_dir))


# Field spec of the team score table: name -> (type, source column).
TEAM_SCORE_FIELDS = {
    "team": ("string", "team"),
    "total_score": ("long", "total_score"),
    "window_start": ("timestamp", "window_start"),
}


def team_scores_table_append(spark: SparkSession, data_dir: str, table: str | None = None,
                             location: str | None = None) -> DataFrame:
    """Append one-minute team totals, typed by the field spec, to a table (created if missing).

    Returns the rows this run appended.
    """
    table = table or fresh_table("team_scores")
    location = location or output_dir(spark, "team_scores_table", None)
    rows = project_fields(scores.windowed_team_scores(game_events(spark, data_dir)), TEAM_SCORE_FIELDS)
    rows = materialize(rows, output_dir(spark, "team_scores_appended", None))
    append_table(rows, table, location)
    return rows


def user_team_window_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals per (window, user, team): the shared input of spam checks."""
    return scores.user_team_window_totals(game_events(spark, data_dir))


def hourly_team_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute team totals rendered as team report lines (start in US Pacific time)."""
    totals = scores.windowed_team_scores(game_events(spark, data_dir))
    return totals.select(_team_window_line().alias("line"))


def user_score_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user totals rendered as 'user: NAME total_score:N'."""
    totals = scores.score_totals(game_events(spark, data_dir), "user_name")
    return totals.select(reports.user_score_line(F.col("user_name"), F.col("total_score")).alias("line"))


def multi_team_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users scoring for two or more teams within one window."""
    return scores.multi_team_users(game_events(spark, data_dir))


def late_arrival_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (window, team): rows on time, late but accepted, and too late to count."""
    return lateness.late_arrival_audit(game_events_with_arrival(spark, data_dir))


def late_score_corrections_job(spark: SparkSession, data_dir: str, table: str | None = None,
                               out_dir: str | None = None) -> DataFrame:
    """Team totals that the live leaderboard has wrong because rows came too late to count.

    The right totals are merged into ``table``, the folder of the team leaderboard that
    ``start_team_leaderboard_merge`` keeps.  Without one, the job first writes the leaderboard as
    the stream leaves it, to ``out_dir/leaderboard``.
    """
    out = output_dir(spark, "late-scores", out_dir)
    totals = materialize(lateness.live_and_full_totals(game_events_with_arrival(spark, data_dir)), f"{out}/totals")
    if table is None:
        table = f"{out}/leaderboard"
        live = totals.where("published").select("window_start", "team", F.col("live_total").alias("total_score"))
        write_update_log(live, 0, f"{table}/updates")
    wrong = totals.where("NOT published OR NOT live_total <=> full_total").drop("published")
    merge_rows(wrong.select("window_start", "team", F.col("full_total").alias("total_score")), table, ["window_start", "team"])
    return wrong


def arrival_delay_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late rows arrive: rows and share per delay bucket, for choosing delay and lateness."""
    return lateness.arrival_delay_mix(game_events_with_arrival(spark, data_dir))


def team_leaderboard_panes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled pane history of the team leaderboard, computed over the whole table."""
    panes = lateness.team_leaderboard_panes(game_events_with_arrival(spark, data_dir))
    return panes.drop("window_end")


def triggered_team_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled team leaderboard panes rendered as report lines."""
    panes = lateness.team_leaderboard_panes(game_events_with_arrival(spark, data_dir))
    line = reports.triggered_team_line(
        F.col("window_start"), F.col("window_end"), F.col("team"), F.col("fired_at"),
        F.col("timing"), F.col("total_score"),
    )
    return panes.select(line.alias("line"))


def windowed_user_join_batch(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Pairs of same-user events in the same 20-second window, live table against bounded batch.

    The joined row count is recorded as a job metric.
    """
    out = output_dir(spark, "windowed_user_join", out_dir)
    left = game_events(spark, data_dir)
    right = read_bounded_events(spark, table_path(data_dir, "bounded_events"))
    joined, obs = count_rows(joins.windowed_join(left, right), "joined_rows")
    joined.write.parquet(f"{out}/result")
    save_metrics(spark, obs.get, f"{out}/metrics")
    return spark.read.parquet(f"{out}/result")


WINDOW_START_SQL = "to_timestamp((epoch_ms(ts) // 60000) * 60)"

USER_SCORE_TOTALS_SQL = """
SELECT user_name, CAST(sum(score) AS BIGINT) AS total_score
FROM game_events GROUP BY user_name
"""

TEAM_SCORE_TOTALS_SQL = """
SELECT team, CAST(sum(score) AS BIGINT) AS total_score
FROM game_events GROUP BY team
"""

WINDOWED_TEAM_SCORES_SQL = f"""
SELECT {WINDOW_START_SQL} AS window_start, team, CAST(sum(score) AS BIGINT) AS total_score
FROM game_events GROUP BY ALL
"""

EVENTS_WITH_WINDOW_SQL = f"""
SELECT user_name, team, score, ts, {WINDOW_START_SQL} AS window_start,
       {WINDOW_START_SQL} + INTERVAL 1 MINUTE AS window_end
FROM game_events
"""

TEAM_SCORES_TABLE_SQL = f"""
SELECT team, CAST(sum(score) AS BIGINT) AS total_score, {WINDOW_START_SQL} AS window_start
FROM game_events GROUP BY ALL
"""

USER_TEAM_WINDOW_TOTALS_SQL = f"""
SELECT {WINDOW_START_SQL} AS window_start, user_name, team,
       CAST(sum(score) AS BIGINT) AS total_score
FROM game_events GROUP BY ALL
"""

GAME_EVENTS_INGEST_SQL = "SELECT user_name, team, score, ts, arrival_ts FROM game_events"

USER_SCORE_REPORT_LINES_SQL = """
SELECT 'user: ' || coalesce(user_name, 'null') || ' total_score:'
       || coalesce(CAST(CAST(sum(score) AS BIGINT) AS VARCHAR), 'null') AS line
FROM game_events GROUP BY user_name
"""

HOURLY_TEAM_REPORT_LINES_SQL = f"""
WITH t AS (
  SELECT {WINDOW_START_SQL} AS ws, team, CAST(sum(score) AS BIGINT) AS total
  FROM game_events GROUP BY ALL
)
SELECT '[' || strftime(ws AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%gZ') || '..'
       || strftime((ws + INTERVAL 1 MINUTE) AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%gZ')
       || ') : team: ' || coalesce(team, 'null')
       || ' total_score:' || coalesce(CAST(total AS VARCHAR), 'null')
       || ' window_start:' || strftime(ws AT TIME ZONE 'America/Los_Angeles', '%Y-%m-%d %H:%M:%S.%g')
       AS line
FROM t
"""

MULTI_TEAM_USERS_SQL = f"""
SELECT {WINDOW_START_SQL} AS window_start, user_name, count(DISTINCT team) AS teams,
       CAST(sum(score) AS BIGINT) AS total_score
FROM game_events WHERE user_name IS NOT NULL AND team IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT team) >= 2
"""

LATE_ARRIVAL_AUDIT_SQL = f"""
WITH b AS (
  SELECT {WINDOW_START_SQL} AS ws, team, arrival_ts FROM game_events
)
SELECT ws AS window_start, team,
  count(*) FILTER (WHERE arrival_ts < ws + INTERVAL 65 SECOND) AS on_time_rows,
  count(*) FILTER (WHERE arrival_ts >= ws + INTERVAL 65 SECOND
                   AND arrival_ts < ws + INTERVAL 1865 SECOND) AS late_rows,
  count(*) FILTER (WHERE arrival_ts >= ws + INTERVAL 1865 SECOND) AS dropped_rows
FROM b GROUP BY ALL
"""

LATE_SCORE_CORRECTIONS_SQL = f"""
WITH b AS (
  SELECT {WINDOW_START_SQL} AS ws, team, score, arrival_ts FROM game_events
), t AS (
  SELECT ws AS window_start, team,
    CAST(sum(score) FILTER (WHERE arrival_ts < ws + INTERVAL 1865 SECOND) AS BIGINT) AS live_total,
    CAST(sum(score) AS BIGINT) AS full_total,
    count(*) FILTER (WHERE arrival_ts < ws + INTERVAL 1865 SECOND) AS counted
  FROM b GROUP BY ALL
)
SELECT window_start, team, live_total, full_total FROM t
WHERE counted = 0 OR live_total IS DISTINCT FROM full_total
"""

WINDOWED_USER_JOIN_SQL = """
WITH l AS (SELECT to_timestamp((epoch_ms(ts) // 20000) * 20) AS ws, user_name, score FROM game_events),
     r AS (SELECT to_timestamp((epoch_ms(ts) // 20000) * 20) AS ws, user_name, score FROM bounded_events)
SELECT l.ws AS window_start, l.user_name, l.score AS left_score, r.score AS right_score
FROM l JOIN r ON l.ws = r.ws AND l.user_name = r.user_name
"""

# Panes: close = window end + 5 s, expiry = close + 30 min, early ticks of 10 s, late of 20 s.
TEAM_LEADERBOARD_PANES_SQL = f"""
WITH b AS (
  SELECT {WINDOW_START_SQL} AS ws, team, score, arrival_ts,
         {WINDOW_START_SQL} + INTERVAL 65 SECOND AS close_at,
         {WINDOW_START_SQL} + INTERVAL 1865 SECOND AS expire_at,
         to_timestamp(ceil(epoch_ms(arrival_ts) / 10000.0) * 10) AS early_tick,
         to_timestamp(ceil(epoch_ms(arrival_ts) / 20000.0) * 20) AS late_tick
  FROM game_events
), p AS (
  SELECT ws, team, score, arrival_ts < close_at AS before_close,
    CASE WHEN arrival_ts < close_at AND early_tick < close_at THEN 'EARLY'
         WHEN arrival_ts < close_at THEN 'ON_TIME' ELSE 'LATE' END AS timing,
    CASE WHEN arrival_ts < close_at AND early_tick < close_at THEN early_tick
         WHEN arrival_ts < close_at THEN close_at ELSE least(late_tick, expire_at) END AS fired_at
  FROM b WHERE arrival_ts < expire_at
), panes AS (
  SELECT ws, team, timing, fired_at, CAST(sum(score) AS BIGINT) AS pane_sum FROM p GROUP BY ALL
  UNION ALL
  SELECT DISTINCT ws, team, 'ON_TIME', ws + INTERVAL 65 SECOND, CAST(NULL AS BIGINT)
  FROM p WHERE before_close
), merged AS (
  SELECT ws, team, timing, fired_at, CAST(sum(pane_sum) AS BIGINT) AS pane_sum
  FROM panes GROUP BY ALL
)
SELECT ws AS window_start, team, timing, fired_at,
  CAST(sum(pane_sum) OVER (PARTITION BY ws, team ORDER BY fired_at,
       CASE timing WHEN 'EARLY' THEN 0 WHEN 'ON_TIME' THEN 1 ELSE 2 END
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS total_score
FROM merged
"""

TRIGGERED_TEAM_REPORT_LINES_SQL = f"""
WITH panes AS ({TEAM_LEADERBOARD_PANES_SQL})
SELECT '[' || strftime(window_start AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%gZ') || '..'
       || strftime((window_start + INTERVAL 1 MINUTE) AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%gZ')
       || ') : team: ' || coalesce(team, 'null')
       || ' processing_time: '
       || strftime(fired_at AT TIME ZONE 'America/Los_Angeles', '%Y-%m-%d %H:%M:%S.%g')
       || ' timing: ' || timing
       || ' total_score: ' || coalesce(CAST(total_score AS VARCHAR), 'null')
       || ' window_start: '
       || strftime(window_start AT TIME ZONE 'America/Los_Angeles', '%Y-%m-%d %H:%M:%S.%g')
       AS line
FROM panes
"""

ARRIVAL_DELAY_MIX_SQL = """
WITH d AS (SELECT epoch_ms(arrival_ts) - epoch_ms(ts) AS ms FROM game_events),
b AS (
  SELECT CASE WHEN ms < 5000 THEN '0-5s' WHEN ms < 30000 THEN '5-30s'
              WHEN ms < 55000 THEN '30-55s' WHEN ms < 1800000 THEN '55s-30m' ELSE '30m+' END AS bucket
  FROM d
)
SELECT bucket,
  CASE bucket WHEN '0-5s' THEN 0 WHEN '5-30s' THEN 5 WHEN '30-55s' THEN 30
              WHEN '55s-30m' THEN 55 ELSE 1800 END AS lower_s,
  count(*) AS rows, count(*) / sum(count(*)) OVER () AS share
FROM b GROUP BY bucket
"""
