"""Jobs on players and prizes over ``game_events``: sessions, rankings, merged names, clean copies."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from scoreflow.functions.time import duration_micros
from scoreflow.operators import custom, scores
from scoreflow.plans.common import fresh_table, materialize, output_dir, save_metrics
from scoreflow.plans.game import game_events, game_events_with_arrival
from scoreflow.sinks.tables import append_table

SESSION_GAP = "5 minutes"


def player_sessions(spark: SparkSession, data_dir: str, gap: str = SESSION_GAP) -> DataFrame:
    """Play sessions per user: runs of events that each come less than ``gap`` after the last.

    Events of one user in the same ``gap``-long slot of the clock always share a session.  They are
    added up first, so a very busy player reaches the ordered step with one row per slot.
    """
    width = duration_micros(gap)
    at = F.unix_micros("ts")
    slots = (
        game_events(spark, data_dir).where("user_name IS NOT NULL")
        .groupBy("user_name", (at - F.pmod(at, F.lit(width))).alias("slot"))
        .agg(F.min("ts").alias("first"), F.max("ts").alias("last"),
             F.count(F.lit(1)).alias("events"), F.sum(F.col("score").cast("long")).alias("score"))
    )
    in_order = Window.partitionBy("user_name").orderBy("slot")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    return (
        slots.withColumn("starts", F.when(pause < width, 0).otherwise(1))
        .withColumn("session", F.sum("starts").over(in_order))
        .groupBy("user_name", "session")
        .agg(F.min("first").alias("session_start"), F.max("last").alias("session_end"),
             F.sum("events").alias("events"), F.sum("score").alias("total_score"))
        .drop("session")
    )


def team_prize_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of each team in every one-minute window by its total, late rows included.

    Teams with equal totals share a place.  Only totals are ranked: one row per team and window.
    """
    totals = scores.windowed_team_scores(game_events(spark, data_dir).where("team IS NOT NULL"))
    best_first = Window.partitionBy("window_start").orderBy(F.desc("total_score"))
    return totals.where("total_score IS NOT NULL").withColumn(
        "place", F.rank().over(best_first).cast("long")
    )


def unified_names(names: pd.Series) -> pd.Series:
    """Names without outer blanks, case-folded and in Unicode form NFC; null stays null."""
    return names.map(lambda n: unicodedata.normalize("NFC", n.strip(" ").casefold()), na_action="ignore")


def merged_player_totals(spark: SparkSession, data_dir: str, unify=unified_names) -> DataFrame:
    """All-time totals per player after ``unify`` maps the spellings of a name to one.

    ``unify`` takes and returns a pandas Series of names.  It sees each spelling once.
    """
    spellings = scores.score_totals(game_events(spark, data_dir), "user_name")
    return custom.map_rows(spellings, unify, "string", "user_name", "player").groupBy("player").agg(
        F.count("user_name").alias("spellings"), F.sum("total_score").alias("total_score")
    )


def redelivered_events_cleanup_job(spark: SparkSession, data_dir: str, table: str | None = None,
                                   out_dir: str | None = None) -> DataFrame:
    """Load every event once into a warehouse table, with the number of times it was delivered.

    Rows equal in all columns are deliveries of one event.  Writes the number of dropped copies as
    a metric and returns the events that this run loaded.
    """
    out = output_dir(spark, "redelivered_events", out_dir)
    events = game_events_with_arrival(spark, data_dir)
    copies = Observation("copies")
    once = events.groupBy(*events.columns).agg(F.count(F.lit(1)).alias("deliveries")).observe(
        copies, F.coalesce(F.sum(F.col("deliveries") - 1), F.lit(0)).alias("dropped_copies")
    )
    loaded = materialize(once, f"{out}/events")
    append_table(loaded, table or fresh_table("events_once"), f"{out}/table")
    save_metrics(spark, copies.get, f"{out}/metrics")
    return loaded


def player_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many players of each first hour come back in the hours after it.

    The events shrink to one row per player and hour before anything else is grouped.
    """
    hour = F.floor(F.unix_seconds("ts") / F.lit(3600)).alias("hour")
    hours = game_events(spark, data_dir).where("user_name IS NOT NULL").select("user_name", hour).distinct()
    first = F.min("hour").over(Window.partitionBy("user_name"))
    active = hours.withColumn("cohort", first).groupBy("cohort", (F.col("hour") - F.col("cohort")).alias("hours_later")).agg(F.count(F.lit(1)).alias("active_players"))
    # All players of a cohort are active in its first hour.
    players = F.max("active_players").over(Window.partitionBy("cohort"))
    return active.withColumn("cohort_players", players).select(
        F.timestamp_seconds(F.col("cohort") * 3600).alias("cohort_hour"), "hours_later", "cohort_players", "active_players",
        (F.col("active_players") / F.col("cohort_players")).alias("retention"),
    )


PLAYER_SESSIONS_SQL = """
WITH e AS (
  SELECT user_name, ts, score, CASE WHEN ts < lag(ts) OVER u + INTERVAL 5 MINUTE THEN 0 ELSE 1 END AS starts
  FROM game_events WHERE user_name IS NOT NULL WINDOW u AS (PARTITION BY user_name ORDER BY ts)
), s AS (
  SELECT *, sum(starts) OVER (PARTITION BY user_name ORDER BY ts) AS session FROM e
)
SELECT user_name, min(ts) AS session_start, max(ts) AS session_end, count(*) AS events,
       CAST(sum(score) AS BIGINT) AS total_score
FROM s GROUP BY user_name, session
"""

TEAM_PRIZE_RANKING_SQL = """
WITH t AS (
  SELECT to_timestamp((epoch_ms(ts) // 60000) * 60) AS window_start, team,
         CAST(sum(score) AS BIGINT) AS total_score
  FROM game_events WHERE team IS NOT NULL GROUP BY ALL HAVING sum(score) IS NOT NULL
)
SELECT *, rank() OVER (PARTITION BY window_start ORDER BY total_score DESC) AS place FROM t
"""

REDELIVERED_EVENTS_SQL = """
SELECT user_name, team, score, ts, arrival_ts, count(*) AS deliveries FROM game_events GROUP BY ALL
"""

PLAYER_RETENTION_SQL = """
WITH h AS (SELECT DISTINCT user_name, epoch_ms(ts) // 3600000 AS hour FROM game_events WHERE user_name IS NOT NULL),
     c AS (SELECT user_name, hour, min(hour) OVER (PARTITION BY user_name) AS cohort FROM h),
     s AS (SELECT cohort, hour - cohort AS later, count(*) AS active FROM c GROUP BY ALL)
SELECT to_timestamp(cohort * 3600) AS cohort_hour, later AS hours_later,
       max(active) OVER (PARTITION BY cohort ORDER BY later ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS cohort_players,
       active AS active_players,
       active / max(active) OVER (PARTITION BY cohort ORDER BY later ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS retention
FROM s
"""
