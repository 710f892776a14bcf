"""Streaming game-score, join, ingest and topic jobs.

Each ``*_stream`` function turns a streaming DataFrame into the job's streaming result; each
``start_*`` function attaches the sink, checkpoint and trigger and starts the query.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scoreflow.functions.time import by_arrival, closes_by_watermark, duration_micros, plus, tumbling_window
from scoreflow.operators import aggregates, custom, joins, spam
from scoreflow.operators.lateness import counted_rows, late_arrival_audit
from scoreflow.sinks.tables import COMPACT_EVERY, compact, read_upserted, update_log_sink, upsert_sink, write_update_log
from scoreflow.sources.topics import decode_records

SCORE_WINDOW = "1 minute"
CLOSE_DELAY = "5 seconds"
ALLOWED_LATENESS = "30 minutes"
UPDATE_EVERY = "10 seconds"
JOIN_WINDOW = "20 seconds"
ACTIVE_SPAN = "5 minutes"
ACTIVE_EVERY = "1 minute"


def _lag(*durations: str) -> str:
    """A watermark delay equal to the sum of ``durations``."""
    return f"{sum(duration_micros(d) for d in durations) // 1000} milliseconds"


def _writer(df: DataFrame, checkpoint: str, output_mode: str, trigger: dict | None):
    w = df.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
    return w.trigger(**trigger) if trigger else w


def _window_totals(
    events: DataFrame, keys: Sequence[str], size: str, delay: str, lateness: str | None = None
) -> DataFrame:
    """Totals per (window, *keys) of the rows that arrived before window end + delay (+ lateness).

    The watermark follows ``arrival_ts``, so an event dated ahead of its arrival closes no other
    window early.  Rows come in the order of their arrival, hence none that counts is ever late.
    """
    window = closes_by_watermark(tumbling_window("ts", size), "window")
    return (
        by_arrival(events, _lag(delay, *([lateness] if lateness else [])))
        .transform(lambda d: counted_rows(d, size, delay, lateness))
        .select(window, *keys, "score")
        .groupBy("window", *keys)
        .agg(F.sum(F.col("score").cast("long")).alias("total_score"))
        .select(F.col("window.start").alias("window_start"), *keys, "total_score")
    )


# ---- leaderboards ----------------------------------------------------------------------------

def user_leaderboard_stream(events: DataFrame) -> DataFrame:
    """All-time running total per user; no row is ever dropped.  Run in update mode.

    State holds one row per user ever seen (no event-time bound exists for all-time totals).
    """
    return events.groupBy("user_name").agg(F.sum(F.col("score").cast("long")).alias("total_score"))


def team_leaderboard_stream(
    events: DataFrame,
    size: str = SCORE_WINDOW,
    delay: str = CLOSE_DELAY,
    lateness: str = ALLOWED_LATENESS,
) -> DataFrame:
    """Cumulative window totals per team, corrected by late rows until the lateness expires.

    A row counts iff arrival_ts < window end + delay + lateness.  A window's state is dropped once
    it can receive no counted row.  Run in update mode.
    """
    return _window_totals(events, ["team"], size, delay, lateness)


def final_window_totals_stream(
    events: DataFrame,
    keys: Sequence[str],
    size: str = SCORE_WINDOW,
    delay: str = CLOSE_DELAY,
) -> DataFrame:
    """One final total per (window, *keys), emitted once the window closes.  Append mode.

    A row counts iff arrival_ts < window end + delay.
    """
    return _window_totals(events, keys, size, delay)


def start_user_leaderboard(
    events: DataFrame, out: str, checkpoint: str, every: str = UPDATE_EVERY,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Emit changed user totals every ``every`` of processing time into an update log."""
    return update_log_sink(
        user_leaderboard_stream(events), out, checkpoint, "update",
        trigger or {"processingTime": every},
    )


def start_team_leaderboard(
    events: DataFrame, out: str, checkpoint: str, trigger: dict | None = None, **params
) -> StreamingQuery:
    """Emit updated window totals into an update log, one folder per micro-batch."""
    return update_log_sink(team_leaderboard_stream(events, **params), out, checkpoint, "update", trigger)


def start_final_window_totals(
    events: DataFrame, keys: Sequence[str], out: str, checkpoint: str,
    trigger: dict | None = None, **params,
) -> StreamingQuery:
    """Append each closed window's totals once to Parquet files (exactly-once file sink)."""
    df = final_window_totals_stream(events, keys, **params)
    return _writer(df, checkpoint, "append", trigger).format("parquet").option("path", out).start()


def start_player_profiles(
    events: DataFrame, out: str, checkpoint: str, trigger: dict | None = None, agg: custom.Aggregator | None = None
) -> StreamingQuery:
    """Keep a caller-written aggregate of each player's scores; changed ones go to an update log."""
    profiles = custom.combine_stream(events, ["user_name"], "score", agg or custom.ScoreProfile(), "profile")
    return update_log_sink(profiles.where("profile IS NOT NULL").select("user_name", "profile.*"), out, checkpoint, "update", trigger)


# ---- upsert tables ---------------------------------------------------------------------------

def start_team_leaderboard_merge(
    events: DataFrame, table_path: str, checkpoint: str, trigger: dict | None = None,
    compact_every: int = COMPACT_EVERY, **params,
) -> StreamingQuery:
    """Keep a table of current team window totals; read it with ``read_upserted``."""
    return upsert_sink(team_leaderboard_stream(events, **params), table_path,
                       ["window_start", "team"], checkpoint, trigger, compact_every)


def start_user_leaderboard_merge(
    events: DataFrame, table_path: str, checkpoint: str, trigger: dict | None = None,
    compact_every: int = COMPACT_EVERY,
) -> StreamingQuery:
    """Keep a table of current all-time user totals; read it with ``read_upserted``."""
    return upsert_sink(user_leaderboard_stream(events), table_path, ["user_name"], checkpoint,
                       trigger, compact_every)


# ---- spam filter -----------------------------------------------------------------------------

def start_clean_team_scores(
    events: DataFrame,
    out: str,
    metrics_out: str,
    checkpoint: str,
    rule: str = "documented",
    size: str = SCORE_WINDOW,
    delay: str = CLOSE_DELAY,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Spam-filtered team totals, one final result per closed window.

    Final (window, user, team) totals come from the stream in append mode; every closed
    window's rows arrive in one micro-batch, so each batch runs the batch spam filter on them
    and writes its result and its flagged-user count to folders named by batch id (a retried
    batch overwrites its own folder).
    """
    uwt = final_window_totals_stream(events, ["user_name", "team"], size, delay)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        obs = Observation("flagged")
        # Window stats and the rows they join back to both read the batch: run it once.
        batch = batch.persist()
        try:
            clean = spam.team_totals(spam.remove_flagged(batch, rule, flagged_metric=obs))
            clean.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")
        finally:
            batch.unpersist()
        batch.sparkSession.createDataFrame([{"batch_id": batch_id, **obs.get}]).write.mode(
            "overwrite"
        ).json(f"{metrics_out}/batch_id={batch_id}")

    return _writer(uwt, checkpoint, "append", trigger).foreachBatch(per_batch).start()


def start_live_clean_leaderboard(
    events: DataFrame, out: str, checkpoint: str, trigger: dict | None = None, rule: str = "documented",
    size: str = SCORE_WINDOW, delay: str = CLOSE_DELAY, lateness: str = ALLOWED_LATENESS, compact_every: int = COMPACT_EVERY,
) -> StreamingQuery:
    """Spam-filtered team totals that late rows keep revising; read them with ``read_clean_leaderboard``.

    ``out/parts`` holds the current total of every window, user and team.  A late row can flag or
    clear a user and so change any team of its window.  Each micro-batch therefore judges all users
    of the windows it touched anew, and publishes all their teams to ``out/teams``.  Both tables hold
    absolute values, so a batch that is run again changes nothing.
    """
    parts, keys = f"{out}/parts", ["window_start", "user_name", "team"]

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write_update_log(batch, batch_id, f"{parts}/updates")
        touched = spark.read.parquet(f"{parts}/updates/batch_id={batch_id}").select("window_start").distinct()
        oldest, newest = touched.agg(*(F.unix_micros(f("window_start")) for f in (F.min, F.max))).first()
        # The bounds reach the scan, so files of older windows are skipped.
        within = F.col("window_start").between(*(F.timestamp_micros(F.lit(t).cast("long")) for t in (oldest, newest)))
        current = read_upserted(spark, parts, keys).where(within).join(touched, "window_start", "left_semi")
        write_update_log(spam.revised_team_totals(current, rule), batch_id, f"{out}/teams/updates")
        if (batch_id + 1) % compact_every == 0:
            compact(spark, parts, keys)
            compact(spark, f"{out}/teams", ["window_start", "team"])

    totals = _window_totals(events, ["user_name", "team"], size, delay, lateness)
    return _writer(totals, checkpoint, "update", trigger).foreachBatch(per_batch).start()


def read_clean_leaderboard(spark: SparkSession, out: str) -> DataFrame:
    """(window_start, team, total_score) of all teams with somebody left, as of now."""
    return read_upserted(spark, f"{out}/teams", ["window_start", "team"]).where("present").drop("present")


# ---- active players --------------------------------------------------------------------------

def start_active_players(
    events: DataFrame, out: str, checkpoint: str, trigger: dict | None = None,
    span: str = ACTIVE_SPAN, every: str = ACTIVE_EVERY, delay: str = CLOSE_DELAY,
) -> StreamingQuery:
    """Different players of the last ``span``, counted once per ``every`` when the window closes.

    A row counts in each of its windows that it reaches before window end + delay.  The state holds
    one row per open window and player, so no window's names ever gather in one place.  A closed
    window's players come in one micro-batch, which counts them and writes its own folder
    ``out/batch_id=N``.
    """
    rows = by_arrival(events, _lag(delay)).select("user_name", "arrival_ts", F.window("ts", span, every).alias("w"))
    rows = rows.where(F.col("arrival_ts") < plus(F.col("w.end"), delay))
    players = rows.select(closes_by_watermark(F.col("w"), "window"), "user_name").groupBy("window", "user_name").agg(F.count(F.lit(1)).alias("actions"))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        # Rows without a name are left out only here, as they tell the time like all others.
        counted = batch.where("user_name IS NOT NULL").groupBy("window").agg(F.count(F.lit(1)).alias("active_players"))
        counted = counted.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "active_players")
        write_update_log(counted, batch_id, out)

    return _writer(players, checkpoint, "append", trigger).foreachBatch(per_batch).start()


# ---- joins -----------------------------------------------------------------------------------

def windowed_user_join_stream(
    events: DataFrame, bounded: DataFrame, size: str = JOIN_WINDOW, delay: str = CLOSE_DELAY
) -> DataFrame:
    """Stream-static join per user and window; stream rows later than window end + delay drop.

    The static side is re-read by each micro-batch; the join keeps no state.
    """
    counted = counted_rows(events, size, delay)
    return joins.windowed_join(counted, bounded, size)


def start_windowed_user_join(
    events: DataFrame, bounded: DataFrame, out: str, metrics_out: str, checkpoint: str,
    trigger: dict | None = None, **params,
) -> StreamingQuery:
    """Append joined pairs per micro-batch (idempotent folders) and their count as a metric."""
    joined = windowed_user_join_stream(events, bounded, **params)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        obs = Observation("joined_rows")
        batch.observe(obs, F.count(F.lit(1)).alias("joined_rows")).write.mode("overwrite").parquet(
            f"{out}/batch_id={batch_id}"
        )
        batch.sparkSession.createDataFrame([{"batch_id": batch_id, **obs.get}]).write.mode(
            "overwrite"
        ).json(f"{metrics_out}/batch_id={batch_id}")

    return _writer(joined, checkpoint, "append", trigger).foreachBatch(per_batch).start()


# ---- late-arrival audit ----------------------------------------------------------------------

def start_late_arrival_audit(
    events: DataFrame, out: str, checkpoint: str, trigger: dict | None = None, **params
) -> StreamingQuery:
    """Count on-time, late and too-late rows per (window, team) as they arrive.

    The counts add up across micro-batches, so the job keeps no state: each micro-batch writes
    its own partial counts to ``out/batch_id=N`` (overwritten on a retry) and
    ``late_arrival_audit_report`` sums them.  No watermark is involved, so rows too late for any
    leaderboard are still counted.
    """

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        late_arrival_audit(batch, **params).write.mode("overwrite").parquet(
            f"{out}/batch_id={batch_id}"
        )

    return _writer(events, checkpoint, "append", trigger).foreachBatch(per_batch).start()


def late_arrival_audit_report(spark: SparkSession, out: str) -> DataFrame:
    """The audit so far: partial counts of every micro-batch summed per (window, team)."""
    parts = spark.read.parquet(out)
    return parts.groupBy("window_start", "team").agg(
        *[F.sum(c).alias(c) for c in ("on_time_rows", "late_rows", "dropped_rows")]
    )


# ---- ingest ----------------------------------------------------------------------------------

def start_event_ingest(
    spark: SparkSession, events: DataFrame, table: str, location: str, checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append every micro-batch of events to a Parquet table, exactly once across restarts.

    The table is created when missing.  The file sink's commit log records which batches were
    written, and the source's offset log which files each batch read.
    """
    if not spark.catalog.tableExists(table):
        spark.sql(
            f"CREATE TABLE {table} (user_name STRING, team STRING, score INT, ts TIMESTAMP, "
            f"arrival_ts TIMESTAMP) USING parquet LOCATION '{location}'"
        )
    return _writer(events, checkpoint, "append", trigger).toTable(table)


# ---- topics ----------------------------------------------------------------------------------

def topic_word_count_stream(records: DataFrame) -> DataFrame:
    """Running letter-word counts over decoded message bodies.  Run in update mode."""
    return aggregates.word_count(decode_records(records), "value")


def start_topic_word_count(
    records: DataFrame, out: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    return update_log_sink(topic_word_count_stream(records), out, checkpoint, "update", trigger)


def topic_file_join_stream(records: DataFrame, right_pairs: DataFrame) -> DataFrame:
    """Pair bodies from a topic stream joined with static parsed pairs (stateless)."""
    left = joins.parsed_pairs(decode_records(records), "value")
    return joins.join_pairs(left, right_pairs)


def start_topic_file_join(
    records: DataFrame, right_pairs: DataFrame, out: str, checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    joined = topic_file_join_stream(records, right_pairs)
    return _writer(joined, checkpoint, "append", trigger).format("parquet").option("path", out).start()


def newest_messages_stream(records: DataFrame) -> DataFrame:
    """The newest message of every topic and key so far, also one without a body.  Update mode.

    The latest timestamp wins, then the greatest partition and offset, so an older message that is
    read later changes nothing.
    """
    newest = F.max(F.struct("timestamp", "partition", "offset", "value")).alias("newest")
    messages = records.where("key IS NOT NULL").groupBy("topic", "key").agg(newest)
    return messages.select("topic", "key", "newest.value", F.col("newest.timestamp").alias("updated_at"))


def start_topic_table_sync(
    records: DataFrame, table_path: str, checkpoint: str, trigger: dict | None = None, compact_every: int = COMPACT_EVERY
) -> StreamingQuery:
    """Keep a table of the newest message per topic and key; read it with ``read_synced_topics``."""
    return upsert_sink(newest_messages_stream(records), table_path, ["topic", "key"], checkpoint, trigger, compact_every)


def read_synced_topics(spark: SparkSession, table_path: str) -> DataFrame:
    """(topic, key, value, updated_at) of all keys whose newest message has a body; the others are deleted."""
    return read_upserted(spark, table_path, ["topic", "key"]).where("value IS NOT NULL")
