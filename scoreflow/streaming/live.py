"""The live leaderboard as one program, and joins of two live streams.

The leaderboard writes two reports as text lines while events stream in: the labelled panes of every
team window, and the running total of every user.  A user's pane opens with the first row outside
the user's earlier panes and fires ``USER_PANE`` after that row arrived.

Users are spread over ``USER_BUCKETS`` keys, whose state holds per user when the open pane fires, and
the total so far.  A micro-batch makes one call per bucket, which cuts all its rows into panes at once.
Rows come in the order of their arrival, so they need no state of their own.  File sinks with commit logs write the lines, so
a restart neither loses nor repeats any.

State is closed by a watermark that follows arrival times.  It stands still while nothing arrives.
``with_clock`` adds ticks of the wall clock to a stream, so that the last windows and panes of an idle
stream close as well.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery
from pyspark.sql.streaming.stateful_processor import ExpiredTimerInfo, TimerValues

from scoreflow.functions import reports
from scoreflow.functions.time import by_arrival, closes_by_watermark, duration_micros, plus, tumbling_window
from scoreflow.operators.lateness import TEAM_WINDOW, counted_rows
from scoreflow.sinks.text import write_lines_stream
from scoreflow.streaming.panes import nullable, rocksdb_state, team_leaderboard_panes_stream

USER_PANE = "10 seconds"
USER_BUCKETS = 64
BROADCAST_SCORES = 500_000  # a smaller side of a join is sent to all tasks, so the other one stays in place
TEAM_REPORT, USER_REPORT = "triggered_team_score", "triggered_user_score"


def with_clock(events: DataFrame, behind: str = "30 seconds") -> DataFrame:
    """``events`` with one tick a second, which moves the watermark on while nothing arrives.

    ``behind`` is the longest time that a row may take from its arrival to this stream.  Ticks never
    reach a result.
    """
    ticks = events.sparkSession.readStream.format("rate").option("rowsPerSecond", 1).option("numPartitions", 1).load()
    at = plus(F.col("timestamp"), behind, back=True)
    ticks = ticks.select(at.alias("ts"), at.alias("arrival_ts"), F.lit(True).alias("_tick"))
    return events.withColumn("_tick", F.lit(False)).unionByName(ticks, allowMissingColumns=True)


class UserPanes(StatefulProcessor):
    """Per bucket of users: when each user's open pane fires, and the total so far."""

    def __init__(self, length_ms: int):
        self.length = length_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        # User, firing time of the open pane and total so far, as JSON.
        self.users = handle.getValueState("users", "j string")

    def _load(self) -> dict:
        held = json.loads(self.users.get()[0]) if self.users.exists() else []
        return {user: (fires, total) for user, fires, total in held}

    def _keep(self, users: dict) -> None:
        self.users.update((json.dumps([[user, *state] for user, state in users.items()]),))
        if waiting := [fires for fires, _ in users.values() if fires is not None]:
            self.handle.registerTimer(min(waiting))

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: TimerValues) -> Iterator[pd.DataFrame]:
        users, watermark, new = self._load(), timerValues.getCurrentWatermarkInMs(), pd.concat(list(rows), ignore_index=True)
        number, names = pd.factorize(new["user_name"], use_na_sentinel=False)
        at = new["at"].to_numpy(np.int64)
        order = np.lexsort((at, number))
        number, at = number[order], at[order]
        # Users one after another on one line of time: a pane that opens at a row ends before row ``after``.
        place = number * (at.max() - at.min() + self.length + 1) + at - at.min()
        after = np.searchsorted(place, place + self.length).tolist()
        scores, scored = (np.concatenate([[0], np.cumsum(new[name].to_numpy(np.int64)[order])]) for name in ("score", "scored"))
        starts = np.searchsorted(number, np.arange(len(names) + 1)).tolist()
        owner, fired, total, known = [], [], [], []
        for name, start, end in zip(names, starts, starts[1:]):
            name = None if pd.isna(name) else name
            fires, before = users.get(name, (None, None))
            row = start if fires is None else start + int(np.searchsorted(at[start:end], fires))
            panes = [] if fires is None else [(fires, row)]
            while row < end:
                fires, row = int(at[row]) + self.length, after[row]
                panes.append((fires, row))
            ends = np.array([row for _, row in panes])
            sums = scores[ends] - scores[start] + (before or 0)
            has = (scored[ends] > scored[start]) | (before is not None)
            # All rows up to the watermark are here.
            done = len(panes) - (fires > watermark)
            owner += [name] * done
            fired += [fires for fires, _ in panes[:done]]
            total.append(sums[:done])
            known.append(has[:done])
            users[name] = (fires if fires > watermark else None, int(sums[-1]) if has[-1] else None)
        self._keep(users)
        yield self._panes(owner, fired, np.concatenate(total), np.concatenate(known))

    def handleExpiredTimer(self, key: tuple, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo) -> Iterator[pd.DataFrame]:
        users, watermark = self._load(), timerValues.getCurrentWatermarkInMs()
        due = [(user, *state) for user, state in users.items() if state[0] is not None and state[0] <= watermark]
        if due:  # else later rows have fired the panes
            names, fired, totals = zip(*due)
            self._keep(users | {user: (None, total) for user, _, total in due})
            yield self._panes(names, fired, np.array([t or 0 for t in totals], np.int64), np.array([t is not None for t in totals]))

    @staticmethod
    def _panes(names: Sequence, fired: Sequence, total: np.ndarray, known: np.ndarray) -> pd.DataFrame:
        return pd.DataFrame({
            "user_name": pd.Series(names, dtype=object), "fired": np.array(fired, np.int64), "total_score": nullable(total, known)
        })

    def close(self) -> None:
        pass


def user_panes_stream(events: DataFrame, after: str = USER_PANE) -> DataFrame:
    """(user_name, fired_at, total_score) of every user pane, once it fires.  Append mode.

    No row is too late.  The total is that of the user's scores in this and all earlier panes.  Needs
    the RocksDB state store (``rocksdb_state``).
    """
    # One millisecond behind, as more rows of the latest arrival time may follow.
    rows = by_arrival(events, "1 millisecond").select(
        F.pmod(F.xxhash64("user_name"), F.lit(USER_BUCKETS)).alias("bucket"), "user_name", F.unix_millis("arrival_ts").alias("at"),
        F.coalesce(F.col("score").cast("long"), F.lit(0)).alias("score"), F.col("score").isNotNull().cast("long").alias("scored"),
    )
    panes = rows.groupBy("bucket").transformWithStateInPandas(
        UserPanes(duration_micros(after) // 1000), "user_name string, fired long, total_score long", "Append", "EventTime"
    )
    return panes.select("user_name", F.timestamp_millis("fired").alias("fired_at"), "total_score")


def start_live_leaderboard(events: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> list[StreamingQuery]:
    """Write both reports as text lines to folders of their names under ``out``, as panes fire."""
    start = F.col("window_start")
    team = reports.triggered_team_line(start, plus(start, TEAM_WINDOW), F.col("team"), F.col("fired_at"), F.col("timing"), F.col("total_score"))
    user = reports.triggered_user_line(F.col("user_name"), F.col("fired_at"), F.col("total_score"))
    with rocksdb_state(events.sparkSession):
        return [
            write_lines_stream(panes, line, f"{out}/{report}", f"{checkpoint}/{report}", trigger=trigger)
            for report, panes, line in ((TEAM_REPORT, team_leaderboard_panes_stream(events), team), (USER_REPORT, user_panes_stream(events), user))
        ]


def start_live_join(
    left: DataFrame, right: DataFrame, out: str, metrics_out: str, checkpoint: str,
    size: str = "20 seconds", delay: str = "5 seconds", trigger: dict | None = None,
) -> StreamingQuery:
    """Pair the events of two live streams per user and window, once the window has closed.

    A row counts if it arrives before the end of its window + ``delay``.  A window closes when both
    streams have passed that time, so neither has to be read as fast as the other.  State holds how
    often a user made each score, not the rows, and is dropped when the window closes.  The pairs and
    their number go to folders by batch, which a repeated batch replaces.
    """

    def side(events: DataFrame, name: str) -> DataFrame:
        counted = by_arrival(events, delay).transform(lambda d: counted_rows(d, size, delay))
        return counted.select(tumbling_window("ts", size).alias("window"), "user_name", "score", F.lit(name).alias("side"))

    rows = side(left, "left").unionByName(side(right, "right"))
    rows = rows.select(closes_by_watermark(F.col("window"), "window"), "user_name", "score", "side")
    scores = rows.groupBy("window", "user_name", "side", "score").count()
    # Without the grouping key itself, Spark finds the persisted batch for both sides of the join.
    scores = scores.select(F.col("window.start").alias("window_start"), "user_name", "side", "score", "count")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        observed, batch = Observation("joined_rows"), batch.persist()
        try:
            sides = [
                batch.where(F.col("side") == name).select("window_start", "user_name", F.col("score").alias(f"{name}_score"), F.col("count").alias(f"_{name}"))
                for name in ("left", "right")
            ]
            # Rows without a name have no pair.
            sizes = batch.where("user_name IS NOT NULL").agg(*(F.count_if(F.col("side") == name) for name in ("left", "right"))).first()
            if min(sizes) <= BROADCAST_SCORES:
                smaller = sizes.index(min(sizes))
                sides[smaller] = F.broadcast(sides[smaller].where("user_name IS NOT NULL"))
            pairs = sides[0].join(sides[1], ["window_start", "user_name"])
            for name in ("left", "right"):
                pairs = pairs.withColumn(f"_{name}", F.explode(F.sequence(F.lit(1), F.col(f"_{name}"))))
            pairs = pairs.drop("_left", "_right").observe(observed, F.count(F.lit(1)).alias("joined_rows"))
            pairs.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")
        finally:
            batch.unpersist()
        batch.sparkSession.createDataFrame([{"batch_id": batch_id, **observed.get}]).write.mode("overwrite").json(f"{metrics_out}/batch_id={batch_id}")

    writer = scores.writeStream.option("checkpointLocation", checkpoint).outputMode("append").foreachBatch(per_batch)
    return (writer.trigger(**trigger) if trigger else writer).start()
