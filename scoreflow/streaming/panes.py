"""Labelled leaderboard panes over a stream (EARLY, ON_TIME, LATE with firing times).

Each row's pane (timing and fired_at) is a column expression of its window and arrival time
(``scoreflow.operators.lateness.assign_panes``).  The job then runs in two chained stateful
stages:

1. Pane sums.  A built-in streaming aggregation by (window, team, timing, fired_at) in append
   mode emits each pane's sum exactly once, when it is complete.  Every row before close also
   stands for its window's ON_TIME pane (with no score), so that pane always exists.  The
   watermark follows ``arrival_ts``, and a pane fires no earlier than the rows that form it
   arrive.  As rows come in the order of their arrival, a pane is emitted only once every row that
   belongs to it has been counted, whatever the cadences.  The aggregation combines rows map-side, so a busy team costs a hash-table
   update per row, never Python.
2. Running totals.  ``transformWithStateInPandas`` receives only the completed panes (a few
   per window and team), adds their sums in firing order to the running totals kept in state,
   and emits each pane with its running total.  Windows and teams are spread over ``BUCKETS``
   keys, each of which holds the totals of its open windows.  A micro-batch so makes one call per
   bucket, which adds up all its panes at once, however many windows they belong to.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from scoreflow.functions.time import by_arrival, closes_by_watermark, duration_micros
from scoreflow.operators.lateness import (
    ALLOWED_LATENESS,
    CLOSE_DELAY,
    EARLY_EVERY,
    LATE_EVERY,
    TEAM_WINDOW,
    TIMING_ORDER,
    assign_panes,
)

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def pane_sums_stream(
    events: DataFrame,
    size: str = TEAM_WINDOW,
    delay: str = CLOSE_DELAY,
    lateness: str = ALLOWED_LATENESS,
    early: str = EARLY_EVERY,
    late: str = LATE_EVERY,
) -> DataFrame:
    """(window_start, team, timing, fired_at, pane_sum), each pane once when complete."""
    # One millisecond behind, so that a row arriving at the very time its pane fires still counts.
    events = by_arrival(events, "1 millisecond")
    panes = assign_panes(events, size, delay, lateness, early, late)
    own = F.struct(F.col("timing").alias("timing"), F.col("fired_at").alias("fired_at"),
                   F.col("score").cast("long").alias("score"))
    on_time = F.struct(F.lit("ON_TIME").alias("timing"), F.col("close_at").alias("fired_at"),
                       F.lit(None).cast("long").alias("score"))
    tagged = panes.select(
        "window_start", "team",
        F.explode(
            F.when(F.col("timing") == "EARLY", F.array(own, on_time)).otherwise(F.array(own))
        ).alias("p"),
    ).select("window_start", "team", "p.timing",
             closes_by_watermark(F.col("p.fired_at"), "fired_at"), "p.score")
    return tagged.groupBy("window_start", "team", "timing", "fired_at").agg(
        F.sum("score").alias("pane_sum")
    )


BUCKETS = 64
TIMINGS = sorted(TIMING_ORDER, key=TIMING_ORDER.get)


def nullable(values: np.ndarray, known: np.ndarray) -> pd.arrays.IntegerArray:
    """64-bit integers that are null where not ``known``."""
    return pd.arrays.IntegerArray(values.astype(np.int64), ~known)


class RunningPaneTotals(StatefulProcessor):
    """Per bucket of windows and teams: add completed pane sums in firing order to running totals."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        # Team, window, expiry, total and whether it has a score, of every open window, as JSON.
        self.totals = handle.getValueState("totals", StructType([StructField("j", StringType())]))

    def _keep(self, held: list, watermark: int) -> None:
        """Keep the windows that can still get panes, with one timer for the last of them to expire."""
        held = [h for h in held if h[2] > watermark]
        if held:
            self.totals.update((json.dumps(held),))
            self.handle.registerTimer(max(h[2] for h in held))
        elif self.totals.exists():
            self.totals.clear()

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        held = json.loads(self.totals.get()[0]) if self.totals.exists() else []
        new = pd.concat(list(rows), ignore_index=True)
        # The totals so far stand before all panes of their window.
        team = pd.Series([h[0] for h in held] + new["team"].tolist(), dtype=object)
        window, expires, fired, timing, total, scored = (
            np.concatenate([np.array(old, np.int64), new[name].to_numpy(np.int64)])
            for name, old in (
                ("window", [h[1] for h in held]), ("expires", [h[2] for h in held]), ("fired", [0] * len(held)),
                ("timing", [0] * len(held)), ("pane_sum", [h[3] for h in held]), ("scored", [h[4] for h in held]),
            )
        )
        number = pd.factorize(team, use_na_sentinel=False)[0]
        order = np.lexsort((fired, timing, window, number))
        first = np.flatnonzero(np.diff(number[order], prepend=-1) | np.diff(window[order], prepend=window[order[0]] - 1))
        sizes = np.diff(first, append=len(order))
        running = []
        for values in (total[order], scored[order]):
            sums = np.cumsum(values)
            running.append(sums - np.repeat(sums[first] - values[first], sizes))
        total, scored = running[0], running[1] > 0
        last = order[first + sizes - 1]
        ends = first + sizes - 1
        self._keep(
            [[None if pd.isna(t) else t, *rest] for t, *rest in zip(
                team[last], window[last].tolist(), expires[last].tolist(), total[ends].tolist(), scored[ends].astype(int).tolist()
            )],
            timerValues.getCurrentWatermarkInMs(),
        )
        out = order >= len(held)
        own = order[out]
        yield pd.DataFrame({
            "window": window[own], "team": team.to_numpy()[own], "timing": timing[own], "fired": fired[own],
            "total_score": nullable(total[out], scored[out]),
        })

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        if self.totals.exists():
            self._keep(json.loads(self.totals.get()[0]), timerValues.getCurrentWatermarkInMs())
        return iter([])

    def close(self) -> None:
        pass


def team_leaderboard_panes_stream(
    events: DataFrame,
    size: str = TEAM_WINDOW,
    delay: str = CLOSE_DELAY,
    lateness: str = ALLOWED_LATENESS,
    early: str = EARLY_EVERY,
    late: str = LATE_EVERY,
) -> DataFrame:
    """Pane history per (window_start, team) with running totals.  Append mode.

    Needs the RocksDB state store (``ROCKSDB_CONF``), as ``start_team_leaderboard_panes`` sets.
    """
    expiry_ms = (duration_micros(size) + duration_micros(delay) + duration_micros(lateness)) // 1000
    timings = F.array(*map(F.lit, TIMINGS))
    sums = pane_sums_stream(events, size, delay, lateness, early, late).select(
        F.pmod(F.xxhash64("window_start", "team"), F.lit(BUCKETS)).alias("bucket"),
        "team",
        F.unix_micros("window_start").alias("window"),
        (F.unix_millis("window_start") + F.lit(expiry_ms)).alias("expires"),
        F.unix_micros("fired_at").alias("fired"),
        F.array_position(timings, F.col("timing")).alias("timing"),
        F.coalesce("pane_sum", F.lit(0)).alias("pane_sum"),
        F.col("pane_sum").isNotNull().cast("long").alias("scored"),
    )
    panes = sums.groupBy("bucket").transformWithStateInPandas(
        RunningPaneTotals(), "window long, team string, timing long, fired long, total_score long", "Append", "EventTime"
    )
    return panes.select(
        F.timestamp_micros("window").alias("window_start"), "team", F.element_at(timings, F.col("timing").cast("int")).alias("timing"),
        F.timestamp_micros("fired").alias("fired_at"), "total_score",
    )


ROCKSDB_CONF = {
    "spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER,
    # Commit each micro-batch's changes instead of uploading state snapshots every batch.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def rocksdb_state(spark: SparkSession) -> Iterator[None]:
    """Queries started inside run on the RocksDB state store, which stateful processors need.

    A query takes a copy of the session's settings when it starts, so the session's own settings are
    put back right after.  A query restarted from a checkpoint keeps the store it first used.
    """
    saved = {k: spark.conf.get(k, None) for k in ROCKSDB_CONF}
    for k, v in ROCKSDB_CONF.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def start_team_leaderboard_panes(
    events: DataFrame, out: str, checkpoint: str, trigger: dict | None = None, **params
) -> StreamingQuery:
    """Append labelled panes to Parquet files (exactly-once file sink)."""
    with rocksdb_state(events.sparkSession):
        writer = (
            team_leaderboard_panes_stream(events, **params)
            .writeStream.outputMode("append").format("parquet")
            .option("path", out).option("checkpointLocation", checkpoint)
        )
        return (writer.trigger(**trigger) if trigger else writer).start()
