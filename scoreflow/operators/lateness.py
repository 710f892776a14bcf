"""Late data by arrival time: audit counts and labelled leaderboard panes.

Each row is judged by when it arrived (``arrival_ts``) against its window's close
(window end + delay) and expiry (close + allowed lateness).  Every judgement is a column
expression, so the batch forms here are exact references for the streaming jobs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoreflow.functions.time import ceil_to_multiple, plus, tumbling_window

TEAM_WINDOW = "1 minute"
CLOSE_DELAY = "5 seconds"
ALLOWED_LATENESS = "30 minutes"
EARLY_EVERY = "10 seconds"
LATE_EVERY = "20 seconds"

# Order of pane labels when two panes of one window fire at the same instant.
TIMING_ORDER = {"EARLY": 0, "ON_TIME": 1, "LATE": 2}


def _bounds(events: DataFrame, size: str, delay: str, lateness: str) -> DataFrame:
    w = tumbling_window("ts", size)
    return events.withColumn("_w", w).select(
        "*",
        F.col("_w.start").alias("window_start"),
        F.col("_w.end").alias("window_end"),
        plus(F.col("_w.end"), delay).alias("close_at"),
        plus(plus(F.col("_w.end"), delay), lateness).alias("expire_at"),
    ).drop("_w")


def arrival_class(arrival: Column, close_at: Column, expire_at: Column) -> Column:
    """'on_time' before close, 'late' until expiry, 'dropped' after."""
    return (
        F.when(arrival < close_at, F.lit("on_time"))
        .when(arrival < expire_at, F.lit("late"))
        .otherwise(F.lit("dropped"))
    )


def late_arrival_audit(
    events: DataFrame,
    size: str = TEAM_WINDOW,
    delay: str = CLOSE_DELAY,
    lateness: str = ALLOWED_LATENESS,
) -> DataFrame:
    """Per (window_start, team): rows on time, late but accepted, and too late."""
    b = _bounds(events, size, delay, lateness)
    cls = arrival_class(F.col("arrival_ts"), F.col("close_at"), F.col("expire_at"))
    return b.groupBy("window_start", "team").agg(
        F.count_if(cls == "on_time").alias("on_time_rows"),
        F.count_if(cls == "late").alias("late_rows"),
        F.count_if(cls == "dropped").alias("dropped_rows"),
    )


def live_and_full_totals(
    events: DataFrame,
    size: str = TEAM_WINDOW,
    delay: str = CLOSE_DELAY,
    lateness: str = ALLOWED_LATENESS,
) -> DataFrame:
    """Per (window_start, team): the total of the rows that a live leaderboard counts, that of all
    rows, and whether the live leaderboard has the pair at all (``published``)."""
    b = _bounds(events, size, delay, lateness)
    score, counted = F.col("score").cast("long"), F.col("arrival_ts") < F.col("expire_at")
    return b.groupBy("window_start", "team").agg(
        F.sum(F.when(counted, score)).alias("live_total"),
        F.sum(score).alias("full_total"),
        F.bool_or(counted).alias("published"),
    )


def counted_rows(
    events: DataFrame, size: str, delay: str, lateness: str | None = None
) -> DataFrame:
    """Rows that count: arrival before window end + delay (+ lateness when given)."""
    w = tumbling_window("ts", size)
    limit = plus(w.end, delay)
    if lateness:
        limit = plus(limit, lateness)
    return events.where(F.col("arrival_ts") < limit)


def assign_panes(
    events: DataFrame,
    size: str = TEAM_WINDOW,
    delay: str = CLOSE_DELAY,
    lateness: str = ALLOWED_LATENESS,
    early: str = EARLY_EVERY,
    late: str = LATE_EVERY,
) -> DataFrame:
    """Each counted row with its pane: timing (EARLY, ON_TIME, LATE) and fired_at.

    Before close: EARLY at the next multiple of ``early`` if that is before close, else ON_TIME
    at close.  From close until expiry: LATE at the next multiple of ``late``, capped at expiry.
    Rows arriving at or after expiry are dropped.
    """
    b = _bounds(events, size, delay, lateness)
    arrival = F.col("arrival_ts")
    early_tick = ceil_to_multiple(arrival, early)
    late_tick = F.least(ceil_to_multiple(arrival, late), F.col("expire_at"))
    before_close = arrival < F.col("close_at")
    timing = (
        F.when(before_close & (early_tick < F.col("close_at")), F.lit("EARLY"))
        .when(before_close, F.lit("ON_TIME"))
        .otherwise(F.lit("LATE"))
    )
    fired = (
        F.when(before_close & (early_tick < F.col("close_at")), early_tick)
        .when(before_close, F.col("close_at"))
        .otherwise(late_tick)
    )
    return (
        b.where(arrival < F.col("expire_at"))
        .withColumn("timing", timing)
        .withColumn("fired_at", fired)
    )


def team_leaderboard_panes(
    events: DataFrame,
    size: str = TEAM_WINDOW,
    delay: str = CLOSE_DELAY,
    lateness: str = ALLOWED_LATENESS,
    early: str = EARLY_EVERY,
    late: str = LATE_EVERY,
) -> DataFrame:
    """Pane history per (window, team): (window_start, team, timing, fired_at, total_score).

    Pane sums are aggregated first (one row per pane, combined map-side), every window with a
    row before close gets an ON_TIME pane, and totals are running sums over panes in fired_at
    order.  The running
    sum is a window function partitioned by (window, team), whose panes number at most a few
    hundred whatever the data size.
    """
    panes = assign_panes(events, size, delay, lateness, early, late)
    # A row before close also stands for its window's ON_TIME pane (with no score), so every
    # window with such a row gets that pane from the same single aggregation.
    own = F.struct(F.col("timing").alias("timing"), F.col("fired_at").alias("fired_at"),
                   F.col("score").cast("long").alias("score"))
    on_time = F.struct(F.lit("ON_TIME").alias("timing"), F.col("close_at").alias("fired_at"),
                       F.lit(None).cast("long").alias("score"))
    tagged = panes.select(
        "window_start", "window_end", "team",
        F.explode(
            F.when(F.col("timing") == "EARLY", F.array(own, on_time)).otherwise(F.array(own))
        ).alias("p"),
    )
    all_panes = tagged.groupBy(
        "window_start", "window_end", "team",
        F.col("p.timing").alias("timing"), F.col("p.fired_at").alias("fired_at"),
    ).agg(F.sum("p.score").alias("pane_sum"))
    order = F.when(F.col("timing") == "EARLY", 0).when(F.col("timing") == "ON_TIME", 1).otherwise(2)
    running = (
        Window.partitionBy("window_start", "team")
        .orderBy("fired_at", order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return all_panes.select(
        "window_start", "window_end", "team", "timing", "fired_at",
        F.sum("pane_sum").over(running).alias("total_score"),
    )


# Bucket edges of arrival delay (arrival_ts - ts): the close delay, the device delays seen in
# practice, and the allowed lateness of the leaderboard.
DELAY_BUCKETS = (
    ("0-5s", 0, 5),
    ("5-30s", 5, 30),
    ("30-55s", 30, 55),
    ("55s-30m", 55, 1800),
    ("30m+", 1800, None),
)


def arrival_delay_mix(events: DataFrame) -> DataFrame:
    """Rows and share of rows per arrival-delay bucket: (bucket, lower_s, rows, share).

    One aggregation over the whole table; the shares add up to 1.
    """
    delay_ms = F.unix_millis("arrival_ts") - F.unix_millis("ts")
    bucket = None
    for name, lo, hi in DELAY_BUCKETS:
        cond = delay_ms >= lo * 1000 if hi is None else delay_ms < hi * 1000
        bucket = F.when(cond, F.lit(name)) if bucket is None else bucket.when(cond, F.lit(name))
    counts = events.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("rows"))
    lower = F.create_map(*[x for name, lo, _ in DELAY_BUCKETS for x in (F.lit(name), F.lit(lo))])
    # The share's window spans the aggregated rows: at most one per bucket, five in all.
    total = Window.partitionBy()
    return counts.select(
        "bucket",
        lower[F.col("bucket")].alias("lower_s"),
        "rows",
        (F.col("rows") / F.sum("rows").over(total)).alias("share"),
    )
