"""Event-time helpers: tumbling window bounds and clock rounding."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MICROS = {"ms": 1_000, "s": 1_000_000, "m": 60_000_000, "h": 3_600_000_000}


def duration_micros(duration: str) -> int:
    """Microseconds in a duration such as '1 minute', '20 seconds', '30 min' or '5 s'."""
    value, unit = duration.strip().split(None, 1)
    unit = unit.strip().lower()
    if unit.startswith(("ms", "milli")):
        factor = MICROS["ms"]
    elif unit.startswith("s"):
        factor = MICROS["s"]
    elif unit.startswith("m"):
        factor = MICROS["m"]
    elif unit.startswith("h"):
        factor = MICROS["h"]
    elif unit.startswith("d"):
        factor = 24 * MICROS["h"]
    else:
        raise ValueError(f"unknown duration unit in {duration!r}")
    return int(float(value) * factor)


def tumbling_window(ts: Column | str, size: str) -> Column:
    """Epoch-aligned, half-open tumbling window struct<start, end> of ``ts``."""
    return F.window(ts, size)


def closes_by_watermark(column: Column, name: str) -> Column:
    """``column`` as ``name``, marked as the event-time key that a stream's watermark closes.

    A stream grouped by it drops (and in append mode emits) a group once the watermark passes it,
    although the watermark itself follows another column, such as the arrival time.  Spark finds
    the event-time key of a group by this field of the column's metadata.
    """
    return column.alias(name, metadata={"spark.watermarkDelayMs": 0})


def by_arrival(events: DataFrame, behind: str) -> DataFrame:
    """A stream whose watermark follows ``arrival_ts``, staying ``behind`` it.

    Clock ticks in the stream move the watermark and are dropped after that.
    """
    events = events.withWatermark("arrival_ts", behind)
    if "_tick" in events.columns:
        # Spark moves a filter before the watermark unless it compares the watermark's column.
        least = F.when(F.col("_tick"), F.lit("9999-12-31")).otherwise(F.lit("0001-01-01"))
        events = events.where(F.col("arrival_ts") >= least.cast("timestamp")).drop("_tick")
    return events


def plus(ts: Column, duration: str, back: bool = False) -> Column:
    """``ts`` moved forward (or ``back``) by ``duration``."""
    return ts + F.expr(f"INTERVAL {-duration_micros(duration) if back else duration_micros(duration)} MICROSECONDS")


def ceil_to_multiple(ts: Column, period: str) -> Column:
    """The first epoch-aligned multiple of ``period`` at or after ``ts``."""
    p = duration_micros(period)
    return F.timestamp_micros(F.ceil(F.unix_micros(ts) / F.lit(p)).cast("long") * F.lit(p))
