"""Text layouts of the report lines.

Each layout is a column expression over typed result columns, so reports are rendered on the
executors in the same stage as the data they describe.  A null value prints as ``null``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Window bounds print in UTC with a literal Z; report times print as local wall-clock time.
REPORT_TIME_ZONE = "America/Los_Angeles"


def text(c: Column | str) -> Column:
    """String form of a value, 'null' for null."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.cast("string"), F.lit("null"))


def wall_time(ts: Column, zone: str) -> Column:
    """Instant ``ts`` as 'yyyy-MM-dd HH:mm:ss.SSS' in ``zone``, whatever the session zone is.

    It goes from the epoch to UTC and then to ``zone``, so no hour is read twice or skipped where
    the session's clocks change.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    utc = epoch + F.make_dt_interval(secs=(F.unix_micros(ts) / F.lit(1_000_000)).cast("decimal(18,6)"))
    local = F.convert_timezone(F.lit("UTC"), F.lit(zone), utc).cast("string")
    return F.concat(F.substring(local, 1, 19), F.lit("."), F.lpad(F.pmod(F.unix_millis(ts), F.lit(1000)).cast("string"), 3, "0"))


def utc_instant(ts: Column) -> Column:
    return F.concat(F.replace(wall_time(ts, "UTC"), F.lit(" "), F.lit("T")), F.lit("Z"))


def window_label(start: Column, end: Column) -> Column:
    """'[S..E)' with both bounds in UTC."""
    return F.concat(
        F.lit("["),
        utc_instant(start),
        F.lit(".."),
        utc_instant(end),
        F.lit(")"),
    )


def pair_line(key: Column, value: Column) -> Column:
    """'KEY: VALUE'."""
    return F.concat(text(key), F.lit(": "), text(value))


def grouped_values_line(key: Column, values: Column) -> Column:
    """'KEY: [V1, V2]'."""
    return F.concat(text(key), F.lit(": ["), F.array_join(values, ", ", "null"), F.lit("]"))


def joined_line(key: Column, left: Column, right: Column) -> Column:
    """'key:KEY   value:KV{LEFT, RIGHT}'."""
    return F.concat(
        F.lit("key:"), text(key), F.lit("   value:KV{"), text(left), F.lit(", "), text(right),
        F.lit("}"),
    )


def keyed_score_line(key: Column, score: Column) -> Column:
    """'key:KEY   value:SCORE'."""
    return F.concat(F.lit("key:"), text(key), F.lit("   value:"), text(score))


def triggered_user_line(
    name: Column, processing_time: Column, total: Column
) -> Column:
    """'user: NAME processing_time: T total_score:N' with T in US Pacific time."""
    return F.concat(
        F.lit("user: "), text(name),
        F.lit(" processing_time: "),
        text(wall_time(processing_time, REPORT_TIME_ZONE)),
        F.lit(" total_score:"), text(total),
    )


def mean_line(mean: Column) -> Column:
    """'sum=MEAN' (the label says sum; the value is the mean)."""
    return F.concat(F.lit("sum="), text(mean))


def user_score_line(name: Column, total: Column) -> Column:
    """'user: NAME total_score:N', also used for team totals."""
    return F.concat(F.lit("user: "), text(name), F.lit(" total_score:"), text(total))


def team_window_line(
    start: Column, end: Column, team: Column, total: Column
) -> Column:
    """'[S..E) : team: T total_score:N window_start:P' with P in US Pacific time."""
    return F.concat(
        window_label(start, end),
        F.lit(" : team: "), text(team),
        F.lit(" total_score:"), text(total),
        F.lit(" window_start:"),
        text(wall_time(start, REPORT_TIME_ZONE)),
    )


def triggered_team_line(
    start: Column,
    end: Column,
    team: Column,
    fired_at: Column,
    timing: Column,
    total: Column,
) -> Column:
    """'[S..E) : team: T processing_time: F timing: X total_score: N window_start: P'."""
    return F.concat(
        window_label(start, end),
        F.lit(" : team: "), text(team),
        F.lit(" processing_time: "),
        text(wall_time(fired_at, REPORT_TIME_ZONE)),
        F.lit(" timing: "), text(timing),
        F.lit(" total_score: "), text(total),
        F.lit(" window_start: "),
        text(wall_time(start, REPORT_TIME_ZONE)),
    )
