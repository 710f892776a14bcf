"""Arrival-time panes, late-arrival audit and report line layouts."""

import pytest

from scoreflow.functions import reports
from scoreflow.operators import lateness
from scoreflow.functions.time import ceil_to_multiple, duration_micros
from tests.conftest import bag, ts

LATE_DDL = "user_name string, team string, score int, ts timestamp, arrival_ts timestamp"

# (team, score, ts, arrival) in seconds after 2024-01-01; 60 s windows, delay 5 s,
# early ticks of 10 s, late ticks of 20 s, lateness 1800 s: window 0 closes at 65.
LATE_ROWS = [
    ("blue", 6, 3, 4), ("red", 5, 10, 11), ("red", 3, 20, 22), ("red", 2, 58, 62),
    ("red", 4, 30, 70), ("red", 1, 35, 75), ("green", 7, 50, 90), ("red", 9, 40, 1900),
]


@pytest.fixture()
def late_events(spark):
    return spark.createDataFrame(
        [("u", t, s, ts(x), ts(a)) for t, s, x, a in LATE_ROWS], LATE_DDL
    )


def test_panes(late_events):
    got = lateness.team_leaderboard_panes(late_events).select(
        "window_start", "team", "timing", "fired_at", "total_score"
    ).collect()
    want = [
        ("blue", "EARLY", 10, 6), ("blue", "ON_TIME", 65, 6),
        ("red", "EARLY", 20, 5), ("red", "EARLY", 30, 8), ("red", "ON_TIME", 65, 10),
        ("red", "LATE", 80, 15), ("green", "LATE", 100, 7),
    ]
    assert bag(got) == bag([(ts(0), t, x, ts(f), n) for t, x, f, n in want])


def test_late_arrival_audit(late_events):
    got = lateness.late_arrival_audit(late_events).collect()
    assert bag(got) == bag([
        (ts(0), "blue", 1, 0, 0), (ts(0), "red", 3, 2, 1), (ts(0), "green", 0, 1, 0),
    ])


def test_durations_and_ticks(spark):
    assert duration_micros("1 minute") == 60_000_000
    assert duration_micros("20 seconds") == 20_000_000
    assert duration_micros("30 minutes") == 1_800_000_000
    df = spark.createDataFrame([(ts(10),), (ts(10.001),), (ts(0),)], "t timestamp")
    from pyspark.sql import functions as F

    got = [r[0] for r in df.select(ceil_to_multiple(F.col("t"), "10 seconds")).collect()]
    assert [g.isoformat() for g in got] == [
        "2024-01-01T00:00:10", "2024-01-01T00:00:20", "2024-01-01T00:00:00"
    ]


def test_report_lines(spark):
    from pyspark.sql import functions as F

    row = spark.createDataFrame(
        [("a", ["1", "2"], "1", "x", 2.5, 8, ts(0), ts(60), "red", 23, None)],
        "key string, vals array<string>, l string, r string, mean double, n long, "
        "ws timestamp, we timestamp, team string, total long, missing long",
    )
    lines = row.select(
        reports.grouped_values_line(F.col("key"), F.col("vals")),
        reports.joined_line(F.col("key"), F.col("l"), F.col("r")),
        reports.mean_line(F.col("mean")),
        reports.user_score_line(F.col("key"), F.col("n")),
        reports.team_window_line(F.col("ws"), F.col("we"), F.col("team"), F.col("total")),
        reports.user_score_line(F.col("key"), F.col("missing")),
        reports.mean_line(F.lit(1e7)),
    ).first()
    assert list(lines) == [
        "a: [1, 2]",
        "key:a   value:KV{1, x}",
        "sum=2.5",
        "user: a total_score:8",
        "[2024-01-01T00:00:00.000Z..2024-01-01T00:01:00.000Z) : team: red total_score:23 "
        "window_start:2023-12-31 16:00:00.000",
        "user: a total_score:null",
        "sum=1.0E7",
    ]


def test_pacific_time_follows_daylight_saving(spark):
    from datetime import datetime, timezone

    from pyspark.sql import functions as F

    df = spark.createDataFrame([(datetime(2024, 7, 1, tzinfo=timezone.utc),)], "t timestamp")
    got = df.select(reports.wall_time(F.col("t"), reports.REPORT_TIME_ZONE)).first()[0]
    assert got == "2024-06-30 17:00:00.000"


def test_repeated_and_skipped_hours_of_the_session_zone(spark):
    from datetime import datetime, timezone

    from pyspark.sql import functions as F

    hours = [datetime(2024, 11, 3, h, 30, tzinfo=timezone.utc) for h in (5, 6)] + [datetime(2024, 3, 10, 2, 30, tzinfo=timezone.utc)]
    df = spark.createDataFrame([(h,) for h in hours], "t timestamp").coalesce(1)
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = [r[0] for r in df.select(reports.utc_instant(F.col("t"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == ["2024-11-03T05:30:00.000Z", "2024-11-03T06:30:00.000Z", "2024-03-10T02:30:00.000Z"]


def test_triggered_line(spark):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([(ts(0), ts(60), "red", ts(65), "ON_TIME", 10)],
                               "ws timestamp, we timestamp, team string, f timestamp, x string, n long")
    line = df.select(reports.triggered_team_line(
        F.col("ws"), F.col("we"), F.col("team"), F.col("f"), F.col("x"), F.col("n")
    )).first()[0]
    assert line == (
        "[2024-01-01T00:00:00.000Z..2024-01-01T00:01:00.000Z) : team: red processing_time: "
        "2023-12-31 16:01:05.000 timing: ON_TIME total_score: 10 window_start: 2023-12-31 16:00:00.000"
    )


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Kolkata"])
def test_reports_do_not_depend_on_session_zone(spark, zone):
    from pyspark.sql import functions as F

    from scoreflow.operators.scores import windowed_team_scores

    ev = spark.createDataFrame([("u", "red", 23, ts(59.5)), ("u", "red", 7, ts(60))],
                               "user_name string, team string, score int, ts timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        totals = windowed_team_scores(ev)
        line = totals.select(reports.team_window_line(
            F.col("window_start"), F.col("window_start") + F.expr("INTERVAL 1 MINUTE"),
            F.col("team"), F.col("total_score"),
        ).alias("l")).orderBy("l").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [r["l"] for r in line] == [
        "[2024-01-01T00:00:00.000Z..2024-01-01T00:01:00.000Z) : team: red total_score:23 "
        "window_start:2023-12-31 16:00:00.000",
        "[2024-01-01T00:01:00.000Z..2024-01-01T00:02:00.000Z) : team: red total_score:7 "
        "window_start:2023-12-31 16:01:00.000",
    ]


def test_keyed_and_triggered_user_lines(spark):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([("a", 8, ts(65))], "k string, n long, t timestamp")
    row = df.select(
        reports.keyed_score_line(F.col("k"), F.col("n")),
        reports.triggered_user_line(F.col("k"), F.col("t"), F.col("n")),
    ).first()
    assert list(row) == ["key:a   value:8", "user: a processing_time: 2023-12-31 16:01:05.000 total_score:8"]


def test_tokenize_rows(spark):
    from scoreflow.operators.text import tokenize

    df = spark.createDataFrame([(1, "it's 42go Café 你好,Hi"), (2, None), (3, "")], "id int, t string")
    got = [(r["id"], r["word"]) for r in tokenize(df, "t", keep=("id",)).collect()]
    assert got == [(1, "it"), (1, "s"), (1, "go"), (1, "Café"), (1, "你好"), (1, "Hi")]
