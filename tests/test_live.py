"""The live leaderboard and joins of live streams: plain versions, restarts, idle streams."""

from __future__ import annotations

import random
import time
from collections import Counter
from datetime import datetime, timedelta, timezone
from zoneinfo import ZoneInfo

from pyspark.sql import functions as F

from scoreflow.functions import reports
from scoreflow.functions.time import plus
from scoreflow.operators import joins, lateness
from scoreflow.sources.streams import read_event_stream, read_record_stream
from scoreflow.streaming import jobs, live
from tests.conftest import bag, ts
from tests.test_streaming import DDL, ONCE, end_marker, land, run


def user_lines(rows):
    """Report lines of all user panes, one row after another; rows are (user, score, arrival seconds)."""
    lines, fires, totals = [], {}, {}

    def fire(user):
        local = ts(fires.pop(user)).astimezone(ZoneInfo("America/Los_Angeles")).strftime("%Y-%m-%d %H:%M:%S.%f")[:-3]
        total = totals.get(user)
        lines.append(f"user: {'null' if user is None else user} processing_time: {local} total_score:{'null' if total is None else total}")

    for user, score, arrival in sorted(rows, key=lambda r: r[2]):
        if user in fires and arrival >= fires[user]:
            fire(user)
        fires.setdefault(user, arrival + 10)
        if score is not None:
            totals[user] = totals.get(user, 0) + score
    for user in list(fires):
        fire(user)
    return Counter(lines)


def test_live_leaderboard_writes_every_line_once_across_a_restart(spark, scratch):
    draw, at, rows = random.Random(4), 0, []
    for _ in range(400):
        at += draw.choice([0, 0, 1, 1, 2, 10, 40])  # rows often arrive at the very time a pane fires
        rows.append((draw.choice(["a", "b", "c d", None]), draw.choice(["red", "blue"]), draw.choice([None, 1, 5, 9]), max(0, at - draw.choice([0, 3, 70, 4000])), at))
    cuts = [i for i in range(1, 400) if rows[i][4] > rows[i - 1][4]][::40]  # rows of one arrival time stay together
    parts = [rows[i:j] for i, j in zip([0, *cuts], [*cuts, 400])]
    landing = f"{scratch}/in"

    def go():
        for query in live.start_live_leaderboard(read_event_stream(spark, landing, 1), f"{scratch}/out", f"{scratch}/ck", ONCE):
            run(query)

    for i, part in enumerate(parts[:4]):
        land(spark, landing, i, part)
    go()
    first = spark.read.text(f"{scratch}/out/{live.USER_REPORT}").count()
    for i, part in enumerate(parts[4:], start=4):
        land(spark, landing, i, part)
    end_marker(spark, landing, at)
    go()
    got = Counter(r.value for r in spark.read.text(f"{scratch}/out/{live.USER_REPORT}").collect())
    assert got == user_lines([(u, s, a) for u, _, s, _, a in rows]) and 0 < first < got.total()
    events = spark.createDataFrame([(u, t, s, ts(x), ts(a)) for u, t, s, x, a in rows], DDL)
    panes = lateness.team_leaderboard_panes(events)
    line = reports.triggered_team_line(*[F.col(c) for c in ("window_start", "window_end", "team", "fired_at", "timing", "total_score")])
    assert bag(spark.read.text(f"{scratch}/out/{live.TEAM_REPORT}").collect()) == bag(panes.select(line).collect())


def test_live_join_equals_the_batch_join_whichever_stream_is_faster(spark, scratch):
    draw = random.Random(9)
    left = [(draw.choice(["a", "b", None]), "t", draw.choice([None, 1, 2]), at, at + draw.choice([0, 0, 4, 26])) for at in range(0, 300, 3)]
    left += [("a", "t", 7, 500, 10), ("b", "t", 8, 250, 12)]  # dated ahead of their arrival
    left.sort(key=lambda r: r[4])
    right = [(draw.choice(["a", "b", None]), "t", draw.choice([None, 3, 4]), at, at) for at in range(0, 520, 4)]

    def go():
        a = read_event_stream(spark, f"{scratch}/left", 1)
        b = read_event_stream(spark, f"{scratch}/right", 1)
        run(live.start_live_join(a, b, f"{scratch}/out", f"{scratch}/metrics", f"{scratch}/ck", trigger=ONCE))

    for i in range(4):
        part = [r for r in left if i * 80 <= r[4] < (i + 1) * 80 or (i == 3 and r[4] >= 320)]
        land(spark, f"{scratch}/left", i, part)
        if i == 0:  # the right stream is read whole while the left one has only begun
            land(spark, f"{scratch}/right", 0, right)
            go()
    end_marker(spark, f"{scratch}/left", 600)
    end_marker(spark, f"{scratch}/right", 600)
    go()
    tables = [spark.createDataFrame([(u, t, s, ts(x), ts(a)) for u, t, s, x, a in rows], DDL) for rows in (left, right)]
    want = joins.windowed_join(lateness.counted_rows(tables[0], "20 seconds", "5 seconds"), tables[1])
    columns = ["window_start", "user_name", "left_score", "right_score"]
    got = spark.read.parquet(f"{scratch}/out").select(columns).collect()
    assert bag(got) == bag(want.select(columns).collect()) and any(r.left_score == 7 for r in got)
    assert spark.read.json(f"{scratch}/metrics").agg(F.sum("joined_rows")).first()[0] == len(got)


def test_windows_of_an_idle_stream_close_by_the_clock(spark, scratch):
    now = datetime.now(timezone.utc)
    rows = [("u", "red", 2, now, now), ("u", "red", 3, now, now + timedelta(milliseconds=1))]
    spark.createDataFrame(rows, DDL).coalesce(1).write.parquet(f"{scratch}/in/one")
    events = live.with_clock(read_event_stream(spark, f"{scratch}/in"), behind="1 second")
    query = jobs.start_final_window_totals(
        events, ["team"], f"{scratch}/out", f"{scratch}/ck", {"processingTime": "1 second"}, size="2 seconds", delay="1 second"
    )
    try:
        found, until = [], time.time() + 90
        while not found and time.time() < until:
            time.sleep(1)
            if query.lastProgress and query.lastProgress["batchId"] > 1:
                found = spark.read.schema("team string, total_score long").parquet(f"{scratch}/out").collect()
    finally:
        query.stop()
    assert [tuple(r) for r in found] == [("red", 5)]


def test_an_older_message_never_brings_a_deleted_key_back(spark, scratch):
    schema = "topic string, partition int, offset long, key binary, value binary, timestamp timestamp"
    batches = [
        [("t", 0, 1, b"a", b"old", ts(1)), ("t", 0, 2, b"b", b"", ts(1)), ("t", 0, 3, None, b"x", ts(9))],
        [("t", 1, 1, b"a", None, ts(5)), ("u", 0, 1, b"a", b"\xff", ts(2))],
        [("t", 2, 9, b"a", b"late", ts(4)), ("t", 2, 8, b"b", b"same time", ts(1))],
    ]
    for i, rows in enumerate(batches):  # a restart after each batch
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{scratch}/log/{i}")
        run(jobs.start_topic_table_sync(read_record_stream(spark, f"{scratch}/log"), f"{scratch}/table", f"{scratch}/ck", ONCE, compact_every=2))
    rows = jobs.read_synced_topics(spark, f"{scratch}/table").collect()
    assert sorted((r.topic, bytes(r.key), bytes(r.value)) for r in rows) == [("t", b"b", b"same time"), ("u", b"a", b"\xff")]


def test_a_join_of_live_streams_closes_each_window_once(spark, scratch):
    rows = [(u, "t", 1, at, at) for at in range(0, 100, 10) for u in ("a", "b", "c")]
    for side in ("left", "right"):
        land(spark, f"{scratch}/{side}", 0, rows)
        end_marker(spark, f"{scratch}/{side}", 600)
    left, right = (read_event_stream(spark, f"{scratch}/{side}") for side in ("left", "right"))
    query = live.start_live_join(left, right, f"{scratch}/out", f"{scratch}/metrics", f"{scratch}/ck", trigger=ONCE)
    run(query)
    removed = sum(p["stateOperators"][0]["numRowsRemoved"] for p in query.recentProgress)
    assert removed == 5 * 3 * 2  # windows, users and sides
