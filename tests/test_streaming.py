"""Streaming jobs on small streams built by the tests, one landing file per micro-batch."""

import random

import pytest
from pyspark.sql import functions as F

from scoreflow.operators import lateness, spam
from scoreflow.operators.joins import windowed_join
from scoreflow.sinks.tables import latest_per_key, read_upserted
from scoreflow.sources.streams import read_event_stream
from scoreflow.streaming import jobs
from scoreflow.streaming.panes import start_team_leaderboard_panes
from tests.conftest import bag, ts

DDL = "user_name string, team string, score int, ts timestamp, arrival_ts timestamp"
ONCE = {"availableNow": True}

# One (team, score, ts, arrival) row per micro-batch, seconds after 2024-01-01.  Red 4 at 30 s
# arrives after window 0 closed (65 s) but within its lateness; red 9 arrives after expiry.
LEADERBOARD_BATCHES = [
    ("red", 5, 10, 10), ("red", 3, 20, 20), ("blue", 1, 70, 70), ("red", 4, 30, 71),
    ("blue", 2, 1900, 1900), ("blue", 1, 1901, 1901), ("red", 9, 40, 1902),
]


def land(spark, landing, i, rows):
    """Write ``rows`` (user, team, score, ts_s, arrival_s) as landing file number ``i``."""
    df = spark.createDataFrame(
        [(u, t, s, ts(x), ts(a)) for u, t, s, x, a in rows], DDL
    )
    df.coalesce(1).write.parquet(f"{landing}/batch-{i:04d}")


def end_marker(spark, landing, last_s):
    """Two rows at one instant far past the last event time: the first moves the watermark past
    every real window, the second gives a micro-batch that runs with it.  The watermark stays
    below the marker's own time, so the marker's window and panes never fire."""
    for j in range(2):
        land(spark, landing, 9000 + j, [(None, None, None, last_s + 86400, last_s + 86400)])


def run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_team_leaderboard_updates_and_drops_expired_rows(spark, scratch):
    landing = f"{scratch}/in"
    for i, (t, s, x, a) in enumerate(LEADERBOARD_BATCHES):
        land(spark, landing, i, [("u", t, s, x, a)])
    events = read_event_stream(spark, landing, max_files_per_trigger=1)
    run(jobs.start_team_leaderboard(events, f"{scratch}/out", f"{scratch}/ck", ONCE))
    log = spark.read.parquet(f"{scratch}/out")
    red0 = [r["total_score"] for r in log.where((F.col("team") == "red")).orderBy("batch_id").collect()]
    assert red0 == [5, 8, 12]
    final = latest_per_key(spark, f"{scratch}/out", ["window_start", "team"]).collect()
    assert bag(final) == bag([(ts(0), "red", 12), (ts(60), "blue", 1), (ts(1860), "blue", 3)])


def test_final_window_totals_emit_once_and_survive_restart(spark, scratch):
    landing = f"{scratch}/in"
    for i, (t, s, x, a) in enumerate(LEADERBOARD_BATCHES[:4]):
        land(spark, landing, i, [("u", t, s, x, a)])
    events = read_event_stream(spark, landing, max_files_per_trigger=1)
    run(jobs.start_final_window_totals(events, ["team"], f"{scratch}/out", f"{scratch}/ck", ONCE))
    # Stop here, land the rest, and resume from the same checkpoint.
    for i, (t, s, x, a) in enumerate(LEADERBOARD_BATCHES[4:], start=4):
        land(spark, landing, i, [("u", t, s, x, a)])
    end_marker(spark, landing, 1902)
    events = read_event_stream(spark, landing, max_files_per_trigger=1)
    run(jobs.start_final_window_totals(events, ["team"], f"{scratch}/out", f"{scratch}/ck", ONCE))
    got = spark.read.parquet(f"{scratch}/out").collect()
    # Counted iff arrival < window end + 5 s: red 4 (arrival 71) and red 9 are dropped.
    assert bag(got) == bag([(ts(0), "red", 8), (ts(60), "blue", 1), (ts(1860), "blue", 3)])


def test_user_leaderboard_restart_counts_each_row_once(spark, scratch):
    landing = f"{scratch}/in"
    rows = [("a", "red", 1, 1, 1), ("b", "red", 2, 2, 2), ("a", "blue", 3, 3, 3), (None, "x", 4, 4, 4)]
    land(spark, landing, 0, rows[:2])
    run(jobs.start_user_leaderboard(read_event_stream(spark, landing), f"{scratch}/out",
                                    f"{scratch}/ck", trigger=ONCE))
    land(spark, landing, 1, rows[2:])
    land(spark, landing, 2, [("a", "red", None, 5, 5)])
    run(jobs.start_user_leaderboard(read_event_stream(spark, landing), f"{scratch}/out",
                                    f"{scratch}/ck", trigger=ONCE))
    got = latest_per_key(spark, f"{scratch}/out", ["user_name"]).collect()
    assert bag(got) == bag([("a", 4), ("b", 2), (None, 4)])


LATE_ROWS = [
    ("blue", 6, 3, 4), ("red", 5, 10, 11), ("red", 3, 20, 22), ("red", 2, 58, 62),
    ("red", 4, 30, 70), ("red", 1, 35, 75), ("green", 7, 50, 90), ("red", 9, 40, 1900),
]


def test_panes_stream_matches_batch_form(spark, scratch):
    landing = f"{scratch}/in"
    for i, (t, s, x, a) in enumerate(LATE_ROWS):
        land(spark, landing, i, [("u", t, s, x, a)])
    end_marker(spark, landing, 1900)
    run(start_team_leaderboard_panes(read_event_stream(spark, landing, 1), f"{scratch}/out",
                                     f"{scratch}/ck", ONCE))
    got = spark.read.parquet(f"{scratch}/out").collect()
    batch = spark.createDataFrame([("u", t, s, ts(x), ts(a)) for t, s, x, a in LATE_ROWS], DDL)
    want = lateness.team_leaderboard_panes(batch).drop("window_end").collect()
    assert len(got) == 7
    assert bag(got) == bag(want)


EVENTS = [
    ("a", "red", 1, 1), ("b", "red", 4, 2), ("c", "blue", 3, 3), ("d", "blue", 6, 4),
    ("R", "red", 18, 5), ("R", "blue", 18, 59.999), ("a", "red", 7, 60),
]


def test_clean_team_scores_stream_matches_batch(spark, scratch):
    landing = f"{scratch}/in"
    for i, (u, t, s, x) in enumerate(EVENTS):
        land(spark, landing, i, [(u, t, s, x, x)])
    end_marker(spark, landing, 60)
    run(jobs.start_clean_team_scores(read_event_stream(spark, landing, 1), f"{scratch}/out",
                                     f"{scratch}/metrics", f"{scratch}/ck", trigger=ONCE))
    got = spark.read.parquet(f"{scratch}/out").drop("batch_id").collect()
    assert bag(got) == bag([(ts(0), "red", 5), (ts(0), "blue", 9), (ts(60), "red", 7)])
    flagged = spark.read.json(f"{scratch}/metrics").agg(F.sum("flagged_users")).first()[0]
    assert flagged == 1
    batch = spark.createDataFrame([(u, t, s, ts(x)) for u, t, s, x in EVENTS],
                                  "user_name string, team string, score int, ts timestamp")
    assert bag(spam.clean_team_scores(batch, "documented").collect()) == bag(got)


def test_stream_static_window_join(spark, scratch):
    landing = f"{scratch}/in"
    # Left rows (score, ts, arrival); the last arrives after its window's end + 5 s.
    left = [(1, 1, 1), (2, 19, 19), (3, 20, 20), (4, 5, 30)]
    for i, (s, x, a) in enumerate(left):
        land(spark, landing, i, [("u", "t", s, x, a)])
    right = spark.createDataFrame([("u", "t", 7, ts(5)), ("u", "t", 8, ts(40)), (None, "t", 9, ts(5))],
                                  "user_name string, team string, score int, ts timestamp")
    run(jobs.start_windowed_user_join(read_event_stream(spark, landing, 1), right, f"{scratch}/out",
                                      f"{scratch}/m", f"{scratch}/ck", ONCE))
    got = spark.read.parquet(f"{scratch}/out").drop("batch_id").collect()
    assert bag(got) == bag([(ts(0), "u", 1, 7), (ts(0), "u", 2, 7)])
    assert spark.read.json(f"{scratch}/m").agg(F.sum("joined_rows")).first()[0] == 2
    batch_left = spark.createDataFrame([("u", "t", s, ts(x)) for s, x, _ in left[:3]],
                                       "user_name string, team string, score int, ts timestamp")
    assert bag(windowed_join(batch_left, right).collect()) == bag(got)


def test_event_ingest_exactly_once_across_restart(spark, scratch):
    landing = f"{scratch}/in"
    rows = [("a", "red", 1, 1, 2), ("a", "red", 1, 1, 2), (None, None, None, 3, 3), ("b ", "Z", 2, 4, 9)]
    land(spark, landing, 0, rows[:2])
    table = "ingest_restart_test"
    run(jobs.start_event_ingest(spark, read_event_stream(spark, landing), table,
                                f"{scratch}/t", f"{scratch}/ck", ONCE))
    land(spark, landing, 1, rows[2:])
    run(jobs.start_event_ingest(spark, read_event_stream(spark, landing), table,
                                f"{scratch}/t", f"{scratch}/ck", ONCE))
    run(jobs.start_event_ingest(spark, read_event_stream(spark, landing), table,
                                f"{scratch}/t", f"{scratch}/ck", ONCE))
    got = spark.table(table).collect()
    assert bag(got) == bag([(u, t, s, ts(x), ts(a)) for u, t, s, x, a in rows])


@pytest.mark.parametrize("compact_every", [1, 2, 50])
def test_user_leaderboard_table_keeps_one_row_per_user(spark, scratch, compact_every):
    landing = f"{scratch}/in"
    land(spark, landing, 0, [("a", "red", 1, 1, 1), (None, "x", 2, 2, 2)])
    land(spark, landing, 1, [("a", "red", 5, 3, 3), ("c", "y", 1, 5, 5)])
    run(jobs.start_user_leaderboard_merge(read_event_stream(spark, landing, 1), f"{scratch}/t",
                                          f"{scratch}/ck", ONCE, compact_every))
    # Restarted with another setting.
    land(spark, landing, 2, [(None, "x", 1, 6, 6)])
    run(jobs.start_user_leaderboard_merge(read_event_stream(spark, landing, 1), f"{scratch}/t",
                                          f"{scratch}/ck", ONCE, 3))
    got = read_upserted(spark, f"{scratch}/t", ["user_name"]).collect()
    assert bag(got) == bag([("a", 6), (None, 3), ("c", 1)])


def test_team_leaderboard_table_restarts_under_another_time_zone(spark, scratch):
    landing = f"{scratch}/in"
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for i, other in enumerate(["UTC", "America/New_York"]):
            spark.conf.set("spark.sql.session.timeZone", other)
            land(spark, landing, i, [("u", "red", i + 1, 10 + i, 10 + i)])
            run(jobs.start_team_leaderboard_merge(read_event_stream(spark, landing, 1),
                                                  f"{scratch}/t", f"{scratch}/ck", ONCE, 1))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    got = read_upserted(spark, f"{scratch}/t", ["window_start", "team"]).collect()
    assert bag(got) == bag([(ts(0), "red", 3)])


# Red 5 is dated an hour ahead of its arrival; the rows after it still belong to open windows.
AHEAD = [("red", 4, 10, 10), ("red", 5, 3620, 20), ("red", 9, 30, 30), ("blue", 1, 70, 70)]


def test_events_dated_ahead_close_no_window_early(spark, scratch):
    landing = f"{scratch}/in"
    for i, (t, s, x, a) in enumerate(AHEAD):
        land(spark, landing, i, [("u", t, s, x, a)])
    end_marker(spark, landing, 3620)
    events = read_event_stream(spark, landing, 1)
    run(jobs.start_final_window_totals(events, ["team"], f"{scratch}/f", f"{scratch}/ck1", ONCE))
    run(jobs.start_team_leaderboard(events, f"{scratch}/l", f"{scratch}/ck2", ONCE))
    run(start_team_leaderboard_panes(events, f"{scratch}/p", f"{scratch}/ck3", ONCE))
    want = bag([(ts(0), "red", 13), (ts(3600), "red", 5), (ts(60), "blue", 1)])
    assert bag(spark.read.parquet(f"{scratch}/f").collect()) == want
    board = latest_per_key(spark, f"{scratch}/l", ["window_start", "team"]).where("team is not null")
    assert bag(board.collect()) == want
    batch = spark.createDataFrame([("u", t, s, ts(x), ts(a)) for t, s, x, a in AHEAD], DDL)
    panes = lateness.team_leaderboard_panes(batch).drop("window_end").collect()
    assert bag(spark.read.parquet(f"{scratch}/p").collect()) == bag(panes)


def test_panes_with_a_long_late_cadence_match_batch_form(spark, scratch):
    landing = f"{scratch}/in"
    for i, (t, s, x, a) in enumerate(LATE_ROWS):
        land(spark, landing, i, [("u", t, s, x, a)])
    end_marker(spark, landing, 1900)
    run(start_team_leaderboard_panes(read_event_stream(spark, landing, 1), f"{scratch}/out",
                                     f"{scratch}/ck", ONCE, late="10 minutes"))
    batch = spark.createDataFrame([("u", t, s, ts(x), ts(a)) for t, s, x, a in LATE_ROWS], DDL)
    want = lateness.team_leaderboard_panes(batch, late="10 minutes").drop("window_end").collect()
    assert bag(spark.read.parquet(f"{scratch}/out").collect()) == bag(want)


def test_late_arrival_audit_stream_equals_batch(spark, scratch):
    landing = f"{scratch}/in"
    for i, (t, s, x, a) in enumerate(LATE_ROWS):
        land(spark, landing, i, [("u", t, s, x, a)])
    run(jobs.start_late_arrival_audit(read_event_stream(spark, landing, 3), f"{scratch}/out",
                                      f"{scratch}/ck", ONCE))
    got = jobs.late_arrival_audit_report(spark, f"{scratch}/out").collect()
    batch = spark.createDataFrame([("u", t, s, ts(x), ts(a)) for t, s, x, a in LATE_ROWS], DDL)
    assert bag(got) == bag(lateness.late_arrival_audit(batch).collect())
    assert bag(got) == bag([(ts(0), "blue", 1, 0, 0), (ts(0), "red", 3, 2, 1), (ts(0), "green", 0, 1, 0)])


def _land_records(spark, log, i, rows):
    # Made-up topic records: (topic, body) pairs with keys and offsets filled in.
    df = spark.createDataFrame(
        [(t, 0, i * 100 + j, None, b.encode() if b is not None else None, ts(i))
         for j, (t, b) in enumerate(rows)],
        "topic string, partition int, offset long, key binary, value binary, timestamp timestamp",
    )
    df.coalesce(1).write.parquet(f"{log}/part-{i:03d}")


def test_topic_streams_resume_without_double_counting(spark, scratch):
    from scoreflow.operators.joins import parsed_pairs
    from scoreflow.sources.streams import read_record_stream

    log = f"{scratch}/log"
    first = [("chatter", "train late"), ("chatter_raw", "train again"), ("pair_feed", "a,1"), ("chatter", None)]
    second = [("chatter", "train today"), ("pair_feed", "a,2"), ("pair_feed", "bad"), ("pair_feed", "b,3,")]
    right = parsed_pairs(spark.createDataFrame([("a,x",), ("b,y",), ("a,z",)], "line string"))

    def run_both():
        chatter = read_record_stream(spark, log, ["chatter", "chatter_raw"], 1)
        run(jobs.start_topic_word_count(chatter, f"{scratch}/wc", f"{scratch}/ck1", ONCE))
        feed = read_record_stream(spark, log, ["pair_feed"], 1)
        run(jobs.start_topic_file_join(feed, right, f"{scratch}/j", f"{scratch}/ck2", ONCE))

    _land_records(spark, log, 0, first)
    run_both()
    _land_records(spark, log, 1, second)
    run_both()
    run_both()
    counts = latest_per_key(spark, f"{scratch}/wc", ["word"]).collect()
    assert bag(counts) == bag([("train", 3), ("late", 1), ("again", 1), ("today", 1)])
    joined = spark.read.parquet(f"{scratch}/j").collect()
    assert bag(joined) == bag([("a", "1", "x"), ("a", "1", "z"), ("a", "2", "x"), ("a", "2", "z"),
                               ("b", "3", "y")])


def test_stream_static_join_resumes_without_repeats(spark, scratch):
    landing = f"{scratch}/in"
    right = spark.createDataFrame([("u", "t", 7, ts(5)), ("u", "t", 8, ts(25))],
                                  "user_name string, team string, score int, ts timestamp")
    land(spark, landing, 0, [("u", "t", 1, 1, 1), ("u", "t", 2, 21, 21)])
    run(jobs.start_windowed_user_join(read_event_stream(spark, landing, 1), right, f"{scratch}/out",
                                      f"{scratch}/m", f"{scratch}/ck", ONCE))
    land(spark, landing, 1, [("u", "t", 3, 22, 22)])
    for _ in range(2):
        run(jobs.start_windowed_user_join(read_event_stream(spark, landing, 1), right,
                                          f"{scratch}/out", f"{scratch}/m", f"{scratch}/ck", ONCE))
    got = spark.read.parquet(f"{scratch}/out").drop("batch_id").collect()
    assert bag(got) == bag([(ts(0), "u", 1, 7), (ts(20), "u", 2, 8), (ts(20), "u", 3, 8)])


def random_batches(seed, batches, rows):
    """Batches of (user, team, score, ts, arrival) in order of arrival; some rows come minutes late."""
    draw, at, out = random.Random(seed), 0, []
    for _ in range(batches):
        batch = []
        for _ in range(rows):
            at += draw.choice([0, 0, 1, 2, 5])
            late = draw.choice([0, 0, 2, 50, 66, 400, 1900])
            score = draw.choice([None, 0, 1, 2, 30])
            batch.append((draw.choice(["a", "A", "b", "c", "d", None]), draw.choice(["red", "blue", None]), score, max(0, at - late), at))
        out.append(batch)
        at += 1
    return out


def run_with_restarts(spark, scratch, batches, start):
    """Land the batches in two halves and start the stream once for each."""
    cut = len(batches) // 2
    for half in (range(cut), range(cut, len(batches))):
        for i in half:
            land(spark, f"{scratch}/in", i, batches[i])
        if half.stop == len(batches):
            end_marker(spark, f"{scratch}/in", batches[-1][-1][4])
        run(start(read_event_stream(spark, f"{scratch}/in", 1)))


def test_live_clean_leaderboard_is_revised_by_late_rows(spark, scratch):
    # Without b's late 40 points a is flagged; with them b is, and blue, where only b plays, is withdrawn.
    rows = [("a", "red", 20, 1, 1), *((u, "red", 1, 2, 2) for u in "cdefg"), ("b", "blue", 1, 3, 3)]
    late = [("b", "blue", 100, 4, 900)]
    for i, batch in enumerate((rows, late)):
        land(spark, f"{scratch}/in", i, batch)
        run(jobs.start_live_clean_leaderboard(read_event_stream(spark, f"{scratch}/in", 1), f"{scratch}/out", f"{scratch}/ck", ONCE))
        got = jobs.read_clean_leaderboard(spark, f"{scratch}/out").collect()
        assert bag(got) == bag([[(ts(0), "red", 5), (ts(0), "blue", 1)], [(ts(0), "red", 25)]][i])


@pytest.mark.parametrize("compact_every", [2, 50])
def test_live_clean_leaderboard_equals_batch_filter(spark, scratch, compact_every):
    batches = random_batches(5, 6, 60)
    run_with_restarts(spark, scratch, batches, lambda events: jobs.start_live_clean_leaderboard(
        events, f"{scratch}/out", f"{scratch}/ck", ONCE, compact_every=compact_every))
    events = spark.createDataFrame([(u, t, s, ts(x), ts(a)) for b in batches for u, t, s, x, a in b], DDL)
    counted = lateness.counted_rows(events, "1 minute", "5 seconds", "30 minutes")
    want = spam.clean_team_scores(counted, "documented").collect()
    got = jobs.read_clean_leaderboard(spark, f"{scratch}/out").where(F.col("window_start") < F.lit(ts(80_000))).collect()
    assert bag(got) == bag(want)


def test_active_players_are_counted_once_per_window(spark, scratch):
    batches = random_batches(6, 6, 60)
    run_with_restarts(spark, scratch, batches, lambda events: jobs.start_active_players(events, f"{scratch}/out", f"{scratch}/ck", ONCE))
    names = {}
    for user, _, _, x, arrival in (row for b in batches for row in b):
        for start in range(x // 60 * 60 - 240, x // 60 * 60 + 1, 60):
            if user is not None and arrival < start + 305:
                names.setdefault(start, set()).add(user)
    got = spark.read.parquet(f"{scratch}/out").drop("batch_id").collect()
    assert bag(got) == bag([(ts(start), ts(start + 300), len(users)) for start, users in names.items()])
