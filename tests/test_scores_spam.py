"""Score totals, windows and the spam filter on a small hand-checked event set."""

import pytest
from pyspark.sql import functions as F

from scoreflow.operators import scores, spam
from tests.conftest import bag, ts

EVENT_DDL = "user_name string, team string, score int, ts timestamp"

# (user, team, score, seconds after 2024-01-01): R is a robot playing for two teams.
EVENTS = [
    ("a", "red", 1, 1), ("b", "red", 4, 2), ("c", "blue", 3, 3), ("d", "blue", 6, 4),
    ("R", "red", 18, 5), ("R", "blue", 18, 59.999), ("a", "red", 7, 60),
]


@pytest.fixture()
def events(spark):
    return spark.createDataFrame([(u, t, s, ts(x)) for u, t, s, x in EVENTS], EVENT_DDL)


def test_user_and_team_totals(events):
    assert bag(scores.score_totals(events, "user_name").collect()) == bag(
        [("a", 8), ("b", 4), ("c", 3), ("d", 6), ("R", 36)]
    )
    assert bag(scores.score_totals(events, "team").collect()) == bag([("red", 30), ("blue", 27)])


def test_windowed_team_scores(events):
    got = scores.windowed_team_scores(events).collect()
    assert bag(got) == bag([(ts(0), "red", 23), (ts(0), "blue", 27), (ts(60), "red", 7)])


def test_with_window_boundaries(events):
    rows = scores.with_window(events).orderBy("ts").collect()
    got = {(r["score"], r["window_start"].isoformat(), r["window_end"].isoformat()) for r in rows}
    # 59.999 s stays in window 0; 60 s exactly starts the next window.
    assert (18, "2024-01-01T00:00:00", "2024-01-01T00:01:00") in got
    assert (7, "2024-01-01T00:01:00", "2024-01-01T00:02:00") in got


def test_window_means(events):
    got = spam.window_mean_user_total(events).collect()
    assert bag(got) == bag([(ts(0), 10.0), (ts(60), 7.0)])


@pytest.mark.parametrize(
    "rule, flagged, clean",
    [
        ("as_written", [(0, "d", 6), (0, "R", 36), (60, "a", 7)], [(0, "red", 5), (0, "blue", 3)]),
        ("documented", [(0, "R", 36)], [(0, "red", 5), (0, "blue", 9), (60, "red", 7)]),
    ],
)
def test_spam_rules(events, rule, flagged, clean):
    got = spam.spam_users(events, rule).collect()
    assert bag(got) == bag([(ts(w), u, t) for w, u, t in flagged])
    got = spam.clean_team_scores(events, rule).collect()
    assert bag(got) == bag([(ts(w), t, s) for w, t, s in clean])


def test_spam_counts_and_summary(events):
    counts = {r["rule"]: r["flagged_user_windows"] for r in spam.spam_user_counts(events).collect()}
    assert counts == {"documented": 1, "as_written": 3}
    summary = spam.spam_window_summary(events).collect()
    assert bag(summary) == bag([(ts(0), 5, 1, 50, 36), (ts(60), 1, 0, 7, 0)])


def test_nulls_group_and_are_never_removed(spark):
    # The null user is one user; a user with only null scores has a null total.
    rows = [
        (None, "red", 50, ts(1)), (None, "blue", 50, ts(2)), ("a", "red", 1, ts(3)),
        ("b", None, 2, ts(4)), ("n", "red", None, ts(5)), ("a", "red", 1, ts(3)),
    ]
    ev = spark.createDataFrame(rows, EVENT_DDL)
    totals = bag(scores.score_totals(ev, "user_name").collect())
    assert totals == bag([(None, 100), ("a", 2), ("b", 2), ("n", None)])
    flagged = spam.spam_users(ev, "documented").collect()
    assert bag(flagged) == bag([(ts(0), None, 100)])
    clean = spam.clean_team_scores(ev, "documented").collect()
    assert bag(clean) == bag([(ts(0), "red", 52), (ts(0), "blue", 50), (ts(0), None, 2)])
    kept = spam.exclude_flagged_events(ev, "documented")
    assert kept.count() == 6
    assert kept.columns == ["user_name", "team", "score", "ts", "window_start"]


def test_window_totals_add_up(spark, sf_dir):
    from scoreflow.plans.game import game_events

    ev = game_events(spark, sf_dir)
    per_window = scores.windowed_team_scores(ev).groupBy("team").agg(F.sum("total_score").alias("t"))
    overall = scores.score_totals(ev, "team").withColumnRenamed("total_score", "t")
    assert bag(per_window.collect()) == bag(overall.collect())


def test_multi_team_users(events):
    got = scores.multi_team_users(events).collect()
    assert bag(got) == bag([(ts(0), "R", 2, 36)])


def test_tiny_weight_stays_as_written(spark):
    from pyspark.sql import functions as F

    from scoreflow.operators.spam import flag_condition

    df = spark.createDataFrame([(1, 40_000_000, 1), (10, 40_000_000, 1)], "total long, s long, n long").coalesce(1)
    flagged = df.select(flag_condition("documented", F.col("total"), F.col("s"), F.col("n"), 1e-7)).collect()
    assert [r[0] for r in flagged] == [False, True]
