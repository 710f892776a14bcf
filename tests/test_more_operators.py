"""Smaller operators and sinks: projections, literal tables, stream text sinks, flat maps."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from scoreflow.operators import custom, lateness, scores
from scoreflow.sinks.tables import latest_per_key
from scoreflow.sinks.text import write_lines_stream
from scoreflow.sources.streams import read_event_stream
from scoreflow.sources.tables import BOUNDED_EVENT_SCHEMA, from_values, read_text_files
from scoreflow.streaming.jobs import start_player_profiles
from tests.conftest import bag, ts
from tests.test_streaming import ONCE, land, run


def test_key_scores_and_literal_rows(spark):
    ev = from_values(spark, [("a", "red", 3, ts(1)), ("b", None, None, ts(2))], BOUNDED_EVENT_SCHEMA)
    assert ev.schema == BOUNDED_EVENT_SCHEMA
    assert bag(scores.key_scores(ev, "team").collect()) == bag([("red", 3), (None, None)])


def test_arrival_delay_mix(spark):
    rows = [(0, 1), (0, 4.999), (0, 5), (0, 54), (0, 60), (0, 1800), (10, 5000)]
    ev = spark.createDataFrame([("u", "t", 1, ts(a), ts(b)) for a, b in rows],
                               "user_name string, team string, score int, ts timestamp, "
                               "arrival_ts timestamp")
    got = {r["bucket"]: (r["lower_s"], r["rows"]) for r in lateness.arrival_delay_mix(ev).collect()}
    assert got == {"0-5s": (0, 2), "5-30s": (5, 1), "30-55s": (30, 1), "55s-30m": (55, 1),
                   "30m+": (1800, 2)}
    shares = lateness.arrival_delay_mix(ev).agg(F.sum("share")).first()[0]
    assert abs(shares - 1.0) < 1e-12


def _landing(spark, scratch, batches):
    for i, rows in enumerate(batches):
        spark.createDataFrame(
            [(u, "t", s, ts(x), ts(x)) for u, s, x in rows],
            "user_name string, team string, score int, ts timestamp, arrival_ts timestamp",
        ).coalesce(1).write.parquet(f"{scratch}/in/b-{i:03d}")
    return read_event_stream(spark, f"{scratch}/in", 1)


def test_stream_text_sink_append(spark, scratch):
    events = _landing(spark, scratch, [[("a", 1, 1)], [("b", 2, 2), ("a", 3, 3)]])
    line = F.concat(F.col("user_name"), F.lit(":"), F.col("score").cast("string"))
    q = write_lines_stream(events, line, f"{scratch}/out", f"{scratch}/ck",
                           trigger={"availableNow": True})
    q.awaitTermination()
    back = spark.read.text(f"{scratch}/out").collect()
    assert bag(back) == bag([("a:1",), ("b:2",), ("a:3",)])


def test_stream_text_sink_update_writes_one_folder_per_batch(spark, scratch):
    events = _landing(spark, scratch, [[("a", 1, 1)], [("b", 2, 2), ("a", 3, 3)]])
    totals = events.groupBy("user_name").agg(F.sum("score").alias("n"))
    line = F.concat(F.col("user_name"), F.lit(": "), F.col("n").cast("string"))
    q = write_lines_stream(totals, line, f"{scratch}/out", f"{scratch}/ck", "update",
                           trigger={"availableNow": True})
    q.awaitTermination()
    b0 = read_text_files(spark, f"{scratch}/out/batch_id=0").select("line").collect()
    b1 = read_text_files(spark, f"{scratch}/out/batch_id=1").select("line").collect()
    assert bag(b0) == bag([("a: 1",)])
    assert bag(b1) == bag([("a: 4",), ("b: 2",)])


def test_flat_map_with_setup_and_flush(spark):
    df = spark.createDataFrame([("x y",), ("z",), ("",)], "line string").repartition(2)

    def setup():
        return {"words": 0}

    def words(row, state):
        for w in row["line"].split():
            state["words"] += 1
            yield {"tag": "word", "value": w}

    def flush(state):
        yield {"tag": "count", "value": str(state["words"])}

    out = custom.flat_map_rows(df, words, "tag string, value string", setup, flush).collect()
    assert bag(r for r in out if r["tag"] == "word") == bag([("word", "x"), ("word", "y"), ("word", "z")])
    assert sum(int(r["value"]) for r in out if r["tag"] == "count") == 3


def test_ingest_error_policies(spark):
    import pytest

    from scoreflow.operators.text import drop_keys, ingest_ints, ingest_pairs

    lines = spark.createDataFrame(
        [("p/f", 1, "a,1"), ("p/f", 2, "bad"), ("p/f", 3, "b,,c")], "file_path string, line_no long, line string"
    )
    pairs, rejected = ingest_pairs(lines, "reject")
    assert bag(pairs.select("key", "value").collect()) == bag([("a", "1"), ("b", "")])
    assert bag(rejected.collect()) == bag([("p/f", 2, "bad")])
    assert bag(drop_keys(pairs).collect()) == bag([("1",), ("",)])
    with pytest.raises(Exception, match="bad pair line at p/f:2"):
        ingest_pairs(lines, "fail")[0].collect()
    nums = spark.createDataFrame([("n/f", 1, "7"), ("n/f", 2, "7.5")], "file_path string, line_no long, line string")
    good, bad = ingest_ints(nums, "reject")
    assert [r["n"] for r in good.collect()] == [7] and bad.count() == 1
    with pytest.raises(Exception, match="bad integer line at n/f:2"):
        ingest_ints(nums, "fail")[0].collect()


def test_a_second_file_with_another_column_type_fails_the_read(spark, scratch):
    from scoreflow.sources.tables import LINE_SCHEMA, read_declared

    spark.createDataFrame([("f", 1, "x")], LINE_SCHEMA).write.parquet(scratch + "/t")
    other = spark.createDataFrame([("f", "one", "x")], "file_path string, line_no string, line string")
    other.write.mode("append").parquet(scratch + "/t")
    with pytest.raises(Exception, match="(?i)merge"):
        read_declared(spark, scratch + "/t", LINE_SCHEMA)


def test_batches_of_any_number_of_rows_with_setup_and_flush(spark):
    def repeated(batch, seen):
        seen["rows"] += len(batch)
        return {"word": [w for w, n in zip(*[c.to_pylist() for c in batch.columns]) for _ in range(n)]}

    words = spark.createDataFrame([("a", 2), ("b", 0), ("c", 1)], "word string, n int").coalesce(1)
    found = custom.flat_map_batches(words, repeated, "word string", lambda: {"rows": 0}, lambda seen: {"word": [f"{seen['rows']} rows"]})
    assert [r.word for r in found.collect()] == ["a", "a", "c", "3 rows"]
    none = custom.flat_map_batches(words.limit(0), lambda batch: {"word": ["x"] * len(batch)}, "word string")
    assert none.count() == 0


def test_profiles_of_a_stream_equal_the_batch_after_a_restart(spark, scratch):
    big = 2**31 - 1
    rows = [("a", "t", s, 1, i) for i, s in enumerate([2, 4, None, 6])]
    rows += [("b", "t", s, 1, 9) for s in (big, big, -big - 1)] + [("c", "t", None, 1, 9), (None, "t", 5, 1, 9), (None, "t", 5, 1, 9)]
    for part in (0, 1):
        land(spark, f"{scratch}/in", part, rows[part::2])
        run(start_player_profiles(read_event_stream(spark, f"{scratch}/in"), f"{scratch}/out", f"{scratch}/ck", ONCE))
    got = {r.user_name: (r.scored_actions, r.mean_score, round(r.score_deviation, 6), r.best_score) for r in latest_per_key(spark, f"{scratch}/out", ["user_name"]).collect()}
    assert got["a"] == (3, 4.0, 1.632993, 6) and got[None] == (2, 5.0, 0.0, 5)
    assert got["b"][0] == 3 and got["b"][3] == big and "c" not in got
    events = spark.read.parquet(f"{scratch}/in/batch-0000", f"{scratch}/in/batch-0001")
    batch = custom.combine(events, ["user_name"], "score", custom.ScoreProfile(), "profile").where("profile IS NOT NULL")
    assert {r.user_name: (r.scored_actions, r.mean_score, round(r.score_deviation, 6), r.best_score) for r in batch.select("user_name", "profile.*").collect()} == got


def test_state_of_a_stream_is_called_per_bucket_of_keys(spark, scratch):
    rows = [(f"u{i}", "t", i % 7 if i % 5 else None, 1, i) for i in range(2_000)]
    land(spark, f"{scratch}/in", 0, rows)
    query = start_player_profiles(read_event_stream(spark, f"{scratch}/in"), f"{scratch}/out", f"{scratch}/ck", ONCE)
    run(query)
    states = max(op["numRowsTotal"] for p in query.recentProgress for op in p["stateOperators"])
    assert states <= custom.STATE_BUCKETS
    assert latest_per_key(spark, f"{scratch}/out", ["user_name"]).count() == sum(r[2] is not None for r in rows)


def test_vectorised_profiles_do_not_wrap(spark):
    values = pd.DataFrame({"k": ["a", None] * 3, "v": [2**31 - 1, -(2**31)] * 3})
    profile = custom.ScoreProfile()
    for key, *acc in profile.add_frame(values, ["k"], "v").itertuples(index=False, name=None):
        own = values["v"][values["k"].isna() if pd.isna(key) else values["k"] == key]
        assert tuple(acc) == profile.add_all(profile.create(), own.to_numpy())
