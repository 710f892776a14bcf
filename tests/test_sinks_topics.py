"""Round trips through text, table, update-log and record-log sinks; topic decoding."""

import os

from pyspark.sql import functions as F

from scoreflow.operators.fields import project_fields
from scoreflow.sinks.tables import (
    append_table,
    compact,
    latest_per_key,
    merge_rows,
    read_upserted,
    rewrite,
    write_update_log,
)
from scoreflow.sinks.text import write_lines, write_lines_partitioned
from scoreflow.sources.tables import read_text_files
from scoreflow.sources.topics import (
    decode_records,
    encode_records,
    publish_record_log,
    read_record_log,
    snapshot,
)
from tests.conftest import bag


def test_text_lines_round_trip(spark, scratch):
    df = spark.createDataFrame([("a",), ("",), ("é b",), ("a",)], "line string")
    write_lines(df, "line", f"{scratch}/lines")
    back = read_text_files(spark, f"{scratch}/lines").select("line").collect()
    assert bag(back) == bag(df.collect())


def test_partitioned_lines_one_folder_per_route(spark, scratch):
    df = spark.createDataFrame([("short", "cat"), ("long", "6"), ("marked", "MARKERx")],
                               "route string, line string")
    write_lines_partitioned(df, F.col("line"), "route", f"{scratch}/routes")
    folders = sorted(d for d in os.listdir(f"{scratch}/routes") if d.startswith("route="))
    assert folders == ["route=long", "route=marked", "route=short"]
    back = read_text_files(spark, f"{scratch}/routes/route=long").select("line").collect()
    assert bag(back) == bag([("6",)])


def test_append_table_creates_then_appends(spark, scratch):
    spec = {"team": ("string", "t"), "total_score": ("long", "n")}
    rows = project_fields(spark.createDataFrame([("red", 3)], "t string, n int"), spec)
    assert rows.dtypes == [("team", "string"), ("total_score", "bigint")]
    append_table(rows, "t_append_test", f"{scratch}/t")
    append_table(rows, "t_append_test", f"{scratch}/t")
    assert bag(spark.table("t_append_test").collect()) == bag([("red", 3), ("red", 3)])


def test_update_log_latest_per_key(spark, scratch):
    write_update_log(spark.createDataFrame([("a", 1), ("b", 2)], "k string, v long"), 0, scratch)
    write_update_log(spark.createDataFrame([("a", 5), (None, 7)], "k string, v long"), 1, scratch)
    # A retried batch overwrites its own folder rather than adding rows.
    write_update_log(spark.createDataFrame([("a", 5), (None, 7)], "k string, v long"), 1, scratch)
    got = latest_per_key(spark, scratch, ["k"]).collect()
    assert bag(got) == bag([("a", 5), ("b", 2), (None, 7)])


def test_upserted_table_stays_whole_when_a_compaction_stops(spark, scratch):
    def update(batch_id, rows):
        write_update_log(spark.createDataFrame(rows, "k string, v long"), batch_id, f"{scratch}/updates")

    def current():
        return bag(read_upserted(spark, scratch, ["k"]).collect())

    update(0, [("a", 1), ("b", 2), (None, 3)])
    update(1, [("a", 4), (None, 5)])
    want = bag([("a", 4), ("b", 2), (None, 5)])
    # A base without a version is one whose writing stopped: readers pass over it.
    spark.createDataFrame([("a", 0)], "k string, v long").write.parquet(f"{scratch}/base/unfinished")
    assert current() == want
    for _ in range(2):  # the second is the same batch run again after a stop
        update(1, [("a", 4), (None, 5)])
        compact(spark, scratch, ["k"])
        assert current() == want
    update(2, [("b", 7)])
    assert current() == bag([("a", 4), ("b", 7), (None, 5)])


def test_a_correction_and_a_compaction_at_the_same_time_both_stay(spark, scratch):
    def table(rows):
        return spark.createDataFrame(rows, "k string, v long")

    write_update_log(table([("a", 1), ("b", 2)]), 0, f"{scratch}/updates")
    compactions = []

    def corrected(current):
        if not compactions:  # the stream goes on and compacts its table before the correction is published
            write_update_log(table([("b", 9)]), 1, f"{scratch}/updates")
            compactions.append(compact(spark, scratch, ["k"]))
        return current.where("k != 'a'").unionByName(table([("a", 99)]))

    rewrite(spark, scratch, ["k"], corrected)
    assert bag(read_upserted(spark, scratch, ["k"]).collect()) == bag([("a", 99), ("b", 9)])
    compact(spark, scratch, ["k"])
    assert bag(read_upserted(spark, scratch, ["k"]).collect()) == bag([("a", 99), ("b", 9)])


def test_a_batch_that_is_still_being_written_is_read_later(spark, scratch):
    rows = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v long")
    write_update_log(rows, 0, f"{scratch}/updates")
    rows.withColumn("v", F.lit(7).cast("long")).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{scratch}/updates/batch_id=1")
    merge_rows(spark.createDataFrame([("c", 3)], "k string, v long"), scratch, ["k"])
    assert bag(read_upserted(spark, scratch, ["k"]).collect()) == bag([("a", 1), ("b", 2), ("c", 3)])
    write_update_log(rows.withColumn("v", F.lit(7).cast("long")), 1, f"{scratch}/updates")  # the batch ends
    assert bag(read_upserted(spark, scratch, ["k"]).collect()) == bag([("a", 7), ("b", 7), ("c", 3)])


def test_record_log_round_trip(spark, scratch):
    lines = spark.createDataFrame(
        [(1, "late train"), (2, ""), (-2, "Café 你好"), (2, "")], "line_no long, line string"
    )
    publish_record_log(encode_records(lines, "line", key_col="line_no"), scratch, "words")
    back = decode_records(read_record_log(spark, scratch, ["words"])).select("key", "value")
    assert bag(back.collect()) == bag(lines.collect())
    unkeyed = encode_records(lines, "line")
    assert unkeyed.where(F.col("key").isNotNull()).count() == 0


def test_decode_records_from_snapshot(spark):
    recs = spark.createDataFrame(
        # Made-up records; one body is deliberately not valid UTF-8.
        [("chatter", 0, 5, bytes.fromhex("0000000000000001"), "hi".encode(), None),
         ("chatter", 0, 9, bytes.fromhex("FFFFFFFFFFFFFFFE"), b"\xffx", None),
         ("chatter_raw", 1, 0, None, None, None)],
        "topic string, partition int, offset long, key binary, value binary, timestamp timestamp",
    )
    got = decode_records(recs).collect()
    assert bag(got) == bag([("chatter", 1, "hi"), ("chatter", -2, "�x"), ("chatter_raw", None, None)])


def test_second_publish_goes_on_after_the_last_offset(spark, scratch):
    lines = spark.createDataFrame([("a",), ("b",), ("c",)], "line string").repartition(2)
    for _ in range(2):
        publish_record_log(encode_records(lines, "line"), scratch, "words")
    log = read_record_log(spark, scratch, ["words"])
    assert log.count() == log.select("topic", "partition", "offset").distinct().count() == 6


def test_append_goes_by_column_name(spark, scratch):
    append_table(spark.createDataFrame([("u", "red")], "user_name string, team string"), "t_by_name", f"{scratch}/t")
    append_table(spark.createDataFrame([("blue", "v")], "team string, user_name string"), "t_by_name", f"{scratch}/t")
    assert bag(spark.table("t_by_name").select("user_name", "team").collect()) == bag([("u", "red"), ("v", "blue")])


def test_snapshot_ends_at_the_offsets_present_when_taken(spark, scratch):
    one = encode_records(spark.createDataFrame([("a",)], "line string").coalesce(1), "line")
    publish_record_log(one, scratch, "words")
    taken = snapshot(read_record_log(spark, scratch))
    publish_record_log(one, scratch, "words")
    spark.catalog.refreshByPath(scratch)
    assert taken.count() == 1 and read_record_log(spark, scratch).count() == 2
