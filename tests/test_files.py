"""Pair, number and word operators on hand-checked inputs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from scoreflow.operators import aggregates, custom, joins, text
from tests.conftest import bag

LINE_DDL = "file_path string, line_no long, line string"


def lines(spark, prefix, values):
    return spark.createDataFrame(
        [(f"{prefix}f.txt", i + 1, v) for i, v in enumerate(values)], LINE_DDL
    )


@pytest.fixture()
def left(spark):
    return joins.parsed_pairs(lines(spark, "pairs/left/", ["a,1", "a,2", "b,3", "c,4", "bad"]),
                              keep=("file_path", "line_no"))


@pytest.fixture()
def right(spark):
    return joins.parsed_pairs(lines(spark, "pairs/right/", ["a,x", "a,y", "b,z", "d,w"]),
                              keep=("file_path", "line_no"))


def test_group_values(left):
    got = aggregates.group_values(left).collect()
    assert bag(got) == bag([("a", ["1", "2"]), ("b", ["3"]), ("c", ["4"])])


def test_group_values_keeps_repeats_sorted_by_code_point(spark):
    pairs = joins.parsed_pairs(lines(spark, "p/", ["k,b", "k,a", "k,b", "k,É", "k,Z", "k,,x", "k,"]))
    got = aggregates.group_values(pairs).collect()
    assert [list(r["values"]) for r in got] == [["", "Z", "a", "b", "b", "É"]]


def test_join_pairs_plain_and_salted(left, right):
    want = bag([("a", "1", "x"), ("a", "1", "y"), ("a", "2", "x"), ("a", "2", "y"), ("b", "3", "z")])
    assert bag(joins.join_pairs(left, right).collect()) == want
    row_id = ("file_path", "line_no")
    salted = joins.join_pairs(left, right, row_id, row_id, rows_per_task=1)
    assert bag(salted.collect()) == want


@pytest.mark.parametrize("lefts, rights, grid", [
    (2000, 400, (115, 24)),  # hot on both sides
    (2000, 1, (7, 1)),
    (1, 2000, (1, 7)),  # hot on the right only
    (17, 17, None),
])
def test_no_task_makes_a_hot_keys_whole_share(spark, lefts, rights, grid):
    row_id = ("file_path", "line_no")
    others = [f"k{i},{i}" for i in range(50)]
    lhs = joins.parsed_pairs(lines(spark, "l/", [f"hot,{i % 7}" for i in range(lefts)] + others), keep=row_id)
    rhs = joins.parsed_pairs(lines(spark, "r/", ["hot,A"] * rights + others[::3]), keep=row_id)
    found = [tuple(r) for r in joins.hot_keys(lhs, rhs, "key", 300).collect()]
    assert found == ([("hot", *grid)] if grid else [])
    if grid:
        assert -(-lefts // grid[0]) * -(-rights // grid[1]) <= 2 * 300
    plain = joins.join_pairs(lhs, rhs)
    assert bag(joins.join_pairs(lhs, rhs, row_id, row_id, 300).collect()) == bag(plain.collect())
    assert joins.joined_pair_counts(lhs, rhs).agg(F.sum("joined_rows")).first()[0] == lefts * rights + 17


def test_key_value_counts(left, spark):
    pairs = joins.parsed_pairs(lines(spark, "p/", ["a,1", "a,1", "a,,z", "a,", "b,2", "x"]))
    assert bag(aggregates.key_value_counts(pairs).collect()) == bag([("a", 3, 2), ("b", 1, 1)])


@pytest.mark.parametrize(
    "values, total, mean, max0, true_max",
    [
        (["1", "2", "3", "4"], 10, 2.5, 4, 4),
        (["-5", "-2"], -7, -3.5, 0, -5 + 3),
        ([], 0, None, 0, None),
        (["2147483647", "1"], 2147483648, 1073741824.0, 2147483647, 2147483647),
        (["x", " 1", "1.5"], 0, None, 0, None),
    ],
)
def test_number_aggregates(spark, values, total, mean, max0, true_max):
    nums = text.parse_numbers(lines(spark, "n/", values)).where("ok")
    assert aggregates.global_sum(nums).first()["total"] == total
    assert aggregates.global_mean(nums).first()["mean"] == mean
    assert aggregates.global_max(nums, floor=0).first()["max_value"] == max0
    assert aggregates.global_max(nums, floor=None).first()["max_value"] == true_max


def test_word_operators(spark):
    words = lines(spark, "w/", ["cat", "apple", "banana", "MARKERone", "markerTwo", ""])
    assert [r["length"] for r in text.word_lengths(words).collect()] == [3, 5, 6, 9, 9, 0]
    routed = text.route_words(words).collect()
    by_route = {}
    for r in routed:
        by_route.setdefault(r["route"], []).append(r["word"] if r["route"] != "long" else r["length"])
    assert sorted(by_route["short"]) == ["", "apple", "cat"]
    assert sorted(by_route["long"]) == [6, 9, 9]
    assert by_route["marked"] == ["MARKERone"]
    longest = aggregates.longest(words, keep=("line_no",)).collect()
    assert sorted(r["word"] for r in longest) == ["MARKERone", "markerTwo"]


def test_union_keeps_repeats(spark):
    a = lines(spark, "feed_a/", ["a", "b"]).select("line")
    b = lines(spark, "feed_b/", ["b", "c"]).select("line")
    empty = spark.createDataFrame([], "line string")
    got = text.union_all(a, b, empty).collect()
    assert bag(got) == bag([("a",), ("b",), ("b",), ("c",)])


def test_word_pairs(spark):
    got = text.word_pairs(lines(spark, "w/", ["a b!", " a", "é b", " a b", "a b c", ""])).collect()
    assert bag(got) == bag([("a", "b"), ("", "a"), ("", "b")])


def test_word_count_messages(spark):
    msgs = ["late train again", "train", "no train today", "today again", ""]
    df = spark.createDataFrame([(m,) for m in msgs], "value string")
    got = aggregates.word_count(df, "value").collect()
    assert bag(got) == bag([("train", 3), ("again", 2), ("today", 2), ("late", 1), ("no", 1)])


@pytest.mark.parametrize("partitions", [1, 3, 17])
def test_caller_mean_equals_avg_under_any_partitioning(spark, partitions):
    rng = np.random.default_rng(7)
    rows = [(f"k{int(k)}", int(v)) for k, v in zip(rng.integers(0, 40, 3000),
                                                     rng.integers(-2**31, 2**31 - 1, 3000))]
    rows += [("hot", 5)] * 500 + [(None, 1), (None, 3)]
    df = spark.createDataFrame(rows, "key string, n int").repartition(partitions)
    got = custom.combine(df, ["key"], "n", custom.MeanOfInts(), "mean").collect()
    want = df.groupBy("key").agg(F.avg("n").alias("mean")).collect()
    assert bag(got) == bag(want)
    mx = custom.reduce_values(df, ["key"], "n", np.maximum, "max_value").collect()
    assert bag(mx) == bag(df.groupBy("key").agg(F.max("n")).collect())
    py_max = custom.reduce_values(df, ["key"], "n", lambda a, b: a if a >= b else b, "m").collect()
    assert bag(py_max) == bag(mx)


def test_map_and_flat_map_rows(spark):
    df = spark.createDataFrame([("a b",), ("",), ("c",)], "line string")
    mapped = custom.map_rows(df, lambda s: s.str.len(), "long", "line", "n").collect()
    assert [r["n"] for r in mapped] == [3, 0, 1]

    def split_words(row):
        for w in row["line"].split():
            yield {"tag": "word", "value": w}

    out = custom.flat_map_rows(df, split_words, "tag string, value string").collect()
    assert bag(out) == bag([("word", "a"), ("word", "b"), ("word", "c")])


class _SpreadAgg(custom.Aggregator):
    """A caller aggregate with only the four parts: (min, max) -> max - min."""

    accumulator_schema = "lo long, hi long"
    result_type = "long"

    def create(self):
        return (None, None)

    def add(self, acc, value):
        if value is None or value != value:
            return acc
        v = int(value)
        return (v if acc[0] is None else min(acc[0], v), v if acc[1] is None else max(acc[1], v))

    def merge(self, accs):
        out = (None, None)
        for lo, hi in accs:
            if lo is not None and not (isinstance(lo, float) and lo != lo):
                out = self.add(self.add(out, lo), hi)
        return out

    def extract(self, acc):
        return None if acc[0] is None else acc[1] - acc[0]


def test_caller_aggregate_with_only_basic_parts(spark):
    rows = [("a", 1), ("a", 9), ("b", 4), ("a", None), ("c", None)] * 3
    df = spark.createDataFrame(rows, "key string, n int").repartition(4)
    got = custom.combine(df, ["key"], "n", _SpreadAgg(), "spread").collect()
    assert bag(got) == bag([("a", 8), ("b", 0), ("c", None)])


def test_caller_aggregates_keep_64_bit_integers_beside_nulls(spark):
    big = 2**53 + 1
    rows = [("a", big), ("a", None), ("b", None), (None, -big), ("c", 1)]
    df = spark.createDataFrame(rows, "key string, n long").coalesce(1)
    got = custom.reduce_values(df, ["key"], "n", np.maximum, "m").collect()
    assert bag(got) == bag([("a", big), ("b", None), (None, -big), ("c", 1)])
    means = custom.combine(df, ["key"], "n", custom.MeanOfInts(), "mean", flush_keys=1).collect()
    assert bag(means) == bag(df.groupBy("key").agg(F.avg("n")).collect())
