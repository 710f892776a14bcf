"""Vector codes against a plain loop over every codebook entry."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from scoreflow.llm import jobs, vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, codes string, error string"


def plain_codes(vectors, parts=16, entries=64, rounds=2):
    """Codes, errors and codebooks of {vec_id: integers} by comparing every part with every entry."""
    width = len(next(iter(vectors.values()))) // parts

    def cut(v, p):
        return v[p * width : (p + 1) * width]

    def closest(part, book):
        distances = [sum((a - b) ** 2 for a, b in zip(part, entry)) for entry in book]
        return min(range(len(book)), key=lambda i: (distances[i], i)), min(distances)

    books = [[cut(vectors[i], p) for i in sorted(vectors)[:entries]] for p in range(parts)]
    for _ in range(rounds):
        for p, book in enumerate(books):
            members = {}
            for v in vectors.values():
                members.setdefault(closest(cut(v, p), book)[0], []).append(cut(v, p))
            for i, own in members.items():
                book[i] = [sum(c) // len(own) for c in zip(*own)]
    found = {i: [closest(cut(v, p), books[p]) for p in range(parts)] for i, v in vectors.items()}
    return {i: ("".join(f"{n:02x}" for n, _ in f), sum(d for _, d in f)) for i, f in found.items()}, books


def test_codes_equal_a_plain_search(spark, scratch):
    draw = np.random.default_rng(4)
    rows = [(i, (draw.integers(-9, 9, 32) / 64).tolist(), [None, 1, 2][i % 3], "x", "y") for i in range(300)]
    rows[7] = (7, rows[3][1], 2, "x", "y")  # equal vectors start equal entries
    odd = [None, [None] * 32, [float("nan"), *[0.0] * 31], [float("inf")] * 32, [0.5] * 31, []]
    rows += [(1000 + i, v, None, "x", "y") for i, v in enumerate(odd)]
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{scratch}/embeddings.parquet")
    got = {r.vec_id: r for r in jobs.compress_vectors(spark, scratch).collect()}
    want, books = plain_codes({i: [math.floor(256 * x) for x in v] for i, v, *_ in rows[:300]})
    assert {i: (r.code, r.error) for i, r in got.items()} == want
    for label in (None, 1, 2):
        own = [i for i, _, other, *_ in rows[:300] if other == label]
        assert {got[i].label_error for i in own} == {sum(want[i][1] for i in own)}
    usable = vector_codes.integer_vectors(spark.read.parquet(f"{scratch}/embeddings.parquet"))
    learned = vector_codes.train(usable)
    assert learned.tolist() == books
    near = vector_codes.decoder(learned)(bytes.fromhex(got[5].code))
    assert round(float(((near * 256 - np.floor(256 * np.array(rows[5][1]))) ** 2).sum())) == got[5].error


def test_few_repeated_and_no_vectors(spark):
    rows = [(1, [1.0, -2.0, 3.0], 5), (1, [1.0, -2.0, 3.0], 5), (None, [9e9, 0.0, 0.0], None)]
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    vectors = vector_codes.integer_vectors(docs)
    books = vector_codes.train(vectors, parts=2)
    coded = vector_codes.encode(vectors, books).orderBy(F.col("vec_id").asc_nulls_last()).collect()
    assert [(r.vec_id, bytes(r.codes), r.error) for r in coded] == [(1, b"\0\0", 0), (1, b"\0\0", 0), (None, b"\2\2", 0)]
    none = vector_codes.integer_vectors(docs.limit(0))
    assert vector_codes.encode(none, vector_codes.train(none)).count() == 0
