"""Numbered lines of text files, and files that lack a declared column."""

from __future__ import annotations

import os
import random
import re

import pytest

from scoreflow.plans import files, game
from scoreflow.plans.common import materialize
from scoreflow.operators.text import number_lines
from scoreflow.sources.tables import GAME_EVENT_SCHEMA, read_text_files
from tests.conftest import ts


def write_tree(root):
    """Files with all line endings and odd names; returns their numbered lines."""
    draw, want = random.Random(3), set()
    for name in ("a.txt", "deep/er/b c+d%é.txt", "deep/k=v/x", "empty", "big.log"):
        n = 0 if name == "empty" else 900 if name == "big.log" else 40
        content = "".join(draw.choice(["", "", "one", " é,x ", "日本\t"]) + draw.choice(["\n", "\r", "\r\n"]) for _ in range(n))
        content += "last" if name == "a.txt" else ""
        os.makedirs(os.path.dirname(f"{root}/{name}"), exist_ok=True)
        with open(f"{root}/{name}", "w", encoding="utf-8", newline="") as f:
            f.write(content)
        lines = re.split("\r\n|\r|\n", content)
        want |= {(name, i, line) for i, line in enumerate(lines[: len(lines) if lines[-1] else -1], 1)}
    return want


@pytest.mark.parametrize("part_bytes", ["97", "128m"])
def test_lines_keep_their_numbers_however_files_are_split(spark, scratch, part_bytes):
    want = write_tree(f"{scratch}/in")
    spark.conf.set("spark.sql.files.maxPartitionBytes", part_bytes)
    try:
        parts = materialize(read_text_files(spark, f"{scratch}/in/"), f"{scratch}/parts")
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert (parts.select("part").distinct().count() > 20) == (part_bytes == "97")
    got = [tuple(r) for r in number_lines(parts).collect()]
    assert len(got) == len(want) and set(got) == want


def test_ingest_appends_to_a_table(spark, scratch):
    want = write_tree(f"{scratch}/in")
    for run in (1, 2):
        lines = files.text_files_ingest_job(spark, f"{scratch}/in", "ingested_lines", f"{scratch}/table")
        assert {tuple(r) for r in lines.collect()} == want
        assert spark.table("ingested_lines").count() == run * len(want)
    spark.sql("DROP TABLE ingested_lines")


def test_a_file_without_a_declared_column_fails_the_ingest(spark, scratch):
    row = [("u", "red", 1, ts(1), ts(2))]
    events = spark.createDataFrame(row, GAME_EVENT_SCHEMA)
    folder = f"{scratch}/game_events.parquet"
    events.write.parquet(folder)
    assert game.game_events_ingest(spark, scratch).count() == 1
    events.drop("team").write.mode("append").parquet(folder)
    with pytest.raises(ValueError, match="missing column team"):
        game.game_events_ingest(spark, scratch)
