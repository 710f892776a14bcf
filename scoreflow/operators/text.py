"""Line and word operators: lengths, routing, unions, tokenizing, word pairs."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoreflow.functions.text import (
    code_points,
    letter_words,
    parse_int32,
    parse_pair,
    word_pair_fields,
)

SHORT_WORD_MAX = 5
MARKER_PREFIX = "MARKER"


def union_all(*dfs: DataFrame) -> DataFrame:
    """Bag union of same-typed inputs, repeats kept."""
    return reduce(lambda a, b: a.unionByName(b), dfs)


def word_lengths(lines: DataFrame, line_col: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """Length in code points of each whole line."""
    return lines.select(*keep, code_points(F.col(line_col)).alias("length"))


def route_words(
    lines: DataFrame,
    cutoff: int = SHORT_WORD_MAX,
    prefix: str = MARKER_PREFIX,
    line_col: str = "line",
    keep: Sequence[str] = ("file_path", "line_no"),
) -> DataFrame:
    """One row per (line, route) in a single pass.

    Route 'short' for length <= cutoff, else 'long' (word null: that output carries only the
    length); independently 'marked' when the line starts with ``prefix`` (case-sensitive).
    """
    length = code_points(F.col(line_col))
    routes = F.array(
        F.when(length <= cutoff, F.lit("short")).otherwise(F.lit("long")),
        F.when(F.col(line_col).startswith(prefix), F.lit("marked")),
    )
    exploded = lines.select(
        *keep,
        F.explode(F.filter(routes, lambda r: r.isNotNull())).alias("route"),
        F.col(line_col).alias("_line"),
        length.alias("length"),
    )
    return exploded.select(
        *keep,
        "route",
        F.when(F.col("route") != "long", F.col("_line")).alias("word"),
        "length",
    )


def tokenize(texts: DataFrame, text_col: str, keep: Sequence[str] = ()) -> DataFrame:
    """One row per run of Unicode letters; case kept; empty tokens dropped."""
    return texts.select(*keep, F.explode(letter_words(F.col(text_col))).alias("word"))


def word_pairs(lines: DataFrame, line_col: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """Lines that split into exactly two fields on runs of non-word characters."""
    fields = lines.select(*keep, word_pair_fields(F.col(line_col)).alias("_f"))
    return fields.where(F.size("_f") == 2).select(
        *keep, F.col("_f")[0].alias("key"), F.col("_f")[1].alias("value")
    )


def parse_numbers(lines: DataFrame, line_col: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """Every line with ok and n, the 32-bit value of a valid integer line (else null)."""
    n = parse_int32(F.col(line_col))
    return lines.select(*keep, n.isNotNull().alias("ok"), n.alias("n"))


def parse_pairs_marked(lines: DataFrame, keep: Sequence[str] = ("file_path", "line_no")) -> DataFrame:
    """Every pair line with ok, key and value (key and value null for bad lines)."""
    return lines.select(*keep, parse_pair(F.col("line")).alias("p")).select(
        *keep, "p.ok", "p.key", "p.value"
    )


def _checked(value: Column, ok: Column, what: str, dtype: str) -> Column:
    """``value``, or an error naming the file and line when the line is not ok.

    The check lives in an output column, so it runs on every row the job emits.
    """
    message = F.concat(
        F.lit(f"bad {what} line at "), F.col("file_path"), F.lit(":"), F.col("line_no").cast("string")
    )
    return F.when(ok, value).otherwise(F.raise_error(message).cast(dtype))


def ingest_pairs(
    lines: DataFrame, on_error: str = "fail", keep: Sequence[str] = ("file_path", "line_no")
) -> tuple[DataFrame, DataFrame]:
    """(pairs, rejected) from pair lines.

    ``on_error="fail"`` makes the job fail on the first bad line; ``"reject"`` returns bad
    lines as a second table of (*keep, line) instead.
    """
    parsed = lines.select(*keep, "line", parse_pair(F.col("line")).alias("p"))
    ok = F.col("p.ok")
    if on_error == "fail":
        pairs = parsed.select(*keep, _checked(F.col("p.key"), ok, "pair", "string").alias("key"),
                              F.col("p.value").alias("value"))
    elif on_error == "reject":
        pairs = parsed.where(ok).select(*keep, "p.key", "p.value")
    else:
        raise ValueError("on_error must be 'fail' or 'reject'")
    rejected = parsed.where(~ok).select(*keep, "line")
    return pairs, rejected


def ingest_ints(
    lines: DataFrame, on_error: str = "fail", keep: Sequence[str] = ("file_path", "line_no")
) -> tuple[DataFrame, DataFrame]:
    """(numbers, rejected) from integer lines, with the same error policies as pairs."""
    parsed = parse_numbers(lines, keep=(*keep, "line"))
    if on_error == "fail":
        n = _checked(F.col("n"), F.col("ok"), "integer", "int")
        numbers = parsed.select(*keep, n.alias("n"))
    elif on_error == "reject":
        numbers = parsed.where("ok").select(*keep, "n")
    else:
        raise ValueError("on_error must be 'fail' or 'reject'")
    return numbers, parsed.where("NOT ok").select(*keep, "line")


def drop_keys(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Only the values of keyed records, repeats kept."""
    return df.select(value_col)


def number_lines(lines: DataFrame) -> DataFrame:
    """(file_path, line_no, line) from the lines of file parts that ``read_text_files`` gives.

    Lines stay where they are: only the size of each part is grouped, and running sums over the parts
    of a file give the number that each of them starts with.  Pass a written table, as two scans of
    the same files may cut them into other parts.
    """
    parts = lines.groupBy("file_path", "part").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("lines"))
    before = F.sum("lines").over(Window.partitionBy("file_path").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("file_path", "part", (F.coalesce(before, F.lit(0)) - F.col("first") + 1).alias("shift"))
    return lines.join(parts, ["file_path", "part"]).select("file_path", (F.col("row") + F.col("shift")).alias("line_no"), "line")
