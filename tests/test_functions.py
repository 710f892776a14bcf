"""Column expressions: pair, integer and word-pair parsing, tokenizing, lengths, topic codecs."""

from pyspark.sql import functions as F

from scoreflow.functions.text import (
    code_points,
    letter_words,
    parse_int32,
    parse_pair,
    utf16_units,
    word_pair_fields,
)
from scoreflow.functions.topics import decode_key, decode_text, encode_key


def _one_col(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"s {dtype}")
    return [r[0] for r in df.select(fn(F.col("s"))).collect()]


def test_parse_pair_cases(spark):
    lines = ["a,b,c", "a,,c", ",b", "a", "a,", "a,,", "", "k,v\r", "a,,\r", " k , v ", None]
    got = [tuple(r) for r in _one_col(spark, lines, parse_pair)]
    assert got == [
        (True, "a", "b"),
        (True, "a", ""),
        (True, "", "b"),
        (False, None, None),
        (False, None, None),
        (False, None, None),
        (False, None, None),
        (True, "k", "v\r"),
        (True, "a", ""),
        (True, " k ", " v "),
        (False, None, None),
    ]


def test_parse_int32_cases(spark):
    lines = ["+1", "+12", "007", "-0", "2147483647", "-2147483648", " 1", "7 ", "1.5", "",
             "2147483648", "-2147483649", "0x1F", "1e3", "NaN", "١٢", "12\r", "-", "+",
             "99999999999999999999"]
    got = _one_col(spark, lines, parse_int32)
    assert got == [1, 12, 7, 0, 2147483647, -2147483648] + [None] * 14


def test_letter_words(spark):
    got = _one_col(spark, ["it's 42go Café 你好,Hi", "", None, "a\U0001D400b c"], letter_words)
    assert got[0] == ["it", "s", "go", "Café", "你好", "Hi"]
    assert got[1] == []
    assert got[2] is None
    assert got[3] == ["a\U0001D400b", "c"]


def test_word_pair_fields(spark):
    lines = ["a b!", " a", "é b", " a b", "a b c", "", "!!"]
    got = [list(x) for x in _one_col(spark, lines, word_pair_fields)]
    assert got[0] == ["a", "b"]
    assert got[1] == ["", "a"]
    assert got[2] == ["", "b"]
    assert len(got[3]) == 3 and len(got[4]) == 3
    assert len(got[5]) == 1 and len(got[6]) == 1


def test_lengths_count_code_points(spark):
    words = ["cat", "", "é", "a\U0001F600", "MARKERone"]
    assert _one_col(spark, words, code_points) == [3, 0, 1, 2, 9]
    assert _one_col(spark, words, utf16_units) == [3, 0, 1, 3, 9]


def test_topic_key_codec(spark):
    keys = [bytes.fromhex("0000000000000001"), bytes.fromhex("FFFFFFFFFFFFFFFE"), None]
    assert _one_col(spark, keys, decode_key, "binary") == [1, -2, None]
    back = _one_col(spark, [1, -2, 0, 2**63 - 1, -(2**63)], encode_key, "long")
    assert [bytes(b).hex() for b in back] == [
        "0000000000000001", "fffffffffffffffe", "0000000000000000",
        "7fffffffffffffff", "8000000000000000",
    ]


def test_decode_text_replaces_bad_bytes(spark):
    # Made-up byte strings, some deliberately not valid UTF-8.
    raw = [b"ab\xffcd", "Café".encode(), b"\xe2\x82", b"", None]
    got = _one_col(spark, raw, decode_text, "binary")
    want = [None if r is None else r.decode("utf-8", "replace") for r in raw]
    assert got == want
