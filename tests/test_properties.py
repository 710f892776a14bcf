"""Property tests: parsers against plain-Python references on random, dirty lines."""

import regex
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from scoreflow.functions.text import letter_words, parse_int32, parse_pair, word_pair_fields

# Characters that exercise separators, blanks, carriage returns, digits of other scripts and
# letters outside the Basic Multilingual Plane.
ALPHABET = ",ab Z_\r\t-+09é你١\U0001D400!."
LINES = st.lists(st.text(alphabet=ALPHABET, max_size=12), min_size=1, max_size=300)
SETTINGS = settings(max_examples=6, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def py_pair(line):
    s = line.rstrip(",")
    if "," not in s:
        return (False, None, None)
    key, rest = s.split(",", 1)
    return (True, key, rest.split(",", 1)[0])


def py_int(line):
    if not regex.fullmatch(r"[+-]?[0-9]+", line, flags=regex.ASCII):
        return None
    n = int(line)
    return n if -(2**31) <= n < 2**31 else None


def py_word_fields(line):
    s = regex.sub(r"[^A-Za-z0-9_]+\Z", "", line)
    return regex.split(r"[^A-Za-z0-9_]+", s)


def _run(spark, lines, expr):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, s string")
    return [r[1] for r in df.select("i", expr(F.col("s"))).orderBy("i").collect()]


@SETTINGS
@given(lines=LINES)
def test_pair_parser_matches_reference(spark, lines):
    assert [tuple(r) for r in _run(spark, lines, parse_pair)] == [py_pair(x) for x in lines]


@SETTINGS
@given(lines=st.lists(st.one_of(
    st.text(alphabet="+-0123456789 \r١x", max_size=12),
    st.integers(-(2**33), 2**33).map(str),
), min_size=1, max_size=300))
def test_int_parser_matches_reference(spark, lines):
    assert _run(spark, lines, parse_int32) == [py_int(x) for x in lines]


@SETTINGS
@given(lines=LINES)
def test_tokenizers_match_reference(spark, lines):
    assert [list(w) for w in _run(spark, lines, letter_words)] == [
        regex.findall(r"\p{L}+", x) for x in lines
    ]
    assert [list(w) for w in _run(spark, lines, word_pair_fields)] == [
        py_word_fields(x) for x in lines
    ]


def test_results_do_not_depend_on_partitioning(spark, sf_dir):
    from scoreflow.operators import aggregates, lateness, spam
    from scoreflow.plans.files import left_pairs
    from scoreflow.plans.game import game_events, game_events_with_arrival
    from tests.conftest import bag

    events = game_events(spark, sf_dir)
    late = game_events_with_arrival(spark, sf_dir)
    pairs = left_pairs(spark, sf_dir)
    for parts in (1, 13):
        ev = events.repartition(parts)
        assert bag(spam.clean_team_scores(ev, "documented").collect()) == bag(
            spam.clean_team_scores(events, "documented").collect()
        )
        assert bag(lateness.team_leaderboard_panes(late.repartition(parts)).collect()) == bag(
            lateness.team_leaderboard_panes(late).collect()
        )
        assert bag(aggregates.group_values(pairs.repartition(parts)).collect()) == bag(
            aggregates.group_values(pairs).collect()
        )
