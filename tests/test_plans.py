"""Whole jobs over the given tables compared with their reference SQL run by DuckDB."""

import os

import pytest

from scoreflow.plans import files, game, players, spam, topics
from tests.conftest import TABLES, bag

CASES = [
    (game.game_events_ingest, game.GAME_EVENTS_INGEST_SQL),
    (game.user_score_totals_job, game.USER_SCORE_TOTALS_SQL),
    (game.team_score_totals_job, game.TEAM_SCORE_TOTALS_SQL),
    (game.windowed_team_scores_job, game.WINDOWED_TEAM_SCORES_SQL),
    (game.events_with_window, game.EVENTS_WITH_WINDOW_SQL),
    (game.team_scores_table_append, game.TEAM_SCORES_TABLE_SQL),
    (game.user_team_window_totals, game.USER_TEAM_WINDOW_TOTALS_SQL),
    (game.hourly_team_report_lines, game.HOURLY_TEAM_REPORT_LINES_SQL),
    (game.user_score_report_lines, game.USER_SCORE_REPORT_LINES_SQL),
    (game.multi_team_users, game.MULTI_TEAM_USERS_SQL),
    (game.late_arrival_audit, game.LATE_ARRIVAL_AUDIT_SQL),
    (game.windowed_user_join_batch, game.WINDOWED_USER_JOIN_SQL),
    (game.team_leaderboard_panes, game.TEAM_LEADERBOARD_PANES_SQL),
    (game.triggered_team_report_lines, game.TRIGGERED_TEAM_REPORT_LINES_SQL),
    (game.arrival_delay_mix, game.ARRIVAL_DELAY_MIX_SQL),
    (spam.clean_team_scores_documented, spam.CLEAN_TEAM_SCORES_DOCUMENTED_SQL),
    (spam.clean_team_scores_as_written, spam.CLEAN_TEAM_SCORES_AS_WRITTEN_SQL),
    (spam.window_mean_user_total, spam.WINDOW_MEAN_USER_TOTAL_SQL),
    (spam.spam_users_documented, spam.SPAM_USERS_DOCUMENTED_SQL),
    (spam.spam_users_as_written, spam.SPAM_USERS_AS_WRITTEN_SQL),
    (spam.spam_user_counts, spam.SPAM_USER_COUNTS_SQL),
    (spam.user_totals_with_window_mean, spam.USER_TOTALS_WITH_WINDOW_MEAN_SQL),
    (spam.exclude_flagged_events, spam.EXCLUDE_FLAGGED_EVENTS_SQL),
    (spam.clean_user_totals, spam.CLEAN_USER_TOTALS_SQL),
    (spam.spam_window_summary, spam.SPAM_WINDOW_SUMMARY_SQL),
    (files.numbers_sum, files.NUMBERS_SUM_SQL),
    (files.numbers_max_floor, files.NUMBERS_MAX_FLOOR_SQL),
    (files.numbers_true_max, files.NUMBERS_TRUE_MAX_SQL),
    (files.word_length_histogram, files.WORD_LENGTH_HISTOGRAM_SQL),
    (files.union_word_count, files.UNION_WORD_COUNT_SQL),
    (files.pair_key_value_counts, files.PAIR_KEY_VALUE_COUNTS_SQL),
    (files.joined_pair_counts, files.JOINED_PAIR_COUNTS_SQL),
    (files.custom_mean_per_key, files.CUSTOM_MEAN_PER_KEY_SQL),
    (files.custom_max_reduce, files.CUSTOM_MAX_REDUCE_SQL),
    (files.group_pair_values_job, files.GROUP_PAIR_VALUES_SQL),
    (files.join_pair_files_job, files.JOIN_PAIR_FILES_SQL),
    (files.mean_of_numbers_job, files.MEAN_OF_NUMBERS_SQL),
    (files.union_text_files_job, files.UNION_TEXT_FILES_SQL),
    (files.word_lengths_job, files.WORD_LENGTHS_SQL),
    (files.route_words_job, files.ROUTE_WORDS_SQL),
    (files.pairs_parse_quarantine, files.PAIRS_PARSE_QUARANTINE_SQL),
    (files.word_pairs_parse, files.WORD_PAIRS_PARSE_SQL),
    (files.numbers_parse_quarantine, files.NUMBERS_PARSE_QUARANTINE_SQL),
    (files.longest_words, files.LONGEST_WORDS_SQL),
    (game.late_score_corrections_job, game.LATE_SCORE_CORRECTIONS_SQL),
    (players.player_sessions, players.PLAYER_SESSIONS_SQL),
    (players.player_retention_cohorts, players.PLAYER_RETENTION_SQL),
    (players.team_prize_ranking, players.TEAM_PRIZE_RANKING_SQL),
    (players.redelivered_events_cleanup_job, players.REDELIVERED_EVENTS_SQL),
    (spam.spam_users_history, spam.SPAM_USERS_HISTORY_SQL),
]


def _duck(folder):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.mark.parametrize("job, sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_job_matches_reference_sql(spark, folder, job, sql):
    got = job(spark, folder).collect()
    want = _duck(folder).execute(sql).fetchall()
    assert bag(got) == bag(want)


def test_topic_jobs_match_python_decoding(spark, sf_dir):
    """Topic word counts and decoding checked against Python's own UTF-8 decoder and regex."""
    import regex

    import pyarrow.parquet as pq

    recs = pq.read_table(f"{sf_dir}/topic_records.parquet").to_pylist()
    decoded = topics.topic_snapshot_decode(spark, sf_dir).collect()
    want = []
    for r in recs:
        key = None if r["key"] is None else int.from_bytes(r["key"], "big", signed=True)
        val = None if r["value"] is None else r["value"].decode("utf-8", "replace")
        want.append((r["topic"], key, val))
    assert bag(decoded) == bag(want)

    from collections import Counter

    counts = Counter()
    for topic, _, val in want:
        if topic in ("chatter", "chatter_raw") and val:
            counts.update(regex.findall(r"\p{L}+", val))
    got = topics.topic_word_count_job(spark, sf_dir).collect()
    assert bag(got) == bag(counts.items())


def test_topic_file_join_equals_pair_rule(spark, sf_dir):
    import pyarrow.parquet as pq

    def parse(s):
        s = s.rstrip(",")
        if "," not in s:
            return None
        k, rest = s.split(",", 1)
        return k, rest.split(",", 1)[0]

    recs = pq.read_table(f"{sf_dir}/topic_records.parquet").to_pylist()
    lines = pq.read_table(f"{sf_dir}/pair_lines.parquet").to_pylist()
    left = [parse(r["value"].decode("utf-8", "replace")) for r in recs
            if r["topic"] == "pair_feed" and r["value"] is not None]
    right = [parse(r["line"]) for r in lines if r["file_path"].startswith("pairs/right/")]
    by_key = {}
    for p in right:
        if p:
            by_key.setdefault(p[0], []).append(p[1])
    want = [(k, v, rv) for p in left if p for k, v in [p] for rv in by_key.get(k, [])]
    got = topics.topic_file_join_job(spark, sf_dir).collect()
    assert bag(got) == bag(want)


def test_publish_round_trip(spark, sf_dir):
    import pyarrow.parquet as pq

    lines = pq.read_table(f"{sf_dir}/word_lines.parquet").to_pylist()
    keyed = topics.publish_keyed_records_job(spark, sf_dir).collect()
    want = [(r["line_no"].to_bytes(8, "big", signed=True), r["line"].encode()) for r in lines]
    assert bag(keyed) == bag(want)
    unkeyed = topics.publish_unkeyed_records_job(spark, sf_dir).collect()
    assert bag(unkeyed) == bag([(None, v) for _, v in want])


def test_merged_player_totals_match_plain_python(spark, folder):
    import unicodedata

    import pyarrow.parquet as pq

    names, totals = {}, {}
    for r in pq.read_table(f"{folder}/game_events.parquet", columns=["user_name", "score"]).to_pylist():
        name, score = r["user_name"], r["score"]
        player = None if name is None else unicodedata.normalize("NFC", name.strip(" ").casefold())
        names.setdefault(player, set()).update([] if name is None else [name])
        totals.setdefault(player, []).extend([] if score is None else [score])
    want = [(p, len(names[p]), sum(totals[p]) if totals[p] else None) for p in names]
    assert bag(players.merged_player_totals(spark, folder).collect()) == bag(want)


def test_phrase_counts_match_plain_python(spark, folder):
    from collections import Counter

    import pyarrow.parquet as pq
    import regex

    want = Counter()
    for r in pq.read_table(f"{folder}/topic_records.parquet").to_pylist():
        if r["topic"] in ("chatter", "chatter_raw") and r["value"]:
            words = regex.findall(r"\p{L}+", r["value"].decode("utf-8", "replace"))
            want.update(zip(words, words[1:]))
    got = topics.topic_phrase_counts(spark, folder).collect()
    assert bag(got) == bag([(*pair, n) for pair, n in want.items()])
