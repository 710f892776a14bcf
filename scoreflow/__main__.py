"""Run one job from the command line.

    python -m scoreflow JOB DATA_DIR [--master local[8]] [--work DIR] [--show N]
    python -m scoreflow STREAM LANDING_DIR --out DIR [--once]
    python -m scoreflow --list

DATA_DIR holds one Parquet file per input table.  Results are printed; jobs that write
reports or tables put them under the work folder (``--work``, or the session's
``spark.checkpoint.dir``).

A stream reads event files as they land in LANDING_DIR and writes to ``--out`` until it is stopped.
Started again with the same folders, it goes on where it was.  With ``--once`` it ends when it has
read the files that are there; results that are still open wait for the next run.
"""

from __future__ import annotations

import argparse
import sys

from scoreflow.plans import files, game, players, spam, topics
from scoreflow.sources.streams import read_event_stream
from scoreflow.streaming import jobs, live, panes

JOBS = {
    "game_events_ingest": game.game_events_ingest,
    "user_score_totals": game.user_score_totals_job,
    "team_score_totals": game.team_score_totals_job,
    "windowed_team_scores": game.windowed_team_scores_job,
    "events_with_window": game.events_with_window,
    "team_scores_table_append": game.team_scores_table_append,
    "user_team_window_totals": game.user_team_window_totals,
    "hourly_team_report_lines": game.hourly_team_report_lines,
    "user_score_report_lines": game.user_score_report_lines,
    "multi_team_users": game.multi_team_users,
    "late_arrival_audit": game.late_arrival_audit,
    "arrival_delay_mix": game.arrival_delay_mix,
    "late_score_corrections": game.late_score_corrections_job,
    "team_leaderboard_panes": game.team_leaderboard_panes,
    "triggered_team_report_lines": game.triggered_team_report_lines,
    "windowed_user_join": game.windowed_user_join_batch,
    "clean_team_scores_documented": spam.clean_team_scores_documented,
    "clean_team_scores_as_written": spam.clean_team_scores_as_written,
    "window_mean_user_total": spam.window_mean_user_total,
    "spam_users_documented": spam.spam_users_documented,
    "spam_users_as_written": spam.spam_users_as_written,
    "spam_user_counts": spam.spam_user_counts,
    "user_totals_with_window_mean": spam.user_totals_with_window_mean,
    "exclude_flagged_events": spam.exclude_flagged_events,
    "clean_user_totals": spam.clean_user_totals,
    "spam_window_summary": spam.spam_window_summary,
    "spam_users_history": spam.spam_users_history,
    "player_sessions": players.player_sessions,
    "player_retention_cohorts": players.player_retention_cohorts,
    "team_prize_ranking": players.team_prize_ranking,
    "merged_player_totals": players.merged_player_totals,
    "redelivered_events_cleanup": players.redelivered_events_cleanup_job,
    "numbers_sum": files.numbers_sum,
    "numbers_max_floor": files.numbers_max_floor,
    "numbers_true_max": files.numbers_true_max,
    "mean_of_numbers": files.mean_of_numbers_job,
    "numbers_parse_quarantine": files.numbers_parse_quarantine,
    "pairs_parse_quarantine": files.pairs_parse_quarantine,
    "group_pair_values": files.group_pair_values_job,
    "join_pair_files": files.join_pair_files_job,
    "pair_key_value_counts": files.pair_key_value_counts,
    "joined_pair_counts": files.joined_pair_counts,
    "custom_mean_per_key": files.custom_mean_per_key,
    "custom_max_reduce": files.custom_max_reduce,
    "union_text_files": files.union_text_files_job,
    "union_word_count": files.union_word_count,
    "word_length_histogram": files.word_length_histogram,
    "word_lengths": files.word_lengths_job,
    "route_words": files.route_words_job,
    "word_pairs_parse": files.word_pairs_parse,
    "longest_words": files.longest_words,
    "topic_snapshot_decode": topics.topic_snapshot_decode,
    "topic_word_count": topics.topic_word_count_job,
    "topic_phrase_counts": topics.topic_phrase_counts,
    "topic_file_join": topics.topic_file_join_job,
    "publish_keyed_records": topics.publish_keyed_records_job,
    "publish_unkeyed_records": topics.publish_unkeyed_records_job,
}

STREAMS = {
    "live_leaderboard": live.start_live_leaderboard,
    "user_leaderboard_stream": jobs.start_user_leaderboard,
    "user_leaderboard_merge": jobs.start_user_leaderboard_merge,
    "team_leaderboard_stream": jobs.start_team_leaderboard,
    "team_leaderboard_merge": jobs.start_team_leaderboard_merge,
    "team_leaderboard_panes_stream": panes.start_team_leaderboard_panes,
    "late_arrival_audit_stream": jobs.start_late_arrival_audit,
    "live_clean_leaderboard": jobs.start_live_clean_leaderboard,
    "active_players": jobs.start_active_players,
}
# These write a result only once its window or pane has closed, also while nothing arrives.
CLOSED_BY_CLOCK = {"live_leaderboard", "team_leaderboard_panes_stream", "active_players"}


def run_stream(spark, name: str, landing: str, out: str, once: bool) -> None:
    """Run a stream until it is stopped, or once over the files that are there."""
    events = read_event_stream(spark, landing)
    trigger = {"availableNow": True} if once else {"processingTime": jobs.UPDATE_EVERY}
    if name in CLOSED_BY_CLOCK and not once:
        events = live.with_clock(events)
    started = STREAMS[name](events, out, f"{out}/_checkpoint", trigger=trigger)
    for query in started if isinstance(started, list) else [started]:
        query.awaitTermination()


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m scoreflow", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder with one Parquet file per table, or where event files land")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    parser.add_argument("--work", default=None, help="shared work folder for job output")
    parser.add_argument("--out", default=None, help="output folder of a stream")
    parser.add_argument("--once", action="store_true", help="end a stream when it has read all files")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name, fn in (JOBS | STREAMS).items():
            doc = (fn.__doc__ or "").strip().split("\n")[0]
            print(f"{name:32s} {doc}")
        return 0
    if args.job not in JOBS | STREAMS or not args.data_dir or (args.job in STREAMS and not args.out):
        parser.error("give a job from --list and a data folder, and for a stream also --out")

    from scoreflow.session import build_session

    spark = build_session(master=args.master)
    if args.work:
        spark.sparkContext.setCheckpointDir(args.work)
    if args.job in STREAMS:
        run_stream(spark, args.job, args.data_dir, args.out, args.once)
        return 0
    result = JOBS[args.job](spark, args.data_dir)
    result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
