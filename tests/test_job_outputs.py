"""What batch jobs write beside the table they return: text lines, rejected lines and metrics."""

from pyspark.sql import functions as F

from scoreflow.plans import files, game, players, spam
from scoreflow.sinks.tables import read_upserted
from tests.conftest import bag


def written(spark, path):
    return bag(spark.read.option("lineSep", "\n").text(path).collect())


def test_text_lines_hold_the_whole_result(spark, sf_dir, scratch):
    feeds = files.union_text_files_job(spark, sf_dir, f"{scratch}/union")
    assert written(spark, f"{scratch}/union/lines") == bag(feeds.collect())
    lengths = files.word_lengths_job(spark, sf_dir, f"{scratch}/lengths")
    assert written(spark, f"{scratch}/lengths/lines") == bag(
        lengths.select(F.col("length").cast("string")).collect()
    )


def test_rejected_lines_keep_their_text(spark, sf_dir, scratch):
    parsed = files.pairs_parse_quarantine(spark, sf_dir, f"{scratch}/pairs")
    place = ["file_path", "line_no"]
    bad = parsed.where("NOT ok").select(*place)
    want = files.pair_lines(spark, sf_dir).join(bad, place, "left_semi").select(*place, "line").collect()
    assert want and bag(spark.read.parquet(f"{scratch}/pairs/rejected").collect()) == bag(want)


def test_metrics_match_the_result(spark, sf_dir, scratch):
    loaded = players.redelivered_events_cleanup_job(spark, sf_dir, out_dir=f"{scratch}/once")
    dropped = loaded.agg(F.sum(F.col("deliveries") - 1)).first()[0]
    assert spark.read.json(f"{scratch}/once/metrics").first()["dropped_copies"] == dropped
    spam.clean_team_scores_job(spark, sf_dir, "documented", f"{scratch}/clean")
    flagged = spam.spam_users_documented(spark, sf_dir).count()
    assert spark.read.json(f"{scratch}/clean/metrics").first()["flagged_users"] == flagged


def test_corrected_leaderboard_equals_the_batch_totals(spark, sf_dir, scratch):
    wrong = game.late_score_corrections_job(spark, sf_dir, out_dir=f"{scratch}/late")
    table = read_upserted(spark, f"{scratch}/late/leaderboard", ["window_start", "team"])
    columns = ["window_start", "team", "total_score"]
    want = game.windowed_team_scores_job(spark, sf_dir, f"{scratch}/totals").select(*columns)
    assert wrong.count() and bag(table.select(*columns).collect()) == bag(want.collect())
