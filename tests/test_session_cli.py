"""Work-folder lookup and the command-line runner."""

import pytest

from scoreflow import __main__ as cli
from scoreflow.session import fresh_dir, work_root
from scoreflow.sinks.tables import read_upserted
from tests.test_streaming import land


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, folder):
        self.folder = folder

    def getCheckpointDir(self):
        return self.folder


class _Session:
    def __init__(self, conf, folder):
        self.conf = _Conf(conf)
        self.sparkContext = _Context(folder)


def test_work_root_prefers_the_setting_then_the_context_then_the_warehouse():
    assert work_root(_Session({"spark.checkpoint.dir": "hdfs://nn/work/"}, "/ctx")) == "hdfs://nn/work"
    assert work_root(_Session({}, "/ctx/abc")) == "/ctx/abc"
    assert work_root(_Session({"spark.sql.warehouse.dir": "hdfs://nn/tables"}, None)) == "hdfs://nn/tables"


def test_fresh_dirs_differ():
    s = _Session({"spark.checkpoint.dir": "/w"}, None)
    a, b = fresh_dir(s, "job"), fresh_dir(s, "job")
    assert a != b and a.startswith("/w/scoreflow/job-")


def test_cli_lists_every_job_with_a_description(capsys):
    assert cli.main(["--list"]) == 0
    lines = capsys.readouterr().out.strip().splitlines()
    assert len(lines) == len(cli.JOBS) + len(cli.STREAMS)
    assert all(len(line.split(None, 1)) == 2 for line in lines)


def test_cli_runs_a_job(spark, sf_dir, capsys):
    assert cli.main(["numbers_true_max", sf_dir, "--show", "1"]) == 0
    assert "max_value" in capsys.readouterr().out


def test_cli_runs_a_stream_and_goes_on_with_new_files(spark, scratch):
    for i, row in enumerate([("ann", "red", 2, 5, 5), ("ann", "red", 4, 30, 30)]):
        land(spark, f"{scratch}/in", i, [row])
        assert cli.main(["user_leaderboard_merge", f"{scratch}/in", "--out", f"{scratch}/out", "--once"]) == 0
    assert [r.total_score for r in read_upserted(spark, f"{scratch}/out", ["user_name"]).collect()] == [6]
