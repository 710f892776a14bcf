"""State of the leaderboards' panes: one call adds up all users or windows of a bucket."""

from __future__ import annotations

from types import SimpleNamespace

import pandas as pd

from scoreflow.streaming.live import UserPanes
from scoreflow.streaming.panes import RunningPaneTotals


class Value:
    """A state value in memory."""

    held = None

    def exists(self):
        return self.held is not None

    def get(self):
        return self.held

    def update(self, value):
        self.held = value

    def clear(self):
        self.held = None


def started(processor):
    value, timers = Value(), []
    processor.init(SimpleNamespace(getValueState=lambda *_: value, registerTimer=timers.append))
    return value, timers


def clock(now):
    return SimpleNamespace(getCurrentWatermarkInMs=lambda: now)


def rows_of(frames):
    return [tuple(None if pd.isna(v) else v for v in row) for f in frames for row in f.itertuples(index=False, name=None)]


def test_one_call_serves_all_users_of_a_bucket():
    panes = UserPanes(10)
    _, timers = started(panes)
    rows = [("a", 0, 1, 1), ("b", 5, 0, 0), (None, 7, 3, 1), ("a", 9, 2, 1), ("a", 10, 4, 1), ("b", 40, 6, 1)]
    frame = pd.DataFrame(rows, columns=["user_name", "at", "score", "scored"])
    assert rows_of(panes.handleInputRows((0,), iter([frame[:3], frame[3:]]), clock(-1))) == [("a", 10, 3), ("b", 15, None)]
    assert timers == [17]
    assert rows_of(panes.handleExpiredTimer((0,), clock(39), None)) == [("a", 20, 7), (None, 17, 3)]
    assert timers == [17, 50]


def test_one_call_serves_all_windows_and_teams_of_a_bucket():
    totals = RunningPaneTotals()
    value, timers = started(totals)
    columns = ["team", "window", "expires", "fired", "timing", "pane_sum", "scored"]
    first = pd.DataFrame([("x", 0, 90, 20, 2, 5, 1), ("x", 0, 90, 10, 1, 2, 1), (None, 0, 90, 10, 1, 0, 0), ("x", 60, 150, 70, 1, 1, 1)], columns=columns)
    got = rows_of(totals.handleInputRows((0,), iter([first]), clock(70)))
    assert set(got) == {(0, "x", 1, 10, 2), (0, "x", 2, 20, 7), (0, None, 1, 10, None), (60, "x", 1, 70, 1)} and len(got) == 4
    late = pd.DataFrame([("x", 0, 90, 85, 3, 4, 1), (None, 0, 90, 85, 3, 8, 1)], columns=columns)
    assert set(rows_of(totals.handleInputRows((0,), iter([late]), clock(90)))) == {(0, "x", 3, 85, 11), (0, None, 3, 85, 8)}
    assert "60" in value.held[0] and "85" not in value.held[0] and timers == [150, 150]
    list(totals.handleExpiredTimer((0,), clock(150), None))
    assert not value.exists()
