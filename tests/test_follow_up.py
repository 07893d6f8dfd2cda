"""Missed votes and question stages, on rows made up for these tests."""

from __future__ import annotations

import datetime as dt

from rollcall.operators.follow_up import missed_votes, question_stages


def test_question_stages(spark):
    day = [dt.datetime(2026, 1, n) for n in range(1, 5)]
    passed, failed = "A – Pritarta", "A – Nepritarta"
    votes = [
        ("Q", "first", "1", day[0], passed, "b"), ("Q", "first", "2", day[1], passed, "d"),
        ("Q", "first", "3", day[1], passed, "f"), ("Q", "first", "3", day[1], failed, "e"),
        ("Q", None, "4", day[0], failed, "g"), ("Q", "last", "9", None, passed, "h"),
        (None, "first", "5", day[2], None, "i"), (None, "first", "6", None, passed, "j"),
    ]
    table = spark.createDataFrame(votes, "question STRING, stage STRING, vote_id STRING, vote_time TIMESTAMP_NTZ, "
                                         "description STRING, row_id STRING")
    got = {tuple(r) for r in question_stages(table).collect()}
    assert got == {
        ("Q", "first", 1, 3, day[0], day[1], "Nepritarta"), ("Q", None, 2, 1, day[0], day[0], "Nepritarta"),
        ("Q", "last", 3, 1, None, None, "Pritarta"), (None, "first", 1, 2, day[2], day[2], "Kita"),
    }
