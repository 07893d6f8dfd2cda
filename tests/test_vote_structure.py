"""Vote pages, faction agreement and member positions against plain Python, on ballots made up for these tests."""

from __future__ import annotations

import datetime as dt
import itertools
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from rollcall import jobs
from rollcall.operators import models
from rollcall.operators.factions import faction_agreement
from rollcall.operators.positions import member_positions
from rollcall.operators.vote_pages import vote_pages
from rollcall.plans.store import RAW_SCHEMAS

TERM = [("1", "old", "2019-01-01", "2020-01-01"), ("2", "new", "2020-01-01", None), ("3", "new", "2020-06-01", None)]
CHOICES = ["Už", "Prieš", "Susilaikė", None, "", "už"]


def _vote(row_id, vote_id, time, consensus=False, question="Q", stage="S", description="A – B – Pritarta"):
    return (None, stage, question, vote_id, None, None, description, None, False, consensus, time, "9", "9", "5", "x", None, row_id)


@pytest.fixture(scope="module")
def tables(spark):
    pick = random.Random(5)
    times = [dt.datetime(2019, 5, 1), dt.datetime(2020, 1, 1), dt.datetime(2021, 5, 1), dt.datetime(2018, 1, 1), None]
    votes = [_vote(f"r{i:02}", f"v{i}", times[i % 5], i % 7 == 3) for i in range(40)]
    ballots = [(f"m{m}", "A", f"{m}", pick.choice(["X", "Y", "Z", "", None]), pick.choice(CHOICES), f"r{i:02}", m, f"b{i}-{m}-{copy}")
               for i in range(41) for m in range(9) for copy in range(1 + (m == 4))]
    return (spark.createDataFrame(ballots, RAW_SCHEMAS["raw_ballots"]), spark.createDataFrame(votes, RAW_SCHEMAS["raw_votes"]),
            spark.createDataFrame([(a, b, dt.date.fromisoformat(c), d and dt.date.fromisoformat(d)) for a, b, c, d in TERM],
                                  "term_id STRING, term_name STRING, start_date DATE, end_date DATE"), ballots, votes)


def _terms_of(time):
    if time is None:
        return set()
    return {name for _, name, start, end in TERM
            if dt.datetime.fromisoformat(start) <= time <= dt.datetime.fromisoformat(end or "2027-01-02")}


def test_faction_agreement(tables):
    raw_ballots, raw_votes, terms, ballots, votes = tables
    want = defaultdict(lambda: [0, 0])
    for v in votes:
        counts = defaultdict(Counter)
        for b in ballots:
            if b[5] == v[-1] and not v[9] and b[3] and b[4] in CHOICES[:3]:
                counts[b[3]][b[4]] += 1
        lines = {f: top[0][0] for f, c in counts.items() if len(top := c.most_common(2)) == 1 or top[0][1] > top[1][1]}
        for term, (a, b) in itertools.product(_terms_of(v[10]), itertools.combinations(sorted(lines), 2)):
            want[term, a, b][0] += 1
            want[term, a, b][1] += lines[a] == lines[b]
    got = {tuple(r)[:3]: tuple(r)[3:] for r in faction_agreement(raw_ballots, raw_votes, terms, "2027-01-01").collect()}
    assert got == {k: (n, same, same / n) for k, (n, same) in want.items()}


def test_member_positions(tables):
    raw_ballots, raw_votes, terms, ballots, votes = tables
    got = defaultdict(dict)
    for r in member_positions(raw_ballots, raw_votes, terms, "2027-01-01").collect():
        got[r["term_name"]][r["member_id"]] = r
    assert set(got) == {"old", "new"}
    for term, rows in got.items():
        columns, n_votes = [], Counter()
        for v in votes:
            scores = defaultdict(list)
            for b in ballots:
                if b[5] == v[-1] and not v[9] and term in _terms_of(v[10]) and b[4] in CHOICES[:3]:
                    scores[b[0]].append({"Už": 1, "Prieš": -1, "Susilaikė": 0}[b[4]])
            means = {m: np.mean(s) for m, s in scores.items()}
            n_votes.update(means.keys())
            columns.append([means[m] - np.mean(list(means.values())) if m in means else 0 for m in sorted(rows)])
        x = np.array(columns).T
        best = np.linalg.svd(x)[1][0] ** 2
        place = np.array([rows[m]["position"] for m in sorted(rows)])
        assert {m: r["n_votes"] for m, r in rows.items()} == n_votes
        assert np.isclose(place @ place, 1) and np.isclose(((place @ x) ** 2).sum(), best)
        assert all(np.isclose(r["explained"], best / (x**2).sum()) for r in rows.values())


def test_positions_without_differences(spark, tables):
    _, raw_votes, terms, *_ = tables
    same = spark.createDataFrame([(m, "A", "B", "X", "Už", "r00", 0, m) for m in "ab"], RAW_SCHEMAS["raw_ballots"])
    assert {tuple(r) for r in member_positions(same, raw_votes, terms, "2027-01-01").collect()} == {("old", "a", 1, 0.0, 0.0), ("old", "b", 1, 0.0, 0.0)}


def test_vote_pages(spark):
    day = dt.datetime(2026, 1, 1)
    votes = spark.createDataFrame([_vote("b", "1", None, question="other"), _vote("a", "1", day, stage=None), _vote("c", "1", day),
                                   _vote("d", "2", day, True, description=None)], RAW_SCHEMAS["raw_votes"])
    ballots = spark.createDataFrame([
        ("m2", "A", None, None, "", "a", 1, "x"), ("m1", "A", "B", "F", "Už", "a", 0, "y"), ("m1", "A", "B", "F", "Prieš", "b", 0, "z"),
        ("m1", "A", "B", "F", "Už", "d", 0, "w")], RAW_SCHEMAS["raw_ballots"])
    got = {r["vote_id"]: r for r in vote_pages(votes, ballots).collect()}
    assert tuple(got["1"])[1:9] == (day, False, " B ", "Pritarta", 9, 5, None, None)
    assert [tuple(x) for x in got["1"]["items"]] == [("Q", None), ("Q", "S"), ("other", "S")]
    assert [tuple(x) for x in got["1"]["ballots"]] == [("m1", "A B", "F", "Už"), ("m2", None, None, "Nebalsavo")]
    assert got["2"]["is_consensus"] and got["2"]["ballots"] == [] and got["2"]["outcome"] == "Kita"


def test_vote_pages_group_the_votes_once(tables):
    raw_ballots, raw_votes, *_ = tables
    plan = vote_pages(raw_votes, raw_ballots)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(vote_id#") == 1


def _tasks_by_vote(df):
    """Numbers of tasks that ballots are dealt out to by their vote."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return {int(n) for n in re.findall(r"hashpartitioning\(parent_id#\d+, (\d+)\), REPARTITION_BY_NUM", plan)}


def test_tasks_of_faction_counts_grow_with_the_ballots(spark, tables, monkeypatch, tmp_path):
    raw_ballots, raw_votes, terms, ballots, _ = tables
    monkeypatch.setattr(models, "BALLOTS_PER_TASK", 10)
    for name, table in (("raw_ballots", raw_ballots), ("raw_votes", raw_votes)):
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    for job in (jobs.faction_vote_breakdown, jobs.faction_loyalty):
        assert _tasks_by_vote(job(spark, str(tmp_path))) == {len(ballots) // 10 + 1}


def test_tasks_of_faction_agreement_grow_with_the_ballots(tables, monkeypatch):
    raw_ballots, raw_votes, terms, ballots, _ = tables
    monkeypatch.setattr(models, "BALLOTS_PER_TASK", 10)
    assert _tasks_by_vote(faction_agreement(raw_ballots, raw_votes, terms, "2027-01-01")) == {len(ballots) // 10 + 1}


def test_tasks_of_member_positions_grow_with_the_ballots(tables, monkeypatch):
    raw_ballots, raw_votes, terms, ballots, _ = tables
    monkeypatch.setattr(models, "BALLOTS_PER_TASK", 10)
    assert _tasks_by_vote(member_positions(raw_ballots, raw_votes, terms, "2027-01-01")) == {len(ballots) // 10 + 1}
