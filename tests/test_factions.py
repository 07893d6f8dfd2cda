"""Faction lines and loyalty on a small hand-built ballot table.

All names, ids and factions below are made up for the tests.
"""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from rollcall.operators import factions

SCHEMA = ("member_id STRING, first_name STRING, last_name STRING, faction STRING, "
          "choice STRING, parent_id STRING")


def ballots(spark):
    return spark.createDataFrame([
        # Vote a: faction X splits 2-1 for; faction Y ties 1-1, so it has no line.
        ("1", "Ona", "Alfa", "X", "Už", "a"),
        ("2", "Jonas", "Beta", "X", "Už", "a"),
        ("3", "Rūta", "Gama", "X", "Prieš", "a"),
        ("4", "Eglė", "Delta", "Y", "Susilaikė", "a"),
        ("5", "Tomas", "Epsilon", "Y", "Prieš", "a"),
        # Vote b: X against; member 3 did not vote, member 2 has other text.
        ("1", "Ona", "Alfa", "X", "Prieš", "b"),
        ("2", "Jonas", "Beta", "X", "Už ", "b"),
        ("3", "Rūta", "Gama", "X", None, "b"),
        # Blank faction: never compared.
        ("6", "Lina", "Zeta", "", "Už", "b"),
        # Member 3 moved to faction Y for vote c and followed its line.
        ("3", "Rūta", "Gama", "Y", "Už", "c"),
        ("4", "Eglė", "Delta", "Y", "Už", "c"),
        ("5", "Tomas", "Epsilon", "Y", "Prieš", "c"),
    ], SCHEMA)


def test_faction_lines_break_no_ties(spark):
    got = sorted(tuple(r) for r in factions.faction_lines(ballots(spark)).collect())
    assert got == [
        ("a", "X", "Už", 3, 2),
        ("a", "Y", None, 2, 1),
        ("b", "X", "Prieš", 1, 1),
        ("c", "Y", "Už", 3, 2),
    ]


def test_loyalty_per_member_and_faction(spark):
    got = sorted(tuple(r) for r in factions.faction_loyalty(ballots(spark)).collect())
    assert got == [
        ("1", "Ona Alfa", "X", 2, 2, 1.0),
        ("2", "Jonas Beta", "X", 1, 1, 1.0),
        ("3", "Rūta Gama", "X", 1, 0, 0.0),
        ("3", "Rūta Gama", "Y", 1, 1, 1.0),
        ("4", "Eglė Delta", "Y", 1, 1, 1.0),
        ("5", "Tomas Epsilon", "Y", 1, 0, 0.0),
    ]


def _brute_force_loyalty(rows):
    """Loyalty per (member, faction) by plain counting over every ballot."""
    from collections import Counter, defaultdict

    recorded = [r for r in rows if r[3] not in (None, "") and r[4] in factions.RECORDED]
    tallies = defaultdict(Counter)
    for member, first, last, faction, choice, parent in recorded:
        tallies[(parent, faction)][choice] += 1
    lines = {}
    for key, tally in tallies.items():
        top = max(tally.values())
        winners = [c for c, n in tally.items() if n == top]
        if len(winners) == 1:
            lines[key] = winners[0]
    out = defaultdict(lambda: [set(), 0, 0])
    for member, first, last, faction, choice, parent in recorded:
        line = lines.get((parent, faction))
        if line is None:
            continue
        acc = out[(member, faction)]
        if first is not None and last is not None:
            acc[0].add(f"{first} {last}")
        acc[1] += 1
        acc[2] += choice == line
    return sorted((m, max(names) if names else None, f, n, k, k / n)
                  for (m, f), (names, n, k) in out.items())


members = st.sampled_from([("1", "Ona", "Alfa"), ("2", "Jonas", None), ("3", "Rūta", "Gama"),
                           ("3", "Rūta", "Gamaitė")])
choices = st.one_of(st.none(), st.sampled_from(["Už", "Prieš", "Susilaikė", "Už ", "Nedalyvavo"]))


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(members, st.sampled_from(["X", "Y", ""]), choices,
                          st.sampled_from(["a", "b", "c"])), max_size=40))
def test_loyalty_equals_brute_force(spark, drawn):
    rows = [(m, f, l, faction, choice, parent) for (m, f, l), faction, choice, parent in drawn]
    got = sorted(tuple(r) for r in factions.faction_loyalty(
        spark.createDataFrame(rows, SCHEMA)).collect())
    assert got == _brute_force_loyalty(rows)
