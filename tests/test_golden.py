"""A worked example, computed by hand, for the fact table and member reports.

The terms, votes and people are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from rollcall import jobs
from rollcall.operators import bulk, models, reports
from tests.helpers import bag

AS_OF = "2021-01-01"
VOTE_SCHEMA = ("sitting_id STRING, stage STRING, question STRING, vote_id STRING, started_at STRING, "
               "ended_at STRING, description STRING, heading STRING, is_closed BOOLEAN, "
               "is_consensus BOOLEAN, vote_time TIMESTAMP_NTZ, n_voted STRING, n_total STRING, "
               "n_for STRING, n_against STRING, n_abstained STRING, row_id STRING")
BALLOT_SCHEMA = ("member_id STRING, first_name STRING, last_name STRING, faction STRING, "
                 "choice STRING, parent_id STRING, list_idx BIGINT, row_id STRING")


def vote(n, when, description, consensus=False):
    return ("s", None, f"Q{n}", str(n), None, None, description,
            "PRITARTA BENDRU SUTARIMU" if consensus else "Balsavimas", False, consensus,
            when, None, None, None, None, None, f"v{n}")


@pytest.fixture(scope="module")
def world(spark):
    terms = spark.createDataFrame(
        [("8", "Aštunta", "2016-11-14", "2020-11-13"), ("9", "Devinta", "2020-11-13", "")],
        "term_id STRING, term_name STRING, start_date STRING, end_date STRING")
    votes = spark.createDataFrame([
        vote(1, dt.datetime(2019, 5, 7, 10, 0), "Balsavimas – dėl A. Pritarta"),
        vote(2, dt.datetime(2020, 11, 13, 10, 5), "Balsavimas – dėl B – Nepritarta"),
        vote(3, dt.datetime(2020, 12, 1, 11, 0), "Balsavimas - dėl C"),
        vote(4, dt.datetime(2020, 12, 1, 11, 30), "Pritarta", consensus=True),
    ], VOTE_SCHEMA)
    people = {"ona": ("1", "Ona", "Alfa"), "sar": ("2", "Šarūnas", "Beta"), "zita": ("3", "Zita", "Gama")}
    ballots = [("v1", "ona", "Už"), ("v1", "sar", "Prieš"), ("v2", "ona", "Prieš"),
               ("v2", "zita", "Susilaikė"), ("v3", "ona", ""), ("v3", "sar", "Už"), ("v4", "ona", "")]
    rows = [(*people[p], "F", c, parent, i, f"b{i}") for i, (parent, p, c) in enumerate(ballots)]
    ballots_df = spark.createDataFrame(rows, BALLOT_SCHEMA)
    return models.model_terms(terms), models.ballot_facts(ballots_df, votes)


def test_fact_table(world):
    _, facts = world
    got = {(r.vote_id, r.member_name): (r.choice, r.subject, r.score, r.outcome) for r in facts.collect()}
    assert len(got) == 6
    assert got[("1", "Ona Alfa")] == ("Už", " dėl A. Pritarta", 1, "Pritarta")
    assert got[("2", "Ona Alfa")] == ("Prieš", " dėl B ", -1, "Nepritarta")
    assert got[("3", "Ona Alfa")] == ("Nebalsavo", "", -2, "Kita")


def test_term_options_follow_vote_times(world):
    terms, facts = world
    got = {r.term_name for r in reports.term_options(terms, facts, "Zita Gama", AS_OF).collect()}
    assert got == {"Devinta", "Visos"}


def test_history_newest_first(world):
    terms, facts = world
    h = reports.member_vote_history(terms, facts, "Ona Alfa", "Visos", AS_OF).orderBy("position")
    assert [(r.vote_link, r.score, r.position) for r in h.collect()] == [
        ("/balsavimai/3", -2, 1), ("/balsavimai/2", -1, 2), ("/balsavimai/1", 1, 3)]


def test_member_against_chamber_all_terms(world):
    terms, facts = world
    got = bag(tuple(r) for r in reports.member_vs_chamber(terms, facts, "Ona Alfa", "Visos", AS_OF).collect())
    third, sixth = 1 / 3, 1 / 6
    assert got == bag([("Ona Alfa", "Už", third), ("Ona Alfa", "Prieš", third),
                       ("Ona Alfa", "Nebalsavo", third), ("Vidurkis", "Už", third),
                       ("Vidurkis", "Prieš", third), ("Vidurkis", "Susilaikė", sixth),
                       ("Vidurkis", "Nebalsavo", sixth)])


def test_member_against_chamber_one_term(world):
    terms, facts = world
    got = bag(tuple(r) for r in reports.member_vs_chamber(terms, facts, "Ona Alfa", "Aštunta", AS_OF).collect())
    assert got == bag([("Ona Alfa", "Už", 1.0), ("Vidurkis", "Už", 0.5), ("Vidurkis", "Prieš", 0.5)])


def test_term_without_member_ballots_gives_nothing(world):
    terms, facts = world
    assert reports.member_vs_chamber(terms, facts, "Zita Gama", "Aštunta", AS_OF).count() == 0


def test_member_without_ballots_sees_only_chamber(world):
    terms, facts = world
    got = reports.member_vs_chamber(terms, facts, "Nobody Here", "Visos", AS_OF).collect()
    assert got and {r.member_name for r in got} == {"Vidurkis"}


def test_bulk_matches_single_pages(world):
    terms, facts = world
    everyone = bulk.all_members_vs_chamber(facts, terms, AS_OF)
    for member in ("Ona Alfa", "Šarūnas Beta", "Zita Gama"):
        for opt in reports.term_options(terms, facts, member, AS_OF).collect():
            single = reports.member_vs_chamber(terms, facts, member, opt.term_name, AS_OF)
            part = everyone.filter((everyone.member == member) & (everyone.term_name == opt.term_name))
            assert bag(tuple(r) for r in part.select("member_name", "choice", "share").collect()) == \
                bag(tuple(r) for r in single.collect())


def test_two_terms_with_one_name_fail(spark, world):
    _, facts = world
    terms = spark.createDataFrame(
        [("8", "Same", "2016-11-14", "2020-11-13"), ("9", "Same", "2020-11-13", "")],
        "term_id STRING, term_name STRING, start_date STRING, end_date STRING")
    from rollcall.operators import models as M
    with pytest.raises(Exception, match="not unique"):
        reports.member_vs_chamber(M.model_terms(terms), facts, "Ona Alfa", "Same", AS_OF).collect()


def test_facts_count_once_per_term_name(spark):
    """One term under two ids, and two terms of one name that meet at a vote."""
    from pyspark.sql import functions as F
    from rollcall.operators import bulk
    terms = spark.createDataFrame([("1", "I", "2000-01-01", "2004-01-01"), ("2", "I", "2000-01-01", "2004-01-01"), ("3", "I", "2004-01-01", "2008-01-01")],
                                  "term_id string, term_name string, start_date string, end_date string")
    terms = terms.withColumns({c: F.col(c).cast("date") for c in ("start_date", "end_date")})
    facts = spark.createDataFrame([("Made Up", "Už", t) for t in ("2001-05-05 12:00:00", "2004-01-01 00:00:00", "2005-05-05 12:00:00")],
                                  "member_name string, choice string, vote_time string").withColumn("vote_time", F.col("vote_time").cast("timestamp_ntz"))
    # Once for the term and once for the option of all terms.
    assert [r.n for r in bulk.member_term_choice_counts(facts, terms).collect()] == [3, 3]


def test_pages_partition_the_history(spark, small_dir):
    """Pages computed one by one hold every row of the numbered history once."""
    terms, facts = jobs.model_terms(spark, small_dir), jobs.ballot_facts(spark, small_dir)
    history = reports.member_vote_history(terms, facts).drop("position").collect()
    size = len(history) // 2 - 1
    pages = [reports.member_history_page(terms, facts, page=p, size=size).collect() for p in range(4)]
    assert [len(p) for p in pages] == [size, size, len(history) - 2 * size, 0]
    assert [r["position"] for p in pages for r in p] == list(range(1, len(history) + 1))
    assert Counter(tuple(r)[:-1] for p in pages for r in p) == Counter(tuple(r) for r in history)
