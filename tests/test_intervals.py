"""Terms that overlap, also under one name, against plain comparison of times."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from rollcall.operators import bulk, reports
from rollcall.operators import intervals as I
from tests.helpers import bag, same_rows

AS_OF = "2010-06-01"
TERMS = "term_id string, term_name string, start_date date, end_date date"
FACTS = "member_name string, choice string, question string, subject string, vote_time timestamp_ntz, score int, outcome string, vote_id string"


def day(text):
    return dt.date.fromisoformat(text)


@pytest.fixture(scope="module")
def overlapping(spark):
    return spark.createDataFrame([("1", "T", day("2000-01-01"), day("2004-01-01")), ("2", "T", day("2003-01-01"), day("2008-01-01")),
                                  ("3", "U", day("2008-01-01"), None)], TERMS)


def facts(spark, times):
    return spark.createDataFrame([(m, "Už", "q", "s", t, 1, "Kita", str(i)) for i, (m, t) in enumerate(times)], FACTS)


def test_both_terms_of_one_name_appear_and_the_window_is_refused(spark, overlapping):
    votes = facts(spark, [("A", dt.datetime(2003, 5, 1)), ("B", dt.datetime(2009, 1, 1))])
    both = [("T", day("2000-01-01"), day("2004-01-01")), ("T", day("2003-01-01"), day("2008-01-01"))]
    assert same_rows(reports.member_active_terms(overlapping, votes, "A", AS_OF), both)
    assert same_rows(reports.term_options(overlapping, votes, "A", AS_OF), [*both, ("Visos", day("1970-01-01"), day("2010-06-02"))])
    with pytest.raises(Exception, match="not unique"):
        reports.filter_term_window(overlapping, votes, "A", "T", AS_OF).collect()
    assert reports.filter_term_window(overlapping, votes, "B", "U", AS_OF).count() == 1
    assert same_rows(bulk.all_member_active_terms(votes, overlapping, AS_OF), [("A", *both[0]), ("A", *both[1]), ("B", "U", day("2008-01-01"), None)])


def test_facts_count_once_for_a_name(spark, overlapping):
    votes = facts(spark, [("A", dt.datetime(2003, 5, 1)), ("A", dt.datetime(2008, 1, 1)), ("A", None), ("A", dt.datetime(1999, 1, 1))])
    assert same_rows(bulk.member_term_choice_counts(votes, overlapping, AS_OF), [("A", "T", "Už", 2), ("A", "U", "Už", 1), ("A", "Visos", "Už", 3)])
    shares = bulk.all_members_vs_chamber(votes, overlapping, AS_OF)
    assert same_rows(shares, [("A", t, who, "Už", 1.0) for t in ("T", "U", "Visos") for who in ("A", "Vidurkis")])


def test_tags_equal_plain_comparison(spark):
    rnd = random.Random(4)
    days = [day("1999-12-30") + dt.timedelta(days=rnd.randrange(1500)) for _ in range(40)]
    terms = [(str(i), rnd.choice(["A", "B", None]), rnd.choice(days), rnd.choice([None, *days])) for i in range(12)]
    times = [dt.datetime.combine(rnd.choice(days), dt.time()) + dt.timedelta(microseconds=rnd.choice([-1, 0, 1, 10**10])) for _ in range(200)]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(times)] + [(-1, None)], "i long, vote_time timestamp_ntz")
    options = I.term_intervals(spark.createDataFrame(terms, TERMS), AS_OF, with_all_terms=False)
    end = dt.datetime(2010, 6, 2)
    inside = [(i, name, a, b) for i, t in enumerate(times) for name, a, b in {t[1:] for t in terms}
              if dt.datetime.combine(a, dt.time()) <= t <= (end if b is None else dt.datetime.combine(b, dt.time()))]
    found = I.tag_intervals(rows, options).select("i", "term_name", "start_date", "end_date").collect()
    assert bag(tuple(r) for r in found) == bag(inside)
    names = {(i, name) for i, name, _, _ in inside}
    assert bag(tuple(r) for r in I.tag_names(rows, options).select("i", "term_name").collect()) == bag(names)
    outside = {(i, None) for i in [*range(len(times)), -1] if i not in {n for n, _ in names}}
    assert bag(tuple(r) for r in I.tag_names(rows, options, how="left").select("i", "term_name").collect()) == bag(names | outside)
