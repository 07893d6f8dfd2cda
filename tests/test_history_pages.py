"""Pages read from stored histories, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from rollcall.functions import vocabulary as V
from rollcall.operators import bulk
from rollcall.plans.history_pages import page_after, store_histories
from rollcall.session import new_work_folder


def test_pages_together_equal_the_history(spark):
    # One member has most rows; another's name looks like a number.
    sizes = {("Ona", "all"): 4000, ("Ona", "2020"): 7, ("007", "all"): 31}
    rows = [(m, t, i, "for", None, f"subject {i}", None, None, 1.0, f"/{m}/{t}/{i}") for (m, t), n in sizes.items() for i in range(1, n + 1)]
    numbered = spark.createDataFrame(rows, "member_name string, term_name string, position int, choice string, question string, subject string, "
                                           "outcome string, vote_time timestamp, score double, vote_link string").repartition(5)
    stored = store_histories(numbered, new_work_folder(spark, "history-pages"))
    assert stored.select(numbered.columns).exceptAll(numbered).count() == 0 and stored.count() == len(rows)

    after, links = 0, []
    while page := page_after(stored, "007", "all", after).orderBy("position").collect():
        assert len(page) <= 15
        links += [r.vote_link for r in page]
        after = page[-1].position
    assert links == [f"/007/all/{i}" for i in range(1, 32)]
    assert [r.position for r in page_after(stored, "Ona", "all", 3990).orderBy("position").collect()] == list(range(3991, 4001))
    assert page_after(stored, "Ona", "2020", 7).count() == page_after(stored, "nobody", "all").count() == 0

    # Each file of the large history holds its own range of positions, so a deep page skips the others.
    files = (stored.filter("member_name = 'Ona' and term_name = 'all'").groupBy(F.input_file_name())
             .agg(F.min("position").alias("low"), F.max("position").alias("high")).orderBy("low").collect())
    assert all(a.high < b.low for a, b in zip(files, files[1:]))
    plan = page_after(stored, "Ona", "all", 3000)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThan(position,3000)" in plan and "member_name" in plan.split("PartitionFilters: [")[1].split("]")[0]


def _facts_and_terms(spark):
    """Votes of two members on three days, in two terms that share a day; the second term has no name."""
    times = [dt.datetime(2020, 1, 1), dt.datetime(2020, 1, 1, 9), dt.datetime(2019, 12, 31, 9)]
    rows = [(m, "for", "q", None, times[i % 3], 1, "other", f"v{i:02}") for m in ("Ona", "Jonas") for i in range(30)]
    facts = spark.createDataFrame(rows, "member_name string, choice string, question string, subject string, vote_time timestamp_ntz, "
                                        "score int, outcome string, vote_id string")
    terms = spark.createDataFrame([("old", dt.date(2019, 1, 1), dt.date(2020, 1, 1)), (None, dt.date(2020, 1, 1), None)],
                                  "term_name string, start_date date, end_date date")
    return facts, terms


def test_numbering_deals_each_fact_out_once(spark):
    found = bulk.all_member_histories(*_facts_and_terms(spark))
    # All that stands above the exchange of whole facts, their copies for each term included, works within tasks.
    above, below = found._jdf.queryExecution().executedPlan().toString().split("Exchange", 1)
    assert "explode(term_names" in above and below.startswith(" rangepartitioning(member_name")

    newest = [f"/balsavimai/v{i:02}" for first in (1, 0, 2) for i in range(first, 30, 3)]
    want = {V.ALL_TERMS: newest, "old": newest[10:], None: newest[:20]}
    got = {(r.member_name, r.term_name, r.position): r.vote_link for r in found.collect()}
    assert got == {(m, t, i): link for m in ("Ona", "Jonas") for t, links in want.items() for i, link in enumerate(links, 1)}


def test_histories_in_order_are_stored_without_dealing_them_out_again(spark):
    histories = bulk.all_member_histories(*_facts_and_terms(spark))
    stored = store_histories(histories, new_work_folder(spark, "history-pages"), in_order=True)
    assert stored.select(histories.columns).exceptAll(histories).count() == 0 and stored.count() == histories.count()
    # The newest rows of a member follow each other in one file.
    assert page_after(stored, "Ona", V.ALL_TERMS, 0, 10).select(F.input_file_name()).distinct().count() == 1
