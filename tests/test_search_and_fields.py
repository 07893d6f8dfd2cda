"""Vote search against plain scoring, and all fields of documents made up for these tests."""

from __future__ import annotations

import math

from rollcall import jobs
from rollcall.operators.vote_search import search_votes, words_of
from rollcall.plans.store import TableStore
from rollcall.session import new_work_folder
from rollcall.sources.fields import fields_of, load_all_fields
from rollcall.tables import read_table
from tests.helpers import bag


def plain_search(rows, text):
    """Scores by the formula, one vote at a time."""
    texts = {}
    for vote, question, description in rows:
        texts.setdefault(vote, (set(), set()))
        for held, value in zip(texts[vote], (question, description), strict=True):
            held |= {value} - {None}
    words = {v: [w for held in both for t in held for w in words_of(t)] for v, both in texts.items()}
    mean = sum(map(len, words.values())) / len(words)
    scores = dict.fromkeys(words, 0.0)
    for t in set(words_of(text)):
        f = {v: sum(w.startswith(t) for w in ws) for v, ws in words.items()}
        n = sum(x > 0 for x in f.values())
        for v, x in f.items():
            scores[v] += math.log(1 + (len(words) - n + 0.5) / (n + 0.5)) * 2.2 * x / (x + 0.3 + 0.9 * len(words[v]) / mean)
    return {v: s for v, s in scores.items() if s > 0}


def test_search_equals_plain_scoring(spark, small_dir, odd_dir):
    assert words_of("Žemės ŪKIO_2–3 d.") == ["zemes", "ukio", "2", "3", "d"]
    for folder in (small_dir, odd_dir):
        votes = read_table(spark, folder, "raw_votes")
        want = plain_search([tuple(r) for r in votes.select("vote_id", "question", "description").collect()], jobs.VOTE_SEARCH_TEXT)
        found = jobs.search_votes(spark, folder).collect()
        assert len(found) == len(want) and all(abs(want[r.vote_id] - r.score) < 2e-6 for r in found)
        assert [r.position for r in sorted(found, key=lambda r: (-r.score, r.vote_id))] == list(range(1, len(found) + 1))
        assert bag(tuple(r) for r in search_votes(votes.union(votes), "ŪKI žemės").collect()) == bag(tuple(r) for r in found)
    assert search_votes(votes, " - ").count() == 0


def test_all_fields_of_a_document():
    body = '\n<a x="" ž="1 &amp; 2">\n one<!-- no --> two <b/><b y="3"><![CDATA[ <c> ]]></b> three </a>'
    assert sorted(fields_of(body)) == [(0, "/a", "one two  three "), (0, "/a/@x", ""), (0, "/a/@ž", "1 & 2"), (2, "/a/b", "<c>"), (2, "/a/b/@y", "3")]


def test_new_fields_are_reported_once(spark):
    store = TableStore(spark, new_work_folder(spark, "warehouse"))
    schema = "doc_id long, endpoint string, body string"
    first = spark.createDataFrame([(1, "terms", '<a x="1"/>'), (2, "terms", "<a/>")], schema)
    rows, added = load_all_fields(store, first)
    assert [tuple(r) for r in rows.collect()] == [(1, "terms", 0, "/a/@x", "1")] and [tuple(r) for r in added.collect()] == [("terms", "/a/@x")]
    both = first.union(spark.createDataFrame([(3, "terms", '<a x="2"><new>n</new></a>'), (4, "members", '<a x="1"/>')], schema))
    rows, added = load_all_fields(store, both)
    assert rows.count() == 4 and bag(tuple(r) for r in added.collect()) == bag([("terms", "/a/new"), ("members", "/a/@x")])
    rows, added = load_all_fields(store, both)
    assert rows.count() == 4 and added.count() == 0
