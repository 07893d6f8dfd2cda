"""Member pages from kept counts equal those from all facts, whatever was loaded or repaired."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from rollcall.operators import models, reports
from rollcall.plans import kept_counts, loads
from rollcall.plans.store import TableStore
from rollcall.session import new_work_folder
from rollcall.tables import read_table
from tests.helpers import bag


def page_is_right(s, **page) -> bool:
    facts = models.ballot_facts(s.read("raw_ballots"), s.read("raw_votes"))
    want = reports.member_vs_chamber(models.model_terms(s.read("raw_terms")), facts, **page).collect()
    return len(want) > 0 and bag(map(tuple, kept_counts.member_vs_chamber(s, **page).collect())) == bag(map(tuple, want))


def test_counts_follow_loads_and_repairs(spark, small_dir, monkeypatch):
    s = TableStore(spark, new_work_folder(spark, "test-warehouse"), seed=small_dir)
    kept_counts.update(s)
    assert page_is_right(s)
    landed = loads.land(s, read_table(spark, small_dir, "feed_docs"))
    load = loads.VoteLoad.stage(s, landed, loads.read_mark(s), f"{s.root}/stage")
    # The load stops between its ballots and its votes, and an update comes in between.
    load.append_ballots()
    kept_counts.update(s)
    assert page_is_right(s)
    load.append_votes()
    kept_counts.update(s)
    assert page_is_right(s)
    added = [spark.read.parquet(s.segment_path(kept_counts.COUNTS, r["counts"])).agg(F.sum("n")).first()[0] for r in kept_counts.updates(s)]
    timed = load.votes.where("not is_consensus and vote_time is not null").select(F.col("row_id").alias("parent_id"))
    assert added[1:] == [None, load.ballots.join(timed, "parent_id", "left_semi").count()]
    # An update without news adds nothing, and many updates become one.
    monkeypatch.setattr(kept_counts, "MERGED_AFTER", 3)
    kept_counts.update(s)
    assert len(kept_counts.updates(s)) == 1 and page_is_right(s)
    loads.repair_duplicate_votes(s)
    kept_counts.update(s)
    assert len(kept_counts.updates(s)) == 1 and page_is_right(s)


def test_votes_at_midnight_count_in_both_terms(spark):
    # Terms that meet at midnight, a vote on the border, one after it and a repeated vote row, made up for the test.
    s = TableStore(spark, new_work_folder(spark, "test-warehouse"))
    s.replace("raw_terms", spark.createDataFrame([("1", "A", "2020-01-01", "2021-01-01"), ("2", "B", "2021-01-01", "")], "term_id string, term_name string, start_date string, end_date string"))

    def votes(*rows):
        df = spark.createDataFrame([*rows], "row_id string, vote_time timestamp_ntz").withColumn("is_consensus", F.lit(False))
        missing = [c for c in models.VOTE_COLUMNS if c not in df.columns]
        return df.withColumns({c: F.lit(None) for c in missing})

    def ballots(*rows):
        df = spark.createDataFrame([*rows], "first_name string, choice string, parent_id string").withColumn("last_name", F.lit("X"))
        return df.withColumns({c: F.lit(None) for c in ("member_id", "faction", "list_idx", "row_id")})

    border = dt.datetime(2021, 1, 1)
    s.replace("raw_votes", votes(("v1", border), ("v2", border + dt.timedelta(seconds=1)), ("v3", None)))
    s.replace("raw_ballots", ballots(("O", "Už", "v1"), ("O", "Prieš", "v2"), ("P", "", "v2"), ("O", "Už", "v3"), ("P", "Už", "v4"), (None, "Už", "v1"), ("O", "Už", None)))
    kept_counts.update(s)
    assert page_is_right(s, member="O X", term="A") and page_is_right(s, member="O X", term="B")
    # A vote that ballots waited for, then a second row of a counted vote.
    s.append("raw_votes", votes(("v4", border)))
    kept_counts.update(s)
    assert len(kept_counts.updates(s)) == 2 and page_is_right(s, member="P X", term="A")
    s.append("raw_votes", votes(("v1", border)))
    kept_counts.update(s)
    assert len(kept_counts.updates(s)) == 1 and page_is_right(s, member="O X", term="A")
