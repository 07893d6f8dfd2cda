"""Laws of the load jobs: idempotent merges, resumable and repeatable vote loads."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rollcall.plans import loads
from rollcall.plans.store import TableStore
from rollcall.session import new_work_folder
from rollcall.sources.feed import land_feed_documents
from rollcall.streaming.votes import VoteStream
from rollcall.tables import read_table
from tests.helpers import bag


def store(spark, folder):
    return TableStore(spark, new_work_folder(spark, "test-warehouse"), seed=folder)


def rows(df):
    return bag(tuple(r) for r in df.collect())


def test_merging_members_twice_equals_once(spark, small_dir):
    s = store(spark, small_dir)
    feed = read_table(spark, small_dir, "feed_docs")
    loads.ingest_members(s, feed)
    once = rows(s.read("raw_members"))
    loads.ingest_members(s, feed)
    assert rows(s.read("raw_members")) == once
    batch_ids = loads.member_batch(feed).select("member_id").distinct()
    per_id = s.read("raw_members").join(batch_ids, "member_id", "left_semi").groupBy("member_id").count()
    assert per_id.filter("count <> 1").count() == 0


def test_vote_load_appends_ballots_and_votes_once(spark, small_dir):
    s = store(spark, small_dir)
    feed = read_table(spark, small_dir, "feed_docs")
    since = loads.read_mark(s)
    landed = loads.land(s, feed)
    before_votes = s.read("raw_votes").count()
    first = loads.VoteLoad.stage(s, landed, since, f"{s.root}/stage-1")
    written = {w.table_name: w.n_rows for w in first.run()}
    assert written["raw_votes"] == first.votes.count() > 0
    assert written["raw_ballots"] == first.ballots.count()
    # Every ballot points to a vote row of the load, positions without gaps.
    ids = first.votes.select(F.col("row_id").alias("parent_id"))
    assert first.ballots.join(ids, "parent_id", "left_anti").count() == 0
    gaps = first.ballots.groupBy("parent_id").agg(
        (F.max("list_idx") + 1 - F.count(F.lit(1))).alias("gap")).filter("gap <> 0")
    assert gaps.count() == 0
    # A second run from the same mark selects nothing new.
    second = loads.VoteLoad.stage(s, landed, since, f"{s.root}/stage-2")
    second.run()
    assert s.read("raw_votes").count() == before_votes + written["raw_votes"]
    assert s.read("raw_votes").groupBy("row_id").count().filter("count > 1").count() == 0


def test_interrupted_load_resumes_to_the_same_rows(spark, small_dir):
    feed = read_table(spark, small_dir, "feed_docs")
    whole = store(spark, small_dir)
    since = loads.read_mark(whole)
    full = loads.VoteLoad.stage(whole, loads.land(whole, feed), since, f"{whole.root}/stage")
    full.run()
    want = rows(full.report())

    for stop in ("some_ballots", "ballots", "some_votes"):
        s = store(spark, small_dir)
        landed = loads.land(s, feed)
        first = loads.VoteLoad.stage(s, landed, since, f"{s.root}/stage-first")
        if stop == "some_ballots":
            s.append("raw_ballots", first.ballots.filter(F.col("list_idx") == 0))
        else:
            first.append_ballots()
        if stop == "some_votes":
            top = first.votes.agg(F.max("sitting_id")).first()[0]
            s.append("raw_votes", first.votes.filter(F.col("sitting_id") == top))
        rerun = loads.VoteLoad.stage(s, landed, since, f"{s.root}/stage-rerun")
        rerun.run()
        assert rows(rerun.report()) == want, stop
        assert s.read("raw_ballots").groupBy("row_id").count().filter("count > 1").count() == 0


def repeated_ids(s):
    return [s.read(t).groupBy("row_id").count().filter("count > 1").count() for t in ("raw_votes", "raw_ballots")]


def test_backfill_after_a_full_run_stores_nothing_twice(spark, small_dir):
    s = store(spark, small_dir)
    feed = read_table(spark, small_dir, "feed_docs")
    before = repeated_ids(s)
    loads.full_refresh_run(s, feed, f"{s.root}/work")
    stored = s.read("raw_votes").select("vote_id").distinct().checkpoint()
    landed = loads.land(s, feed)
    back = loads.VoteLoad.stage(s, landed, "2000-01-01 00:00:00", f"{s.root}/stage-back")
    assert back.votes.count() > 0
    assert back.votes.join(stored, "vote_id", "left_semi").count() == 0
    back.run()
    assert repeated_ids(s) == before
    again = loads.VoteLoad.stage(s, landed, "2000-01-01 00:00:00", f"{s.root}/stage-again")
    assert again.votes.count() == 0
    assert [w.n_rows for w in again.run()] == [0, 0]


def test_stopped_load_completes_after_the_sittings_moved_on(spark, small_dir):
    s = store(spark, small_dir)
    landed = loads.land(s, read_table(spark, small_dir, "feed_docs"))
    since, before = loads.read_mark(s), repeated_ids(s)
    first = loads.VoteLoad.stage(s, landed, since, f"{s.root}/stage-first")
    first.append_ballots()
    loads.ingest_sittings(s, landed)
    rerun = loads.VoteLoad.stage(s, landed, since, f"{s.root}/stage-rerun")
    written = {w.table_name: w.n_rows for w in rerun.run()}
    assert written == {"raw_ballots": 0, "raw_votes": first.votes.count()}
    assert repeated_ids(s) == before


def test_stream_restarted_after_new_sittings_keeps_its_cutoff(spark, small_dir, tmp_path):
    s = store(spark, small_dir)
    feed = read_table(spark, small_dir, "feed_docs")
    landed, before = loads.land(s, feed), repeated_ids(s)
    want = rows(loads.VoteLoad.stage(s, landed, loads.read_mark(s), f"{s.root}/stage").votes)
    half = feed.agg(F.percentile("doc_id", 0.5)).first()[0]
    source = str(tmp_path / "feed")
    feed.filter(F.col("doc_id") <= half).coalesce(1).write.parquet(source)
    VoteStream(s, f"{s.root}/stream").run(source, f"{s.root}/checkpoint", file_glob="*.parquet")
    loads.ingest_sittings(s, landed)
    feed.filter(F.col("doc_id") > half).coalesce(1).write.mode("append").parquet(source)
    stream = VoteStream(s, f"{s.root}/stream")
    stream.run(source, f"{s.root}/checkpoint", file_glob="*.parquet")
    assert rows(stream.emitted()) == want
    assert repeated_ids(s) == before


def test_full_run_twice_appends_no_vote_twice(spark, small_dir):
    s = store(spark, small_dir)
    feed = read_table(spark, small_dir, "feed_docs")
    first = {w.table_name: w for w in loads.full_refresh_run(s, feed, f"{s.root}/work")}
    assert first["raw_votes"].n_rows > 0
    assert {w.mode for w in first.values()} >= {"replace", "merge", "append", "view"}
    second = {w.table_name: w for w in loads.full_refresh_run(s, feed, f"{s.root}/work")}
    assert second["raw_votes"].n_rows == 0 and second["raw_ballots"].n_rows == 0


def test_failed_vote_load_writes_nothing(spark, odd_dir):
    s = store(spark, odd_dir)
    feed = read_table(spark, odd_dir, "feed_docs")
    landed = loads.land(s, feed)
    since = loads.read_mark(s)
    with pytest.raises(Exception, match="no landed result"):
        loads.VoteLoad.stage(s, landed, since, f"{s.root}/stage")
    assert loads.read_mark(s) == since
    assert s.read("raw_votes").count() == read_table(spark, odd_dir, "raw_votes").count()


def test_repair_twice_changes_nothing(spark, odd_dir):
    s = store(spark, odd_dir)
    once = rows(loads.repair_duplicate_votes(s))
    assert rows(loads.repair_duplicate_votes(s)) == once
    kept = s.read("raw_votes").select(F.col("row_id").alias("parent_id"))
    orphans_before = read_table(spark, odd_dir, "raw_ballots").join(
        read_table(spark, odd_dir, "raw_votes").select(F.col("row_id").alias("parent_id")),
        "parent_id", "left_anti").count()
    orphans_after = s.read("raw_ballots").join(kept, "parent_id", "left_anti").count()
    assert orphans_after == orphans_before


def test_stream_in_many_batches_equals_batch_load(spark, small_dir, tmp_path):
    feed = read_table(spark, small_dir, "feed_docs")
    s = store(spark, small_dir)
    since = loads.read_mark(s)
    batch = loads.VoteLoad.stage(s, loads.land(s, feed), since, f"{s.root}/stage")
    # The feed split into files of about forty fetches each, in doc_id order.
    src = tmp_path / "feed"
    n = feed.count()
    for i, lo in enumerate(range(0, n, 40)):
        (feed.orderBy("doc_id").offset(lo).limit(40)
         .coalesce(1).write.parquet(str(src / f"part-{i:03d}")))
        # File streams read one folder; move each part file up under a sortable name.
    files = sorted(src.glob("part-*/*.parquet"))
    for i, f in enumerate(files):
        f.rename(src / f"feed-{i:03d}.parquet")
    t = store(spark, small_dir)
    stream = VoteStream(t, f"{t.root}/stream", since)
    stream.run(str(src), f"{t.root}/checkpoint", max_files_per_trigger=1, file_glob="feed-*.parquet")
    assert rows(stream.emitted()) == rows(batch.votes)
    # Restarting the drained stream emits nothing new.
    stream.run(str(src), f"{t.root}/checkpoint", max_files_per_trigger=1, file_glob="feed-*.parquet")
    assert t.read("raw_votes").groupBy("row_id").count().filter("count > 1").count() == 0


def test_published_views_show_refreshed_tables(spark, small_dir):
    s = store(spark, small_dir)
    counts = {w.table_name: w.n_rows for w in loads.publish_models(s)}
    assert counts["terms"] == read_table(spark, small_dir, "raw_terms").count()
    s.replace("raw_terms", s.read("raw_terms").limit(2))
    assert spark.table("terms").count() == 2


def test_exported_report_tables_read_back_whole(spark, small_dir):
    from rollcall.operators import models
    s = store(spark, small_dir)
    written = {w.table_name: w.n_rows for w in loads.export_report_tables(s)}
    facts = models.ballot_facts(read_table(spark, small_dir, "raw_ballots"),
                                read_table(spark, small_dir, "raw_votes"))
    assert written["facts"] == facts.count()
    assert rows(loads.read_report(s, "facts")) == rows(facts)
    votes = models.model_votes(read_table(spark, small_dir, "raw_votes"))
    assert rows(loads.read_report(s, "votes")) == rows(votes)


def test_scheduled_runs_continue_from_the_stored_mark(spark, small_dir):
    s = store(spark, small_dir)
    feed = read_table(spark, small_dir, "feed_docs")
    cutoffs = ["2026-01-01 00:00:00", "2100-01-01 00:00:00"]
    runs = loads.scheduled_runs(s, feed, s.root, cutoffs, "lasting").collect()
    first_start = loads.listed_sittings(loads.land(store(spark, small_dir), feed), cutoffs[0]).agg(F.max("start_time")).first()[0]
    assert {r["since"] for r in runs if r["run_no"] == 1} == {loads.high_water_mark(read_table(spark, small_dir, "raw_sittings")).first()[0]}
    assert {r["since"] for r in runs if r["run_no"] == 2} == {first_start}
    assert s.read("load_audit", "table_name STRING").count() == len(runs)
    # A later job of another session continues on the same warehouse; the views follow it.
    other = spark.newSession()
    later = TableStore(other, s.root, seed=small_dir)
    again = loads.scheduled_runs(later, read_table(other, small_dir, "feed_docs"), s.root, cutoffs[1:], "lasting").collect()
    assert {r["n_rows"] for r in again if r["mode"] == "append"} == {0}
    later.replace("raw_terms", later.read("raw_terms").limit(2))
    assert spark.newSession().table("lasting.terms").count() == 2


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_published_models_equal_the_model_functions(spark, which, request):
    from rollcall import jobs
    folder = request.getfixturevalue(which)
    loads.publish_models(store(spark, folder), "models_" + which)
    for name in ("terms", "members", "votes", "ballots"):
        model = getattr(jobs, f"model_{name}")(spark, folder)
        view = spark.table(f"models_{which}.{name}")
        assert view.dtypes == model.dtypes and rows(view) == rows(model)


def test_history_from_year_partitioned_facts_prunes_and_agrees(spark, small_dir, capsys):
    from rollcall import jobs
    from rollcall.operators import models, reports
    s = store(spark, small_dir)
    loads.export_report_tables(s)
    stored_facts = loads.read_report(s, "facts", with_year=True)
    terms = models.model_terms(read_table(spark, small_dir, "raw_terms"))
    term = sorted(r.term_name for r in reports.term_options(
        terms, jobs.ballot_facts(spark, small_dir), "Aistė Vėjelytė").collect())[0]
    pruned = reports.member_vote_history(terms, stored_facts, "Aistė Vėjelytė", term)
    plain = reports.member_vote_history(terms, jobs.ballot_facts(spark, small_dir),
                                        "Aistė Vėjelytė", term)
    assert rows(pruned) == rows(plain)
    window = reports.page_window(terms, stored_facts, "Aistė Vėjelytė", term, "2027-01-01")
    capsys.readouterr()
    reports.in_window(stored_facts, window).explain()
    assert "PartitionFilters: [isnotnull(vote_year" in capsys.readouterr().out


def test_published_terms_refuse_what_the_model_refuses(spark, small_dir):
    s = store(spark, small_dir)
    s.replace("raw_terms", spark.createDataFrame([("1", "T", "2020", "")], "term_id string, term_name string, start_date string, end_date string"))
    s.publish_to("bad_dates")
    with pytest.raises(Exception, match="not a valid"):
        spark.table("bad_dates.terms").collect()


def test_later_runs_land_new_documents_only(spark, small_dir):
    feed = read_table(spark, small_dir, "feed_docs")
    late = feed.agg(F.percentile("doc_id", 0.8)).first()[0]
    s = store(spark, small_dir)
    loads.land(s, feed.where(F.col("doc_id") <= late))
    first = s.last_segment(loads.LANDED)
    landed = loads.land(s, feed)
    assert s.last_segment(loads.LANDED) == first + 1
    added = spark.read.parquet(s.current_paths(loads.LANDED)[-1])
    assert added.count() == feed.where(F.col("doc_id") > late).count() < feed.count()
    assert rows(landed) == rows(land_feed_documents(feed))
    # A feed without the late documents gives its own latest ones again.
    assert rows(loads.land(s, feed.where(F.col("doc_id") <= late))) == rows(land_feed_documents(feed.where(F.col("doc_id") <= late)))


def test_appends_read_nothing_older_than_unfinished_loads(spark, small_dir, monkeypatch):
    s = store(spark, small_dir)
    feed = read_table(spark, small_dir, "feed_docs")
    landed, since = loads.land(s, feed), loads.read_mark(s)
    loads.VoteLoad.stage(s, landed, since, f"{s.root}/stage-1").run()
    looked_up = []
    read = s.read_since
    monkeypatch.setattr(s, "read_since", lambda name, segment: looked_up.append((name, segment)) or read(name, segment))
    again = loads.VoteLoad.stage(s, landed, since, f"{s.root}/stage-2")
    assert [w.n_rows for w in again.run()] == [0, 0]
    assert looked_up == [("raw_ballots", 1), ("raw_votes", 1)]


def test_preview_shows_exactly_what_a_refresh_changes(spark, small_dir):
    s = store(spark, small_dir)
    feed = read_table(spark, small_dir, "feed_docs")
    tables = ("raw_terms", "raw_sessions", "raw_members", "raw_sittings")

    def records():
        return {(t, *("" if v is None else f"={v}" for v in r)) for t in tables for r in s.read(t).collect()}

    before, preview = records(), loads.preview_refresh(s, feed).collect()
    assert records() == before
    landed = loads.land(s, feed)
    loads.ingest_terms(s, landed), loads.ingest_sessions(s, landed), loads.ingest_members(s, feed), loads.ingest_sittings(s, landed)
    after = records()
    found = {c: {(r.table_name, *("" if v is None else f"={v}" for v in r.record)) for r in preview if r.change == c} for c in ("added", "removed")}
    assert found == {"added": after - before, "removed": before - after} and len(preview) == sum(map(len, found.values()))
    assert loads.preview_refresh(s, feed).isEmpty()


def test_undone_runs_leave_tables_and_mark_as_before(spark, small_dir):
    s = store(spark, small_dir)
    feed = read_table(spark, small_dir, "feed_docs")

    def state():
        return {t: rows(s.read(t)) for t in loads.RAW_TABLES}, loads.read_mark(s)

    cutoffs = ["2026-01-01 00:00:00", "2027-01-01 00:00:00"]
    start = state()
    loads.scheduled_runs(s, feed, s.root, cutoffs[:1])
    first = state()
    audit = rows(loads.scheduled_runs(s, feed, s.root, cutoffs[1:]))
    second = state()
    undone = loads.undo_runs(s).collect()
    assert state() == first and {(r.table_name, r.n_rows, str(r.mark)) for r in undone} == {(t, sum(c.values()), first[1]) for t, c in first[0].items()}
    assert rows(loads.scheduled_runs(s, feed, s.root, cutoffs[1:])) == audit and state() == second
    with pytest.raises(ValueError, match="3 runs of 2"):
        loads.undo_runs(s, 3)
    assert state() == second
    loads.undo_runs(s, 2)
    assert state() == start
