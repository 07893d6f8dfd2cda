"""Runnable jobs: each takes a session and a warehouse folder and returns a DataFrame.

The warehouse folder holds the stored tables as ``<table>.parquet`` (see
``rollcall.tables``).  Report jobs use the default page parameters; the
functions in ``rollcall.operators`` take any parameters.  Jobs that must leave
a table behind (quarantines, histories, loads) write it under a fresh folder in
the shared work root and return the table as read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions import vocabulary as V
from rollcall.operators import absences, bulk, factions, follow_up, models, positions, quality, reports
from rollcall.operators import vote_pages as pages
from rollcall.operators import vote_search
from rollcall.plans import crawl, history_pages, kept_counts, loads
from rollcall.plans.store import TableStore
from rollcall.sources import feed, fields, xml
from rollcall.session import new_work_folder
from rollcall.tables import read_table, stream_path


def _facts(spark: SparkSession, folder: str) -> DataFrame:
    return models.ballot_facts(read_table(spark, folder, "raw_ballots"),
                               read_table(spark, folder, "raw_votes"))


def _terms(spark: SparkSession, folder: str) -> DataFrame:
    return models.model_terms(read_table(spark, folder, "raw_terms"))


def stored(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at a new ``path`` and return it as read back."""
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    back = df.sparkSession.read.schema(df.schema).parquet(path)
    return back.select(*df.columns)


# -- models ------------------------------------------------------------------

def model_terms(spark: SparkSession, folder: str) -> DataFrame:
    return _terms(spark, folder)


def model_votes(spark: SparkSession, folder: str) -> DataFrame:
    return models.model_votes(read_table(spark, folder, "raw_votes"))


def model_members(spark: SparkSession, folder: str) -> DataFrame:
    return models.model_members(read_table(spark, folder, "raw_members"))


def model_ballots(spark: SparkSession, folder: str) -> DataFrame:
    return models.model_ballots(read_table(spark, folder, "raw_ballots"),
                                read_table(spark, folder, "raw_votes"))


def _ballots_by_vote(spark: SparkSession, folder: str) -> DataFrame:
    """The ballot model with all ballots of a vote in one task."""
    return models.ballots_by_vote(read_table(spark, folder, "raw_ballots"),
                                  read_table(spark, folder, "raw_votes"))


def ballot_facts(spark: SparkSession, folder: str) -> DataFrame:
    return _facts(spark, folder)


def filter_roll_call(spark: SparkSession, folder: str) -> DataFrame:
    return models.filter_roll_call(read_table(spark, folder, "raw_votes"))


#: Example search: agriculture, typed without diacritics and word endings.
VOTE_SEARCH_TEXT = "zemes uki"


def search_votes(spark: SparkSession, folder: str) -> DataFrame:
    return vote_search.search_votes(read_table(spark, folder, "raw_votes"), VOTE_SEARCH_TEXT)


def absence_streaks(spark: SparkSession, folder: str) -> DataFrame:
    return absences.absence_streaks(read_table(spark, folder, "raw_ballots"), read_table(spark, folder, "raw_votes"), _terms(spark, folder))


def question_stages(spark: SparkSession, folder: str) -> DataFrame:
    return follow_up.question_stages(read_table(spark, folder, "raw_votes"))


# -- quality -----------------------------------------------------------------

def vote_outcome_labels(spark: SparkSession, folder: str) -> DataFrame:
    return quality.vote_outcome_labels(read_table(spark, folder, "raw_votes"))


def tally_consistency(spark: SparkSession, folder: str) -> DataFrame:
    return quality.tally_consistency(read_table(spark, folder, "raw_votes"),
                                     read_table(spark, folder, "raw_ballots"))


def orphan_ballots(spark: SparkSession, folder: str) -> DataFrame:
    """Dropped ballots, written to a quarantine table."""
    dropped = quality.orphan_ballots(read_table(spark, folder, "raw_ballots"),
                                     read_table(spark, folder, "raw_votes"))
    return stored(dropped, new_work_folder(spark, "quarantine-orphan-ballots"))


def member_name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.member_name_conflicts(read_table(spark, folder, "raw_members"))


def unknown_members(spark: SparkSession, folder: str) -> DataFrame:
    return quality.unknown_members(read_table(spark, folder, "raw_ballots"),
                                   read_table(spark, folder, "raw_members"))


# -- member pages ------------------------------------------------------------

def filter_member(spark: SparkSession, folder: str) -> DataFrame:
    return reports.filter_member(_facts(spark, folder), V.DEFAULT_MEMBER)


def member_active_terms(spark: SparkSession, folder: str) -> DataFrame:
    return reports.member_active_terms(_terms(spark, folder), _facts(spark, folder),
                                       V.DEFAULT_MEMBER, V.DEFAULT_AS_OF)


def term_options(spark: SparkSession, folder: str) -> DataFrame:
    return reports.term_options(_terms(spark, folder), _facts(spark, folder),
                                V.DEFAULT_MEMBER, V.DEFAULT_AS_OF)


def filter_term_window(spark: SparkSession, folder: str) -> DataFrame:
    return reports.filter_term_window(_terms(spark, folder), _facts(spark, folder))


def member_vote_history(spark: SparkSession, folder: str) -> DataFrame:
    return reports.member_vote_history(_terms(spark, folder), _facts(spark, folder))


def history_page(spark: SparkSession, folder: str) -> DataFrame:
    return reports.member_history_page(_terms(spark, folder), _facts(spark, folder))


# Example search text of the history search: a policy area in the questions.
HISTORY_SEARCH_TEXT = "energetikos"
# Example search text of the directory search: part of a surname.
DIRECTORY_SEARCH_TEXT = "vėj"


def search_history(spark: SparkSession, folder: str) -> DataFrame:
    return reports.search_history(member_vote_history(spark, folder), HISTORY_SEARCH_TEXT)


def member_choice_share(spark: SparkSession, folder: str) -> DataFrame:
    return reports.member_choice_share(_terms(spark, folder), _facts(spark, folder))


def chamber_choice_share(spark: SparkSession, folder: str) -> DataFrame:
    return reports.chamber_choice_share(_terms(spark, folder), _facts(spark, folder))


def member_vs_chamber(spark: SparkSession, folder: str) -> DataFrame:
    return reports.member_vs_chamber(_terms(spark, folder), _facts(spark, folder))


def member_directory(spark: SparkSession, folder: str) -> DataFrame:
    return reports.member_directory(model_members(spark, folder))


def search_directory(spark: SparkSession, folder: str) -> DataFrame:
    return reports.search_directory(member_directory(spark, folder), DIRECTORY_SEARCH_TEXT)


def vote_links(spark: SparkSession, folder: str) -> DataFrame:
    return reports.vote_links(read_table(spark, folder, "raw_votes"))


def choice_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.choice_counts(_facts(spark, folder))


# -- all members at once -----------------------------------------------------

def all_members_vs_chamber(spark: SparkSession, folder: str) -> DataFrame:
    return bulk.all_members_vs_chamber(_facts(spark, folder), _terms(spark, folder))


def all_member_active_terms(spark: SparkSession, folder: str) -> DataFrame:
    return bulk.all_member_active_terms(_facts(spark, folder), _terms(spark, folder))


def all_history_first_pages(spark: SparkSession, folder: str) -> DataFrame:
    return bulk.all_history_first_pages(_facts(spark, folder), _terms(spark, folder))


def member_term_choice_counts(spark: SparkSession, folder: str) -> DataFrame:
    return bulk.member_term_choice_counts(_facts(spark, folder), _terms(spark, folder))


def chamber_share_by_term(spark: SparkSession, folder: str) -> DataFrame:
    return bulk.chamber_share_by_term(_facts(spark, folder), _terms(spark, folder))


def faction_vote_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return bulk.faction_vote_breakdown(_ballots_by_vote(spark, folder))


def member_participation(spark: SparkSession, folder: str) -> DataFrame:
    return bulk.member_participation(_facts(spark, folder), _terms(spark, folder))


def member_faction_history(spark: SparkSession, folder: str) -> DataFrame:
    return factions.member_faction_history(read_table(spark, folder, "raw_ballots"),
                                           read_table(spark, folder, "raw_votes"),
                                           _terms(spark, folder))


def faction_loyalty(spark: SparkSession, folder: str) -> DataFrame:
    return factions.faction_loyalty(_ballots_by_vote(spark, folder))


def faction_agreement(spark: SparkSession, folder: str) -> DataFrame:
    return factions.faction_agreement(read_table(spark, folder, "raw_ballots"), read_table(spark, folder, "raw_votes"),
                                      _terms(spark, folder), V.DEFAULT_AS_OF)


def member_positions(spark: SparkSession, folder: str) -> DataFrame:
    return positions.member_positions(read_table(spark, folder, "raw_ballots"), read_table(spark, folder, "raw_votes"),
                                      _terms(spark, folder), V.DEFAULT_AS_OF)


def vote_pages(spark: SparkSession, folder: str) -> DataFrame:
    return pages.vote_pages(read_table(spark, folder, "raw_votes"), read_table(spark, folder, "raw_ballots"))


def all_member_histories(spark: SparkSession, folder: str) -> DataFrame:
    """Every member's numbered histories, stored partitioned by member for lookup."""
    hist = bulk.all_member_histories(_facts(spark, folder), _terms(spark, folder))
    return stored(hist, new_work_folder(spark, "member-histories"), ["member_name"])


def next_history_page(spark: SparkSession, folder: str) -> DataFrame:
    """The second page of a member's history, read from the stored histories of all members."""
    histories = history_pages.store_histories(bulk.all_member_histories(_facts(spark, folder), _terms(spark, folder)),
                                              new_work_folder(spark, "history-pages"), in_order=True)
    return history_pages.page_after(histories, after=V.HISTORY_PAGE_SIZE)


# -- feed documents and extraction ---------------------------------------------

def _feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feed_docs")


def _store(spark: SparkSession, folder: str):
    return TableStore(spark, new_work_folder(spark, "warehouse"), seed=folder)


def _landed(spark: SparkSession, folder: str) -> DataFrame:
    return loads.land(_store(spark, folder), _feed(spark, folder))


def vote_result_changes(spark: SparkSession, folder: str) -> DataFrame:
    return xml.vote_result_changes(_feed(spark, folder))


def validate_feed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Status of every fetch; documents that are not 'ok' go to a quarantine table."""
    checked = stored(feed.validate_feed_documents(_feed(spark, folder)), new_work_folder(spark, "feed-status"))
    checked.filter(F.col("status") != "ok").write.parquet(
        new_work_folder(spark, "quarantine-feed-docs"))
    return checked


def land_feed_documents(spark: SparkSession, folder: str) -> DataFrame:
    return _landed(spark, folder)


def crawl_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Every request of a crawl for votes after the stored mark, answered by the landed documents."""
    since = str(high_water_mark(spark, folder).first()["mark"])
    return crawl.crawl(spark, crawl.answers_from(_landed(spark, folder)), since, new_work_folder(spark, "crawl"))


def load_all_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Every field of the documents that loads parse, stored whether or not a table has a column for it."""
    store = _store(spark, folder)
    return fields.load_all_fields(store, loads.land(store, _feed(spark, folder)))[0]


def missed_votes(spark: SparkSession, folder: str) -> DataFrame:
    mark = high_water_mark(spark, folder).first()["mark"]
    return follow_up.missed_votes(_landed(spark, folder), read_table(spark, folder, "raw_votes"), mark)


def quarantine_malformed(spark: SparkSession, folder: str) -> DataFrame:
    return stored(feed.quarantine_malformed(_feed(spark, folder)), new_work_folder(spark, "quarantine-members"))


def extract_agenda_votes(spark: SparkSession, folder: str) -> DataFrame:
    return xml.extract_agenda_votes(_landed(spark, folder))


def extract_vote_results(spark: SparkSession, folder: str) -> DataFrame:
    return xml.extract_vote_results(_landed(spark, folder))


def split_child_table(spark: SparkSession, folder: str) -> DataFrame:
    return xml.split_child_table(xml.extract_vote_results(_landed(spark, folder)))


def join_vote_results(spark: SparkSession, folder: str) -> DataFrame:
    landed = _landed(spark, folder)
    return xml.join_vote_results(xml.extract_agenda_votes(landed), xml.extract_vote_results(landed))


def assign_row_ids(spark: SparkSession, folder: str) -> DataFrame:
    joined = join_vote_results(spark, folder)
    return xml.assign_row_ids(joined).select(*xml.AGENDA_KEY, "vote_id", "row_id")


def label_question(spark: SparkSession, folder: str) -> DataFrame:
    return xml.label_question(xml.extract_agenda_votes(_landed(spark, folder)))


def flag_consensus(spark: SparkSession, folder: str) -> DataFrame:
    return xml.flag_consensus(xml.extract_agenda_votes(_landed(spark, folder)))


def flag_closed(spark: SparkSession, folder: str) -> DataFrame:
    return xml.flag_closed(join_vote_results(spark, folder))


def high_water_mark(spark: SparkSession, folder: str) -> DataFrame:
    return loads.high_water_mark(read_table(spark, folder, "raw_sittings"))


def filter_new_sittings(spark: SparkSession, folder: str) -> DataFrame:
    store = _store(spark, folder)
    since = loads.read_mark(store)
    return loads.filter_new_sittings(xml.extract_sittings(loads.land(store, _feed(spark, folder))),
                                     since)


# -- loads ---------------------------------------------------------------------

def ingest_terms(spark: SparkSession, folder: str) -> DataFrame:
    store = _store(spark, folder)
    loads.ingest_terms(store, loads.land(store, _feed(spark, folder)))
    return store.read("raw_terms")


def ingest_sessions(spark: SparkSession, folder: str) -> DataFrame:
    store = _store(spark, folder)
    loads.ingest_sessions(store, loads.land(store, _feed(spark, folder)))
    return store.read("raw_sessions")


def ingest_members(spark: SparkSession, folder: str) -> DataFrame:
    store = _store(spark, folder)
    loads.ingest_members(store, _feed(spark, folder), f"{store.root}/quarantine-members")
    return store.read("raw_members")


def ingest_sittings(spark: SparkSession, folder: str) -> DataFrame:
    store = _store(spark, folder)
    loads.ingest_sittings(store, loads.land(store, _feed(spark, folder)))
    return store.read("raw_sittings")


def _vote_load(spark: SparkSession, folder: str, since: str | None = None):
    store = _store(spark, folder)
    if since is None:
        since = loads.read_mark(store)
    landed = loads.land(store, _feed(spark, folder))
    load = loads.VoteLoad.stage(store, landed, since, f"{store.root}/staging-votes")
    load.run()
    return load


def ingest_new_votes(spark: SparkSession, folder: str) -> DataFrame:
    return _vote_load(spark, folder).votes


def ingest_new_ballots(spark: SparkSession, folder: str) -> DataFrame:
    return _vote_load(spark, folder).ballots


def member_page_after_load(spark: SparkSession, folder: str) -> DataFrame:
    """The member against the chamber, from kept counts to which a vote load has added its own ballots."""
    store = _store(spark, folder)
    kept_counts.update(store)
    landed = loads.land(store, _feed(spark, folder))
    loads.VoteLoad.stage(store, landed, loads.read_mark(store), f"{store.root}/staging-votes").run()
    kept_counts.update(store)
    return kept_counts.member_vs_chamber(store)


# Example backfill cutoff, earlier than the stored mark.
BACKFILL_SINCE = "2023-07-01 00:00:00"


def backfill_votes_since(spark: SparkSession, folder: str) -> DataFrame:
    return _vote_load(spark, folder, BACKFILL_SINCE).votes


def refresh_tables(spark: SparkSession, folder: str) -> DataFrame:
    store = _store(spark, folder)
    written = loads.refresh_tables(store, _feed(spark, folder), store.root)
    return loads.written_frame(spark, written)


def preview_refresh(spark: SparkSession, folder: str) -> DataFrame:
    return loads.preview_refresh(_store(spark, folder), _feed(spark, folder))


def full_refresh_run(spark: SparkSession, folder: str) -> DataFrame:
    store = _store(spark, folder)
    written = loads.full_refresh_run(store, _feed(spark, folder), store.root)
    return loads.written_frame(spark, written, with_status=True)


#: Example schedule: one run for all sittings before each of these times.
RUN_CUTOFFS = ("2026-01-01 00:00:00", "2027-01-01 00:00:00")


def scheduled_runs(spark: SparkSession, folder: str, warehouse: str | None = None, database: str = "rollcall") -> DataFrame:
    """Scheduled loads on a lasting warehouse that starts from the tables in ``folder``.

    ``warehouse`` is the folder that keeps the results between jobs (a new one if not
    given), and the models are published in the catalog's ``database``.
    """
    store = TableStore(spark, warehouse or new_work_folder(spark, "warehouse"), seed=folder)
    return loads.scheduled_runs(store, _feed(spark, folder), store.root, RUN_CUTOFFS, database)


def undo_run(spark: SparkSession, folder: str, runs: int = 1) -> DataFrame:
    """Scheduled runs on a new warehouse, of which the latest are taken back."""
    warehouse = new_work_folder(spark, "warehouse")
    scheduled_runs(spark, folder, warehouse)
    return loads.undo_runs(TableStore(spark, warehouse, seed=folder), runs)


def publish_models(spark: SparkSession, folder: str) -> DataFrame:
    written = loads.publish_models(_store(spark, folder))
    return (loads.written_frame(spark, written)
            .select(F.col("table_name").alias("model_name"), "n_rows"))


def export_report_tables(spark: SparkSession, folder: str) -> DataFrame:
    written = loads.export_report_tables(_store(spark, folder))
    return loads.written_frame(spark, written).select("table_name", "n_rows")


def repair_duplicate_votes(spark: SparkSession, folder: str) -> DataFrame:
    return loads.repair_duplicate_votes(_store(spark, folder))


# -- streaming -------------------------------------------------------------------

def stream_vote_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """The streaming vote load over the fetched documents, drained once."""
    from rollcall.streaming.votes import VoteStream
    store = _store(spark, folder)
    stream = VoteStream(store, f"{store.root}/vote-stream")
    stream.run(stream_path(folder, "feed_docs"), f"{store.root}/vote-stream-checkpoint")
    return stream.emitted()


def stream_ballot_facts(spark: SparkSession, folder: str) -> DataFrame:
    """The fact table kept from the streams of stored ballots and votes."""
    from rollcall.streaming.facts import FactStream
    stream = FactStream(spark, new_work_folder(spark, "fact-stream"))
    stream.run(stream_path(folder, "raw_ballots"), stream_path(folder, "raw_votes"))
    return stream.facts()


def normalize_names(spark: SparkSession, folder: str) -> DataFrame:
    """Vote result tallies with their feed attribute names made SQL-safe ASCII."""
    from rollcall.sources.names import normalize_names as ascii_columns
    parsed = xml.parse(_landed(spark, folder), "vote_results", xml.RESULTS_SCHEMA,
                       F.col("request_key").alias("bals_id"))
    tally = parsed.select("bals_id", "x.`SeimoNariųBalsavimas`.BendriBalsavimoRezultatai.*")
    return ascii_columns(tally)
