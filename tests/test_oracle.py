"""Every query with SQL stating its expected rows equals DuckDB over the same tables."""

from __future__ import annotations

import pytest

from rollcall import jobs
from rollcall.operators import absences, bulk, factions, models, quality, reports
from rollcall.plans import loads
from tests.conftest import duck
from tests.helpers import bag

CASES = {
    "model_terms": (jobs.model_terms, models.MODEL_TERMS_SQL),
    "model_votes": (jobs.model_votes, models.MODEL_VOTES_SQL),
    "model_members": (jobs.model_members, models.MODEL_MEMBERS_SQL),
    "model_ballots": (jobs.model_ballots, models.MODEL_BALLOTS_SQL),
    "ballot_facts": (jobs.ballot_facts, models.BALLOT_FACTS_SQL),
    "filter_roll_call": (jobs.filter_roll_call, models.FILTER_ROLL_CALL_SQL),
    "vote_outcome_labels": (jobs.vote_outcome_labels, quality.VOTE_OUTCOME_LABELS_SQL),
    "tally_consistency": (jobs.tally_consistency, quality.TALLY_CONSISTENCY_SQL),
    "orphan_ballots": (jobs.orphan_ballots, quality.ORPHAN_BALLOTS_SQL),
    "member_name_conflicts": (jobs.member_name_conflicts, quality.MEMBER_NAME_CONFLICTS_SQL),
    "unknown_members": (jobs.unknown_members, quality.UNKNOWN_MEMBERS_SQL),
    "repair_duplicate_votes": (jobs.repair_duplicate_votes, quality.REPAIR_DUPLICATE_VOTES_SQL),
    "member_active_terms": (jobs.member_active_terms, reports.member_active_terms_sql()),
    "term_options": (jobs.term_options, reports.term_options_sql()),
    "filter_term_window": (jobs.filter_term_window, reports.filter_term_window_sql()),
    "member_vote_history": (jobs.member_vote_history, reports.member_vote_history_sql()),
    "member_choice_share": (jobs.member_choice_share, reports.member_choice_share_sql()),
    "chamber_choice_share": (jobs.chamber_choice_share, reports.chamber_choice_share_sql()),
    "member_vs_chamber": (jobs.member_vs_chamber, reports.member_vs_chamber_sql()),
    "member_directory": (jobs.member_directory, reports.MEMBER_DIRECTORY_SQL),
    "vote_links": (jobs.vote_links, reports.VOTE_LINKS_SQL),
    "choice_counts": (jobs.choice_counts, reports.choice_counts_sql()),
    "stream_ballot_facts": (jobs.stream_ballot_facts, models.BALLOT_FACTS_SQL),
    "filter_member": (jobs.filter_member, reports.filter_member_sql()),
    "history_page": (jobs.history_page, reports.history_page_sql()),
    "next_history_page": (jobs.next_history_page, reports.history_page_sql(page=1)),
    "search_history": (jobs.search_history, reports.search_history_sql(jobs.HISTORY_SEARCH_TEXT)),
    "search_directory": (jobs.search_directory,
                         reports.search_directory_sql(jobs.DIRECTORY_SEARCH_TEXT)),
    "high_water_mark": (jobs.high_water_mark, loads.HIGH_WATER_MARK_SQL),
    "member_term_choice_counts": (jobs.member_term_choice_counts,
                                  bulk.member_term_choice_counts_sql()),
    "chamber_share_by_term": (jobs.chamber_share_by_term, bulk.chamber_share_by_term_sql()),
    "member_participation": (jobs.member_participation, bulk.member_participation_sql()),
    "all_member_active_terms": (jobs.all_member_active_terms, bulk.all_member_active_terms_sql()),
    "all_members_vs_chamber": (jobs.all_members_vs_chamber, bulk.all_members_vs_chamber_sql()),
    "all_history_first_pages": (jobs.all_history_first_pages, bulk.all_history_first_pages_sql()),
    "all_member_histories": (jobs.all_member_histories, bulk.all_member_histories_sql()),
    "faction_vote_breakdown": (jobs.faction_vote_breakdown, bulk.faction_vote_breakdown_sql()),
    "member_faction_history": (jobs.member_faction_history, factions.member_faction_history_sql()),
    "faction_loyalty": (jobs.faction_loyalty, factions.faction_loyalty_sql()),
    "absence_streaks": (jobs.absence_streaks, absences.absence_streaks_sql()),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_small_tables(spark, small_dir, name):
    job, sql = CASES[name]
    got = bag(tuple(r) for r in job(spark, small_dir).collect())
    want = bag(duck(small_dir).execute(sql).fetchall())
    assert got == want


@pytest.mark.parametrize("name", sorted(CASES))
def test_odd_tables(spark, odd_dir, name):
    job, sql = CASES[name]
    got = bag(tuple(r) for r in job(spark, odd_dir).collect())
    want = bag(duck(odd_dir).execute(sql).fetchall())
    assert got == want
