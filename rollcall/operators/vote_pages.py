"""The page behind every vote link: the vote, its tally and how each member voted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions import columns as C
from rollcall.operators.models import model_ballots

TALLY = ("n_total", "n_for", "n_against", "n_abstained")
BALLOTS = "array<struct<member_id: string, member_name: string, faction: string, choice: string>>"


def vote_pages(raw_votes: DataFrame, raw_ballots: DataFrame) -> DataFrame:
    """One row per vote id, showing its occurrence with the smallest row id.

    ``items`` lists the question and stage of every occurrence, and ``ballots`` the shown
    occurrence's ballots in stored order; votes by consensus have none. Both lists are
    short: a vote has a few occurrences, and each member one ballot.
    """
    shown = F.struct("row_id", "vote_time", "is_consensus", C.vote_subject("description").alias("subject"),
                     C.vote_outcome("description").alias("outcome"), *[C.whole_number(c).alias(c) for c in TALLY])
    pages = (raw_votes.groupBy("vote_id")
             .agg(F.min(shown).alias("shown"), F.sort_array(F.collect_set(F.struct("question", "stage"))).alias("items"))
             .select("vote_id", "shown.*", "items"))
    ballot = F.struct("list_idx", "row_id", "member_id", C.full_name("first_name", "last_name").alias("member_name"),
                      "faction", C.choice_label("choice").alias("choice"))
    ballots = (model_ballots(raw_ballots, raw_votes)
               .groupBy(F.col("parent_id").alias("row_id")).agg(F.sort_array(F.collect_list(ballot)).alias("ballots")))
    page_ballots = F.transform("ballots", lambda b: F.struct(*[b[c].alias(c) for c in ("member_id", "member_name", "faction", "choice")]))
    return (pages.join(ballots, "row_id", "left")
            .select("vote_id", "vote_time", "is_consensus", "subject", "outcome", *TALLY, "items",
                    F.coalesce(page_ballots, F.array().cast(BALLOTS)).alias("ballots")))
