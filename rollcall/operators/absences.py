"""Unbroken runs of votes that a member missed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions import vocabulary as V
from rollcall.operators.bulk import tag_terms
from rollcall.operators.models import filter_roll_call, model_ballots
from rollcall.operators.ranking import numbered


def absence_streaks(raw_ballots: DataFrame, raw_votes: DataFrame, terms: DataFrame, as_of: str = V.DEFAULT_AS_OF) -> DataFrame:
    """Every longest run of roll-call votes in which a member has ballots but no choice, per term.

    A vote's time is the earliest of its stored copies; votes without one are left
    out. Within a run, a vote's number among all the member's votes and its number
    among the missed ones differ by the same amount, so runs are groups and no task needs
    all votes of a member.
    """
    times = filter_roll_call(raw_votes).groupBy("vote_id").agg(F.min("vote_time").alias("vote_time")).where("vote_time is not null")
    cast = (model_ballots(raw_ballots, raw_votes).groupBy("member_id", "vote_id").agg(F.bool_and(F.col("choice").isNull()).alias("missed")))
    rows = cast.join(tag_terms(times, terms, as_of, with_all_terms=False), "vote_id")
    member, order = ["term_name", "member_id"], [F.col("vote_time"), F.col("vote_id")]
    among_all = numbered(rows, member, order).withColumnRenamed("position", "place").where("missed")
    run = F.col("place") - F.col("position")
    return (numbered(among_all, member, order).groupBy(*member, run.alias("run"))
            .agg(F.min(F.struct("vote_time", "vote_id")).alias("first"), F.max("vote_time").alias("last_time"), F.count("*").alias("n_votes"))
            .select(*member, F.col("first.vote_id").alias("first_vote_id"), F.col("first.vote_time").alias("first_time"), "last_time", "n_votes"))


def absence_streaks_sql(as_of: str = V.DEFAULT_AS_OF) -> str:
    """SQL stating the expected rows (DuckDB), used by the tests."""
    from rollcall.operators.models import MODEL_BALLOTS_SQL, MODEL_TERMS_SQL
    return f"""
WITH times AS (SELECT vote_id, min(vote_time) AS vote_time FROM raw_votes WHERE is_consensus IS FALSE GROUP BY vote_id),
cast_votes AS (SELECT member_id, vote_id, bool_and(choice IS NULL) AS missed FROM ({MODEL_BALLOTS_SQL}) GROUP BY ALL),
tagged AS (
  SELECT DISTINCT t.term_name, c.*, v.vote_time FROM cast_votes c JOIN times v USING (vote_id) JOIN ({MODEL_TERMS_SQL}) t
  ON v.vote_time >= CAST(t.start_date AS TIMESTAMP) AND v.vote_time <= CAST(coalesce(t.end_date, DATE '{as_of}' + 1) AS TIMESTAMP)),
runs AS (
  SELECT *, count(*) FILTER (NOT missed) OVER (PARTITION BY term_name, member_id ORDER BY vote_time, vote_id) AS run FROM tagged)
SELECT term_name, member_id, arg_min(vote_id, (vote_time, vote_id)) AS first_vote_id, min(vote_time) AS first_time, max(vote_time) AS last_time, count(*) AS n_votes
FROM runs WHERE missed GROUP BY term_name, member_id, run"""
