"""The four cleaned models and the ballot fact table.

Each model is a lazy DataFrame over the stored raw tables; Catalyst prunes the
columns a caller does not use and pushes filters into the Parquet scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions import columns as C

COUNT_COLUMNS = ("n_voted", "n_total", "n_for", "n_against", "n_abstained")

VOTE_COLUMNS = (
    "sitting_id", "stage", "question", "vote_id", "started_at", "ended_at",
    "description", "heading", "is_closed", "is_consensus", "vote_time",
    *COUNT_COLUMNS, "row_id",
)

FACT_COLUMNS = ("member_name", "choice", "question", "subject", "vote_time",
                "score", "outcome", "vote_id")


def model_terms(raw_terms: DataFrame) -> DataFrame:
    """Terms with typed validity dates; a blank end means the term is open."""
    return raw_terms.select(
        "term_id",
        "term_name",
        C.strict_date("start_date", "start_date").alias("start_date"),
        C.strict_date(C.blank_to_null("end_date"), "end_date").alias("end_date"),
    )


MODEL_TERMS_SQL = """
SELECT term_id, term_name,
       CAST(start_date AS DATE) AS start_date,
       CAST(NULLIF(end_date, '') AS DATE) AS end_date
FROM raw_terms
"""


def model_votes(raw_votes: DataFrame) -> DataFrame:
    """Every stored vote occurrence, consensus votes included, with INT tallies."""
    cols = [C.whole_number(c).alias(c) if c in COUNT_COLUMNS else F.col(c)
            for c in VOTE_COLUMNS]
    return raw_votes.select(*cols)


def _whole_number_sql(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+') "
            f"THEN TRY_CAST({c} AS INTEGER) END AS {c}")


MODEL_VOTES_SQL = (
    "SELECT sitting_id, stage, question, vote_id, started_at, ended_at, description, heading,\n"
    "       is_closed, is_consensus, vote_time,\n       "
    + ",\n       ".join(_whole_number_sql(c) for c in COUNT_COLUMNS)
    + ",\n       row_id\nFROM raw_votes\n"
)


def model_members(raw_members: DataFrame) -> DataFrame:
    """One row per person id and recorded name and gender, with the greatest link.

    Grouping on the exact values makes a renamed person, or one recorded with a
    trailing space, show up as separate rows, as the reports see them.
    """
    return (raw_members
            .groupBy("member_id", "first_name", "last_name", "gender")
            .agg(F.max("bio_url").alias("bio_url"))
            .select("member_id",
                    C.full_name("first_name", "last_name").alias("member_name"),
                    "gender", "bio_url"))


MODEL_MEMBERS_SQL = """
SELECT member_id, first_name || ' ' || last_name AS member_name, gender, max(bio_url) AS bio_url
FROM raw_members
GROUP BY member_id, first_name, last_name, gender
"""


def filter_roll_call(votes: DataFrame) -> DataFrame:
    """Roll-call votes only: the consensus flag is false (true and NULL drop)."""
    return votes.filter(F.col("is_consensus") == F.lit(False))


FILTER_ROLL_CALL_SQL = "SELECT * FROM raw_votes WHERE is_consensus IS FALSE"


def _roll_call_parents(raw_votes: DataFrame, *extra: str) -> DataFrame:
    return filter_roll_call(raw_votes).select(F.col("row_id").alias("_vote_row_id"),
                                              "vote_id", *extra)


def model_ballots(raw_ballots: DataFrame, raw_votes: DataFrame) -> DataFrame:
    """Ballots of roll-call votes with their vote id; orphans and consensus drop.

    The vote side keeps only two columns, so the shuffle of the join moves little
    beyond the ballots themselves.
    """
    parents = _roll_call_parents(raw_votes)
    return (raw_ballots
            .join(parents, F.col("parent_id") == F.col("_vote_row_id"), "inner")
            .select("member_id", "first_name", "last_name", "faction",
                    C.blank_to_null("choice").alias("choice"),
                    "parent_id", "list_idx", "row_id", "vote_id"))


#: Ballots that a task gets where all ballots of a vote must meet.
BALLOTS_PER_TASK = 500_000


def ballots_by_vote(raw_ballots: DataFrame, raw_votes: DataFrame) -> DataFrame:
    """``model_ballots`` with all ballots of a vote in one task.

    Groups by ``parent_id`` then need no other shuffle. The number of tasks grows with
    the number of ballots, so the votes and groups that a task holds don't.
    """
    cores = raw_ballots.sparkSession.sparkContext.defaultParallelism
    dealt = raw_ballots.repartition(max(cores, raw_ballots.count() // BALLOTS_PER_TASK + 1), "parent_id")
    return model_ballots(dealt, raw_votes.hint("shuffle_hash"))


MODEL_BALLOTS_SQL = """
SELECT b.member_id, b.first_name, b.last_name, b.faction, NULLIF(b.choice, '') AS choice,
       b.parent_id, b.list_idx, b.row_id, v.vote_id
FROM raw_ballots b JOIN raw_votes v ON b.parent_id = v.row_id
WHERE v.is_consensus IS FALSE
"""


def ballot_facts(raw_ballots: DataFrame, raw_votes: DataFrame) -> DataFrame:
    """The fact table behind every member report: who voted how, on what, when."""
    parents = _roll_call_parents(raw_votes, "question", "vote_time", "description")
    choice = C.blank_to_null("choice")
    return (raw_ballots
            .select("first_name", "last_name", "choice", "parent_id")
            .join(parents, F.col("parent_id") == F.col("_vote_row_id"), "inner")
            .select(C.full_name("first_name", "last_name").alias("member_name"),
                    C.choice_label(choice).alias("choice"),
                    "question",
                    C.vote_subject("description").alias("subject"),
                    "vote_time",
                    C.choice_score(choice).alias("score"),
                    C.vote_outcome("description").alias("outcome"),
                    "vote_id"))


BALLOT_FACTS_SQL = """
SELECT b.first_name || ' ' || b.last_name AS member_name,
       COALESCE(NULLIF(b.choice, ''), 'Nebalsavo') AS choice,
       v.question,
       split_part(v.description, '–', 2) AS subject,
       v.vote_time,
       CASE NULLIF(b.choice, '') WHEN 'Už' THEN 1 WHEN 'Susilaikė' THEN 0
            WHEN 'Prieš' THEN -1 ELSE -2 END AS score,
       CASE WHEN contains(v.description, 'Nepritarta') THEN 'Nepritarta'
            WHEN contains(v.description, 'Pritarta') THEN 'Pritarta' ELSE 'Kita' END AS outcome,
       v.vote_id
FROM raw_ballots b JOIN raw_votes v ON b.parent_id = v.row_id
WHERE v.is_consensus IS FALSE
"""

# The fact table as a named subquery, for the report SQL built on top of it.
FACTS_CTE = f"facts AS ({BALLOT_FACTS_SQL})"
