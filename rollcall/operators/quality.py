"""Data-quality checks over the stored vote and member tables.

Each check returns the offending rows with enough keys to trace them, so a
data team can see what the models drop, pool or split, and why.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions import columns as C
from rollcall.functions import vocabulary as V
from rollcall.operators.models import COUNT_COLUMNS, VOTE_COLUMNS



def vote_outcome_labels(raw_votes: DataFrame) -> DataFrame:
    """Subject and outcome of every stored vote occurrence."""
    return raw_votes.select("row_id", "vote_id",
                            C.vote_subject("description").alias("subject"),
                            C.vote_outcome("description").alias("outcome"))


VOTE_OUTCOME_LABELS_SQL = """
SELECT row_id, vote_id, split_part(description, '–', 2) AS subject,
       CASE WHEN contains(description, 'Nepritarta') THEN 'Nepritarta'
            WHEN contains(description, 'Pritarta') THEN 'Pritarta' ELSE 'Kita' END AS outcome
FROM raw_votes
"""


def ballot_tallies(raw_ballots: DataFrame) -> DataFrame:
    """Counted tally per parent vote row, aggregated map-side before the shuffle."""
    c = F.col("choice")
    return raw_ballots.groupBy("parent_id").agg(
        F.count(F.lit(1)).alias("c_total"),
        F.count(F.when(c.isNotNull() & (c != ""), 1)).alias("c_voted"),
        F.count(F.when(c == V.CHOICE_FOR, 1)).alias("c_for"),
        F.count(F.when(c == V.CHOICE_AGAINST, 1)).alias("c_against"),
        F.count(F.when(c == V.CHOICE_ABSTAINED, 1)).alias("c_abstained"))


TALLY_PAIRS = (("n_total", "c_total"), ("n_voted", "c_voted"), ("n_for", "c_for"),
               ("n_against", "c_against"), ("n_abstained", "c_abstained"))


def tally_consistency(raw_votes: DataFrame, raw_ballots: DataFrame) -> DataFrame:
    """Vote rows whose stored tally is missing or differs from their ballots' counts."""
    counted = ballot_tallies(raw_ballots)
    votes = raw_votes.select("row_id", "vote_id",
                             *[C.whole_number(c).alias(c) for c in COUNT_COLUMNS])
    joined = votes.join(counted, votes["row_id"] == counted["parent_id"], "left")
    cols = ["row_id", "vote_id"]
    bad = None
    for n, c in TALLY_PAIRS:
        joined = joined.withColumn(c, F.coalesce(F.col(c), F.lit(0)).cast("bigint"))
        diff = F.col(n).isNull() | (F.col(n) != F.col(c))
        bad = diff if bad is None else bad | diff
        cols += [n, c]
    return joined.filter(bad).select(*cols)


def _int_sql(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+') THEN TRY_CAST({c} AS INTEGER) END"


TALLY_CONSISTENCY_SQL = f"""
WITH counted AS (
  SELECT parent_id, count(*) AS c_total,
         count(*) FILTER (WHERE choice IS NOT NULL AND choice <> '') AS c_voted,
         count(*) FILTER (WHERE choice = 'Už') AS c_for,
         count(*) FILTER (WHERE choice = 'Prieš') AS c_against,
         count(*) FILTER (WHERE choice = 'Susilaikė') AS c_abstained
  FROM raw_ballots GROUP BY parent_id),
v AS (
  SELECT row_id, vote_id, {_int_sql('n_total')} AS n_total, {_int_sql('n_voted')} AS n_voted,
         {_int_sql('n_for')} AS n_for, {_int_sql('n_against')} AS n_against,
         {_int_sql('n_abstained')} AS n_abstained
  FROM raw_votes),
j AS (
  SELECT v.*, coalesce(c.c_total, 0) AS c_total, coalesce(c.c_voted, 0) AS c_voted,
         coalesce(c.c_for, 0) AS c_for, coalesce(c.c_against, 0) AS c_against,
         coalesce(c.c_abstained, 0) AS c_abstained
  FROM v LEFT JOIN counted c ON v.row_id = c.parent_id)
SELECT row_id, vote_id, n_total, c_total, n_voted, c_voted, n_for, c_for, n_against, c_against,
       n_abstained, c_abstained
FROM j
WHERE n_total IS DISTINCT FROM c_total OR n_voted IS DISTINCT FROM c_voted
   OR n_for IS DISTINCT FROM c_for OR n_against IS DISTINCT FROM c_against
   OR n_abstained IS DISTINCT FROM c_abstained
"""


def orphan_ballots(raw_ballots: DataFrame, raw_votes: DataFrame) -> DataFrame:
    """Ballots the ballot model drops, with the reason for each."""
    votes = raw_votes.select(F.col("row_id").alias("_vote_row_id"), "is_consensus")
    j = raw_ballots.select("row_id", "parent_id", "member_id").join(
        votes, F.col("parent_id") == F.col("_vote_row_id"), "left")
    reason = (F.when(F.col("_vote_row_id").isNull(), F.lit("no_parent"))
              .when(F.col("is_consensus").isNull(), F.lit("flag_unknown"))
              .when(F.col("is_consensus"), F.lit("consensus")))
    return (j.withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .select("row_id", "parent_id", "member_id", "reason"))


ORPHAN_BALLOTS_SQL = """
SELECT b.row_id, b.parent_id, b.member_id,
       CASE WHEN v.row_id IS NULL THEN 'no_parent'
            WHEN v.is_consensus IS NULL THEN 'flag_unknown' ELSE 'consensus' END AS reason
FROM raw_ballots b LEFT JOIN raw_votes v ON b.parent_id = v.row_id
WHERE v.row_id IS NULL OR v.is_consensus IS NOT FALSE
"""


def member_name_conflicts(raw_members: DataFrame) -> DataFrame:
    """Ids recorded under several full names, and full names shared by several ids."""
    pairs = (raw_members
             .select("member_id", C.full_name("first_name", "last_name").alias("name"))
             .filter(F.col("name").isNotNull()).distinct())

    def many(key: str, item: str, kind: str) -> DataFrame:
        return (pairs.groupBy(key).agg(F.array_sort(F.collect_list(item)).alias("items"))
                .filter(F.size("items") >= 2)
                .select(F.lit(kind).alias("kind"), F.col(key).alias("value"), "items",
                        F.size("items").cast("int").alias("n")))

    return many("member_id", "name", "id_many_names").unionByName(
        many("name", "member_id", "name_many_ids"))


MEMBER_NAME_CONFLICTS_SQL = """
WITH pairs AS (
  SELECT DISTINCT member_id, first_name || ' ' || last_name AS name
  FROM raw_members WHERE first_name IS NOT NULL AND last_name IS NOT NULL)
SELECT 'id_many_names' AS kind, member_id AS value, list_sort(list(name)) AS items,
       CAST(count(*) AS INTEGER) AS n
FROM pairs GROUP BY member_id HAVING count(*) >= 2
UNION ALL
SELECT 'name_many_ids', name, list_sort(list(member_id)), CAST(count(*) AS INTEGER)
FROM pairs GROUP BY name HAVING count(*) >= 2
"""


def unknown_members(raw_ballots: DataFrame, raw_members: DataFrame) -> DataFrame:
    """Person ids with stored ballots that the member list does not know.

    Ballots are aggregated per id first (map-side), so the anti-join only sees
    one row per person.
    """
    per_id = raw_ballots.groupBy("member_id").agg(
        F.count(F.lit(1)).alias("n_ballots"),
        F.max("first_name").alias("first_name"),
        F.max("last_name").alias("last_name"))
    known = raw_members.select("member_id").distinct()
    return per_id.join(known, "member_id", "left_anti")


UNKNOWN_MEMBERS_SQL = """
SELECT member_id, count(*) AS n_ballots, max(first_name) AS first_name, max(last_name) AS last_name
FROM raw_ballots WHERE member_id NOT IN (SELECT member_id FROM raw_members WHERE member_id IS NOT NULL)
GROUP BY member_id
"""


def repair_duplicate_votes(raw_votes: DataFrame) -> DataFrame:
    """One row per group of vote copies (equal but for row_id), keeping the smallest id.

    Grouping treats NULLs as equal and compares text exactly.
    """
    same = [c for c in VOTE_COLUMNS if c != "row_id"]
    kept = raw_votes.groupBy(*same).agg(F.min("row_id").alias("row_id"))
    return kept.select(*VOTE_COLUMNS)


REPAIR_DUPLICATE_VOTES_SQL = """
SELECT sitting_id, stage, question, vote_id, started_at, ended_at, description, heading,
       is_closed, is_consensus, vote_time, n_voted, n_total, n_for, n_against, n_abstained,
       min(row_id) AS row_id
FROM raw_votes GROUP BY ALL
"""


def dropped_copies(raw_votes: DataFrame, repaired: DataFrame) -> DataFrame:
    """Row ids of vote copies that the repair removes."""
    return raw_votes.select("row_id").join(repaired.select("row_id"), "row_id", "left_anti")
