"""Faction reports: which faction a member voted in, and how often with it.

Ballots record the member's faction at the time of each vote, so faction
membership over time and party discipline both come from the ballot table.

The faction line of a vote is the single most frequent recorded choice among
the faction's ballots (for, against or abstained); a tie or a faction without
any recorded choice has no line.  Lines are a partial aggregate per
(vote row, faction), and each ballot is matched back to its line by an
equi-join on the same keys, so no group of ballots is gathered into one task
and no pairs of members are formed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions import columns as C
from rollcall.functions import vocabulary as V
from rollcall.operators.bulk import tag_terms
from rollcall.operators.models import ballots_by_vote

RECORDED = (V.CHOICE_FOR, V.CHOICE_AGAINST, V.CHOICE_ABSTAINED)


def _greatest_name(c: str = "member_name"):
    """The greatest recorded name of a group (NULL when none).

    A set of a member's few distinct names keeps the aggregate hash-based;
    ``max`` of a string would sort every row of the group instead.
    """
    return F.array_max(F.collect_set(c))


def member_faction_history(raw_ballots: DataFrame, raw_votes: DataFrame, terms: DataFrame,
                           as_of: str = V.DEFAULT_AS_OF) -> DataFrame:
    """Per member, term and faction: ballots, distinct votes and the first and last vote time.

    Every stored ballot of a stored vote with a time counts, consensus votes
    included, since any ballot list shows the member's faction.  A blank
    faction is NULL.  A member who switched factions within a term has one
    row per faction, and the times show when each spell began and ended.
    """
    parents = raw_votes.select(F.col("row_id").alias("_vote_row_id"), "vote_id", "vote_time")
    rows = (raw_ballots
            .select("member_id", C.full_name("first_name", "last_name").alias("member_name"),
                    C.blank_to_null("faction").alias("faction"), "parent_id")
            .join(parents, F.col("parent_id") == F.col("_vote_row_id"), "inner")
            .select("member_id", "member_name", "faction", "vote_id", "vote_time"))
    tagged = tag_terms(rows, terms, as_of, with_all_terms=False)
    return (tagged.groupBy("member_id", "term_name", "faction")
            .agg(_greatest_name().alias("member_name"),
                 F.count(F.lit(1)).alias("n_ballots"),
                 F.count_distinct("vote_id").alias("n_votes"),
                 F.min("vote_time").alias("first_vote_time"),
                 F.max("vote_time").alias("last_vote_time"))
            .select("member_id", "member_name", "term_name", "faction", "n_ballots", "n_votes",
                    "first_vote_time", "last_vote_time"))


def _recorded(ballots: DataFrame) -> DataFrame:
    """Ballots with a faction and one of the three recorded choices."""
    faction = C.blank_to_null("faction")
    return (ballots.filter(faction.isNotNull() & F.col("choice").isin(*RECORDED))
            .withColumn("faction", faction))


def faction_lines(ballots: DataFrame) -> DataFrame:
    """(parent_id, faction, faction_line, n_recorded, n_line) for every faction in every vote.

    ``ballots`` is the ballot model (roll-call votes only).  ``faction_line``
    is NULL on a tie; ``n_line`` is the number of ballots of the top choice.
    """
    c = F.col("choice")
    counts = (_recorded(ballots).groupBy("parent_id", "faction")
              .agg(*[F.count(F.when(c == v, 1)).alias(f"_n{i}") for i, v in enumerate(RECORDED)]))
    n = [F.col(f"_n{i}") for i in range(len(RECORDED))]
    top = F.greatest(*n)
    n_at_top = sum((x == top).cast("int") for x in n)
    line = F.when(n_at_top == 1, F.coalesce(*[F.when(x == top, F.lit(v))
                                              for x, v in zip(n, RECORDED)]))
    return counts.select("parent_id", "faction", line.alias("faction_line"),
                         sum(n).alias("n_recorded"), top.alias("n_line"))


def faction_loyalty(ballots: DataFrame) -> DataFrame:
    """How often each member voted with their faction's line, per member and faction.

    Only votes where the member made a recorded choice and the faction had a
    line count.  ``loyalty`` is ``n_with_line / n_compared``.
    """
    lines = faction_lines(ballots).filter(F.col("faction_line").isNotNull())
    mine = _recorded(ballots).select(
        "member_id", C.full_name("first_name", "last_name").alias("member_name"),
        "faction", "parent_id", "choice")
    matched = mine.join(lines.select("parent_id", "faction", "faction_line"),
                        ["parent_id", "faction"], "inner")
    return (matched.groupBy("member_id", "faction")
            .agg(_greatest_name().alias("member_name"),
                 F.count(F.lit(1)).alias("n_compared"),
                 F.count(F.when(F.col("choice") == F.col("faction_line"), 1)).alias("n_with_line"))
            .select("member_id", "member_name", "faction", "n_compared", "n_with_line",
                    (F.col("n_with_line") / F.col("n_compared")).cast("double").alias("loyalty")))


def faction_agreement(raw_ballots: DataFrame, raw_votes: DataFrame, terms: DataFrame, as_of: str) -> DataFrame:
    """How often each two factions had the same line, per term, where both had one.

    Pairs are formed among the few factions of one vote, never among members.
    """
    lines = (faction_lines(ballots_by_vote(raw_ballots, raw_votes)).filter(F.col("faction_line").isNotNull())
             .select("parent_id", F.struct("faction", "faction_line").alias("line"))
             .groupBy("parent_id").agg(F.sort_array(F.collect_list("line")).alias("lines")))
    times = tag_terms(raw_votes.select(F.col("row_id").alias("parent_id"), "vote_time"), terms, as_of, with_all_terms=False)
    pairs = (lines.join(times.select("parent_id", "term_name").hint("shuffle_hash"), "parent_id")
             .select("term_name", "lines", F.posexplode("lines").alias("place", "a"))
             .select("term_name", "a", F.explode(F.slice("lines", F.col("place") + 2, F.size("lines"))).alias("b")))
    same = F.count(F.when(F.col("a.faction_line") == F.col("b.faction_line"), 1))
    return (pairs.groupBy("term_name", F.col("a.faction").alias("faction_a"), F.col("b.faction").alias("faction_b"))
            .agg(F.count("*").alias("n_votes"), same.alias("n_same"))
            .withColumn("share", F.col("n_same") / F.col("n_votes")))


# ---------------------------------------------------------------------------
# SQL stating the expected rows (DuckDB), used by the tests.

def member_faction_history_sql(as_of: str = V.DEFAULT_AS_OF) -> str:
    from rollcall.operators.models import MODEL_TERMS_SQL
    a = f"CAST('{as_of}' AS DATE)"
    return f"""WITH terms AS ({MODEL_TERMS_SQL}),
options AS (
  SELECT term_name, CAST(start_date AS TIMESTAMP) AS lo,
         CAST(COALESCE(end_date, {a} + 1) AS TIMESTAMP) AS hi
  FROM terms),
rows AS (
  SELECT b.member_id, b.first_name || ' ' || b.last_name AS member_name,
         NULLIF(b.faction, '') AS faction, v.vote_id, v.vote_time
  FROM raw_ballots b JOIN raw_votes v ON b.parent_id = v.row_id)
SELECT r.member_id, max(r.member_name) AS member_name, o.term_name, r.faction,
       count(*) AS n_ballots, count(DISTINCT r.vote_id) AS n_votes,
       min(r.vote_time) AS first_vote_time, max(r.vote_time) AS last_vote_time
FROM rows r JOIN options o ON r.vote_time BETWEEN o.lo AND o.hi
GROUP BY r.member_id, o.term_name, r.faction"""


def faction_loyalty_sql() -> str:
    from rollcall.operators.models import MODEL_BALLOTS_SQL
    return f"""WITH ballots AS ({MODEL_BALLOTS_SQL}),
recorded AS (
  SELECT member_id, first_name || ' ' || last_name AS member_name, NULLIF(faction, '') AS faction,
         parent_id, choice
  FROM ballots
  WHERE NULLIF(faction, '') IS NOT NULL AND choice IN ('Už', 'Prieš', 'Susilaikė')),
counts AS (
  SELECT parent_id, faction, choice, count(*) AS n,
         rank() OVER (PARTITION BY parent_id, faction ORDER BY count(*) DESC) AS rnk
  FROM recorded GROUP BY parent_id, faction, choice),
lines AS (
  SELECT parent_id, faction, any_value(choice) AS faction_line
  FROM counts WHERE rnk = 1
  GROUP BY parent_id, faction HAVING count(*) = 1)
SELECT r.member_id, max(r.member_name) AS member_name, r.faction,
       count(*) AS n_compared,
       count(*) FILTER (WHERE r.choice = l.faction_line) AS n_with_line,
       CAST(count(*) FILTER (WHERE r.choice = l.faction_line) AS DOUBLE) / count(*) AS loyalty
FROM recorded r JOIN lines l ON r.parent_id = l.parent_id AND r.faction = l.faction
GROUP BY r.member_id, r.faction"""
