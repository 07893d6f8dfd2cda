"""Reports for every member and term at once.

A member page answers one member and one term.  These jobs answer all of them
in one pass: the facts are tagged with every term they fall in (a broadcast
range join against the small term table), then aggregated with partial
(map-side) aggregation, so a member who cast a large share of all ballots only
adds rows to per-task hash tables and never gathers in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions import vocabulary as V
from rollcall.operators import intervals as I
from rollcall.operators.ranking import first_k
from rollcall.operators.reports import HISTORY_COLUMNS, history_order, history_rows

TERM_KEY = ("term_name", "start_date", "end_date")


def tag_terms(facts: DataFrame, terms: DataFrame, as_of: str, with_all_terms: bool,
              keep_unmatched: bool = False) -> DataFrame:
    """Facts paired with the name of each term (and optionally 'Visos') they fall in.

    A fact counts once for a name, also where several terms of that name overlap.
    With ``keep_unmatched`` a fact outside every term keeps one row whose name
    is NULL, so the members of such facts are not lost.
    """
    how = "left" if keep_unmatched else "inner"
    return I.tag_names(facts, I.term_intervals(terms, as_of, with_all_terms), how=how)


def term_choice_counts(facts: DataFrame, terms: DataFrame, as_of: str) -> DataFrame:
    """Facts per (member_name, term_name, choice), untagged facts under a NULL name."""
    tagged = tag_terms(facts.select("member_name", "choice", "vote_time"), terms, as_of,
                       with_all_terms=True, keep_unmatched=True)
    return (tagged.groupBy("member_name", "term_name", "choice")
            .agg(F.count(F.lit(1)).alias("n")))


def _share(n: str, *partition: str):
    return (F.col(n) / F.sum(n).over(Window.partitionBy(*partition))).cast("double")


def all_members_vs_chamber(facts: DataFrame, terms: DataFrame,
                           as_of: str = V.DEFAULT_AS_OF) -> DataFrame:
    """The flagship comparison for every member and each of the member's options."""
    # One small row per (member, term, choice); written once so the four uses below
    # do not each rescan the facts.
    counts = term_choice_counts(facts, terms, as_of).checkpoint(eager=True)
    members = counts.filter(F.col("member_name").isNotNull()).select("member_name").distinct()
    in_term = counts.filter(F.col("term_name").isNotNull())
    chamber = (in_term.groupBy("term_name", "choice").agg(F.sum("n").alias("n"))
               .withColumn("share", _share("n", "term_name")).drop("n"))
    mine = (in_term.filter(F.col("member_name").isNotNull())
            .withColumn("share", _share("n", "member_name", "term_name")).drop("n"))
    # Members without a fact in any term still have the all-time option.
    options = (mine.select("member_name", "term_name")
               .unionByName(members.withColumn("term_name", F.lit(V.ALL_TERMS))).distinct())
    member_rows = mine.select(F.col("member_name").alias("member"), "term_name",
                              "member_name", "choice", "share")
    chamber_rows = (options.join(chamber, "term_name")
                    .select(F.col("member_name").alias("member"), "term_name",
                            F.lit(V.CHAMBER_LABEL).alias("member_name"), "choice", "share"))
    return member_rows.unionByName(chamber_rows).distinct()


def all_member_active_terms(facts: DataFrame, terms: DataFrame,
                            as_of: str = V.DEFAULT_AS_OF) -> DataFrame:
    """(member_name, term) for every member and model term holding one of their facts."""
    tagged = I.tag_intervals(facts.filter(F.col("member_name").isNotNull()).select("member_name", "vote_time"),
                             I.term_intervals(terms, as_of, with_all_terms=False))
    return tagged.select("member_name", *TERM_KEY).distinct()


def member_term_choice_counts(facts: DataFrame, terms: DataFrame,
                              as_of: str = V.DEFAULT_AS_OF) -> DataFrame:
    """Facts per member name, term name ('Visos' included) and choice."""
    tagged = tag_terms(facts.select("member_name", "choice", "vote_time"), terms, as_of,
                       with_all_terms=True)
    return (tagged.groupBy("member_name", "term_name", "choice")
            .agg(F.count(F.lit(1)).alias("n")))


def chamber_share_by_term(facts: DataFrame, terms: DataFrame,
                          as_of: str = V.DEFAULT_AS_OF) -> DataFrame:
    """Chamber-wide share of each choice in every term and in 'Visos'."""
    tagged = tag_terms(facts.select("choice", "vote_time"), terms, as_of, with_all_terms=True)
    counts = tagged.groupBy("term_name", "choice").agg(F.count(F.lit(1)).alias("n"))
    return counts.select("term_name", "choice", _share("n", "term_name").alias("share"))


def member_participation(facts: DataFrame, terms: DataFrame,
                         as_of: str = V.DEFAULT_AS_OF) -> DataFrame:
    """Ballots, non-votes and the share with a recorded choice per member and term."""
    tagged = tag_terms(facts.filter(F.col("member_name").isNotNull())
                       .select("member_name", "choice", "vote_time"),
                       terms, as_of, with_all_terms=True)
    agg = tagged.groupBy("member_name", "term_name").agg(
        F.count(F.lit(1)).alias("n_ballots"),
        F.count(F.when(F.col("choice") == V.CHOICE_NOT_VOTED, 1)).alias("n_not_voted"))
    return agg.withColumn(
        "voted_share",
        ((F.col("n_ballots") - F.col("n_not_voted")) / F.col("n_ballots")).cast("double"))


def faction_vote_breakdown(ballots: DataFrame) -> DataFrame:
    """Choice counts per faction in every roll-call vote occurrence."""
    c = F.col("choice")
    known = (V.CHOICE_FOR, V.CHOICE_AGAINST, V.CHOICE_ABSTAINED)
    return ballots.groupBy("parent_id", "vote_id", "faction").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(c == V.CHOICE_FOR, 1)).alias("n_for"),
        F.count(F.when(c == V.CHOICE_AGAINST, 1)).alias("n_against"),
        F.count(F.when(c == V.CHOICE_ABSTAINED, 1)).alias("n_abstained"),
        F.count(F.when(c.isNull(), 1)).alias("n_not_voted"),
        F.count(F.when(c.isNotNull() & ~c.isin(*known), 1)).alias("n_other"))


def all_history_first_pages(facts: DataFrame, terms: DataFrame, as_of: str = V.DEFAULT_AS_OF,
                            size: int = V.HISTORY_PAGE_SIZE) -> DataFrame:
    """The ``size`` newest facts of every member's all-time history."""
    all_terms = I.with_bounds(I.all_terms_option(facts.sparkSession, as_of), as_of)
    rows = I.tag_intervals(facts.filter(F.col("member_name").isNotNull()), all_terms)
    rows = rows.drop("lo", "hi")
    top = first_k(history_rows(rows, "member_name"), ["member_name"], history_order(), size)
    return top.select("member_name", "position", *HISTORY_COLUMNS)


def all_member_histories(facts: DataFrame, terms: DataFrame,
                         as_of: str = V.DEFAULT_AS_OF) -> DataFrame:
    """Every member's history for each of the member's term options, numbered.

    A history may be too long for one task, so its days are dealt out in order and each
    fact travels once, whatever the number of its terms. How many rows of a term come on
    later days is counted beforehand and travels along, as a row without a time.
    """
    day = [F.col("member_name"), F.col("day")]
    named = (I.with_names(facts.filter(F.col("member_name").isNotNull()), I.term_intervals(terms, as_of, with_all_terms=True))
             .withColumn("day", F.to_date("vote_time")))
    later = Window.partitionBy("member_name", "term_name").orderBy(F.col("day").desc()).rowsBetween(Window.unboundedPreceding, -1)
    counts = (named.select(*day, F.explode("term_names").alias("term_name")).groupBy(*day, "term_name").agg(F.count("*").alias("n"))
              .select(*day, F.array("term_name").alias("term_names"), F.coalesce(F.sum("n").over(later), F.lit(0)).alias("later")))
    dealt = named.unionByName(counts, allowMissingColumns=True).repartitionByRange(F.col("member_name"), F.col("day").desc())
    in_day = Window.partitionBy(*day, "term_name").orderBy(*history_order())
    all_day = in_day.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rows = (dealt.withColumn("term_name", F.explode("term_names"))
            .withColumn("position", (F.max("later").over(all_day) + F.row_number().over(in_day)).cast("int"))
            .filter(F.col("vote_time").isNotNull()))
    return (history_rows(rows, "member_name", "term_name", "position")
            .select("member_name", "term_name", "position", *HISTORY_COLUMNS))


# ---------------------------------------------------------------------------
# SQL stating the expected rows (DuckDB), used by the tests.

def _tagged_ctes(as_of: str) -> str:
    from rollcall.operators.models import FACTS_CTE, MODEL_TERMS_SQL
    a = f"CAST('{as_of}' AS DATE)"
    return f"""{FACTS_CTE},
terms AS ({MODEL_TERMS_SQL}),
options AS (
  SELECT term_name, start_date, end_date, FALSE AS all_terms,
         CAST(start_date AS TIMESTAMP) AS lo,
         CAST(COALESCE(end_date, {a} + 1) AS TIMESTAMP) AS hi
  FROM terms
  UNION ALL
  SELECT 'Visos', DATE '1970-01-01', {a} + 1, TRUE,
         TIMESTAMP '1970-01-01 00:00:00', CAST({a} + 1 AS TIMESTAMP)),
tagged AS (
  SELECT f.*, o.term_name, o.start_date, o.end_date, o.all_terms
  FROM facts f JOIN options o ON f.vote_time BETWEEN o.lo AND o.hi)"""


HISTORY_ORDER_SQL = ("vote_time DESC NULLS LAST, vote_id ASC NULLS LAST, question ASC NULLS LAST, "
                     "subject ASC NULLS LAST, choice ASC NULLS LAST")


def member_term_choice_counts_sql(as_of: str = V.DEFAULT_AS_OF) -> str:
    return f"""WITH {_tagged_ctes(as_of)}
SELECT member_name, term_name, choice, count(*) AS n FROM tagged GROUP BY ALL"""


def chamber_share_by_term_sql(as_of: str = V.DEFAULT_AS_OF) -> str:
    return f"""WITH {_tagged_ctes(as_of)}
SELECT term_name, choice, CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY term_name) AS share
FROM tagged GROUP BY term_name, choice"""


def member_participation_sql(as_of: str = V.DEFAULT_AS_OF) -> str:
    return f"""WITH {_tagged_ctes(as_of)}
SELECT member_name, term_name, count(*) AS n_ballots,
       count(*) FILTER (WHERE choice = 'Nebalsavo') AS n_not_voted,
       CAST(count(*) - count(*) FILTER (WHERE choice = 'Nebalsavo') AS DOUBLE) / count(*) AS voted_share
FROM tagged WHERE member_name IS NOT NULL GROUP BY member_name, term_name"""


def all_member_active_terms_sql(as_of: str = V.DEFAULT_AS_OF) -> str:
    return f"""WITH {_tagged_ctes(as_of)}
SELECT DISTINCT member_name, term_name, start_date, end_date
FROM tagged WHERE NOT all_terms AND member_name IS NOT NULL"""


def all_members_vs_chamber_sql(as_of: str = V.DEFAULT_AS_OF) -> str:
    return f"""WITH {_tagged_ctes(as_of)},
counts AS (SELECT member_name, term_name, start_date, end_date, all_terms, choice, count(*) AS n
           FROM tagged GROUP BY ALL),
members AS (SELECT DISTINCT member_name FROM facts WHERE member_name IS NOT NULL),
opts AS (
  SELECT DISTINCT member_name, term_name, start_date, end_date, all_terms FROM counts
  WHERE member_name IS NOT NULL AND NOT all_terms
  UNION
  SELECT member_name, 'Visos', DATE '1970-01-01', CAST('{as_of}' AS DATE) + 1, TRUE FROM members),
mine AS (
  SELECT member_name AS member, term_name, member_name, choice,
         CAST(n AS DOUBLE) / sum(n) OVER (PARTITION BY member_name, term_name, start_date, end_date, all_terms) AS share
  FROM counts WHERE member_name IS NOT NULL),
chamber AS (
  SELECT term_name, start_date, end_date, all_terms, choice,
         CAST(sum(n) AS DOUBLE) / sum(sum(n)) OVER (PARTITION BY term_name, start_date, end_date, all_terms) AS share
  FROM counts GROUP BY term_name, start_date, end_date, all_terms, choice)
SELECT * FROM mine
UNION
SELECT o.member_name, o.term_name, 'Vidurkis', c.choice, c.share
FROM opts o JOIN chamber c
  ON o.term_name = c.term_name AND o.start_date = c.start_date
 AND o.end_date IS NOT DISTINCT FROM c.end_date AND o.all_terms = c.all_terms"""


def all_history_first_pages_sql(as_of: str = V.DEFAULT_AS_OF, size: int = V.HISTORY_PAGE_SIZE) -> str:
    return f"""WITH {_tagged_ctes(as_of)},
numbered AS (
  SELECT member_name,
         CAST(row_number() OVER (PARTITION BY member_name ORDER BY {HISTORY_ORDER_SQL}) AS INTEGER) AS position,
         choice, question, subject, outcome, vote_time, score, '/balsavimai/' || vote_id AS vote_link
  FROM tagged WHERE all_terms AND member_name IS NOT NULL)
SELECT * FROM numbered WHERE position <= {size}"""


def all_member_histories_sql(as_of: str = V.DEFAULT_AS_OF) -> str:
    return f"""WITH {_tagged_ctes(as_of)}
SELECT member_name, term_name,
       CAST(row_number() OVER (PARTITION BY member_name, term_name ORDER BY {HISTORY_ORDER_SQL}) AS INTEGER) AS position,
       choice, question, subject, outcome, vote_time, score, '/balsavimai/' || vote_id AS vote_link
FROM tagged WHERE member_name IS NOT NULL"""


def faction_vote_breakdown_sql() -> str:
    from rollcall.operators.models import MODEL_BALLOTS_SQL
    return f"""WITH ballots AS ({MODEL_BALLOTS_SQL})
SELECT parent_id, vote_id, faction, count(*) AS n,
       count(*) FILTER (WHERE choice = 'Už') AS n_for,
       count(*) FILTER (WHERE choice = 'Prieš') AS n_against,
       count(*) FILTER (WHERE choice = 'Susilaikė') AS n_abstained,
       count(*) FILTER (WHERE choice IS NULL) AS n_not_voted,
       count(*) FILTER (WHERE choice IS NOT NULL AND choice NOT IN ('Už', 'Prieš', 'Susilaikė')) AS n_other
FROM ballots GROUP BY parent_id, vote_id, faction"""
