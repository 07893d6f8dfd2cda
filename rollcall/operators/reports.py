"""Member page reports: terms, history, choice shares and the directory.

Every report takes the ballot fact table (see ``models.ballot_facts``) and
bound parameters.  The member is matched by exact full name and bound as a
value, never pasted into SQL text, so apostrophes in names are literal.

The term window of a page is the term option named by the page: from its start
date at 00:00 to its end date (or the day after ``as_of`` when open) at 00:00.
Its bounds are computed once as a one-row aggregate and broadcast, which is a
proven size bound: a global aggregate has exactly one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions import columns as C
from rollcall.functions import vocabulary as V
from rollcall.operators import intervals as I
from rollcall.operators.ranking import numbered

HISTORY_COLUMNS = ("choice", "question", "subject", "outcome", "vote_time", "score",
                   "vote_link")


def history_order() -> list[Column]:
    """Newest first, then vote id, question, subject and choice, NULLs last."""
    return [F.col("vote_time").desc_nulls_last(),
            F.col("vote_id").asc_nulls_last(),
            F.col("question").asc_nulls_last(),
            F.col("subject").asc_nulls_last(),
            F.col("choice").asc_nulls_last()]


def filter_member(facts: DataFrame, member: str) -> DataFrame:
    """Facts whose full name equals ``member`` exactly; NULL names never match."""
    return facts.filter(F.col("member_name") == F.lit(member))


TERM_KEY = ("term_name", "start_date", "end_date")


def page_counts(terms: DataFrame, facts: DataFrame, member: str, as_of: str, n: str | None = None) -> DataFrame:
    """Facts per term option and choice: of the whole chamber and of ``member``.

    One pass over the facts answers the term list, the window and both share
    tables of a member page.  The result has at most (terms + 1) x choices rows
    and is checkpointed, so its several uses do not rescan the facts.
    ``n`` names the column with the number of facts that a row stands for, if not one.
    """
    stands_for = F.lit(1) if n is None else F.col(n)
    tagged = I.tag_intervals(facts.select("member_name", "choice", "vote_time", stands_for.alias("n")),
                             I.term_intervals(terms, as_of, with_all_terms=True))
    return (tagged.groupBy(*TERM_KEY, "all_terms", "choice")
            .agg(F.sum("n").alias("n_all"),
                 F.sum(F.when(F.col("member_name") == F.lit(member), F.col("n")).otherwise(0)).alias("n_member"))
            .checkpoint(eager=True))


def _active_keys(counts: DataFrame) -> DataFrame:
    return (counts.filter(~F.col("all_terms") & (F.col("n_member") > 0))
            .select(*TERM_KEY).distinct())


def member_active_terms(terms: DataFrame, facts: DataFrame, member: str,
                        as_of: str = V.DEFAULT_AS_OF, counts: DataFrame | None = None) -> DataFrame:
    """Model terms in which the member has at least one fact, repeats kept."""
    if counts is None:
        counts = page_counts(terms, filter_member(facts, member), member, as_of)
    hits = _active_keys(counts)
    t = terms.select(*TERM_KEY)
    cond = (t["start_date"].eqNullSafe(hits["start_date"])
            & t["end_date"].eqNullSafe(hits["end_date"]))
    return t.join(F.broadcast(hits), cond, "left_semi")


def term_options(terms: DataFrame, facts: DataFrame, member: str,
                 as_of: str = V.DEFAULT_AS_OF, counts: DataFrame | None = None) -> DataFrame:
    """The member's distinct active terms plus the all-time option."""
    if counts is None:
        counts = page_counts(terms, filter_member(facts, member), member, as_of)
    return (_active_keys(counts)
            .unionByName(I.all_terms_option(facts.sparkSession, as_of)).distinct())


def term_window(options: DataFrame, term: str, as_of: str) -> DataFrame:
    """One row (lo, hi) for the option named ``term``; none if no option has it.

    Two options with that name fail the job.
    """
    chosen = I.with_bounds(options.filter(F.col("term_name") == F.lit(term)), as_of)
    agg = chosen.agg(F.count(F.lit(1)).alias("_n"), F.min("lo").alias("lo"),
                     F.min("hi").alias("hi"))
    # A filter, unlike a projected column, is never pruned away, so the check stays.
    unique = F.when(F.col("_n") > 1, F.raise_error(
        F.lit(f"term option named '{term}' is not unique"))).otherwise(F.lit(True))
    return agg.filter(F.col("_n") > 0).filter(unique).select("lo", "hi")


def in_window(facts: DataFrame, window: DataFrame) -> DataFrame:
    """Facts with ``lo <= vote_time <= hi`` for the one-row window.

    Facts stored with a ``vote_year`` partition column (see
    ``export_report_tables``) are filtered with literal bounds instead, read
    from the one-row window, so the scan only opens the window's years.
    """
    ts = F.col("vote_time")
    if "vote_year" in facts.columns:
        bounds = window.first()
        if bounds is None:
            return facts.limit(0)
        lo, hi = bounds["lo"], bounds["hi"]
        return facts.filter(F.col("vote_year").between(lo.year, hi.year)
                            & (ts >= F.lit(lo).cast("timestamp_ntz"))
                            & (ts <= F.lit(hi).cast("timestamp_ntz")))
    inside = (ts >= F.col("lo")) & (ts <= F.col("hi"))
    return facts.join(F.broadcast(window), inside, "inner").drop("lo", "hi")


def page_window(terms: DataFrame, facts: DataFrame, member: str, term: str,
                as_of: str, counts: DataFrame | None = None) -> DataFrame:
    return term_window(term_options(terms, facts, member, as_of, counts), term, as_of)


def filter_term_window(terms: DataFrame, facts: DataFrame, member: str = V.DEFAULT_MEMBER,
                       term: str = V.ALL_TERMS, as_of: str = V.DEFAULT_AS_OF) -> DataFrame:
    """Every member's facts inside the window of ``member``'s option ``term``."""
    return in_window(facts, page_window(terms, facts, member, term, as_of))


def history_rows(member_facts: DataFrame, *keep: str) -> DataFrame:
    return member_facts.select(
        *keep, "choice", "question", "subject", "outcome", "vote_time", "score", "vote_id",
        C.entity_link(V.VOTE_PAGE_PREFIX, "vote_id").alias("vote_link"))


def member_vote_history(terms: DataFrame, facts: DataFrame, member: str = V.DEFAULT_MEMBER,
                        term: str = V.ALL_TERMS, as_of: str = V.DEFAULT_AS_OF) -> DataFrame:
    """The member's facts in the term window, numbered newest first."""
    rows = in_window(filter_member(facts, member),
                     page_window(terms, facts, member, term, as_of))
    return (numbered(history_rows(rows), [], history_order())
            .select(*HISTORY_COLUMNS, "position"))


def history_page(history: DataFrame, page: int = 0,
                 size: int = V.HISTORY_PAGE_SIZE) -> DataFrame:
    """Rows with ``page * size < position <= (page + 1) * size``."""
    pos = F.col("position")
    return history.filter((pos > page * size) & (pos <= (page + 1) * size))


def member_history_page(terms: DataFrame, facts: DataFrame, member: str = V.DEFAULT_MEMBER,
                        term: str = V.ALL_TERMS, as_of: str = V.DEFAULT_AS_OF, page: int = 0,
                        size: int = V.HISTORY_PAGE_SIZE) -> DataFrame:
    """One page of the member's history, without sorting or storing the rest of it.

    Every task keeps only the rows up to the end of the page. Outcome and score
    also order the rows, so that pages computed apart never share a row.
    """
    rows = history_rows(in_window(filter_member(facts, member),
                                  page_window(terms, facts, member, term, as_of)))
    order = [*history_order(), F.col("outcome").asc_nulls_last(), F.col("score").asc_nulls_last()]
    first = rows.orderBy(*order).limit((page + 1) * size)
    numbers = first.withColumn("position", F.row_number().over(Window.orderBy(*order)))
    return history_page(numbers, page, size).select(*HISTORY_COLUMNS, "position")


def search_rows(df: DataFrame, text: str, cols: list[str]) -> DataFrame:
    """Rows where ``text`` occurs in any of ``cols``, ignoring case."""
    cond = None
    for c in cols:
        hit = C.lower_contains(c, text)
        cond = hit if cond is None else cond | hit
    return df.filter(cond)


def search_history(history: DataFrame, text: str) -> DataFrame:
    return search_rows(history, text, ["choice", "question", "subject", "outcome", "vote_link"])


def _page_parts(terms: DataFrame, facts: DataFrame, member: str, term: str, as_of: str, n: str | None = None):
    counts = page_counts(terms, facts, member, as_of, n)
    window = page_window(terms, facts, member, term, as_of, counts)
    options = term_options(terms, facts, member, as_of, counts).filter(
        F.col("term_name") == F.lit(term))
    # The counts of the chosen option: same name and dates as the option row.
    chosen = counts.join(F.broadcast(options), [counts[c].eqNullSafe(options[c]) for c in TERM_KEY],
                         "left_semi")
    # Joining the one-row window keeps the failure for an ambiguous term name in the plan.
    return chosen.crossJoin(F.broadcast(window.select(F.lit(1).alias("_one")))).drop("_one")


def _share_rows(chosen: DataFrame, n: str, label) -> DataFrame:
    total = Window.partitionBy("member_name")
    return (chosen.filter(F.col(n) > 0)
            .groupBy("choice").agg(F.sum(n).alias("_n"))
            .withColumn("member_name", label)
            .select("member_name", "choice",
                    (F.col("_n") / F.sum("_n").over(total)).cast("double").alias("share")))


def member_choice_share(terms: DataFrame, facts: DataFrame, member: str = V.DEFAULT_MEMBER,
                        term: str = V.ALL_TERMS, as_of: str = V.DEFAULT_AS_OF) -> DataFrame:
    """Share of each choice among the member's facts in the term window."""
    return _share_rows(_page_parts(terms, facts, member, term, as_of), "n_member", F.lit(member))


def chamber_choice_share(terms: DataFrame, facts: DataFrame, member: str = V.DEFAULT_MEMBER,
                         term: str = V.ALL_TERMS, as_of: str = V.DEFAULT_AS_OF) -> DataFrame:
    """Share of each choice among all facts in the window, labelled as the average."""
    return _share_rows(_page_parts(terms, facts, member, term, as_of), "n_all",
                       F.lit(V.CHAMBER_LABEL))


def member_vs_chamber(terms: DataFrame, facts: DataFrame, member: str = V.DEFAULT_MEMBER,
                      term: str = V.ALL_TERMS, as_of: str = V.DEFAULT_AS_OF, n: str | None = None) -> DataFrame:
    """The member's choice shares beside the chamber's, over the same window.

    ``facts`` may be counted already: ``n`` then names the column with the counts.
    """
    chosen = _page_parts(terms, facts, member, term, as_of, n)
    mine = _share_rows(chosen, "n_member", F.lit(member))
    chamber = _share_rows(chosen, "n_all", F.lit(V.CHAMBER_LABEL))
    return mine.unionByName(chamber).distinct()


def member_directory(members: DataFrame) -> DataFrame:
    """Members with their page link, numbered in binary name order, NULLs last."""
    rows = members.select(
        "member_id", "member_name", "gender", "bio_url",
        C.entity_link(V.MEMBER_PAGE_PREFIX, "member_name").alias("link"))
    order = [F.col(c).asc_nulls_last() for c in ("member_name", "member_id", "gender", "bio_url")]
    return numbered(rows, [], order).select("member_id", "member_name", "link", "position")


def search_directory(directory: DataFrame, text: str) -> DataFrame:
    return search_rows(directory, text, ["member_id", "member_name", "link"])


def vote_links(raw_votes: DataFrame) -> DataFrame:
    """One page link per stored vote occurrence."""
    return raw_votes.select("vote_id",
                            C.entity_link(V.VOTE_PAGE_PREFIX, "vote_id").alias("vote_link"))


def choice_counts(facts: DataFrame) -> DataFrame:
    """Facts per member name and choice; a NULL name is its own group."""
    return facts.groupBy("member_name", "choice").agg(F.count(F.lit(1)).alias("n"))


# ---------------------------------------------------------------------------
# SQL stating the expected rows (DuckDB) for the default parameters, used by the tests.

def sql_text(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


def _page_ctes(member: str, term: str, as_of: str) -> str:
    from rollcall.operators.models import FACTS_CTE, MODEL_TERMS_SQL
    m, t, a = sql_text(member), sql_text(term), sql_text(as_of)
    return f"""{FACTS_CTE},
terms AS ({MODEL_TERMS_SQL}),
active AS (
  SELECT t.term_name, t.start_date, t.end_date FROM terms t
  WHERE EXISTS (SELECT 1 FROM facts f WHERE f.member_name = {m}
    AND f.vote_time >= CAST(t.start_date AS TIMESTAMP)
    AND f.vote_time <= CAST(COALESCE(t.end_date, CAST({a} AS DATE) + 1) AS TIMESTAMP))),
options AS (
  SELECT DISTINCT * FROM (SELECT * FROM active
    UNION ALL SELECT 'Visos', DATE '1970-01-01', CAST({a} AS DATE) + 1)),
win AS (
  SELECT CAST(start_date AS TIMESTAMP) AS lo,
         CAST(COALESCE(end_date, CAST({a} AS DATE) + 1) AS TIMESTAMP) AS hi
  FROM options WHERE term_name = {t}),
in_win AS (SELECT f.* FROM facts f, win WHERE f.vote_time BETWEEN win.lo AND win.hi)"""


def member_active_terms_sql(member=V.DEFAULT_MEMBER, as_of=V.DEFAULT_AS_OF) -> str:
    return f"WITH {_page_ctes(member, V.ALL_TERMS, as_of)} SELECT * FROM active"


def term_options_sql(member=V.DEFAULT_MEMBER, as_of=V.DEFAULT_AS_OF) -> str:
    return f"WITH {_page_ctes(member, V.ALL_TERMS, as_of)} SELECT * FROM options"


def filter_term_window_sql(member=V.DEFAULT_MEMBER, term=V.ALL_TERMS, as_of=V.DEFAULT_AS_OF) -> str:
    return f"WITH {_page_ctes(member, term, as_of)} SELECT * FROM in_win"


def member_vote_history_sql(member=V.DEFAULT_MEMBER, term=V.ALL_TERMS, as_of=V.DEFAULT_AS_OF) -> str:
    return f"""WITH {_page_ctes(member, term, as_of)}
SELECT choice, question, subject, outcome, vote_time, score, '/balsavimai/' || vote_id AS vote_link,
       CAST(row_number() OVER (ORDER BY vote_time DESC NULLS LAST, vote_id ASC NULLS LAST,
            question ASC NULLS LAST, subject ASC NULLS LAST, choice ASC NULLS LAST) AS INTEGER) AS position
FROM in_win WHERE member_name = {sql_text(member)}"""


def member_choice_share_sql(member=V.DEFAULT_MEMBER, term=V.ALL_TERMS, as_of=V.DEFAULT_AS_OF) -> str:
    return f"""WITH {_page_ctes(member, term, as_of)}
SELECT {sql_text(member)} AS member_name, choice,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER () AS share
FROM in_win WHERE member_name = {sql_text(member)} GROUP BY choice"""


def chamber_choice_share_sql(member=V.DEFAULT_MEMBER, term=V.ALL_TERMS, as_of=V.DEFAULT_AS_OF) -> str:
    return f"""WITH {_page_ctes(member, term, as_of)}
SELECT 'Vidurkis' AS member_name, choice,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER () AS share
FROM in_win GROUP BY choice"""


def member_vs_chamber_sql(member=V.DEFAULT_MEMBER, term=V.ALL_TERMS, as_of=V.DEFAULT_AS_OF) -> str:
    return f"""WITH {_page_ctes(member, term, as_of)}
SELECT {sql_text(member)} AS member_name, choice,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER () AS share
FROM in_win WHERE member_name = {sql_text(member)} GROUP BY choice
UNION
SELECT 'Vidurkis', choice, CAST(count(*) AS DOUBLE) / sum(count(*)) OVER ()
FROM in_win GROUP BY choice"""


MEMBER_DIRECTORY_SQL = """
WITH members AS (
  SELECT member_id, first_name || ' ' || last_name AS member_name, gender, max(bio_url) AS bio_url
  FROM raw_members GROUP BY member_id, first_name, last_name, gender)
SELECT member_id, member_name, '/seimo-nariai/' || member_name AS link,
       CAST(row_number() OVER (ORDER BY member_name ASC NULLS LAST, member_id ASC NULLS LAST,
            gender ASC NULLS LAST, bio_url ASC NULLS LAST) AS INTEGER) AS position
FROM members
"""

VOTE_LINKS_SQL = "SELECT vote_id, '/balsavimai/' || vote_id AS vote_link FROM raw_votes"


def choice_counts_sql() -> str:
    from rollcall.operators.models import FACTS_CTE
    return f"WITH {FACTS_CTE} SELECT member_name, choice, count(*) AS n FROM facts GROUP BY ALL"


def filter_member_sql(member=V.DEFAULT_MEMBER) -> str:
    from rollcall.operators.models import FACTS_CTE
    return f"WITH {FACTS_CTE} SELECT * FROM facts WHERE member_name = {sql_text(member)}"


def history_page_sql(member=V.DEFAULT_MEMBER, term=V.ALL_TERMS, as_of=V.DEFAULT_AS_OF,
                     page: int = 0, size: int = V.HISTORY_PAGE_SIZE) -> str:
    return (f"SELECT * FROM ({member_vote_history_sql(member, term, as_of)}) "
            f"WHERE position > {page * size} AND position <= {(page + 1) * size}")


def search_history_sql(text: str, member=V.DEFAULT_MEMBER, term=V.ALL_TERMS,
                       as_of=V.DEFAULT_AS_OF) -> str:
    t = sql_text(text)
    cond = " OR ".join(f"coalesce(contains(lower({c}), lower({t})), FALSE)"
                       for c in ("choice", "question", "subject", "outcome", "vote_link"))
    return f"SELECT * FROM ({member_vote_history_sql(member, term, as_of)}) WHERE {cond}"


def search_directory_sql(text: str) -> str:
    t = sql_text(text)
    cond = " OR ".join(f"coalesce(contains(lower({c}), lower({t})), FALSE)"
                       for c in ("member_id", "member_name", "link"))
    return f"SELECT * FROM ({MEMBER_DIRECTORY_SQL}) WHERE {cond}"
